"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.config import work_path


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared working folder and read back, which cuts its lineage."""
    path = work_path(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the least node it is connected to.

    Every round, each node takes the least root among its neighbours, and then
    its root's root, so long chains shrink by half. Minima are combined
    before they are shuffled: a node with very many links is no burden for one task.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("next"))
        lower = saved(lower)
        above = lower.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moved = saved(lower.join(above, "next").select("node", F.least("next", "top").alias("new"), "root"))
        if moved.where("new != root").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", F.col("new").alias("root"))
