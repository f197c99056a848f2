"""PageRank by repeated joins.

A page's rank is the chance of finding a reader there who follows a random link with probability
``FOLLOWED`` and otherwise, or where a page has no links, opens any page of the group. Shared out equally, the
ranks of pages without links only scale all ranks alike. So it is enough to add up

    1 + r1 + r2 + ...,   where r(k+1) of a page is FOLLOWED * (r(k) / links) summed over the pages linking to it,

and to scale each group's sums to 1 in the end.

If every page's terms shrink by factors between ``low`` and ``high`` in one step, they do so in all later ones, which
gives bounds for what is still missing. The search ends once these are tight enough for every page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import work_path
from keelson.operators.graph import Rounds

FOLLOWED = 0.85
STEPS = 4  # joins planned together, between two looks at the bounds


def page_ranks(spark: SparkSession, nodes: DataFrame, links: DataFrame, error: float = 2e-4) -> DataFrame:
    """``(group, node, rank)`` for the distinct ``nodes(group, node)``; ranks of a group add up to 1.

    ``links(node, to)`` count if both ends are in the same group; repeated ones count once, and
    those of a page to itself not at all. No rank is off by more than about twice the share ``error``.
    """
    with Rounds(spark, "ranks") as rounds:
        nodes = rounds.cut(nodes.select("group", "node").distinct())
        ends = nodes.select("group", F.col("node").alias("to"))
        inside = links.where("node != to").select("node", "to").distinct().join(nodes, "node").join(ends, ["group", "to"])
        # A page's links stay in one row: their number is bounded by the page, unlike that of links to it.
        targets = inside.groupBy("group", "node").agg(F.collect_list("to").alias("targets"))
        state = rounds.cut(
            nodes.join(targets, ["group", "node"], "left").select(
                "group", "node", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"),
                F.lit(1.0).alias("total"), F.lit(1.0).alias("before"), F.lit(1.0).alias("term"),
            )
        )
        while True:
            for _ in range(STEPS):
                state = _step(state)
            state = rounds.cut(state)
            shrink = F.col("term") / F.col("before")
            bounds = state.where("before > 0").agg(F.min(shrink), F.max(shrink), F.sum("term")).first()
            low, high, left = (b or 0.0 for b in bounds)
            # What all pages together still miss bounds what each of them misses.
            missing = F.least(F.col("term") * (high / (1 - high)), F.lit(left * FOLLOWED / (1 - FOLLOWED))) if high < 1 else F.lit(left * FOLLOWED / (1 - FOLLOWED))
            least = F.least(F.col("term") * (low / (1 - low)), missing) if low < 1 else F.lit(0.0)
            if state.where((missing - least) / 2 > error * F.col("total")).isEmpty():
                break
        sums = state.select("group", "node", (F.col("total") + (missing + least) / 2).alias("sum"))
        whole = sums.groupBy("group").agg(F.sum("sum").alias("whole"))
        path = work_path(spark, "scratch", f"ranks-out-{uuid.uuid4().hex}")
        sums.join(whole, "group").select("group", "node", (F.col("sum") / F.col("whole")).alias("rank")).write.parquet(path)
    return spark.read.parquet(path)


def _step(state: DataFrame) -> DataFrame:
    """Pass every page's term on along its links, and add what arrives to the page's total.

    Each page also sends its own row to itself, so that a single sum by page does both.
    """
    own = F.struct(
        F.col("node").alias("to"), F.col("targets"), F.col("total"), F.col("term").alias("before"), F.lit(0.0).alias("share")
    )
    share = F.col("term") * FOLLOWED / F.size("targets")
    none = [F.lit(None).cast(state.schema["targets"].dataType).alias("targets"), F.lit(0.0).alias("total"), F.lit(0.0).alias("before")]
    sent = F.transform("targets", lambda to: F.struct(to.alias("to"), *none, share.alias("share")))
    rows = state.select("group", F.explode(F.concat(F.array(own), sent)).alias("r")).select("group", "r.*")
    summed = rows.groupBy("group", F.col("to").alias("node")).agg(
        F.max("targets").alias("targets"), F.sum("total").alias("total"), F.sum("before").alias("before"), F.sum("share").alias("term")
    )
    return summed.select("group", "node", "targets", (F.col("total") + F.col("term")).alias("total"), "before", "term")
