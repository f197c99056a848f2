"""Following links as joins: pagination chains and breadth-first reachability.

``follow_chains`` walks a graph in which every node has at most one successor
(a listing page has at most one "next" link). It uses pointer doubling, so a
chain thousands of pages long costs O(log length) join rounds rather than one
round per page, and it stops each chain at its first repeated page:

1. jump tables ``J_k(u) = succ^(2^k)(u)`` are built by self-joins, each also
   carrying the least node among the ``2^k`` nodes it jumps over;
2. a walk longer than the number of nodes must loop, so if jumps survive
   past that count the nodes they land on are exactly the loop nodes, and
   the carried minimum names each loop (its size is a count per name);
3. from every start, binary lifting finds how far the walk runs before it
   ends or enters a loop, which gives the chain length;
4. the pages at every ``2^k``-th position are doubled to those at every
   ``2^(k-1)``-th, by one jump each, until every position has its page.

Every round's result is written to a scratch folder under the shared
working folder and read back, which keeps plans short and lets a lost
executor recompute only one round. Jump tables are then held hash-partitioned
by source, so the many joins that look pages up in them shuffle only the
other side.

``least_distances`` relaxes distances from a frontier of improved nodes;
with shortcut edges along the chains its rounds stay near the number of
non-chain links plus the logarithm of the chain length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import work_path


class Rounds:
    """Materialises the result of each iterative round under one scratch folder.

    The folder is created by this object and removed by ``close``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
        self.n = 0
        self.held: list[DataFrame] = []

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/r{self.n:05d}"
        self.n += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def together(self) -> DataFrame:
        """The rows of all cuts so far, in one scan that packs small files into few tasks."""
        return self.spark.read.parquet(*(f"{self.root}/r{i:05d}" for i in range(self.n)))

    def keyed(self, df: DataFrame, key: str) -> DataFrame:
        """Cut ``df``, then hold it hash-partitioned by ``key`` so later joins on ``key`` skip its shuffle."""
        from pyspark import StorageLevel

        held = self.cut(df).repartition(key).persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(held)
        return held

    def close(self) -> None:
        for df in self.held:
            df.unpersist()
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(conf).delete(path, True)

    def __enter__(self) -> "Rounds":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def jump_tables(rounds: Rounds, edges: DataFrame) -> tuple[list[DataFrame], bool]:
    """Jump tables over ``edges(src, dst)`` with a running minimum ``m``; returns ``(levels, has_loops)``."""
    level = rounds.keyed(
        edges.select("src", "dst").where(F.col("dst").isNotNull()).distinct().withColumn("m", F.col("src")), "src"
    )
    n = level.count()
    levels = [level]
    while n > 0 and (1 << (len(levels) - 1)) <= n and not level.isEmpty():
        a, b = level.alias("a"), level.alias("b")
        level = rounds.keyed(
            a.join(b, F.col("a.dst") == F.col("b.src")).select(
                "a.src", F.col("b.dst").alias("dst"), F.least("a.m", "b.m").alias("m")
            ),
            "src",
        )
        levels.append(level)
    has_loops = n > 0 and (1 << (len(levels) - 1)) > n and not levels[-1].isEmpty()
    return levels, has_loops


def loop_sizes(levels: list[DataFrame]) -> DataFrame:
    """``(node, loop_len)`` for every node on a loop (valid only when loops exist)."""
    top = levels[-1]
    loop_nodes = top.select(F.col("dst").alias("node")).distinct()
    # On a loop, the minimum over 2^top > n consecutive steps is the loop's least node.
    named = top.join(loop_nodes, top.src == loop_nodes.node, "left_semi").select(F.col("src").alias("node"), "m")
    sizes = named.groupBy("m").agg(F.count(F.lit(1)).alias("loop_len"))
    return named.join(sizes, "m").select("node", "loop_len")


def follow_chains(spark: SparkSession, starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every chain page: ``(chain, url, page_no)`` with ``page_no`` counted from 1.

    ``starts(chain, url)`` names each chain's first page; ``edges(src, dst)``
    gives each page's successor. A chain follows successors until a page has
    none or the next page is already in the chain. The result is
    materialised before the scratch rounds are removed.
    """
    with Rounds(spark, "chains") as rounds:
        rows = _follow(rounds, starts, edges)
        out_path = work_path(spark, "scratch", f"chains-out-{uuid.uuid4().hex}")
        rows.write.parquet(out_path)
    return spark.read.parquet(out_path)


def _follow(rounds: Rounds, starts: DataFrame, edges: DataFrame) -> DataFrame:
    levels, has_loops = jump_tables(rounds, edges)
    top = len(levels) - 1
    first = starts.select("chain", F.col("url").alias("start")).distinct()

    sizes = rounds.cut(loop_sizes(levels)) if has_loops else None

    def on_loop(df: DataFrame, col: str, name: str) -> DataFrame:
        if sizes is None:
            return df.withColumn(name, F.lit(False))
        flags = sizes.select(F.col("node").alias("_n"), F.lit(True).alias("_loop"))
        flagged = df.join(flags, df[col] == flags["_n"], "left").drop("_n")
        return flagged.withColumn(name, F.coalesce(F.col("_loop"), F.lit(False))).drop("_loop")

    # Binary lifting: go as far as possible without stepping onto a loop.
    walk = on_loop(
        first.withColumn("cur", F.col("start")).withColumn("steps", F.lit(0).cast("long")), "start", "start_on_loop"
    )
    for k in range(top, -1, -1):
        jump = levels[k].select(F.col("src").alias("cur"), F.col("dst").alias("_to"))
        walk = on_loop(walk.join(jump, "cur", "left"), "_to", "_to_loop")
        move = F.col("_to").isNotNull() & ~F.col("_to_loop") & ~F.col("start_on_loop")
        walk = walk.select(
            "chain",
            "start",
            "start_on_loop",
            F.when(move, F.col("_to")).otherwise(F.col("cur")).alias("cur"),
            (F.col("steps") + F.when(move, F.lit(1 << k)).otherwise(F.lit(0))).alias("steps"),
        )
        # A task holds the small sides of all joins planned together, so only a few are.
        if k % 2 == 0:
            walk = rounds.cut(walk)

    succ = levels[0].select(F.col("src").alias("cur"), F.col("dst").alias("_next"))
    ends = walk.join(succ, "cur", "left")
    if sizes is not None:
        loop_len = sizes.select(F.col("node").alias("_ln"), "loop_len")
        entry = F.coalesce(F.when(F.col("start_on_loop"), F.col("start")), F.col("_next"))
        ends = ends.join(loop_len, entry == loop_len["_ln"], "left")
        length = (
            F.when(F.col("start_on_loop"), F.col("loop_len"))
            .when(F.col("_next").isNotNull(), F.col("steps") + 1 + F.col("loop_len"))
            .otherwise(F.col("steps") + 1)
        )
    else:
        length = F.col("steps") + 1
    lengths = ends.select("chain", "start", length.alias("length"))

    # Positions by doubling: the pages at multiples of 2^(k+1) give those 2^k further on. Each row is
    # made once, all joins together read about two rows for each, and no page is looked up for every position.
    lengths = rounds.cut(lengths)
    longest = lengths.agg(F.max("length")).first()[0] or 1
    rows = lengths.select("chain", "length", F.lit(0).cast("long").alias("pos"), F.col("start").alias("node"))
    for k in range(min(top, (longest - 1).bit_length() - 1), -1, -1):
        jump = levels[k].select(F.col("src").alias("node"), F.col("dst").alias("_to"))
        here = F.struct("pos", "node")
        further = F.struct((F.col("pos") + (1 << k)).alias("pos"), F.col("_to").alias("node"))
        both = F.when(further["pos"] < F.col("length"), F.array(here, further)).otherwise(F.array(here))
        rows = rows.join(jump, "node", "left").select("chain", "length", F.inline(both))
        if k and k % 4 == 0:
            rows = rounds.cut(rows)
    return rows.select("chain", F.col("node").alias("url"), (F.col("pos") + 1).cast("int").alias("page_no"))


def least_distances(spark: SparkSession, roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Least total weight from each root: ``roots(group, url)``, ``edges(src, dst, w)`` → ``(group, url, depth)``.

    Frontier relaxation: each round joins only the nodes whose distance
    improved in the previous round with the edge list (partitioned by source
    once and reused), keeps the best candidate per node, and writes those that
    improve on what is known. Distances already written are read, not written
    again, and stay where they are while a round's candidates are few enough to
    broadcast. Weights are positive integers, so with unit links this is
    breadth-first search; weighted shortcut edges (each standing for a real
    path of that many links) cut the number of rounds on long paths.
    """
    from pyspark import StorageLevel

    node = ["group", "url"]
    with Rounds(spark, "distances") as rounds:
        # Kept as persisted, hash-partitioned blocks (not re-read files) so
        # each round's join shuffles only the frontier.
        adj = (
            edges.select("src", "dst", "w")
            .groupBy("src", "dst")
            .agg(F.min("w").alias("w"))
            .repartition("src")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        improved = rounds.cut(roots.select(*node).distinct().withColumn("depth", F.lit(0).cast("long")))
        known = improved
        while not improved.isEmpty():
            reached = (
                improved.join(adj, improved.url == adj.src)
                .groupBy("group", F.col("dst").alias("url"))
                .agg(F.min(F.col("depth") + F.col("w")).alias("depth"))
            )
            # Asking for the depth on both sides lets Spark reuse one exchange for both uses of ``reached``.
            as_good = F.expr("k.group = r.group AND k.url = r.url AND k.depth <= r.depth")
            settled = known.alias("k").join(reached.alias("r"), as_good, "left_semi").select(*node)
            improved = rounds.cut(reached.join(settled, node, "left_anti"))
            known = rounds.together()
        out = work_path(spark, "scratch", f"distances-out-{uuid.uuid4().hex}")
        known.groupBy(*node).agg(F.min("depth").alias("depth")).write.parquet(out)
        adj.unpersist()
    return spark.read.parquet(out)
