"""Link-following operators on random graphs against sequential walks."""

from __future__ import annotations

import random
from collections import deque

import pytest

from keelson.operators.graph import Rounds, follow_chains, least_distances


def walk(succ: dict[int, int], start: int) -> list[int]:
    seen, out, node = set(), [], start
    while node is not None and node not in seen:
        seen.add(node)
        out.append(node)
        node = succ.get(node)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_chains_match_a_sequential_walk(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(5, 60)
    succ = {}
    for u in range(n):
        r = rng.random()
        if r < 0.75:
            succ[u] = u + 1 if rng.random() < 0.7 else rng.randrange(n)  # long runs plus jumps, loops, self-loops
    starts = rng.sample(range(n), k=min(n, rng.randint(1, 8)))
    edges = spark.createDataFrame([(f"p{u}", f"p{v}") for u, v in succ.items()], "src string, dst string")
    start_df = spark.createDataFrame([(f"c{s}", f"p{s}") for s in starts], "chain string, url string")
    got = sorted((r.chain, r.url, r.page_no) for r in follow_chains(spark, start_df, edges).collect())
    want = sorted((f"c{s}", f"p{u}", i + 1) for s in starts for i, u in enumerate(walk(succ, s)))
    assert got == want


def test_chain_edge_cases(spark):
    edges = spark.createDataFrame([("a", "a"), ("b", "c"), ("c", "b")], "src string, dst string")
    starts = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "lonely")], "chain string, url string")
    got = sorted((r.chain, r.url, r.page_no) for r in follow_chains(spark, starts, edges).collect())
    assert got == [("x", "a", 1), ("y", "b", 1), ("y", "c", 2), ("z", "lonely", 1)]
    empty = spark.createDataFrame([], "src string, dst string")
    assert follow_chains(spark, starts, empty).count() == 3


@pytest.mark.parametrize("seed", [5, 6])
def test_least_distances_match_bfs(spark, seed):
    rng = random.Random(seed)
    n = 80
    adj = {u: set() for u in range(n)}
    for u in range(n - 1):
        adj[u].add(u + 1)  # a long path
    for _ in range(60):
        adj[rng.randrange(n)].add(rng.randrange(n))
    roots = [0, 40]
    want = []
    for r in roots:
        depth = {r: 0}
        q = deque([r])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in depth:
                    depth[v] = depth[u] + 1
                    q.append(v)
        want.extend((r, v, d) for v, d in depth.items())
    links = [(f"n{u}", f"n{v}", 1) for u in adj for v in adj[u]]
    # Shortcuts along the path, each standing for 2^k real links.
    shortcuts = [(f"n{u}", f"n{u + (1 << k)}", 1 << k) for k in range(1, 7) for u in range(n - (1 << k))]
    edges = spark.createDataFrame(links + shortcuts, "src string, dst string, w long")
    root_df = spark.createDataFrame([(r, f"n{r}") for r in roots], "group int, url string")
    got = sorted((r.group, int(r.url[1:]), r.depth) for r in least_distances(spark, root_df, edges).collect())
    assert got == sorted(want)


def test_only_a_few_joins_are_planned_together(spark, monkeypatch):
    joins = []
    cut = Rounds.cut

    def counted(self, df):
        joins.append(df._jdf.queryExecution().analyzed().toString().count("Join "))
        return cut(self, df)

    monkeypatch.setattr(Rounds, "cut", counted)
    edges = spark.range(40).selectExpr("CAST(id AS string) AS src", "CAST(IF(id = 39, 30, id + 1) AS string) AS dst")
    starts = spark.createDataFrame([("c", "0")], "chain string, url string")
    pages = follow_chains(spark, starts, edges).orderBy("page_no").collect()
    assert [(r.url, r.page_no) for r in pages] == [(str(i), i + 1) for i in range(40)]
    assert max(joins) <= 5
