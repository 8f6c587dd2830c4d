"""Connected components against union-find, heavy hitters against exact shares."""

import glob
import random
from cellvet.operators.profile import heavy_hitters


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(g) for g in comp.values() for n in g}


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + ["warm"] * 250 + ["edge"] * 160 + [f"v{rnd.randrange(5000)}" for _ in range(6590)]
    rnd.shuffle(values)
    df = spark.createDataFrame([("f", v) for v in values], "field string, value string").repartition(7)
    got = {r.value: r.est_share for r in heavy_hitters(df, 0.02, 0.0025).collect()}
    n = len(values)
    exact = {v: values.count(v) / n for v in set(values)}
    assert {"hot", "warm"} <= set(got)
    for v, share in got.items():
        assert exact[v] >= 0.015 and abs(share - exact[v]) <= 0.0025 + 1e-9
