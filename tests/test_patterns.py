"""Conditions, common causes, dependencies and changes over time against plain Python."""

import itertools
import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from test_bruteforce import current_values, java_like

from cellvet.jobs import audits, patterns
from cellvet.operators import dependencies
from cellvet.operators.dependencies import field_dependencies
from cellvet.operators.levels import failure_levels, level_starts, monthly_sketches, shared_failing_rows
from cellvet.plans.campaign import load_campaigns
from cellvet.sources.cells import default_catalog


def contacts(data_dir):
    keys, values = current_values(os.path.join(data_dir, "contact_cells.parquet"))
    rows = {k: {} for k in keys}
    for (key, field), value in values.items():
        rows[key][field] = value
    return rows


def test_conditions_match_brute_force(spark, sf_small):
    rows = contacts(sf_small)
    docs = {r["path"]: r["body"] for r in pq.read_table(os.path.join(sf_small, "campaign_docs.parquet")).to_pylist()}
    (campaign,) = json.loads(docs[audits.CONTACT_NAMES]).values()
    held = Counter((f, v) for row in rows.values() for f, v in row.items())
    common = {w for w, n in held.items() if n >= 0.01 * len(rows)}
    rules = defaultdict(list)
    for block in campaign["fieldsChecks"]:
        for c in block["checkes"]:
            rules[block["fieldName"], c["id"]].append(java_like(c["regex"]))
    want = {}
    for (field, check), pats in rules.items():
        met = {k for k, row in rows.items() if field in row and all(p.fullmatch(row[field]) for p in pats)}
        for w in common:
            if w[0] != field:
                n_met = sum(rows[k].get(w[0]) == w[1] for k in met)
                share, base = n_met / held[w], len(met) / len(rows)
                want[field, check, *w] = (held[w], n_met, share, base, share >= 0.99 and share > base)
    got = {tuple(r[:4]): tuple(r[4:]) for r in patterns.where_condition_proposals(spark, sf_small).collect()}
    assert got == want and len(want) > 50


def test_joint_failures_match_the_audits(spark, sf_small):
    cat = default_catalog(sf_small)
    failing = {}
    for camp in load_campaigns(cat.docs(spark))[0]:
        if camp.table == "crm:Site":
            found = {r.check_id: set(r.failed_keys) for r in audits.audit_summary(spark, sf_small, camp.path).collect()}
            failing |= {(camp.path, c.check_id): found.get(c.check_id, set()) for c in camp.checks}
    want = {}
    for (a, x), (b, y) in itertools.combinations(sorted(failing.items()), 2):
        want[a + b] = (len(x), len(y), len(x & y), len(x & y) / len(x | y) if x | y else None)
    got = {tuple(r[:4]): tuple(r[4:]) for r in patterns.checks_failing_together(spark, sf_small).collect()}
    assert got == want and len(want) > 10


def dependencies_by_hand(rows):
    fields = sorted({f for row in rows for f in row})
    found = {}
    for dependent in fields:
        others = [f for f in fields if f != dependent]
        for given in [(f,) for f in others] + list(itertools.combinations(others, 2)):
            groups = defaultdict(Counter)
            for row in rows:
                if all(f in row for f in (*given, dependent)):
                    groups[tuple(row[f] for f in given)][row[dependent]] += 1
            if groups:
                large = [g for g in groups.values() if g.total() > 1]
                repeated, exceptions = sum(g.total() for g in large), sum(g.total() - max(g.values()) for g in large)
                n = sum(g.total() for g in groups.values())
                found[given, dependent] = (n, repeated, exceptions, repeated >= 0.1 * n and exceptions <= 0.01 * repeated)
    return {
        (g, d): (*v, v[3] and not (len(g) == 2 and any(found[(f,), d][3] for f in g))) for (g, d), v in found.items()
    }


def test_dependencies_match_brute_force(spark, sf_small):
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in patterns.contact_field_dependencies(spark, sf_small).collect()}
    assert got == dependencies_by_hand(list(contacts(sf_small).values()))


def test_dependencies_combine_numbers_instead_of_texts(spark, sf_small, monkeypatch, scratch_dir):
    monkeypatch.setattr(dependencies, "scratch_path", lambda spark, name: f"{scratch_dir}/{name}")
    assert patterns.contact_field_dependencies(spark, sf_small).count() > 0
    rows = spark.read.parquet(f"{scratch_dir}/dependencies/rows")
    assert rows.schema.simpleString() == "struct<fields:array<struct<field:int,code:bigint>>>"


def test_planted_dependencies_are_found(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        town, street = rng.randrange(6), rng.randrange(5)
        rows.append({"d:town": str(town), "d:street": str(street), "d:region": str(town % 3), "d:code": str(town * 7 + street)})
    rows[0]["d:region"] = "wrong"
    cells = [(str(i), *f.split(":"), v.encode(), 1) for i, row in enumerate(rows) for f, v in row.items()]
    frame = spark.createDataFrame(cells, "row_key string, family string, qualifier string, value binary, ts long")
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in field_dependencies(frame).collect()}
    assert got == dependencies_by_hand(rows)
    assert got[("d:town",), "d:region"][2:] == (1, True, True)
    assert got[("d:street", "d:town"), "d:code"][-1] and not got[("d:street", "d:town"), "d:region"][-1]


def test_dependencies_of_odd_rows(spark):
    cells = [(k, "d", f, v.encode(), 1) for k in "abc" for f, v in [("x", "1"), ("y", ""), ("z", k)]] * 2
    cells += [("e", "d", "x", None, 1), ("e", "d", "y", b"", 1), ("f", "d", "x", None, 1), ("f", "d", "y", b"2", 1)]
    cells += [(None, "d", "x", b"1", 1), (None, "d", "y", b"2", 1), ("g", None, "x", b"1", 1), ("g", "d", "y", b"", 1)]
    frame = spark.createDataFrame(cells, "row_key string, family string, qualifier string, value binary, ts long")
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in field_dependencies(frame).collect()}
    full = [{"d:x": "1", "d:y": "", "d:z": k} for k in "abc"]
    # null values are all different, and cells without a row key make one row
    rest = [{"d:x": "null 1", "d:y": ""}, {"d:x": "null 2", "d:y": "2"}, {"d:x": "1", "d:y": "2"}, {"d:y": ""}]
    assert got == dependencies_by_hand(full + rest)
    assert field_dependencies(frame.where("false")).count() == 0


def test_rows_are_dealt_out_by_the_sets_they_make(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "SETS_PER_TASK", 100)
    rows = spark.range(60).selectExpr("cast(array(-1, 4, id % 2 + 5, -4) as array<long>) as values")
    sets = dependencies.value_sets(rows)
    assert "RoundRobinPartitioning(7)" in sets._jdf.queryExecution().toString()  # 60 rows of 10 sets
    want = {(-1, 4, None): 60, (4, -4, None): 60}
    for v in (5, 6):
        want |= {(-1, v, None): 30, (4, v, None): 30, (v, -4, None): 30, (-1, 4, v): 30, (4, v, -4): 30}
    assert {tuple(r[:3]): r.n for r in sets.collect()} == want


def cheapest_split(counts):
    """All splits of a short series: least cost, then fewest levels, then earliest changes."""
    x, n, found = [math.log(1 + c) for c in counts], len(counts), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [x[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            found.append((sum(1 + sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts), k, cuts))
    least = min(f[0] for f in found)
    return [0, *min(f[1:] for f in found if f[0] <= least + 1e-9)[1]]


def test_levels_match_all_splits():
    rng = random.Random(1)
    series = [[5], [0, 0, 0], [9, 9, 900, 900, 900, 9], [0, 5, 0, 5, 0, 5], [1, 10, 100, 1000, 10000]]
    series += [[rng.choice([0, 3, 40, 500, 500, 6000]) for _ in range(rng.randrange(1, 10))] for _ in range(60)]
    for counts in series:
        assert level_starts(np.array(counts)) == cheapest_split(counts), counts


def test_levels_of_checks(spark):
    runs = [("t", "a", i, n) for i, n in enumerate([10, 12, 11, 900, 950])] + [("t", "a", 4, 7), ("t", "b", 3, 5)]
    got = sorted(map(tuple, failure_levels(spark.createDataFrame(runs, "table_name string, check_id string, run_ms long, n_failed long")).collect()))
    assert got == [("t", "a", 0, 2, 3, 11.0, None), ("t", "a", 3, 4, 2, 925.0, 914.0), ("t", "b", 3, 3, 1, 5.0, None)]


@pytest.mark.parametrize("n", [10, 40_000])
def test_shared_rows_are_estimated_within_five_percent(spark, n):
    month = 31 * 86_400_000
    results = spark.createDataFrame([(0, 0), (1, n // 2)], "at long, start long").selectExpr(
        "'t' as table_name", f"at * {month} as run_ms", f"transform(sequence(start, start + {n - 1}), x -> cast(x as string)) as keys"
    )
    empty = results.selectExpr("'none' as table_name", "run_ms", "cast(array() as array<string>) as keys")
    got = {(r.table_name, r.first_month.month, r.second_month.month): (r.est_either, r.est_both)
           for r in shared_failing_rows(monthly_sketches(results.union(empty).repartition(3))).collect()}
    want = {(1, 1): (n, n), (2, 2): (n, n), (1, 2): (1.5 * n, n / 2)}
    for months, (either, both) in want.items():
        assert got["t", *months] == pytest.approx((either, both), abs=0.05 * either if n > 10 else 1e-6)
        assert got["none", *months] == (0, 0)
