"""Kinds and breakdown of failures, drift of formats, and live disagreements, against plain Python."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from cellvet.operators.breakdown import failure_breakdown
from cellvet.operators.current import row_values
from cellvet.operators.drift import format_drift
from cellvet.operators.kinds import failure_kinds
from cellvet.plans.campaign import Check
from cellvet.sources.cells import CELL_SCHEMA
from cellvet.streaming.site_disagreements import current_disagreements, start_site_disagreements

NO_SITE = "999999999999999"
CHECKS = [
    Check("d:Phone", "1", "regex", "[0-9]{10}", (), None),
    Check("d:Name", "1", "regex", "[A-Z][a-z]+", (), None),  # shares its id
    Check("d:Name", "2", "regex", "[a-z]*", (), None),
]


def cells_of(spark, rows):
    """``row_key, field, value, ts`` as cells of the family ``d``."""
    return spark.createDataFrame([order_cell(*r) for r in rows], CELL_SCHEMA)


def order_cell(key, qualifier, value, ts):
    cell = {"row_key": key, "family": "d", "qualifier": qualifier, "value": value.encode() if isinstance(value, str) else value, "ts": ts}
    return tuple(cell[name] for name in CELL_SCHEMA.fieldNames())


def made_up_values(seed, n):
    """Invented names and phones, many of them malformed."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        phone = rng.choice(["0123456789", "01 23 45 67 89", "+33 1 23 45 67", "n/a", "", "12", "é😀é😀", "01-23-45-67", "0123"])
        name = rng.choice(["Ada", "ADA", "ada", "Ada-Lou", "A.", "M. Ada", "Ada 2", "Ada  Lou", "Ada/Lou/Eve", "O'Ada"])
        if rng.random() < 0.9:
            rows.append((f"k{i:03}", "Phone", phone, 5))
        if rng.random() < 0.9:
            rows.append((f"k{i:03}", "Name", name + rng.choice(["", "", "x", "-B", " (old)"]), 5))
        rows.append((f"k{i:03}", "Other", "x", rng.randrange(10**12)))
    return rows


def pieces(value):
    shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))
    return frozenset(shape[i : i + 3] for i in range(len(shape) - 2)) or frozenset([shape])


@pytest.mark.parametrize("seed", [1, 2])
def test_kinds_cover_all_failing_values(spark, seed):
    rows = made_up_values(seed, 150)
    current = row_values(cells_of(spark, rows), ["d:Phone", "d:Name"])
    got = failure_kinds(current.df, CHECKS, current.value_of).collect()
    held = defaultdict(lambda: defaultdict(set))
    for key, field, value, _ in rows:
        for c in CHECKS:
            if c.field == f"d:{field}" and not re.fullmatch(c.regex, value):
                held[c.check_id][value].add(key)
    like = lambda a, b: 2 * len(pieces(a) & pieces(b)) >= len(pieces(a) | pieces(b))
    examples = defaultdict(list)
    for r in got:
        values = held[r.check_id]
        assert r.row_key == min(values[r.example])
        assert r.n_alike == len(set().union(*(keys for v, keys in values.items() if like(v, r.example))))
        examples[r.check_id].append(r.example)
    assert set(examples) == set(held) and len(got) > 6
    for check_id, found in examples.items():
        assert all(a is b or not like(a, b) for a in found for b in found)
        assert all(any(like(v, e) for e in found) for v in held[check_id])


def test_no_failures_have_no_kinds(spark):
    current = row_values(cells_of(spark, [("a", "Phone", "0123456789", 1)]), ["d:Phone"])
    assert failure_kinds(current.df, CHECKS[:1], current.value_of).count() == 0


def test_breakdown_counts_each_group(spark):
    rows = made_up_values(3, 80)
    current = row_values(cells_of(spark, rows), ["d:Phone", "d:Name"], with_changed_ms=True)
    system = current.value_of("d:Phone")  # any field will do as a group
    got = failure_breakdown(current.df, CHECKS, current.value_of, system, current.df["changed_ms"]).collect()
    values, changed = defaultdict(dict), Counter()
    for key, field, value, ts in rows:
        values[key][f"d:{field}"] = value
        changed[key] = max(changed[key], ts)
    n, failed = Counter(), Counter()
    for key, row in values.items():
        month = datetime.fromtimestamp(changed[key] / 1000, timezone.utc).date().replace(day=1)
        bad = {c.check_id for c in CHECKS if c.field not in row or not re.fullmatch(c.regex, row[c.field])}
        phone = row.get("d:Phone")
        for group in (("system_month", phone, month), ("system", phone, None), ("month", None, month), ("all", None, None)):
            for check_id in "12":
                n[check_id, *group] += 1
                failed[check_id, *group] += check_id in bad
    assert {(r.check_id, r.grain, r.system, r.month): (r.n_rows, r.n_failed, r.share) for r in got} == {
        k: (n[k], failed[k], failed[k] / n[k]) for k in n
    }
    assert len(got) == len(n)


def test_drift_compares_formats_before_and_after(spark):
    rows = [
        ("a", "Code", "AB12", 1), ("b", "Code", "CDE34", 2), ("b", "Code", "CDE34", 2), ("c", "Code", "x-1", 3),
        ("a", "Code", "x-9", 10), ("b", "Code", "Ab", 11), ("c", "Code", "AZ99", 12),
        ("a", "New", "1", 10), ("a", "Old", b"\xff", 1), ("a", "Same", "a", 1), ("a", "Same", "b", 10),
    ]
    cells = cells_of(spark, rows).selectExpr("'site' AS source", "*")
    got = {r.field: tuple(r)[2:] for r in format_drift(cells, 10).collect()}
    assert got.pop("d:Code") == (3, 3, pytest.approx(1 / 3), "Aa")
    assert got == {"d:New": (0, 1, None, None), "d:Old": (1, 0, None, None), "d:Same": (1, 1, 0.0, None)}


def test_live_disagreements_survive_a_restart_and_any_order(spark, scratch_dir):
    rng = random.Random(4)
    stamp = lambda: rng.randrange(1, 40)
    systems = ["LYRA", "ORION", "", b"\xff"]
    contacts = [(f"c{rng.randrange(25)}", "IdSite", rng.choice(["s1", "s2", "s3", "gone", NO_SITE]), stamp()) for _ in range(80)]
    contacts += [(f"c{rng.randrange(25)}", "tGerance", rng.choice(systems), stamp()) for _ in range(80)]
    sites = [(rng.choice(["s1", "s2", "s3", "s4", NO_SITE]), "tGerance", rng.choice(systems), stamp()) for _ in range(20)]
    contacts += contacts[:9]  # repeated cells
    folders = {name: os.path.join(scratch_dir, name) for name in ("contacts", "sites")}

    def run():
        args = [*folders.values(), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"]
        start_site_disagreements(spark, *args, placeholder=NO_SITE, files_per_batch=1).awaitTermination()
        return {tuple(r) for r in current_disagreements(spark, f"{scratch_dir}/out").collect()}

    def expected(contacts, sites):
        newest = {}
        for kind, rows in (("contact", contacts), ("site", sites)):
            for key, field, value, ts in rows:
                version = (ts, value.encode() if isinstance(value, str) else value)
                newest[kind, key, field] = max(newest.get((kind, key, field), version), version)
        want = set()
        for (kind, key, field), (since, site) in newest.items():
            own, its = newest.get(("contact", key, "tGerance")), newest.get(("site", site.decode(errors="replace"), "tGerance"))
            if kind == "contact" and field == "IdSite" and site != NO_SITE.encode() and own and its and own[1] != its[1]:
                texts = [v[1].decode(errors="replace") for v in (own, its)]
                want.add((key, site.decode(), *texts, max(since, own[0], its[0])))
        return want

    for part in range(2):  # the second call goes on where the first stopped
        for name, rows in (("contacts", contacts), ("sites", sites)):
            half = rows[: len(rows) // 2] if part == 0 else rows[len(rows) // 2 :]
            cells_of(spark, half).repartition(2).write.mode("append").parquet(folders[name])
        cut = lambda rows: rows[: len(rows) // 2] if part == 0 else rows
        want = expected(cut(contacts), cut(sites))
        assert want and run() == want
