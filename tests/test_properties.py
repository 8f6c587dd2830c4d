"""Property tests: random tables and rules against a plain-Python evaluation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellvet.operators.audit import wide_failures, wide_verdicts
from cellvet.operators.summary import failure_report, failure_summary
from cellvet.plans.campaign import Campaign, Check
from test_bruteforce import java_like

VALUES = st.one_of(st.none(), st.sampled_from(["", "1", "12", "123", "12x", "abc", "ABC", " a", "a\n", "é1", "x\r"]))
PATTERNS = st.sampled_from(["[0-9]+", ".*", "[a-z]{3}", "\\S+", "(?!1).+", "1|12|123", "[A-Za-z ]*", "é[0-9]"])
FIELDS = ["a", "b", "c"]


@st.composite
def tables(draw):
    n = draw(st.integers(min_value=0, max_value=12))
    return [(f"k{i:02d}", draw(VALUES), draw(VALUES), draw(VALUES)) for i in range(n)]


@st.composite
def rule_sets(draw):
    checks = []
    for i in range(draw(st.integers(min_value=1, max_value=4))):
        field = draw(st.sampled_from(FIELDS + ["missing"]))
        cid = draw(st.sampled_from(["1", "2", "3"]))
        pattern = draw(PATTERNS)
        if draw(st.booleans()):
            where = tuple((draw(st.sampled_from(FIELDS)), draw(st.sampled_from(["1", "abc", ""]))) for _ in range(draw(st.integers(0, 2))))
            checks.append(Check(field, cid, "regexWhere", pattern, where))
        else:
            checks.append(Check(field, cid, "regex", pattern))
    return checks


def expected(rows, checks):
    fails = {}
    for k, *vals in rows:
        row = dict(zip(FIELDS, vals))
        for c in checks:
            v = row.get(c.field)
            ok = v is not None and java_like(c.regex).fullmatch(v) is not None
            if c.kind == "regexWhere":
                ok = ok and any(row.get(f) == val for f, val in c.where)
            if not ok:
                fails.setdefault(c.check_id, []).append(k)
    return {cid: (len(ks), sorted(ks)) for cid, ks in fails.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables(), checks=rule_sets())
def test_random_tables_and_rules(spark, rows, checks):
    wide = spark.createDataFrame(rows, "row_key string, a string, b string, c string")
    camp = Campaign("random", "table", "t", tuple(checks))
    fails = wide_failures(wide, camp)
    summary = {r.check_id: (r.n_failed, r.failed_keys) for r in failure_summary(fails).collect()}
    assert summary == expected(rows, checks)
    for cid, (n, keys) in summary.items():
        assert n == len(keys)
    for r in failure_report(fails, k=3).collect():
        assert r.sample_keys == summary[r.check_id][1][:3] and r.n_failed == summary[r.check_id][0]
    v = wide_verdicts(wide, camp)
    assert v.count() == len(rows) * len(checks)
    assert v.where(F.col("passed").isNull()).count() == 0


CELL_VALUES = st.sampled_from([b"1", b"12", b"123", b"", b"abc", b"a\xff", b"\xe9t\xe9", b"x\n"])


@st.composite
def cell_sets(draw):
    # made-up cells: few keys and fields so that versions, same-ts ties and repeats are common
    n = draw(st.integers(min_value=0, max_value=20))
    rows = [
        (
            draw(st.sampled_from(["r1", "r2", "r10", "r3"])),
            draw(st.sampled_from(["d", "l"])),
            draw(st.sampled_from(["a", "b"])),
            draw(CELL_VALUES),
            draw(st.integers(min_value=1, max_value=4)),
        )
        for _ in range(n)
    ]
    return rows + rows[: draw(st.integers(min_value=0, max_value=3))]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=cell_sets(), checks=rule_sets())
def test_random_cells(spark, cells, checks):
    from cellvet.operators.audit import audit_failures
    from cellvet.operators.current import current_cells
    from cellvet.sources.cells import CELL_SCHEMA

    df = spark.createDataFrame([(k, f, q, bytearray(v), t) for k, f, q, v, t in cells], CELL_SCHEMA)
    best = {}
    for k, f, q, v, t in cells:
        key = (k, f"{f}:{q}")
        if key not in best or (t, v) > best[key]:
            best[key] = (t, v)
    want = {key: (v.decode("utf-8", "replace"), t) for key, (t, v) in best.items()}
    got = {(r.row_key, r.field): (r.value, r.ts) for r in current_cells(df).collect()}
    assert got == want
    # the same rules on cells, with fields named family:qualifier
    renamed = [Check("d:" + c.field, c.check_id, c.kind, c.regex, tuple(("d:" + f, v) for f, v in c.where)) for c in checks]
    camp = Campaign("random", "HBase", "t", tuple(renamed))
    keys = sorted({k for k, *_ in cells})
    rows = [(k, *[want.get((k, "d:" + f), (None,))[0] for f in FIELDS]) for k in keys]
    summary = {r.check_id: (r.n_failed, r.failed_keys) for r in failure_summary(audit_failures(df, camp)).collect()}
    assert summary == expected(rows, checks)
