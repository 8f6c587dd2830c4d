"""Verdict semantics on a small wide table with edge cases (absent, empty, newline, case)."""

import pytest
from pyspark.sql import functions as F

from cellvet.operators.audit import wide_failures, wide_verdicts
from cellvet.operators.summary import failure_summary
from cellvet.plans.campaign import Campaign, CampaignError, Check

ROWS = [
    ("r1", "123", "A", None),
    ("r2", "123", "B", None),
    ("r3", "12x", "A", None),
    ("r4", None, "A", None),
    ("r5", "", "A", None),
    ("r6", "123\n", "A", None),
    ("r7", "123", None, "N"),
    ("r8", "123", "a", None),
    ("r9", "1234", None, None),
]


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame(ROWS, "k string, code string, kind string, zone string")


def summary(wide, checks):
    camp = Campaign("t", "table", "edge", tuple(checks))
    rows = failure_summary(wide_failures(wide, camp, key="k")).collect()
    return {r.check_id: (r.n_failed, r.failed_keys) for r in rows}


def test_whole_value_match_and_absent(wide):
    got = summary(wide, [Check("code", "fmt", "regex", "[0-9]{3}"), Check("code", "any", "regex", ".*")])
    assert got["fmt"] == (5, ["r3", "r4", "r5", "r6", "r9"])
    # '.' excludes the line feed and an absent field fails even '.*'
    assert got["any"] == (2, ["r4", "r6"])


def test_regex_where_is_a_conjunction(wide):
    cond = Check("code", "cond", "regexWhere", "[0-9]{3}", (("kind", "A"), ("zone", "N")))
    never = Check("code", "never", "regexWhere", ".*", ())
    got = summary(wide, [cond, never])
    assert got["cond"] == (7, ["r2", "r3", "r4", "r5", "r6", "r8", "r9"])
    assert got["never"][0] == 9


def test_same_id_merges(wide):
    got = summary(wide, [Check("code", "dup", "regex", "[0-9]{3}"), Check("kind", "dup", "regex", "[A-Z]")])
    assert got["dup"] == (8, ["r3", "r4", "r5", "r6", "r7", "r8", "r9", "r9"])


def test_optional_and_scoped_readings(wide):
    camp = Campaign("t", "table", "edge", (Check("code", "opt", "regex", "[0-9]{3}", (), False),))
    from cellvet.operators.current import wide_value_accessor
    from cellvet.operators.verdicts import failures

    fails = failures(wide, camp.checks, wide_value_accessor(wide), key=F.col("k"), optional=True)
    assert sorted(r.row_key for r in fails.collect()) == ["r3", "r5", "r6", "r9"]
    scoped = failures(
        wide,
        (Check("code", "scoped", "regexWhere", "[0-9]{3}", (("kind", "A"), ("zone", "N"))),),
        wide_value_accessor(wide),
        key=F.col("k"),
        scoped=True,
    )
    assert sorted(r.row_key for r in scoped.collect()) == ["r3", "r4", "r5", "r6"]


def test_verdicts_are_rows_times_checks_and_never_null(wide):
    camp = Campaign("t", "table", "edge", (Check("code", "a", "regex", "1.*"), Check("zone", "b", "regex", "N")))
    v = wide_verdicts(wide, camp, key="k")
    assert v.count() == len(ROWS) * 2
    assert v.where(F.col("passed").isNull()).count() == 0


def test_missing_column_is_absent(wide):
    got = summary(wide, [Check("nosuch", "m", "regex", ".*")])
    assert got["m"][0] == len(ROWS)


def test_field_names_are_case_sensitive(wide):
    got = summary(wide, [Check("CODE", "c", "regex", ".*")])
    assert got["c"][0] == len(ROWS)


def test_invalid_pattern_is_rejected_before_scan(spark):
    from cellvet.operators.audit import validate_patterns

    with pytest.raises(CampaignError):
        validate_patterns(spark, [Check("code", "x", "regex", "[0-9]{5")])
    with pytest.raises(CampaignError):
        validate_patterns(spark, [Check("code", "x", "regex", "a)|(b")])
    validate_patterns(spark, [Check("code", "x", "regex", '"(?!A supprimer"|A qualifier").*"')])


def test_plan_has_no_python_and_one_shuffle_for_wide_input(wide):
    camp = Campaign("t", "table", "edge", (Check("code", "fmt", "regex", "[0-9]{3}"),))
    plan = wide_failures(wide, camp, key="k")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_where_pair_without_value_never_holds(wide):
    cond = Check("code", "w", "regexWhere", ".*", (("zone", None),))
    got = summary(wide, [cond])
    assert got["w"][0] == len(ROWS)


def test_null_key_stops_the_audit(spark):
    wide = spark.createDataFrame([("k1", "1"), (None, "x")], "k string, code string")
    camp = Campaign("t", "table", "edge", (Check("code", "fmt", "regex", "[0-9]"),))
    with pytest.raises(Exception, match="null row key"):
        failure_summary(wide_failures(wide, camp, key="k")).collect()
    # composite keys are encoded so that they cannot collide
    wide2 = spark.createDataFrame([("a", "b,c", "x"), ("a,b", "c", "x")], "k1 string, k2 string, code string")
    got = {r.check_id: r.failed_keys for r in failure_summary(wide_failures(wide2, camp, key=["k1", "k2"])).collect()}
    assert len(set(got["fmt"])) == 2
