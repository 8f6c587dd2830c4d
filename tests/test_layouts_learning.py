"""Layouts agree; draft rules accept what they claim; customer and link audits."""

import os

from pyspark.sql import functions as F

from cellvet.jobs import audits
from cellvet.operators.audit import audit_failures, layout_failures
from cellvet.operators.current import cells_to_records, cells_to_wide
from cellvet.operators.summary import failure_summary
from cellvet.operators.suggest import forecast_failures, rule_accepts, shape_pattern, suggest_rules
from cellvet.plans.campaign import Campaign, Check
from cellvet.sources.cells import read_cells

USER_RULES = Campaign(
    "user",
    "HBase",
    "crm:User",
    (
        Check("d:PhoneNumeber", "1", "regex", ".*"),
        Check("d:PhoneNumeber", "2", "regexWhere", "0[67][0-9]{8}", (("d:tGerance", "Lyrá"),)),
        Check("d:PhoneNumber", "3", "regex", "0[67][0-9]{8}"),
        Check("d:tGerance", "4", "regex", "Lyra|Orion"),
        Check("d:tGerance", "4", "regex", "\\S+"),
    ),
)


def test_three_layouts_agree(spark, sf_small):
    cells = read_cells(spark, os.path.join(sf_small, "user_cells.parquet"))
    fields = sorted(r.f for r in cells.select(F.concat_ws(":", "family", "qualifier").alias("f")).distinct().collect())
    wide = cells_to_wide(cells, {f: f for f in fields})
    records = cells_to_records(cells)

    def summary(fails):
        return sorted((r.check_id, r.n_failed, tuple(r.failed_keys)) for r in failure_summary(fails).collect())

    a = summary(audit_failures(cells, USER_RULES))
    b = summary(layout_failures(wide, USER_RULES, "wide", "row_key"))
    c = summary(layout_failures(records, USER_RULES, "records", "row_key"))
    assert a == b == c
    # repartitioning the input changes nothing
    assert summary(audit_failures(cells.repartition(13), USER_RULES)) == a


def test_customer_counts(spark, sf_small):
    got = {r.check_id: r.n_failed for r in audits.customer_format_audit(spark, sf_small).collect()}
    assert got == {"balance_unsigned": 11, "nation_in_segment": 125, "segment_domain": 63}


def test_shape_patterns():
    assert shape_pattern("99999") == "[0-9]{5}"
    assert shape_pattern("Aa-9") == "[A-Z][a-z]\\-[0-9]"
    assert shape_pattern("Aa", collapsed=True) == "[A-Z]+[a-z]+"


def test_draft_rules_accept_their_share(spark):
    values = ["12345"] * 60 + ["2A123"] * 30 + ["ABC"] * 5 + ["x y"] * 5
    cur = spark.createDataFrame([("s", str(i), "d:cp", v) for i, v in enumerate(values)], "source string, row_key string, field string, value string")
    rules = suggest_rules(cur, coverage=0.9, max_alternatives=3)
    (r,) = rules.collect()
    assert r.pattern == "[0-9]{5}|[0-9][A-Z][0-9]{3}" and r.level == 1
    (acc,) = rule_accepts(cur, rules).collect()
    assert abs(acc.accepted - 0.9) < 1e-9 and abs(r.coverage - 0.9) < 1e-9


def test_forecast_is_linear_on_a_line(spark):
    obs = spark.createDataFrame(
        [("t", "1", d * 86_400_000, 10 + 2 * d) for d in range(5)], "table_name string, check_id string, run_ms bigint, n_failed bigint"
    )
    (r,) = forecast_failures(obs).collect()
    assert r.method == "linear" and abs(r.forecast_n_failed - 20.0) < 1e-6 and r.next_run_ms == 5 * 86_400_000


def test_anomaly_scores_work_out_current_values_once(spark):
    from cellvet.operators.suggest import anomaly_scores

    rows = [("s", f"r{i}", "d:Code", "A1" if i else "long one") for i in range(9)]
    scores = anomaly_scores(spark.createDataFrame(rows, "source string, row_key string, field string, value string"))
    assert scores.inputFiles() and all("/anomalies-" in path for path in scores.inputFiles())
    best = scores.orderBy("score", ascending=False).first()
    assert (best.row_key, round(best.length_z, 6)) == ("r0", 2.828427)
