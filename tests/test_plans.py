"""Physical plans: no Python in audits, pruned scans, pre-shuffle limits, two shuffles."""

import copy
import os

from cellvet.jobs import audits
from cellvet.operators.audit import audit_failures, layout_failures
from cellvet.operators.summary import failure_report, failure_summary
from cellvet.plans.campaign import Campaign, Check
from cellvet.sources.cells import read_cells, scan_location

SITE = Campaign(
    "site", "HBase", "crm:Site", (Check("d:Siret", "1", "regex", "[0-9]{14}"), Check("d:tGerance", "2", "regex", "ORION|LYRA"))
)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_audit_plan(spark, sf_small):
    cells = read_cells(spark, os.path.join(sf_small, "site_cells.parquet"))
    plan = plan_of(failure_summary(audit_failures(cells, SITE)))
    assert "Python" not in plan and "BatchEvalPython" not in plan
    # one shuffle by row key (current values), one by check id (summary)
    assert plan.count("Exchange hashpartitioning") == 2 or plan.count("ShuffleQueryStage") == 2


def test_wide_scan_is_pruned(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    path = os.path.join(scratch_dir, "customer_wide.parquet")
    customers = spark.read.parquet(os.path.join(sf_small, "customer.parquet"))
    customers.withColumn("c_comment", F.lit("unused")).withColumn("c_address", F.lit("x")).write.parquet(path)
    camp_dict = copy.deepcopy(audits.CUSTOMER_CAMPAIGN)
    camp_dict["location"]["path"] = path
    df, layout, keys = scan_location(spark, camp_dict["location"])
    camp = Campaign.from_dict(camp_dict)
    fails = layout_failures(df, camp, layout, keys[0])
    plan = fails._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "c_comment" not in read and "c_address" not in read
    assert "c_name" in read and "c_custkey" in read
    assert "Exchange" not in plan


def test_report_limits_before_shuffle(spark, sf_small):
    cells = read_cells(spark, os.path.join(sf_small, "site_cells.parquet"))
    rep = failure_report(audit_failures(cells, SITE), k=10)
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
