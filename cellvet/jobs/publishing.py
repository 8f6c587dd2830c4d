"""Publish the register tables that pass their audits."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.jobs.audits import save_and_report
from cellvet.operators.audit import audit_many
from cellvet.operators.current import cells_to_records
from cellvet.operators.folders import write_attempt
from cellvet.plans.campaign import load_campaigns
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog


def publish_checked_tables(
    spark: SparkSession, data_dir: str, publish_dir: str | None = None, results_dir: str | None = None, allowed: float = 0.65
) -> DataFrame:
    """Audit each table with all its campaigns and publish those fit for use: ``table_name, status, n_rows, blocking``.

    A check that more than the share ``allowed`` of the rows fail blocks its table. A table without such checks is
    written to ``publish_dir``, one record of current values per row key; readers take the last finished version
    (:func:`cellvet.operators.folders.latest_attempts`), so a held table keeps its earlier one. All audits are saved
    under ``results_dir``. Both folders are new ones in the shared folder by default.
    """
    publish_dir = publish_dir or scratch_path(spark, "published")
    results_dir = results_dir or scratch_path(spark, "audits")
    run_ms = time.time_ns() // 1_000_000
    cat = default_catalog(data_dir)
    campaigns = load_campaigns(cat.docs(spark))[0]
    outcomes = []
    for table, export in sorted(cat.tables.items()):
        cells = cat.cells_for(spark, table)
        camps = [c for c in campaigns if c.table == table]
        fails = audit_many(cells, camps).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for camp in camps:
                save_and_report(fails.where(F.col("campaign") == camp.path), camp, results_dir, run_ms)
            n_rows = cells.select("row_key").distinct().count()
            failing = fails.groupBy("campaign", "check_id").agg(F.count_distinct("row_key").alias("n"))
            blocking = sorted(f"{r.campaign}#{r.check_id}" for r in failing.where(F.col("n") > allowed * n_rows).collect())
        finally:
            fails.unpersist()
        if not blocking:
            write_attempt(cells_to_records(cells), publish_dir, export)
        outcomes.append((table, "held" if blocking else "published", n_rows, blocking))
    return spark.createDataFrame(outcomes, "table_name string, status string, n_rows bigint, blocking array<string>")
