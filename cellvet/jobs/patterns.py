"""Jobs that look for patterns behind failures: conditions, common causes, dependencies, changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.jobs.audits import CONTACT_NAMES, SITE_FORMAT, campaign_and_cells
from cellvet.jobs.cells import all_sources
from cellvet.operators import history, kinds, levels
from cellvet.operators.audit import cell_rows
from cellvet.operators.breakdown import failure_breakdown
from cellvet.operators.current import row_values
from cellvet.operators.conditions import condition_counts, joint_failures
from cellvet.operators.dependencies import field_dependencies
from cellvet.operators.drift import format_drift
from cellvet.plans.campaign import load_campaigns
from cellvet.plans.checks import fields_of
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog

SITES = "crm:Site"


def where_condition_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions under which a contact rule holds, as draft where pairs for cross-field rules.

    ``proposed`` marks those under which 99 percent of the contacts meet the rule, more than of all contacts.
    """
    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    better = (F.col("met_share") >= 0.99) & (F.col("met_share") > F.col("base_share"))
    return condition_counts(cells, camp.checks).withColumn("proposed", better)


def checks_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of checks of all site campaigns, how many sites fail one, the other and both."""
    cat = default_catalog(data_dir)
    camps = [c for c in load_campaigns(cat.docs(spark))[0] if c.table == SITES]
    return joint_failures(cat.cells_for(spark, SITES), camps)


def contact_field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contact fields, alone or in pairs, determine another one, and how many contacts break it."""
    return field_dependencies(default_catalog(data_dir).cells(spark, "contact_cells"))


def failure_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the usual failure count of each check moved to another level, from the saved results."""
    results = default_catalog(data_dir).cells(spark, "result_cells")
    return levels.failure_levels(history.observations(history.parse_results(results, with_keys=False)))


def monthly_failing_rows(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated distinct failing rows per table and month, and how many any two months share.

    The summary of each table and month is saved under ``summary_dir`` (by default a new folder in the shared
    one); :func:`cellvet.operators.levels.shared_failing_rows` compares saved months without the results.
    """
    folder = summary_dir or scratch_path(spark, "failing-rows-by-month")
    parsed = history.parse_results(default_catalog(data_dir).cells(spark, "result_cells"))
    levels.monthly_sketches(parsed).write.parquet(folder)
    return levels.shared_failing_rows(spark.read.parquet(folder))


def contact_failure_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example of each kind of failing contact value, and how many contacts have one like it."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    rows = cell_rows(cells, camp)
    return kinds.failure_kinds(rows.df, camp.checks, rows.value_of)


def site_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site format failures by managing system and month of last change, with subtotals."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    rows = row_values(cells, [*fields_of(camp.checks), "d:tGerance"], with_changed_ms=True)
    return failure_breakdown(rows.df, camp.checks, rows.value_of, rows.value_of("d:tGerance"), F.col("changed_ms"))


def field_format_drift(spark: SparkSession, data_dir: str, since_ms: int = 1780000000000) -> DataFrame:
    """How far the formats written since ``since_ms`` differ from earlier ones, for every field of every table."""
    return format_drift(all_sources(spark, data_dir), since_ms)
