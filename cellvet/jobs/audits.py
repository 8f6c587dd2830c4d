"""Audit jobs over the customer register exports in one folder.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the cell exports (``site_cells``,
``contact_cells``, ``user_cells``, ``result_cells``) and the campaign documents
(``campaign_docs``), as Parquet. Campaigns are named by their document path.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellvet.functions.regex import anchored
from cellvet.functions.text import field_name
from cellvet.operators import history as H
from cellvet.operators.audit import (
    audit_failures,
    audit_many,
    audit_verdicts,
    cell_rows,
    layout_failures,
    validate_patterns,
    wide_failures,
)
from cellvet.operators.cell_store import CellStore
from cellvet.operators.current import cells_to_wide
from cellvet.operators.episodes import failure_episodes
from cellvet.operators.repairs import repair_cells
from cellvet.operators.folders import write_attempt
from cellvet.operators.sinks import save_failures, save_results
from cellvet.plans.checks import check_column
from cellvet.session import ensure_checkpoint_dir, scratch_path
from cellvet.operators.summary import (
    failure_counts,
    failure_report,
    failure_summary,
    print_report,
    report_lines,
    summary_cells,
)
from cellvet.plans.campaign import Campaign, load_campaign, load_campaigns
from cellvet.sources.cells import Catalog, default_catalog, scan_location

# Campaign documents used by the standard audits of the customer register.
SITE_FORMAT = "/campaigns/site/edq_site_format.json"
SITE_ACTIVITY = "/campaigns/site/edq_site_activity"
SITE_ADDRESS = "/campaigns/site/edq_site_address.json"
CONTACT_NAMES = "/campaigns/contact/edq_contact_names.json"
USER_PHONE = "/campaigns/user/edq_user_phone.json"


def campaign_and_cells(
    spark: SparkSession, data_dir: str, path: str, campaign_tree: str | None = None
) -> tuple[Campaign, DataFrame, Catalog]:
    """Load (and validate) a campaign, then open the cell export of its location."""
    cat = default_catalog(data_dir, campaign_tree)
    camp = load_campaign(cat.docs(spark), path)
    return camp, cat.cells_for(spark, camp.table), cat


def audit_summary(spark: SparkSession, data_dir: str, path: str, results_dir: str | None = None, **opts) -> DataFrame:
    """``check_id, n_failed, failed_keys`` of one campaign over its table.

    The run is saved under ``results_dir`` (by default a new folder in the shared one) and its report printed,
    see :func:`save_and_report`.
    """
    camp, cells, _ = campaign_and_cells(spark, data_dir, path)
    return saved_summary(spark, audit_failures(cells, camp, **opts), camp, results_dir)


def saved_summary(spark: SparkSession, fails: DataFrame, camp: Campaign, results_dir: str | None = None) -> DataFrame:
    """Save and report the failures of an audit as a run of this moment; its summary, read from the saved rows."""
    schema = "row_key string, field string, check_id string"
    fails = fails.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, _ = save_and_report(fails, camp, results_dir or scratch_path(spark, "audits"), time.time_ns() // 1_000_000)
    finally:
        fails.unpersist()
    return failure_summary(spark.read.schema(schema).parquet(rows)).select("check_id", "n_failed", "failed_keys")


def site_format_audit(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Sites against the site format campaign: per check, how many sites fail and which."""
    return audit_summary(spark, data_dir, SITE_FORMAT, results_dir)


def site_activity_audit(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Site activity flags, with the cross-field rule that an undeleted site must be active."""
    return audit_summary(spark, data_dir, SITE_ACTIVITY, results_dir)


def site_address_audit(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Site postal codes, towns and labels (too long or spanning lines)."""
    return audit_summary(spark, data_dir, SITE_ADDRESS, results_dir)


def contact_name_audit(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Contact surnames and phones against the contact campaign (document under a named root)."""
    return audit_summary(spark, data_dir, CONTACT_NAMES, results_dir)


def user_phone_audit(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """User phones and management codes; one rule is on a misspelt field, one id is used twice."""
    return audit_summary(spark, data_dir, USER_PHONE, results_dir)


def site_cell_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, results_dir: str | None = None,
    from_ms: int = 1780000000000,
) -> DataFrame:
    """Merge the site export into the store under ``store_dir`` and audit the sites from there.

    The store keeps what audits as of ``from_ms`` or later need. By default it and the results of the site
    format audit go to new folders in the shared one. Returns the cells of the store.
    """
    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    store = CellStore(spark, store_dir or scratch_path(spark, "site-cells"), from_ms)
    store.merge(cells)
    saved_summary(spark, audit_failures(store.cells(), camp), camp, results_dir)
    return store.cells()


def audit_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = 1775000000000) -> DataFrame:
    """Sites as they stood at ``as_of_ms``: only cell versions written up to then count."""
    return audit_summary(spark, data_dir, SITE_FORMAT, as_of_ms=as_of_ms)


def optional_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site format and activity campaigns where a field declared not mandatory may be absent."""
    camps = [campaign_and_cells(spark, data_dir, path)[0] for path in (SITE_FORMAT, SITE_ACTIVITY)]
    fails = audit_many(default_catalog(data_dir).cells_for(spark, camps[0].table), camps, optional=True)
    return failure_summary(fails, by=("campaign", "check_id"))


def scoped_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with cross-field checks read as scopes: rows outside the where pass."""
    return audit_summary(spark, data_dir, CONTACT_NAMES, scoped=True)


def verdict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every verdict of the contact campaign: one pass or fail per contact and check."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    return audit_verdicts(cells, camp)


def user_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed verdicts per check id of the user campaign, without collecting keys."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, USER_PHONE)
    return failure_counts(audit_failures(cells, camp))


def failure_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failing check of the contact campaign: full count and the ten smallest failing keys."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    return failure_report(audit_failures(cells, camp), k=10)


def audit_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short report of the site format campaign: one line per failing check, also printed."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    ensure_checkpoint_dir(spark)
    report = failure_report(audit_failures(cells, camp), k=10).checkpoint()  # one row per check
    print_report(report)
    return report_lines(report)


def save_audit_results_cells(spark: SparkSession, data_dir: str, run_ms: int = 1782864000000) -> DataFrame:
    """One run of the contact campaign saved as result cells (one per failing check), read back.

    The cells go to a results folder under the shared folder, apart from the audited table;
    the run's own folder is replaced when the run is repeated.
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    cells_out = summary_cells(failure_summary(audit_failures(cells, camp)), camp.table, run_ms)
    path = save_results(cells_out, scratch_path(spark, "results"), camp.table, run_ms, camp.path)
    saved = spark.read.parquet(path)
    return saved.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"), "ts")


__all__ = [
    "audit_as_of",
    "audit_report_lines",
    "audit_summary",
    "contact_name_audit",
    "user_failure_counts",
    "failure_sample_report",
    "optional_field_audit",
    "print_report",
    "save_audit_results_cells",
    "scoped_check_audit",
    "site_activity_audit",
    "site_address_audit",
    "site_format_audit",
    "user_phone_audit",
    "verdict_table",
]


def check_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of the site format campaign, clean ones included: verdicts, failures, rate.

    One aggregation by row key, then one global aggregation of per-check counters.
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    rv = cell_rows(cells, camp)
    groups: dict[tuple[str, str], list] = {}
    for c in camp.checks:
        groups.setdefault((c.field, c.check_id), []).append(c)
    keys = sorted(groups)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, k in enumerate(keys):
        cs = groups[k]
        aggs.append(F.sum(sum((F.when(~check_column(c, rv.value_of), 1).otherwise(0) for c in cs), F.lit(0))).alias(f"f{i}"))
        aggs.append(F.sum(sum((F.when(rv.value_of(c.field).isNull(), 1).otherwise(0) for c in cs), F.lit(0))).alias(f"a{i}"))
    totals = rv.df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(k[0]).alias("field"),
                    F.lit(k[1]).alias("check_id"),
                    (F.col("n") * len(groups[k])).cast("bigint").alias("n_rows"),
                    F.col(f"a{i}").cast("bigint").alias("n_absent"),
                    F.col(f"f{i}").cast("bigint").alias("n_failed"),
                )
                for i, k in enumerate(keys)
            ]
        )
    )
    return totals.select(stacked).withColumn("pass_rate", F.lit(1.0) - F.col("n_failed") / F.col("n_rows"))


def anchoring_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values where whole-value and substring matching of a site rule disagree."""

    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    rv = cell_rows(cells, camp)
    items = []
    for c in camp.checks:
        if c.kind != "regex":
            continue
        v = rv.value_of(c.field)
        whole = v.rlike(anchored(c.regex))
        found = v.rlike(c.regex)
        items.append(
            F.when(
                v.isNotNull() & (whole != found),
                F.struct(
                    F.lit(c.check_id).alias("check_id"),
                    F.lit(c.field).alias("field"),
                    v.alias("value"),
                    whole.alias("whole"),
                    found.alias("found"),
                ),
            )
        )
    return rv.df.select("row_key", F.explode(F.array_compact(F.array(*items))).alias("d")).select(
        "d.check_id", "d.field", "row_key", "d.value", "d.whole", "d.found"
    )


def _failing_ids(camp: Campaign, value_of):

    return F.array_compact(F.array(*[F.when(~check_column(c, value_of), F.lit(c.check_id)) for c in camp.checks]))


def quarantine_failing_rows(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Every site as clean or quarantined, with its distinct failing check ids.

    The two kinds are written to tables of their own, ``status=clean`` and ``status=quarantine`` in a new attempt
    folder under ``results_dir``.
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    rv = cell_rows(cells, camp)
    failed = F.array_sort(F.array_distinct(_failing_ids(camp, rv.value_of)))
    rows = rv.df.select("row_key", failed.alias("failed_checks")).select(
        "row_key",
        F.when(F.size("failed_checks") == 0, "clean").otherwise("quarantine").alias("status"),
        "failed_checks",
    )
    folder = write_attempt(rows, results_dir or scratch_path(spark, "site-split"), "sites", partition_by=["status"])
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def row_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact failing any check: how many verdicts failed, which checks, absent fields."""

    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    rv = cell_rows(cells, camp)
    failed = F.array_sort(_failing_ids(camp, rv.value_of))
    absent = sum((F.when(rv.value_of(f).isNull(), 1).otherwise(0) for f in camp.checked_fields), F.lit(0))
    return (
        rv.df.select("row_key", failed.alias("failed_checks"), absent.cast("bigint").alias("n_absent"))
        .where(F.size("failed_checks") > 0)
        .select("row_key", F.size("failed_checks").cast("bigint").alias("n_failed"), "failed_checks", "n_absent")
    )


def failing_value_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per contact check, the five present values that fail most often."""

    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    rv = cell_rows(cells, camp)
    items = [
        F.when(
            ~check_column(c, rv.value_of) & rv.value_of(c.field).isNotNull(),
            F.struct(F.lit(c.check_id).alias("check_id"), rv.value_of(c.field).alias("value")),
        )
        for c in camp.checks
    ]
    fails = rv.df.select(F.explode(F.array_compact(F.array(*items))).alias("f")).select("f.check_id", "f.value")
    counts = fails.groupBy("check_id", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("check_id").orderBy(F.desc("n_rows"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("check_id", F.col("rank").cast("int").alias("rank"), "value", "n_rows")
    )


# Sample size that keeps a failure-rate estimate within 10 % relative (rate >= 0.01) or 0.001
# absolute (smaller rates) with probability 0.99: 2.576^2 * 0.99 / (0.1^2 * 0.01) ~ 65,700 rows.
SAMPLE_ROWS = 70_000


def sampled_failure_rates(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Failure rate of each site check estimated from a uniform sample of sites.

    The table's row count is estimated from the row-key column alone (HyperLogLog); sites are
    then drawn by a seeded hash of the row key *before* the reduction, so only the sampled
    sites' cells are shuffled and checked. All sites are used when there are few.
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    est_rows = cells.agg(F.approx_count_distinct("row_key", 0.02)).first()[0] or 0
    fraction = 1.0 if est_rows <= SAMPLE_ROWS else SAMPLE_ROWS / est_rows
    if fraction < 1.0:
        bucket = F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(1_000_000_007))
        cells = cells.where(bucket < F.lit(int(fraction * 1_000_000_007)))
    rv = cell_rows(cells, camp)
    ids = sorted({c.check_id for c in camp.checks})
    aggs = [F.count(F.lit(1)).alias("n_sampled")]
    for i, cid in enumerate(ids):
        cs = [c for c in camp.checks if c.check_id == cid]
        aggs.append(F.sum(sum((F.when(~check_column(c, rv.value_of), 1).otherwise(0) for c in cs), F.lit(0))).alias(f"f{i}"))
    totals = rv.df.agg(*aggs)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(cid).alias("check_id"), F.col(f"f{i}").alias("n_failed")) for i, cid in enumerate(ids)])
    )
    return totals.select("n_sampled", stacked).select(
        "check_id", (F.col("n_failed") / F.col("n_sampled")).alias("est_rate"), F.col("n_sampled").cast("bigint")
    )


def audit_against_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh site format audit against the last saved result of each check.

    Keys are compared row by row through a join (never as two in-memory lists): new keys fail
    now but were not listed, fixed keys were listed but pass now.
    """

    camp, cells, cat = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    fails = audit_failures(cells, camp)
    now_counts = failure_counts(fails).withColumnRenamed("n_failed", "n_now")
    saved = H.latest_results(
        H.parse_results(cat.cells(spark, "result_cells"), with_keys=False).where(F.col("table_name") == camp.table),
        by_count=False,
    )
    saved_counts = saved.select("check_id", F.col("n_failed").alias("n_saved"))
    now_keys = fails.select("check_id", "row_key").distinct().withColumn("now", F.lit(True))
    saved_keys = saved.select("check_id", F.explode("keys").alias("row_key")).distinct().withColumn("was", F.lit(True))
    diff = now_keys.join(saved_keys, ["check_id", "row_key"], "full_outer").where(
        F.col("now").isNull() | F.col("was").isNull()
    )
    lists = diff.groupBy("check_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("was").isNull(), F.col("row_key")))).alias("new_keys"),
        F.sort_array(F.collect_list(F.when(F.col("now").isNull(), F.col("row_key")))).alias("fixed_keys"),
    )
    empty = F.array().cast("array<string>")
    return (
        now_counts.join(saved_counts, "check_id", "full_outer")
        .join(lists, "check_id", "left")
        .select(
            "check_id",
            F.coalesce("n_now", F.lit(0)).cast("bigint").alias("n_now"),
            F.coalesce("n_saved", F.lit(0)).cast("bigint").alias("n_saved"),
            F.coalesce("new_keys", empty).alias("new_keys"),
            F.coalesce("fixed_keys", empty).alias("fixed_keys"),
        )
    )


def wide_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user campaign run on a wide table of current values (same result as on cells).

    The wide table has one column per field stored in the user export (the field names are
    the export's schema, a small set read from the data).
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, USER_PHONE)
    fields = sorted(r["f"] for r in cells.select(field_name().alias("f")).distinct().collect())
    wide = cells_to_wide(cells, {f: f for f in fields})
    return failure_summary(wide_failures(wide, camp)).select("check_id", "n_failed", "failed_keys")


# Expected-result SQL (DuckDB, over views named like the exports) for the site format audit: the
# newest version of each field, every distinct row key, whole-value matches of the four rules.
# Values that are not UTF-8 cannot match these ASCII patterns, so try(decode()) is exact here.
SITE_FORMAT_FAILURES_SQL = r"""
WITH cur AS (
  SELECT row_key, family || ':' || qualifier AS field, value FROM (
    SELECT row_key, family, qualifier, value,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM site_cells) WHERE rn = 1),
v AS (
  SELECT k.row_key,
         max(CASE WHEN c.field = 'd:Siret' THEN try(decode(c.value)) END) AS siret,
         max(CASE WHEN c.field = 'd:tGerance' THEN try(decode(c.value)) END) AS gerance,
         max(CASE WHEN c.field = 'd:tSupprime' THEN try(decode(c.value)) END) AS supprime,
         max(CASE WHEN c.field = 'd:IdSite' THEN try(decode(c.value)) END) AS idsite
  FROM (SELECT DISTINCT row_key FROM site_cells) k LEFT JOIN cur c ON c.row_key = k.row_key
  GROUP BY k.row_key),
f AS (
  SELECT row_key, '1' AS check_id FROM v WHERE NOT coalesce(regexp_full_match(siret, '[0-9]{14}'), false)
  UNION ALL SELECT row_key, '2' FROM v WHERE NOT coalesce(regexp_full_match(gerance, 'ORION|LYRA'), false)
  UNION ALL SELECT row_key, '3' FROM v WHERE NOT coalesce(regexp_full_match(supprime, 'true|false'), false)
  UNION ALL SELECT row_key, '4' FROM v WHERE NOT coalesce(regexp_full_match(idsite, '[0-9]{15}'), false))
"""

SITE_FORMAT_SUMMARY_SQL = SITE_FORMAT_FAILURES_SQL + r"""
SELECT check_id, count(*) AS n_failed, list(row_key ORDER BY row_key) AS failed_keys FROM f GROUP BY check_id
"""

SITE_FORMAT_COUNTS_SQL = SITE_FORMAT_FAILURES_SQL + r"""
SELECT check_id, count(*) AS n_failed FROM f GROUP BY check_id
"""

SITE_FORMAT_REPORT_LINES_SQL = SITE_FORMAT_FAILURES_SQL + r"""
SELECT check_id,
       'rule : ' || check_id || ' |||||| List(' || array_to_string(list(row_key ORDER BY row_key)[1:10], ', ')
       || ') number of row : ' || count(*) AS line
FROM f GROUP BY check_id
"""

# Expected-result SQL for the user campaign's failure counts. Java's '.' excludes the line
# terminators \n \r U+0085 U+2028 U+2029, spelt out as a class for DuckDB's regex dialect.
USER_FAILURE_COUNTS_SQL = r"""
WITH cur AS (
  SELECT row_key, family || ':' || qualifier AS field, decode(value) AS value FROM (
    SELECT row_key, family, qualifier, value,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
v AS (
  SELECT k.row_key,
         max(CASE WHEN c.field = 'd:PhoneNumeber' THEN c.value END) AS phone_misspelt,
         max(CASE WHEN c.field = 'd:PhoneNumber' THEN c.value END) AS phone,
         max(CASE WHEN c.field = 'd:tGerance' THEN c.value END) AS gerance
  FROM (SELECT DISTINCT row_key FROM user_cells) k LEFT JOIN cur c ON c.row_key = k.row_key
  GROUP BY k.row_key),
f AS (
  SELECT row_key, '1' AS check_id FROM v
   WHERE NOT coalesce(regexp_full_match(phone_misspelt, '[^\n\r\x{85}\x{2028}\x{2029}]*'), false)
  UNION ALL SELECT row_key, '2' FROM v
   WHERE NOT (coalesce(regexp_full_match(phone_misspelt, '0[67][0-9]{8}'), false)
              AND coalesce(gerance = 'Lyr' || chr(225), false))
  UNION ALL SELECT row_key, '3' FROM v WHERE NOT coalesce(regexp_full_match(phone, '0[67][0-9]{8}'), false)
  UNION ALL SELECT row_key, '4' FROM v WHERE NOT coalesce(regexp_full_match(gerance, 'Lyra|Orion'), false)
  UNION ALL SELECT row_key, '4' FROM v WHERE NOT coalesce(regexp_full_match(gerance, '\S+'), false))
SELECT check_id, count(*) AS n_failed FROM f GROUP BY check_id
"""


def save_and_report(fails: DataFrame, camp: Campaign, results_dir: str, run_ms: int, out=print) -> tuple[str, str]:
    """Save the failures of one audit and print its report; the folders of its failure rows and result cells.

    Everything goes apart from the audited table, and rerunning the run replaces it for readers:
    the failure rows partitioned by check id under ``<results_dir>/failures``, the summary as
    result cells (one per failing check) under ``<results_dir>/cells``, and the short report, one
    line per failing check, to ``out``. ``fails`` is read three times, so persist it.
    """
    root = results_dir.rstrip("/")
    rows = save_failures(fails, f"{root}/failures", camp.table, run_ms, camp.path)
    cells = summary_cells(failure_summary(fails), camp.table, run_ms)
    saved = save_results(cells, f"{root}/cells", camp.table, run_ms, camp.path)
    print_report(failure_report(fails, k=10), out=out)
    return rows, saved


def run_audit(
    spark: SparkSession,
    data_dir: str,
    campaign_path: str,
    results_dir: str,
    run_ms: int,
    out=print,
    campaign_tree: str | None = None,
) -> DataFrame:
    """Audit one campaign, save its results for run ``run_ms`` and print the report.

    The campaign is validated before any scan (an invalid one raises ``CampaignError``). The
    failures are computed once and kept (memory, then disk) for all outputs, see
    :func:`save_and_report`. Returns the saved result cells.
    """

    camp, cells, _ = campaign_and_cells(spark, data_dir, campaign_path, campaign_tree)
    fails = audit_failures(cells, camp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return spark.read.parquet(save_and_report(fails, camp, results_dir, run_ms, out)[1])
    finally:
        fails.unpersist()


@dataclass(frozen=True)
class Outcome:
    """How one campaign of a directory run ended.

    ``status`` is ``saved``, ``rejected`` (before any scan) or ``failed`` (while running), with the
    ``reasons`` of the last two; ``n_failed`` counts the failed verdicts of a saved audit.
    """

    campaign: str
    status: str
    reasons: list[str]
    n_failed: int | None = None


def run_campaign_directory(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    run_ms: int,
    out=print,
    campaign_tree: str | None = None,
    docs_name: str = "campaign_docs",
) -> list[Outcome]:
    """Run every sound campaign of every campaign folder; one failure never stops the others.

    Campaigns come from the folder tree ``campaign_tree``, else from the export ``docs_name``.
    Broken ones are rejected, with their problems printed, before anything is scanned. Campaigns on
    one table share a scan; should it fail, each of them runs alone, so that only the culprit fails.
    """

    cat = default_catalog(data_dir, campaign_tree)
    campaigns, rejected = load_campaigns(cat.docs(spark, docs_name))
    problems = rejected.groupBy("campaign").agg(F.array_sort(F.collect_set("problem")).alias("problems")).collect()
    outcomes = [Outcome(r["campaign"], "rejected", r["problems"]) for r in problems]
    by_table: dict[str, list[Campaign]] = {}
    for camp in campaigns:
        if cat.knows(camp.table):
            by_table.setdefault(camp.table, []).append(camp)
        else:
            outcomes.append(Outcome(camp.path, "failed", ["table"]))
    for o in outcomes:
        out(f"{o.status} {o.campaign}: {', '.join(o.reasons)}")

    def run_one(camp: Campaign, fails: DataFrame) -> Outcome:
        save_and_report(fails, camp, results_dir, run_ms, out)
        return Outcome(camp.path, "saved", [], fails.count())

    for table, camps in sorted(by_table.items()):
        try:
            shared = audit_many(cat.cells_for(spark, table), camps).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                done = [run_one(camp, shared.where(F.col("campaign") == camp.path)) for camp in camps]
            finally:
                shared.unpersist()
        except Exception as e:  # whatever stopped one campaign must not stop the others
            out(f"{table}: running each campaign alone after {type(e).__name__}")
            done = [_run_alone(spark, cat, camp, run_one, out) for camp in camps]
        outcomes += done
    return outcomes


def _run_alone(spark: SparkSession, cat: Catalog, camp: Campaign, run_one, out) -> Outcome:
    try:
        fails = audit_failures(cat.cells_for(spark, camp.table), camp).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return run_one(camp, fails)
        finally:
            fails.unpersist()
    except Exception as e:  # recorded as this campaign's outcome
        out(f"failed {camp.path}: {e}")
        return Outcome(camp.path, "failed", [type(e).__name__])


def audit_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    campaign_tree: str | None = None,
    results_dir: str | None = None,
    run_ms: int = 1782864000000,
) -> DataFrame:
    """Run a whole campaign tree and tell how each campaign ended: ``campaign, status, reasons, n_failed``.

    Without a tree, the next release of the campaigns (``campaign_release``) is run. Results go to
    ``results_dir``, or to a new folder under the shared one.
    """
    results = results_dir or scratch_path(spark, "results")
    outcomes = run_campaign_directory(
        spark, data_dir, results, run_ms, campaign_tree=campaign_tree, docs_name="campaign_release"
    )
    rows = [(o.campaign, o.status, o.reasons, o.n_failed) for o in outcomes]
    return spark.createDataFrame(rows, "campaign string, status string, reasons array<string>, n_failed bigint")


def site_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site began and stopped failing each check of the site format campaign."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    return failure_episodes(cells, camp)


def site_format_repairs(
    spark: SparkSession, data_dir: str, ts_ms: int = 1782864000000, dest: str | None = None
) -> DataFrame:
    """Corrected cells for site values that fail only through white space or letter case.

    They are written to the new folder ``dest`` (by default under the shared folder) in the form of
    a cell export, ready to load, with the replaced text beside them; returned with values as text.
    """
    camp, cells, _ = campaign_and_cells(spark, data_dir, SITE_FORMAT)
    dest = dest or scratch_path(spark, "repairs")
    repair_cells(cells, camp, ts_ms).withColumn("value", F.col("value").cast("binary")).write.parquet(dest)
    return spark.read.parquet(dest).withColumn("value", F.col("value").cast("string"))


def run_campaign(spark: SparkSession, campaign: dict, k: int = 10, optional: bool = False, scoped: bool = False):
    """Audit the table a campaign dict locates, whatever its layout.

    Returns ``(summary, report)``: ``check_id, n_failed, failed_keys`` and the ``k``-key report.
    The campaign and its patterns are validated before the table is scanned.
    """

    camp = Campaign.from_dict(campaign, campaign.get("name", "<dict>"))
    validate_patterns(spark, camp.checks)
    inner = campaign if "location" in campaign else next(iter(campaign.values()))
    df, layout, keys = scan_location(spark, inner["location"])
    fails = layout_failures(df, camp, layout, keys if len(keys) > 1 else keys[0], optional=optional, scoped=scoped)
    return failure_summary(fails), failure_report(fails, k=k)


# A format campaign for an ordinary customer table (wide layout, keyed by the customer key):
# names must follow the generated pattern, segments a closed list, balances be unsigned
# decimals, and the nation code be one digit for building and furniture customers only.
CUSTOMER_CAMPAIGN = {
    "location": {"type": "parquet", "key": "c_custkey", "layout": "wide"},
    "fieldsChecks": [
        {"fieldName": "c_name", "checks": [{"id": "name_format", "type": "regex", "regex": "Customer#[0-9]{9}"}]},
        {
            "fieldName": "c_mktsegment",
            "checks": [{"id": "segment_domain", "type": "regex", "regex": "AUTOMOBILE|BUILDING|MACHINERY"}],
        },
        {"fieldName": "c_acctbal", "checks": [{"id": "balance_unsigned", "type": "regex", "regex": "[0-9]+\\.[0-9]+"}]},
        {
            "fieldName": "c_nationkey",
            "checks": [
                {
                    "id": "nation_in_segment",
                    "type": "regexWhere",
                    "regex": "[0-9]",
                    "where": [
                        {"field": "c_mktsegment", "value": "BUILDING"},
                        {"field": "c_mktsegment", "value": "FURNITURE"},
                    ],
                }
            ],
        },
    ],
}


def customer_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer format campaign on the customer table: full count and ten sample keys."""
    import copy

    campaign = copy.deepcopy(CUSTOMER_CAMPAIGN)
    campaign["location"]["path"] = f"{data_dir.rstrip('/')}/customer.parquet"
    _, report = run_campaign(spark, campaign)
    return report.select("check_id", "n_failed", F.array_join("sample_keys", ",").alias("sample_keys"))


# Expected-result SQL (DuckDB) for the customer format campaign. Spark renders a double as text in
# its shortest form with a ".0" for whole numbers, so the balance is cast the same way here.
CUSTOMER_FORMAT_REPORT_SQL = r"""
WITH t AS (SELECT CAST(c_custkey AS VARCHAR) AS row_key, * FROM customer),
v AS (
  SELECT row_key, 'name_format' AS check_id,
         coalesce(regexp_full_match(c_name, 'Customer#[0-9]{9}'), false) AS passed FROM t
  UNION ALL SELECT row_key, 'segment_domain',
         coalesce(regexp_full_match(c_mktsegment, 'AUTOMOBILE|BUILDING|MACHINERY'), false) FROM t
  UNION ALL SELECT row_key, 'balance_unsigned',
         coalesce(regexp_full_match(CAST(c_acctbal AS VARCHAR), '[0-9]+\.[0-9]+'), false) FROM t
  UNION ALL SELECT row_key, 'nation_in_segment',
         coalesce(regexp_full_match(CAST(c_nationkey AS VARCHAR), '[0-9]')
                  AND c_mktsegment IN ('BUILDING', 'FURNITURE'), false) FROM t)
SELECT check_id, count(*) AS n_failed,
       array_to_string(list(row_key ORDER BY row_key)[1:10], ',') AS sample_keys
FROM v WHERE NOT passed GROUP BY check_id
"""


# Expected-result SQL pieces (DuckDB) over the site export: one row per distinct site with the current
# value of each field the site campaigns read. Presence is taken from the stored bytes; these
# fields hold ASCII codes, so try(decode()) gives the same text as a replacing decoder.
_SITE_ROWS_SQL = r"""
WITH newest AS (
  SELECT row_key, family || ':' || qualifier AS field, value FROM (
    SELECT row_key, family, qualifier, value,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM site_cells__SCOPE__) WHERE rn = 1),
v AS (
  SELECT k.row_key,
         max(CASE WHEN n.field = 'd:Siret' THEN try(decode(n.value)) END) AS siret,
         max(CASE WHEN n.field = 'd:tGerance' THEN try(decode(n.value)) END) AS gerance,
         max(CASE WHEN n.field = 'd:tSupprime' THEN try(decode(n.value)) END) AS supprime,
         max(CASE WHEN n.field = 'd:IdSite' THEN try(decode(n.value)) END) AS idsite,
         max(CASE WHEN n.field = 'l:Act_' THEN try(decode(n.value)) END) AS act,
         bool_or(n.field = 'd:Siret') AS has_siret, bool_or(n.field = 'd:tGerance') AS has_gerance,
         bool_or(n.field = 'd:tSupprime') AS has_supprime, bool_or(n.field = 'd:IdSite') AS has_idsite,
         bool_or(n.field = 'l:Act_') AS has_act
  FROM (SELECT DISTINCT row_key FROM site_cells__SCOPE__) k LEFT JOIN newest n ON n.row_key = k.row_key
  GROUP BY k.row_key),
verdicts AS (
  SELECT row_key, 'd:Siret' AS field, '1' AS check_id, coalesce(has_siret, false) AS present,
         coalesce(regexp_full_match(siret, '[0-9]{14}'), false) AS passed FROM v
  UNION ALL SELECT row_key, 'd:tGerance', '2', coalesce(has_gerance, false),
         coalesce(regexp_full_match(gerance, 'ORION|LYRA'), false) FROM v
  UNION ALL SELECT row_key, 'd:tSupprime', '3', coalesce(has_supprime, false),
         coalesce(regexp_full_match(supprime, 'true|false'), false) FROM v
  UNION ALL SELECT row_key, 'd:IdSite', '4', coalesce(has_idsite, false),
         coalesce(regexp_full_match(idsite, '[0-9]{15}'), false) FROM v)
"""

CHECK_SCORECARD_SQL = _SITE_ROWS_SQL.replace("__SCOPE__", "") + r"""
SELECT field, check_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT present) AS n_absent,
       count(*) FILTER (WHERE NOT passed) AS n_failed,
       1 - (count(*) FILTER (WHERE NOT passed)) / count(*) AS pass_rate
FROM verdicts GROUP BY field, check_id
"""

QUARANTINE_FAILING_ROWS_SQL = _SITE_ROWS_SQL.replace("__SCOPE__", "") + r"""
SELECT row_key, CASE WHEN count(*) FILTER (WHERE NOT passed) = 0 THEN 'clean' ELSE 'quarantine' END AS status,
       coalesce(list_sort(list(DISTINCT check_id) FILTER (WHERE NOT passed)), []::VARCHAR[]) AS failed_checks
FROM verdicts GROUP BY row_key
"""

AUDIT_AS_OF_SQL = _SITE_ROWS_SQL.replace("__SCOPE__", " WHERE ts <= 1775000000000") + r"""
SELECT check_id, count(*) AS n_failed, list(row_key ORDER BY row_key) AS failed_keys
FROM verdicts WHERE NOT passed GROUP BY check_id
"""

# The activity campaign: l:Act_ must be a boolean word, and must be 'true' where the site is
# not deleted (d:tSupprime exactly 'false'); with optional fields an absent l:Act_ passes both.
_SITE_ACTIVITY_FAILS_SQL = r"""
, activity AS (
  SELECT row_key, '1' AS check_id, coalesce(has_act, false) AS present,
         coalesce(regexp_full_match(act, 'true|false'), false) AS passed FROM v
  UNION ALL SELECT row_key, '2', coalesce(has_act, false),
         coalesce(regexp_full_match(act, 'true'), false) AND coalesce(supprime = 'false', false) FROM v)
"""

SITE_ACTIVITY_SUMMARY_SQL = _SITE_ROWS_SQL.replace("__SCOPE__", "") + _SITE_ACTIVITY_FAILS_SQL + r"""
SELECT check_id, count(*) AS n_failed, list(row_key ORDER BY row_key) AS failed_keys
FROM activity WHERE NOT passed GROUP BY check_id
"""

OPTIONAL_FIELD_AUDIT_SQL = _SITE_ROWS_SQL.replace("__SCOPE__", "") + _SITE_ACTIVITY_FAILS_SQL + r"""
SELECT '/campaigns/site/edq_site_format.json' AS campaign, check_id, count(*) AS n_failed,
       list(row_key ORDER BY row_key) AS failed_keys
FROM verdicts WHERE NOT passed GROUP BY check_id
UNION ALL
SELECT '/campaigns/site/edq_site_activity', check_id, count(*), list(row_key ORDER BY row_key)
FROM activity WHERE present AND NOT passed GROUP BY check_id
"""

# The user campaign with its keys (user values are valid UTF-8); '.' is Java's (no line ends).
USER_PHONE_SUMMARY_SQL = USER_FAILURE_COUNTS_SQL.replace(
    "SELECT check_id, count(*) AS n_failed FROM f GROUP BY check_id",
    "SELECT check_id, count(*) AS n_failed, list(row_key ORDER BY row_key) AS failed_keys FROM f GROUP BY check_id",
)
