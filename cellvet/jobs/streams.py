"""Streaming jobs run to completion over an export folder (``availableNow`` trigger).

Outputs and checkpoints live under the cluster's shared folder (``spark.checkpoint.dir``), one
new folder per run; the returned DataFrame reads the final result back as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellvet.jobs.audits import SITE_FORMAT
from cellvet.jobs.links import PLACEHOLDER_SITE
from cellvet.plans.campaign import load_campaign
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog
from cellvet.streaming.current_audit import current_counts, start_current_audit
from cellvet.streaming.history_ingest import ingested_history, start_history_ingest
from cellvet.streaming.site_disagreements import current_disagreements, start_site_disagreements
from cellvet.streaming.window_failures import start_window_failures, window_counts


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result cells ingested as a stream into a parsed history (exactly once)."""
    cat = default_catalog(data_dir)
    work = scratch_path(spark, "history-stream")
    _run(start_history_ingest(spark, cat.path_of("result_cells"), f"{work}/out", f"{work}/checkpoint"))
    return ingested_history(spark, f"{work}/out")


def stream_window_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing site cells per check and day of write time, counted on a stream."""
    cat = default_catalog(data_dir)
    camp = load_campaign(cat.docs(spark), SITE_FORMAT)
    work = scratch_path(spark, "window-stream")
    _run(start_window_failures(spark, cat.path_of("site_cells"), camp, f"{work}/out", f"{work}/checkpoint"))
    return window_counts(spark, f"{work}/out")


def stream_current_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live failure counts of the site format campaign over a stream of site cells."""
    cat = default_catalog(data_dir)
    camp = load_campaign(cat.docs(spark), SITE_FORMAT)
    work = scratch_path(spark, "audit-stream")
    _run(start_current_audit(spark, cat.path_of("site_cells"), camp, f"{work}/out", f"{work}/checkpoint"))
    return current_counts(spark, f"{work}/out")


def stream_contact_site_disagreements(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Contacts managed by another system than their site, from both tables' cells as streams.

    Changes and progress are kept under ``work_dir`` (by default a new folder in the shared one); a later call
    with the same folder reads only new files.
    """
    cat = default_catalog(data_dir)
    work = work_dir or scratch_path(spark, "site-disagreements")
    contacts, sites = cat.path_of("contact_cells"), cat.path_of("site_cells")
    _run(start_site_disagreements(spark, contacts, sites, f"{work}/out", f"{work}/checkpoint", PLACEHOLDER_SITE))
    return current_disagreements(spark, f"{work}/out")


# Expected-result SQL (DuckDB): the batch equivalent of the windowed stream, every cell of a checked
# field checked alone and counted in the UTC day of its ts.
STREAM_WINDOW_FAILURES_SQL = r"""
WITH c AS (SELECT family || ':' || qualifier AS field, try(decode(value)) AS v, ts FROM site_cells),
r AS (
  SELECT ts, '1' AS check_id, NOT coalesce(regexp_full_match(v, '[0-9]{14}'), false) AS failed FROM c WHERE field = 'd:Siret'
  UNION ALL SELECT ts, '2', NOT coalesce(regexp_full_match(v, 'ORION|LYRA'), false) FROM c WHERE field = 'd:tGerance'
  UNION ALL SELECT ts, '3', NOT coalesce(regexp_full_match(v, 'true|false'), false) FROM c WHERE field = 'd:tSupprime'
  UNION ALL SELECT ts, '4', NOT coalesce(regexp_full_match(v, '[0-9]{15}'), false) FROM c WHERE field = 'd:IdSite')
SELECT epoch_ms((ts // 86400000) * 86400000) AS window_start, check_id,
       count(*) AS n_cells, count(*) FILTER (WHERE failed) AS n_failed
FROM r GROUP BY 1, 2
"""
