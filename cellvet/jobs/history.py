"""Jobs over the result cells that earlier audit runs saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.operators import history as H
from cellvet.operators.folders import write_attempt
from cellvet.operators.sinks import read_failures, read_results, saved_runs
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_catalog(data_dir).cells(spark, "result_cells")


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.observations(H.parse_results(_results(spark, data_dir)))


def saved_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that audits saved, from exports of their runs, result cells and failing rows.

    See :func:`cellvet.operators.history.saved_history`; :func:`results_folder_history` reads the
    folders that audits write themselves.
    """
    cat = default_catalog(data_dir)
    runs, cells, rows = (spark.read.parquet(cat.path_of(n)) for n in ("saved_runs", "saved_cells", "saved_failures"))
    return H.saved_history(H.counting_saves(runs), cells, rows)


def results_folder_history(spark: SparkSession, results_dir: str) -> DataFrame:
    """The same history from a folder that audits saved to (see ``run_audit``)."""
    root = results_dir.rstrip("/")
    attempt = F.lit(1).alias("attempt")
    saves = saved_runs(spark, f"{root}/cells").select("campaign", F.col("table").alias("table_name"), "run_ms", attempt)
    cells = read_results(spark, f"{root}/cells").withColumnRenamed("table", "table_name").select("*", attempt)
    rows = read_failures(spark, f"{root}/failures").withColumnRenamed("table", "table_name").select("*", attempt)
    return H.saved_history(saves, cells, rows)


def parse_result_history(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """One typed row per saved result cell: table, check, run, count and listed keys.

    Cells that do not parse go to the table ``quarantine`` under ``results_dir`` (by default a new folder).
    """
    write_attempt(unparsed_result_cells(spark, data_dir), results_dir or scratch_path(spark, "parsed"), "quarantine")
    p = H.parse_results(_results(spark, data_dir))
    return p.select("table_name", "qualifier", "check_id", "run_ms", "n_failed", "keys", "n_keys")


def unparsed_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result cells that are not in the saved-result form (the quarantine of the parser)."""
    return H.unparsed_results(_results(spark, data_dir))


def dedupe_retried_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real results only, with the number of retry copies folded into each."""
    return _observations(spark, data_dir).select("table_name", "check_id", "run_ms", "n_failed", "n_copies")


def latest_results_per_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent saved result of every check of every audited table."""
    return H.latest_results(H.parse_results(_results(spark, data_dir), with_keys=False))


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check's failure count across runs, with the change from its previous run."""
    return H.failure_trend(_observations(spark, data_dir))


def new_and_fixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows newly failing or fixed between the last two results of each check."""
    return H.new_and_fixed(_observations(spark, data_dir))


def persistent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a check in each of its last three saved results."""
    return H.persistent(_observations(spark, data_dir), 3)


def key_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reported row: how many results listed it, checks, first and last report."""
    return H.key_history(_observations(spark, data_dir))


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved results whose count jumps above twice the median of the five before."""
    return H.failure_spikes(_observations(spark, data_dir), 5, 2.0)


# Expected-result SQL (DuckDB) for parsing saved results and folding retry copies.
_PARSED_SQL = r"""
WITH d AS (SELECT DISTINCT row_key, family, qualifier, value, ts FROM result_cells),
p AS (
  SELECT row_key AS table_name, qualifier,
         regexp_extract(qualifier, '^listOfIds_(.+)_([0-9]+)_([0-9]+)$', 1) AS check_id,
         CAST(regexp_extract(qualifier, '^listOfIds_(.+)_([0-9]+)_([0-9]+)$', 2) AS BIGINT) AS run_ms,
         CAST(regexp_extract(qualifier, '^listOfIds_(.+)_([0-9]+)_([0-9]+)$', 3) AS BIGINT) AS n_failed,
         value, try(decode(value)) AS text
  FROM d WHERE regexp_matches(qualifier, '^listOfIds_(.+)_([0-9]+)_([0-9]+)$')),
parsed AS (
  SELECT *, CASE WHEN text = 'List()' THEN []::VARCHAR[]
                 ELSE list_sort(string_split(regexp_extract(text, '^List\((.*)\)$', 1), ', ')) END AS keys
  FROM p WHERE regexp_full_match(text, '(?s)List\(.*\)'))
"""

_OBSERVATIONS_SQL = _PARSED_SQL + r""",
g AS (
  SELECT *, coalesce(run_ms - lag(run_ms) OVER w <= 10000, false) AS is_copy
  FROM parsed WINDOW w AS (PARTITION BY table_name, check_id, value ORDER BY run_ms, qualifier)),
c AS (
  SELECT *, sum(CASE WHEN is_copy THEN 0 ELSE 1 END) OVER (
              PARTITION BY table_name, check_id, value ORDER BY run_ms, qualifier
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM g),
obs AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, check_id, value, chain) - 1 AS n_copies
  FROM c QUALIFY NOT is_copy)
"""

PARSE_RESULT_HISTORY_SQL = _PARSED_SQL + r"""
SELECT table_name, qualifier, check_id, run_ms, n_failed, keys, CAST(len(keys) AS BIGINT) AS n_keys FROM parsed
"""

DEDUPE_RETRIED_RESULTS_SQL = _OBSERVATIONS_SQL + r"""
SELECT table_name, check_id, run_ms, n_failed, n_copies FROM obs
"""

FAILURE_TREND_SQL = _OBSERVATIONS_SQL + r"""
SELECT table_name, check_id, run_ms, n_failed,
       lag(run_ms) OVER w AS prev_run_ms, lag(n_failed) OVER w AS prev_n_failed,
       n_failed - lag(n_failed) OVER w AS delta
FROM obs WINDOW w AS (PARTITION BY table_name, check_id ORDER BY run_ms)
"""

KEY_FAILURE_HISTORY_SQL = _OBSERVATIONS_SQL + r""",
k AS (SELECT DISTINCT table_name, check_id, run_ms, unnest(keys) AS row_key FROM obs)
SELECT table_name, row_key, count(*) AS n_results, count(DISTINCT check_id) AS n_checks,
       min(run_ms) AS first_run_ms, max(run_ms) AS last_run_ms
FROM k GROUP BY table_name, row_key
"""

LATEST_RESULTS_PER_CHECK_SQL = _PARSED_SQL + r"""
SELECT table_name, check_id, run_ms, n_failed, keys FROM parsed
QUALIFY row_number() OVER (PARTITION BY table_name, check_id ORDER BY run_ms DESC, n_failed DESC, value DESC) = 1
"""

NEW_AND_FIXED_KEYS_SQL = _OBSERVATIONS_SQL + r""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, check_id ORDER BY run_ms DESC) AS recency FROM obs),
k AS (SELECT DISTINCT table_name, check_id, recency, unnest(keys) AS row_key FROM ranked WHERE recency <= 2)
SELECT table_name, check_id, row_key, CASE WHEN min(recency) = 1 THEN 'new' ELSE 'fixed' END AS status
FROM k GROUP BY table_name, check_id, row_key HAVING count(*) = 1
"""

PERSISTENT_FAILURES_SQL = _OBSERVATIONS_SQL + r""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, check_id ORDER BY run_ms DESC) AS recency,
                  count(*) OVER (PARTITION BY table_name, check_id) AS n_obs FROM obs),
last3 AS (SELECT * FROM ranked WHERE recency <= 3 AND n_obs >= 3),
k AS (SELECT DISTINCT table_name, check_id, run_ms, unnest(keys) AS row_key FROM last3)
SELECT k.table_name, k.check_id, k.row_key, min(f.first_run_ms) AS first_run_ms
FROM k JOIN (SELECT table_name, check_id, min(run_ms) AS first_run_ms FROM last3 GROUP BY 1, 2) f
  USING (table_name, check_id)
GROUP BY k.table_name, k.check_id, k.row_key HAVING count(*) = 3
"""

FAILURE_SPIKES_SQL = _OBSERVATIONS_SQL + r""",
w AS (
  SELECT table_name, check_id, run_ms, n_failed,
         list(n_failed) OVER (PARTITION BY table_name, check_id ORDER BY run_ms
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prior
  FROM obs)
SELECT table_name, check_id, run_ms, n_failed, list_sort(prior)[3] AS baseline,
       CASE WHEN list_sort(prior)[3] = 0 THEN NULL ELSE n_failed / list_sort(prior)[3] END AS ratio
FROM w WHERE len(prior) = 5 AND n_failed > 2 * list_sort(prior)[3]
"""
