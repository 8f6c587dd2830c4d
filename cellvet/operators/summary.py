"""Failure summaries, counts, the sampled report and its text lines.

* :func:`failure_counts` counts failed verdicts per check id and never pays for a key list.
* :func:`failure_summary` adds every failing key, sorted as strings, duplicates kept (checks
  sharing an id merge). The list is unbounded by nature (a rule on a misspelt field fails every
  row), so at scale prefer the report, or save the failure rows themselves.
* :func:`failure_report` keeps only the ``k`` smallest keys per check: a per-check row-number
  limit that Spark applies partially before the shuffle, so at most ``k`` keys per check and
  task are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def failure_counts(fails: DataFrame, by: Sequence[str] = ("check_id",)) -> DataFrame:
    """``by..., n_failed``: failed verdicts per check id; checks without failures have no row."""
    return fails.groupBy(*by).agg(F.count(F.lit(1)).alias("n_failed"))


def failure_keys(fails: DataFrame, by: Sequence[str] = ("check_id",)) -> DataFrame:
    """``by..., failed_keys``: every failing key per check id, ascending, duplicates kept."""
    return fails.groupBy(*by).agg(F.sort_array(F.collect_list("row_key")).alias("failed_keys"))


def failure_summary(fails: DataFrame, by: Sequence[str] = ("check_id",)) -> DataFrame:
    """``by..., n_failed, failed_keys``: every failing key per check id, ascending."""
    return fails.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.sort_array(F.collect_list("row_key")).alias("failed_keys"),
    )


def failure_report(fails: DataFrame, k: int = 10, by: Sequence[str] = ("check_id",)) -> DataFrame:
    """``by..., n_failed, sample_keys``: full count and the ``k`` smallest failing keys."""
    w = Window.partitionBy(*by).orderBy("row_key")
    sample = (
        fails.select(*by, "row_key")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("row_key")).alias("sample_keys"))
    )
    return failure_counts(fails, by).join(sample, list(by)).select(*by, "n_failed", "sample_keys")


def report_lines(report: DataFrame) -> DataFrame:
    """``check_id, line``: ``rule : <id> |||||| List(<k1>, <k2>, ...) number of row : <n>``."""
    line = F.concat(
        F.lit("rule : "),
        F.col("check_id"),
        F.lit(" |||||| List("),
        F.array_join("sample_keys", ", "),
        F.lit(") number of row : "),
        F.col("n_failed").cast("string"),
    )
    return report.select("check_id", line.alias("line"))


def print_report(report: DataFrame, out=print) -> None:
    """Print the report lines (one per failing check, ordered by check id) to the job output.

    Only the report (one short line per check) is brought to the driver.
    """
    for row in report_lines(report).orderBy("check_id").toLocalIterator():
        out(row["line"])


def summary_cells(summary: DataFrame, table: str, run_ms: int) -> DataFrame:
    """Encode a summary as result cells: one cell per failing check of one run.

    ``row_key`` is the audited table, family ``d``, qualifier
    ``listOfIds_<check id>_<run ms>_<n_failed>``, value ``List(<k1>, <k2>, ...)`` as UTF-8 bytes
    and ``ts`` the run time. One clock value per run keeps retried tasks from writing extra cells.
    """
    qualifier = F.concat_ws("_", F.lit("listOfIds"), F.col("check_id"), F.lit(str(run_ms)), F.col("n_failed").cast("string"))
    value = F.concat(F.lit("List("), F.array_join("failed_keys", ", "), F.lit(")"))
    return summary.select(
        F.lit(table).alias("row_key"),
        F.lit("d").alias("family"),
        qualifier.alias("qualifier"),
        value.cast("binary").alias("value"),
        F.lit(run_ms).cast("bigint").alias("ts"),
    )
