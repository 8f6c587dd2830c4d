"""Sinks: per-run result folders, quarantine splits and versioned tables for upserts.

Every write goes through Spark's own writers and their commit protocol, so a task retried or
speculated on another executor never leaves a second copy: files appear in the destination only
when the job commits.

* :func:`save_results` writes one run's result cells under
  ``<dest>/campaign=<c>/table=<t>/run_ms=<R>`` (in a new attempt folder),
  so rerunning run R replaces run R for readers (also when it now finds no failure), and other
  runs stay readable. Reading ``dest`` gives the whole history, newest attempt of each run.
* :class:`VersionedTable` keeps a table as numbered snapshots ``<root>/v=<n>``. A merge writes
  the next snapshot; readers take the greatest committed one. A job stopped mid-write leaves no
  committed files, so a restart simply writes that version again (as a newer attempt).

Nothing here deletes files: see :mod:`cellvet.operators.folders`.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellvet.operators.folders import commits, latest_attempts, read_latest, write_attempt
from cellvet.sources.cells import CELL_SCHEMA


def _escape(value: str) -> str:
    return quote(value, safe="")


def run_location(table: str, run_ms: int, campaign: str = "") -> str:
    """Where the results of one run of one campaign on one audited table are, below their root."""
    return f"campaign={_escape(campaign)}/table={_escape(table)}/run_ms={run_ms}"


def save_results(cells: DataFrame, dest: str, table: str, run_ms: int, campaign: str = "") -> str:
    """Write one run's result cells, replacing that run only; returns the attempt folder."""
    return write_attempt(cells.select(*CELL_SCHEMA.fieldNames()), dest, run_location(table, run_ms, campaign))


def save_failures(fails: DataFrame, dest: str, table: str, run_ms: int, campaign: str = "") -> str:
    """Write one run's failure rows (``row_key, field, check_id``), partitioned by check id.

    This is the complete record of a run that stays scalable however many rows fail: unlike a
    result cell, no check's keys ever have to fit in one value. Returns the attempt folder.
    """
    rows = fails.select("row_key", "field", "check_id")
    return write_attempt(rows, dest, run_location(table, run_ms, campaign), partition_by=["check_id"])


def saved_runs(spark: SparkSession, dest: str) -> DataFrame:
    """``campaign, table, run_ms`` of every finished save under ``dest``, also of those without a row."""
    part = r"\Acampaign=(.*)/table=(.*)/run_ms=(.*)\z"
    location = F.col("location")
    return commits(spark, dest.rstrip("/")).select(location).distinct().select(
        F.url_decode(F.regexp_extract(location, part, 1)).alias("campaign"),
        F.url_decode(F.regexp_extract(location, part, 2)).alias("table"),
        F.regexp_extract(location, part, 3).cast("bigint").alias("run_ms"),
    )


def read_failures(spark: SparkSession, dest: str) -> DataFrame:
    """Every saved run's failure rows under ``dest`` (newest attempt of each run)."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("row_key", "field", "campaign", "table")]
        + [T.StructField("run_ms", T.LongType()), T.StructField("attempt", T.StringType()),
           T.StructField("check_id", T.StringType())]
    )
    df = read_latest(spark, dest, schema)
    if df is None:
        return spark.createDataFrame([], "row_key string, field string, campaign string, table string, run_ms bigint, check_id string")
    return df


def read_results(spark: SparkSession, dest: str) -> DataFrame:
    """Every saved run under ``dest``: result cells plus ``campaign``, ``table`` and ``run_ms``."""

    schema = T.StructType(
        [*CELL_SCHEMA.fields, T.StructField("campaign", T.StringType()), T.StructField("table", T.StringType()),
         T.StructField("run_ms", T.LongType())]
    )
    df = read_latest(spark, dest, T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
    if df is None:
        return spark.createDataFrame([], schema)
    return df


def write_split(df: DataFrame, condition, passed_path: str, failed_path: str, fmt: str = "parquet") -> None:
    """Write rows meeting ``condition`` to one table and the others to a second one.

    The input is persisted once so that the two writes do not recompute it. Both paths must
    be new (nothing is overwritten).
    """

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.where(condition).write.format(fmt).save(passed_path)
        cached.where(~condition).write.format(fmt).save(failed_path)
    finally:
        cached.unpersist()


class VersionedTable:
    """A table kept as numbered Parquet snapshots under ``root`` (``v=1``, ``v=2``, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> dict[int, str]:
        out = {}
        for location, folder in latest_attempts(self.spark, self.root).items():
            out[int(location.removeprefix("v="))] = folder
        return out

    def latest_version(self) -> int | None:
        versions = self._versions()
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        v = max(versions) if version is None else version
        return self.spark.read.parquet(versions[v]) if v in versions else None

    def write_version(self, df: DataFrame, version: int) -> int:
        """Write ``df`` as snapshot ``version`` (a new attempt; readers take the newest)."""
        write_attempt(df, self.root, f"v={version}")
        return version

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        return self.write_version(df, (self.latest_version() or 0) + 1)
