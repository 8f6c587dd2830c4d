"""Attempt folders: repeatable writes that never delete anything.

A write that may be repeated (a rerun of an audit run, a new snapshot of a table, a replayed
stream batch) goes to a fresh ``attempt=<id>`` folder under its logical location. When it has
finished, one small row in ``<root>/commits`` names the location, the attempt and a sequence number
that grows with every commit. Readers take the last recorded attempt of each location. So a write
that stopped half-way is never read, a rerun without any row replaces an earlier one that had some,
and neither file listings nor the clocks of different machines decide what is current.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "location string, attempt string, seq bigint"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit record of ``root``; empty when nothing was committed."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def write_attempt(df: DataFrame, root: str, location: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest attempt of ``location`` under ``root``; returns its folder."""
    root, attempt = root.rstrip("/"), f"attempt={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{location}/{attempt}")
    record_attempt(df.sparkSession, root, location, attempt)
    return f"{root}/{location}/{attempt}"


def record_attempt(spark: SparkSession, root: str, location: str, attempt: str) -> None:
    """Name a finished attempt as the current one of its location."""
    last = commits(spark, root).agg(F.max("seq")).first()[0] or 0
    row = [F.lit(location).alias("location"), F.lit(attempt).alias("attempt"), F.lit(last + 1).cast("bigint").alias("seq")]
    spark.range(1).coalesce(1).select(*row).write.mode("append").parquet(f"{root}/commits")


def latest_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """The current attempt folder of each location under ``root`` (one row per location)."""
    root = root.rstrip("/")
    newest = commits(spark, root).groupBy("location").agg(F.max_by("attempt", "seq").alias("attempt")).collect()
    return {r["location"]: f"{root}/{r['location']}/{r['attempt']}" for r in newest}


def read_latest(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame | None:
    """All current attempts under ``root`` as one DataFrame (partition columns from the paths)."""
    folders = sorted(latest_attempts(spark, root).values())
    if not folders:
        return None
    return spark.read.option("basePath", root).schema(schema).parquet(*folders).drop("attempt")
