"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.operators.folders import read_latest, write_attempt
from cellvet.session import RECOMMENDED_CONF
from cellvet.sources.cells import CELL_SCHEMA
from cellvet.udf import ship_by_value

ship_by_value(__name__)

#: Groups of keys that share a state entry, so that Python works on many rows at once. Fixed for a checkpoint.
KEY_GROUPS = 2048


def key_group(key: str) -> Column:
    """The group of keys whose state is kept together."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")


def newest_versions(parts: Iterable[pd.DataFrame], key: list[str]) -> pd.DataFrame:
    """The greatest version per key, by ``ts`` and then by the bytes in ``raw``; parts are reduced one by one."""

    def newest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["ts"] == rows.groupby(key)["ts"].transform("max")]
        return rows.sort_values("raw", na_position="first").drop_duplicates(key, keep="last")

    return newest(pd.concat([newest(part) for part in parts], ignore_index=True))


def pack_rows(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    """Rows as one state value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes | None, schema: pa.Schema) -> pd.DataFrame:
    """The rows of a state value, none for a new group."""
    return (pa.ipc.open_stream(packed).read_all() if packed else schema.empty_table()).to_pandas()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, off the JVM heap."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, RECOMMENDED_CONF[setting])
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stream_cells(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a folder (or glob) of cell files as a stream; ``files_per_batch`` bounds a batch if given."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file is turned into a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[t]"
    return path


def batch_writer(out: str):
    """``foreachBatch`` function writing each batch under ``<out>/batch_id=<id>``.

    A replayed batch writes a newer attempt, which readers take instead of the earlier one.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        write_attempt(df, out, f"batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Everything the batch writer wrote (newest attempt per batch), with its ``batch_id``."""
    df = read_latest(spark, out, f"{schema}, batch_id bigint, attempt string")
    if df is None:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return df


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of the greatest ``batch_id`` per key (update-mode outputs → final state)."""
    cols = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max(F.struct("batch_id", *[c for c in cols if c != "batch_id"])).alias("b"))
    return best.select(*key, *[F.col(f"b.{c}").alias(c) for c in cols if c != "batch_id"])
