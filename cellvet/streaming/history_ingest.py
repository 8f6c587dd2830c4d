"""Ingest saved result cells as a stream into a parsed history, exactly once.

Exact repeats are dropped with streaming state keyed by the cell (the value by its SHA-256, so
lists of megabytes are not held as state keys). Each micro-batch writes its parsed rows and
its unparseable cells (quarantine) to folders named by batch id, so a replayed batch replaces
its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.operators import history as H
from cellvet.operators.folders import write_attempt
from cellvet.streaming.common import as_stream_path, read_batches, stream_cells

PARSED_SCHEMA = (
    "table_name string, qualifier string, check_id string, run_ms bigint, n_failed bigint, keys array<string>"
)


def start_history_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream from ``source`` into ``out`` (``parsed/`` and ``quarantine/``)."""
    cells = stream_cells(spark, as_stream_path(source))
    unique = cells.withColumn("value_id", F.sha2("value", 256)).dropDuplicates(
        ["row_key", "family", "qualifier", "ts", "value_id"]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.drop("value_id").persist(StorageLevel.MEMORY_AND_DISK)  # written twice
        try:
            parsed = H.parse_results(b).select(*[c.split()[0] for c in PARSED_SCHEMA.split(", ")])
            write_attempt(parsed, f"{out}/parsed", f"batch_id={batch_id}")
            write_attempt(H.unparsed_results(b), f"{out}/quarantine", f"batch_id={batch_id}")
        finally:
            b.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_history(spark: SparkSession, out: str) -> DataFrame:
    """The parsed history written so far: one row per distinct saved result."""
    return read_batches(spark, f"{out}/parsed", PARSED_SCHEMA).drop("batch_id")
