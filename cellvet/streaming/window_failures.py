"""Failing cells per check and UTC day of write time, counted as the cells stream in.

Each cell of a checked field is checked on its own (its value must wholly match the rule).
Windows are event-time days of the cell's ``ts``; the watermark lets cells arrive up to the
allowed delay late and drops later ones, and bounds the state to the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.functions.regex import whole_match
from cellvet.functions.text import decode_utf8
from cellvet.plans.campaign import Campaign
from cellvet.streaming.common import as_stream_path, batch_writer, latest_per_key, read_batches, stream_cells

OUT_SCHEMA = "window_start timestamp, check_id string, n_cells bigint, n_failed bigint"


def cell_check_results(cells: DataFrame, campaign: Campaign) -> DataFrame:
    """One row per cell of a checked field and check on it: ``event_time, check_id, failed``."""
    fields = sorted({c.field for c in campaign.checks})
    fam_qual = [tuple(f.split(":", 1)) for f in fields]
    cond = None
    for fam, qual in fam_qual:
        c = (F.col("family") == fam) & (F.col("qualifier") == qual)
        cond = c if cond is None else cond | c
    value = decode_utf8("value")
    field = F.concat_ws(":", "family", "qualifier")
    items = [
        F.when(field == F.lit(c.field), F.struct(F.lit(c.check_id).alias("check_id"), (~whole_match(value, c.regex)).alias("failed")))
        for c in campaign.checks
    ]
    return cells.where(cond).select(
        F.timestamp_millis("ts").alias("event_time"), F.explode(F.array_compact(F.array(*items))).alias("r")
    ).select("event_time", "r.check_id", "r.failed")


def start_window_failures(
    spark: SparkSession,
    source: str,
    campaign: Campaign,
    out: str,
    checkpoint: str,
    allowed_delay: str = "8 days",
    available_now: bool = True,
):
    """Start the windowed count stream; updated windows are written per batch to ``out``."""
    results = cell_check_results(stream_cells(spark, as_stream_path(source)), campaign)
    counts = (
        results.withWatermark("event_time", allowed_delay)
        .groupBy(F.window("event_time", "1 day"), "check_id")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.count_if("failed").alias("n_failed"))
        .select(F.col("window.start").alias("window_start"), "check_id", "n_cells", "n_failed")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts per window and check: the latest update written for each."""
    return latest_per_key(read_batches(spark, out, OUT_SCHEMA), ["window_start", "check_id"])
