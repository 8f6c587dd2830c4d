"""Live failure counts of a campaign while cells stream in, tracking current values.

State is the newest ``(ts, value)`` of each field the campaign reads, for every row key. Row keys are kept
in groups, one state entry each (``applyInPandasWithState``), so a call of the state function handles many rows
at once. For every row touched by a micro-batch it emits the field values before and after the batch; the
checks themselves run in the JVM on both versions (the same Columns as a batch audit), and the per-check
change of the failure count is summed by a streaming aggregation. The running totals therefore equal a
batch audit of all cells seen.

A group's cells reach the state function in Arrow batches that are reduced one at a time, so a row
rewritten constantly never has to fit in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cellvet.functions.text import decode_utf8
from cellvet.plans.campaign import Campaign
from cellvet.plans.checks import check_column
from cellvet.streaming.common import (
    as_stream_path, batch_writer, key_group, latest_per_key, newest_versions, pack_rows, read_batches, state_on_disk,
    stream_cells, unpack_rows,
)
from cellvet.udf import ship_by_value

ship_by_value(__name__)

OUT_SCHEMA = "check_id string, n_failed bigint"


#: Newest versions as kept in the state; field -1 marks a row key as seen.
VERSIONS = pa.schema([("row_key", pa.string()), ("field", pa.int32()), ("ts", pa.int64()), ("raw", pa.binary())])


def _state_function(n: int):
    def fold(key, pdfs: Iterator[pd.DataFrame], state):
        old = unpack_rows(state.get[0] if state.exists else None, VERSIONS)
        fresh = newest_versions((pdf[VERSIONS.names] for pdf in pdfs), ["row_key", "field"])
        new = newest_versions([old, fresh], ["row_key", "field"])
        state.update((pack_rows(new, VERSIONS),))
        touched = pd.Index(fresh["row_key"].unique())
        out = {"row_key": touched, "seen_before": touched.isin(old["row_key"])}
        for name, versions in (("o", old), ("n", new)):
            for i in range(n):
                held = versions[versions["field"] == i].set_index("row_key")["raw"].reindex(touched)
                out[f"{name}{i}"] = held.astype(object).where(held.notna(), None).to_numpy()
        yield pd.DataFrame(out)

    return fold


def start_current_audit(
    spark: SparkSession,
    source: str,
    campaign: Campaign,
    out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the live audit; running failure counts per check id are written per batch to ``out``."""
    fields = campaign.fields
    fam_qual = [tuple(f.split(":", 1)) for f in fields]
    n = len(fields)
    cells = stream_cells(spark, as_stream_path(source))
    index = {f: i for i, f in enumerate(fields)}
    field = F.lit(-1)
    for i, (fam, qual) in enumerate(fam_qual):
        field = F.when((F.col("family") == fam) & (F.col("qualifier") == qual), i).otherwise(field)
    # Cells of other fields only mark their row as seen: their bytes are not sent to Python.
    wanted = F.col("field") >= 0
    slim = cells.select("row_key", field.alias("field"), "ts", "value").select(
        key_group("row_key").alias("key_group"), "row_key", "field",
        F.when(wanted, F.col("ts")).otherwise(0).alias("ts"), F.when(wanted, F.col("value")).alias("raw"),
    )
    out_schema = "row_key string, seen_before boolean, " + ", ".join(
        [f"o{i} binary" for i in range(n)] + [f"n{i} binary" for i in range(n)]
    )
    changes = slim.groupBy("key_group").applyInPandasWithState(
        _state_function(n),
        out_schema,
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def old_value(f):
        return decode_utf8(F.col(f"o{index[f]}")) if f in index else F.lit(None).cast("string")

    def new_value(f):
        return decode_utf8(F.col(f"n{index[f]}")) if f in index else F.lit(None).cast("string")

    items = []
    for c in campaign.checks:
        new_fail = F.when(~check_column(c, new_value), 1).otherwise(0)
        old_fail = F.when(F.col("seen_before") & ~check_column(c, old_value), 1).otherwise(0)
        items.append(F.struct(F.lit(c.check_id).alias("check_id"), (new_fail - old_fail).alias("delta")))
    deltas = changes.select(F.inline(F.array(*items)))
    totals = deltas.groupBy("check_id").agg(F.sum("delta").cast("bigint").alias("n_failed"))
    writer = totals.writeStream.outputMode("update").foreachBatch(batch_writer(out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final failure counts per check id (checks without failures have no row)."""
    return latest_per_key(read_batches(spark, out, OUT_SCHEMA), ["check_id"]).where(F.col("n_failed") > 0)
