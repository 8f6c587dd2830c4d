"""Repeatable merges into persistent tables (history of results, verdicts per row).

Both merges are idempotent: merging the same input again, or any part of it, leaves the target
unchanged, and a merge stopped half-way is completed by simply running it again. Each target
is a :class:`~cellvet.operators.sinks.VersionedTable` whose snapshot number is shared with the
store it is derived from, so a stop between the two writes is detected and repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.functions.text import field_name
from cellvet.operators import history as H
from cellvet.operators.current import row_values
from cellvet.operators.sinks import VersionedTable
from cellvet.operators.verdicts import verdicts
from cellvet.plans.campaign import Campaign
from cellvet.plans.checks import fields_of

HISTORY_KEY = ["table_name", "qualifier", "value_id"]


def merge_result_history(spark: SparkSession, root: str, result_cells: DataFrame) -> DataFrame:
    """Merge result cells into the typed history table at ``root`` and return the table.

    The store keeps every distinct saved result (parsed); the history table, one row per
    observation (retry copies folded into ``n_copies``), is derived from the whole store so
    that a copy arriving before or after its original gives the same rows.
    """
    store = VersionedTable(spark, f"{root}/store")
    target = VersionedTable(spark, f"{root}/history")
    incoming = (
        H.parse_results(result_cells, with_keys=False)
        .select("table_name", "qualifier", "check_id", "run_ms", "n_failed", "value")
        .withColumn("value_id", F.sha2("value", 256))
        .dropDuplicates(HISTORY_KEY)
    )
    old = store.read()
    if old is None:
        version = store.commit(incoming)
    elif incoming.join(old, HISTORY_KEY, "left_anti").isEmpty():
        version = store.latest_version()
    else:
        merged = old.unionByName(incoming).dropDuplicates(HISTORY_KEY)
        version = store.commit(merged)
    if target.latest_version() != version:
        cells = store.read(version)
        obs = H.observations(cells)
        table = obs.select(
            "table_name",
            "check_id",
            "run_ms",
            "n_failed",
            F.sort_array(H.split_keys(F.make_valid_utf8(F.col("value").cast("string")))).alias("keys"),
            F.col("n_copies").cast("bigint").alias("n_copies"),
        )
        target.write_version(table, version)
    return target.read(version)


def _fingerprints(cells: DataFrame) -> DataFrame:
    """Per row: distinct cells and an order-free hash of them (exact repeats change nothing)."""
    h = F.xxhash64("family", "qualifier", "value", "ts").alias("h")
    distinct = cells.groupBy("row_key", h).agg(F.max("ts").alias("ts"))
    return distinct.groupBy("row_key").agg(
        F.count("*").alias("n_cells"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("fp"),
        F.max("ts").alias("changed_ms"),
    )


def upsert_verdicts(spark: SparkSession, root: str, cells: DataFrame, campaign: Campaign) -> DataFrame:
    """Bring the verdict table at ``root`` up to date with ``cells``; return the table.

    Rows whose cells changed since the last merge (a new version, a late cell with an old
    ``ts``, any new cell) are found by comparing per-row fingerprints; only those rows are
    re-checked, and their verdicts replace the old ones. The new fingerprints are saved first and
    read back, so that they are worked out once.
    """
    state = VersionedTable(spark, f"{root}/rows")
    target = VersionedTable(spark, f"{root}/verdicts")
    old_state = state.read()
    old_target = target.read()
    last, last_target = state.latest_version() or 0, target.latest_version() or 0
    # above both, so that equal numbers always mean that a merge wrote both tables
    version = max(last, last_target) + 1
    state.write_version(_fingerprints(cells), version)
    changed = state.read(version)
    keep = None
    if old_state is not None and old_target is not None and last == last_target:
        changed = changed.join(old_state, ["row_key", "n_cells", "fp"], "left_anti")
        keep = old_target.join(changed, "row_key", "left_anti")
    fields = fields_of(campaign.checks)
    # rows without any of these fields are among the changed ones, so other cells needn't be read for them
    rv = row_values(cells.where(field_name().isin(fields)), fields)
    rows = changed.where("row_key is not null").select("row_key", "changed_ms").join(rv.df, "row_key", "left")
    fresh = verdicts(rows, campaign.checks, rv.value_of, keep=["changed_ms"]).select(
        "row_key", "field", "check_id", "passed", "changed_ms"
    )
    target.write_version(fresh if keep is None else keep.unionByName(fresh), version)
    return target.read(version)
