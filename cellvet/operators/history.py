"""Saved audit results: parse result cells into a typed history and analyse it.

Each audit run writes one cell per failing check: row key = audited table, qualifier
``listOfIds_<check id>_<run ms>_<n failed>`` (the check id may itself hold underscores), value
``List(<k1>, <k2>, ...)`` as UTF-8. Retried tasks may have written the same list again under a
slightly later clock: a cell is a *retry copy* when another cell of the same table and check with
the same value bytes has a run time at most ``RETRY_WINDOW_MS`` earlier; copies chain. The
remaining cells are *observations*, the real results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellvet.functions.text import decode_utf8, is_utf8

RETRY_WINDOW_MS = 10_000

QUALIFIER_PATTERN = r"\AlistOfIds_(.+)_([0-9]+)_([0-9]+)\z"
VALUE_PATTERN = r"(?s)\AList\((.*)\)\z"


def _qual_part(i: int) -> Column:
    return F.regexp_extract("qualifier", QUALIFIER_PATTERN, i)


def split_keys(text: Column) -> Column:
    """The keys of a ``List(...)`` text, split on comma and space; ``List()`` is empty."""
    inner = F.regexp_extract(text, VALUE_PATTERN, 1)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ", "))


def parseable(cells: DataFrame) -> Column:
    """Whether a result cell has the qualifier and value forms of a saved result."""
    text = decode_utf8("value")
    return (
        F.col("qualifier").rlike(QUALIFIER_PATTERN)
        & is_utf8("value")
        & text.rlike(VALUE_PATTERN)
        & _qual_part(2).try_cast("bigint").isNotNull()
        & _qual_part(3).try_cast("bigint").isNotNull()
    )


def distinct_result_cells(cells: DataFrame) -> DataFrame:
    """Result cells with exact repeats removed (one row per distinct cell)."""
    return cells.select("row_key", "family", "qualifier", "value", "ts").dropDuplicates()


def parse_results(cells: DataFrame, with_keys: bool = True) -> DataFrame:
    """Typed history rows: ``table_name, qualifier, check_id, run_ms, n_failed, value[, keys, n_keys]``.

    Cells of another form are skipped (see :func:`unparsed_results` for the quarantine).
    """
    good = distinct_result_cells(cells).where(parseable(cells))
    out = good.select(
        F.col("row_key").alias("table_name"),
        "qualifier",
        _qual_part(1).alias("check_id"),
        _qual_part(2).cast("bigint").alias("run_ms"),
        _qual_part(3).cast("bigint").alias("n_failed"),
        "value",
        "ts",
    )
    if with_keys:
        keys = F.sort_array(split_keys(decode_utf8("value")))
        out = out.withColumn("keys", keys).withColumn("n_keys", F.size("keys").cast("bigint"))
    return out


def unparsed_results(cells: DataFrame) -> DataFrame:
    """Result cells that do not have the saved-result form (for a quarantine output)."""
    return distinct_result_cells(cells).where(~parseable(cells))


def observations(parsed: DataFrame) -> DataFrame:
    """The real results: one row per chain of retry copies, with ``n_copies`` folded in.

    Equal results of one table and check form a session as long as each follows the one before it
    within ``RETRY_WINDOW_MS``; the first cell of the session is the observation. One aggregation
    does it all, and a single result stored under several versions stays a single observation.
    """
    same = [c for c in ("value", "keys", "n_keys") if c in parsed.columns]
    session = F.session_window(F.timestamp_millis("run_ms"), f"{RETRY_WINDOW_MS} milliseconds")
    chains = parsed.groupBy("table_name", "check_id", F.sha2("value", 256).alias("value_id"), session).agg(
        F.min(F.struct("run_ms", "qualifier", "n_failed")).alias("first"),
        *[F.any_value(c).alias(c) for c in same],
        (F.count(F.lit(1)) - 1).alias("n_copies"),
    )
    return chains.select("table_name", "check_id", "first.*", *same, "n_copies")


def latest_results(parsed: DataFrame, by_count: bool = True) -> DataFrame:
    """Most recent saved result per table and check.

    Ties on the run time go to the greatest count, then the greatest value bytes; with
    ``by_count=False`` straight to the greatest value bytes.
    """
    order = ["run_ms", "n_failed", "value"] if by_count else ["run_ms", "value", "n_failed"]
    best = parsed.groupBy("table_name", "check_id").agg(F.max(F.struct(*order)).alias("b"))
    return best.select(
        "table_name",
        "check_id",
        F.col("b.run_ms").alias("run_ms"),
        F.col("b.n_failed").alias("n_failed"),
        F.sort_array(split_keys(decode_utf8(F.col("b.value")))).alias("keys"),
    )


def failure_trend(obs: DataFrame) -> DataFrame:
    """Each observation with the previous one of its table and check, and the change."""
    w = Window.partitionBy("table_name", "check_id").orderBy("run_ms")
    return obs.select(
        "table_name",
        "check_id",
        "run_ms",
        "n_failed",
        F.lag("run_ms").over(w).alias("prev_run_ms"),
        F.lag("n_failed").over(w).alias("prev_n_failed"),
    ).withColumn("delta", F.col("n_failed") - F.col("prev_n_failed"))


def failure_spikes(obs: DataFrame, history: int = 5, factor: float = 2.0) -> DataFrame:
    """Observations whose count exceeds ``factor`` times the median of the previous ``history``."""
    w = Window.partitionBy("table_name", "check_id").orderBy("run_ms").rowsBetween(-history, -1)
    prior = obs.select(
        "table_name", "check_id", "run_ms", "n_failed", F.collect_list("n_failed").over(w).alias("prior")
    ).where(F.size("prior") == history)
    baseline = F.sort_array("prior")[history // 2]
    return (
        prior.withColumn("baseline", baseline)
        .where(F.col("n_failed") > F.col("baseline") * F.lit(factor))
        .select(
            "table_name",
            "check_id",
            "run_ms",
            "n_failed",
            "baseline",
            F.when(F.col("baseline") == 0, F.lit(None).cast("double"))
            .otherwise(F.col("n_failed") / F.col("baseline"))
            .alias("ratio"),
        )
    )


def listed_keys(obs: DataFrame) -> DataFrame:
    """One row per observation and distinct listed key: ``table_name, check_id, run_ms, row_key``."""
    return obs.select(
        "table_name", "check_id", "run_ms", F.explode(F.array_distinct("keys")).alias("row_key")
    )


def ranked_observations(obs: DataFrame, top: int) -> DataFrame:
    """The ``top`` most recent observations per table and check, with ``recency`` 1 = newest."""
    w = Window.partitionBy("table_name", "check_id").orderBy(F.desc("run_ms"))
    return obs.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= top)


def new_and_fixed(obs: DataFrame) -> DataFrame:
    """Keys listed in exactly one of the last two results of each check: ``new`` or ``fixed``."""
    last2 = ranked_observations(obs, 2)
    keys = last2.select("table_name", "check_id", "recency", F.explode(F.array_distinct("keys")).alias("row_key"))
    per_key = keys.groupBy("table_name", "check_id", "row_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("recency").alias("r")
    )
    return per_key.where(F.col("n") == 1).select(
        "table_name", "check_id", "row_key", F.when(F.col("r") == 1, "new").otherwise("fixed").alias("status")
    )


def persistent(obs: DataFrame, runs: int = 3) -> DataFrame:
    """Keys listed in each of the last ``runs`` results of checks having at least that many."""
    last = ranked_observations(obs, runs)
    enough = (
        last.groupBy("table_name", "check_id")
        .agg(F.count(F.lit(1)).alias("n_obs"), F.min("run_ms").alias("first_run_ms"))
        .where(F.col("n_obs") == runs)
    )
    keys = last.select("table_name", "check_id", F.explode(F.array_distinct("keys")).alias("row_key"))
    per_key = keys.groupBy("table_name", "check_id", "row_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.where(F.col("n") == runs)
        .join(enough, ["table_name", "check_id"])
        .select("table_name", "check_id", "row_key", "first_run_ms")
    )


def key_history(obs: DataFrame) -> DataFrame:
    """Per table and listed key: results listing it, distinct checks, first and last run."""
    return listed_keys(obs).groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_distinct("check_id").alias("n_checks"),
        F.min("run_ms").alias("first_run_ms"),
        F.max("run_ms").alias("last_run_ms"),
    )


SAVE = ("campaign", "table_name", "run_ms")


def counting_saves(runs: DataFrame) -> DataFrame:
    """The last finished attempt of each campaign, table and run; clocks play no part."""
    return runs.groupBy(*SAVE).agg(F.max("attempt").alias("attempt"))


def saved_history(saves: DataFrame, cells: DataFrame, failing_rows: DataFrame) -> DataFrame:
    """What audits saved as one typed history: ``campaign, table_name, run_ms, check_id, n_failed, keys, n_rows``.

    ``saves`` names the attempts that count (:func:`counting_saves`); cells and failing rows of any
    other attempt are left out. ``n_failed`` and ``keys`` come from a check's result cell, ``n_rows``
    counts the failing rows saved beside it, repeats included; a side that is missing counts zero.
    A save that found no failure gives one row without a check id.
    """
    key = [*SAVE, "attempt"]
    of_cells = (
        cells.where(parseable(cells))
        .select(
            *key,
            _qual_part(1).alias("check_id"),
            _qual_part(3).cast("bigint").alias("n_failed"),
            F.sort_array(split_keys(decode_utf8("value"))).alias("keys"),
        )
        .groupBy(*key, "check_id")
        .agg(F.max(F.struct("n_failed", "keys")).alias("cell"))
    )
    of_rows = failing_rows.groupBy(*key, "check_id").agg(F.count(F.lit(1)).alias("n_rows"))
    found = of_cells.join(of_rows, [*key, "check_id"], "full_outer")
    return saves.join(found, key, "left").select(
        *SAVE,
        "check_id",
        F.coalesce("cell.n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        F.coalesce("cell.keys", F.array().cast("array<string>")).alias("keys"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )
