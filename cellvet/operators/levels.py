"""When the usual failure count of a check moved to another level, and how the failing rows turn over."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellvet.udf import ship_by_value

ship_by_value(__name__)

LEVELS = "table_name string, check_id string, from_run_ms bigint, to_run_ms bigint, n_runs bigint, mean_failed double, change double"
#: Costs this close are equal.
TIE = 1e-9


def level_starts(counts: np.ndarray, penalty: float = 1.0) -> list[int]:
    """Where the levels of a series of counts begin, in the split of least total cost.

    A level costs ``penalty`` plus the squared distances of ``ln(1 + count)`` from its mean. Of equal splits
    the one with the fewest levels counts, then the one with the earliest changes. Works back from the end:
    the best split of each tail follows from those of the shorter ones.
    """
    x = np.log1p(counts.astype(np.float64))
    x = x - x.mean()  # sums of squares keep their digits
    n = len(x)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cost, levels, after = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        end = np.arange(i + 1, n + 1)
        spread = squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i)
        total = penalty + np.maximum(spread, 0) + cost[end]
        best = np.flatnonzero(total <= total.min() + TIE)
        best = best[levels[end[best]] == levels[end[best]].min()]
        after[i] = end[best[0]]
        cost[i], levels[i] = total[best[0]], levels[after[i]] + 1
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def failure_levels(observed: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Levels of each check's failure count: ``table_name, check_id, from_run_ms, to_run_ms, n_runs, mean_failed,
    change``.

    ``observed`` has ``table_name, check_id, run_ms, n_failed``, without retry copies; of several counts at one
    time the greatest stands. ``change`` is the step from the mean of the level before, null for the first. One
    task holds the run times and counts of one check, no keys.
    """

    def split(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.sort_values("run_ms")
        starts = level_starts(runs["n_failed"].to_numpy(), penalty)
        number = np.searchsorted(starts, np.arange(len(runs)), "right")
        found = runs.groupby(number).agg(
            table_name=("table_name", "first"), check_id=("check_id", "first"), from_run_ms=("run_ms", "min"),
            to_run_ms=("run_ms", "max"), n_runs=("run_ms", "size"), mean_failed=("n_failed", "mean"),
        )
        return found.assign(change=found["mean_failed"].diff())

    runs = observed.groupBy("table_name", "check_id", "run_ms").agg(F.max("n_failed").alias("n_failed"))
    levels = runs.groupBy("table_name", "check_id").applyInPandas(split, LEVELS)
    return levels.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def monthly_sketches(parsed: DataFrame, log_entries: int = 14) -> DataFrame:
    """``table_name, month, rows``: a theta sketch of the distinct keys that results of a month list.

    Sketches have a fixed size whatever they count, and merge, so later months need not read earlier results
    again. ``log_entries`` 14 gives a standard error of 0.8 percent. A month whose results list no key has an
    empty sketch. ``parsed`` has ``table_name, run_ms, keys``.
    """
    month = F.trunc(F.timestamp_millis("run_ms").cast("date"), "month")
    keys = parsed.select("table_name", month.alias("month"), F.explode_outer("keys").alias("key"))
    return keys.groupBy("table_name", "month").agg(F.theta_sketch_agg("key", log_entries).alias("rows"))


def shared_failing_rows(sketches: DataFrame) -> DataFrame:
    """``table_name, first_month, second_month, est_either, est_both`` for each pair of months of a table."""
    first = sketches.select("table_name", F.col("month").alias("first_month"), F.col("rows").alias("a"))
    second = sketches.select("table_name", F.col("month").alias("second_month"), F.col("rows").alias("b"))
    pairs = first.join(second, "table_name").where("first_month <= second_month")
    return pairs.select(
        "table_name", "first_month", "second_month",
        F.theta_sketch_estimate(F.theta_union("a", "b", 14)).cast("double").alias("est_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("est_both"),
    )
