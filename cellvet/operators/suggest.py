"""Learning from the data: draft format rules, value anomaly scores, failure forecasts.

* :func:`suggest_rules` turns the commonest value shapes of a field into a whole-value pattern
  (``99999`` → ``[0-9]{5}``) and measures, with the same whole-value matching an audit uses,
  how many current values the draft accepts.
* :func:`anomaly_scores` scores each current value by the rarity of its shape within its field
  and by how far its length lies from the field's typical length.
* :func:`forecast_failures` fits a least-squares line through each check's recent failure
  counts against run time and extrapolates it to the next run.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellvet.functions.text import value_shape
from cellvet.operators.profile import join_shape_counts, shape_counts
from cellvet.session import scratch_path
from cellvet.udf import ship_by_value

ship_by_value(__name__)

_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]"}


def _atom(ch: str) -> str:
    if ch in _CLASSES:
        return _CLASSES[ch]
    if ch == "\n":
        return r"\n"
    if ch == "\r":
        return r"\r"
    return re.escape(ch)


def shape_pattern(shape: str, collapsed: bool = False) -> str:
    """A Java pattern accepting exactly the values of one shape.

    Exact shapes turn runs into counted classes (``99999`` → ``[0-9]{5}``); collapsed shapes
    (each run reduced to one character) accept runs of any length (``Aa`` → ``[A-Z]+[a-z]+``).
    """
    if collapsed:
        return "".join(_atom(ch) + "+" for ch in shape)
    out = []
    for m in re.finditer(r"(.)\1*", shape, flags=re.S):
        ch, n = m.group(1), len(m.group(0))
        out.append(_atom(ch) if n == 1 else f"{_atom(ch)}{{{n}}}")
    return "".join(out)


@F.pandas_udf(T.StringType())
def shape_patterns(shapes: pd.Series, collapsed: pd.Series) -> pd.Series:
    """Arrow-batched :func:`shape_pattern` over a column of (already aggregated) shapes."""
    return pd.Series([shape_pattern(s, bool(c)) for s, c in zip(shapes, collapsed)])


def collapse_runs(shape):
    """A shape with every run of one character reduced to that character."""
    return F.regexp_replace(shape, r"(?s)(.)\1+", "$1")


def _pick_shapes(shaped: DataFrame, shape_col: str, collapsed: bool, coverage: float, max_alternatives: int, by) -> DataFrame:
    counts = shaped.groupBy(*by, "field", F.col(shape_col).alias("shape")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by, "field").orderBy(F.desc("n"), F.asc("shape"))
    ranked = (
        counts.withColumn("rank", F.row_number().over(w))
        .withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*by, "field")))
    )
    # keep shapes, most frequent first, until their rows reach the coverage target
    picked = ranked.where(
        (F.col("rank") <= max_alternatives) & ((F.col("cum") - F.col("n")) < F.col("total") * coverage)
    ).withColumn("pattern", shape_patterns("shape", F.lit(collapsed)))
    return picked.groupBy(*by, "field").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "pattern"))), lambda x: x["pattern"]), "|"
        ).alias("pattern"),
        F.count(F.lit(1)).alias("n_shapes"),
        (F.sum("n") / F.first("total")).alias("coverage"),
        F.first("total").alias("n_rows"),
        F.lit(2 if collapsed else 1).alias("level"),
    )


def suggest_rules(current: DataFrame, coverage: float = 0.95, max_alternatives: int = 5, by=("source",)) -> DataFrame:
    """One draft rule per field, as an alternation of at most ``max_alternatives`` shapes.

    Exact shapes are preferred when the most frequent ones reach ``coverage`` of the field's
    rows; otherwise run-collapsed shapes are used when they cover more. Returns ``by..., field,
    pattern, n_shapes, coverage, n_rows, level``. Only shape counts (a small aggregate per field)
    reach the pattern builder; values never leave the executors.
    """
    shaped = current.select(*by, "field", value_shape("value").alias("exact")).withColumn(
        "collapsed", collapse_runs(F.col("exact"))
    )
    both = _pick_shapes(shaped, "exact", False, coverage, max_alternatives, by).unionByName(
        _pick_shapes(shaped, "collapsed", True, coverage, max_alternatives, by)
    )
    score = F.when(F.col("coverage") >= coverage, 10 - F.col("level")).otherwise(F.col("coverage"))
    cols = ["pattern", "n_shapes", "coverage", "n_rows", "level"]
    best = both.groupBy(*by, "field").agg(F.max_by(F.struct(*cols), score).alias("b"))
    return best.select(*by, "field", *[F.col(f"b.{c}").alias(c) for c in cols])


def anomaly_scores(current: DataFrame, by=("source",)) -> DataFrame:
    """Score every current value: ``-log2(shape share) + |length z-score|``; higher is stranger.

    Shape counts are joined back without a hot key (common shapes broadcast, bounded in number);
    per-field length statistics are one row per field. A value is as long as its shape, so these come from
    the shape counts. Values with their shapes are worked out once and written to the shared folder.
    """
    spark = current.sparkSession
    folder = scratch_path(spark, "anomalies")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    shaped = store(current.select(*by, "row_key", "field", "value", value_shape("value").alias("shape")), "shapes")
    counts = store(shape_counts(shaped, by), "counts")
    sized = counts.where("shape is not null").groupBy(*by, "field", F.length("shape").alias("len")).agg(F.sum("n_shape").alias("n"))
    means = sized.groupBy(*by, "field").agg((F.sum(F.col("n") * F.col("len")) / F.sum("n")).alias("mean_len"))
    spread = F.sqrt(F.sum(F.col("n") * (F.col("len") - F.col("mean_len")) ** 2) / F.sum("n"))
    lengths = sized.join(means, [*by, "field"]).groupBy(*by, "field", "mean_len").agg(spread.alias("sd_len"))
    scored = join_shape_counts(shaped, counts, by).withColumn("len", F.length("shape")).join(F.broadcast(lengths), [*by, "field"])
    z = F.when(F.col("sd_len") > 0, F.abs(F.col("len") - F.col("mean_len")) / F.col("sd_len")).otherwise(F.lit(0.0))
    return scored.select(
        *by,
        "row_key",
        "field",
        "value",
        "shape",
        "shape_share",
        z.alias("length_z"),
        (-F.log2("shape_share") + z).alias("score"),
    )


def forecast_failures(obs: DataFrame) -> DataFrame:
    """Next-run failure forecast per table and check from all its observations.

    The next run is expected one median gap after the last; the forecast is the least-squares
    line through (run time, failures) at that time, clamped at zero; with fewer than three
    observations it is the last count.
    """
    wg = Window.partitionBy("table_name", "check_id").orderBy("run_ms")
    gaps = obs.withColumn("gap", F.col("run_ms") - F.lag("run_ms").over(wg))
    fit = gaps.groupBy("table_name", "check_id").agg(
        F.count(F.lit(1)).alias("n_history"),
        F.max("run_ms").alias("last_run_ms"),
        F.max_by("n_failed", "run_ms").alias("last_n_failed"),
        F.percentile_approx("gap", 0.5).alias("gap"),
        F.regr_slope(F.col("n_failed").cast("double"), F.col("run_ms") / F.lit(86_400_000.0)).alias("slope"),
        F.regr_intercept(F.col("n_failed").cast("double"), F.col("run_ms") / F.lit(86_400_000.0)).alias("intercept"),
    )
    next_ms = F.col("last_run_ms") + F.coalesce(F.col("gap"), F.lit(0))
    line = F.col("intercept") + F.col("slope") * (next_ms / F.lit(86_400_000.0))
    forecast = F.when((F.col("n_history") >= 3) & F.col("slope").isNotNull(), F.greatest(line, F.lit(0.0))).otherwise(
        F.col("last_n_failed").cast("double")
    )
    return fit.select(
        "table_name",
        "check_id",
        "n_history",
        "last_run_ms",
        "last_n_failed",
        next_ms.cast("bigint").alias("next_run_ms"),
        forecast.alias("forecast_n_failed"),
        F.when(F.col("n_history") >= 3, "linear").otherwise("last").alias("method"),
    )


def rule_accepts(current: DataFrame, rules: DataFrame, by=("source",)) -> DataFrame:
    """Share of current values each draft rule accepts, with whole-value matching.

    The rule pattern is data here (one per field), so it is applied as a column pattern.
    """
    joined = current.join(rules.select(*by, "field", "pattern"), [*by, "field"])
    ok = F.expr("value rlike concat('\\\\A(?:', pattern, ')\\\\z')")
    return joined.groupBy(*by, "field").agg(F.avg(ok.cast("double")).alias("accepted"))


__all__ = ["anomaly_scores", "forecast_failures", "rule_accepts", "shape_pattern", "suggest_rules"]
