"""Profiles of current values: completeness, frequent values, shapes, lengths and variants.

Inputs are current cells (``[source,] row_key, field, value``) as produced by
:func:`cellvet.operators.current.current_cells`: one row per row key and field, so counting rows
of a value is counting row keys. Every profile is an aggregation with a partial map-side step;
per-field rankings use a row-number limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellvet.functions.text import fold_case_space, value_shape
from cellvet.udf import ship_by_value

ship_by_value(__name__)


def field_completeness(current: DataFrame, rows: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Per field: rows holding it, rows whose current value is empty, and the share of rows.

    ``rows`` holds the distinct row keys of each source (``by..., row_key``).
    """
    n_rows = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))
    per_field = current.groupBy(*by, "field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("value") == "").alias("n_empty"),
    )
    return per_field.join(n_rows, list(by)).select(
        *by, "field", "n_rows", "n_present", "n_empty", (F.col("n_present") / F.col("n_rows")).alias("share")
    )


def top_values(current: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent current values per field (ties by value, code-point order)."""
    counts = current.groupBy(*by, "field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*by, "field").orderBy(F.desc("n_rows"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, "field", F.col("rank").cast("int").alias("rank"), "value", "n_rows")
    )


def value_shapes(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per field and shape (digits→9, upper→A, lower→a): rows and the smallest example."""
    return (
        current.select(*by, "field", "value", value_shape("value").alias("shape"))
        .groupBy(*by, "field", "shape")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("example"))
    )


# A shape holding at least this share of its field's rows is "common": a field has at most
# 1 / COMMON_SHARE such shapes, which bounds what is broadcast when joining counts back.
COMMON_SHARE = 0.005


def shape_counts(shaped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., field, shape, n_shape, n_field, shape_share`` from per-value shapes."""
    per_shape = shaped.groupBy(*by, "field", "shape").agg(F.count(F.lit(1)).alias("n_shape"))
    per_field = shaped.groupBy(*by, "field").agg(F.count(F.lit(1)).alias("n_field"))
    return per_shape.join(per_field, [*by, "field"]).withColumn(
        "shape_share", F.col("n_shape") / F.col("n_field")
    )


def join_shape_counts(shaped: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach shape counts to every row without a hot join key.

    Common shapes (at least ``COMMON_SHARE`` of their field, so at most ``1 / COMMON_SHARE`` per
    field) are broadcast; rows of the remaining shapes meet their counts in a shuffle join where
    no key holds more than ``COMMON_SHARE`` of a field.
    """
    keys = [*by, "field", "shape"]
    common = counts.where(F.col("shape_share") >= COMMON_SHARE)
    rare = counts.where(F.col("shape_share") < COMMON_SHARE)
    with_common = shaped.join(F.broadcast(common), keys)
    with_rare = shaped.join(F.broadcast(common.select(*keys)), keys, "left_anti").join(rare, keys)
    return with_common.unionByName(with_rare)


def rare_shapes(current: DataFrame, threshold: float = COMMON_SHARE) -> DataFrame:
    """Rows whose value has a shape covering under ``threshold`` of the field's rows.

    The common shapes (bounded in number) are removed through a broadcast anti-join before
    anything is shuffled, so the hot shapes never reach a join partition.
    """
    shaped = current.select("row_key", "field", "value", value_shape("value").alias("shape"))
    counts = shape_counts(shaped)
    keys = ["field", "shape"]
    common = counts.where(F.col("shape_share") >= min(threshold, COMMON_SHARE)).select(*keys)
    candidates = shaped.join(F.broadcast(common), keys, "left_anti")
    rare = counts.where(F.col("shape_share") < threshold).select(*keys, "shape_share")
    return candidates.join(rare, keys).select("row_key", "field", "value", "shape", "shape_share")


def length_stats(current: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Per field: values, min/max/mean length in code points and values spanning lines."""
    n = F.length("value")
    return current.groupBy(*by, "field").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
        F.avg(n).alias("mean_len"),
        F.count_if(F.col("value").rlike("[\\n\\r]")).alias("n_multiline"),
    )


def case_space_variants(current: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Values spelt several ways that differ only by case or surrounding white space."""
    folded = current.select(*by, "field", "row_key", "value", fold_case_space("value").alias("folded")).where(
        F.col("folded") != ""
    )
    per_value = folded.groupBy(*by, "field", "folded", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*by, "field", "folded")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; only non-ASCII values are sent here)."""
    import unicodedata

    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def unicode_form_variants(current: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Values that look identical but differ in Unicode composition (same NFC form).

    Distinct values are reduced first and only those holding a non-ASCII character go through
    the Python normaliser; pure ASCII is already in NFC.
    """
    per_value = current.groupBy(*by, "field", "value").agg(F.count(F.lit(1)).alias("n"))
    non_ascii = F.col("value").rlike("[^\\x00-\\x7F]")
    ascii_part = per_value.where(~non_ascii).withColumn("nfc", F.col("value"))
    other = per_value.where(non_ascii).withColumn("nfc", nfc("value"))
    both = ascii_part.unionByName(other)
    return (
        both.groupBy(*by, "field", "nfc")
        .agg(
            F.count(F.lit(1)).alias("n_forms"),
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_forms") >= 2)
        .select(*by, "field", "nfc", "variants", "n_rows")
    )


def approx_distinct(current: DataFrame, rsd: float = 0.01, by: Sequence[str] = ("source",)) -> DataFrame:
    """HyperLogLog++ estimate of distinct current values per field (``rsd`` relative std dev)."""
    return current.groupBy(*by, "field").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("est_distinct")
    )


def approx_length_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact value counts with approximate median and 99th percentile of value lengths."""
    q = F.percentile_approx(F.length("value"), [0.5, 0.99], accuracy)
    return current.groupBy("field").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "field", "n_values", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p99")
    )


def heavy_hitters(current: DataFrame, min_share: float = 0.02, max_error: float = 0.0025) -> DataFrame:
    """Values holding at least ``min_share`` of their field's rows: ``field, value, est_share``.

    One pass with Spark's frequent-item sketch, whose size is bounded whatever the number of distinct
    values. Every value at ``min_share`` is reported and none below ``min_share - 2 * max_error``.
    """
    least = min_share - max_error
    top = F.expr(f"approx_top_k(value, {int(1 / least) + 1}, {max(1000, int(25 / max_error))})").alias("top")
    found = current.groupBy("field").agg(top, F.count(F.lit(1)).alias("n")).select("field", "n", F.inline("top"))
    share = F.col("count") / F.col("n")
    return found.select("field", F.col("item").alias("value"), share.alias("est_share")).where(share >= least)
