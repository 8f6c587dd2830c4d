"""Operators over raw cell versions: repeats, version conflicts, depth, volume and hot rows.

These read the export as stored (every version, every repeat) and are the health checks of an
export before any audit: overlapping exports show up as repeated cells, racing writers as
same-timestamp conflicts, and placeholder rows as rows holding a large share of all cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellvet.functions.text import decode_utf8, field_name, is_utf8

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "ts")


def tagged_union(parts: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Union several cell exports, tagging each row with the name of its source."""
    out = None
    for name, df in parts.items():
        tagged = df.select(F.lit(name).alias(column), *CELL_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def cell_copies(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct cells with their number of occurrences: ``by..., row_key, family, qualifier, value, ts, n_copies``."""
    return cells.groupBy(*by, *CELL_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Cells stored more than once (all five parts equal, values compared as bytes)."""
    return (
        cell_copies(cells)
        .where(F.col("n_copies") >= 2)
        .select("row_key", field_name().alias("field"), "ts", "value", "n_copies")
    )


def invalid_utf8_cells(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct cells whose value is not well-formed UTF-8, with a repaired rendering."""
    bad = cells.where(~is_utf8("value"))
    return cell_copies(bad, by).select(
        *by,
        "row_key",
        field_name().alias("field"),
        "ts",
        "value",
        decode_utf8("value").alias("shown"),
        "n_copies",
    )


def version_conflicts(cells: DataFrame) -> DataFrame:
    """Fields whose newest version is ambiguous: several distinct values at the newest ``ts``.

    ``n_values`` counts the distinct values at that ``ts``; ``chosen`` is the greatest (as bytes),
    the one a current-value read returns.
    """
    per_ts = cells.groupBy("row_key", "family", "qualifier", "ts").agg(
        F.count_distinct("value").alias("n_values"), F.max("value").alias("chosen")
    )
    newest = per_ts.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("ts", "n_values", "chosen")).alias("top")
    )
    return newest.where(F.col("top.n_values") >= 2).select(
        "row_key",
        field_name().alias("field"),
        F.col("top.ts").alias("ts"),
        F.col("top.n_values").alias("n_values"),
        decode_utf8(F.col("top.chosen")).alias("chosen"),
    )


def versions_per_field(cells: DataFrame) -> DataFrame:
    """Per field: rows having it, versions kept (distinct ``ts``), deepest row and its depth."""
    per_row = (
        cells.select("row_key", field_name().alias("field"), "ts")
        .groupBy("field", "row_key")
        .agg(F.count_distinct("ts").alias("n"))
    )
    return per_row.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n").alias("n_versions"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("row_key").alias("k"))).alias("top"),
    ).select(
        "field",
        "n_rows",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        (-F.col("top.neg")).cast("bigint").alias("max_versions"),
        F.col("top.k").alias("top_row"),
    )


def utc_day(ts_ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond timestamp (independent of session zone)."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(86_400_000)).cast("int"))


def daily_write_volume(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cell writes per field and UTC day: all cells, distinct rows and distinct cells."""
    return (
        cells.select(*by, field_name().alias("field"), utc_day(F.col("ts")).alias("day"), *CELL_COLUMNS)
        .groupBy(*by, "field", "day")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.count_distinct("row_key").alias("n_rows"),
            F.count_distinct("row_key", "family", "qualifier", "ts", "value").alias("n_distinct_cells"),
        )
    )


def hot_rows(cells: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` rows holding the most cells (versions and repeats included).

    The table total is a scalar subquery; the top rows come from a distributed top-k
    (ordered take), so only ``top`` rows ever reach a single partition.
    """
    total = cells.select(F.count(F.lit(1))).scalar()
    per_row = (
        cells.select("row_key", "family", "qualifier")
        .groupBy("row_key", "family", "qualifier")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("row_key")
        .agg(F.sum("n").cast("bigint").alias("n_cells"), F.count(F.lit(1)).alias("n_fields"))
    )
    best = per_row.orderBy(F.desc("n_cells"), F.asc("row_key")).limit(top)
    w = Window.orderBy(F.desc("n_cells"), F.asc("row_key"))
    return best.select(
        F.row_number().over(w).alias("rank"),
        "row_key",
        "n_cells",
        "n_fields",
        (F.col("n_cells") / total).alias("share"),
    )


def wide_to_cells(wide: DataFrame, key: str, columns: list[str], family: str, ts_ms: int) -> DataFrame:
    """Seed cells from a wide table: one cell per row and non-null column.

    ``qualifier`` is the column name, ``value`` the text as UTF-8 bytes and ``ts`` the given
    version time. Null columns give no cell, so an all-null row gives none.
    """
    if not columns:
        return wide.sparkSession.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS[:3]]
                                                                    + [T.StructField("value", T.BinaryType()), T.StructField("ts", T.LongType())]))
    long = wide.select(
        F.col(key).cast("string").alias("row_key"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in columns],
    ).unpivot("row_key", columns, "qualifier", "text")
    return long.where(F.col("text").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        F.col("text").cast("binary").alias("value"),
        F.lit(ts_ms).cast("bigint").alias("ts"),
    )
