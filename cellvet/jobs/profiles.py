"""Profiling jobs over current values of the register exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.functions.text import decode_utf8, field_name
from cellvet.jobs.cells import _cells, all_sources
from cellvet.operators import profile as P
from cellvet.operators.current import current_cells


def current_by_source(spark: SparkSession, data_dir: str, names=("site", "contact", "user")) -> DataFrame:
    """Current values of every field of every row, tagged with the source export."""
    cells = all_sources(spark, data_dir, names)
    newest = cells.groupBy("source", "row_key", "family", "qualifier").agg(F.max(F.struct("ts", "value")).alias("v"))

    return newest.select(
        "source", "row_key", field_name().alias("field"), decode_utf8(F.col("v.value")).alias("value")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows of each source holding each field, and rows where it is empty."""
    cur = current_by_source(spark, data_dir)
    rows = all_sources(spark, data_dir).select("source", "row_key").distinct()
    return P.field_completeness(cur, rows)


def field_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent current values of every site field."""
    cur = current_cells(_cells(spark, data_dir, "site_cells"))
    return P.top_values(cur, k=5)


def field_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value shapes of contact fields, with counts and an example."""
    return P.value_shapes(current_cells(_cells(spark, data_dir, "contact_cells")))


def rare_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact values whose shape is rare for their field."""
    return P.rare_shapes(current_cells(_cells(spark, data_dir, "contact_cells")), 0.005)


def field_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics of current values per source and field."""
    return P.length_stats(current_by_source(spark, data_dir))


def case_space_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-like values spelt in several ways that differ by case or surrounding space."""
    return P.case_space_variants(current_by_source(spark, data_dir))


def unicode_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that differ only in Unicode composition."""
    return P.unicode_form_variants(current_by_source(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct current values per source and field."""
    return P.approx_distinct(current_by_source(spark, data_dir), rsd=0.01)


def approx_value_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of contact value lengths per field."""
    return P.approx_length_quantiles(current_cells(_cells(spark, data_dir, "contact_cells")))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter current values of each site field with their estimated share."""
    return P.heavy_hitters(current_cells(_cells(spark, data_dir, "site_cells")), min_share=0.02, max_error=0.0025)
