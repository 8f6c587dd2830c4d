"""Fields whose values have lately been written in other formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.functions.text import decode_utf8, field_name


def value_format(value: Column) -> Column:
    """Digits as 9, runs of capital letters as one A, runs of small letters as one a (ASCII)."""
    for kind, sign in (("[0-9]", "9"), ("[A-Z]+", "A"), ("[a-z]+", "a")):
        value = F.regexp_replace(value, kind, sign)
    return value


def format_drift(cells: DataFrame, since_ms: int) -> DataFrame:
    """``source, field, n_before, n_after, drift, risen`` for each field of ``cells`` (with a ``source`` column).

    Repeats of a cell are one write. ``drift`` is the share of writes that would need another format for both
    sides of ``since_ms`` to look the same, ``risen`` the format that gained most. Both are null for fields
    written on one side only.
    """
    writes = cells.select("source", "row_key", "family", "qualifier", "ts", "value").distinct()
    late = F.col("ts") >= since_ms
    formats = writes.groupBy("source", field_name().alias("field"), value_format(decode_utf8()).alias("format")).agg(
        F.count_if(~late).alias("before"), F.count_if(late).alias("after")
    )
    totals = formats.groupBy("source", "field").agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    whole = lambda name: F.col(name).cast("decimal(18, 0)")
    rise = whole("after") * whole("n_before") - whole("before") * whole("n_after")  # exact, so ties are ties
    rises = formats.join(totals, ["source", "field"]).withColumn("rise", rise)
    found = rises.groupBy("source", "field", "n_before", "n_after").agg(
        F.sum(F.abs(F.try_divide("after", "n_after") - F.try_divide("before", "n_before"))).alias("moved"),
        F.min(F.when(F.col("rise") > 0, F.struct(-F.col("rise"), "format"))).alias("most"),
    )
    return found.select("source", "field", "n_before", "n_after", (F.col("moved") / 2).alias("drift"), F.col("most.format").alias("risen"))
