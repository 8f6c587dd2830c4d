"""Tell documents apart by id and text, and bring decisions about them back to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(row_id: str, text: str) -> Column:
    """A hash of a row's id and text: equal for repeated rows, never null."""
    return F.xxhash64(f"`{row_id}`", f"`{text}`")


def take_rows(docs: DataFrame, copies: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as often as ``copies`` (``key, copies``; see ``text_key``) says, others not at all.

    ``copies`` has one row per key and counts for all repeated rows of that key together.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(text_key(row_id, text).alias("key"), F.struct(*columns).alias("row")).join(copies, "key")
    once = keyed.dropDuplicates(["key"]).where("copies > 0")
    return once.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
