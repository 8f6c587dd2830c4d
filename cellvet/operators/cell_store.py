"""A persistent store of cells, kept by row key and without versions that no audit needs any more."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.operators.folders import commits, record_attempt
from cellvet.sources.cells import CELL_SCHEMA


def needed_versions(cells: DataFrame, from_ms: int) -> DataFrame:
    """The versions that tell every field's value at any moment from ``from_ms`` on, each once.

    These are all newer ones and the newest of the others; of several values with one time the greatest
    bytes stay. One aggregation, which collapses a row that is rewritten constantly within each task.
    """
    later = F.when(F.col("ts") > from_ms, F.col("ts"))  # older versions share one group per field
    kept = cells.groupBy("row_key", "family", "qualifier", later.alias("later")).agg(F.max(F.struct("ts", "value")).alias("v"))
    return kept.select("row_key", "family", "qualifier", "v.value", "v.ts")


class CellStore:
    """Cells under ``root``, hashed by row key into ``buckets`` sorted files.

    Audits of the store group cells by row key without moving them. Exports can be merged in any order, in
    portions or again: what the store holds depends only on the cells it has seen. A merge writes a new folder
    and then records it; so one that stops half-way changes nothing, and readers keep the version they opened.
    """

    def __init__(self, spark: SparkSession, root: str, from_ms: int, buckets: int = 64):
        self.spark, self.root, self.from_ms, self.buckets = spark, root.rstrip("/"), from_ms, buckets

    def cells(self) -> DataFrame | None:
        """The current cells; None before the first merge."""
        last = commits(self.spark, self.root).orderBy(F.desc("seq")).first()
        if last is None:
            return None
        buckets = last["location"].removeprefix("buckets=")
        name = f"cell_store_{uuid.uuid4().hex}"  # only a description of the files, dropped again below
        self.spark.sql(
            f"CREATE TABLE {name} ({CELL_SCHEMA.toDDL()}) USING parquet "
            f"CLUSTERED BY (row_key) SORTED BY (row_key) INTO {buckets} BUCKETS "
            f"LOCATION '{self.root}/{last['location']}/{last['attempt']}'"
        )
        cells = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return cells

    def merge(self, export: DataFrame) -> None:
        """Add the cells of ``export`` to the store."""
        held, new = self.cells(), export.select(*CELL_SCHEMA.fieldNames())
        merged = needed_versions(new if held is None else held.unionByName(new), self.from_ms)
        location, attempt = f"buckets={self.buckets}", f"attempt={uuid.uuid4().hex}"
        name = f"cell_store_{uuid.uuid4().hex}"
        writer = merged.repartition(self.buckets, "row_key").write.bucketBy(self.buckets, "row_key").sortBy("row_key")
        writer.option("path", f"{self.root}/{location}/{attempt}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files stay
        record_attempt(self.spark, self.root, location, attempt)
