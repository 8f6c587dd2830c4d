"""Reading cell exports and campaign documents with declared schemas.

A cell export is the flat form of a wide-column table: one row per stored cell version,
``(row_key, family, qualifier, value, ts)``. Reading with a declared schema (rather than
inferring one) makes a drifted export fail loudly and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.LongType()),
    ]
)

CAMPAIGN_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("dir_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def read_cells(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan a cell export with the declared cell schema."""
    return spark.read.format(fmt).options(**options).schema(CELL_SCHEMA).load(path)


def read_campaign_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table of campaign files: one row per file with its path, folder, name and text."""
    return spark.read.format(fmt).schema(CAMPAIGN_DOCS_SCHEMA).load(path)


def read_campaign_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of campaign files as a documents table.

    Every regular file under ``root`` (any depth) becomes one row with the documents schema:
    ``path`` (scheme removed), ``dir_path`` (its folder), ``file_name``, ``body`` (the text,
    invalid UTF-8 replaced) and ``modified_at``. Which files count as campaigns is decided later,
    per folder, from the file names.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace(F.col("path"), "^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/")
    path = F.regexp_replace(path, "^/+", "/")
    return files.select(
        path.alias("path"),
        F.regexp_extract(path, "^(.*)/[^/]*$", 1).alias("dir_path"),
        F.regexp_extract(path, "([^/]*)$", 1).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan an ordinary table (schema from the files), for campaigns on wide layouts."""
    return spark.read.format(fmt).options(**options).load(path)


@dataclass(frozen=True)
class Catalog:
    """Maps a campaign location (``namespace:table``) to the cell export that holds it.

    ``root`` is the folder of the exports; ``tables`` maps location names to export names, read
    as ``<root>/<name>.parquet`` unless ``paths`` gives a full path. Campaigns come from the
    ``campaign_docs`` export, or from a folder tree of campaign files when ``campaign_tree`` is
    given.
    """

    root: str
    tables: dict[str, str] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    fmt: str = "parquet"
    campaign_tree: str | None = None

    def path_of(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def knows(self, location_table: str) -> bool:
        return location_table in self.tables

    def cells_for(self, spark: SparkSession, location_table: str) -> DataFrame:
        if location_table not in self.tables:
            raise ValueError(f"unknown location table {location_table!r}")
        return read_cells(spark, self.path_of(self.tables[location_table]), self.fmt)

    def docs(self, spark: SparkSession, name: str = "campaign_docs") -> DataFrame:
        if self.campaign_tree:
            return read_campaign_tree(spark, self.campaign_tree)
        return read_campaign_docs(spark, self.path_of(name), self.fmt)

    def cells(self, spark: SparkSession, name: str) -> DataFrame:
        return read_cells(spark, self.path_of(name), self.fmt)


# Location tables of the customer register and the exports that hold their cells.
DEFAULT_TABLES = {
    "crm:Site": "site_cells",
    "crm:Contact": "contact_cells",
    "crm:User": "user_cells",
}


def default_catalog(root: str, campaign_tree: str | None = None) -> Catalog:
    """The customer-register catalog rooted at ``root`` (campaigns optionally from a folder tree)."""
    return Catalog(root=root, tables=dict(DEFAULT_TABLES), campaign_tree=campaign_tree)


def scan_location(spark: SparkSession, location: dict) -> tuple[DataFrame, str, list[str]]:
    """Scan the table a campaign location names; returns ``(df, layout, key columns)``.

    ``location`` holds ``type`` (a Spark source format such as ``parquet``, or ``table`` for a
    catalog table), ``path`` or ``table``, optional ``options``, ``key`` (one or more columns,
    default ``row_key``) and ``layout`` (``wide``, ``records`` or ``cells``; default ``cells`` for
    the cell schema and ``wide`` otherwise).
    """
    kind = location.get("type")
    options = location.get("options") or {}
    if kind == "table":
        df = spark.table(location["table"])
    elif location.get("path"):
        df = spark.read.format(kind).options(**options).load(location["path"])
    else:
        raise ValueError(f"location needs a path or a catalog table: {location!r}")
    key = location.get("key") or "row_key"
    keys = [key] if isinstance(key, str) else list(key)
    default_layout = "cells" if set(CELL_SCHEMA.fieldNames()) <= set(df.columns) else "wide"
    layout = location.get("layout") or default_layout
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key column(s) {missing} not in {df.columns}")
    if layout == "cells":
        df = df.select(*[df[c].cast(t.dataType) for c, t in zip(CELL_SCHEMA.fieldNames(), CELL_SCHEMA.fields)])
    return df, layout, keys
