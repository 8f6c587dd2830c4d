"""Jobs over the raw cell exports: current values, records, wide tables and export health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.operators import cells as C
from cellvet.operators.current import cells_to_records, cells_to_wide, current_cells
from cellvet.operators.folders import write_attempt
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog, read_cells

# Data fields of a contact row (family d), in the order of the wide contact table.
CONTACT_FIELDS = ["Nom", "Prenom", "Civilite", "Fonction", "Telephone", "Email", "IdSite", "tGerance"]
# Fields of a user row (family d) in the wide user table.
USER_FIELDS = ["PhoneNumber", "tGerance", "Login", "Actif"]

SOURCES = {"site": "site_cells", "contact": "contact_cells", "user": "user_cells"}


def _cells(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    return default_catalog(data_dir).cells(spark, export)


def all_sources(spark: SparkSession, data_dir: str, names=("site", "contact", "user")) -> DataFrame:
    """The three register exports in one DataFrame, tagged ``source``."""
    return C.tagged_union({n: _cells(spark, data_dir, SOURCES[n]) for n in names})


def current_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every field of every site."""
    return current_cells(_cells(spark, data_dir, "site_cells")).select("row_key", "field", "value", "ts")


def contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact folded into one sparse record: a map from field to current value."""
    return cells_to_records(_cells(spark, data_dir, "contact_cells"))


def contact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact export as a wide table, one nullable column per data field."""
    return cells_to_wide(_cells(spark, data_dir, "contact_cells"), {f"d:{q}": q for q in CONTACT_FIELDS})


def invalid_utf8_cells(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Site and contact cells whose bytes are not UTF-8, with a readable rendering.

    They are written to the table ``quarantine`` under ``results_dir`` (by default a new folder) and read back.
    """
    both = all_sources(spark, data_dir, ("site", "contact"))
    bad = C.invalid_utf8_cells(both, by=("source",))
    return spark.read.parquet(write_attempt(bad, results_dir or scratch_path(spark, "invalid-cells"), "quarantine"))


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells the site export holds more than once."""
    return C.duplicate_cells(_cells(spark, data_dir, "site_cells"))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site fields whose newest version is ambiguous (several values at the newest ts)."""
    return C.version_conflicts(_cells(spark, data_dir, "site_cells"))


def versions_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version depth per site field."""
    return C.versions_per_field(_cells(spark, data_dir, "site_cells"))


def daily_write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell writes per source, field and UTC day."""
    return C.daily_write_volume(all_sources(spark, data_dir), by=("source",))


def hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 site rows holding the most cells."""
    return C.hot_rows(_cells(spark, data_dir, "site_cells"), top=20)


def user_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user export as a wide table of its four data fields (current values)."""
    return cells_to_wide(_cells(spark, data_dir, "user_cells"), {f"d:{q}": q for q in USER_FIELDS})


def bulk_load_cells(spark: SparkSession, data_dir: str, ts_ms: int = 1782864000000) -> DataFrame:
    """Cells seeded from the wide user table: one per row and non-null column, version ``ts_ms``.

    The cells are written to a target cell table under the shared folder and read back with
    the cell schema.
    """

    target = scratch_path(spark, "bulk-load")
    C.wide_to_cells(user_wide(spark, data_dir), "row_key", USER_FIELDS, "d", ts_ms).write.parquet(target)
    cells = read_cells(spark, target)
    return cells.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"), "ts")


# Expected-result SQL (DuckDB) for the raw-cell health checks.
DUPLICATE_CELLS_SQL = r"""
SELECT row_key, family || ':' || qualifier AS field, ts, value, count(*) AS n_copies
FROM site_cells GROUP BY row_key, family, qualifier, ts, value HAVING count(*) >= 2
"""

VERSIONS_PER_FIELD_SQL = r"""
WITH per_row AS (
  SELECT family || ':' || qualifier AS field, row_key, count(DISTINCT ts) AS n
  FROM site_cells GROUP BY 1, 2)
SELECT field, count(*) AS n_rows, sum(n)::BIGINT AS n_versions, max(n) AS max_versions,
       arg_min(row_key, (-n, row_key)) AS top_row
FROM per_row GROUP BY field
"""

DAILY_WRITE_VOLUME_SQL = r"""
WITH c AS (
  SELECT 'site' AS source, * FROM site_cells
  UNION ALL SELECT 'contact', * FROM contact_cells
  UNION ALL SELECT 'user', * FROM user_cells)
SELECT source, family || ':' || qualifier AS field,
       DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day,
       count(*) AS n_cells, count(DISTINCT row_key) AS n_rows,
       count(DISTINCT (row_key, family, qualifier, ts, value)) AS n_distinct_cells
FROM c GROUP BY 1, 2, 3
"""

HOT_ROWS_SQL = r"""
WITH per_row AS (
  SELECT row_key, count(*) AS n_cells, count(DISTINCT (family, qualifier)) AS n_fields
  FROM site_cells GROUP BY row_key)
SELECT CAST(row_number() OVER (ORDER BY n_cells DESC, row_key) AS INTEGER) AS rank, row_key, n_cells, n_fields,
       n_cells / (SELECT count(*) FROM site_cells) AS share
FROM per_row ORDER BY n_cells DESC, row_key LIMIT 20
"""
