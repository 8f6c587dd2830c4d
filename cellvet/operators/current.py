"""From versioned cells to current values (newest version of each field of each row).

A field's current value is its newest cell version: greatest ``ts``, ties broken by the greatest
value bytes, decoded as UTF-8 with each invalid sequence replaced by U+FFFD. Exact repeats of a
cell change nothing. Every reduction here is an aggregation with a map-side partial step, so a
row that is rewritten constantly (a placeholder row can hold a large share of all cells) is
collapsed inside each scan task before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.functions.text import decode_utf8, field_name


def _as_of(cells: DataFrame, as_of_ms: int | None) -> DataFrame:
    return cells if as_of_ms is None else cells.where(F.col("ts") <= F.lit(as_of_ms))


def current_cells(cells: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """One row per ``(row_key, field)``: ``row_key, field, value, ts, raw``.

    ``value`` is the decoded current value, ``raw`` its bytes and ``ts`` its version. With
    ``as_of_ms`` only versions written up to that moment count.
    """
    newest = (
        _as_of(cells, as_of_ms)
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max(F.struct("ts", "value")).alias("v"))
    )
    return newest.select(
        "row_key",
        field_name().alias("field"),
        decode_utf8(F.col("v.value")).alias("value"),
        F.col("v.ts").alias("ts"),
        F.col("v.value").alias("raw"),
    )


def cells_to_records(cells: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """One sparse record per row: ``row_key, cells MAP<field, current value>``.

    Fields without cells are absent from the map; an empty value is present.
    """
    cur = current_cells(cells, as_of_ms)
    return cur.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("cells")
    )


@dataclass
class RowValues:
    """Current values of selected fields, one row per row key of the table.

    ``df`` has ``row_key`` and one column per field; ``value_of(field)`` returns that column, or
    a null string when the field is not among the selected ones (absent everywhere).
    """

    df: DataFrame
    columns: dict[str, str]
    extra: tuple[str, ...] = ()

    def value_of(self, field: str) -> Column:
        name = self.columns.get(field)
        if name is None:
            return F.lit(None).cast("string")
        return F.col(name)


def row_values(
    cells: DataFrame,
    fields: list[str],
    as_of_ms: int | None = None,
    with_changed_ms: bool = False,
    split_scan: bool = False,
) -> RowValues:
    """Current values of ``fields`` for every distinct row key, in one aggregation.

    Rows holding none of the fields are kept (they are exactly the rows that must fail), so
    the cells are not filtered to the fields first: one ``groupBy(row_key)`` takes, per field,
    the greatest ``(ts, value)`` among that field's cells. The partial aggregate runs in the
    scan stage, so only one small row per key and task crosses the shuffle.

    With ``split_scan`` the row keys come from a scan of the key column alone and the values
    from a scan filtered to the wanted fields. For exports partitioned by family and qualifier
    that filter prunes whole folders, so the bytes of unchecked fields (long labels) are never
    read; on unpartitioned files the single scan is cheaper.
    """
    fam = F.col("family")
    qual = F.col("qualifier")
    aggs = []
    columns = {}
    for i, f in enumerate(dict.fromkeys(fields)):
        family, sep, qualifier = f.partition(":")
        if not sep:
            continue
        cond = (fam == F.lit(family)) & (qual == F.lit(qualifier))
        aggs.append(F.max(F.when(cond, F.struct("ts", "value"))).alias(f"_n{i}"))
        columns[f] = f"v{i}"
    extra: tuple[str, ...] = ()
    if with_changed_ms:
        aggs.append(F.max("ts").alias("changed_ms"))
        extra = ("changed_ms",)
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    source = _as_of(cells, as_of_ms)
    if split_scan and columns and not with_changed_ms:
        grouped = _split_scan(source, {f: name[1:] for f, name in columns.items()})
    else:
        grouped = source.groupBy("row_key").agg(*aggs)
    out = grouped.select(
        "row_key",
        *extra,
        *[decode_utf8(F.col(f"_n{name[1:]}.value")).alias(name) for name in columns.values()],
    )
    return RowValues(out, columns, extra)


def _split_scan(cells: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``row_key, _n<i>...`` from a key-only scan and a field-filtered scan, unioned.

    ``fields`` maps each field to the index ``i`` of its ``_n<i>`` column.
    """
    conds = {}
    for f, i in fields.items():
        family, _, qualifier = f.partition(":")
        conds[i] = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    wanted = None
    for c in conds.values():
        wanted = c if wanted is None else wanted | c
    version = "struct<ts:bigint,value:binary>"
    keys = cells.select("row_key", *[F.lit(None).cast(version).alias(f"_n{i}") for i in conds])
    data = cells.where(wanted).select("row_key", *[F.when(c, F.struct("ts", "value")).alias(f"_n{i}") for i, c in conds.items()])
    return keys.unionByName(data).groupBy("row_key").agg(*[F.max(f"_n{i}").alias(f"_n{i}") for i in conds])


def cells_to_wide(cells: DataFrame, fields: dict[str, str], as_of_ms: int | None = None) -> DataFrame:
    """Wide table: ``row_key`` and one nullable column per field, named by ``fields``.

    ``fields`` maps a field name (``family:qualifier``) to its output column name. Rows whose
    cells are all in other fields still appear, with nulls.
    """
    rv = row_values(cells, list(fields), as_of_ms)
    return rv.df.select("row_key", *[rv.value_of(f).alias(name) for f, name in fields.items()])


def wide_value_accessor(wide: DataFrame):
    """Accessor for a wide table: exact (case-sensitive) column lookup, as string; absent → null."""
    names = set(wide.columns)

    def value_of(field: str) -> Column:
        if field not in names:
            return F.lit(None).cast("string")
        return F.col("`" + field.replace("`", "``") + "`").cast("string")

    return value_of


def records_value_accessor(records: DataFrame, column: str = "cells"):
    """Accessor for a record table (``row_key, cells MAP<field, value>``): a missing key is absent."""

    def value_of(field: str) -> Column:
        return F.try_element_at(F.col(column), F.lit(field))

    return value_of
