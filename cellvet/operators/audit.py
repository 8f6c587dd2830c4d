"""Running campaigns over tables: the audit plan from cells (or a wide table) to failures.

``audit_failures`` is the heart of every audit: scan → current values of the fields the
campaign reads (one aggregation by row key) → verdicts of every check → failures. Several
campaigns on one table share that single scan and shuffle (:func:`audit_many`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.functions.regex import compiles
from cellvet.operators.current import records_value_accessor, row_values, wide_value_accessor
from cellvet.operators.verdicts import failures, verdicts
from cellvet.plans.campaign import Campaign, Check, CampaignError
from cellvet.plans.checks import check_column, fields_of


def validate_patterns(spark, checks: Sequence[Check]) -> None:
    """Raise :class:`CampaignError` unless every pattern compiles as a Java regex.

    Runs before any table is scanned; the patterns are the campaign's own (a handful of rows).
    """

    pats = sorted({c.regex for c in checks})
    if not pats:
        return
    df = spark.createDataFrame([(p,) for p in pats], "p string")
    bad = [r["p"] for r in df.where(~compiles(F.col("p"))).collect()]
    if bad:
        raise CampaignError(f"invalid pattern(s): {bad}")


def require_plain_checks(campaign: Campaign) -> None:
    """Raise :class:`CampaignError` unless every check has its own id and depends on its field alone."""
    ids = [c.check_id for c in campaign.checks]
    if len(set(ids)) < len(ids) or any(c.kind != "regex" for c in campaign.checks):
        raise CampaignError(f"campaign {campaign.path}: needs regex checks with distinct ids")


def cell_rows(cells: DataFrame, campaign: Campaign | Sequence[Check], as_of_ms: int | None = None,
              with_changed_ms: bool = False, split_scan: bool = False):
    """Current values of every field the checks read, one row per row key of the cells."""
    checks = campaign.checks if isinstance(campaign, Campaign) else tuple(campaign)
    return row_values(cells, fields_of(checks), as_of_ms, with_changed_ms, split_scan)


def audit_failures(
    cells: DataFrame,
    campaign: Campaign,
    *,
    as_of_ms: int | None = None,
    optional: bool = False,
    scoped: bool = False,
    split_scan: bool = False,
) -> DataFrame:
    """Failed verdicts of a campaign over a cell export: ``row_key, field, check_id``.

    ``split_scan`` suits exports partitioned by family and qualifier (see ``row_values``).
    """
    rv = cell_rows(cells, campaign, as_of_ms, split_scan=split_scan)
    return failures(rv.df, campaign.checks, rv.value_of, optional=optional, scoped=scoped)


def audit_verdicts(cells: DataFrame, campaign: Campaign, *, as_of_ms: int | None = None,
                   optional: bool = False, scoped: bool = False) -> DataFrame:
    """Every verdict of a campaign over a cell export: ``row_key, field, check_id, passed``."""
    rv = cell_rows(cells, campaign, as_of_ms)
    return verdicts(rv.df, campaign.checks, rv.value_of, optional=optional, scoped=scoped)


def wide_failures(wide: DataFrame, campaign: Campaign, key: str | Sequence[str] = "row_key") -> DataFrame:
    """Failed verdicts of a campaign over a wide table (one nullable column per field).

    A composite key is encoded with ``to_json(struct(...))`` so that keys cannot collide.
    """
    key_col = _key_column(wide, key)
    return failures(wide, campaign.checks, wide_value_accessor(wide), key=key_col)


def wide_verdicts(wide: DataFrame, campaign: Campaign, key: str | Sequence[str] = "row_key") -> DataFrame:
    key_col = _key_column(wide, key)
    return verdicts(wide, campaign.checks, wide_value_accessor(wide), key=key_col)


def _key_column(df: DataFrame, key: str | Sequence[str]):
    """The row key as text; a null key stops the job (it would vanish from key lists)."""
    if isinstance(key, str):
        key = [key]
    col = df[key[0]].cast("string") if len(key) == 1 else F.to_json(F.struct(*[df[k] for k in key]))
    null_key = F.raise_error(F.lit(f"null row key in column(s) {', '.join(key)}"))
    if len(key) > 1:
        present = F.greatest(*[df[k].isNotNull().cast("int") for k in key]) == 1
        return F.when(present, col).otherwise(null_key.cast("string"))
    return F.coalesce(col, null_key.cast("string"))


def audit_many(cells: DataFrame, campaigns: Sequence[Campaign], *, optional: bool = False) -> DataFrame:
    """Failures of several campaigns on one table, from one scan and one shuffle.

    Returns ``campaign, table_name, row_key, field, check_id``.
    """
    all_checks = [c for camp in campaigns for c in camp.checks]
    rv = row_values(cells, fields_of(all_checks))
    items = []
    for camp in campaigns:
        for c in camp.checks:
            items.append(
                F.when(
                    ~check_column(c, rv.value_of, optional=optional),
                    F.struct(
                        F.lit(camp.path).alias("campaign"),
                        F.lit(camp.table).alias("table_name"),
                        F.lit(c.field).alias("field"),
                        F.lit(c.check_id).alias("check_id"),
                    ),
                )
            )
    if not items:
        return cells.sparkSession.createDataFrame(
            [], "campaign string, table_name string, row_key string, field string, check_id string"
        )
    return rv.df.select("row_key", F.explode(F.array_compact(F.array(*items))).alias("_f")).select(
        "_f.campaign", "_f.table_name", "row_key", "_f.field", "_f.check_id"
    )


def records_failures(records: DataFrame, campaign: Campaign, key: str = "row_key", column: str = "cells") -> DataFrame:
    """Failed verdicts of a campaign over a record table (one map of field values per row)."""
    return failures(records, campaign.checks, records_value_accessor(records, column), key=records[key].cast("string"))


def layout_failures(
    df: DataFrame, campaign: Campaign, layout: str = "cells", key: str | Sequence[str] = "row_key", **opts
) -> DataFrame:
    """Failed verdicts for any input layout: ``cells`` (versioned cell export), ``wide`` (one
    column per field) or ``records`` (a map column ``cells``)."""
    if layout == "cells":
        return audit_failures(df, campaign, **opts)
    if layout == "wide":
        key_col = _key_column(df, key)
        value_of = wide_value_accessor(df)
    elif layout == "records":
        key_col = _key_column(df, key)
        value_of = records_value_accessor(df)
    else:
        raise CampaignError(f"unknown layout {layout!r}")
    return failures(df, campaign.checks, value_of, key=key_col, **opts)


def count_where(rows: DataFrame, keys: Sequence[str], conditions: dict[tuple, dict[str, Column]]) -> DataFrame:
    """For each key tuple of ``conditions``, how many rows meet each of its named conditions.

    One global aggregation with a partial step per task, whatever the number of checks; nothing is
    exploded. Returns ``keys...`` and one count per condition name.
    """
    found = list(conditions.items())
    counts = [F.count_if(c).alias(f"{n}_{i}") for i, (_, cs) in enumerate(found) for n, c in cs.items()]
    lines = [
        F.struct(
            *[F.lit(v).alias(k) for k, v in zip(keys, values)],
            *[F.col(f"{n}_{i}").alias(n) for n in cs],
        )
        for i, (values, cs) in enumerate(found)
    ]
    return rows.agg(*counts).select(F.inline(F.array(*lines)))
