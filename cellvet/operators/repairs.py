"""Corrected cells for values that fail a format check only through white space or letter case."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.operators.audit import cell_rows, require_plain_checks
from cellvet.plans.campaign import Campaign
from cellvet.plans.checks import pattern_holds


def spellings(value: Column) -> list[Column]:
    """The spellings to try, in order: without white space, then also in upper and in lower case."""
    bare = F.regexp_replace(value, r"[\x09-\x0D\x20]", "")
    return [
        bare,
        F.translate(bare, ascii_lowercase, ascii_uppercase),
        F.translate(bare, ascii_uppercase, ascii_lowercase),
    ]


def repair_cells(cells: DataFrame, campaign: Campaign, ts_ms: int) -> DataFrame:
    """One cell for each current value that another spelling would mend.

    ``row_key, family, qualifier, old_value, value, ts``: ``value`` is the first spelling that meets
    every pattern on the field. ``ts_ms`` must be later than every version in the table, so that
    the repair becomes the current value once loaded. Values that no spelling mends give no cell.
    """
    require_plain_checks(campaign)
    rows = cell_rows(cells, campaign)
    repairs = []
    for field in campaign.checked_fields:
        checks = [c for c in campaign.checks if c.field == field]

        def sound(text: Column) -> Column:
            holds = F.lit(True)
            for check in checks:
                holds = holds & pattern_holds(check, lambda _: text)
            return holds

        old = rows.value_of(field)
        new = F.coalesce(*[F.when(sound(s), s) for s in spellings(old)])
        family, _, qualifier = field.partition(":")
        cell = F.struct(
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            old.alias("old_value"),
            new.alias("value"),
            F.lit(ts_ms).cast("bigint").alias("ts"),
        )
        repairs.append(F.when(old.isNotNull() & ~sound(old) & new.isNotNull(), cell))
    return rows.df.select("row_key", F.inline(F.array_compact(F.array(*repairs))))
