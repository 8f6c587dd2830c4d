"""Failures of each check by groups of rows, with subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.plans.campaign import Check
from cellvet.plans.checks import ValueOf, check_column


def failure_breakdown(rows: DataFrame, checks: Sequence[Check], value_of: ValueOf, system: Column, changed_ms: Column) -> DataFrame:
    """``check_id, grain, system, month, n_rows, n_failed, share`` for each group of rows.

    ``grain`` names the columns that make the groups: ``system_month``, ``system``, ``month`` or ``all``; the
    others are null. So is ``system`` for rows without one. Months are in UTC. Checks that share an id are one.
    """
    ids = list(dict.fromkeys(c.check_id for c in checks))
    failed = {i: F.lit(False) for i in ids}
    for c in checks:
        failed[c.check_id] = failed[c.check_id] | ~check_column(c, value_of)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(changed_ms / 86_400_000).cast("int"))
    flags = [failed[i].alias(f"f{n}") for n, i in enumerate(ids)]
    groups = rows.select(system.alias("system"), F.trunc(day, "month").alias("month"), *flags).cube("system", "month")
    grain = F.element_at(F.array(*map(F.lit, ("system_month", "system", "month", "all"))), F.grouping_id().cast("int") + 1)
    counts = groups.agg(grain.alias("grain"), F.count("*").alias("n_rows"), *[F.count_if(f"f{n}").alias(f"f{n}") for n in range(len(ids))])
    each = [F.struct(F.lit(i).alias("check_id"), F.col(f"f{n}").alias("n_failed")) for n, i in enumerate(ids)]
    lines = counts.select("grain", "system", "month", "n_rows", F.inline(F.array(*each)))
    return lines.select("check_id", "grain", "system", "month", "n_rows", "n_failed", (F.col("n_failed") / F.col("n_rows")).alias("share"))
