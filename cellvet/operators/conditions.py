"""What rows that pass or fail checks have in common: conditions, and other checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellvet.operators.current import cells_to_records, records_value_accessor, row_values
from cellvet.plans.campaign import Campaign, Check
from cellvet.plans.checks import check_column, fields_of, pattern_holds
from cellvet.session import ensure_checkpoint_dir


def condition_counts(cells: DataFrame, checks: Sequence[Check], least_share: float = 0.01) -> DataFrame:
    """How often checks hold among the rows that share a field value.

    Returns ``field, check_id, where_field, where_value, n_in, n_met, met_share, base_share``: of the
    ``n_in`` rows whose ``where_field`` is ``where_value``, ``n_met`` meet the check's pattern (its own where
    pairs are ignored; checks sharing field and id are one). A value counts if ``least_share`` of all rows
    hold it, so a field has at most ``1 / least_share`` of them. One aggregation over all values serves all
    checks; each row also counts once under no field, which gives the totals.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    merged: dict[tuple[str, str], list[Check]] = {}
    for c in checks:
        merged.setdefault((c.field, c.check_id), []).append(c)
    records = cells_to_records(cells)
    value_of = records_value_accessor(records)
    met = []
    for same in merged.values():
        holds = F.lit(True)
        for c in same:
            holds = holds & pattern_holds(c, value_of)
        met.append(holds)
    pairs = F.transform(F.map_entries("cells"), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")))
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value")))
    held = records.select(F.explode(F.concat(every, pairs)).alias("w"), *[m.alias(f"met{i}") for i, m in enumerate(met)])
    counts = held.groupBy("w").agg(F.count("*").alias("n_in"), *[F.count_if(f"met{i}").alias(f"met{i}") for i in range(len(met))])
    n_rows = cells.select("row_key").distinct().count()
    common = counts.where(F.col("n_in") >= least_share * n_rows).checkpoint()
    total = common.where("w.field is null").first()
    lines = [
        F.struct(
            F.lit(field).alias("field"), F.lit(check_id).alias("check_id"), F.col(f"met{i}").alias("n_met"),
            F.lit(total[f"met{i}"] / n_rows if total else None).cast("double").alias("base_share"),
        )
        for i, (field, check_id) in enumerate(merged)
    ]
    found = common.where("w.field is not null").select("w", "n_in", F.inline(F.array(*lines)))
    return found.where(F.col("w.field") != F.col("field")).select(
        "field", "check_id", F.col("w.field").alias("where_field"), F.col("w.value").alias("where_value"), "n_in", "n_met",
        (F.col("n_met") / F.col("n_in")).alias("met_share"), "base_share",
    )


def joint_failures(cells: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Rows that fail two checks, for each pair of different checks of ``campaigns``.

    Returns ``campaign_first, check_first, campaign_second, check_second, n_first, n_second, n_both,
    overlap``; ``overlap`` is the share of the rows failing either that fail both. Checks sharing campaign
    and id are one. Rows are first counted by the set of checks they fail, within each task; pairs are only
    formed among these sets.
    """
    merged: dict[tuple[str, str], list[Check]] = {}
    for camp in campaigns:
        for c in camp.checks:
            merged.setdefault((camp.path, c.check_id), []).append(c)
    names = sorted(merged, key=lambda k: tuple(part.encode() for part in k))
    rv = row_values(cells, fields_of([c for same in merged.values() for c in same]))
    fails = []
    for i, name in enumerate(names):
        passes = F.lit(True)
        for c in merged[name]:
            passes = passes & check_column(c, rv.value_of)
        fails.append(F.when(~passes, F.lit(i)))
    sets = rv.df.select(F.array_compact(F.array(*fails, F.lit(None).cast("int"))).alias("failed")).groupBy("failed").count()
    pairs = sets.select("count", F.explode("failed").alias("first"), "failed").select("count", "first", F.explode("failed").alias("second"))
    both = pairs.where("first <= second").groupBy("first", "second").agg(F.sum("count").alias("n"))
    checks = cells.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(names)], "i int, campaign string, check string")
    alone = both.where("first = second").select(F.col("first").alias("i"), "n")
    counted = checks.join(alone, "i", "left").na.fill(0, ["n"])
    side = lambda s: counted.select(F.col("i").alias(s), F.col("campaign").alias(f"campaign_{s}"), F.col("check").alias(f"check_{s}"), F.col("n").alias(f"n_{s}"))
    table = side("first").join(side("second"), F.col("first") < F.col("second")).join(both, ["first", "second"], "left")
    n_both = F.coalesce("n", F.lit(0)).cast("bigint")
    return table.select(
        "campaign_first", "check_first", "campaign_second", "check_second", "n_first", "n_second", n_both.alias("n_both"),
        F.try_divide(n_both, F.col("n_first") + F.col("n_second") - n_both).alias("overlap"),
    )
