"""When rows began and stopped failing their format checks, rebuilt from the cell versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellvet.functions.text import decode_utf8, field_name
from cellvet.operators.audit import require_plain_checks
from cellvet.plans.campaign import Campaign
from cellvet.plans.checks import pattern_holds

DAY_MS = 86_400_000


def failure_episodes(cells: DataFrame, campaign: Campaign) -> DataFrame:
    """``row_key, check_id, start_ms, end_ms``: every unbroken stretch of failing a check.

    A row exists from its first cell on, whatever the field, and a check on a field without a value
    fails. ``end_ms`` is the version that passes again, null while the check still fails. The
    campaign's checks need distinct ids and no ``where``, as one field's versions must decide them.

    A row that is rewritten all the time is thinned day by day, so that the last step, which needs a
    row's whole life in order, sees its changes and one version a day.
    """
    require_plain_checks(campaign)
    fields = F.array(*[F.lit(f) for f in campaign.checked_fields])
    born = cells.groupBy("row_key").agg(F.min("ts").alias("ts"))
    absent = born.select("row_key", F.explode(fields).alias("field"), "ts", F.lit(None).cast("binary").alias("value"))
    written = cells.select("row_key", field_name().alias("field"), "ts", "value").where(
        F.col("field").isin(*campaign.checked_fields)
    )
    versions = absent.unionByName(written).groupBy("row_key", "field", "ts").agg(decode_utf8(F.max("value")).alias("value"))
    verdicts = F.array(
        *[
            F.when(
                F.col("field") == c.field,
                F.struct(F.lit(c.check_id).alias("check_id"), pattern_holds(c, lambda _: F.col("value")).alias("passed")),
            )
            for c in campaign.checks
        ]
    )
    states = versions.select("row_key", "ts", F.inline(F.array_compact(verdicts)))

    day = Window.partitionBy("row_key", "check_id", F.floor(F.col("ts") / DAY_MS)).orderBy("ts")
    life = Window.partitionBy("row_key", "check_id").orderBy("ts")
    changes = states
    for window in (day, life):
        changes = (
            changes.withColumn("before", F.lag("passed").over(window))
            .where(F.col("before").isNull() | (F.col("before") != F.col("passed")))
            .drop("before")
        )
    return (
        changes.withColumn("end_ms", F.lead("ts").over(life))
        .where(~F.col("passed"))
        .select("row_key", "check_id", F.col("ts").alias("start_ms"), "end_ms")
    )
