"""Verdicts: every check applied to every row, and the failures among them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellvet.plans.campaign import Check
from cellvet.plans.checks import ValueOf, check_column

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("check_id", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("check_id", T.StringType()),
    ]
)


def _empty(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.sparkSession.createDataFrame([], schema)


def verdicts(
    rows: DataFrame,
    checks: Sequence[Check],
    value_of: ValueOf,
    *,
    key: Column | str = "row_key",
    optional: bool = False,
    scoped: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One verdict per row and check: ``row_key, field, check_id, passed`` (never null).

    All checks of a row are evaluated in one projection and expanded with ``inline``, so the
    verdicts ride in the same stage as the scan or the reduction that produced ``rows``.
    """
    if not checks:
        return _empty(rows, VERDICT_SCHEMA)
    key_col = F.col(key) if isinstance(key, str) else key
    items = [
        F.struct(
            F.lit(c.field).alias("field"),
            F.lit(c.check_id).alias("check_id"),
            check_column(c, value_of, optional=optional, scoped=scoped).alias("passed"),
        )
        for c in checks
    ]
    return rows.select(key_col.alias("row_key"), *keep, F.inline(F.array(*items)))


def failures(
    rows: DataFrame,
    checks: Sequence[Check],
    value_of: ValueOf,
    *,
    key: Column | str = "row_key",
    optional: bool = False,
    scoped: bool = False,
    keep: Sequence[str] = (),
    tag: Column | None = None,
) -> DataFrame:
    """The failed verdicts only: ``row_key, field, check_id`` (plus ``keep`` columns).

    Passing verdicts are dropped inside the projection (an array of the failing checks is
    exploded), so they are never materialised as rows.
    """
    if not checks:
        return _empty(rows, FAILURE_SCHEMA)
    key_col = F.col(key) if isinstance(key, str) else key
    items = [
        F.when(
            ~check_column(c, value_of, optional=optional, scoped=scoped),
            F.struct(F.lit(c.field).alias("field"), F.lit(c.check_id).alias("check_id")),
        )
        for c in checks
    ]
    failed = F.array_compact(F.array(*items))
    return rows.select(key_col.alias("row_key"), *keep, F.explode(failed).alias("_f")).select(
        "row_key", *keep, "_f.field", "_f.check_id"
    )
