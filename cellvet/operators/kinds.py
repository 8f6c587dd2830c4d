"""Kinds of failing values: few examples that stand for all values like them.

Two values are alike when their shapes share at least half of their pieces (runs of three characters). So
values count by the set of their pieces, of which a table has few, however many rows it has. Sorted with the
rarest first, the pieces of two like sets meet within the first half of each. This finds like sets by a
join on single pieces, exactly, and the commonest set of each piece can be chosen without comparing all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.functions.regex import whole_match
from cellvet.functions.text import value_shape
from cellvet.plans.campaign import Check
from cellvet.plans.checks import ValueOf
from cellvet.session import ensure_checkpoint_dir

#: More than any array holds; ``slice`` adds it to the start, so it must stay well below the largest integer.
TO_END = 1 << 30


def shape_pieces(value: Column) -> Column:
    """The distinct three-character pieces of a value's shape, sorted; a shorter shape is its own piece."""
    shape = value_shape(value)
    chars = F.regexp_extract_all(shape, F.lit("(?s)."), F.lit(0))
    join = lambda a, b: F.concat(a, b)
    threes = F.zip_with(F.zip_with(chars, F.slice(chars, 2, TO_END), join), F.slice(chars, 3, TO_END), join)
    return F.when(F.char_length(shape) < 3, F.array(shape)).otherwise(F.array_sort(F.array_distinct(F.array_compact(threes))))


def alike(a: str, b: str) -> Column:
    """Whether two sets of pieces have at least half of all their pieces in common."""
    return F.size(F.array_intersect(a, b)) * 2 >= F.size(F.array_union(a, b))


def failing_values(rows: DataFrame, checks: Sequence[Check], value_of: ValueOf) -> DataFrame:
    """``check_id, row_key, found``: present values that don't match, as ``pieces, value``, one row per check id."""
    by_id: dict[str, list[Column]] = {}
    for c in checks:
        value = value_of(c.field)
        found = F.struct(shape_pieces(value).alias("pieces"), value.alias("value"))
        by_id.setdefault(c.check_id, []).append(F.when(value.isNotNull() & ~whole_match(value, c.regex), found))
    per_id = [F.struct(F.lit(i).alias("check_id"), F.array_compact(F.array(*v)).alias("found")) for i, v in by_id.items()]
    return rows.select("row_key", F.inline(F.array(*per_id))).where(F.size("found") > 0)


def like_pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """``check_id, a, b`` for like sets ``a`` of ``some`` and ``b`` of ``others`` (both ``check_id, set``)."""
    a = some.select("check_id", F.col("set").alias("a"), F.explode("set.first").alias("piece"))
    b = others.select("check_id", F.col("set").alias("b"), F.explode("set.first").alias("piece"))
    return a.join(b, ["check_id", "piece"]).where(alike("a.pieces", "b.pieces")).select("check_id", "a", "b").distinct()


def with_rarest_first(sets: DataFrame) -> DataFrame:
    """``check_id, set`` with ``set`` = ``order, pieces, first``: the commonest set is the least by ``order``,
    ``first`` are the pieces of which any like set shares one."""
    pieces = sets.select("check_id", "pieces", "n", F.explode("pieces").alias("piece"))
    held = pieces.groupBy("check_id", "piece").agg(F.count("*").alias("held"))
    ranked = pieces.join(held, ["check_id", "piece"]).groupBy("check_id", "pieces", "n").agg(
        F.array_sort(F.collect_list(F.struct("held", "piece"))).alias("ranked")
    )
    first = F.slice(F.col("ranked.piece"), F.lit(1), F.floor(F.size("ranked") / 2).cast("int") + 1)
    return ranked.select("check_id", F.struct((-F.col("n")).alias("order"), "pieces", first.alias("first")).alias("set"))


def spread_sets(sets: DataFrame) -> DataFrame:
    """Of ``check_id, set``: sets of which no two are alike, while every other set is like one of them.

    Each round takes the commonest set of every piece, leaves out those like a commoner one taken, and
    drops all sets that are like the rest.
    """
    left, chosen = sets.checkpoint(), None
    while not left.isEmpty():
        firsts = left.select("check_id", "set", F.explode("set.first").alias("piece"))
        best = firsts.groupBy("check_id", "piece").agg(F.min("set").alias("set")).select("check_id", "set").distinct().checkpoint()
        beaten = like_pairs(best, best).where(F.col("a") < F.col("b")).select("check_id", F.col("b").alias("set"))
        new = best.join(beaten, ["check_id", "set"], "left_anti").checkpoint()
        covered = like_pairs(new, left).select("check_id", F.col("b").alias("set"))
        left = left.join(covered, ["check_id", "set"], "left_anti").checkpoint()
        chosen = new if chosen is None else chosen.unionByName(new)
    return sets.limit(0) if chosen is None else chosen


def failure_kinds(rows: DataFrame, checks: Sequence[Check], value_of: ValueOf) -> DataFrame:
    """``check_id, example, row_key, n_alike``: one failing value of each kind, the same in every run.

    ``row_key`` is the first row that holds the example, ``n_alike`` the number of rows with a failing value
    like it. Absent values have no kind, and ``where`` conditions of the checks are left aside.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # rows that fail with the same sets count as one from here on
    held = failing_values(rows, checks, value_of).groupBy("check_id", F.array_sort(F.array_distinct("found.pieces")).alias("held"))
    held = held.agg(F.count("*").alias("n"), F.min(F.struct("row_key", "found")).alias("row")).checkpoint()
    each = held.select("check_id", "held", "n", "row", F.explode("held").alias("pieces"))
    value = F.array_min(F.filter("row.found", lambda f: f["pieces"] == F.col("pieces")))["value"]
    sets = each.groupBy("check_id", "pieces").agg(F.sum("n").alias("n"), F.min(F.struct("row.row_key", value.alias("value"))).alias("example"))
    ranked = with_rarest_first(sets).checkpoint()
    pairs = like_pairs(spread_sets(ranked), ranked).select("check_id", F.col("a.pieces").alias("kind"), F.col("b.pieces").alias("pieces"))
    counted = pairs.join(each, ["check_id", "pieces"]).select("check_id", "kind", "held", "n").distinct()
    counts = counted.groupBy("check_id", F.col("kind").alias("pieces")).agg(F.sum("n").alias("n_alike"))
    return counts.join(sets, ["check_id", "pieces"]).select("check_id", F.col("example.value").alias("example"), "example.row_key", "n_alike")
