"""Fields that determine other fields, alone or in pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellvet.operators.current import current_cells
from cellvet.session import ensure_checkpoint_dir, scratch_path


#: Sets of values that a task counts; bounds what it holds in memory, however many fields the rows have.
SETS_PER_TASK = 1_000_000


def combinations(fields: Column) -> Column:
    """All determinants (one or two of ``fields``) with each further field as ``determinant, dependent``.

    ``fields`` is an array of structs with ``field``, in order.
    """
    single = F.transform(fields, lambda a: F.array(a))
    pair = F.flatten(F.transform(fields, lambda a: F.transform(F.filter(fields, lambda b: b["field"] > a["field"]), lambda b: F.array(a, b))))
    further = lambda d: F.filter(fields, lambda x: ~F.exists(d, lambda a: a["field"] == x["field"]))
    return F.flatten(F.transform(F.concat(single, pair), lambda d: F.transform(further(d), lambda x: F.struct(d.alias("d"), x.alias("x")))))


def value_sets(rows: DataFrame) -> DataFrame:
    """``a, b, c, n``: how many rows hold two values, or three, together; for two, ``c`` is null.

    ``rows`` has ``values``, an array of numbers, negative for values that no other row has. At most one value
    of a set is of these. A row makes many sets, so rows are dealt out by the number of sets and not by their bytes.
    """
    size = F.size("values").cast("long")
    total = rows.agg(F.sum((size - 1) * size * (size + 1))).first()[0] or 0
    after = lambda array, place: F.slice(array, F.col(place) + 2, F.size(array))
    one = rows.repartition(total // 6 // SETS_PER_TASK + 1).select("values", F.posexplode("values").alias("i", "a"))
    two = one.select("a", after("values", "i").alias("rest")).select("a", "rest", F.posexplode("rest").alias("j", "b"))
    none = F.array(F.lit(None).cast("long"))
    three = two.where("a >= 0 or b >= 0").select("a", "b", F.explode(F.concat(none, after("rest", "j"))).alias("c"))
    return three.where("c is null or c >= 0 or (a >= 0 and b >= 0)").groupBy("a", "b", "c").agg(F.count("*").alias("n"))


def field_dependencies(cells: DataFrame, least_repeated: float = 0.1, most_exceptions: float = 0.01) -> DataFrame:
    """How well fields determine others: ``determinant, dependent, n_rows, n_repeated, n_exceptions, holds, minimal``.

    Of the ``n_rows`` rows that hold all fields, ``n_repeated`` share their determinant's value with another, and
    ``n_exceptions`` would have to go for equal determinants to have one dependent value. A dependency holds if
    at least ``least_repeated`` of the rows repeat and at most ``most_exceptions`` of these are exceptions; it is
    minimal unless a part of its determinant does as well.

    The search goes by levels: a value that one row alone holds can neither repeat nor break anything, in a
    pair no more than by itself, so only repeated values are combined. Rows are counted by the fields they hold.
    Repeated values are numbered first, so that combinations are grouped by a few numbers. A number also tells the
    field: divided by the number of fields, it leaves the field's place in the alphabet. Values that occur together
    are counted once, whichever of them is the dependent one.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "dependencies")
    current_cells(cells).select("row_key", "field", "value").write.parquet(f"{folder}/current")
    current = spark.read.schema("row_key string, field string, value string").parquet(f"{folder}/current")
    names = [r.field for r in current.select("field").distinct().orderBy("field").collect()]
    place = F.array_position(F.lit(names) if names else F.array().cast("array<string>"), F.col("field")).cast("int")
    current = current.select("row_key", place.alias("field"), "value")
    # written before they are numbered, so that a task that runs again gives the same numbers
    shared = current.groupBy("field", "value").count().where("count > 1").select("field", "value").checkpoint()
    numbered = shared.withColumn("code", F.monotonically_increasing_id() * len(names) + F.col("field") - 1)
    marked = current.join(numbered, ["field", "value"], "left")
    rows = marked.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("field", "code"))).alias("fields"))
    rows.select("fields").write.parquet(f"{folder}/rows")
    rows = spark.read.schema("fields array<struct<field: int, code: long>>").parquet(f"{folder}/rows")

    # the fields of a combination: one or two that determine, and the dependent one
    of = [F.col("c.d")[0]["field"].alias("a"), F.get("c.d", F.lit(1))["field"].alias("b"), F.col("c.x.field").alias("x")]
    held = F.transform("fields", lambda x: F.struct(x["field"].alias("field")))
    kinds = rows.groupBy(held.alias("fields")).count()
    sizes = kinds.select("count", F.explode(combinations(F.col("fields"))).alias("c"))
    sizes = sizes.groupBy(*of).agg(F.sum("count").alias("n_rows"))

    # a value without a number stands as its field below zero
    sets = value_sets(rows.select(F.transform("fields", lambda x: F.coalesce(x["code"], -x["field"])).alias("values")))
    field = lambda value: F.when(F.col(value) < 0, -F.col(value)).otherwise(F.col(value) % len(names) + 1).cast("int")
    # each value of a set in turn is the dependent one, and the others determine it
    turn = lambda i, j, k: F.struct(F.col(i).alias("given"), F.col(j).alias("given_too"), F.col(k).alias("value"))
    turns = F.array(turn("a", "b", "c"), turn("a", "c", "b"), turn("b", "c", "a"))
    found = sets.select(F.explode(turns).alias("turn"), "n").select("turn.*", "n")
    found = found.where("value is not null and given >= 0 and (given_too is null or given_too >= 0)")
    # dependent values without a number are all different
    most = F.max(F.when(F.col("value") < 0, 1).otherwise(F.col("n")))
    groups = found.groupBy("given", "given_too", field("value").alias("x")).agg(F.sum("n").alias("size"), most.alias("most"))
    broken = groups.where("size > 1").groupBy(field("given").alias("a"), field("given_too").alias("b"), "x").agg(
        F.sum("size").alias("n_repeated"), F.sum(F.col("size") - F.col("most")).alias("n_exceptions")
    )
    name = lambda c: F.element_at(F.lit(names) if names else F.array().cast("array<string>"), F.col(c))
    named = lambda df: df.select(
        F.when(F.col("b").isNull(), F.array(name("a"))).otherwise(F.array(name("a"), name("b"))).alias("determinant"),
        name("x").alias("dependent"), *df.columns[3:],
    )
    sizes, broken = named(sizes), named(broken)
    counted = sizes.join(broken, ["determinant", "dependent"], "left").na.fill(0, ["n_repeated", "n_exceptions"])
    holds = (F.col("n_repeated") >= least_repeated * F.col("n_rows")) & (F.col("n_exceptions") <= most_exceptions * F.col("n_repeated"))
    # few rows from here on: one per combination of fields
    alone = F.when((F.size("determinant") == 1) & F.col("holds"), F.col("determinant")[0])
    enough = F.collect_set(alone).over(Window.partitionBy("dependent"))
    smaller = (F.size("determinant") == 2) & F.arrays_overlap("determinant", enough)
    return counted.withColumn("holds", holds).withColumn("minimal", F.col("holds") & ~smaller)
