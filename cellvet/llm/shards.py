"""Cut a table into shards of bounded size by extendible hashing.

Every row has a 64-bit address: the upper half hashes its key and its content, the lower half tells
equal rows apart. The directory is indexed by the first bits of the address. A bucket that holds more
bytes than a shard may have splits on the next bit; all others stay as they are. So small buckets
keep short prefixes, adding rows only ever splits the shards that overflow, and a row that is
repeated millions of times spreads as soon as its bucket has to.

The directory is built from byte counts per prefix of ``STRIDE`` bits, whose number is bounded
whatever the table holds; only buckets that are still too large at the end of a stride are counted
on for another one. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellvet.session import ensure_checkpoint_dir, scratch_path

#: Address bits that are counted in one pass over the table.
STRIDE = 16
BITS = 64


def address(row: Column) -> Column:
    """64 bits: 32 from the row's hash, 32 that tell its copies apart by where they are stored."""
    copy = F.xxhash64(row, F.monotonically_increasing_id())
    return F.shiftleft(row, 32).bitwiseOR(F.shiftrightunsigned(copy, 32))


def prefix(bits: Column, length: int) -> Column:
    """The first ``length`` address bits, as a number."""
    return F.shiftrightunsigned(bits, BITS - length) if length else F.lit(0).cast("long")


def bucket_name(bits: Column, depth: Column) -> Column:
    """The first ``depth`` address bits as text of 0 and 1; the whole table is one empty prefix."""
    return F.substring(F.lpad(F.bin(bits), BITS, "0"), F.lit(1), depth)


def split_depths(sizes: DataFrame, limit: int) -> DataFrame:
    """``cell_depth, cell, depth``: how many address bits name the shard of each directory cell.

    ``sizes`` has ``address`` and ``n_bytes``. A cell is a prefix of ``cell_depth`` bits; its
    ``depth`` is the shortest prefix whose bucket fits ``limit``.
    """
    found, left, start = None, sizes, 0
    while start < BITS:
        end = start + STRIDE
        cells = left.groupBy(prefix(F.col("address"), end).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
        )
        # every cell counts towards its bucket at each depth of this stride
        depths = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")
        up = F.expr(f"shiftrightunsigned(cell, cast({end} - depth as int))")
        by_depth = cells.select("cell", "n_bytes", "n_rows", depths).withColumn("bucket", up)
        held = by_depth.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("held"), F.sum("n_rows").alias("rows"))
        fits = held.where((F.col("held") <= limit) | (F.col("rows") == 1))
        first = by_depth.join(fits, ["depth", "bucket"], "left").groupBy("cell").agg(
            F.min(F.when(F.col("held").isNotNull(), F.col("depth"))).alias("depth")
        )
        first = first.select(F.lit(end).alias("cell_depth"), "cell", "depth").checkpoint()
        last = end == BITS
        fit = first.withColumn("depth", F.coalesce("depth", F.lit(BITS))) if last else first.where("depth is not null")
        found = fit if found is None else found.unionByName(fit)
        over = first.where("depth is null").select("cell")
        if last or over.isEmpty():
            break
        left = left.join(over, prefix(left["address"], end) == over["cell"], "left_semi")
        start = end
    return found


def assign_shards(rows: DataFrame, limit: int, size: str, by: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``shard_bytes``.

    ``size`` names the column with a row's bytes (null: 0), ``by`` those that are hashed (default: all).
    ``shard`` holds the address bits that all rows of the shard share (``0``, ``10``, ...; empty when one
    shard holds the whole table). No shard holds more than ``limit`` bytes, but for a single row that is
    larger by itself. Every row gets a shard, repeated rows too; an empty table has none. Columns of the
    input with the two names are replaced. The rows are written once to the shared folder.
    """
    named = name_shards(rows, limit, size, by)
    held = named.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return named.join(held, "shard").select("row.*", "shard", "shard_bytes")


def name_shards(rows: DataFrame, limit: int, size: str, by: Sequence[str] | None) -> DataFrame:
    """``row, n_bytes, shard`` for each row; see ``assign_shards``."""
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "shard_bytes")]
    hashed = F.xxhash64(*[f"`{c}`" for c in by or rows.columns])
    n_bytes = F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("n_bytes")
    # where a copy is stored must not change between the passes
    folder = scratch_path(rows.sparkSession, "addressed-rows")
    rows.select(F.struct(*kept).alias("row"), n_bytes, address(hashed).alias("address")).write.option("compression", "zstd").parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)
    directory = split_depths(placed.select("address", "n_bytes"), limit)
    named = None
    for end in range(STRIDE, BITS + 1, STRIDE):  # only buckets that overflowed have cells beyond the first
        here = directory.where(F.col("cell_depth") == end)
        if end > STRIDE and here.isEmpty():
            continue
        if end == STRIDE:
            here = F.broadcast(here)  # 2 to the power of STRIDE cells at most
        part = placed.join(here, prefix(placed["address"], end) == here["cell"])
        named = part if named is None else named.unionByName(part)
    return named.select("row", "n_bytes", bucket_name(F.col("address"), F.col("depth")).alias("shard"))


def write_shards(rows: DataFrame, path: str, limit: int, size: str, by: Sequence[str] | None = None) -> None:
    """Write ``rows`` to a new folder ``path`` with one folder per shard (``shard=<bits>``)."""
    sharded = name_shards(rows, limit, size, by).select("row.*", "shard")
    sharded.repartition("shard").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote, with ``shard``; ``schema`` is that of the rows."""
    rows = spark.read.schema(StructType([*schema.fields]).add("shard", "string")).parquet(path)
    return rows.withColumn("shard", F.coalesce("shard", F.lit("")))  # a folder can't be named by no bits
