"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

The rows of a group are leaves in the order of their ids. ``FAN`` neighbours are hashed into one node, these
again, and so on to one root for the group; the groups' roots are hashed likewise into one for the dataset.
Who holds a row and its proof, the hashes of its neighbours on the way up, can tell from the dataset's root
alone whether the row is unchanged.

A leaf's place among all ids of its group is found without sorting rows: ids are set bits in bitmaps of
``BITS`` ids each, a directory of bit counts says how many ids lie in earlier bitmaps, and the set bits
before an id in its own bitmap are counted. Levels are then built by grouping nodes by place. Only ids,
hashes and bitmaps are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellvet.session import ensure_checkpoint_dir

#: Nodes that are hashed into one, and ids in a bitmap.
FAN, BITS = 16, 32_768
#: Bitmaps, or entries of a directory, that one entry of the directory above counts: 2 to this power.
STEP = 16


@dataclass(frozen=True)
class Manifest:
    """``root`` stands for all rows; ``proofs`` has one row for each (see ``build_manifest``)."""

    root: str
    proofs: DataFrame


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value as ``<bytes>:<value>`` in UTF-8, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def earlier_ids(counts: DataFrame) -> DataFrame:
    """``counts`` (``tree, block, n``) with ``before``: how many ids of the tree lie in earlier blocks.

    Each window holds the blocks of one directory entry; a directory that has more entries gets one itself.
    """
    entry = F.shiftright("block", STEP)
    inside = Window.partitionBy("tree", entry).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    above = counts.groupBy("tree", entry.alias("block")).agg(F.sum("n").alias("n"))
    if above.groupBy("tree").count().where("count > 1").isEmpty():
        return placed
    upper = earlier_ids(above).select(F.col("tree").alias("t"), F.col("block").alias("b"), F.col("before").alias("skipped"))
    joined = placed.join(upper, (placed["tree"] == upper["t"]) & (F.shiftright(placed["block"], STEP) == upper["b"]))
    return joined.select("tree", "block", "n", (F.col("before") + F.col("skipped")).alias("before"))


def bits_before(bits: Column, place: Column) -> Column:
    """Set bits of a bitmap before ``place``, the lowest bit of each byte first."""
    byte = (place / 8).cast("int")
    own = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.expr("shiftleft(1, cast(place % 8 as int)) - 1")
    return F.bitmap_count(F.substring(bits, F.lit(1), byte)) + F.bit_count(own.bitwiseAND(mask))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, id, ...``) with ``i``, the rank of the id in its tree from 0, and ``n``, the tree's ids."""
    from_least = F.col("id").bitwiseXOR(F.lit(-(1 << 63)))  # negative ids come first
    block, place = F.shiftrightunsigned(from_least, 15), F.col("id").bitwiseAND(BITS - 1)
    bitmaps = leaves.select("tree", block.alias("block"), place.alias("place")).groupBy("tree", "block").agg(
        F.bitmap_construct_agg("place").alias("bits")
    ).checkpoint()
    counts = bitmaps.select("tree", "block", F.bitmap_count("bits").alias("n"))
    sizes = counts.groupBy("tree").agg(F.sum("n").alias("n"))
    directory = earlier_ids(counts).drop("n").join(sizes, "tree").join(bitmaps, ["tree", "block"])
    found = leaves.withColumn("block", block).withColumn("place", place).join(directory, ["tree", "block"])
    return found.withColumn("i", F.col("before") + bits_before(F.col("bits"), F.col("place"))).drop("block", "place", "bits", "before")


def build_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, lowest first, and the roots (``tree, root``).

    ``leaves`` has ``tree, n, i, hash`` and ``item``, which stays with its leaf. A run holds up to ``FAN``
    ``nodes`` in order; ``n`` counts the nodes of its tree on that level, ``i`` the runs before it.
    """
    levels, roots, nodes = [], None, leaves
    run = F.floor(F.col("i") / FAN).alias("run")
    hashes = F.array_join(F.transform("nodes", lambda x: x["hash"]), "")
    while True:
        inside = [c for c in ("i", "hash", "item") if c in nodes.columns]
        runs = nodes.groupBy("tree", "n", run).agg(F.array_sort(F.collect_set(F.struct(*inside))).alias("nodes"))
        runs = runs.withColumnRenamed("run", "i").checkpoint()
        levels.append(runs)
        up = runs.select(
            "tree", F.ceil(F.col("n") / FAN).alias("n"), "i",
            F.when((F.col("n") == 1) & (F.size("nodes") == 1), F.col("nodes")[0]["hash"]).otherwise(digest(hashes)).alias("hash"),
        )
        done = up.where("n = 1").select("tree", F.col("hash").alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        nodes = up.where("n > 1")
        if nodes.isEmpty():
            return levels, roots


def siblings(nodes: Column, at: Column) -> Column:
    """What is hashed before and after the node at place ``at`` (from 0) of its run."""
    joined = lambda part: F.array_join(F.transform(part, lambda x: x["hash"]), "")
    return F.struct(joined(F.slice(nodes, 1, at)).alias("before"), joined(F.slice(nodes, at + 2, F.size(nodes))).alias("after"))


def lead_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with ``above``, the siblings on the way from a run's own node to the top.

    ``tops`` has, per ``tree``, what the proofs of its root hold (``above``) and further columns to hand down.
    """
    upper = None
    for runs in reversed(levels):
        found = runs.where(F.col("n") <= FAN).join(tops, "tree")
        if upper is not None:
            over = upper.withColumnsRenamed({"tree": "t", "i": "up", "nodes": "around", "above": "beyond"}).drop("n")
            own = runs.where(F.col("n") > FAN)
            own = own.join(over, (own["tree"] == over["t"]) & (F.floor(own["i"] / FAN) == over["up"]))
            above = F.concat(F.array(siblings(F.col("around"), (F.col("i") % FAN).cast("int"))), F.col("beyond"))
            found = found.unionByName(own.withColumn("above", above).select(found.columns))
        upper = found
    return upper


def leaf_proofs(runs: DataFrame) -> DataFrame:
    """One row per leaf: the columns of ``runs`` but ``nodes``, ``node`` and its whole ``path``."""
    rest = [c for c in runs.columns if c not in ("nodes", "above", "i")]
    each = runs.select(*rest, "nodes", "above", F.posexplode("nodes").alias("at", "node"))
    alone = (F.col("n") == 1) & (F.size("nodes") == 1)  # a lone leaf is the root itself
    path = F.when(alone, F.col("above")).otherwise(F.concat(F.array(siblings(F.col("nodes"), F.col("at"))), F.col("above")))
    return each.select(*rest, "node", path.alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(path, leaf, lambda h, s: digest(F.concat(s["before"], h, s["after"])))


def number_trees(trees: DataFrame) -> DataFrame:
    """``trees`` with ``i``, the rank of the key ``tree``, by sorted partitions rather than in one task."""
    ordered = trees.repartitionByRange("tree").sortWithinPartitions("tree")
    marked = ordered.withColumn("mark", F.monotonically_increasing_id()).checkpoint()
    part, inside = F.shiftright("mark", 33), F.col("mark").bitwiseAND((1 << 33) - 1)
    sizes = marked.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return marked.join(starts, part == starts["part"]).withColumn("i", F.col("start") + inside).drop("mark", "part", "start")


def build_manifest(
    rows: DataFrame, row_id: str, group: str, columns: Sequence[str], received: dict[str, str] | None = None
) -> Manifest:
    """The root of ``rows`` and, per row, ``row_id, leaf, subroot, proof_sha256, folded_root, verified``.

    ``columns`` are hashed, in this order; ``group`` and ``row_id`` (a whole number) place a row in the tree,
    null first. ``received`` names, for some of ``columns``, columns with the values as they arrived
    elsewhere: ``folded_root`` is the root that a row with those values and the proof of the original leads
    to, and ``verified`` tells whether it is the dataset's. ``proof_sha256`` is the hash of the proof.

    A null id counts as the smallest number. Rows that agree in all ``columns``, ``received`` ones too, are one
    leaf and come back once; different rows with one id in a group are neighbours in the same run. An empty
    table has the hash of nothing as its root and no proofs.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    text = lambda name: F.col(f"`{name}`")
    held = [text((received or {}).get(c, c)) for c in columns]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("s"), text(group).cast("string")), F.lit("-")).alias("tree"),  # "-" sorts before "s..."
        F.coalesce(text(row_id).cast("long"), F.lit(-(1 << 63))).alias("id"), row_hash([text(c) for c in columns]).alias("hash"),
        F.struct(text(row_id).alias("id"), row_hash(held).alias("held")).alias("item"),
    )
    levels, roots = build_levels(place_leaves(leaves).drop("id"))
    groups = number_trees(roots).select(F.lit("").alias("tree"), "i", F.col("root").alias("hash"), F.col("tree").alias("item"))
    n_groups = groups.count()
    if n_groups == 0:
        empty = f"`{row_id}` {rows.schema[row_id].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string, verified boolean"
        return Manifest(rows.sparkSession.range(1).select(digest(F.lit(""))).first()[0], rows.sparkSession.createDataFrame([], empty))
    group_levels, top = build_levels(groups.withColumn("n", F.lit(n_groups).cast("long")))
    root = top.first()["root"]
    no_siblings = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    tops = leaf_proofs(lead_up(group_levels, top.select("tree", no_siblings.alias("above"))))
    tops = tops.select(F.col("node.item").alias("tree"), F.col("node.hash").alias("subroot"), F.col("path").alias("above"))
    proofs = leaf_proofs(lead_up(levels, tops))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = proofs.select(
        F.col("node.item.id").alias(row_id), F.col("node.hash").alias("leaf"), "subroot", digest(proof).alias("proof_sha256"),
        fold(F.col("node.item.held"), F.col("path")).alias("folded_root"),
    )
    return Manifest(root, folded.withColumn("verified", F.col("folded_root") == root))
