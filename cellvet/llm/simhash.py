"""Near-duplicate documents by SimHash fingerprints, with a covering code as meeting points.

A fingerprint bit is the majority vote of the hashes of a text's word shingles. Two texts are linked
when their fingerprints differ in at most ``distance`` bits. To find such pairs, a fingerprint is cut
into two halves; in one of them the pair differs in at most half the distance. The words of a perfect
Hamming code are anchors for a half: every 32-bit value lies within one bit of an anchor. So if each
half is sent to all anchors within ``1 + distance // 2`` bits of it, any pair to be linked meets at an
anchor, and whole fingerprints are compared there.

Equal fingerprints are one node, so copies of one text never meet each other. An anchor doesn't list
its pairs either: it walks from one fingerprint to those near it until the group is done, and reports
a tree of links, so that a large group costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellvet.llm.groups import linked_groups
from cellvet.llm.rows import take_rows, text_key
from cellvet.session import ensure_checkpoint_dir
from cellvet.udf import ship_by_value

ship_by_value(__name__)

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Which bits each byte value has, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
HALF = 32
#: Rows of an anchor's members that are compared with the rest at once.
ROWS = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the XXH64 values of the text's word shingles; 0 without words.

    Words are parted by ASCII white space, A-Z count as a-z, repeated shingles count each time, and a
    text with fewer words than a shingle has is one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[len(words) - n :]
    cuts = map(slice, starts[:n].tolist(), last.tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[c], SEED) for c in cuts), np.uint64, n)
    lanes = hashes.astype(">u8").view(np.uint8).reshape(n, 8)
    places = np.arange(8) * 256
    counts = np.bincount((lanes + places).ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > n).tobytes(), "big")


def fingerprints(shingle: int):
    """Column function: the fingerprint of a text (binary, null as empty) as a signed long."""

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = (fingerprint(t.as_py() or b"", shingle) for t in texts)
            yield pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return column


def anchor_masks(radius: int) -> list[np.ndarray]:
    """For each syndrome: what to flip in a half to reach every anchor within ``radius`` bits.

    Anchors are the words of the Hamming code on bits 1 to 31; bit 0 is free. The syndrome of a value
    is the exclusive or of the numbers of its set bits, 0 for anchors.
    """
    masks: list[list[int]] = [[] for _ in range(HALF)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF), weight):
            masks[int(np.bitwise_xor.reduce([0, *bits]))].append(sum(1 << b for b in bits))
    return [np.array(m, np.uint64) for m in masks]


def to_anchors(distance: int):
    """``mapInArrow`` function: ``fp`` to ``anchor, fp`` for each anchor of both halves."""
    masks = anchor_masks(1 + distance // 2)
    bits = np.arange(HALF, dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for side in (0, 1):
                half = fps >> np.uint64(HALF * side) & np.uint64(0xFFFFFFFF)
                set_bits = half[:, None] >> bits & np.uint64(1)
                syndrome = np.bitwise_xor.reduce(set_bits * bits, axis=1).astype(np.int64)
                for s in np.unique(syndrome):
                    own = syndrome == s
                    anchors = (half[own][:, None] ^ masks[s]) << np.uint64(1) | np.uint64(side)
                    yield pa.record_batch(
                        [pa.array(anchors.ravel().view(np.int64)), pa.array(np.repeat(fps[own], len(masks[s])).view(np.int64))],
                        ["anchor", "fp"],
                    )

    return send


def tree_links(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that hold together all members within ``distance`` bits of each other, none too many."""
    links, left = [], fps
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            some, front = front[:ROWS], front[ROWS:]
            near = np.bitwise_count(some[:, None] ^ left) <= distance
            hit = near.any(axis=0)
            links += zip(some[near.argmax(axis=0)[hit]].tolist(), left[hit].tolist(), strict=True)
            front, left = np.concatenate([front, left[hit]]), left[~hit]
    return links


def compare_at_anchors(distance: int):
    """``mapInArrow`` function over rows sorted by anchor: ``anchor, fp`` to links ``src, dst``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            new = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            held = np.concatenate([held, new], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if len(held[0]) else 0  # its members may go on
            yield links_of(held[:, :last], distance)
            held = held[:, last:]
        yield links_of(held, distance)

    return compare


def links_of(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    anchors, fps = rows[0], rows[1].view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(anchors) != 0])) if len(anchors) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(anchors)))
    pairs = starts[sizes == 2]
    near = np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= distance
    src, dst = [fps[pairs[near]]], [fps[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        if links := tree_links(np.unique(fps[start : start + size]), distance):
            found = np.array(links, np.uint64)
            src.append(found[:, 0])
            dst.append(found[:, 1])
    return pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)], ["src", "dst"])


def similar_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Links ``src, dst`` that connect the distinct values of ``fp`` within ``distance`` bits."""
    sent = fps.select("fp").distinct().mapInArrow(to_anchors(distance), "anchor long, fp long")
    met = sent.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare_at_anchors(distance), "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_id, key, fp, component, component_id`` for each row.

    ``component_id`` is the smallest id that can be reached over links, ``component`` a number that its
    group alone has, ``key`` tells apart rows that share their id. Null, empty and blank texts have
    fingerprint 0 and are linked like any other, so they form one group. Rows without an id get the
    group of their text; a group that has no id at all has a null one. Repeated rows come back repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(
        F.col(f"`{row_id}`").alias("row_id"), text_key(row_id, text).alias("key"),
        fingerprints(shingle)(F.col(f"`{text}`").cast("binary")).alias("fp"),
    ).checkpoint()
    firsts = marked.groupBy("fp").agg(F.min("row_id").alias("first")).checkpoint()
    links = similar_fingerprints(firsts, distance).checkpoint()
    groups = linked_groups(links)
    named = firsts.join(groups, firsts["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.drop("first").join(smallest, "component"), "fp").select(
        F.col("row_id").alias(row_id), "key", "fp", "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id. Columns stay as they are."""
    found = near_duplicates(docs, shingle, distance, row_id, text)
    first = F.min(F.struct(F.col(row_id).isNull(), F.col(row_id).alias("id"), "key"))
    kept = found.groupBy("component").agg(first.alias("first")).select("first.key", F.lit(1).cast("long").alias("copies"))
    return take_rows(docs, kept, row_id, text)
