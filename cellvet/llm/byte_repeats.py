"""Cut every byte run that occurs twice or more anywhere in a corpus.

A string of ``length`` bytes counts as repeated when it also starts at another place, in any document;
all its copies go, the first one included. To find them without sorting every suffix, only suffixes
that start at anchors are indexed: an anchor has the smallest hash among the places in reach, so equal
strings have their anchors at equal places. Suffixes are ordered by the hash of their first bytes.

**Index.** Batches of documents arrive one after another. A batch's suffixes are sorted into a small
index, which is merged with the existing levels to find heads that occur in both, and then becomes a
level itself; two levels of one size merge into one twice as large, so there are few of them.

**Exact ends.** A shared head says that strings around it may repeat. Whole stretches around an anchor
that occur twice settle nearly all of them. What remains lies where copies begin or end, and is
narrowed down to short ranges of places and then to single strings. At each step only strings that occur
once are listed, as exceptions; so a passage shared by a million documents costs no list of its members.

Texts are written once, bucketed by document, and later steps join small tables to them without another
shuffle. Strings are compared by 64-bit hashes, of the head and of the stretch around it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellvet.session import scratch_path
from cellvet.udf import ship_by_value

ship_by_value(__name__)

FACTOR = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
#: Bytes whose anchors are looked for at once, and places in a short range.
CHUNK, RANGE = 1 << 20, 16


def head_length(length: int) -> int:
    """Bytes of a suffix that are hashed: a quarter of the string, in whole words of 8 bytes."""
    return max(8, length // 4 // 8 * 8)


def anchor_places(data: np.ndarray, length: int) -> np.ndarray:
    """For each place: the anchor of the string of ``length`` bytes that starts there."""
    reach = length - head_length(length)
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    out = np.empty(len(data), np.int64)
    for start in range(0, len(data), CHUNK):
        n = min(CHUNK, len(data) - start) + reach - 1
        words = np.ndarray((n,), "<u8", padded, start, (1,))  # the 8 bytes from each place on
        least = (words * FACTOR) & ~LOW | np.arange(n, dtype=np.uint64)
        span = 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[: span - reach], least[reach - span :])
        out[start : start + len(least)] = (least & LOW).astype(np.int64) + start
    return out


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Rows ``document, anchor, first place, last place`` of the strings in joined documents."""
    sizes = np.diff(ends, prepend=0)
    document = np.repeat(np.arange(len(ends)), sizes)
    places = np.flatnonzero(np.arange(len(data)) + length <= ends[document])
    if not len(places):
        return np.zeros((4, 0), np.int64)
    anchor, document = anchor_places(data, length)[places], document[places]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(document) != 0)]))
    last = places[np.append(new[1:], len(places)) - 1]
    return np.stack([document[new], anchor[new], places[new], last])


def head_codes(data: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the first bytes of the suffixes at the anchors."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, 0, (1,))
    code = np.zeros(len(anchors), np.uint64)
    for at in range(0, head_length(length), 8):
        code = (code ^ words[anchors + at]) * FACTOR
        code ^= code >> np.uint64(29)
    return code.view(np.int64)


def suffix_index(length: int):
    """``mapInArrow`` function: ``key, body`` to sorted rows ``code, key, at``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bodies = batch.column(0).to_numpy(), batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset : bodies.offset + len(bodies) + 1]
            everything = np.frombuffer(bodies.buffers()[2] or b"", np.uint8)
            first = 0
            while first < len(keys):  # documents of about CHUNK bytes together, or one longer document
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
                start, ends = offsets[first], offsets[first + 1 : last + 1] - offsets[first]
                data = everything[start : start + ends[-1]]
                document, anchors, _, _ = anchor_runs(data, ends, length)
                code = head_codes(data, anchors, length)
                at = anchors - np.concatenate([[0], ends])[document]
                order = np.argsort(code)
                columns = [code, keys[first:last][document], at.astype(np.int32)]
                yield pa.record_batch([pa.array(c[order]) for c in columns], ["code", "key", "at"])
                first = last

    return index


def repeated_heads(entries: DataFrame, batches: int, folder: str) -> DataFrame:
    """``code`` of every head that occurs twice or more, by the family of index levels."""
    spark = entries.sparkSession
    levels: list[tuple[int, DataFrame]] = []
    hits = []

    def store(codes: DataFrame) -> DataFrame:
        path = f"{folder}/level-{uuid.uuid4().hex[:8]}"
        codes.sortWithinPartitions("code").write.parquet(path)
        return spark.read.schema("code long, n long").parquet(path)

    for i in range(batches):
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, a), (_, b) = levels.pop(), levels.pop()
            levels.append((2 * size, store(a.union(b).groupBy("code").agg(F.sum("n").alias("n")))))
        batch = entries.where(F.col("batch") == i).groupBy("code").agg(F.count("*").alias("n"))
        new = store(batch)
        hits.append(new.where("n > 1").select("code"))
        hits += [new.join(level, "code", "left_semi").select("code") for _, level in levels]
        levels.append((1, new))
    return reduce(DataFrame.union, hits).distinct()


def stretches(length: int):
    """``mapInArrow`` function: ``key, body, ats`` to the stretch around each anchor in ``ats``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = []
            for key, body, ats in zip(*batch.columns, strict=True):
                text = body.as_py()
                data = np.frombuffer(text, np.uint8)
                _, anchors, lo, hi = anchor_runs(data, np.array([len(text)]), length)
                known = np.isin(anchors, ats.values.to_numpy())
                anchors, lo, hi = anchors[known], lo[known], hi[known]
                whole = (xxh3_64_intdigest(text[a : b + length]) for a, b in zip(lo.tolist(), hi.tolist(), strict=True))
                whole = np.fromiter(whole, np.uint64, len(lo)).view(np.int64)
                parts.append([head_codes(data, anchors, length), whole, np.full(len(lo), key.as_py()), anchors, lo, hi])
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                kinds = [np.int64] * 3 + [np.int32] * 3
                arrays = [pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)]
                yield pa.record_batch(arrays, ["code", "whole", "key", "at", "lo", "hi"])

    return cut


def short_ranges(length: int):
    """``mapInArrow`` function: ``key, body, runs`` to short ranges of the places of each run.

    All strings that start in a range hold its ``core``; ``left`` and ``right`` are the bytes around it
    that only some of them hold. Ranges are laid out from the anchor, so copies have the same ones.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run in runs:
                    at, lo, hi = run["at"], run["lo"], run["hi"]
                    for step in range((at - hi) // RANGE, (at - lo) // RANGE + 1):
                        last = at - step * RANGE  # of the whole range; the run may hold a part of it
                        core_end = last - RANGE + 1 + length
                        a, b = max(lo, last - RANGE + 1), min(hi, last)
                        core = (xxh3_64_intdigest(body[last:core_end], step) + (1 << 63)) % (1 << 64) - (1 << 63)
                        rows.append((core, body[a:last], body[core_end : b + length], key, a, b, last, run["open"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), RANGE_KINDS)] if rows else [pa.array([], k) for k in RANGE_KINDS], RANGE_NAMES)

    return cut


RANGE_SCHEMA = "core long, left binary, right binary, key long, lo int, hi int, last int, open boolean"
RANGE_NAMES = [c.split()[0] for c in RANGE_SCHEMA.split(", ")]
RANGE_KINDS = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]


def single_places(ranges: DataFrame) -> DataFrame:
    """``key, lo, hi``: places in open ranges whose strings occur once."""
    around = ranges.groupBy("core", "left", "right").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "lo", "hi", "last", "open")).alias("r")
    ).select("core", "left", "right", "r.*", (F.col("r.open") & (F.col("n") == 1)).alias("bare")).checkpoint()
    cores = around.groupBy("core").agg(F.count("*").alias("variants"), F.max("bare").alias("some")).where("some")
    told = around.join(cores, "core")
    alone = told.where("variants = 1").select("key", "lo", "hi")
    # strings of one core differ in how far they reach to the left, and in the bytes there and on the right
    string = told.where("variants > 1").withColumn("s", F.explode(F.sequence("lo", "hi"))).select(
        F.xxhash64(
            "core", F.col("last") - F.col("s"), F.expr("substring(left, s - lo + 1)"),
            F.expr(f"substring(right, 1, {RANGE - 1} - (last - s))"),
        ).alias("string"),
        "key", "s", "bare",
    )
    once = string.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("key", "s", "bare")).alias("r"))
    once = once.where("n = 1 and r.bare").select("r.key", F.col("r.s").alias("lo"), F.col("r.s").alias("hi"))
    return alone.union(once)


def cut_repeats(length: int):
    """Column function: ``body, ats, single`` to the cut spans and the remaining bytes."""

    @F.arrow_udf("spans array<struct<start: int, end: int>>, rest binary")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, ats, single in columns:
            rows = []
            for body, known, once in zip(bodies, ats, single, strict=True):
                text = body.as_py()
                spans = repeated_spans(text, known.values.to_numpy(), once, length) if known.is_valid else []
                edges = [0, *[x for span in spans for x in span], len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"spans": [{"start": a, "end": b} for a, b in spans], "rest": rest})
            yield pa.array(rows, CUT_KIND)

    return cut


CUT_KIND = pa.struct([
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("rest", pa.binary())
])


def repeated_spans(text: bytes, ats: np.ndarray, once: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """What the strings around the anchors ``ats`` cover, without those that start in ``once``."""
    _, anchors, lo, hi = anchor_runs(np.frombuffer(text, np.uint8), np.array([len(text)]), length)
    known = np.isin(anchors, ats)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, lo[known], 1)
    np.add.at(change, hi[known] + 1, -1)
    if once.is_valid:
        np.add.at(change, once.values.field("lo").to_numpy(), -1)
        np.add.at(change, once.values.field("hi").to_numpy() + 1, 1)
    starts = np.flatnonzero(np.cumsum(change) > 0)
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    first, last = starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length
    return list(zip(first.tolist(), last.tolist(), strict=True))


def cut_repeated_bytes(
    docs: DataFrame, length: int = 200, batches: int = 4, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_id, n_bytes, spans, rest`` for each row: what was cut from its UTF-8 bytes, and what is left.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else; strings
    never span two documents, and are judged on the input, not on what is left. Spans are disjoint and
    don't touch. Null texts are empty. Repeated rows are documents of their own, so long enough ones
    are cut whole. The documents are indexed in ``batches`` steps; from the third on, levels of the index merge.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "byte-repeats")
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    keyed = docs.select(F.xxhash64(f"`{row_id}`", body).alias("key"), F.col(f"`{row_id}`").alias("row_id"), body.alias("body"))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"byte_repeats_{uuid.uuid4().hex}"
    keyed.repartition(buckets, "key").write.bucketBy(buckets, "key").option("path", f"{folder}/texts").option(
        "compression", "zstd"
    ).saveAsTable(name)
    texts = spark.table(name)
    texts.schema  # resolved: the name is no longer needed
    spark.sql(f"drop table {name}")  # the files stay

    entries = keyed.select("key", "body").mapInArrow(suffix_index(length), "code long, key long, at int")
    entries.withColumn("batch", F.pmod("key", F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(f"{folder}/suffixes")
    entries = spark.read.schema("code long, key long, at int, batch int").parquet(f"{folder}/suffixes")
    heads = repeated_heads(entries, batches, folder)
    known = entries.join(heads, "code", "left_semi").groupBy("key").agg(F.collect_set("at").alias("ats"))
    known.write.parquet(f"{folder}/known")
    known = spark.read.schema("key long, ats array<int>").parquet(f"{folder}/known")

    around = texts.join(known, "key").select("key", "body", "ats").mapInArrow(
        stretches(length), "code long, whole long, key long, at int, lo int, hi int"
    )
    kinds = around.groupBy("code", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "lo", "hi")).alias("r")
    ).select("code", (F.col("n") == 1).alias("open"), "r").checkpoint()
    unsettled = kinds.join(kinds.where("open").select("code").distinct(), "code", "left_semi")
    runs = unsettled.groupBy("r.key").agg(F.collect_list(F.struct("r.at", "r.lo", "r.hi", "open")).alias("runs"))
    ranges = texts.join(runs, "key").select("key", "body", "runs").mapInArrow(short_ranges(length), RANGE_SCHEMA)
    single = single_places(ranges).groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("single"))

    told = texts.join(known, "key", "left").join(single, "key", "left")
    cut = told.select("row_id", "body", cut_repeats(length)("body", "ats", "single").alias("cut"))
    return cut.select(F.col("row_id").alias(row_id), F.octet_length("body").cast("long").alias("n_bytes"), "cut.*")
