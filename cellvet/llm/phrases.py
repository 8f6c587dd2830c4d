"""Mine phrases whose words occur together far more often than by chance, by dynamic itemset counting.

A phrase can only be frequent if the phrases without its first and without its last word are. So lengths
are not counted one after another: the corpus is cut into shards that are scanned in a cycle, and a longer
phrase joins the count as soon as both its shorter ones have reached the threshold, at whatever shard the
scan is. It leaves when it has seen every shard once, so every count is exact.

Tasks must know which phrases take part. They get a table of fixed size that says, by hash, at which step a
phrase reached the threshold. Entries never change once set. So phrases that share an entry may join too
early, but still see each shard exactly once; what comes of them is a few more counts, never a wrong one.

Most phrases are rare, so spelling them out would be most of the work. Until a phrase reaches the threshold it is
counted by its hash alone, which can only overstate the count. Then it is spelt out and counted for one more cycle.

Once all pairs of words are counted, longer phrases can only lie where frequent pairs overlap. Just these runs
of words are written to the shared folder and scanned from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellvet.session import scratch_path
from cellvet.udf import ship_by_value

ship_by_value(__name__)

SEED = 42  # of Spark's xxhash64
#: A-Z become a-z, tabs spaces, and what ends a piece a line break.
CHARS = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256))
#: Bytes of text that a task counts at once.
CHUNK = 4 << 20
#: Ids in a bitmap of Spark's bitmap functions.
BITS = 32_768
NEVER = 255
#: Phrases are told apart by hash while they may be rare, else by how they are spelt.
COUNTS = "key long, spelt struct<lang: string, size: int, phrase: string>, n long"
SPELT = pa.struct([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string())])


@dataclass(frozen=True)
class PhraseSettings:
    """Phrases of up to ``longest`` words that occur ``least`` times or more; ``shards`` make a cycle."""

    least: int = 100
    longest: int = 5
    shards: int = 3
    table_bits: int = 23


def turn(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The hash of a phrase and one more word."""
    return (h << np.uint64(13) | h >> np.uint64(51)) ^ x


def distinct_phrases(word: np.ndarray, at: np.ndarray, size: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases of ``size`` words at ``at``: the place of one of each kind, and how many there are."""
    key, bound = word[at], n_words
    for i in range(1, size):
        if bound * n_words >= 1 << 63:
            kinds, key = np.unique(key, return_inverse=True)
            bound = len(kinds)
        key, bound = key * n_words + word[at + i], bound * n_words
    return np.unique(key, return_index=True, return_counts=True)[1:]


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and which of these each word of the texts is; 0 is the end of a piece."""
    text = b"\n".join([b"", *texts]).translate(CHARS)
    chars = np.frombuffer(text, np.uint8)
    solid, end = chars != 32, chars == 10
    first = solid.copy()  # of a word, or the end of a piece
    first[1:] &= ~solid[:-1] | end[:-1] | end[1:]
    offsets = np.zeros(np.count_nonzero(first) + 1, np.int32)
    np.cumsum(np.add.reduceat(solid, np.flatnonzero(first), dtype=np.int32), out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text.translate(None, b" "))]
    encoded = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:].astype(np.int64)


def hash_words(lang: str, spelt: pa.Array) -> tuple[np.uint64, np.ndarray]:
    """What the hashes of a language's phrases start from, and the hash of each word."""
    hashes = map(xxh64_intdigest, spelt.to_numpy(zero_copy_only=False), repeat(SEED))
    return np.uint64(xxh64_intdigest(lang.encode(), SEED)), np.fromiter(hashes, np.uint64, len(spelt))


def overlapping_pairs(lang: str, texts: list[bytes], reached: np.ndarray) -> bytes:
    """The runs of words in ``texts`` that consist of frequent pairs, one a line."""
    spelt, word = split_words(texts)
    first, hashes = hash_words(lang, spelt)
    at = np.flatnonzero((word[:-1] > 0) & (word[1:] > 0))
    pair = turn(turn(first, hashes[word[at]]), hashes[word[at + 1]])
    at = at[reached[pair & np.uint64(len(reached) - 1)] != NEVER]
    inside = np.zeros(len(word), bool)
    inside[at] = inside[at + 1] = True
    kept = np.flatnonzero(inside)
    ends = np.diff(kept, append=len(word) + 1) > 1
    spaced = pa.concat_arrays([pc.binary_join_element_wise(spelt, end, b"") for end in (b" ", b"\n")])
    words = spaced.take(pa.array(word[kept] + len(spelt) * ends))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), words), b"")[0].as_py()


def spelt_counts(lang: str, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    names = pa.StructArray.from_arrays([pa.array([lang] * n, pa.string()), pa.array([size] * n, pa.int32()), phrases.cast(pa.string())], fields=list(SPELT))
    return pa.record_batch([pa.nulls(n, pa.int64()), names, pa.array(counts)], ["key", "spelt", "n"])


def count_chunk(lang: str, texts: list[bytes], reached: np.ndarray, step: int, settings: PhraseSettings) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases in ``texts`` that take part in this step."""
    spelt, word = split_words(texts)
    first, hashes = hash_words(lang, spelt)
    at = np.flatnonzero(word)  # where phrases of the present size start
    if step < settings.shards:
        yield spelt_counts(lang, 0, pa.array([b""]), np.array([len(at)]))
    h = turn(first, hashes[word[at]])
    start = np.full(len(at), -1, np.int16)  # the step after which they joined
    for size in range(1, settings.longest + 1):
        if size > 1:
            # both the phrase from here and the one from the next word on must have reached the threshold
            left = np.flatnonzero((np.diff(at) == 1) & (since[:-1] != NEVER) & (since[1:] != NEVER))
            start = np.maximum(since[left], since[left + 1])
            at, h = at[left], turn(h[left], hashes[word[at[left] + size - 1]])
        since = start  # the longest are spelt at once, as no others depend on them
        if size < settings.longest:
            # a shared entry may be older than the phrase, which joined only after its parts
            since = np.maximum(reached[h & np.uint64(len(reached) - 1)], start)
            # those that joined longer ago have seen every shard
            keys, counts = np.unique(h[(since == NEVER) & (start + settings.shards >= step)], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.nulls(len(keys), SPELT), pa.array(counts)], ["key", "spelt", "n"])
        counted = at[(since != NEVER) & (since + settings.shards >= step)]
        if len(counted):
            place, counts = distinct_phrases(word, counted, size, len(spelt))
            parts = [spelt.take(pa.array(word[counted[place] + i])) for i in range(size)]
            yield spelt_counts(lang, size, pc.binary_join_element_wise(*parts, b" "), counts)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[bytes]]]:
    """Texts (``lang, shard, body``) of one language and shard, about ``CHUNK`` bytes at once; at most twice that is held."""
    held: dict[tuple[str, int], list[bytes]] = {}
    sizes: dict[tuple[str, int], int] = {}
    total = 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):  # not all texts of a batch at once, which may be large
            *key, body = (value.as_py() for value in row)
            key = tuple(key)
            held.setdefault(key, []).append(body)
            sizes[key] = sizes.get(key, 0) + len(body)
            total += len(body)
            if sizes[key] >= CHUNK or total >= 2 * CHUNK:
                key = max(sizes, key=sizes.get)
                total -= sizes.pop(key)
                yield *key, held.pop(key)
    for key, texts in held.items():
        yield *key, texts


def keep_runs(reached: Broadcast):
    """``mapInArrow`` function: texts to what longer phrases can lie in."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(reached.value, np.uint8)
        for lang, shard, texts in chunks(batches):
            runs = overlapping_pairs(lang, texts, table)
            yield pa.record_batch([pa.array([lang]), pa.array([shard], pa.int32()), pa.array([runs])], ["lang", "shard", "body"])

    return keep


def count_step(reached: Broadcast, step: int, settings: PhraseSettings):
    """``mapInArrow`` function: texts to the counts of one step."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(reached.value, np.uint8)
        for lang, _, texts in chunks(batches):
            yield from count_chunk(lang, texts, table, step, settings)

    return count


def mark_reached(table: np.ndarray, keys: DataFrame, step: int) -> bool:
    """Enter phrases that reached the threshold at ``step``; whether that changed the table."""
    slots = keys.select(F.col("key").bitwiseAND(len(table) - 1).alias("slot"))
    bitmaps = slots.groupBy(F.shiftright("slot", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(BITS - 1)).alias("bits")
    ).collect()  # at most one bit per entry of the table
    changed = False
    for block, bits in bitmaps:
        part = table[block * BITS : (block + 1) * BITS]
        new = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool) & (part == NEVER)
        part[new] = step
        changed |= bool(new.any())
    return changed


def frequent_phrases(docs: DataFrame, lang: str, text: str, settings: PhraseSettings) -> DataFrame:
    """``lang, size, phrase, n``: all frequent phrases and words, and per language all words as size 0."""
    spark: SparkSession = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    shard = F.pmod(F.xxhash64(body), F.lit(settings.shards)).cast("int")
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), shard.alias("shard"), body.alias("body"))
    table = np.full(1 << settings.table_bits, NEVER, np.uint8)
    rare, last, step = None, 0, 0
    while step < settings.shards or step <= last + settings.shards:
        reached = spark.sparkContext.broadcast(table.tobytes())
        if step == 2 * settings.shards:  # all pairs of words are counted
            texts.mapInArrow(keep_runs(reached), texts.schema).write.parquet(f"{folder}/runs")
            texts = spark.read.schema(texts.schema).parquet(f"{folder}/runs")
        found = texts.where(F.col("shard") == step % settings.shards).mapInArrow(count_step(reached, step, settings), COUNTS)
        found = found.withColumn("born", F.lit(step))
        both = found if rare is None else rare.unionByName(found)
        total = both.groupBy("key", "spelt").agg(F.sum("n").alias("n"), F.min("born").alias("born"))
        # rare phrases go once they have seen every shard
        spelt, enough = F.col("spelt").isNotNull(), F.col("n") >= settings.least
        total.where(spelt | enough | (F.col("born") + settings.shards - 1 > step)).write.parquet(f"{folder}/{step}")
        reached.destroy()
        counted = spark.read.parquet(f"{folder}/{step}")
        rare = counted.where(~spelt & ~enough)
        if mark_reached(table, counted.where(~spelt & enough), step):
            last = step
        step += 1
    steps = spark.read.parquet(*[f"{folder}/{i}" for i in range(step)]).where(spelt)
    total = steps.groupBy("spelt").agg(F.sum("n").alias("n")).select("spelt.*", "n")
    total.where(enough | (F.col("size") == 0)).write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for the phrases of two words or more in ``frequent``.

    Cut into two parts, a phrase scores 1000 times how much more often it occurs than its parts would meet
    by chance; its weakest cut counts.
    """
    words = F.split("phrase", " ")
    phrases = frequent.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), "size")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("size") - F.col("k")))
    count = lambda name, n: frequent.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    total = frequent.where("size = 0").select("lang", "n")
    counted = cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(total, "lang")
    score = F.expr("(cast(a as decimal(18, 0)) * 1000 * n) div (cast(l as decimal(18, 0)) * r)").alias("score")
    worst = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return worst.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def without_fragments(phrases: DataFrame, share: float = 1.0) -> DataFrame:
    """``phrases`` but those that occur inside a longer one in ``share`` of all cases or more."""
    words = F.split("phrase", " ")
    size = F.size("words")
    longer = phrases.select("lang", F.col("a").alias("within"), words.alias("words")).where(size > 2)
    lengths = longer.select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    starts = lengths.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    inner = starts.select("lang", "within", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = phrases.join(most, ["lang", "phrase"], "left")
    return kept.where(F.col("within").isNull() | (F.col("within") < F.col("a") * share)).drop("within")


def mine_phrases(
    docs: DataFrame, top: int, lang: str = "lang", text: str = "text", settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by score.

    Words are parted by spaces and tabs, and A-Z count as a-z; phrases don't run over ``. , ; : ! ?`` or line
    ends. ``a`` counts a phrase, overlaps included, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language. Phrases that only occur inside a longer frequent one are left out. Equal scores
    are ordered by count, then by phrase. A null language is ``und``, null and empty texts have no words,
    and repeated rows count each time.
    """
    frequent = frequent_phrases(docs, lang, text, settings)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(score_phrases(frequent)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
