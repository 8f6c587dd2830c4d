"""Score documents with a language model made of the corpus's own n-gram counts.

A word's score after its context is its stupid-backoff score: the count of the n-gram over the count of
its context, or ``discount`` times the score after a shorter context where the n-gram was never seen. A
document is scored by what all *other* documents hold: its own n-grams are taken off the counts, so rare
text can't vouch for itself.

The count table is partitioned by n-gram hash. Exploding every n-gram into a row would move the corpus
several times over, so documents are dealt into parts of bounded size, and a part asks for each of
its distinct n-grams once: its sorted hashes are cut by table partition, each partition adds up what the
parts sent, and the totals go back in the same order. From three words on, a part asks only for
n-grams whose shorter parts other documents have; no other could be found. Then it sums the scores per
document. What is moved grows in step with the corpus, and a word that is everywhere counts once a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from cellvet.udf import ship_by_value

ship_by_value(__name__)

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: The code under which parts report how many words they have.
ALL_WORDS = np.uint64(0)


@dataclass(frozen=True)
class BackoffSettings:
    """n-grams of up to ``order`` words; ``part_bytes`` of text are counted and scored at once."""

    order: int = 3
    discount: float = 0.4
    part_bytes: int = 8 << 20


@dataclass
class PartWords:
    """The words of a part's documents: hash, document and place in it, one entry per word."""

    code: np.ndarray
    document: np.ndarray
    place: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, texts: pa.ChunkedArray) -> PartWords:
        words = [text.split() for text in texts.to_pylist()]
        sizes = np.array([len(w) for w in words], np.int64)
        code = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
        document = np.repeat(np.arange(len(sizes)), sizes)
        return cls(code, document, np.arange(len(code)) - (np.cumsum(sizes) - sizes)[document], sizes)

    def ngrams(self) -> Iterator[np.ndarray]:
        """For 1, 2, ... words: the code of the n-gram that ends at each word, if its document has it."""
        code = self.code | np.uint64(1)
        while True:
            yield code
            code = np.roll(code, 1) * FACTORS[0] + self.code * FACTORS[1]
            code = (code ^ code >> np.uint64(31)) * FACTORS[0] | np.uint64(1)


def planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, lowest first, compressed: small ones come to almost nothing."""
    return ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def seen_elsewhere(words: PartWords, totals: dict[int, np.ndarray], order: int) -> tuple[list[np.ndarray], list]:
    """Counts in other documents of the n-grams that end at each word, for each length with totals.

    Also the lengths up to ``order`` that are still to be asked for, with their codes and counts.
    """
    seen: list[np.ndarray] = []
    wanted = []
    for n, code in zip(range(1, order + 1), words.ngrams()):
        fits = words.place >= n - 1
        if n > 2:
            if len(seen) < n - 1:
                break  # needs the answers for shorter ones
            fits &= (seen[-1] > 0) & (np.roll(seen[-1], 1) > 0)
        codes, at, counts = np.unique(code[fits], return_inverse=True, return_counts=True)
        if n not in totals:
            wanted.append((n, codes, counts))
            continue
        here = np.zeros(len(code), np.int64)
        here[fits] = totals[n][at] - own_counts(words.document[fits], at, len(codes))
        seen.append(here)
    return seen, wanted


def own_counts(document: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """How often each word's n-gram occurs in its own document."""
    _, pair, counts = np.unique(document * n + at, return_inverse=True, return_counts=True)
    return counts[pair]


def read_totals(answers: pa.Table) -> dict[int, np.ndarray]:
    """The corpus's counts by n-gram length, in the order in which the part asked."""
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("n", "shard", "totals")), strict=True))
    return {n: np.concatenate([from_planes(t, np.int64) for m, _, t in rows if m == n]) for n in {r[0] for r in rows}}


ASKED = pa.schema([("n", pa.int32()), ("shard", pa.int64()), ("part", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())])


def ask(order: int, shards: int):
    """Grouped Arrow functions: a part, alone or with earlier totals, to what it asks for next."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def first(part: pa.Table) -> pa.Table:
        return further(part, None)

    def further(part: pa.Table, answers: pa.Table | None) -> pa.Table:
        words = PartWords.read(part["body"])
        rows = []
        totals = read_totals(answers) if answers else {}
        if totals:
            totals[1] = totals[1][1:]
        for n, codes, counts in seen_elsewhere(words, totals, order)[1]:
            if n == 1:
                codes, counts = np.append(ALL_WORDS, codes), np.append(len(words.code), counts)
            cuts = [0, *np.searchsorted(codes, bounds).tolist(), len(codes)]
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    steps = np.diff(codes[a:b], prepend=np.uint64(0))
                    rows.append((n, shard, part["part"][0].as_py(), planes(steps), planes(counts[a:b])))
        return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(ASKED)], schema=ASKED)

    return first, further


def add_up(shard: pa.Table) -> pa.Table:
    """One partition of the count table: what each part sent to the corpus's counts, in its order."""
    codes = [np.cumsum(from_planes(c, np.uint64), dtype=np.uint64) for c in shard["codes"].to_pylist()]
    counts = np.concatenate([from_planes(c, np.int64) for c in shard["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.zeros(at.max() + 1, np.int64)
    np.add.at(totals, at, counts)
    answers = np.split(totals[at], np.cumsum([len(c) for c in codes])[:-1])
    columns = [shard["n"], shard["shard"], shard["part"], pa.array([planes(a) for a in answers], pa.binary())]
    return pa.table(columns, names=["n", "shard", "part", "totals"])


def document_scores(words: PartWords, totals: dict[int, np.ndarray], settings: BackoffSettings) -> np.ndarray:
    """Sum of the log scores of each document's words, by natural logarithm."""
    all_words, totals = totals[1][0], totals | {1: totals[1][1:]}
    others = np.maximum(all_words - words.sizes[words.document], 1)  # words in all other documents
    context = others
    score = np.log(settings.discount) - np.log(others)  # a word that no other document has
    for n, seen in enumerate(seen_elsewhere(words, totals, settings.order)[0], 1):
        if n > 1:
            score = np.where(words.place >= n - 1, score + np.log(settings.discount), score)
        score = np.where(seen > 0, np.log(np.maximum(seen, 1)) - np.log(np.maximum(context, 1)), score)
        context = np.roll(seen, 1)  # of the n-gram that ends one word earlier
    return np.bincount(words.document, score, len(words.sizes)).astype(np.float64)  # no words: whole numbers


def answer(settings: BackoffSettings):
    """Cogrouped Arrow function: a part's documents and its totals to the documents' scores."""

    def scored(part: pa.Table, answers: pa.Table) -> pa.Table:
        words = PartWords.read(part["body"])
        totals = read_totals(answers)
        for n in range(1, settings.order + 1):  # no part asked for anything this long
            totals.setdefault(n, np.zeros(0, np.int64))
        score = document_scores(words, totals, settings)
        return pa.table([part["row_id"], pa.array(words.sizes), pa.array(score)], names=["row_id", "n_words", "log_score"])

    return scored


def score_documents(
    docs: DataFrame, settings: BackoffSettings = BackoffSettings(), row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_id, n_words, log_score`` for each row; ``log_score / n_words`` compares documents.

    Words are parted by ASCII white space. Null and empty texts have no words and score 0. Repeated
    rows and copies are documents of their own and vouch for each other. The scores of one table
    depend on all its rows.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    parts = -(-size // settings.part_bytes) or 1
    number = F.pmod(F.xxhash64(f"`{row_id}`", body), F.lit(parts).cast("long"))
    dealt = docs.select(number.alias("part"), F.col(f"`{row_id}`").alias("row_id"), body.alias("body")).groupBy("part")
    asked = "n int, shard long, part long, codes binary, counts binary"
    first, further = ask(settings.order, parts)
    add = lambda rows: rows.groupBy("n", "shard").applyInArrow(add_up, "n int, shard long, part long, totals binary")
    totals = add(dealt.applyInArrow(first, asked))
    for _ in range(2, settings.order):
        totals = totals.union(add(dealt.cogroup(totals.groupBy("part")).applyInArrow(further, asked)))
    kind = docs.schema[row_id].dataType.simpleString()
    scored = dealt.cogroup(totals.groupBy("part")).applyInArrow(
        answer(settings), f"row_id {kind}, n_words long, log_score double"
    )
    return scored.withColumnRenamed("row_id", row_id)
