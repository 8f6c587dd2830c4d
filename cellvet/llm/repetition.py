"""Quality rules for documents: size, and how much of a text repeats itself.

Words are runs of bytes other than the six ASCII white-space characters. Repeats are found with a
suffix array over each document's words: suffixes are sorted by prefix doubling, the longest common
prefix of neighbours tells how long each suffix repeats, and the union of those spans is the repeated
part. Documents in which no three words in a row occur twice need no sort.

Each document is judged by itself inside its row's task, so there is no shuffle, and any document
that fits a Spark row can be judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellvet.udf import ship_by_value

ship_by_value(__name__)

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Words in the shortest repeat that is looked at.
WINDOW = 3
#: Odd factors that give the words of a window different weights in its code.
WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_span_words long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """When a document is rejected.

    The base rules ask for ``min_words`` words and let at most ``max_window_percent`` of them lie in
    repeated three-word windows. The suffix-array rules look at repeats of ``span_words`` words or
    more: they may cover ``max_span_percent`` of the words, and none may be longer than
    ``max_repeat_percent`` of the document. Two copies cover twice the length of a repeat, so the last
    limit says something of its own only below half of the one before; both lie far below what the
    base rules let through.
    """

    min_words: int = 50
    max_window_percent: int = 50
    span_words: int = 10
    max_span_percent: int = 10
    max_repeat_percent: int = 4


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> int:
    """How many of ``n`` places the spans cover together."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each word: how many words from there on also stand at another place of ``codes``."""
    n, length = len(codes), 1
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) != 0]))
    rank = np.full(n + 1, -1, np.int64)  # where the suffixes with the same start begin in the array
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    levels = []
    while True:
        levels.append((length, rank))
        tied = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[:n]] > 1)
        if not len(tied):
            break
        here, after = rank[tied], rank[np.minimum(tied + length, n)]
        order = np.lexsort((after, here))
        here, after, at = here[order], after[order], np.arange(len(tied))
        new_here = np.concatenate([[True], np.diff(here) != 0])
        new = new_here | np.concatenate([[True], np.diff(after) != 0])
        begins = lambda marks: np.maximum.accumulate(np.where(marks, at, 0))
        rank = rank.copy()
        rank[tied[order]] = here + begins(new) - begins(new_here)
        length *= 2
    array = np.empty(n, np.int64)
    array[rank[:n]] = np.arange(n)
    left, right, shared = array[:-1], array[1:], np.zeros(n - 1, np.int64)
    for length, rank in reversed(levels):  # the longest common prefix of neighbours
        same = rank[np.minimum(left, n)] == rank[np.minimum(right, n)]
        step = np.where(same, length, 0)
        shared, left, right = shared + step, left + step, right + step
    longest = np.zeros(n, np.int64)
    longest[array[:-1]] = shared
    longest[array[1:]] = np.maximum(longest[array[1:]], shared)
    return longest


def measure(text: bytes, span_words: int) -> tuple[int, ...]:
    """The figures of one document, in the order of ``MEASURES``."""
    words = text.split()
    n = len(words)
    word_chars = len(text.translate(None, WHITE).decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = text.split(b"\n")
    n_dup_lines = 0
    if len(set(lines)) < len(lines):
        full = [line for line in lines if line.split(None, 1)]
        n_dup_lines = len(full) - len(set(full))
    if n <= WINDOW:
        return n, word_chars, n_symbols, n_dup_lines, 0, 0, 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = codes[:-2] * WEIGHTS[0] + codes[1:-1] * WEIGHTS[1] + codes[2:] * WEIGHTS[2]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return n, word_chars, n_symbols, n_dup_lines, 0, 0, 0
    twice = np.zeros(len(windows), bool)
    twice[1:] |= same
    twice[:-1] |= same
    n_repeat_words = covered(order[twice], WINDOW, n)
    lengths = repeat_lengths(codes)
    long = np.flatnonzero(lengths >= span_words)
    span = covered(long, lengths[long], n)
    return n, word_chars, n_symbols, n_dup_lines, n_repeat_words, span, int(lengths.max())


def repetition_measures(span_words: int):
    """Column function: the figures of a text (binary, null as empty) as a struct."""

    kinds = pa.struct([(field.split()[0], pa.int64()) for field in MEASURES.split(", ")])

    @F.arrow_udf(MEASURES)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (measure(text.as_py() or b"", span_words) for text in texts)
            columns = np.array([*rows], np.int64).reshape(-1, len(kinds)).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=[*kinds])

    return measured


def judge_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text", into: str = "quality"
) -> DataFrame:
    """``docs`` with a struct column of the figures, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``) count the
    text; ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in three-word windows found twice or more. ``n_span_words`` and ``longest_repeat`` come from
    the suffix array. Null and empty texts have no words and fail the base rules. All rows come
    back, repeated ones too; a column called ``into`` is replaced.
    """
    judged = docs.withColumn(into, repetition_measures(limits.span_words)(F.col(text).cast("binary")))
    m = lambda name: F.col(f"{into}.{name}")
    n = m("n_words")
    failed = (n < limits.min_words) | (100 * m("n_repeat_words") > limits.max_window_percent * n)
    fine = (100 * m("n_span_words") <= limits.max_span_percent * n) & (
        (m("longest_repeat") < limits.span_words) | (100 * m("longest_repeat") <= limits.max_repeat_percent * n)
    )
    return judged.withColumn(into, F.col(into).withField("base_failed", failed).withField("kept", ~failed & fine))
