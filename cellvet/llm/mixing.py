"""Mix document sources to target weights by balanced sampling.

Every source gets a target number of words from its weight. A source's documents are all taken the
same number of times, in whole copies plus one more copy for some of them. Who gets that extra copy
is drawn with the cube method: inclusion probabilities are moved, a few documents at a time, along
directions in which neither the expected number of documents nor the expected number of words
changes, until they are 0 or 1. So the totals of the drawn documents match their targets closely,
whatever the spread of document sizes.

The walk runs in blocks of a source's documents, one task each. A block leaves at most two documents
undecided; the undecided ones of all blocks meet in new, far fewer blocks, until one block per source
remains, whose last documents are settled by trying all ways. Random numbers come from the rows
themselves, so a rerun draws the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellvet.llm.rows import take_rows, text_key
from cellvet.session import ensure_checkpoint_dir
from cellvet.udf import ship_by_value

ship_by_value(__name__)

EPS = 1e-9
#: Bytes that part words: the six ASCII white-space characters.
WORD = "[^\\x20\\x09-\\x0D]+"


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Parts of ``total`` in proportion to the weights, none above ``most`` times its size.

    What a capped source can't take is shared among the others by weight until none is above.
    """
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        rest = total - sum(t for i, t in enumerate(targets) if i not in free)
        weight = sum(weights[i] for i in free)
        above = {i for i in free if rest * weights[i] / weight > most * sizes[i]}
        for i in above or free:
            targets[i] = float(most * sizes[i]) if above else rest * weights[i] / weight
        free = free - above if above else set()
    return targets


def cube_flight(p: np.ndarray, x: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1 while ``sum(p)`` and ``sum(p * x)`` stay; at most two remain.

    Three undecided units at a time have one direction that keeps both sums. Each step goes along it,
    forwards or backwards at random so that no unit's expected value changes, until one is decided.
    """
    p = p.copy()
    held: list[int] = []
    for i in range(len(p)):
        if not EPS < p[i] < 1 - EPS:
            p[i] = round(p[i])
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[j]) / w if w > 0 else p[j] / -w for j, w in zip(held, way, strict=True) if w)
        down = min(p[j] / w if w > 0 else (1 - p[j]) / -w for j, w in zip(held, way, strict=True) if w)
        step = up if u[i] * (up + down) < down else -down
        for j, w in zip(held, way, strict=True):
            p[j] = min(1.0, max(0.0, p[j] + step * w))
        held = [j for j in held if EPS < p[j] < 1 - EPS]
    decided = (p <= EPS) | (p >= 1 - EPS)
    p[decided] = np.round(p[decided])
    return p


def land(p: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Settle the last undecided units so that the words come nearest to what they stand for.

    A large document among them can leave a gap; smaller ones are then taken in or out until no other
    fits into it. ``x`` is in descending order.
    """
    want = float((p * x).sum())
    open_ = np.flatnonzero((p > 0) & (p < 1))
    p = p.copy()
    rest = want - float((np.where((p > 0) & (p < 1), 0, p) * x).sum())
    p[open_] = min(product((0.0, 1.0), repeat=len(open_)), key=lambda ways: abs(float(np.dot(ways, x[open_])) - rest))
    gap = want - float((p * x).sum())
    for i in range(len(p)):
        if 0 < x[i] <= abs(gap) and p[i] == (gap < 0):
            p[i] = 1 - p[i]
            gap += x[i] if gap < 0 else -x[i]
    return p


def fly(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block: the flight, and the landing where the block holds all that is left of a source.

    Large documents fly first, so that those left undecided are small.
    """
    pdf = pdf.sort_values(["size", "draw", "row_id"], ascending=[False, True, True], ignore_index=True)
    x = pdf["size"].to_numpy(float)
    p = cube_flight(pdf["p"].to_numpy(float), x, (pdf["draw"].to_numpy() % 1_000_003) / 1_000_003)
    pdf["p"] = land(p, x) if bool(pdf["last"].iloc[0]) else p
    return pdf


def balanced_draw(rows: DataFrame, block: int = 20_000) -> DataFrame:
    """Draw rows with probability ``p`` so that each group's count and total ``size`` are kept.

    ``rows`` has ``grp`` (int), ``row_id``, ``size``, ``p`` and ``draw`` (a non-negative long that
    orders the rows at random). Comes back with ``p`` 0 or 1. ``block`` bounds the rows of one task.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    done, left = None, rows
    while True:
        counts = left.groupBy("grp").agg(F.ceil(F.count("*") / block).alias("blocks"))
        dealt = left.join(counts, "grp").select(
            *rows.columns, F.concat_ws("-", "grp", F.col("draw") % F.col("blocks")).alias("part"),
            (F.col("blocks") == 1).alias("last"),
        )
        # one key for both, or all blocks of a source would share the task that the join gave it
        flown = dealt.groupBy("part").applyInPandas(fly, dealt.schema).select(*rows.columns).checkpoint()
        settled = flown.where("p in (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        left = flown.where("p not in (0, 1)")
        if left.isEmpty():
            return done


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_percent: int = 150, most: float = 2.0
) -> DataFrame:
    """``source, source_size, target, grp`` for each source of ``sizes`` (source, size).

    Sources in code-point order (null last) take the weights in turn. One row per source reaches the
    driver: names and totals, not documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    amounts = [r["source_size"] for r in totals]
    turn = [float(weights[i % len(weights)]) for i in range(len(totals))]
    targets = share_out(amounts, turn, sum(amounts) * total_percent / 100, most)
    rows = [(r["source"], r["source_size"], t, i) for i, (r, t) in enumerate(zip(totals, targets, strict=True))]
    return sizes.sparkSession.createDataFrame(rows, "source string, source_size long, target double, grp int")


def mix_sources(
    docs: DataFrame, weights: Sequence[float], total_percent: int = 150, most: float = 2.0,
    row_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``row_id, key, source, size, source_size, target, copies``.

    ``size`` counts words (0 for null and empty texts). A source's target is its part, by weight, of
    ``total_percent`` of all words, at most ``most`` times its own size; so no document is taken more
    than ``ceil(most)`` times. Null sources are one source. Each input row gives one row; equal rows
    may get different numbers of copies. Documents without words are taken like their source's
    others. An empty table gives an empty mix.
    """
    sized = docs.select(
        F.col(f"`{row_id}`").alias("row_id"), F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_key(row_id, text).alias("key"),
    )
    ensure_checkpoint_dir(docs.sparkSession)
    sized = sized.checkpoint()
    targets = source_targets(sized, weights, total_percent, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "grp", "row_id", "key", "size", (rate - F.floor(rate)).alias("p"),
        F.col("key").bitwiseAND((1 << 62) - 1).alias("draw"),
    )
    drawn = balanced_draw(rows).join(targets, "grp")
    return drawn.select(
        F.col("row_id").alias(row_id), "key", F.col("source").alias(source), "size", "source_size", "target",
        (F.floor(rate) + F.col("p")).cast("long").alias("copies"),
    )


def take_mix(
    docs: DataFrame, weights: Sequence[float], total_percent: int = 150, most: float = 2.0,
    row_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as ``mix_sources`` takes them."""
    mix = mix_sources(docs, weights, total_percent, most, row_id, text, source)
    return take_rows(docs, mix.groupBy("key").agg(F.sum("copies").alias("copies")), row_id, text)
