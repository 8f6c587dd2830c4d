"""Approximate nearest neighbours by inner product, reading few dimensions of most candidates.

Vectors are dealt into lists around centres; a query probes the lists whose centres suit it best.
Within a list, vectors are turned by a random rotation, which spreads their length evenly over all
dimensions. So a few columns of a rotated vector already tell the whole product up to a known
spread, and a candidate is given up as soon as its partial product is too small to reach the
query's best ones but by rare luck (``doubt`` standard deviations). What is left is scored with the
original vectors in double precision.

There is about one list for each block of candidates, so their number grows with the table. How many
a query probes is measured: as many as it takes to find the wanted share of true neighbours among sampled
vectors. Only the centres and this number come from the bounded sample; every vector is indexed. Lists are
cut into blocks of candidates and of queries, and each pair of blocks is one task's group, so no list is
ever too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellvet.udf import ship_by_value

ship_by_value(__name__)

#: Candidates and queries in one group, candidates scored in one step, and columns added at a time.
CANDIDATES, QUERIES, STEP, COLUMNS = 16_384, 4_096, 1_024, 16
#: Share of pairs from which on they are followed one by one.
FEW = 0.1


@dataclass(frozen=True)
class ProbeSettings:
    """Centres are fitted on at most ``sample`` vectors, of which ``asked`` serve as queries to find how many
    lists hold the share ``recall`` of all neighbours."""

    recall: float = 0.97
    sample: int = 20_000
    asked: int = 500
    doubt: float = 2.5
    fewest_lists: int = 32
    most_lists: int = 1_000


def fit_centres(x: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means over the sample."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:lists]].copy()
    for _ in range(rounds):
        own = nearest_list(x, centres)
        for j in np.unique(own):
            centres[j] = x[own == j].mean(axis=0)
    return centres


def nearest_list(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * (x @ centres.T), axis=1)


def probes_needed(x: np.ndarray, centres: np.ndarray, k: int, settings: ProbeSettings) -> int:
    """How many lists a query must probe to meet the wanted share of its ``k`` nearest in the sample."""
    q = x[: settings.asked]
    products = q @ x.T
    np.fill_diagonal(products, -np.inf)
    k = min(k, len(x) - 1)
    if k < 1:
        return 1
    near = np.argpartition(-products, k - 1, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(q @ centres.T), axis=1), axis=1)  # place of each list for each query
    places = np.take_along_axis(order, nearest_list(x, centres)[near], axis=1)
    return 1 + int(np.quantile(places, settings.recall, method="higher"))


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def own_list(centres: np.ndarray):
    """Column function: the list that a candidate belongs to."""

    @F.arrow_udf("int")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield pa.array(nearest_list(matrix(vectors, centres.shape[1]), centres).astype(np.int32))

    return number


def probed_lists(centres: np.ndarray, held: np.ndarray, probes: int, k: int):
    """Column function: the lists that a query probes, best first; more than ``probes`` where these hold
    fewer than ``k`` candidates beside the query itself."""

    @F.arrow_udf("array<int>")
    def numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            order = np.argsort(-(matrix(vectors, centres.shape[1]) @ centres.T), axis=1).astype(np.int32)
            short = (np.cumsum(held[order], axis=1) <= k).sum(axis=1)
            sizes = np.minimum(np.maximum(probes, short + 1), len(centres))
            chosen = order[np.arange(len(centres)) < sizes[:, None]]
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(chosen))

    return numbers


def best_of(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, the smaller id first among equals."""
    if len(score) > k:
        few = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    else:
        few = np.arange(len(score))
    return few[np.lexsort((ids[few], -score[few]))[:k]]


def least_partial(floor: np.ndarray, lengths: np.ndarray, done: int, dims: int, doubt: float) -> np.ndarray:
    """The smallest partial product over ``done`` columns at which a pair may still reach ``floor``.

    After a random rotation, the first columns of two vectors hold their share ``done / dims`` of the
    product, with a spread that depends on the vectors' lengths and on the product itself.
    """
    if done >= dims:
        return floor - 1e-9 * (1 + lengths)
    reached = np.where(np.isfinite(floor), floor, 0.0)
    spread = np.sqrt((lengths**2 + reached**2) * done * (dims - done) / (dims + 2.0)) / dims
    return floor * (done / dims) - doubt * spread


def scan_list(
    q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int, doubt: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query: ids and exact scores of its ``k`` best candidates here."""
    dims = q.shape[1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(dims, dims)))[0]
    rq, rc = q @ turn, c @ turn
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in q]
    floor = np.full(len(q), -np.inf)  # a query's k-th best score so far
    q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    start, size = 0, max(4 * k, 256)
    while start < len(c):
        part = slice(start, start + size)
        at, partial = None, np.zeros((len(q), len(c[part])))  # all pairs, until few are left
        for done in range(0, dims, COLUMNS):
            more = slice(done, done + COLUMNS)
            if at is None:
                partial += rq[:, more] @ rc[part, more].T
                keep = partial >= least_partial(floor[:, None], np.outer(q_length, c_length[part]), done + COLUMNS, dims, doubt)
                if keep.mean() < FEW or done + COLUMNS >= dims:
                    at = np.nonzero(keep)
                    partial = partial[at]
            else:
                partial = partial + np.einsum("ij,ij->i", rq[at[0], more], rc[part][at[1], more])
                lengths = q_length[at[0]] * c_length[part][at[1]]
                keep = partial >= least_partial(floor[at[0]], lengths, done + COLUMNS, dims, doubt)
                at, partial = (at[0][keep], at[1][keep]), partial[keep]
        exact = np.einsum("ij,ij->i", q[at[0]], c[part][at[1]])
        ids = c_ids[part][at[1]]
        cuts = np.searchsorted(at[0], np.arange(len(q) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[i], cuts[i + 1])
            other = ids[own] != q_ids[i]
            all_ids = np.concatenate([found[i][0], ids[own][other]])
            score = np.concatenate([found[i][1], exact[own][other]])
            top = best_of(score, all_ids, k)
            found[i] = all_ids[top], score[top]
            if len(top) == k:
                floor[i] = score[top[-1]]
        start, size = start + size, STEP
    return found


def scan_groups(dims: int, k: int, doubt: float):
    """Grouped Arrow function: candidates and queries of one pair of blocks to the queries' best."""

    def scan(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, x = group["id"].to_numpy(), matrix(group["vector"], dims)
        q_ids = ids[asks]
        found = scan_list(x[asks], q_ids, x[~asks], ids[~asks], k, doubt)
        sizes = [len(i) for i, _ in found]
        columns = [
            np.repeat(q_ids, sizes), np.concatenate([np.zeros(0, np.int64), *[i for i, _ in found]]),
            np.concatenate([np.zeros(0), *[s for _, s in found]]),
        ]
        return pa.table(columns, names=["query_id", "id", "score"])

    return scan


def usable(vector: str) -> str:
    """SQL: the vector has a length, and all its components are finite numbers."""
    finite = f"forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return f"`{vector}` is not null and {finite} and exists(`{vector}`, x -> x != 0)"


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ProbeSettings = ProbeSettings(),
    row_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, row_id, score``: up to ``k`` rows of ``vectors`` for each row of ``queries``.

    Nearest first by inner product, equal scores by the smaller id. Rows with the query's own id are
    no candidates. Rows without id, with null or zero vectors, with null or non-finite components, or
    with another number of components than most vectors have (ties: the larger) take no part. Of repeated rows one takes part; of
    different vectors with one id, each does as a candidate and the smallest as a query.
    """
    one = [F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector")]
    fine = f"`{row_id}` is not null and {usable(vector)}"
    index = vectors.where(fine).select(*one).distinct()
    lengths = index.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{row_id}` long, score double")
    dims, n_rows = lengths
    index = index.where(F.size("vector") == dims)
    asked = queries.where(fine).select(*one).where(F.size("vector") == dims)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    sample = index.orderBy(F.xxhash64("id"), "id", "vector").limit(settings.sample).select("vector").toArrow()
    x = matrix(sample["vector"], dims)
    lists = int(np.clip(n_rows // CANDIDATES, settings.fewest_lists, settings.most_lists))
    centres = fit_centres(x, lists)
    probes = probes_needed(x, centres, k, settings)

    owned = index.withColumn("list", own_list(centres)("vector"))
    held = np.zeros(len(centres), np.int64)
    for row in owned.groupBy("list").count().collect():  # at most ``most_lists`` rows
        held[row["list"]] = row["count"]
    probed = asked.withColumn("list", F.explode(probed_lists(centres, held, probes, k)("vector")))
    # few rows: one per list, with the number of blocks on either side
    blocks = owned.groupBy("list").agg(F.ceil(F.count("*") / CANDIDATES).alias("c_blocks")).join(
        probed.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("q_blocks")), "list"
    )
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = owned.join(blocks, "list").select(
        "list", block("c_blocks").alias("c"), every("q_blocks").alias("q"), F.lit(False).alias("asks"), "id", "vector"
    ).unionByName(probed.join(blocks, "list").select(
        "list", every("c_blocks").alias("c"), block("q_blocks").alias("q"), F.lit(True).alias("asks"), "id", "vector"
    ))
    # one key for all three, or all blocks of a list would share the task that the join gave it
    found = sides.withColumn("pair", F.concat_ws("-", "list", "c", "q")).groupBy("pair").applyInArrow(
        scan_groups(dims, k, settings.doubt), "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(row_id), "score")
