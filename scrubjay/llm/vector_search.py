"""Nearest neighbours by inner product over learned partitions.

A neighbour graph of a bounded sample is cut into partitions of equal size that
few edges cross.  A small classifier learns to tell, from a vector alone, in which
partitions its neighbours lie.  It files every vector under its most probable
partition and sends each query to as many probable partitions as the wanted
recall takes on the sample.  There all vectors are compared exactly.

Queries are dealt out in blocks, those of one partition together.  A task keeps the
queries of a block and their best neighbours so far, while the vectors of all
partitions that the block visits stream past; only the best ever leave it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubjay.llm.staging import ship_package, stage

#: Vectors that the partitions are learned from at most; vectors of a partition on average.
SAMPLE_ROWS, PARTITION_ROWS, MOST_PARTITIONS = 8192, 2048, 256
GRAPH_NEIGHBOURS, HIDDEN, TARGET_RECALL = 10, 96, 0.96
#: Queries of a block at most, and vectors that they are compared with at once.
BLOCK_QUERIES, VECTORS_AT_ONCE = 4096, 4096


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and the partitions that a query should visit."""

    layers: tuple[np.ndarray, ...]
    visits: int

    @property
    def partitions(self) -> int:
        return self.layers[-1].shape[-1]

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        a, b, c, d = self.layers
        length = np.linalg.norm(x, axis=1, keepdims=True)
        return np.argsort(-(np.maximum(x / length @ a + b, 0) @ c + d), axis=1, kind="stable")


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` vectors of greatest inner product with each vector, itself left out."""
    found = []
    for at in range(0, len(x), 256):
        scores = x[at: at + 256] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cuts the graph into parts of nearly equal size with few edges between them.

    Starts from halves along random directions; then every round moves vectors to
    the part of most of their neighbours, those that gain most first, while there is room.
    """
    rng = np.random.default_rng(1)
    part = np.zeros(len(x), np.int64)

    def split(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        order = rows[np.argsort(x[rows] @ x[rng.choice(rows)], kind="stable")]
        cut = len(rows) * (count // 2) // count
        split(order[:cut], first, count // 2)
        split(order[cut:], first + count // 2, count - count // 2)

    split(np.arange(len(x)), 0, parts)
    room = math.ceil(1.05 * len(x) / parts)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.arange(len(x))[:, None], part[graph]), 1)
        np.add.at(votes, (graph, part[:, None]), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def learn_router(x: np.ndarray, parts: int, k: int, recall: float = TARGET_RECALL) -> Router:
    """Learns partitions from sample vectors, and how many to visit from those held out."""
    dims = x.shape[1]
    if parts == 1 or len(x) < 4 * max(parts, k + 1):
        return Router((np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)
    rng = np.random.default_rng(2)
    x = x[rng.permutation(len(x))]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    held = len(x) // 8
    graph = neighbour_graph(x[held:], GRAPH_NEIGHBOURS)
    part = balanced_parts(x[held:], graph, parts)
    target = np.zeros((len(part), parts))
    np.add.at(target, (np.arange(len(part))[:, None], part[graph]), 0.5 / GRAPH_NEIGHBOURS)
    target[np.arange(len(part)), part] += 0.5

    layers = [rng.normal(0, math.sqrt(2 / dims), (dims, HIDDEN)) * math.sqrt(dims) / 4, np.zeros(HIDDEN),
              rng.normal(0, math.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)]
    m, v = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers]
    for step in range(1, 601):
        rows = rng.integers(0, len(part), 512)
        a = unit[held:][rows]
        h = np.maximum(a @ layers[0] + layers[1], 0)
        z = h @ layers[2] + layers[3]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        e = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
        back = (e @ layers[2].T) * (h > 0)
        for i, g in enumerate((a.T @ back, back.sum(axis=0), h.T @ e, e.sum(axis=0))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.005 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)

    router = Router(tuple(layers), parts)
    filed, order = router.ranked(x)[:, 0], router.ranked(x[:held])
    near = neighbour_graph(x, k)[:held]
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None, :], axis=1)
    visited = np.take_along_axis(place, filed[near], axis=1)
    reached = [(visited < n).mean() for n in range(1, parts + 1)]
    return Router(router.layers, next(n for n, r in enumerate(reached, 1) if r >= recall or n == parts))


class Best:
    """The ``k`` best neighbours so far of each query of a block, ties to smaller ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.least = np.full(len(ids), -np.inf)  # a neighbour must reach this
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def compare(self, rows: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Compares the queries in ``rows`` with vectors ``x``."""
        new = [self.found]
        for at in range(0, len(rows), 512):
            part = rows[at: at + 512]
            scores = self.queries[part] @ x.T
            scores[self.ids[part][:, None] == ids[None, :]] = -np.inf
            least = self.least[part]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
            row, near = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(np.nan_to_num(least[:, None], neginf=0)))) & (scores > -np.inf))
            # The same rounding wherever a vector stands.
            new.append((part[row], ids[near], (x[near] * self.queries[part[row]]).sum(axis=1)))
        row, ids, score = map(np.concatenate, zip(*new))
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        self.found = row[rank < self.k], ids[rank < self.k], score[rank < self.k]
        self.least[row[rank == self.k - 1]] = score[rank == self.k - 1]

    def table(self) -> pd.DataFrame:
        row, ids, score = self.found
        return pd.DataFrame({"query_id": self.ids[row], "rank": np.arange(len(row)) - np.searchsorted(row, row) + 1,
                             "vec_id": ids, "score": score})


def _compare_blocks(k: int):
    """Compares blocks of queries with the vectors after them; rows come by block, queries first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, waiting, best = None, [], None
        for batch in batches:
            for (number, asks), rows in batch.groupby(["block", "asks"], sort=False):
                if number != block:
                    if best is not None:
                        yield best.table()
                    block, waiting, best = number, [], None
                if asks == 0:
                    waiting.append(rows)
                    continue
                if best is None:
                    queries = pd.concat(waiting)
                    best = Best(queries["vec_id"].to_numpy(), np.stack(queries["embedding"]), k)
                    visits = np.stack(queries["parts"])
                for part, held in rows.groupby("part"):
                    asking = np.flatnonzero((visits == part).any(axis=1))
                    for at in range(0, len(held), VECTORS_AT_ONCE):
                        some = held.iloc[at: at + VECTORS_AT_ONCE]
                        best.compare(asking, some["vec_id"].to_numpy(), np.stack(some["embedding"]))
        if best is not None:
            yield best.table()
    return run


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = TARGET_RECALL,
                       sample_rows: int = SAMPLE_ROWS, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """The ``k`` nearest vectors of each vector whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of
    the original vectors.  A vector is not its own neighbour.  NULL and zero vectors
    and those with NULL or non-finite components take no part.  Vectors of different
    lengths have no inner product, so each length is searched by itself.  Of rows with
    the same ``vec_id`` one counts, that of the least vector.  Other columns are ignored.
    """
    ship_package()
    good = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .where("vec_id is not null and embedding is not null") \
        .where(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))) \
        .where(F.exists("embedding", lambda v: v != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    good = stage(good, "vectors")
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, rank bigint, vec_id bigint, score double")
    for length, rows in good.groupBy(F.size("embedding")).count().collect():
        found = found.unionByName(_search(good.where(F.size("embedding") == length), rows, every, k, recall, sample_rows, partition_rows))
    return found.withColumn("rank", F.col("rank").cast("int"))


def _search(good: DataFrame, rows: int, every: int, k: int, recall: float, sample_rows: int, partition_rows: int) -> DataFrame:
    """The search over vectors of one length."""
    spark = good.sparkSession
    parts = min(MOST_PARTITIONS, max(1, round(rows / partition_rows)))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        learned = learn_router(np.stack(rows["embedding"]), parts, k, recall)
        return pd.DataFrame({"router": [pickle.dumps((learned.layers, learned.visits))]})

    # The sample stays in a task; only the small classifier reaches the driver.
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
    router = Router(*pickle.loads(sample.groupBy().applyInPandas(learn, "router binary").first()["router"]))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                ranked = router.ranked(np.stack(rows["embedding"]))[:, : router.visits]
                yield rows.assign(parts=list(ranked.astype(np.int32)), part=ranked[:, 0].astype(np.int32))

    routed = stage(good.mapInPandas(route, "vec_id bigint, embedding array<double>, parts array<int>, part int"), "routed")
    asked = routed.where(F.col("vec_id") % every == 0)
    # Blocks of equal size in the order of partitions, a row per partition deciding where each begins.
    sizes = dict(asked.groupBy("part").count().collect())
    total = sum(sizes.values())
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank bigint, vec_id bigint, score double")
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(total / BLOCK_QUERIES))
    begins, at = [], 0
    for part in range(router.partitions):
        begins.append(at)
        at += sizes.get(part, 0)
    of_part = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("part") + 1)
    within = F.pmod(F.xxhash64("vec_id"), F.lit(2**20)) / 2**20
    place = of_part(begins) + within * of_part([sizes.get(p, 0) for p in range(router.partitions)])
    asked = stage(asked.withColumn("block", F.floor(place * blocks / total).cast("int")), "vector-queries")

    # Of equal vectors only the smallest ids can be among the nearest; one more for a query's own id.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    filed = routed.drop("parts").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    visited = asked.select("block", F.explode("parts").alias("part")).distinct()
    rows_of = lambda df, asks: df.select("block", F.lit(asks).alias("asks"), "part", "vec_id", "embedding", "parts")
    meeting = rows_of(asked, 0).unionByName(rows_of(filed.join(visited, "part").withColumn("parts", F.lit(None).cast("array<int>")), 1))
    return meeting.repartition(blocks, "block").sortWithinPartitions("block", "asks", "part") \
        .mapInPandas(_compare_blocks(k), "query_id bigint, rank bigint, vec_id bigint, score double")
