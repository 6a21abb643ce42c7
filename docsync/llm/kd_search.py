"""Exact search for the vectors with the greatest inner products, by a k-d tree per shard.

Vectors that lie on the same side of the medians of a few wide dimensions go to one shard, a
task's worth of them. A shard's tree splits at medians and knows the tight box of each node. No
vector in a box can score more with a query than the box's best corner. Queries first
search their own shard. They then visit all others with the score of their k-th best, and
open only nodes that can beat it, the most promising first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import fresh_dir, ship_package

#: Vectors in a shard, and in the smallest node of its tree.
SHARD, LEAF = 4096, 128
#: Vectors that the splits between shards are fitted on, and the number of splits. They steer
#: only what is skipped, never what is found.
FITTED, SPLITS = 4096, 12

_LEAST, _NONE = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_SHARDS = "shard long, size int, ids binary, vectors binary, query_ids binary, query_vectors binary, best binary, scores binary"


def best_matches(vectors: DataFrame, asks: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the greatest scores for each vector where ``asks`` holds:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Each component ``x`` of ``embedding`` counts as ``floor(scale * x)``, so scores are whole
    numbers and ties are real; they go to the lesser ``vec_id``. A vector is no match of its
    own. There are fewer than ``k`` matches only where there are fewer vectors of that length.
    Vectors that are null, empty or hold null or non-finite components, and rows without an id,
    take no part. Of rows with one ``vec_id`` the least vector counts. Scores beyond 64 bits are
    cut to the greatest or least long. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), asks.alias("asks"))
        .where("vec_id is not null and size(embedding) > 0")
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.coalesce(F.max("asks"), F.lit(False)).alias("asks"))
    )
    order = ["size", "side", "vec_id"]
    sided = sound.withColumns({"size": F.size("embedding"), "side": _side(sound)})
    path = fresh_dir(spark, "kd_shards") + "/table"
    sided.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _pack(b, k, scale), _SHARDS).write.parquet(path)
    shards = spark.read.parquet(path)

    home = shards.select("shard", F.lit(None).cast("long").alias("home"), "size", "ids", "vectors", *[F.lit(None).cast("binary").alias(c) for c in ("best", "scores")])
    everywhere = F.explode(shards.agg(F.array_agg("shard")).scalar())
    visits = shards.where(F.length("query_ids") > 0).select(everywhere.alias("to"), "shard", "size", "query_ids", "query_vectors", "best", "scores")
    found = home.union(visits).repartition("shard").sortWithinPartitions("shard", F.col("home").asc_nulls_first()).mapInArrow(
        lambda b: _visit(b, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _side(sound: DataFrame) -> Column:
    """Which side of the medians of the widest dimensions a vector lies on, as a number."""
    sample = [r[0] for r in sound.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("embedding").collect()]
    sample = np.array([v for v in sample if len(v) == len(sample[0])])
    if not len(sample):
        return F.lit(0)
    widest = np.argsort(-sample.std(axis=0), kind="stable")[:SPLITS]
    over = [F.when(F.get("embedding", F.lit(int(d))) > float(np.median(sample[:, d])), 1 << (SPLITS - i)).otherwise(0) for i, d in enumerate(widest)]
    return sum(over, F.lit(0))


class Tree:
    """A k-d tree over the rows of ``vectors``, which hold whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        #: First and last row, low and high corner and the two children of each node.
        self.nodes: list[list] = []
        open_nodes = [(0, len(ids), None)]
        while open_nodes:
            start, end, parent = open_nodes.pop()
            held = vectors[order[start:end]]
            low, high = held.min(axis=0), held.max(axis=0)
            if parent is not None:
                self.nodes[parent][4].append(len(self.nodes))
            if end - start > LEAF:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(held[:, np.argmax(high - low)], middle)]
                open_nodes += [(start, start + middle, len(self.nodes)), (start + middle, end, len(self.nodes))]
            self.nodes.append([start, end, low, high, []])
        self.ids, self.vectors = ids[order], vectors[order]
        self.reach = float(np.abs(vectors).max())

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray, scores: np.ndarray) -> None:
        """Improve each query's ``best`` ids and their ``scores``, both (queries, k) and sorted."""
        exact = float(np.abs(queries).max()) * self.reach * queries.shape[1] < 2**53
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        everyone = np.arange(len(queries))
        ahead = [(float("-inf"), 0, everyone, np.full(len(queries), np.inf))]
        while ahead:
            _, node, rows, bounds = heapq.heappop(ahead)
            rows = rows[bounds >= scores[rows, -1]]
            if not len(rows):
                continue
            start, end, _, _, children = self.nodes[node]
            for child in children:
                _, _, low, high, _ = self.nodes[child]
                # Where products are too large to be exact, no node is skipped.
                bounds = up[rows] @ high + down[rows] @ low if exact else np.full(len(rows), np.inf)
                heapq.heappush(ahead, (-float(bounds.max()), child, rows, bounds))
            if not children:
                self._open(start, end, rows, query_ids, queries, best, scores, exact)

    def _open(self, start, end, rows, query_ids, queries, best, scores, exact) -> None:
        ids, vectors = self.ids[start:end], self.vectors[start:end]
        if exact:
            found = (queries[rows] @ vectors.T).astype(np.int64)
        else:
            whole = lambda x: np.array([[int(v) for v in r] for r in x], object)
            found = np.clip(whole(queries[rows]) @ whole(vectors).T, _LEAST, _NONE).astype(np.int64)
        own = query_ids[rows, None] == ids
        better = ((found >= scores[rows, -1:]) & ~own).any(axis=1)
        rows, found, own = rows[better], found[better], own[better]
        all_ids = np.concatenate([best[rows], np.where(own, _NONE, ids)], axis=1)
        all_scores = np.concatenate([scores[rows], np.where(own, _LEAST, found)], axis=1)
        first = np.lexsort((all_ids, ~all_scores), axis=1)[:, : best.shape[1]]
        best[rows], scores[rows] = np.take_along_axis(all_ids, first, 1), np.take_along_axis(all_scores, first, 1)


def _pack(batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted vectors into shards, and let each shard's queries search it."""
    number, held, of = TaskContext.get().partitionId() << 32, [], None

    def packed() -> pa.RecordBatch:
        ids, asks = np.array([r[0] for r in held], np.int64), np.array([r[2] for r in held], bool)
        vectors = np.clip(np.floor(np.array([r[1] for r in held]) * scale), -1e300, 1e300)
        best, scores = np.full((asks.sum(), k), _NONE), np.full((asks.sum(), k), _LEAST)
        if asks.any():
            Tree(ids, vectors).search(ids[asks], vectors[asks], best, scores)
        parts = [ids, vectors, ids[asks], vectors[asks], best, scores]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([of], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], [c.split()[0] for c in _SHARDS.split(", ")]
        )

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "embedding", "asks", "size"))):
            if held and (row[3] != of or len(held) == SHARD):
                yield packed()
                number, held = number + 1, []
            of = row[3]
            held.append(row)
    if held:
        yield packed()


def _visit(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search each shard, which comes first, for the queries of all shards."""
    tree = shard = size = None
    for batch in batches:
        for i in range(batch.num_rows):
            to, home, length, *packed = (batch.column(c)[i] for c in range(7))
            ids, vectors, best, scores = (np.frombuffer(p.as_buffer(), t) if p.is_valid else None for p, t in zip(packed, (np.int64, np.float64, np.int64, np.int64)))
            vectors = vectors.reshape(len(ids), -1)
            if not home.is_valid:
                tree, shard, size = Tree(ids, vectors), to.as_py(), length.as_py()
                continue
            best, scores = best.reshape(-1, k).copy(), scores.reshape(-1, k).copy()
            if home.as_py() == shard:
                new = best != _NONE
            elif length.as_py() == size:
                tree.search(ids, vectors, best, scores)
                new = np.isin(best, tree.ids)
            else:
                continue
            query = np.repeat(ids, new.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, best[new], scores[new])], ["query_id", "vec_id", "score"])
