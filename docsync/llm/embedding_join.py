"""Exact join of near embeddings by epsilon grid order.

Unit vectors are projected on their leading principal directions and sorted by the cells of
a grid whose step is the largest distance of a linked pair. Runs of that order form blocks
with a bounding box. Blocks whose boxes lie further apart than a step can't hold a link and
never meet; others are compared by halving both sequences and skipping distant halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.graph import components, local_roots
from docsync.session import shared_dir, ship_package

#: Vectors in a block, and in the smallest run that is compared without a further look.
BLOCK, LEAF = 1024, 128
#: Vectors that the principal directions are fitted on. They steer only which blocks can be
#: skipped, never which links are found.
FITTED = 4096
DIRECTIONS = 4


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links of each vector: ``vec_id``, ``n_links``, ``component_id`` (least ``vec_id``
    reachable by links, itself included) and ``kept`` (whether that is its own).

    Vectors link when their ``label`` is equal and their cosine at least ``cosine``. Null
    labels and vectors that are null, zero, of another length or hold null or non-finite
    parts link with nothing. Rows without an id are left out. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    part = F.col("embedding")
    sound = vectors.where("label is not null and size(embedding) > 0").where(
        F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    ).withColumn("size", F.size("embedding"))
    step = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    sample = sound.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("embedding").collect()
    axes = {}
    for size in {len(r[0]) for r in sample}:
        units = _units(np.array([r[0] for r in sample if len(r[0]) == size]))
        axes[size] = np.linalg.eigh(np.cov(units.T).reshape(size, size) if len(units) > 1 else np.eye(size))[1][:, ::-1][:, :DIRECTIONS]
    order = ["label", "size", *(f"c{i}" for i in range(DIRECTIONS)), "vec_id"]
    cells = ", ".join(f"c{i} int" for i in range(DIRECTIONS))
    blocks = (
        sound.mapInArrow(lambda b: _cells(b, axes, step), f"vec_id long, label string, size int, unit binary, {cells}")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(lambda b: _blocks(b, axes), "block long, label string, size int, low array<double>, high array<double>, ids binary, units binary")
        .checkpoint()
    )
    counted = _pairs(blocks, step).mapInArrow(lambda b: _compare(b, axes, cosine, step), "vec_id long, n long, root long").checkpoint()
    links = counted.groupBy("vec_id").agg(F.sum("n").alias("n"))
    joined = components(counted.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    return (
        vectors.select("vec_id").join(links, "vec_id", "left").join(joined, "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _axes(axes: dict[int, np.ndarray], size: int) -> np.ndarray:
    return axes.get(size, np.eye(size)[:, :DIRECTIONS])


def _cells(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray], step: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            units = _units(rows.column("embedding").flatten().to_numpy().reshape(-1, size))
            at = np.zeros((len(units), DIRECTIONS), np.int32)
            seen = np.floor(units @ _axes(axes, size) / step)
            at[:, : seen.shape[1]] = seen
            columns = [rows.column("vec_id"), rows.column("label").cast(pa.string()), rows.column("size"), pa.array([u.tobytes() for u in units], pa.binary()), *map(pa.array, at.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "unit", *(f"c{i}" for i in range(DIRECTIONS))])


def _blocks(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    number, held, of = TaskContext.get().partitionId() << 32, [], None

    def packed() -> pa.RecordBatch:
        units = np.frombuffer(b"".join(u for _, u in held)).reshape(len(held), of[1])
        seen = units @ _axes(axes, of[1])
        return pa.RecordBatch.from_pylist([{
            "block": number, "label": of[0], "size": of[1], "low": seen.min(axis=0).tolist(), "high": seen.max(axis=0).tolist(),
            "ids": np.array([i for i, _ in held], np.int64).tobytes(), "units": units.tobytes(),
        }], pa.schema([("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("units", pa.binary())]))

    for batch in batches:
        for i, label, size, unit in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "size", "unit"))):
            if held and (of != (label, size) or len(held) == BLOCK):
                yield packed()
                number, held = number + 1, []
            of = label, size
            held.append((i, unit))
    if held:
        yield packed()


def _pairs(blocks: DataFrame, step: float) -> DataFrame:
    """Pairs of blocks (each also with itself) whose boxes are within ``step``."""
    cell = lambda side, i: F.coalesce(F.floor(F.try_element_at(F.col(side), F.lit(i)) / step), F.lit(0))
    reach = lambda i, by: F.explode(F.sequence(cell("low", i) - by, cell("high", i) + by))
    boxes = blocks.select("block", "label", "size", "low", "high")
    a = boxes.withColumn("x", reach(1, 0)).withColumn("y", reach(2, 0))
    b = boxes.withColumn("x", reach(1, 1)).withColumn("y", reach(2, 1))
    b = b.select("label", "size", "x", "y", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    gap = F.aggregate(
        F.arrays_zip("low", "high", "low2", "high2"), F.lit(0.0),
        lambda s, x: s + F.pow(F.greatest(F.lit(0.0), x["low2"] - x["high"], x["low"] - x["high2"]), F.lit(2.0)),
    )
    near = a.join(b, ["label", "size", "x", "y"]).where("block <= other").where(gap <= step * step).select("block", "other").distinct()
    packed = blocks.select("block", "size", "ids", "units")
    return near.join(packed, "block").join(packed.select(F.col("block").alias("other"), F.col("ids").alias("ids2"), F.col("units").alias("units2")), "other")


def _compare(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray], cosine: float, step: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            block, other, size, *packed = (batch.column(c)[k] for c in ("block", "other", "size", "ids", "ids2", "units", "units2"))
            ids, ids2 = (np.frombuffer(x.as_buffer(), np.int64) for x in packed[:2])
            x, y = (np.frombuffer(v.as_buffer(), np.float64).reshape(-1, size.as_py()) for v in packed[2:])
            found = list(_near(x, y, x @ _axes(axes, size.as_py()), y @ _axes(axes, size.as_py()), 0, 0, cosine, step))
            i, j = (np.concatenate(v) for v in zip(*found)) if found else (np.empty(0, int),) * 2
            i, j = ids[i], ids2[j]
            i, j = i[i != j], j[i != j]
            if len(i):
                both = i if block == other else np.concatenate([i, j])
                node, n = np.unique(both, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (node, n, local_roots(i, j)[1])], ["vec_id", "n", "root"])


def _near(x, y, px, py, i, j, cosine, step) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked pairs in two sequences of the grid order."""
    gap = np.maximum(0, np.maximum(py.min(axis=0) - px.max(axis=0), px.min(axis=0) - py.max(axis=0)))
    if (gap * gap).sum() > step * step:
        return
    if len(x) <= LEAF and len(y) <= LEAF:
        a, b = np.nonzero(x @ y.T >= cosine)
        yield a + i, b + j
        return
    a, b = (len(x) + 1) // 2 if len(x) > LEAF else len(x), (len(y) + 1) // 2 if len(y) > LEAF else len(y)
    for s, t in ((slice(0, a), i), (slice(a, None), i + a)):
        for u, v in ((slice(0, b), j), (slice(b, None), j + b)):
            if len(px[s]) and len(py[u]):
                yield from _near(x[s], y[u], px[s], py[u], t, v, cosine, step)
