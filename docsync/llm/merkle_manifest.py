"""Merkle manifest of a table, with hash states that let a changed row be folded in cheaply.

Each row is a leaf. Runs of ``width`` nodes become one parent, whose digest covers theirs, until
one root is left per group; the roots of the groups form a tree of their own. A parent keeps
its hash state from before each child. When a child changes, folding resumes that state with
the new digest and reads only the siblings to its right.

Leaves are numbered in order and cut into subtrees of bounded size, each built by one task.
The roots of these subtrees are the leaves of the next round, so no task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm import hash_states as sha
from docsync.operators.sequence import sequence_within
from docsync.session import fresh_dir, ship_package

#: Most leaves of a subtree that one task builds at a time.
HELD_LEAVES = 4096

_NODES = "tree string, block long, total long, keys array<{key}>, leaves string, found string, root string, nodes binary, states binary"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row in hexadecimal: each field as its size in UTF-8 bytes, ``:`` and its
    text, or ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def audit(
    rows: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang",
    found: Mapping[str, str] | None = None, width: int = 2, path: str | None = None,
) -> DataFrame:
    """Check rows as they are now against the manifest of the rows as they were published.

    ``fields`` make up a row's digest. ``found`` names, for a field, the column with its present
    value; others are unchanged. The result has for each row ``key``, ``leaf``, ``subroot`` (of
    its group), ``root``, ``proof`` (SHA-256 over the siblings on the way up, left to right and
    level by level), ``folded_root`` (the root with the present row in its place) and
    ``verified`` (whether that is ``root``). The manifest is written to ``path``, a new folder.

    Leaves are in order of ``key``, nulls first, equal keys by digest; groups are in bytewise
    order, null first. Rows may repeat, as each is a leaf of its own. An empty table has no
    root and gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = path or fresh_dir(spark, "manifest")
    span = width
    while span * width <= HELD_LEAVES:
        span *= width
    kind = rows.schema[key].dataType.simpleString()
    now = [F.col((found or {}).get(f, f)) for f in fields]
    tree = F.when(F.col(group).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), row_digest([F.col(f) for f in fields]).alias("leaf"), row_digest(now).alias("found"))
    groups = _rise(leaves, ["key", "leaf", "found"], kind, width, span, f"{path}/rows")
    tops = [r.where(F.col("total") <= span).select("tree", "root") for r in groups]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.col("root").alias("found"))
    whole = _rise(subroots, ["key"], "string", width, span, f"{path}/groups")

    # From the top down, every subtree learns the way from its root to the root of all.
    root = whole[-1].select("root").limit(1)
    ways = root.select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("block"), F.lit("").alias("subroot"), "root", F.lit(b"").alias("way"))
    for level in reversed(whole[1:]):
        ways = _descend(level, ways, "long", width).select("tree", F.col("key").alias("block"), "subroot", "root", "way")
    ends = _descend(whole[0], ways, "string", width).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("leaf").alias("subroot"), "root", "way")
    ways = ends
    for level in reversed(groups[1:]):
        below = _descend(level, ways, "long", width).select("tree", F.col("key").alias("block"), "subroot", "root", "way")
        # Groups that end in this round are reached from their own last block.
        ways = below.union(ends.join(level.select("tree").distinct(), "tree", "left_anti").select(*below.columns))
    return _joined(groups[0], ways).mapInArrow(
        lambda b: _fold(b, width), f"key {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    )


def _rise(leaves: DataFrame, order: list[str], kind: str, width: int, span: int, path: str) -> list[DataFrame]:
    """Subtrees of every round, from the leaves (``tree``, ``key``, ``leaf``, ``found``) up."""
    spark, rounds = leaves.sparkSession, []
    placed = sequence_within(leaves, ["tree"], order, "place").withColumn("place", F.col("place") - 1)
    totals = placed.groupBy("tree").agg((F.max("place") + 1).alias("total"))
    while True:
        text = lambda c: F.array_join(F.transform("rows", lambda r: r[c]), "").alias(c)
        blocks = (
            placed.groupBy("tree", F.expr(f"place div {span}").alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "found"))).alias("rows")).join(totals, "tree")
            .select("tree", "block", "total", F.col("rows.key").alias("keys"), text("leaf"), text("found"))
        )
        at = f"{path}/{len(rounds)}"
        blocks.mapInArrow(lambda b: _grow(b, width, span), _NODES.format(key=kind)).write.parquet(at)
        rounds.append(spark.read.parquet(at))
        unfinished = rounds[-1].where(F.col("total") > span)
        if unfinished.isEmpty():
            return rounds
        placed = unfinished.select("tree", F.col("block").alias("place"), F.col("block").alias("key"), F.col("root").alias("leaf"), F.col("root").alias("found"))
        totals, kind = unfinished.groupBy("tree").agg(F.count(F.lit(1)).alias("total")), "long"


def _depth(total: int, width: int, span: int) -> int:
    """Levels above the leaves of a subtree, for a tree of ``total`` leaves."""
    depth, nodes = 0, min(total, span)
    while nodes > 1:
        depth, nodes = depth + 1, -(-nodes // width)
    return depth


def _grow(batches: Iterator[pa.RecordBatch], width: int, span: int) -> Iterator[pa.RecordBatch]:
    """Add the root of each subtree, its nodes level by level, and its parents' states."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            nodes = sha.from_bytes(bytes.fromhex(row.column("leaf")[0].as_py()))
            levels, kept = [nodes], []
            for _ in range(_depth(row.column("total")[0].as_py(), width, span)):
                runs, sizes = _runs(nodes, width)
                state, before = sha.start(len(sizes)), []
                for slot in range(width):
                    before.append(state)
                    there = sizes > slot
                    state = state.copy()
                    state[:, there] = sha.absorb(state[:, there], runs[:, there, slot])
                nodes = sha.finish(state, sizes)
                levels.append(nodes)
                kept.append(np.stack(before, axis=2).reshape(8, -1))
            packed = [b"".join(map(sha.to_bytes, x)) for x in (levels, kept)]
            yield pa.RecordBatch.from_arrays(
                [*row.columns, pa.array([sha.to_bytes(nodes).hex()]), *(pa.array([p], pa.binary()) for p in packed)],
                ["tree", "block", "total", "keys", "leaves", "found", "root", "nodes", "states"],
            )


def _runs(nodes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes as (8, parents, width), filled up with zeros, and the size of each run."""
    n = nodes.shape[1]
    parents = -(-n // width)
    runs = np.zeros((8, parents * width), np.uint32)
    runs[:, :n] = nodes
    return runs.reshape(8, parents, width), np.minimum(width, n - width * np.arange(parents))


def _step(width: int) -> np.dtype:
    """One step up: place and size of the run, the parent's state before this child, the run."""
    return np.dtype([("slot", "<u2"), ("size", "<u2"), ("state", "<u4", 8), ("run", "<u4", (width, 8))])


def _steps(nodes: bytes, states: bytes, leaves: int, width: int) -> np.ndarray:
    """Steps from every leaf of a subtree to its root, as (leaves, depth)."""
    nodes, states, at, steps = sha.from_bytes(nodes), sha.from_bytes(states), np.arange(leaves), []
    n = leaves
    while nodes.shape[1] > n:
        runs, sizes = _runs(nodes[:, :n], width)
        step, parent = np.empty(leaves, _step(width)), at // width
        step["slot"], step["size"] = at % width, sizes[parent]
        step["state"], step["run"] = states[:, parent * width + at % width].T, runs[:, parent].transpose(1, 2, 0)
        steps.append(step)
        nodes, states, at, n = nodes[:, n:], states[:, len(sizes) * width :], parent, len(sizes)
    return np.stack(steps, axis=1) if steps else np.empty((leaves, 0), _step(width))


def _joined(level: DataFrame, ways: DataFrame) -> DataFrame:
    return level.drop("root").join(ways, ["tree", "block"])


def _descend(level: DataFrame, ways: DataFrame, kind: str, width: int) -> DataFrame:
    """The way from every leaf of the subtrees of ``level`` to the root of all."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.select(["tree", "subroot", "root", "way", "keys", "leaves", "nodes", "states"]).to_pylist():
                n = len(r["keys"])
                ways = [s.tobytes() + r["way"] for s in _steps(r["nodes"], r["states"], n, width)]
                leaves = [r["leaves"][64 * i : 64 * i + 64] for i in range(n)]
                columns = [[r["tree"]] * n, r["keys"], leaves, [r["subroot"]] * n, [r["root"]] * n, ways]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "key", "leaf", "subroot", "root", "way"])

    return _joined(level, ways).mapInArrow(each, f"tree string, key {kind}, leaf string, subroot string, root string, way binary")


def _fold(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            leaves, found, subroot, root, way, nodes, states = (batch.column(c)[i].as_py() for c in ("leaves", "found", "subroot", "root", "way", "nodes", "states"))
            keys = batch.column("keys")[i].values
            n = len(keys)
            steps = _steps(nodes, states, n, width)
            above = np.frombuffer(way, _step(width))
            node, proof, siblings = sha.from_bytes(bytes.fromhex(found)), sha.start(n), np.zeros(n, int)
            for step in [*steps.T, *(np.broadcast_to(s, n) for s in above)]:
                slot, size, run = step["slot"].astype(int), step["size"].astype(int), step["run"].astype(np.uint32).transpose(2, 0, 1)
                state = sha.absorb(step["state"].T.astype(np.uint32), node)
                for other in range(width):
                    for target, there in ((state, (slot < other) & (other < size)), (proof, (slot != other) & (other < size))):
                        if there.any():
                            target[:, there] = sha.absorb(target[:, there], run[:, there, other])
                    siblings += (slot != other) & (other < size)
                node = sha.finish(state, size)
            text = [sha.to_bytes(x).hex() for x in (node, sha.finish(proof, siblings))]
            folded, proofs = ([t[64 * j : 64 * j + 64] for j in range(n)] for t in text)
            columns = [keys, [leaves[64 * j : 64 * j + 64] for j in range(n)], [subroot] * n, [root] * n, proofs, folded, [f == root for f in folded]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, list) else c for c in columns], ["key", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
            )
