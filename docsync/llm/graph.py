"""Connected components of link tables, computed by Spark in rounds of contraction."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.session import fresh_dir, ship_package


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a small link list and, for each, the least node of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while len(differ := np.flatnonzero(root[x] != root[y])):
        p, q = root[x[differ]], root[y[differ]]
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while not np.array_equal(up := root[root], root):
            root = up
    return nodes, nodes[root]


#: Links that one task contracts at a time.
HELD_LINKS = 2_000_000


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewest links (``a``, ``b``) that join what the given ones join, each to a least id."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [batch] if batch is not None else []
        if held and (batch is None or sum(b.num_rows for b in held) > HELD_LINKS):
            node, root = local_roots(*(np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("a", "b")))
            yield pa.RecordBatch.from_arrays([pa.array(node[node != root]), pa.array(root[node != root])], ["a", "b"])
            held = []


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are done.

    Spark deletes them once nothing on the driver refers to their plan and its memory is
    collected, which a driver with free memory may not do for hours while disks fill up. Steps
    that are still needed must have been written before.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the session's shared folder.

    A checkpoint keeps the size that was estimated for its plan, and a join's estimate is the
    product of its sides. Over a dozen rounds such numbers grow to millions of digits and fill
    the driver; a table has the size of its files.
    """
    path = fresh_dir(df.sparkSession, "links") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Components of ``links`` (``a``, ``b`` long) as rows (``id``, ``component``), where
    ``component`` is the least id in it. Ids without a link to another id are absent.

    Each round contracts the links within every task, then points each node at the neighbour
    that comes first: by id, and from the second round on in a hashed order, so long chains
    shrink by a constant share. Only narrow rows move; nothing is gathered on the driver or in
    one task. As every step is a table, Spark knows the size of its files and broadcasts it
    only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    ship_package(links.sparkSession)
    contract = lambda df: written(df.where("a <> b").mapInArrow(forest, "a long, b long"))
    edges, steps = contract(links.select("a", "b").distinct()), []
    while not edges.isEmpty():
        rank = F.struct((F.xxhash64("to") if steps else F.lit(0).cast("long")).alias("h"), F.col("to"))
        ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")), F.struct(F.col("b").alias("id"), F.col("a").alias("to")), F.struct(F.col("a").alias("id"), F.col("a").alias("to")), F.struct(F.col("b").alias("id"), F.col("b").alias("to")))
        step = written(edges.select(F.explode(ends).alias("e")).select("e.*").groupBy("id").agg(F.min(rank)["to"].alias("next")))
        steps.append(step)
        edges = contract(
            edges.join(step.select(F.col("id").alias("a"), F.col("next").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("next").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
        )
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = steps[0].withColumnRenamed("next", "root")
    for step in steps[1:]:
        labels = labels.join(step.withColumnRenamed("id", "root"), "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    labels = written(labels) if len(steps) > 1 else labels
    least = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(least, "root").select("id", "component")
