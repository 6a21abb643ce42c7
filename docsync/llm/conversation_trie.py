"""Prefix tree of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns. Totals are found by
contracting the tree. Each round rakes the leaves, which give their totals to their parents,
and compresses chains of nodes with a single child. A tree of any depth is gone after about as
many rounds as its size has binary digits. Then the rounds are taken back: each node that was
cut out of a chain reads its total off the node that stayed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.operators.sequence import sequence_within
from docsync.session import fresh_dir, ship_package

ROOT = "0:0:0"
#: Turns of one conversation, nodes of one path and endings of one node that meet in one group.
HELD = 4096
_BITS = 48


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefixes(turns: DataFrame) -> DataFrame:
    """Node of every turn: ``conv_id``, ``depth`` (from 1), ``node``, ``parent``, ``words``.

    Turns (``conv_id``, ``turn``, ``role``, ``text``) are in order of ``turn``, nulls first,
    equal ones by digest. Null roles and texts count as empty. A node is named by its depth and
    a checksum of its turns: digests of turn and place, added up modulo a power of two, so a long
    conversation is summed in parts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.select(
        "conv_id", "turn", F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = sequence_within(narrow, ["conv_id"], ["turn", "digest"], "depth")
    spread = F.sha2(F.concat_ws(":", "depth", "digest"), 256)
    part = lambda i: F.conv(F.substring(spread, 1 + 12 * i, 12), 16, 10).cast("long")
    placed = placed.withColumns({"a": part(0), "b": part(1), "stretch": F.expr(f"depth div {HELD}")})
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    size = F.lit(1 << _BITS)
    carried = (
        placed.groupBy("conv_id", "stretch").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .select("conv_id", "stretch", *[(F.sum(F.col(c).cast("decimal(20,0)")).over(earlier) % size).cast("long").alias(f"{c}_before") for c in "ab"])
        .where("stretch > 0")
    )
    summed = placed.withColumns({f"{c}_sum": F.sum(c).over(so_far) for c in "ab"}).join(carried, ["conv_id", "stretch"], "left")
    total = {c: F.pmod(F.col(f"{c}_sum") + F.coalesce(f"{c}_before", F.lit(0)), size) for c in "ab"}
    name = lambda depth, a, b: F.concat_ws(":", depth, a, b)
    above = name(F.col("depth") - 1, *[F.when(F.col("depth") == 1, 0).otherwise(F.pmod(total[c] - F.col(c), size)) for c in "ab"])
    return summed.select("conv_id", "depth", name(F.col("depth"), total["a"], total["b"]).alias("node"), above.alias("parent"), "words")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree, and the node at which each conversation ends.

    Nodes have ``node``, ``parent``, ``conv_id`` (least of the conversations that begin with
    these turns), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, and over the subtree
    with its top: ``n_leaves`` (nodes without children) and ``saved_tokens`` (words that need
    not be read again: those of a node's last turn, for all its conversations but one).
    Endings are ``node`` and ``conv_id``.

    ``conversations`` lists the ids (``conv_id``) of conversations that may have no turns and so
    end at the root. Rows without a ``conv_id`` are left out. Without conversations there is no
    node at all. Repeated turns each count. Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    found = _written(prefixes(turns), "prefixes")
    top = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("words"))
    rows = found.union(top)
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    nodes = rows.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = _written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    valued = nodes.select(
        "node", "parent", "depth", F.col("conv_id").alias("path"), F.col("n_children").alias("children"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("words").join(totals, "node").join(parents, "parent", "left"), ends


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum of each of ``measures`` over every subtree: ``node`` and the sums.

    ``nodes`` have ``node``, ``parent`` (null for a root), ``children`` (their number), ``path``
    and ``depth``. Nodes of one ``path`` lie below each other, which puts most chains into one
    group; any path and depth will do for right sums.

    A node's ``up`` holds the sums of nodes that were cut out between it and its parent.
    """
    live = nodes.select("node", "parent", "path", "depth", "children", *measures, *[F.lit(0).cast("long").alias(f"up_{m}") for m in measures])
    gone: list[DataFrame] = []
    while not live.isEmpty():
        turned = _written(_contract(live, measures, len(gone)), "contraction")
        gone.append(turned.where("stage > 0"))
        live = turned.where("stage = 0").drop("stage", "below")
    if not gone:
        return nodes.select("node", *measures)
    totals = None
    for cut in reversed(gone):
        known = cut.where("stage = 1").select("node", *measures)
        totals = known if totals is None else totals.union(known)
        for stage in (3, 2):  # cut out last, so first to come back
            below = totals.select(F.col("node").alias("below"), *[F.col(m).alias(f"below_{m}") for m in measures])
            back = cut.where(F.col("stage") == stage).join(below, "below")
            totals = totals.union(back.select("node", *[(F.col(m) + F.col(f"below_{m}")).alias(m) for m in measures]))
        totals = _written(totals, "totals")
    return totals


def _contract(live: DataFrame, measures: Sequence[str], turn: int) -> DataFrame:
    """One round. Rows get a ``stage``: 0 stays, 1 was a leaf and has its total, 2 and 3 were cut
    out of a chain, and their total is what they hold plus that of the node ``below``."""
    nothing = F.lit(None).cast("string").alias("below")
    leaves = live.where("children = 0")
    gifts = leaves.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("raked"), *[F.sum(F.col(m) + F.col(f"up_{m}")).alias(f"gift_{m}") for m in measures]
    )
    given = lambda c: F.coalesce(c, F.lit(0))
    inner = live.where("children > 0").join(gifts, "node", "left").select(
        "node", "parent", "path", "depth", (F.col("children") - given("raked")).alias("children"),
        *[(F.col(m) + given(f"gift_{m}")).alias(m) for m in measures], *[f"up_{m}" for m in measures],
    )

    # Chains on one path: each node whose only child comes next goes, and the last one stays.
    path = Window.partitionBy("path", F.expr(f"depth div {HELD}")).orderBy("depth")
    onward = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = (F.col("children") == 1) & F.col("parent").isNotNull() & F.coalesce(F.lead("parent").over(path) == F.col("node"), F.lit(False))
    marked = inner.withColumn("cut", chained).withColumns(
        {"head": ~F.coalesce(F.lag("cut").over(path), F.lit(False)), **{f"sum_{m}": F.sum(F.col(m) + F.col(f"up_{m}")).over(before) for m in measures}}
    )
    start = lambda c: F.last(F.when(F.col("head"), c), ignorenulls=True).over(before)
    end = lambda c: F.first(F.when(~F.col("cut"), c), ignorenulls=True).over(onward)
    own = lambda m: F.col(m) + F.col(f"up_{m}")
    columns = {"below": end(F.col("node")), "first_parent": start(F.col("parent"))}
    for m in measures:
        columns[f"start_{m}"] = start(F.col(f"sum_{m}") - own(m))
        columns[f"end_{m}"] = end(F.col(f"sum_{m}") - F.col(m))
    run = marked.withColumns(columns)
    shortened = run.select(
        "node", F.when(F.col("cut"), F.col("parent")).otherwise(F.col("first_parent")).alias("parent"), "path", "depth", "children",
        *[F.when(F.col("cut"), F.col(f"end_{m}") - F.col(f"sum_{m}") + F.col(m)).otherwise(F.col(m)).alias(m) for m in measures],
        *[F.when(F.col("cut"), F.col(f"up_{m}")).otherwise(F.col(f"sum_{m}") - F.col(m) - F.col(f"start_{m}")).alias(f"up_{m}") for m in measures],
        F.when(F.col("cut"), 2).otherwise(0).alias("stage"), F.when(F.col("cut"), F.col("below")).alias("below"),
    )
    return _cut_between_paths(shortened, measures, turn).union(leaves.select("*", F.lit(1).alias("stage"), nothing))


def _cut_between_paths(rows: DataFrame, measures: Sequence[str], turn: int) -> DataFrame:
    """Cut out nodes whose only child lies on another path, never two in a row: a node goes if a
    coin says so for it and not for its parent."""
    coin = lambda c: F.pmod(F.xxhash64(c, F.lit(turn)), F.lit(2)) == 1
    goes = (F.col("stage") == 0) & (F.col("children") == 1) & F.col("parent").isNotNull() & coin(F.col("node")) & ~coin(F.coalesce("parent", F.lit("")))
    out = rows.where(goes).select(F.struct(*rows.columns).alias("v"), F.col("node").alias("parent"))
    stays = rows.where(~F.coalesce(goes, F.lit(False))).withColumn("link", F.when(F.col("stage") == 0, F.col("parent")))
    pairs = stays.join(out.withColumnRenamed("parent", "link"), "link", "left")
    met, v = F.col("v").isNotNull(), F.col("v")
    kinds = dict(rows.dtypes)
    fit = lambda c, name: c.cast(kinds[name]).alias(name)
    child = F.struct(*[
        fit(F.when(met, v["parent"]).otherwise(F.col(c)) if c == "parent" else F.when(met, F.col(c) + v[c[3:]] + v[c]).otherwise(F.col(c)) if c.startswith("up_") else F.col(c), c)
        for c in rows.columns
    ])
    cut = F.struct(*[
        fit(F.col("node") if c == "below" else F.lit(3) if c == "stage" else v[c] + F.col(f"up_{c}") if c in measures else v[c], c) for c in rows.columns
    ])
    return pairs.select(F.explode(F.when(met, F.array(child, cut)).otherwise(F.array(child))).alias("row")).select("row.*")


def digest_of_endings(ends: DataFrame) -> DataFrame:
    """SHA-256 per ``node`` of the ids of conversations that end there, ascending, joined by
    commas. Ids are joined in groups of bounded size, which one task per node reads in turn."""
    ship_package(ends.sparkSession)
    joined = ends.groupBy("node", F.floor(F.col("conv_id") / HELD).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_digests, "node string, digest string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    for batch in batches:
        done: list[tuple[str, str]] = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "digest"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "digest"])
