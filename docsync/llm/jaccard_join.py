"""Exact Jaccard join of documents on word shingles, through a token-group matrix.

Documents that could link are brought together first. All shingles have one order, rare ones
first. Linked sets share some of their first shingles, and the more so the nearer their sizes
are, so pairs that share too few are left out before any text is moved. Within each candidate
set, similar documents form groups, a token-group matrix holds which shingles occur in each
group, and a document is compared only with members of groups that hold enough of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.graph import components, free_shuffles, written
from docsync.llm.words import Runs, Words, bounded, key_runs, mix, split_words, whole_runs
from docsync.session import shared_dir, ship_package

#: Most documents and shingles of one comparison; larger candidate sets are cut up.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000
#: Up to the first number of documents with a shingle, their pairs are counted over all
#: shingles. Up to the second, their first shingles are compared in one place. Beyond it they
#: become candidates as they are.
PAIRED, COMPARED = 64, 30_000
#: Shingles are counted in 2**20 buckets of their hash, sent in slices.
BUCKET_BITS, SLICES = 20, 16


def similar_groups(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Groups of documents linked by Jaccard similarity, as ``doc_id``, ``n_shingles`` and
    ``component_id`` (least ``doc_id`` reachable by links, itself included).

    A document's set holds its distinct runs of ``shingle`` words with A-Z lower-cased; with
    fewer words the whole text is one shingle. Two documents link when the intersection is
    at least ``similarity`` (a fraction) of the union. Null and blank texts have an empty set
    and link with nothing. Rows without an id are left out; repeated rows come back as often
    as they went in. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    rank = spark.sparkContext.broadcast(_common_shingles(docs, docs.count(), shingle))
    sets = written(docs.mapInArrow(lambda b: _describe(b, shingle, similarity, rank.value), "doc_id long, n_shingles long, f1 long, f2 long, rarest binary"))
    copies = written(
        sets.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select("f1", "f2", "first_id")
    )
    firsts = sets.where("n_shingles > 0").join(copies, ["f1", "f2"], "left").where("first_id is null or first_id = doc_id")
    near = _candidates(*(df.select("doc_id", F.col("n_shingles").alias("size"), "rarest") for df in (firsts, sets)), similarity)
    members = near.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id").groupBy("component", F.col("id").alias("doc_id")).agg(F.max("n_shingles").alias("size")).checkpoint()
    free_shuffles(spark)
    links = components(_links(docs, members, shingle, similarity))
    return (
        sets.join(copies, ["f1", "f2"], "left")
        .withColumn("id", F.coalesce("first_id", "doc_id"))
        .join(links, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def _candidates(firsts: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Components of those of ``firsts`` whose rarest shingles agree enough: all that can be
    linked, and few more. ``sets`` holds at least the same rows, at no cost."""
    rows = firsts.mapInArrow(_spread, "shingle long, doc_id long, size long").repartition("shingle").sortWithinPartitions("shingle")
    met = written(rows.mapInArrow(lambda b: _meetings(b, similarity), "a long, b long, least long"))
    free_shuffles(sets.sparkSession)
    pairs = met.where("least is not null").groupBy("a", "b").agg(F.count("*").alias("n"), F.max("least").alias("least")).where("n >= least")
    frequent = written(met.where("least is null").select(F.col("a").alias("shingle"), F.col("b").alias("doc_id")))
    alike = (
        _matching(sets, frequent).repartition("shingle").sortWithinPartitions("shingle")
        .mapInArrow(lambda b: _alike(b, similarity), "a long, b long")
    )
    return components(pairs.select("a", "b").union(alike))


def _matching(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Join on ``doc_id``. A bitmap of the hashed ids of ``narrow``, 2 MB at most, first drops
    most rows of ``wide`` that have no match, so they are not shuffled."""
    word = F.expr("pmod(xxhash64(cast(doc_id as bigint)), 262144)")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(cast(doc_id as bigint), 1), 64) as int))")
    bitmap = narrow.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    some = wide.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return some.select(*wide.columns).join(narrow, "doc_id")


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    runs, first = Runs(words.hashes), words.first
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    grams = runs.hash(starts, starts + size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        else:
            yield runs.hash(np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64)


def _describe(batches: Iterator[pa.RecordBatch], shingle: int, similarity: tuple[int, int], rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        rows, rarest = [], []
        for s in shingle_sets(split_words(batch.column("text"), True), shingle):
            rows.append((len(s), s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()))
            rarest.append(s[np.argsort(rank[_bucket(s)], kind="stable")[: len(s) - _unsent(len(s), similarity)]].tobytes())
        n, f1, f2 = (np.array(x, np.uint64).view(np.int64) for x in zip(*rows))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, f1, f2, pa.array(rarest, pa.binary())], ["doc_id", "n_shingles", "f1", "f2", "rarest"])


def _unsent(size: np.ndarray | int, similarity: tuple[int, int]) -> np.ndarray | int:
    """How many shingles of a set are not among its rarest: one less than a link needs."""
    return np.maximum(-(-similarity[0] * size // similarity[1]) - 1, 0)


def least_shared(x: np.ndarray, y: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """How many of their rarest shingles linked sets of sizes ``x`` and ``y`` share at least.

    Of the two, take the set whose rarest shingles end first in the common order. What it shares
    up to there is among the rarest of both; the rest is at most what it has not sent.
    """
    p, q = similarity
    return np.maximum(-(-p * (x + y) // (p + q)) - np.maximum(_unsent(x, similarity), _unsent(y, similarity)), 1)


def _near_sizes(x: np.ndarray, y: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    return np.minimum(x, y) * similarity[1] >= similarity[0] * np.maximum(x, y)


def _size_classes(p: int, q: int, over: int) -> list[int]:
    """First set size of each class up to past ``over``. Linked sets lie in one class or in
    two neighbours."""
    first = [1]
    while first[-1] <= over:
        first.append(max(first[-1] + 1, -(-first[-1] * 13 // 10), -(-first[-1] * q // p)))
    return first


def _common_shingles(docs: DataFrame, n_docs: int, shingle: int) -> np.ndarray:
    """Ranks of the buckets of the shingle space by their count over all documents: 0 unless
    one in 25,000 documents may hold a shingle of it, then 1 and up. They only steer which
    documents are compared in vain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in bounded(batches):
            words = split_words(batch.column("text"), True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            starts = np.arange(max(0, len(text) - shingle + 1))
            starts = starts[text[starts] == text[starts + shingle - 1]]
            total += np.bincount(_bucket(Runs(words.hashes).hash(starts, starts + shingle)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array([x.tobytes() for x in np.split(total, SLICES)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                total[i] = total.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])

    rows = docs.mapInArrow(count, "slice long, counts binary").repartition(SLICES, "slice").mapInArrow(add, "slice long, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)] or [np.zeros(1 << BUCKET_BITS, np.int64)])
    usual = counts.mean()
    rare = int(usual + 4 * usual**0.5 + max(8, n_docs / 25_000))
    return np.unique(np.append(rare, np.maximum(counts, rare)), return_inverse=True)[1][1:].astype(np.int32)


def _bucket(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each of the rarest shingles of each document."""
    for batch in bounded(batches, "rarest"):
        shingles = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("rarest")]
        n = [len(s) for s in shingles]
        yield pa.RecordBatch.from_arrays([np.concatenate(shingles), *(np.repeat(batch.column(c).to_numpy(), n) for c in ("doc_id", "size"))], ["shingle", "doc_id", "size"])


def _meetings(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents for each shingle, with the number of shingles they must share, from
    rows sorted by shingle. For frequent shingles, the shingle and each document instead."""

    def rows(a: np.ndarray, b: np.ndarray, least: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), least], ["a", "b", "least"])

    for table in whole_runs(batches, "shingle"):
        shingle, ids, size = (table.column(c).to_numpy() for c in ("shingle", "doc_id", "size"))
        start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        n = np.diff(np.append(start, len(ids)))
        end, n, start = (np.repeat(x, n) for x in (start + n, n, start))
        x = np.flatnonzero((n > 1) & (n <= PAIRED))
        for step in range(1, PAIRED):
            x = x[x + step < end[x]]
            if not len(x):
                break
            i = x[_near_sizes(size[x], size[x + step], similarity)]
            a, b = ids[i], ids[i + step]
            yield rows(np.minimum(a, b), np.maximum(a, b), pa.array(least_shared(size[i], size[i + step], similarity)))
        x = np.flatnonzero((n > PAIRED) & (n <= COMPARED))
        yield rows(shingle[x], ids[x], pa.nulls(len(x), pa.int64()))
        x = np.flatnonzero(n > COMPARED)
        yield rows(ids[start[x]], ids[x], pa.array(np.zeros(len(x), np.int64)))


def _alike(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents of each shingle whose rarest shingles agree enough."""
    for rows in key_runs(batches, "shingle"):
        ids, size = (rows.column(c).to_numpy() for c in ("doc_id", "size"))
        rarest = [np.frombuffer(x.as_buffer(), np.int64) for x in rows.column("rarest")]
        a, b = alike(rarest, size, similarity)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def alike(rarest: list[np.ndarray], size: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of sets whose rarest shingles agree enough for a link, enough to connect all
    such. A set that was reached is compared only with those that no set has reached yet."""
    token = np.unique(np.concatenate(rarest), return_inverse=True)[1]
    n = np.array([len(s) for s in rarest])
    tokens = np.split(token, np.cumsum(n)[:-1])
    seen, left, reached, a, b = np.zeros(len(token), bool), np.arange(len(n)), [], [], []
    while len(left):
        if reached:
            i = reached.pop()
        else:
            i, left, token = left[0], left[1:], token[n[left[0]] :]
            if not len(left):
                break
        seen[tokens[i]] = True
        shared = np.add.reduceat(seen[token], np.cumsum(n[left]) - n[left], dtype=int)
        seen[tokens[i]] = False
        found = _near_sizes(size[i], size[left], similarity) & (shared >= least_shared(size[i], size[left], similarity))
        if found.any():
            a.append(np.full(found.sum(), i))
            b.append(left[found])
            reached.extend(left[found].tolist())
            token, left = token[np.repeat(~found, n[left])], left[~found]
    return np.concatenate([np.empty(0, int), *a]), np.concatenate([np.empty(0, int), *b])


def _links(docs: DataFrame, members: DataFrame, shingle: int, similarity: tuple[int, int]) -> DataFrame:
    """Links that connect all linked documents of each candidate set.

    Linked sets have near sizes, so a candidate set is first cut by size class.
    A set over the block limits is cut into blocks that all hold its first document. What
    that document doesn't reach is then compared with every block of the set. Documents that
    are connected already are not compared, nor are two blocks that hold only such.
    """
    # As a table, the narrow rows have a known size. Below Spark's threshold for broadcasts, the
    # texts then go straight to their blocks.
    compare = lambda rows: (
        _matching(docs, written(rows)).select("block", "doc_id", "label", "text").repartition("block").sortWithinPartitions("block")
        .mapInArrow(lambda b: _compare(b, shingle, similarity), "a long, b long")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_DOCS, size / BLOCK_SHINGLES)).cast("int")
    first = F.array(*map(F.lit, _size_classes(*similarity, 1 << 32)))
    own = F.size(F.filter(first, lambda x: x <= F.col("size")))
    partner = F.size(F.filter(first, lambda x: x <= F.floor(F.col("size") * similarity[1] / similarity[0])))
    members = members.withColumn("class", F.explode(F.sequence(own, F.greatest(own, partner)))).withColumn("component", F.xxhash64("component", "class"))
    total = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.min("doc_id").alias("first_id"))
    rows = members.join(total.where("n > 1").withColumn("blocks", blocks(F.col("n"), F.col("shingles"))), "component")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).checkpoint()
    dealt = rows.withColumn("at", F.explode(F.when(F.col("doc_id") == F.col("first_id"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))))
    links = compare(dealt.select("doc_id", F.xxhash64("component", "at").alias("block"), F.col("doc_id").alias("label"))).checkpoint()
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    free_shuffles(docs.sparkSession)
    label = components(links)
    for name, of in (("label", "doc_id"), ("first_label", "first_id")):
        large = large.join(label.select(F.col("id").alias(of), F.col("component").alias(name)), of, "left").withColumn(name, F.coalesce(name, of))
    rest = large.where("label <> first_label").groupBy("component").agg(blocks(F.count("*"), F.sum("size")).alias("rest"))
    large = large.join(rest, "component").withColumn("from", F.pmod(F.xxhash64("doc_id"), "rest").cast("int"))
    pair = lambda kind, i, j: F.struct(F.lit(kind).alias("kind"), i.cast("int").alias("i"), j.cast("int").alias("j"))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = F.col("from")
    outside = F.concat(
        F.transform(upto("rest"), lambda j: pair("rest", F.least(own, j), F.greatest(own, j))),
        F.transform(upto("blocks"), lambda j: pair("all", own, j)),
    )
    inside = F.transform(upto("rest"), lambda i: pair("all", i, F.col("own")))
    dealt = large.withColumn("at", F.explode(F.when(F.col("label") == F.col("first_label"), inside).otherwise(outside)))
    return links.union(compare(dealt.select("doc_id", F.xxhash64("component", "at").alias("block"), "label")))


def _compare(batches: Iterator[pa.RecordBatch], shingle: int, similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for rows in key_runs(batches, "block"):
        if rows.num_rows > 1:
            sets = [s for part in bounded(rows.to_batches()) for s in shingle_sets(split_words(part.column("text"), True), shingle)]
            ids = rows.column("doc_id").to_numpy()
            x, y = linked(sets, np.unique(rows.column("label").to_numpy(), return_inverse=True)[1], similarity)
            a.append(ids[x])
            b.append(ids[y])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def linked(sets: list[np.ndarray], label: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked sets, enough to connect all that are linked. Sets of one
    ``label`` count as connected already."""
    p, q = similarity
    n, size, label = len(sets), np.array([len(s) for s in sets]), label.copy()
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    tokens = np.split(token, np.cumsum(size)[:-1])
    groups = int(n**0.5)
    group = np.empty(n, int)
    group[np.argsort([s[0] if len(s) else 0 for s in sets], kind="stable")] = np.arange(n) * groups // n
    matrix = np.zeros((token.max(initial=0) + 1, groups), bool)
    for g, t in zip(group, tokens):
        matrix[t, g] = True
    seen, a, b = np.zeros(len(matrix), bool), [], []
    for i in range(1, n):
        held = matrix[tokens[i]].sum(axis=0)
        fits = (held * q >= p * size[i])[group[:i]] & (np.minimum(size[:i], size[i]) * q >= p * np.maximum(size[:i], size[i])) & (size[i] > 0)
        seen[tokens[i]] = True
        others = np.flatnonzero(fits & (label[:i] != label[i]))
        if len(others):
            both = np.add.reduceat(seen[np.concatenate([tokens[j] for j in others])], np.cumsum(size[others]) - size[others], dtype=int)
            for j in others[both * q >= p * (size[i] + size[others] - both)]:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    a.append(i)
                    b.append(j)
        seen[tokens[i]] = False
    return np.array(a, int), np.array(b, int)
