"""Removal of long passages that an earlier document holds too.

Documents are compared by blocks first, then by windows where blocks differ. The word sequence is cut into blocks at places that depend on its content alone: each
window of ``window`` words belongs to the anchor (a run of half as many words) with the
lowest hash in it, and the windows of one anchor form a block. Equal passages are cut alike,
so a whole block that an earlier document holds goes at once. Where blocks share an anchor but
not all their words, each window is checked by itself.

Rows are reduced inside each map task before they are shuffled, so a passage that a third of
all documents hold sends one row a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.words import Runs, Words, bounded, mix, split_words, whole_runs
from docsync.session import ship_package

#: Blocks or windows held in one map task before they are reduced and sent on.
HELD_ROWS = 1_000_000

_SENT = "a long, b long, doc_id long, spread boolean, found binary, check binary"
_KEYS = "doc_id long, found binary, check binary"


def drop_repeated_passages(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """Words left in each document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and, unless ``with_text`` is false, ``kept_text`` (the words left, joined by one space).

    A word goes if it lies in ``window`` consecutive words that also stand in a document with
    a smaller ``doc_id``. Windows are judged on the input. Texts shorter than a window stay
    whole; null counts as empty. Rows without an id are left out, and rows that repeat an id
    are judged alike against smaller ids. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    blocks = _earlier(docs.mapInArrow(lambda b: _send_blocks(b, window), _SENT), True)
    check = blocks.where("check is not null").groupBy("doc_id").agg(F.collect_list("check").alias("check"))
    windows = docs.join(check, "doc_id").mapInArrow(lambda b: _send_windows(b, window), _SENT)
    found = (
        blocks.select("doc_id", "found").union(_earlier(windows, False).select("doc_id", "found"))
        .where("found is not null").groupBy("doc_id").agg(F.collect_list("found").alias("found"))
    )
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    found = docs.join(found, "doc_id", "left").withColumn("found", F.coalesce("found", F.array().cast("array<binary>")))
    return found.mapInArrow(lambda b: _cut(b, window, with_text), columns)


class Blocks:
    """Windows of several texts and the blocks that they form."""

    def __init__(self, words: Words, window: int):
        runs, n, half = Runs(words.hashes), len(words.hashes), max(1, window // 2)
        starts = np.arange(max(0, n - half + 1))
        gram = runs.hash(starts, starts + half)
        low, width, span = starts, 1, window - half + 1
        while width * 2 <= span and len(low) > width:
            low = np.where(gram[low[:-width]] <= gram[low[width:]], low[:-width], low[width:])
            width *= 2
        count = max(0, n - window + 1)
        left, right = low[:count], low[span - width : span - width + count]
        low = np.where(gram[left] <= gram[right], left, right)
        ends = np.repeat(words.first[1:], np.diff(words.first))[:count]
        self.start = np.flatnonzero(ends >= np.arange(count) + window)
        anchor = low[self.start]
        self.new = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
        self.a = gram[anchor]
        first = np.flatnonzero(self.new)
        last = np.append(first[1:], len(anchor))[: len(first)] - 1
        self.first, self.length = first, last - first + 1
        self.block_a = self.a[first]
        self.block_b = mix(runs.hash(self.start[first], self.start[last] + window) ^ mix(anchor[first] - self.start[first]))
        self.window_b = runs.hash(self.start, self.start + window)
        self.doc = np.searchsorted(words.first, self.start, side="right") - 1


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a + mix(b)).view(np.int64)


def _lists(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct ids and the packed keys of each."""
    order = np.argsort(ids, kind="stable")
    ids, keys = ids[order], keys[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    ends = np.append(first, len(ids)).astype(np.int32) * 8
    return ids[first], pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(keys)])


def _sent(a: np.ndarray, b: np.ndarray, ids: np.ndarray, blocks: bool) -> Iterator[pa.RecordBatch]:
    """What a map task sends of its blocks or windows: for each content the row with the least
    id, and the keys that are settled or must be checked, by document."""
    order = np.lexsort((ids, b, a))
    a, b, ids = a[order], b[order], ids[order]
    new_a = np.append(True, a[1:] != a[:-1])
    new = new_a | np.append(True, b[1:] != b[:-1])
    later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = _lists(ids[later], _key(a[later], b[later]))
    a, b, ids, new_a = a[new], b[new], ids[new], new_a[new]
    spread = np.zeros(len(a), bool)
    check = _lists(ids[:0], b[:0].view(np.int64))
    if blocks:
        start = np.flatnonzero(new_a)
        run = np.cumsum(new_a) - 1
        spread = (np.maximum.reduceat(ids, start) > np.minimum.reduceat(ids, start))[run]
        check = _lists(ids[spread], _key(a[spread], b[spread]))
        keep = ~spread | (np.arange(len(a)) - start[run] < 2)
        a, b, ids, spread = a[keep], b[keep], ids[keep], spread[keep]
    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(ids), pa.array(spread), pa.nulls(len(a), pa.binary()), pa.nulls(len(a), pa.binary())], _SENT.replace(",", "").split()[::2])
    for at, (who, keys) in enumerate((found, check)):
        lists = [keys, pa.nulls(len(who), pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(mix(who).view(np.int64)), pa.array(np.zeros(len(who), np.int64)), pa.array(who), pa.array(np.zeros(len(who), bool)), *lists[:: 1 - 2 * at]], _SENT.replace(",", "").split()[::2])


def _send(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], blocks: bool) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n > HELD_ROWS:
            yield from _sent(*map(np.concatenate, zip(*held)), blocks)
            held, n = [], 0
    if n:
        yield from _sent(*map(np.concatenate, zip(*held)), blocks)


def _send_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    def parts():
        for batch in bounded(batches):
            found = Blocks(split_words(batch.column("text")), window)
            yield found.block_a, found.block_b, batch.column("doc_id").to_numpy()[found.doc[found.first]]

    return _send(parts(), True)


def _send_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    def parts():
        for batch in bounded(batches):
            found = Blocks(split_words(batch.column("text")), window)
            wanted = _listed(found.doc[found.first], _key(found.block_a, found.block_b), batch.column("check"))
            pick = np.repeat(wanted, found.length)
            yield found.a[pick], found.window_b[pick], batch.column("doc_id").to_numpy()[found.doc[pick]]

    return _send(parts(), False)


def _listed(rows: np.ndarray, keys: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which keys are in the packed lists of their row."""
    packed, row_mix = lists.flatten(), mix(np.arange(len(lists)) + 1)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    size = pc.binary_length(packed).to_numpy(zero_copy_only=False) // 8
    listed = np.frombuffer(b"".join(packed.to_pylist()), np.uint64) ^ np.repeat(row_mix[row], size)
    return np.isin(keys.view(np.uint64) ^ row_mix[rows], listed)


def _earlier(sent: DataFrame, blocks: bool) -> DataFrame:
    """Keys by document that an earlier document holds too, and those to check window by
    window, as ``doc_id``, ``found`` and ``check``. Blocks meet by anchor. Windows meet only on
    equal content, so those of a common anchor are dealt to many tasks."""
    return sent.repartition(*_meeting(blocks)).sortWithinPartitions("a", "b", "doc_id").mapInArrow(lambda b: _meet(b, blocks), _KEYS)


def _meeting(blocks: bool) -> list[str]:
    return ["a"] if blocks else ["a", "b"]


def _meet(batches: Iterator[pa.RecordBatch], blocks: bool) -> Iterator[pa.RecordBatch]:
    empty = lambda n: pa.nulls(n, pa.binary())
    for rows in whole_runs(batches, *_meeting(blocks)):
        listed = rows.filter(pc.or_(rows["found"].is_valid(), rows["check"].is_valid())).select(["doc_id", "found", "check"])
        yield from listed.to_batches()
        rows = rows.filter(pc.and_(rows["found"].is_null(), rows["check"].is_null()))
        if not rows.num_rows:
            continue
        a, b, ids, spread = (rows[c].to_numpy() for c in ("a", "b", "doc_id", "spread"))
        new_a = np.append(True, a[1:] != a[:-1])
        new = new_a | np.append(True, b[1:] != b[:-1])
        key = _key(a.view(np.uint64), b.view(np.uint64))
        later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        who, keys = _lists(ids[later], key[later])
        yield pa.RecordBatch.from_arrays([pa.array(who), keys, empty(len(who))], ["doc_id", "found", "check"])
        if blocks:
            start, run = np.flatnonzero(new_a), np.cumsum(new_a) - 1
            shared = np.maximum.reduceat(ids, start) > np.minimum.reduceat(ids, start)
            open_ = new & ~spread & (shared & (np.add.reduceat(new, start) > 1))[run]
            who, keys = _lists(ids[open_], key[open_])
            yield pa.RecordBatch.from_arrays([pa.array(who), empty(len(who)), keys], ["doc_id", "found", "check"])


def _cut(batches: Iterator[pa.RecordBatch], window: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        words = split_words(batch.column("text"))
        gone = np.zeros(len(words.hashes) + 1, np.int64)
        if len(batch.column("found").flatten()):
            found = Blocks(words, window)
            cut = np.repeat(_listed(found.doc[found.first], _key(found.block_a, found.block_b), batch.column("found")), found.length)
            cut |= _listed(found.doc, _key(found.a, found.window_b), batch.column("found"))
            np.add.at(gone, found.start[cut], 1)
            np.add.at(gone, found.start[cut] + window, -1)
        keep = np.cumsum(gone[:-1]) == 0
        n, digests, texts = np.diff(words.first), [], []
        removed = n - np.diff(np.append(0, np.cumsum(keep))[words.first])
        for text, a, b, cut in zip(batch.column("text").to_pylist(), words.first[:-1], words.first[1:], removed):
            left = (text or "").encode().split()
            left = b" ".join(compress(left, keep[a:b]) if cut else left)
            digests.append(hashlib.sha256(left).hexdigest())
            texts.append(left.decode() if with_text else None)
        columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
        yield pa.RecordBatch.from_pydict(columns | ({"kept_text": pa.array(texts, pa.string())} if with_text else {}))
