"""Benchmark items in training documents, found through a BM25 index with block maxima.

The test items are the index and every passage of every document is a query. Items are kept
in blocks; a term's largest weight in a block bounds what the block can add, so a passage
opens only blocks that can reach an item's threshold. All passages of a batch are bounded
together, one array operation a step. What is retrieved counts once the passage holds enough
of both the item's question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docsync.llm.words import Runs, bounded, split_words
from docsync.session import ship_package

#: Bytes of items in one index. A larger benchmark is searched in parts of about this size.
INDEX_BYTES = 32 << 20
ITEM_BLOCK = 4
#: Bounds held at once in a search.
HELD_BOUNDS = 8_000_000
K1, B = 1.2, 0.75


def benchmark_leaks(docs: DataFrame, items: DataFrame, retrieved: float = 0.6, overlap: float = 0.6, least_words: int = 5) -> DataFrame:
    """One row for each document and item that it holds: ``doc_id``, ``item_id``, ``score``
    (share of the item's own BM25 score), ``question_overlap``, ``answer_overlap``.

    ``items`` has ``item_id``, ``question`` and ``answer``. A passage must reach ``retrieved``
    of an item's own score and hold ``overlap`` of the question's runs of five words and of
    the answer's pairs of words (shorter parts: all their words). Case and ASCII signs don't
    matter. Items under ``least_words`` words are too common to tell and match nothing, nor
    do null or empty texts. An empty answer or question is not asked for. Rows without an id
    are left out; repeated documents give repeated rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    items = items.select("item_id", text("question").alias("question"), text("answer").alias("answer")).where("item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts, found = 1 + size // INDEX_BYTES, None
    for part in range(parts):
        index = ItemIndex(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect(), retrieved, overlap, least_words)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        here = docs.mapInArrow(lambda b, shared=shared: _search(b, shared.value), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = here if found is None else found.union(here)
    return found


class ItemIndex:
    """Weights of the terms of all items, by term, with the largest in each block of items."""

    def __init__(self, items: list[Row], retrieved: float, overlap: float, least_words: int):
        sides = [[r[c] for r in items] for c in ("question", "answer")]
        self.overlap, per_item, grams = overlap, [], []
        for texts, run in zip(sides, (5, 2)):
            words = split_words(pa.array(texts, pa.string()), True, True)
            runs, first = Runs(words.hashes), words.first
            per_item.append([words.hashes[a:b] for a, b in zip(first[:-1], first[1:])])
            grams.append([(w := min(run, b - a), np.unique(runs.hash(np.arange(a, b - w + 1), np.arange(a + w, b + 1))) if w else None) for a, b in zip(first[:-1], first[1:])])
        words = [np.concatenate(x) for x in zip(*per_item)]
        keep = [i for i, w in enumerate(words) if len(w) >= least_words]
        words = [words[i] for i in keep]
        self.ids = np.array([items[i]["item_id"] for i in keep], np.int64)
        self.questions, self.answers = ([g[i] for i in keep] for g in grams)
        self.longest = max(map(len, words), default=0)
        self.terms, term = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]), return_inverse=True)
        item = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair, tf = np.unique(term * max(1, len(words)) + item, return_counts=True)
        self.item, term = pair % max(1, len(words)), pair // max(1, len(words))
        df = np.bincount(term, minlength=len(self.terms))
        self.start = np.append(0, df.cumsum())
        length = np.array([len(w) for w in words], float)
        idf = np.log(1 + (len(words) - df + 0.5) / (df + 0.5))
        self.weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[self.item] / max(1, length.mean() if len(length) else 1)))
        self.own = np.bincount(self.item, self.weight, len(words))
        self.least = retrieved * self.own - 1e-9
        self.blocks = -(-len(words) // ITEM_BLOCK)
        self.block_least = np.array([self.least[k : k + ITEM_BLOCK].min() for k in range(0, len(words), ITEM_BLOCK)])
        # Postings are sorted by term and item, so a term's postings of one block are adjacent.
        block = term * max(1, self.blocks) + self.item // ITEM_BLOCK
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
        self.block, self.block_most = block[first] % max(1, self.blocks), np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.block_first = np.append(first, len(block))
        self.block_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1))

    def reached(self, at: np.ndarray, terms: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray]:
        """Steps and items whose threshold the step and the next one may reach together.

        ``at`` and ``terms`` are the distinct terms of each of ``passages`` steps, in order.
        """
        held, which = _ranges(self.block_start[terms], self.block_start[terms + 1])
        at = at[which]
        both = lambda sums: sums + np.append(sums[1:], np.zeros((1, sums.shape[1])), axis=0)
        bound = np.bincount(at * self.blocks + self.block[held], self.block_most[held], passages * self.blocks).reshape(passages, -1)
        opened = both(bound) >= self.block_least
        opened[1:] |= opened[:-1].copy()
        keep = opened[at, self.block[held]]
        held, at = held[keep], at[keep]
        posting, which = _ranges(self.block_first[held], self.block_first[held + 1])
        places, sums = np.unique(at[which] * len(self.ids) + self.item[posting], return_inverse=True)
        sums = np.bincount(sums, self.weight[posting], len(places))
        # What a step lacks alone it may reach with the next one.
        steps = np.unique(np.concatenate([places, places[places >= len(self.ids)] - len(self.ids)]))
        total = _at(places, sums, steps) + _at(places, sums, steps + len(self.ids))
        steps = steps[total >= self.least[steps % len(self.ids)]]
        return steps // len(self.ids), steps % len(self.ids)

    def score(self, terms: np.ndarray, item: int) -> float:
        """BM25 score of distinct terms for an item, as a share of the item's own."""
        posting, _ = _ranges(self.start[terms], self.start[terms + 1])
        return float(self.weight[posting[self.item[posting] == item]].sum() / self.own[item])


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for those that are absent."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges, and which range each is from."""
    size = stop - start
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) + (start - (size.cumsum() - size))[which], which


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    if not len(index.ids):
        return
    length = max(64, index.longest)
    for batch in bounded(batches):
        words = split_words(batch.column("text"), True, True)
        first, runs, out = words.first, Runs(words.hashes), {}
        term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
        known = np.flatnonzero(index.terms[term] == words.hashes)
        # A passage is a step of ``length`` words and the next one of the same document, so
        # every run of ``length`` words lies in a passage. Documents are kept a step apart.
        steps = -(-np.diff(first) // length) + 1
        doc = np.repeat(np.arange(len(steps)), np.diff(first))
        step_first = steps.cumsum() - steps
        step = step_first[doc] + (np.arange(len(doc)) - first[doc]) // length
        pairs = np.unique(step[known] * len(index.terms) + term[known])
        at, terms = pairs // len(index.terms), pairs % len(index.terms)
        span = max(1, HELD_BOUNDS // index.blocks)
        for low in range(0, int(steps.sum()), span):
            part = slice(*np.searchsorted(at, [low, low + span + 1]))
            for k, item in zip(*index.reached(at[part] - low, terms[part], span + 1 if low + span < steps.sum() else int(steps.sum()) - low)):
                row = int(np.searchsorted(step_first, k + low, side="right")) - 1
                a = first[row] + (k + low - step_first[row]) * length
                b = min(a + 2 * length, first[row + 1])
                score = index.score(np.unique(terms[slice(*np.searchsorted(at, [k + low, k + low + 2]))]), item)
                if a < b and score * index.own[item] >= index.least[item]:
                    held = [_held(runs, a, b, *side[item]) for side in (index.questions, index.answers)]
                    if min(held) >= index.overlap:
                        out[row, item] = max(out.get((row, item), (0, 0, 0)), (min(1.0, score), *held))
        if out:
            rows, items = (np.array(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(index.ids[items]), *(pa.array(x, pa.float64()) for x in zip(*out.values()))], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def _held(runs: Runs, a: int, b: int, size: int, grams: np.ndarray | None) -> float:
    """Share of an item's runs of words that the passage holds; 1 where it has none."""
    if grams is None:
        return 1.0
    at = np.arange(a, b - size + 1)
    return float(np.isin(grams, runs.hash(at, at + size)).mean()) if len(at) else 0.0
