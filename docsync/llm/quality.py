"""Document quality by an additive model with pairwise interactions.

Features of the whole text are cut into bins. Shallow trees, fitted to one feature at a time
in turns, add up to a lookup table per feature; the pairs of features that explain most of
what is left get tables of their own. A score is the sum of one entry from each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docsync.llm.words import Words, bounded, split_words
from docsync.session import ship_package

#: Labelled rows that a model is fitted on, about; more are thinned by a hash of their id.
FITTED = 20_000

#: Kinds of bytes: capitals, small letters, digits, stops, blanks, line breaks, bytes beyond
#: ASCII; all others are signs.
_KINDS = [range(65, 91), range(97, 123), range(48, 58), b".,;:'-", b" \t", b"\n\r", range(128, 256)]
_CLASSES = np.array([[b in kind for kind in _KINDS] for b in range(256)], float)
_CLASSES = np.column_stack([_CLASSES, 1 - _CLASSES.sum(axis=1)])

FEATURES = [
    "bytes", "words", "capitals", "small", "digits", "stops", "blanks", "breaks", "beyond_ascii", "signs", "word_bytes",
    "distinct_words", "top_word", "repeated_pairs", "signed_words", "capital_words",
]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring, never for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null counts as empty."""
    words = split_words(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    length, starts = words.end - words.begin, words.data[words.begin] if len(words.begin) else words.data[:0]
    last = words.data[words.end - 1] if len(words.end) else words.data[:0]
    signed = _CLASSES[last, -1] > 0
    capital = (starts >= 65) & (starts <= 90)
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
    for i, (lo, hi, a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], words.first[:-1], words.first[1:])):
        n, size = b - a, hi - lo
        out[i, 0], out[i, 1] = np.log1p(size), np.log1p(n)
        if size:
            out[i, 2:10] = np.bincount(words.data[lo:hi], minlength=256) @ _CLASSES / size
        if n:
            counts = np.unique(words.hashes[a:b], return_counts=True)[1]
            out[i, 10:13] = length[a:b].mean(), len(counts) / n, counts.max() / n
            out[i, 13] = 1 - len(np.unique(pairs[a : b - 1])) / (n - 1) if n > 1 else 0
            out[i, 14:] = signed[a:b].mean(), capital[a:b].mean()
    return out


@dataclass
class AdditiveModel:
    """Bin edges and tables. ``score`` is the probability of label 1."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = _bin(x, self.edges)
        total = self.base + sum((t[b] for t, b in zip(self.tables, bins)), np.zeros(len(x)))
        for i, j, table in self.pairs:
            total += table[bins[i] // COARSE, bins[j] // COARSE]
        return 1 / (1 + np.exp(-total))


BINS, COARSE = 64, 4


def _bin(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Boost the tables in turns. Without labels of both kinds every score is their mean, or
    one half if there are none."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in edges], [])
    if len(np.unique(y)) < 2:
        return model
    bins, total = _bin(x, edges), np.full(len(y), model.base)

    def sums(at: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        n = int(np.prod(shape))
        return np.bincount(at, y - p, n).reshape(shape), np.bincount(at, p * (1 - p), n).reshape(shape)

    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            step = rate * _tree(*sums(b, (BINS,)))[0]
            table += step
            total += step[b]
    side = BINS // COARSE
    at = {(i, j): bins[i] // COARSE * side + bins[j] // COARSE for i, j in combinations(range(len(bins)), 2)}
    gains = {ij: _pair_tree(*sums(a, (side, side)))[1] for ij, a in at.items()}
    model.pairs = [(i, j, np.zeros((side, side))) for i, j in sorted(gains, key=gains.get)[-pairs:]]
    for _ in range(rounds // 2):
        for i, j, table in model.pairs:
            step = rate * _pair_tree(*sums(at[i, j], (side, side)))[0]
            table += step
            total += step.ravel()[at[i, j]]
    return model


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """Values and gain of a tree of ``depth`` cuts along one axis of bins."""
    a, b = g.cumsum()[:-1], h.cumsum()[:-1]
    if not depth or not len(a):
        return np.full(len(g), g.sum() / (h.sum() + 1)), float(_gain(g.sum(), h.sum()))
    cut = int(np.argmax(_gain(a, b) + _gain(g.sum() - a, h.sum() - b))) + 1
    (left, x), (right, y) = _tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)
    return np.concatenate([left, right]), x + y


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values and gain of the best tree that cuts one axis and then each half on the other."""
    best = (np.zeros_like(g), -1.0)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        ca, cb = a.cumsum(0).cumsum(1), b.cumsum(0).cumsum(1)
        halves = []
        for u, v in ((ca[:-1], cb[:-1]), (ca[-1] - ca[:-1], cb[-1] - cb[:-1])):
            halves.append(_gain(u[:, :-1], v[:, :-1]) + _gain(u[:, -1:] - u[:, :-1], v[:, -1:] - v[:, :-1]))
        gain = halves[0].max(axis=1) + halves[1].max(axis=1)
        cut = int(np.argmax(gain))
        if gain[cut] > best[1]:
            values = np.empty_like(a)
            for rows, half in zip((slice(0, cut + 1), slice(cut + 1, None)), halves):
                k = int(np.argmax(half[cut])) + 1
                for columns in (slice(0, k), slice(k, None)):
                    values[rows, columns] = a[rows, columns].sum() / (b[rows, columns].sum() + 1)
            best = (values.T if turned else values, float(gain[cut]))
    return best


def fit_quality(docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> AdditiveModel:
    """Fit on labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1) that are not
    held out: all of them, or about ``fitted`` that a hash of their id picks.

    A document with different labels counts with the lower one. Only the text is used.
    """
    ship_package(docs.sparkSession)
    usable = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = fitted / max(1, usable.count())
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality").mapInArrow(_described, "x array<double>, y int").toPandas()
    return fit(np.array(rows["x"].tolist()).reshape(-1, len(FEATURES)), rows["y"].to_numpy(float))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        yield pa.RecordBatch.from_arrays([pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())], ["x", "y"])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row. Null and empty texts
    are scored as texts without words. Other columns are ignored."""
    return with_quality(docs.select("doc_id", "text"), model).select("doc_id", "score")


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with their ``score``, which replaces a column of that name."""
    ship_package(docs.sparkSession)
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            score = pa.array(model.score(text_features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("score", DoubleType())]))
