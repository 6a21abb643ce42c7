"""Words of text columns as arrays of 64-bit hashes, for use inside Arrow functions.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Hashes are
polynomials modulo 2**64 over a fixed table, so they are equal in every process, and the
hash of any run of words follows from prefix sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C1B, 0xD1342543DE82EF93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SPACE_OR_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]


class _Powers:
    """Powers of an odd step and of its inverse, grown on demand."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 16)
            for name, step in (("up", self.step), ("down", self.inverse)):
                factors = np.full(size, step, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


_bytes, _words = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


@dataclass
class Words:
    """Words of several texts. Text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, split_signs: bool = False) -> Words:
    """Words and their hashes; ``fold_case`` treats A-Z as a-z, ``split_signs`` also ends
    words at ASCII signs."""
    data, offsets = text_buffer(texts)
    inside = ~(_SPACE_OR_SIGN if split_signs else _SPACE)[data]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[starts] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[starts[starts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    table, hashes = _FOLDED if fold_case else _PLAIN, np.empty(len(begin), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(begin, np.arange(0, len(data), CHUNK_BYTES)), len(begin)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = begin[a], end[b - 1]
        _bytes.need(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * _bytes.up[: high - low], out=sums[1:])
        hashes[a:b] = (sums[end[a:b] - low] - sums[begin[a:b] - low]) * _bytes.down[begin[a:b] - low]
    return Words(data, offsets, begin, end, np.searchsorted(begin, offsets), mix(hashes))


class Runs:
    """Hashes of runs of words, for any start and length, from prefix sums."""

    def __init__(self, hashes: np.ndarray):
        _words.need(len(hashes))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _words.up[: len(hashes)], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * _words.down[start] + np.asarray(stop - start).astype(np.uint64))


def bounded(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(sizes))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal keys in batches that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[pa.Table]:
    """Tables that never cut a run of equal keys, from batches that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.array([batch.column(k).to_numpy(zero_copy_only=False) for k in key])
        if len(cuts := np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1] + 1)])
            held = [batch.slice(cuts[-1] + 1)]
        elif batch.num_rows:
            held.append(batch)
            if any(held[0].column(k)[0].as_py() != first for k, first in zip(key, keys[:, 0])):
                yield pa.Table.from_batches(held[:-1])
                held = held[-1:]
    if held:
        yield pa.Table.from_batches(held)
