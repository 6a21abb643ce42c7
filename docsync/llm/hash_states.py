"""SHA-256 over digests in hexadecimal text, for many messages at once, with states that can
be stored and resumed.

A digest as text has 64 bytes, which is one block of SHA-256. So the state after each digest
of a message is 32 bytes and needs no buffer. States and digests are arrays of shape (8, n).
"""

from __future__ import annotations

from math import isqrt

import numpy as np

_PRIMES = [p for p in range(2, 312) if all(p % d for d in range(2, isqrt(p) + 1))]


def _cube_root(x: int) -> int:
    root = round(x ** (1 / 3))
    while root**3 > x:
        root -= 1
    while (root + 1) ** 3 <= x:
        root += 1
    return root


#: The first 32 bits of the fractional parts of square roots and cube roots of primes.
START = np.array([[isqrt(p << 64) & 0xFFFFFFFF] for p in _PRIMES[:8]], np.uint32)
_STEPS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES], np.uint32)
#: Four hexadecimal digits as text for every 16-bit number.
_HEX = np.frombuffer("".join(f"{i:04x}" for i in range(1 << 16)).encode(), ">u4").astype(np.uint32)


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def _compress(state: np.ndarray, block: list[np.ndarray]) -> np.ndarray:
    words = list(block)
    for t in range(16, 64):
        x, y = words[t - 15], words[t - 2]
        low = _turn(x, 7) ^ _turn(x, 18) ^ (x >> np.uint32(3))
        high = _turn(y, 17) ^ _turn(y, 19) ^ (y >> np.uint32(10))
        words.append(words[t - 16] + low + words[t - 7] + high)
    a, b, c, d, e, f, g, h = state
    for step, word in zip(_STEPS, words):
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + step + word
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def start(n: int) -> np.ndarray:
    """States before any input."""
    return np.repeat(START, n, axis=1)


def absorb(state: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """States after one more digest of each message."""
    return _compress(state, [_HEX[half] for word in digest for half in (word >> np.uint32(16), word & np.uint32(0xFFFF))])


def finish(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Digests of messages that hold ``count`` digests."""
    nothing = np.zeros(state.shape[1], np.uint32)
    bits = np.asarray(count).astype(np.uint64) * np.uint64(512)
    end = [nothing + np.uint32(1 << 31), *[nothing] * 13, (bits >> np.uint64(32)).astype(np.uint32), bits.astype(np.uint32)]
    return _compress(state, end)


def from_bytes(packed: bytes) -> np.ndarray:
    """Digests or states that were stored one after another, 32 bytes each."""
    return np.frombuffer(packed, ">u4").reshape(-1, 8).T.astype(np.uint32)


def to_bytes(states: np.ndarray) -> bytes:
    return states.T.astype(">u4").tobytes()
