"""64-bit hashes of any stretch of a byte array, and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, count: int) -> np.ndarray:
    """Powers of BASE (up) or of its inverse (down), kept for the longest text so far."""
    if len(_powers[name]) < count:
        steps = np.full(max(count, 2 * len(_powers[name])), BASE if name == "up" else INVERSE)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Polynomial hashes of stretches of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, ASCII letters in lower case.

    A text with fewer words has one: the hash of all its words. Without words there is none.
    """
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    white = np.concatenate(([True], WHITE[data], [True]))
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = Stretches(data).hashes(starts, ends)
    run = min(length, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total = total * BASE + words[i:len(words) - run + 1 + i]
    return np.unique(mixed(total))
