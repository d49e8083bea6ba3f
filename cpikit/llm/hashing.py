"""Vectorised hashes of substrings, for work on whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Hasher:
    """Polynomial hashes of all substrings of a byte buffer, modulo 2**64."""

    def __init__(self, longest: int) -> None:
        """``longest`` is the size of the largest buffer to come."""
        random = np.random.default_rng(7)
        self.bytes = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        size, base = longest + 1, 0x9E3779B97F4A7C15
        self.powers = np.cumprod(np.full(size, base, dtype=np.uint64))
        self.inverses = np.cumprod(np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.bytes[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Well mixed hashes of data[start:end]."""
        return mix((sums[end] - sums[start]) * self.inverses[start])

    def all_of(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of every substring of the given length."""
        n = max(0, len(sums) - length)
        return mix((sums[length:] - sums[:n]) * self.inverses[:n])

    def rows(self, data: np.ndarray) -> np.ndarray:
        """Hashes of the rows of a matrix of bytes."""
        return mix(self.bytes[data] @ self.powers[: data.shape[1]])


def mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array, chunk: int = 1 << 20):
    """Yield (first text, bounds, hashes) for runs of whole texts of about ``chunk`` bytes.

    ``hashes`` holds one hash per word, the longest runs of bytes other than ASCII
    white space.  The words of the n-th text of the run are ``bounds[n]`` to
    ``bounds[n + 1]``.
    """
    data, starts = text_buffer(texts)
    blank = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
    hasher, first = None, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + chunk, side="right")) - 1)
        part, own = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        if hasher is None or len(hasher.powers) <= len(part):
            hasher = Hasher(max(chunk, len(part)))
        # A blank between any two texts keeps their words apart.
        word = np.zeros(len(part) + last - first + 1, dtype=bool)
        shift = np.repeat(np.arange(1, last - first + 1), np.diff(own))
        word[np.arange(len(part)) + shift] = ~blank[part]
        change = np.flatnonzero(word[1:] != word[:-1]) + 1
        begin, end = change[::2], change[1::2]
        text = np.searchsorted(own[1:] + np.arange(1, last - first + 1), begin, side="left")
        hashes = hasher.between(hasher.prefixes(part), begin - text - 1, end - text - 1)
        yield first, np.searchsorted(text, np.arange(last - first + 1)), hashes
        first = last
