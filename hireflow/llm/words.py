"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters 9 to 13; A-Z count as a-z
where asked. A batch of texts is one byte array, so the cost per word is a few array passes instead of a
Python object. Equal words have equal 64-bit hashes; different words share one with a chance of about
2**-60.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
#: What stands between words: space and the control characters 9 to 13.
GAPS = b"\t\n\v\f\r "
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64))


#: Tables of powers up to this size are kept between slices.
_KEPT_POWERS = 1 << 21


@lru_cache(maxsize=2)
def _kept_powers(base: int) -> np.ndarray:
    out = _powers(_KEPT_POWERS, base)
    out.flags.writeable = False
    return out


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64, not to be written to."""
    return _kept_powers(base)[:n] if n <= _KEPT_POWERS else _powers(n, base)


def _powers(n: int, base: int) -> np.ndarray:
    """The table, built by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done, step = 1, base
    while done < n:
        size = min(done, n - done)
        out[done:done + size] = out[:size] * np.uint64(step)
        done, step = done + size, step * step % (1 << 64)
    return out[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text begins (one more entry than texts).
    Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


class Words:
    """Words of a column of texts: hash, byte range, and each text's range of words. `gaps` are the characters
    that stand between words."""

    def __init__(self, column: pa.Array, lower: bool = True, gaps: bytes = GAPS):
        data, self.text_starts = text_bytes(column)
        self.data = _LOWER[data] if lower else data
        space = np.isin(np.arange(256), list(gaps))[self.data]
        edge = np.ones(len(space), bool)
        edge[1:] = space[:-1]
        inner = self.text_starts[:-1][self.text_starts[:-1] < len(space)]
        edge[inner] = True
        self.starts = np.flatnonzero(edge & ~space)
        edge[:] = True
        edge[:-1] = space[1:]
        edge[self.text_starts[1:][self.text_starts[1:] > 0] - 1] = True
        self.ends = np.flatnonzero(edge & ~space) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODE[self.data] * powers(len(self.data)), out=sums[1:])
        inverse = pow(_BASE, -1, 1 << 64)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * powers(len(self.data), inverse)[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text]:self.bounds[text + 1]]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of `size` words, sorted; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out * np.uint64(3) + words[k:k + n])
    return np.unique(out)


def in_slices(batches, limit: int = 2_000_000, column: str = "text"):
    """Arrow batches cut so that each holds about `limit` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        begin, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < len(sizes):
            yield batch.slice(begin)
