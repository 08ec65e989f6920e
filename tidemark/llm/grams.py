"""Word and shingle hashes of Arrow text columns, computed on whole buffers.

Words are runs of bytes outside a separator set, so a column's words are
found and hashed without a Python loop over texts.  Every function takes any
texts: a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal stays equal only)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def byte_rule(separators: bytes = ASCII_SPACE, lower: bool = False) -> np.ndarray:
    """What each byte becomes inside a word; 0 separates words."""
    rule = np.arange(256, dtype=np.uint16) + 1
    if lower:
        rule[65:91] = rule[97:123]
    rule[list(separators)] = 0
    return rule


@dataclass
class Words:
    """The words of consecutive texts: bounds into ``data``, hashes, words before each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), bounds


def word_chunks(texts: pa.Array, rule: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Words]]:
    """The words of a column in chunks of whole texts, about ``chunk_bytes`` each.

    Yields the index of a chunk's first text and its words.  A text longer
    than a chunk makes a chunk of its own.
    """
    if not len(texts):
        return
    data, bounds = text_buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + chunk_bytes, "right")) - 1)
        yield at, _words(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], rule)
        at = to


def _words(data: np.ndarray, bounds: np.ndarray, rule: np.ndarray) -> Words:
    n = len(data)
    value = rule[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = value > 0
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes; none if there are fewer."""
    m = len(words) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    up, down = _Powers.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[n:] - total[:m]) * down[:m])


def shingle_set(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; fewer words make one shingle, none make none."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(ngram_hashes(words, min(n, len(words))))
