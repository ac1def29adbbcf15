"""Words of many texts at once, as numpy arrays.

Texts are read as UTF-8 bytes straight from Arrow.  Each word is named by a
64-bit hash of its bytes, so that word sequences can be compared, counted and
joined without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes and this many texts; a
#: longer text comes alone.
GROUP_BYTES = 1 << 20
GROUP_TEXTS = 1024


class ByteClasses(NamedTuple):
    """Which bytes belong to words, and a random number for each byte.  Bytes
    with the same number count as the same letter."""

    in_word: np.ndarray
    value: np.ndarray


def byte_classes(separators: bytes, seed: int = 20240229) -> ByteClasses:
    """Words made of all bytes but ``separators``, with A-Z read as a-z.
    Another ``seed`` gives all words other, independent hashes."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    value = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    value[65:91] = value[97:123]
    return ByteClasses(in_word, value)


class Words(NamedTuple):
    """Words of some texts in order: hash, text they are in, and the number
    of words in front of each text (one entry more than texts)."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts and ends."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def groups_of_texts(texts: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about ``most_bytes`` in all, with the place of the
    first, which bounds the memory of the arrays made from them."""
    bounds, start = text_bytes(texts)[1], 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1)
        end = min(end, start + GROUP_TEXTS)
        yield start, texts.slice(start, end - start)
        start = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd number modulo 2^64, and of its inverse.
    Sums of letters times powers give the hash of any stretch of bytes."""
    return _powers(1 << max(20, n.bit_length()))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        steps = np.full(n, b, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(texts: pa.Array, classes: ByteClasses) -> Words:
    """All words of ``texts``; NULL has none."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    inside = classes.in_word[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(classes.value[raw] * power[: len(raw)], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * inverse[start])
    first = np.searchsorted(start, bounds)
    return Words(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by first word."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mixed(out)
