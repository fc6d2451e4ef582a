"""Words, word n-grams and MinHash values of whole Arrow batches of texts, in numpy.

A word is a run of bytes other than ASCII white space (space and ``\\t`` to ``\\r``). Words and
n-grams are represented by 64-bit hashes, which are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE, STEP = 0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


@dataclass
class Texts:
    """Consecutive UTF-8 texts in one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of several texts; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow column without copying them one by one; null counts as empty."""
    column = pc.fill_null(column.cast(pa.binary()) if pa.types.is_string(column.type) else column, b"")
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def chunks(texts: Texts, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Split a batch into runs of about ``size`` bytes, so that working arrays stay small.

    Yields the first text, the one after the last, and the texts between. A longer text is
    a run of its own.
    """
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(texts.bounds, texts.bounds[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        b = texts.bounds[at:end + 1]
        yield at, end, Texts(texts.data[b[0]:b[-1]], b - b[0])
        at = end


def words_of(texts: Texts, lower: bool = True, between: np.ndarray = IS_SPACE, cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Find and hash the words of each text; ``lower`` folds A-Z first, ``between`` marks the bytes that part words.

    With ``cut``, a word also ends where a byte marked in the first array is followed by one marked in the second.
    """
    inside = ~between[texts.data]
    first = np.zeros(len(inside) + 1, bool)
    first[texts.bounds] = True
    begins = inside.copy()
    parted = first[1:-1]
    if cut:
        parted |= cut[0][texts.data[:-1]] & cut[1][texts.data[1:]]
    begins[1:] &= ~inside[:-1] | parted
    starts = np.flatnonzero(begins)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | parted
    ends = np.flatnonzero(ends_here) + 1
    bounds = np.searchsorted(starts, texts.bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    data = texts.data[inside]
    if lower:
        data = LOWER[data]
    lengths = ends - starts
    at = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(data)) - np.repeat(at, lengths)
    hashes = np.add.reduceat(BYTE_CODES[data] * powers(BASE, int(lengths.max()))[place], at)
    return Words(mix(hashes + lengths.astype(np.uint64)), starts, ends, bounds)


def shingles_of(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, repeats included, and the bounds of each text's own.

    A text of one to ``n - 1`` words has one shingle, its whole word sequence. A text without
    words has none.
    """
    total = len(words.hashes)
    counts = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], counts) - np.arange(total)
    sums = np.zeros(total, np.uint64)
    for k, factor in enumerate(powers(STEP, n)):
        if k < total:
            part = words.hashes[k:] * factor
            part[left[:total - k] <= k] = 0
            sums[:total - k] += part
    whole = left >= n
    whole[words.bounds[:-1][(counts > 0) & (counts < n)]] = True
    own = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(sums[whole]), np.concatenate(([0], np.cumsum(own)))


def minima(values: np.ndarray, bounds: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """MinHash signatures: the least of ``size`` different hashes over each non-empty group."""
    salts = mix(np.arange(1, 2 * size + 1, dtype=np.uint64) + np.uint64(seed << 20))
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, size), np.uint64)
    if len(full):
        for k in range(size):
            out[full, k] = np.minimum.reduceat((values ^ salts[k]) * (salts[size + k] | np.uint64(1)), bounds[full])
    return out


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each group, and the groups' new bounds."""
    groups = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return np.concatenate([np.zeros(0, values.dtype), *groups]), np.concatenate(([0], np.cumsum([len(g) for g in groups], dtype=np.int64)))
