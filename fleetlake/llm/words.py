"""Words and word windows of Arrow text columns as 64-bit hashes, a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20
PART_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER_BYTE = BYTE_HASHES.copy()
_LOWER_BYTE[ord("A"):ord("Z") + 1] = BYTE_HASHES[ord("a"):ord("z") + 1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2 to the 64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end, by differences of one running sum."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def parts(texts: pa.Array | pa.ChunkedArray, most: int = PART_BYTES) -> Iterator[slice]:
    """Ranges of rows with about ``most`` bytes of text each, to bound what is held at a time.

    Spark keeps Python processes for later tasks, so what Arrow holds in reserve is given back at the end.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, before = 0, 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(at, upto)
        at, before = upto, int(ends[upto - 1])
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """The words of a batch of texts, in order: their hashes, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a batch and where each text starts and ends there; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    return np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8), bounds


def batch_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split on ASCII white space, with A-Z lower-cased if asked; NULL texts have no words."""
    data, bounds = text_bytes(texts)
    table, found, at = _LOWER_BYTE if lower else BYTE_HASHES, [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        found.append(_split(data, bounds[at:upto + 1], table))
        at = upto
    if not found:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return Words(*map(np.concatenate, zip(*found, strict=True)))


def _split(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    first, last = int(bounds[0]), int(bounds[-1])
    part = data[first:last]
    word = np.zeros(len(part) + 2, bool)
    word[1:-1] = ~_SPACE[part]
    starts, ends = word[1:] & ~word[:-1], ~word[1:] & word[:-1]
    edges = np.unique(bounds - first)
    cut = edges[word[1:][edges] & word[:-1][edges]]  # a word at a text's end meets one at the next one's start
    starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    counts = np.diff(np.searchsorted(starts, bounds - first))
    return stretch_hashes(table[part], starts, ends), counts


def window_starts(counts: np.ndarray, n: int) -> np.ndarray:
    """Places of the words that start a window of ``n`` words of one text."""
    last = np.repeat(np.cumsum(counts), counts)
    return np.flatnonzero(np.arange(len(last)) + n <= last)


def owners(counts: np.ndarray) -> np.ndarray:
    """For each word, the place of its text in the batch."""
    return np.repeat(np.arange(len(counts)), counts)
