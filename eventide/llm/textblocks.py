"""Whole texts of Arrow batches as byte blocks, and hashes of many spans of a block at once.

Arrow keeps a column's texts end to end in one buffer, so numpy can work on
thousands of documents in one call. Blocks are cut at document borders; a text
longer than a block is a block of its own, so no text is ever shortened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
MULTIPLIER = 0x9E3779B97F4A7C15


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their UTF-8 bytes and row offsets into them.

    A null text has no bytes, like an empty one.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).fill_null(b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            end = max(end, first + 1)
            yield (batch.slice(first, end - first), data[offsets[first]:offsets[end]],
                   offsets[first:end + 1] - offsets[first])
            first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@lru_cache(maxsize=8)
def _byte_values(base: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))


class SpanHash:
    """64-bit polynomial hashes of any spans of ``data``, each from two prefix values."""

    def __init__(self, data: np.ndarray, base: int = MULTIPLIER):
        size = max(BLOCK_BYTES, 1 << len(data).bit_length()) + 1
        powers, self.inverse = _powers(base, size)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(base)[data] * powers[:len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(WHITE_SPACE)] = False


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block and, per row, the position of its first word.

    Words are runs without ASCII white space, compared with A-Z lower-cased.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    hashes = SpanHash(_LOWER[data]).of(starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` words and, per row, the position of its first run.

    A text with fewer words is one run; a text without words has none. Repeats stay.
    """
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], runs)
    ends = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for place in range(words):
        at = starts + place
        total = total * np.uint64(MULTIPLIER) + np.where(at < ends, padded[at], np.uint64(0))
    return mix(total), bounds
