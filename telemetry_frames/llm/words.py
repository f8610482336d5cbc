"""Words of text columns as 64-bit hashes, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
_SAME = np.arange(256, dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SLICE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of splitmix64), in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, text_col: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows with about ``limit`` bytes of text each, which bounds what is held at once."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, end - at)
        at = end
    # Python workers serve many tasks; without this, Arrow keeps the memory of the largest batch for good.
    pa.default_memory_pool().release_unused()


class Words:
    """Words of a text column: ``data`` bytes, ``starts`` and ``ends`` in it, and each row's first word in ``rows``."""

    def __init__(self, texts: pa.Array, fold: np.ndarray = _SAME, blanks: bytes = BLANKS):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        self.data = data if fold is _SAME else fold[data]
        blank = np.isin(_SAME, np.frombuffer(blanks, np.uint8))[self.data]
        # A word also starts where a row starts, and ends where it ends.
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = blank[1:] != blank[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        inside = ~blank[edges[:-1]] if len(data) else np.zeros(0, bool)
        self.starts, self.ends = edges[:-1][inside], edges[1:][inside]
        self.rows = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, of all its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        out = np.empty(len(self), np.uint64)
        for at in range(0, len(self), _SLICE):
            start = self.starts[at:at + _SLICE]
            size = self.ends[at:at + _SLICE] - start
            found, left = mix(size.astype(np.uint64)), np.arange(len(start))
            while len(left):
                rest = np.minimum(size[left], 8).astype(np.uint64)
                part = eights[start[left]] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * rest))
                found[left] = mix(found[left] * np.uint64(0x9E3779B97F4A7C15) + part)
                start, size = start + 8, size - 8
                left = left[size[left] > 0]
            out[at:at + _SLICE] = found
        return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, at the place of its first word; the last ``size - 1`` places are missing."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n])
    return out


def row_shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, all in one array, and each row's first place in it.

    A row with fewer words than ``size`` has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(words.rows)
    every = shingles(hashes, size)
    full = np.maximum(counts - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), full)
    place = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full) + words.rows[row]
    values = every[place]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([shingles(hashes[words.rows[i]:words.rows[i + 1]], counts[i])[0] for i in short], np.uint64)
    row, values = np.concatenate([row, short]), np.concatenate([values, whole])
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    row, values = row[new], values[new]
    return values, np.searchsorted(row, np.arange(len(counts) + 1))
