"""Word positions and 64-bit word hashes of whole Arrow text columns, with numpy.

Tasks read Arrow batches and handle them in slices of about a megabyte of
text, so memory stays bounded by the slice or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes between words: white space only.
SPACES = _byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words: all of ASCII but digits and lower-case letters.
PUNCTUATION = _byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    out = values ^ (values >> np.uint64(30))
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    out = out ^ (out >> np.uint64(27))
    out = out * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


class _Powers:
    """Powers of a multiplier modulo 2**64, kept for the next slice."""

    def __init__(self, factor: int) -> None:
        self.factor, self.values = factor, np.ones(1, dtype=np.uint64)

    def upto(self, size: int) -> np.ndarray:
        if len(self.values) < size:
            steps = np.full(max(size, 2 * SLICE_BYTES), self.factor, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:size]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of consecutive texts: byte spans in `data`, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[self.data] * _UP.upto(len(self.data)), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * _DOWN.upto(len(self.data))[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text(self, keep: np.ndarray, document: int) -> bytes:
        """The kept words of one text, joined by a space."""
        low, high = self.bounds[document], self.bounds[document + 1]
        raw = self.data.tobytes()[self.starts[low]:self.ends[high - 1]] if high > low else b""
        base = self.starts[low] if high > low else 0
        chosen = np.flatnonzero(keep[low:high]) + low
        return b" ".join(raw[s - base:e - base] for s, e in
                         zip(self.starts[chosen].tolist(), self.ends[chosen].tolist(), strict=True))


def split_words(texts: pa.Array, between: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Find the words of each text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts, end = texts.cast(pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), end, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~between[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, low = np.cumsum(sizes, dtype=np.int64), 0
        while low < batch.num_rows:
            done = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
            yield batch.slice(low, high - low)
            low = high


def windows(hashes: np.ndarray, width: int, positions: np.ndarray | None = None) -> np.ndarray:
    """Hash `width` consecutive word hashes from every position (or from those given)."""
    if positions is None:
        positions = np.arange(max(0, len(hashes) - width + 1))
    if not len(positions):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _UP.upto(len(hashes)), out=total[1:])
    return mix((total[positions + width] - total[positions]) * _DOWN.upto(len(hashes))[positions])
