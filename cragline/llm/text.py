"""Words of whole texts as arrays, for work inside Arrow batches.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D).
Word hashes are 64-bit polynomial hashes taken from running sums, so a batch
of texts is hashed with a handful of array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BLOCK_BYTES = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_RANDOM_LOWER = _RANDOM.copy()
_RANDOM_LOWER[ord("A") : ord("Z") + 1] = _RANDOM[ord("a") : ord("z") + 1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (or those of a binary one) and the
    offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about so many bytes of text each
    (a longer text stands alone), so that arrays over its words stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        until = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + most_bytes, "right")))
        yield batch.slice(at, until - at)
        at = until


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, in order; words never cross a row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~space[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor, and of its inverse modulo 2**64."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    up, down = np.full(n, _FACTOR, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; with ``lower``, A-Z hash as a-z. The bytes
    are taken in blocks of whole spans, so memory stays flat for long texts."""
    codes = _RANDOM_LOWER if lower else _RANDOM
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[until - 1] - base)
        up, down = _powers(max(BLOCK_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base : base + size]] * up[:size], out=sums[1:])
        first = starts[at:until] - base
        out[at:until] = (sums[ends[at:until] - base] - sums[first]) * down[first]
        at = until
    return mix(out)


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many spans begin in each row."""
    return np.diff(np.searchsorted(starts, offsets, "left"))
