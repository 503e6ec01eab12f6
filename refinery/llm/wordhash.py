"""Vectorised word hashing on Arrow string columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.  Every word of a batch gets a
64-bit hash straight from the column's UTF-8 buffer, without creating Python strings.  The hash depends on
the word alone, so it agrees between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

# Text bytes worked on at once; the working arrays take about 40 bytes for each.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values that spreads every input bit over the output."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = BYTE_CODES.copy()
_BYTE_LOWER[65:91] = BYTE_CODES[97:123]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    size = 1 << max(12, (n - 1).bit_length())
    if size not in _POWERS:
        inverse = pow(_BASE, -1, 1 << 64)
        both = []
        for base in (_BASE, inverse):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _POWERS.clear()
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte span ``data[start:end]``; spans are ordered and do not overlap.

    Differences of a running polynomial sum give all spans at once; ``lower`` treats A-Z as a-z.
    """
    table = _BYTE_LOWER if lower else BYTE_CODES
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        piece = data[base:int(ends[upto - 1])]
        power, inverse = powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(table[piece] * power[:len(piece)], out=total[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = upto
    return out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows (NULL counts as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    off = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def words(texts: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and the ``n + 1`` bounds of each row's words among them.

    ``apart`` tells for each of the 256 bytes whether it parts words."""
    data, offsets = text_buffer(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~apart[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return (span_hashes(data, starts, np.flatnonzero(stops) + 1, lower),
            np.searchsorted(starts, offsets).astype(np.int64))


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch whose texts hold at most ``limit`` bytes (one longer row stands alone)."""
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        offsets = text_buffer(part.column(column))[1]
        at = 0
        while at < part.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield part.slice(at, upto - at)
            at = upto
