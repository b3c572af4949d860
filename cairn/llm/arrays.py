"""Flat-array text helpers shared by the corpus operators.

Arrow batches of texts are handled as one UTF-8 byte buffer plus offsets.
Words, word hashes and hashes of word windows then come from a few array
operations per buffer instead of a Python step per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Words as runs of anything but space, tab, LF, VT, FF and CR.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_rng = np.random.default_rng(20260101)
BYTE_KEYS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
# The same keys with A-Z read as a-z.
LOWER_KEYS = BYTE_KEYS.copy()
LOWER_KEYS[65:91] = BYTE_KEYS[97:123]

_BASE = 0x9E3779B97F4A7C15
_BASE_INV = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts, max_bytes: int = SLICE_BYTES):
    """Yield (first row, byte buffer, bounds) for runs of whole texts.

    A run holds at most ``max_bytes`` unless one text alone is longer.  Text i
    of the run is ``buf[bounds[i]:bounds[i + 1]]``; a null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32,
                            len(texts) + 1, texts.offset * (8 if wide else 4)).astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(buf: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = WORD_BYTES):
    """Start and end byte of every word, and each text's first word number.

    Words of text i are ``start[ptr[i]:ptr[i + 1]]``; no word crosses texts.
    """
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = word_bytes[buf]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(buf))]
    first[cut] = inside[1:-1][cut]
    last[cut - 1] = inside[1:-1][cut - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, bounds)


def span_hashes(buf, start, end, keys: np.ndarray = BYTE_KEYS) -> np.ndarray:
    """64-bit hash of each byte span."""
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(keys[buf] * _power(_BASE, len(buf)), out=total[1:])
    size = (end - start).astype(np.uint64)
    return mix((total[end] - total[start]) * _power(_BASE_INV, len(buf) + 1)[start] + size)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries, wherever it starts."""
    n = len(words)
    if n < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _power(_BASE, n), out=total[1:])
    return mix((total[width:] - total[:-width]) * _power(_BASE_INV, n - width + 1))


def window_starts(ptr: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` words lie within one text (aligned with window_hashes)."""
    n = int(ptr[-1])
    if n < width:
        return np.zeros(0, bool)
    room = np.repeat(ptr[1:], np.diff(ptr))[:n - width + 1]
    return np.arange(n - width + 1) + width <= room


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, one plane per byte of the items: shuffle compression then removes constant planes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(data, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def runs(values: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal neighbours in a sorted array."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def binary_rows(data: bytes, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i is ``data[bounds[i]:bounds[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def text_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A string column over UTF-8 bytes, as ``binary_rows``."""
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
