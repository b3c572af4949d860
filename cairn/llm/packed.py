"""Hashes and places packed into one row per bucket, for exchanges of billions of small entries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cairn.llm import arrays as A


def bucket_of(hashes: np.ndarray, buckets: int):
    """Bucket of each hash, from its high half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def packed_batch(rows) -> pa.RecordBatch:
    """A batch of (bucket, kind, data) rows."""
    bucket, kind, data = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())],
                           names=["bucket", "kind", "data"])


def bucket_rows(bucket, kind, *columns):
    """Packed rows (bucket, kind, columns) from columns already ordered by bucket.

    The first column, unsigned, is stored as differences: small when sorted.
    """
    cuts = A.runs(bucket)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        steps = columns[0][lo:hi].copy()
        steps[1:] -= columns[0][lo:hi - 1]
        parts = [A.pack(steps), *(A.pack(c[lo:hi]) for c in columns[1:])]
        yield int(bucket[lo]), kind, b"".join([int(hi - lo).to_bytes(8, "little"), *parts])


def read_columns(data: bytes, *dtypes):
    """The columns of one packed row."""
    n, at, out = int.from_bytes(data[:8], "little"), 8, []
    for dtype in dtypes:
        size = n * np.dtype(dtype).itemsize
        out.append(A.unpack(data[at:at + size], dtype))
        at += size
    out[0] = np.cumsum(out[0], dtype=dtypes[0])
    return out
