"""Arrays as compressed bytes, so that millions of numbers travel as a few rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compressed array.  Rising whole numbers are kept as steps; bytes of equal weight lie together."""
    values = np.ascontiguousarray(values)
    rising = values.dtype == np.uint64 and len(values) > 1 and bool((values[1:] >= values[:-1]).all())
    if rising:
        values = np.concatenate([values[:1], np.diff(values)])
    planes = values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return (b"r" if rising else b"p") + values.dtype.str[1:].encode() + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    kind = np.dtype("<" + data[1:3].decode())
    raw = np.frombuffer(zstandard.decompress(data[3:]), np.uint8)
    values = np.ascontiguousarray(raw.reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64) if data[:1] == b"r" else values
