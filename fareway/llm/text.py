"""Words and rolling hashes of whole columns of text, as numpy arrays.

Operators read text column by column inside Arrow tasks. A column is cut into chunks of a quarter of a megabyte (a longer
text is a chunk of its own), so memory depends on the longest text and not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
KEPT_POWERS = 1 << 23
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: dict[str, np.ndarray] = {}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of an odd base, or of its inverse, modulo 2**64."""
    key = "inverse" if inverse else "base"
    if len(_powers.get(key, ())) < max(n, 1):
        base = pow(int(ODD), -1, 1 << 64) if inverse else int(ODD)
        powers = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        powers[0] = 1
        values = np.multiply.accumulate(powers)
        if n > KEPT_POWERS:  # kept for this text only
            return values[:n]
        _powers[key] = values
    return _powers[key][:n]


@dataclass
class Chunk:
    """Texts ``first`` to ``first + len(offsets) - 2`` of a column; ``data`` holds their UTF-8 bytes end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        """Sums from which the hash of any run of bytes follows."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.data] * _power(len(self.data)), out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from ``start`` up to ``end`` of each run; equal runs have equal hashes."""
        return mix((self.prefix[end] - self.prefix[start]) * _power(len(self.data) + 1, inverse=True)[start])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of bytes that are not white space, and for each text where its words begin."""
        inside = ~WHITE[self.data]
        return runs(inside, self.offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of true flags within a text, and for each text where its runs begin."""
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a column of strings into chunks of at most ``limit`` bytes or one text; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Chunk(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.empty(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end in ``data``."""
    data = np.ascontiguousarray(data).view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def packed(values: np.ndarray, width: int) -> bytes:
    """Integers as their lowest bytes, then the next ones and so on, compressed."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(blob: bytes, size: int, width: int) -> np.ndarray:
    """The ``size`` integers of ``packed``."""
    out = np.zeros((size, 8), dtype=np.uint8)
    planes = pa.decompress(blob, decompressed_size=size * width, codec="zstd", asbytes=True)
    out[:, :width] = np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel().astype(np.uint64)
