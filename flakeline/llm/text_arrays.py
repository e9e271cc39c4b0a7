"""Text columns as numpy arrays of UTF-8 bytes, for Arrow UDFs that work on whole batches.

A batch of texts is one byte buffer with offsets. ``text_blocks`` cuts it into blocks of whole
documents, so that temporary arrays stay a small multiple of the block (or of one long document).
Strings are compared by 64-bit identifiers; ``join_ids`` names a string by the identifiers of its
two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII (upper case is folded first).
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z and leaves every other byte.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 0x20


def join_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of pairs, dependent on their order."""
    x = left * np.uint64(_ODD)
    x += right
    x ^= x >> np.uint64(32)
    x *= np.uint64(_BASE)
    x ^= x >> np.uint64(29)
    return x


BYTE_IDS = join_ids(np.arange(256, dtype=np.uint64), np.full(256, 77, np.uint64))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, document offsets) for runs of whole texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    raw = texts.cast(pa.large_binary())
    n = len(raw)
    if not n:
        return
    _, ends, data = raw.buffers()
    offsets = np.frombuffer(ends, np.int64)[raw.offset:raw.offset + n + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield values[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_powers: list[np.ndarray] = []


def _position_powers(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


class SpanIds:
    """64-bit identifiers for any byte spans of one buffer, equal for equal strings."""

    def __init__(self, buffer: np.ndarray):
        power, self._inverse = _position_powers(len(buffer) + 1)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(BYTE_IDS[buffer] * power[:len(buffer)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return join_ids(sums, (ends - starts).astype(np.uint64))


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses from one text to the next."""
    bounds = np.zeros(len(mask) + 1, bool)
    bounds[offsets] = True
    starts = mask.copy()
    starts[1:] &= ~mask[:-1] | bounds[1:-1]
    ends = mask.copy()
    ends[:-1] &= ~mask[1:] | bounds[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def windows(ids: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of every ``length`` consecutive items, by doubling; ``length`` is at least 1."""
    known, size = ids, 1
    while size < length:
        step = min(size, length - size)
        known = join_ids(known[:len(known) - step], known[step:]) if len(known) > step else known[:0]
        size += step
    return known


def smallest_places(ids: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive identifiers, the place of the first smallest one."""
    places, size = np.arange(len(ids)), 1
    while size < width and len(places):
        step = min(size, width - size)
        left, right = places[:len(places) - step], places[step:]
        places = np.where(ids[right] < ids[left], right, left)
        size += step
    return places


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])


def lists(counts: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """One list of structs for each text, from flat columns and the number of items per text."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    items = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(ends), items)
