"""Byte-level text helpers that work on a whole Arrow column at a time.

Texts stay in the UTF-8 buffer Arrow delivers. Words, lines and fixed-length
strings are addressed by byte offsets, and any span's 64-bit hash comes from
one prefix sum, so the cost per byte doesn't depend on how many spans are
hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
WORD_BYTES = ~SPACES
#: Maps every byte to itself, and A-Z to a-z.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME + 32 * np.isin(SAME, range(65, 91)).astype(np.uint8)


class Texts(NamedTuple):
    """Consecutive rows: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Parts of a string or binary column of about ``chunk_bytes``; a longer row is a part of its own.

    NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + chunk_bytes, "right")) - 1
        high = min(max(high, low + 1), len(column))
        part = offsets[low : high + 1]
        yield Texts(low, data[part[0] : part[-1]], part - part[0])
        low = high


class SpanHashes:
    """64-bit hashes of any byte spans of ``data``; equal spans have equal hashes anywhere."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self._powers[: len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        while len(cls._powers) < size:
            have = len(cls._powers)
            step, back = pow(_MULTIPLIER, have, 1 << 64), pow(_INVERSE, have, 1 << 64)
            cls._powers = np.concatenate([cls._powers, cls._powers * np.uint64(step)])
            cls._inverses = np.concatenate([cls._inverses, cls._inverses * np.uint64(back)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, for spans that may be built to collide.

    A prefix sum, as in :class:`SpanHashes`, has known pairs of long spans with
    equal hashes. Here every step mixes two halves: from the hashes of all
    strings of one length come those of twice that length, and a span takes
    the two longest ones that cover it.
    """
    hashes, sizes = np.zeros(len(starts), np.uint64), ends - starts
    level, width = BYTE_VALUES[data], 1
    longest = int(sizes.max(initial=0))
    while width <= longest:
        own = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
        hashes[own] = joined(level[starts[own]] + sizes[own].astype(np.uint64), level[ends[own] - width])
        if 2 * width <= longest:
            level = mixed(level[:-width] * np.uint64(_MULTIPLIER) + level[width:])
        width *= 2
    return hashes


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def joined(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """One hash for each pair of values."""
    return mixed(keys * np.uint64(3) + mixed(more.astype(np.uint64) + np.uint64(1)))


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some spans one after the other, and where each span ends among them."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    return data[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)], stops


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """Hashes of spans as short as words, which are read eight bytes at a time; ``letters`` maps bytes that count as equal.

    Longer spans are hashed on their own, so that none are known to collide.
    """
    padded = np.append(letters[data], np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = mixed((eights[starts] & masks[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(_MULTIPLIER))
    for done in range(8, 64, 8):
        if not len(more := np.flatnonzero((sizes > done) & (sizes <= 64))):
            break
        hashes[more] = joined(hashes[more], eights[starts[more] + done] & masks[np.minimum(sizes[more] - done, 8)])
    if len(long := np.flatnonzero(sizes > 64)):
        own, stops = gathered(padded, starts[long], ends[long])
        hashes[long] = span_hashes(own, stops - sizes[long], stops)
    return hashes


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True that no text boundary parts."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    starts, ends = inside & ~padded[:-2], inside & ~padded[2:]
    first = offsets[:-1][offsets[:-1] < len(inside)]
    starts[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row of each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array over each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return mixed(total)
