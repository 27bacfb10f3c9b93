"""Splits texts into the pieces that byte-level BPE encodes separately.

The split pattern is the one byte-level vocabularies are trained with:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
It is applied to a whole Arrow buffer at once by looking at where character
classes change.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1
    )
    table[_WHITE_SPACE] = _SPACE
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character each byte of valid UTF-8 belongs to."""
    table = _classes()
    classes = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for i in range(1, 4):
            more = size > i
            code[more] = code[more] << 6 | data[lead[more] + i] & 0x3F
        kind = table[code]
        classes[lead] = kind
        for i in range(1, 4):
            more = size > i
            classes[lead[more] + i] = kind[more]
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece; pieces cover each text without gaps."""
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    classes = _byte_classes(data)
    first = np.zeros(size + 1, bool)  # of a text
    first[offsets] = True
    starts = first[:-1].copy()
    starts[1:] |= classes[1:] != classes[:-1]

    # White space before other characters gives up its last character: a space
    # joins the piece that follows, anything else stands alone.
    after = np.flatnonzero((classes[1:] != _SPACE) & (classes[:-1] == _SPACE) & ~first[1:-1]) + 1
    last = after - 1
    while len(inner := np.flatnonzero(data[last] & 0xC0 == 0x80)):
        last[inner] -= 1
    starts[last] = True
    starts[after[data[last] == 0x20]] = False

    # An apostrophe that opens a piece takes a short ending with it.
    quotes = np.flatnonzero(starts & (data == ord("'")))
    if len(quotes):
        ends = offsets[np.searchsorted(offsets, quotes, "right")]
        padded = np.append(data, np.zeros(2, np.uint8))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, list(b"stmd")) & (quotes + 1 < ends)
        pairs = np.isin(one.astype(np.int64) << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        pairs &= quotes + 2 < ends
        for at, length in ((quotes[short], 2), (quotes[pairs], 3)):
            starts[at + 1] = False
            inside = at + length
            starts[inside[inside < size]] = True
    return np.flatnonzero(starts)
