"""Suffix arrays of byte strings by induced sorting, on whole arrays instead of single suffixes.

Suffixes are L (larger than their right neighbour) or S. Sorting the leftmost S
suffixes induces the order of all others in two passes over the buckets of
first bytes. A pass handles a bucket in rounds: whatever a round places into
the same bucket is the next round.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The end of the text is smaller than anything."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32), append=-1))
    at = np.where(step != 0, np.arange(n), n - 1)
    nearest = np.minimum.accumulate(at[::-1])[::-1]
    return step[nearest] > 0


def _induced(text: np.ndarray, is_s: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    buckets = int(text.max()) + 1
    held: list[np.ndarray] = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=buckets))[:-1]) if len(seeds) else [seeds] * buckets

    def place(found: list[list[np.ndarray]], suffixes: np.ndarray, now: int, kind: bool) -> np.ndarray:
        """Puts the left neighbours of one kind into their buckets; returns those of the bucket at hand."""
        left = suffixes[suffixes > 0] - 1
        left = left[is_s[left] == kind]
        if not len(left):
            return left
        first = text[left]
        order = np.argsort(first, kind="stable")
        left, first = left[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        same = left[:0]
        for part, start in zip(np.split(left, cuts), np.append(0, cuts).tolist(), strict=True):
            if (bucket := int(first[start])) == now:
                same = part
            else:
                found[bucket].append(part)
        return same

    larger: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    last = np.array([len(text) - 1])
    larger[int(text[-1])].append(last)  # the last suffix is L and comes first in its bucket
    for bucket in range(buckets):
        part = np.concatenate(larger[bucket]) if larger[bucket] else seeds[:0]
        done = []
        while len(part):
            done.append(part)
            part = place(larger, part, bucket, False)
        larger[bucket] = done
        if len(held[bucket]):
            place(larger, held[bucket], bucket, False)
    smaller: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    for bucket in reversed(range(buckets)):
        part = np.concatenate(smaller[bucket]) if smaller[bucket] else seeds[:0]
        done = []
        while len(part):
            done.append(part)
            part = place(smaller, part, bucket, True)
        smaller[bucket] = done
        if larger[bucket]:
            place(smaller, np.concatenate(larger[bucket])[::-1], bucket, True)
    order = []
    for bucket in range(buckets):
        order += larger[bucket]
        if smaller[bucket]:
            order.append(np.concatenate(smaller[bucket])[::-1])
    return np.concatenate(order)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array in order.

    With ``depth``, suffixes that agree on so many bytes may stand in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    is_s = _smaller_than_next(text)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    if len(leftmost) > 1:
        # One induction sorts the substrings between leftmost S suffixes; equal ones get one name.
        order = _induced(text, is_s, seeds)
        number = np.full(n, -1)
        number[leftmost] = np.arange(len(leftmost))
        order = number[order]
        order = order[order >= 0]
        names = _named(text, leftmost, order)
        seeds = leftmost[_by_names(names, depth)]
    return _induced(text, is_s, seeds)


def _named(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each start through the next one, given their order."""
    ends = np.minimum(np.append(starts[1:], len(text) - 1) + 1, len(text))
    sizes = ends - starts
    one, two = order[:-1], order[1:]
    equal = (sizes[one] == sizes[two]) & (two != len(starts) - 1) & (one != len(starts) - 1)
    open_pairs, at = np.flatnonzero(equal), 0
    while len(open_pairs):
        a, b = one[open_pairs], two[open_pairs]
        more = at < sizes[a]
        open_pairs, a, b = open_pairs[more], a[more], b[more]
        same = text[starts[a] + at] == text[starts[b] + at]
        equal[open_pairs[~same]] = False
        open_pairs, at = open_pairs[same], at + 1
    names = np.empty(len(starts), np.int64)
    names[order] = np.append(0, np.cumsum(~equal))
    return names


def _by_names(names: np.ndarray, depth: int | None) -> np.ndarray:
    """Order of the suffixes of the string of names, by ranks over doubled lengths.

    Names stand for two bytes at least, which bounds the doublings that ``depth`` needs.
    """
    n, span = len(names), 1
    while True:
        if int(names.max()) == n - 1:
            return np.argsort(names, kind="stable")
        if depth is not None and 2 * span >= depth or span >= n:
            return np.argsort(names, kind="stable")
        following = np.zeros(n, np.int64)
        following[: n - span] = names[span:] + 1
        keys = names * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        names = np.empty(n, np.int64)
        names[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        span *= 2
