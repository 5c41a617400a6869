"""Simple-8b coding of unsigned integers in whole arrays.

A 64-bit word holds a selector in its top 4 bits and as many numbers as its
other 60 bits can take at the selector's width. Numbers are coded in groups of
GROUP that each begin with a new word, so a group can be read by itself.
Selector 0 is an escape: the word holds the place of a number of more than 60
bits in a list of its own.
"""

from __future__ import annotations

import numpy as np

GROUP = 1024
#: Bits of a number by selector; selector 0 is the escape.
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
#: The narrowest selector for numbers of 0 to 64 bits; one past the last if none can hold them.
_SELECTORS = (np.searchsorted(WIDTHS[1:], np.arange(65)) + 1).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """The narrowest selector for each number, by the exponent it has as a float."""
    bits = (values.astype(np.float64).view(np.int64) >> 52) - 1022
    large = values >= np.uint64(2**53)  # these may be rounded up
    if large.any():
        bits[large] = 54 + sum((values[large] >= np.uint64(2**k)).astype(np.int64) for k in range(54, 64))
    return _SELECTORS[np.maximum(bits, 0)]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the word at which each group begins, and the escaped numbers."""
    values = np.asarray(values, np.uint64)
    groups = -(-len(values) // GROUP)
    padded = np.zeros((groups, GROUP + COUNTS[1]), np.uint64)
    padded[:, :GROUP].flat[: len(values)] = values
    least = _selectors(padded)
    escaped = np.flatnonzero(least.ravel() == len(WIDTHS))
    selector = np.where(least[:, :GROUP] == len(WIDTHS), 0, len(WIDTHS) - 1).astype(np.uint8)
    widest, span = least, 1  # the widest of the next `span` numbers
    for s in range(len(WIDTHS) - 2, 0, -1):
        while 2 * span <= COUNTS[s]:
            widest = np.maximum(widest[:, : widest.shape[1] - span], widest[:, span:])
            span *= 2
        more = COUNTS[s] - span
        fits = np.maximum(widest[:, :GROUP], widest[:, more : more + GROUP]) <= s
        selector[fits] = s
    numbers = np.minimum(GROUP, len(values) - GROUP * np.arange(groups))
    starts, begins = [], []
    for g, steps in enumerate(COUNTS[selector].tolist()):
        begins.append(len(starts))
        at, base, end = 0, g * padded.shape[1], int(numbers[g])
        while at < end:
            starts.append(base + at)
            at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts // padded.shape[1], starts % padded.shape[1]] if len(starts) else np.zeros(0, np.uint8)
    words, source = chosen.astype(np.uint64) << np.uint64(60), padded.ravel()
    for s in np.flatnonzero(np.bincount(chosen)):
        rows = np.flatnonzero(chosen == s)
        if s == 0:
            words[rows] |= np.searchsorted(escaped, starts[rows]).astype(np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[rows] |= source[starts[rows] + k] << np.uint64(k * WIDTHS[s])
    return words, np.array(begins, np.int64), source[escaped]


def decode(words: np.ndarray, begins: np.ndarray, escaped: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` numbers behind the words of whole groups."""
    out = np.zeros((len(begins), GROUP + COUNTS[1]), np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(words))))
    before = np.cumsum(counts) - counts
    place = group * out.shape[1] + before - before[begins][group] if len(words) else before
    for s in np.flatnonzero(np.bincount(selector)):
        rows = np.flatnonzero(selector == s)
        held = words[rows] & np.uint64(2**60 - 1)
        if s == 0:
            out.flat[place[rows]] = escaped[held.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out.flat[place[rows] + k] = (held >> np.uint64(k * WIDTHS[s])) & mask
    return out[:, :GROUP].ravel()[:size]
