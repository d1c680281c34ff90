"""Simple-8b: pack unsigned integers into 64-bit words.

The top four bits of a word select how many values it holds and how wide they are; the other
60 bits hold the values, first value lowest. Selector 15 is the escape: the next word is one
value of up to 64 bits, as it is.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60))
ESCAPE = 15
TOP = np.uint64(60)


def encode(values: np.ndarray) -> np.ndarray:
    """Words for ``values``; the last word is filled up with zeros, so keep the length beside them."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    widest = bits.max()
    choice = np.full(n, ESCAPE, np.uint8)
    for selector in reversed(range(len(LAYOUTS))):
        count, width = LAYOUTS[selector]
        if widest <= width:
            choice[:] = selector
            continue
        over = bits > width
        wide = np.zeros(n + count, np.int32)
        np.cumsum(over, out=wide[1:n + 1], dtype=np.int32)
        wide[n + 1:] = wide[n]
        fits = wide[count:n + count] == wide[:n]
        if not fits.any():  # then no longer run of smaller values fits either
            break
        choice[fits] = selector
    step = np.array([c for c, _ in LAYOUTS] + [1, 1])[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    choice = choice[starts]
    place = np.cumsum(np.where(choice == ESCAPE, 2, 1))
    words = np.zeros(place[-1], np.uint64)
    place -= np.where(choice == ESCAPE, 2, 1)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for selector, (count, width) in enumerate(LAYOUTS):
        of = choice == selector
        if of.any():
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            packed = np.bitwise_or.reduce(padded[starts[of][:, None] + np.arange(count)] << shifts, axis=1)
            words[place[of]] = packed | np.uint64(selector) << TOP
    raw = choice == ESCAPE
    words[place[raw]] = np.uint64(ESCAPE) << TOP
    words[place[raw] + 1] = values[starts[raw]]
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of a block of words."""
    words = np.asarray(words, np.uint64)
    selector = (words >> TOP).astype(np.int64)
    head = np.ones(len(words), bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if head[at]:
            head[at + 1] = False
    heads = np.flatnonzero(head)
    selector = selector[heads]
    counts = np.array([c for c, _ in LAYOUTS] + [0, 1])[selector]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, width) in enumerate(LAYOUTS):
        of = selector == s
        if of.any():
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            out[starts[of][:, None] + np.arange(count)] = words[heads[of]][:, None] >> shifts & np.uint64((1 << width) - 1)
    raw = selector == ESCAPE
    out[starts[raw]] = words[heads[raw] + 1]
    return out[:n]
