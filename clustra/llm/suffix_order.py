"""Sort suffixes in two stages, and find the windows of a text that occur in it again.

Only suffixes that are smaller than the one after them are sorted by comparing bytes.
The place of any other suffix follows from that of the next one: scanning the buckets of
first bytes in order, each suffix met puts the one before it at the next free place of
its bucket. Suffixes are ordered by their first bytes up to the length of a window;
neighbours in that order with so long a common prefix are equal windows.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix but the last is smaller than the one after it; in a stretch of one byte its end decides."""
    step = np.diff(text.astype(np.int16))
    changes = np.flatnonzero(step)
    deciding = np.searchsorted(changes, np.arange(len(step)))
    return np.r_[step[changes], 0][deciding] > 0


def suffix_order(data: bytes, starts: np.ndarray, window: int) -> np.ndarray:
    """Positions in ``data`` ordered by the ``window`` bytes from each: the marked ``starts`` and some that help order them."""
    padded = data + b"\0\xff"  # the last suffix but one is smaller than the last, so every chain below ends
    text = np.frombuffer(padded, np.uint8)
    direct = np.r_[_smaller_than_next(text), False]
    needed = np.r_[starts, False, False]
    # The place of a start comes from the suffixes after it, up to one that is sorted directly.
    edge = np.flatnonzero(needed[:-1] & ~needed[1:])
    stops = np.flatnonzero(direct)
    upto = stops[np.searchsorted(stops, edge)]
    helpers = np.zeros(len(text) + 1, np.int64)
    np.add.at(helpers, edge, 1)
    np.add.at(helpers, upto + 1, -1)
    needed |= np.cumsum(helpers[:-1]) > 0

    ordered = np.array(sorted(np.flatnonzero(needed & direct).tolist(), key=lambda i: padded[i : i + window]), np.int64)
    bucket_ends = np.searchsorted(text[ordered], np.arange(256), "right")
    induced = needed & ~direct
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def scan(suffixes: np.ndarray) -> None:
        result.append(suffixes)
        before = suffixes - 1
        before = before[induced[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            buckets[text[part[0]]].append(part)

    for byte in range(256):
        while buckets[byte]:  # a suffix can add to the bucket that it is in
            waiting, buckets[byte] = np.concatenate(buckets[byte]), []
            scan(waiting)
        own = ordered[bucket_ends[byte - 1] if byte else 0 : bucket_ends[byte]]
        if len(own):
            scan(own)
    return np.concatenate(result) if result else ordered


def repeated_windows(data: bytes, starts: np.ndarray, window: int) -> np.ndarray:
    """Mark those of the marked ``starts`` whose ``window`` bytes (8 or more) are also those of another one."""
    order = suffix_order(data, starts, window)
    order = order[np.r_[starts, False, False][order]]
    # Eight bytes from every position, read as a number.
    words = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    alike = np.arange(len(order) - 1)
    for offset in [*range(0, window - 8, 8), window - 8]:
        alike = alike[words[order[alike] + offset] == words[order[alike + 1] + offset]]
    marked = np.zeros(len(starts), bool)
    marked[order[alike]] = marked[order[alike + 1]] = True
    return marked
