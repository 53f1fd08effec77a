"""Deal the windows of texts so that equal ones always come to the same place.

A window is a string of a fixed number of bytes. Of all the shorter strings (grams) in a
window, the one with the smallest hash names it: equal windows have equal names, wherever
they stand. Neighbouring windows mostly share that gram, so a text falls into few pieces,
each a stretch of windows with one name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

# Bytes that are hashed together; positions in them fill the low bits of a hash while the smallest is sought.
AT_ONCE = 1 << 20
_PLACE = np.uint64(AT_ONCE - 1)
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Pieces:
    """Stretches of windows with one name; ``at`` counts bytes from the start of all texts."""

    at: np.ndarray
    windows: np.ndarray
    name: np.ndarray
    # Whether the naming gram stands in the piece more than once, so that its own windows may be equal.
    again: np.ndarray


@cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(AT_ONCE, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes from every position of at most ``AT_ONCE`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE)[: len(data)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * _powers(pow(_BASE, -1, 1 << 64))[: len(data) - gram + 1]
    for shift in (32, 29):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _smallest(values: np.ndarray, among: int) -> np.ndarray:
    """Smallest of every ``among`` neighbours, from two running minimums over blocks of that length."""
    count = len(values) - among + 1
    blocks = np.full(-(-len(values) // among) * among, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, among)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[among - 1 : among - 1 + count])


def _cut_part(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int, gram: int) -> Pieces:
    """Pieces of texts that lie in ``data`` from ``begins`` to ``ends``, each at least a window long."""
    hashes = gram_hashes(data, gram)
    place = np.arange(len(hashes), dtype=np.uint64)
    chosen = (_smallest(hashes & ~_PLACE | place, window - gram + 1) & _PLACE).astype(np.int64)
    moves = np.flatnonzero(np.diff(chosen)) + 1
    same = hashes[chosen[moves]] == hashes[chosen[moves - 1]]
    first, behind = begins, ends - window + 1
    at = np.unique(np.concatenate([first, behind, moves[~same]]))
    text = np.searchsorted(first, at, "right") - 1
    inside = (text >= 0) & (at < behind[text])
    upto = np.r_[at[1:], len(chosen)][inside]
    at = at[inside]
    again = np.searchsorted(moves[same], upto) > np.searchsorted(moves[same], at, "right")
    return Pieces(at, upto - at, hashes[chosen[at]].view(np.int64), again)


def cut_pieces(data: np.ndarray, ends: np.ndarray, window: int, gram: int) -> Pieces:
    """Pieces of all windows of texts that follow each other in ``data`` and end at ``ends``.

    No window goes from one text to the next; texts shorter than a window have none.
    """
    begins, parts = np.r_[0, ends[:-1]].astype(np.int64), []
    for start in range(0, max(1, len(data) - window + 1), AT_ONCE - window + 1):
        part = data[start : start + AT_ONCE]
        # Texts with a whole window in this part.
        near = np.minimum(ends, start + len(part)) - np.maximum(begins, start) >= window
        if near.any():
            found = _cut_part(
                part, np.maximum(begins[near] - start, 0), np.minimum(ends[near] - start, len(part)), window, gram
            )
            found.at += start
            parts.append(found)
    fields = ("at", "windows", "name", "again")
    empty = {"again": np.empty(0, bool)}
    return Pieces(*[
        np.concatenate([getattr(p, f) for p in parts]) if parts else empty.get(f, np.empty(0, np.int64)) for f in fields
    ])
