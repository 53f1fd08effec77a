"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words that repeats with some period and cannot be made longer on
either side. Runs are found with a dictionary of basic factors: for every power of two,
each word position gets the name of the factor of that many words that begins there,
made from the names of its two halves. Where the next occurrence of a factor is no
further away than the factor is long, the two overlap or touch, and their distance is a
period. Neighbouring positions with one distance make up an arithmetic progression of
occurrences, which spans the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of several documents that are searched together; a longer document is searched by itself.
WORDS_AT_ONCE = 1_000_000


def find_runs(names: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of every run in a sequence of words given by number.

    Each row has the run's smallest period, at least ``min_length`` words and at least
    ``min_exponent`` (3 or more) periods. Rows are sorted by start, then period.
    """
    found, size = [np.empty((0, 3), np.int64)], 1
    at, name = np.arange(len(names)), names.astype(np.int64)
    while len(at) > 1:
        order = np.argsort(name, kind="stable")
        at, name = at[order], name[order]
        again = name[1:] == name[:-1]
        # Periods up to half the size were found with shorter factors.
        step = np.diff(at)
        near = again & (step <= size) & (2 * step > size)
        start, period = at[:-1][near], step[near]
        order = np.argsort(start)
        start, period = start[order], period[order]
        breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0)) + 1
        first, last = np.r_[0, breaks][: len(start)], np.r_[breaks, len(start)] - 1
        if len(start):
            found.append(np.c_[start[first], start[last] - start[first] + size + period[first], period[first]])
        # A factor that occurs once cannot be part of a longer one that occurs twice.
        number = np.r_[0, np.cumsum(~again)]
        repeated = np.r_[again, False] | np.r_[False, again]
        names_at = np.full(len(names) + size, -1, np.int64)
        names_at[at[repeated]] = number[repeated]
        at = np.flatnonzero(names_at[: len(names)] >= 0)
        second = names_at[at + size]
        at, second = at[second >= 0], second[second >= 0]
        name, size = names_at[at] * (len(names) + 1) + second, 2 * size
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= min_length) & (runs[:, 1] >= min_exponent * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts with about ``WORDS_AT_ONCE`` words."""
    together, total = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if together and total + len(words) > WORDS_AT_ONCE:
            yield together
            together, total = [], 0
        together.append(words)
        total += len(words)
    yield together


def _summary(words: list[bytes], runs: np.ndarray) -> dict:
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
    rows = [dict(zip(("start", "length", "period"), map(int, run))) for run in runs]
    strongest = max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    return {"n_words": len(words), "runs": rows, "strongest": strongest, "collapsed": b" ".join(left).decode()}


def with_periodic_runs(
    docs: DataFrame, into: str = "repeats", min_length: int = 24, min_exponent: int = 3, text: str = "text"
) -> DataFrame:
    """Add the struct column ``into`` with what repeats periodically in each row's text.

    ``runs`` lists every run as start (word number from 0), length in words and smallest
    period, sorted by start, then period. ``strongest`` is the run with the most periods
    (ties: the earlier, then the shorter period), null without runs. ``collapsed`` is the
    text with one period left of every run, its words joined by single spaces, and
    ``n_words`` counts the words before that. Words stand between ASCII white space.
    A null or empty text has no words and no runs. Every row is judged by itself, repeated
    ones too; a column that is already called ``into`` is replaced.
    """
    if min_exponent < 3:
        raise ValueError("runs of fewer than three periods are not found")
    run = "struct<start: long, length: long, period: long>"

    @F.pandas_udf(f"struct<n_words: long, runs: array<{run}>, strongest: {run}, collapsed: string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for docs_words in _batches(texts):
            ends = np.cumsum([len(words) for words in docs_words])
            words, _ = pd.factorize(np.array([w for words in docs_words for w in words], object))
            # One word in two documents has two names, so that no run goes from one to the next.
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            runs = find_runs(owner * (len(words) + 1) + words, min_length, min_exponent)
            first = np.searchsorted(runs[:, 0], np.r_[0, ends])
            for i, own in enumerate(docs_words):
                rows.append(_summary(own, runs[first[i] : first[i + 1]] - [ends[i] - len(own), 0, 0]))
        return pd.DataFrame(rows, columns=["n_words", "runs", "strongest", "collapsed"])

    return docs.withColumn(into, search(text))
