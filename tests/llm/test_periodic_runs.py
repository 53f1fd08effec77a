"""Periodic runs against a search of every period, on random words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clustra.llm.periodic_runs import find_runs, with_periodic_runs


def plain_runs(words, min_length, min_exponent):
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smallest = next(p for p in range(1, length + 1) if part[p:] == part[: length - p])
            if end > start and length >= max(min_length, min_exponent * period) and smallest == period:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng):
    kinds, words = rng.choice([1, 2, 3, 6]), []
    for _ in range(rng.randint(0, 9)):
        block = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        words += (block * rng.randint(1, 9))[: rng.randint(1, 50)]
    return words


@pytest.mark.parametrize("limits", [(3, 3), (24, 3), (10, 4)])
def test_finds_every_run(limits):
    rng = random.Random(5)
    for _ in range(400):
        words = random_words(rng)
        assert [tuple(run) for run in find_runs(np.array(words, int), *limits).tolist()] == plain_runs(words, *limits)


def test_odd_texts_and_columns(spark):
    loop = " ".join(["a b c"] * 10)
    texts = [None, "", " \n ", "one", loop, f"start\n{loop} a b end", loop, "x " * 30_000, "é 漢 " * 12, f"{loop} c b a"]
    rows = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, repeats int")
    got = {r.doc_id: r for r in with_periodic_runs(rows).collect()}
    assert len(got) == len(texts) and all(r.runs == "kept" for r in got.values())
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(r) for r in got[i].repeats.runs]
        assert got[i].repeats.n_words == len(words)
        assert runs == ([(0, 30_000, 1)] if i == 7 else plain_runs(words, 24, 3))
    assert [got[i].repeats.collapsed for i in (0, 2, 4, 5, 7)] == ["", "", "a b c", "start a b c end", "x"]
    assert got[0].repeats.strongest is None and tuple(got[4].repeats.strongest) == (0, 30, 3)
    assert with_periodic_runs(rows.limit(0)).isEmpty()


def test_documents_do_not_join_up(spark):
    half = " ".join(["a b"] * 8)
    rows = spark.createDataFrame([(half,), (half,), (half,)], "text string").coalesce(1)
    assert with_periodic_runs(rows).filter("size(repeats.runs) > 0").isEmpty()


def test_rejects_runs_of_two_periods(spark):
    with pytest.raises(ValueError):
        with_periodic_runs(spark.createDataFrame([("a",)], "text string"), min_exponent=2)
