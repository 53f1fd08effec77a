"""Removal of repeated text against a count of all windows, on random texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clustra.llm.byte_windows import cut_pieces
from clustra.llm.repeated_text import drop_repeated_text, find_repeats
from clustra.llm.suffix_order import repeated_windows, suffix_order


def plain_removal(texts, window):
    """(bytes removed, stretches, bytes kept) of every text."""
    seen, results = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1)), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        results.append((sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return results


def random_bytes(rng, size):
    kinds = rng.choice([b"a", b"ab", b"ab\0\xff", bytes(range(256))])
    text = bytes(rng.choice(kinds) for _ in range(size))
    begin = rng.randrange(size // 2 + 1)
    return text + text[begin : begin + rng.randint(0, size)]


def test_suffixes_are_sorted_and_repeats_marked():
    rng = random.Random(1)
    for _ in range(600):
        data, window = random_bytes(rng, rng.choice([0, 3, 20, 150])), rng.choice([8, 9, 12, 16])
        starts = np.array([i <= len(data) - window and rng.random() < 0.8 for i in range(len(data))], bool)
        keys = [(data + b"\0\xff")[i : i + window] for i in suffix_order(data, starts, window)]
        assert keys == sorted(keys)
        seen = Counter(data[i : i + window] for i in np.flatnonzero(starts))
        wanted = [bool(s) and seen[data[i : i + window]] > 1 for i, s in enumerate(starts)]
        assert repeated_windows(data, starts, window).tolist() == wanted


def test_equal_windows_have_one_name():
    rng = random.Random(2)
    for _ in range(300):
        texts = [random_bytes(rng, rng.choice([0, 4, 30, 90])) for _ in range(5)]
        window, gram = 12, rng.choice([4, 8, 11, 12])
        ends, data, names, windows = np.cumsum([len(t) for t in texts]), b"".join(texts), {}, []
        pieces = cut_pieces(np.frombuffer(data, np.uint8), ends, window, gram)
        for at, n, name, again in zip(pieces.at, pieces.windows, pieces.name, pieces.again):
            own = [data[i : i + window] for i in range(at, at + n)]
            assert all(names.setdefault(w, name) == name for w in own) and (again or len(set(own)) == n)
            windows += own
        assert sorted(windows) == sorted(t[i : i + window] for t in texts for i in range(len(t) - window + 1))


@pytest.mark.parametrize("limit", [1 << 20, 300])
def test_every_repeated_byte_is_found(spark, limit):
    """Also with so low a limit that common names are divided again and again."""
    rng = random.Random(3)
    common = random_bytes(rng, 30)
    texts = [random_bytes(rng, rng.choice([0, 10, 80])) for _ in range(40)]
    texts += [random_bytes(rng, 40) + common + random_bytes(rng, 40) for _ in range(60)] + texts[:3] + [b"z" * 500]
    rows = spark.createDataFrame([(i, 0, bytearray(t)) for i, t in enumerate(texts)], "a long, b long, data binary")
    got = [set() for _ in texts]
    for r in find_repeats(rows, 24, 8, limit).toDF("a", "b", "at", "n").collect():
        got[r.a] |= set(range(r.at, r.at + r.n + 23))
    assert [len(g) for g in got] == [removed for removed, _, _ in plain_removal(texts, 24)]


def test_odd_rows(spark):
    passage = "Ein Satz, der überall steht. " * 3
    texts = [None, "", "short", passage, f"Vorher {passage}nachher", "漢字" * 60, "y" * 400, "own words " + "".join(map(str, range(90)))]
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(7, texts[7], "kept", 1), (None, passage, None, 1), (2, passage, "kept", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, a string, repeated int")
    got = drop_repeated_text(docs, window=40, gram=16)
    assert got.columns == ["doc_id", "text", "a", "repeated"] and drop_repeated_text(docs.limit(0)).isEmpty()
    data = [(t or "").encode() for _, t, _, _ in rows]
    wanted = [(r[0], r[1], len(d), *p) for r, d, p in zip(rows, data, plain_removal(data, 40))]
    have = [(r.doc_id, r.text, r.repeated.n_bytes, r.repeated.n_removed, r.repeated.n_spans, bytes(r.repeated.kept)) for r in got.collect()]
    assert sorted(have, key=repr) == sorted(wanted, key=repr)
