"""Quality rules: plain counts over words and lines, and how well a public tokenizer fits the text.

A tokenizer that was trained on ordinary writing cuts ordinary text of one language into
tokens of a steady mean length and variety. Symbol noise, lists, shouting and wrong
encodings cut worse. Three measures are taken of every text: characters per token, the
share of tokens that are single fallback bytes, and token entropy. Each language (or
script, where the language is unknown) has a band for each measure, set from the median
and spread over all its documents; a text outside a band is rejected. The fewer documents
a language has, the wider are its bands; it is never held to those of another.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.llm.tokens import Memory, tokenizer_path
from clustra.session import work_dir, write_table

SYMBOLS = "#*$%&|<>"
# Standard deviations among ordinary texts of one language, which count like this many of its documents.
USUAL_SPREAD = {"chars_per_token": 0.04, "entropy": 0.11, "byte_share": 0.05}
USUAL_COUNT = 20
# Scripts whose letters' Unicode names begin otherwise; for texts without a language.
SCRIPTS = {"cjk": "han", "hiragana": "kana", "katakana": "kana"}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " chars_per_token double, byte_share double, entropy double, kind string"
)


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[Memory, np.ndarray]:
    """Token ids of each word, and which ids are fallback bytes or unknown."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    fallback = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.vocab_size())])
    return Memory(lambda words: (array("I", ids).tobytes() for ids in model.encode(words, num_threads=1))), fallback


def words_of(text: str) -> list[str]:
    """What stands between space, tab, line feed, vertical tab, form feed and carriage return."""
    for space in "\n\t\r\x0b\x0c":
        if space in text:
            text = text.replace(space, " ")
    return list(filter(None, text.split(" ")))


def repeated_words(words: list[str], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first run included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[i : i + len(runs)] ^ (hashes[i : i + len(runs)] >> np.uint64(29)))
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    again, covered = count[which] > 1, np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + len(runs)] |= again
    return int(covered.sum())


def measure(text: str | None, path: str) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = words_of(text)
    chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    base = (
        len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
    )
    if not words:
        return (*base, 0.0, 0.0, 0.0)
    known, fallback = _pieces(path)
    ids = np.frombuffer(b"".join(known.of_all(words)), np.uint32)
    seen = np.bincount(ids, minlength=len(fallback))
    # Entropy of order two: from the chance that two tokens of the text are the same.
    pairs, same = max(1, len(ids) * (len(ids) - 1)), int((seen * (seen - 1)).sum())
    return (*base, chars / max(1, len(ids)), float(seen[fallback].sum() / max(1, len(ids))), float(-np.log2(max(same, 1) / pairs)))


@lru_cache(maxsize=1 << 16)
def _script(letter: str) -> str:
    name = re.split("[ -]", unicodedata.name(letter, "latin").lower())[0]
    return SCRIPTS.get(name, name)


def main_script(text: str | None) -> str:
    """The script with the most letters in a text; "latin" for a text without letters."""
    counts = Counter()
    for char, n in Counter(text or "").items():
        if char.isalpha():
            counts[_script(char)] += n
    return max(sorted(counts), key=counts.get, default="latin")


def measure_quality(
    docs: DataFrame,
    into: str = "quality",
    tokenizer: str = "piece_bpe_32k.model",
    folder: str | None = None,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add the struct column ``into`` with the values of ``MEASURES``; a null text counts as empty.

    ``kind`` is the row's language, or its text's main script where the language is null.
    """

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        path = tokenizer_path(tokenizer, folder)
        names = [column.split()[0] for column in MEASURES.split(",")]
        rows = [(*measure(t, path), k or main_script(t)) for t, k in zip(texts, langs)]
        return pd.DataFrame(rows, columns=names)

    return docs.withColumn(into, measures(text, F.col(lang).cast("string")))


def judge_quality(measured: DataFrame, into: str = "quality", width: float = 5.0) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the struct that ``measure_quality`` made.

    ``base_failed``: under 50 words, or over half of the words in repeated runs. The other
    documents of a language set its bands: the median less (or plus) ``width`` standard
    deviations, estimated from the quartiles. Rejected are texts with few characters per
    token or low entropy, and texts with many fallback bytes. Short texts vary more, so
    their bands are wider, and so are those of languages with few documents. ``measured`` is read twice; pass a written table.
    """
    q = {name: F.col(f"{into}.{name}") for name in (column.split()[0] for column in MEASURES.split(","))}
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    sides = {"chars_per_token": -1, "entropy": -1, "byte_share": 1}
    quartiles = F.struct(*[F.percentile_approx(q[m], [0.25, 0.5, 0.75], 10_000).alias(m) for m in sides])

    based = measured.filter(~failed)
    by_kind = based.groupBy(q["kind"].alias("_kind")).agg(quartiles.alias("_own"), F.count("*").alias("_n"))
    # Written first: Spark then knows its size and broadcasts it if it is small.
    by_kind = write_table(by_kind, work_dir(measured.sparkSession, "quality_bands"))
    slack = F.sqrt(1 + 100 / F.greatest(q["n_words"], F.lit(1)))
    outside = F.lit(False)
    for name, side in sides.items():
        low, middle, high = (F.col("_own")[name][i] for i in range(3))
        own, usual = F.pow((high - low) / 1.349, 2), USUAL_SPREAD[name] ** 2
        blended = F.sqrt((F.col("_n") * own + USUAL_COUNT * usual) / (F.col("_n") + USUAL_COUNT))
        spread = F.greatest(blended, F.lit(0.005)) * F.sqrt(1 + USUAL_COUNT / F.col("_n"))
        outside = outside | F.coalesce(side * (q[name] - middle) > width * spread * slack, F.lit(False))
    verdict = F.struct(f"{into}.*", failed.alias("base_failed"), (~failed & ~outside).alias("kept"))
    joined = measured.join(by_kind, q["kind"] == F.col("_kind"), "left")
    return joined.withColumn(into, verdict).drop("_kind", "_own", "_n")
