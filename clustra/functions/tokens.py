"""Tokenizing documents into terms, as column expressions over ``array<string>``.

The text is lower-cased with Spark's ``lower`` (Unicode full case mapping, so ``İ``
becomes ``i`` plus a combining dot and a word-final ``Σ`` becomes ``ς``) and split
at the space character U+0020 only: tabs, no-break spaces and punctuation stay
inside tokens. Two presets filter the tokens further:

* loose  — tokens of at least 3 code points, whatever they contain;
* strict — tokens of at least 4 code points that are letters only
  (Unicode categories Lu, Ll, Lt, Lm, Lo); anything else drops the whole token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE = "loose"
STRICT = "strict"

# At least four code points, each a letter; \A and \z anchor the whole token.
STRICT_TOKEN_PATTERN = r"\A\p{L}{4,}\z"


def tokenize(text: Column) -> Column:
    """Lower-cased, space-split, non-empty tokens in order; null text gives no token."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), " ")
    return F.filter(pieces, lambda t: t != "")


def loose_tokens(text: Column, min_length: int = 3) -> Column:
    """Tokens with at least ``min_length`` code points (punctuation and digits count)."""
    return F.filter(tokenize(text), lambda t: F.length(t) >= min_length)


def strict_tokens(text: Column) -> Column:
    """Tokens of four or more code points made only of letters."""
    return F.filter(tokenize(text), lambda t: t.rlike(STRICT_TOKEN_PATTERN))


def preset_tokens(text: Column, preset: str) -> Column:
    """Tokens of the named preset (``loose`` or ``strict``)."""
    if preset == LOOSE:
        return loose_tokens(text)
    if preset == STRICT:
        return strict_tokens(text)
    raise ValueError(f"unknown token preset {preset!r}; use 'loose' or 'strict'")


def corpus_of(file: Column) -> Column:
    """The corpus name: the second segment of a ``corpus/<name>/...`` path."""
    return F.try_element_at(F.split(file, "/"), F.lit(2))
