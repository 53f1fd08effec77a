"""Token counts of whole texts without making their token ids.

Every text is cut into pre-tokens and counted by distinct pre-token. Pieces are counted
once per distinct pre-token, joined to each document's pre-token frequencies and summed.
The join happens where the text is: each task meets most pre-tokens early and looks the
rest up once, so nothing is shuffled and no row per word ever leaves a task.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.llm.tokens import SPACED_PIECES, encode, slices, special_strings, token_counts, tokenizer_path


def count_texts(path: str, texts: list[str]) -> list[int]:
    """Tokens of each text with a byte-level tokenizer that splits at white space."""
    known, special = token_counts(path), special_strings(path)
    counts: list[int] = []
    for run in slices(texts):
        frequencies = [Counter(SPACED_PIECES.findall(t)) for t in run]
        known.learn(set().union(*frequencies))
        for text, pieces in zip(run, frequencies):
            if any(s in text for s in special):  # it cuts the text where no white space is
                counts.append(len(encode(path, [text])[0]))
            else:
                counts.append(sum(known[piece] * n for piece, n in pieces.items()))
    return counts


def with_token_counts(
    docs: DataFrame, limit: int = 512, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty: no bytes, no tokens. Columns of these names in the
    input are replaced; others stay.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_texts(tokenizer_path(tokenizer, folder), texts.tolist()), dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": count(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
