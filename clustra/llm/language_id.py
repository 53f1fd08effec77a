"""Language identification in two steps: first the family, then the language within it.

Related languages share much of their spelling, so one classifier for all of them errs
between neighbours. Here a first set of linear support vector machines tells language
families apart, one against the rest; then machines trained on two languages each tell
the members of the chosen family apart by vote. Features are hashed character n-grams of
the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 4096
LETTER = re.compile(r"[^\W\d_]")
# Family of each language code; a code that is missing here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
    "malayic": "id jv ms su",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BLOCK = 1 << 20  # characters of a text looked at together


def family_of(lang: str) -> str:
    return _FAMILY_OF.get(re.split("[-_]", lang.lower())[0], lang)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1-, 2- and 3-grams of the lower-case text, scaled to length 1."""
    counts = np.zeros(FEATURES)
    lower = f" {text.lower()} "
    for begin in range(0, len(lower), _BLOCK):
        codes = np.frombuffer(lower[begin : begin + _BLOCK + 2].encode("utf-32-le", "replace"), "<u4")
        # Among ASCII only letters tell languages apart; the rest counts as space.
        letters = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
        one = letters * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
        for grams in (one[:_BLOCK], two[:_BLOCK], three[:_BLOCK]):
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-9)).astype(np.float32)


def train_svm(x: np.ndarray, positive: np.ndarray, strength: float = 10.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss: (weights, intercept).

    Both classes weigh the same. Accelerated gradient descent on the whole sample.
    """
    rows = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    cost = (strength * share).astype(np.float32)
    step = 1 / (1 + 2 * 2 * strength)  # rows have length sqrt(2)
    w = ahead = np.zeros(rows.shape[1], np.float32)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (rows @ ahead))
        new = ahead - step * (ahead * 1e-3 - 2 * rows.T @ (cost * y * short))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _train(job: str | tuple[str, str], x: np.ndarray, langs: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, float]:
    """The machine of a family against the rest, or of a pair of languages."""
    if isinstance(job, str):
        return train_svm(x, groups == job)
    both = (langs == job[0]) | (langs == job[1])
    return train_svm(x[both], langs[both] == job[0])


@dataclass
class LanguageModel:
    """Machines for families (one against the rest) and, in each family, for pairs of languages."""

    families: dict[str, tuple[np.ndarray, float]] = field(default_factory=dict)
    members: dict[str, list[str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray, spark: SparkSession | None = None) -> LanguageModel:
        """Train all machines here or, with ``spark``, each as a task."""
        model = cls()
        for lang in sorted(set(langs)):
            model.members.setdefault(family_of(lang), []).append(lang)
        groups = np.array([family_of(lang) for lang in langs])
        families = list(model.members) if len(model.members) > 1 else []
        pairs = [pair for members in model.members.values() for pair in combinations(members, 2)]
        if spark is None:
            trained = [_train(job, x, langs, groups) for job in [*families, *pairs]]
        else:
            sample = spark.sparkContext.broadcast((x, langs, groups))
            jobs = spark.sparkContext.parallelize([*families, *pairs], len(families) + len(pairs))
            trained = jobs.map(lambda job: _train(job, *sample.value)).collect()
            sample.unpersist()
        model.families = dict(zip(families, trained))
        model.pairs = dict(zip(pairs, trained[len(families) :]))
        return model

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.members or not LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        margin = {family: float(x @ w + b) for family, (w, b) in self.families.items()}
        family = max(margin, key=margin.get) if margin else next(iter(self.members))
        sure = _squash(margin[family]) if margin else 1.0
        votes = dict.fromkeys(self.members[family], 0.0)
        for (a, b), (w, intercept) in self.pairs.items():
            if a in votes:
                share = _squash(float(x @ w + intercept))
                # A whole vote for the winner; the share of certainty decides between equal votes.
                votes[a] += (share > 0.5) + share / 1000
                votes[b] += (share <= 0.5) + (1 - share) / 1000
        lang = max(votes, key=votes.get)
        others = len(votes) - 1
        return lang, sure * (votes[lang] % 1 * 1000 / others if others else 1.0)


def _squash(margin: float) -> float:
    return float(1 / (1 + np.exp(-3 * np.clip(margin, -10, 10))))


def fit_languages(
    docs: DataFrame, may_learn: Column, rows_per_language: int = 400, most_rows: int = 40_000, rows_here: int = 10_000
) -> LanguageModel:
    """Train on a bounded sample: about ``rows_per_language`` labelled texts of each language.

    Only rows where ``may_learn`` holds and ``lang`` is not null are used. Every language is
    learned; where that would take more than ``most_rows`` texts, each language gives fewer,
    but 20 at least. With more than ``rows_here`` texts the machines are trained as Spark
    tasks. The sample is drawn by a hash of the text, so a rerun trains the same model.
    """
    usable = docs.filter(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    rows_each = min(rows_per_language, max(20, most_rows // len(sizes)))
    rates = docs.sparkSession.createDataFrame([(k, min(1.0, rows_each / n)) for k, n in sizes.items()], "lang string, rate double")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    drawn = usable.join(F.broadcast(rates), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("rate") * (1 << 30))
    # Copies of one text are drawn together; they are one example.
    sample = drawn.select("lang", packed("text").alias("x")).distinct().limit(2 * rows_each * len(sizes)).toPandas()
    if sample.empty:
        return LanguageModel()
    sample = sample.sort_values(["lang", "x"])
    x = np.stack([np.frombuffer(x, np.float32) for x in sample["x"]])
    return LanguageModel.fit(x, sample["lang"].to_numpy(), docs.sparkSession if len(x) > rows_here else None)


def with_language(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add the struct ``into``: ``lang``, a learned language or ``und``, and ``score`` from 0 to 1.

    ``und`` (score 0) stands for a null text, a text without letters, or an untrained model.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(into, predict("text"))
