"""URL filtering with a bit-parallel wildcard automaton.

All glob rules are packed into one row of 64-bit masks and run together over each
canonical URL (a Shift-And automaton): one bit stands for one literal of one rule, a
``*`` keeps its bit alive, ``?`` accepts any byte. The work per URL character is a few
operations on the mask words, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands between host and path in a canonical URL; neither part can hold it.
BOUNDARY = "#"

# Words in host names and paths that mark adult, gambling, drug-sale and spam sites; "*" stands for any letters.
UNWANTED = [
    "*porn*", "xxx*", "*xxx", "hentai*", "camgirl*", "livesex*", "sexcam*", "sexchat*", "sexshop*", "escorts", "milf", "milfs", "onlyfans*",
    "*casino*", "poker*", "*jackpot*", "betting", "sportsbetting", "bets", "freebets", "sportsbook*", "bookmaker*", "roulette", "blackjack",
    "*viagra*", "cialis", "levitra", "tramadol", "xanax", "pills", "dietpills", "payday loan*", "replica watch*", "spam farm*", "link farm*", "linkfarm*",
]
# Words that mark such sites unless they stand in one of the harmless phrases.
DOUBTFUL = ["adult*"]
HARMLESS = [
    "adult care", "adult education", "adult health", "adult learn*", "adult literacy", "adult nursing", "adult social", "adulthood",
    "young adult*",
]


@dataclass(frozen=True)
class SiteRule:
    """A verdict for one host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        tail = f"{self.host}{BOUNDARY}{self.path}*"
        return [tail, "*." + tail]


class GlobAutomaton:
    """Matches whole byte strings against many glob patterns at once."""

    def __init__(self, patterns: Sequence[str]):
        literals: list[tuple[int, bool, bool]] = []  # byte (-1: any), first of its pattern, "*" follows
        self.final: list[int] = []  # position of each pattern's last literal; -1: "*", -2: ""
        floating = []
        for pattern in patterns:
            parts = pattern.encode()
            begin, loose = len(literals), False
            for byte in parts:
                if byte == ord("*"):
                    if len(literals) > begin:
                        literals[-1] = (*literals[-1][:2], True)
                    else:
                        loose = True
                    continue
                literals.append((-1 if byte == ord("?") else byte, len(literals) == begin, False))
            if len(literals) == begin:
                self.final.append(-1 if loose else -2)
                continue
            self.final.append(len(literals) - 1)
            if loose:
                floating.append(begin)
        self.words = max(1, -(-len(literals) // 64))
        self.accepts = np.zeros((256, self.words), np.uint64)
        for at, (byte, _, _) in enumerate(literals):
            self.accepts[slice(None) if byte < 0 else byte, at // 64] |= np.uint64(1 << at % 64)
        self.first = self._mask(at for at, x in enumerate(literals) if x[1])
        self.stays = self._mask(at for at, x in enumerate(literals) if x[2])
        self.floating = self._mask(floating)

    def _mask(self, positions) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for at in positions:
            mask[at // 64] |= np.uint64(1 << at % 64)
        return mask

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean array (texts, patterns)."""
        encoded = [t.encode("utf-8", "replace") for t in texts]
        length = np.array([len(b) for b in encoded], np.int64)
        order = np.argsort(-length, kind="stable")  # the texts still running are always the first rows
        start = (np.cumsum(length) - length)[order]
        flat = np.frombuffer(b"".join(encoded), np.uint8)
        state = np.zeros((len(encoded), self.words), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        for step, n in enumerate(running):
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved = (moved & ~self.first) | (self.first if step == 0 else self.floating)
            state[:n] = (moved & self.accepts[flat[start[:n] + step]]) | (now & self.stays)
        found = np.zeros((len(encoded), len(self.final)), bool)
        for p, at in enumerate(self.final):
            if at >= 0:
                found[order, p] = (state[:, at // 64] >> np.uint64(at % 64)) & one != 0
            else:
                found[:, p] = True if at == -1 else length == 0
        return found


def host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty without a ``://`` or a URL."""
    pattern = F.lit(r"://([^/?#]*)([^?#]*)")
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(text, r"://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
            "path": F.coalesce(F.regexp_substr(text, pattern), F.lit("")),
        }
    ).withColumn("path", F.regexp_extract("path", r"://[^/?#]*([^?#]*)", 1))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    unwanted: Sequence[str] = tuple(UNWANTED),
    url: str = "url",
    harmless: Sequence[str] = tuple(HARMLESS),
    doubtful: Sequence[str] = tuple(DOUBTFUL),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest fitting site rule decides and is named in ``rule``. Where none fits,
    ``rule`` is null and the words of host and path decide, in any case: one that fits
    ``unwanted`` blocks the URL, and so does one that fits ``doubtful`` where no phrase of
    ``harmless`` is there. Words are runs of letters and digits; the globs fit whole words.
    A null URL, or one without ``://``, counts as empty and is allowed. Columns of these
    four names in the input are replaced; others stay.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    globs = [(r.name, r.verdict, g) for r in ranked for g in r.globs()]
    for words, verdict in ((unwanted, "block"), (harmless, "allow"), (doubtful, "block")):
        globs += [(None, verdict, f"*{BOUNDARY}* {word} *") for word in words]
    automaton = GlobAutomaton([g for _, _, g in globs])
    names = np.array([n for n, _, _ in globs] + [None], object)
    verdicts = np.array([v for _, v, _ in globs] + ["allow"], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(canonical: pd.Series) -> pd.DataFrame:
        found = automaton.matches(canonical.tolist())
        best = np.where(found.any(axis=1), found.argmax(axis=1), -1)
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    split = host_and_path(pages, url)
    # Host and path come first as they are, for the site rules, then once more as words.
    words = F.regexp_replace(F.lower(F.concat_ws(" ", "host", "path")), r"[^\p{L}\p{N}]+", " ")
    canonical = F.concat("host", F.lit(BOUNDARY), "path", F.lit(f"{BOUNDARY} "), words, F.lit(" "))
    judged = split.withColumn("_judged", judge(canonical))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
