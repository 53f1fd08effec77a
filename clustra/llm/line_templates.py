"""Removal of lines and sentences that recur across documents, by templates as for log lines.

Lines are cut at sentence ends, so that a passage is found wherever it stands in a longer
line. The pieces are sorted into a tree of fixed depth: by number of tokens, then by
their leading tokens, then by the rest. Variable fields are generalised: every number
counts as the same one, and a longer piece may also differ in one of four parts. Pieces
that share a leaf are instances of one template. A template found in several documents
is kept in the first of them and dropped from the others. A line too short to tell by
itself must be found in more documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustra.operators.skew import split_join
from clustra.session import work_dir, write_table

LEADING = 3
PARTS = 4
# End of a sentence, with the space after it (not "3." or "e.g."). Rare marks have a pattern of
# their own: a set of characters that are not all Latin is slow to ask about.
SENTENCE_END = r"""[.!?](?<=[^\s.]{2}[.!?])["'”’)]? """
ELLIPSIS_END = r"""…(?<=[^\s.]{2}…)["'”’)]? """
WIDE_ENDS = "。！？"
# Characters of scripts that put no spaces between words: each is a token.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
# A quick first question: nearly all texts without such characters have none from here on.
FIRST_UNSPACED = "[\u0e00-\U0003ffff]"
# Stand for a dropped piece and for a cut while a text is worked on; never characters, by Unicode's rules.
GONE, CUT = "\uffff", "\ufffe"
# Leaves with at least this share of the recurring pieces are joined apart from the others.
HOT_SHARE = 0.001


def _with_leaves(lines: DataFrame, may_go: Column, least_to_generalise: int) -> DataFrame:
    """Add ``leaf``, one row for each of the tree's leaves that a piece's ``tokens`` belong to; none unless it may go."""
    n = F.size("tokens")
    size = F.ceil((n - LEADING) / PARTS).cast("int")
    parts = [f"part{i}" for i in range(PARTS)]
    hashed = lines.withColumns(
        {"head": F.xxhash64(n, F.slice("tokens", 1, LEADING))}
        | {name: F.xxhash64(F.slice("tokens", F.lit(LEADING + 1) + i * size, size)) for i, name in enumerate(parts)}
    )
    open_ones = [F.xxhash64(F.lit(i), "head", *parts[:i], *parts[i + 1 :]) for i in range(PARTS)]
    leaves = F.when(n < least_to_generalise, F.array(F.xxhash64("head", *parts))).otherwise(F.array(*open_ones))
    # As a condition and not as a filter, which Spark would ask first and cut every piece into words for once more.
    return hashed.withColumn("leaf", F.explode(F.when(may_go, leaves).otherwise(F.array().cast("array<bigint>")))).drop("head", *parts)


def _with_cuts(text: Column) -> Column:
    """The text behind a line feed, with ``CUT`` before every other line feed and after every sentence."""
    cut = F.regexp_replace(text, SENTENCE_END, "$0" + CUT)
    cut = F.when(text.contains("…"), F.regexp_replace(cut, ELLIPSIS_END, "$0" + CUT)).otherwise(cut)
    for end in WIDE_ENDS:
        cut = F.replace(cut, F.lit(end), F.lit(end + CUT))
    lines = F.replace(cut, F.lit("\n"), F.lit(CUT + "\n"))
    return F.concat(F.lit("\n"), F.replace(lines, F.lit(CUT + CUT), F.lit(CUT)))


def _without(text: Column, dropped: Column) -> Column:
    """The text without the pieces at the ascending positions ``dropped``, behind a line feed; ``GONE`` marks each gap in a line."""
    # One flag for each piece up to the last dropped one, so that no piece has to search the positions.
    gaps = F.transform(dropped, lambda p, i: p - F.when(i == 0, -1).otherwise(F.get(dropped, i - 1)) - 1)
    flags = F.flatten(F.transform(gaps, lambda n: F.concat(F.array_repeat(F.lit(False), n), F.array(F.lit(True)))))
    mark = lambda piece: F.when(piece.startswith("\n"), "\n" + GONE).otherwise(GONE)
    pieces = F.split(_with_cuts(text), CUT)
    return F.array_join(F.zip_with(pieces, flags, lambda piece, gone: F.when(gone, mark(piece)).otherwise(piece)), "")


def drop_recurring_lines(
    docs: DataFrame,
    into: str = "lines",
    min_tokens: int = 5,
    least_to_generalise: int = 16,
    min_chars: int = 40,
    min_chars_unspaced: int = 15,
    least_docs_if_short: int = 5,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Every row of ``docs`` with recurring lines and sentences taken out of its text.

    Adds the struct column ``into``: ``n_lines``, ``n_dropped`` (lines that went, in whole or
    in part) and ``share_left``, the characters left as a share of all (1 for an empty text). The document with the
    smallest doc_id keeps a template's text (a null id comes first, then the text's hash
    decides). Whole lines of fewer than ``min_tokens`` words and ``min_chars`` characters
    (``min_chars_unspaced`` in scripts without spaces) go only if at least ``least_docs_if_short`` documents have them; sentences that short
    inside a longer line go only after a sentence that they follow elsewhere too; lines without letters (brackets, rules) and what
    repeats only within one document. Rows equal in doc_id and text count as one document.
    A null text stays null. A column already called ``into`` is replaced.
    """
    base = work_dir(docs.sparkSession, "line_templates")
    # A short sentence inside a line counts as one word before the sentence that it follows: it
    # goes only where another document has the same two.
    # Fields of a document are plain numbers from here on, which Spark groups without sorting.
    whole_line = lambda piece, after: piece.startswith("\n") & F.coalesce(after.startswith("\n"), F.lit(True))
    plain = F.split(F.regexp_replace(_with_cuts(F.col(text)), "[0-9]+", "0"), CUT)
    unspaced = F.when(F.col(text).rlike(FIRST_UNSPACED), F.col(text).rlike(UNSPACED)).otherwise(False)
    pieces = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("hash"), plain.alias("all"), unspaced.alias("unspaced"))
    following = F.slice("all", F.lit(2), F.size("all"))
    both = F.zip_with("all", following, lambda p, q: F.struct(F.btrim(p, F.lit(" \n")).alias("plain"), whole_line(p, q).alias("whole")))
    in_place = F.transform(both, lambda piece, i: F.when(
        (F.length(piece.plain) < min_chars) & (F.size(F.split(piece.plain, " ")) < min_tokens) & ~F.get("all", i).startswith("\n"),
        F.struct(F.concat(F.replace(piece.plain, F.lit(" "), F.lit("_")), F.lit(" "), F.btrim(F.get("all", i - 1), F.lit(" \n"))).alias("plain"), piece.whole.alias("whole")),
    ).otherwise(piece))
    lines = pieces.select("doc", "hash", "unspaced", F.posexplode(in_place)).select("doc", "hash", "unspaced", "pos", "col.*")
    words = F.split("plain", " ")
    apart = F.split(F.rtrim(F.regexp_replace("plain", f"({UNSPACED}) ?", "$1 ")), " ")
    cut = lines.withColumn("words", F.size(words)).withColumn("tokens", F.when(F.col("unspaced"), apart).otherwise(words))
    enough = F.when(F.size("tokens") > F.col("words"), min_chars_unspaced).otherwise(min_chars)
    cut = cut.withColumn("short", (F.col("words") < min_tokens) & (F.length("plain") < enough))
    may_go = ~F.col("short") | (F.col("whole") & F.col("plain").rlike(r"\p{L}"))
    leaves = _with_leaves(cut, may_go, least_to_generalise)
    found = write_table(leaves.select("doc", "hash", "pos", "leaf", "short"), f"{base}/leaves")

    own = F.xxhash64("doc", "hash")
    counts = F.count("*").alias("n"), F.min(own).alias("least"), F.max(own).alias("most")
    long_ones = found.filter("not short").groupBy("leaf").agg(*counts).filter("least < most").select("leaf", "n")
    short_ones = found.filter("short").select("leaf", "doc", "hash").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
    recurring = long_ones.unionByName(short_ones.filter(F.col("n") >= least_docs_if_short))
    recurring = write_table(recurring, f"{base}/recurring")
    bar = HOT_SHARE * (recurring.agg(F.sum("n")).first()[0] or 0)
    hot = [r.leaf for r in recurring.filter(F.col("n") > max(bar, 1_000)).select("leaf").collect()]  # at most 1 / HOT_SHARE
    again = write_table(split_join(found.drop("short"), recurring.select("leaf"), "leaf", hot), f"{base}/again")
    first = again.groupBy("leaf").agg(F.min(F.struct("doc", "hash")).alias("first"))
    later = split_join(again, first, "leaf", hot).filter(F.struct("doc", "hash") > F.col("first"))
    dropped = later.groupBy("doc", "hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))

    # A document's own columns stay in one, where no other name can clash with theirs.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    row, whole = F.col("row"), F.col("row")[text]
    joined = rows.join(dropped, row[doc_id].eqNullSafe(F.col("doc")) & (F.xxhash64(whole) == F.col("hash")), "left")
    joined = joined.select("row", F.when(F.col("dropped").isNotNull(), _without(whole, F.col("dropped"))).alias("marked"))
    lines_left = F.regexp_replace("marked", f"\n{GONE}+(?=\n|\\z)", "")
    ends = F.regexp_replace(F.regexp_replace(lines_left, f"{GONE}+(?=\n|\\z)", CUT), f" +{CUT}", CUT)
    left = F.substr(F.replace(F.replace(ends, F.lit(CUT), F.lit("")), F.lit(GONE), F.lit("")), F.lit(2))
    joined = joined.select("row", "marked", F.when(F.col("marked").isNull(), whole).otherwise(left).alias("left"))
    summary = F.struct(
        F.coalesce(F.size(F.split(whole, "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(F.filter(F.split("marked", "\n"), lambda line: line.contains(GONE))), F.lit(0)).alias("n_dropped"),
        F.coalesce(F.try_divide(F.length("left"), F.length(whole)), F.lit(1.0)).alias("share_left"),
    )
    kept = [(F.col("left") if c == text else row[c]).alias(c) for c in docs.columns if c != into]
    return joined.select(*kept, summary.alias(into))
