"""Reports over the corpus of documents: tokens, term counts, vocabularies, vectors.

Two token presets exist (see ``clustra.functions.tokens``). The loose preset drops
the 40 most frequent terms and the terms of the ``loose`` stop list from its
vocabulary; the strict preset drops the 20 most frequent terms.

Each public function takes a Spark session and the folder holding the input tables.
Vocabularies are written once per application to the shared checkpoint folder and
read back from there, so later reports never replay the ranking sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.functions.tokens import LOOSE, STRICT, corpus_of, tokenize
from clustra.operators import corpus, vocabulary
from clustra.plans.shared import memoized
from clustra.session import read_table, work_dir, write_table

DROP_TOP = {LOOSE: 40, STRICT: 20}
STOP_LIST = {LOOSE: "loose", STRICT: None}


def documents(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct documents of the corpus (rows loaded twice count once)."""
    return corpus.distinct_documents(read_table(spark, tables_dir, "doc_lines"), columns)


def preset_tokens(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    """(doc_id, file, tokens) for every distinct document under a preset."""
    docs = documents(spark, tables_dir, ["doc_id", "file", "text"])
    return corpus.with_tokens(docs, preset).select("doc_id", "file", "tokens")


def preset_counts(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    """Term counts of a preset, without the terms of its stop list (if any)."""
    counts = vocabulary.term_counts(preset_tokens(spark, tables_dir, preset))
    return without_stop_terms(spark, tables_dir, preset, counts)


def without_stop_terms(spark: SparkSession, tables_dir: str, preset: str, counts: DataFrame) -> DataFrame:
    """Term counts without the terms of the preset's stop list (if any)."""
    stop_list = STOP_LIST[preset]
    if stop_list is not None:
        stops = read_table(spark, tables_dir, "stop_terms").filter(F.col("list") == stop_list)
        counts = vocabulary.remove_terms(counts, stops)
    return counts


@dataclass
class Vocabulary:
    """A vocabulary table, its size, dropped terms and frequent terms."""

    table: DataFrame
    size: int
    dropped: list[str]
    hot: list[str]

    def hot_ids(self) -> list[int]:
        """Ids of the frequent terms that the vocabulary keeps."""
        return [r["term_id"] for r in self.table.filter(F.col("term").isin(self.hot)).select("term_id").collect()]


def preset_vocabulary(spark: SparkSession, tables_dir: str, preset: str) -> Vocabulary:
    """The preset's vocabulary, built and written once per application."""

    def build() -> Vocabulary:
        counts = preset_counts(spark, tables_dir, preset)
        return write_vocabulary(write_table(counts, work_dir(spark, "term_counts", preset)), DROP_TOP[preset])

    return memoized(spark, ("vocabulary", tables_dir, preset), build)


def write_vocabulary(counts: DataFrame, drop_top: int) -> Vocabulary:
    """Build and write the vocabulary of stored term counts."""
    vocab = vocabulary.build_vocabulary(counts, drop_top)
    table = write_table(vocab, work_dir(counts.sparkSession, "vocabulary"))
    dropped = [r["term"] for r in vocabulary.top_terms(counts, drop_top).collect()]
    return Vocabulary(table, table.count(), dropped, vocabulary.frequent_terms(counts))


def stored_vectors(spark: SparkSession, tables_dir: str, preset: str) -> str:
    """Folder with the count vectors of every distinct document, written once per application."""

    def build() -> str:
        vocab = preset_vocabulary(spark, tables_dir, preset)
        tf = vocabulary.doc_term_counts(preset_tokens(spark, tables_dir, preset), vocab.table, vocab.hot)
        path = work_dir(spark, "count_vectors", preset)
        ids = documents(spark, tables_dir, ["doc_id"])  # without the texts, which would be shuffled again
        vocabulary.write_vectors(vocabulary.count_vectors(ids, tf, vocab.size), path)
        return path

    return memoized(spark, ("vectors", tables_dir, preset), build)


# ---- tokens ----------------------------------------------------------------------


def tokenize_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased, space-split tokens of every document, order and repeats kept."""
    docs = documents(spark, tables_dir, ["doc_id", "text"])
    return docs.select("doc_id", tokenize(F.col("text")).alias("tokens"))


def loose_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose-preset tokens of every document (possibly none)."""
    return preset_tokens(spark, tables_dir, LOOSE).select("doc_id", "tokens")


def strict_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-preset tokens of every document (possibly none)."""
    return preset_tokens(spark, tables_dir, STRICT).select("doc_id", "tokens")


# ---- counts and ranks ----------------------------------------------------------------


def term_counts_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every loose-preset term over the corpus."""
    return vocabulary.term_counts(preset_tokens(spark, tables_dir, LOOSE))


def term_counts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every strict-preset term over the corpus."""
    return vocabulary.term_counts(preset_tokens(spark, tables_dir, STRICT))


def remove_stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose term counts without the terms of the ``custom`` stop list."""
    stops = read_table(spark, tables_dir, "stop_terms").filter(F.col("list") == "custom")
    return vocabulary.remove_terms(term_counts_loose(spark, tables_dir), stops)


def rank_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict terms ranked by frequency, ties by code-point order, ranks consecutive."""
    return vocabulary.rank_terms(term_counts_strict(spark, tables_dir)).select("term", "n", "rank")


def top_terms_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent terms each preset removes: 40 loose, 20 strict."""
    parts = []
    for preset in (LOOSE, STRICT):
        top = vocabulary.top_terms(preset_counts(spark, tables_dir, preset), DROP_TOP[preset])
        parts.append(top.select(F.lit(preset).alias("preset"), "rank", "term", "n"))
    return parts[0].unionByName(parts[1])


def vocabulary_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose vocabulary: term_id, term, n."""
    return preset_vocabulary(spark, tables_dir, LOOSE).table


def vocabulary_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict vocabulary: term_id, term, n."""
    return preset_vocabulary(spark, tables_dir, STRICT).table


# ---- documents as vectors ------------------------------------------------------------------


def doc_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counts of strict vocabulary terms per document, one row per non-zero entry."""
    vocab = preset_vocabulary(spark, tables_dir, STRICT)
    return vocabulary.doc_term_counts(preset_tokens(spark, tables_dir, STRICT), vocab.table, vocab.hot)


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One strict count vector per document, empty documents included."""
    return vocabulary.read_counts(spark, stored_vectors(spark, tables_dir, STRICT))


def vocab_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: strict tokens, those kept by the vocabulary and those cut."""
    vocab = preset_vocabulary(spark, tables_dir, STRICT)
    return vocabulary.coverage(preset_tokens(spark, tables_dir, STRICT), vocab.table, vocab.dropped, vocab.hot)


# ---- corpus profiles -----------------------------------------------------------------------


def doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive 0-based document numbers in (file, line_no, doc_id) order."""
    return corpus.number_documents(documents(spark, tables_dir, ["doc_id", "file", "line_no"]))


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus file: documents, empty documents, loose tokens, distinct terms, load range."""
    return corpus.file_profile(documents(spark, tables_dir, ["doc_id", "file", "text", "loaded_at"]), LOOSE)


def corpus_column(df: DataFrame) -> DataFrame:
    """Add ``corpus`` from ``file``."""
    return df.withColumn("corpus", corpus_of(F.col("file")))
