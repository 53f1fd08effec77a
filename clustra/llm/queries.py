"""Reports over the documents, pages and embeddings tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.llm import (
    language_id, line_templates, main_text, mixing, packing, quality, repeated_text, token_counts, url_rules, vector_search,
)
from clustra.llm.near_copies import near_copy_groups
from clustra.session import read_table, work_dir, write_table

SITE_RULES = [
    url_rules.SiteRule("net", "/", "block"),
    url_rules.SiteRule("example.net", "/en/", "allow"),
    url_rules.SiteRule("example.com", "/de/", "block"),
    url_rules.SiteRule("org", "/fr/", "allow"),
]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    return vector_search.top_inner_products(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counted = token_counts.with_token_counts(read_table(spark, tables_dir, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, its source's words and target, and the words that the mix takes."""
    sized = mixing.document_sizes(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "_mix")
    sized = write_table(sized, work_dir(spark, "document_sizes"))
    plan = mixing.plan_mix(sized.select("source", "_mix.*"))
    return mixing.apply_mix(sized, plan).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken", "source", "_mix.copies"
    )


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, tokenizer fit and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = write_table(quality.measure_quality(docs).drop("text"), work_dir(spark, "quality"))
    return quality.judge_quality(measured).select("doc_id", "quality.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by hash of the id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit_languages(docs, ~held_out)
    return language_id.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many of them other text repeats, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.drop_repeated_text(docs).select(
        "doc_id", "repeated.n_bytes", "repeated.n_removed", "repeated.n_spans",
        F.sha2("repeated.kept", 256).alias("kept_sha256"),
    )
