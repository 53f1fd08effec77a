"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table with the
columns of ``documents``; the last returns the packed pieces. Run it with
``run(spark, tables_dir)``, or stage by stage to keep the tables between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.llm.line_templates import drop_recurring_lines
from clustra.llm.mixing import apply_mix, document_sizes, plan_mix
from clustra.llm.near_copies import one_of_each_group
from clustra.llm.packing import pack_documents
from clustra.llm.quality import judge_quality, measure_quality
from clustra.session import read_table, work_dir, write_table

# A document is a copy of others if less than this share is its own text, and that is under so many words.
LEAST_OWN_SHARE = 0.2
LEAST_OWN_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the counts and the tokenizer bands of their language."""
    measured = write_table(measure_quality(docs, "_quality"), work_dir(spark, "measured_documents"))
    return judge_quality(measured, "_quality").filter("_quality.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those left with next to nothing go."""
    words = F.regexp_count("text", F.lit(r"\S++"))
    own = (F.col("_lines.share_left") >= LEAST_OWN_SHARE) | (words >= LEAST_OWN_WORDS)
    cleaned = drop_recurring_lines(docs, "_lines").filter(own)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    sized = document_sizes(docs)
    plan = plan_mix(write_table(sized.select("source", "_mix.*"), work_dir(spark, "document_sizes")))
    times = F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies").cast("int")))
    return apply_mix(sized, plan).withColumn("_time", times).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), work_dir(spark, "corpus_pipeline"))
    return docs
