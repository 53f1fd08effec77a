"""Topics that learn batch by batch: planted themes, a stopped run, and the weekly job's laws."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from clustra.operators.inference import TopicTable
from clustra.plans import topics as plans


def _documents(spark, first, n, rng):
    """Counts of documents about terms 0 to 4 or about terms 5 to 9."""
    rows = [(first + d, t + 5 * (d % 2), float(rng.randint(1, 6))) for d in range(n) for t in rng.sample(range(5), 4)]
    return spark.createDataFrame(rows, "doc_id long, term_id int, tf double")


def _vague_model(spark):
    """Two topics that hardly differ yet."""
    rows = [(t, 1.0 + 0.2 * (t < 5), 1.2 - 0.2 * (t < 5)) for t in range(10)]
    terms = spark.createDataFrame(rows, "term_id int, t0 double, t1 double")
    return TopicTable(terms, list(terms.agg(F.sum("t0"), F.sum("t1")).first()), 10, 0.5, 1.1)


def test_weekly_updates_keep_up_with_a_refit(spark, tiny):
    rows = {r.model: r for r in plans.lda_weekly_update_job(spark, tiny).collect()}
    weeks = sorted(set(rows) - {"start", "refit"})
    assert set(weeks) <= {"2026-11-02", "2026-11-09", "2026-11-16"} and weeks
    assert len({r.known for r in rows.values()}) == 1
    counts = [rows[m].learned for m in ("start", *weeks)]
    assert counts == sorted(counts) and counts[-1] == rows["refit"].learned
    assert rows[weeks[-1]].log_perplexity <= 1.1 * rows["refit"].log_perplexity


def test_each_number_of_topics_is_fitted_once(spark, scratch, monkeypatch):
    # Invented documents of random words, half of them loaded before the week that parts them.
    rng, words = random.Random(3), [f"word{i}" for i in range(90)]
    rows = [(d, "corpus/made/up.txt", d, " ".join(rng.choices(words, k=40)), 2 + d % 2 * 4) for d in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, file string, line_no long, text string, day int")
    loaded = F.make_timestamp(F.lit(2026), (F.lit(10) + F.floor(F.col("day") / 6)).cast("int"), "day", F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    docs.withColumn("loaded_at", loaded).drop("day").write.parquet(f"{scratch}/doc_lines.parquet")
    spark.createDataFrame([("loose", "word1")], "list string, term string").write.parquet(f"{scratch}/stop_terms.parquet")
    fitted, fit = [], plans.em_topics.fit
    monkeypatch.setattr(plans, "MAX_ITER", 2)
    monkeypatch.setattr(plans.em_topics, "fit", lambda *args, k, **more: fitted.append(k) or fit(*args, k=k, **more))
    rows = plans.lda_topic_count_job(spark, scratch).collect()
    assert sorted(fitted) == [r.topics for r in rows] == [2, 4, 6, 8, 10]
    assert all(r.log_perplexity > 0 for r in rows)
