"""Topic-model jobs and reports: the loose six-topic and strict two-topic LDA models.

Both presets run the same pipeline — tokens, vocabulary, count vectors, EM LDA with
a checkpoint every 5 iterations — with different parameters:

=====================  ==========  ==========
setting                loose       strict
=====================  ==========  ==========
topics                 6           2
terms shown per topic  6           5
document concentration 50/6 + 1    26
topic concentration    1.1         1.1
iterations             50          50
=====================  ==========  ==========

A model is fitted once per application and input folder and shared by all reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustra.functions.tokens import LOOSE, STRICT, loose_tokens
from clustra.operators import em_topics, topics
from clustra.operators.inference import TopicTable, score_documents, topics_bound, write_topics
from clustra.operators.online_topics import learn_in_turn
from clustra.operators.vocabulary import (
    count_vectors, doc_term_counts, read_counts, read_vectors, term_counts, vector_entries, write_vectors,
)
from clustra.plans import text
from clustra.plans.shared import memoized
from clustra.session import read_table, work_dir, write_table
from clustra.sources.lines import parse_libsvm_lines, write_parsed

TOPICS = {LOOSE: 6, STRICT: 2}
SHOWN = {LOOSE: 6, STRICT: 5}
TOPIC_COUNTS = [2, 4, 6, 8, 10]
SEED = 1024
MAX_ITER = 50
CHECKPOINT_EVERY = 5
# A Monday: documents loaded before it train the model that the later weeks are held against.
NEW_DOCS_FROM = datetime(2026, 11, 2, tzinfo=timezone.utc)
# A Monday: documents loaded from then on are learned by no model that is compared on them.
HELD_OUT_FROM = datetime(2026, 11, 23, tzinfo=timezone.utc)
EARLIER = "earlier"


@dataclass
class FittedTopics:
    model: em_topics.EmTopicModel
    topics: TopicTable
    vocab: text.Vocabulary


@dataclass
class CorpusScores:
    """Topic mix of every document, and how well the model fits the whole corpus."""

    mixes: DataFrame
    log_likelihood: float
    tokens: int

    @property
    def log_perplexity(self) -> float:
        """Upper bound on the log perplexity: minus the bound per corpus token."""
        return -self.log_likelihood / self.tokens if self.tokens else float("nan")


def fit_counts(counts: DataFrame, vocab_size: int, k: int, path: str) -> em_topics.EmTopicModel:
    """Fit ``k`` topics on (doc_id, .., indices, values) count vectors; the model's tables are written to ``path``."""
    edges = vector_entries(counts).filter("tf != 0").withColumnRenamed("tf", "n")
    return em_topics.fit(edges, vocab_size, path, k=k, max_iter=MAX_ITER, seed=SEED, checkpoint_interval=CHECKPOINT_EVERY)


def fit_topics(spark: SparkSession, counts: DataFrame, vocab: text.Vocabulary, preset: str) -> FittedTopics:
    """Fit the preset's model on count vectors and write its topic table."""
    model = fit_counts(counts, vocab.size, TOPICS[preset], work_dir(spark, "topic_model", preset))
    return FittedTopics(model, model.topic_table(), vocab)


def fitted(spark: SparkSession, tables_dir: str, preset: str) -> FittedTopics:
    """The preset's LDA model with its topic table and the vocabulary it was fitted on."""

    def build() -> FittedTopics:
        counts = read_counts(spark, text.stored_vectors(spark, tables_dir, preset))
        return fit_topics(spark, counts, text.preset_vocabulary(spark, tables_dir, preset), preset)

    return memoized(spark, ("lda", tables_dir, preset), build)


def corpus_scores(spark: SparkSession, tables_dir: str) -> CorpusScores:
    """The corpus under the loose model: one pass gives both the mixes and the likelihood."""

    def build() -> CorpusScores:
        fit = fitted(spark, tables_dir, LOOSE)
        bow = read_counts(spark, text.stored_vectors(spark, tables_dir, LOOSE))
        scored = score_documents(bow, vector_entries(bow), fit.topics, fit.vocab.hot_ids())
        scored = write_table(scored, work_dir(spark, "topic_mix", LOOSE))
        bound = scored.agg(F.sum("bound")).first()[0] or 0.0
        tokens = fit.vocab.table.agg(F.sum("n")).first()[0]
        return CorpusScores(scored.drop("bound"), bound + topics_bound(fit.topics), int(tokens))

    return memoized(spark, ("scores", tables_dir, LOOSE), build)


def _mixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_scores(spark, tables_dir).mixes


# ---- loose preset ---------------------------------------------------------------------


def lda_loose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loose preset end to end: six topics, each with its six heaviest terms.

    The vocabulary, count vectors and topic mixes are written on first use; the job adds
    a one-row report with the corpus log likelihood and log perplexity, and the topics.
    """
    fit = fitted(spark, tables_dir, LOOSE)
    out_dir = work_dir(spark, "lda_loose_job")
    scores = corpus_scores(spark, tables_dir)
    spark.createDataFrame(
        [(scores.log_likelihood, scores.log_perplexity, scores.tokens)],
        "log_likelihood double, log_perplexity double, tokens bigint",
    ).write.mode("overwrite").parquet(f"{out_dir}/report")
    rows = topics.topic_term_rows(topics.describe_topics(fit.topics, SHOWN[LOOSE]), fit.vocab.table)
    return write_table(rows, f"{out_dir}/topics")


def lda_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variational lower bound on the corpus log likelihood, and the token count."""
    scores = corpus_scores(spark, tables_dir)
    return spark.createDataFrame([(scores.log_likelihood, scores.tokens)], "log_likelihood double, tokens bigint")


def lda_log_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper bound on the log perplexity: minus the log likelihood per token."""
    return spark.createDataFrame([(corpus_scores(spark, tables_dir).log_perplexity,)], "log_perplexity double")


def lda_doc_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mix of every document under the loose model (zeros for empty documents)."""
    return _mixes(spark, tables_dir)


def doc_dominant_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest topic and its share for every document with a vocabulary token."""
    return topics.dominant_topic(_mixes(spark, tables_dir))


def topic_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and dominant topic: documents and their mean share."""
    dominant = topics.dominant_topic(_mixes(spark, tables_dir))
    docs = text.corpus_column(text.documents(spark, tables_dir, ["doc_id", "file"]))
    return (
        dominant.join(docs.select("doc_id", "corpus"), "doc_id")
        .groupBy("corpus", "topic")
        .agg(F.count("*").alias("docs"), F.avg("share").alias("mean_share"))
    )


def topic_top_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents with the largest share of each loose topic."""
    return topics.top_documents(_mixes(spark, tables_dir), TOPICS[LOOSE], 10)


def lda_loose_resumed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the loose preset by the resumable fit, each with its counterpart in MLlib's ordinary fit.

    Writes both fits' weights of all terms. A large overlap means that the two fits agree,
    so that the resumable one can stand in for the other.
    """
    fit = fitted(spark, tables_dir, LOOSE)
    out_dir = work_dir(spark, "lda_loose_resumed_topics")
    k, resumable = TOPICS[LOOSE], fit.model
    vectors = read_vectors(spark, text.stored_vectors(spark, tables_dir, LOOSE))
    model = topics.lda_fit(vectors, k=k, max_iter=MAX_ITER, seed=SEED, checkpoint_interval=CHECKPOINT_EVERY)
    weights = write_table(resumable.weights(), f"{out_dir}/resumable_weights")
    ordinary = write_table(write_topics(spark, model, f"{out_dir}/ordinary").weights(), f"{out_dir}/ordinary_weights")
    nearest = [(i, *found) for i, found in enumerate(topics.nearest_topics(weights, ordinary, k))]
    counterparts = spark.createDataFrame(nearest, "topic int, nearest_topic int, overlap double")
    rows = topics.topic_term_rows(resumable.top_terms(SHOWN[LOOSE]), fit.vocab.table)
    return rows.join(F.broadcast(counterparts), "topic")


@dataclass
class CorpusByWeek:
    """The corpus as it was loaded, and the loose model of its earlier documents.

    ``tokens`` and ``terms`` (all terms seen earlier; those outside the vocabulary without an
    id) are stored by period: ``EARLIER``, or the Monday of a later UTC week. ``vectors`` is
    the folder with the earlier documents' count vectors.
    """

    tokens: DataFrame
    terms: DataFrame
    vectors: str
    fit: FittedTopics

    def known(self) -> DataFrame:
        """(doc_id, term_id, tf, period) of the terms in the vocabulary."""
        return self.terms.filter(F.col("term_id").isNotNull())


def corpus_by_week(spark: SparkSession, tables_dir: str) -> CorpusByWeek:
    """Vocabulary and loose model of the documents loaded before ``NEW_DOCS_FROM``, with all later ones beside them."""

    def build() -> CorpusByWeek:
        out_dir = work_dir(spark, "corpus_by_week")
        week = F.floor((F.unix_seconds("loaded_at") - int(NEW_DOCS_FROM.timestamp())) / (7 * 86400)).cast("int")
        monday = F.date_add(F.lit(NEW_DOCS_FROM.date()), week * 7).cast("string")
        period = F.when(week < 0, EARLIER).otherwise(monday).alias("period")
        docs = text.documents(spark, tables_dir, ["doc_id", "text", "loaded_at"])
        tokens = _write_by_period(docs.select("doc_id", period, loose_tokens("text").alias("tokens")), f"{out_dir}/tokens")
        earlier = tokens.filter(F.col("period") == EARLIER)
        seen = write_table(term_counts(earlier), f"{out_dir}/earlier_terms")
        vocab = text.write_vocabulary(
            write_table(text.without_stop_terms(spark, tables_dir, LOOSE, seen), f"{out_dir}/term_counts"),
            text.DROP_TOP[LOOSE],
        )
        # Terms seen earlier but dropped from the vocabulary keep a null id.
        ids = seen.select("term").join(vocab.table.select("term", "term_id"), "term", "left")
        tf = doc_term_counts(tokens, ids, vocab.hot).join(tokens.select("doc_id", "period"), "doc_id")
        terms = _write_by_period(tf, f"{out_dir}/doc_terms")
        of_earlier = terms.filter((F.col("period") == EARLIER) & F.col("term_id").isNotNull())
        write_vectors(count_vectors(earlier, of_earlier, vocab.size), f"{out_dir}/vectors")
        fit = fit_topics(spark, read_counts(spark, f"{out_dir}/vectors"), vocab, LOOSE)
        return CorpusByWeek(tokens, terms, f"{out_dir}/vectors", fit)

    return memoized(spark, ("corpus_by_week", tables_dir), build)


def _write_by_period(rows: DataFrame, path: str) -> DataFrame:
    """Store rows by period, so that whoever needs one period reads that one alone."""
    rows.write.partitionBy("period").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lda_new_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the earlier documents fits those loaded later, week by week.

    Vocabulary and loose model come from documents loaded before ``NEW_DOCS_FROM``. One row
    for these and one per later UTC week; a growing share of unseen tokens, or a growing
    perplexity, calls for a refit. The perplexity is of the documents alone, without the
    topics' own part of the bound, so periods of different size compare. Writes the topic mix
    of every document with its period and its own part of the bound.
    """
    corpus = corpus_by_week(spark, tables_dir)
    scored = score_documents(corpus.tokens, corpus.known(), corpus.fit.topics, corpus.fit.vocab.hot_ids())
    per_doc = corpus.terms.groupBy("doc_id").agg(
        F.sum("tf").alias("seen"), F.sum(F.when(F.col("term_id").isNotNull(), F.col("tf"))).alias("known")
    )
    sizes = corpus.tokens.select("doc_id", "period", F.size("tokens").alias("tokens")).join(per_doc, "doc_id", "left")
    mixes = write_table(sizes.join(scored, "doc_id"), f"{work_dir(spark, 'lda_new_docs_job')}/topic_mix")

    n_known = F.coalesce(F.sum("known"), F.lit(0.0))
    return mixes.groupBy("period").agg(
        F.count("*").alias("documents"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        n_known.cast("bigint").alias("known"),
        (F.sum("tokens") - F.coalesce(F.sum("seen"), F.lit(0.0))).cast("bigint").alias("unseen"),
        F.when(n_known > 0, -F.sum("bound") / n_known).alias("log_perplexity"),
    )


def lda_topic_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well models with 2 to 10 topics fit documents they have not seen, and how coherent their topics are.

    Fitted on the earlier documents, measured on all later ones. One of the models is the
    loose model that other reports use as well. Writes every fit's topics with their top terms
    and weights.
    """
    out_dir = work_dir(spark, "lda_topic_count_job")
    corpus = corpus_by_week(spark, tables_dir)
    is_earlier, hot = F.col("period") == EARLIER, corpus.fit.vocab.hot_ids()
    earlier, later = corpus.known().filter(is_earlier), corpus.known().filter(~is_earlier)
    counts = read_counts(spark, corpus.vectors)
    tokens = later.agg(F.sum("tf")).first()[0]
    rows = []
    for k in TOPIC_COUNTS:
        table = corpus.fit.topics
        if k != TOPICS[LOOSE]:
            table = fit_counts(counts, corpus.fit.vocab.size, k, f"{out_dir}/models/topics={k}").topic_table()
        described = write_table(topics.describe_topics(table, SHOWN[LOOSE]), f"{out_dir}/top_terms/topics={k}")
        bound = score_documents(corpus.tokens.filter(~is_earlier), later, table, hot).agg(F.sum("bound")).first()[0]
        rows.append((k, -bound / tokens if tokens else None, topics.coherence(described, earlier)))
    return spark.createDataFrame(rows, "topics int, log_perplexity double, coherence double")


def lda_weekly_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the loose model keeps up when it learns each week's documents, against a full refit.

    The model of the earlier documents learns the weeks before ``HELD_OUT_FROM`` one by one,
    each from its own documents alone; 'refit' is fitted anew on all of them together. Every
    model is then measured on the documents loaded since, which none has seen.
    """
    out_dir = work_dir(spark, "lda_weekly_update_job")
    corpus = corpus_by_week(spark, tables_dir)
    start, hot = corpus.fit.topics, corpus.fit.vocab.hot_ids()
    later = F.col("period") >= HELD_OUT_FROM.date().isoformat()
    held_out = (F.col("period") != EARLIER) & later
    sizes = dict(corpus.tokens.filter(~held_out).groupBy("period").count().collect())
    weeks = sorted(week for week in sizes if week != EARLIER)
    known = corpus.known()
    batches = [(week, known.filter(F.col("period") == week).drop("period")) for week in weeks]

    learned = sizes.get(EARLIER, 0)
    models = [("start", learned, start)]
    for week, topics_then in learn_in_turn(start, batches, hot, f"{out_dir}/models"):
        learned += sizes[week]
        models.append((week, learned, topics_then))
    seen = corpus.tokens.filter(~held_out)
    write_vectors(count_vectors(seen, known.filter(~held_out), corpus.fit.vocab.size), f"{out_dir}/vectors")
    refit = fit_topics(spark, read_counts(spark, f"{out_dir}/vectors"), corpus.fit.vocab, LOOSE)
    models.append(("refit", learned, refit.topics))

    docs, terms = corpus.tokens.filter(held_out), known.filter(held_out)
    tokens = int(terms.agg(F.sum("tf")).first()[0] or 0)
    rows = []
    for name, documents, model in models:
        bound = score_documents(docs, terms, model, hot).agg(F.sum("bound")).first()[0]
        rows.append((name, documents, tokens, -bound / tokens if tokens else None))
    return spark.createDataFrame(rows, "model string, learned bigint, known bigint, log_perplexity double")


# ---- strict preset --------------------------------------------------------------------------


def lda_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict preset end to end: two topics, each with its five heaviest terms.

    Writes the vocabulary, count vectors and a report with the training log
    likelihood and the log prior of the fitted parameters.
    """
    fit = fitted(spark, tables_dir, STRICT)
    out_dir = work_dir(spark, "lda_strict_job")
    spark.createDataFrame(
        [(float(fit.model.log_likelihood), float(fit.model.log_prior()))],
        "training_log_likelihood double, log_prior double",
    ).write.mode("overwrite").parquet(f"{out_dir}/report")
    rows = topics.topic_term_rows(topics.describe_topics(fit.topics, SHOWN[STRICT]), fit.vocab.table)
    return write_table(rows, f"{out_dir}/topics")


def lda_training_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of the strict training tokens under the fitted parameters."""
    fit = fitted(spark, tables_dir, STRICT)
    return spark.createDataFrame(
        [(float(fit.model.log_likelihood),)], "training_log_likelihood double"
    )


def lda_log_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of the fitted strict parameters under their Dirichlet priors."""
    fit = fitted(spark, tables_dir, STRICT)
    return spark.createDataFrame([(float(fit.model.log_prior()),)], "log_prior double")


def lda_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five term ids and weights per strict topic."""
    return topics.describe_topics(fitted(spark, tables_dir, STRICT).topics, SHOWN[STRICT])


# ---- libsvm input -------------------------------------------------------------------------------


def libsvm_lda_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-topic LDA on libsvm count vectors; six heaviest term indices per topic.

    Vectors are the valid libsvm lines; their length is the largest valid index plus
    one. Invalid lines go to a quarantine table.
    """
    out_dir = work_dir(spark, "libsvm_lda_job")
    parsed = write_parsed(parse_libsvm_lines(read_table(spark, tables_dir, "sparse_lines")), f"{out_dir}/lines")
    valid = parsed.valid
    size = valid.agg(F.max(F.array_max("indices"))).first()[0]
    size = int(size) + 1 if size is not None else 1
    write_vectors(valid.withColumn("size", F.lit(size)), f"{out_dir}/vectors")
    counts = read_counts(spark, f"{out_dir}/vectors").withColumn("doc_id", F.monotonically_increasing_id())
    described = topics.describe_topics(fit_counts(counts, size, 6, f"{out_dir}/model").topic_table(), 6)
    return described.select(
        "topic",
        F.posexplode(F.arrays_zip(F.col("term_ids").alias("i"), F.col("weights").alias("w"))),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.i").alias("term_index"),
        F.col("col.w").alias("weight"),
    )


def read_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid libsvm lines as (file, line_no, label, indices, values), indices 0-based; the others go to a quarantine."""
    lines = parse_libsvm_lines(read_table(spark, tables_dir, "sparse_lines"))
    return write_parsed(lines, work_dir(spark, "sparse_vectors")).valid


def libsvm_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """libsvm lines that do not parse, with the first reason each fails."""
    return parse_libsvm_lines(read_table(spark, tables_dir, "sparse_lines")).errors


def lda_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict two-topic EM fit that is stopped part way, then resumed to the end.

    The fit keeps its state in the shared checkpoint folder; after the stop, the
    resumed run starts from the latest checkpoint (every 5 iterations) and finishes
    the 50 iterations. Returns the five heaviest terms per topic, with the iteration
    the run resumed from.
    """
    vocab = text.preset_vocabulary(spark, tables_dir, STRICT)
    tokens = text.preset_tokens(spark, tables_dir, STRICT)
    edges = doc_term_counts(tokens, vocab.table, vocab.hot).withColumnRenamed("tf", "n")
    state_dir = work_dir(spark, "lda_resume")
    try:
        em_topics.fit(
            edges, vocab.size, state_dir, k=TOPICS[STRICT], max_iter=MAX_ITER, seed=SEED,
            checkpoint_interval=CHECKPOINT_EVERY, stop_after=MAX_ITER // 2 - 2,
        )
    except em_topics.Interrupted:
        pass
    model = em_topics.resume(spark, state_dir)
    rows = topics.topic_term_rows(model.top_terms(SHOWN[STRICT]), vocab.table)
    return rows.withColumn("resumed_from", F.lit(model.resumed_from).cast("int")).withColumn(
        "iterations", F.lit(model.iterations).cast("int")
    )
