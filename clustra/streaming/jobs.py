"""Structured Streaming jobs over arriving rows.

Every job here survives a stop at any point and a restart from its checkpoint:

* stateless scoring appends through Spark's file sink, whose commit log makes each
  micro-batch land exactly once;
* jobs with two outputs, or whose per-batch work reuses batch operators, write in
  ``foreachBatch`` to a folder named by the batch id, overwriting it — a batch that
  is replayed after a failure rewrites the same rows instead of adding them again;
* repeats across batches are removed with ``dropDuplicates`` on the row's key, whose
  state is checkpointed with the query;
* counts are kept as per-batch partial sums and added up when read, so arrival order,
  batching and late rows never change the final numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clustra.functions.tokens import strict_tokens
from clustra.operators import centroids, graph, vocabulary
from clustra.operators.inference import TopicTable, score_documents
from clustra.sources.lines import parse_point_lines


# Keys seen are remembered for ever, so their state must not have to fit into memory.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ON_DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def utc_hour(ts: F.Column) -> F.Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _batch_writer(outputs: Callable[[DataFrame], dict[str, DataFrame]], out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)  # the source and the stream's state are read once for all outputs
        try:
            for name, df in outputs(batch).items():
                df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All batches written so far for one output of a ``foreachBatch`` job."""
    path = f"{out_dir}/{name}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")


def _start(
    stream: DataFrame, writer, checkpoint: str, available_now: bool, name: str
) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    # The query copies the session's settings when it starts; the session keeps its own.
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE_SETTING)
    conf.set(STATE_STORE_SETTING, ON_DISK_STATE_STORE)
    try:
        return w.start()
    finally:
        conf.set(STATE_STORE_SETTING, before)


# ---- scoring ------------------------------------------------------------------------


def score_queries_stream(
    queries: DataFrame,
    centers: Sequence[Sequence[float]],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving query points against fixed centers; append to a Parquet table.

    Every row is scored, repeats included; unscorable features give null results.
    """
    scored = centroids.score_points(queries, centers).select("query_id", "asked_at", "cluster", "distance")
    writer = (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("score_queries")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- validation ---------------------------------------------------------------------------


POINT_SCHEMA = "file string, line_no bigint, features array<double>"
POINT_ERROR_SCHEMA = "file string, line_no bigint, line string, reason string"


def validate_points_stream(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving point lines into ``points`` and ``quarantine`` outputs.

    A (file, line_no) seen before, in this or an earlier batch, is dropped.
    """
    unique = lines.select("file", "line_no", "line").dropDuplicates(["file", "line_no"])

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_point_lines(batch)
        return {"points": parsed.valid, "quarantine": parsed.errors}

    return _start(unique, _batch_writer(outputs, out_dir), checkpoint, available_now, "validate_points")


# ---- counting -----------------------------------------------------------------------------


HOURLY_SCHEMA = "hour_start timestamp, term string, n bigint"


def hourly_term_counts_stream(
    docs: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-batch strict term counts by hour of loading; a doc_id is counted once."""
    unique = docs.select("doc_id", "text", "loaded_at").dropDuplicates(["doc_id"])

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        counts = (
            batch.select(
                utc_hour(F.col("loaded_at")).alias("hour_start"),
                F.explode(strict_tokens(F.col("text"))).alias("term"),
            )
            .groupBy("hour_start", "term")
            .agg(F.count("*").alias("n"))
        )
        return {"partial_counts": counts}

    return _start(unique, _batch_writer(outputs, out_dir), checkpoint, available_now, "hourly_term_counts")


def hourly_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly counts: partial counts of all batches added up."""
    partials = read_output(spark, out_dir, "partial_counts", HOURLY_SCHEMA)
    return partials.groupBy("hour_start", "term").agg(F.sum("n").cast("bigint").alias("n"))


DEGREE_SCHEMA = "vertex bigint, out_degree double, out_edges bigint"
REJECTED_SCHEMA = "src bigint, dst bigint, weight double, recorded_at timestamp, problem string"


def edge_degree_stream(
    edges: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-batch weighted out-degree contributions; rejected rows to a quarantine.

    A row repeating an earlier row in full is counted once.
    """
    unique = edges.select("src", "dst", "weight", "recorded_at").dropDuplicates()

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        checked = graph.validate_edges(batch)
        return {
            "partial_degrees": graph.out_degrees(checked.kept),
            "quarantine": checked.rejected.select("src", "dst", "weight", "recorded_at", "problem"),
        }

    return _start(unique, _batch_writer(outputs, out_dir), checkpoint, available_now, "edge_degree")


def edge_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current weighted out-degrees: partial sums of all batches added up."""
    partials = read_output(spark, out_dir, "partial_degrees", DEGREE_SCHEMA)
    return partials.groupBy("vertex").agg(
        F.sum("out_degree").alias("out_degree"), F.sum("out_edges").cast("bigint").alias("out_edges")
    )


# ---- topic inference ---------------------------------------------------------------------------


MIX_SCHEMA = "doc_id bigint, topic_distribution array<double>"


def doc_topics_stream(
    docs: DataFrame,
    tokenize: Callable,
    vocab: DataFrame,
    hot: list[str],
    topics: TopicTable,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Topic mixes of arriving documents under a fixed vocabulary and topic table.

    ``tokenize`` maps the text column to the token array used by the vocabulary, ``hot``
    lists its very frequent terms. A doc_id seen before is ignored.
    """
    hot_ids = [r["term_id"] for r in vocab.filter(F.col("term").isin(hot)).select("term_id").collect()]
    unique = docs.select("doc_id", "text").dropDuplicates(["doc_id"])

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        tokens = batch.select("doc_id", tokenize(F.col("text")).alias("tokens"))
        tf = vocabulary.doc_term_counts(tokens, vocab, hot)
        return {"topic_mix": score_documents(batch, tf, topics, hot_ids).drop("bound")}

    return _start(unique, _batch_writer(outputs, out_dir), checkpoint, available_now, "doc_topics")
