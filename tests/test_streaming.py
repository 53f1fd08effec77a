"""Streams give the batch answer whatever the batching, and survive a restart."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clustra.functions.tokens import loose_tokens
from clustra.operators import graph
from clustra.operators.inference import TopicTable
from clustra.operators.merge import latest_per_key, read_latest, upsert_batches
from clustra.sources.lines import parse_point_lines
from clustra.streaming import jobs


def _write_parts(spark, rows, schema, folder, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/part={i}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


POINT_SCHEMA = "file string, line_no long, line string"
# Made-up export lines: valid points, bad lines, and copies arriving in later files.
POINT_ROWS = [
    ("a", 1, "1 2 3 4"), ("a", 2, "x1 x2 x3 x4"), ("a", 3, "5 6 7 8"), ("b", 1, ""),
    ("b", 2, "1  2 3 4"), ("a", 1, "1 2 3 4"), ("b", 3, "9 9 9 9"), ("b", 2, "1  2 3 4"),
]


def test_point_validation_survives_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(spark, POINT_ROWS, POINT_SCHEMA, src, [[0, 1, 2], [3, 4]])
    jobs.run_until_caught_up(jobs.validate_points_stream(_stream(spark, src, POINT_SCHEMA), out, ckpt))
    _write_parts(spark, POINT_ROWS, POINT_SCHEMA, f"{src}/late", [[5, 6, 7]])
    jobs.run_until_caught_up(jobs.validate_points_stream(_stream(spark, src, POINT_SCHEMA), out, ckpt))
    batch = parse_point_lines(spark.createDataFrame(POINT_ROWS, POINT_SCHEMA))
    got = sorted(map(tuple, jobs.read_output(spark, out, "points", jobs.POINT_SCHEMA).collect()))
    assert got == sorted(map(tuple, batch.valid.collect()))
    bad = sorted(map(tuple, jobs.read_output(spark, out, "quarantine", jobs.POINT_ERROR_SCHEMA).collect()))
    assert bad == sorted(map(tuple, batch.errors.collect()))


EDGE_SCHEMA = "src long, dst long, weight double, recorded_at long"
EDGE_ROWS = [
    (1, 2, 0.5, 1), (1, 3, 0.25, 2), (2, 3, -1.0, 3), (3, 1, None, 4),
    (1, 2, 0.5, 1), (4, 1, float("nan"), 5), (4, 4, 1.0, 6), (1, 2, 0.75, 7),
]


def test_edge_degrees_do_not_depend_on_batching(spark, scratch):
    want = {r["vertex"]: (r["out_degree"], r["out_edges"]) for r in graph.out_degrees(
        graph.validate_edges(spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)).kept).collect()}
    for n, parts in enumerate([[[0, 1, 2, 3, 4, 5, 6, 7]], [[7, 6], [5, 4, 3], [2, 1, 0]]]):
        src, out, ckpt = f"{scratch}/in{n}", f"{scratch}/out{n}", f"{scratch}/ckpt{n}"
        _write_parts(spark, EDGE_ROWS, EDGE_SCHEMA, src, parts)
        jobs.run_until_caught_up(jobs.edge_degree_stream(_stream(spark, src, EDGE_SCHEMA), out, ckpt))
        got = {r["vertex"]: (r["out_degree"], r["out_edges"]) for r in jobs.edge_degrees(spark, out).collect()}
        assert got.keys() == want.keys()
        for v in want:
            assert math.isclose(got[v][0], want[v][0]) and got[v][1] == want[v][1]


def test_score_stream_appends_each_row_once(spark, scratch):
    schema = "query_id long, features array<double>, asked_at long"
    rows = [(1, [0.0, 0.0], 1), (2, [9.0, 9.0], 2), (1, [0.0, 0.0], 1), (3, None, 3)]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_parts(spark, rows, schema, src, [[0, 1], [2, 3]])
    centers = [[0.0, 0.0], [10.0, 10.0]]
    jobs.run_until_caught_up(jobs.score_queries_stream(_stream(spark, src, schema), centers, out, ckpt))
    jobs.run_until_caught_up(jobs.score_queries_stream(_stream(spark, src, schema), centers, out, ckpt))
    got = sorted(map(repr, spark.read.parquet(out).select("query_id", "cluster").collect()))
    assert got == sorted(map(repr, spark.createDataFrame(
        [(1, 0), (1, 0), (2, 1), (3, None)], "query_id long, cluster int").collect()))


def test_merge_keeps_newest_row_in_any_order(spark, scratch):
    rows = spark.createDataFrame(
        [
            (1, "2026-09-01 00:00:00", [2.0], "a"),
            (1, "2026-09-03 00:00:00", [5.0], "b"),
            (1, "2026-09-03 00:00:00", [4.0], "c"),
            (2, "2026-09-02 00:00:00", None, "d"),
        ],
        "query_id long, asked_at string, features array<double>, client string",
    ).withColumn("asked_at", F.to_timestamp("asked_at")).select("query_id", "asked_at", "features", "client")
    rows = rows.withColumn("day", F.dayofmonth("asked_at"))
    columns = ("day", "query_id", "asked_at", "features")
    results = []
    for n, order in enumerate([[1, 2, 3], [3, 2, 1], [2, 3, 1, 3]]):
        for day in order:
            table = upsert_batches(rows.filter(F.col("day") == day), f"{scratch}/{n}", *columns)
        results.append(sorted(map(repr, table.select("query_id", "client").collect())))
    upsert_batches(rows, f"{scratch}/0", *columns)
    again = read_latest(spark, f"{scratch}/0", *columns).select("query_id", "client").collect()
    assert sorted(map(repr, again)) == results[0]
    assert results[0] == results[1] == results[2]
    assert results[0] == sorted(map(repr, spark.createDataFrame([(1, "c"), (2, "d")], "query_id long, client string").collect()))
    assert latest_per_key(rows, "query_id", "asked_at", "features").count() == 2


def test_topic_stream_survives_restart(spark, scratch):
    docs_schema = "doc_id long, text string"
    # Made-up documents: two of one theme, one of the other, an empty one, and a copy that arrives late.
    rows = [(1, "apple pear apple"), (2, "bolt nail"), (3, ""), (4, "apple pear apple"), (1, "apple pear apple")]
    vocab = spark.createDataFrame([(0, "apple"), (1, "pear"), (2, "bolt"), (3, "nail")], "term_id int, term string")
    counts = [(0, 9.0, 0.5), (1, 5.0, 0.5), (2, 0.5, 6.0), (3, 0.5, 6.0)]
    terms = spark.createDataFrame(counts, "term_id int, t0 double, t1 double")
    table = TopicTable(terms, [15.0, 13.0], 4, 1.5, 1.1)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for parts in ([[0, 1], [2]], [[3, 4]]):
        _write_parts(spark, rows, docs_schema, f"{src}/{len(parts)}", parts)
        stream = _stream(spark, src, docs_schema)
        jobs.run_until_caught_up(jobs.doc_topics_stream(stream, loose_tokens, vocab, ["apple"], table, out, ckpt))
    got = {r["doc_id"]: r["topic_distribution"] for r in jobs.read_output(spark, out, "topic_mix", jobs.MIX_SCHEMA).collect()}
    assert jobs.read_output(spark, out, "topic_mix", jobs.MIX_SCHEMA).count() == 4
    assert got[1] == got[4] and got[3] == [0.0, 0.0]
    assert got[1][0] > 0.5 > got[2][0] and math.isclose(sum(got[1]), 1.0)
