"""Line parsers and the text-file reader."""

from __future__ import annotations

import os

import pytest

from clustra.sources.lines import parse_edge_lines, parse_libsvm_lines, parse_point_lines


def lines_df(spark, lines):
    rows = [("f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def outcome(parsed):
    ok = {r["line_no"]: r for r in parsed.valid.collect()}
    bad = {r["line_no"]: r["reason"] for r in parsed.errors.collect()}
    return ok, bad


def test_point_lines(spark):
    lines = ["1 2 3 4", " 12.345\t", "1.2345e+01 +3.5 .5 7\r", "", "x1 x2 x3 x4", "1  2 3 4",
             "1 2 3 NaN", "1 2 3 1e400", "1,25 2 3 4", "1 2 3", "   \t  "]
    ok, bad = outcome(parse_point_lines(lines_df(spark, lines)))
    assert ok[1]["features"] == [1.0, 2.0, 3.0, 4.0]
    assert ok[3]["features"] == [12.345, 3.5, 0.5, 7.0]
    assert bad == {2: "field_count", 4: "blank", 5: "not_a_number", 6: "field_count", 7: "not_a_number",
                   8: "not_finite", 9: "not_a_number", 10: "field_count", 11: "blank"}


def test_every_field_of_a_point_is_converted_once(spark):
    parsed = parse_point_lines(lines_df(spark, ["1 2 3 4"]))
    for table in (parsed.classified, parsed.valid, parsed.errors):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") == 4 and "lambda" not in plan


def test_edge_lines(spark):
    lines = ["1 2 0.5", "1 2 0.5 # note", "3 4", "n1 2 0.5", "1.0 2 0.5", "1 99999999999999999999 0.5",
             "1 2 NaN", "1 2 -0.1", "1 2 7e-1", "", "-5 +6 0", "1\t2 0.5"]
    ok, bad = outcome(parse_edge_lines(lines_df(spark, lines)))
    assert (ok[1]["src"], ok[1]["dst"], ok[1]["weight"]) == (1, 2, 0.5)
    assert ok[2]["weight"] == 0.5 and ok[9]["weight"] == 0.7
    assert (ok[11]["src"], ok[11]["dst"], ok[11]["weight"]) == (-5, 6, 0.0)
    assert bad == {3: "field_count", 4: "bad_id", 5: "bad_id", 6: "bad_id", 7: "bad_weight",
                   8: "negative_weight", 10: "blank", 12: "field_count"}


def test_libsvm_lines(spark):
    lines = ["1 1:2 3:4.0", "0", "# comment", "", "x 1:2", "1 2:", "1 0:1", "1 3:1 2:1",
             "1 2:1 2:1", "2  1:1   5:2  "]
    ok, bad = outcome(parse_libsvm_lines(lines_df(spark, lines)))
    assert ok[1]["indices"] == [0, 2] and ok[1]["values"] == [2.0, 4.0] and ok[1]["label"] == 1.0
    assert ok[2]["indices"] == [] and ok[10]["indices"] == [0, 4]
    assert bad == {3: "comment", 4: "blank", 5: "bad_label", 6: "bad_pair", 7: "index_zero",
                   8: "index_order", 9: "index_order"}


def test_repeated_lines_count_once(spark):
    rows = [("f", 1, "1 2 3 4"), ("f", 1, "1 2 3 4"), ("f", 2, "bad")]
    parsed = parse_point_lines(spark.createDataFrame(rows, "file string, line_no long, line string"))
    assert parsed.valid.count() == 1 and parsed.errors.count() == 1


def test_folder_readers(spark, scratch):
    from clustra.sources.files import read_edges, read_libsvm, read_points

    exports = {
        "points/a.txt": "1 2 3 4\nx1 x2 x3 x4\n5 6 7 8\r\n",
        "edges/a.txt": "1 2 0.5\n3 4\n",
        "sparse/a.libsvm": "1 1:2 4:1\n# note\n",
    }
    for name, body in exports.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(body)
    points = read_points(spark, os.path.join(scratch, "points"))
    assert sorted(r["line_no"] for r in points.valid.collect()) == [1, 3]
    assert [r["reason"] for r in points.errors.collect()] == ["not_a_number"]
    edges = read_edges(spark, os.path.join(scratch, "edges"))
    assert [(r["src"], r["dst"], r["weight"]) for r in edges.valid.collect()] == [(1, 2, 0.5)]
    sparse = read_libsvm(spark, os.path.join(scratch, "sparse"))
    assert [(r["indices"], r["values"]) for r in sparse.valid.collect()] == [([0, 3], [2.0, 1.0])]
