"""Validate and parse text exports that arrive as (file, line_no, line) rows.

Every parser here returns two DataFrames over the same input: the rows that parse,
and a quarantine of the rows that do not, each with the first reason it fails.
Both are computed from one shared projection, so a line is classified exactly once
and lands in exactly one of the two outputs. Rows that repeat a (file, line_no)
are copies of one line and are reduced to one before classification.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustra.functions.numbers import (
    decimal_to_double,
    integer_to_long,
    is_finite,
    trim_controls,
)

LINE_KEY = ["file", "line_no"]


@dataclass
class Parsed:
    """Parsed rows and the quarantine of rejected lines."""

    valid: DataFrame
    errors: DataFrame
    classified: DataFrame | None = None
    valid_cols: list[str] | None = None


def write_parsed(parsed: Parsed, path: str) -> Parsed:
    """Store a parse once — valid rows and quarantine in one pass — and read both back.

    The classified lines are written partitioned by ``ok``; later steps (fits, reports)
    read the stored parse instead of parsing the text again.
    """
    spark = parsed.valid.sparkSession
    parsed.classified.withColumn("ok", F.col("reason").isNull()).write.mode("overwrite").partitionBy(
        "ok"
    ).parquet(path)
    stored = spark.read.parquet(path)
    ok = F.col("ok").cast("boolean")  # partition values are read back as text
    return Parsed(
        valid=stored.filter(ok).select("file", "line_no", *parsed.valid_cols),
        errors=stored.filter(~ok).select("file", "line_no", "line", "reason"),
        classified=stored.drop("ok"),
        valid_cols=parsed.valid_cols,
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no): repeated loads of the same line count once.

    Rows sharing a (file, line_no) are copies of one line, so a plain ``distinct`` gives
    one row per key; it runs as a hash aggregation, combined map-side, with no sort.
    """
    return lines.select("file", "line_no", "line").distinct()


def _classify(lines: DataFrame, reason: Column, extra: dict[str, Column]) -> DataFrame:
    packed = F.struct(reason.alias("reason"), *[c.alias(name) for name, c in extra.items()])
    # The checks are evaluated once per line: filters on a generator's output stay above
    # it, so selecting valid rows or errors does not re-run the parsing in the filter.
    return lines.select("file", "line_no", "line", F.inline(F.array(packed)))


def _split(classified: DataFrame, valid_cols: list[str]) -> Parsed:
    valid = classified.filter(F.col("reason").isNull()).select("file", "line_no", *valid_cols)
    errors = classified.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return Parsed(valid, errors, classified, valid_cols)


def parse_point_lines(lines: DataFrame, dim: int = 4) -> Parsed:
    """Points written as ``dim`` decimal numbers separated by single spaces.

    Reasons, first applicable: ``blank``, ``field_count``, ``not_a_number``,
    ``not_finite``. Valid rows carry ``features array<double>`` in field order.
    """
    # Cutting and converting is done once per line: a generator's output is not computed again where it is used.
    fields = F.inline(F.array(F.struct(F.split(trim_controls("line"), " ").alias("fields"))))
    cut = distinct_lines(lines).select("file", "line_no", "line", fields)
    numbers = [decimal_to_double(F.try_element_at("fields", F.lit(i + 1))).alias(f"x{i}") for i in range(dim)]
    packed = F.struct(F.size("fields").alias("n"), (F.col("fields") == F.array(F.lit(""))).alias("blank"), *numbers)
    converted = cut.select("file", "line_no", "line", F.inline(F.array(packed)))
    values = [F.col(f"x{i}") for i in range(dim)]
    reason = (
        F.when(F.col("blank"), "blank")
        .when(F.col("n") != dim, "field_count")
        .when(reduce(or_, [v.isNull() for v in values]), "not_a_number")
        .when(~reduce(and_, [is_finite(v) for v in values]), "not_finite")
    )
    classified = _classify(converted, reason, {"features": F.array(*values)})
    return _split(classified, ["features"])


def parse_edge_lines(lines: DataFrame) -> Parsed:
    """Directed similarity edges written as ``src dst weight`` (extra fields ignored).

    Reasons, first applicable: ``blank``, ``field_count``, ``bad_id``,
    ``bad_weight``, ``negative_weight``.
    """
    text = trim_controls("line")
    fields = F.split(text, " ")
    src = integer_to_long(F.try_element_at(fields, F.lit(1)))
    dst = integer_to_long(F.try_element_at(fields, F.lit(2)))
    weight = decimal_to_double(F.try_element_at(fields, F.lit(3)))
    reason = (
        F.when(text == "", "blank")
        .when(F.size(fields) < 3, "field_count")
        .when(src.isNull() | dst.isNull(), "bad_id")
        .when(~is_finite(weight), "bad_weight")
        .when(weight < 0, "negative_weight")
    )
    classified = _classify(
        distinct_lines(lines), reason, {"src": src, "dst": dst, "weight": weight}
    )
    return _split(classified, ["src", "dst", "weight"])


_PAIR_PATTERN = r"\A[+-]?[0-9]+:[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_libsvm_lines(lines: DataFrame) -> Parsed:
    """Labelled sparse vectors in libsvm text form: ``label index:value ...``.

    File indices are 1-based and strictly ascending; the parsed ``indices`` are
    0-based. Reasons, first applicable: ``blank``, ``comment``, ``bad_label``,
    ``bad_pair``, ``index_zero``, ``index_order``.
    """
    text = trim_controls("line")
    fields = F.split(text, " +")
    label = decimal_to_double(F.try_element_at(fields, F.lit(1)))
    pairs = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    index_text = F.transform(pairs, lambda p: F.substring_index(p, ":", 1))
    value_text = F.transform(pairs, lambda p: F.substring_index(p, ":", -1))
    indices = F.transform(index_text, lambda i: i.try_cast("int"))
    values = F.transform(value_text, lambda v: v.try_cast("double"))
    pair_ok = F.forall(
        F.arrays_zip(pairs.alias("p"), indices.alias("i"), values.alias("v")),
        lambda z: z["p"].rlike(_PAIR_PATTERN) & z["i"].isNotNull() & is_finite(z["v"]),
    )
    ascending = F.forall(
        F.sequence(F.lit(2), F.greatest(F.size(indices), F.lit(2))),
        lambda k: (F.size(indices) < k) | (F.try_element_at(indices, k) > F.try_element_at(indices, k - 1)),
    )
    reason = (
        F.when(text == "", "blank")
        .when(text.startswith("#"), "comment")
        .when(~is_finite(label), "bad_label")
        .when(~pair_ok, "bad_pair")
        .when(F.exists(indices, lambda i: i < 1), "index_zero")
        .when(~ascending, "index_order")
    )
    classified = _classify(
        distinct_lines(lines),
        reason,
        {
            "label": label,
            "indices": F.transform(indices, lambda i: i - 1),
            "values": values,
        },
    )
    return _split(classified, ["label", "indices", "values"])
