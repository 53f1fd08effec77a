"""Readers for folders of text exports: points, similarity edges, libsvm vectors.

Each reads every file under a folder with exact line numbers and parses the lines,
returning the parsed rows together with a quarantine of the lines that fail.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clustra.sources.lines import Parsed, parse_edge_lines, parse_libsvm_lines, parse_point_lines
from clustra.sources.text_files import read_text_lines


def read_points(spark: SparkSession, folder: str, dim: int = 4) -> Parsed:
    """Points written as ``dim`` decimals per line, separated by single spaces."""
    return parse_point_lines(read_text_lines(spark, folder), dim=dim)


def read_edges(spark: SparkSession, folder: str) -> Parsed:
    """Similarity edges written as ``src dst weight`` per line."""
    return parse_edge_lines(read_text_lines(spark, folder))


def read_libsvm(spark: SparkSession, folder: str) -> Parsed:
    """Labelled sparse vectors in libsvm form, with 0-based indices."""
    return parse_libsvm_lines(read_text_lines(spark, folder))
