"""Fitted models shared by the queries of one application.

Several reports use the same fit (the 2-means model of the exported points, the
two-component mixture, the topic models). Each is fitted once per Spark application
and input folder and then reused, instead of being refitted for every report. A table
that is rewritten meanwhile is fitted anew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from clustra.session import folder_state

_FITS: dict[tuple, Any] = {}


def memoized(spark: SparkSession, key: tuple, fit: Callable[[], Any]) -> Any:
    """Return what is stored under ``key``, (name, tables_dir, ...), fitting it on first use."""
    full_key = (spark.sparkContext.applicationId, *key, folder_state(spark, key[1]))
    if full_key not in _FITS:
        _FITS[full_key] = fit()
    return _FITS[full_key]


def forget(spark: SparkSession) -> None:
    """Drop every fit stored for this application."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _FITS if k[0] == app]:
        del _FITS[key]
