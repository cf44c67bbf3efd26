"""Stored warehouse queries with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_query_text(spark: SparkSession, path: str) -> str:
    """Read a query file (local or on the cluster file system) as one string."""
    rows = spark.read.text(path, wholetext=True).collect()
    if not rows:
        raise ValueError(f"query file {path!r} is empty")
    return rows[0][0]


def scan_sql(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    """Run ``query`` with named markers (``dt = :dt``) bound to ``params``.

    Spark binds the values as typed literals, so any number of them is allowed and
    no value is spliced into the text. A marker without a value fails here, before
    anything downstream runs.
    """
    if params:
        return spark.sql(query, args=dict(params))
    return spark.sql(query)
