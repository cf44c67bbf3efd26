"""Versioned (type-2) tenant dimension: validity filters and distinct pairs.

Filtering happens before any outer join, so a version that is not valid can never
turn a miss into a NULL-padded match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.tables import normalize_date

OPEN_END = "29990101"
ACTIVE_STATUS = 2


def valid_on(day: Column, begin: str = "sk_begin_date", end: str = "sk_end_date") -> Column:
    """Inclusive text comparison ``begin <= day <= end``; NULL never matches."""
    return (F.col(begin) <= day) & (day <= F.col(end))


def dimension_as_of(dim: DataFrame, run_date: str, status_col: str = "run_status") -> DataFrame:
    """Versions valid on ``run_date`` (both bounds inclusive) whose status is active."""
    day = F.lit(normalize_date(run_date))
    return dim.where(valid_on(day) & (F.col(status_col) == ACTIVE_STATUS))


def dimension_current(dim: DataFrame, end: str = "sk_end_date") -> DataFrame:
    """Open-ended versions, whatever their status."""
    return dim.where(F.col(end) == OPEN_END)


def distinct_pairs(df: DataFrame, cols=("enterprise_id", "enterprise_account")) -> DataFrame:
    """Distinct tuples (partial then final hash aggregate)."""
    return df.select(*cols).distinct()


def drop_blank_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor ``''``."""
    return df.where(F.col(col) != "")


def tenant_pairs_as_of(dim: DataFrame, run_date: str) -> DataFrame:
    """Distinct (enterprise_id, enterprise_account) valid and active on ``run_date``.

    A NULL account can never match a join key, so it is left out here.
    """
    return distinct_pairs(dimension_as_of(dim, run_date).where(F.col("enterprise_account").isNotNull()))


def tenant_ranges(dim: DataFrame) -> DataFrame:
    """The ranges of days on which each (enterprise_id, enterprise_account) is valid and active.

    Overlapping versions of a pair are merged, so a day is in one range of a pair at
    most and there are never more ranges than versions. Dates compare as text, like
    the single-day filter.
    """
    pair = ["enterprise_id", "enterprise_account"]
    begin, end = "sk_begin_date", "sk_end_date"
    active = dim.where((F.col("run_status") == ACTIVE_STATUS) & F.col("enterprise_account").isNotNull())
    versions = active.where(F.col(begin) <= F.col(end)).groupBy(*pair, begin).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(*pair).orderBy(begin)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = versions.withColumn("_new", F.coalesce(F.col(begin) > reached, F.lit(True)).cast("int"))
    ranges = starts.withColumn("_range", F.sum("_new").over(in_order))
    return ranges.groupBy(*pair, "_range").agg(F.min(begin).alias(begin), F.max(end).alias(end)).drop("_range")
