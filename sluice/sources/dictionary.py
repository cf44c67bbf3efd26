"""Code -> name dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_dictionary(df: DataFrame, key: str = "prov", value: str = "value") -> DataFrame:
    """One value per non-NULL key: the greatest non-NULL value (NULL if all are NULL).

    Repeated codes with different names are resolved deterministically, whatever
    the read order. The aggregate combines map-side, so a repeated key costs one
    partial row per task.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(value))
