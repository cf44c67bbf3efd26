"""Versioned key-value cells reduced to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attribute qualifiers of a collaboration feed, in output order.
FEED_QUALIFIERS = (
    "p_feed_type",
    "p_feed_plan_type",
    "p_feed_approve_type",
    "p_approve_flow_type",
    "p_xt_sendfeed_numeric_a",
    "p_xt_sendfeed_numeric_b",
    "p_xt_sendfeed_numeric_c",
)


def latest_cells(
    cells: DataFrame,
    qualifiers=FEED_QUALIFIERS,
    key: str = "row_key",
    qualifier: str = "qualifier",
    version: str = "version",
    value: str = "value",
    with_versions: bool = False,
) -> DataFrame:
    """Newest version of each requested cell, one column per qualifier, one row per key.

    Each column is ``max_by(value, version)`` restricted to its qualifier, so every
    cell takes its own newest version and a missing cell is NULL. One hash
    aggregate with a map-side partial step: a hot key is combined before the
    shuffle instead of being gathered in one task.
    """
    quals = list(qualifiers)
    aggs = [
        F.max_by(F.when(F.col(qualifier) == q, F.col(value)), F.when(F.col(qualifier) == q, F.col(version))).alias(q)
        for q in quals
    ]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
        src = cells
    else:
        src = cells.where(F.col(qualifier).isin(quals))
    return src.groupBy(key).agg(*aggs)
