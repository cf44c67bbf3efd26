"""Run counters and health findings from stored outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Generic query feeds expect at least this many sent records per run.
MIN_SENT = 10


def delivery_counts(outcomes: DataFrame, keys=("job", "dt")) -> DataFrame:
    """Sent and failed totals per run."""
    return outcomes.groupBy(*keys).agg(
        F.count_if(F.col("ok")).alias("sent"), F.count_if(~F.col("ok")).alias("failed")
    )


def run_health(
    counts: DataFrame,
    runs: DataFrame,
    keys=("dt", "feed"),
    low_volume_feeds=(),
    min_sent: int = MIN_SENT,
) -> DataFrame:
    """Flag each expected run: ``errors`` when anything failed, ``low_volume`` when a
    feed in ``low_volume_feeds`` sent fewer than ``min_sent``.

    ``runs`` lists every expected run, so a run without records is reported
    (0 sent, 0 failed) instead of silently missing.
    """
    joined = runs.join(counts, list(keys), "left").select(
        *keys,
        F.coalesce(F.col("sent"), F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
    )
    low = F.col(keys[-1]).isin(list(low_volume_feeds)) & (F.col("sent") < min_sent) if low_volume_feeds else F.lit(False)
    flags = F.filter(
        F.array(
            F.when(F.col("failed") > 0, F.lit("errors")),
            F.when(low, F.lit("low_volume")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.withColumn("flags", flags)


def alarm_findings(health: DataFrame) -> DataFrame:
    """One finding per flagged run, for whatever raises alarms downstream."""
    return health.where(F.size("flags") > 0).select("*", F.array_join("flags", ",").alias("finding"))
