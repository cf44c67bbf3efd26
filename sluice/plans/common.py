"""Shared pieces of the feed jobs: table access, run dates, and the delivery run."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.delivery import DEFAULT_BATCH_SIZE, deliver, write_dead_letters
from sluice.operators.health import delivery_counts
from sluice.operators.records import to_records
from sluice.sources.tables import latest_partition, normalize_date, read_table


def table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Table ``name`` below ``root`` (or from the catalog when ``root`` is None)."""
    return read_table(spark, root, name)


def day_or_latest(facts: DataFrame, run_date: str | None) -> str:
    """The given run date, or the newest partition day present."""
    if run_date is not None:
        return normalize_date(run_date)
    return latest_partition(facts)[0]


def hour_or_latest(facts: DataFrame, run_date: str | None, hour: str | None) -> tuple[str, str]:
    """The given (day, hour), or the newest partition that fits what is given."""
    if run_date is not None and hour is not None:
        return normalize_date(run_date), str(hour)
    if run_date is not None:
        day = normalize_date(run_date)
        return latest_partition(facts.where(F.col("dt") == day), with_hour=True)
    if hour is not None:
        return latest_partition(facts.where(F.col("hr") == str(hour)), with_hour=True)
    return latest_partition(facts, with_hour=True)


@dataclass
class FeedRun:
    """What one delivery run produced: stored outcomes and its counters."""

    job: str
    run_date: str | None
    outcomes: DataFrame
    sent: int
    failed: int
    dead_letters: int
    flags: list[str] = field(default_factory=list)

    @property
    def healthy(self) -> bool:
        return not self.flags


def summary(outcomes: DataFrame, job: str, run_date: str | None) -> FeedRun:
    """Counters of stored outcomes; any failure is flagged."""
    counts = delivery_counts(outcomes, keys=()).first()
    sent, failed = int(counts["sent"] or 0), int(counts["failed"] or 0)
    return FeedRun(job, run_date, outcomes, sent, failed, 0, ["errors"] if failed else [])


def deliver_records(
    records: DataFrame,
    transport,
    project: str,
    out_dir: str,
    job: str,
    run_date: str | None,
    writers: int | dict[str, int] | None = None,
    shuffle: bool = True,
    batch_size: int = DEFAULT_BATCH_SIZE,
    min_sent: int | None = None,
    flag_errors: bool = True,
) -> FeedRun:
    """Deliver, store outcomes, write dead letters and compute the run's counters.

    ``out_dir`` must be a fresh folder on storage every executor sees; the
    outcomes go to ``out_dir/outcomes`` and failures to ``out_dir/dead_letters``
    (partitioned by job and run date, absent when nothing failed). A dashed run
    date is stored without its dashes.
    """
    if run_date is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}", run_date):
        run_date = normalize_date(run_date)
    outcomes = deliver(
        records, transport, project, f"{out_dir}/outcomes", job=job, run_date=run_date,
        batch_size=batch_size, writers=writers, shuffle=shuffle,
    )
    counts = delivery_counts(outcomes, keys=()).first()
    sent, failed = int(counts["sent"] or 0), int(counts["failed"] or 0)
    dead = write_dead_letters(outcomes, f"{out_dir}/dead_letters") if failed else 0
    flags = []
    if flag_errors and failed > 0:
        flags.append("errors")
    if min_sent is not None and sent < min_sent:
        flags.append("low_volume")
    return FeedRun(job, run_date, outcomes, sent, failed, dead, flags)


def deliver_flat(
    flat: DataFrame,
    transport,
    project: str,
    out_dir: str,
    job: str,
    run_date: str | None,
    record_type: str = "track",
    **kwargs,
) -> FeedRun:
    """:func:`deliver_records` for a flat typed frame (``event_time`` -> ``$time`` ...)."""
    event_col = "event" if record_type == "track" else None
    records = to_records(flat, record_type=record_type, event_col=event_col)
    return deliver_records(records, transport, project, out_dir, job, run_date, **kwargs)
