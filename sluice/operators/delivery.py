"""Validation, encoding and delivery of records, with stored outcomes.

Delivery is a side effect, so the sending plan is evaluated exactly once: its
outcomes (one row per record) are written to storage and everything after --
counts, dead letters, health -- reads the stored table. A retried task may
resend its records (at-least-once); a batch counts as sent only after the
transport accepted it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.encoding import encode_properties
from sluice.functions.validation import MAX_TEXT_LENGTH, RESERVED_NAMES, rejection_reason, truncate_properties

DEFAULT_BATCH_SIZE = 200
OUTCOME_SCHEMA = (
    "project string, type string, distinct_id string, event string, properties string, "
    "ok boolean, reason string, job string, dt string"
)


def check_records(records: DataFrame, reserved=RESERVED_NAMES, limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Validate, truncate and encode records.

    Adds ``reason`` (first rule broken, NULL when valid), ``truncated`` (values cut
    to ``limit``) and replaces ``properties`` by its JSON text without NULLs.
    """
    schema = records.schema["properties"].dataType
    props = F.col("properties")
    cut, truncated = truncate_properties(props, schema, limit)
    reason = rejection_reason(F.col("type"), F.col("distinct_id"), F.col("event"), props, schema, reserved)
    others = [c for c in records.columns if c != "properties"]
    return records.select(
        *others,
        encode_properties(cut, schema).alias("properties"),
        reason.alias("reason"),
        truncated.cast("int").alias("truncated"),
    )


def dry_run(records: DataFrame, reserved=RESERVED_NAMES) -> DataFrame:
    """Check records without a transport: ``ok`` = no rule broken."""
    checked = check_records(records, reserved)
    return checked.withColumn("ok", F.col("reason").isNull())


def cap_writers(df: DataFrame, n: int | None, shuffle: bool = True) -> DataFrame:
    """Bound concurrent senders: ``n > 0`` reshuffles (or, without shuffle, merges)
    to ``n`` partitions; a negative ``n`` or ``None`` leaves partitioning alone;
    0 is refused."""
    if n is None or n < 0:
        return df
    if n == 0:
        raise ValueError("writer count 0 is not allowed")
    return df.repartition(n) if shuffle else df.coalesce(n)


def cap_feed_writers(df: DataFrame, limits: dict[str, int], feed: str = "feed") -> DataFrame:
    """Give each feed its own senders, at most ``limits[feed]`` at a time, in one run.

    One shuffle deals every feed's rows over partitions that no other feed uses, so
    the work before it keeps its own parallelism. Rows are dealt by their content: a
    retried task deals them alike.
    """
    if any(n <= 0 for n in limits.values()):
        raise ValueError("every feed needs at least one writer")
    share = F.xxhash64(*[F.col(c) for c in df.columns if c != feed])
    slot, used = F.when(F.lit(False), F.lit(0)), 0
    for name, n in limits.items():
        slot = slot.when(F.col(feed) == name, F.pmod(share, F.lit(n)).cast("int") + used)
        used += n
    return df.repartitionById(used, slot)


_ARROW_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64()}


def _sender(transport, batch_size: int, schema: str):
    fields = pa.schema([(n, _ARROW_TYPES[t]) for n, t in (f.split(" ") for f in schema.split(", "))])

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        connections: dict = {}  # one for each project, as are the records that wait for their batch to fill
        pending: dict[str, list[dict]] = {}

        def flush(project: str) -> list[dict]:
            records = pending.pop(project)
            try:
                connections[project].send(records)
                return [{**r, "ok": True} for r in records]
            except Exception as exc:
                return [{**r, "ok": False, "reason": f"send_failed: {type(exc).__name__}: {exc}"} for r in records]

        def to_batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: [r[c] for r in rows] for c in fields.names}, schema=fields)

        try:
            for batch in batches:
                out: list[dict] = []
                for rec in batch.to_pylist():
                    if rec["reason"] is not None:
                        out.append({**rec, "ok": False})
                        continue
                    project = rec["project"]
                    if project not in connections:
                        connections[project] = transport.open(project, partition, attempt)
                    waiting = pending.setdefault(project, [])
                    waiting.append(rec)
                    if len(waiting) >= batch_size:
                        out.extend(flush(project))
                if out:
                    yield to_batch(out)
            rest = [r for project in list(pending) for r in flush(project)]
            if rest:
                yield to_batch(rest)
        finally:
            for connection in connections.values():
                connection.close()

    return send_partition


def send_checked(checked: DataFrame, transport, outcomes_path: str, batch_size: int = DEFAULT_BATCH_SIZE,
                 keep: str = "") -> DataFrame:
    """Send encoded records that were checked before, each to its own project, and return the stored outcomes.

    ``checked`` has project, type, distinct_id, event, properties, reason, job and dt;
    records with a reason fail with it. ``keep`` names further columns to carry into
    the outcomes, as a schema (``"letter_id long"``). The outcome table is written
    once to ``outcomes_path`` (a fresh folder) and read back, so nothing downstream
    re-runs the sending plan.
    """
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    schema = f"{OUTCOME_SCHEMA}, {keep}" if keep else OUTCOME_SCHEMA
    names = [f.split(" ")[0] for f in schema.split(", ")]
    sent = [c for c in checked.columns if c in names or c == "record_id"]
    outcomes = checked.select(*sent).mapInArrow(_sender(transport, batch_size, schema), schema)
    outcomes.write.mode("errorifexists").parquet(outcomes_path)
    return checked.sparkSession.read.schema(outcomes.schema).parquet(outcomes_path)


def deliver(
    records: DataFrame,
    transport,
    project: str,
    outcomes_path: str,
    job: str,
    run_date: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    writers: int | dict[str, int] | None = None,
    shuffle: bool = True,
    reserved=RESERVED_NAMES,
) -> DataFrame:
    """Send records to ``project`` in batches of ``batch_size`` per task and return
    the stored outcomes (one row per record, repeats kept).

    Invalid records are not sent and fail with their validation reason. ``writers``
    bounds the concurrent senders, for each ``feed`` of the records if it is a dict.
    """
    cols = ["type", "distinct_id", "event", "properties", "reason"]
    if "record_id" in records.columns:
        cols.append("record_id")
    if isinstance(writers, dict):
        checked = cap_feed_writers(check_records(records, reserved).select(*cols, "feed"), writers)
    else:
        checked = cap_writers(check_records(records, reserved).select(*cols), writers, shuffle)
    named = checked.withColumns({"project": F.lit(project), "job": F.lit(job), "dt": F.lit(run_date).cast("string")})
    return send_checked(named, transport, outcomes_path, batch_size)


def delete_records(ids: DataFrame, id_col: str = "distinct_id") -> DataFrame:
    """One ``profile_delete`` record per distinct non-NULL id."""
    distinct = ids.select(F.col(id_col).cast("string").alias("distinct_id")).where(
        F.col("distinct_id").isNotNull()).distinct()
    return distinct.select(
        F.lit("profile_delete").alias("type"), "distinct_id", F.lit(None).cast("string").alias("event"),
        F.struct().alias("properties"),
    )


def write_dead_letters(outcomes: DataFrame, path: str) -> int:
    """Append failed outcomes (record, reason, job, run date) partitioned by job and
    date; returns their number. No file is written when there are none."""
    failures = outcomes.where(~F.col("ok"))
    n = failures.count()
    if n:
        failures.write.mode("append").partitionBy("job", "dt").parquet(path)
    return n
