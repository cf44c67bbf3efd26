"""Delivery runs and their checks: outcomes, dry runs, run health, backfills,
value truncation and the line tokenizer."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.validation import MAX_TEXT_LENGTH
from sluice.operators.delivery import dry_run
from sluice.operators.health import alarm_findings, delivery_counts, run_health
from sluice.operators.records import to_records
from sluice.operators.transport import FileTransport
from sluice.plans import actions, api, generic, logins, messaging
from sluice.plans.common import day_or_latest, deliver_flat, table
from sluice.session import run_dir
from sluice.sources.tables import normalize_date, path_kind

OUTCOME_OUT = ("project", "type", "distinct_id", "event", "properties", "ok", "reason")
DRY_RUN_FEEDS = ("action_events_daily", "api_events_daily", "message_events", "login_events", "sql_events")
DEFAULT_PROJECT = "default"


def deliver_events(spark: SparkSession, root: str | None, run_date: str | None = None,
                   project: str = DEFAULT_PROJECT, transport=None, out_dir: str | None = None) -> DataFrame:
    """Deliver a day's API events through ``transport`` (default: a file transport
    in a fresh shared folder) and return the stored outcome of every record."""
    calls = table(spark, root, "api_calls")
    day = day_or_latest(calls, run_date)
    out_dir = out_dir or run_dir(spark, "deliver_events")
    transport = transport or FileTransport(f"{out_dir}/sent")
    flat = api.api_events(calls, table(spark, root, "tenant_versions"), day)
    run = deliver_flat(flat, transport, project, out_dir, "api_events_daily", day, writers=10)
    return run.outcomes.select(*OUTCOME_OUT)


def _feed_records(spark: SparkSession, root: str | None, feed: str, day: str | None) -> DataFrame:
    """Records of one dry-run feed for ``day`` (``None``: every day, resolved per row)."""
    if feed == "action_events_daily":
        log = table(spark, root, "server_actions")
        flat = actions.action_events(log, table(spark, root, "version_names"), day, keep=("dt",))
        return actions.action_records(flat.drop("dt")).withColumn("dt", F.lit(day)) if day else \
            actions.escape_reserved(to_records(flat, carry=("dt",)))
    if feed == "api_events_daily":
        calls, versions = table(spark, root, "api_calls"), table(spark, root, "tenant_versions")
        if day:
            return to_records(api.api_events(calls, versions, day)).withColumn("dt", F.lit(day))
        return to_records(api.api_events_by_day(calls, versions), carry=("dt",))
    if feed == "message_events":
        flat = messaging.messaging_events(spark, root, day, ["general"]).select(*messaging.MESSAGE_OUT, "dt")
        return to_records(flat, carry=("dt",))
    if feed == "login_events":
        src = table(spark, root, "user_logins")
        if day:
            src = src.where(F.col("dt") == day)
        return to_records(logins.shape_logins(src, keep=("dt",)), carry=("dt",))
    if feed == "sql_events":
        if day is None:  # the stored query's rows of all days, in one scan
            rows = generic.query_events(table(spark, root, "user_logins"), "b_login_sql", "enterprise_id")
            return rows.withColumn("dt", F.col("properties.dt"))
        generic.register_tables(spark, root, ["user_logins"])
        return generic.sql_text_records(spark, generic.packaged_query(), {"dt": day}, "b_login_sql", "enterprise_id").withColumn(
            "dt", F.lit(day))
    raise ValueError(f"unknown feed {feed!r}")


def dry_run_validation(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Check a day's records of five feeds against the collector's rules; nothing is sent."""
    day = day_or_latest(table(spark, root, "server_actions"), run_date)
    parts = [dry_run(_feed_records(spark, root, f, day)).select(
        F.lit(f).alias("feed"), "distinct_id", "event", "ok", "reason", "truncated") for f in DRY_RUN_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def dry_run_outcomes(spark: SparkSession, root: str | None) -> DataFrame:
    """Dry-run outcome ``(feed, dt, ok, reason, truncated)`` of every record of the
    five checked feeds on every day, each day resolved as of itself."""
    return reduce(DataFrame.unionByName, [
        dry_run(_feed_records(spark, root, f, None)).select(
            F.lit(f).alias("feed"), "dt", "ok", "reason", "truncated") for f in DRY_RUN_FEEDS])


def rejection_reasons(spark: SparkSession, root: str | None) -> DataFrame:
    """Records the collector would refuse, per day, feed and reason, with the
    number of values that would be cut; explains a flagged run before delivery."""
    out = dry_run_outcomes(spark, root).where(~F.col("ok"))
    return out.groupBy("dt", "feed", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.sum("truncated").cast("bigint").alias("truncated_values"))


def feed_run_health(spark: SparkSession, root: str | None) -> DataFrame:
    """Sent/failed counts and flags per request-log day and dry-run feed (dry-run
    outcomes standing in for delivery); runs without records report (0, 0)."""
    outcomes = dry_run_outcomes(spark, root)
    counts = delivery_counts(outcomes, keys=("dt", "feed"))
    runs = table(spark, root, "server_actions").select("dt").distinct().select(
        "dt", F.explode(F.array(*[F.lit(f) for f in DRY_RUN_FEEDS])).alias("feed"))
    return run_health(counts, runs, keys=("dt", "feed"), low_volume_feeds=("sql_events",)).select(
        "dt", "feed", "sent", "failed", "flags")


def health_alarms(spark: SparkSession, root: str | None) -> DataFrame:
    """One alarm finding per flagged (day, feed) run of :func:`feed_run_health`,
    for whatever pages the on-call team."""
    return alarm_findings(feed_run_health(spark, root))


# ---------------------------------------------------------------- backfill


def _finished(spark: SparkSession, state_dir: str) -> set[str]:
    path = f"{state_dir}/finished"
    return {r["day"] for r in spark.read.json(path, "day string").collect()} if path_kind(spark, path) else set()


def _mark_finished(spark: SparkSession, state_dir: str, day: str, run: str | None, sent: int, failed: int) -> None:
    """Note a finished day and the delivery run below ``runs`` that finished it."""
    row = spark.createDataFrame([(day, run, sent, failed)], "day string, run string, sent long, failed long")
    row.coalesce(1).write.mode("append").json(f"{state_dir}/finished")


def day_range(first: str, last: str) -> list[str]:
    import datetime as _dt

    a = _dt.datetime.strptime(normalize_date(first), "%Y%m%d").date()
    b = _dt.datetime.strptime(normalize_date(last), "%Y%m%d").date()
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def backfill_api_events(spark: SparkSession, root: str | None, first: str, last: str, state_dir: str,
                        transport=None, project: str = DEFAULT_PROJECT, days_per_job: int = 1) -> DataFrame:
    """Re-run the daily API feed for each day of ``[first, last]``.

    Days are processed ``days_per_job`` at a time: their events are computed in one
    plan (each day resolved as of itself, exactly as the daily feed does), stored
    under ``run_date=<day>`` with dynamic partition overwrite, and only then
    recorded as finished. After a stop, finished days are skipped and the others
    are redone whole (their stored events replaced), so every day appears exactly
    once. Delivery, when a transport is given, reads each day's stored copy.
    """
    if days_per_job < 1:
        raise ValueError("days_per_job must be at least 1")
    calls, versions = table(spark, root, "api_calls"), table(spark, root, "tenant_versions")
    done = _finished(spark, state_dir)
    todo = [d for d in day_range(first, last) if d not in done]
    events_root = f"{state_dir}/events"
    for i in range(0, len(todo), days_per_job):
        group = todo[i:i + days_per_job]
        events = api.api_events_by_day(calls, versions, group).withColumnRenamed("dt", "run_date")
        events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_date").parquet(events_root)
        for day in group:
            name, sent, failed = None, 0, 0
            if transport is not None:
                name = f"{day}-{uuid.uuid4().hex}"  # a stopped attempt leaves its folder behind
                stored = spark.read.parquet(events_root).where(F.col("run_date") == day).drop("run_date")
                run = deliver_flat(stored, transport, project, f"{state_dir}/runs/{name}", "api_events_daily", day,
                                   writers=10)
                sent, failed = run.sent, run.failed
            _mark_finished(spark, state_dir, day, name, sent, failed)
    finished = _finished(spark, state_dir)
    wanted = [d for d in day_range(first, last) if d in finished]
    fields = api.api_events(calls, versions, normalize_date(first)).schema.fields
    schema = T.StructType([T.StructField("run_date", T.StringType()), *fields])
    if path_kind(spark, events_root) is None:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(events_root)
    return stored.where(F.col("run_date").isin(wanted)).select("run_date", *api.API_EVENT_COLUMNS)


def backfill_date_range(spark: SparkSession, root: str | None, first: str | None = None, last: str | None = None,
                        state_dir: str | None = None) -> DataFrame:
    """Backfill the daily API feed over ``[first, last]`` (default: every call day)."""
    calls = table(spark, root, "api_calls")
    if first is None or last is None:
        bounds = calls.agg(F.min("dt").alias("a"), F.max("dt").alias("b")).first()
        first, last = first or bounds["a"], last or bounds["b"]
    return backfill_api_events(spark, root, first, last, state_dir or run_dir(spark, "backfill"), days_per_job=7)


# ---------------------------------------------------------------- text


def truncate_text(df: DataFrame, col: str = "text", limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Cut ``col`` to its first ``limit`` characters (code points); ``was_cut`` tells
    whether anything was removed."""
    long = F.coalesce(F.length(col) > limit, F.lit(False))
    return df.withColumns({"was_cut": long, col: F.when(long, F.substring(col, 1, limit)).otherwise(F.col(col))})


def truncate_long_values(spark: SparkSession, root: str | None) -> DataFrame:
    """Every document with its text cut to the collector's limit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return truncate_text(docs).select("doc_id", "text", "was_cut")


def text_lines(docs: DataFrame, col: str = "text") -> DataFrame:
    """One row per line (split at each newline, one trailing carriage return removed)."""
    raw = docs.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), "\n", -1)).alias("line"))
    return raw.select(F.regexp_replace("line", "\r\\z", "").alias("line"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """Tokens split at every single space; trailing empty tokens dropped, leading
    and inner ones kept; an empty line yields none."""
    body = F.regexp_replace(F.col("line"), " +\\z", "")
    return lines.where(body != "").select(F.explode(F.split(body, " ", -1)).alias("token"))


def token_counts(docs: DataFrame, col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(token occurrences, tokens) of the documents' lines."""
    tokens = line_tokens(text_lines(docs, col))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")), tokens


def tokenize_lines(spark: SparkSession, root: str | None) -> DataFrame:
    """Occurrences of each space-separated token over all document lines."""
    return token_counts(table(spark, root, "documents"))[0]


def write_tokens(spark: SparkSession, root: str | None, out_path: str) -> int:
    """Write every token to a text folder, one per line, and return the number of
    empty lines (counted in the same pass with an observation)."""
    from pyspark.sql import Observation

    lines = text_lines(table(spark, root, "documents"))
    seen = Observation("lines")
    observed = lines.observe(seen, F.count_if(F.col("line") == "").alias("empty_lines"))
    line_tokens(observed).write.text(out_path)
    return int(seen.get["empty_lines"])
