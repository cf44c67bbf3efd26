"""All feeds of a day as one export: one plan, one shuffle, one table of outcomes.

Every feed keeps its own limit of concurrent senders, its own counters and its own
alarm rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.delivery import cap_feed_writers, check_records, send_checked, write_dead_letters
from sluice.operators.health import MIN_SENT
from sluice.operators.records import to_records
from sluice.operators.transport import DryRunTransport, FileTransport
from sluice.plans import actions, api, collaboration, generic, logins, messaging, profiles
from sluice.plans.common import FeedRun, day_or_latest, table
from sluice.session import run_dir

MODES = ("batch", "debug")
#: Most concurrent senders of each feed; bundles of feeds have as many for each of theirs.
SENDERS = {
    "action_path_events": 20,
    "api_events_daily": 10,
    "messaging_all_feeds": 10,
    "daily_login_feeds": 12,
    "collaboration_feeds_daily": 10,
    "tenant_profiles": 20,
    "assembled_profiles": 20,
    "sql_events": 10,
    "jdbc_events": 10,
}
BUNDLES = {"messaging_all_feeds": messaging.ALL_FEEDS, "collaboration_feeds_daily": collaboration.FEED_KINDS}
DEFAULT_FEEDS = tuple(f for f in SENDERS if f != "jdbc_events")
#: Feeds whose failures raise no alarm, and feeds that are expected to send at least MIN_SENT records.
UNFLAGGED, GENERIC = ("collaboration_feeds_daily",), ("sql_events", "jdbc_events")
OUTCOME_OUT = ("feed", "type", "distinct_id", "event", "properties", "ok", "reason")


def check_export(mode: str, feeds, jdbc: dict | None) -> tuple[str, ...]:
    """The chosen feeds, after refusing an unknown mode or feed and a database feed without a database."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {MODES}")
    chosen = DEFAULT_FEEDS if feeds is None else (feeds,) if isinstance(feeds, str) else tuple(dict.fromkeys(feeds))
    unknown = [f for f in chosen if f not in SENDERS]
    if unknown or not chosen:
        raise ValueError(f"unknown feeds {unknown}; choose from {tuple(SENDERS)}")
    if "jdbc_events" in chosen and not jdbc:
        raise ValueError("jdbc_events needs a database: url, query, params, event and id_col")
    return chosen


def feed_records(spark: SparkSession, root: str | None, feed: str, day: str, jdbc: dict | None = None) -> DataFrame:
    """The typed records of one feed for ``day``; ``lane`` names the part of a bundle that each belongs to."""
    flat: dict[str, Callable[[], DataFrame]] = {
        "action_path_events": lambda: actions.action_path_events(spark, root, day),
        "api_events_daily": lambda: api.api_events_daily(spark, root, day),
        "messaging_all_feeds": lambda: messaging.messaging_all_feeds(spark, root, day),
        "daily_login_feeds": lambda: logins.daily_login_feeds(spark, root, day),
        "collaboration_feeds_daily": lambda: collaboration.collaboration_feeds_daily(spark, root, day),
    }
    profile_sets = {
        "tenant_profiles": lambda: profiles.tenant_profiles(spark, root),
        "assembled_profiles": lambda: profiles.assembled_profiles_of(spark, root, day),
    }
    if feed in BUNDLES:
        return to_records(flat[feed](), carry=("feed",)).withColumnRenamed("feed", "lane")
    if feed in flat:
        records = to_records(flat[feed]())
    elif feed in profile_sets:
        records = to_records(profile_sets[feed](), record_type=profiles.PROFILE_SET, event_col=None)
    elif feed == "sql_events":
        generic.register_tables(spark, root, ["user_logins"])
        records = generic.sql_text_records(spark, generic.packaged_query(), {"dt": day}, "b_login_sql", "enterprise_id")
    else:
        records = generic.jdbc_event_records(spark, **jdbc)
    return records.withColumn("lane", F.lit(""))


def run_export(spark: SparkSession, root: str | None, run_date: str | None = None, mode: str = "batch", feeds=None,
               transport=None, project: str = "default", out_dir: str | None = None, jdbc: dict | None = None,
               writers: int | None = None) -> tuple[DataFrame, dict[str, FeedRun]]:
    """Run the chosen feeds of a day; returns the outcomes of all records and each feed's counters and flags.

    ``batch`` sends valid records through ``transport`` (default: files below
    ``out_dir``), ``debug`` only checks them; both give the same outcomes where the
    collector takes every valid record. ``writers`` replaces all limits of senders.
    """
    chosen = check_export(mode, feeds, jdbc)
    day = day_or_latest(table(spark, root, "server_actions"), run_date)
    out_dir = out_dir or run_dir(spark, "daily_export")
    parts, limits = [], {}
    for feed in chosen:
        records = check_records(feed_records(spark, root, feed, day, jdbc))
        parts.append(records.select(F.lit(feed).alias("feed"), F.concat(F.lit(f"{feed}/"), "lane").alias("lane"), "type",
                                    "distinct_id", "event", "properties", "reason"))
        limits |= {f"{feed}/{lane}": writers or SENDERS[feed] for lane in BUNDLES.get(feed, ("",))}
    dealt = cap_feed_writers(reduce(DataFrame.unionByName, parts), limits, "lane")
    named = dealt.withColumns({"project": F.lit(project), "job": F.col("feed"), "dt": F.lit(day)})
    sender = DryRunTransport() if mode == "debug" else transport or FileTransport(f"{out_dir}/sent")
    outcomes = send_checked(named, sender, f"{out_dir}/outcomes", keep="feed string")
    counts = {r["feed"]: r for r in outcomes.groupBy("feed").agg(
        F.count_if("ok").alias("sent"), F.count_if(~F.col("ok")).alias("failed")).collect()}
    failures = outcomes.drop("feed")
    if any(r["failed"] for r in counts.values()):
        write_dead_letters(failures, f"{out_dir}/dead_letters")
    runs = {}
    for feed in chosen:
        sent, failed = (counts[feed]["sent"], counts[feed]["failed"]) if feed in counts else (0, 0)
        flags = ["errors"] * (failed > 0 and feed not in UNFLAGGED) + ["low_volume"] * (feed in GENERIC and sent < MIN_SENT)
        runs[feed] = FeedRun(feed, day, outcomes.where(F.col("feed") == feed), sent, failed, failed, flags)
    return outcomes, runs


def daily_export(spark: SparkSession, root: str | None, run_date: str | None = None, mode: str = "batch",
                 feeds=None) -> DataFrame:
    """Run all feeds of a day as one export and return the outcome of every record."""
    return run_export(spark, root, run_date, mode, feeds)[0].select(*OUTCOME_OUT)


# ---------------------------------------------------------------- property catalog


def _kind(data_type) -> str:
    """What a value of this type is in JSON."""
    name = data_type.typeName()
    if name in ("boolean", "array"):
        return name
    if name in ("map", "struct"):
        return "object"
    return "number" if name in ("byte", "short", "integer", "long", "float", "double") or name.startswith("decimal") else "string"


def property_counts(records: DataFrame, feed: str) -> DataFrame:
    """(feed, property, kind, records, total) of typed records: one pass that counts non-NULL fields."""
    from sluice.functions.encoding import wire_name

    fields = records.schema["properties"].dataType.fields
    counts = records.agg(F.count(F.lit(1)).alias("total"), *[
        F.count(F.col("properties").getField(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(wire_name(f.name)).alias("property"), F.lit(_kind(f.dataType)).alias("kind"), F.col(f"n{i}").alias("records"))
        for i, f in enumerate(fields)]))
    return counts.select(F.lit(feed).alias("feed"), "total", rows).where("records > 0")


def event_property_catalog(spark: SparkSession, root: str | None, run_date: str | None = None, feeds=None) -> DataFrame:
    """Which properties each feed of a day's export carries, in what share of its records and of what JSON kind.

    ``clash`` marks names that, ignoring case, have several spellings or kinds over all feeds.
    """
    day = day_or_latest(table(spark, root, "server_actions"), run_date)
    found = reduce(DataFrame.unionByName, [
        property_counts(feed_records(spark, root, f, day), f) for f in check_export("debug", feeds, None)])
    rows = found.groupBy("feed", "property").agg(
        F.sum("records").cast("long").alias("records"), (F.sum("records") / F.first("total")).alias("share"),
        F.sort_array(F.collect_set("kind")).alias("kinds"))
    names = found.groupBy(F.lower("property").alias("name")).agg(
        ((F.count_distinct("property") > 1) | (F.count_distinct("kind") > 1)).alias("clash"))
    return rows.join(names, F.lower("property") == F.col("name")).select("feed", "property", "records", "share", "kinds", "clash")
