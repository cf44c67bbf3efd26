"""Export monitoring: how much each daily feed would deliver, next to its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import api, messaging
from sluice.plans.common import table


def _per_day(df: DataFrame, feed, name: str) -> DataFrame:
    return df.groupBy("dt", feed.alias("feed")).agg(F.count(F.lit(1)).alias(name))


def feed_volume_by_day(spark: SparkSession, root: str | None) -> DataFrame:
    """Per partition day and feed: source rows and the events the daily job would
    export. Feeds that map rows one to one (request log, logins, collaboration)
    report the same number twice; tenant-resolved feeds (API calls, messaging)
    show their fan-out. A sudden drop or jump flags a broken upstream before
    anything is sent."""
    log = table(spark, root, "server_actions")
    logins = table(spark, root, "user_logins")
    actions_ = table(spark, root, "feed_actions").where(F.col("feed_kind").isin("reply", "receipt", "like"))
    sessions = table(spark, root, "chat_sessions").where(F.col("session_kind").isin(*messaging.SESSION_FEEDS))
    sources = reduce(DataFrame.unionByName, [
        _per_day(log, F.lit("action_events"), "source_rows"),
        _per_day(table(spark, root, "api_calls"), F.lit("api_events"), "source_rows"),
        _per_day(sessions, F.col("session_kind"), "source_rows"),
        _per_day(table(spark, root, "chat_messages"), F.lit("general"), "source_rows"),
        _per_day(table(spark, root, "workitem_messages"), F.lit("workitem"), "source_rows"),
        _per_day(logins, F.lit("login_events"), "source_rows"),
        _per_day(actions_, F.col("feed_kind"), "source_rows"),
    ])
    one_to_one = sources.where(~F.col("feed").isin("api_events", *messaging.ALL_FEEDS)).select(
        "dt", "feed", F.col("source_rows").alias("events"))
    resolved = reduce(DataFrame.unionByName, [
        _per_day(api.api_events_by_day(table(spark, root, "api_calls"), table(spark, root, "tenant_versions")),
                 F.lit("api_events"), "events"),
        _per_day(messaging.messaging_events(spark, root, None, messaging.ALL_FEEDS), F.col("feed"), "events"),
    ])
    events = one_to_one.unionByName(resolved)
    return sources.join(events, ["dt", "feed"], "full").select(
        "dt", "feed", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("events", F.lit(0)).alias("events"))
