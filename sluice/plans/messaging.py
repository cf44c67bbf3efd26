"""Messaging: chat session, general message and work-item message feeds and reports.

All five feeds share one shape, so they are built as one plan: the selected
feeds' rows are unioned, resolved against the dimension in a single join (the
dimension is read once) and shaped per feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.cleaning import default_blank_key
from sluice.functions.identity import user_key
from sluice.operators.records import to_records
from sluice.operators.resolve import RESOLVED, resolve_tenant
from sluice.plans.common import day_or_latest, deliver_records, table
from sluice.sources.tables import normalize_date

UNRESOLVED_MESSAGING = -10000
NO_EMPLOYEE_ID = "-1000"

SESSION_FEEDS = ("create", "settings", "markread")
MESSAGE_FEEDS = ("general", "workitem")
ALL_FEEDS = SESSION_FEEDS + MESSAGE_FEEDS

EVENT_NAMES = {
    "create": "b_qx_createsession_detail",
    "settings": "b_qx_createsession_detail",
    "markread": "b_qx_markread_session_detail",
    "general": "b_qx_message_general_detail",
    "workitem": "b_qx_message_igt_detail",
}
TIME_COLUMNS = {"create": "create_session_time", "settings": "create_session_time",
                "markread": "create_session_time", "general": "general_message_time",
                "workitem": "igt_message_time"}
SHARED = ("enterprise_account", "platform", "employee_id", "service_type", "action", "inner_pro_version",
          "message_id", "session_id", "message_source_type", "env", "dt")
EXTRA = {  # feed-specific inputs -> output names
    "create": {"session_type": "sessionType"},
    "general": {"message_type": "messageType", "p_participant_num": "pParticipantNum"},
    "workitem": {"message_type": "messageType", "p_workitem_type": "pWorkItemType", "p_feed_id": "pFeedId"},
}
EXTRA["settings"] = EXTRA["markread"] = EXTRA["create"]
COMMON_OUT = ("distinct_id", "event", "EnterpriseAccount", "Platform", "UserID", "FullUserID", "ServiceType",
              "FullAction", "ProductVersion", "messageId", "sessionId", "messageSourceType", "env", "event_time")
ALL_FEEDS_OUT = COMMON_OUT + ("sessionType", "messageType", "pParticipantNum", "pWorkItemType", "pFeedId", "feed")


def check_feeds(feeds) -> tuple[str, ...]:
    """Validate a feed list before anything is read: ``None`` or ``'all'`` = all five."""
    if feeds is None or feeds == "all":
        return ALL_FEEDS
    if isinstance(feeds, str):
        feeds = [feeds]
    unknown = [f for f in feeds if f not in ALL_FEEDS]
    if unknown or not feeds:
        raise ValueError(f"unknown messaging feeds {unknown}; choose from {ALL_FEEDS} or 'all'")
    return tuple(dict.fromkeys(feeds))


def _shared_columns() -> list:
    cols = [F.col(c) for c in SHARED]
    cols[SHARED.index("message_id")] = F.col("message_id").cast("string").alias("message_id")
    cols[SHARED.index("inner_pro_version")] = F.col("inner_pro_version").cast("string").alias("inner_pro_version")
    return cols


def session_rows(sessions: DataFrame, kinds, run_date: str | None = None) -> DataFrame:
    """Rows of the chosen session feeds from one scan of the session table;
    ``feed`` is the row's kind."""
    src = sessions.where(F.col("session_kind").isin(list(kinds)))
    if run_date is not None:
        src = src.where(F.col("dt") == normalize_date(run_date))
    return src.select(*_shared_columns(), F.col("create_session_time").alias("_time"),
                      F.col("session_type").alias("sessionType"), F.col("session_kind").alias("feed"))


def feed_rows(src: DataFrame, feed: str, run_date: str | None = None) -> DataFrame:
    """Rows of one feed from its source table in the shared messaging shape,
    tagged ``feed``."""
    if feed in SESSION_FEEDS:
        return session_rows(src, [feed], run_date)
    if run_date is not None:
        src = src.where(F.col("dt") == normalize_date(run_date))
    extra = [F.col(c).alias(o) for c, o in EXTRA[feed].items()]
    return src.select(*_shared_columns(), F.col(TIME_COLUMNS[feed]).alias("_time"), *extra,
                      F.lit(feed).alias("feed"))


SOURCE_TABLES = {"create": "chat_sessions", "settings": "chat_sessions", "markread": "chat_sessions",
                 "general": "chat_messages", "workitem": "workitem_messages"}


def shape_messaging(rows: list[DataFrame], versions: DataFrame, run_date: str | None) -> DataFrame:
    """Union feed rows (from :func:`feed_rows` / :func:`session_rows`), resolve the
    tenant once for all of them and shape the typed events (``feed``, ``dt`` kept)."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    keyed = union.withColumn("_key", default_blank_key("enterprise_account"))
    resolved = resolve_tenant(keyed, versions, run_date, "_key", UNRESOLVED_MESSAGING)
    session_feed = F.col("feed").isin(list(SESSION_FEEDS))
    event = F.when(F.lit(False), F.lit(None).cast("string"))
    for f, name in EVENT_NAMES.items():
        event = event.when(F.col("feed") == f, F.lit(name))
    extras = []
    for out in ("sessionType", "messageType", "pParticipantNum", "pWorkItemType", "pFeedId"):
        extras.append(F.col(out) if out in resolved.columns else F.lit(None).alias(out))
    return resolved.select(
        F.when(session_feed & F.col("employee_id").isNull(), F.lit(NO_EMPLOYEE_ID))
        .otherwise(F.col(RESOLVED).cast("string")).alias("distinct_id"),
        event.alias("event"),
        F.col("_key").alias("EnterpriseAccount"),
        F.col("platform").alias("Platform"),
        F.col("employee_id").alias("UserID"),
        user_key(RESOLVED, "employee_id").alias("FullUserID"),
        F.col("service_type").alias("ServiceType"),
        F.col("action").alias("FullAction"),
        F.col("inner_pro_version").alias("ProductVersion"),
        F.col("message_id").alias("messageId"),
        F.col("session_id").alias("sessionId"),
        F.col("message_source_type").alias("messageSourceType"),
        F.col("env"),
        F.col("_time").alias("event_time"),
        *extras,
        F.col("feed"),
        F.col("dt"),
    )


def messaging_events(spark: SparkSession, root: str | None, run_date: str | None, feeds=None) -> DataFrame:
    """Typed events of the selected feeds for ``run_date`` (or, with ``run_date=None``,
    for every row resolved as of its own ``dt``; ``dt`` is then kept)."""
    chosen = check_feeds(feeds)
    rows = [feed_rows(table(spark, root, SOURCE_TABLES[f]), f, run_date) for f in chosen if f in MESSAGE_FEEDS]
    kinds = [f for f in chosen if f in SESSION_FEEDS]
    if kinds:
        # The session feeds share one table: scan it once for all chosen kinds.
        rows.append(session_rows(table(spark, root, "chat_sessions"), kinds, run_date))
    return shape_messaging(rows, table(spark, root, "tenant_versions"), run_date)


SESSION_OUT = COMMON_OUT + ("sessionType",)
MESSAGE_OUT = COMMON_OUT + ("messageType", "pParticipantNum")
WORK_ITEM_OUT = COMMON_OUT + ("messageType", "pWorkItemType", "pFeedId")


def session_events(spark: SparkSession, root: str | None, run_date: str | None = None,
                   kind: str = "create") -> DataFrame:
    """Chat session events of one kind (create, settings or markread) for a day."""
    if kind not in SESSION_FEEDS:
        raise ValueError(f"session kind must be one of {SESSION_FEEDS}")
    day = day_or_latest(table(spark, root, "chat_sessions"), run_date)
    return messaging_events(spark, root, day, [kind]).select(*SESSION_OUT)


def message_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """General chat message events of a day."""
    day = day_or_latest(table(spark, root, "chat_messages"), run_date)
    return messaging_events(spark, root, day, ["general"]).select(*MESSAGE_OUT)


def work_item_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Work-item message events of a day."""
    day = day_or_latest(table(spark, root, "workitem_messages"), run_date)
    return messaging_events(spark, root, day, ["workitem"]).select(*WORK_ITEM_OUT)


def messaging_all_feeds(spark: SparkSession, root: str | None, run_date: str | None = None, feeds=None) -> DataFrame:
    """The selected messaging feeds of a day as one frame tagged by ``feed``."""
    chosen = check_feeds(feeds)
    day = day_or_latest(table(spark, root, "chat_messages"), run_date)
    return messaging_events(spark, root, day, chosen).select(*ALL_FEEDS_OUT)


def deliver_messaging(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                      run_date: str, feeds=None, writers: int | None = 10, shuffle: bool = True):
    """Deliver the selected feeds of a day as one run with shared counters; each feed
    has its own senders, at most ``writers``. Without ``shuffle``, partitions are merged
    to that many for each feed, which the feeds then share."""
    chosen = check_feeds(feeds)
    flat = messaging_events(spark, root, run_date, chosen).drop("dt")
    capped = writers is not None and writers > 0
    if capped and shuffle:
        limits = dict.fromkeys(chosen, writers)
    else:
        limits = writers * len(chosen) if capped else writers
    return deliver_records(to_records(flat, carry=("feed",)), transport, project, out_dir, "messaging_all_feeds",
                           normalize_date(run_date), writers=limits, shuffle=shuffle)


def messaging_daily_by_tenant(spark: SparkSession, root: str | None) -> DataFrame:
    """Events and distinct users per day, resolved id and feed, over every day."""
    events = messaging_events(spark, root, None, ALL_FEEDS)
    return events.groupBy("dt", "distinct_id", "feed").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("UserID").alias("users"))


def session_message_counts(spark: SparkSession, root: str | None) -> DataFrame:
    """Messages, senders and first/last message time per chat session and day."""
    general = table(spark, root, "chat_messages").select(
        "dt", "session_id", "employee_id", F.col("general_message_time").alias("t"), F.lit(1).alias("g"))
    work = table(spark, root, "workitem_messages").select(
        "dt", "session_id", "employee_id", F.col("igt_message_time").alias("t"), F.lit(0).alias("g"))
    both = general.unionByName(work).where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
    return both.groupBy("dt", "session_id").agg(
        F.sum("g").cast("bigint").alias("general"),
        F.sum(1 - F.col("g")).cast("bigint").alias("workitem"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("employee_id").alias("senders"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
