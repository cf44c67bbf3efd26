"""Collaboration feeds: replies, receipts and likes enriched with feed attributes.

The attribute lookup is one distributed join against the versioned cells
reduced to one row per feed (newest version per cell), replacing a lookup per
row. The cells are reduced once per plan and shared by all three feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.cleaning import MISSING_NUMBER, fill_null, floor_timestamp
from sluice.functions.identity import user_key
from sluice.operators.enrich import feed_lookup_key, lookup_attributes
from sluice.plans.common import day_or_latest, deliver_flat, table
from sluice.sources.cells import FEED_QUALIFIERS, latest_cells
from sluice.sources.tables import normalize_date

FEED_KINDS = ("reply", "receipt", "like")
EVENT_NAMES = {"reply": "b_xt_sendfeedreply_detail_v2", "receipt": "b_xt_sentreceipt_detail_v2",
               "like": "b_xt_feedlike_detail_v2"}
TIME_COLUMNS = {"reply": "sendfeed_reply_time", "receipt": "sent_receipt_time", "like": "feedlike_time"}
SHARED_OUT = ("distinct_id", "event", "EnterpriseID", "UserID", "FullUserID", "Platform", "action", "Duration",
              "ServiceType", "p_feed_id", "event_time") + FEED_QUALIFIERS
REPLY_EXTRA = ("p_feed_reply_id", "p_isat_employee", "p_isat_circle", "p_source", "p_feed_create_time",
               "p_feed_creator_id", "p_approve_employee_id", "p_approve_time", "p_approve_minutes",
               "p_xt_sendfeedreply_numeric_a", "p_xt_sendfeedreply_numeric_b", "p_xt_sendfeedreply_numeric_c")
LIKE_EXTRA = ("p_like_type", "p_to_employ_id", "p_from_employ_id", "p_like_time")
KIND_COLUMNS = {"reply": SHARED_OUT + REPLY_EXTRA, "receipt": SHARED_OUT, "like": SHARED_OUT + LIKE_EXTRA}
DAILY_OUT = SHARED_OUT + REPLY_EXTRA + LIKE_EXTRA + ("feed",)


def with_feed_attributes(actions: DataFrame, cells: DataFrame, qualifiers=FEED_QUALIFIERS) -> DataFrame:
    """Add the newest attribute values; the key is built after NULL ids become -10000."""
    tenant = F.coalesce(F.col("eid"), F.lit(MISSING_NUMBER).cast("bigint"))
    feed = F.coalesce(F.col("p_feed_id"), F.lit(MISSING_NUMBER).cast("bigint"))
    return lookup_attributes(actions, cells, feed_lookup_key(tenant, feed), qualifiers)


def shape_feed_events(enriched: DataFrame, kind: str) -> DataFrame:
    """Typed events of one feed kind from enriched action rows."""
    extra = []
    if kind == "reply":
        for c in REPLY_EXTRA:
            col = floor_timestamp(c) if c in ("p_feed_create_time", "p_approve_time") else F.col(c)
            extra.append(col.alias(c))
    elif kind == "like":
        extra = [F.col(c) for c in LIKE_EXTRA]
    tenant = fill_null("eid", MISSING_NUMBER, "bigint")
    return enriched.select(
        tenant.cast("string").alias("distinct_id"),
        F.lit(EVENT_NAMES[kind]).alias("event"),
        tenant.alias("EnterpriseID"),
        F.col("employee_id").alias("UserID"),
        user_key("eid", "employee_id", "-").alias("FullUserID"),
        F.col("platform").alias("Platform"),
        "action",
        F.col("duration").alias("Duration"),
        F.col("service_type").alias("ServiceType"),
        fill_null("p_feed_id", MISSING_NUMBER, "bigint").alias("p_feed_id"),
        F.col(TIME_COLUMNS[kind]).alias("event_time"),
        *FEED_QUALIFIERS,
        *extra,
    )


def shape_all_kinds(enriched: DataFrame) -> DataFrame:
    """Typed events of every kind in one projection, tagged ``feed`` = the kind;
    a column belonging to another kind is NULL."""
    kind = F.col("feed_kind")

    def by_kind(mapping: dict):
        expr = F.when(F.lit(False), F.lit(None))
        for k, value in mapping.items():
            expr = expr.when(kind == k, value)
        return expr

    reply = {c: floor_timestamp(c) if c in ("p_feed_create_time", "p_approve_time") else F.col(c) for c in REPLY_EXTRA}
    tenant = fill_null("eid", MISSING_NUMBER, "bigint")
    return enriched.select(
        tenant.cast("string").alias("distinct_id"),
        by_kind({k: F.lit(v) for k, v in EVENT_NAMES.items()}).cast("string").alias("event"),
        tenant.alias("EnterpriseID"),
        F.col("employee_id").alias("UserID"),
        user_key("eid", "employee_id", "-").alias("FullUserID"),
        F.col("platform").alias("Platform"),
        "action",
        F.col("duration").alias("Duration"),
        F.col("service_type").alias("ServiceType"),
        fill_null("p_feed_id", MISSING_NUMBER, "bigint").alias("p_feed_id"),
        by_kind({k: F.col(c) for k, c in TIME_COLUMNS.items()}).cast("timestamp").alias("event_time"),
        *FEED_QUALIFIERS,
        *[F.when(kind == "reply", e).alias(c) for c, e in reply.items()],
        *[F.when(kind == "like", F.col(c)).alias(c) for c in LIKE_EXTRA],
        kind.alias("feed"),
    )


def feed_events(actions: DataFrame, cells: DataFrame, run_date: str, kinds=FEED_KINDS) -> DataFrame:
    """Events of the chosen kinds of one day, tagged ``feed``: one scan of the
    actions, one reduction of the cells and one lookup join for all kinds."""
    day = actions.where((F.col("dt") == normalize_date(run_date)) & F.col("feed_kind").isin(list(kinds)))
    return shape_all_kinds(with_feed_attributes(day, cells))


def _one_kind(spark: SparkSession, root: str | None, run_date: str | None, kind: str) -> DataFrame:
    actions = table(spark, root, "feed_actions")
    day = day_or_latest(actions, run_date)
    return feed_events(actions, table(spark, root, "feed_cells"), day, [kind]).select(*KIND_COLUMNS[kind])


def feed_reply_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed reply events of a day with the feed's newest attributes."""
    return _one_kind(spark, root, run_date, "reply")


def feed_receipt_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed receipt events of a day with the feed's newest attributes."""
    return _one_kind(spark, root, run_date, "receipt")


def feed_like_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed like events of a day with the feed's newest attributes."""
    return _one_kind(spark, root, run_date, "like")


def collaboration_feeds_daily(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Reply, receipt and like events of a day as one frame tagged ``feed``."""
    actions = table(spark, root, "feed_actions")
    day = day_or_latest(actions, run_date)
    return feed_events(actions, table(spark, root, "feed_cells"), day).select(*DAILY_OUT)


def deliver_collaboration(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                          run_date: str, writers: int | None = 10, shuffle: bool = True) -> dict:
    """Deliver each kind as its own feed (own run and counters, ``writers`` senders each).

    The cells of the day's feeds are reduced and written once below ``out_dir`` and
    shared by the three runs.
    """
    day = normalize_date(run_date)
    tenant = F.coalesce(F.col("eid"), F.lit(MISSING_NUMBER).cast("bigint"))
    feed = F.coalesce(F.col("p_feed_id"), F.lit(MISSING_NUMBER).cast("bigint"))
    actions = table(spark, root, "feed_actions").where(F.col("dt") == day).withColumn("_fact_key", feed_lookup_key(tenant, feed))
    cells_path = f"{out_dir}/latest_cells"
    wanted = actions.select(F.col("_fact_key").alias("row_key")).distinct()
    latest_cells(table(spark, root, "feed_cells").join(wanted, "row_key", "left_semi")).write.parquet(cells_path)
    reduced = spark.read.parquet(cells_path)
    runs = {}
    for kind in FEED_KINDS:
        keyed = actions.where(F.col("feed_kind") == kind)
        enriched = keyed.join(reduced.withColumnRenamed("row_key", "_fact_key"), "_fact_key", "left")
        flat = shape_feed_events(enriched, kind)
        runs[kind] = deliver_flat(flat, transport, project, f"{out_dir}/{kind}", f"feed_{kind}_events", day,
                                  writers=writers, shuffle=shuffle, flag_errors=False)
    return runs


# ---------------------------------------------------------------- reports


def latest_feed_cells(spark: SparkSession, root: str | None) -> DataFrame:
    """One row per cell row key: the newest value of each feed attribute and the row count."""
    return latest_cells(table(spark, root, "feed_cells"), with_versions=True)


def feed_engagement_by_type(spark: SparkSession, root: str | None) -> DataFrame:
    """Replies, receipts, likes, feeds and users per day and feed type.

    Actions are collapsed to (day, type, feed, tenant, user) with per-kind counts
    first, so the distinct counts run on those tuples.
    """
    actions = table(spark, root, "feed_actions").select("dt", "feed_kind", "eid", "employee_id", "p_feed_id")
    enriched = with_feed_attributes(actions, table(spark, root, "feed_cells"), ["p_feed_type"])
    base = enriched.groupBy("dt", "p_feed_type", "p_feed_id", "eid", "employee_id").agg(
        F.count_if(F.col("feed_kind") == "reply").alias("_r"),
        F.count_if(F.col("feed_kind") == "receipt").alias("_c"),
        F.count_if(F.col("feed_kind") == "like").alias("_l"))
    user = F.when(F.col("eid").isNotNull() & F.col("employee_id").isNotNull(), F.struct("eid", "employee_id"))
    return base.groupBy("dt", "p_feed_type").agg(
        F.sum("_r").cast("bigint").alias("replies"),
        F.sum("_c").cast("bigint").alias("receipts"),
        F.sum("_l").cast("bigint").alias("likes"),
        F.count_distinct("p_feed_id").alias("feeds"),
        F.count_distinct(user).alias("users"),
    )


def approval_latency_by_plan(spark: SparkSession, root: str | None) -> DataFrame:
    """Reply count, mean, exact lower median and maximum of approval minutes per
    day and feed plan type. ``percentile_disc`` keeps counts per distinct value and
    merges them map-side, so a large group is never sorted in one task."""
    replies = table(spark, root, "feed_actions").where(
        (F.col("feed_kind") == "reply") & F.col("p_approve_minutes").isNotNull()
    ).select("dt", "eid", "p_feed_id", "p_approve_minutes")
    enriched = with_feed_attributes(replies, table(spark, root, "feed_cells"), ["p_feed_plan_type"])
    return enriched.groupBy("dt", "p_feed_plan_type").agg(
        F.count(F.lit(1)).alias("replies"),
        F.avg("p_approve_minutes").alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY p_approve_minutes)").cast("int").alias("median_minutes"),
        F.max("p_approve_minutes").alias("max_minutes"),
    )
