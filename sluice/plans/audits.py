"""Data audits: late and repeated rows, dimension checks, cross-feed activity and
device-linked identity clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import partition_day
from sluice.operators.components import connected_components
from sluice.plans.common import table
from sluice.session import shared_dir

# Fact tables and the column holding each row's event time.
FACT_TABLES = ("server_actions", "api_calls", "chat_sessions", "chat_messages", "workitem_messages", "user_logins",
               "feed_actions")
TIME_COLUMNS = {"server_actions": "visit_time", "api_calls": "_time", "chat_sessions": "create_session_time",
                "chat_messages": "general_message_time", "workitem_messages": "igt_message_time",
                "user_logins": "time"}
FEED_TIME_COLUMNS = {"reply": "sendfeed_reply_time", "receipt": "sent_receipt_time", "like": "feedlike_time"}


def event_time(name: str):
    """The event time of a row of fact table ``name``."""
    if name == "feed_actions":
        expr = F.when(F.lit(False), F.lit(None).cast("timestamp"))
        for kind, col in FEED_TIME_COLUMNS.items():
            expr = expr.when(F.col("feed_kind") == kind, F.col(col))
        return expr
    return F.col(TIME_COLUMNS[name])
DAY_MICROS = 86_400_000_000


def late_row_audit(spark: SparkSession, root: str | None) -> DataFrame:
    """Per fact table and partition day: rows, rows without time, rows whose event
    time is before the partition day, more than a day before, and the largest lag.
    Rows whose partition names no real day are counted, but never late."""
    parts = []
    for name in FACT_TABLES:
        src, t = table(spark, root, name), event_time(name)
        start = F.unix_date(partition_day("dt")).cast("bigint") * F.lit(DAY_MICROS)
        parts.append(src.select(F.lit(name).alias("table_name"), "dt",
                                F.unix_micros(t).alias("_t"), start.alias("_start")))
    rows = reduce(DataFrame.unionByName, parts)
    lag = F.col("_start") - F.col("_t")
    late = F.col("_t") < F.col("_start")
    return rows.groupBy("table_name", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_t").isNull()).alias("no_time"),
        F.count_if(late).alias("late"),
        F.count_if(lag > F.lit(DAY_MICROS)).alias("late_1d"),
        F.max(F.when(late, lag / F.lit(3_600_000_000.0))).alias("max_lag_hours"),
    )


def row_fingerprint(columns):
    """Two 64-bit hashes of a row, over its columns in opposite orders. NULLs are
    hashed as values of their own, since the hash function itself skips them."""
    values = [value for c in columns for value in (F.col(c), F.isnull(c))]
    return F.xxhash64(*values).alias("_forward"), F.xxhash64(*reversed(values)).alias("_backward")


def duplicate_row_audit(spark: SparkSession, root: str | None) -> DataFrame:
    """Per fact table and partition day: rows, distinct rows, extra copies and
    repeated groups (rows equal in every column, NULLs equal). Copies are combined
    map-side, so a row repeated millions of times costs one partial row per task.

    Rows are compared by their 128-bit fingerprints, so that no whole row is
    shuffled. Two different rows of a day would count as copies if both hashes
    agreed; among a trillion rows the chance of one such pair is about 1 in 10^15.
    """
    parts = []
    for name in FACT_TABLES:
        src = table(spark, root, name)
        parts.append(src.select(F.lit(name).alias("table_name"), "dt", *row_fingerprint(src.columns)))
    rows = reduce(DataFrame.unionByName, parts)
    groups = rows.groupBy("table_name", "dt", "_forward", "_backward").agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("table_name", "dt").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).alias("extra_copies"), F.count_if(F.col("_n") > 1).alias("repeated_groups"))


def _valid_day(c: str):
    return F.date_format(partition_day(c), "yyyyMMdd") == F.col(c)


def version_findings(dim: DataFrame) -> DataFrame:
    """Findings per tenant id: missing fields, bad dates, reversed ranges,
    overlapping versions and repeated rows. The dimension is only read.

    Overlapping pairs are counted with a sweep instead of a self-join: ordering a
    tenant's valid versions by begin date, version i overlaps every earlier one
    except those that ended before it began, so the pair count is
    ``sum(position_i - 1 - ended_before_i)``; pairs of identical rows are then
    taken out.
    """
    cols = dim.columns
    valid_b, valid_e = _valid_day("sk_begin_date"), _valid_day("sk_end_date")
    flags = dim.select(
        "enterprise_id",
        (F.coalesce(F.col("enterprise_account"), F.lit("")) == "") | F.col("sk_begin_date").isNull()
        | F.col("sk_end_date").isNull() | F.col("run_status").isNull(),
        (F.col("sk_begin_date").isNotNull() & ~F.coalesce(valid_b, F.lit(False)))
        | (F.col("sk_end_date").isNotNull() & ~F.coalesce(valid_e, F.lit(False))),
        F.coalesce(valid_b & valid_e & (F.col("sk_end_date") < F.col("sk_begin_date")), F.lit(False)),
    ).toDF("enterprise_id", "missing_field", "bad_date", "end_before_begin")
    simple = flags.groupBy("enterprise_id").agg(
        F.count_if("missing_field").alias("missing_field"), F.count_if("bad_date").alias("bad_date"),
        F.count_if("end_before_begin").alias("end_before_begin"))

    copies = dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ordered = F.coalesce(_valid_day("sk_begin_date") & _valid_day("sk_end_date")
                         & (F.col("sk_begin_date") <= F.col("sk_end_date")), F.lit(False))
    repeated = copies.groupBy("enterprise_id").agg(
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        F.sum(F.when(ordered, F.col("_n") * (F.col("_n") - 1) / 2).otherwise(0)).alias("_same_pairs"))

    versions = dim.where(ordered).select("enterprise_id", "sk_begin_date", "sk_end_date")
    begins = versions.select("enterprise_id", F.col("sk_begin_date").alias("d"), F.lit(0).alias("k"))
    ends = versions.select("enterprise_id", F.col("sk_end_date").alias("d"), F.lit(1).alias("k"))
    w = Window.partitionBy("enterprise_id").orderBy("d", "k").rowsBetween(Window.unboundedPreceding, 0)
    sweep = begins.unionByName(ends).withColumns({
        "_pos": F.sum(1 - F.col("k")).over(w), "_ended": F.sum("k").over(w)})
    pairs = sweep.where(F.col("k") == 0).groupBy("enterprise_id").agg(
        F.sum(F.col("_pos") - 1 - F.col("_ended")).alias("_pairs"))
    overlap = pairs.join(repeated, "enterprise_id", "full").select(
        "enterprise_id", (F.coalesce("_pairs", F.lit(0)) - F.coalesce("_same_pairs", F.lit(0))).alias("overlap"),
        F.coalesce("repeated_row", F.lit(0)).alias("repeated_row"))
    wide = simple.join(overlap, "enterprise_id", "full")
    problems = ["missing_field", "bad_date", "end_before_begin", "overlap", "repeated_row"]
    stacked = wide.select("enterprise_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("problem"), F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias("count"))
        for p in problems])).alias("x")).select("enterprise_id", "x.problem", "x.count")
    return stacked.where(F.col("count") > 0)


def dimension_version_checks(spark: SparkSession, root: str | None) -> DataFrame:
    """:func:`version_findings` of the tenant dimension."""
    return version_findings(table(spark, root, "tenant_versions"))


def cross_feed_user_activity(spark: SparkSession, root: str | None) -> DataFrame:
    """Per day and user: requests, logins, replies, receipts, likes and feeds touched."""
    def part(df, tenant, user, kind, feed=None):
        return df.select(F.col("dt").alias("day"), F.col(tenant).alias("tenant_id"), F.col(user).alias("user_id"),
                         kind.alias("_kind"), (F.col(feed) if feed else F.lit(None).cast("bigint")).alias("_feed"))
    log = part(table(spark, root, "server_actions"), "eid", "employee_id", F.lit("request"))
    logins = part(table(spark, root, "user_logins"), "enterprise_id", "user_id", F.lit("login"))
    feeds = part(table(spark, root, "feed_actions"), "eid", "employee_id", F.col("feed_kind"), "p_feed_id")
    rows = log.unionByName(logins).unionByName(feeds).where(
        F.col("tenant_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("day", "tenant_id", "user_id").agg(
        *[F.count_if(F.col("_kind") == k).alias(n) for k, n in
          (("request", "requests"), ("login", "logins"), ("reply", "replies"), ("receipt", "receipts"),
           ("like", "likes"))],
        F.count_distinct("_feed").alias("feeds_touched"))


INVALID_DEVICES = ("", "null", "NULL")


def user_device_edges(spark: SparkSession, root: str | None) -> DataFrame:
    """Distinct (tenant_id, user_id, device_id) links from the request log and logins."""
    a = table(spark, root, "server_actions").select(
        F.col("eid").alias("tenant_id"), F.col("employee_id").alias("user_id"), "device_id")
    b = table(spark, root, "user_logins").select(
        F.col("enterprise_id").alias("tenant_id"), "user_id", "device_id")
    return a.unionByName(b).where(
        F.col("tenant_id").isNotNull() & F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
        & ~F.col("device_id").isin(list(INVALID_DEVICES))).distinct()


def connected_users(edges: DataFrame) -> DataFrame:
    """Label every user with the smallest (tenant_id, user_id) of its connected
    part of the user-device graph; returns ``(u, label)`` with ``u`` a struct.

    Each user of a device is linked to the device's smallest user, so a device
    adds as many links as it has users. Users without a shared device are their
    own component.
    """
    links = edges.select(F.struct("tenant_id", "user_id").alias("u"), "device_id")
    hubs = links.groupBy("device_id").agg(F.min("u").alias("hub"), F.count(F.lit(1)).alias("_users"))
    shared = links.join(hubs.where("_users > 1"), "device_id").select(F.col("u").alias("a"), F.col("hub").alias("b"))
    labels = connected_components(shared).select(F.col("node").alias("u"), F.col("component").alias("label"))
    everyone = links.select("u").distinct()
    return everyone.join(labels, "u", "left").select("u", F.coalesce("label", "u").alias("label"))


def device_user_components(spark: SparkSession, root: str | None) -> DataFrame:
    """Identity clusters of users linked through shared devices."""
    shared_dir(spark)
    # Read the two sources once; every later step reuses the stored edge list.
    edges = user_device_edges(spark, root).checkpoint()
    labels = connected_users(edges).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    devices = edges.select(F.struct("tenant_id", "user_id").alias("u"), "device_id").join(labels, "u").groupBy(
        "label").agg(F.count_distinct("device_id").alias("devices"))
    return labels.join(sizes, "label").join(devices, "label").select(
        F.col("u.tenant_id").alias("tenant_id"), F.col("u.user_id").alias("user_id"),
        F.col("label.tenant_id").alias("comp_tenant"), F.col("label.user_id").alias("comp_user"),
        "users", "devices")
