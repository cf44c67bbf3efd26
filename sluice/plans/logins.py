"""Logins: login and login-statistic feeds and the login reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.cleaning import EPOCH, EPOCH_DAY, MISSING_NUMBER, fill_sentinels
from sluice.functions.dates import utc_day
from sluice.functions.identity import user_key
from sluice.operators.records import union_feeds
from sluice.plans.common import day_or_latest, deliver_flat, table
from sluice.sources.tables import scan_partition

LOGIN_EVENT = "b_user_login_cgi"
STATISTIC_EVENT = "b_user_login_statistic"
LOGIN_TEXT = ("client_version", "device_id", "ip", "os_version", "date_version", "mobile",
              "enterprise_account", "account", "action")
LOGIN_NUMBERS = ("enterprise_id", "platform", "user_id", "business_code", "login_type")
LOGIN_OUT = ("distinct_id", "event", "client_version", "DeviceID", "EnterpriseID", "ip", "OSVersion", "platform",
             "date_version", "event_time", "UserID", "business_code", "login_type", "mobile", "enterprise_account",
             "account", "action", "FullUserID")
STAT_OUT = ("distinct_id", "event", "business_code", "platform", "client_version", "os_version", "total_count", "dt")
DAILY_OUT = LOGIN_OUT + ("total_count", "os_version", "dt", "feed")
INVALID_DEVICES = ("", "null", "NULL")


def shape_logins(logins: DataFrame, keep=()) -> DataFrame:
    """Login rows -> typed login events. Only NULLs are replaced; ``'null'`` text stays."""
    defaults = {**dict.fromkeys(LOGIN_TEXT, ""), **dict.fromkeys(LOGIN_NUMBERS, MISSING_NUMBER), "time": EPOCH}
    filled = fill_sentinels(logins, defaults)
    return filled.select(
        F.col("enterprise_id").cast("string").alias("distinct_id"),
        F.lit(LOGIN_EVENT).alias("event"),
        "client_version",
        F.col("device_id").alias("DeviceID"),
        F.col("enterprise_id").alias("EnterpriseID"),
        "ip",
        F.col("os_version").alias("OSVersion"),
        "platform",
        "date_version",
        F.col("time").alias("event_time"),
        F.col("user_id").alias("UserID"),
        F.col("business_code").cast("string").alias("business_code"),
        "login_type", "mobile", "enterprise_account", "account", "action",
        user_key("enterprise_id", "user_id").alias("FullUserID"),
        *keep,
    )


def login_events_of(logins: DataFrame, run_date: str) -> DataFrame:
    return shape_logins(scan_partition(logins, run_date))


def login_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed login events of one day (default: the newest day present)."""
    logins = table(spark, root, "user_logins")
    return login_events_of(logins, day_or_latest(logins, run_date))


def statistic_events_of(stats: DataFrame) -> DataFrame:
    filled = fill_sentinels(stats, {
        "business_code": "", "client_version": "", "os_version": "", "platform": MISSING_NUMBER,
        "total_count": MISSING_NUMBER, "dt": EPOCH_DAY,
    })
    return filled.select(F.col("dt").alias("distinct_id"), F.lit(STATISTIC_EVENT).alias("event"),
                         "business_code", "platform", "client_version", "os_version", "total_count", "dt")


def login_statistic_events(spark: SparkSession, root: str | None) -> DataFrame:
    """Typed statistic events of the whole login statistics table (all dates)."""
    return statistic_events_of(table(spark, root, "login_stats"))


def _selected(selector: int) -> tuple[bool, bool]:
    if selector not in (0, 1, 2):
        raise ValueError("selector must be 0 (both feeds), 1 (logins) or 2 (statistics)")
    return selector in (0, 1), selector in (0, 2)


def daily_login_feeds(spark: SparkSession, root: str | None, run_date: str | None = None,
                      selector: int = 0) -> DataFrame:
    """Login events of a day and/or the full statistics, tagged by ``feed``."""
    with_logins, with_stats = _selected(selector)
    logins = table(spark, root, "user_logins")
    day = day_or_latest(logins, run_date) if with_logins else (run_date or "19700101")
    # Both branches keep the columns; an unselected one is an empty relation
    # that the optimizer removes from the plan.
    frames = {
        "login": login_events_of(logins, day).where(F.lit(with_logins)),
        "statistic": login_statistic_events(spark, root).where(F.lit(with_stats)),
    }
    return union_feeds(frames).select(*DAILY_OUT)


def deliver_daily_logins(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                         run_date: str, selector: int = 0, writers: int | None = 12, shuffle: bool = True):
    """Deliver the selected login feeds as one run with one failure counter
    (at most ``writers`` senders)."""
    flat = daily_login_feeds(spark, root, run_date, selector).drop("feed")
    return deliver_flat(flat, transport, project, out_dir, "daily_login_feeds", run_date,
                        writers=writers, shuffle=shuffle)


# ---------------------------------------------------------------- reports


def login_failure_rates(spark: SparkSession, root: str | None) -> DataFrame:
    """Failed share of logins with a known outcome per day, platform and client version."""
    logins = table(spark, root, "user_logins")
    agg = logins.groupBy("dt", "platform", F.coalesce("client_version", F.lit("")).alias("client_version")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.col("business_code").isNull()).alias("unknown"),
        F.count_if(F.col("business_code") != 0).alias("failed"),
    )
    known = F.col("logins") - F.col("unknown")
    return agg.withColumn("failure_rate", F.when(known > 0, F.col("failed") / known))


RECONCILE_KEYS = ("dt", "business_code", "platform", "client_version", "os_version")


def login_stats_reconciliation(spark: SparkSession, root: str | None) -> DataFrame:
    """Raw login counts against the pre-aggregated statistics, per group key."""
    def keyed(df: DataFrame) -> list:
        return [
            F.col("dt"),
            F.coalesce(F.col("business_code").cast("string"), F.lit("")).alias("business_code"),
            F.coalesce(F.col("platform"), F.lit(MISSING_NUMBER)).alias("platform"),
            F.coalesce(F.col("client_version"), F.lit("")).alias("client_version"),
            F.coalesce(F.col("os_version"), F.lit("")).alias("os_version"),
        ]

    logins = table(spark, root, "user_logins")
    stats = table(spark, root, "login_stats").where(F.col("dt").isNotNull())
    raw = logins.groupBy(*keyed(logins)).agg(F.count(F.lit(1)).alias("raw_count"))
    agg = stats.groupBy(*keyed(stats)).agg(F.coalesce(F.sum("total_count"), F.lit(0)).alias("stat_count"))
    joined = raw.join(agg, list(RECONCILE_KEYS), "full")
    return joined.select(
        *RECONCILE_KEYS,
        F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
        F.coalesce("stat_count", F.lit(0)).cast("bigint").alias("stat_count"),
    ).withColumn("difference", F.col("raw_count") - F.col("stat_count"))


def _devices(logins: DataFrame) -> DataFrame:
    return logins.where(F.col("device_id").isNotNull() & ~F.col("device_id").isin(list(INVALID_DEVICES)))


def new_devices_per_day(spark: SparkSession, root: str | None) -> DataFrame:
    """Devices seen for the first time, and devices active, per tenant and UTC day."""
    logins = _devices(table(spark, root, "user_logins")).where(
        F.col("enterprise_id").isNotNull() & F.col("time").isNotNull())
    active = logins.select("enterprise_id", "device_id", utc_day("time").alias("day")).distinct()
    first = active.groupBy("enterprise_id", "device_id").agg(F.min("day").alias("first_day"))
    flagged = active.join(first, ["enterprise_id", "device_id"])
    return flagged.groupBy("day", "enterprise_id").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_devices"),
        F.count(F.lit(1)).alias("active_devices"))


def login_retention(spark: SparkSession, root: str | None) -> DataFrame:
    """How many of each day's new users log in again on each later day (UTC days).

    A user is new on the day of the first login in the table; day 0 is that day.
    """
    logins = table(spark, root, "user_logins").where(
        F.col("enterprise_id").isNotNull() & F.col("user_id").isNotNull() & F.col("time").isNotNull())
    # Each user's set holds one entry per active day, however many logins there are.
    users = logins.groupBy("enterprise_id", "user_id").agg(F.collect_set(utc_day("time")).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    since = F.date_diff(F.to_date("day", "yyyyMMdd"), F.to_date("cohort_day", "yyyyMMdd"))
    counts = active.groupBy("cohort_day", since.alias("days_since")).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max("users").over(Window.partitionBy("cohort_day"))  # day 0 has every user of the cohort
    return counts.withColumn("cohort_users", whole).withColumn("retention", F.col("users") / F.col("cohort_users"))


def approx_distinct_devices(spark: SparkSession, root: str | None, lg_k: int = 14) -> DataFrame:
    """Logins and an HLL-sketch estimate (about 0.8% error) of distinct device
    texts per day and platform; sketches merge map-side."""
    logins = _devices(table(spark, root, "user_logins"))
    return logins.groupBy("dt", "platform").agg(
        F.count(F.lit(1)).alias("logins"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).cast("double").alias("devices_est"))
