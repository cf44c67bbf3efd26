"""Tenant activity from all logs: activity and loss flags, sales departments, and users of any range of days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.cleaning import default_blank_key
from sluice.functions.dates import partition_day, utc_day
from sluice.operators.dimension import dimension_current, drop_blank_rows
from sluice.operators.records import to_records
from sluice.operators.resolve import RESOLVED, resolve_tenant
from sluice.plans.audits import cross_feed_user_activity
from sluice.plans.common import day_or_latest, deliver_records, table
from sluice.plans.messaging import SESSION_FEEDS, UNRESOLVED_MESSAGING
from sluice.plans.profiles import PROFILE_SET
from sluice.session import run_dir

#: Days in each activity window, the run date included.
WINDOWS = {"daily": 1, "weekly": 7, "monthly": 30}
#: Days that a bitmap covers: the longest window and the one before it.
DAYS = 2 * max(WINDOWS.values())


def _messaging_activity(spark: SparkSession, root: str | None) -> DataFrame:
    """(tenant_id, user_id, dt) of messages and chat sessions, each account resolved as of its own day.

    Accounts and users are collapsed first, so the join sees each of them once a day.
    """
    parts = []
    for name in ("chat_sessions", "chat_messages", "workitem_messages"):
        rows = table(spark, root, name)
        nobody = F.lit(False)
        if name == "chat_sessions":  # sessions without an employee belong to no tenant
            rows, nobody = rows.where(F.col("session_kind").isin(*SESSION_FEEDS)), F.col("employee_id").isNull()
        parts.append(rows.where(~nobody).select(
            default_blank_key("enterprise_account").alias("_key"), F.col("employee_id").alias("user_id"), "dt"))
    seen = reduce(DataFrame.unionByName, parts).distinct()
    return resolve_tenant(seen, table(spark, root, "tenant_versions"), None, "_key", UNRESOLVED_MESSAGING).select(
        F.col(RESOLVED).alias("tenant_id"), "user_id", "dt")


def activity_days(activity: DataFrame, run_date: str) -> DataFrame:
    """One bitmap of days for each tenant and user: bit i is set if they acted i days before ``run_date``.

    ``activity`` has tenant_id, user_id (NULL: nobody known) and dt. Repeated rows set
    the same bit; a busy user is one row from each task.
    """
    age = F.date_diff(partition_day(F.lit(run_date)), partition_day("dt"))
    recent = activity.where((F.col("dt") <= run_date) & F.col("tenant_id").isNotNull()).withColumn("_age", age)
    recent = recent.where(F.col("_age").between(0, DAYS - 1))
    return recent.groupBy("tenant_id", "user_id").agg(F.bit_or(F.expr("shiftleft(1L, _age)")).alias("days"))


def _within(days: Column, first: int, length: int) -> Column:
    """Whether a bitmap has one of ``length`` days from ``first`` days ago on backwards."""
    return days.bitwiseAND(F.lit(((1 << length) - 1) << first)) != 0


def activity_flags(tenants: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Activity and loss flags and active users of each of ``tenants`` (enterprise_id)."""
    days = F.col("days")
    users = [F.count_if(F.col("user_id").isNotNull() & _within(days, 0, n)).alias(f"active_users_{w}") for w, n in WINDOWS.items()]
    totals = bitmaps.groupBy("tenant_id").agg(F.bit_or("days").alias("days"), *users)
    joined = tenants.select("enterprise_id").distinct().join(totals, F.col("enterprise_id") == F.col("tenant_id"), "left")
    joined = joined.withColumn("days", F.coalesce("days", F.lit(0)))

    def flag(condition: Column) -> Column:
        return F.when(condition, "Y").otherwise("N")

    lost = {w: n for w, n in WINDOWS.items() if n > 1}
    return joined.select(
        F.col("enterprise_id").cast("string").alias("distinct_id"),
        *[flag(_within(days, 0, n)).alias(f"active_{w}") for w, n in WINDOWS.items()],
        *[flag(_within(days, n, n) & ~_within(days, 0, n)).alias(f"active_lost_{w}") for w, n in lost.items()],
        *[F.coalesce(f"active_users_{w}", F.lit(0)).alias(f"active_users_{w}") for w in WINDOWS],
    )


def tenant_activity_flags(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Daily, weekly and monthly activity and loss flags of every current tenant, from one pass over each log."""
    log = table(spark, root, "server_actions")
    day = day_or_latest(log, run_date)
    sources = [(log, "eid", "employee_id"), (table(spark, root, "user_logins"), "enterprise_id", "user_id"),
               (table(spark, root, "feed_actions"), "eid", "employee_id")]
    activity = reduce(DataFrame.unionByName, [
        *(df.select(F.col(t).alias("tenant_id"), F.col(u).alias("user_id"), "dt") for df, t, u in sources),
        _messaging_activity(spark, root)])
    return activity_flags(dimension_current(table(spark, root, "tenant_versions")), activity_days(activity, day))


def deliver_activity_flags(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                           run_date: str | None = None, writers: int | None = 20, shuffle: bool = True):
    """Set the flags as properties of the tenants' profiles."""
    day = day_or_latest(table(spark, root, "server_actions"), run_date)
    records = to_records(tenant_activity_flags(spark, root, day), record_type=PROFILE_SET, event_col=None)
    return deliver_records(records, transport, project, out_dir, "tenant_activity_flags", day, writers=writers, shuffle=shuffle)


def department_activity_daily(spark: SparkSession, root: str | None) -> DataFrame:
    """Tenants, active tenants, their users, requests and logins of each sales department and day.

    Department '' stands for the active tenants that no department looks after. Users
    are counted for each tenant before the join, so a busy tenant is one row a day.
    """
    by_tenant = cross_feed_user_activity(spark, root).groupBy("day", "tenant_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("requests").alias("requests"), F.sum("logins").alias("logins"))
    partners = drop_blank_rows(table(spark, root, "partners"), "seller_account_dept_name").select(
        F.col("dt").alias("day"), F.col("enterprise_id").alias("tenant_id"), F.col("seller_account_dept_name").alias("department")).distinct()
    # A tenant of no department keeps a row of its own in the full join.
    both = partners.join(by_tenant, ["day", "tenant_id"], "full")
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("users", "requests", "logins")]
    return both.groupBy("day", F.coalesce("department", F.lit("")).alias("department")).agg(
        F.count(F.lit(1)).alias("tenants"), F.count("users").alias("active_tenants"), totals[0].alias("active_users"),
        totals[1].alias("requests"), totals[2].alias("logins"))


# ---------------------------------------------------------------- users of any range of days


def daily_user_summaries(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """One theta sketch of the users of each UTC day of activity: (day, users), at most 2**lg_k hashes a day."""
    known = log.where(F.col("eid").isNotNull() & F.col("employee_id").isNotNull() & F.col("visit_time").isNotNull())
    return known.groupBy(utc_day("visit_time").alias("day")).agg(
        F.theta_sketch_agg(F.xxhash64("eid", "employee_id"), lg_k).alias("users"))


def users_of_ranges(summaries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated active and new users of every range of days, from the daily sketches alone.

    Sketches are united day by day; those of earlier days are taken away to leave the
    users who are new.
    """
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    starts = summaries.select(F.col("day").alias("first_day"), F.theta_union_agg("users", lg_k).over(earlier).alias("before"))
    ranges = starts.join(summaries, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    united = ranges.select("first_day", F.col("day").alias("last_day"), "before", F.theta_union_agg("users", lg_k).over(so_far).alias("users"))
    new = F.coalesce(F.theta_difference("users", "before"), F.col("users"))
    return united.select("first_day", "last_day", F.theta_sketch_estimate("users").cast("double").alias("active_users_est"),
                         F.theta_sketch_estimate(new).cast("double").alias("new_users_est"))


def active_users_by_date_range(spark: SparkSession, root: str | None) -> DataFrame:
    """Store one summary for each day of the request log and answer every range of days from them."""
    path = f"{run_dir(spark, 'daily_users')}/summaries"
    daily_user_summaries(table(spark, root, "server_actions")).write.parquet(path)
    return users_of_ranges(spark.read.parquet(path))
