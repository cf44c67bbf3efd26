"""Server request log: 'CEP' action events and the request-log reports."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.cleaning import EPOCH, LOOPBACK_IP, MISSING_NUMBER, clean_null_text, fill_null
from sluice.functions.dates import utc_day
from sluice.functions.identity import user_key
from sluice.functions.paths import normalize_event_name, path_parts, with_action_hierarchy
from sluice.operators.enrich import backfill_from_dictionary
from sluice.operators.records import escape_reserved, fan_out_events, to_records
from sluice.plans.common import day_or_latest, deliver_records, hour_or_latest, table
from sluice.sources.dictionary import scan_dictionary
from sluice.sources.tables import normalize_date, scan_partition

ACTION_EVENT = "CEP"
TEXT_COLUMNS = ("device_id", "inner_pro_version", "os_version", "browser_version", "browser", "version_name")
NUMBER_COLUMNS = ("platform", "duration", "eid", "employee_id", "service_type")
LOG_COLUMNS = (
    "action", "platform", "device_id", "employee_ip", "visit_time", "duration", "inner_pro_version", "eid",
    "employee_id", "service_type", "os_version", "browser_version", "browser", "version_name", "dt", "hr",
)
ACTION_EVENT_COLUMNS = (
    "distinct_id", "event", "EventValue", "Platform", "DeviceID", "IP", "event_ip", "event_time", "Duration",
    "ProductVersion", "EnterpriseID", "UserID", "ServiceType", "OSVersion", "BrowserVersion", "Browser",
    "FullAction", "FirstActionName", "SecondActionName", "LastActionName", "VersionName", "FullUserID",
)
CUBE_COLUMNS = ("dt", "platform", "browser")


def clean_log(log: DataFrame) -> DataFrame:
    """Sentinels on numbers and times, empty text for NULL or ``'null'`` strings,
    the loopback address for a missing IP; ``action`` only loses NULL."""
    types = {f.name: f.dataType for f in log.schema.fields}
    cleaned = {c: fill_null(c, MISSING_NUMBER, types[c]) for c in NUMBER_COLUMNS}
    cleaned.update({c: clean_null_text(c) for c in TEXT_COLUMNS})
    cleaned["employee_ip"] = clean_null_text("employee_ip", LOOPBACK_IP)
    cleaned["visit_time"] = fill_null("visit_time", EPOCH)
    cleaned["action"] = F.coalesce(F.col("action"), F.lit(""))
    return log.withColumns(cleaned)


def shape_action_events(cleaned: DataFrame, dictionary: DataFrame, keep=()) -> DataFrame:
    """Cleaned log rows -> typed 'CEP' events with hierarchy and version name."""
    named = backfill_from_dictionary(cleaned, dictionary, "inner_pro_version", "version_name", "_version")
    named = with_action_hierarchy(named, "action", "_h")
    h = F.col("_h")
    return named.select(
        F.col("eid").cast("string").alias("distinct_id"),
        F.lit(ACTION_EVENT).alias("event"),
        F.lit(ACTION_EVENT).alias("EventValue"),
        F.col("platform").alias("Platform"),
        F.col("device_id").alias("DeviceID"),
        F.col("employee_ip").alias("IP"),
        F.col("employee_ip").alias("event_ip"),
        F.col("visit_time").alias("event_time"),
        F.col("duration").alias("Duration"),
        F.col("inner_pro_version").alias("ProductVersion"),
        F.col("eid").alias("EnterpriseID"),
        F.col("employee_id").alias("UserID"),
        F.col("service_type").alias("ServiceType"),
        F.col("os_version").alias("OSVersion"),
        F.col("browser_version").alias("BrowserVersion"),
        F.col("browser").alias("Browser"),
        F.col("action").alias("FullAction"),
        h["FirstActionName"].alias("FirstActionName"),
        h["SecondActionName"].alias("SecondActionName"),
        h["LastActionName"].alias("LastActionName"),
        F.col("_version").alias("VersionName"),
        user_key("eid", "employee_id").alias("FullUserID"),
        *keep,
    )


def action_events(log: DataFrame, versions: DataFrame, run_date: str | None, hour: str | None = None,
                  keep=()) -> DataFrame:
    """'CEP' events of one day or hour (or of the whole log with ``run_date=None``)."""
    src = log.select(*LOG_COLUMNS)
    if run_date is not None:
        src = scan_partition(src, run_date, hour)
    return shape_action_events(clean_log(src), scan_dictionary(versions), keep=keep)


def action_events_daily(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed 'CEP' events of one day (default: the newest day present)."""
    log = table(spark, root, "server_actions")
    return action_events(log, table(spark, root, "version_names"), day_or_latest(log, run_date))


def action_events_hourly(spark: SparkSession, root: str | None, run_date: str | None = None,
                         hour: str | None = None) -> DataFrame:
    """Typed 'CEP' events of one hour (default: the newest hour present)."""
    log = table(spark, root, "server_actions")
    day, hr = hour_or_latest(log, run_date, hour)
    return action_events(log, table(spark, root, "version_names"), day, hr)


def action_records(flat: DataFrame) -> DataFrame:
    """Records of action events; reserved property names are escaped."""
    return escape_reserved(to_records(flat))


def deliver_action_events(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                          run_date: str, hour: str | None = None, writers: int | None = None, shuffle: bool = True):
    """Run the action feed of an hour (20 writers by default) or of a day (no cap)."""
    log = table(spark, root, "server_actions")
    flat = action_events(log, table(spark, root, "version_names"), normalize_date(run_date), hour)
    if writers is None and hour is not None:
        writers = 20
    job = "action_events_hourly" if hour is not None else "action_events_daily"
    return deliver_records(action_records(flat), transport, project, out_dir, job, run_date, writers=writers, shuffle=shuffle)


def path_events(flat: DataFrame) -> DataFrame:
    """Each 'CEP' event plus a copy named after its escaped path name."""
    staged = with_action_hierarchy(flat, "FullAction", "_h")
    second = normalize_event_name(F.col("_h")["PathName"])
    return fan_out_events(staged, second).select(*ACTION_EVENT_COLUMNS)


def action_path_events(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Two events per request of a day: 'CEP' and one named after its path."""
    return path_events(action_events_daily(spark, root, run_date))


def deliver_action_path_events(spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
                               run_date: str | None = None, writers: int | None = None, shuffle: bool = True):
    """Deliver both events of each request of a day."""
    day = day_or_latest(table(spark, root, "server_actions"), run_date)
    records = action_records(action_path_events(spark, root, day))
    return deliver_records(records, transport, project, out_dir, "action_path_events", day, writers=writers, shuffle=shuffle)


# ---------------------------------------------------------------- catalog reports


def classify_action_paths(spark: SparkSession, root: str | None) -> DataFrame:
    """Every distinct request path with its request count and four-level hierarchy.

    Counting happens before classification, so the string work runs once per
    distinct path rather than once per request.
    """
    log = table(spark, root, "server_actions")
    per_path = log.groupBy(F.coalesce(F.col("action"), F.lit("")).alias("action")).agg(
        F.count(F.lit(1)).alias("requests"))
    h = F.col("_h")
    return with_action_hierarchy(per_path, "action", "_h").select(
        "action", "requests", h["PathName"].alias("PathName"), h["FirstActionName"].alias("FirstActionName"),
        h["SecondActionName"].alias("SecondActionName"), h["LastActionName"].alias("LastActionName"))


def version_dictionary(spark: SparkSession, root: str | None) -> DataFrame:
    """One display name per product version code (the greatest non-NULL name)."""
    return scan_dictionary(table(spark, root, "version_names"))


def hourly_request_volume(spark: SparkSession, root: str | None) -> DataFrame:
    """Requests, users and tenants per partition hour and platform.

    Rows are collapsed to (hour, platform, tenant, user) with counts first, so the
    two distinct counts work on those tuples instead of every request.
    """
    log = table(spark, root, "server_actions")
    base = log.groupBy("dt", "hr", "platform", "eid", "employee_id").agg(F.count(F.lit(1)).alias("_n"))
    user = F.when(F.col("eid").isNotNull() & F.col("employee_id").isNotNull(), F.struct("eid", "employee_id"))
    return base.groupBy("dt", "hr", "platform").agg(
        F.sum("_n").cast("bigint").alias("requests"), F.count_distinct(user).alias("users"),
        F.count_distinct("eid").alias("tenants"))


def _activity(log: DataFrame) -> DataFrame:
    return log.where(F.col("eid").isNotNull() & F.col("employee_id").isNotNull() & F.col("visit_time").isNotNull())


def daily_active_users(spark: SparkSession, root: str | None) -> DataFrame:
    """Exact distinct users and requests per tenant per UTC activity day."""
    log = _activity(table(spark, root, "server_actions"))
    return log.groupBy(utc_day("visit_time").alias("day"), "eid").agg(
        F.count_distinct("employee_id").alias("active_users"), F.count(F.lit(1)).alias("requests"))


def approx_daily_active_users(spark: SparkSession, root: str | None, lg_k: int = 14) -> DataFrame:
    """Distinct users per tenant per day from an HLL sketch (2^``lg_k`` buckets,
    about 0.8% relative error), with exact request counts.

    The sketch keeps exact hash lists while a group is small and switches to
    buckets as it grows, so small tenants are not blurred by bucket collisions;
    sketches merge map-side, so memory per group is bounded however large the
    tenant."""
    log = _activity(table(spark, root, "server_actions"))
    return log.groupBy(utc_day("visit_time").alias("day"), "eid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k)).cast("double").alias("active_users_est"),
        F.count(F.lit(1)).alias("requests"))


def version_adoption(spark: SparkSession, root: str | None) -> DataFrame:
    """Share of each day's requests by version name after dictionary backfill."""
    log = table(spark, root, "server_actions").select("dt", "inner_pro_version", "version_name")
    cleaned = log.withColumns({c: clean_null_text(c) for c in ("inner_pro_version", "version_name")})
    named = backfill_from_dictionary(cleaned, scan_dictionary(table(spark, root, "version_names")),
                                     "inner_pro_version", "version_name", "VersionName")
    counts = named.groupBy("dt", "VersionName").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("dt")
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(w))


def request_volume_cube(spark: SparkSession, root: str | None) -> DataFrame:
    """Requests and users over all grouping sets of (day, platform, browser).

    Rows are first collapsed to distinct (day, platform, browser, user) with their
    request counts. Each user's tuples are then sorted, and the first one in every
    group of a grouping set stands for the user there, so that distinct users become
    plain sums. Only these sums per (day, platform, browser) go through the cube.
    """
    log = table(spark, root, "server_actions").withColumn("browser", clean_null_text("browser"))
    known = F.col("eid").isNotNull() & F.col("employee_id").isNotNull()
    user = {"_eid": F.when(known, F.col("eid")), "_employee": F.when(known, F.col("employee_id"))}
    tuples = log.select(*CUBE_COLUMNS, *(c.alias(name) for name, c in user.items())).groupBy(*CUBE_COLUMNS, *user).agg(
        F.count(F.lit(1)).alias("_n"))
    first = {CUBE_COLUMNS: F.lit(True)}
    # The starts of these three orders are all other grouping sets.
    for order in (("dt", "platform", "browser"), ("platform", "browser"), ("browser", "dt")):
        before = f"_before_{'_'.join(order)}"
        tuples = tuples.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy(*user).orderBy(*order)))
        differs = F.col(before).isNull()
        first.setdefault((), differs)
        for k, column in enumerate(order, 1):
            differs = differs | ~F.col(before)[column].eqNullSafe(F.col(column))
            first.setdefault(tuple(c for c in CUBE_COLUMNS if c in order[:k]), differs)
    # Numbered like grouping_id(): a bit is set for each column that is not in the grouping set.
    sets = [tuple(c for c, left_out in zip(CUBE_COLUMNS, bits) if not left_out) for bits in product((0, 1), repeat=3)]
    cells = tuples.groupBy(*CUBE_COLUMNS).agg(
        F.sum("_n").alias("_n"),
        F.array(*(F.count_if(F.col("_eid").isNotNull() & first[s]) for s in sets)).alias("_users"))
    return cells.cube(*CUBE_COLUMNS).agg(
        F.grouping("dt").cast("boolean").alias("g_dt"),
        F.grouping("platform").cast("boolean").alias("g_platform"),
        F.grouping("browser").cast("boolean").alias("g_browser"),
        F.sum("_n").cast("bigint").alias("requests"),
        F.sum(F.col("_users")[F.grouping_id().cast("int")]).alias("users"),
    )


def top_actions_per_tenant(spark: SparkSession, root: str | None, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` most requested path names (ties by name).

    Many raw paths share a name, so requests are named before they are counted and
    few counts are left to shuffle. Blank paths, which have no name, are found by the
    path itself: a filter on the name would work it out twice for each request. The
    rank filter lets Spark keep only the top ``k`` per tenant in every partition
    before the final sort, so a tenant with very many distinct paths never sorts them
    all in one task.
    """
    log = table(spark, root, "server_actions").where(F.col("eid").isNotNull() & ~path_parts("action")["_path_blank"])
    named = with_action_hierarchy(log, "action", "_h").select("eid", F.col("_h")["PathName"].alias("PathName"))
    counts = named.groupBy("eid", "PathName").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("eid").orderBy(F.col("requests").desc(), F.col("PathName").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "eid", "rank", "PathName", "requests")


# ---------------------------------------------------------------- sessions

SESSION_GAP_SECONDS = 30 * 60


def sessionize(events: DataFrame, user_cols, time_col: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``events`` with a ``session`` number that all events of one session of a user share.

    A new session starts at a user's first event and whenever the gap to the
    previous event exceeds ``gap_seconds`` (an equal gap continues it). Time is cut
    into intervals of ``gap_seconds``. Events of one interval are never further
    apart than that, so they are in one session, named after the interval it starts
    in. Only the first and last event of each interval are compared across
    intervals: the window per user is bounded by the number of intervals, and the
    events of a very active user stay spread over many tasks. Users and times must
    not be NULL.
    """
    users = list(user_cols)
    events = events.withColumn("_interval", F.floor(F.unix_seconds(F.col(time_col)) / F.lit(gap_seconds)))
    micros = F.unix_micros(F.col(time_col))
    intervals = events.groupBy(*users, "_interval").agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"))
    by_user = Window.partitionBy(*users).orderBy("_interval")
    intervals = intervals.withColumn("_gap", F.col("_first") - F.lag("_last").over(by_user))
    starts = F.col("_gap").isNull() | (F.col("_gap") > F.lit(gap_seconds * 1_000_000))
    intervals = intervals.withColumn("_start", F.when(starts, F.col("_interval"))).select(
        *users, "_interval", F.max("_start").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    # An interval that starts a session is its own session number, so only the others are joined.
    # They grow with the events, so they are merged and not broadcast.
    continued = intervals.where(F.col("session") < F.col("_interval")).hint("merge")
    return events.join(continued, [*users, "_interval"], "left").withColumn(
        "session", F.coalesce("session", "_interval")).drop("_interval")


def request_sessions(spark: SparkSession, root: str | None) -> DataFrame:
    """Activity sessions per user (more than 30 minutes of inactivity splits them)."""
    log = _activity(table(spark, root, "server_actions")).select("eid", "employee_id", "visit_time", "action")
    return sessionize(log, ["eid", "employee_id"], "visit_time").groupBy("eid", "employee_id", "session").agg(
        F.min("visit_time").alias("session_start"), F.max("visit_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_distinct("action").alias("distinct_actions"),
    ).drop("session")
