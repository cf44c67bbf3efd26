"""Open API calls: daily and hourly event feeds and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.cleaning import (
    EPOCH,
    MISSING_NUMBER,
    clean_null_text,
    default_blank_key,
    fill_null,
)
from sluice.functions.dates import utc_day, utc_format, utc_hour_start
from sluice.operators.dimension import ACTIVE_STATUS, OPEN_END, tenant_pairs_as_of
from sluice.operators.resolve import RESOLVED, resolve_tenant
from sluice.plans.common import day_or_latest, deliver_flat, hour_or_latest, table
from sluice.sources.tables import scan_partition

API_EVENT = "b_openapi_action"
UNRESOLVED_API = -1000
CALL_COLUMNS = ("elapse", "enterprise_account", "app_id", "error_code", "interface", "_time", "dt", "hr")
API_EVENT_COLUMNS = (
    "distinct_id", "event", "openapi_enterprise_id", "openapi_elapse", "openapi_enterprise_account",
    "openapi_app_id", "openapi_error_code", "openapi_interface", "openapi_action", "event_time",
)


def _shape_api(resolved: DataFrame, keep=()) -> DataFrame:
    return resolved.select(
        F.col(RESOLVED).cast("string").alias("distinct_id"),
        F.lit(API_EVENT).alias("event"),
        F.col(RESOLVED).alias("openapi_enterprise_id"),
        clean_null_text("elapse").alias("openapi_elapse"),
        clean_null_text("_key").alias("openapi_enterprise_account"),
        clean_null_text("app_id").alias("openapi_app_id"),
        fill_null("error_code", MISSING_NUMBER, "int").alias("openapi_error_code"),
        clean_null_text("interface").alias("openapi_interface"),
        F.lit(API_EVENT).alias("openapi_action"),
        fill_null("_time", EPOCH).alias("event_time"),
        *keep,
    )


def api_events(calls: DataFrame, versions: DataFrame, run_date: str, hour: str | None = None) -> DataFrame:
    """API call events of one day (or hour), attributed to the tenant owning each
    account on the run date.

    Only the ``dt``/``hr`` partition is read; the dimension is filtered to pairs
    valid on the run date before the left join; a miss is ``-1000`` and an
    account valid under k ids yields k events.
    """
    day = scan_partition(calls, run_date, hour, CALL_COLUMNS)
    keyed = day.withColumn("_key", default_blank_key("enterprise_account"))
    return _shape_api(resolve_tenant(keyed, versions, run_date, "_key", UNRESOLVED_API))


def api_events_by_day(calls: DataFrame, versions: DataFrame, days: list[str] | None = None) -> DataFrame:
    """:func:`api_events` for every partition day at once, each call resolved with
    its own ``dt`` as the run date; adds column ``dt``."""
    src = calls.select(*CALL_COLUMNS)
    if days is not None:
        src = src.where(F.col("dt").isin(days))
    keyed = src.withColumn("_key", default_blank_key("enterprise_account"))
    return _shape_api(resolve_tenant(keyed, versions, None, "_key", UNRESOLVED_API), keep=("dt",))


def api_events_daily(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Typed API events of ``run_date`` (default: the newest day present)."""
    calls = table(spark, root, "api_calls")
    return api_events(calls, table(spark, root, "tenant_versions"), day_or_latest(calls, run_date))


def api_events_hourly(
    spark: SparkSession, root: str | None, run_date: str | None = None, hour: str | None = None
) -> DataFrame:
    """Typed API events of one hour (default: the newest hour present)."""
    calls = table(spark, root, "api_calls")
    day, hr = hour_or_latest(calls, run_date, hour)
    return api_events(calls, table(spark, root, "tenant_versions"), day, hr)


def deliver_api_events(
    spark: SparkSession, root: str | None, transport, project: str, out_dir: str,
    run_date: str, hour: str | None = None, writers: int | None = None,
    shuffle: bool = True,
):
    """Run the API feed of a day (10 writers by default) or of an hour (no cap)."""
    calls = table(spark, root, "api_calls")
    flat = api_events(calls, table(spark, root, "tenant_versions"), run_date, hour)
    if writers is None and hour is None:
        writers = 10
    job = "api_events_hourly" if hour is not None else "api_events_daily"
    return deliver_flat(flat, transport, project, out_dir, job, run_date, writers=writers, shuffle=shuffle)


# ---------------------------------------------------------------- dimension reports


def tenant_as_of(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Distinct tenant id and account pairs valid and active on ``run_date``
    (default: the newest API call day)."""
    versions = table(spark, root, "tenant_versions")
    day = run_date or day_or_latest(table(spark, root, "api_calls"), None)
    return tenant_pairs_as_of(versions, day)


def current_tenants(spark: SparkSession, root: str | None) -> DataFrame:
    """Distinct open-ended versions (id, account, status), whatever their status."""
    versions = table(spark, root, "tenant_versions")
    return versions.where(F.col("sk_end_date") == OPEN_END).select(
        "enterprise_id", "enterprise_account", "run_status").distinct()


def ambiguous_accounts(spark: SparkSession, root: str | None, run_date: str | None = None) -> DataFrame:
    """Accounts valid under two or more tenant ids on the run date, and how many of
    that day's calls they duplicate."""
    calls = table(spark, root, "api_calls")
    day = day_or_latest(calls, run_date)
    pairs = tenant_pairs_as_of(table(spark, root, "tenant_versions"), day)
    multi = pairs.groupBy("enterprise_account").agg(
        F.count("enterprise_id").alias("ids"), F.sort_array(F.collect_list("enterprise_id")).alias("id_list")
    ).where(F.col("ids") >= 2)
    # Calls are counted per key map-side before meeting the (small) ambiguous set.
    per_key = (
        scan_partition(calls, day, None, ["enterprise_account"])
        .groupBy(default_blank_key("enterprise_account").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_calls"))
    )
    return multi.join(per_key, multi["enterprise_account"] == per_key["_key"], "left").select(
        "enterprise_account", "ids", "id_list", F.coalesce(F.col("_calls"), F.lit(0)).alias("calls_affected")
    )


# ---------------------------------------------------------------- usage reports


def tenant_daily_api_usage(spark: SparkSession, root: str | None) -> DataFrame:
    """Per day and resolved tenant: events, errors, distinct applications and interfaces.

    Events are first collapsed to (day, tenant, app, interface) with their event
    and error counts, so the two distinct counts run on those tuples.
    """
    events = api_events_by_day(table(spark, root, "api_calls"), table(spark, root, "tenant_versions"))
    base = events.groupBy("dt", "openapi_enterprise_id", "openapi_app_id", "openapi_interface").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.col("openapi_error_code").isin(0, MISSING_NUMBER)).alias("_e"))
    return base.groupBy("dt", "openapi_enterprise_id").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.sum("_e").cast("bigint").alias("errors"),
        F.count_distinct(F.nullif("openapi_app_id", F.lit(""))).alias("apps"),
        F.count_distinct(F.nullif("openapi_interface", F.lit(""))).alias("interfaces"),
    )


def tenant_resolution_coverage(spark: SparkSession, root: str | None) -> DataFrame:
    """Per day: calls, events, unresolved events, default-account calls and calls
    that fan out to several tenants."""
    calls = table(spark, root, "api_calls")
    versions = table(spark, root, "tenant_versions")
    src = calls.select("enterprise_account", "dt")
    # Resolution depends only on (dt, key): count calls per key first, then join the
    # much smaller key table to the dimension.
    per_key = src.groupBy("dt", default_blank_key("enterprise_account").alias("_key")).agg(
        F.count(F.lit(1)).alias("_calls"),
        F.count_if(F.coalesce(F.col("enterprise_account"), F.lit("")) == "").alias("_default"),
    )
    resolved = resolve_tenant(per_key, versions, None, "_key", UNRESOLVED_API)
    per_key_ids = resolved.groupBy("dt", "_key").agg(
        F.first("_calls").alias("_calls"),
        F.first("_default").alias("_default"),
        F.count(F.lit(1)).alias("_ids"),
        F.count_if(F.col(RESOLVED) == UNRESOLVED_API).alias("_unresolved"),
    )
    return per_key_ids.groupBy("dt").agg(
        F.sum("_calls").alias("calls"),
        F.sum(F.col("_calls") * F.col("_ids")).alias("events"),
        F.sum(F.col("_calls") * F.col("_unresolved")).alias("unresolved"),
        F.sum("_default").alias("default_account"),
        F.sum(F.when(F.col("_ids") > 1, F.col("_calls")).otherwise(F.lit(0))).alias("multi_resolved"),
    ).select(
        "dt", *[F.col(c).cast("bigint").alias(c) for c in ("calls", "events", "unresolved", "default_account", "multi_resolved")]
    )


def api_error_rates(spark: SparkSession, root: str | None) -> DataFrame:
    """Per day and application: calls, unknown outcomes, errors and error rate."""
    calls = table(spark, root, "api_calls")
    agg = calls.groupBy("dt", clean_null_text("app_id").alias("app_id")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error_code").isNull()).alias("unknown"),
        F.count_if(F.col("error_code") != 0).alias("errors"),
    )
    known = F.col("calls") - F.col("unknown")
    return agg.withColumn("error_rate", F.when(known > 0, F.col("errors") / known))


def api_elapse_quantiles(spark: SparkSession, root: str | None, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of integer elapse milliseconds per day and interface.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot interface never gathers its values in one task; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the group size.
    """
    calls = table(spark, root, "api_calls")
    used = calls.where(F.col("elapse").rlike(r"\A[0-9]{1,18}\z")).select(
        "dt", clean_null_text("interface").alias("interface"), F.col("elapse").cast("bigint").alias("ms"))
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return used.groupBy("dt", "interface").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dt", "interface", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def api_error_spikes(spark: SparkSession, root: str | None, min_errors: int = 10, factor: float = 3.0) -> DataFrame:
    """Hours in which an application's errors reach ``min_errors`` and ``factor``
    times the mean of its 24 preceding hours (missing hours count as 0).

    Errors are counted per (app, hour) first; the hour grid per app spans only its
    own first to last hour, so the trailing-window sort is bounded by the time
    range, not by the number of calls. Partitions that name no real hour are left out.
    """
    calls = table(spark, root, "api_calls")
    hour = utc_hour_start("dt", "hr")
    per_hour = calls.where(hour.isNotNull()).groupBy(clean_null_text("app_id").alias("app_id"), hour.alias("h")).agg(
        F.count_if(F.col("error_code").isNotNull() & (F.col("error_code") != 0)).alias("errors"))
    span = per_hour.groupBy("app_id").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = span.select("app_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("h"))
    full = grid.join(per_hour, ["app_id", "h"], "left").withColumn("errors", F.coalesce("errors", F.lit(0)))
    from pyspark.sql import Window

    w = Window.partitionBy("app_id").orderBy("h").rowsBetween(-24, -1)
    scored = full.withColumn("baseline", F.avg("errors").over(w))
    return scored.where(
        (F.col("errors") >= min_errors) & F.col("baseline").isNotNull() & (F.col("errors") >= factor * F.col("baseline"))
    ).select(
        "app_id", utc_format("h", "yyyyMMdd").alias("dt"), utc_format("h", "HH").alias("hr"),
        F.col("errors").cast("bigint").alias("errors"), "baseline",
    )


def calls_by_province_as_of(spark: SparkSession, root: str | None) -> DataFrame:
    """API calls per call day and tenant province, using the version valid on each
    call's own day (latest begin, then highest id, then smallest province).

    Calls are first counted per (day, account), so the as-of join touches one row
    per key and day however hot an account is.
    """
    calls = table(spark, root, "api_calls")
    versions = table(spark, root, "tenant_versions")
    from pyspark.sql import Window

    per_key = calls.where(F.col("_time").isNotNull()).groupBy(
        utc_day("_time").alias("day"), F.col("enterprise_account").alias("acct")
    ).agg(F.count(F.lit(1)).alias("calls"))
    cand = versions.where(F.col("run_status") == ACTIVE_STATUS).select(
        "enterprise_id", "enterprise_account", "sk_begin_date", "sk_end_date", "enterprise_province_desc")
    joined = per_key.join(
        cand,
        (per_key["acct"] == cand["enterprise_account"])
        & (cand["sk_begin_date"] <= per_key["day"]) & (per_key["day"] <= cand["sk_end_date"]),
        "left",
    )
    w = Window.partitionBy("day", "acct").orderBy(
        F.col("sk_begin_date").desc_nulls_last(), F.col("enterprise_id").desc_nulls_last(),
        F.col("enterprise_province_desc").asc_nulls_last())
    chosen = joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    # Outer white space of any kind (tabs, no-break and ideographic spaces too) is removed.
    province = F.regexp_replace(F.col("enterprise_province_desc"), r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    chosen = chosen.withColumn(
        "province", F.when(F.coalesce(province, F.lit("")) == "", F.lit("(none)")).otherwise(province))
    return chosen.groupBy("day", "province").agg(
        F.sum("calls").cast("bigint").alias("calls"), F.count_distinct("enterprise_id").alias("tenants"))
