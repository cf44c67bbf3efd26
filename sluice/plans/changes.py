"""What changed since the run before: profiles to deliver again, and newest feed attributes.

Each has a report over all days in one plan, and a daily job that keeps its own stored
tables and reads only what is new. Both give the same rows. A job's finished days are
listed in its folder; a day that was stopped is taken in again from the state before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.delivery import cap_writers, check_records, send_checked
from sluice.operators.records import to_records
from sluice.plans.common import table
from sluice.plans.profiles import PROFILE_SET, SHARED_OUT, assembled_profiles_by_day, assembled_profiles_of
from sluice.sources.cells import FEED_QUALIFIERS
from sluice.sources.tables import normalize_date, path_kind

DAY_MILLIS = 86_400_000


def _finished_days(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """Of each finished day, the name of the folder with its state."""
    path = f"{state_dir}/finished"
    if path_kind(spark, path) is None:
        return {}
    return {r["day"]: r["state"] for r in spark.read.json(path, "day string, state string").collect()}


def _finish(spark: SparkSession, state_dir: str, day: str, state: str) -> None:
    row = spark.createDataFrame([(day, state)], "day string, state string")
    row.coalesce(1).write.mode("append").json(f"{state_dir}/finished")


# ---------------------------------------------------------------- profiles


def _profile_digest():
    """A digest of all columns of a profile, NULLs included."""
    return F.sha2(F.to_json(F.struct(*SHARED_OUT), {"ignoreNullFields": "false"}), 256)


def _profile_sets(profiles: DataFrame, *keys: str) -> DataFrame:
    """Of each tenant the sorted digests of its distinct profiles; a tenant has a few."""
    return profiles.groupBy(*keys, "distinct_id").agg(F.sort_array(F.collect_set("digest")).alias("profiles"))


def changed_profiles_of(profiles: DataFrame, days: list[str]) -> DataFrame:
    """The distinct profiles, on each run date, of the tenants whose set of profiles differs from the run before.

    ``days`` are the run dates in order; ``profiles`` are tagged ``run_date``.
    """
    marked = profiles.withColumn("digest", _profile_digest()).dropDuplicates(["run_date", "distinct_id", "digest"])
    turn = F.array_position(F.lit(days), F.col("run_date"))
    sets = _profile_sets(marked, "run_date").withColumn("turn", turn)
    runs = Window.partitionBy("distinct_id").orderBy("turn")
    same = (F.lag("turn").over(runs) == F.col("turn") - 1) & (F.lag("profiles").over(runs) == F.col("profiles"))
    changed = sets.withColumn("same", F.coalesce(same, F.lit(False))).where("not same").select("run_date", "distinct_id")
    return marked.join(changed, ["run_date", "distinct_id"], "left_semi").select("run_date", *SHARED_OUT)


def changed_profiles(spark: SparkSession, root: str | None) -> DataFrame:
    """The profiles that a daily run would deliver, for every day of account counts."""
    days = sorted(r["dt"] for r in table(spark, root, "account_counts").select("dt").distinct().collect())
    return changed_profiles_of(assembled_profiles_by_day(spark, root, days), days)


def deliver_changed_profiles(spark: SparkSession, root: str | None, transport, project: str, state_dir: str, run_date: str,
                             writers: int | None = 20) -> DataFrame:
    """Deliver the profiles that changed since the last finished run; returns the outcomes of this call.

    A tenant counts as delivered once all its profiles were accepted; others are sent
    again by the next run. Running a finished day again sends nothing. After a stop,
    profiles that the stopped run already delivered are left out.
    """
    day = normalize_date(run_date)
    finished = _finished_days(spark, state_dir)
    profiles = assembled_profiles_of(spark, root, day).withColumn("digest", _profile_digest()).dropDuplicates(["distinct_id", "digest"])
    now = _profile_sets(profiles)
    if day in finished:
        now = now.limit(0)
    elif finished:
        before = spark.read.parquet(f"{state_dir}/delivered/{finished[max(finished)]}")
        now = now.join(before, ["distinct_id", "profiles"], "left_anti")
    changed = profiles.join(now.select("distinct_id"), "distinct_id", "left_semi")
    attempts = f"{state_dir}/outcomes/{day}"
    schema = "record_id string, distinct_id string, ok boolean"
    if path_kind(spark, attempts) is not None:
        earlier = spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(attempts).where("ok")
        changed = changed.join(earlier.select(F.col("record_id").alias("digest")), "digest", "left_anti")
    records = to_records(changed.select(*SHARED_OUT, "digest"), PROFILE_SET, event_col=None, carry=("digest",))
    checked = check_records(records).withColumnRenamed("digest", "record_id").drop("truncated")
    named = checked.withColumns({"project": F.lit(project), "job": F.lit("changed_profiles"), "dt": F.lit(day)})
    outcomes = send_checked(cap_writers(named, writers), transport, f"{attempts}/{uuid.uuid4().hex}", keep="record_id string")
    if day not in finished:
        # What wasn't accepted isn't remembered, so the next run finds it changed.
        results = spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(attempts)
        last = results.groupBy("record_id", "distinct_id").agg(F.max("ok").alias("ok"))
        refused = last.where("not ok").select("distinct_id").distinct()
        state = f"{day}-{uuid.uuid4().hex}"
        _profile_sets(profiles).join(refused, "distinct_id", "left_anti").write.parquet(f"{state_dir}/delivered/{state}")
        _finish(spark, state_dir, day, state)
    return outcomes


# ---------------------------------------------------------------- feed attributes


def _newest(cells: DataFrame, *keys: str) -> DataFrame:
    wanted = cells.where(F.col("qualifier").isin(*FEED_QUALIFIERS))
    return wanted.groupBy(*keys, "row_key", "qualifier").agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value"))


def _day_of(version: str = "version"):
    return F.date_from_unix_date(F.floor(F.col(version) / DAY_MILLIS).cast("int"))


def _changes(cells: DataFrame) -> DataFrame:
    """Rows with old_value, new_value and is_new, without those of known cells whose value stayed."""
    return cells.where(F.col("is_new") | ~F.col("old_value").eqNullSafe(F.col("new_value")))


def feed_attribute_changes(spark: SparkSession, root: str | None) -> DataFrame:
    """Every day's new and changed feed attributes, with their values before and after."""
    by_day = _newest(table(spark, root, "feed_cells").withColumn("day", _day_of()), "day")
    days = Window.partitionBy("row_key", "qualifier").orderBy("day")
    return _changes(by_day.select(
        "day", "row_key", "qualifier", F.lag("value").over(days).alias("old_value"), F.col("value").alias("new_value"),
        (F.row_number().over(days) == 1).alias("is_new")))


def take_in_attributes(cells: DataFrame, state_dir: str, run_date: str) -> DataFrame:
    """Add one day's new versions to the stored newest attributes; returns that day's changes.

    Days have to be taken in in order. Only versions of that day are read from
    ``cells``. Taking in a finished day again changes nothing and returns no rows.
    """
    spark, day = cells.sparkSession, normalize_date(run_date)
    start = F.unix_date(F.to_date(F.lit(day), "yyyyMMdd")).cast("long") * DAY_MILLIS
    fresh = _newest(cells.where((F.col("version") >= start) & (F.col("version") < start + DAY_MILLIS)))
    finished = _finished_days(spark, state_dir)
    stored = newest_attributes(spark, state_dir)
    if day in finished:
        fresh = fresh.limit(0)
    elif finished and day < max(finished):
        raise ValueError(f"{day} comes before {max(finished)}, which is already taken in")
    old = stored.select("row_key", "qualifier", F.col("version").alias("old_version"), F.col("value").alias("old_value"))
    both = old.join(fresh, ["row_key", "qualifier"], "full")
    state = finished.get(day, f"{day}-{uuid.uuid4().hex}")
    if day not in finished:
        newer = F.col("version").isNotNull()
        both.select("row_key", "qualifier", F.coalesce("version", "old_version").alias("version"),
                    F.when(newer, F.col("value")).otherwise(F.col("old_value")).alias("value"),
                    newer.alias("fresh"), "old_value", F.col("old_version").isNull().alias("is_new"),
                    ).write.parquet(f"{state_dir}/newest/{state}")
        _finish(spark, state_dir, day, state)
        both = spark.read.parquet(f"{state_dir}/newest/{state}").where("fresh")
    else:
        both = both.where("version is not null").withColumn("is_new", F.lit(False))
    return _changes(both.select(F.to_date(F.lit(day), "yyyyMMdd").alias("day"), "row_key", "qualifier", "old_value",
                                F.col("value").alias("new_value"), "is_new"))


def newest_attributes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored newest version and value of each cell: row_key, qualifier, version, value."""
    finished = _finished_days(spark, state_dir)
    columns = "row_key string, qualifier string, version long, value int"
    if not finished:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{state_dir}/newest/{finished[max(finished)]}")
