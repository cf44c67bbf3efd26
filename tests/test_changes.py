"""Daily jobs with stored state against the reports over all days, and estimates against exact counts."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sluice.operators.transport import FileTransport, RefuseIdsEndingWith
from sluice.plans import activity, changes, collaboration, profiles
from tests.conftest import data_dir, spark_rows


def _ids(outcomes):
    return sorted(r["distinct_id"] for r in outcomes.where("ok").collect())


def test_changed_profiles_are_those_that_differ_from_the_run_before(spark):
    root = data_dir("odd")
    days = sorted(r["dt"] for r in spark.read.parquet(f"{root}/account_counts.parquet").select("dt").distinct().collect())[:4]
    want, before = set(), {}
    for day in days:
        now = defaultdict(set)
        for r in profiles.assembled_profiles_of(spark, root, day).collect():
            now[r["distinct_id"]].add(tuple(r))
        want |= {(day, *p) for tenant, found in now.items() if found != before.get(tenant) for p in found}
        before = now
    got = [tuple(r) for r in changes.changed_profiles(spark, root).where(F.col("run_date").isin(days)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_daily_delivery_sends_only_changed_profiles(spark, root, tmp_path):
    report = changes.changed_profiles(spark, root)
    sent, state = FileTransport(f"{tmp_path}/sent"), f"{tmp_path}/state"
    for day in ("20260301", "20260302"):
        outcomes = changes.deliver_changed_profiles(spark, root, sent, "p", state, day)
        assert _ids(outcomes) == sorted(r["distinct_id"] for r in report.where(F.col("run_date") == day).collect())
    assert changes.deliver_changed_profiles(spark, root, sent, "p", state, "20260302").isEmpty()


def test_refused_profiles_are_sent_again(spark, root, tmp_path, monkeypatch):
    state = f"{tmp_path}/state"
    refusing = FileTransport(f"{tmp_path}/sent", refuse=RefuseIdsEndingWith("4"))
    first = changes.deliver_changed_profiles(spark, root, refusing, "p", state, "20260301", writers=20)
    refused = {r["distinct_id"] for r in first.where("not ok").collect()}
    assert refused
    second = changes.deliver_changed_profiles(spark, root, FileTransport(f"{tmp_path}/sent"), "p", state, "20260302")
    assert refused <= set(_ids(second))

    # A run that stops after delivery doesn't send its profiles again when it goes on.
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(changes, "_finish", stop)
        try:
            changes.deliver_changed_profiles(spark, root, FileTransport(f"{tmp_path}/sent"), "p", f"{tmp_path}/new", "20260301")
        except KeyboardInterrupt:
            pass
    assert changes.deliver_changed_profiles(spark, root, FileTransport(f"{tmp_path}/sent"), "p", f"{tmp_path}/new", "20260301").isEmpty()
    assert not changes.deliver_changed_profiles(spark, root, FileTransport(f"{tmp_path}/sent"), "p", f"{tmp_path}/new", "20260302").isEmpty()


def test_attributes_taken_in_by_day_equal_a_full_reduction(spark, root, tmp_path):
    cells = spark.read.parquet(f"{root}/feed_cells.parquet")
    report = changes.feed_attribute_changes(spark, root)
    days = sorted(r[0] for r in report.select("day").distinct().collect())
    kept = cells.where(F.col("version") >= F.unix_millis(F.lit(days[-3]).cast("timestamp")))
    kept.write.parquet(f"{tmp_path}/feed_cells.parquet")
    report, state = changes.feed_attribute_changes(spark, str(tmp_path)), f"{tmp_path}/state"
    for day in days[-3:]:
        taken = changes.take_in_attributes(kept, state, day.isoformat())
        assert spark_rows(taken) == spark_rows(report.where(F.col("day") == day))
    assert changes.take_in_attributes(kept, state, days[-1].isoformat()).isEmpty()
    stored = changes.newest_attributes(spark, state)
    whole = collaboration.latest_feed_cells(spark, str(tmp_path))
    names = [c for c in whole.columns if c not in ("row_key", "versions")]
    flat = whole.select("row_key", F.explode(F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).alias("v")) for c in names])).alias("x"))
    assert spark_rows(stored.where("value is not null").select("row_key", "qualifier", "value")) == spark_rows(flat.where("x.v is not null").select("row_key", "x.q", "x.v"))


def test_estimated_users_are_close_to_the_exact_ones(spark):
    root = data_dir("sf0.1")
    users = defaultdict(set)
    known = spark.read.parquet(f"{root}/server_actions.parquet").where("eid is not null and employee_id is not null and visit_time is not null")
    for r in known.select(F.date_format("visit_time", "yyyyMMdd").alias("day"), "eid", "employee_id").distinct().collect():
        users[r["day"]].add((r["eid"], r["employee_id"]))
    days = sorted(users)
    got = {(r["first_day"], r["last_day"]): r for r in activity.active_users_by_date_range(spark, root).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), r in got.items():
        active = set().union(*(users[d] for d in days if first <= d <= last))
        before = set().union(*(users[d] for d in days if d < first))
        assert abs(r["active_users_est"] - len(active)) <= 0.1 * len(active)
        assert abs(r["new_users_est"] - len(active - before)) <= max(0.1 * len(active - before), 0.01 * len(active | before))
        assert first != days[0] or r["active_users_est"] == r["new_users_est"]
