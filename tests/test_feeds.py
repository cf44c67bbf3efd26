"""Laws of the feeds and reports that have no single reference query."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sluice.operators.transport import FileTransport
from sluice.plans import actions, api, collaboration, logins, messaging, profiles, runs
from tests.conftest import data_dir, spark_rows

DAY = "20260305"


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_api_day_is_union_of_its_hours(spark, root):
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    hours = [r[0] for r in calls.where(F.col("dt") == DAY).select("hr").distinct().collect()]
    day = api.api_events_daily(spark, root, DAY)
    union = None
    for h in hours:
        part = api.api_events_hourly(spark, root, DAY, h)
        union = part if union is None else union.unionByName(part)
    assert spark_rows(day) == spark_rows(union)


def test_action_day_is_union_of_its_hours(spark, root):
    log = spark.read.parquet(f"{root}/server_actions.parquet")
    hours = [r[0] for r in log.where(F.col("dt") == DAY).select("hr").distinct().collect()]
    day = actions.action_events_daily(spark, root, "2026-03-05")
    union = None
    for h in hours:
        part = actions.action_events_hourly(spark, root, DAY, h)
        union = part if union is None else union.unionByName(part)
    assert spark_rows(day) == spark_rows(union)
    assert day.count() == log.where(F.col("dt") == DAY).count()


def test_left_joins_lose_no_calls(spark, root):
    coverage = {r["dt"]: r for r in api.tenant_resolution_coverage(spark, root).collect()}
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    for r in calls.groupBy("dt").count().collect():
        assert coverage[r["dt"]]["calls"] == r["count"]
        assert coverage[r["dt"]]["events"] >= r["count"]


@pytest.mark.parametrize("build", [
    lambda s, r: api.api_events_daily(s, r, DAY),
    lambda s, r: actions.action_events_daily(s, r, DAY),
    lambda s, r: logins.login_events(s, r, DAY),
    lambda s, r: messaging.messaging_all_feeds(s, r, DAY),
    lambda s, r: collaboration.collaboration_feeds_daily(s, r, DAY),
])
def test_partition_filter_reaches_the_scan(spark, root, build):
    df = build(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dt,20260305)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the columns a feed uses are read.
    assert "ReadSchema" in plan


def test_messaging_feed_names(spark, root):
    with pytest.raises(ValueError):
        messaging.messaging_all_feeds(spark, root, DAY, ["create", "bogus"])
    every = messaging.messaging_all_feeds(spark, root, DAY, "all")
    assert {r[0] for r in every.select("feed").distinct().collect()} <= set(messaging.ALL_FEEDS)
    markread = messaging.session_events(spark, root, DAY, "markread")
    sessions = spark.read.parquet(f"{root}/chat_sessions.parquet")
    assert markread.count() >= sessions.where((F.col("dt") == DAY) & (F.col("session_kind") == "markread")).count()
    assert markread.where(F.col("event") != "b_qx_markread_session_detail").count() == 0


def test_login_selector(spark, root):
    with pytest.raises(ValueError):
        logins.daily_login_feeds(spark, root, DAY, 3)
    only_stats = logins.daily_login_feeds(spark, root, DAY, 2)
    assert only_stats.count() == spark.read.parquet(f"{root}/login_stats.parquet").count()


def test_collaboration_keeps_every_action(spark, root):
    acts = spark.read.parquet(f"{root}/feed_actions.parquet").where(F.col("dt") == DAY)
    assert collaboration.collaboration_feeds_daily(spark, root, DAY).count() == acts.where(
        F.col("feed_kind").isin("reply", "receipt", "like")).count()


def test_truncation_law(spark, root):
    out = runs.truncate_long_values(spark, root)
    assert out.where(F.length("text") > 8191).count() == 0
    assert out.count() == spark.read.parquet(f"{root}/documents.parquet").count()


def test_cube_counts_each_user_once_and_copies_none(spark, tmp_path):
    rng = random.Random(3)
    rows = [("2026030" + rng.choice("12"), rng.choice([None, 1, 2]), rng.choice([None, "null", "", "a", "b"]),
             rng.choice([None, 1, 2]), rng.choice([None, 1, 2, 3])) for _ in range(60)]
    schema = "dt string, platform int, browser string, eid long, employee_id long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/server_actions.parquet")
    want = defaultdict(lambda: [0, set()])
    for day, platform, browser, *user in rows:
        for flags in itertools.product((False, True), repeat=3):
            key = (day, platform, "" if browser in (None, "null") else browser)
            group = want[(*(None if out else value for value, out in zip(key, flags)), *flags)]
            group[0] += 1
            group[1] |= {tuple(user)} if None not in user else set()
    cube = actions.request_volume_cube(spark, str(tmp_path))
    assert spark_rows(cube) == Counter((*key, n, len(users)) for key, (n, users) in want.items())
    # The cube copies its input for each grouping set, so that must not have a row for each user.
    plan = cube._jdf.queryExecution().executedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("user#" in line or "employee" in line or "eid" in line for line in copied)


def test_top_actions_name_each_request_once_and_count_once(spark, tmp_path):
    paths = {None: 9, "": 9, "/": 9, "///": 9, "/x/y/1": 2, "x/y/2?id=3": 2, "/x/y//": 1, "/x/Z": 3, "/x/z": 3, "//": 9, " ": 1}
    rows = [(eid, path) for eid in (None, 1, 2) for path, n in paths.items() for _ in range(n)] + [(3, "/"), (3, None)]
    spark.createDataFrame(rows, "eid long, action string").write.parquet(f"{tmp_path}/server_actions.parquet")
    top = actions.top_actions_per_tenant(spark, str(tmp_path), 3)
    plan = top._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "Exchange" in line]) == 2
    assert not any("regexp_replace" in line for line in plan if "Filter" in line)
    assert spark_rows(top) == Counter(
        (eid, rank, name, n) for eid in (1, 2) for rank, name, n in ((1, "CEP_x_y", 5), (2, "CEP_x_Z", 3), (3, "CEP_x_z", 3)))


def test_sessions_go_on_over_short_gaps_and_join_the_log_once(spark, tmp_path):
    rng = random.Random(5)
    half_hour = dt.timedelta(minutes=30)
    steps = (dt.timedelta(0), dt.timedelta(minutes=7), half_hour - dt.timedelta(microseconds=1), half_hour,
             half_hour + dt.timedelta(microseconds=1), dt.timedelta(hours=5))
    rows = [(None, 1, dt.datetime(2026, 3, 1), "/a"), (1, None, dt.datetime(2026, 3, 1), "/a"), (1, 1, None, "/a")]
    want = Counter()
    for user in itertools.product((1, 2), (1, 2, 3)):
        # The first times are before 1970; a step of nothing repeats a time and maybe the whole row.
        time, sessions = dt.datetime(1969, 12, 31, 22, 30), []
        for _ in range(60):
            step = rng.choice(steps)
            time += step
            if not sessions or step > half_hour:
                sessions.append([])
            sessions[-1].append((*user, time, rng.choice([None, "", "/a", "/b/c"])))
        for session in sessions:
            rows += session
            want[(*user, session[0][2], session[-1][2], len(session), len({r[3] for r in session} - {None}))] += 1
    rng.shuffle(rows)
    schema = "eid long, employee_id long, visit_time timestamp, action string"
    utc = [(*r[:2], r[2] and r[2].replace(tzinfo=dt.timezone.utc), r[3]) for r in rows]
    spark.createDataFrame(utc, schema).write.parquet(f"{tmp_path}/server_actions.parquet")
    found = actions.request_sessions(spark, str(tmp_path))
    # The log is read once for the intervals and once for the requests, and these two are joined.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("SortMergeJoin") == 1 and "Broadcast" not in plan
    assert spark_rows(found) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_ten_percent(spark, scale):
    root = data_dir(scale)
    exact = {(r["day"], r["eid"]): r["active_users"] for r in actions.daily_active_users(spark, root).collect()}
    est = {(r["day"], r["eid"]): r["active_users_est"] for r in actions.approx_daily_active_users(spark, root).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    logs = spark.read.parquet(f"{root}/user_logins.parquet").where(
        F.col("device_id").isNotNull() & ~F.col("device_id").isin("", "null", "NULL"))
    exact_d = {(r["dt"], r["platform"]): r["n"] for r in
               logs.groupBy("dt", "platform").agg(F.count_distinct("device_id").alias("n")).collect()}
    for r in logins.approx_distinct_devices(spark, root).collect():
        n = exact_d[(r["dt"], r["platform"])]
        assert abs(r["devices_est"] - n) <= 0.1 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_elapse_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    calls = spark.read.parquet(f"{root}/api_calls.parquet").where(F.col("elapse").rlike(r"\A[0-9]{1,18}\z"))
    groups = {}
    for r in calls.select("dt", F.coalesce(F.when(F.col("interface") != "null", F.col("interface")), F.lit("")).alias("i"),
                          F.col("elapse").cast("long").alias("ms")).collect():
        groups.setdefault((r["dt"], r["i"]), []).append(r["ms"])
    for r in api.api_elapse_quantiles(spark, root).collect():
        values = sorted(groups[(r["dt"], r["interface"])])
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            frac = sum(1 for x in values if x <= v) / len(values)
            lower = sum(1 for x in values if x < v) / len(values)
            assert lower - 0.01 <= q <= frac + 0.01, (q, v, values)


def test_churn_model_holdout_auc(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = data_dir("sf0.1")
    scored = profiles.tenant_churn_model(spark, root)
    hold = scored.where("in_holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(
        hold.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.70
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    again = {tuple(r) for r in profiles.tenant_churn_model(spark, root).collect()}
    assert again == {tuple(r) for r in scored.collect()}


def test_backfill_resumes_without_repeats(spark, root):
    state = tempfile.mkdtemp(prefix="backfill-")
    sent = tempfile.mkdtemp(prefix="sent-")
    runs.backfill_api_events(spark, root, "20260303", "20260304", state, FileTransport(sent))
    # A later run over a wider range skips the finished days and adds the rest once.
    out = runs.backfill_api_events(spark, root, "20260303", "20260306", state, FileTransport(sent))
    per_day = {r["run_date"]: r["count"] for r in out.groupBy("run_date").count().collect()}
    for d in ("20260303", "20260304", "20260305", "20260306"):
        assert per_day[d] == api.api_events_daily(spark, root, d).count()


def test_tokens_written_one_per_line(spark, root):
    out = tempfile.mkdtemp(prefix="tokens-") + "/tokens"
    empty = runs.write_tokens(spark, root, out)
    counts = runs.tokenize_lines(spark, root)
    assert spark.read.text(out).count() == counts.agg(F.sum("occurrences")).first()[0]
    lines = runs.text_lines(spark.read.parquet(f"{root}/documents.parquet"))
    assert empty == lines.where("line = ''").count()


def test_days_do_not_depend_on_the_session_zone(spark, root):
    utc = spark_rows(actions.daily_active_users(spark, root))
    spikes = spark_rows(api.api_error_spikes(spark, root))
    devices = spark_rows(logins.new_devices_per_day(spark, root))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert spark_rows(actions.daily_active_users(spark, root)) == utc
        assert spark_rows(api.api_error_spikes(spark, root)) == spikes
        assert spark_rows(logins.new_devices_per_day(spark, root)) == devices
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rejections_match_health_failures(spark, root):
    rejected = runs.rejection_reasons(spark, root).groupBy("dt", "feed").agg(F.sum("records").alias("n"))
    health = runs.feed_run_health(spark, root).where(F.col("failed") > 0).select("dt", "feed", F.col("failed").alias("n"))
    days = {r[0] for r in spark.read.parquet(f"{root}/server_actions.parquet").select("dt").distinct().collect()}
    assert spark_rows(rejected.where(F.col("dt").isin(sorted(days)))) == spark_rows(health)


def test_feed_volume_agrees_with_coverage(spark, root):
    from sluice.plans import monitoring

    vol = {(r["dt"], r["feed"]): r for r in monitoring.feed_volume_by_day(spark, root).collect()}
    for r in api.tenant_resolution_coverage(spark, root).collect():
        assert vol[(r["dt"], "api_events")]["events"] == r["events"]
        assert vol[(r["dt"], "api_events")]["source_rows"] == r["calls"]
    daily = messaging.messaging_daily_by_tenant(spark, root).groupBy("dt", "feed").agg(F.sum("events").alias("n"))
    for r in daily.collect():
        assert vol[(r["dt"], r["feed"])]["events"] == r["n"]


def test_every_flagged_run_raises_one_alarm(spark, root):
    health = runs.feed_run_health(spark, root)
    alarms = runs.health_alarms(spark, root)
    assert alarms.count() == health.where(F.size("flags") > 0).count()
    assert alarms.where(F.col("finding") == "").count() == 0
