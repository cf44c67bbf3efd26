"""The daily export, dead letters and the delivery jobs of the command line."""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.request
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.__main__ import main
from sluice.functions.validation import NAME_PATTERN, RESERVED_NAMES
from sluice.operators.delivery import cap_feed_writers
from sluice.operators.transport import FileTransport, HttpTransport, RefuseIdsEndingWith
from sluice.plans import actions, collaboration, dead_letters, export
from tests.conftest import data_dir

DAY = "20260305"


def test_feeds_keep_their_own_senders(spark):
    rows = spark.range(3000).withColumn("feed", F.when(F.col("id") % 3 == 0, "big").otherwise("small"))
    dealt = cap_feed_writers(rows, {"big": 7, "small": 2}).withColumn("p", F.spark_partition_id())
    assert dealt.count() == 3000
    used = {r["feed"]: set(r["p"]) for r in dealt.groupBy("feed").agg(F.collect_set("p").alias("p")).collect()}
    assert used == {"big": set(range(7)), "small": {7, 8}}
    with pytest.raises(ValueError):
        cap_feed_writers(rows, {"big": 0})


def test_refused_batches_end_no_feed(spark, root, tmp_path):
    transport = FileTransport(f"{tmp_path}/sent", refuse=RefuseIdsEndingWith("33"))
    feeds = ["api_events_daily", "collaboration_feeds_daily"]
    _, runs = export.run_export(spark, root, DAY, feeds=feeds, transport=transport, out_dir=f"{tmp_path}/run")
    assert all(r.sent for r in runs.values()) and runs["api_events_daily"].failed
    assert [runs[f].flags for f in feeds] == [["errors"], []]


def test_property_catalog_matches_the_exported_records(spark, root):
    records, kinds, totals = Counter(), {}, Counter()
    names = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}
    for r in export.daily_export(spark, root, DAY, mode="debug").collect():
        totals[r["feed"]] += 1
        for name, value in json.loads(r["properties"]).items():
            records[r["feed"], name] += 1
            kinds.setdefault((r["feed"], name), set()).add(names[type(value)])
    got = {(r["feed"], r["property"]): r for r in export.event_property_catalog(spark, root, DAY).collect()}
    assert {k: r["records"] for k, r in got.items()} == dict(records)
    for (feed, name), r in got.items():
        alike = [k for k in kinds if k[1].lower() == name.lower()]
        clash = len({k[1] for k in alike}) > 1 or len(set().union(*(kinds[k] for k in alike))) > 1
        assert (r["kinds"], r["clash"]) == (sorted(kinds[feed, name]), clash)
        assert abs(r["share"] - records[feed, name] / totals[feed]) < 1e-12


def _letter_reason(kind, event, text):
    """The rules in plain Python."""
    def valid(name):
        return re.fullmatch(NAME_PATTERN, name) is not None and name.lower() not in RESERVED_NAMES

    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        found = None
    if not isinstance(found, dict):
        return "bad_record"
    found = {k: v for k, v in found.items() if v is not None}
    if kind == "track" and (event is None or not valid(event)):
        return "bad_event_name"
    if not all(map(valid, found)):
        return "bad_property_name"
    if any(isinstance(v, list) and not all(isinstance(x, str) for x in v) for v in found.values()):
        return "bad_value"
    if "$time" in found:
        try:
            assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", found["$time"])
            dt.datetime.strptime(found["$time"], "%Y-%m-%d %H:%M:%S.%f")
        except (AssertionError, TypeError, ValueError):
            return "bad_time"
    return None


def test_letters_are_judged_by_the_rules(spark):
    texts = [None, "", "null", "[]", "3", '"x"', "{", '{"a": 1', '{"a": 1} x', '{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1}, "b": 2', " {} ",
             '{"a": [], "b": ["x"], "c": {"d": [1]}, "e": true, "f": 1.5}', '{"a": ["x", null]}', '{"a": [1]}', '{"a": [["x"]]}',
             '{"user_ID": null}', '{"user_ID": 1}', '{"a.b": 1}', '{"a\\n": 1}', '{"$time": null}', '{"$time": "2026-02-28 23:59:59.999"}',
             '{"$time": "2026-02-30 00:00:00.000"}', '{"$time": "2026-02-28"}', '{"$time": 5}', '{"$time": "2026-02-28 24:00:00.000"}',
             '{"$time": ["2026-02-28 00:00:00.000"]}', '{"é": 1}']
    rows = [(i, k, e, t) for i, (k, e, t) in enumerate((k, e, t) for t in texts for k, e in (("track", "ok"), ("track", None), ("profile_set", None), ("track", "Event")))]
    letters = spark.createDataFrame(rows, "i int, type string, event string, properties string")
    judged = letters.withColumn("members", dead_letters.json_object(F.col("properties")))
    got = {r[0]: r[1] for r in judged.select("i", dead_letters.letter_reason(F.col("type"), F.col("event"), F.col("members"))).collect()}
    assert {r: got[r[0]] for r in rows} == {r: _letter_reason(*r[1:]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_judges_every_letter_once(spark, scale):
    stored = spark.read.parquet(f"{data_dir(scale)}/dead_letters.parquet").collect()
    want = {r["letter_id"]: _letter_reason(r["type"], r["event"], r["properties"]) for r in stored}
    got = dead_letters.dead_letter_replay(spark, data_dir(scale)).collect()
    assert len(got) == len(want) and {r["letter_id"]: r["reason"] for r in got} == want
    assert all(r["ok"] == (r["reason"] is None) for r in got)


def test_a_second_replay_sends_only_what_failed(spark, root, tmp_path):
    letters = spark.read.parquet(f"{root}/dead_letters.parquet")
    refusing, state = FileTransport(f"{tmp_path}/first", refuse=RefuseIdsEndingWith("1")), f"{tmp_path}/state"
    first = dead_letters.replay_dead_letters(letters, refusing, state, writers=8, batch_size=5)
    failed = {r["letter_id"] for r in first.where("not ok").collect()}
    refused = {r["letter_id"] for r in first.where("reason like 'send_failed%'").collect()}
    assert refused and first.where("ok").count() > 0
    assert {r["letter_id"] for r in dead_letters.remaining_letters(letters, state).select("letter_id").collect()} == failed
    second = dead_letters.replay_dead_letters(letters, FileTransport(f"{tmp_path}/second"), state)
    assert {r["letter_id"] for r in second.collect()} == failed
    assert {r["letter_id"] for r in second.where("ok").collect()} == refused
    projects = {json.loads(line)["project"] for p in (tmp_path / "second").iterdir() for line in p.read_text().splitlines()}
    assert projects == {r["project"] for r in second.where("ok").select("project").distinct().collect()}
    one = dead_letters.replay_dead_letters(letters, FileTransport(f"{tmp_path}/third"), f"{tmp_path}/other", "login_events", "2026-03-06")
    assert {(r["job"], r["dt"]) for r in one.collect()} == {("login_events", "20260306")}


@pytest.mark.parametrize("job", ["action_events", "messaging", "collaboration", "tenant_profiles", "delete_profiles", "activity_flags",
                                 "changed_profiles", "dead_letters", "daily_export"])
@pytest.mark.parametrize("more", [[], ["--writers", "2", "--merge"]])
def test_every_job_runs_from_the_command_line(spark, root, tmp_path, capsys, job, more):
    code = main([job, "--tables", root, "--out", f"{tmp_path}/run", "--date", DAY, "--dry-run", *more])
    reports = [json.loads(x) for x in capsys.readouterr().out.splitlines() if x.startswith("{")]
    assert reports and sum(r["sent"] for r in reports) > 0 and code == (2 if any(r["flags"] for r in reports) else 0)


def test_http_transport_posts_json_lines(monkeypatch):
    posted = []

    class Answer:
        def __init__(self, status):
            self.status = status

        def __enter__(self):
            return self

        def __exit__(self, *args):
            return None

    def urlopen(request, timeout):
        posted.append((request.full_url, request.get_method(), request.data.decode(), timeout))
        return Answer(200 if len(posted) == 1 else 302)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    connection = HttpTransport("http://collector.example/in", timeout=3).open("p", 0, 0)
    batch = [{"type": "track", "distinct_id": "1", "event": "e", "properties": '{"a":1}'}] * 2
    connection.send(batch)
    url, method, body, timeout = posted[0]
    assert (url, method, timeout) == ("http://collector.example/in", "POST", 3)
    assert [json.loads(x) for x in body.splitlines()] == [{"project": "p", "type": "track", "distinct_id": "1", "event": "e", "properties": {"a": 1}}] * 2
    with pytest.raises(RuntimeError):
        connection.send(batch)


def test_actions_delivered_by_hour_add_up_to_the_day(spark, root, tmp_path):
    hours = [r["hr"] for r in spark.read.parquet(f"{root}/server_actions.parquet").where(F.col("dt") == DAY).select("hr").distinct().limit(3).collect()]
    for hour in hours:
        run = actions.deliver_action_events(spark, root, FileTransport(f"{tmp_path}/sent"), "p", f"{tmp_path}/{hour}", DAY, hour)
        assert run.sent == actions.action_events_hourly(spark, root, DAY, hour).count() and run.job == "action_events_hourly"


def test_delivered_collaboration_events_have_the_newest_attributes(spark, root, tmp_path):
    runs = collaboration.deliver_collaboration(spark, root, FileTransport(f"{tmp_path}/sent"), "p", f"{tmp_path}/run", DAY)
    want = collaboration.collaboration_feeds_daily(spark, root, DAY).select("p_feed_id", "p_feed_type").collect()
    lines = [json.loads(r["value"])["properties"] for r in spark.read.text(f"{tmp_path}/sent").collect()]
    assert Counter((x.get("p_feed_id"), x.get("p_feed_type")) for x in lines) == Counter(tuple(r) for r in want)
    assert sum(run.sent for run in runs.values()) == len(want) and any(r["p_feed_type"] for r in want)
