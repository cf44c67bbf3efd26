"""Delivery: batching, injected collector failures, stored outcomes, dead letters, health."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.operators.delivery import cap_writers, delete_records
from sluice.operators.records import promote_time_and_ip, rows_to_events
from sluice.operators.transport import FileTransport, RefuseIdsEndingWith
from sluice.plans import api
from sluice.plans.common import deliver_flat, deliver_records
from tests.conftest import data_dir


def _sent_lines(folder):
    lines = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            lines.extend(json.loads(x) for x in fh if x.strip())
    return lines


def test_every_record_gets_one_outcome_and_counts_add_up(spark):
    root = data_dir("sf0.01")
    flat = api.api_events_daily(spark, root)
    n = flat.count()
    out = tempfile.mkdtemp(prefix="deliver-")
    transport = FileTransport(f"{out}/sent", refuse=RefuseIdsEndingWith("7"))
    run = deliver_flat(flat, transport, "proj", out, "api_events_daily", "20260314", writers=3, batch_size=7)
    assert run.outcomes.count() == n == run.sent + run.failed
    assert run.failed > 0 and run.flags == ["errors"]
    sent = _sent_lines(f"{out}/sent")
    assert len(sent) == run.sent
    assert all(line["project"] == "proj" and line["type"] == "track" for line in sent)
    assert all("$time" in line["properties"] for line in sent)
    dead = spark.read.parquet(f"{out}/dead_letters")
    assert dead.count() == run.failed
    assert {r["job"] for r in dead.select("job").distinct().collect()} == {"api_events_daily"}
    assert dead.where(~F.col("reason").startswith("send_failed")).count() == 0


def test_no_dead_letter_file_without_failures(spark):
    root = data_dir("sf0.01")
    flat = api.api_events_daily(spark, root)
    out = tempfile.mkdtemp(prefix="deliver-")
    run = deliver_flat(flat, FileTransport(f"{out}/sent"), "p", out, "api_events_daily", "20260314")
    assert run.failed == 0 and run.flags == []
    assert not os.path.exists(f"{out}/dead_letters")


def test_result_does_not_depend_on_batch_size_or_writers(spark):
    root = data_dir("sf0.01")
    flat = api.api_events_daily(spark, root)
    keys = []
    for batch, writers in ((1, 1), (200, 5), (1000, -1)):
        out = tempfile.mkdtemp(prefix="deliver-")
        run = deliver_flat(flat, FileTransport(f"{out}/sent"), "p", out, "j", "d", batch_size=batch, writers=writers)
        keys.append(sorted((r["distinct_id"], r["properties"]) for r in run.outcomes.collect()))
    assert keys[0] == keys[1] == keys[2]


def test_invalid_records_are_not_sent(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "id bigint, `bad.name` string")
    records = rows_to_events(df, "ok_event", "id")
    out = tempfile.mkdtemp(prefix="deliver-")
    run = deliver_records(records, FileTransport(f"{out}/sent"), "p", out, "j", "d")
    assert (run.sent, run.failed) == (0, 2)
    assert {r["reason"] for r in run.outcomes.collect()} == {"bad_property_name"}


def test_cap_writers(spark):
    df = spark.range(100).repartition(4)
    assert cap_writers(df, 2).rdd.getNumPartitions() == 2
    assert cap_writers(df, 2, shuffle=False).rdd.getNumPartitions() == 2
    assert cap_writers(df, -1).rdd.getNumPartitions() == 4
    with pytest.raises(ValueError):
        cap_writers(df, 0)


def test_rows_to_events_id_rules(spark):
    df = spark.createDataFrame([(None, "x"), (5, "y")], "id bigint, v string")
    got = sorted((r["distinct_id"], r["properties"]["id"]) for r in rows_to_events(df, "e", "id").collect())
    assert got == [("-1000", None), ("5", 5)]
    with pytest.raises(ValueError):
        rows_to_events(df, "e", "ID")


def test_time_and_ip_promotion(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    df = spark.createDataFrame([(t1, t2, "192.0.2.1"), (None, t2, None), (None, None, None)],
                               "time timestamp, create_time timestamp, ip string")
    props = [r["properties"].asDict() for r in promote_time_and_ip(rows_to_events(df.withColumn("k", F.lit(1)), "e", "k")).collect()]
    got = sorted([(p["$time"], p["create_time"], p["$ip"]) for p in props], key=str)
    assert got == sorted([(t1, t2, "192.0.2.1"), (t2, None, None), (None, None, None)], key=str)
    assert "time" not in props[0] and "ip" not in props[0]


def test_profile_deletes(spark):
    ids = spark.createDataFrame([("1",), ("1",), (None,), ("2",)], "distinct_id string")
    got = sorted(r["distinct_id"] for r in delete_records(ids).collect())
    assert got == ["1", "2"]


def test_record_ids_are_stable_and_sent(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (2, "a", "x")], "k bigint, distinct_id string, v string")
    flat = df.withColumn("event", F.lit("e1"))
    ids = []
    for _ in range(2):
        out = tempfile.mkdtemp(prefix="deliver-")
        from sluice.operators.records import to_records

        records = to_records(flat, key_cols=["k"])
        run = deliver_records(records, FileTransport(f"{out}/sent"), "p", out, "j", "d")
        assert run.sent == 3
        ids.append(sorted(line["record_id"] for line in _sent_lines(f"{out}/sent")))
    assert ids[0] == ids[1] and len(set(ids[0])) == 2
