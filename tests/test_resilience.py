"""Runs that are stopped, long chains and unusual inputs lose nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.dates import parse_text_date, utc_format
from sluice.operators.delivery import dry_run
from sluice.operators.records import promote_time_and_ip, rows_to_events
from sluice.operators.transport import FileTransport
from sluice.plans import api, audits
from sluice.plans.audits import connected_users
from sluice.plans.common import deliver_flat, table
from sluice.plans.runs import backfill_api_events
from tests.conftest import spark_rows


def test_long_chain_of_users_is_one_cluster(spark):
    rows = [(1, u, f"d{d}") for u in range(300) for d in (u, u + 1)] + [(1, 999, "alone")]
    edges = spark.createDataFrame(rows, "tenant_id long, user_id long, device_id string")
    sizes = {tuple(r["label"]): r["count"] for r in connected_users(edges).groupBy("label").count().collect()}
    assert sizes == {(1, 0): 300, (1, 999): 1}


def test_backfill_goes_on_after_a_stop_in_delivery(spark, root, tmp_path, monkeypatch):
    from sluice.plans import runs

    state, sent = f"file://{tmp_path}/state", FileTransport(f"file://{tmp_path}/sent")
    calls = []

    def stops_on_second_day(flat, transport, project, out_dir, *args, **kwargs):
        calls.append(out_dir)
        run = deliver_flat(flat, transport, project, out_dir, *args, **kwargs)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return run

    monkeypatch.setattr(runs, "deliver_flat", stops_on_second_day)
    with pytest.raises(KeyboardInterrupt):
        backfill_api_events(spark, root, "20260303", "20260305", state, sent)
    got = backfill_api_events(spark, root, "20260303", "20260305", state, sent)
    counts = {r["run_date"]: r["count"] for r in got.groupBy("run_date").count().collect()}
    assert len(calls) == 4 and set(counts) == {"20260303", "20260304", "20260305"}
    finished = spark.read.json(f"{state}/finished")
    assert {r["day"]: r["sent"] + r["failed"] for r in finished.collect()} == counts
    assert os.listdir(tmp_path / "sent")


def test_time_moves_without_conversion(spark):
    at, later = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    df = spark.createDataFrame(
        [("soon", at, later, "192.0.2.1", 1), (None, at, later, None, 2), (None, None, later, None, 3)],
        "time string, create_time timestamp, `$time` timestamp, ip string, k int")
    checked = dry_run(promote_time_and_ip(rows_to_events(df, "ok", "k"))).collect()
    assert [r["reason"] for r in checked] == ["bad_time", None, None]
    assert [json.loads(r["properties"]) for r in checked] == [
        {"create_time": "2026-01-02 00:00:00.000", "k": 1, "$time": "soon", "$ip": "192.0.2.1"},
        {"k": 2, "$time": "2026-01-02 00:00:00.000"}, {"k": 3, "$time": "2026-01-03 00:00:00.000"}]


def test_impossible_days_are_counted_but_never_late(spark, root, tmp_path):
    def copy(name, rows):
        source = spark.read.parquet(f"{root}/{name}.parquet")
        rows(source).write.parquet(f"{tmp_path}/{name}.parquet")

    odd = F.lit("20260230")
    for name in audits.FACT_TABLES:
        copy(name, lambda t: t.withColumn("dt", odd).limit(5))
    audit = {r["table_name"]: r for r in audits.late_row_audit(spark, str(tmp_path)).collect()}
    assert set(audit) == set(audits.FACT_TABLES)
    assert all((r["dt"], r["rows"], r["late"], r["max_lag_hours"]) == ("20260230", 5, 0, None) for r in audit.values())
    assert api.api_error_spikes(spark, str(tmp_path)).isEmpty()


def test_copies_are_counted_without_moving_whole_rows(spark, root, tmp_path):
    values = {"string": "1", "int": 1, "bigint": 1, "boolean": True, "timestamp": dt.datetime(1970, 1, 1)}
    want = {}
    for k, name in enumerate(audits.FACT_TABLES):
        schema = spark.read.parquet(f"{root}/{name}.parquet").schema
        # All columns but one are NULL, another one in each row; the row without any value comes more often.
        rows = [{"dt": "20260301", f.name: values[f.dataType.simpleString()]} for f in schema if f.name != "dt"]
        rows += [{"dt": "20260301"}] * (k + 1) + rows[:2] + [{"dt": "20260302"}]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(
            f"{tmp_path}/{name}.parquet")
        want[(name, "20260301", len(schema) + k + 2, len(schema), k + 2, 2 + (k > 0))] = 1
        want[(name, "20260302", 1, 1, 0, 0)] = 1
    audit = audits.duplicate_row_audit(spark, str(tmp_path))
    plan = audit._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffles and not any("action" in line or "platform" in line for line in shuffles)
    assert spark_rows(audit) == want


def test_dates_know_their_zones_and_skipped_hours(spark):
    texts = spark.createDataFrame([("Fri Jul 03 04:05:06 XYZ+08:00 2015",), ("Fri Jul 03 04:05:06 GMT+08:00 2015",)], "t string")
    assert [r[0] is None for r in texts.select(parse_text_date("t")).collect()] == [True, False]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        instant = F.timestamp_seconds(F.lit(1772937000))  # 2026-03-08 02:30 UTC, an hour that Los Angeles skips
        assert spark.range(1).select(utc_format(instant, "yyyyMMdd HH:mm")).first()[0] == "20260308 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
