"""Column rules on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import (
    action_hierarchy,
    clean_null_text,
    floor_timestamp,
    name_is_valid,
    normalize_event_name,
    parse_text_date,
    user_key,
)
from sluice.operators.delivery import check_records, dry_run
from sluice.operators.enrich import backfill_from_dictionary, feed_lookup_key

PATHS = [
    ("/ping", "CEP_ping", "", "", ""),
    ("/files/", "CEP_files", "", "", ""),
    ("/web/orders/list", "CEP_web_orders", "", "", "list"),
    ("/a/tablet/orders", "CEP_a_tablet_orders", "", "", ""),
    ("/a/tablet/orders/list", "CEP_a_tablet_orders", "", "", "list"),
    ("web/shop/orders/list", "CEP_web_shop", "CEP_web_shop_orders", "", "list"),
    ("/x/y?q=1", "CEP_x_y?q=1", "", "", ""),
    ("/A/b/c", "CEP_A_b_c", "", "", ""),
    ("/a/1/2/3/4/5", "CEP_a_1", "CEP_a_1_2", "CEP_a_1_2_3", "5"),
    ("//x", "CEP__x", "", "", ""),
    ("/x//y", "CEP_x_", "", "", "y"),
    ("", "", "", "", ""),
    ("/", "", "", "", ""),
    ("///", "", "", "", ""),
    (None, "", "", "", ""),
]


def test_action_hierarchy(spark):
    df = spark.createDataFrame([(p[0],) for p in PATHS], "action string")
    h = action_hierarchy(F.col("action"))
    got = {r[0]: tuple(r[1:]) for r in df.select("action", h["PathName"], h["FirstActionName"],
                                                   h["SecondActionName"], h["LastActionName"]).collect()}
    for path, *expected in PATHS:
        assert got[path] == tuple(expected), path


def test_action_hierarchy_long_path(spark):
    path = "/" + "/".join(f"s{i}" for i in range(3000))
    row = spark.createDataFrame([(path,)], "action string").select(action_hierarchy(F.col("action")).alias("h")).first()
    assert row["h"]["PathName"] == "CEP_s0_s1" and row["h"]["LastActionName"] == "s2999"


def test_normalize_event_name(spark):
    df = spark.createDataFrame([("CEP_a.b-c=d",), ("",), ("x?&!#;",)], "n string")
    got = [r[0] for r in df.select(normalize_event_name(F.col("n"))).collect()]
    assert got == ["CEP_a_2E_b_2D_c_3D_d", "CEP_", "x_3F__26__21__23__3B_"]


def test_parse_text_date(spark):
    rows = [("Fri Jul 03 04:05:06 CST 2015",), ("Wed Dec 30 23:59:59 CST 2020",), ("Sat Feb 30 01:02:03 CST 2019",),
            ("junk",), ("",), (None,), ("Sun Jan 20 00:31:31 UTC 2013",), ("Mon Jun 19 20:04:48 GMT+08:00 2023",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_text_date("t")).collect()]
    assert got == [dt.datetime(2015, 7, 2, 20, 5, 6), dt.datetime(2020, 12, 30, 15, 59, 59), None, None, None, None,
                   dt.datetime(2013, 1, 20, 0, 31, 31), dt.datetime(2023, 6, 19, 12, 4, 48)]


def test_clean_null_text_and_floor(spark):
    df = spark.createDataFrame([(None,), ("null",), ("NULL",), ("",)], "ip string")
    assert [r[0] for r in df.select(clean_null_text("ip", "127.0.0.1")).collect()] == [
        "127.0.0.1", "127.0.0.1", "NULL", ""]
    ts = spark.createDataFrame([(dt.datetime(1900, 1, 1),), (None,), (dt.datetime(2020, 1, 1),)], "t timestamp")
    assert [r[0] for r in ts.select(floor_timestamp("t")).collect()] == [
        dt.datetime(1970, 1, 1), None, dt.datetime(2020, 1, 1)]


def test_user_key_and_lookup_key(spark):
    df = spark.createDataFrame([(None, 5, 7), (3, 5, None)], "t bigint, f bigint, u bigint")
    got = df.select(
        feed_lookup_key(F.coalesce("t", F.lit(-10000)), F.coalesce("f", F.lit(-10000))),
        user_key("t", "u", "-")).collect()
    assert [tuple(r) for r in got] == [("-10000-5", None), ("3-5", None)]


def test_backfill_from_dictionary(spark):
    dictionary = spark.createDataFrame([("57", "5.3.1")], "prov string, value string")
    df = spark.createDataFrame([("57", ""), ("57", "x"), ("99", ""), ("", "")], "code string, name string")
    got = [r["v"] for r in backfill_from_dictionary(df, dictionary, "code", "name", "v").orderBy("code", "name").collect()]
    assert sorted(got) == sorted(["5.3.1", "x", "", ""])


@pytest.mark.parametrize("name,ok", [
    ("aaaa_0_log", True), ("$time", True), ("a" * 100, True),
    ("Time", False), ("user_id", False), ("1x", False), ("a.b", False), ("a" * 101, False), ("x\n", False),
])
def test_name_rules(name, ok):
    assert name_is_valid(name) is ok


def _records(spark, props_schema, rows, event="e1", record_type="track"):
    schema = T.StructType([T.StructField("type", T.StringType()), T.StructField("distinct_id", T.StringType()),
                           T.StructField("event", T.StringType()), T.StructField("properties", props_schema)])
    return spark.createDataFrame([(record_type, "1", event, r) for r in rows], schema)


def test_value_rules(spark):
    schema = T.StructType([T.StructField("lst", T.ArrayType(T.StringType())),
                           T.StructField("nums", T.ArrayType(T.IntegerType())),
                           T.StructField("x", T.DoubleType())])
    rows = [([], None, 1.0), (["a", None], None, None), (None, [1], None), (None, None, float("nan")), (None, None, None)]
    got = [r["reason"] for r in dry_run(_records(spark, schema, rows)).collect()]
    assert got == [None, "bad_value", "bad_value", "bad_value", None]


def test_time_rule_and_names(spark):
    schema = T.StructType([T.StructField("$time", T.StringType()), T.StructField("user_id", T.StringType())])
    got = [r["reason"] for r in dry_run(_records(spark, schema, [("2020", None), (None, "u"), (None, None)])).collect()]
    assert got == ["bad_time", "bad_property_name", None]
    bad_event = dry_run(_records(spark, schema, [(None, None)], event="event")).first()["reason"]
    assert bad_event == "bad_event_name"
    profile = dry_run(_records(spark, schema, [(None, None)], event=None, record_type="profile_set")).first()
    assert profile["reason"] is None


def test_truncation(spark):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("l", T.ArrayType(T.StringType()))])
    rows = [("x" * 8191, ["y" * 8192]), ("x" * 8192, None), (None, None)]
    checked = check_records(_records(spark, schema, rows)).collect()
    assert [r["truncated"] for r in checked] == [1, 1, 0]
    import json

    props = [json.loads(r["properties"]) for r in checked]
    assert len(props[0]["s"]) == 8191 and len(props[0]["l"][0]) == 8191 and len(props[1]["s"]) == 8191
    assert props[2] == {}


def test_encoding_types(spark):
    import decimal
    import json

    schema = T.StructType([
        T.StructField("t", T.TimestampType()), T.StructField("d", T.DateType()), T.StructField("n", T.DecimalType(10, 2)),
        T.StructField("b", T.BinaryType()), T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("flag", T.BooleanType()), T.StructField("gone", T.StringType())])
    row = (dt.datetime(2026, 3, 5, 1, 2, 3, 456789), dt.date(2026, 3, 5), decimal.Decimal("1.50"), b"hi", {"k": 1},
           True, None)
    props = json.loads(check_records(_records(spark, schema, [row])).first()["properties"])
    assert props == {"t": "2026-03-05 01:02:03.456", "d": "2026-03-05 00:00:00.000", "n": 1.5, "b": "aGk=",
                     "m": {"k": 1}, "flag": True}
