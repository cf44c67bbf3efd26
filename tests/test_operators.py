"""Operators on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.functions.cleaning import default_blank_key
from sluice.operators.dimension import tenant_ranges
from sluice.operators.resolve import RESOLVED, resolve_tenant
from sluice.plans.audits import version_findings
from sluice.sources.cells import latest_cells
from tests.conftest import spark_rows

DIM_SCHEMA = "enterprise_id bigint, enterprise_account string, sk_begin_date string, sk_end_date string, run_status int"


def test_salting_keeps_every_match(spark):
    # Made-up dimension in which the default account itself is a valid tenant
    # account, so salted hot rows must still find it on every salt.
    dim = spark.createDataFrame([
        (7, "_default_", "20260101", "29990101", 2), (8, "_default_", "20260101", "29990101", 2),
        (9, "acme", "20260101", "20260305", 2), (10, "acme", "20260306", "29990101", 2),
        (11, "gone", "20250101", "20251231", 2), (12, "off", "20260101", "29990101", 1),
        (13, None, "20260101", "29990101", 2),
    ], DIM_SCHEMA)
    facts = spark.createDataFrame(
        [(i, acct, "20260305") for i, acct in enumerate([None, "", "acme", "ACME", "gone", "off", "null"] * 50)],
        "id bigint, enterprise_account string, dt string").withColumn("_key", default_blank_key("enterprise_account"))
    salted = resolve_tenant(facts, dim, "20260305", "_key", -1000, buckets=16)
    plain = resolve_tenant(facts, dim, "20260305", "_key", -1000, hot_keys=())
    assert spark_rows(salted) == spark_rows(plain)
    blank_ids = {r[RESOLVED] for r in salted.where(F.col("_key") == "_default_").collect()}
    assert blank_ids == {7, 8}
    assert salted.count() == 350 + 100  # blank rows match two tenants each
    by_day = resolve_tenant(facts, dim, None, "_key", -1000, buckets=16)
    assert spark_rows(by_day) == spark_rows(plain)


def test_overlapping_versions_merge_into_ranges(spark):
    dim = spark.createDataFrame([
        (1, "a", "20260301", "20260309", 2), (1, "a", "20260302", "20260304", 2), (1, "a", "20260309", "20260310", 2),
        (1, "a", "20260312", "29990101", 2), (1, "a", "20260311", "20260311", 1), (1, "b", "20260305", "20260306", 2),
        (1, "a", "20260301", "20260309", 2), (2, "b", None, "29990101", 2), (3, "c", "20260302", "20260301", 2),
    ], DIM_SCHEMA)
    assert sorted(tuple(r) for r in tenant_ranges(dim).collect()) == [
        (1, "a", "20260301", "20260310"), (1, "a", "20260312", "29990101"), (1, "b", "20260305", "20260306")]


def test_latest_cells(spark):
    cells = spark.createDataFrame([
        ("1-5", "p_feed_type", 1, 10), ("1-5", "p_feed_type", 3, None), ("1-5", "p_feed_plan_type", 2, 4),
        ("1-5", "other", 9, 99), ("2-6", "p_feed_type", 1, 7)], "row_key string, qualifier string, version bigint, value int")
    got = {r["row_key"]: r for r in latest_cells(cells, with_versions=True).collect()}
    assert got["1-5"]["p_feed_type"] is None and got["1-5"]["p_feed_plan_type"] == 4 and got["1-5"]["versions"] == 4
    assert got["2-6"]["p_feed_type"] == 7 and got["2-6"]["p_feed_plan_type"] is None


def test_version_findings(spark):
    rows = [
        (1, "a", "20260101", "20260110", 2), (1, "a", "20260105", "20260120", 2), (1, "a", "20260110", "20260111", 2),
        (1, "a", "20260101", "20260110", 2), (2, "", "20260230", "20260101", None), (3, "c", "20260110", "20260101", 2),
    ]
    findings = {(r["enterprise_id"], r["problem"]): r["count"] for r in
                version_findings(spark.createDataFrame(rows, DIM_SCHEMA)).collect()}
    # Tenant 1: rows 0/3 are copies; overlapping pairs of distinct rows: (0,1) (0,2) (1,2) (3,1) (3,2).
    assert findings[(1, "overlap")] == 5 and findings[(1, "repeated_row")] == 1
    assert findings[(2, "missing_field")] == 1 and findings[(2, "bad_date")] == 1
    assert findings[(3, "end_before_begin")] == 1 and (3, "overlap") not in findings
