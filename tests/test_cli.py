"""The command-line runner, in-process against the test session."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from sluice.__main__ import main
from tests.conftest import data_dir


def test_cli_delivers_a_day(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    code = main(["api_events", "--tables", data_dir("sf0.01"), "--out", f"{out}/run", "--date", "2026-03-05",
                 "--project", "p"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["failed"] == 0 and report["sent"] > 0
    assert report["sent"] == spark.read.parquet(f"{out}/run/outcomes").count()


def test_cli_flags_a_failing_feed(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    code = main(["logins", "--tables", data_dir("sf0.01"), "--out", f"{out}/run", "--date", "20260305",
                 "--selector", "2"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["sent"] + report["failed"] == spark.read.parquet(f"{data_dir('sf0.01')}/login_stats.parquet").count()
    assert code == (2 if report["failed"] else 0)
