"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

import pytest
from support import data_dir

from gridlake.__main__ import job_names, main
from gridlake.operators.quality import GateFailed


def test_cli_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["worst_forecast_days", data_dir("sf0.01"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
    assert "gated_daily_run" in job_names() and "streaming_silver_dedup" in job_names()


def test_cli_runs_one_date_and_fails_on_a_failed_check(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    day = ["--start", "1999-01-01", "--end", "1999-01-01"]  # no readings that day
    main(["raw_gate", data_dir("sf0.001"), *day, "--out", out])
    assert [(str(r["date"]), r["passed"]) for r in spark.read.parquet(out).collect()] == [("1999-01-01", False)]
    with pytest.raises(GateFailed):
        main(["raw_gate", data_dir("sf0.001"), *day, "--enforce"])
    with pytest.raises(SystemExit):
        main(["worst_forecast_days", data_dir("sf0.001"), *day])
