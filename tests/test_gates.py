"""Quality gates: reports against SQL, and enforcement naming every failure."""

from __future__ import annotations

import datetime as dt

import pytest
from gridlake.operators import quality

KEY = ["date", "table_name", "check_name"]


def test_missing_day_fails_and_enforce_names_it(spark):
    # Readings made up for the test: two days with data around one without.
    readings = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 3)), (3, None)],
        "reading_id long, date date")
    report = quality.raw_gate(readings)
    rows = {r.date: (r.observed, r.passed) for r in report.collect()}
    assert rows == {dt.date(2024, 1, 1): (1, True), dt.date(2024, 1, 2): (0, False),
                    dt.date(2024, 1, 3): (1, True)}
    with pytest.raises(quality.GateFailed) as err:
        quality.enforce(report)
    assert "2024-01-02" in str(err.value)


def test_explicit_range_reports_days_without_data(spark):
    readings = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "reading_id long, date date")
    report = quality.raw_gate(readings, "2023-12-31", "2024-01-02")
    assert report.count() == 3
    assert report.where("passed").count() == 1


def test_share_sum_is_one_sided(spark):
    # A published mix made up for the test: shares summing to 0.98, 1.0, 2.0 and NULL.
    mix = spark.createDataFrame([
        (dt.date(2024, 1, 1), "ES", "Solar", 0.98),
        (dt.date(2024, 1, 1), "PT", "Solar", 1.0),
        (dt.date(2024, 1, 1), "FR", "Solar", 2.0),
        (dt.date(2024, 1, 1), None, "Solar", None),
    ], "date date, country_code string, production_type string, pct_of_total double")
    rows = {r.check_name: (r.observed, r.passed) for r in quality.energy_mix_gate(mix).collect()}
    assert rows["share_sum"] == (1, False)
    assert rows["row_count"] == (4, False)
    bounded = quality.energy_mix_gate(mix, max_share_sum=1.01).where("check_name = 'share_sum'")
    assert bounded.first().observed == 2


def test_coverage_counts_null_code_once(spark):
    # Published rows made up for the test, with a NULL and a lower-case code.
    prod = spark.createDataFrame([
        (dt.date(2024, 1, 1), "ES"), (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 1), None),
        (dt.date(2024, 1, 1), "es"),
    ], "date date, country_code string")
    rows = {r.check_name: r.observed for r in quality.production_gate(prod).collect()}
    assert rows == {"non_empty": 4, "country_coverage": 3}
