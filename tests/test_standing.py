"""A standing lakehouse across sessions, stopped compactions, and the day-ahead forecast.

All readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlake import jobs, schemas
from gridlake.__main__ import main
from gridlake.operators import capacity, forecast, quality
from gridlake.operators.cleanse import cleanse
from gridlake.operators.quality import GateFailed
from gridlake.plans import compaction, rerun, restart, standing
from gridlake.plans.store import Lakehouse
from gridlake.sources.tables import read_table


@pytest.fixture
def lake(spark, tmp_path):
    home = Lakehouse(spark, str(tmp_path / "lake"), prefix="t_", standing=True)
    yield home
    home.drop_all()


def record(id_: int, time: str, actual: float = 10.0, source: str = "Wind"):
    return (id_, 1, time, "ES", source, actual, 9.0, dt.datetime(2026, 1, 9))


def feed(spark, *rows):
    return spark.createDataFrame(rows, schemas.READING_FEED)


def totals(lake) -> dict:
    return {str(r.date): (r.raw_rows, r.total_actual_mw, r.sources) for r in standing.area_days(lake).collect()}


def test_deliveries_reach_gold_once(spark, lake):
    first = feed(spark, record(1, "2026-01-01 00:00:00"), record(2, "2026-01-02 00:00:00"), record(3, "n/a"))
    late = feed(spark, record(4, "2026-01-01 01:00:00", 5.0), record(2, "2026-01-02 00:00:00"))
    standing.take_delivery(lake, first)
    untouched = [f for f in lake.read("gold", "production_daily").inputFiles() if "2026-01-02" in f]
    standing.take_delivery(lake, late)
    assert standing.take_delivery(lake, late).count() == 0
    assert totals(lake) == {"2026-01-01": (2, 15.0, 1), "2026-01-02": (1, 10.0, 1)}
    assert set(untouched) < set(lake.read("gold", "production_daily").inputFiles())
    lake.drop_all()  # as when the session's catalog is gone
    again = Lakehouse(spark, lake.location, prefix="t_", standing=True)
    standing.take_delivery(again, feed(spark, record(5, "2026-01-02 01:00:00", -1.0), record(6, "2026-01-03 01:00:00", -1.0)))
    assert totals(again) == {"2026-01-01": (2, 15.0, 1), "2026-01-02": (2, 10.0, 1)}


def test_a_range_is_built_and_the_rest_waits(spark, lake):
    both = feed(spark, record(1, "2026-01-01 00:00:00"), record(2, "2026-01-02 00:00:00"))
    with pytest.raises(GateFailed, match="2026-01-01 production"):
        standing.take_delivery(lake, both, start="2026-01-01", end="2026-01-01", enforce=True)
    assert set(totals(lake)) == {"2026-01-01"}
    standing.take_delivery(lake, both)
    assert set(totals(lake)) == {"2026-01-01", "2026-01-02"}


def test_a_day_of_the_lakehouse_can_be_built_again(spark, lake):
    standing.take_delivery(lake, feed(spark, record(1, "2026-01-01 00:00:00"), record(2, "2026-01-02 00:00:00")))
    lake.clear_days("gold", "production_daily", [dt.date(2026, 1, 1), dt.date(2026, 1, 2)])
    report = jobs.gated_daily_run(spark, lake, "2026-01-01", "2026-01-01").collect()
    assert {r.table_name: r.rows for r in report} == {"raw": 1, "silver": 1, "production": 1, "mix": 1, "accuracy": 1}
    assert [str(r.date) for r in jobs._table(spark, lake, "production_daily").collect()] == ["2026-01-01"]
    with pytest.raises(ValueError, match="areas"):
        jobs.missing_hours_report(spark, lake)


def test_command_line_keeps_a_lakehouse(spark, small, tmp_path):
    home, out = str(tmp_path / "home"), str(tmp_path / "out")
    main(["feed_to_gold", small, "--lake", home, "--out", out])
    main(["daily_production", small, "--lake", home, "--out", f"{out}2"])
    want = {(r.date, r.country_code): r.total_actual_mw for r in spark.read.parquet(out).collect()}
    assert want and {(r.date, r.country_code): r.total_actual_mw for r in spark.read.parquet(f"{out}2").collect()} == want
    Lakehouse(spark, home, standing=True).drop_all()


def test_a_restart_without_the_days_readings_fails(spark, lake):
    day = dt.date(2026, 1, 1)
    log = spark.createDataFrame([(1, day, "raw_write", 1, "failed", None, None)], schemas.TASK_RUNS)
    tries = restart.resume(lake, spark.createDataFrame([], schemas.READINGS), log).collect()
    states = {r.task_name: r.state for r in tries}
    assert states.pop("raw_write") == "failed" and len(states) == 9 and set(states.values()) == {"upstream_failed"}


def test_no_capacity_without_readings(spark):
    notices = spark.createDataFrame([(1, "ES", "Wind", 5.0, dt.date(2026, 1, 1))], schemas.INSTALLED_CAPACITY)
    assert capacity.capacity_factor_daily(spark.createDataFrame([], schemas.READINGS), notices).count() == 0


def test_a_stopped_compaction_loses_no_row(spark, lake, monkeypatch):
    rows = [(i, 1.0, None, dt.datetime(2026, 1, 1 + i % 2), 1.0, "Wind", None if i % 4 == 0 else dt.date(2026, 1, 1 + i % 2))
            for i in range(12)]
    frame = spark.createDataFrame(rows, schemas.RAW_INGESTED)
    for k in range(3):
        lake.append(frame.where(F.col("record_id") % 3 == k).union(frame.where("record_id = 1")), "raw", "readings")
    before = Counter(lake.read("raw", "readings").collect())

    def stopped(df, layer, table, days, *args, **more):
        if table == "compaction":
            return whole(df, layer, table, days, *args, **more)
        lake.clear_days(layer, table, [dt.date(2026, 1, 1), None])
        raise OSError("stopped")

    whole = lake.replace_days
    monkeypatch.setattr(lake, "replace_days", stopped)
    with pytest.raises(OSError):
        compaction.compact(lake)
    monkeypatch.undo()
    assert Counter(lake.read("raw", "readings").collect()) != before
    found = compaction.compact(lake).collect()
    assert Counter(lake.read("raw", "readings").collect()) == before
    assert {r.date: r.files for r in found} == {None: 1, dt.date(2026, 1, 1): 1, dt.date(2026, 1, 2): 1}


def test_a_compaction_reports_from_figures_it_kept(spark, lake):
    def load(k, *days):
        rows = [(k, 1.0, None, None, 1.0, "Wind", d) for d in days]
        lake.append(spark.createDataFrame(rows, schemas.RAW_INGESTED).coalesce(1), "raw", "readings")

    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    load(1, first, first, second, None)
    load(1, first)
    merged = compaction.compact(lake)
    load(2, second, None)
    both = compaction.compact(lake)
    again = compaction.compact(lake)
    load(3, first, second, None)
    for report, rows in (merged, {first: 3, second: 1, None: 1}), (both, {first: 3, second: 2, None: 2}), (again, {first: 3, second: 2, None: 2}):
        assert not report.inputFiles()  # the table is not read for it once more
        assert {r.date: (r.rows, r.files) for r in report.collect()} == {d: (n, 1) for d, n in rows.items()}


def test_a_rerun_checks_raw_by_the_counts_it_has(spark, lake, tmp_path, monkeypatch):
    def reading(id_, day, country="ES"):
        at = dt.datetime(2026, 1, day or 1)
        return (id_, 1, 2.0, country, at, 1.0, "Wind", at.date() if day else None, at)

    rows = [reading(1, 1), reading(1, 1), reading(2, 1, None), reading(3, 3), reading(4, None)]
    spark.createDataFrame(rows, schemas.READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    read, gate = [], quality.raw_gate
    monkeypatch.setattr(quality, "raw_gate", lambda df, *more: read.extend(df.inputFiles()) or gate(df, *more))
    found = rerun.rerun_changed(lake, read_table(spark, str(tmp_path), "readings")).collect()
    first, third = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    assert {tuple(r) for r in found} == {(first, "new", 2, 2, 2), (third, "new", 1, 1, 1)}
    checked = lake.read("ops", "run_report").where("table_name = 'raw'").collect()
    assert {(r.date, r.rows, r.passed) for r in checked} == {(first, 3, True), (third, 1, True)}
    assert not read


def test_forecast_knows_only_earlier_days(spark, medium):
    silver = cleanse(read_table(spark, medium, "readings")).checkpoint()
    day = dt.date(2026, 3, 20)
    found = forecast.day_ahead_forecast(silver, day).checkpoint()
    errors = forecast.forecast_errors(silver, found).first()
    assert errors.hours > 500 and errors.forecast_error <= errors.repeat_error
    assert not found.where("predicted_mw is null or not (predicted_mw >= 0 and predicted_mw < double('infinity'))").count()
    later = silver.withColumn("actual_load_mw", F.when(F.col("date") >= F.lit(day), 1.0).otherwise(F.col("actual_load_mw")))
    assert Counter(forecast.day_ahead_forecast(later, day).collect()) == Counter(found.collect())


def test_forecast_of_absurd_and_missing_readings(spark):
    values = {"Wind": [5.0] * 6 + [float("inf")], "Gas": [1.7e308] * 7, "Oil": [float("nan")] * 7, "Coal": [3.0]}
    rows = [(v, "ES", dt.datetime(2026, 1, 1 + d, 4), 1.0, s, dt.date(2026, 1, 1 + d)) for s, vs in values.items() for d, v in enumerate(vs)]
    found = forecast.day_ahead_forecast(spark.createDataFrame(rows, schemas.SILVER), "2026-01-08").collect()
    assert {(r.production_type, r.predicted_mw) for r in found} == {("Wind", 5.0), ("Gas", 1.7e308), ("Coal", 3.0)}
    assert len(found) == 72 and {r.datetime.hour for r in found} == set(range(24))


def test_forecast_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], schemas.READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    assert jobs.day_ahead_forecast(spark, str(tmp_path)).count() == 0
