"""Writing plans: the gated run, backfill, partition replacement, merges, restarts."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from support import data_dir, duck
from pyspark.sql import functions as F

from gridlake import jobs, schemas
from gridlake.operators import cleanse as cl
from gridlake.operators import scheduler
from gridlake.plans import backfill, daily_run, merge, serving
from gridlake.plans.store import Lakehouse
from gridlake.sources.tables import read_table

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _lake(spark):
    return Lakehouse.fresh(spark, tempfile.mkdtemp(prefix="lake-"))


def _readings(spark, rows):
    """Raw rows (reading_id, day, hour, code, source, actual, forecast, load_id)."""
    out = []
    for rid, day, hour, code, source, a, f, load in rows:
        ts = dt.datetime(day.year, day.month, day.day, hour) if day else None
        out.append((rid, load, a, code, ts, f, source, day, dt.datetime(2024, 2, 1)))
    return spark.createDataFrame(out, schemas.READINGS)


def _nan_free(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _table(df):
    rows = [tuple(_nan_free(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_gated_run_blocks_only_what_follows(spark):
    # Raw readings made up for the test.
    raw = _readings(spark, [
        (1, D1, 0, "ES", "Solar", 100.0, 110.0, 1),   # D1: silver passes, gold gates fail
        (2, D3, 0, "ES", "Solar", -5.0, 10.0, 1),     # D3: raw passes, silver empty
    ])                                                  # D2: no raw rows at all
    lake = _lake(spark)
    rows = {(r.date, r.table_name): (r.rows, r.passed, r.blocked)
            for r in daily_run.run_days(lake, raw).collect()}
    assert rows[(D1, "raw")] == (1, True, False)
    assert rows[(D1, "silver")] == (1, True, False)
    assert rows[(D1, "production")] == (1, False, False)   # one area, six expected
    assert rows[(D2, "raw")] == (0, False, False)
    assert all(rows[(D2, t)] == (0, False, True) for t in ("silver", "production", "mix", "accuracy"))
    assert rows[(D3, "silver")] == (0, False, False)
    assert all(rows[(D3, t)] == (0, False, True) for t in ("production", "mix", "accuracy"))
    assert lake.read("gold", "production_daily").count() == 1


def test_gated_run_is_idempotent_and_enforces(spark, small):
    raw = read_table(spark, small, "readings")
    lake = _lake(spark)
    first = _table(daily_run.run_days(lake, raw))
    tables = {t: _table(lake.read(layer, t)) for layer, t in
              (("silver", "readings"), ("gold", "production_daily"), ("gold", "mix_daily"))}
    with pytest.raises(Exception):
        daily_run.run_days(lake, raw, enforce=True)
    assert _table(daily_run.run_days(lake, raw)) == first
    for layer, t in (("silver", "readings"), ("gold", "production_daily"), ("gold", "mix_daily")):
        assert _table(lake.read(layer, t)) == tables[t]
    silver_rows = {r.date: r.rows for r in daily_run.run_days(lake, raw).collect()
                   if r.table_name == "silver" and not r.blocked}
    expected = dict(cl.cleanse(raw).groupBy("date").count().collect())
    assert {d: n for d, n in silver_rows.items() if n} == expected


def test_backfill_skips_finished_dates(spark, medium):
    raw = read_table(spark, medium, "readings")
    log = read_table(spark, medium, "task_runs")
    lake = _lake(spark)
    finished = {r.date for r in scheduler.finished_dates(log).collect()}
    report = backfill.catch_up(lake, raw, log)
    processed = {r.date for r in report.collect()}
    assert processed and not processed & finished
    written = {r.date for r in lake.read("silver", "readings").select("date").distinct().collect()}
    assert not written & finished
    still = {r.date for r in report.collect() if not r.passed}
    again = {r.date for r in backfill.catch_up(lake, raw, log).collect()}
    assert again == {d for d in processed if d in still}


def test_replace_days_keeps_other_days(spark, medium):
    raw = read_table(spark, medium, "readings")
    lake = _lake(spark)
    silver = cl.cleanse(raw)
    lake.append(silver, "silver", "readings", schemas.SILVER)
    lake.append(silver, "silver", "readings", schemas.SILVER)
    days = sorted(r.date for r in silver.select("date").distinct().collect())
    start, end = days[5], days[10]
    emptied = days[7]
    # Reload the range from raw rows that no longer hold the day `emptied`.
    reloaded = raw.where(F.col("date") != F.lit(emptied))
    for _ in range(2):
        out = daily_run.replace_silver(lake, reloaded, start, end)
    counts = dict(out.groupBy("date").count().collect())
    once = dict(silver.groupBy("date").count().collect())
    assert emptied not in counts
    for d, n in once.items():
        if d == emptied:
            continue
        assert counts.get(d) == (n if start <= d <= end else 2 * n)


def test_late_revision_merge_follows_newest_rule(spark, medium):
    raw = read_table(spark, medium, "readings")
    newest = (merge.newest_rows(raw.where(F.col("date").isNotNull()))
              .where(cl.positive()).select(*cl.SILVER_COLUMNS))
    want = _table(newest)
    for cutoff in (dt.datetime(2026, 3, 15), dt.datetime(2026, 3, 25)):
        got = merge.late_revision_merge(_lake(spark), raw, cutoff)
        assert _table(got) == want
    sql = duck(medium).execute("""
        SELECT count(*) FROM (
          SELECT *, row_number() OVER (PARTITION BY datetime, country_code, production_type
                                       ORDER BY reading_id DESC) AS rn
          FROM readings WHERE date IS NOT NULL) t
        WHERE rn = 1 AND actual_load_mw > 0 AND forecast_load_mw > 0""").fetchone()[0]
    assert sql == len(want)


def test_restart_plan_follows_dependencies(spark):
    t = dt.datetime(2024, 1, 1)
    # A scheduler log made up for the test.
    log = spark.createDataFrame([
        (1, D1, name, 1, "success", t, t) for name in schemas.TASKS if name != "mix_check"
    ] + [
        (2, D1, "mix_check", 1, "failed", t, t),
        (3, D3, "raw_write", 1, "success", t, t),
        (4, D3, "raw_check", 1, "running", t, None),
    ], schemas.TASK_RUNS)
    plan = {(r.logical_date, r.task_name): r.try_number
            for r in scheduler.restart_plan(log).collect()}
    assert {k: v for k, v in plan.items() if k[0] == D1} == {(D1, "mix_check"): 2}
    assert {k for k in plan if k[0] == D2} == {(D2, n) for n in schemas.TASKS}
    assert all(plan[(D2, n)] == 1 for n in schemas.TASKS)
    assert (D3, "raw_write") not in plan and plan[(D3, "raw_check")] == 2
    assert plan[(D3, "accuracy_check")] == 1


def test_dashboard_sql_binds_parameters(spark, small):
    jobs.gold_sql_views(spark, small)
    out = serving.answer(spark, "SELECT count(*) AS n FROM production_daily WHERE country_code = :c",
                         {"c": "ES"}).first()
    assert out.n >= 0


def test_table_lifecycle_steps(spark, small):
    steps = dict(jobs.table_lifecycle(spark, small).collect())
    loads = read_table(spark, small, "readings").select("load_id").distinct().count()
    assert steps == {"inserted_rows": loads, "marked_for_purge": 1, "namespace_exists_after_purge": 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_range_run_equals_single_day_runs(spark, scale):
    raw = read_table(spark, data_dir(scale), "readings")
    if scale == "odd":
        raw = raw.where(F.col("date") <= F.lit(dt.date(2026, 3, 16)))
    whole = _lake(spark)
    report = _table(daily_run.run_days(whole, raw))
    days = sorted({r[0] for r in report})
    single = _lake(spark)
    parts = []
    for d in days:
        parts += _table(daily_run.run_days(single, raw, d, d))
    assert sorted(parts, key=lambda r: tuple((v is None, str(v)) for v in r)) == report
    for layer, t in (("silver", "readings"), ("gold", "mix_daily"), ("gold", "accuracy_daily")):
        assert _table(whole.read(layer, t)) == _table(single.read(layer, t))


def test_clock_change_day_keeps_24_utc_hours(spark):
    # Readings made up for the test: every UTC hour of the European spring-forward day.
    day = dt.date(2026, 3, 29)
    rows = [(h + 1, day, h, "DE", "Wind", 100.0 + h, 100.0, 1) for h in range(24)]
    silver = cl.cleanse(_readings(spark, rows))
    assert silver.select("datetime").distinct().count() == 24
    local = jobs.analytics.local_day_production(silver, spark.createDataFrame(
        [("DE", "Germany", "Europe/Berlin", ["Wind"], dt.date(2020, 1, 1))], schemas.AREAS))
    hours = {r.local_date: r.hours for r in local.collect()}
    assert hours == {dt.date(2026, 3, 29): 22, dt.date(2026, 3, 30): 2}


def _mtimes(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            out[os.path.join(base, f)] = os.path.getmtime(os.path.join(base, f))
    return out


def test_resume_runs_only_planned_tasks(spark, medium):
    from gridlake.plans import restart

    raw = read_table(spark, medium, "readings")
    d1, d2, d3 = dt.date(2026, 3, 15), dt.date(2026, 3, 16), dt.date(2026, 3, 17)
    lake = _lake(spark)
    daily_run.run_days(lake, raw, d1, d2)
    t = dt.datetime(2026, 3, 18)
    # A scheduler log made up for the test.
    log = [(i, d1, n, 1, "success", t, t) for i, n in enumerate(schemas.TASKS) if n != "mix_check"]
    log += [(100, d1, "mix_check", 1, "failed", t, t)]
    log += [(200 + i, d2, n, 1, "success", t, t) for i, n in enumerate(schemas.TASKS[:2])]
    log += [(300, d2, "silver_write", 1, "running", t, None)]
    log += [(400, d3, "raw_write", 1, "success", t, t)]
    task_runs = spark.createDataFrame(log, schemas.TASK_RUNS)
    production_d1 = _mtimes(f"{lake.location}/gold/production_daily/date={d1}")
    assert production_d1
    tries = {(r.logical_date, r.task_name): (r.try_number, r.state)
             for r in restart.resume(lake, raw, task_runs).collect()}
    assert {k for k in tries if k[0] == d1} == {(d1, "mix_check")}
    assert tries[(d1, "mix_check")][0] == 2
    assert tries[(d2, "silver_write")] == (2, "success")
    assert {k[1] for k in tries if k[0] == d2} == set(schemas.TASKS[2:])
    assert (d3, "raw_write") not in tries and tries[(d3, "raw_check")] == (1, "success")
    assert _mtimes(f"{lake.location}/gold/production_daily/date={d1}") == production_d1
    assert lake.read("ops", "task_log").count() == len(tries)
