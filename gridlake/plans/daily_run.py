"""The gated daily run: raw check, silver, silver check, three gold tables and checks.

For every run date the chain is: check raw; if it passes, write that day's
silver rows and check them; if that passes, write the three gold tables for
the day and check each. A failed check blocks only what follows it on that
date. Each layer is processed for all dates of the range in one Spark job,
not one job per day; per-day outcomes (a handful of rows per day) come back
to the driver to decide which partitions to write.

Each date is cleansed on its own, as a daily run would, so a range run
equals the union of its single-day runs. Writes replace the processed days'
partitions, so running the same range again gives the same tables. The
outcome per day and table is returned, and also stored in the lakehouse's
``ops.run_report`` table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.calendar import DateLike, as_date
from gridlake.operators import gold, quality
from gridlake.operators.cleanse import cleanse
from gridlake.plans.store import Lakehouse

GOLD_TABLES = (
    ("production", "production_daily", gold.daily_production, schemas.PRODUCTION_DAILY),
    ("mix", "mix_daily", gold.energy_mix, schemas.MIX_DAILY),
    ("accuracy", "accuracy_daily", gold.forecast_accuracy, schemas.ACCURACY_DAILY),
)


@dataclass(frozen=True)
class Thresholds:
    """Gate parameters; defaults are those of the published pipeline."""

    expected_areas: int = 6
    expected_mix_rows: int = 42
    min_share_sum: float = 0.99


def _days_between(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _resolve_days(readings: DataFrame, start: DateLike, end: DateLike,
                  days: list[_dt.date] | None) -> list[_dt.date]:
    if days is not None:
        return sorted({as_date(d) for d in days})
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        lo, hi = readings.where(F.col("date").isNotNull()).agg(F.min("date"), F.max("date")).first()
        start, end = start or lo, end or hi
    if start is None or end is None or start > end:
        return []
    return _days_between(start, end)


def _outcomes(report: DataFrame) -> dict[_dt.date, tuple[int, bool]]:
    """Per day: rows observed by ``non_empty`` and whether every check passed."""
    rows = (report.groupBy("date")
            .agg(F.max(F.when(F.col("check_name") == "non_empty", F.col("observed"))).alias("rows"),
                 F.min(F.col("passed").cast("int")).alias("ok"))
            .collect())
    return {r.date: (int(r.rows or 0), bool(r.ok)) for r in rows}


def _for_days(report: DataFrame, days: list[_dt.date]) -> DataFrame:
    return report.where(F.col("date").isin(days))


def run_days(lake: Lakehouse, readings: DataFrame, start: DateLike = None, end: DateLike = None,
             days: list[_dt.date] | None = None, thresholds: Thresholds = Thresholds(),
             enforce: bool = False, raw_rows: DataFrame | None = None) -> DataFrame:
    """Run the gated chain for a date range (or an explicit list of days).

    A caller that has counted the readings per date passes the counts as ``raw_rows``
    (``date``, ``rows``), so that the raw check need not read them again. Returns ``(date, table_name, rows, passed, blocked)`` for every day and
    the five tables. With ``enforce`` the run fails after writing and
    reporting every day, naming each failed day and table.
    """
    spark = lake.spark
    days = _resolve_days(readings, start, end, days)
    if not days:
        return spark.createDataFrame([], schemas.RUN_REPORT)
    lo, hi = days[0], days[-1]
    checked, rows = (readings, None) if raw_rows is None else (raw_rows, F.sum("rows"))
    in_days = checked.where(F.col("date").isin(days)) if len(days) < len(_days_between(lo, hi)) \
        else checked

    # raw: check only
    raw_out = _outcomes(_for_days(quality.raw_gate(in_days, lo, hi, rows), days))
    raw_ok = [d for d in days if raw_out.get(d, (0, False))[1]]

    # silver: write the days whose raw check passed, then check them. What earlier runs
    # stored below a failed check goes, so no table shows a day that is blocked now.
    lake.ensure("silver", "readings", schemas.SILVER)
    lake.clear_days("silver", "readings", [d for d in days if d not in raw_ok])
    silver_out: dict[_dt.date, tuple[int, bool]] = {}
    if raw_ok:
        lake.replace_days(cleanse(readings.where(F.col("date").isin(raw_ok)), per_day=True),
                          "silver", "readings", raw_ok, schemas.SILVER)
        written = lake.read("silver", "readings", raw_ok[0], raw_ok[-1])
        silver_out = _outcomes(_for_days(quality.silver_gate(written, raw_ok[0], raw_ok[-1]), raw_ok))
    silver_ok = [d for d in raw_ok if silver_out.get(d, (0, False))[1]]

    # gold: three independent branches over the days whose silver passed
    gold_out: dict[str, dict[_dt.date, tuple[int, bool]]] = {name: {} for name, *_ in GOLD_TABLES}
    for _, table, _, schema in GOLD_TABLES:
        lake.ensure("gold", table, schema)
        lake.clear_days("gold", table, [d for d in days if d not in silver_ok])
    if silver_ok:
        silver = lake.read("silver", "readings", silver_ok[0], silver_ok[-1]).where(
            F.col("date").isin(silver_ok))
        reports = []
        for name, table, build, schema in GOLD_TABLES:
            lake.replace_days(build(silver), "gold", table, silver_ok, schema)
            stored = lake.read("gold", table, silver_ok[0], silver_ok[-1])
            reports.append(_gold_gate(name, stored, silver_ok, thresholds))
        # The three gold gates come back in one job: each report names its table.
        rows = (_for_days(reduce(DataFrame.unionByName, reports), silver_ok)
                .groupBy("table_name", "date")
                .agg(F.max(F.when(F.col("check_name") == "non_empty", F.col("observed"))).alias("rows"),
                     F.min(F.col("passed").cast("int")).alias("ok"))
                .collect())
        for r in rows:
            gold_out[r.table_name][r.date] = (int(r.rows or 0), bool(r.ok))

    rows = []
    for d in days:
        n, ok = raw_out.get(d, (0, False))
        rows.append((d, "raw", n, ok, False))
        if not ok:
            rows.append((d, "silver", 0, False, True))
            rows += [(d, name, 0, False, True) for name, *_ in GOLD_TABLES]
            continue
        n, ok = silver_out.get(d, (0, False))
        rows.append((d, "silver", n, ok, False))
        for name, *_ in GOLD_TABLES:
            if ok:
                gn, gok = gold_out[name].get(d, (0, False))
                rows.append((d, name, gn, gok, False))
            else:
                rows.append((d, name, 0, False, True))
    report = spark.createDataFrame(rows, schemas.RUN_REPORT)
    lake.replace_days(report, "ops", "run_report", days, schemas.RUN_REPORT)
    if enforce:
        failed = [(d, t) for d, t, _, ok, _ in rows if not ok]
        if failed:
            raise quality.GateFailed([(d, t, "gate", 0) for d, t in failed])
    return lake.read("ops", "run_report", lo, hi, schema=schemas.RUN_REPORT).where(
        F.col("date").isin(days))


def _gold_gate(name: str, stored: DataFrame, days: list[_dt.date], t: Thresholds) -> DataFrame:
    lo, hi = days[0], days[-1]
    if name == "production":
        return quality.production_gate(stored, lo, hi, t.expected_areas)
    if name == "mix":
        return quality.energy_mix_gate(stored, lo, hi, t.expected_mix_rows, t.min_share_sum)
    return quality.forecast_accuracy_gate(stored, lo, hi, t.expected_areas)


def task_log_rows(report_rows: list[tuple]) -> list[tuple]:
    """Translate run outcomes into scheduler-log tries for the ten tasks.

    Write tasks succeed when they ran, check tasks succeed when their gate
    passed; blocked tasks are ``upstream_failed``.
    """
    table_tasks = {
        "raw": ("raw_write", "raw_check"), "silver": ("silver_write", "silver_check"),
        "production": ("production_write", "production_check"),
        "mix": ("mix_write", "mix_check"), "accuracy": ("accuracy_write", "accuracy_check"),
    }
    out = []
    for d, table, _, ok, blocked in report_rows:
        write, check = table_tasks[table]
        out.append((d, write, "upstream_failed" if blocked else "success"))
        out.append((d, check, "upstream_failed" if blocked else ("success" if ok else "failed")))
    return out


def replace_silver(lake: Lakehouse, readings: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Idempotent rerun of silver for ``start`` to ``end``.

    Each date of the range is replaced by its silver rows (possibly none);
    every other date stays exactly as stored.
    """
    start, end = as_date(start), as_date(end)
    rows = cleanse(readings, start, end)
    lake.replace_range(rows, "silver", "readings", start, end, schemas.SILVER)
    return lake.read("silver", "readings", schema=schemas.SILVER)
