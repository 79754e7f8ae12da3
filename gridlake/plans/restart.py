"""Resume stopped or failed runs from the scheduler log.

The restart plan (:func:`gridlake.operators.scheduler.restart_plan`) lists,
per run date, the tasks that must run again and their next try numbers.
:func:`resume` runs exactly those tasks against a lakehouse that holds the
earlier runs' tables, in dependency order. Each task runs as one Spark job
for all the dates that need it. A planned task whose upstream task fails
this time is marked ``upstream_failed``. Tasks that were done are not run,
and their tables are not touched. Every new try is appended to the
lakehouse's ``ops.task_log``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import quality
from gridlake.operators.cleanse import cleanse
from gridlake.operators.scheduler import restart_plan
from gridlake.plans.backfill import LOG_SCHEMA
from gridlake.plans.daily_run import GOLD_TABLES, Thresholds, _gold_gate, _outcomes
from gridlake.plans.store import Lakehouse
from gridlake.schemas import TASK_PARENT, TASKS

Step = Callable[[list[_dt.date]], dict[_dt.date, bool]]


def _steps(lake: Lakehouse, readings: DataFrame, t: Thresholds) -> dict[str, Step]:
    """One function per task: run it for some dates, report success per date."""

    def passed(report: DataFrame, days: list[_dt.date]) -> dict[_dt.date, bool]:
        found = _outcomes(report.where(F.col("date").isin(days)))
        return {d: found.get(d, (0, False))[1] for d in days}

    def raw_write(days):
        # Loads reach the raw layer from outside, so all there is to do is to see whether the day's has come.
        come = {r.date for r in readings.where(F.col("date").isin(days)).select("date").distinct().collect()}
        return {d: d in come for d in days}

    def raw_check(days):
        return passed(quality.raw_gate(readings.where(F.col("date").isin(days)), days[0], days[-1]), days)

    def silver_write(days):
        rows = cleanse(readings.where(F.col("date").isin(days)), per_day=True)
        lake.replace_days(rows, "silver", "readings", days, schemas.SILVER)
        return dict.fromkeys(days, True)

    def silver_check(days):
        lake.ensure("silver", "readings", schemas.SILVER)
        stored = lake.read("silver", "readings", days[0], days[-1])
        return passed(quality.silver_gate(stored, days[0], days[-1]), days)

    steps: dict[str, Step] = {"raw_write": raw_write, "raw_check": raw_check,
                              "silver_write": silver_write, "silver_check": silver_check}
    for name, table, build, schema in GOLD_TABLES:
        def write(days, table=table, build=build, schema=schema):
            lake.ensure("silver", "readings", schemas.SILVER)
            silver = lake.read("silver", "readings", days[0], days[-1]).where(F.col("date").isin(days))
            lake.replace_days(build(silver), "gold", table, days, schema)
            return dict.fromkeys(days, True)

        def check(days, name=name, table=table, schema=schema):
            lake.ensure("gold", table, schema)
            stored = lake.read("gold", table, days[0], days[-1])
            return passed(_gold_gate(name, stored, days, t), days)

        steps[f"{name}_write"] = write
        steps[f"{name}_check"] = check
    return steps


def resume(lake: Lakehouse, readings: DataFrame, task_runs: DataFrame,
           thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Run the planned tasks; return the new tries ``(logical_date, task_name, try_number, state)``."""
    spark = lake.spark
    plan: dict[_dt.date, dict[str, int]] = {}
    for r in restart_plan(task_runs).collect():
        plan.setdefault(r.logical_date, {})[r.task_name] = r.try_number
    steps = _steps(lake, readings, thresholds)
    ok: dict[tuple[_dt.date, str], bool] = {}
    tries: list[tuple] = []
    for task in TASKS:
        parent = TASK_PARENT[task]
        runnable, blocked = [], []
        for d in sorted(plan):
            if task not in plan[d]:
                ok[(d, task)] = True
            elif parent is None or ok[(d, parent)]:
                runnable.append(d)
            else:
                blocked.append(d)
        for d in blocked:
            ok[(d, task)] = False
            tries.append((d, task, plan[d][task], "upstream_failed"))
        if runnable:
            for d, success in steps[task](runnable).items():
                ok[(d, task)] = success
                tries.append((d, task, plan[d][task], "success" if success else "failed"))
    out = spark.createDataFrame(tries, "logical_date date, task_name string, try_number int, state string")
    if tries:
        now = _dt.datetime.now(_dt.timezone.utc)
        log = out.select(F.lit(None).cast("long").alias("run_id"), "logical_date", "task_name",
                         "try_number", "state", F.lit(now).alias("start_ts"), F.lit(now).alias("end_ts"),
                         F.col("logical_date").alias("date"))
        lake.append(log, "ops", "task_log", LOG_SCHEMA)
    return out
