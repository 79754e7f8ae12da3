"""Catch-up of unfinished run dates, driven by the scheduler log.

A date is finished when all ten tasks have a successful try, in the
scheduler log or in this lakehouse's own task log. Every unfinished date of
the range is processed with the gated daily chain, oldest dates first, in
chunks of consecutive pending dates; one chunk runs at a time. Each chunk's
outcome is appended to ``ops.task_log``, so a later backfill skips the dates
that now pass, and finished dates are never recomputed or rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import schemas
from gridlake.functions.calendar import DateLike, calendar_of
from gridlake.operators.scheduler import finished_dates
from gridlake.plans.daily_run import Thresholds, run_days, task_log_rows
from gridlake.plans.store import Lakehouse
from gridlake.session import ensure_checkpoint_dir

# The lakehouse's own task log: scheduler-log columns plus the partition date.
LOG_SCHEMA = T.StructType(list(schemas.TASK_RUNS.fields) + [T.StructField("date", T.DateType(), True)])


def _own_log(lake: Lakehouse) -> DataFrame | None:
    if not lake.exists("ops", "task_log"):
        return None
    return lake.read("ops", "task_log")


def pending_dates(lake: Lakehouse, task_runs: DataFrame, start: DateLike = None,
                  end: DateLike = None) -> list[_dt.date]:
    """Unfinished dates from start to end, oldest first (bounds from the log)."""
    ensure_checkpoint_dir(lake.spark)
    log = task_runs.select("logical_date", "task_name", "state")
    own = _own_log(lake)
    if own is not None:
        log = log.unionByName(own.select("logical_date", "task_name", "state"))
    cal = calendar_of(task_runs, "logical_date", start, end)
    todo = cal.join(finished_dates(log), "date", "left_anti").orderBy("date")
    return [r.date for r in todo.collect()]


def _chunks(days: list[_dt.date], size: int) -> list[list[_dt.date]]:
    return [days[i:i + size] for i in range(0, len(days), size)]


def catch_up(lake: Lakehouse, readings: DataFrame, task_runs: DataFrame, start: DateLike = None,
             end: DateLike = None, chunk_days: int = 31,
             thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Process every unfinished date with the gated chain; report those dates only."""
    spark = lake.spark
    days = pending_dates(lake, task_runs, start, end)
    if not days:
        return spark.createDataFrame([], schemas.RUN_REPORT)
    for chunk in _chunks(days, chunk_days):
        report = run_days(lake, readings, days=chunk, thresholds=thresholds)
        _record(lake, [tuple(r) for r in report.collect()])
    return lake.read("ops", "run_report", days[0], days[-1], schema=schemas.RUN_REPORT).where(
        F.col("date").isin(days))


def _record(lake: Lakehouse, report_rows: list[tuple]) -> None:
    """Append one try per task and processed date to ``ops.task_log``.

    Try numbers continue from earlier entries of the same date and task.
    The new rows are checkpointed before the append because they are
    computed from the log they are appended to.
    """
    spark = lake.spark
    tries = spark.createDataFrame(task_log_rows(report_rows),
                                  "logical_date date, task_name string, state string")
    prior = _own_log(lake)
    if prior is None:
        tries = tries.withColumn("n", F.lit(0))
    else:
        last = prior.groupBy("logical_date", "task_name").agg(F.max("try_number").alias("n"))
        tries = tries.join(last, ["logical_date", "task_name"], "left").checkpoint(eager=True)
    rows = tries.select(
        F.lit(None).cast("long").alias("run_id"), "logical_date", "task_name",
        (F.coalesce(F.col("n"), F.lit(0)) + 1).cast("int").alias("try_number"), "state",
        F.current_timestamp().alias("start_ts"), F.current_timestamp().alias("end_ts"),
        F.col("logical_date").alias("date"))
    lake.append(rows, "ops", "task_log", LOG_SCHEMA)
