"""Reports and plans over the scheduler log (``task_runs``).

Each run date runs ten tasks in a fixed graph: raw write and check, silver
write and check, then three independent gold write-and-check branches. The
log holds one row per try of a task for a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.calendar import calendar_of
from gridlake.schemas import TASK_PARENT, TASKS


def date_completion_status(task_runs: DataFrame) -> DataFrame:
    """Per calendar day of the log: tasks succeeded, failed and running tries."""
    cal = calendar_of(task_runs, "logical_date", name="logical_date")
    state = F.col("state")
    per_day = task_runs.groupBy("logical_date").agg(
        F.count_distinct(F.when((state == "success") & F.col("task_name").isin(*TASKS), F.col("task_name"))).alias("ok"),
        F.count_if(state == "failed").alias("failed"),
        F.count_if(state == "running").alias("running"))
    out = cal.join(per_day, "logical_date", "left")
    ok = F.coalesce(F.col("ok"), F.lit(0)).cast("int")
    return out.select("logical_date", ok.alias("tasks_succeeded"),
                      F.coalesce(F.col("failed"), F.lit(0)).cast("int").alias("failed_tries"),
                      F.coalesce(F.col("running"), F.lit(0)).cast("int").alias("running_tries"),
                      (ok == len(TASKS)).alias("finished"))


def finished_dates(task_runs: DataFrame) -> DataFrame:
    """Dates on which every task has at least one successful try."""
    return (task_runs.where((F.col("state") == "success") & F.col("task_name").isin(*TASKS))
            .groupBy("logical_date").agg(F.count_distinct("task_name").alias("ok"))
            .where(F.col("ok") == len(TASKS)).select(F.col("logical_date").alias("date")))


def task_duration_stats(task_runs: DataFrame) -> DataFrame:
    """Per task: tries, failures, finished tries and their durations in seconds.

    The median is the lower median, ``percentile_disc(0.5)``: the value at
    rank ceil(n / 2). The log grows with days only, so exact percentiles
    per task are cheap.
    """
    done = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    seconds = F.when(done, (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6))
    rows = task_runs.select("task_name", "state", done.alias("done"), seconds.alias("s"))
    return rows.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("done")).alias("finished"),
        F.avg("s").alias("mean_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY s)").alias("median_seconds"),
        F.max("s").alias("max_seconds"))


def _planned_flags(done: dict[str, Column]) -> dict[str, Column]:
    """A task is planned when not done or when its upstream task is planned."""
    planned: dict[str, Column] = {}
    for task in TASKS:
        parent = TASK_PARENT[task]
        flag = ~done[task]
        if parent is not None:
            flag = flag | planned[parent]
        planned[task] = flag
    return planned


def restart_plan(task_runs: DataFrame) -> DataFrame:
    """Tasks of each run date that must run again, with their next try number.

    A task is done when its latest try succeeded ('running' is an
    interrupted try). Per date the log is folded into one row with the
    latest state and highest try of every task, the dependency rule is
    evaluated as column logic, and planned tasks are unpacked again; dates
    without log rows plan all ten tasks with try 1.
    """
    cal = calendar_of(task_runs, "logical_date", name="logical_date")
    latest = task_runs.groupBy("logical_date", "task_name").agg(
        F.max_by("state", "try_number").alias("state"), F.max("try_number").alias("tries"))
    per_day = latest.groupBy("logical_date").agg(*[
        F.max(F.when(F.col("task_name") == t, F.struct("tries", "state"))).alias(t) for t in TASKS])
    days = cal.join(per_day, "logical_date", "left")
    done = {t: F.coalesce(F.col(f"`{t}`.state") == "success", F.lit(False)) for t in TASKS}
    planned = _planned_flags(done)
    entries = F.array(*[
        F.struct(F.lit(t).alias("task_name"), planned[t].alias("planned"),
                 (F.coalesce(F.col(f"`{t}`.tries"), F.lit(0)) + 1).cast("int").alias("try_number"))
        for t in TASKS])
    return (days.select("logical_date", F.inline(entries))
            .where("planned").select("logical_date", "task_name", "try_number"))
