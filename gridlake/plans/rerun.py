"""Rerun the daily chain over the whole history, building only the dates whose raw readings changed.

``ops.inputs`` keeps what identifies each date's readings: how many there are, and sums of their hashes. Sums
don't depend on the order of rows, and each ``reading_id`` counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.plans.daily_run import Thresholds, run_days
from gridlake.plans.store import Lakehouse
from gridlake.session import ensure_checkpoint_dir


def inputs(readings: DataFrame) -> DataFrame:
    """Per date the number of ``readings``, of ``rows`` with repeats, and a ``mark``, equal for the same set of readings only."""
    columns = sorted(set(readings.columns) & set(schemas.READINGS.fieldNames()))
    hashes = [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]
    once = readings.where("date is not null").groupBy("date", "reading_id").agg(
        F.count("*").alias("copies"), *[F.min(h).alias(f"h{i}") for i, h in enumerate(hashes)])
    sums = [F.sum(F.col(f"h{i}").cast("decimal(38,0)")).cast("string") for i in range(len(hashes))]
    return once.groupBy("date").agg(
        F.count("*").alias("readings"), F.sum("copies").alias("rows"), F.concat_ws("/", *sums).alias("mark"))


def rerun_changed(lake: Lakehouse, readings: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Bring silver and gold up to date with ``readings``; partitions of unchanged dates are not written.

    Returns per date the ``action`` (``new``, ``changed`` or ``unchanged``), its ``readings``, its ``silver_rows``
    and the ``areas`` in daily production. A run that stops before the end builds the same dates again.
    """
    ensure_checkpoint_dir(lake.spark)
    lake.ensure("ops", "inputs", schemas.DAY_INPUTS)
    before = lake.read("ops", "inputs").select("date", F.col("mark").alias("old"))
    action = F.when(F.col("old").isNull(), "new").when(F.col("old") == F.col("mark"), "unchanged").otherwise("changed")
    found = inputs(readings).join(before, "date", "left").select(
        "date", action.alias("action"), "readings", "rows", "mark").checkpoint()
    due = found.where("action <> 'unchanged'")
    days = [r.date for r in due.select("date").collect()]
    if days:
        run_days(lake, readings, days=days, thresholds=thresholds, raw_rows=due.select("date", "rows"))
        lake.replace_days(due, "ops", "inputs", days, schemas.DAY_INPUTS)
    parts = [found.drop("rows", "mark")]
    if lake.exists("silver", "readings"):
        parts += [lake.read("silver", "readings").groupBy("date").agg(F.count("*").alias("silver_rows")),
                  lake.read("gold", "production_daily").groupBy("date").agg(F.count("*").alias("areas"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if len(parts) == 1:
        rows = rows.withColumns({"silver_rows": F.lit(0), "areas": F.lit(0)})
    return rows.groupBy("date").agg(
        F.max("action").alias("action"), F.max("readings").alias("readings"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("silver_rows", "areas")]).where("action is not null")
