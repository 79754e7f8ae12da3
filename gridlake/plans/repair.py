"""Repair published gold tables after failed and repeated runs.

An area-day is sound if every gold table has its rows exactly once and their totals agree.
Damaged area-days are built again from silver, or removed if silver has nothing for them. Only dates
with something to repair are written; there, sound area-days are written back as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.published import gold_total_consistency
from gridlake.plans.daily_run import GOLD_TABLES
from gridlake.plans.store import Lakehouse, on_days
from gridlake.session import ensure_checkpoint_dir

_KEY = ("date", "country_code")


def _stacked(parts: list[DataFrame], **values: Column) -> DataFrame:
    """One row per area-day of any part. Grouping, unlike a join, takes null as a value."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*_KEY).agg(*[v.alias(n) for n, v in values.items()])


def diagnose(silver: DataFrame, production: DataFrame, mix: DataFrame, accuracy: DataFrame) -> DataFrame:
    """What each area-day needs: ``action`` is ``kept``, ``rebuilt`` or ``removed``, and whether rows ``repeat`` there."""
    tables = {"production": production, "mix": mix, "accuracy": accuracy}
    parts = [silver.select(*_KEY, F.lit(1).alias("silver")).distinct(),
             gold_total_consistency(production, accuracy, mix).select(*_KEY, "agree")]
    for name, table in tables.items():
        once = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
        kinds = [F.count("*").alias(name), F.max("copies").alias("copies")]
        if name == "mix":
            kinds += [(F.count_distinct("production_type") + F.max(F.col("production_type").isNull().cast("int"))).alias("types")]
        parts.append(once.groupBy(*_KEY).agg(*kinds))
    facts = _stacked(parts, silver=F.max("silver"), agree=F.max("agree"), copies=F.max("copies"), types=F.max("types"),
                     **{n: F.max(n) for n in tables})
    sound = F.coalesce(F.col("agree") & (F.col("production") == 1) & (F.col("accuracy") == 1)
                       & (F.col("mix") == F.col("types")), F.lit(False))
    return facts.select(*_KEY, F.when(sound, "kept").when(F.col("silver").isNotNull(), "rebuilt").otherwise("removed").alias("action"),
                        (F.col("copies") > 1).alias("repeat"))


def repair_gold(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Repair the three gold tables of a lakehouse and report every area-day.

    Returns ``date``, ``country_code``, ``action`` and, from the repaired tables, ``total_actual_mw``, ``sources`` and
    ``mape``. A second repair leaves the tables as they are.
    """
    ensure_checkpoint_dir(lake.spark)
    stored = {table: lake.read("gold", table, schema=schema) for _, table, _, schema in GOLD_TABLES}
    found = diagnose(silver, stored["production_daily"], stored["mix_daily"], stored["accuracy_daily"]).checkpoint()
    damaged = found.where("action <> 'kept' or repeat").select("date").distinct()
    days = [r.date for r in damaged.collect()]
    here = found.where(on_days(days)).select(F.col("date").alias("of"), F.col("country_code").alias("area"), "action")
    same = F.col("date").eqNullSafe(F.col("of")) & F.col("country_code").eqNullSafe(F.col("area"))
    fresh = silver.where(on_days(days)).join(here.where("action = 'rebuilt'"), same, "left_semi")
    for _, table, build, schema in GOLD_TABLES:
        kept = stored[table].where(on_days(days)).distinct().join(here.where("action = 'kept'"), same, "left_semi")
        lake.replace_days(kept.unionByName(build(fresh)), "gold", table, days, schema)
    return _stacked(
        [found, lake.read("gold", "production_daily").select(*_KEY, "total_actual_mw"),
         lake.read("gold", "mix_daily").groupBy(*_KEY).agg(F.count("*").alias("sources")),
         lake.read("gold", "accuracy_daily").select(*_KEY, "mape")],
        action=F.max("action"), total_actual_mw=F.max("total_actual_mw"),
        sources=F.coalesce(F.sum("sources"), F.lit(0)).cast("int"), mape=F.max("mape"))
