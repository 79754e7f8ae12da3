"""Production against installed capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.cleanse import cleanse

_KEY = ("date", "country_code", "production_type")


def capacity_factor_daily(raw: DataFrame, notices: DataFrame) -> DataFrame:
    """Each source's daily production as a fraction of what its capacity allows in 24 hours.

    A notice holds from its first day to the source's next notice; of two for one day the
    higher ``capacity_id`` holds. Days run from the first to the last dated reading, and a
    source with capacity but no readings has 0 production. The factor is NULL without capacity.
    """
    lo, hi = raw.agg(F.min("date"), F.max("date")).first()
    if lo is None:  # no days to report on
        notices = notices.limit(0)
    series = Window.partitionBy("country_code", "production_type").orderBy("valid_from")
    last = F.coalesce(F.date_sub(F.lead("valid_from").over(series), 1), F.lit(hi))
    periods = (notices.groupBy("country_code", "production_type", "valid_from")
               .agg(F.max_by("capacity_mw", "capacity_id").alias("capacity_mw"))
               .select("*", F.greatest("valid_from", F.lit(lo)).alias("first"), F.least(last, F.lit(hi)).alias("last")))
    in_force = periods.where("first <= last").select(
        F.explode(F.sequence("first", "last")).alias("date"), "country_code", "production_type", "capacity_mw")
    produced = cleanse(raw).groupBy(*_KEY).agg(
        F.sum("actual_load_mw").alias("production_mw"), F.count("datetime").alias("hours"))
    # Each side has one row per key at most, so the sums below only put the two together.
    both = produced.unionByName(in_force, allowMissingColumns=True).groupBy(*_KEY).agg(
        F.coalesce(F.sum("production_mw"), F.lit(0.0)).alias("production_mw"),
        F.coalesce(F.sum("hours"), F.lit(0)).cast("int").alias("hours"),
        F.sum("capacity_mw").alias("capacity_mw"))
    return both.withColumn("capacity_factor", F.try_divide("production_mw", 24 * F.col("capacity_mw")))
