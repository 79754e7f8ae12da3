"""Gold tables over silver rows: daily production, energy mix, forecast accuracy.

Each is one ``groupBy`` with partial aggregation; the energy mix groups to
the source level first, so its window sees one row per source and day
instead of one per hourly reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.rounding import stable_round



def _a():
    return F.col("actual_load_mw")


def _f():
    return F.col("forecast_load_mw")


def daily_production(silver: DataFrame, places: int = 2) -> DataFrame:
    """Per date and area: total, largest and smallest single reading.

    Max and min are over single readings (one source, one hour), never
    hourly sums. All three are rounded half away from zero.
    """
    return (silver.groupBy("date", "country_code")
            .agg(F.sum(_a()).alias("t"), F.max(_a()).alias("hi"), F.min(_a()).alias("lo"))
            .select("date", "country_code",
                    stable_round("t", places).alias("total_actual_mw"),
                    stable_round("hi", places).alias("max_actual_mw"),
                    stable_round("lo", places).alias("min_actual_mw")))


def energy_mix(silver: DataFrame) -> DataFrame:
    """Each source's share of its area's daily production (a fraction 0..1).

    ``pct_of_total`` is unrounded and NULL when the area-day total is 0.
    """
    per_type = (silver.groupBy("date", "country_code", "production_type")
                .agg(F.sum(_a()).alias("total_per_type_mw")))
    area_day = Window.partitionBy("date", "country_code")
    return (per_type
            .withColumn("country_total_mw", F.sum("total_per_type_mw").over(area_day))
            .select("date", "country_code", "production_type", "country_total_mw",
                    "total_per_type_mw",
                    F.try_divide(F.col("total_per_type_mw"), F.col("country_total_mw"))
                    .alias("pct_of_total")))


def accuracy_metrics(silver: DataFrame, keys: tuple[str, ...], places: int | None = 2) -> DataFrame:
    """Totals, mean absolute error, MAPE (percent) and bias per group.

    MAPE is the unweighted mean of per-row ratios, divided by the actual
    value; bias is actual minus forecast, so positive means the forecast was
    too low. ``places=None`` leaves the errors unrounded.
    """
    err = _a() - _f()
    out = silver.groupBy(*keys).agg(
        F.sum(_a()).alias("total_actual_load_mw"),
        F.sum(_f()).alias("total_forecast_load_mw"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.try_divide(F.abs(err), _a()) * 100).alias("mape"),
        F.avg(err).alias("bias"),
    )
    if places is None:
        return out
    return out.select(*keys, "total_actual_load_mw", "total_forecast_load_mw",
                      *[stable_round(c, places).alias(c) for c in ("mae", "mape", "bias")])


def forecast_accuracy(silver: DataFrame) -> DataFrame:
    """Daily forecast accuracy per area, the gold accuracy table."""
    return accuracy_metrics(silver, ("date", "country_code"))


def forecast_accuracy_by_source(silver: DataFrame) -> DataFrame:
    """The same metrics one grain finer: per area, source and day."""
    return accuracy_metrics(silver, ("date", "country_code", "production_type"))
