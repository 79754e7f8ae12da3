"""Forecast a day's hourly production per area and source from earlier days.

Two figures carry most of what is known about an hour: the same hour one day before, and the
median of that hour over the last week. How much each counts is learned per source: over the last four weeks every mix
of the two from a fixed scale is scored by its mean absolute error, and the best one makes the forecast. Medians
and values that were really measured keep single absurd readings from spreading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, as_date

_SERIES = ("country_code", "production_type")
_DAY = 86_400
#: Weights of the day before that are tried; the rest goes to the week's median.
WEIGHTS = tuple(i / 10 for i in range(11))
#: Days that the weights are learned from, and days of the median.
LEARNED_DAYS, MEDIAN_DAYS = 28, 7
#: A reading this many times off its median says nothing about weights.
_ABSURD = 100


def _finite(column: str) -> Column:
    return F.abs(column) < float("inf")  # NaN compares as larger


def _median(column: str) -> Column:
    """A measured value in the middle; the mean of two could leave the range of a double."""
    return F.percentile_approx(column, 0.5)


def _with_figures(hours: DataFrame) -> DataFrame:
    """Add the value of the ``day_before`` and the ``week`` median to each row of an hourly series."""
    series = Window.partitionBy(*_SERIES, F.pmod("second", F.lit(_DAY))).orderBy("second")
    return hours.withColumns({
        "day_before": F.max("actual_load_mw").over(series.rangeBetween(-_DAY, -_DAY)),
        "week": _median("actual_load_mw").over(series.rangeBetween(-MEDIAN_DAYS * _DAY, -_DAY))})


def _mixed(weight: Column | float) -> Column:
    return F.coalesce("day_before", "week") * weight + F.col("week") * (1 - weight)


def learn_weights(hours: DataFrame) -> DataFrame:
    """Per source, the ``weight`` of the day before that gave the smallest errors on hours with both figures."""
    known = hours.where("actual_load_mw is not null and day_before is not null").where(
        F.greatest("actual_load_mw", "day_before") <= F.greatest("week", F.lit(1.0)) * _ABSURD)
    errors = known.groupBy("production_type").agg(
        *[F.avg(F.abs(F.col("actual_load_mw") - _mixed(F.lit(w)))).alias(f"w{i}") for i, w in enumerate(WEIGHTS)])
    best = F.array_min(F.array(*[F.struct(F.col(f"w{i}").alias("error"), F.lit(w).alias("weight")) for i, w in enumerate(WEIGHTS)]))
    return errors.select(F.col("production_type").alias("source"), best["weight"].alias("weight"))


def day_ahead_forecast(silver: DataFrame, day: DateLike) -> DataFrame:
    """Forecast the 24 UTC hours of ``day`` for every area and source with a finite reading before it.

    Only rows dated before ``day`` are read. An hour without readings in the last week takes the hour's median over all
    days, or else that of the whole series. Returns ``datetime``, the series and ``predicted_mw``.
    """
    day = as_date(day)
    second = F.unix_seconds("datetime")
    past = silver.where((F.col("date") < F.lit(day)) & _finite("actual_load_mw") & F.col("datetime").isNotNull()).select(
        *_SERIES, second.alias("second"), "actual_load_mw", "date")
    per_hour = past.groupBy(*_SERIES, (F.pmod("second", F.lit(_DAY)) / 3600).cast("int").alias("hour")).agg(
        _median("actual_load_mw").alias("usual"))
    usual = per_hour.groupBy(*_SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "usual"))).alias("usual"), _median("usual").alias("any_hour"))
    midnight = F.unix_date(F.lit(day)).cast("long") * _DAY
    asked = usual.select(*_SERIES, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "usual", "any_hour").select(
        *_SERIES, (midnight + F.col("hour") * 3600).alias("second"), F.coalesce(F.col("usual")[F.col("hour")], "any_hour").alias("usual"))
    recent = past.where(F.col("date") >= F.date_sub(F.lit(day), LEARNED_DAYS + MEDIAN_DAYS)).drop("date")
    hours = _with_figures(recent.unionByName(asked, allowMissingColumns=True))
    weights = learn_weights(hours)
    rows = hours.where("usual is not null").join(weights, F.col("production_type").eqNullSafe(F.col("source")), "left")
    predicted = F.coalesce(_mixed(F.coalesce("weight", F.lit(0.5))), "usual")
    return rows.select(F.timestamp_seconds("second").alias("datetime"), *_SERIES,
                       F.greatest(predicted, F.lit(0.0)).alias("predicted_mw"))


def no_forecast(spark: SparkSession) -> DataFrame:
    """What a table without dates has to say."""
    return spark.createDataFrame([], "datetime timestamp, country_code string, production_type string, predicted_mw double")


def forecast_errors(silver: DataFrame, forecast: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast, and of repeating the day before, over hours that have both."""
    real = silver.where(_finite("actual_load_mw")).select("datetime", *_SERIES, "actual_load_mw")
    hours = forecast.select("datetime").distinct()
    before = real.join(F.broadcast(hours.select((F.col("datetime") - F.expr("interval 24 hours")).alias("datetime"))), "datetime").select(
        (F.col("datetime") + F.expr("interval 24 hours")).alias("datetime"), *_SERIES, F.col("actual_load_mw").alias("before"))
    rows = real.join(F.broadcast(hours), "datetime").unionByName(before, allowMissingColumns=True).unionByName(
        forecast, allowMissingColumns=True).groupBy("datetime", *_SERIES).agg(
        *[F.max(c).alias(c) for c in ("actual_load_mw", "before", "predicted_mw")])
    error = F.abs(F.col("actual_load_mw") - F.col("predicted_mw"))
    return rows.where("actual_load_mw is not null and before is not null").agg(
        F.count("*").alias("hours"), F.avg(error).alias("forecast_error"),
        F.avg(F.abs(F.col("actual_load_mw") - F.col("before"))).alias("repeat_error"))
