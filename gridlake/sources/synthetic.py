"""Synthetic hourly readings for every area, expected source, day and hour.

The grid grows from the areas table: each area row expands to its expected
sources, then to the days of the range, then to 24 UTC hours, all with
``explode`` (no join). Values are seeded uniforms made from a hash of the
reading's identity, so the same seed gives the same rows under any
partitioning or task retry, unlike ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, as_date
from gridlake.functions.timeutc import at_utc_hour

# Generated value ranges: actual load uniform in [500, 8000) MW; the forecast
# is the actual times a factor uniform in [0.95, 1.05).
ACTUAL_MW = (500.0, 8000.0)
FORECAST_FACTOR = (0.95, 1.05)


def seeded_uniform(seed: int, *parts: Column) -> Column:
    """A uniform in [0, 1): first 8 hex digits of md5(seed|parts) over 2^32."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def synthetic_readings(areas: DataFrame, start: DateLike, end: DateLike, seed: int = 0) -> DataFrame:
    """Hourly readings of every area's expected sources from ``start`` to ``end``."""
    start, end = as_date(start), as_date(end)
    sources = areas.select("country_code",
                           F.explode(F.array_distinct("production_types")).alias("production_type"))
    days = sources.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ident = (F.col("date"), F.col("hour"), F.col("country_code"), F.col("production_type"))
    lo, hi = ACTUAL_MW
    flo, fhi = FORECAST_FACTOR
    actual = F.lit(lo) + F.lit(hi - lo) * seeded_uniform(seed, *ident, F.lit("actual"))
    factor = F.lit(flo) + F.lit(fhi - flo) * seeded_uniform(seed, *ident, F.lit("forecast"))
    return hours.select(
        actual.alias("actual_load_mw"), "country_code",
        at_utc_hour("date", "hour").alias("datetime"),
        (actual * factor).alias("forecast_load_mw"), "production_type", "date")
