"""Every version of a reading, with the period in which it was the newest.

A key can be re-sent so often that it holds a large share of all rows, so its rows are
compared within each hour of arrival. Only a summary per key and hour is then put in order
per key, to number the versions and to close those at the end of an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.timeutc import hour_start
from gridlake.schemas import NATURAL_KEY


def reading_history(raw: DataFrame) -> DataFrame:
    """Versions of each natural key: number, measures, ``valid_from`` and ``valid_to``.

    Of rows that arrived at the same moment, the highest ``reading_id`` counts. Rows in a
    row with the same measures (NULL equals NULL, NaN equals NaN) are one version. The newest has
    no ``valid_to``.
    """
    measures = F.struct("actual_load_mw", "forecast_load_mw")
    hour = F.struct(*NATURAL_KEY, hour_start("ingested_at").alias("arrived"))  # as one value it joins where parts are NULL
    rows = (raw.where(F.col("date").isNotNull()).groupBy(*NATURAL_KEY, "ingested_at")
            .agg(F.max_by(measures, "reading_id").alias("now"))
            .select(hour.alias("hour"), "ingested_at", "now"))
    part = Window.partitionBy("hour").orderBy("ingested_at")
    changes = (rows.withColumn("before", F.lag("now").over(part))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now")))
               .withColumn("at", F.row_number().over(part))
               .withColumn("next", F.lead("ingested_at").over(part)))

    key = Window.partitionBy(*NATURAL_KEY).orderBy("arrived")
    hours = (changes.groupBy("hour")
             .agg(F.min_by("now", "at").alias("first"), F.max_by("now", "at").alias("last"), F.max("at").alias("n"),
                  F.min("ingested_at").alias("start"), F.min(F.when(F.col("at") == 2, F.col("ingested_at"))).alias("second"))
             .select("hour.*", "first", "last", "n", "start", "second")
             .withColumn("same", F.coalesce(F.lag("last").over(key).eqNullSafe(F.col("first")), F.lit(False)))
             .withColumn("n", F.col("n") - F.col("same").cast("int"))
             .withColumn("start", F.when(F.col("same"), F.col("second")).otherwise(F.col("start")))
             .withColumn("earlier", F.sum("n").over(key) - F.col("n"))
             .withColumn("later", F.min("start").over(key.rowsBetween(1, Window.unboundedFollowing))))
    # Most keys arrive within one hour, which needs nothing from others.
    linked = hours.where("same or earlier > 0 or later is not null").select(
        F.struct(*NATURAL_KEY, "arrived").alias("hour"), "same", "earlier", "later")

    # An hour that begins with the measures of the one before goes on with its version.
    number = F.col("at") - F.coalesce("same", F.lit(False)).cast("int")
    return (changes.join(linked, "hour", "left").where(number > 0)
            .select(*(f"hour.{k}" for k in NATURAL_KEY), (F.coalesce("earlier", F.lit(0)) + number).cast("long").alias("version"),
                    "now.actual_load_mw", "now.forecast_load_mw", F.col("ingested_at").alias("valid_from"),
                    F.coalesce("next", "later").alias("valid_to")))
