"""Event-time hourly production totals per area from the raw stream.

A reading counts when its actual load is positive and it arrived at most ``lateness``
after the end of its hour; rows that share a ``reading_id`` count once.
:mod:`gridlake.streaming.refresh` keeps the totals current.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.timeutc import utc_date
from gridlake.plans.store import Lakehouse
from gridlake.streaming.refresh import DEFAULT_LATENESS, DayRefresh, Target, start_refresh

HOUR = "1 hour"

HOURLY_TOTALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("country_code", T.StringType()), T.StructField("readings", T.LongType()),
    T.StructField("total_actual_mw", T.DoubleType()),
])
_STORED = T.StructType([*HOURLY_TOTALS, T.StructField("date", T.DateType())])


def counted(raw: DataFrame, lateness: _dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Rows that count toward their hour's total."""
    seconds = int(lateness.total_seconds()) + 3600
    deadline = F.window("datetime", HOUR).start + F.expr(f"INTERVAL {seconds} SECONDS")
    return raw.where(F.col("datetime").isNotNull() & (F.col("actual_load_mw") > 0)
                     & (F.col("ingested_at") <= deadline))


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Totals per hour and area over counted rows."""
    return (rows.dropDuplicates(["reading_id"]).groupBy(F.window("datetime", HOUR).alias("w"), "country_code")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("actual_load_mw").alias("total_actual_mw"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "country_code", "readings", "total_actual_mw", utc_date(F.col("w.start")).alias("date")))


def start_hourly_totals(raw_stream: DataFrame, lake: Lakehouse, checkpoint: str,
                        lateness: _dt.timedelta = DEFAULT_LATENESS, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Keep the lakehouse's table of hourly totals current."""
    refresh = DayRefresh(lake, "counted_readings", partial(counted, lateness=lateness), ("reading_id",),
                         [Target(hourly_totals, "gold", "hourly_totals", _STORED)])
    return start_refresh(raw_stream, refresh, checkpoint, available_now, interval)
