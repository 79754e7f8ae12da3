"""Continuous silver: the lowest-id accepted reading per natural key, and gold accuracy from it.

A raw row is accepted when it has a date and arrived at most ``lateness`` after its
hour (``ingested_at <= datetime + lateness``). Per natural key the accepted row with the
lowest ``reading_id`` survives, and the key is kept only if both measures are positive,
as in the batch cleanse. :mod:`gridlake.streaming.refresh` keeps the tables current.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.operators.cleanse import cleanse
from gridlake.operators.gold import forecast_accuracy
from gridlake.plans.store import Lakehouse
from gridlake.streaming.refresh import DEFAULT_LATENESS, DayRefresh, Target, start_refresh


def accepted(raw: DataFrame, lateness: _dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Rows with a date that arrived within ``lateness`` of their hour."""
    bound = F.col("datetime") + F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    return raw.where(F.col("date").isNotNull() & (F.col("ingested_at") <= bound))


def start_silver(raw_stream: DataFrame, lake: Lakehouse, checkpoint: str, lateness: _dt.timedelta = DEFAULT_LATENESS,
                 with_accuracy: bool = False, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the lakehouse's silver table current, and ``with_accuracy`` its gold forecast accuracy too."""
    targets = [Target(cleanse, "silver", "readings", schemas.SILVER)]
    if with_accuracy:
        targets.append(Target(forecast_accuracy, "gold", "accuracy_daily", schemas.ACCURACY_DAILY))
    refresh = DayRefresh(lake, "accepted_readings", partial(accepted, lateness=lateness), schemas.NATURAL_KEY, targets)
    return start_refresh(raw_stream, refresh, checkpoint, available_now, interval)
