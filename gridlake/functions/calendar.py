"""Calendars of run dates, built lazily on the cluster.

Gates and reconciliations must report days that have no data, which a
``groupBy`` cannot see. These helpers produce one row per calendar day as a
DataFrame, either from fixed bounds or from the min and max of a date column,
without collecting anything to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = _dt.date | str | None


def as_date(value: DateLike) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def in_date_range(column: Column | str, start: DateLike, end: DateLike) -> Column:
    """Predicate for ``start <= column <= end``; open bounds still need a date.

    Rows with a NULL date never match. With partitioned tables the
    predicate becomes a partition filter.
    """
    c = F.col(column) if isinstance(column, str) else column
    cond = c.isNotNull()
    start, end = as_date(start), as_date(end)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def calendar_between(spark: SparkSession, start: DateLike, end: DateLike,
                     name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    start, end = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def calendar_of(df: DataFrame, column: str, start: DateLike = None,
                end: DateLike = None, name: str = "date") -> DataFrame:
    """Calendar from ``start`` to ``end``; open bounds come from ``df[column]``.

    The bounds are one aggregate row, so the calendar is a tiny DataFrame
    that Spark computes next to the data instead of on the driver.
    """
    start, end = as_date(start), as_date(end)
    if start is not None and end is not None:
        return calendar_between(df.sparkSession, start, end, name)
    bounds = df.where(F.col(column).isNotNull()).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = F.lit(start) if start is not None else F.col("lo")
    hi = F.lit(end) if end is not None else F.col("hi")
    return bounds.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi)).select(
        F.explode(F.sequence(lo, hi)).alias(name))
