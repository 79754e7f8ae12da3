"""Find days with a similar load shape, as reference days for forecasts and comparisons.

A day becomes 24 numbers, so an area's history of many years is a small table. Each area is searched in a task of its own,
block by block, and every distance is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that are compared with all others at once.
_BLOCK = 500


def load_shapes(silver: DataFrame) -> DataFrame:
    """Per date and area the share of each UTC hour in the day's total, as the array ``shape``.

    Totals are taken relative to the largest reading, so that absurd readings can't leave the range of a double.
    """
    load = F.col("actual_load_mw")
    hour = F.pmod(F.floor(F.unix_seconds("datetime") / 3600), F.lit(24)).cast("int")
    rows = silver.where(F.col("datetime").isNotNull() & (F.abs(load) < float("inf")))
    most = rows.groupBy("date", "country_code").agg(F.max(load).alias("most")).select(
        F.col("date").alias("day"), F.col("country_code").alias("area"), "most")
    scaled = rows.join(most, (F.col("date") == F.col("day")) & F.col("country_code").eqNullSafe(F.col("area"))).withColumn(
        "load", load / F.col("most"))
    sums = scaled.groupBy("date", "country_code").agg(
        F.sum("load").alias("total"), *[F.sum(F.when(hour == h, F.col("load"))).alias(f"h{h}") for h in range(24)])
    return sums.select("date", "country_code", F.array(
        *[F.coalesce(F.col(f"h{h}"), F.lit(0.0)) / F.col("total") for h in range(24)]).alias("shape"))


def _nearest(most: int) -> Callable:
    def run(area: pd.DataFrame) -> pd.DataFrame:
        shapes, dates = np.stack(area["shape"].to_numpy()), area["date"].to_numpy()
        k, out = min(most, len(dates) - 1), []
        for at in range(0, len(dates) if k else 0, _BLOCK):
            part = shapes[at: at + _BLOCK]
            squares = sum((part[:, h, None] - shapes[None, :, h]) ** 2 for h in range(shapes.shape[1]))
            own = np.arange(len(part))
            squares[own, own + at] = np.inf
            near = np.argpartition(squares, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(near, np.argsort(np.take_along_axis(squares, near, 1), axis=1), 1)
            out.append(pd.DataFrame({
                "date": np.repeat(dates[at: at + _BLOCK], k), "country_code": area["country_code"].iloc[0],
                "rank": np.tile(np.arange(1, k + 1), len(part)), "similar_date": dates[near.ravel()],
                "distance": np.sqrt(np.take_along_axis(squares, near, 1)).ravel()}))
        return pd.concat(out) if out else pd.DataFrame(columns=["date", "country_code", "rank", "similar_date", "distance"])

    return run


def similar_days(silver: DataFrame, most: int = 5) -> DataFrame:
    """For each date and area the ``most`` nearest other days of the area, by the distance between load shapes.

    Returns ``rank`` from 1, ``similar_date`` and ``distance``. An area with fewer other days gets them all.
    """
    return load_shapes(silver).groupBy("country_code").applyInPandas(
        _nearest(most), "date date, country_code string, rank int, similar_date date, distance double")
