"""Find the days on which an area's forecast bias moved to a new level.

An area's history is one number a day, so a series of many years is a few thousand rows. Each series is split in a task of
its own by dynamic programming, which finds the best of all splits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What one more period costs, in units of the day-to-day variance times the log of the number of days.
PENALTY = 3.0


def best_split(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the periods whose squared distances from their means, plus the price per period, are least.

    If totals are equal, fewer periods win.
    """
    n = len(values)
    x = values - values[0]  # a constant series becomes exact zeros
    price = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x**2))
    slack = 1e-12 * (squares[-1] + price)
    total, periods, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        length = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length, 0)
        cost = total[:end] + spread + price
        good = np.flatnonzero(cost <= cost.min() + slack)
        begin[end] = good[np.argmin(periods[good])]
        total[end], periods[end] = cost[begin[end]], periods[begin[end]] + 1
    starts, end = [], n
    while end:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1]


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date", ignore_index=True)
    starts = best_split(series["bias"].to_numpy())
    parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)], strict=True)]
    return pd.DataFrame({
        "country_code": series["country_code"].iloc[0], "period": range(1, len(parts) + 1),
        "start_date": [p["date"].iloc[0] for p in parts], "end_date": [p["date"].iloc[-1] for p in parts],
        "days": [len(p) for p in parts], "mean_bias": [p["bias"].mean() for p in parts]})


def forecast_bias_shifts(accuracy: DataFrame) -> DataFrame:
    """Periods of steady bias per area, oldest first: ``period``, ``start_date``, ``end_date``, ``days`` and ``mean_bias``.

    Exact repeated rows count once. Rows without a date or a finite bias are left out, and missing days are skipped.
    """
    daily = accuracy.distinct().where(F.col("date").isNotNull() & (F.abs("bias") < float("inf"))).groupBy(
        "country_code", "date").agg(F.avg("bias").alias("bias"))
    return daily.groupBy("country_code").applyInPandas(
        _periods, "country_code string, period int, start_date date, end_date date, days long, mean_bias double")
