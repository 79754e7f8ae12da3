"""Reports over the published gold tables as earlier runs left them.

Published tables may hold exact repeated rows (re-run days); those count
once, so each report starts with ``distinct()``. Comparisons between tables
stack them with ``unionByName`` and group once, instead of chaining outer
joins: one shuffle, and NULL keys group together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = ("date", "country_code")


def _tolerance(largest_abs):
    return F.lit(0.01) + F.lit(1e-9) * largest_abs


def worst_forecast_days(accuracy: DataFrame, k: int = 10) -> DataFrame:
    """The k area-days with the highest published MAPE.

    Several rows of one pair take their largest MAPE; NaN ranks above every
    number; ties go to the earlier date, then the smaller code (NULL last).
    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k
    rows per partition, never a full sort.
    """
    per_pair = (accuracy.distinct().where(F.col("mape").isNotNull())
                .groupBy(*_KEY).agg(F.max("mape").alias("mape")))
    order = [F.col("mape").desc(), F.col("date").asc(), F.col("country_code").asc_nulls_last()]
    top = per_pair.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "date", "country_code", "mape")


def rolling_mape_7d(accuracy: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling mean of daily published MAPE per area.

    The frame is a range over the day number, so missing days simply drop
    out of the window. Each area's series has one row per day.
    """
    daily = (accuracy.distinct().where(F.col("date").isNotNull())
             .groupBy(*_KEY).agg(F.avg("mape").alias("mape"))
             .withColumn("day", F.unix_date("date")))
    w = Window.partitionBy("country_code").orderBy("day").rangeBetween(-6, 0)
    return daily.select("date", "country_code", "mape",
                        F.avg("mape").over(w).alias("mape_7d"),
                        F.count("mape").over(w).cast("int").alias("days_in_window"))


def bias_sign_streaks(accuracy: DataFrame) -> DataFrame:
    """Longest run of consecutive days with positive mean bias, per area.

    Gaps and islands: for positive days, day number minus row number is
    constant within a run of consecutive days. The earliest run wins ties.
    """
    daily = (accuracy.distinct().where(F.col("date").isNotNull())
             .groupBy(*_KEY).agg(F.avg("bias").alias("bias")))
    codes = daily.select("country_code").distinct()
    positive = daily.where(F.col("bias") > 0)
    w = Window.partitionBy("country_code").orderBy("date")
    runs = (positive.withColumn("island", F.unix_date("date") - F.row_number().over(w))
            .groupBy("country_code", "island")
            .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("s"), F.max("date").alias("e")))
    best = runs.groupBy("country_code").agg(
        F.max(F.struct(F.col("n"), (-F.unix_date("s")).alias("earlier"),
                       F.col("s"), F.col("e"))).alias("b"))
    joined = codes.alias("c").join(best.alias("b"),
                                   F.col("c.country_code").eqNullSafe(F.col("b.country_code")), "left")
    return joined.select(F.col("c.country_code").alias("country_code"),
                         F.coalesce(F.col("b.b.n"), F.lit(0)).cast("int").alias("longest_run"),
                         F.col("b.b.s").alias("run_start"), F.col("b.b.e").alias("run_end"))


def _stack(parts: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Union per-table totals into one frame with one column per table."""
    frames = []
    for name, df in parts.items():
        cols = [F.col("date"), F.col("country_code")]
        cols += [(F.col("total") if n == name else F.lit(None).cast("double")).alias(n) for n in names]
        cols += [(F.lit(1) if n == name else F.lit(0)).alias(f"has_{n}") for n in names]
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _close(difference: Column, size: Column) -> Column:
    """Within the tolerance for totals of that size; NaN and infinity are close to nothing."""
    return (difference < F.lit(float("inf"))) & (difference <= _tolerance(size))


def _sum_or_null(name: str):
    return F.when(F.max(f"has_{name}") == 1, F.sum(name)).alias(name)


def gold_total_consistency(production: DataFrame, accuracy: DataFrame, mix: DataFrame) -> DataFrame:
    """Do the three gold tables agree on each area-day's total production?"""
    names = ["production_total", "accuracy_total", "mix_total"]
    parts = {
        "production_total": production.distinct().select(*_KEY, F.col("total_actual_mw").alias("total")),
        "accuracy_total": accuracy.distinct().select(*_KEY, F.col("total_actual_load_mw").alias("total")),
        "mix_total": mix.distinct().select(*_KEY, F.col("total_per_type_mw").alias("total")),
    }
    grouped = _stack(parts, names).groupBy(*_KEY).agg(*[_sum_or_null(n) for n in names])
    hi = F.greatest(*[F.col(n) for n in names])
    lo = F.least(*[F.col(n) for n in names])
    biggest = F.greatest(*[F.abs(n) for n in names])
    all_present = F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull() & F.col(names[2]).isNotNull()
    agree = F.coalesce(all_present & _close(hi - lo, biggest), F.lit(False))
    return grouped.select(*_KEY, *names, agree.alias("agree"))


def stale_gold_days(computed_production: DataFrame, stored_production: DataFrame) -> DataFrame:
    """Compare published daily production with production recomputed now.

    ``computed_production`` is the daily production table computed from the
    current raw readings; stored rows count once when repeated.
    """
    names = ["stored_total", "computed_total"]
    parts = {
        "stored_total": stored_production.distinct().select(
            *_KEY, F.col("total_actual_mw").alias("total")),
        "computed_total": computed_production.select(*_KEY, F.col("total_actual_mw").alias("total")),
    }
    grouped = _stack(parts, names).groupBy(*_KEY).agg(*[_sum_or_null(n) for n in names])
    s, c = F.col("stored_total"), F.col("computed_total")
    close = _close(F.abs(s - c), F.greatest(F.abs(s), F.abs(c)))
    status = (F.when(s.isNull(), "missing_gold").when(c.isNull(), "extra_gold")
              .when(F.coalesce(close, F.lit(False)), "match").otherwise("differs"))
    return grouped.select(*_KEY, "stored_total", "computed_total", status.alias("status"))
