"""Data-quality gates as DataFrames of check results.

A gate returns one row per calendar day and check:
``(date, table_name, check_name, observed, passed)``. Days come from a
calendar, so a day without rows is reported (and fails ``non_empty``)
instead of silently missing. :func:`enforce` turns failed rows into an
exception after the whole report exists, so every failed day is named at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, calendar_of, in_date_range


class GateFailed(RuntimeError):
    """Raised by :func:`enforce` when any check of a report failed."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        lines = ", ".join(f"{d} {t}.{c} (observed {o})" for d, t, c, o in failures)
        super().__init__(f"{len(failures)} failed check(s): {lines}")


def _rows_per_day(df: DataFrame, start: DateLike, end: DateLike, **aggs: Column) -> DataFrame:
    return (df.where(in_date_range("date", start, end)).groupBy("date")
            .agg(*[c.alias(n) for n, c in aggs.items()]))


def _report(calendar: DataFrame, per_day: DataFrame, table_name: str,
            checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Join per-day figures onto the calendar and unpivot one row per check.

    ``checks`` holds ``(check_name, observed, passed)`` over the joined row;
    the unpivot is an ``explode`` of an array, so it adds no shuffle.
    """
    joined = calendar.join(per_day, "date", "left")
    entries = F.array(*[
        F.struct(F.lit(name).alias("check_name"),
                 F.coalesce(observed, F.lit(0)).cast("long").alias("observed"),
                 F.coalesce(passed, F.lit(False)).alias("passed"))
        for name, observed, passed in checks
    ])
    return (joined.select("date", F.inline(entries))
            .select("date", F.lit(table_name).alias("table_name"),
                    "check_name", "observed", "passed"))


def non_empty(df: DataFrame, table_name: str, start: DateLike = None, end: DateLike = None,
              bounds: DataFrame | None = None, rows: Column | None = None) -> DataFrame:
    """Every day from start to end has at least one row.

    Open bounds come from ``bounds`` (default: ``df`` itself), the earliest
    and latest non-null date. ``rows`` counts a day's rows where ``df`` holds counts
    instead of the rows themselves.
    """
    cal = calendar_of(bounds if bounds is not None else df, "date", start, end)
    per_day = _rows_per_day(df, start, end, rows=F.count(F.lit(1)) if rows is None else rows)
    n = F.col("rows")
    return _report(cal, per_day, table_name, [("non_empty", n, n > 0)])


def raw_gate(readings: DataFrame, start: DateLike = None, end: DateLike = None,
             rows: Column | None = None) -> DataFrame:
    """Each run date has at least one raw reading (repeats count); ``rows`` as in :func:`non_empty`."""
    return non_empty(readings, "raw", start, end, rows=rows)


def silver_gate(silver: DataFrame, start: DateLike = None, end: DateLike = None,
                bounds: DataFrame | None = None) -> DataFrame:
    """Each run date keeps at least one silver row; bounds from ``bounds``."""
    return non_empty(silver, "silver", start, end, bounds)


def _distinct_with_null(c: str) -> Column:
    # count(DISTINCT x) skips NULL; a NULL code still counts as one value.
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def coverage_gate(df: DataFrame, table_name: str, start: DateLike = None, end: DateLike = None,
                  expected_areas: int = 6) -> DataFrame:
    """Non-empty, and exactly ``expected_areas`` distinct codes per day.

    Which codes appear is not checked; NULL counts as one code.
    """
    cal = calendar_of(df, "date", start, end)
    per_day = _rows_per_day(df, start, end, rows=F.count(F.lit(1)),
                            areas=_distinct_with_null("country_code"))
    rows, areas = F.col("rows"), F.col("areas")
    return _report(cal, per_day, table_name, [
        ("non_empty", rows, rows > 0),
        ("country_coverage", areas, areas == expected_areas),
    ])


def production_gate(production: DataFrame, start: DateLike = None, end: DateLike = None,
                    expected_areas: int = 6) -> DataFrame:
    return coverage_gate(production, "production", start, end, expected_areas)


def forecast_accuracy_gate(accuracy: DataFrame, start: DateLike = None, end: DateLike = None,
                           expected_areas: int = 6) -> DataFrame:
    return coverage_gate(accuracy, "accuracy", start, end, expected_areas)


def energy_mix_gate(mix: DataFrame, start: DateLike = None, end: DateLike = None,
                    expected_rows: int = 42, min_share_sum: float = 0.99,
                    max_share_sum: float | None = None) -> DataFrame:
    """Non-empty, exact row count, and no area's shares summing below the minimum.

    The share check is one-sided by default (a sum of 2.0 passes); NULL and
    NaN sums are not below. ``max_share_sum`` adds an upper bound.
    """
    cal = calendar_of(mix, "date", start, end)
    ranged = mix.where(in_date_range("date", start, end))
    per_day = ranged.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    share_sum = F.col("share_sum")
    bad = share_sum < F.lit(min_share_sum)
    if max_share_sum is not None:
        bad = bad | (share_sum > F.lit(max_share_sum))
    sums = (ranged.groupBy("date", "country_code").agg(F.sum("pct_of_total").alias("share_sum"))
            .groupBy("date").agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("low_areas")))
    rows, low = F.col("rows"), F.col("low_areas")
    return _report(cal, per_day.join(sums, "date", "left"), "mix", [
        ("non_empty", rows, rows > 0),
        ("row_count", rows, rows == expected_rows),
        ("share_sum", low, F.coalesce(low, F.lit(0)) == 0),
    ])


def _middle(ordered: Column) -> Column:
    """Median of a sorted array; an even count takes the mean of the middle two."""
    n = F.size(ordered)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, low / 2 + high / 2)


def value_gate(silver: DataFrame, limit: float = 6.0, days: int = 28, least: int = 7) -> DataFrame:
    """Per date and area, how far its readings are out of line with the weeks before.

    A reading's history is what its area and source reported in the same UTC hour up to ``days`` days earlier. Its score is the distance
    from the median, in median absolute deviations. Medians ignore single outliers and follow the seasons. ``deviation``
    is the median score of the area-day, which fails above ``limit``. Readings with fewer than ``least`` values behind them, or
    with a history that never changes, have no score; NaN and infinite readings score infinity.
    """
    value, infinite = F.col("actual_load_mw"), F.lit(float("inf"))
    finite = F.abs(value) < infinite
    hour = F.pmod(F.floor(F.unix_seconds("datetime") / 3600), F.lit(24))
    past = Window.partitionBy("country_code", "production_type", hour).orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    rows = (silver.where("datetime is not null")
            .withColumn("past", F.sort_array(F.collect_list(F.when(finite, value)).over(past)))  # some 28 values
            .withColumn("middle", _middle(F.col("past")))
            .withColumn("spread", F.sort_array(F.transform("past", lambda x: F.abs(x - F.col("middle")))))
            .withColumn("spread", _middle(F.col("spread"))))
    score = F.when((F.size("past") >= least) & (F.col("spread") > 0),
                   F.when(finite, F.abs(value - F.col("middle")) / F.col("spread")).otherwise(infinite))
    per_day = rows.groupBy("date", "country_code").agg(F.sort_array(F.collect_list(score)).alias("scores"))
    deviation = _middle(F.col("scores"))
    return per_day.select("date", "country_code", F.size("scores").cast("long").alias("scored"), deviation.alias("deviation"),
                          F.coalesce(deviation <= limit, F.lit(True)).alias("passed"))


def enforce_values(report: DataFrame) -> DataFrame:
    """Raise :class:`GateFailed` naming every area-day that :func:`value_gate` fails."""
    failed = report.where("not passed").orderBy("date", "country_code").collect()
    if failed:
        raise GateFailed([(r.date, r.country_code, "values", round(r.deviation, 2)) for r in failed])
    return report


def failures(report: DataFrame) -> list[tuple]:
    """Failed checks of a report as ``(date, table, check, observed)``, by date.

    At most one row per day and check reaches the driver.
    """
    rows = (report.where(~F.col("passed"))
            .select("date", "table_name", "check_name", "observed")
            .orderBy("date", "table_name", "check_name").collect())
    return [tuple(r) for r in rows]


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`GateFailed` naming every failed day and check."""
    failed = failures(report)
    if failed:
        raise GateFailed(failed)
    return report
