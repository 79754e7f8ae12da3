"""Audits of the raw layer, the landing feed and area coverage.

These find what went wrong upstream: repeated keys, late loads, missing
hours, unexpected spellings and bad feed batches. Counting distinct values
per key uses Spark's two-level distinct aggregation (first by key and value,
then by key), so a key holding a large share of the rows is spread over the
first level instead of landing on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, as_date, calendar_of
from gridlake.functions.timeutc import (
    MICROS_PER_HOUR, at_utc_hour, hour_start, parse_utc_text, utc_date,
)
from gridlake.operators.cleanse import cleanse, in_range
from gridlake.schemas import NATURAL_KEY, SOURCES


def _key() -> Column:
    # A struct of the key is never NULL itself, so NULL parts still count.
    return F.struct(*NATURAL_KEY)


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Natural keys with more than one raw row, and how they repeat.

    Rows that share a ``reading_id`` are exact copies, so the first step
    collapses copies per (key, id), the second counts ids per (key, load), and
    the last counts loads per key. Each is a partial aggregate of fixed-width
    counts, so a key re-sent by ever more loads never gathers in one task.
    """
    per_id = raw.groupBy(*NATURAL_KEY, "reading_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("load_id").alias("load_id"))
    per_load = per_id.groupBy(*NATURAL_KEY, "load_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("ids"))
    return (per_load.groupBy(*NATURAL_KEY)
            .agg(F.sum("copies").alias("rows"),
                 F.sum("ids").alias("distinct_ids"),
                 F.count("load_id").alias("distinct_loads"))
            .where(F.col("rows") > 1))


def late_arrival_report(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per reading date, rows that arrived two or more days after it."""
    lag = F.datediff(utc_date("ingested_at"), F.col("date"))
    late = raw.where(F.col("date").isNotNull()).withColumn("lag", lag).where(
        F.col("lag") >= late_after_days)
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("load_id").alias("late_loads"),
        F.max("lag").cast("int").alias("max_lag_days"))


def raw_silver_reconciliation(raw: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per day: raw rows, distinct keys and silver rows, with the drop split."""
    cal = calendar_of(raw, "date", start, end)
    ranged = in_range(raw, start, end)
    counts = ranged.groupBy("date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(_key()).alias("distinct_keys"))
    silver = cleanse(raw, start, end).groupBy("date").agg(F.count(F.lit(1)).alias("silver_rows"))
    out = cal.join(counts, "date", "left").join(silver, "date", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ("raw_rows", "distinct_keys", "silver_rows")]
    out = out.select("date", *z)
    return out.select("date", "raw_rows", "distinct_keys", "silver_rows",
                      (F.col("raw_rows") - F.col("distinct_keys")).alias("duplicate_rows"),
                      (F.col("distinct_keys") - F.col("silver_rows")).alias("invalid_keys"))


def _date_bounds(raw: DataFrame, start: DateLike, end: DateLike) -> tuple[_dt.date | None, _dt.date | None]:
    """Fill open bounds from the data: one aggregate row to the driver."""
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        lo, hi = raw.where(F.col("date").isNotNull()).agg(F.min("date"), F.max("date")).first()
        start = start or lo
        end = end or hi
    return start, end


def _area_days(areas: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per area and day from the later of start and active_from to end."""
    first = F.greatest(F.col("active_from"), F.lit(start))
    return areas.where(first <= F.lit(end)).select(
        "country_code", "production_types",
        F.explode(F.sequence(first, F.lit(end))).alias("date"))


def missing_hours_report(raw: DataFrame, areas: DataFrame, start: DateLike = None,
                         end: DateLike = None) -> DataFrame:
    """Expected (hour, area, source) with no silver reading of exactly that key.

    The expected grid is generated from the areas table (area x day x
    expected source x 24 UTC hours) and anti-joined with silver keys, so it
    grows with areas and days, not with readings.
    """
    start, end = _date_bounds(raw, start, end)
    if start is None:
        return raw.sparkSession.createDataFrame(
            [], "date date, datetime timestamp, country_code string, production_type string")
    days = _area_days(areas, start, end)
    grid = days.select(
        "date", "country_code",
        F.explode(F.array_distinct("production_types")).alias("production_type"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = grid.select("date", at_utc_hour("date", "hour").alias("datetime"),
                       "country_code", "production_type")
    silver = cleanse(raw, start, end).select(*NATURAL_KEY)
    cond = [F.col(f"g.{c}") == F.col(f"s.{c}") for c in NATURAL_KEY]
    return grid.alias("g").join(silver.alias("s"), cond, "left_anti")


def expected_source_coverage(raw: DataFrame, areas: DataFrame, start: DateLike = None,
                             end: DateLike = None) -> DataFrame:
    """Per area and day: expected sources, how many reported, which are missing."""
    start, end = _date_bounds(raw, start, end)
    if start is None:
        return raw.sparkSession.createDataFrame(
            [], "date date, country_code string, expected_sources int, reported_sources int, "
                "missing_sources array<string>")
    days = _area_days(areas, start, end).withColumn(
        "expected", F.array_distinct("production_types"))
    present = (cleanse(raw, start, end).select("date", "country_code", "production_type")
               .distinct().withColumn("seen", F.lit(True)))
    per_source = days.select("date", "country_code", "expected",
                             F.explode_outer("expected").alias("production_type"))
    cond = [F.col(f"e.{c}") == F.col(f"p.{c}") for c in ("date", "country_code", "production_type")]
    joined = per_source.alias("e").join(present.alias("p"), cond, "left").select(
        "e.date", "e.country_code", "e.expected", "e.production_type",
        F.coalesce(F.col("p.seen"), F.lit(False)).alias("seen"))
    missing = F.when(~F.col("seen") & F.col("production_type").isNotNull(), F.col("production_type"))
    out = joined.groupBy("date", "country_code").agg(
        F.first("expected").alias("expected"),
        F.count_if(F.col("seen")).cast("int").alias("reported_sources"),
        F.sort_array(F.collect_list(missing)).alias("missing_sources"))
    return out.select("date", "country_code", F.size("expected").cast("int").alias("expected_sources"),
                      "reported_sources", "missing_sources")


def _canon(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def code_variant_report(raw: DataFrame, areas: DataFrame,
                        sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Raw codes and sources that match a known value only after trimming and case."""
    spark = raw.sparkSession
    known_sources = spark.createDataFrame([(s,) for s in sources], "canonical string")
    known_codes = areas.select(F.col("country_code").alias("canonical")).where(
        F.col("canonical").isNotNull())
    out = None
    for field, known in (("country_code", known_codes), ("production_type", known_sources)):
        values = raw.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        matched = values.join(known, _canon(F.col("raw_value")) == _canon(F.col("canonical")), "inner")
        exact = values.join(known, F.col("raw_value") == F.col("canonical"), "left_semi")
        part = matched.join(exact.select("raw_value"), "raw_value", "left_anti").select(
            F.lit(field).alias("field"), "raw_value", "canonical", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def feed_batch_audit(feed: DataFrame, areas: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per delivery batch: records, bad timestamps, bad measures, unknown areas, late."""
    parsed = parse_utc_text("datetime")
    rows = feed.select("batch_id", "country_code", "actual_load_mw", "forecast_load_mw",
                       "received_at", parsed.alias("ts"))
    codes = areas.select(F.col("country_code").alias("known")).where(F.col("known").isNotNull())
    rows = rows.join(codes, rows["country_code"] == codes["known"], "left")
    bad_measure = ~F.coalesce((F.col("actual_load_mw") > 0) & (F.col("forecast_load_mw") > 0), F.lit(False))
    hour_end = F.unix_micros(hour_start("ts")) + F.lit(MICROS_PER_HOUR)
    deadline = F.timestamp_micros(hour_end + F.lit(late_hours * MICROS_PER_HOUR))
    late = F.coalesce(F.col("received_at") > deadline, F.lit(False))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("ts").isNull()).alias("bad_datetime"),
        F.count_if(bad_measure).alias("bad_measure"),
        F.count_if(F.col("known").isNull()).alias("unknown_area"),
        F.count_if(late).alias("late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def date_partition_keys(raw: DataFrame) -> DataFrame:
    """Year, month and day of each run date as text without leading zeros."""
    days = raw.where(F.col("date").isNotNull()).select("date").distinct()
    return days.select("date", F.year("date").cast("string").alias("year"),
                       F.month("date").cast("string").alias("month"),
                       F.dayofmonth("date").cast("string").alias("day"))
