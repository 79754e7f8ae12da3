"""Sources: feed timestamp parsing, UTC calendar parts and the generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlake.functions.rounding import stable_round
from gridlake.functions.timeutc import hour_start, parse_utc_text, utc_date, utc_hour
from gridlake.operators.gold import forecast_accuracy
from gridlake.sources.synthetic import synthetic_readings
from gridlake.sources.tables import read_table

UTC = dt.timezone.utc


def test_feed_timestamps(spark):
    # Timestamp texts made up for the test, in every shape the feed sends.
    cases = {
        "2026-03-11 01:00:00": dt.datetime(2026, 3, 11, 1),
        "2026-03-11T08:00:00+01:00": dt.datetime(2026, 3, 11, 7),
        "2026-03-11T22:30:00-02:30": dt.datetime(2026, 3, 12, 1),
        "2026-03-11T14:00:00Z": dt.datetime(2026, 3, 11, 14),
        "  2026-03-11 07:00:00 ": dt.datetime(2026, 3, 11, 7),
        "2026-03-11 15:00:00.000": dt.datetime(2026, 3, 11, 15),
        "2026-03-11 15:00:00.25": dt.datetime(2026, 3, 11, 15, 0, 0, 250000),
        "2026-02-31 01:00:00": None,
        "2026-03-11 24:00:00": None,
        "2026-03-11 10:00:60": None,
        "31/03/2026 14:00": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_utc_text("t").alias("ts")).collect()}
    assert got == cases


def test_utc_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 0, 30, tzinfo=UTC),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h"),
                        F.unix_micros(hour_start("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 3, 29) and row.h == 0
    assert row.m == int(dt.datetime(2026, 3, 29, tzinfo=UTC).timestamp()) * 1_000_000


def test_stable_round_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (float("nan"),), (float("inf"),), (None,)],
                               "x double")
    got = [r.r for r in df.select(stable_round("x").alias("r")).collect()]
    assert got[:3] == [1.01, -1.01, 2.68]
    assert got[3] != got[3] and got[4] == float("inf") and got[5] is None


def test_generator_grid_ranges_and_determinism(spark, medium):
    areas = read_table(spark, medium, "areas").where(
        F.col("country_code").isin("ES", "PT", "FR", "GB", "IR", "DE"))
    rows = synthetic_readings(areas, "2024-01-01", "2024-01-03", seed=7)
    per_day = {r.date: r["count"] for r in rows.groupBy("date").count().collect()}
    assert per_day == {dt.date(2024, 1, d): 1008 for d in (1, 2, 3)}
    stats = rows.agg(F.min("actual_load_mw"), F.max("actual_load_mw"),
                     F.min(F.col("forecast_load_mw") / F.col("actual_load_mw")),
                     F.max(F.col("forecast_load_mw") / F.col("actual_load_mw"))).first()
    assert 500 <= stats[0] and stats[1] < 8000 and 0.95 <= stats[2] and stats[3] < 1.05
    assert forecast_accuracy(rows).agg(F.max("mape")).first()[0] <= 5
    again = synthetic_readings(areas.repartition(5), "2024-01-01", "2024-01-03", seed=7)
    key = ["datetime", "country_code", "production_type"]
    assert rows.exceptAll(again).count() == 0 and again.exceptAll(rows).count() == 0
    other = synthetic_readings(areas, "2024-01-01", "2024-01-03", seed=8)
    assert rows.join(other, key).where(rows.actual_load_mw == other.actual_load_mw).count() < 10
