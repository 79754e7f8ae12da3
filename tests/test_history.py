"""Versions of a reading, worked out by hand. The readings are made up for these tests."""

from __future__ import annotations

import datetime as dt

from gridlake.operators.history import reading_history
from gridlake.schemas import READINGS

HOUR = dt.datetime(2026, 3, 1, 5)


def test_versions_run_on_across_hours_of_arrival(spark):
    def row(id_, minutes, actual, forecast=1.0):
        return (id_, 1, actual, "DE", HOUR, forecast, None, HOUR.date(), HOUR + dt.timedelta(minutes=minutes))

    nan = float("nan")
    raw = [row(1, 0, 5.0), row(1, 0, 5.0), row(2, 10, 5.0), row(3, 70, 5.0), row(4, 80, 6.0), row(5, 80, nan),
           row(6, 200, nan), row(7, 300, None), row(8, 310, None), row(9, 400, None), row(10, 500, 5.0)]
    found = reading_history(spark.createDataFrame(raw, READINGS)).orderBy("version").collect()

    def minutes(at):
        return None if at is None else round((at - HOUR).total_seconds() / 60)

    assert [(r.version, str(r.actual_load_mw), minutes(r.valid_from), minutes(r.valid_to)) for r in found] == [
        (1, "5.0", 0, 80), (2, "nan", 80, 300), (3, "None", 300, 500), (4, "5.0", 500, None)]


def test_keys_without_a_country_or_time_have_versions_too(spark):
    def row(id_, minutes, actual, country, hour=HOUR):
        return (id_, 1, actual, country, hour, 1.0, None, HOUR.date(), HOUR + dt.timedelta(minutes=minutes))

    raw = [row(1, 0, 5.0, None), row(2, 70, 5.0, None), row(3, 75, 6.0, None), row(4, 200, 7.0, None), row(5, 0, 8.0, "DE"),
           row(6, 0, 1.0, None, None), row(7, 90, 2.0, None, None)]
    found = reading_history(spark.createDataFrame(raw, READINGS)).collect()

    def moment(minutes):
        return HOUR + dt.timedelta(minutes=minutes)

    assert {tuple(r) for r in found} == {
        (HOUR, None, None, 1, 5.0, 1.0, moment(0), moment(75)), (HOUR, None, None, 2, 6.0, 1.0, moment(75), moment(200)),
        (HOUR, None, None, 3, 7.0, 1.0, moment(200), None), (HOUR, "DE", None, 1, 8.0, 1.0, moment(0), None),
        (None, None, None, 1, 1.0, 1.0, moment(0), moment(90)), (None, None, None, 2, 2.0, 1.0, moment(90), None)}
    assert len(found) == 6
