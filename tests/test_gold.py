"""Silver and gold tables against their plain-SQL statements."""

from __future__ import annotations

import pytest

ROUNDED = ("total_actual_mw", "max_actual_mw", "min_actual_mw", "mae", "mape", "bias")


def test_zero_denominators_give_null(spark):
    import datetime as dt

    from gridlake import schemas
    from gridlake.operators import gold

    # Rows made up for the test: an area-day whose readings sum to zero, and a zero actual.
    day, ts = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0)
    rows = spark.createDataFrame([
        (5.0, "ES", ts, 5.0, "Solar", day), (-5.0, "ES", ts, 5.0, "Wind", day),
        (0.0, "PT", ts, 10.0, "Gas", day),
    ], schemas.SILVER)
    mix = {(r.country_code, r.production_type): r.pct_of_total for r in gold.energy_mix(rows).collect()}
    assert mix[("ES", "Solar")] is None and mix[("ES", "Wind")] is None
    acc = {r.country_code: r for r in gold.forecast_accuracy(rows).collect()}
    assert acc["PT"].mape is None and acc["PT"].mae == 10.0
