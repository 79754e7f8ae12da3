"""Cleanse and gold figures against a plain-Python brute force on random rows.

Rows are generated with NULL keys, NaN and infinite measures, negatives,
zeros and exact copies of earlier rows (same id, same values).
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlake import schemas
from gridlake.operators import cleanse, gold

MEASURES = [None, -1.0, 0.0, 5.5, 100.25, 2500.0, float("nan"), float("inf")]
ROW = st.tuples(
    st.integers(0, 3),                                   # hour
    st.sampled_from(["ES", "es", None]),                 # area code
    st.sampled_from(["Solar", "Wind", None]),            # source
    st.sampled_from(MEASURES), st.sampled_from(MEASURES),
    st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
)


def _positive(x):
    return x is not None and (math.isnan(x) or x > 0)


def _silver_by_hand(rows):
    best = {}
    for r in rows:
        key = (r[4], r[3], r[6])
        if key not in best or r[0] < best[key][0]:
            best[key] = r
    return {k: r for k, r in best.items() if _positive(r[2]) and _positive(r[5])}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=30), st.lists(st.integers(0, 29), max_size=6))
def test_cleanse_and_totals_match_brute_force(spark, rows, copies):
    raw = []
    for i, (hour, code, source, a, f, day) in enumerate(rows):
        ts = dt.datetime(day.year, day.month, day.day, hour)
        raw.append((i + 1, 1, a, code, ts, f, source, day, dt.datetime(2024, 1, 3)))
    raw += [raw[c] for c in copies if c < len(raw)]
    df = spark.createDataFrame(raw, schemas.READINGS)

    want = _silver_by_hand(raw)
    got = {(r.datetime, r.country_code, r.production_type): r for r in cleanse.cleanse(df).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert _same(r.actual_load_mw, want[k][2]) and _same(r.forecast_load_mw, want[k][5])

    pairs = {}
    for (_, code, _), r in want.items():
        pairs.setdefault((r[7], code), []).append((r[2], r[5]))
    for r in gold.forecast_accuracy(cleanse.cleanse(df)).collect():
        actuals = [a for a, _ in pairs[(r.date, r.country_code)]]
        if all(math.isfinite(a) for a in actuals):
            assert _same(r.total_actual_load_mw, math.fsum(actuals))
        elif any(math.isnan(a) for a in actuals):
            assert math.isnan(r.total_actual_load_mw)
        if all(math.isfinite(a) and math.isfinite(f) for a, f in pairs[(r.date, r.country_code)]):
            assert abs(r.bias) <= r.mae + 0.01
