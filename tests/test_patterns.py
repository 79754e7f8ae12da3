"""Bias periods and similar days against plain searches. All series here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from gridlake import jobs, schemas
from gridlake.operators import shifts, similar
from gridlake.operators.cleanse import cleanse
from gridlake.sources.tables import read_table


@pytest.mark.parametrize("seed", range(6))
def test_best_split_is_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    x = np.round(draw.normal(size=9) + np.repeat([0, 6 * (seed % 3), 0], 3), 1)
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(len(x))

    def cost(cuts):
        return sum(((p - p.mean()) ** 2).sum() + price for p in np.split(x, cuts))

    every = [c for n in range(len(x)) for c in itertools.combinations(range(1, len(x)), n)]
    assert cost(shifts.best_split(x)[1:]) == pytest.approx(min(map(cost, every)))


def test_planted_shifts_are_found(spark):
    draw = np.random.default_rng(1)
    first = dt.date(2025, 1, 1)
    level = {"ES": [0] * 60 + [300] * 50 + [-100] * 40, "FR": [20] * 150, None: [0.1] * 30}
    rows = [(first + dt.timedelta(days=i), c, 1.0, 1.0, 1.0, 1.0, float(v + (draw.normal() * 30 if c else 0)))
            for c, vs in level.items() for i, v in enumerate(vs)]
    rows += [rows[0], (None, "ES", 1.0, 1.0, 1.0, 1.0, 5.0), (first, "PT", 1.0, 1.0, 1.0, 1.0, float("nan"))]
    found = shifts.forecast_bias_shifts(spark.createDataFrame(rows, schemas.ACCURACY_DAILY)).collect()
    days = {c: [r.days for r in sorted(found, key=lambda r: r.period) if r.country_code == c] for c in level}
    assert days == {"ES": [60, 50, 40], "FR": [150], None: [30]} and len(found) == 5


def test_similar_days(spark, medium):
    silver = cleanse(read_table(spark, medium, "readings")).where("country_code in ('ES', 'FR') or country_code is null").checkpoint()
    loads: dict = {}
    for r in silver.collect():
        if math.isfinite(r.actual_load_mw):
            day = loads.setdefault(r.country_code, {}).setdefault(r.date, [0.0] * 24)
            day[r.datetime.hour] += r.actual_load_mw
    got: dict = {}
    for r in similar.similar_days(silver, 3).collect():
        got.setdefault((r.country_code, r.date), []).append((r["rank"], r.distance))
    for code, days in loads.items():
        shapes = {d: np.array(v) / sum(v) for d, v in days.items()}
        for d, s in shapes.items():
            want = sorted(np.linalg.norm(s - o) for e, o in shapes.items() if e != d)[:3]
            assert [x for _, x in sorted(got.get((code, d), []))] == pytest.approx(want, abs=1e-12)


def test_jobs_on_whole_tables(spark, small):
    assert jobs.similar_days(spark, small).count() > 0 < jobs.forecast_bias_shifts(spark, small).count()
