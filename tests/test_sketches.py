"""Approximate summaries, outlier clipping and models against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import outliers, sketches
from gridlake.operators.cleanse import cleanse
from gridlake.sources.synthetic import synthetic_readings
from gridlake.sources.tables import read_table

SERIES = ["country_code", "production_type"]


def _groups(pdf: pd.DataFrame, cols):
    return pdf.fillna({c: "\u0000" for c in cols}).groupby(cols)


def test_quantiles_within_rank_error(spark, medium):
    silver = cleanse(read_table(spark, medium, "readings"))
    got = sketches.approx_load_quantiles(silver).toPandas().fillna({c: "\u0000" for c in SERIES})
    values = silver.where(~F.isnan("actual_load_mw")).select(*SERIES, "actual_load_mw").toPandas()
    for key, grp in _groups(values, SERIES):
        v = np.sort(grp["actual_load_mw"].to_numpy())
        n = len(v)
        row = got[(got.country_code == key[0]) & (got.production_type == key[1])].iloc[0]
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(v, row[col], "left") + 1
            hi = np.searchsorted(v, row[col], "right")
            assert hi >= lo, "returned value is not in the group"
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n + 1


def test_distinct_keys_bounds(spark, medium):
    raw = read_table(spark, medium, "readings")
    got = {r.date: r.approx_keys for r in sketches.approx_distinct_keys(raw).collect()}
    exact = {r.date: r.n for r in raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count_distinct(F.struct("datetime", "country_code", "production_type")).alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
        if n < 100:
            assert got[d] == n
    small = raw.where(F.col("country_code") == "PT").where(F.col("production_type") == "Gas")
    for r in sketches.approx_distinct_keys(small).collect():
        n = small.where(F.col("date") == r.date).select("datetime").distinct().count()
        assert r.approx_keys == n


def test_heavy_keys_bounds(spark, medium):
    raw = read_table(spark, medium, "readings")
    n = raw.count()
    phi = 0.01
    got = {tuple(r[:3]): r.approx_rows for r in sketches.approx_heavy_keys(raw, phi).collect()}
    counts = raw.groupBy("datetime", "country_code", "production_type").count().collect()
    for r in counts:
        key = tuple(r[:3])
        if r["count"] >= phi * n:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * n
        if r["count"] < phi * n / 2:
            assert key not in got
    assert any(k[1] == "DE" and k[2] == "Wind" for k in got)


def _clip_by_hand(pdf: pd.DataFrame, k: float) -> dict:
    removed = {}
    finite = np.isfinite(pdf["actual_load_mw"].to_numpy())
    for i in pdf.index[~finite]:
        removed[i] = 0
    for _, grp in _groups(pdf[finite], SERIES):
        alive = grp.copy()
        r = 0
        while True:
            r += 1
            mean, std = alive.actual_load_mw.mean(), alive.actual_load_mw.std(ddof=0)
            out = alive[(alive.actual_load_mw - mean).abs() > k * std]
            if out.empty:
                break
            for i in out.index:
                removed[i] = r
            alive = alive.drop(out.index)
    return removed


def test_sigma_clip_matches_brute_force(spark):
    # Series made up for the test: normal readings plus outliers and a NaN.
    rng = np.random.default_rng(3)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for code, source in (("ES", "Wind"), ("PT", "Gas"), (None, "Oil")):
        values = list(rng.normal(1000, 50, 200)) + [5000.0, 3000.0, 1400.0, float("nan")]
        for i, v in enumerate(values):
            ts = start + dt.timedelta(hours=i)
            rows.append((float(v), code, ts, 1.0, source, ts.date()))
    silver = spark.createDataFrame(rows, schemas.SILVER)
    got = {(r.country_code, r.production_type, r.datetime): r["round"]
           for r in outliers.sigma_clip_outliers(silver).collect()}
    pdf = pd.DataFrame(rows, columns=schemas.SILVER.fieldNames())
    want = {(pdf.country_code[i], pdf.production_type[i], pdf.datetime[i].to_pydatetime()): r
            for i, r in _clip_by_hand(pdf, 3.0).items()}
    assert got == want
    assert max(got.values()) >= 2
