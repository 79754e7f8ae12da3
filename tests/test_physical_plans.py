"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from support import data_dir

from gridlake import jobs, schemas
from gridlake.operators import analytics, audit, cleanse, gold, history, published, quality, sketches
from gridlake.plans.store import Lakehouse
from gridlake.sources.tables import read_table


def _optimized(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_is_a_partial_hash_aggregate(spark):
    raw = read_table(spark, data_dir("sf0.01"), "readings")
    plan = _optimized(cleanse.cleanse(raw, "2026-03-12", "2026-03-14"))
    assert "partial_min_by" in plan and "HashAggregate" in plan
    assert "SortAggregate" not in plan and "Window" not in plan


def test_scan_prunes_columns_and_pushes_dates(spark):
    raw = read_table(spark, data_dir("sf0.01"), "readings")
    plan = _optimized(gold.daily_production(cleanse.cleanse(raw, "2026-03-12", "2026-03-14")))
    assert "GreaterThanOrEqual(date,2026-03-12)" in plan
    assert "ingested_at" not in plan and "load_id" not in plan


def test_lakehouse_reads_only_requested_partitions(spark):
    lake = Lakehouse.fresh(spark, tempfile.mkdtemp(prefix="lake-"))
    raw = read_table(spark, data_dir("sf0.01"), "readings")
    lake.append(cleanse.cleanse(raw), "silver", "readings", schemas.SILVER)
    plan = _optimized(lake.read("silver", "readings", dt.date(2026, 3, 12), dt.date(2026, 3, 13)))
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-12" in plan


def test_history_joins_its_rows_where_they_lie(spark):
    raw = read_table(spark, data_dir("sf0.01"), "readings")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        tree = _optimized(history.reading_history(raw)).split("\n\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Of the join's two sides only the summary per hour moves for it.
    assert "SortMergeJoin" in tree and tree.count("Exchange (") == 6


def test_batch_operators_stay_in_the_jvm(spark):
    root = data_dir("sf0.01")
    raw = read_table(spark, root, "readings")
    silver = cleanse.cleanse(raw)
    frames = [
        gold.energy_mix(silver), gold.forecast_accuracy(silver), quality.raw_gate(raw),
        analytics.country_hourly_peak(silver), analytics.ramp_rates(silver),
        analytics.gap_fill_interpolation(silver), audit.duplicate_key_report(raw),
        audit.missing_hours_report(raw, read_table(spark, root, "areas")),
        sketches.approx_distinct_keys(raw), cleanse.quarantine(raw),
        published.rolling_mape_7d(read_table(spark, root, "accuracy_daily")),
        jobs.synthetic_readings(spark, root),
    ]
    for df in frames:
        plan = _optimized(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_no_cross_joins_anywhere(spark):
    root = data_dir("sf0.01")
    raw = read_table(spark, root, "readings")
    areas = read_table(spark, root, "areas")
    for df in (audit.missing_hours_report(raw, areas), audit.expected_source_coverage(raw, areas),
               jobs.synthetic_readings(spark, root), quality.energy_mix_gate(
                   read_table(spark, root, "mix_daily"))):
        plan = _optimized(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
