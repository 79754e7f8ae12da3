"""Streaming jobs equal their batch definitions, however the input is split.

Each test cuts an input table into files in arrival order, streams part of
them one file per batch, stops, simulates a crash between writing a batch
and recording its progress, then resumes with the rest. The final tables
must equal the batch answers exactly: nothing lost, nothing twice.
"""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlake import jobs, schemas
from gridlake.operators.cleanse import cleanse
from gridlake.operators.gold import forecast_accuracy
from gridlake.plans.store import Lakehouse
from gridlake.sources.feed import parse_feed
from gridlake.sources.tables import read_table
from gridlake.streaming import hourly, ingest, silver


def _rows(df):
    out = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _chunks(df, order: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``, oldest first, one at a time."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, "_tie")))
    files = []
    for i in range(1, parts + 1):
        staging = tempfile.mkdtemp(prefix="chunk-")
        ranked.where(F.col("_part") == i).drop("_part", "_tie").coalesce(1).write.mode(
            "overwrite").parquet(staging)
        src = glob.glob(f"{staging}/part-*.parquet")[0]
        dst = f"{folder}/chunk-{i:03d}.parquet"
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        files.append(dst)
    return files


def _crash_after_write(checkpoint: str) -> None:
    """Forget the last recorded batch, as if the query died after writing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _staged(spark, df, order, tie):
    source = tempfile.mkdtemp(prefix="source-")
    hold = tempfile.mkdtemp(prefix="hold-")
    files = _chunks(df.withColumn("_tie", F.col(tie)), order, 6, hold)
    return source, files


def _release(files, source, upto):
    """Make the first ``upto`` files arrive, with strictly increasing file times."""
    base = time.time() - 3600
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(source, os.path.basename(f))
        if not os.path.exists(dst):
            with open(f, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())
            os.utime(dst, (base + 10 * i, base + 10 * i))


def test_raw_ingest_exactly_once(spark, medium):
    feed = read_table(spark, medium, "reading_feed")
    source, files = _staged(spark, feed, "received_at", "record_id")
    out = tempfile.mkdtemp(prefix="raw-")
    for upto in (3, 6):
        _release(files, source, upto)
        ingest.start_raw_ingest(ingest.feed_stream(spark, source, max_files_per_trigger=1),
                                f"{out}/t", f"{out}/c").awaitTermination()
        if upto == 3:
            _crash_after_write(f"{out}/c")
    assert _rows(ingest.read_raw(spark, f"{out}/t")) == _rows(parse_feed(feed))


def _with_odd_dates(spark, raw):
    """The readings, one dated two days ahead of its arrival and a later zero; both are made up for the test."""
    last = raw.agg(F.max("datetime"), F.max("ingested_at"), F.max("reading_id")).first()
    middle = raw.where("actual_load_mw > 0 and forecast_load_mw > 0").orderBy("ingested_at").first()
    day = _dt.timedelta(days=1)
    ahead = (last[2] + 1, middle.load_id, 5.0, "DE", middle.ingested_at + 2 * day, 5.0, "Wind",
             (middle.ingested_at + 2 * day).date(), middle.ingested_at)
    zero = (last[2] + 2, middle.load_id, 0.0, "DE", last[0] + 2 * day, 0.0, "Wind", (last[0] + 2 * day).date(), last[1])
    return raw.select(*schemas.READINGS.fieldNames()).union(spark.createDataFrame([ahead, zero], schemas.READINGS))


@pytest.fixture(scope="module")
def raw_rows(spark, medium):
    return _with_odd_dates(spark, read_table(spark, medium, "readings")).checkpoint()


def _close(got, want):
    """Equal rows, with room for the order in which doubles were added."""
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        for x, y in zip(a, b, strict=True):
            assert x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 0.011 + 1e-9 * abs(y), (a, b)


def test_silver_and_accuracy_follow_every_batch(spark, raw_rows):
    source, files = _staged(spark, raw_rows, "ingested_at", "reading_id")
    lake = Lakehouse.fresh(spark, tempfile.mkdtemp(prefix="silver-"))
    for upto in (2, 6):
        _release(files, source, upto)
        silver.start_silver(ingest.readings_stream(spark, source, max_files_per_trigger=1), lake,
                            f"{lake.location}/c", with_accuracy=True).awaitTermination()
        if upto == 2:
            _crash_after_write(f"{lake.location}/c")
        want = cleanse(silver.accepted(spark.read.parquet(*files[:upto])))
        assert _rows(lake.read("silver", "readings", schema=schemas.SILVER)) == _rows(want)
        _close(_rows(lake.read("gold", "accuracy_daily", schema=schemas.ACCURACY_DAILY)), _rows(forecast_accuracy(want)))


def test_hourly_totals_equal_the_batch_result(spark, raw_rows):
    source, files = _staged(spark, raw_rows, "ingested_at", "reading_id")
    lake = Lakehouse.fresh(spark, tempfile.mkdtemp(prefix="hourly-"))
    for upto in (3, 6):
        _release(files, source, upto)
        hourly.start_hourly_totals(ingest.readings_stream(spark, source, max_files_per_trigger=1), lake,
                                   f"{lake.location}/c").awaitTermination()
    got = lake.read("gold", "hourly_totals", schema=hourly.HOURLY_TOTALS)
    _close(_rows(got), _rows(hourly.hourly_totals(hourly.counted(raw_rows)).drop("date")))


def test_files_may_come_weeks_late(spark, raw_rows):
    source, files = _staged(spark, raw_rows, "ingested_at", "reading_id")
    lake = Lakehouse.fresh(spark, tempfile.mkdtemp(prefix="late-"))
    _release([files[i] for i in (4, 0, 5, 2, 1, 3)], source, 6)
    stream = ingest.readings_stream(spark, source, max_files_per_trigger=1)
    silver.start_silver(stream, lake, f"{lake.location}/c", with_accuracy=True).awaitTermination()
    hourly.start_hourly_totals(stream, lake, f"{lake.location}/h").awaitTermination()
    want = cleanse(silver.accepted(raw_rows))
    assert _rows(lake.read("silver", "readings", schema=schemas.SILVER)) == _rows(want)
    _close(_rows(lake.read("gold", "accuracy_daily", schema=schemas.ACCURACY_DAILY)), _rows(forecast_accuracy(want)))
    _close(_rows(lake.read("gold", "hourly_totals", schema=hourly.HOURLY_TOTALS)),
           _rows(hourly.hourly_totals(hourly.counted(raw_rows)).drop("date")))


def test_jobs_stream_folders_and_uris(spark, medium):
    """A table that is a folder, under a root with a scheme, is read whole."""
    root = f"file://{tempfile.mkdtemp(prefix='root-')}"
    for name in ("reading_feed", "readings"):
        read_table(spark, medium, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.streaming_raw_ingest, jobs.streaming_hourly_totals, jobs.streaming_silver_dedup):
        assert job(spark, root).count() == job(spark, medium).count() > 0
