"""Merge the small files that many loads leave in a day-partitioned table.

1. Days with more files than their size calls for are written once more, in as few files as they need, to a folder
   of their own.
2. Both versions are compared by count and by sums of row hashes, which ignore order but not repeats. A day
   that differs keeps its old files.
3. The new version takes the old one's place. Until that is done, ``ops.compaction`` names its folder. If a run stops
   while files change places, the next run finds the rows there.

A compacted day's file names are remembered by a hash. As long as no file is added, the day is left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.plans.store import Day, Lakehouse, dealt, on_days
from gridlake.session import ensure_checkpoint_dir

TARGET_BYTES = 128 << 20
_SUMS = ("sum_a", "sum_b")


def _row_sums(rows: DataFrame) -> list[Column]:
    """Two sums of row hashes: equal for the same rows in any order."""
    columns = sorted(rows.columns)
    hashes = (F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))
    return [F.sum(h.cast("decimal(38,0)")).alias(name) for h, name in zip(hashes, _SUMS)]


def files_per_day(table: DataFrame, with_sums: bool = False) -> DataFrame:
    """Per date: ``rows``, data ``files``, their ``bytes`` and a hash of their names; on request also its row hash sums."""
    files = table.groupBy("date", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"), *(_row_sums(table) if with_sums else []))
    return files.groupBy("date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
                                     F.sum(F.xxhash64("file").cast("decimal(38,0)")).cast("string").alias("names"),
                                     *[F.sum(name).alias(name) for name in _SUMS if with_sums])


def fingerprints(rows: DataFrame) -> dict[Day, tuple]:
    """Per date the number of rows and their hash sums."""
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("date").agg(F.count("*"), *_row_sums(rows)).collect()}


def _needed(files: DataFrame, target: int) -> DataFrame:
    """How many files of the target size each date's bytes fill."""
    return files.select("date", F.ceil(F.col("bytes") / target).cast("int").alias("files"))


def _remember(lake: Lakehouse, state: DataFrame, days: list[Day], names: Column, folder: Column) -> None:
    rows = state.where(on_days(days)).select("date", names.cast("string").alias("names"), folder.cast("string").alias("folder"))
    lake.replace_days(rows, "ops", "compaction", days, schemas.COMPACTION)


def finish_stopped(lake: Lakehouse, layer: str, table: str) -> None:
    """Bring back the rows of days whose old files a stopped run removed before the new ones were in place."""
    stored = lake.spark.table(lake.name(layer, table))
    for row in lake.read("ops", "compaction").where("folder is not null").groupBy("folder").agg(
            F.collect_list(F.struct("date")).alias("days")).collect():
        days = [d.date for d in row.days]
        copy = lake.spark.read.schema(stored.schema).parquet(row.folder).where(on_days(days))
        marks = [rows.select("date", F.xxhash64(*stored.columns).alias("mark")) for rows in (copy, stored.where(on_days(days)))]
        lost = [r.date for r in marks[0].exceptAll(marks[1]).select("date").distinct().collect()]
        lake.append(copy.where(on_days(lost)), layer, table)
        lake.clear_days("ops", "compaction", days)


def compact(lake: Lakehouse, layer: str = "raw", table: str = "readings", target: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each day that has more files than it needs; return ``date``, ``rows`` and ``files`` of all days afterwards.

    No load may write to the table meanwhile. Each version of a day is summarised once, and those figures, a row per day,
    are kept for all later steps.
    """
    spark = lake.spark
    ensure_checkpoint_dir(spark)
    lake.ensure("ops", "compaction", schemas.COMPACTION)
    finish_stopped(lake, layer, table)
    stored = lake.read(layer, table)
    known = lake.read("ops", "compaction").select(F.col("date").alias("of"), F.col("names").alias("left_as"))
    state = files_per_day(stored).join(known, F.col("date").eqNullSafe(F.col("of")), "left").checkpoint()
    many = (F.col("files") > F.ceil(F.col("bytes") / target)) & ~F.col("names").eqNullSafe(F.col("left_as"))
    plan = state.where(many).select("date", F.ceil(F.col("bytes") / target).cast("int").alias("files")).collect()
    if not plan:
        return state.select("date", "rows", "files")
    days = [r.date for r in plan]
    old = stored.where(on_days(days))
    folder = f"{lake.location}/compacted-{uuid.uuid4().hex[:12]}"
    while True:  # merged rows take less room, which can save one more file
        dealt(old, spark.createDataFrame(plan, "date date, files int")).write.mode("overwrite").partitionBy("date").parquet(folder)
        copy = spark.read.schema(old.schema).parquet(folder)
        written = files_per_day(copy, with_sums=True).checkpoint()
        fits = {r.date: r.files for r in _needed(written, target).collect()}
        if all(fits[r.date] >= r.files for r in plan):
            break
        plan = [Row(date=r.date, files=min(r.files, fits[r.date])) for r in plan]
    before = fingerprints(old)
    after = {r[0]: tuple(r[1:]) for r in written.select("date", "rows", *_SUMS).collect()}
    same = [d for d in days if before[d] == after.get(d)]
    _remember(lake, written, same, F.lit(None), F.lit(folder))
    lake.replace_days(copy, layer, table, same, files=spark.createDataFrame(plan, "date date, files int"))
    merged = files_per_day(lake.read(layer, table).where(on_days(same))).checkpoint()
    _remember(lake, merged, same, F.col("names"), F.lit(None))
    others = state.where(~F.coalesce(on_days(same), F.lit(False)))  # a missing date is in no list
    return others.select("date", "rows", "files").unionByName(merged.select("date", "rows", "files"))
