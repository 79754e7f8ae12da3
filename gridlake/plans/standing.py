"""One standing lakehouse, kept current from the landing feed.

Each delivery adds its new records to raw, and only dates whose raw rows changed go
through the gated chain again: silver from stored raw, gold from stored silver. How many raw
rows a date had when it was last built is kept in ``ops.built``. A date is due when that number
differs, so a delivery that stopped halfway is finished by running it again, and a
delivery that is sent twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.calendar import DateLike, in_date_range
from gridlake.operators.quality import GateFailed
from gridlake.plans.daily_run import GOLD_TABLES, Thresholds, run_days
from gridlake.plans.store import Lakehouse, on_days
from gridlake.sources.feed import parse_feed

_KEY = ("date", "country_code")


def ensure_tables(lake: Lakehouse) -> None:
    """Create every table that is not there yet."""
    lake.ensure("raw", "readings", schemas.RAW_INGESTED)
    lake.ensure("silver", "readings", schemas.SILVER)
    for _, table, _, schema in GOLD_TABLES:
        lake.ensure("gold", table, schema)
    lake.ensure("ops", "built", schemas.BUILT_DAYS)


def add_records(lake: Lakehouse, feed: DataFrame) -> list:
    """Append the feed records that raw does not hold yet; return all dates of the delivery.

    A record belongs to one date, so only those dates' partitions are searched for its id.
    """
    parsed = parse_feed(feed)
    days = [r.date for r in parsed.select("date").distinct().collect()]
    stored = lake.read("raw", "readings").where(on_days(days)).select("record_id")
    lake.append(parsed.dropDuplicates(["record_id"]).join(stored, "record_id", "left_anti"), "raw", "readings", schemas.RAW_INGESTED)
    return days


def take_delivery(lake: Lakehouse, feed: DataFrame, start: DateLike = None, end: DateLike = None,
                  thresholds: Thresholds = Thresholds(), enforce: bool = False) -> DataFrame:
    """Ingest a delivery and bring its dates up to date.

    With ``start`` or ``end``, every due date of that range is built and no other; the rest of the
    delivery waits in raw. Returns the outcome per built date and table. With ``enforce`` the run ends with an
    error that names every date and table whose checks failed, after everything is written.
    """
    ensure_tables(lake)
    days = add_records(lake, feed)
    raw = lake.read("raw", "readings").withColumnRenamed("record_id", "reading_id")
    ranged = raw.where(in_date_range("date", start, end))
    counts = (ranged if start or end else ranged.where(on_days(days))).groupBy("date").agg(F.count("*").alias("raw_rows"))
    due = counts.join(lake.read("ops", "built"), ["date", "raw_rows"], "left_anti").select("date", "raw_rows").collect()
    due_days = [r.date for r in due]
    report = run_days(lake, raw, days=due_days, thresholds=thresholds)
    lake.replace_days(lake.spark.createDataFrame(due, schemas.BUILT_DAYS), "ops", "built", due_days)
    if enforce and (failed := report.where("not passed").orderBy("date", "table_name").collect()):
        raise GateFailed([(r.date, r.table_name, "gate", r.rows) for r in failed])
    return report


def area_days(lake: Lakehouse) -> DataFrame:
    """Per date and area in gold: its raw rows, total production, number of sources and forecast errors."""
    gold = {table: lake.read("gold", table) for _, table, _, _ in GOLD_TABLES}
    parts = [
        lake.read("raw", "readings").where("date is not null").groupBy(*_KEY).agg(F.count("*").alias("raw_rows")),
        gold["production_daily"].select(*_KEY, "total_actual_mw", F.lit(True).alias("in_gold")),
        gold["mix_daily"].groupBy(*_KEY).agg(F.count("*").alias("sources")),
        gold["accuracy_daily"].select(*_KEY, "mae", "mape", "bias"),
    ]
    values = ("total_actual_mw", "mae", "mape", "bias")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("sources").cast("int").alias("sources"), F.max("in_gold").alias("in_gold"),
        *[F.max(v).alias(v) for v in values])
    return rows.where("in_gold").select(*_KEY, "raw_rows", "total_actual_mw", "sources", "mae", "mape", "bias")
