"""Job entry points: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the input tables (``readings.parquet``,
``areas.parquet``, ...), or a standing :class:`Lakehouse`. Jobs on a lakehouse start from what it
stores: gold and analytics read its silver rows instead of cleansing raw readings again.
Jobs whose step is to write rows store them under the session's shared work folder. Results are lazy DataFrames.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import schemas
from gridlake.functions.calendar import DateLike
from gridlake.operators import cleanse as cl
from gridlake.operators import (
    analytics, audit, capacity, forecast, gold, history, outliers, profiles, published, quality, scheduler, shifts,
    similar, sketches,
)
from gridlake.plans import backfill, compaction, daily_run, merge, repair, serving, standing
from gridlake.plans.store import Lakehouse
from gridlake.session import work_folder
from gridlake.sources import feed, synthetic
from gridlake.sources.tables import read_table, table_path
from gridlake.streaming import hourly as s_hourly
from gridlake.streaming import ingest as s_ingest
from gridlake.streaming import silver as s_silver


LOG = logging.getLogger("gridlake")


def _lake(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse.fresh(spark, work_folder(spark, purpose))


def _table(spark: SparkSession, root: str | Lakehouse, name: str) -> DataFrame:
    """An input table of a folder, or the same rows as a lakehouse stores them."""
    if not isinstance(root, Lakehouse):
        return read_table(spark, root, name)
    if name == "readings":
        return root.read("raw", name).withColumnRenamed("record_id", "reading_id")
    if not root.exists("gold", name):
        raise ValueError(f"a lakehouse has no table {name}; give a folder of input tables")
    return root.read("gold", name, schema=schemas.INPUT_TABLES[name])


def _stored(spark: SparkSession, purpose: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Store rows as date-partitioned files, for a job that runs once, and return them as stored."""
    folder, columns = work_folder(spark, purpose), schema.fieldNames()
    rows.select(*columns).hint("rebalance", "date").write.partitionBy("date").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*columns)


def _silver(spark: SparkSession, root: str | Lakehouse, start: DateLike = None, end: DateLike = None) -> DataFrame:
    if isinstance(root, Lakehouse):
        return root.read("silver", "readings", start, end, schemas.SILVER)
    return cl.cleanse(_table(spark, root, "readings"), start, end)


# ingest and cleanse -------------------------------------------------------------

def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landing feed into typed raw rows and append them to raw.

    Logs how many records carried a timestamp that did not parse (their
    ``datetime`` and ``date`` are NULL).
    """
    parsed = feed.parse_feed(_table(spark, root, "reading_feed"))
    stored = _stored(spark, "raw-ingest", parsed, schemas.RAW_INGESTED)
    unparsed = feed.unparsed_records(stored).first()[0]
    LOG.info("raw ingest: %d record(s) with an unparseable timestamp", unparsed)
    return stored


def raw_ingest_unparsed(spark: SparkSession, root: str) -> DataFrame:
    """How many feed records carry a timestamp that does not parse."""
    return feed.unparsed_records(feed.parse_feed(_table(spark, root, "reading_feed")))


def silver_cleanse(spark: SparkSession, root: str, start: DateLike = None,
                   end: DateLike = None) -> DataFrame:
    """Cleanse raw readings into the silver table and return its rows."""
    return _stored(spark, "silver", _silver(spark, root, start, end), schemas.SILVER)


def cleanse_quarantine(spark: SparkSession, root: str, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """Every raw row the cleanse drops, written next to silver, with its reason."""
    return _stored(spark, "quarantine", cl.quarantine(_table(spark, root, "readings"), start, end), schemas.QUARANTINE)


# gold ------------------------------------------------------------------------

def daily_production(spark: SparkSession, root: str, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """Gold daily production per area, written to the gold layer."""
    rows = gold.daily_production(_silver(spark, root, start, end))
    return _stored(spark, "production_daily", rows, schemas.PRODUCTION_DAILY)


def energy_mix(spark: SparkSession, root: str, start: DateLike = None,
               end: DateLike = None) -> DataFrame:
    """Gold energy mix per area, day and source, written to the gold layer."""
    rows = gold.energy_mix(_silver(spark, root, start, end))
    return _stored(spark, "mix_daily", rows, schemas.MIX_DAILY)


def forecast_accuracy(spark: SparkSession, root: str, start: DateLike = None,
                      end: DateLike = None) -> DataFrame:
    """Gold forecast accuracy per area and day, written to the gold layer."""
    rows = gold.forecast_accuracy(_silver(spark, root, start, end))
    return _stored(spark, "accuracy_daily", rows, schemas.ACCURACY_DAILY)


def forecast_accuracy_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per area, source and day."""
    return gold.forecast_accuracy_by_source(_silver(spark, root))


# gates -----------------------------------------------------------------------

def _gate(report: DataFrame, enforce: bool) -> DataFrame:
    return quality.enforce(report) if enforce else report


def raw_gate(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
             enforce: bool = False) -> DataFrame:
    """Every run date has raw readings; optionally fail naming each bad date."""
    return _gate(quality.raw_gate(_table(spark, root, "readings"), start, end), enforce)


def silver_gate(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
                enforce: bool = False) -> DataFrame:
    """Every run date keeps silver rows; calendar bounds come from raw."""
    raw = _table(spark, root, "readings")
    report = quality.silver_gate(cl.cleanse(raw, start, end), start, end, bounds=raw)
    return _gate(report, enforce)


def value_gate(spark: SparkSession, root: str, limit: float = 6.0, enforce: bool = False) -> DataFrame:
    """Area-days whose readings are far out of line with the weeks before; optionally fail naming each."""
    report = quality.value_gate(_silver(spark, root), limit)
    return quality.enforce_values(report) if enforce else report


def production_gate(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
                    expected_areas: int = 6, enforce: bool = False) -> DataFrame:
    """Published daily production: non-empty, expected number of areas."""
    report = quality.production_gate(_table(spark, root, "production_daily"),
                                     start, end, expected_areas)
    return _gate(report, enforce)


def energy_mix_gate(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
                    expected_rows: int = 42, min_share_sum: float = 0.99,
                    enforce: bool = False) -> DataFrame:
    """Published energy mix: non-empty, expected rows, shares add up."""
    report = quality.energy_mix_gate(_table(spark, root, "mix_daily"), start, end,
                                     expected_rows, min_share_sum)
    return _gate(report, enforce)


def forecast_accuracy_gate(spark: SparkSession, root: str, start: DateLike = None,
                           end: DateLike = None, expected_areas: int = 6,
                           enforce: bool = False) -> DataFrame:
    """Published forecast accuracy: non-empty, expected number of areas."""
    report = quality.forecast_accuracy_gate(_table(spark, root, "accuracy_daily"),
                                            start, end, expected_areas)
    return _gate(report, enforce)


# audits ------------------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw natural keys that occur more than once."""
    return audit.duplicate_key_report(_table(spark, root, "readings"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reading date, rows loaded two or more days late."""
    return audit.late_arrival_report(_table(spark, root, "readings"))


def missing_hours_report(spark: SparkSession, root: str, start: DateLike = None,
                         end: DateLike = None) -> DataFrame:
    """Expected hours, areas and sources with no cleansed reading."""
    return audit.missing_hours_report(_table(spark, root, "readings"),
                                      _table(spark, root, "areas"), start, end)


def expected_source_coverage(spark: SparkSession, root: str, start: DateLike = None,
                             end: DateLike = None) -> DataFrame:
    """Per area and day, which expected sources reported."""
    return audit.expected_source_coverage(_table(spark, root, "readings"),
                                          _table(spark, root, "areas"), start, end)


def raw_silver_reconciliation(spark: SparkSession, root: str, start: DateLike = None,
                              end: DateLike = None) -> DataFrame:
    """Per day, raw rows against distinct keys against silver rows."""
    return audit.raw_silver_reconciliation(_table(spark, root, "readings"), start, end)


def code_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes and sources that differ from a known value by case or spaces."""
    return audit.code_variant_report(_table(spark, root, "readings"),
                                     _table(spark, root, "areas"))


def feed_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures per landing-feed delivery batch."""
    return audit.feed_batch_audit(_table(spark, root, "reading_feed"),
                                  _table(spark, root, "areas"))


def date_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Folder-style year, month and day keys of each run date."""
    return audit.date_partition_keys(_table(spark, root, "readings"))


# published tables ------------------------------------------------------------------

def worst_forecast_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k area-days by published MAPE."""
    return published.worst_forecast_days(_table(spark, root, "accuracy_daily"), k)


def rolling_mape_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling mean of published daily MAPE per area."""
    return published.rolling_mape_7d(_table(spark, root, "accuracy_daily"))


def bias_sign_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of days with positive published bias per area."""
    return published.bias_sign_streaks(_table(spark, root, "accuracy_daily"))


def gold_total_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether the three published gold tables agree on daily totals."""
    return published.gold_total_consistency(_table(spark, root, "production_daily"),
                                            _table(spark, root, "accuracy_daily"),
                                            _table(spark, root, "mix_daily"))


def stale_gold_days(spark: SparkSession, root: str) -> DataFrame:
    """Area-days whose published production no longer matches the raw readings."""
    computed = gold.daily_production(_silver(spark, root))
    return published.stale_gold_days(computed, _table(spark, root, "production_daily"))


# analytics over silver ---------------------------------------------------------------

def monthly_production(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production per area: total, reporting days and mean daily total."""
    return analytics.monthly_production(_silver(spark, root))


def monthly_energy_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each source's share of its area's monthly production."""
    return analytics.monthly_energy_mix(_silver(spark, root))


def country_hourly_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per area and day, the hour with the highest load summed over sources."""
    return analytics.country_hourly_peak(_silver(spark, root))


def hourly_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error by UTC hour of day per area, over all readings."""
    return analytics.hourly_error_profile(_silver(spark, root))


def production_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of each area's daily production against the previous calendar day."""
    return analytics.production_day_over_day(_silver(spark, root))


def source_rank_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each source within its area-day by production; the leader ranks 1."""
    return analytics.source_rank_per_country(gold.energy_mix(_silver(spark, root)))


def country_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each area's share of all areas' production on the same day."""
    return analytics.country_share_of_total(_silver(spark, root))


def production_rollup(spark: SparkSession, root: str, start: DateLike = None,
                      end: DateLike = None) -> DataFrame:
    """Production by area and source, by area, by source and overall."""
    return analytics.production_rollup(_silver(spark, root, start, end))


def local_day_production(spark: SparkSession, root: str) -> DataFrame:
    """Daily production per area by the area's local calendar day."""
    return analytics.local_day_production(_silver(spark, root), _table(spark, root, "areas"))


def renewable_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of renewable sources in each area's production."""
    return analytics.renewable_share_daily(_silver(spark, root))


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly load per area ranked highest first, with its exceedance."""
    return analytics.load_duration_curve(_silver(spark, root))


def ramp_rates(spark: SparkSession, root: str) -> DataFrame:
    """Largest hour-to-hour rise and fall per area, source and day."""
    return analytics.ramp_rates(_silver(spark, root))


def forecast_skill_vs_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Daily skill of the forecast against same-hour-yesterday per area."""
    return analytics.forecast_skill_vs_persistence(_silver(spark, root))


def weighted_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted absolute percentage error per area and day."""
    return analytics.weighted_forecast_error(_silver(spark, root))


def daily_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Mean over peak hourly load per area and day."""
    return analytics.daily_load_factor(_silver(spark, root))


def typical_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly load per area, month and hour of day."""
    return analytics.typical_daily_profile(_silver(spark, root))


def energy_mix_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per area-day with each source's production as a column."""
    return analytics.energy_mix_pivot(_silver(spark, root))


def gap_fill_interpolation(spark: SparkSession, root: str, max_gap_hours: int = 6) -> DataFrame:
    """Interpolated readings for short gaps in each hourly series."""
    return analytics.gap_fill_interpolation(_silver(spark, root), max_gap_hours)


def forecast_error_by_load_band(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per area and load decile."""
    return analytics.forecast_error_by_load_band(_silver(spark, root))


def source_switch_events(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which an area's leading source changes."""
    return analytics.source_switch_events(_silver(spark, root))


def capacity_factor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily production of each source over its installed capacity."""
    raw = _table(spark, root, "readings")
    return capacity.capacity_factor_daily(raw, _table(spark, root, "installed_capacity"))


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each reading with the period in which it was the newest."""
    return history.reading_history(_table(spark, root, "readings"))


# sketches, outliers and models ------------------------------------------------------

def approx_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of readings per area and source."""
    return sketches.approx_load_quantiles(_silver(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per date, raw rows and an estimate of distinct natural keys."""
    return sketches.approx_distinct_keys(_table(spark, root, "readings"))


def approx_heavy_keys(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Natural keys holding at least ``phi`` of all raw rows."""
    return sketches.approx_heavy_keys(_table(spark, root, "readings"), phi)


def sigma_clip_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Readings removed by iterative k-sigma clipping per area-source series."""
    return outliers.sigma_clip_outliers(_silver(spark, root), k)


def load_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Area-days clustered by the shape of their 24-hour load profile."""
    return profiles.load_profile_clusters(_silver(spark, root), k)


def forecast_correction_model(spark: SparkSession, root: str) -> DataFrame:
    """Error of the forecast before and after a learned bias correction."""
    return profiles.forecast_correction_model(_silver(spark, root))


# scheduler log --------------------------------------------------------------------

def date_completion_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run date of the scheduler log: succeeded tasks, failed and running tries."""
    return scheduler.date_completion_status(_table(spark, root, "task_runs"))


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduler task: tries, failures and durations of finished tries."""
    return scheduler.task_duration_stats(_table(spark, root, "task_runs"))


def restart_plan(spark: SparkSession, root: str) -> DataFrame:
    """Tasks of each run date that must run again, with their next try number."""
    return scheduler.restart_plan(_table(spark, root, "task_runs"))


# runs that write the lakehouse --------------------------------------------------------

def gated_daily_run(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None,
                    enforce: bool = False) -> DataFrame:
    """Raw gate, silver, silver gate, gold tables and gold gates per date.

    On a standing lakehouse, its own silver and gold are built again from its raw rows.
    """
    lake = root if isinstance(root, Lakehouse) else _lake(spark, "daily-run")
    return daily_run.run_days(lake, _table(spark, root, "readings"),
                              start, end, enforce=enforce)


def catchup_backfill(spark: SparkSession, root: str, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """Run the gated chain for every date the scheduler log shows unfinished."""
    return backfill.catch_up(_lake(spark, "backfill"), _table(spark, root, "readings"),
                             _table(spark, root, "task_runs"), start, end)


def late_revision_merge(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Silver built before ``cutoff`` with later revisions merged in.

    Without a cutoff, the midpoint of the load history is used; the result
    does not depend on it.
    """
    raw = _table(spark, root, "readings")
    if cutoff is None:
        lo, hi = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        cutoff = lo + (hi - lo) / 2 if lo is not None else _dt.datetime(1970, 1, 1)
    return merge.late_revision_merge(_lake(spark, "merge"), raw, cutoff)


def gold_sql_views(spark: SparkSession, root: str, query: str | None = None,
                   args: dict | None = None) -> DataFrame:
    """Register silver and the published gold tables as views and answer SQL."""
    serving.register({
        "silver": _silver(spark, root),
        "production_daily": _table(spark, root, "production_daily"),
        "mix_daily": _table(spark, root, "mix_daily"),
        "accuracy_daily": _table(spark, root, "accuracy_daily"),
    })
    return serving.answer(spark, query or serving.DASHBOARD_SUMMARY, args)


def forecast_bias_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady forecast bias per area, from published accuracy."""
    return shifts.forecast_bias_shifts(_table(spark, root, "accuracy_daily"))


def similar_days(spark: SparkSession, root: str, most: int = 5) -> DataFrame:
    """For each date and area, the days of that area with the most similar load shape."""
    return similar.similar_days(_silver(spark, root), most)


# a standing lakehouse ------------------------------------------------------------------

def feed_to_gold(spark: SparkSession, root: str, lake: str, start: DateLike = None, end: DateLike = None,
                 enforce: bool = False) -> DataFrame:
    """Bring the lakehouse at ``lake`` up to date with the landing feed in ``root``.

    Records that it holds already are left out. Returns its gold figures per date and area.
    """
    home = Lakehouse(spark, lake, standing=True)
    standing.take_delivery(home, _table(spark, root, "reading_feed"), start, end, enforce=enforce)
    return standing.area_days(home)


def gold_repair(spark: SparkSession, root: Lakehouse) -> DataFrame:
    """Repair the gold tables of a standing lakehouse from its silver rows."""
    return repair.repair_gold(root, _silver(spark, root))


def raw_file_compaction(spark: SparkSession, root: Lakehouse) -> DataFrame:
    """Merge the small files of a standing lakehouse's raw table."""
    return compaction.compact(root)


def day_ahead_forecast(spark: SparkSession, root: str, day: DateLike = None) -> DataFrame:
    """Forecast one day (default: the latest) from the days before it; logs its error beside that of repeating the day before."""
    day = day or _table(spark, root, "readings").agg(F.max("date")).first()[0]
    if day is None:
        return forecast.no_forecast(spark)
    silver = _silver(spark, root)
    rows = forecast.day_ahead_forecast(silver, day)
    LOG.info("day-ahead forecast of %s: %s", day, forecast.forecast_errors(silver, rows).first().asDict())
    return rows


# streaming ---------------------------------------------------------------------------

def _stream_source(root: str, name: str) -> str:
    """One input table of ``root`` as a pattern, which streams read whether it is a file or a folder."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def streaming_raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing feed into a raw table; returns the committed rows."""
    folder = work_folder(spark, "stream-raw")
    query = s_ingest.start_raw_ingest(s_ingest.feed_stream(spark, _stream_source(root, "reading_feed")),
                                      f"{folder}/raw", f"{folder}/checkpoint")
    query.awaitTermination()
    return s_ingest.read_raw(spark, f"{folder}/raw")


def streaming_silver_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Maintain silver from the raw stream; returns the silver rows."""
    lake = _lake(spark, "stream-silver")
    stream = s_ingest.readings_stream(spark, _stream_source(root, "readings"))
    s_silver.start_silver(stream, lake, f"{lake.location}/checkpoint").awaitTermination()
    return lake.read("silver", "readings", schema=schemas.SILVER)


def streaming_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Event-time hourly totals per area from the raw stream, all windows."""
    lake = _lake(spark, "stream-hourly")
    stream = s_ingest.readings_stream(spark, _stream_source(root, "readings"))
    s_hourly.start_hourly_totals(stream, lake, f"{lake.location}/checkpoint").awaitTermination()
    return lake.read("gold", "hourly_totals", schema=s_hourly.HOURLY_TOTALS)


def streaming_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Gold forecast accuracy kept current, batch by batch, from the raw stream."""
    lake = _lake(spark, "stream-accuracy")
    stream = s_ingest.readings_stream(spark, _stream_source(root, "readings"))
    s_silver.start_silver(stream, lake, f"{lake.location}/checkpoint", with_accuracy=True).awaitTermination()
    return lake.read("gold", "accuracy_daily", schema=schemas.ACCURACY_DAILY)


# generated input ----------------------------------------------------------------------

def synthetic_readings(spark: SparkSession, root: str, start: DateLike = None,
                       end: DateLike = None, seed: int = 0) -> DataFrame:
    """Generated hourly readings for every area's expected sources.

    Dates default to the scheduler log's run dates, so the output grows with
    the areas and the days the pipeline covers.
    """
    if start is None or end is None:
        lo, hi = _table(spark, root, "task_runs").agg(
            F.min("logical_date"), F.max("logical_date")).first()
        start, end = start or lo, end or hi
    return synthetic.synthetic_readings(_table(spark, root, "areas"), start, end, seed)


# single steps of the cleanse and the catalog -------------------------------------------

def day_scan(spark: SparkSession, root: str, day: DateLike = None) -> DataFrame:
    """Raw readings of one run date (default: the latest), read by date filter."""
    raw = _table(spark, root, "readings")
    if day is None:
        day = raw.agg(F.max("date")).first()[0]
    return cl.in_range(raw, day, day)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per natural key: the values of its lowest reading_id, valid or not."""
    return cl.survivors(cl.in_range(_table(spark, root, "readings"))).select(
        "reading_id", *schemas.SILVER.fieldNames())


def positive_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings whose actual and forecast are both above zero."""
    return cl.keep_positive(_table(spark, root, "readings"))


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create, fill by SQL, read back, mark and purge an unpartitioned table.

    Loads are registered in ``ops.loads`` with a SQL ``INSERT ... SELECT``
    from the raw readings, counted back, marked with a table property, and
    then the table is purged and its namespace dropped. Returns each step's
    observed value.
    """
    lake = _lake(spark, "lifecycle")
    lake.ensure("ops", "loads", schemas.LOAD_REGISTRY, partition_by=None)
    _table(spark, root, "readings").createOrReplaceTempView("lifecycle_readings")
    spark.sql(f"INSERT INTO {lake.name('ops', 'loads')} "
              "SELECT load_id, CAST(count(*) AS STRING) FROM lifecycle_readings GROUP BY load_id")
    inserted = spark.table(lake.name("ops", "loads")).count()
    lake.set_property("ops", "loads", "retention", "purge")
    marked = int(lake.properties("ops", "loads").get("retention") == "purge")
    lake.drop_all()
    exists = int(spark.catalog.databaseExists(lake.namespace("ops")))
    spark.catalog.dropTempView("lifecycle_readings")
    return spark.createDataFrame([("inserted_rows", inserted), ("marked_for_purge", marked),
                                  ("namespace_exists_after_purge", exists)], "step string, value long")
