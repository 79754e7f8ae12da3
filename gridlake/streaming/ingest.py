"""Continuous raw ingest of the landing feed.

The feed arrives as Parquet files in a folder. The stream parses each record
exactly as the batch ingest does and appends it to a date-partitioned raw
table through Spark's file sink. The sink records every committed batch in
its own log next to the data, and the query's checkpoint records progress;
after a stop at any point, including between writing a batch and recording
its progress, the restarted query writes each record exactly once, and
readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.schemas import RAW_INGESTED, READING_FEED, READINGS
from gridlake.sources.feed import parse_feed


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` with a declared schema.

    ``file_glob`` picks files by name (``readings*.parquet``); files are
    taken oldest first, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, READING_FEED, file_glob, max_files_per_trigger)


def readings_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, READINGS, file_glob, max_files_per_trigger)


def start_raw_ingest(feed: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True, interval: str = "1 minute",
                     writers_per_date: int = 4) -> StreamingQuery:
    """Start appending parsed feed records to the raw table at ``table_path``.

    ``available_now`` processes what has arrived and stops (a scheduled
    catch-up); otherwise the query keeps running at ``interval``.
    """
    # A few writers per date and batch: late records do not scatter small files into every date
    # folder, and neither one busy date nor all records without a date end up in one task.
    share = F.pmod(F.xxhash64("record_id"), F.lit(writers_per_date))
    writer = (parse_feed(feed).repartition("date", share).writeStream.format("parquet").partitionBy("date")
              .option("path", table_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_raw(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed rows of a streamed raw table, in the raw ingest's column order."""
    df = spark.read.schema(RAW_INGESTED).parquet(table_path)
    return df.select("record_id", "actual_load_mw", "country_code", "datetime",
                     "forecast_load_mw", "production_type", "date")
