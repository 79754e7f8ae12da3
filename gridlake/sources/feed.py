"""Landing feed to raw readings.

The feed sends text timestamps in several shapes and untrimmed codes. Raw
ingest parses the timestamp to a UTC instant, derives the partition date,
and copies everything else unchanged: cleansing belongs to silver, and the
raw layer must keep what was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.timeutc import parse_utc_text, utc_date

RAW_COLUMNS = ("record_id", "actual_load_mw", "country_code", "datetime",
               "forecast_load_mw", "production_type", "date")


def parse_feed(feed: DataFrame) -> DataFrame:
    """One raw row per feed record, nothing dropped, re-sent records kept.

    A narrow projection: no shuffle, and it works the same on a stream.
    """
    parsed = parse_utc_text("datetime")
    return feed.select(
        "record_id",
        "actual_load_mw",
        "country_code",
        parsed.alias("datetime"),
        "forecast_load_mw",
        "production_type",
        utc_date(parsed).alias("date"),
    )


def unparsed_records(raw: DataFrame) -> DataFrame:
    """Count of ingested records whose timestamp did not parse."""
    return raw.agg(F.count_if(F.col("datetime").isNull()).alias("unparsed_records"))
