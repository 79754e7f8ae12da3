"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders ``TIMESTAMP`` values in the session time zone, so ``hour(ts)``
or ``to_date(ts)`` change meaning with ``spark.sql.session.timeZone``. The
pipeline's calendar is UTC, so these helpers work on the absolute instant
(``unix_micros``) with integer arithmetic. They stay plain Catalyst
expressions and compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    # Exact integer floor division, correct for instants before 1970 too.
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def at_utc_hour(day: Column | str, hour: Column | str) -> Column:
    """The instant of ``hour`` (0 to 23) UTC on ``day``."""
    days = F.unix_date(_col(day)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) + _col(hour) * F.lit(MICROS_PER_HOUR))


def utc_month(day: Column | str) -> Column:
    """First day of the month of a ``DATE`` (dates carry no zone)."""
    return F.trunc(_col(day), "month")


def is_whole_hour(ts: Column | str) -> Column:
    """True when the instant falls exactly on a UTC hour."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_HOUR)) == 0


# Timestamp text the landing feed may send: date, 'T' or space, time with
# optional fraction, then optional 'Z' or a +HH:MM / -HH:MM offset.
FEED_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?"
    r"(Z|[+-]\d{2}:\d{2})?\s*$"
)


def parse_utc_text(text: Column | str) -> Column:
    """Parse feed timestamp text into an instant; anything else gives NULL.

    Text without a zone is UTC, a ``Z`` is UTC, and an offset is applied, so
    ``2026-03-11T08:00:00+01:00`` is 07:00 UTC. Impossible dates (Feb 31),
    hour 24 and second 60 give NULL, as do day-first or free text.
    ``try_make_timestamp`` takes the zone explicitly, so the session time
    zone plays no part.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, FEED_TIMESTAMP_PATTERN, i)

    zone = part(8)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    seconds = F.concat(part(6), F.coalesce(F.substring(part(7), 1, 7), F.lit("")))
    seconds = seconds.cast("decimal(16,6)")
    parsed = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, zone,
    )
    valid = t.rlike(FEED_TIMESTAMP_PATTERN) & (part(6).cast("int") < 60)
    return F.when(valid, parsed).cast("timestamp")
