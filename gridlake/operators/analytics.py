"""Dashboard analytics over silver rows.

All of these aggregate first and window (if at all) over the aggregated rows:
hourly or daily figures per area, not hourly readings. The partial step of
each ``groupBy`` runs map-side, so the shuffle carries one row per group and
task, whatever the skew of the readings. Text keys compare exactly and a
NULL code or source is its own group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, in_date_range
from gridlake.functions.rounding import stable_round
from gridlake.functions.timeutc import (
    MICROS_PER_HOUR, hour_start, is_whole_hour, utc_date, utc_hour, utc_month,
)
from gridlake.schemas import RENEWABLE_SOURCES, SOURCES


def _a() -> Column:
    return F.col("actual_load_mw")


def _f() -> Column:
    return F.col("forecast_load_mw")


def _match(cur: DataFrame, prev: DataFrame, cols: tuple[str, ...], how: str,
           exact: tuple[str, ...] = ()) -> DataFrame:
    """Join ``cur`` to ``prev`` on ``cols`` (NULL matching NULL) and ``exact``.

    Text keys match NULL to NULL, as grouping does; ``exact`` keys (times,
    dates) use plain equality, so a NULL time matches nothing. Both sides
    are aliased (``cur``, ``prev``) because they often derive from the same
    DataFrame; null-safe equality still plans as an equi-join.
    """
    cond = [F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")) for c in cols]
    cond += [F.col(f"cur.{c}") == F.col(f"prev.{c}") for c in exact]
    return cur.alias("cur").join(prev.alias("prev"), cond, how)


def hourly_load(silver: DataFrame, by_date: bool = True) -> DataFrame:
    """Load per area and exact ``datetime``, summed over sources.

    Off-hour readings keep their own ``datetime``. ``sources`` counts the
    silver rows summed. ``by_date`` keeps the reading date in the key, for
    daily figures.
    """
    keys = ("date", "country_code", "datetime") if by_date else ("country_code", "datetime")
    return (silver.groupBy(*keys)
            .agg(F.sum(_a()).alias("load_mw"), F.count(F.lit(1)).alias("sources")))


# monthly -----------------------------------------------------------------------

def monthly_production(silver: DataFrame) -> DataFrame:
    """Per UTC month and area: total, days with data, mean daily total."""
    out = (silver.groupBy(utc_month("date").alias("month"), "country_code")
           .agg(F.sum(_a()).alias("total_actual_mw"),
                F.count_distinct("date").cast("int").alias("days_reported")))
    return out.withColumn("avg_daily_mw", F.col("total_actual_mw") / F.col("days_reported"))


def monthly_energy_mix(silver: DataFrame) -> DataFrame:
    """Each source's share of its area's monthly production (a fraction)."""
    per_type = (silver.groupBy(utc_month("date").alias("month"), "country_code", "production_type")
                .agg(F.sum(_a()).alias("total_per_type_mw")))
    area_month = Window.partitionBy("month", "country_code")
    total = F.sum("total_per_type_mw").over(area_month)
    return per_type.select(
        "month", "country_code", "production_type", "total_per_type_mw",
        total.alias("country_total_mw"),
        F.try_divide(F.col("total_per_type_mw"), total).alias("share"))


# peaks and load shape ------------------------------------------------------------

def country_hourly_peak(silver: DataFrame) -> DataFrame:
    """The hour with the highest load summed over sources, per area and day.

    Ties go to the earliest hour; NaN loads lose to any number, and when
    all are NaN the earliest hour is reported with NaN. Picking the peak is
    ``max`` over a struct ordered (is-a-number, load, -time), one aggregate.
    """
    hourly = hourly_load(silver)
    order = F.struct(
        (~F.isnan("load_mw")).alias("ok"),
        F.col("load_mw").alias("load"),
        (-F.unix_micros("datetime")).alias("earlier"),
        F.col("datetime").alias("datetime"),
        F.col("sources").alias("sources"))
    best = hourly.groupBy("date", "country_code").agg(F.max(order).alias("p"))
    return best.select("date", "country_code",
                       F.col("p.datetime").alias("peak_datetime"),
                       F.col("p.load").alias("peak_mw"),
                       F.col("p.sources").cast("int").alias("sources_at_peak"))


def daily_load_factor(silver: DataFrame) -> DataFrame:
    """Mean hourly load over peak hourly load per area and day."""
    hourly = hourly_load(silver)
    out = (hourly.groupBy("date", "country_code")
           .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                F.avg("load_mw").alias("mean_mw"),
                F.max("load_mw").alias("peak_mw")))
    return out.withColumn("load_factor", F.try_divide(F.col("mean_mw"), F.col("peak_mw")))


def typical_daily_profile(silver: DataFrame) -> DataFrame:
    """Mean hourly load per area, UTC month and UTC hour of day."""
    hourly = hourly_load(silver)
    return (hourly.groupBy("country_code", utc_month("date").alias("month"),
                           utc_hour("datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).cast("int").alias("samples"), F.avg("load_mw").alias("mean_mw")))


def load_duration_curve(silver: DataFrame) -> DataFrame:
    """Every hourly load per area ranked highest first, with exceedance.

    NaN ranks first; ties go to the earlier hour, so ranks run 1..n. The
    window partitions aggregated hours by area, so its size is bounded by
    the number of hours in the history, not by the readings.
    """
    hourly = hourly_load(silver, by_date=False)
    by_area = Window.partitionBy("country_code")
    ranked = Window.partitionBy("country_code").orderBy(F.col("load_mw").desc(), F.col("datetime").asc())
    return hourly.select(
        "country_code", "datetime", "load_mw",
        F.row_number().over(ranked).cast("long").alias("rank"),
        F.count(F.lit(1)).over(by_area).alias("n"),
    ).select("country_code", "datetime", "load_mw", "rank",
             (F.col("rank") / F.col("n")).alias("exceedance"))


# errors ------------------------------------------------------------------------

def hourly_error_profile(silver: DataFrame) -> DataFrame:
    """Forecast error by UTC hour of day per area, over all readings."""
    err = _a() - _f()
    return (silver.groupBy("country_code", utc_hour("datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")))


def weighted_forecast_error(silver: DataFrame) -> DataFrame:
    """Volume-weighted absolute percentage error per area and day."""
    out = (silver.groupBy("date", "country_code")
           .agg(F.sum(F.abs(_a() - _f())).alias("abs_error_mw"), F.sum(_a()).alias("actual_mw")))
    return out.withColumn("wape", F.try_divide(F.col("abs_error_mw"), F.col("actual_mw")) * 100)


def _shifted(silver: DataFrame, micros: int, value: str, name: str) -> DataFrame:
    """Silver keys moved forward by ``micros``, carrying ``value`` as ``name``."""
    return silver.select(
        "country_code", "production_type",
        F.timestamp_micros(F.unix_micros("datetime") + F.lit(micros)).alias("datetime"),
        F.col(value).alias(name))


def forecast_skill_vs_persistence(silver: DataFrame) -> DataFrame:
    """Skill of the published forecast against same-hour-yesterday.

    A reading is compared when its series has a reading exactly 24 hours
    earlier; the join is an equi-join on (area, source, datetime).
    """
    prev = _shifted(silver, 24 * MICROS_PER_HOUR, "actual_load_mw", "p")
    pairs = _match(silver, prev, ("country_code", "production_type"), "inner", ("datetime",)).select(
        "cur.date", "cur.country_code", "cur.actual_load_mw", "cur.forecast_load_mw", "prev.p")
    out = (pairs.groupBy("date", "country_code")
           .agg(F.count(F.lit(1)).alias("rows_compared"),
                F.avg(F.abs(_a() - _f())).alias("forecast_mae"),
                F.avg(F.abs(_a() - F.col("p"))).alias("persistence_mae")))
    return out.withColumn(
        "skill", F.lit(1.0) - F.try_divide(F.col("forecast_mae"), F.col("persistence_mae")))


def ramp_rates(silver: DataFrame) -> DataFrame:
    """Largest hour-to-hour rise and fall per area, source and day.

    A ramp needs the same series one hour earlier, exactly; it belongs to
    the later reading's date. Days with no ramp report zero ramps.
    """
    prev = _shifted(silver, MICROS_PER_HOUR, "actual_load_mw", "prev_mw")
    joined = _match(silver, prev, ("country_code", "production_type"), "left", ("datetime",)).select(
        "cur.date", "cur.country_code", "cur.production_type",
        (F.col("cur.actual_load_mw") - F.col("prev.prev_mw")).alias("ramp"))
    return (joined.groupBy("date", "country_code", "production_type")
            .agg(F.count("ramp").cast("int").alias("ramps"),
                 F.max("ramp").alias("max_up_mw"), F.min("ramp").alias("max_down_mw")))


# shares and totals -----------------------------------------------------------------

def _daily_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("date", "country_code").agg(F.sum(_a()).alias("total"))


def production_day_over_day(silver: DataFrame) -> DataFrame:
    """Change of each area's daily total against the previous calendar day."""
    today = _daily_totals(silver)
    prev = today.select("country_code", F.date_add("date", 1).alias("date"),
                        F.col("total").alias("previous_total"))
    joined = _match(today, prev, ("country_code",), "left", ("date",)).select(
        "cur.date", "cur.country_code", "cur.total", "prev.previous_total")
    change = F.col("total") - F.col("previous_total")
    return joined.select("date", "country_code", "total", "previous_total",
                         change.alias("change_mw"),
                         (F.try_divide(change, F.col("previous_total")) * 100).alias("change_pct"))


def country_share_of_total(silver: DataFrame) -> DataFrame:
    """Each area's share of all areas' production on the same day."""
    totals = _daily_totals(silver)
    day_total = F.sum("total").over(Window.partitionBy("date"))
    return totals.select("date", "country_code", F.col("total").alias("area_total"),
                         day_total.alias("day_total"),
                         F.try_divide(F.col("total"), day_total).alias("share"))


def renewable_share_daily(silver: DataFrame, renewable: tuple[str, ...] = RENEWABLE_SOURCES) -> DataFrame:
    """Share of renewable sources (matched exactly) per area and day."""
    is_renewable = F.col("production_type").isin(*renewable)
    out = (silver.groupBy("date", "country_code")
           .agg(F.coalesce(F.sum(F.when(is_renewable, _a())), F.lit(0.0)).alias("renewable_mw"),
                F.sum(_a()).alias("total_mw")))
    return out.withColumn("renewable_share",
                          F.try_divide(F.col("renewable_mw"), F.col("total_mw")))


def energy_mix_pivot(silver: DataFrame, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """One row per area-day with each source's production as a column.

    Conditional sums in one aggregate instead of ``pivot``: no extra pass
    to find the pivot values, and unknown spellings land in ``other_mw``.
    """
    t = F.col("production_type")
    known = t.isin(*sources)
    aggs = [F.sum(F.when(t == s, _a())).alias(f"{s.lower()}_mw") for s in sources]
    aggs.append(F.sum(F.when(~F.coalesce(known, F.lit(False)), _a())).alias("other_mw"))
    return silver.groupBy("date", "country_code").agg(*aggs)


def production_rollup(silver: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Totals by area and source, by area, by source and overall.

    Readings shrink to one row per area and source before ``cube`` copies each
    row for the four groupings; ``grouping_id``
    names the level, so a NULL code in the data stays distinct from the
    NULL of a subtotal.
    """
    rows = silver.where(in_date_range("date", start, end)) if (start or end) else silver
    per_source = rows.groupBy("country_code", "production_type").agg(
        F.sum(_a()).alias("mw"), F.count(F.lit(1)).alias("n"))
    cubed = per_source.cube("country_code", "production_type").agg(
        F.grouping_id().alias("g"), F.sum("mw").alias("total_actual_mw"), F.sum("n").alias("readings"))
    level = (F.when(F.col("g") == 0, "area_source").when(F.col("g") == 1, "area")
             .when(F.col("g") == 2, "source").otherwise("all"))
    return cubed.select(level.alias("level"), "country_code", "production_type",
                        "total_actual_mw", "readings")


def source_rank_per_country(mix: DataFrame) -> DataFrame:
    """Rank sources within each area-day by production; ties share a rank.

    ``rank`` over a descending order puts NaN first and ties equal NaNs.
    """
    w = Window.partitionBy("date", "country_code").orderBy(F.col("total_per_type_mw").desc())
    return mix.select("date", "country_code", "production_type", "total_per_type_mw",
                      F.rank().over(w).cast("int").alias("rank")).withColumn(
        "is_leader", F.col("rank") == 1)


# calendars and series ------------------------------------------------------------------

def local_day_production(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily production by each area's local calendar day.

    The area's IANA zone decides the local date, so clock-change days have
    23 or 25 distinct hours. Readings of unknown areas, or areas without a
    zone, are left out. The zone conversion is independent of the session
    time zone.
    """
    session_zone = silver.sparkSession.conf.get("spark.sql.session.timeZone")
    zones = areas.where(F.col("time_zone").isNotNull()).select("country_code", "time_zone")
    matched = silver.join(zones, "country_code", "inner")
    local = F.convert_timezone(F.lit(session_zone), F.col("time_zone"),
                               F.col("datetime").cast("timestamp_ntz"))
    return (matched.groupBy(F.to_date(local).alias("local_date"), "country_code", "time_zone")
            .agg(F.sum(_a()).alias("total_actual_mw"),
                 F.count_distinct("datetime").cast("int").alias("hours"))
            .select("local_date", "country_code", "time_zone", "total_actual_mw", "hours"))


def gap_fill_interpolation(silver: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolated rows for short gaps in each hourly series.

    For consecutive whole-hour readings t0 < t1 of one series with at most
    ``max_gap_hours`` missing hours between them, one row per missing hour.
    ``lead`` runs over each series in time order; series hold one row per
    hour, so their size is bounded by the length of the history.
    """
    series = ("country_code", "production_type")
    hours = silver.where(is_whole_hour("datetime")).select(
        *series, "datetime",
        (F.unix_micros("datetime") / F.lit(MICROS_PER_HOUR)).cast("long").alias("h"),
        "actual_load_mw", "forecast_load_mw")
    w = Window.partitionBy(*series).orderBy("h")
    pairs = hours.select(
        *series, "h", F.col("actual_load_mw").alias("a0"), F.col("forecast_load_mw").alias("f0"),
        F.lead("h").over(w).alias("h1"), F.lead("actual_load_mw").over(w).alias("a1"),
        F.lead("forecast_load_mw").over(w).alias("f1"))
    gaps = pairs.where((F.col("h1") - F.col("h") > 1) & (F.col("h1") - F.col("h") <= max_gap_hours + 1))
    filled = gaps.select(*series, "h", "h1", "a0", "a1", "f0", "f1",
                         F.explode(F.sequence(F.col("h") + 1, F.col("h1") - 1)).alias("t"))
    frac = (F.col("t") - F.col("h")) / (F.col("h1") - F.col("h"))
    ts = F.timestamp_micros(F.col("t") * F.lit(MICROS_PER_HOUR))
    return filled.select(
        ts.alias("datetime"), *series,
        (F.col("a0") + (F.col("a1") - F.col("a0")) * frac).alias("actual_load_mw"),
        (F.col("f0") + (F.col("f1") - F.col("f0")) * frac).alias("forecast_load_mw"),
        utc_date(ts).alias("date"))


# forecast error by load, and leading sources ---------------------------------------

def forecast_error_by_load_band(silver: DataFrame, bands: int = 10) -> DataFrame:
    """Forecast error per area and load band, where the last band holds the highest loads.

    Readings shrink to one row per area and hour before hours are ranked. An hour with a
    NaN or infinite measure is left out whole. Errors are means over readings.
    """
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in (_a(), _f())]
    hours = (silver.where(F.col("datetime").isNotNull()).groupBy("country_code", "datetime")
             .agg(F.sum(_a()).alias("load_mw"), F.count(F.lit(1)).alias("readings"),
                  F.sum(F.abs(_a() - _f())).alias("error"), F.sum(_a() - _f()).alias("excess"),
                  F.min(finite[0] & finite[1]).alias("finite"))
             .where("finite"))
    area = Window.partitionBy("country_code")
    rank = F.row_number().over(area.orderBy(stable_round("load_mw", 2), "datetime"))
    band = F.floor(bands * (rank - 1) / F.count(F.lit(1)).over(area)) + 1
    return (hours.withColumn("load_band", band.cast("int")).groupBy("country_code", "load_band")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("load_mw").alias("min_load_mw"), F.max("load_mw").alias("max_load_mw"),
                 (F.sum("error") / F.sum("readings")).alias("mae"),
                 (F.sum("excess") / F.sum("readings")).alias("bias")))


def source_switch_events(silver: DataFrame) -> DataFrame:
    """Hours in which another source leads an area than in its last hour with readings.

    The source of an hour's largest single reading leads; ties go to the first name, a missing name last.
    """
    order = F.struct((-_a()).alias("a"), F.col("production_type").isNull().alias("unnamed"),
                     F.col("production_type").alias("name"))
    leaders = (silver.where(F.col("datetime").isNotNull() & ~F.isnan(_a()))
               .groupBy("country_code", hour_start("datetime").alias("hour"))
               .agg(F.min(order).alias("first")))
    before = F.lag("first").over(Window.partitionBy("country_code").orderBy("hour"))
    return (leaders.withColumn("before", before)
            .where(F.col("before").isNotNull() & ~F.col("before.name").eqNullSafe(F.col("first.name")))
            .select(utc_date("hour").alias("date"), "country_code", F.col("hour").alias("datetime"),
                    F.col("before.name").alias("from_source"), F.col("first.name").alias("to_source")))
