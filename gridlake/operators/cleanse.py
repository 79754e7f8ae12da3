"""Silver cleansing: one survivor per natural key, then the positive test.

The survivor of a key is the row with the lowest ``reading_id`` (the first
one loaded). It is chosen with ``groupBy(key).agg(min_by(...))`` instead of a
``row_number`` window: the aggregation buffers are fixed-width, so Spark runs
a hash aggregate with a map-side partial step and a key holding a large share
of all rows is collapsed before the shuffle. A window would send every row of
that key to one task.

Dedup comes before the positive test on purpose: if the survivor is invalid
the key disappears, even when a later row of the key was valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.calendar import DateLike, in_date_range
from gridlake.schemas import NATURAL_KEY, SILVER

SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)
_VALUE_COLUMNS = ("actual_load_mw", "forecast_load_mw", "date")


def in_range(raw: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows whose ``date`` lies in ``[start, end]``; NULL dates never match."""
    return raw.where(in_date_range("date", start, end))


def survivors(raw: DataFrame, keep: str = "lowest", order_by: str = "reading_id",
              key: tuple[str, ...] = NATURAL_KEY,
              values: tuple[str, ...] = _VALUE_COLUMNS) -> DataFrame:
    """One row per key: the values of the row with the lowest (or highest) id.

    Keys compare exactly, NULL equal to NULL, as ``groupBy`` does. Exact
    repeated rows share an id and carry the same values, so any copy serves.
    """
    pick = F.min_by if keep == "lowest" else F.max_by
    extreme = F.min if keep == "lowest" else F.max
    aggs = [extreme(order_by).alias(order_by)]
    aggs += [pick(F.col(v), F.col(order_by)).alias(v) for v in values]
    return raw.groupBy(*key).agg(*aggs)


def positive(actual: str = "actual_load_mw", forecast: str = "forecast_load_mw",
             finite_only: bool = False) -> Column:
    """Both measures above zero; NULL fails. NaN and +Infinity pass unless
    ``finite_only`` is set, since Spark orders them above every number."""
    cond = (F.col(actual) > 0) & (F.col(forecast) > 0)
    if finite_only:
        for c in (actual, forecast):
            cond = cond & ~F.isnan(c) & (F.col(c) < F.lit(float("inf")))
    return F.coalesce(cond, F.lit(False))


def keep_positive(df: DataFrame, finite_only: bool = False) -> DataFrame:
    return df.where(positive(finite_only=finite_only))


def cleanse(raw: DataFrame, start: DateLike = None, end: DateLike = None,
            finite_only: bool = False, per_day: bool = False) -> DataFrame:
    """Raw readings to silver rows for dates ``start`` to ``end``.

    Open bounds mean every non-null date. Output has the silver schema and
    one row per remaining natural key. With ``per_day`` each run date is
    cleansed on its own, as a daily run does: a key with a time lives on one
    date anyway, but rows without a time may share a key across dates.
    """
    key = NATURAL_KEY + ("date",) if per_day else NATURAL_KEY
    values = tuple(v for v in _VALUE_COLUMNS if v not in key)
    kept = keep_positive(survivors(in_range(raw, start, end), key=key, values=values), finite_only)
    return kept.select(*SILVER_COLUMNS)


def tag_rows(raw: DataFrame) -> DataFrame:
    """Add ``row_tag``, an identity that tells exact repeated rows apart.

    For Parquet scans this is the file and row position, which is the same
    every time the scan is recomputed. Other DataFrames get a generated id;
    those must be materialised (cached or checkpointed) before tagging.
    """
    try:
        tag = raw.select(F.struct(F.col("_metadata.file_path").alias("f"),
                                  F.col("_metadata.row_index").alias("r")).alias("t"))
        tag.schema  # resolves the hidden metadata column or raises
        return raw.withColumn("row_tag", F.struct(
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.row_index").alias("r")))
    except Exception:
        return raw.withColumn("row_tag", F.struct(
            F.lit("").alias("f"), F.monotonically_increasing_id().alias("r")))


def quarantine(raw: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every raw row the cleanse drops, with the reason.

    Reasons, in order: ``no_date`` (NULL date, whatever the range);
    ``duplicate`` (not the one kept copy of the key's lowest id);
    ``invalid_actual``; ``invalid_forecast``. Silver rows plus these rows
    equal the raw rows in range plus all NULL-date rows.

    The kept copy of each key is found by one aggregation over
    ``(reading_id, row_tag)`` (partial, so hot keys shrink map-side) and
    joined back on the key; adaptive execution splits a skewed key's
    partition on the row side of that join.
    """
    tagged = tag_rows(raw) if "row_tag" not in raw.columns else raw
    no_date = tagged.where(F.col("date").isNull()).withColumn("reason", F.lit("no_date"))
    ranged = in_range(tagged, start, end)
    keep = (ranged.groupBy(*NATURAL_KEY)
            .agg(F.min(F.struct("reading_id", "row_tag")).alias("keep")))
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}")) for k in NATURAL_KEY]
    joined = ranged.alias("r").join(keep.alias("k"), cond, "inner").select("r.*", "k.keep")
    is_kept = ((F.col("reading_id") == F.col("keep.reading_id"))
               & (F.col("row_tag") == F.col("keep.row_tag")))
    reason = (F.when(~is_kept, F.lit("duplicate"))
              .when(~F.coalesce(F.col("actual_load_mw") > 0, F.lit(False)), F.lit("invalid_actual"))
              .when(~F.coalesce(F.col("forecast_load_mw") > 0, F.lit(False)), F.lit("invalid_forecast")))
    dropped = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    columns = ("reading_id", "load_id", "datetime", "country_code", "production_type",
               "actual_load_mw", "forecast_load_mw", "date", "reason")
    return no_date.select(*columns).unionByName(dropped.select(*columns))
