"""Upsert of late revisions into a silver table built before a cutoff.

The target keeps, per natural key, the newest reading (highest id) loaded
before the cutoff, when both measures are positive. Readings loaded at or
after the cutoff are merged by key: the newest late reading replaces or
inserts the key's row, or deletes it when it fails the positive test.
Only the partitions of dates that received late readings are rewritten.

This is deliberately the newest-reading rule, unlike the silver cleanse's
first-reading rule: a revision is meant to win.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators.cleanse import SILVER_COLUMNS, positive, survivors
from gridlake.plans.store import Lakehouse
from gridlake.schemas import NATURAL_KEY
from gridlake.session import ensure_checkpoint_dir


def newest_rows(raw: DataFrame) -> DataFrame:
    """Per natural key, the values of the highest ``reading_id``."""
    return survivors(raw, keep="highest")


def build_target(lake: Lakehouse, raw: DataFrame, cutoff: _dt.datetime,
                 table: str = "revised") -> str:
    """Silver table from readings ingested before ``cutoff`` (newest wins)."""
    early = raw.where(F.col("date").isNotNull() & (F.col("ingested_at") < F.lit(cutoff)))
    rows = newest_rows(early).where(positive()).select(*SILVER_COLUMNS)
    return lake.append(rows, "silver", table, schemas.SILVER)


def merge_late(lake: Lakehouse, raw: DataFrame, cutoff: _dt.datetime,
               table: str = "revised") -> list[_dt.date]:
    """Merge readings ingested at or after ``cutoff``; returns the rewritten dates.

    Every key with a late reading is decided again from all readings of that
    key, so a late re-sent copy of an old reading never overrides a newer
    revision: the key takes its newest reading (update or insert), or is
    deleted when that reading fails the positive test. A key with a time
    lives on that time's date, so only the late dates are read; rows without
    a time may carry any date and are read wherever they are. Every date that
    holds a late key's old or new row is rewritten, and no other. The merged
    rows are checkpointed before their partitions are replaced, because they
    are computed from those very partitions.
    """
    ensure_checkpoint_dir(lake.spark)
    dated = raw.where(F.col("date").isNotNull())
    late_keys = dated.where(F.col("ingested_at") >= F.lit(cutoff)).select(*NATURAL_KEY).distinct()
    late_days = sorted(r.date for r in dated.where(F.col("ingested_at") >= F.lit(cutoff))
                       .select("date").distinct().collect())
    if not late_days:
        return []

    def of_late_keys(df: DataFrame) -> DataFrame:
        near = df.where(F.col("date").isin(late_days) | F.col("datetime").isNull())
        cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"k.{k}")) for k in NATURAL_KEY]
        return near.alias("a").join(late_keys.alias("k"), cond, "left_semi")

    newest = newest_rows(of_late_keys(dated)).checkpoint(eager=True)  # read three times below
    stored = lake.read("silver", table, schema=schemas.SILVER)
    touched = of_late_keys(stored).select("date").unionByName(newest.select("date")).distinct()
    days = sorted(set(late_days) | {r.date for r in touched.collect()})
    target = stored.where(F.col("date").isin(days))
    tcond = [F.col(f"t.{k}").eqNullSafe(F.col(f"n.{k}")) for k in NATURAL_KEY]
    untouched = target.alias("t").join(newest.alias("n"), tcond, "left_anti")
    revised = newest.where(positive()).select(*SILVER_COLUMNS)
    merged = untouched.select(*SILVER_COLUMNS).unionByName(revised).checkpoint(eager=True)
    lake.replace_days(merged, "silver", table, days, schemas.SILVER)
    return days


def late_revision_merge(lake: Lakehouse, raw: DataFrame, cutoff: _dt.datetime,
                        table: str = "revised") -> DataFrame:
    """Build the target before ``cutoff``, merge the later readings, return the table."""
    build_target(lake, raw, cutoff, table)
    merge_late(lake, raw, cutoff, table)
    return lake.read("silver", table, schema=schemas.SILVER)
