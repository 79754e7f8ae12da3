"""Iterative sigma clipping of readings per area-source series.

Round 0 removes NaN and infinite readings. Each later round computes the mean
and population standard deviation of every series' remaining readings and
removes readings more than ``k`` deviations away, until a round removes
nothing. Readings that differ from the mean by no more than its rounding stay,
so a series of equal readings loses none.

Each round is one aggregate over the active rows and one join of per-series
statistics (a small table that adaptive execution broadcasts). Series that
removed nothing in a round cannot change again, so they are frozen and later
rounds only read the series still moving. Every round's result is
checkpointed into the session's shared checkpoint folder, so lineage stays
short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.schemas import NATURAL_KEY
from gridlake.session import ensure_checkpoint_dir

SERIES = ("country_code", "production_type")
#: Relative error of a computed mean.
ROUNDING = 1e-9


def _on_series(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in SERIES]
    joined = left.alias("l").join(right.alias("r"), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    extra = [c for c in right.columns if c not in SERIES]
    return joined.select("l.*", *[F.col(f"r.{c}") for c in extra])


def sigma_clip_outliers(silver: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings removed by iterative k-sigma clipping, with the removing round."""
    ensure_checkpoint_dir(silver.sparkSession)
    a = F.col("actual_load_mw")
    rows = silver.select(*NATURAL_KEY, "actual_load_mw").withColumn(
        "round", F.when(F.isnan(a) | (F.abs(a) == F.lit(float("inf"))), F.lit(0)).cast("int"))
    active = rows.checkpoint()
    settled: list[DataFrame] = []
    for r in count(1):  # each round but the last removes a reading, so there is a last
        stats = (active.where(F.col("round").isNull()).groupBy(*SERIES)
                 .agg(F.avg(a).alias("mean"), F.stddev_pop(a).alias("std")))
        marked = _on_series(active, stats, "left")
        outside = F.col("round").isNull() & (F.abs(a - F.col("mean")) > F.lit(k) * F.col("std") + F.lit(ROUNDING) * F.abs("mean"))
        marked = marked.withColumn("round", F.when(outside, F.lit(r)).otherwise(F.col("round")))
        marked = marked.drop("mean", "std").checkpoint()
        moving = marked.where(F.col("round") == r).select(*SERIES).distinct()
        if moving.isEmpty():
            settled.append(marked)
            break
        settled.append(_on_series(marked, moving, "left_anti"))
        active = _on_series(marked, moving, "left_semi")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.where(F.col("round").isNotNull()).select(
        "datetime", "country_code", "production_type", "actual_load_mw", "round")
