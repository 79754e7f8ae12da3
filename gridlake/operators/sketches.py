"""Approximate summaries that stay cheap at any scale.

* Quantiles use ``percentile_approx``, a mergeable quantile summary: each
  task builds a summary map-side and only summaries are shuffled.
* Distinct keys per day use HyperLogLog (``hll_sketch_agg``) with 2^14
  registers; days whose estimate is small are recounted exactly, so small
  counts are exact.
* Heavy keys come from a count-min sketch built with Spark aggregates; only
  rows whose sketch estimate reaches the threshold are then counted exactly,
  so the shuffle carries candidate keys, not every distinct key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.schemas import NATURAL_KEY

# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard error of the distinct-count sketch (2^14 registers).
HLL_LG_K = 14
# Below this estimate a day's distinct keys are counted exactly.
EXACT_BELOW = 200


def approx_load_quantiles(silver: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of readings per area and source.

    NaN readings are ignored; +Infinity sorts last. The rank error is at
    most ``n / accuracy`` (0.01% by default).
    """
    rows = silver.where(~F.isnan("actual_load_mw") & F.col("actual_load_mw").isNotNull())
    out = rows.groupBy("country_code", "production_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual_load_mw", list(quantiles), accuracy).alias("q"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    return out.select("country_code", "production_type", "n",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def _key_hash():
    # A 64-bit hash of the key, NULL parts included, feeds the sketch.
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in NATURAL_KEY],
                      *[F.col(c).isNull() for c in NATURAL_KEY])


def approx_distinct_keys(raw: DataFrame, lg_k: int = HLL_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per date: exact row count, approximate distinct natural keys, duplication.

    The sketch is exact for small counts only approximately, so days whose
    estimate is below ``exact_below`` are recounted exactly; that recount
    touches only those days and is bounded by their few distinct keys.
    """
    dated = raw.where(F.col("date").isNotNull())
    approx = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_key_hash(), lg_k)).alias("estimate"))
    small_days = approx.where(F.col("estimate") < exact_below).select("date")
    exact = (dated.join(small_days, "date", "left_semi")
             .groupBy("date").agg(F.count_distinct(F.struct(*NATURAL_KEY)).alias("exact")))
    out = approx.join(exact, "date", "left")
    keys = F.coalesce(F.col("exact"), F.col("estimate")).cast("long")
    return out.select("date", "raw_rows", keys.alias("approx_keys"),
                      F.try_divide(F.col("raw_rows"), keys).cast("double").alias("approx_duplication"))


def _buckets(depth: int, width: int) -> list:
    """One bucket per hash row of the count-min sketch, from the natural key."""
    return [F.pmod(F.xxhash64(F.lit(i), *NATURAL_KEY), F.lit(width)).cast("int") for i in range(depth)]


def count_min_sketch(raw: DataFrame, depth: int, width: int) -> list[list[int]]:
    """Row counts per (hash row, bucket): a count-min sketch of the natural keys.

    The explode feeds a hash aggregate in the same stage, so each task sends
    at most ``depth * width`` partial counts; the sketch reaching the driver
    has that fixed size, whatever the data.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("row"), b.alias("bucket"))
                      for i, b in enumerate(_buckets(depth, width))])
    counts = (raw.select(F.explode(cells).alias("c"))
              .groupBy(F.col("c.row").alias("row"), F.col("c.bucket").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    table = [[0] * width for _ in range(depth)]
    for r in counts:
        table[r.row][r.bucket] = r.n
    return table


def approx_heavy_keys(raw: DataFrame, phi: float = 0.01, depth: int = 4,
                      width: int | None = None) -> DataFrame:
    """Natural keys holding at least ``phi`` of all raw rows, with their row counts.

    A count-min sketch (``depth`` hashes, ``width`` buckets, by default 8/phi)
    never underestimates a key, so every row whose sketch estimate reaches
    ``phi * N`` is kept as a candidate: all rows of heavy keys, plus the few
    light keys that share crowded buckets in every hash. Candidates are
    counted exactly with a partially aggregated ``groupBy``. The result holds
    exactly the keys at or above the threshold with exact counts, and the
    shuffle carries candidate keys only, not every distinct key.
    """
    width = width or max(64, math.ceil(8 / phi))
    table = count_min_sketch(raw, depth, width)
    total = sum(table[0])
    threshold = phi * total
    estimate = F.least(*[F.element_at(F.lit(table[i]), b + 1)
                         for i, b in enumerate(_buckets(depth, width))])
    counts = (raw.where(estimate >= F.lit(threshold)).groupBy(*NATURAL_KEY)
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    heavy = counts.where(F.col("approx_rows") >= F.lit(threshold))
    return heavy.select(*NATURAL_KEY, "approx_rows",
                        (F.col("approx_rows") / F.lit(float(max(total, 1)))).alias("share"))
