"""Allow and block lists of hosts and paths, checked without a join.

A rule such as ``example.com/en/`` fits a host with all its subdomains and every path
that begins like its own. The keys that a url could match are the ends of its host
joined with the beginnings of its path, so the longest fitting rule is the longest
listed key.

Each list becomes a cascade of Bloom filters. The first filter holds the listed keys. The
next holds the corpus's other keys that pass the first by mistake, the next the listed
keys that pass the second, and so on until nothing passes by mistake. For every key of the
corpus the cascade is exact, and its size follows the list, not the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import stored
from gridlake.llm.words import U64, mix

#: Listed keys that one pass over the pages checks; longer lists take more passes.
PASS_KEYS = 10_000_000


class _Filter:
    """A Bloom filter over 64-bit keys."""

    def __init__(self, n: int, wrong: float, level: int) -> None:
        self.hashes = max(1, round(log2(1 / wrong)))
        self.size = max(64, ceil(n * self.hashes * 1.45 / 64) * 64)
        self.level = level
        self.bits = np.zeros(self.size // 8, np.uint8)

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            step = (self.level * 64 + k + 1) * 0x9E3779B97F4A7C15 % 2**64
            yield mix(keys.view(U64) + U64(step)) % U64(self.size)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self.places(keys):
            found &= (self.bits[at >> U64(3)] >> (at & U64(7)).astype(np.uint8)) & 1 == 1
        return found


def _bytes_of(filter_: _Filter) -> Callable:
    """The filter bytes that a partition's keys touch."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.unique(np.concatenate([*filter_.places(keys), np.zeros(0, U64)]))
            yield pa.record_batch([pa.array((at >> U64(3)).astype(np.int64)),
                                   pa.array((1 << (at & U64(7))).astype(np.int32))], names=["at", "bits"])

    return run


def _filled(keys: DataFrame, n: int, wrong: float, level: int) -> _Filter:
    out = _Filter(n, wrong, level)
    rows = keys.mapInArrow(_bytes_of(out), "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = rows.toArrow()
    out.bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return out


def _passing(filter_: _Filter) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(filter_.has(batch.column(0).to_numpy(zero_copy_only=False))))

    return run


class Cascade:
    """Exact membership in a list for all keys of a known universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        """Both tables have one column of distinct 64-bit keys."""
        inside = listed.toDF("key")
        outside = universe.toDF("key").join(inside, "key", "left_anti")
        self.levels: list[_Filter] = []
        n, others = inside.count(), outside.count()
        while n:
            # The first filter lets about as many others pass as there are listed keys.
            wrong = min(0.5, n / (1.5 * others)) if not self.levels and others else 0.5
            level = _filled(inside, n, wrong, len(self.levels))
            self.levels.append(level)
            inside, outside = stored(outside.mapInArrow(_passing(level), "key long")), inside
            n = inside.count()

    def has(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            open_ = open_[level.has(keys[open_])]
            found[open_] = i % 2 == 0
        return found


def _judge(lists: dict[str, Cascade]) -> Callable:
    """Find the first listed key of each row, and the list that has it, unless an earlier key is known."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("hashes")
            keys, counts = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            row, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            rule = batch.column("at").to_numpy().copy()
            verdict = batch.column("verdict").to_numpy(zero_copy_only=False).astype(object)
            for name, cascade in lists.items():
                hit = np.flatnonzero(cascade.has(keys))[::-1]
                at = np.full(len(counts), len(keys))
                at[row[hit]] = hit - first[row[hit]]
                better = (at < len(keys)) & ((rule < 0) | (at <= rule))
                rule[better], verdict[better] = at[better], name
            yield pa.record_batch([*(batch.column(c) for c in ("page_id", "host", "path", "keys")),
                                   pa.array(rule, pa.int32()), pa.array(verdict, pa.string())],
                                  names=["page_id", "host", "path", "keys", "at", "verdict"])

    return run


def _keys(lengths: list[int]) -> F.Column:
    """Every rule that could fit a url, longest first: ends of the host with beginnings of the path."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    begins = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(ends, lambda e: F.transform(begins, lambda b: F.concat(e, b))))
    by_length = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(F.col("host") != "", F.transform(by_length, lambda x: x["key"])).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Apply the longest fitting rule to every page's url.

    ``rules`` has ``rule`` (host, then optionally a path from its slash on) and ``verdict``,
    ``allow`` or ``block``. The host of a url lies between the first ``://`` and the next
    ``/``, ``?`` or ``#``, with A-Z in lower case; the path runs on to ``?`` or ``#``.

    Returns per page ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits). Without ``://``, or for null, host and path are
    empty and no rule fits. A rule on both lists blocks. Null rules are left out.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select("page_id", F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1).alias("raw"),
                         F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2).alias("path"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = parts.select("page_id", F.translate("raw", upper, lower).alias("host"), "path")
    host = F.substring_index("rule", "/", 1)
    rules = (rules.where("rule is not null and verdict in ('allow', 'block')")
             .select(F.concat(F.translate(host, upper, lower), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)"))
                     .alias("rule"), "verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("rule") - F.length(host)).distinct().collect())
    found = parts.withColumn("keys", _keys(lengths) if lengths else F.array().cast("array<string>"))
    universe = stored(found.select(F.explode("keys").alias("k")).select(F.xxhash64("k").alias("key")).distinct())
    passes = max(1, ceil(rules.count() / PASS_KEYS))
    found = found.withColumns({"at": F.lit(-1), "verdict": F.lit(None).cast("string")})
    for i in range(passes):
        mine = rules.select(F.xxhash64("rule").alias("key"), "verdict").where(F.pmod("key", F.lit(passes)) == i)
        lists = {v: Cascade(mine.where(F.col("verdict") == v).select("key").distinct(), universe)
                 for v in ("allow", "block")}
        found = found.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))).mapInArrow(
            _judge(lists), "page_id long, host string, path string, keys array<string>, at int, verdict string")
    return found.select("page_id", "host", "path", F.get("keys", F.when(F.col("at") >= 0, F.col("at"))).alias("rule"),
                      F.coalesce("verdict", F.lit(default)).alias("verdict"))
