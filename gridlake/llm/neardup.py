"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every document gets many universal hash minima over its shingles. Runs of
   minima form keys, as long as they can be while two documents at the threshold, whatever
   it is, share one with a chance above 1 - 10**-5. Documents with equal shingle sets count once.
2. Documents that share keys, directly or through others, form a neighbourhood:
   connected components over links to each key's smallest document.
3. Within a neighbourhood, minima kept to one byte each estimate every similarity, and
   pairs that may pass are confirmed on full shingle sets, unless they are connected
   already. A large neighbourhood is cut into blocks, and each pair of blocks is a
   task of its own, so no task holds more than two blocks and no pairs are listed.
4. Connected components over the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import given_id, id_and_text, stored
from gridlake.llm.graphs import components
from gridlake.llm.words import SPACED, U64, Words, lean, lists, mix, slices, split

MINIMA = 320
#: Largest chance that two documents at the threshold share no key.
MISSED = 1e-5
#: Shingles of one block, and documents of one block.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 2000
_SLACK = 0.1  # an estimate from 320 minima is off by this much once in a million pairs
_DRAW = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, (2, MINIMA)).astype(U64)
_A, _B = _DRAW[0] * U64(2) + U64(1), _DRAW[1]


def bands_and_rows(percent: int) -> tuple[int, int]:
    """How many keys a document gets, and from how many minima each."""
    rows = max((r for r in range(1, MINIMA + 1) if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MISSED), default=1)
    return MINIMA // rows, rows


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and how many each text has.

    A text of fewer words than a shingle has one: its whole sequence.
    """
    at, codes = words.windows(size)
    text = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.array([words.code[words.first[t]: words.first[t + 1]] @ _A[: words.counts[t]] for t in short], U64)
    text, codes = np.r_[text, short], np.r_[codes, mix(whole)]
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.bincount(text[new], minlength=len(words.counts))


def _minima(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Universal hash minima of each non-empty set, 32 bits each."""
    full = counts[counts > 0]
    out = np.zeros((len(full), len(_A)), np.uint32)
    ends = np.cumsum(full)
    at = 0
    while at < len(full):  # in parts that stay in the processor's cache
        base = ends[at] - full[at]
        to = max(at + 1, int(np.searchsorted(ends, base + 32_768, "right")))
        part, begins = codes[base: ends[to - 1]], ends[at:to] - full[at:to] - base
        h = np.empty_like(part)
        for k in range(len(_A)):
            np.multiply(part, _A[k], out=h)
            h += _B[k]
            out[at:to, k] = np.minimum.reduceat(h, begins) >> U64(32)
        at = to
    return out


def _keys(size: int, percent: int) -> Callable:
    n_bands, n_rows = bands_and_rows(percent)

    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, counts = _shingles(split(part.column("text"), SPACED, fold=True), size)
            minima = _minima(codes, counts)
            bands = np.zeros((len(minima), n_bands), U64)
            for k in range(n_rows):
                bands = mix(bands * U64(0x9E3779B97F4A7C15) + minima[:, k: n_bands * n_rows: n_rows])
            bands ^= np.arange(n_bands, dtype=U64) * U64(0xD1342543DE82EF95)
            ends = np.cumsum(counts)
            same = [hashlib.blake2b(codes[e - n: e].tobytes(), digest_size=16).digest() if n else None
                    for n, e in zip(counts.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch([part.column("id"), pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                                   lists(bands.view(np.int64).ravel(), np.where(counts > 0, n_bands, 0), pa.int64())],
                                  names=["id", "n_shingles", "same", "bands"])

    return run


def _sets(size: int) -> Callable:
    """Full shingle sets and one byte of each minimum."""
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, counts = _shingles(split(part.column("text"), SPACED, fold=True), size)
            sketch = _minima(codes, counts).astype(np.uint8)
            ends = np.cumsum(counts)
            yield pa.record_batch([*(part.column(c) for c in ("id", "area", "i", "j", "block")),
                                   pa.array([codes[e - n: e].tobytes() for n, e in zip(counts, ends, strict=True)]),
                                   pa.array([s.tobytes() for s in sketch])],
                                  names=["id", "area", "i", "j", "block", "shingles", "sketch"])

    return run


def _links(ids: np.ndarray, block: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs of a neighbourhood connect.

    With two blocks, only pairs across them count; each block is a task of its own too.
    """
    n, two = len(ids), block.min() != block.max()
    sizes = np.array([len(s) for s in sets])
    group = np.arange(n)
    out, maybe = [], []
    for x in range(n - 1):
        near = (sketches[x + 1:] == sketches[x]).mean(axis=1)
        y = np.flatnonzero(near >= percent / 100 - _SLACK) + x + 1
        y = y[100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y])]
        if two:
            y = y[block[y] != block[x]]
        if len(y):
            maybe.append(np.column_stack([near[y - x - 1], np.full(len(y), x), y]))
    if not maybe:
        return out
    pairs = np.concatenate(maybe)
    for x, y in pairs[np.argsort(-pairs[:, 0]), 1:].astype(np.int64).tolist():
        if group[x] != group[y]:
            both = np.concatenate([sets[x], sets[y]])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * shared >= percent * (len(both) - shared):
                out.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return out


def _confirm(percent: int) -> Callable:
    """Read neighbourhoods one after another; the rows of each lie together."""
    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        ids, block, sets, sketches = zip(*rows, strict=True)
        return _links(np.array(ids), np.array(block), [np.frombuffer(s, U64) for s in sets],
                      np.array([np.frombuffer(s, np.uint8) for s in sketches]), percent)

    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            found = []
            for *key, id_, block, shingles, sketch in zip(
                    *(batch.column(c).to_pylist() for c in ("area", "i", "j", "id", "block", "shingles", "sketch")),
                    strict=True):
                if key != now:
                    found += links(rows)
                    now, rows = key, []
                rows.append((id_, block, shingles, sketch))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])
        if found := links(rows):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])

    return run


def _neighbourhoods(unique: DataFrame) -> DataFrame:
    """Documents that share band keys: ``id``, ``n_shingles`` and their ``area``."""
    keys = unique.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    areas = components(keys.join(shared, "key").where("id > least").select("id", "least"))
    return unique.join(areas, unique["id"] == areas["node"]).select("id", "n_shingles", F.col("component").alias("area"))


def _blocks(near: DataFrame) -> DataFrame:
    """Deal each neighbourhood into blocks, and each document to the pairs of its block."""
    sizes = near.groupBy("area").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (near.join(sizes, "area").withColumn("block", block)
            .select("id", "area", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("id", "area", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Words are runs of anything but ASCII white space, A-Z in lower case; shingles are
    runs of ``size`` words, or the whole text if it is shorter. Two documents are linked if
    their shingle sets share at least ``percent`` % of their union.

    Returns per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    among the documents it is connected to, itself included. Texts without words, null
    included, have 0 shingles and stay alone. Rows that share an id count as linked; rows with a null id
    share the group null.
    """
    rows = id_and_text(docs)
    marked = stored(rows.mapInArrow(_keys(size, percent), "id long, n_shingles long, same binary, bands array<long>"))
    copies = marked.where("same is not null").groupBy("same", "n_shingles").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    near = stored(_blocks(_neighbourhoods(copies)))
    sets = (rows.join(near, "id").mapInArrow(
        _sets(size), "id long, area long, i int, j int, block int, shingles binary, sketch binary")
        .repartition("area", "i", "j").sortWithinPartitions("area", "i", "j", "id"))
    groups = components(sets.mapInArrow(_confirm(percent), "a long, b long"))
    first = copies.select("same", F.col("id").alias("first"))
    found = (marked.select("id", "n_shingles", "same").join(first, "same", "left")
             .join(groups, F.col("first") == groups["node"], "left"))
    return found.select(given_id("id").alias("doc_id"), "n_shingles",
                        given_id(F.coalesce("component", "first", "id")).alias("component_id"))
