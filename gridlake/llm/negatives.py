"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

Scores are inner products of integer vectors. Computing them all is what the codes avoid:

1. Vectors are rotated at random, and the signs of a vector form a one-bit code. With it goes its alignment,
   the inner product of vector and code. What the code leaves over gets a code in turn, :data:`LEVELS` times.
2. An anchor is written as :data:`PLANES` bit planes. Counting the bits that a code and a plane
   share gives an estimate of the score.
3. By the Cauchy-Schwarz inequality the error is at most the product of what is left over on one side and the other side's
   length. That makes an interval around the estimate which surely holds the score.
4. Only rows whose interval can still reach the best ones are scored exactly.

Rows are dealt into blocks of bounded size, and every block meets all anchors, which stream past it. Each block
reports its best few rows per anchor; Spark keeps the best of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.frames import written
from gridlake.llm.words import U64, lean

#: One-bit codes per vector, each of what the ones before leave over.
LEVELS = 4
#: Bits per component of an anchor.
PLANES = 5
#: Numbers in the vectors of one block.
BLOCK_VALUES = 1 << 23
#: Blocks that are made for the sake of busy cores alone. One row in a hundred is an anchor, so their copies
#: for so many blocks take about as much room as the table.
_MOST_SPARE = 100
_LARGEST = 2.0**200  #: components beyond this count as this
_LONG = 2**63 - 1


def _sign_words(v: np.ndarray) -> np.ndarray:
    """Signs of each row, 64 to a word."""
    bits = np.packbits(v > 0, axis=1, bitorder="little")
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(U64)


def _shared(codes: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """How many bits of ``plane`` each code has as well."""
    return np.bitwise_count(codes & plane).sum(axis=-1, dtype=np.int64) if len(plane) > 1 \
        else np.bitwise_count(codes[:, 0] & plane[0])


def _scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of integers, held within the range of a 64-bit integer."""
    if not len(rows) or len(anchor) * np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) < 2.0**53:
        return (rows.astype(np.float64) @ anchor).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.array([max(-_LONG, min(_LONG, int(x))) for x in whole(rows).dot(whole(anchor))], np.int64)


class Coded:
    """A block of vectors with their codes, in order of label and id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.vectors = vectors[order]
        if np.abs(vectors).max(initial=0) < 2**24:
            self.vectors = self.vectors.astype(np.float32)
        n, width = self.vectors.shape
        self.turn = np.linalg.qr(np.random.Generator(np.random.PCG64(13)).standard_normal((width, width)))[0]
        self.codes = np.zeros((LEVELS, n, -(-width // 64)), U64)
        self.align, self.ones = np.zeros((LEVELS, n)), np.zeros((LEVELS, n), np.int32)
        self.left, self.length = np.zeros(n), np.zeros(n)
        for at in range(0, n, 10_000):
            part = slice(at, at + 10_000)
            rest = self.vectors[part].astype(np.float64) @ self.turn
            self.length[part] = np.linalg.norm(rest, axis=1)
            for k in range(LEVELS):
                self.codes[k, part] = _sign_words(rest)
                self.ones[k, part] = (rest > 0).sum(axis=1)
                self.align[k, part] = np.abs(rest).mean(axis=1)
                rest = rest - np.where(rest > 0, 1, -1) * self.align[k, part, None]
            self.left[part] = np.linalg.norm(rest, axis=1)

    def intervals(self, anchor: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of the rows, and how far off they can be at most."""
        turned = anchor @ self.turn
        low = turned.min()
        step = (turned.max() - low) / (2**PLANES - 1) or 1.0
        grid = np.rint((turned - low) / step).astype(np.int64)
        coarse = low + step * grid
        planes = [_sign_words((grid >> j & 1)[None])[0] for j in range(PLANES)]
        found = np.zeros(part.stop - part.start)
        for k in range(LEVELS):
            dot = self.ones[k, part] * low
            for j, plane in enumerate(planes):
                dot += (step * 2**j) * _shared(self.codes[k, part], plane)
            found += self.align[k, part] * (2 * dot - coarse.sum())
        off = self.left[part] * np.linalg.norm(coarse) + self.length[part] * np.linalg.norm(turned - coarse)
        return found, off + 1e-9 * self.length[part] * np.linalg.norm(turned)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]).tolist())

    def nearest(self, id_: int, label: int, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best other rows with this label."""
        part = self.same_label(label)
        found, off = self.intervals(anchor, part)
        others = self.ids[part] != id_
        found, off, at = found[others], off[others], np.arange(part.start, part.stop)[others]
        if len(at) > most:
            first = np.argpartition(-found, most)[:most]
            at = at[found + off >= _scores(self.vectors[at[first]], anchor).min()]
        score = _scores(self.vectors[at], anchor)
        best = np.lexsort((self.ids[at], -score))[:most]
        return self.ids[at[best]], score[best]

    def just_below(self, label: int, anchor: np.ndarray, limits: list[int], share: int, most: int) -> list[tuple]:
        """For each limit the ids and scores of the best rows of other labels from ``share`` % of it up to it."""
        everything = slice(0, len(self.ids))
        mine = self.same_label(label)
        found, off = self.intervals(anchor, everything)
        found[mine] = np.nan  # compares false with everything
        lowest, highest = min(limits), max(limits)
        floor = share * lowest / 100
        under = np.flatnonzero(found <= lowest)
        if len(under) > 4 * most:  # a few good rows raise the floor for all others
            score = _scores(self.vectors[under[np.argpartition(-found[under], 4 * most)[: 4 * most]]], anchor)
            score = np.sort(score[score <= lowest])[::-1]
            floor = max(floor, score[most - 1]) if len(score) >= most else floor
        at = np.flatnonzero((found + off >= floor) & (found - off <= highest))
        score = _scores(self.vectors[at], anchor)
        order = np.lexsort((self.ids[at], -score))
        at, score = at[order], score[order]
        out = []
        for limit in limits:
            first = int(np.searchsorted(-score, -limit))
            best = slice(first, first + most)
            good = [100 * s >= share * limit for s in score[best].tolist()]
            out.append((self.ids[at[best]][good], score[best][good]))
        return out


def _integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of ``width`` integers, held as floats; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return np.floor(np.clip(out, -_LARGEST, _LARGEST) * scale)


def _meet(task: Callable, width: int, scale: int, names: list[str]) -> Callable:
    """Gather the rows of a block, then call ``task`` for each anchor that follows them."""
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, coded = None, [], None
        for batch in batches:
            block, is_anchor = batch.column("block").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                ids, labels, marks = (rows.column(c).to_numpy() for c in ("id", "label", "mark"))
                vectors = _integers(rows.column("vector"), width, scale)
                if block[a] != now:
                    now, parts, coded = block[a], [], None
                if not is_anchor[a]:
                    parts.append((ids, labels, marks, vectors if np.abs(vectors).max(initial=0) >= 2**24
                                  else vectors.astype(np.float32)))
                    continue
                if coded is None:
                    coded = _coded(parts, width)
                    parts = []
                found = [(i, *hit) for i, label, vector, limits in
                         zip(ids.tolist(), labels.tolist(), vectors, rows.column("limits").to_pylist(), strict=True)
                         for hit in task(coded, i, label, vector, limits)]
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=names)

    return run


def _coded(parts: list[tuple], width: int) -> Coded:
    """A block of rows; of rows with the same id the one with the smallest mark counts."""
    if not parts:
        return Coded(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width)))
    ids, labels, marks, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((marks, ids))
    first = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
    return Coded(ids[first], labels[first], vectors[first])


def _best(rows: DataFrame, of: list[str], score: str, id_: str, most: int) -> DataFrame:
    """The best rows of each group with their ``rank``; a group has a few rows per block."""
    order = Window.partitionBy(*of).orderBy(F.col(score).desc(), id_)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """Negatives for every row for which ``anchor`` is true.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A component x counts as floor(``scale`` * x), and a score is the
    inner product of two such vectors. An anchor's positives are the ``positives`` best other rows of its
    label. For each of them the result has the best ``negatives`` rows of other labels whose score is
    at least ``share`` % of the positive's and not above it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Equal scores are ordered by id.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Of rows that share an id one
    counts, always the same. Missing components of shorter vectors are zero. Scores beyond the range of
    a long are held at its ends.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), anchor.alias("is_anchor"),
        F.xxhash64("label", "embedding").alias("mark"), F.col("embedding").alias("vector"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    blocks = max(-(-n * width // BLOCK_VALUES), min(spark.sparkContext.defaultParallelism, _MOST_SPARE, -(-n // 1000)), 1)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    gathered = rows.select(own.alias("block"), F.lit(False).alias("is_anchor"), "id", "label", "mark", "vector",
                           F.lit(None).cast("array<long>").alias("limits"))
    anchors = written(rows.where("is_anchor").groupBy("id").agg(F.min_by(F.struct("label", "mark", "vector"), "mark").alias("row"))
                      .select("id", "row.*"))

    def met(queries: DataFrame, task: Callable, names: list[str]) -> DataFrame:
        copies = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"),
                                "id", "label", "mark", "vector", "limits")
        return (gathered.unionByName(copies).repartitionById(blocks, "block").sortWithinPartitions("block", "is_anchor")
                .mapInArrow(_meet(task, width, scale, names), ", ".join(f"{c} long" for c in names)))

    def nearest(coded: Coded, id_: int, label: int, vector: np.ndarray, _: None) -> Iterable[tuple]:
        return zip(*(x.tolist() for x in coded.nearest(id_, label, vector, positives)), strict=True)

    def below(coded: Coded, _: int, label: int, vector: np.ndarray, limits: list[int]) -> Iterable[tuple]:
        for limit, (ids, scores) in zip(limits, coded.just_below(label, vector, limits, share, negatives), strict=True):
            yield from ((limit, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True))

    pairs = written(_best(met(anchors.withColumn("limits", F.lit(None).cast("array<long>")), nearest,
                              ["anchor_id", "positive_id", "positive_score"]),
                          ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    limits = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_set("positive_score")).alias("limits"))
    found = _best(met(anchors.join(limits, "id"), below, ["anchor_id", "positive_score", "negative_id", "negative_score"]),
                  ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return pairs.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
