"""Reject documents by counting rules and by how unusual their text reads.

The language model works on characters: Spark counts every run of ``ORDER`` characters of the corpus and smooths the
counts by the modified Kneser-Ney method, as joins of the run table with its shorter runs. The table grows with the
corpus and never leaves Spark as a whole. Only its most frequent runs, at most ``COMMON`` of them, travel to every task
as sorted hash arrays; what a text has besides is looked up by a join. A document's perplexity must lie within the band
of its language. Model and bands come from different texts only: however often a text is repeated, it counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import stored, written
from gridlake.llm.words import LINES, U64, mix, slices, split, text_bytes

ORDER = 5
#: Most runs that travel to every task, 12 bytes each.
COMMON = 2_000_000
#: How far a log perplexity may lie beyond the quartiles of its language, in interquartile ranges.
FENCE = 3.0
#: Least interquartile range of log perplexities, for languages whose texts are nearly all alike.
LEAST_RANGE = 0.025
#: Word rules: fewest words, and the largest share (in %) of words inside repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: White space and control characters read as a space, and all ASCII digits as a zero.
_READ_AS = np.arange(128, dtype=np.uint32)
_READ_AS[:33], _READ_AS[127], _READ_AS[ord("0"): ord("9") + 1] = ord(" "), ord(" "), ord("0")


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, and the number of characters in each text."""
    texts = [text or "" for text in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).copy()
    plain = points < 128
    points[plain] = _READ_AS[points[plain]]
    return points, np.fromiter(map(len, texts), np.int64, len(texts))


def _hashes(points: np.ndarray) -> np.ndarray:
    """Hash of each run of ``ORDER`` characters, by its first one."""
    codes = np.zeros(max(len(points) - ORDER + 1, 0), U64)
    for k in range(ORDER):
        codes = mix(codes + points[k: k + len(codes)].astype(U64) + U64(k + 1))
    return codes


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points, where each run within one text begins, and the text that it belongs to."""
    points, sizes = _characters(column)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(text[: len(text) - ORDER + 1] == text[ORDER - 1:]) if len(text) >= ORDER else np.zeros(0, np.int64)
    return points, at, text[at]


def _spelled(points: np.ndarray, at: np.ndarray) -> pa.Array:
    """The runs that begin at ``at`` as strings."""
    return pa.array(points[at[:, None] + np.arange(ORDER)].view(f"<U{ORDER}").ravel().tolist(), pa.string())


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 2 << 20):
        points, at, text = _runs(part.column("text"))
        _, first, which, n = np.unique(_hashes(points)[at], return_index=True, return_inverse=True, return_counts=True)
        last = np.zeros(len(n), np.int64)
        last[which] = text  # texts come in order, so the last one stays
        yield pa.record_batch([_spelled(points, at[first]), pa.array(n), pa.array(1 + (text[first] < last))],
                              names=["run", "n", "texts"])


def smooth(runs: DataFrame, order: int = ORDER) -> DataFrame:
    """Modified Kneser-Ney smoothing: the chance ``p`` of each run's last character after the others.

    ``runs`` has each ``run`` of ``order`` characters once, with its count ``n``, which may be 0. Shorter runs count by
    how many different characters precede them. A run seen once, twice or more often gives up its own discount to the
    shorter model.
    """
    runs = stored(runs)
    seen = runs.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)), F.count("*")).first()
    ratio = seen[0] / max(seen[0] + 2 * seen[1], 1)
    one, two, more = (min(max(k - (k + 1) * ratio * seen[k] / max(seen[k - 1], 1), 0.1 * k), 0.9 * k) for k in (1, 2, 3))
    less = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    runs = runs.withColumn("less", less).withColumn("context", F.substring("run", 1, order - 1))
    contexts = runs.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("left"))
    if order == 1:
        shorter = runs.withColumn("below", F.lit(1 / max(seen[4], 1)))
    else:
        ends = runs.groupBy(F.substring("run", 2, order - 1).alias("run")).agg(F.count_if(F.col("n") > 0).alias("n"))
        below = smooth(ends, order - 1).select(F.col("run").alias("end"), F.col("p").alias("below"))
        shorter = runs.join(below, F.substring("run", 2, order - 1) == F.col("end"))
    return shorter.join(contexts, "context").select("run", "n", F.when(
        F.col("total") > 0, (F.col("n") - F.col("less") + F.col("left") * F.col("below")) / F.col("total"))
        .otherwise(F.col("below")).alias("p"))


def different_texts(docs: DataFrame) -> DataFrame:
    """Each text of a table once.

    Only texts that occur again are shuffled, as long as the list of their hashes is small enough for Spark to broadcast.
    """
    rows = docs.select(F.col("text").cast("string").alias("text")).withColumn("same", F.xxhash64("text"))
    again = written(rows.groupBy("same").count().where("count > 1").select("same"))
    return rows.join(again, "same", "left_anti").select("text").union(
        rows.join(again, "same", "left_semi").groupBy("same").agg(F.first("text").alias("text")).select("text"))


def train(docs: DataFrame) -> DataFrame:
    """Count the runs of all different texts and smooth them: ``run``, ``n`` and ``p``.

    A run that only one text has counts as not seen, so that no text vouches for itself.
    """
    counts = (different_texts(docs).mapInArrow(_count, "run string, n long, texts long")
              .groupBy("run").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    return stored(smooth(counts.select("run", F.when(F.col("texts") > 1, F.col("n")).otherwise(0).alias("n"))))


def common_runs(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order and log chances of the most frequent runs, at most ``most``."""
    level = F.floor(4 * F.log2(F.col("n") + 1))
    least, total = 0, 0
    for at, runs in sorted(map(tuple, model.groupBy(level).count().collect()), reverse=True):
        total += runs
        if total > most:
            least = at + 1
            break
    rows = model.where(level >= least).select("run", F.log("p").cast("float").alias("log")).toArrow()
    points = np.frombuffer("".join(rows["run"].to_pylist()).encode("utf-32-le"), np.uint32)
    keys = _hashes(points)[::ORDER]
    order = np.argsort(keys)
    return keys[order], rows["log"].to_numpy()[order]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _within(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes that differ between texts too."""
    return mix(codes + text.astype(U64) * U64(0x9E3779B97F4A7C15))


def _read(column: pa.Array, keys: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of runs and summed log chances of each text, and its runs that are not among ``keys``."""
    points, at, text = _runs(column)
    codes, first, which = np.unique(_hashes(points)[at], return_index=True, return_inverse=True)
    place = np.searchsorted(keys, codes)
    known = np.zeros(len(codes), bool)
    known[place < len(keys)] = keys[place[place < len(keys)]] == codes[place < len(keys)]
    values = np.zeros(len(codes))
    values[known] = logs[place[known]]
    rare = np.flatnonzero(~known[which])
    runs = _spelled(points, at[first[~known]]).take(pa.array((np.cumsum(~known) - 1)[which[rare]]))
    offsets = np.searchsorted(text[rare], np.arange(len(column) + 1)).astype(np.int32)
    return (np.bincount(text, minlength=len(column)), np.bincount(text, values[which], len(column)).astype(float),
            pa.ListArray.from_arrays(pa.array(offsets), runs))


def _measure(keys: np.ndarray, logs: np.ndarray) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.column("text")
            words, lines = split(column), split(column, LINES)
            data, bounds = words.data, words.bounds
            chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            # Lines with a word, less the different ones among them.
            text = lines.text_of()
            full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
            text = text[full]
            _, first = np.unique(_within(text, lines.code[full]), return_index=True)
            doubled = np.bincount(text, minlength=part.num_rows) - np.bincount(text[first], minlength=part.num_rows)
            at, codes = words.windows(3)
            _, same, n = np.unique(_within(words.text_of()[at], codes), return_inverse=True, return_counts=True)
            again = np.zeros(len(words.code) + 2, bool)
            for k in range(3):
                again[at[n[same] > 1] + k] = True
            count, total, rare = _read(column, keys, logs)
            yield pa.record_batch([
                part.column("doc_id"), part.column("lang"), part.column("same"), *(pa.array(x.astype(np.int64)) for x in (
                    words.counts, _per_text(chars[words.end] - chars[words.start], words.first),
                    _per_text(_SYMBOLS[data], bounds), doubled,
                    _per_text(again[: len(words.code)], words.first))),
                pa.array(count), pa.array(total), rare], names=[
                "doc_id", "lang", "same", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "n_runs", "log_chance", "rare"])

    return run


def score_fluency(docs: DataFrame) -> DataFrame:
    """Judge every document by the counting rules and the perplexity band of its language.

    Returns per document ``doc_id``, ``lang``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in three-word windows that the text has twice or more), ``base_failed`` (under
    :data:`MIN_WORDS` words, or over :data:`MAX_REPEATED` % repeated), ``log_perplexity``, the ``lower`` and
    ``upper`` end of the band, and ``kept``.

    Bands come from the different texts of a language that pass the rules, and reach :data:`FENCE` times their
    interquartile range, or :data:`LEAST_RANGE` if that is more, beyond the quartiles. A null language is one of
    its own. A null text counts as empty, fails the rules and has no perplexity.
    """
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
                       ).withColumn("same", F.xxhash64("text"))
    model = train(rows)
    measured = stored(rows.mapInArrow(_measure(*common_runs(model, COMMON)), (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, same long, n_words long, word_chars long, "
        "n_symbols long, n_dup_lines long, n_repeat_words long, n_runs long, log_chance double, rare array<string>"))
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words")))
    rare = (measured.where(F.size("rare") > 0).groupBy("same").agg(F.first("rare").alias("rare"))
            .select("same", F.explode("rare").alias("run")).join(model, "run")
            .groupBy("same").agg(F.sum(F.log("p")).alias("rest")))
    chance = F.col("log_chance") + F.coalesce("rest", F.lit(0.0))
    measured = measured.drop("rare").join(rare, "same", "left").withColumn(
        "log_perplexity", F.when(F.col("n_runs") > 0, -chance / F.col("n_runs"))).drop("n_runs", "log_chance", "rest")
    texts = measured.where("not base_failed").groupBy("lang", "same").agg(F.min("log_perplexity").alias("log_perplexity"))
    reach = FENCE * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_RANGE))
    bands = (texts.groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
             .select(F.col("lang").alias("of"), (F.col("q")[0] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper")))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of", "same")
            .withColumn("kept", ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lower"), F.col("upper"))))
