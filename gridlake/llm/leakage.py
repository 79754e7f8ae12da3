"""Find benchmark passages inside training documents.

A window is a run of ``window`` words of a benchmark item; an item of fewer words
is one window. Documents are searched for all windows at once with Wu-Manber's
method on words: a table over pairs of words tells how far the search can jump,
pairs that end a window lead to the windows to test, and those are compared
word for word. Documents are cut into lanes that advance together, so the search
runs in numpy over thousands of positions at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import stored, text_volume
from gridlake.llm.words import LETTERS, U64, Words, lean, lists, mix, slices, split

#: Bytes of benchmark text whose windows one pass over the documents looks for.
PASS_BYTES = 16 << 20
_TABLE_BITS = 18
_LANE = 256


def _word_list(words: Words, first: int, last: int) -> bytes:
    """Words in a comparable form: lower case, joined by one space."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[first:last], words.end[first:last],
                                                               strict=True)).lower()


class _Patterns:
    """Windows of one length, with their jump table and buckets by last words."""

    def __init__(self, size: int) -> None:
        self.size, self.block = size, min(2, size)
        self.items: dict[bytes, set[int]] = defaultdict(set)
        self.codes: dict[bytes, np.ndarray] = {}

    def add(self, words: Words, at: int, item: int) -> None:
        key = _word_list(words, at, at + self.size)
        self.items[key].add(item)
        self.codes[key] = words.code[at: at + self.size]

    def close(self) -> _Patterns:
        self.keys = list(self.items)
        codes = np.array([self.codes[k] for k in self.keys])
        self.jump = np.full(1 << _TABLE_BITS, self.size - self.block + 1, np.int32)
        for end in range(self.block - 1, self.size):
            blocks = self._blocks(codes[:, end - self.block + 1], codes[:, end])
            np.minimum.at(self.jump, blocks >> U64(64 - _TABLE_BITS), self.size - 1 - end)
        self.suffix = np.unique(self._blocks(codes[:, -self.block], codes[:, -1]))
        del self.codes
        return self

    def _blocks(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(before * U64(0x9E3779B97F4A7C15) + last) if self.block == 2 else mix(last)

    def occurrences(self, words: Words) -> Iterator[tuple[int, set[int]]]:
        """First word and items of every window found in the texts."""
        ends = np.arange(len(words.code))
        room = ends - np.repeat(words.first[:-1], words.counts) >= self.size - 1
        place = np.flatnonzero(room)
        if not len(place):
            return
        # Lanes are runs of neighbouring end positions within one text.
        new = np.flatnonzero(np.r_[True, np.diff(place) > 1])
        lengths = np.diff(np.r_[new, len(place)])
        per = -(-lengths // _LANE)
        at = np.repeat(place[new], per) + _LANE * (np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per))
        stop = np.minimum(at + _LANE, np.repeat(place[new] + lengths, per))
        found = []
        while len(at):
            blocks = self._blocks(words.code[at - self.block + 1], words.code[at])
            jump = self.jump[blocks >> U64(64 - _TABLE_BITS)]
            test = np.flatnonzero(jump == 0)
            if len(test):
                near = np.minimum(np.searchsorted(self.suffix, blocks[test]), len(self.suffix) - 1)
                found.append(at[test[self.suffix[near] == blocks[test]]])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        for end in np.concatenate(found).tolist() if found else ():
            first = end - self.size + 1
            if (items := self.items.get(_word_list(words, first, end + 1))) is not None:
                yield first, items


def _patterns(items: list[tuple[str | None, str]], window: int) -> list[_Patterns]:
    """Windows of all items, by length."""
    by_size: dict[int, _Patterns] = {}
    words = split(pa.array([text for _, text in items], pa.string()), LETTERS, fold=True)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if size := min(window, b - a):
            for at in range(a, b - size + 1):
                by_size.setdefault(size, _Patterns(size)).add(words, at, i)
    return [p.close() for p in by_size.values()]


def _search(patterns: list[_Patterns], names: list[str | None], into: str) -> Callable:
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split(part.column("text"), LETTERS, fold=True)
            edge = np.zeros(len(words.code) + 1, np.int32)
            per_text: dict[int, set[int]] = defaultdict(set)
            for p in patterns:
                for first, items in p.occurrences(words):
                    edge[first] += 1
                    edge[first + p.size] -= 1
                    per_text[int(np.searchsorted(words.first, first, "right")) - 1] |= items
            hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            text = np.searchsorted(words.first, hit, "right") - 1
            counts = np.bincount(text, minlength=part.num_rows)
            mine = lists((hit - words.first[text]).astype(np.int32), counts, pa.int32())
            items = pa.array([sorted({names[i] for i in per_text.get(t, ())} - {None}) for t in range(part.num_rows)],
                             pa.list_(pa.string()))
            before = part.column(into)
            now = pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), _joined(before.field("hits"), mine),
                                              _joined(before.field("items"), items)], ["n_words", "hits", "items"])
            yield part.set_column(part.schema.get_field_index(into), into, now)

    return run


def _joined(before: pa.ListArray, now: pa.ListArray) -> pa.ListArray:
    """Row by row, both lists without repeats."""
    if not len(before.flatten()):
        return now
    return pa.array([sorted({*a, *b}) for a, b in zip(before.to_pylist(), now.to_pylist(), strict=True)], now.type)


def _look_for(items: DataFrame, rows: DataFrame, window: int, into: str) -> DataFrame:
    """One pass over the documents, for one part of the benchmark."""
    mine = items.collect()
    search = _search(_patterns([(r["item"], r["text"]) for r in mine], window), [r["item"] for r in mine], into)
    return rows.mapInArrow(search, rows.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "leaks") -> DataFrame:
    """Find benchmark windows inside each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Adds the
    column ``into`` (replacing one of that name) with ``n_words``, ``hits`` (numbers of the words inside any
    occurrence of a window) and ``items`` (ids of the items concerned, as text, each once, in order). Null texts
    and items have no words and no hits; null item ids are left out of ``items``.

    Each pass over the documents holds the windows of a bounded part of the benchmark,
    :data:`PASS_BYTES` of its text. A larger benchmark takes more passes, and each one's result is stored
    before the next part is read, so no process ever holds two parts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")
                             ).where("text is not null").distinct()
    passes = max(1, -(-text_volume(items) // PASS_BYTES))
    kind = "struct<n_words:bigint,hits:array<int>,items:array<string>>"
    rows = docs.withColumn(into, F.from_json(F.lit('{"n_words":0,"hits":[],"items":[]}'), kind))
    for i in range(passes):
        if i:
            rows = stored(rows)
        rows = _look_for(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i), rows, window, into)
    return rows
