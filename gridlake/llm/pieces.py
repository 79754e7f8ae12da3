"""Encode texts into subword pieces with the best total score, and decode them.

Texts are cut before spaces, as no piece runs on into the next word. Each distinct word
is solved once: words of equal length form a matrix that advances together, hashes of
all substrings are looked up among the sorted hashes of the pieces, and maxima over
the last piece's length leave back pointers to the best split (Viterbi).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import extended
from gridlake.llm.words import U64, lean, lists, mix, slices

_SPACE, _REAL_MARK = 0x2581, 0x110000  # how pieces write a space; that character itself, when a text has it
_BASE = U64(0xD1342543DE82EF95)
_UNITS = re.compile(r" *[^ \n]+| +|\n")
#: Distinct words that a task remembers before it starts anew.
_REMEMBERED = 100_000
_FLAT = 100  # the most frequent pieces differ less than their ranks


@dataclass
class Pieces:
    """A vocabulary: hashes of its pieces in order, with ids and scores, and the bytes of every id."""

    codes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray  #: the id that stands for each byte
    unknown: float  #: score of a character without a piece
    spelled: list[bytes]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        flat = codes.ravel()
        out = np.full(len(flat), -1, np.int32)
        maybe = np.flatnonzero(self._seen[flat >> U64(44)])
        at = np.minimum(np.searchsorted(self.codes, flat[maybe]), len(self.codes) - 1)
        good = self.codes[at] == flat[maybe]
        out[maybe[good]] = at[good]
        return out.reshape(codes.shape)

    def __post_init__(self) -> None:
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.codes >> U64(44)] = True


def _code(chars: np.ndarray) -> np.ndarray:
    """Hash of each row of code points."""
    h = np.zeros(len(chars), U64)
    for k in range(chars.shape[1]):
        h = h * _BASE + chars[:, k] + U64(1)
    return mix(h)


def log_chances(scores: list[float]) -> list[float]:
    """Scores that can be added up.

    Unigram models hold log probabilities. BPE models hold the order of merges instead, as 0, -1, -2 and so on, with a
    far lower number for pieces that merge last. Pieces merged early are frequent, so their chance follows from
    the rank by Zipf's law.
    """
    ranks = np.minimum(-np.array(scores), len(scores))
    if np.mean(ranks == np.arange(len(ranks))) < 0.9:
        return scores
    chance = 1 / (ranks + _FLAT)
    return np.log(chance / chance.sum()).tolist()


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, ids, scores, spelled, byte_ids = [], [], [], [], np.zeros(256, np.int32)
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            texts.append(piece)
            ids.append(i)
            scores.append(model.get_score(i))
            spelled.append(piece.replace(chr(_SPACE), " ").encode())
    if len(set(byte_ids)) < 256:
        raise ValueError("the vocabulary has no piece for every byte")
    if any("\n" in t or chr(_SPACE) in t.lstrip(chr(_SPACE)) for t in texts):
        raise ValueError("a piece runs over the end of a word")
    scores = log_chances(scores)
    codes = np.concatenate([_code(np.array([[ord(c) for c in t]], U64)) for t in texts])
    order = np.argsort(codes)
    return Pieces(codes[order], np.array(ids, np.int32)[order], np.array(scores)[order], max(map(len, texts)),
                  byte_ids, min(scores) - 10.0, spelled)


def _solve(chars: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of words of equal length, one row of code points each: all ids, and the number for each word."""
    n, length = chars.shape
    longest = min(pieces.longest, length)
    sums = np.zeros((n, length + 1), U64)
    for e in range(length):
        sums[:, e + 1] = sums[:, e] * _BASE + chars[:, e] + U64(1)
    found = np.full((longest + 1, n, length + 1), -1, np.int32)  # by length and end of the substring
    power = U64(1)
    with np.errstate(over="ignore"):
        for k in range(1, longest + 1):
            power = power * _BASE
            found[k, :, k:] = pieces.find(mix(sums[:, k:] - sums[:, :-k] * power))
    score = np.where(found >= 0, pieces.scores[found], -np.inf)
    score[1] = np.where(found[1] >= 0, score[1], pieces.unknown)
    best, back = np.zeros((n, length + 1)), np.zeros((n, length + 1), np.int32)
    for e in range(1, length + 1):
        k = np.arange(1, min(longest, e) + 1)
        total = best[:, e - k].T + score[k, :, e]
        back[:, e] = total.argmax(axis=0) + 1
        best[:, e] = total.max(axis=0)
    at, rows, steps = np.full(n, length), np.arange(n), []
    while len(rows):
        k = back[rows, at[rows]]
        steps.append((rows, np.full(len(rows), -len(steps)), found[k, rows, at[rows]], chars[rows, at[rows] - 1]))
        at[rows] -= k
        rows = rows[at[rows] > 0]
    row, step, hit, char = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.lexsort((step, row))  # the walk was from the end
    row, hit, char = row[order], hit[order], char[order]
    bare = hit < 0  # characters without a piece
    raw = [chr(_SPACE if c == _REAL_MARK else c).encode() for c in char[bare].tolist()]
    size = np.ones(len(row), np.int64)
    size[bare] = list(map(len, raw))
    ids = np.repeat(pieces.ids[hit], size)
    ids[np.repeat(bare, size)] = pieces.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return ids, np.bincount(row, size, n).astype(np.int64)


def _taken(flat: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``flat`` end to end."""
    return flat[np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)]


def best_pieces(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words end to end, and each word's number; a space counts as the start of the next word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places, parts = [np.zeros(0, np.int64)], [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
    for length in np.unique(lengths).tolist():
        mine = np.flatnonzero(lengths == length)
        step = max(1, 1_000_000 // (length * min(length, pieces.longest)))
        for part in (mine[i: i + step] for i in range(0, len(mine), step)):
            chars = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32)
            chars = np.where(chars == _SPACE, _REAL_MARK, np.where(chars == 0x20, _SPACE, chars))
            places.append(part)
            parts.append(_solve(chars.reshape(len(part), length).astype(U64), pieces))
    flat, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(np.concatenate(places))
    return _taken(flat, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]


def _encode(pieces: Pieces, text: str, out: str) -> Callable:
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, int] = {}
        solved, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for part in slices(batches, text):
            units = [_UNITS.findall(" " + t) if t else [] for t in part.column(text).to_pylist()]
            if len(number) > _REMEMBERED:
                number, solved, sizes = {}, solved[:0], sizes[:0]
            new = list({u for us in units for u in us if u not in number})
            number.update(zip(new, range(len(sizes), len(sizes) + len(new)), strict=True))
            more = best_pieces(new, pieces)
            solved, sizes = np.concatenate([solved, more[0]]), np.concatenate([sizes, more[1]])
            counts = np.array([len(u) for u in units])
            at = np.fromiter((number[u] for us in units for u in us), np.int64, counts.sum())
            ids = _taken(solved, (np.cumsum(sizes) - sizes)[at], sizes[at])
            ends = np.concatenate([[0], np.cumsum(sizes[at])])[np.concatenate([[0], np.cumsum(counts)])]
            column = lists(ids, np.diff(ends), pa.int32())
            mask = part.column(text).is_null()
            yield part.append_column(out, pa.ListArray.from_arrays(column.offsets, column.values, mask=mask)
                                     if part.column(text).null_count else column)

    return run


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", out: str = "pieces") -> DataFrame:
    """Add the column ``out``: the ids of the pieces whose scores add up to the most.

    A text starts with one extra space, as the vocabulary expects. Characters without a
    piece become their UTF-8 bytes. Null stays null, and an empty text has no pieces.
    """
    return docs.mapInArrow(_encode(pieces, text, out), extended(docs, out, "array<int>"))


def _decode(pieces: Pieces, column: str, out: str) -> Callable:
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, sizes = np.frombuffer(b"".join(pieces.spelled), np.uint8), np.array([*map(len, pieces.spelled), 0])
        begin = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(column)
                flat = ids.flatten().fill_null(-1).to_numpy()
                flat = np.where((flat >= 0) & (flat < len(sizes)), flat, len(sizes) - 1)
                data = _taken(spelled, begin[flat], sizes[flat])
                ends = np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])]
                raw = data.tobytes()
                texts = [None if none else raw[a:b].removeprefix(b" ").decode("utf-8", "replace")
                         for a, b, none in zip(ends[:-1], ends[1:], ids.is_null().to_pylist(), strict=True)]
                yield part.append_column(out, pa.array(texts, pa.string()))

    return run


def decode(encoded: DataFrame, pieces: Pieces, column: str = "pieces", out: str = "decoded") -> DataFrame:
    """Add the column ``out``: the text that a list of piece ids spells.

    The exact inverse of :func:`encode`. Null stays null. Ids outside the vocabulary, null
    and control ids spell nothing; bytes that are no UTF-8 become replacement characters.
    """
    return encoded.mapInArrow(_decode(pieces, column, out), extended(encoded, out, "string"))


def round_trip(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode and decode texts: ``doc_id``, ``pieces``, ``n_pieces``, and whether the text came back ``exact``.

    For a null text, ``pieces`` is null, ``n_pieces`` is 0 and ``exact`` is true.
    """
    rows = decode(encode(docs.select("doc_id", F.col("text").cast("string").alias("text")), pieces), pieces)
    return rows.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
                       F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
