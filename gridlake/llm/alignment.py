"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so the places where a token of each ends cut a text
into groups that mean the same. Everything after the tokenizers is Arrow: token lists are
flattened with their text's number, running sums of token sizes that restart at every text
give byte ends, and a hash join on (text, end) finds the common ones.

How often two ids are linked is counted for the whole corpus: every task counts its own
links, and Spark adds up the counts. Of two linked tokens one is a suffix of the other, so
different pairs are at most as many as both vocabularies have bytes; that table fits in a task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import written
from gridlake.llm.words import lean, slices

_ROWS = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
_B_IDS = 2**31  #: a pair of ids is the number ``a * _B_IDS + b``
#: How byte-level BPE cuts a text into words, in either library.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_GAP = re.compile(r"\s{1000}")
_PART = 2000  #: documents whose links are joined to the counts at once


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE tokenizer (A) and of a SentencePiece model (B), as bytes."""

    byte_level: bytes
    pieces: bytes


def load_tokenizers(byte_level_json: str, piece_model: str) -> Tokenizers:
    """Read both files here, so tasks need no folder of their own."""
    return Tokenizers(Path(byte_level_json).read_bytes(), Path(piece_model).read_bytes())


def _byte_level_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves, and the others in order from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _byte_level_encoder(file: str) -> tuple[Callable, list[bytes]]:
    """An encoder for lists of texts from a byte-level BPE file, and the bytes of each id.

    Where ids follow the order of merges, tiktoken gives the same ids several times faster. It can't
    take long runs of white space, so texts with one keep the file's own library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(file)
    own.encode_special_tokens = True
    alphabet, model = _byte_level_alphabet(), json.loads(file)["model"]
    spelled = [bytes(alphabet.get(c, 0x3F) for c in own.id_to_token(i) or "") for i in range(own.get_vocab_size())]
    merged = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ordered = all(model["vocab"]["".join(m)] == i for i, m in enumerate(merged, 256))
    fast = tiktoken.Encoding("byte_level", pat_str=_BYTE_LEVEL_WORDS, special_tokens={},
                             mergeable_ranks={spelled[i]: i for i in range(256 + len(merged))}) if ordered else None

    def run(texts: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(t) if fast and not _LONG_GAP.search(t) else own.encode(t, add_special_tokens=False).ids
                for t in texts]

    return run, spelled


@lru_cache(maxsize=1)
def _tools(files: Tokenizers) -> tuple[Callable, Callable, pa.Array, pa.Array]:
    """Both encoders for lists of texts, and the bytes of each of their ids. Workers keep them between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from sentencepiece import SentencePieceProcessor

    encode_a, spelled_a = _byte_level_encoder(files.byte_level.decode())
    b = SentencePieceProcessor(model_proto=files.pieces)
    spelled_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i)
                 else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.vocab_size())]
    return (lambda texts: encode_a([" " + t for t in texts]),
            lambda texts: b.encode(texts, num_threads=1), pa.array(spelled_a, pa.binary()), pa.array(spelled_b, pa.binary()))


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _spelled(tokens: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, pc.take(spelled, tokens.values)), b"")


def _ends(tokens: pa.ListArray, spelled: pa.Array, name: str) -> pa.Table:
    """One row per token: its text, the byte of the text where it ends, and the token's place as ``name``."""
    flat, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens).cast(pa.int64())
    total = pc.cumulative_sum(pc.take(pc.binary_length(spelled), flat).cast(pa.int64()))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), tokens.offsets[:-1])
    return pa.table({"text": text, "end": pc.subtract(total, pc.take(before, text)),
                     name: pa.array(np.arange(len(flat)), pa.int64())})


def _joined_ids(tokens: pa.ListArray, last: np.ndarray) -> pa.Array:
    """The ids of each group, comma-joined; ``last`` is the place of each group's last token."""
    groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last + 1]), pa.int32()), tokens.values.cast(pa.string()))
    return pc.binary_join(groups, ",")


def _align(texts: list[str], files: Tokenizers) -> dict[str, np.ndarray | list]:
    """Columns for non-empty texts; a text that a tokenizer can't spell exactly has no tokens."""
    encode_a, encode_b, spelled_a, spelled_b = _tools(files)
    ids = pa.list_(pa.int32())
    a, b = pa.array(encode_a(texts), ids), pa.array(encode_b(texts), ids)
    want = pa.array([b" " + t.encode() for t in texts], pa.binary())
    exact = pc.and_(pc.equal(_spelled(a, spelled_a), want), pc.equal(_spelled(b, spelled_b), want))
    if not pc.all(exact).as_py():
        none = pa.scalar([], ids)
        a, b = (pa.array([x if ok else none for x, ok in zip(t, exact.to_pylist(), strict=True)], ids) for t in (a, b))
    links = _ends(a, spelled_a, "a").join(_ends(b, spelled_b, "b"), ["text", "end"], join_type="inner",
                                          use_threads=False).sort_by("a")
    last_a, last_b = links["a"].to_numpy(), links["b"].to_numpy()
    per_text = np.bincount(links["text"].to_numpy(), minlength=len(texts))
    both = pc.binary_join_element_wise(_joined_ids(a, last_a), _joined_ids(b, last_b), "|")
    groups = pc.binary_join(pa.ListArray.from_arrays(_offsets(per_text), both), ";").to_pylist()
    pairs = a.values.to_numpy()[last_a].astype(np.int64) * _B_IDS + b.values.to_numpy()[last_b]
    return {"n_a": a.value_lengths().to_numpy(), "n_b": b.value_lengths().to_numpy(), "n_groups": per_text,
            "groups": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], "pairs": pairs}


def _documents(files: Tokenizers) -> Callable:
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            full = np.array([i for i, t in enumerate(texts) if t], np.int64)
            found = _align([texts[i] for i in full], files) if len(full) else None
            numbers = np.zeros((3, len(texts)), np.int64)
            groups = np.full(len(texts), "", object)
            if found:
                numbers[:, full] = found["n_a"], found["n_b"], found["n_groups"]
                groups[full] = found["groups"]
            links = pa.ListArray.from_arrays(_offsets(numbers[2]), pa.array(found["pairs"] if found else [], pa.int64()))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, numbers), pa.array(groups, pa.string()), links],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return run


@lean
def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch, counted per pair of ids."""
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch.column("links"))})
        yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n"}).select(["pair", "n"]).to_batches()


def _sum_counts(counts: pa.Table) -> Callable:
    """Add to each document how many of its links are their B id's most frequent, and the sum of all its links' counts."""
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _PART) for at in range(0, batch.num_rows, _PART)):
                links = part.column("links")
                rows = pa.table({"text": pc.list_parent_indices(links), "pair": pc.list_flatten(links)})
                sums = rows.join(counts, "pair", join_type="inner", use_threads=False).group_by(
                    "text", use_threads=False).aggregate([("best", "sum"), ("n", "sum")])
                out = np.zeros((2, part.num_rows), np.int64)
                out[:, sums["text"].to_numpy()] = sums["best_sum"].to_numpy(), sums["n_sum"].to_numpy()
                yield pa.record_batch([*(part.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")), *map(pa.array, out),
                                       part.column("groups")],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups_sha256"])

    return run


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a_id``, ``b_id``, ``n``, and whether no other pair with that B id has more (``best``)."""
    counts = links.select("links").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.select(F.expr(f"pair div {_B_IDS}").cast("int").alias("a_id"), (F.col("pair") % _B_IDS).cast("int").alias("b_id"), "n")
    most = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    return counts.join(most, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """Align both tokenizers' tokens in every text.

    Each text is encoded with one space before it and without special tokens; their strings
    are plain text. A link is a pair of tokens, one of each tokenizer, that end at the same byte.

    Returns per row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups between
    common ends ``n_groups``, of links whose pair is its B id's most frequent in the corpus ``n_best``
    (ties included), the sum ``count_sum`` of its links' corpus-wide counts, and ``groups_sha256``, the hash
    of the groups' ids (``a1,a2|b1;a3|b2,b3``). A text that is null or empty, or that the
    tokens don't spell exactly, has no tokens: zeros and an empty hash. Repeated rows and rows with a null id are
    aligned and counted like any other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = written(rows.mapInArrow(_documents(files), _ROWS))
    counts = link_counts(aligned).select((F.col("a_id").cast("long") * _B_IDS + F.col("b_id")).alias("pair"), "n",
                                         F.col("best").cast("long").alias("best")).toArrow()
    return aligned.mapInArrow(_sum_counts(counts.combine_chunks()),
                              "doc_id long, n_a long, n_b long, n_groups long, n_best long, count_sum long, groups_sha256 string")
