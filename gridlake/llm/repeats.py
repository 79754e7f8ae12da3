"""Remove passages that occur more than once anywhere in a corpus.

Every run of ``window`` words gets a rolling (Rabin-Karp) hash. Spark deals the
hashes into buckets by a second hash, each bucket finds those that occur twice
or more, and the places go back to their documents, where overlapping windows
merge into maximal removal intervals.

What crosses the network is packed: one row carries all hashes that one batch
of documents has for one bucket, about nine bytes a word, and the answers return to that batch. A window that repeats
within a batch is sent once, so a passage that a third of all documents share
costs each bucket one entry a batch. The number of buckets follows the volume of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import NO_ID, extended, id_and_text, text_volume, unused
from gridlake.llm.words import U64, lean, slices, split

#: Bytes of text whose windows one bucket compares, and words whose windows are sent together.
BUCKET_BYTES = 12 << 20
BATCH_WORDS = 500_000
_HASH_BYTES = 7  # with the bucket's own bits, over 60 bits tell windows apart

_PACKED = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("hashes", pa.binary()), ("known", pa.binary()),
                     ("ids", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
_FOUND = pa.schema([_PACKED.field(c) for c in ("batch", "ids", "counts", "starts")])
_PLACES = pa.schema([("id", pa.int64()), ("starts", pa.binary())])


def _planes(x: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, byte by byte, which compresses well."""
    return x.view(np.uint8).reshape(len(x), x.itemsize)[:, :width].T.tobytes()


def _values(data: bytes, width: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.view(kind).ravel()


def _places(ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Pack window places in order of document: ids, places of each, and steps between places."""
    begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[begins, len(ids)]).astype(np.uint32)
    steps = np.diff(starts.astype(np.uint32), prepend=np.uint32(0))
    return ids[begins].tobytes(), _planes(counts, 4), _planes(steps, 4)


def _unpacked(ids: bytes, counts: bytes, starts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return (np.repeat(np.frombuffer(ids, np.int64), _values(counts, 4, np.uint32)),
            np.cumsum(_values(starts, 4, np.uint32), dtype=np.uint32))


def _pack(window: int, buckets: int) -> Callable:
    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        ids, starts, hashes, spread = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        single = np.zeros(len(order), bool)
        single[order] = new & np.r_[new[1:], True]
        repeated = order[new & ~np.r_[new[1:], True]]  # one of each window found twice here
        alone = np.flatnonzero(single)
        alone = alone[np.argsort(spread[alone], kind="stable")]
        repeated = repeated[np.argsort(spread[repeated], kind="stable")]
        at, known = (np.searchsorted(spread[x], np.arange(buckets + 1)) for x in (alone, repeated))
        batch = int(ids[0])  # a document lies in one batch, so its id can name the batch
        for b in np.unique(spread).tolist():
            mine, told = alone[at[b]: at[b + 1]], repeated[known[b]: known[b + 1]]
            if len(mine) or len(told):
                yield pa.record_batch([[b], [batch], [_planes(hashes[mine], _HASH_BYTES)], [_planes(hashes[told], _HASH_BYTES)],
                                       *([x] for x in _places(ids[mine], starts[mine]))], schema=_PACKED)
        here = np.flatnonzero(~single)
        if len(here):  # places already known to repeat pass through any bucket
            yield pa.record_batch([[int(hashes[here[0]] % U64(buckets))], [batch], [None], [None],
                                   *([x] for x in _places(ids[here], starts[here]))], schema=_PACKED)

    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in slices(batches, "text"):
            words = split(part.column("text"))
            at, hashes = words.windows(window)
            if not len(at):
                continue
            _, other = words.windows(window, which=1)
            text = words.text_of()[at]
            parts.append((part.column("id").to_numpy()[text], (at - words.first[text]).astype(np.uint32),
                          hashes, (other % U64(buckets)).astype(np.uint32)))
            held += len(at)
            if held >= BATCH_WORDS:
                yield from flush(parts)
                parts, held = [], 0
        if parts:
            yield from flush(parts)

    return run


@lean
def _repeated(bucket: pa.Table) -> pa.Table:
    """Places of the windows whose hash occurs twice or more in a bucket."""
    rows = bucket.to_pylist()
    hashes = [_values(r["hashes"] or b"", _HASH_BYTES, U64) for r in rows]
    known = [_values(r["known"] or b"", _HASH_BYTES, U64) for r in rows]
    every = np.sort(np.concatenate([*hashes, *known, *known]))  # a known one counts twice
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    out = []
    for r, own in zip(rows, hashes, strict=True):
        ids, starts = _unpacked(r["ids"], r["counts"], r["starts"])
        if r["hashes"] is not None:
            hit = np.zeros(len(own), bool)
            if len(twice):
                hit = twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own
            ids, starts = ids[hit], starts[hit]
        if len(ids):
            out.append(pa.record_batch([[r["batch"]], *([x] for x in _places(ids, starts))], schema=_FOUND))
    return pa.Table.from_batches(out, _FOUND)


@lean
def _by_document(batch: pa.Table) -> pa.Table:
    """Put together what all buckets found in one batch of documents."""
    parts = [_unpacked(*x) for x in zip(*(batch[c].to_pylist() for c in ("ids", "counts", "starts")), strict=True)]
    ids, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(ids, kind="stable")
    ids, starts = ids[order], np.ascontiguousarray(starts[order], np.uint32)
    begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    offsets = (np.r_[begins, len(ids)] * 4).astype(np.int32)
    data = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(starts)])
    return pa.table([pa.array(ids[begins]), data], schema=_PLACES)


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows start that occur more than once: ``id`` and ``starts``.

    ``starts`` is a list of packed 32-bit word numbers. It is never longer than
    the document. Documents without such a window have no row.
    """
    buckets = max(1, -(-text_volume(docs) // BUCKET_BYTES))
    packed = docs.mapInArrow(
        _pack(window, buckets),
        "bucket int, batch long, hashes binary, known binary, ids binary, counts binary, starts binary")
    found = packed.groupBy("bucket").applyInArrow(_repeated, "batch long, ids binary, counts binary, starts binary")
    places = found.groupBy("batch").applyInArrow(_by_document, "id long, starts binary")
    return places.groupBy("id").agg(F.collect_list("starts").alias("starts"))


def _cut(window: int, starts: str, into: str) -> Callable:
    def one(text: str | None, places: list[bytes] | None) -> tuple[str | None, dict]:
        data = (text or "").encode()
        words = data.split()
        if not places or not words:
            return text, {"n_words": len(words), "n_removed": 0, "removed": []}
        begin = np.frombuffer(b"".join(places), np.uint32)
        begin = begin[begin + window <= len(words)]  # rows that share an id can differ in length
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        found = split(pa.array([text]))
        # A word goes with the white space up to the next word.
        begins = np.r_[0, found.start[1:], len(data)]
        kept = b"".join(compress((data[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)), ~gone))
        return kept.decode(), {"n_words": len(words), "n_removed": int(gone.sum()), "removed": spans}

    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(pa.struct([
        ("start", pa.int32()), ("end", pa.int32())])))])

    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, removal = zip(*map(one, part.column("text").to_pylist(), part.column(starts).to_pylist()), strict=True)
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield part.drop_columns([starts]).append_column(into, pa.array(removal, kind))

    return run


def remove_repeats(docs: DataFrame, window: int = 35, into: str = "removal") -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    Words are runs of anything but ASCII white space. A window repeats if the same
    words start anywhere else, in the same document or another. All occurrences go.

    Returns the documents with what is left of ``text``, and the column ``into`` (replacing one of that
    name) with ``n_words`` before the removal, ``n_removed`` and ``removed``, the maximal intervals of word
    numbers (end excluded). A null text stays null with 0 words; documents shorter than a window lose nothing.
    Rows that share an id, null included, lose the places found in any of them.
    """
    docs = docs.drop(into)
    places = repeated_windows(id_and_text(docs), window)
    starts = unused("starts", docs)
    same = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == places["id"]
    rows = docs.join(places, same, "left").select(*(docs[c] for c in docs.columns), places["starts"].alias(starts))
    return rows.mapInArrow(_cut(window, starts, into), extended(
        docs, into, "struct<n_words:bigint,n_removed:bigint,removed:array<struct<start:int,end:int>>>"))
