"""Group documents whose 64-bit similarity fingerprints differ in few bits.

A bit of a fingerprint tells whether most of the text's shingle hashes have it set, so
similar texts differ in few bits. Pairs within four bits are found through shared keys:

1. Cut the 64 bits into thirds. Of four differing bits at least two fall into one third, so
   some two thirds differ in two bits at most. Cut those two thirds into three parts: at least
   one part is equal, and the rest still differs in two bits at most.
2. The binary Golay code has one codeword within three bits of every 23-bit word. Two words
   that differ in two bits have a word between them, one bit from each. So decoding a word
   and all its neighbours at one bit gives up to six codewords, of which both words share one.
3. A key is an equal part and such a codeword. Fingerprints with a common key are compared.

Keys that very many fingerprints share are cut into blocks, and each pair of blocks is a group of
its own. Within a group, a walk from fingerprint to fingerprint links what lies within reach once, so
near copies give as many links as there are of them, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import stored
from gridlake.llm.graphs import components
from gridlake.llm.words import U64, lean, slices

#: Most differing bits of linked fingerprints; the keys are made for this number.
DISTANCE = 4
#: Fingerprints of one key that are compared in one go.
BLOCK = 20_000
#: From this size on, a group is walked through instead of comparing all its pairs at once.
_WALKED = 16
_SEED = 42
_GENERATOR = 0b1100_0111_0101  #: generator polynomial of the (23, 12) Golay code


def fingerprint(text: str | None, size: int = 4) -> int:
    """Majority bits over the XXH64 hashes of a text's shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - size + 1)
    begins = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], _SEED) for a, b in zip(begins, ends, strict=True)), U64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        part = hashes[at: at + 100_000].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _prints(size: int) -> Callable:
    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = np.array([fingerprint(t, size) for t in part.column("text").to_pylist()], U64)
            yield pa.record_batch([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return run


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of every 12-bit message, and the flipped bits that each syndrome stands for."""
    checks = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        checks = np.where(checks >> bit & 1, checks ^ (_GENERATOR << (bit - 11)), checks)
    flips = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    errors = np.zeros(1 << 11, np.int64)
    errors[(flips & 0x7FF) ^ checks[flips >> 11]] = flips
    return checks, errors


_CHECKS, _ERRORS = _golay_tables()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Number of the Golay codeword within three bits of each 23-bit word."""
    return (words ^ _ERRORS[(words & 0x7FF) ^ _CHECKS[words >> 11]]) >> 11


def _views() -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of bit positions: those that must be equal, and at most 23 that may differ in two."""
    thirds = np.array_split(np.arange(64), 3)
    out = []
    for kept in combinations(thirds, 2):
        parts = np.array_split(np.concatenate(kept), 3)
        out += [(parts[k], np.concatenate(parts[:k] + parts[k + 1:])[:23]) for k in range(3)]
    return out


def _gathered(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    out = np.zeros(len(prints), np.int64)
    for to, bit in enumerate(bits.tolist()):
        out |= (prints >> U64(bit) & U64(1)).astype(np.int64) << to
    return out


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, and the place of the fingerprint that each belongs to."""
    keys, places = [], []
    for view, (equal, near) in enumerate(_views()):
        word, fixed = _gathered(prints, near), _gathered(prints, equal)
        codes = np.stack([nearest_codeword(word ^ flip) for flip in [0, *(1 << b for b in range(len(near)))]])
        codes.sort(axis=0)
        new = np.ones(codes.shape, bool)
        new[1:] = codes[1:] != codes[:-1]
        _, place = np.nonzero(new)
        keys.append((view << len(equal) | fixed[place]) << 12 | codes[new])
        places.append(place)
    return np.concatenate(keys), np.concatenate(places)


@lean
def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy().view(U64)
        for at in range(0, len(prints), 5000):
            keys, place = keys_of(prints[at: at + 5000])
            yield pa.record_batch([pa.array(keys), pa.array(prints[at + place].view(np.int64))], names=["key", "print"])


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DISTANCE


def _walk(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever close pairs connect: each fingerprint is reached once."""
    left, queue, out = prints, [], []
    while len(left):
        if not queue:
            queue, left = [left[:1]], left[1:]
        reached = queue.pop()
        for at, now in enumerate(reached):
            near = _close(left, now)
            if near.any():
                found, left = left[near], left[~near]
                out.append((np.full(len(found), now), found))
                queue += [reached[at + 1:], found]
                break
    return out


def links_within(groups: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of the same group; the rows of a group lie together."""
    begin = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    size = np.diff(np.append(begin, len(groups)))
    out = [link for b, n in zip(begin[size >= _WALKED].tolist(), size[size >= _WALKED].tolist(), strict=True)
           for link in _walk(prints[b: b + n])]
    at, ends, step = np.flatnonzero(np.repeat(size < _WALKED, size)), np.repeat(begin + size, size), 1
    while len(at := at[at + step < ends[at]]):
        near = at[_close(prints[at], prints[at + step])]
        out.append((prints[near], prints[near + step]))
        step += 1
    return tuple(np.concatenate([np.zeros(0, U64), *side]) for side in (zip(*out, strict=True) if out else ((), ())))


@lean
def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read groups one after another; the last of a batch waits for the next batch."""
    kept = np.zeros((4, 0), np.int64)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        new = np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)
        a, b = links_within(np.concatenate([[0], np.cumsum(new)]), rows[3].view(U64))
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        changes = np.flatnonzero(np.any(kept[:3, 1:] != kept[:3, :-1], axis=0))
        if len(changes):
            yield found(np.ascontiguousarray(kept[:, : changes[-1] + 1]))
            kept = np.ascontiguousarray(kept[:, changes[-1] + 1:])
    if kept.shape[1]:
        yield found(kept)


def _in_blocks(keys: DataFrame, block: int) -> DataFrame:
    """Deal the fingerprints of very common keys into blocks, and each to every pair with its own block."""
    common = keys.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("long").alias("blocks"))
    mine = F.pmod(F.xxhash64("print"), "blocks")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    dealt = keys.join(common, "key", "left").select("key", "print", F.explode(
        F.when(F.col("blocks").isNull(), alone).otherwise(pairs)).alias("pair"))
    return dealt.select("key", "pair.i", "pair.j", "print")


def similar_fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most :data:`DISTANCE` bits, directly or through others.

    Words are runs of anything but ASCII white space, A-Z in lower case; shingles are ``size``
    words joined by spaces, or the whole text if it is shorter. Returns per row ``doc_id``, the
    ``fingerprint`` as 16 hex digits and ``component_id``, the smallest id that can be reached.

    Texts without words, null included, have fingerprint 0 and are linked like any other. Repeated rows
    have the same fingerprint. Null ids don't count as smallest; a group with nothing else has a null
    ``component_id``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(rows.mapInArrow(_prints(size), "doc_id long, print long"))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    keys = nodes.select("print").mapInArrow(_keys, "key long, print long")
    close = _in_blocks(keys, BLOCK).repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(
        _links, "a long, b long")
    groups = components(close)
    marked = nodes.join(groups, nodes["print"] == groups["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    least = marked.groupBy("group").agg(F.min("least").alias("component_id"))
    return (prints.join(marked.join(least, "group").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
