"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer. Word borders come from a table over byte
values, and word and window hashes from prefix sums of a polynomial modulo
2**64, so no Python code runs per word. Equal words have equal hashes in every
process; two different words or windows share one with a chance near 2**-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256).astype(U64) * U64(2) + U64(1)

_bytes = np.arange(256)
#: Word bytes where words are runs of anything but ASCII white space.
SPACED = ~np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Word bytes where words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS = ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A)) \
    | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)
#: Bytes within a line.
LINES = _bytes != 0x0A
_AS_IS = _bytes.astype(np.uint8)
#: Bytes with A-Z in lower case.
LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def grown(base: int) -> np.ndarray:
                steps = np.full(n, base, U64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            self.up, self.down = grown(self.base), grown(self.inverse)
        return self.up[:n], self.down[:n]


_byte_powers = _Powers(_BASE)
_window_powers = (_Powers(0xD1342543DE82EF95), _Powers(0xAF251AF3B0F025B5))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


@dataclass
class Words:
    """Words of a batch: byte range and hash of each, and where each text begins."""

    data: np.ndarray  #: the texts' bytes
    bounds: np.ndarray  #: byte offset of each text's start, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: number of each text's first word, and of all words
    code: np.ndarray  #: hash of each word
    sums: np.ndarray  #: prefix sums that :meth:`span_codes` reads

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span_codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges."""
        _, down = _byte_powers(len(self.data) + 1)
        return mix((self.sums[end] - self.sums[start]) * down[start])

    def windows(self, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and rolling hash of each run of ``size`` words within a text."""
        n = len(self.code)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        up, down = _window_powers[which](n + 1)
        sums = np.zeros(n + 1, U64)
        np.cumsum(self.code * up[:n], out=sums[1:])
        at = np.flatnonzero(np.repeat(self.first[1:], self.counts)[: n - size + 1]
                            >= np.arange(size, n + 1))
        return at, mix((sums[at + size] - sums[at]) * down[at])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, null as empty, and each text's offset."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def split(column: pa.Array, inside: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Find the words of each text: runs of bytes for which ``inside`` is true.

    With ``fold``, A-Z count as lower case in hashes.
    """
    data, bounds = text_bytes(column)
    n = len(data)
    is_word = np.zeros(n + 2, bool)
    is_word[1:-1] = inside[data]
    begins, ends = is_word[1:] & ~is_word[:-1], is_word[:-1] & ~is_word[1:]
    begins[bounds] |= is_word[1:][bounds]  # texts lie end to end, and words end with their text
    ends[bounds] |= is_word[:-1][bounds]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, _ = _byte_powers(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(_BYTE_CODES[(LOWER if fold else _AS_IS)][data] * up[:n], out=sums[1:])
    words = Words(data, bounds, start, end, np.searchsorted(start, bounds), np.zeros(0, U64), sums)
    words.code = words.span_codes(start, end)
    return words


def _give_back() -> None:
    """Return freed memory to the system, which allocators keep otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(task: Callable) -> Callable:
    """The same function over batches or a table, keeping no freed memory when it ends.

    Python workers outlive their tasks, and several can wait beside those at work.
    """
    if isgeneratorfunction(task):
        @wraps(task)
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            try:
                yield from task(batches)
            finally:
                _give_back()
    else:
        @wraps(task)
        def run(table: pa.Table) -> pa.Table:
            try:
                return task(table)
            finally:
                _give_back()
    return run


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its concatenated values and each row's count."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
