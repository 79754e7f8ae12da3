"""Find toxic spans with a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words whose spelling occurs in
toxic documents but practically never in others give the token labels that the model
learns from. Each sentence is a chain of two states, clean and toxic; what a word
contributes depends on its hash and on those of its beginning and end, so unseen forms
of a known stem count too. Chains advance together in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake.llm.frames import extended, labelled_sample
from gridlake.llm.words import LETTERS, U64, Words, lean, slices, split

#: Clean and toxic training documents at most.
SAMPLE = 3000, 1000
#: A word counts as toxic above this marginal probability.
THRESHOLD = 0.5
_SLOTS = 18
_CHAIN = 128
_EPOCHS = 25
_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_PENALTY = 1e-4
_CLEAN = -10.0  # weight of every feature when nothing is known to be toxic
_SUPPORT = 3, 0.005  # toxic documents that a form or stem must explain: number and share


@dataclass
class Tagger:
    """Weights of hashed word features for the toxic state, and of steps between states."""

    weights: np.ndarray
    steps: np.ndarray  #: steps[a, b]: from state a to state b

    def odds(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=0)


def _codes(words: Words) -> np.ndarray:
    """Hashes of each word, of its first four and five bytes and of its last four."""
    first = [words.span_codes(words.start, np.minimum(words.start + k, words.end)) for k in (4, 5)]
    return np.stack([words.code, *first, words.span_codes(np.maximum(words.end - 4, words.start), words.end)])


def _features(codes: np.ndarray) -> np.ndarray:
    """The weight slot of each hash; every kind of hash has its own."""
    kind = np.arange(len(codes), dtype=U64)[:, None] * U64(2) + U64(1)
    return (codes * kind >> U64(64 - _SLOTS)).astype(np.int32)


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each sentence; long ones are cut."""
    n = len(words.code)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    new = np.ones(n, bool)
    new[1:] = marks[words.start[1:]] > marks[words.end[:-1]]
    new[words.first[:-1][words.counts > 0]] = True
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, n])
    parts = -(-length // _CHAIN)
    at = np.repeat(first, parts) + _CHAIN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return at, np.minimum(np.repeat(first + length, parts) - at, _CHAIN)


def _marginals(odds: np.ndarray, steps: np.ndarray, first: np.ndarray, length: np.ndarray,
               pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability of being toxic, and with ``pairs`` the expected steps."""
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    toxic = np.exp(np.clip(odds, -30, 30))
    step = np.exp(steps)
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1 if len(length) else 1), "right")
    ahead = np.zeros(len(odds))  # share of the toxic state, seen from the left and from the right
    behind = np.full(len(odds), 0.5)
    share = np.zeros(0)
    for t, m in enumerate(active):
        at = first[:m] + t
        if t:
            share = share[:m]
            clean, bad = (step[0, s] * (1 - share) + step[1, s] * share for s in (0, 1))
        else:
            clean, bad = np.ones(m), np.ones(m)
        bad = bad * toxic[at]
        share = ahead[at] = bad / (clean + bad)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        right = np.stack([1 - behind[at], behind[at] * toxic[at]])
        left = step @ right
        behind[at - 1] = left[1] / left.sum(axis=0)
        if pairs:
            before = np.stack([1 - ahead[at - 1], ahead[at - 1]])
            both = before[:, None] * step[:, :, None] * right[None]
            expected += (both / both.sum(axis=(0, 1))).sum(axis=2)
    both = ahead * behind
    return both / (both + (1 - ahead) * (1 - behind)), expected


def _token_labels(codes: np.ndarray, text: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Words that explain why documents are toxic.

    Forms and stems that mark toxic documents are taken one by one, the most frequent
    first. A document that has three of them counts as explained and supports no more, so
    words that merely come with copies of a toxic text are left alone.
    """
    out = np.zeros(len(text), bool)
    n = np.maximum(np.bincount(label, minlength=2), 1)
    least = max(_SUPPORT[0], _SUPPORT[1] * n[1])
    names = np.unique(codes[:, label[text] == 1])
    if not len(names):
        return out
    spelling = np.minimum(np.searchsorted(names, codes), len(names) - 1).astype(np.int32)
    known = names[spelling] == codes
    of, name = np.divmod(np.unique((text * len(names) + spelling)[known]), len(names))
    clean, toxic = (np.bincount(name[label[of] == k], minlength=len(names)) for k in (0, 1))
    marks = (toxic >= least) & (toxic / n[1] > 20 * (clean + 0.5) / n[0])
    near = marks[name] & (label[of] == 1)
    of, name = of[near], name[near]
    explained, chosen = np.zeros(len(label), int), np.zeros(len(names), bool)
    while len(name):
        support = np.bincount(name)
        best = support.argmax()
        if support[best] < least:
            break
        chosen[best] = True
        explained[of[name == best]] += 1
        left = (explained[of] < 3) & (name != best)
        of, name = of[left], name[left]
    for kind, real in zip(spelling, known, strict=True):
        out |= chosen[kind] & real
    return out & (label[text] == 1)


def train_tagger(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> Tagger:
    """Fit the model on at most ``sample`` documents with ``labels.toxic`` 0 and with 1.

    Without labelled texts the model finds nothing toxic.
    """
    texts, label = labelled_sample(docs, labels, "toxic", sample)
    parts, n_texts, n_words = [], 0, 0
    for part in slices([pa.record_batch([texts], ["text"])], "text"):  # as much at once as a task reads
        words = split(part.column("text"), LETTERS, fold=True)
        codes, (first, length) = _codes(words), _chains(words)
        parts.append((codes[0], codes[1], *_features(codes), words.text_of() + n_texts, first + n_words, length))
        n_texts, n_words = n_texts + part.num_rows, n_words + len(words.code)
    if not n_words:
        return Tagger(np.full(1 << _SLOTS, _CLEAN), np.zeros((2, 2)))
    form, stem, *features, text, first, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    features, truth = np.stack(features), _token_labels(np.stack([form, stem]), text, label).astype(float)
    model = Tagger(np.zeros(1 << _SLOTS), np.zeros((2, 2)))
    inner = np.ones(len(truth), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    steps = np.zeros((2, 2))
    np.add.at(steps, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    size, size_steps = np.full(1 << _SLOTS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(_EPOCHS):
        share, expected = _marginals(model.odds(features), model.steps, first, length, pairs=True)
        slope = sum(np.bincount(f, truth - share, 1 << _SLOTS) for f in features) - _PENALTY * model.weights
        size += slope**2
        model.weights += slope / np.sqrt(size)
        slope_steps = steps - expected
        size_steps += slope_steps**2
        model.steps += 0.3 * slope_steps / np.sqrt(size_steps)
    return model


def _tag(model: Tagger, threshold: float, into: str) -> Callable:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @lean
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split(part.column("text"), LETTERS, fold=True)
            share, _ = _marginals(model.odds(_features(_codes(words))), model.steps, *_chains(words))
            score = np.zeros(part.num_rows)
            full = np.flatnonzero(words.counts)
            if len(full):
                score[full] = np.maximum.reduceat(share, words.first[full])
            chars = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
            spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
            text, last = words.text_of(), -2
            for w in np.flatnonzero(share >= threshold).tolist():
                own, base = spans[text[w]], chars[words.bounds[text[w]]]
                start, end = int(chars[words.start[w]] - base), int(chars[words.end[w]] - base)
                if own and last == w - 1:
                    own[-1]["end"] = end
                else:
                    own.append({"start": start, "end": end})
                last = w
            yield part.append_column(into, pa.StructArray.from_arrays(
                [pa.array(score), pa.array(spans, spans_type)], ["score", "spans"]))

    return run


def tag_toxic(docs: DataFrame, model: Tagger, threshold: float = THRESHOLD, into: str = "toxicity") -> DataFrame:
    """Tag toxic words in every document.

    Adds the column ``into`` (replacing one of that name) with ``score``, the highest probability of any word
    of the text, and ``spans``, runs of words above ``threshold`` as character offsets, end excluded. A text
    without words, null included, scores 0.
    """
    docs = docs.drop(into)
    return docs.mapInArrow(_tag(model, threshold, into), extended(
        docs, into, "struct<score:double,spans:array<struct<start:int,end:int>>>"))
