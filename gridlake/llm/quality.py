"""Score text quality with naive Bayes features and a linear support vector machine.

A text becomes indicators of its n-grams, over words and over word shapes (which classes
of characters a word has, how long it is, whether it repeats the one before). Each
indicator is scaled by the log ratio of its frequencies in good and bad texts, and a
hinge-loss model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import labelled_sample
from gridlake.llm.words import U64, Words, mix, slices, split

#: Training documents of each class at most.
PER_CLASS = 4000
_SLOTS = 18
_EPOCHS = 20
_COST = 1.0

_b = np.arange(256)
#: Lower-case letter or non-ASCII byte, capital, digit, sentence mark, other.
_KIND = np.select([(_b >= 97) & (_b <= 122) | (_b >= 128), (_b >= 65) & (_b <= 90), (_b >= 48) & (_b <= 57),
                   np.isin(_b, list(b".,;:!?'\"()-"))], [0, 1, 2, 3], 4).astype(np.int64)


def _shapes(words: Words) -> np.ndarray:
    """A number for the look of each word."""
    parts = []
    for kind in range(5):
        sums = np.concatenate([[0], np.cumsum(_KIND[words.data] == kind)])
        n = sums[words.end] - sums[words.start]
        parts.append(np.minimum(n, 1) + (2 * n >= words.end - words.start))  # none, some or at least half
    same = np.zeros(len(words.code), np.int64)
    same[1:] = words.code[1:] == words.code[:-1]
    parts += [_KIND[words.data[words.start]], _KIND[words.data[words.end - 1]],
              np.minimum((words.end - words.start) // 4, 4), same]
    out = np.zeros(len(words.code), np.int64)
    for p in parts:
        out = out * 5 + p
    return mix(out.astype(U64))


def _indicators(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features as (text, slot), in order."""
    text = words.text_of()
    shapes = _shapes(words)
    found = [(text, words.code), (text, shapes)]
    for n in (2, 3):
        at = np.flatnonzero(text[n - 1:] == text[: len(text) - n + 1]) if len(text) >= n else np.zeros(0, np.int64)
        code = shapes[at]
        for k in range(1, n):
            code = mix(code * U64(3) + shapes[at + k])
        found.append((text[at], code))
    keys = np.unique(np.concatenate([t << _SLOTS | (mix(c + U64(i)) >> U64(64 - _SLOTS)).astype(np.int64)
                                     for i, (t, c) in enumerate(found)]))
    return keys >> _SLOTS, keys & ((1 << _SLOTS) - 1)


@dataclass
class Classifier:
    ratios: np.ndarray  #: log ratio of each feature
    weights: np.ndarray
    bias: float
    scale: tuple[float, float]  #: turns a margin into the log odds of a good text

    def scores(self, words: Words) -> np.ndarray:
        """Probability that each text is good."""
        n = len(words.counts)
        text, slot = _indicators(words)
        r = self.ratios[slot]
        length = np.sqrt(np.maximum(np.bincount(text, r * r, n), 1e-12))
        margin = np.bincount(text, r * self.weights[slot], n) / length + self.bias
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * margin + self.scale[1], -40, 40)))


def _descend(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray) -> np.ndarray:
    """Linear hinge-loss model by dual coordinate descent; the last weight is the bias."""
    w, a = np.zeros((1 << _SLOTS) + 1), np.zeros(len(rows))
    norms = [float(v @ v) for _, v in rows]
    order = np.random.Generator(np.random.PCG64(5))
    for _ in range(_EPOCHS):
        for i in order.permutation(len(rows)).tolist():
            at, v = rows[i]
            new = min(max(a[i] - (y[i] * float(w[at] @ v) - 1) / norms[i], 0.0), _COST)
            if new != a[i]:
                w[at] += (new - a[i]) * y[i] * v
                a[i] = new
    return w


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin, by Newton's method with a little shrinkage."""
    x, theta = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (good - p) - 0.1 * theta)
        theta = theta + np.clip(step, -2, 2)
    return float(theta[0]), float(theta[1])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Classifier:
    """Fit the classifier on at most ``per_class`` documents with ``labels.quality`` 0 and as many with 1.

    One in five of them is kept aside to turn margins into probabilities.
    """
    texts, label = labelled_sample(docs, labels, "quality", (per_class, per_class))
    n = len(label)
    parts, base = [], 0
    for part in slices([pa.record_batch([texts], ["text"])], "text"):  # as much at once as a task reads
        text, slot = _indicators(split(part.column("text")))
        parts.append((text + base, slot))
        base += part.num_rows
    text, slot = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 2
    aside = np.arange(n) % 5 == 4
    fit = ~aside[text]
    counts = [np.bincount(slot[fit & (label[text] == k)], minlength=1 << _SLOTS) + 1.0 for k in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    begin = np.searchsorted(text, np.arange(n + 1))
    rows = []
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        r = ratios[slot[a:b]]
        rows.append((np.r_[slot[a:b], 1 << _SLOTS], np.r_[r / max(float(np.sqrt(r @ r)), 1e-6), 1.0]))
    mine = np.flatnonzero(~aside)
    w = _descend([rows[i] for i in mine], np.where(label[mine] == 1, 1.0, -1.0))
    margin = np.array([float(w[rows[i][0]] @ rows[i][1]) for i in np.flatnonzero(aside)])
    return Classifier(ratios, w[:-1], float(w[-1]), _calibrate(margin, label[aside]) if len(margin) else (1.0, 0.0))


def _score(model: Classifier) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.record_batch([part.column("doc_id"), pa.array(model.scores(split(part.column("text"))))],
                                  names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that a text is good.

    A text without words, null included, has no indicators and gets the score of the bias alone.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
