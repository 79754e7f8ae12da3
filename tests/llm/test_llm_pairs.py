"""Fingerprints, aligned tokens and hard negatives against plain versions over small and odd rows.

All texts and vectors here are made up for the tests, some of them deliberately broken.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from test_llm_documents import ODD, spaced

from gridlake.llm import alignment, fingerprints, negatives, queries


@pytest.fixture(scope="module")
def odd(spark):
    clash = {c: F.lit("own") for c in ("id", "print", "key", "group", "links", "n_a", "component_id", "fingerprint")}
    more = [(10, "<|endoftext|> ▁x � é́ \U0001f600"), (11, "a" * 50_000), (12, "▁"), (13, "x" + " \n" * 60_000 + "y"),
            (None, None)]
    return spark.createDataFrame(ODD + more, "doc_id long, text string").withColumns(clash)


@pytest.fixture(scope="module")
def docs(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")


def plain_fingerprint(text: str | None) -> int:
    words = spaced((text or "").encode().lower().decode())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> dict[int, int]:
    """Each fingerprint's group, from all pairs."""
    every = np.unique(np.array(prints, np.uint64))
    group = np.arange(len(every))
    for i, p in enumerate(every):
        for j in np.flatnonzero(np.bitwise_count(every ^ p) <= 4):
            group[group == group[j]] = group[i]
    return dict(zip(every.tolist(), group.tolist(), strict=True))


def check_fingerprints(frame) -> None:
    rows = frame.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group, least = plain_groups(prints), {}
    for r, p in zip(rows, prints, strict=True):
        least[group[p]] = min((i for i in (least.get(group[p]), r.doc_id) if i is not None), default=None)
    want = Counter((r.doc_id, f"{p:016x}", least[group[p]]) for r, p in zip(rows, prints, strict=True))
    assert Counter(map(tuple, fingerprints.similar_fingerprints(frame).collect())) == want


def test_fingerprint_groups(odd, docs, monkeypatch):
    check_fingerprints(odd)
    check_fingerprints(docs)
    monkeypatch.setattr(fingerprints, "BLOCK", 2)
    check_fingerprints(docs.where("doc_id < 300"))


def test_fingerprints_within_four_bits_share_a_key():
    draw = np.random.default_rng(5)
    for _ in range(3000):
        one = int(draw.integers(0, 2**63)) * 2
        other = one
        for bit in draw.choice(64, draw.integers(0, 5), replace=False).tolist():
            other ^= 1 << bit
        keys, place = fingerprints.keys_of(np.array([one, other], np.uint64))
        assert set(keys[place == 0]) & set(keys[place == 1])


@pytest.mark.parametrize("spread", [2, 5, 30])
def test_walks_link_what_close_pairs_connect(spread):
    draw = np.random.default_rng(spread)
    flips = draw.integers(0, spread, (400, 3)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(np.uint64(1) << flips * np.uint64(2), axis=1))
    a, b = fingerprints.links_within(np.zeros(len(prints), np.int64), prints)
    assert (np.bitwise_count(a ^ b) <= 4).all() and len(a) < max(len(prints), 128)
    group = {p: p for p in prints.tolist()}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        group = {p: group[x] if g == group[y] else g for p, g in group.items()}
    want = plain_groups(prints.tolist())
    assert len({(group[p], want[p]) for p in want}) == len(set(want.values())) == len(set(group.values()))


def check_alignment(frame) -> None:
    """Against loops over the tokenizers' own output."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    hidden = [x for x in range(256) if x <= 32 or 127 <= x <= 160 or x == 173]
    letters = {chr(x): x for x in range(256) if x not in hidden} | {chr(256 + i): x for i, x in enumerate(hidden)}
    assert decoders.ByteLevel().decode(["Ġ"]) == " " and letters["Ġ"] == 32

    rows, links = [], Counter()
    for r in frame.select("doc_id", "text").collect():
        ta, tb, mine = [], [], []
        if r.text:
            ta, tb = a.encode(" " + r.text, add_special_tokens=False).ids, b.encode(r.text)
            sa = [bytes(letters[c] for c in a.id_to_token(i)) for i in ta]
            sb = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in tb]
            if not b"".join(sa) == b"".join(sb) == b" " + r.text.encode():
                ta, tb = [], []
            else:
                ea, eb = ({int(e): i for i, e in enumerate(np.cumsum(list(map(len, x))))} for x in (sa, sb))
                mine = [(ea[e], eb[e]) for e in sorted(ea.keys() & eb.keys())]
        links.update((ta[i], tb[j]) for i, j in mine)
        rows.append((r.doc_id, ta, tb, mine))
    best = {}
    for (_, y), n in links.items():
        best[y] = max(best.get(y, 0), n)
    want = Counter()
    for doc, ta, tb, mine in rows:
        cuts = [(-1, -1), *mine]
        groups = ";".join(",".join(map(str, ta[p + 1: i + 1])) + "|" + ",".join(map(str, tb[q + 1: j + 1]))
                          for (p, q), (i, j) in zip(cuts, mine))
        counts = [(links[ta[i], tb[j]], best[tb[j]]) for i, j in mine]
        want[doc, len(ta), len(tb), len(mine), sum(n == m for n, m in counts), sum(n for n, _ in counts),
             hashlib.sha256(groups.encode()).hexdigest() if groups else ""] += 1
    files = alignment.load_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert Counter(map(tuple, alignment.align_tokens(frame, files).collect())) == want


def test_aligned_tokens(odd, docs):
    check_alignment(odd)
    check_alignment(docs.where("doc_id < 400"))


def check_negatives(frame, got) -> None:
    rows = {}
    for r in sorted(frame.collect(), key=lambda r: repr(r)):
        if r.vec_id is not None and r.label is not None and r.embedding is not None \
                and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
    want = set()
    for a in (i for i in rows if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            fit = [i for i in order if rows[i][0] != rows[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fit[:5], 1)}
    rows = [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def moved(frame):
    return frame.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))


@pytest.mark.parametrize("block", [1 << 23, 5000])
def test_hard_negatives(spark, medium, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block)
    check_negatives(spark.read.parquet(f"{medium}/embeddings.parquet"), queries.hard_negatives(spark, medium))


def test_hard_negatives_of_odd_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(0, 3)), draw.normal(size=70).round(1).tolist()) for i in range(300)]
    rows += [(i, 1, rows[0][2]) for i in range(300, 420)]  # many equal vectors
    rows += [(500, 1, None), (501, None, [1.0] * 70), (None, 1, [1.0] * 70), (502, 1, [float("nan")] * 70),
             (503, 2, [None] * 70), (504, 2, [1.0, float("inf")]), (505, 2, []), (506, 0, [0.5]), (600, 1, [3.0] * 9), (600, 1, [3.0] * 9),
             (700, 1, [1e6] * 70), (701, 2, [9.9e5] * 70)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("own"))
    check_negatives(frame, negatives.hard_negatives(moved(frame), F.col("vec_id") % 100 == 0))


def test_intervals_hold_every_score():
    draw = np.random.default_rng(9)
    rows = np.floor(256 * draw.normal(size=(500, 64)) / 8)
    block = negatives.Coded(np.arange(500), np.zeros(500, np.int64), rows)
    near = 0
    for anchor in rows[:50]:
        found, off = block.intervals(anchor, slice(0, 500))
        assert (np.abs(found - rows @ anchor) <= off).all()
        near += np.count_nonzero(found + off >= 20_000)
    assert near < 0.3 * 50 * 500  # the codes rule out most rows


def test_pairs_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    folder = os.environ["TOKENIZER_DIR"]
    files = alignment.load_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    for found in (fingerprints.similar_fingerprints(docs), alignment.align_tokens(docs, files),
                  negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)):
        assert found.count() == 0
