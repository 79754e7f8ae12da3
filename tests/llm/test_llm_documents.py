"""Operators on documents against plain versions over small and odd rows.

All texts, labels and notices here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import fluency, leakage, licenses, neardup, pieces, quality, repeats, toxicity
from gridlake.llm.queries import held_out, piece_model

ODD = [(1, "a b c d e f"), (2, "x b c d y"), (3, None), (4, ""), (5, "q q q q q"), (None, "b  c\nd"), (6, "b c"), (7, " \n\t"),
       (8, "long " * 30_000), (9, "a b c d e f"), (9, "a b c d e f")]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like those the operators add or use."""
    clash = {c: F.lit("own") for c in ("id", "score", "starts", "hits", "items", "component_id", "bucket", "label")}
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns(clash).withColumn("lang", F.lit(None))


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def docs(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet")


def spaced(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def covered(words: list, size: int, is_hit) -> list[bool]:
    out = [False] * len(words)
    for i in range(len(words) - size + 1):
        if is_hit(tuple(words[i: i + size])):
            out[i: i + size] = [True] * size
    return out


def check_repeats(frame, window: int) -> None:
    rows = frame.select("doc_id", "text").collect()
    seen = Counter(tuple(w[i: i + window]) for w in (spaced(r.text) for r in rows) for i in range(len(w) - window + 1))
    want = Counter()
    for r in rows:
        gone = covered(spaced(r.text), window, lambda x: seen[x] > 1)
        left = tuple(w for w, g in zip(spaced(r.text), gone, strict=True) if not g)
        want[r.doc_id, len(gone), sum(gone), left] += 1
    got = Counter((r.doc_id, r.removal.n_words, r.removal.n_removed, tuple(spaced(r.text)))
                  for r in repeats.remove_repeats(frame, window).collect())
    assert got == want


def test_repeated_windows_go_everywhere(odd, docs):
    check_repeats(odd, 3)
    check_repeats(docs, 35)


def test_removal_keeps_the_spacing_of_other_words(spark):
    frame = spark.createDataFrame([(1, " a\n\nb  x y z "), (2, "x y z\tc")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeats.remove_repeats(frame, 3).collect()} == {1: " a\n\nb  ", 2: "c"}


def similar_groups(rows, percent: int) -> dict:
    sets = {}
    for r in rows:
        w = spaced(folded(r.text))
        sets[r.doc_id] = {tuple(w[i: i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    shared = Counter(p for v in holders.values() for p in itertools.combinations(sorted(v), 2))
    group = {d: d for d in sets}
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicate_groups(docs, odd):
    for frame in (docs, odd.where("doc_id is not null")):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(frame, 85).collect()}
        assert got == similar_groups(frame.collect(), 85)


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95, 100])
def test_similar_pairs_share_a_key(percent):
    bands, rows = neardup.bands_and_rows(percent)
    assert bands * rows <= neardup.MINIMA and (1 - (percent / 100) ** rows) ** bands <= 1e-5


def test_neighbourhoods_in_several_blocks(docs, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, 80).collect()}
    assert got == similar_groups(docs.collect(), 80)


def check_leaks(frame, items, window: int) -> None:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    known: dict[tuple, set] = {}
    for r in items.collect():
        w = words(r.text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            known.setdefault(tuple(w[i: i + size]), set()).add(r.item_id)
    for r in leakage.find_leaks(frame, items, window).collect():
        w, hits, found = words(r.text), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(w) - size + 1):
                if (mine := known.get(tuple(w[i: i + size]))) is not None:
                    hits |= set(range(i, i + size))
                    found |= {str(x) for x in mine if x is not None}
        assert (r.leaks.n_words, r.leaks.hits, r.leaks["items"]) == (len(w), sorted(hits), sorted(found))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([("i1", "B c, D"), ("i2", "Q"), ("i2", "Q"), (None, "e f"), ("i3", None), ("i4", " "),
                                  ("i5", "long long long long")], "item_id string, text string")


def test_leaks(spark, odd, items, docs, medium, monkeypatch):
    check_leaks(odd.where("doc_id <> 8"), items, 3)
    check_leaks(docs, spark.read.parquet(f"{medium}/benchmark.parquet"), 10)
    monkeypatch.setattr(leakage, "PASS_BYTES", 12)  # several passes
    check_leaks(odd.where("doc_id <> 8"), items, 3)


def test_each_part_of_a_benchmark_is_a_stage_of_its_own(odd, items, monkeypatch):
    monkeypatch.setattr(leakage, "PASS_BYTES", 12)
    plan = leakage.find_leaks(odd, items, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_pieces_spell_every_text(spark, odd, docs):
    model = piece_model()
    strange = spark.createDataFrame([(1, " a▁b  c\n\n é𝄞漢 "), (2, "▁"), (3, "\x00\x7f​")], "doc_id long, text string")
    for frame in (odd, docs, strange):
        assert {r.exact for r in pieces.round_trip(frame, model).collect()} == {True}


def test_pieces_have_the_best_total_score():
    model = piece_model()
    score = {model.spelled[i].decode(): s for i, s in zip(model.ids, model.scores, strict=True)}
    words = [" hello", " internationalisation", "   x", "a", " Ciónrrque", " aaaaaaaaaaaaaaaaaaaaaaaaaaaaab"]
    flat, counts = pieces.best_pieces(words, model)
    for word, ids in zip(words, np.split(flat, np.cumsum(counts)[:-1]), strict=True):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[a] + score.get(word[a:end], -np.inf) for a in range(end)))
        assert sum(score[model.spelled[i].decode()] for i in ids) == pytest.approx(best[-1])


def test_common_words_are_one_piece(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = piece_model()
    assert pieces.best_pieces([" the", " The", " weather"], vocabulary)[1].tolist() == [1, 1, 1]
    rows = pieces.encode(docs.where("text is not null"), vocabulary).select("text", F.size("pieces").alias("n")).collect()
    assert abs(sum(r.n for r in rows) / sum(map(len, library.encode([r.text for r in rows]))) - 1) < 0.02


def test_decoding_ignores_ids_outside_the_vocabulary(spark):
    frame = spark.createDataFrame([([28705, None, -1, 10**6, 28708],), (None,)], "pieces array<int>")
    assert [r.decoded for r in pieces.decode(frame, piece_model()).collect()] == ["a", None]


def test_counting_rules(docs, odd):
    for frame in (docs, odd.where("doc_id <> 8 and doc_id <> 9")):
        got = {r.doc_id: r for r in fluency.score_fluency(frame).collect()}
        for r in frame.collect():
            text, w = r.text or "", spaced(r.text)
            seen = Counter(tuple(w[i: i + 3]) for i in range(len(w) - 2))
            lines = [x for x in text.split("\n") if spaced(x)]
            again = sum(covered(w, 3, lambda x, seen=seen: seen[x] > 1))
            q = got[r.doc_id]
            assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
                len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
            assert q.base_failed == (len(w) < 50 or 2 * again > len(w)) and not (q.base_failed and q.kept)


def test_copies_do_not_move_the_perplexity_band(spark, docs):
    clean = (fluency.score_fluency(docs).where("kept and lang = 'es'").select("doc_id").join(docs, "doc_id")
             .select("doc_id", "lang", "text").dropDuplicates(["text"]).orderBy("doc_id").collect())
    assert len(clean) > 10
    copies = [(-i - 1, "es", clean[0].text) for i in range(4 * len(clean))]
    frame = spark.createDataFrame([*clean, *copies], "doc_id long, lang string, text string")
    assert fluency.score_fluency(frame).where("kept").count() >= 0.95 * len(clean) + len(copies)


def kneser_ney(counts: dict[str, int], run: str, alphabet: set[str]) -> float:
    """The chance of the last character after the others, from counts of runs of that length."""
    if not run:
        return 1 / len(alphabet)
    shorter = {r[1:]: 0 for r in counts}
    for r, n in counts.items():
        shorter[r[1:]] += n > 0
    below = kneser_ney(shorter, run[1:], alphabet)
    n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    ratio = n[0] / max(n[0] + 2 * n[1], 1)
    less = [0, *(min(max(k - (k + 1) * ratio * n[k] / max(n[k - 1], 1), 0.1 * k), 0.9 * k) for k in (1, 2, 3))]
    same = [c for r, c in counts.items() if r[:-1] == run[:-1] and c]
    if not same:
        return below
    own = counts.get(run, 0)
    return (own - less[min(own, 3)] + sum(less[min(c, 3)] for c in same) * below) / sum(same)


def test_language_model_matches_plain_counts(spark):
    texts = ["the cat sat on the mat", "the cat ate the rat", "Катя и кот", "Катя и коты", "", None, "zebra", "the"]
    frame = spark.createDataFrame([(t,) for t in [*texts, *texts]], "text string")
    size, runs = fluency.ORDER, Counter()
    of = {t: [t[i: i + size] for i in range(len(t) - size + 1)] for t in texts if t}
    for t in of:
        runs.update(of[t])
    counts = {r: n if sum(r in found for found in of.values()) > 1 else 0 for r, n in runs.items()}
    alphabet = {r[-1] for r in counts}
    got = {r.run: r.p for r in fluency.train(frame).collect()}
    assert got == pytest.approx({r: kneser_ney(counts, r, alphabet) for r in counts})
    assert sum(kneser_ney(counts, "the " + c, alphabet) for c in alphabet) == pytest.approx(1)


def test_rare_runs_are_joined(docs, monkeypatch):
    def scores() -> dict:
        return {r.doc_id: r.log_perplexity or 0 for r in fluency.score_fluency(docs).collect()}

    want = scores()
    monkeypatch.setattr(fluency, "COMMON", 1000)
    assert scores() == pytest.approx(want, rel=1e-5)


def test_marginals_match_all_paths():
    rng = np.random.default_rng(1)
    odds, steps = rng.normal(size=7) * 2, rng.normal(size=(2, 2))
    got, _ = toxicity._marginals(odds, steps, np.array([0, 4]), np.array([4, 3]))
    for first, length in ((0, 4), (4, 3)):
        paths = np.array(list(itertools.product((0, 1), repeat=length)))
        weight = np.exp(paths @ odds[first: first + length] + steps[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        assert np.allclose(got[first: first + length], weight @ paths / weight.sum())


def test_toxic_words_are_found_in_unseen_texts(spark, odd):
    bad, plain = ["vilegrub", "vilemog", "snarkoid"], [f"{a}{b}word" for a in "aeiou" for b in "bcdfghjk"]
    rows = [(i, " ".join(np.random.default_rng(i).choice(plain, 40)) + (f" {bad[i % 3]}." if i % 4 == 0 else "."),
             int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_tagger(frame, frame)
    new = spark.createDataFrame([(1, "abword é Vilegrub acword"), (2, "ebword ecword edword")], "doc_id long, text string")
    one, two = toxicity.tag_toxic(new, model).orderBy("doc_id").collect()
    assert one.toxicity.score > 0.5 > two.toxicity.score
    assert [(s.start, s.end) for s in one.toxicity.spans] == [(9, 17)]
    assert {r.toxicity.score for r in toxicity.tag_toxic(odd, model).where("doc_id in (3, 4, 7)").collect()} == {0.0}


def test_without_labels_nothing_is_toxic(odd, none):
    model = toxicity.train_tagger(none, none.withColumn("toxic", F.lit(1)))
    assert all(r.toxicity.score < 0.01 and not r.toxicity.spans for r in toxicity.tag_toxic(odd, model).collect())


def test_quality_on_held_out_documents(spark, docs, medium, odd, none):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    model = quality.train_quality(docs, labels.where(~held_out()))
    rows = quality.score_quality(docs, model).join(labels, "doc_id").where(held_out()).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(none, model).count() == 0


def test_license_notices(spark, odd):
    frame = spark.createDataFrame([
        (1, "é Released under the very MIT license. y"), (2, "all rights  reserved"), (3, "the license of rights"),
        (4, "Licensed under Apache License version 2.0 foo\nAll rights reserved")], "doc_id long, text string")
    got = {r.doc_id: [(n.license, n.start, n.end) for n in r.notices] for r in licenses.find_licenses(frame).collect()}
    assert got == {1: [("MIT", 2, 37)], 2: [("proprietary", 0, 20)], 3: [],
                   4: [("Apache-2.0", 0, 41), ("proprietary", 46, 65)]}
    assert {len(r.notices) for r in licenses.find_licenses(odd).collect()} == {0}


def test_each_notice_names_its_own_license(spark):
    want = {
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "All rights reserved.": ["proprietary"], "Released under the MIT License.": ["MIT"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY.": ["CC-BY"], "See CC-BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["CC-BY-NC-ND-3.0"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Released under the Apple License.": [],
        **{text: [name] for name, text in licenses.NOTICES}}
    frame = spark.createDataFrame([(i, f"Some words\n{text} And more") for i, text in enumerate(want)], "doc_id long, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.find_licenses(frame).collect()}
    assert {text: got[i] for i, text in enumerate(want)} == want


def test_short_notices_are_found_after_any_words(spark):
    frame = spark.createDataFrame([(i, f"word{i} other{i * 7} All rights reserved.") for i in range(200)],
                                  "doc_id long, text string")
    assert {tuple(n.license for n in r.notices) for r in licenses.find_licenses(frame).collect()} == {("proprietary",)}


def test_empty_tables(none, items):
    assert repeats.remove_repeats(none).count() == 0
    assert neardup.near_duplicates(none).count() == 0
    assert leakage.find_leaks(none, items).count() == 0
    assert leakage.find_leaks(none, items.limit(0)).count() == 0
    assert fluency.score_fluency(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert pieces.round_trip(none, piece_model(os.environ["TOKENIZER_DIR"])).count() == 0
