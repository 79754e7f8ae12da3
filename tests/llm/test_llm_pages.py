"""Operators on web pages, and the pipeline. All pages and rules here are made up for the tests."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from gridlake.llm import maintext, urlrules
from gridlake.llm.queries import URL_RULES

URLS = [None, "nope", "HTTP://WWW.Example.com/en/x?y://", "a://example.com", "a://xexample.com/en/", "://net/es/#", "a:///en/",
        "http://a.b.net/fr/1", "http://a.b.net/fr", "http://é.com/", "x://y.org/?a=com/", "http://com/"]


def verdict(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, v) for rule, v in URL_RULES for name, _, rest in [rule.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.mark.parametrize("keys", [10_000_000, 2])
def test_longest_rule_decides(spark, medium, monkeypatch, keys):
    monkeypatch.setattr(urlrules, "PASS_KEYS", keys)  # two keys a pass make several passes
    pages = spark.read.parquet(f"{medium}/pages.parquet").select("page_id", "url").union(
        spark.createDataFrame([(-i - 1, u) for i, u in enumerate(URLS)], "page_id long, url string"))
    rules = spark.createDataFrame([*URL_RULES, (None, "block")], "rule string, verdict string")
    want = {r.page_id: verdict(r.url) for r in pages.collect()}
    assert {r.page_id: tuple(r)[1:] for r in urlrules.judge_urls(pages, rules).collect()} == want
    assert urlrules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urlrules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    import numpy as np

    universe = spark.range(20_000).selectExpr("xxhash64(id) as key")
    cascade = urlrules.Cascade(spark.range(500).selectExpr("xxhash64(id) as key"), universe)
    keys = np.array([r.key for r in universe.collect()])
    assert len(cascade.levels) > 1
    assert set(keys[cascade.has(keys)]) == {r.key for r in spark.range(500).selectExpr("xxhash64(id) as key").collect()}


ARTICLE = "Once there was a town, and it was quiet. Nobody went out; why would they?"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a &amp;  b", "a & b"), ("<script>x", ""), ("<p>a<ul><li>b<li>c</ul>", "a\nb\nc"),
    (f"<nav><a href='/'>Home</a></nav><article><h1>Town</h1><p><b>{ARTICLE}<br><p>It&nbsp;ended.</p></article><footer>c</footer>",
     f"Town\n{ARTICLE}\nIt ended."),
    (f"<div class='sidebar'>{ARTICLE}</div><div id=main><p>{ARTICLE}</p></div><div class='comments'><p>{ARTICLE}</p></div>", ARTICLE),
    (f"<article><h1>Town</h1><div><p>{ARTICLE}</p><p>{ARTICLE}</p></div><ul><li>a<li>b</ul><nav>no</nav></article><p>no",
     f"Town\n{ARTICLE}\n{ARTICLE}\na\nb"),
    (f"<body class='single no-sidebar'><p>{ARTICLE}</p><div class='comments-area'><p>{ARTICLE}</p></div>", ARTICLE),
    (f"<div class='content has-comments'><p>{ARTICLE}</p></div><div class='ad-slot'>Buy, now!</div>", ARTICLE),
    (f"<body><div class='post'><h1>Town</h1><div class='body'><p>{ARTICLE}</p><p>{ARTICLE}</p></div></div><p>no",
     f"Town\n{ARTICLE}\n{ARTICLE}"),
    (f"<script>var t='</p><p>no';</script><!-- <p>no</p> --><form><p>no</p></form><p>{ARTICLE}", ARTICLE),
])
def test_main_text(html, text):
    assert maintext.main_text(html) == text


def test_text_outside_the_article_needs_no_names(spark, medium):
    pages = [r.html for r in spark.read.parquet(f"{medium}/pages.parquet").where("html is not null").collect()]
    same = sum(maintext.main_text(re.sub(r" (class|id)=(\"[^\"]*\"|'[^']*'|[^ >]+)", "", html)) == maintext.main_text(html)
               for html in pages)
    assert same >= 0.95 * len(pages)


def test_main_text_of_long_pages():
    assert len(maintext.main_text("<div><p>" + "word, " * 200_000)) == 1_199_999
    assert maintext.main_text("<a \"<" * 2000 + "<p>x") is not None


def test_extraction_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", None, "own"), (None, None, "<p>x", "own"), (1, "u", None, "own")],
                                  "page_id long, url string, html string, text string")
    assert sorted(r.text for r in maintext.extract_main_text(pages).collect()) == ["", "", "x"]


def test_pipeline_keeps_one_of_repeated_rows(spark, medium):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("oak", "elm", "ash")]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 3 + [(None, texts[2]), (2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, medium).checkpoint()
    assert sorted(map(tuple, docs.collect()), key=str) == [(1, texts[0]), (2, texts[2]), (None, texts[1])]


def test_pipeline_keeps_clean_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, medium)
        assert left.columns == docs.columns
        assert 0.7 * docs.count() < left.count() <= docs.count()
        docs = left.checkpoint()
    done = corpus_pipeline.run(spark, medium)
    assert done.where("not exact").count() == 0
    assert {r.doc_id for r in done.collect()} == {r.doc_id for r in docs.collect()}
