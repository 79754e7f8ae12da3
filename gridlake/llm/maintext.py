"""Extract the main text of web pages by tag path ratios.

Every run of text belongs to a block, and every block to a path of tags from the root.
Article text gathers on few paths with long, punctuated blocks. For each path of a page
the text length and the punctuation per block are smoothed over neighbouring paths
and fused into one score; blocks inside the containers of high-scoring paths are kept,
and with them all others of the article around them, such as its title. An article is an
``article`` or ``main`` element, or another one that directly holds a main heading. Where the
best path lies in an ``article`` or ``main`` element, text outside such elements is left out.
Elements whose tag or class says that they are no article text never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least score of a container, as a share of the page's best.
THRESHOLD = 0.2

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "noembed", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_OTHER = set("nav header footer aside form menu button select dialog head svg canvas object".split())
_OTHER_NAMES = set("ad ads advert advertisement adverts alert banner banners breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices popup "
                   "promo related reply replies share sharing sidebar social sponsor sponsored subscribe widget".split())
_STATES = {"has", "hide", "is", "no", "show", "with", "without"}
_CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
                "pre section table ul".split())
_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?]")


def _is_other(tag: str, attributes: str) -> bool:
    """Whether an element is a menu, advert, comment or the like.

    A name tells by its first or last word (``ad-slot``, ``site-header``), unless it describes a state such as
    ``no-sidebar`` or ``has-comments``. The page and its body are never left out.
    """
    if tag in _OTHER:
        return True
    if tag in ("html", "body"):
        return False
    names = (re.split(r"[^a-z]+", name) for groups in _NAMES.findall(attributes) for name in "".join(groups).lower().split())
    return any(words[0] not in _STATES and not _OTHER_NAMES.isdisjoint((words[0], words[-1])) for words in names)


def _blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...]]]:
    """Path and text of each block in page order, and where each element of the path begins, without what never counts."""
    stack: list[tuple[str, bool, int]] = []  # block elements, whether each or one around it never counts, and where it begins
    parts: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...]]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(tag for tag, _, _ in stack), text, tuple(begin for _, _, begin in stack)

    while m := _TAG.search(html, at):
        hidden = bool(stack) and stack[-1][1]
        if not hidden:
            parts.append(html[at: m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in _RAW:
            if not m[1]:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _INLINE and not (not m[1] and _is_other(tag, m[3])) and all(t != tag for t, _, _ in stack):
            continue
        yield from flush()
        if m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in _VOID:
            if tag in _CLOSES_P and stack and stack[-1][0] == "p":
                stack.pop()
            while stack and stack[-1][0] in _SAME.get(tag, ()):
                stack.pop()
            hidden = bool(stack) and stack[-1][1]
            stack.append((tag, hidden or _is_other(tag, m[3]), at))
    if not (stack and stack[-1][1]):
        parts.append(html[at:])
    yield from flush()


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks joined by line ends, or an empty string."""
    blocks = list(_blocks(html or ""))
    size: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, text, _ in blocks:
        total = size[path]
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    paths = list(size)
    ratios = [(size[p][0] / size[p][2], size[p][1] / size[p][2]) for p in paths]
    score: dict[tuple, float] = {}
    for i, path in enumerate(paths):
        near = [(2 if j == i else 1, ratios[j]) for j in (i - 1, i, i + 1)
                if 0 <= j < len(paths) and paths[j][:-1] == path[:-1]]
        length, marks = (sum(w * r[k] for w, r in near) / sum(w for w, _ in near) for k in (0, 1))
        score[path[:-1]] = max(score.get(path[:-1], 0.0), length * (1 + marks))
    least = THRESHOLD * max(score.values(), default=0.0)
    chosen = {path for path, s in score.items() if s >= least}
    best = max(score, key=score.get, default=())
    marked = {next((tag for tag in ("article", "main") if tag in best), None)} - {None}
    content = [marked.issubset(path) and any(path[:k] in chosen for k in range(len(path) + 1)) for path, _, _ in blocks]
    titled = {begins[-2] for path, _, begins in blocks if path[-1:] == ("h1",) and path[-2:-1] not in ((), ("html",), ("body",))}
    articles = [{begin for tag, begin in zip(path, begins, strict=True) if tag in ("article", "main") or begin in titled}
                for path, _, begins in blocks]
    around = [of for of, is_content in zip(articles, content, strict=True) if is_content]
    shared = set.intersection(*around) if around else set()
    # Without an article around all content, each part of it brings its own.
    whole = {max(shared)} if shared else {max(of) for of in around if of}
    return "\n".join(text for (_, text, _), of, is_content in zip(blocks, articles, content, strict=True)
                     if is_content or not whole.isdisjoint(of))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.record_batch([*part.columns[:2], pa.array(map(main_text, part.column("html").to_pylist()), pa.string())],
                                  names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``, the article without menus, adverts, forms, comments and markup.

    Character references are decoded and white space inside a block becomes one space. Null or
    empty pages, and pages without text, give an empty string; unclosed tags close where browsers close them.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, "
                                     f"url {rows.schema['url'].dataType.simpleString()}, text string")
