"""Find licence notices inside texts.

An inverted index holds hashes of word runs: every run of a notice of fewer than ``BRIEF``
words, and of longer notices those that winnowing picks, at least one in any ``RUN + SPREAD - 1``
words. Every run of a text is looked up there, which gives candidates, and a banded local alignment of words tells how much of a
notice a text holds, and where, despite changed, missing or added words. Short notices of
different licences differ in a word or two, so those words must agree, and of notices found
in the same place the one that fits most words stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.words import LETTERS, Words, slices, split

RUN, SPREAD = 3, 3
#: Words from which on a notice is long.
BRIEF = 12
#: Words that an alignment may drift from where a candidate was found.
BAND = 8
#: Least share of a notice's words that a text must hold.
COVERAGE = 0.7

#: Words that tell licences apart. In a short notice none may be missing, and no other one added.
NAMING = ("mit apache bsd isc gnu lesser library affero mozilla cc cc0 by nc sa nd attribution noncommercial non commercial "
          "sharealike share alike noderivatives noderivs derivatives derivs 1 2 3 4 5")

_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files (the \"Software\"), to deal in the Software without restriction")
_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met")
_BSD_2 = (
    f"{_CONDITIONS}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_3 = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(name: str) -> str:
    """The header that the GNU licences ask for in each source file."""
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This "
            "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.")


def _creative_commons() -> Iterator[tuple[str, str]]:
    """Short and long forms of the six Creative Commons licences, with and without a version."""
    words = {"BY": ("Attribution",) * 3, "NC": ("NonCommercial", "Non-Commercial", "NonCommercial"),
             "SA": ("ShareAlike", "Share Alike", "ShareAlike"), "ND": ("NoDerivatives", "No Derivatives", "NoDerivs")}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = sorted({"-".join(words[part][k] for part in kind.split("-")) for k in range(3)})
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            yield f"CC-{kind}-{version}", f"CC {kind} {version}"
            for name in names:
                yield f"CC-{kind}-{version}", f"Creative Commons {name} {version}"
                yield f"CC-{kind}-{version}", f"licensed under a Creative Commons {name} {version} International License."
        for text in (f"CC {kind} license", f"under CC {kind}", *(f"Creative Commons {name}" for name in names)):
            yield f"CC-{kind}", text
    yield "CC0-1.0", "CC0 1.0 Universal"
    yield "CC0-1.0", "licensed under CC0"


#: Customary notices: licence identifier and text.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", _GRANT),
    ("MIT", f"{_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR "
            "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
            "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    *((f"{short}-{version}", f"licensed under the GNU {name}General Public License, version {version}.")
      for short, name, version in (("GPL", "", "3.0"), ("GPL", "", "2.0"), ("LGPL", "Lesser ", "3.0"), ("LGPL", "Lesser ", "2.1"),
                                   ("AGPL", "Affero ", "3.0"))),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("GPL-3.0", _gnu("GNU General Public License")),
    ("LGPL-3.0", _gnu("GNU Lesser General Public License")),
    ("AGPL-3.0", _gnu("GNU Affero General Public License")),
    ("BSD", _CONDITIONS),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    *_creative_commons(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
]


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the notices' runs in the index: all of a short notice, else the least of each ``SPREAD``."""
    at, codes = words.windows(RUN)
    text = words.text_of()[at]
    picked = words.counts[text] < BRIEF
    if len(at) >= SPREAD:
        begin = np.flatnonzero(text[SPREAD - 1:] == text[: len(text) - SPREAD + 1])
        window = np.stack([codes[begin + k] for k in range(SPREAD)])
        picked[begin + window.argmin(axis=0)] = True
    return at[picked], codes[picked]


def _align(notice: np.ndarray, words: np.ndarray, base: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Best local alignment of a notice near each ``base``: its score, first and last word, and words matched.

    ``base`` is where the notice would begin; ``low`` and ``high`` limit the text. A match earns 2,
    and a changed, missing or added word costs 1.
    """
    n, width = len(base), 2 * BAND + 1
    offset = np.arange(width)
    score, first, hits = (np.zeros((n, width + 1), np.int64) for _ in range(3))
    best = np.zeros((n, 4), np.int64)
    lanes = np.arange(n)
    for i, code in enumerate(notice):
        at = base[:, None] + i + offset - BAND
        inside = (at >= low[:, None]) & (at < high[:, None])
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == code)
        straight = np.where(inside, score[:, :-1] + np.where(equal, 2, -1), 0)
        skipped = score[:, 1:] - 1  # the text lacks this word
        use = skipped > straight
        now = np.where(use, skipped, straight)
        start = np.where(use, first[:, 1:], np.where(score[:, :-1] > 0, first[:, :-1], at))
        found = np.where(use, hits[:, 1:], np.where(score[:, :-1] > 0, hits[:, :-1], 0) + equal)
        # Added words: the best cell to the left, less one for each step.
        level = now + offset
        top = np.maximum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == top, offset, 0), axis=1)
        score[:, :-1] = np.maximum(top - offset, 0)
        first[:, :-1], hits[:, :-1] = np.take_along_axis(start, source, 1), np.take_along_axis(found, source, 1)
        cell = score[:, :-1].argmax(axis=1)
        better = score[lanes, cell] > best[:, 0]
        best[better] = np.column_stack([score[lanes, cell], first[lanes, cell], at[lanes, cell], hits[lanes, cell]])[better]
    return best


def _apart(found: list[tuple]) -> list[tuple]:
    """Hits of one text, best first, without those that overlap a better one."""
    kept: list[tuple] = []
    for hit in sorted(found, key=lambda x: (-x[0], -x[4], x[1])):
        if all(hit[3] < first or last < hit[2] for _, _, first, last, _ in kept):
            kept.append(hit)
    return kept


def _scan(notices: list[tuple[str, str]], least: float) -> Callable:
    known = split(pa.array([text for _, text in notices], pa.string()), LETTERS, fold=True)
    places, codes = _fingerprints(known)
    naming = np.sort(split(pa.array([NAMING]), LETTERS, fold=True).code)
    order = np.argsort(codes, kind="stable")
    places, codes = places[order], codes[order]
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int32()), ("end", pa.int32())]))

    def names(codes: np.ndarray) -> set[int]:
        return set(codes[np.isin(codes, naming)].tolist())

    def hits(words: Words) -> dict[int, list[tuple[int, int, int, int, float]]]:
        """By text: score, notice, first and last word, and coverage."""
        out = defaultdict(list)
        at, mine = words.windows(RUN)
        a, b = np.searchsorted(codes, mine, "left"), np.searchsorted(codes, mine, "right")
        n = b - a
        posting = places[np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)]
        notice = np.searchsorted(known.first, posting, "right") - 1
        base = np.repeat(at, n) - (posting - known.first[notice])
        text = np.searchsorted(words.first, np.repeat(at, n), "right") - 1
        order = np.lexsort((base, text, notice))
        notice, text, base = notice[order], text[order], base[order]
        new = np.ones(len(base), bool)
        new[1:] = (np.diff(base) > BAND // 2) | (np.diff(text) != 0) | (np.diff(notice) != 0)
        notice, text, base = notice[new], text[new], base[new]
        for k in np.unique(notice).tolist():
            near = notice == k
            pattern = known.code[known.first[k]: known.first[k + 1]]
            found = _align(pattern, words.code, base[near], words.first[text[near]], words.first[text[near] + 1])
            for t, (score, first, last, matched) in zip(text[near].tolist(), found.tolist(), strict=True):
                if matched >= least * len(pattern) and (
                        len(pattern) >= BRIEF or names(pattern) == names(words.code[first: last + 1])):
                    out[t].append((score, k, first, last, matched / len(pattern)))
        return out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split(part.column("text"), LETTERS, fold=True)
            out: list[list] = [[] for _ in range(part.num_rows)]
            chars = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
            for t, found in hits(words).items():
                base = chars[words.bounds[t]]
                for _, k, first, last, coverage in sorted(_apart(found), key=lambda x: x[2]):
                    out[t].append({"license": notices[k][0], "coverage": coverage, "start": int(chars[words.start[first]] - base),
                                   "end": int(chars[words.end[last]] - base)})
            yield pa.record_batch([part.column("doc_id"), pa.array(out, kind)],
                                  names=["doc_id", "notices"])

    return run


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = COVERAGE) -> DataFrame:
    """Return per document ``doc_id`` and ``notices``: which licence, share of the notice's words, character span.

    ``notices`` defaults to :data:`NOTICES`; each needs at least ``RUN`` words. Case and punctuation do not
    matter. Notices of fewer than :data:`BRIEF` words must agree with the text in all words of :data:`NAMING`.
    A null text has no notices.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(NOTICES if notices is None else notices, least), (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
        "notices array<struct<license:string,coverage:double,start:int,end:int>>"))
