"""License scans: which license notices a document holds, how completely, and where.

Every template is read as runs of three words, and a winnowed selection of their
hashes (the least of every ``WINNOW`` neighbours) goes into an inverted index.
Runs of a document that the index knows propose a template and a diagonal, that
is, where in the document it would begin.  Around it the template is aligned
with the document's words inside a band, so words may be added, missing or
changed, and the aligned words give the coverage and the span.

Whole license texts, which lie in ``license_texts``, are proposed only where many
of their runs meet, and matched by the runs they share with the text in order.
Words that tell licenses apart, such as ``lesser``, ``noncommercial`` or a version,
have to agree, however much else does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents
from blotter.llm.words import PUNCTUATION, Words, find_words, pieces

GRAM, WINNOW = 3, 2
#: Words that the alignment may drift from its diagonal, and the least matched part of a template.
BAND, COVERAGE = 6, 0.8

#: Templates of more words are whole texts; their matches may drift by this part of their length.
NOTICE, DRIFT = 100, 0.1

#: Words that tell licenses apart.
TELLING = ("affero lesser library noncommercial nc noderivatives noderivs nd sharealike sa "
           "apache bsd mit isc zlib unlicense eclipse gpl lgpl agpl gfdl mpl epl cc0 artistic bsl "
           "0 1 2 3 4 5 v1 v2 v3 v4").split()
#: Those of them that whole texts are told apart by, and how many more than its template a text may hold, as remarks.
NAMES, REMARKS = "affero noncommercial noderivatives sharealike".split(), 2


#: Identifiers that source files name their license by.
IDENTIFIERS = (
    "MIT ISC Zlib Unlicense BSD-2-Clause BSD-3-Clause Apache-1.0 Apache-1.1 Apache-2.0 BSL-1.0 EPL-1.0 EPL-2.0 MPL-1.0 MPL-1.1 "
    "MPL-2.0 Artistic-1.0 Artistic-2.0 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 GFDL-1.2-only GFDL-1.2-or-later "
    "GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only "
    "GPL-3.0-or-later LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only "
    "LGPL-3.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later").split()


def notices() -> dict[str, str]:
    """Short notices as licenses or their stewards publish them, for each version."""
    found = {"All-rights-reserved": "All rights reserved", "MIT": "Released under the MIT License",
             "CC0-1.0": "This work is licensed under a Creative Commons CC0 1.0 Universal License"}
    found |= {"MIT-short": "is MIT licensed", "BSD-style": "BSD-style license",
              "Unlicense": "This is free and unencumbered software released into the public domain"}
    found |= {f"{name}-identifier": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS}
    for version in ("1.0", "2.0"):
        found[f"EPL-{version}"] = ("This program and the accompanying materials are made available under the terms of the "
                                   f"Eclipse Public License v{version}")
    for kind in ("GPL", "LGPL", "AGPL"):
        for version in "123" if kind == "GPL" else "23" if kind == "LGPL" else "3":
            found[f"{kind}-{version}.0-short"] = f"GNU {kind} v{version}"
    for version in ("1.0", "1.1", "2.0"):
        found[f"Apache-{version}"] = f"Licensed under the Apache License, Version {version}"
        found[f"MPL-{version}"] = ("This Source Code Form is subject to the terms of the Mozilla Public License, "
                                   f"v. {version}")
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1 3"),
                                  ("AGPL", "Affero ", "3")):
        for version in versions.split():
            name = f"{short}-{version if '.' in version else version + '.0'}"
            found[name] = f"This work is licensed under the GNU {kind}General Public License, version {version}"
            found[f"{name}-or-later"] = (
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
                f"General Public License as published by the Free Software Foundation, either version {version} of the "
                "License, or (at your option) any later version")
    for parts in ("", "-NC", "-ND", "-SA", "-NC-ND", "-NC-SA"):
        long = parts.replace("NC", "NonCommercial").replace("SA", "ShareAlike")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            whole = long.replace("ND", "NoDerivatives" if version == "4.0" else "NoDerivs")
            kind = {"4.0": " International", "3.0": " Unported"}.get(version, " Generic")
            found[f"CC-BY{parts}-{version}"] = f"Licensed under CC BY{parts} {version}"
            found[f"CC-BY{parts}-{version}-notice"] = (
                f"This work is licensed under a Creative Commons Attribution{whole} {version}{kind} License")
    return found


def published() -> dict[str, str]:
    """All notices, and whole license texts as ``<license>-text``."""
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return notices() | {f"{path.stem}-text": path.read_text("utf-8") for path in texts}


def _words(texts: pa.Array) -> Words:
    return find_words(texts, PUNCTUATION, fold=True)


class Index:
    """Winnowed fingerprints of the templates: sorted hashes, each with its template and word."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        words = _words(pa.array(list(templates.values()), pa.string()))
        self.words = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        self.telling = _words(pa.array([" ".join(TELLING)])).hashes
        self.naming = _words(pa.array([" ".join(NAMES)])).hashes
        runs, at = words.runs(GRAM)
        cuts, found = np.searchsorted(at, words.offsets), set()
        for k in range(len(self.names)):
            own = runs[cuts[k] : cuts[k + 1]]
            for low in range(max(1, len(own) - WINNOW + 1)):
                if len(own):
                    least = low + int(own[low : low + WINNOW].argmin())
                    found.add((int(own[least]), k, least))
        rows = sorted(found)
        self.hashes = np.array([r[0] for r in rows], np.uint64)
        self.template, self.place = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
        self.prints = np.bincount(self.template, minlength=len(self.names))
        self.known = np.zeros(1 << 20, bool)
        self.known[(self.hashes & np.uint64(0xFFFFF)).astype(int)] = True

    def candidates(self, words: Words, coverage: float = COVERAGE) -> list[tuple[int, int, int, int]]:
        """(row, template, first and last word of the row where it may begin) wherever fingerprints propose a template."""
        runs, at = words.runs(GRAM)
        maybe = np.flatnonzero(self.known[(runs & np.uint64(0xFFFFF)).astype(np.int64)])
        low, high = (np.searchsorted(self.hashes, runs[maybe], side) for side in ("left", "right"))
        hits = high - low
        own = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        place = np.repeat(at[maybe], hits)
        row = np.searchsorted(words.offsets, place, "right") - 1
        template, begin = self.template[own], place - words.offsets[row] - self.place[own]
        order = np.lexsort((begin, template, row))
        row, template, begin = row[order], template[order], begin[order]
        cuts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(template, prepend=-1))
        kept = []
        for a, b in zip(cuts, [*cuts[1:], len(row)]):
            k, begins = int(template[a]), begin[a:b]
            size = len(self.words[k])
            if size <= NOTICE:
                last = None
                for first in begins.tolist():
                    if last is None or first - last > BAND:
                        kept.append((int(row[a]), k, first, first))
                        last = first
                continue
            # Each changed word breaks GRAM runs; half of the rest allows for uneven fingerprints.
            least = max(2, (1 - GRAM * (1 - coverage)) / 2 * self.prints[k])
            while len(begins) >= least:
                near = np.searchsorted(begins, begins + int(DRIFT * size), "right") - np.arange(len(begins))
                best = int(near.argmax())
                if near[best] < least:
                    break
                first, last = int(begins[best]), int(begins[best + near[best] - 1])
                kept.append((int(row[a]), k, first, last))
                begins = begins[(begins < first - size // 2) | (begins > last + size // 2)]
        return kept

    def match(self, k: int, text: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
        """(matched words, first, end) of template ``k`` in the text; no words if those that tell licenses apart differ."""
        own = self.words[k]
        if len(own) <= NOTICE:
            matched, low, high = align(own, text, first)
            same = np.array_equal(*(part[np.isin(part, self.telling)] for part in (own, text[low:high])))
            return (matched if same else 0), low, high
        matched, low, high = shared(own, text, max(0, first), last + len(own))
        have, wanted = (Counter(part[np.isin(part, self.naming)].tolist()) for part in (text[low:high], own))
        return (0 if any(n > wanted[word] + REMARKS for word, n in have.items()) else matched), low, high


def shared(template: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """(matched words, first, end) of the runs of ``GRAM`` words that a whole text shares in order with ``text[low:high]``."""
    runs = [list(zip(*(part[k:].tolist() for k in range(GRAM)))) for part in (template, text[low:high])]
    blocks = [b for b in SequenceMatcher(None, *runs, autojunk=False).get_matching_blocks() if b.size]
    matched = done = 0
    for block in blocks:
        end = block.a + block.size + GRAM - 1
        matched += end - max(done, block.a)
        done = end
    return (matched, low + blocks[0].b, low + blocks[-1].b + blocks[-1].size + GRAM - 1) if blocks else (0, low, low)


def align(template: np.ndarray, text: np.ndarray, begin: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, end) of the best alignment of a template that begins near word ``begin`` of the text.

    Each template word may match a text word at most ``band`` off the diagonal; a match counts 3, a word
    skipped on either side costs 1.
    """
    width = 2 * band + 1
    before = [(0, 0, -1, -1)] * width  # score, matched, first and last word of the best way to each diagonal
    best = (0, 0, -1, -1)
    for i in range(len(template)):
        now = []
        for d in range(width):
            j = begin + i + d - band
            score, matched, first, last = before[d]
            if 0 <= j < len(text) and text[j] == template[i]:
                way = (score + 3, matched + 1, j if first < 0 else first, j)
            else:
                way = (score - 1, matched, first, last)
            if d + 1 < width and before[d + 1][0] - 1 > way[0]:
                way = (before[d + 1][0] - 1, *before[d + 1][1:])
            if d and now[-1][0] - 1 > way[0]:
                way = (now[-1][0] - 1, *now[-1][1:])
            now.append(way if way[0] > 0 else (0, 0, -1, -1))
        best = max([best, *now], key=lambda way: way[0])
        before = now
    return best[1], best[2], best[3] + 1


MATCH = "doc_id long, license string, coverage double, n_matched int, start long, end long"


def scan(docs: DataFrame, templates: Mapping[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, license, coverage, n_matched, start, end) for each notice found in ``docs`` (doc_id, text).

    ``coverage`` is the matched part of the template's words; the span is in code points, end exclusive.
    Case and punctuation do not count.  Where templates overlap in a text, the one with more matched words
    is reported.  Null and empty texts hold none; repeated rows are reported each.
    """
    index = Index(published() if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, ids = _words(batch.column("text")), batch.column("doc_id").to_pylist()
            found: dict[int, list[tuple[int, float, int, int]]] = {}
            for row, template, *begins in index.candidates(words, coverage):
                own = index.words[template]
                matched, first, end = index.match(
                    template, words.hashes[words.offsets[row] : words.offsets[row + 1]], *begins)
                if matched and matched >= coverage * len(own):
                    found.setdefault(row, []).append((matched, matched / len(own), first, end, template))
            rows = []
            for row, spans in found.items():
                low, kept = words.bounds[row], []
                for matched, part, first, end, template in sorted(spans, key=lambda s: (-s[0], -s[1], s[2], s[4])):
                    if all(end <= a or b <= first for a, b in kept):
                        kept.append((first, end))
                        at = words.offsets[row]
                        start = len(bytes(words.data[low : words.starts[at + first]]).decode())
                        size = len(bytes(words.data[words.starts[at + first] : words.ends[at + end - 1]]).decode())
                        rows.append((ids[row], index.names[template], part, matched, start, start + size))
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [part.split()[0] for part in MATCH.split(", ")])

    return documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, MATCH)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document of the table."""
    return scan(spark.read.parquet(f"{root}/documents.parquet"))
