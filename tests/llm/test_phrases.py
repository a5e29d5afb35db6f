"""Phrases of each language against counts of every phrase, on made-up texts."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from blotter.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list[tuple]:
    draw = Random(6)
    words = "Ka lo MI ru te é ß na po (ri) du".split()
    fixed = ["new york city", "new york", "as well as", "É é", "x y z"]
    rows = []
    for i in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(1, 40))]
        text = "".join(p + draw.choice([" "] * 9 + [", ", "\n", "! ", "\t "]) for p in parts)
        rows.append((text, draw.choice(["en", "fr", None]), "clash"))
    odd = [None, "", " \t\n", "a", "a b", "..,", "A a a a a a a a a a a a a a", "und und und " * 9, "x y z " * 5000]
    return rows + [(text, lang, "clash") for text in odd for lang in ("en", "de", None, "")]


def counted(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The same phrases, by counting all of them."""
    found, sizes = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        own = []
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], a)
        for p, a in frequent.items():
            if longer[p] and 100 * longer[p] >= 50 * a:
                continue
            cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("budget,slots,top", [(1 << 20, 1 << 10, 2000), (500, 4, 2000), (3000, 64, 7)])
def test_phrases_match_a_count_of_all(spark, budget, slots, top):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string, key string").repartition(5)
    found = phrases.collocations(docs, top=top, budget=budget, slots=slots)
    expected = counted(rows, phrases.LEAST, top)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len(expected) > 20


def test_no_documents_have_no_phrases(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(none).count() == 0
