"""Periodic runs against a search of all periods, on made-up texts."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa

from blotter.llm import periodic_runs
from blotter.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list[str]) -> list[tuple]:
    """(start, length, period) of every run, trying each period at each place."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        first = 0
        while first + period < n:
            end = first
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            if end > first and length >= max(24, 3 * period):
                found.setdefault((first, length), period)
            first = max(end, first) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list:
    draw = Random(7)
    some = lambda n, k=9: [f"{draw.choice('abcdefghé')}{draw.randrange(k)}" for _ in range(n)]
    rows = []
    for _ in range(150):
        period = draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 40, 64, 65, 130])
        unit = some(period, draw.choice([1, 9]))
        turns = unit * draw.choice([2, 3, 4, 9])
        rows.append(" ".join(some(draw.randrange(40)) + turns + unit[: draw.randrange(period)] + some(draw.randrange(40))))
    rows += [" ".join(draw.choices("ab", k=draw.choice([30, 100, 400]))) for _ in range(60)]
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    inner = " ".join((["x"] * 30 + ["y"]) * 4)
    rows += [None, "", " \n\t", "a", "a " * 23, "a " * 24, "a\n" * 3000, fibonacci[-1], inner, "a b a a b " * 20]
    return rows


def test_runs_match_a_search_of_all_periods(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, runs int").repartition(4)
    expected, best = {}, {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc] = (len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone))
        best[doc] = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
    found = periodic_runs.collapse(docs)
    assert {r[0]: (r[1], [tuple(x) for x in r[2]], r[3]) for r in found.collect()} == expected
    assert sum(len(runs) for _, runs, _ in expected.values()) > 120
    for r in periodic_runs.summary(found).collect():
        _, runs, text = expected[r["doc_id"]]
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best[r["doc_id"]])
        assert r["exponent_milli"] == (1000 * r["length"] // r["period"] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_periods_far_above_the_compared_part_of_a_block(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST", 16)
    monkeypatch.setattr(periodic_runs, "BATCH", 1 << 10)
    unit = [f"w{i}" for i in range(333)]
    words = find_words(pa.array(["p q r " + " ".join(unit * 4), " ".join(unit)]))
    assert periodic_runs.find_runs(words).tolist() == [[0, 3, 4 * 333, 333]]


def test_transforms_multiply_exactly():
    draw = np.random.default_rng(9)
    block = draw.integers(0, periodic_runs.PRIME, (5, 16)).astype(np.uint64)
    window = draw.integers(0, periodic_runs.PRIME, (5, 31)).astype(np.uint64)
    window[2, 4:20], window[4, 15:31] = block[2], block[4]
    assert np.array_equal(periodic_runs.restore(periodic_runs.transform(block)), block)
    assert periodic_runs.matches(block, window).tolist() == [[2, 4], [4, 15]]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summary(periodic_runs.collapse(none)).count() == 0
