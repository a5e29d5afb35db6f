"""Quality scores: held-out accuracy, and the fit against plain least squares.  Texts are made up."""

from random import Random

import numpy as np
import pytest

from blotter.llm import kernel_quality as kq


def rows(n: int = 900) -> list[tuple]:
    draw = Random(4)
    words = [a + b for a in "ka lo mi ru te sa né".split() for b in "na po ri du xe vo li".split()]
    out = []
    for i in range(n):
        own, good = draw.choices(words, k=draw.randint(5, 300)), i % 5 != 0
        if not good:
            kind = i // 5 % 3
            own = [w.upper() + "!!" for w in own] if kind == 0 else [w + "###" for w in own] if kind == 1 else own[:4] * 30
        out.append((i, " ".join(own), int(good), "clash"))
    return out


@pytest.fixture(scope="module")
def table(spark):
    odd = [(5000, None, None, ""), (5001, "", None, ""), (5002, " \n", 1, ""), (5003, "x" * 100_000, None, ""),
           (5003, "twice", None, ""), (None, "no id", None, "")]
    return spark.createDataFrame(rows() + odd, "doc_id long, text string, quality int, words string").repartition(4)


def test_held_out_documents_are_told_apart(table):
    scored = kq.judge(table.drop("quality"), table).withColumn("held_out", kq.fold_of() < 0).collect()
    truth = {i: good for i, _, good, _ in rows()}
    found = [(r["score"], truth[r["doc_id"]]) for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(scored) == 906 and all(0 <= r["score"] <= 1 for r in scored)
    assert len(found) > 120 and np.mean([(s >= kq.THRESHOLD) == bool(good) for s, good in found]) > 0.97


def test_labels_of_held_out_rows_change_nothing(table):
    from pyspark.sql import functions as F

    changed = table.withColumn("quality", F.when(kq.fold_of() < 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    read = lambda labels: sorted((str(r["doc_id"]), r["score"]) for r in kq.judge(table.drop("quality"), labels).collect())
    assert read(table) == read(changed)


def test_summed_equations_give_the_least_squares_fit():
    draw = np.random.default_rng(3)
    x, y = np.column_stack([np.ones(400), draw.normal(size=(400, 5))]), draw.random(400)
    parts = [np.column_stack([x[i::4], y[i::4]]) for i in range(4)]
    sums = np.stack([p.T @ p for p in parts])
    assert np.allclose(kq.solve(sums.sum(axis=0), 1e-9), np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)
    error = 0.0
    for k, own in enumerate(parts):
        rest = np.concatenate([p for i, p in enumerate(parts) if i != k])
        weights = np.linalg.lstsq(rest[:, :-1], rest[:, -1], rcond=None)[0]
        error += ((own[:, :-1] @ weights - own[:, -1]) ** 2).sum()
    assert np.isclose(kq.left_out_error(sums, 1e-9), error)


def test_shares_never_fall():
    assert np.allclose(kq.rising_shares(np.array([2, 2, 1, 4]), np.array([1, 0, 1, 2])), [0.25, 0.25, 0.6, 0.6])


def test_no_labels_and_no_documents(table, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(abs(r["score"] - 0.5) < 0.01 for r in kq.judge(table.drop("quality"), none).collect())
    good = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    assert all(r["score"] > 0.9 for r in kq.judge(table.drop("quality"), good).collect())
    assert kq.judge(table.drop("quality").limit(0), none).count() == 0
