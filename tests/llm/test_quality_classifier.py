"""Compression classifier: held-out accuracy on made-up good and bad text, odd rows, missing labels."""

import random

import numpy as np

from shoplake.llm import quality_classifier as qc
from shoplake.llm.text import in_fold
from tests.llm.rows import ODD, documents, saved


def made_up(n, seed=3):
    """(id, text, quality): sentences, or runs of symbols and repeated words."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        some = [draw.choice(words) for _ in range(draw.randint(30, 200))]
        bad = i % 4 == 0
        yield i, (" ".join(w + "%%#" for w in some) if i % 8 else " ".join(some[:1] * 80)) if bad else " ".join(some) + ".", 1 - bad


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rows = list(made_up(400))
    folder = saved(documents(spark, [r[:2] for r in rows] + [(1000 + (i or 0), t) for i, t in ODD]), tmp_path)
    labels = [(i, q, 0) for i, _, q in rows] + [(None, 1, 0), (5, None, 0), (1001, 0, 0), (1001, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = qc.quality_report(spark, folder).collect()
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    truth = {i: q for i, _, q in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 40
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)


def test_missing_labels_and_empty_tables(spark):
    docs = documents(spark, [(1, "a"), (2, None)]).selectExpr("*", "7 as score")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert qc.fit(docs, none) is None
    assert [r.score for r in qc.score_quality(docs, None).collect()] == [0.5, 0.5]
    model = qc.fit(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert model is None
    assert docs.filter(in_fold("doc_id", 5, 0)).count() <= 2


def test_regression_settles_with_far_outliers():
    """The weights are at the optimum: no small change of them makes the labels likelier."""
    for seed in range(10):
        draw = np.random.default_rng(seed)
        a = draw.standard_t(2, (3000, 2))
        y = (a[:, 0] + a[:, 1] ** 2 / 5 + draw.normal(0, 0.05, len(a)) > 0.3).astype(float)
        x = np.column_stack([np.ones(len(a)), a, a ** 2, a[:, 0] * a[:, 1]])
        scale = np.append(1, x[:, 1:].std(0))
        weights = qc.fit_logistic(x, y)

        def loss(w):
            return np.logaddexp(0, x @ w).sum() - y @ (x @ w) + 0.05 * ((w * scale)[1:] ** 2).sum()

        assert all(loss(weights) <= loss(weights + move / scale) + 1e-3 for move in draw.normal(0, 0.1, (50, 6)))
