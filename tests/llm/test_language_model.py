"""Language model: the unigram baseline and the forward recursion against plain loops, and held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from shoplake.llm import language_model as lm
from tests.llm.rows import ODD, documents, saved


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus(seed=1, n=160):
    """Made-up texts in two languages."""
    draw = random.Random(seed)
    tongues = [["".join(draw.choice(letters) for _ in range(draw.randint(1, 4))) for _ in range(150)] for letters in ("aeints", "oulmrd")]
    return [(i, " ".join(draw.choice(tongues[i % 2]) for _ in range(draw.randint(1, 90)))) for i in range(n)]


def test_scores_of_known_and_held_out_texts(spark, tmp_path):
    rows = corpus() + [(1000, None), (1001, ""), (1002, "Never seen WORDS é漢"), (1003, "aa bb " * 3000)]
    got = {r.doc_id: r for r in lm.language_model_report(spark, saved(documents(spark, rows), tmp_path)).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*words(text), None]
        assert got[i].held_out == held[i] and got[i].train_tokens == n
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert got[i].score < 0
    fresh = [got[i] for i in held if held[i] and i < 1000]
    assert len(fresh) > 10 and sum(r.score for r in fresh) > sum(r.base_score for r in fresh)


def random_model(seed=2):
    draw = np.random.default_rng(seed)
    part = lambda *shape: draw.dirichlet(np.ones(shape[-1]), shape[:-1])
    return {"start": part(lm.STATES), "move": part(lm.STATES, lm.STATES), "emit": part(lm.STATES, lm.CLASSES).T}


def test_forward_recursion_is_exact_for_texts_of_any_length():
    model, draw = random_model(), np.random.default_rng(3)
    texts = [draw.integers(0, lm.CLASSES, n) for n in (1, 2, 255, 256, 257, 700, 1300, 5)]
    for text, got in zip(texts, lm.sequence_logs(texts, model)):
        state, log = model["start"] * model["emit"][text[0]], 0.0
        for c in text[1:]:
            state = state @ model["move"] * model["emit"][c]
            log, state = log + math.log10(state.sum()), state / state.sum()
        assert math.isclose(got, log + math.log10(state.sum()), rel_tol=1e-9)


def test_training_raises_the_likelihood():
    draw, model = np.random.default_rng(4), random_model()
    texts = [(np.arange(n) * 3 + draw.integers(0, 2)) % 11 for n in (40, 300, 90, 7)]
    before = lm.sequence_logs(texts, model).sum()
    counts = lm.expected_counts(texts, model)
    assert math.isclose(counts[: lm.CLASSES].sum(), sum(map(len, texts)))
    assert math.isclose(counts[-1].sum(), len(texts))
    assert lm.sequence_logs(texts, lm.updated(counts)).sum() > before


def test_odd_rows_and_empty_table(spark, tmp_path):
    assert lm.language_model_report(spark, saved(documents(spark, ODD), tmp_path / "odd")).count() == len(ODD)
    assert lm.language_model_report(spark, saved(documents(spark, []), tmp_path / "none")).count() == 0
