"""Quality rules: counts against plain loops, and the learned verdict on made-up votes."""

import random
import re

from shoplake.llm import quality_rules as qr
from tests.llm.rows import ODD, documents, saved


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1}
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_loops(spark, tmp_path):
    draw = random.Random(4)
    texts = [t for _, t in ODD] + [" ".join(draw.choice("ab") for _ in range(n)) for n in (7, 8, 9, 40, 90)]
    texts += [" x\x1f y\x0bz\r\nq\n\nq\nq ", "one two three four five six seven eight nine\n" * 4 + "tail #*$%&|<>"]
    got = qr.quality_rules_report(spark, saved(documents(spark, list(enumerate(texts))), tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in qr.COUNTS) == want, texts[r.doc_id]
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r.base_failed == failed and not (failed and r.kept)


def test_accurate_rules_outweigh_a_random_one():
    draw, patterns = random.Random(1), {}
    for _ in range(5000):
        good = draw.random() < 0.8
        rule = lambda accuracy: "-" if draw.random() < 0.2 else str(int(good == (draw.random() < accuracy)))
        p = rule(0.95) + rule(0.9) + rule(0.9) + rule(0.5)
        patterns[p] = patterns.get(p, 0) + 1
    learned = qr.fit_accuracies(patterns)
    assert learned["1110"] > 0.9 and learned["0001"] < 0.1
    assert qr.fit_accuracies({}) == {}


def test_good_text_stays_and_junk_goes(spark, tmp_path):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 9))) for _ in range(120))
    rows = [(i, prose() if i % 5 else " ".join(w + "%%" for w in prose().split())) for i in range(200)]
    got = qr.quality_rules_report(spark, saved(documents(spark, rows), tmp_path)).collect()
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in got) == len(got)


def test_empty_table_and_clashing_names(spark):
    docs = documents(spark, [(1, "a b")]).selectExpr("*", "'x' as words", "9 as n_words")
    assert qr.count_text(docs).first().n_words == 2
    assert qr.judge(qr.votes(qr.count_text(docs.limit(0)))).count() == 0
