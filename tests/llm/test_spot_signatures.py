"""Fingerprints against plain loops; edited texts are half alike."""

import hashlib
import random

from pyspark.sql import functions as F

from shoplake.llm import spot_signatures as ss
from tests.llm.rows import ODD, documents, saved


def corpus(seed=1, n=60):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("bdfgklmprstvz") for _ in range(draw.randint(3, 8)))
    return [(7 * i, " ".join(draw.choice([word(), word(), draw.choice(ss.COMMON_WORDS)]) for _ in range(draw.randint(60, 200)))) for i in range(n)]


def words_of(text):
    return text.lower().translate({ord(c): None for c in ss.PUNCTUATION}).split()


def plain_chains(text, hashes):
    """(anchor, content word, next content word) after each run of common words, and (content word, next one) where
    the last four words were no anchors and the hash is chosen."""
    words = words_of(text)
    content = [i for i, w in enumerate(words) if w not in ss.COMMON_WORDS]
    follow = dict(zip(content, [*content[1:], None]))
    after = lambda i: words[follow[i]] if follow[i] is not None else None
    return {(words[i - 1], words[i], after(i)) for i in content if i and words[i - 1] in ss.COMMON_WORDS} | {
        (words[i], after(i)) for i in content if i >= 4 and {*range(i - 4, i)} <= {*content} and hashes[words[i]] % 4 == 0}


def hashes_of(spark, texts):
    words = spark.createDataFrame([(w,) for w in {w for t in texts for w in words_of(t)}], "w string")
    return dict(map(tuple, words.select("w", F.hash("w")).collect()))


def test_report(spark, tmp_path):
    rows = corpus()
    got = {r.doc_id: r for r in ss.fingerprint_report(spark, saved(documents(spark, rows).repartition(7), tmp_path)).collect()}
    texts = dict(rows)
    order = sorted(texts, reverse=True)
    edit = lambda i, after: texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[after][: len(texts[i]) // 2]
    turns = list(zip(order, order[1:] + order[:1]))
    hashes = hashes_of(spark, [*texts.values(), *(edit(*turn) for turn in turns)])
    for i, after in turns:
        text, edited = texts[i], edit(i, after)
        r = got[i]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (plain_chains(t, hashes) for t in (text, edited, texts[after]))
        assert len(r.fingerprint.split()) == len(a)
        assert abs(r.near_edited - len(a & b) / len(a | b)) < 1e-9
        assert abs(r.near_next - len(a & c) / len(a | c)) < 1e-9
        assert r.near_edited > r.near_next


def test_odd_rows_single_rows_and_empty_table(spark, tmp_path):
    got = ss.fingerprint_report(spark, saved(documents(spark, ODD), tmp_path / "odd")).collect()
    assert len(got) == len(ODD) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    same = [r.fingerprint for r in got if r.doc_id == 7]
    assert same[0] == same[1]
    one = ss.fingerprint_report(spark, saved(documents(spark, [(1, "the big cat")]), tmp_path / "one")).first()
    assert one.near_next == 1
    assert ss.fingerprint_report(spark, saved(documents(spark, []), tmp_path / "none")).count() == 0


def test_long_texts_with_few_anchors_keep_their_likeness(spark, tmp_path):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("bdfgklmprstvz") for _ in range(6))
    rows = [(i, "THE!! " * (i % 2) + " ".join(word() for _ in range(3000))) for i in range(8)]
    got = ss.fingerprint_report(spark, saved(documents(spark, rows), tmp_path)).collect()
    assert min(r.near_edited for r in got) > 0.3 and max(r.near_next for r in got) < 0.05


def test_search_equals_comparing_all(spark):
    draw = random.Random(5)
    sets = [sorted(draw.sample(range(60), draw.choice([0, 1, 4, 9, 10, 11, 20]))) for _ in range(30)]
    for s in sets[:25]:
        sets += [sorted({*s, draw.randrange(70)} - {draw.choice(s or [0])}), s, sorted({*s, draw.randrange(70)})]
    rows = spark.createDataFrame([(i, s, "other") for i, s in enumerate(sets)], "row_key long, signatures array<int>, n string")
    for least in (0.8, 0.6):
        members, pairs = ss.similar_fingerprints(rows, least)
        first = {tuple(s): i for i, s in reversed(list(enumerate(sets)))}
        assert dict(map(tuple, members.collect())) == {i: first[tuple(s)] for i, s in enumerate(sets)}
        names = sorted(i for s, i in first.items() if s)
        same = lambda a, b: len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]})
        want = {(a, b): same(a, b) for a in names for b in names if a < b and same(a, b) >= least}
        assert {(p[0], p[1]): p[2] for p in pairs.collect()} == want and want
