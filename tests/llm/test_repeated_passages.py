"""Repeated passages against a plain search for all strings of the least length."""

import hashlib
import random

import numpy as np

from shoplake.llm import repeated_passages as rp
from shoplake.llm.text import Powers, with_row_key
from tests.llm.rows import ODD, documents, saved


def plain_cut(texts, n=100):
    """(bytes, removed, runs, digest) of each text, in order."""
    seen, out = set(), []
    for raw in texts:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - n + 1):
            if raw[i: i + n] in seen:
                gone[i: i + n] = True
            seen.add(raw[i: i + n])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed=1):
    """Made-up texts with shared passages, cut copies, repeats within a text and periodic text."""
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice("abcdeé  \n") for _ in range(n))
    passages = [text(n) for n in (99, 100, 101, 130, 400)]
    out = [text(draw.randint(0, 900)) for _ in range(40)]
    for _ in range(120):
        p = draw.choice(passages)
        a, b = sorted((draw.randint(0, len(p)), draw.randint(0, len(p))))
        out.append(text(draw.randint(0, 150)) + draw.choice([p, p[a:], p[:b], p[a:b]]) + text(draw.randint(0, 150)))
    out += ["ab" * 300, "x" * 250, "x" * 99, "x" * 100, passages[4] * 3, out[3], out[3][:200] + "!" + out[3][200:]]
    draw.shuffle(out)
    return out


def test_result_equals_plain_search(spark, tmp_path):
    texts = corpus()
    got = rp.repeated_passage_report(spark, saved(documents(spark, list(enumerate(texts))).repartition(5), tmp_path)).collect()
    want = plain_cut([t.encode() for t in texts])
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(want))


def test_long_texts_are_searched_in_pieces(spark, monkeypatch):
    import pyarrow as pa

    text = "".join(corpus(2))
    whole = list(rp.text_anchors(pa.array([text, "short", text[500:]]), 100, Powers()))
    monkeypatch.setattr(rp, "SEARCH_BYTES", 5000)
    pieces = list(rp.text_anchors(pa.array([text, "short", text[500:]]), 100, Powers()))
    rows = lambda parts: sorted(zip(*(np.concatenate(x).tolist() for x in zip(*parts))))
    assert len(pieces) > 5 and rows(pieces) == rows(whole)


def test_suffixes_are_sorted():
    draw = random.Random(3)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 12))) for _ in range(300)]
    before = np.array([draw.randint(0, len(t)) for t in texts])
    group = np.sort(np.array([draw.randint(0, 9) for _ in texts]))
    s = rp.Suffixes(texts, before, Powers())
    for way, side in ((1, lambda i: texts[i][before[i]:]), (-1, lambda i: texts[i][: before[i]][::-1])):
        assert s.sort(group, way).tolist() == sorted(range(300), key=lambda i: (group[i], side(i), i))


def test_odd_rows_and_empty_table(spark):
    docs = with_row_key(spark, documents(spark, ODD).selectExpr("*", "1 as spans", "2 as kept"))
    got = rp.remove_repeated_passages(spark, docs).orderBy("row_key").collect()
    want = plain_cut([(r.text or "").encode() for r in docs.orderBy("row_key").collect()])
    assert [hashlib.sha256(r.kept).hexdigest() for r in got] == [w[3] for w in want]
    assert rp.remove_repeated_passages(spark, docs.limit(0)).count() == 0
