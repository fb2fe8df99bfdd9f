"""Token groups and counts of pairs against plain loops over the tokenizers' own output."""

import hashlib
import os
from collections import Counter
from random import Random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import token_alignment
from shoplake.llm.text import byte_letters
from tests.llm.rows import ODD, documents, saved

# Made-up texts: other scripts, special tokens, characters that one tokenizer changes, long words without a common cut.
TEXTS = ["a  b", "  two  ", "<s> x </s><|endoftext|>", "mark ▁ here", "a\x00b\r\n\tc", "naïve 漢字かな 🙂🙂 ﬁn", "%%%%====" * 40,
         "x" * 3001, "0123456789" * 100, " " * 999 + "end", "the cat", "the cat", "the cat sat on the mat", "Ünïcödé" * 30]


def plain_tokens(text, first, second):
    """(id, bytes) lists of both tokenizers; none if a tokenizer changes the text."""
    letters = byte_letters()
    a = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a.ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    same = text and all(b"".join(x for _, x in t) == (" " + text).encode() for t in (a, b))
    return (a, b) if same else ([], [])


def plain_groups(a, b):
    groups, i, j, at_a, at_b, now = [], 0, 0, 0, 0, ([], [])
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            now[0].append(a[i][0])
            at_a, i = at_a + len(a[i][1]), i + 1
        else:
            now[1].append(b[j][0])
            at_b, j = at_b + len(b[j][1]), j + 1
        if at_a == at_b:
            groups.append(now)
            now = ([], [])
    return groups


def plain_report(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens = [plain_tokens(t or "", first, second) for t in texts]
    groups = [plain_groups(*t) for t in tokens]
    links = [Counter((x, y) for g in gs for x in g[0] for y in g[1]) for gs in groups]
    count = Counter(p for own in links for p in own)
    highest = {}
    for (x, _), n in count.items():
        highest[x] = max(n, highest.get(x, 0))
    join = lambda g: ",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1]))
    return [(len(a), len(b), len(gs), own.total(), sum(n for p, n in own.items() if count[p] == highest[p[0]]),
             sum(n * count[p] for p, n in own.items()), hashlib.sha256(";".join(map(join, gs)).encode()).hexdigest() if a else "")
            for (a, b), gs, own in zip(tokens, groups, links)]


def test_report_equals_plain_loops(spark, tmp_path):
    draw = Random(2)
    words = ["the", "cat", "tokenization", "über", "漢", "3.14", "\n\n", "--", "Zzyzx"]
    texts = TEXTS + [t for _, t in ODD] + [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(60)]
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("source", "links").repartition(5)
    got = sorted(map(tuple, token_alignment.alignment_report(spark, saved(docs, tmp_path)).collect()))
    assert got == [(i, *row) for i, row in enumerate(plain_report(texts))]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        return token_alignment.Aligner(token_alignment.ByteBpeTokens(f.read()), token_alignment.PieceTokens(g.read()))


def test_very_long_white_space(aligner):
    n = 1_500_000
    found = aligner.align(["\n" * n + "end", "a b"])
    assert found["n_b"][0] > n and found["n_a"].min() > 1 and found["times"].sum() == found["n_links"].sum()


def test_texts_taken_together_or_alone(aligner):
    whole = aligner.align(TEXTS)
    ends = [0, *whole["ends"].tolist()]
    for i, text in enumerate(TEXTS):
        alone = aligner.align([text])
        assert alone["groups_sha256"][0] == whole["groups_sha256"][i] and alone["n_links"][0] == whole["n_links"][i]
        for c in ("pairs", "times"):
            assert alone[c].tolist() == whole[c][ends[i]: ends[i + 1]].tolist()
        assert alone["times"].sum() == alone["n_links"][0]


def test_empty_table(spark, tmp_path):
    assert token_alignment.alignment_report(spark, saved(documents(spark, []), tmp_path)).count() == 0
