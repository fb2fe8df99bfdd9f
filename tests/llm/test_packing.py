"""Packing: every id in exactly one piece, gapless sequences, no padding, ids as the tokenizer gives them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm import packing
from shoplake.llm.word_tokens import WordTokens
from tests.llm.rows import ODD, documents, saved

TEXTS = [t or "" for _, t in ODD] + ["It's 3.5% <|endoftext|>x a\x1fb \x1f \x1c\x1d c　d\x85e", "ΑΣ Σ́ İstanbul ﬁ é ́x"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_of_words_equal_ids_of_whole_texts():
    coder, whole = WordTokens(packing.read_definition()), tokenizer()
    for texts in (TEXTS, TEXTS[::-1], [], ["new words onlyhere"]):
        ids, starts = coder.encode(texts)
        got = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_common_words_are_merged_as_by_the_tokenizer(monkeypatch):
    draw, letters = random.Random(1), "aeinrstlETASO éèüößñçÀÉÜŒœšİſ'’-_.,;:!?#$%&*+/<=>0123456789µ²½ªŉ"
    words = ["".join(draw.choices(letters, k=draw.choice([1, 3, 8, 15, 60]))) for _ in range(30_000)]
    monkeypatch.setattr("shoplake.llm.word_tokens.KEPT_WORDS", 9_000)
    coder, whole = WordTokens(packing.read_definition()), tokenizer()
    for part in range(0, len(words), 5_000):
        texts = words[part: part + 5_000] + words[:100]
        ids, starts = coder.encode(texts)
        want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


def check_pieces(pieces, sizes, max_tokens):
    """pieces: (doc, start, length, sequence, offset)."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        by_doc[doc].append((start, length))
        by_sequence[sequence].append((offset, length))
    for doc, size in enumerate(sizes):
        assert sum(n for _, n in by_doc[doc]) == size
    for parts in [*by_doc.values(), *by_sequence.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    padding = 0
    for parts in by_sequence.values():
        n = sum(length for _, length in parts)
        assert n <= max_tokens
        padding += 0 if n & (n - 1) == 0 else max_tokens - n
    return padding


def test_pack_fills_all_sequences():
    draw = random.Random(5)
    for sizes in ([1], [2048], [5000, 1, 1], [700] * 100, [draw.randint(1, 9000) for _ in range(400)], []):
        assert check_pieces(packing.pack(sizes), sizes, 2048) == 0


def test_costs_are_balanced():
    draw = random.Random(6)
    sizes = [draw.randint(1, 1500) for _ in range(3000)]
    cost = defaultdict(float)
    for _, _, n, s, _ in packing.pack(sizes):
        cost[s] += n + n * n / packing.QUADRATIC
    full = [c for s, c in cost.items() if s < sum(sizes) // 2048]
    assert np.std(full) < 0.1 * np.mean(full)


def test_report_over_odd_rows(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100, None), (101, "word " * 9000)]
    got = packing.packing_report(spark, saved(documents(spark, rows), tmp_path)).collect()
    texts = {i: t or "" for i, t in rows}
    number = {d: k for k, d in enumerate(texts)}
    want = {d: tokenizer().encode(t, add_special_tokens=False).ids + [1] for d, t in texts.items()}
    check_pieces([(number[r.doc_id], r.start, r.length, r.sequence_id, r.offset) for r in got],
                 [len(want[d]) for d in texts], 2048)
    for r in got:
        ids = np.array(want[r.doc_id][r.start: r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and r.doc_tokens == len(want[r.doc_id])


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, []), packing.read_definition()).count() == 0
