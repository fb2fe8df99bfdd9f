"""Byte-level BPE against an independent encoder, and exact round trips."""

import hashlib
import os

import tiktoken

from shoplake.llm import byte_bpe
from tests.llm.rows import ODD, documents, saved

TEXTS = [t or "" for _, t in ODD] + [
    "I'll say it's 12345 o'clock…", "ab" * 400, "=" * 777 + "-=" * 90, "   \n\n  x", "naïve über straße",
    "\ttab　wide", "𝔘𝔫𝔦code \U0001f600‍\U0001f600", "x" * 47 + " " + "y" * 49,
]


def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def library(table):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text():
    table = ranks()
    coder, other = byte_bpe.ByteBpe(table), library(table)
    for text in TEXTS:
        ids = coder.encode(text)
        assert ids == other.encode_ordinary(text), text[:40]
        assert coder.decode(ids) == text.encode()


def test_both_merges_agree():
    table = ranks()
    for text in TEXTS:
        for word in text.encode().split():
            assert byte_bpe.merge_short(word, table) == byte_bpe.merge_long(word, table)


def test_report_over_odd_rows(spark, tmp_path):
    rows = list(enumerate(TEXTS)) + [(None, None)]
    got = {r.doc_id: r for r in byte_bpe.encoding_report(spark, saved(documents(spark, rows), tmp_path)).collect()}
    other = library(ranks())
    for i, text in enumerate(TEXTS):
        ids = other.encode_ordinary(text)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[None].n_tokens == 0


def test_arrays_of_ids_and_empty_tables(spark):
    docs = documents(spark, [(1, "hello world"), (2, None)]).selectExpr("*", "1 as token_ids")
    out = byte_bpe.encode_documents(docs, ranks())
    want = library(ranks()).encode_ordinary("hello world")
    assert [r.token_ids for r in out.orderBy("doc_id").collect()] == [want, []]
    assert byte_bpe.encode_documents(docs.limit(0), ranks()).count() == 0
