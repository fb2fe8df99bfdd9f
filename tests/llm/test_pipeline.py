"""The pipeline keeps clean documents and acts on planted cases; all texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, documents, saved
from tests.llm.test_quality_classifier import made_up


def test_stages_act_on_their_input(spark, tmp_path):
    rows = list(made_up(340))
    good = [t for _, t, q in rows[:300] if q and len(t) > 400]
    host = [t for _, t, q in rows[300:] if q and len(t) > 400]
    rows, passage = rows[:300], host.pop()
    extra = [(1000, good[0]), (1001, good[1] + " tail"), (1002, f"{host[0]} é{passage}é {host[1]}"),
             (1003, f"{host[2]} é{passage}ß {host[3]}"), (1004, host[4] + " write to a.b@example.com")]
    docs = documents(spark, [r[:2] for r in rows] + extra)
    folder = saved(docs, tmp_path)
    spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        out.write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    quality = {i: q for i, _, q in rows}
    kept = [quality[i] for i in seen["quality classifier"] if i in quality]
    assert sum(kept) >= 0.97 * sum(quality.values()) and len(kept) - sum(kept) <= 8
    assert not {1000, 1001} & set(seen["near duplicates"]) and {1002, 1003, 1004} <= set(seen["near duplicates"])
    assert passage in seen["repeated passages"][1002].text and passage not in seen["repeated passages"][1003].text
    assert "[email]" in seen["personal data"][1004].text
    assert set(seen["packing"]) == set(seen["personal data"])


def test_odd_rows_pass_through(spark, tmp_path):
    folder = saved(documents(spark, ODD), tmp_path)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len({i for i, _ in ODD})


def test_columns_of_any_name_and_all_characters_stay(spark, tmp_path):
    """Replacement characters of a text stay when a passage is cut beside them; odd columns pass through."""
    draw = random.Random(9)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    passage = words(40)
    texts = [f"{words(30)} \ufffd {words(30)} é{passage}é {words(30)} \ufffd {words(30)}" for _ in range(4)]
    names = ["spans", "masked_text", "kept", "row_key", "score", "a.b"]
    docs = documents(spark, enumerate(texts)).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    folder = saved(docs, tmp_path)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        for r in out.collect():
            assert [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]
            assert r.text.count("\ufffd") == 2 and r.n_chars == len(r.text)
            assert (passage in r.text) == (r.doc_id == 0 or name != "repeated passages")
