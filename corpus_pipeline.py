"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes the
result of every stage to the shared folder and reads it back, so that a lost
executor repeats one stage at most.

Documents need ``doc_id`` and ``text``; all other columns pass through unchanged, whatever
their names, but for ``n_chars``, which follows the text. Null and empty texts are
documents like others. Repeated rows are near duplicates, of which one stays. An
empty table gives empty stages and no sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import near_duplicates, packing, personal_data, quality_classifier, repeated_passages
from shoplake.llm.text import read_documents, stored, with_row_key


def bare(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, where no operator's own columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("carried_columns"))


def restored(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with a new text if one is given."""
    changed = {} if text is None else {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("carried_columns").getField(c)).alias(c)
                         for c in docs.columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = quality_classifier.fit(docs, quality_classifier.training_labels(spark, sf_dir))
    scored = quality_classifier.score_quality(bare(docs), model)
    return restored(scored.filter(F.col("score") >= quality_classifier.MIN_SCORE), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return restored(near_duplicates.drop_near_duplicates(spark, bare(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; characters cut in two go, too."""
    cut = repeated_passages.remove_repeated_passages(spark, with_row_key(spark, bare(docs)), characters=True)
    return restored(cut, docs, F.when(F.col("n_spans") == 0, F.col("text")).otherwise(F.col("kept").cast("string")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by labels."""
    return restored(personal_data.mask_personal_data(bare(docs)), docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents."""
    return packing.pack_documents(docs, packing.read_definition())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
