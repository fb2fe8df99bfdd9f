"""Quality scores from how well texts compress with known good and known bad text.

A zstandard dictionary is trained on texts labelled good and another one on
texts labelled bad. A text that compresses better with the first reads like
good text. Whole texts are compressed in blocks, so that the dictionary counts
from the first to the last block. The two sizes, relative to each other and to
the text, give a probability by logistic regression.

Learning uses bounded samples of the labelled rows: ``DICTIONARY_ROWS`` of each
class, of which ``DICTIONARY_CHARS`` characters each, and ``FIT_ROWS`` whole
texts for the regression. Lines that several sampled texts share say little
about quality and are left out of the dictionaries. Samples are drawn by a hash
of the id, so repeated runs give equal scores.

A null text is scored as an empty one. Labels that are null or contradict each
other for one id are ignored. Where no labels of one class remain, every score
is 0.5.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import in_fold, map_text, read_documents

DICTIONARY_ROWS = 1500
DICTIONARY_CHARS = 20_000
DICTIONARY_BYTES = 32 << 10
FIT_ROWS = 5000
#: Length of the samples that a dictionary is trained on.
SAMPLE_BYTES = 200
BLOCK_BYTES = 2048
LEVEL = 3
#: Texts with a lower score are rejected.
MIN_SCORE = 0.3


def labelled(labels: DataFrame) -> DataFrame:
    """(doc_id, quality) for ids whose labels agree."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
    return known.agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).filter("quality = most").drop("most")


def train_dictionary(texts: list[str], common: set[str]) -> bytes:
    """Content of a dictionary for texts like these."""
    lines = dict.fromkeys(line for text in texts for line in text.split("\n") if line and line not in common)
    raw = [line.encode() for line in lines]
    chunks = [r[i: i + SAMPLE_BYTES] for r in raw for i in range(0, len(r), SAMPLE_BYTES)]
    size = min(DICTIONARY_BYTES, sum(map(len, chunks)) // 10)
    if size < 1024:  # too little to train on: the text itself is the dictionary
        return b"\n".join(chunks) or b"\n" * 8
    return zstandard.train_dictionary(size, chunks).as_bytes()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False)


def compressed_sizes(text: str, compressors) -> tuple[int, list[int]]:
    """Bytes of the whole text, and compressed with each dictionary."""
    raw = text.encode()
    blocks = [raw[i: i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)] or [b""]
    return len(raw), [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def features(size: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log ratio of the compressed sizes, compressibility and length, with their products."""
    size = np.maximum(size, 1)
    ratio, dense = np.log((good / size + 0.01) / (bad / size + 0.01)), np.log(bad / size + 0.01)
    one = [ratio, dense, np.exp(-np.minimum(np.log(size), 9) / 2)]
    return np.column_stack([np.ones(len(size)), *one, *(one[i] * one[j] for i in range(3) for j in range(i, 3))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression on standardised columns; the first column is constant."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    mean[0], scale[0] = 0, 1
    z, w = (x - mean) / scale, np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, z @ w).sum() - y @ (z @ w) + w @ penalty @ w / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        # A full Newton step can overshoot where the classes are almost separate.
        size = next((s for s in 0.5 ** np.arange(30) if loss(w + s * step) < loss(w)), 0)
        w = w + size * step
        if size * np.abs(step).max() < 1e-6:
            break
    w /= scale
    w[0] -= (w[1:] * mean[1:]).sum()
    return w


def _with_sizes(docs: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    def work():
        compressors = [_compressor(d) for d in dictionaries]

        def sizes(texts: list[str]) -> dict[str, pa.Array]:
            found = [compressed_sizes(t, compressors) for t in texts]
            return {"n_bytes": pa.array([n for n, _ in found]), "good_bytes": pa.array([s[0] for _, s in found]),
                    "bad_bytes": pa.array([s[1] for _, s in found])}

        return sizes

    return map_text(docs, "n_bytes long, good_bytes long, bad_bytes long", work)


def fit(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Dictionaries and weights learned from labelled documents; None without labels of both classes."""
    known = labelled(labels).withColumn("draw", F.xxhash64("doc_id"))
    for_fit = F.col("draw") % 2 == 0  # the dictionaries would flatter the texts that they are made of
    chosen = known.filter(for_fit).orderBy("draw", "doc_id").limit(FIT_ROWS)
    text = docs.select("doc_id", "text").filter("text is not null")
    samples = []
    for quality in (1, 0):
        some = known.filter(~for_fit & (F.col("quality") == quality)).orderBy("draw", "doc_id").limit(DICTIONARY_ROWS)
        rows = text.join(F.broadcast(some), "doc_id").select("doc_id", F.substring("text", 1, DICTIONARY_CHARS).alias("text"))
        samples.append([r.text for r in sorted(rows.collect())])
    if not all(samples):
        return None
    seen = Counter(line for sample in samples for t in sample for line in set(t.split("\n")))
    common = {line for line, n in seen.items() if n > 1}
    dictionaries = tuple(train_dictionary(s, common) for s in samples)
    fitted = _with_sizes(text.join(F.broadcast(chosen), "doc_id"), dictionaries)
    rows = np.array(sorted(map(tuple, fitted.select("quality", "n_bytes", "good_bytes", "bad_bytes").collect())), float)
    if not len(rows):
        return None
    weights = fit_logistic(features(*rows[:, 1:].T), rows[:, 0])
    return {"dictionaries": dictionaries, "weights": weights.tolist()}


def score_quality(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that a text is good."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    def work():
        compressors = [_compressor(d) for d in model["dictionaries"]]
        weights = np.array(model["weights"])

        def scores(texts: list[str]) -> dict[str, pa.Array]:
            found = np.array([(n, *s) for n, s in (compressed_sizes(t, compressors) for t in texts)], float)
            z = features(*found.reshape(-1, 3).T) @ weights
            return {"score": pa.array([1 / (1 + math.exp(-min(30.0, max(-30.0, v)))) for v in z])}

        return scores

    return map_text(docs, "score double", work)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of the ids that are not held out: those whose CRC-32 leaves 1 to 4 modulo 5."""
    return spark.read.parquet(f"{source_dir}/labels.parquet").filter(~in_fold("doc_id", 5, 0))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and verdict of every document; a fifth of the ids is held out from learning."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    scored = score_quality(docs, fit(docs, training_labels(spark, source_dir)))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
