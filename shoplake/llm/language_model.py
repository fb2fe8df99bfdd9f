"""Scores of texts under a hidden Markov language model trained on the corpus.

A text is its words, with A-Z in lower case, and an end token. Words fall into
classes: each of the ``OWN_CLASS`` most frequent ones is a class of its own, all
others share 256 classes by their last two bytes. Latent states emit classes and
follow each other; a word then has its smoothed share within its class. So the
model gives a proper probability to every text, unknown words included.

* Word counts come from all training documents.
* Baum-Welch: each round, all tasks add up the expected counts of their texts,
  Spark sums them over the partitions, and the sums are the next parameters.
  Texts are cut into stretches of ``STRETCH`` tokens for learning, and the first
  guess comes from stretches of ``SEED_TEXTS`` texts; ``ROUNDS`` rounds over all texts follow.
* Scoring uses the exact scaled forward recursion over the whole text. The
  stretches of a long text run side by side, once from each state, and are then
  joined.

Counts of the ``KNOWN_IN_TASKS`` most frequent words are sent to all tasks; the
other words of each text meet their counts in a join.

A null or empty text is an end token. Rows with a repeated or null id are texts
of their own. Without training documents all tokens are unknown and the score is
that of the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import Powers, in_fold, read_documents, slices, stored, text_buffer, with_row_key, word_hashes

STATES = 8
OWN_CLASS = 2048
KNOWN_IN_TASKS = 1 << 17
STRETCH = 256
ROUNDS = 6
SEED_TEXTS, SEED_ROUNDS, SEED_TOKENS = 400, 10, 1024
#: Class of the end token; own classes follow, then those by ending.
END = 0
CLASSES = 1 + OWN_CLASS + 256

_STATE_COLUMNS = [f"state_{k}" for k in range(STATES)]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for all words of ``docs``; words are hashes whose upper byte is the class by ending."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size = Powers(), [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for part in slices(batches):
            held.append(word_hashes(*text_buffer(part.column("text")), powers, by_ending=True)[0])
            size += len(held[-1])
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts and classes of frequent words, and what all classes add up to."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: dict[int, tuple[int, int]], n_texts: int):
        """``words``: most frequent first; ``endings``: tokens and distinct words by the upper byte of the hash."""
        own = words[:OWN_CLASS]
        tokens, distinct = np.zeros(256), np.zeros(256)
        for ending, (n, v) in endings.items():
            tokens[ending], distinct[ending] = n, v
        self.n_tokens = int(tokens.sum()) + n_texts
        self.n_distinct = int(distinct.sum()) + (n_texts > 0)
        self.n_texts = n_texts
        np.subtract.at(tokens, (own >> np.uint64(56)).astype(int), counts[:OWN_CLASS])
        np.subtract.at(distinct, (own >> np.uint64(56)).astype(int), 1)
        #: log10 of the denominator of a word's share in its class by ending
        self.ending_logs = np.log10(tokens + distinct + 1)
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.own = np.where(order < OWN_CLASS, order + 1, 0)  # class, or 0

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not among the frequent words) and class of each word."""
        classes = (words >> np.uint64(56)).astype(np.int64) + 1 + OWN_CLASS
        if not len(self.words):
            return np.zeros(len(words), np.int64), classes
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        own = np.where(found, self.own[at], 0)
        return np.where(found, self.counts[at], 0), np.where(own > 0, own, classes)


def fit_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_IN_TASKS).toArrow()
    endings = counts.groupBy(F.shiftrightunsigned("word", 56).alias("ending")).agg(F.sum("n").alias("n"), F.count("n").alias("v"))
    return Vocabulary(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(),
                      {r.ending: (r.n, r.v) for r in endings.collect()}, n_texts)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Classes of each text's tokens, sums over its frequent words, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["row_key", "learn", "n_tokens", "n_known", "count_logs", "class_logs", "classes", "others"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known = Powers(), shared.value
        for part in slices(batches):
            words, first = word_hashes(*text_buffer(part.column("text")), powers, by_ending=True)
            counts, classes = known.look_up(words)
            logs = np.log10(counts + 1.0)
            by_ending = classes > OWN_CLASS
            share = np.where(by_ending, logs - known.ending_logs[np.maximum(classes - 1 - OWN_CLASS, 0)], 0.0)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            end = np.insert(classes, first[1:], END).astype("<i2")
            at = first + np.arange(len(first))
            other = counts == 0
            others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(other)])[first], pa.int32()), pa.array(words[other].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("learn"), pa.array(np.diff(first) + 1), pa.array(sums(~other) + (known.n_texts > 0)),
                 pa.array(sums(logs) + np.log10(known.n_texts + 1.0)), pa.array(sums(share)),
                 pa.array([end[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()), others], names=names)

    return docs.select("row_key", "learn", "text").mapInArrow(
        run, "row_key long, learn boolean, n_tokens long, n_known long, count_logs double, class_logs double, classes binary, others array<long>")


def stretches(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into stretches, longest first: tokens (time, stretch), lengths, text and number in it."""
    cut = [(len(t[i: i + STRETCH]), k, i // STRETCH, t[i: i + STRETCH]) for k, t in enumerate(texts) for i in range(0, len(t), STRETCH)]
    cut.sort(key=lambda c: -c[0])
    codes = np.zeros((STRETCH, len(cut)), np.int64)
    for s, (n, _, _, tokens) in enumerate(cut):
        codes[:n, s] = tokens
    length, text, number = (np.array([c[i] for c in cut], np.int64) for i in range(3))
    return codes, length, text, number


def expected_counts(texts: list[np.ndarray], model: dict) -> np.ndarray:
    """Baum-Welch counts: emissions by class, then transitions, then first states; one column a state."""
    start, move, emit = model["start"], model["move"], model["emit"]
    codes, length, _, number = stretches(texts)
    alive = [int(np.searchsorted(-length, -t)) for t in range(STRETCH)]  # stretches longer than t
    steps = int(length[0])
    forward, scale = np.zeros((steps, len(length), STATES)), np.ones((steps, len(length)))
    for t in range(steps):
        n = alive[t]
        a = (forward[t - 1, :n] @ move if t else start) * emit[codes[t, :n]]
        scale[t, :n] = a.sum(1)
        forward[t, :n] = a / scale[t, :n, None]
    moves, after = np.zeros((STATES, STATES)), np.ones((len(length), STATES))
    for t in range(steps - 1, 0, -1):
        n = alive[t]
        ahead = emit[codes[t, :n]] * after[:n] / scale[t, :n, None]
        forward[t, :n] *= after[:n]
        moves += forward[t - 1, :n].T @ ahead
        after[:n] = ahead @ move.T
    forward[0] *= after
    real = np.arange(steps)[:, None] < length
    which, weight = codes[:steps][real], forward[real]
    emitted = np.stack([np.bincount(which, weight[:, k], CLASSES) for k in range(STATES)], axis=1)
    return np.concatenate([emitted, moves * move, forward[0][number == 0].sum(0)[None]])


def updated(counts: np.ndarray) -> dict:
    """Parameters from expected counts, smoothed so that no text is impossible."""
    emitted, moves, first = counts[:CLASSES], counts[CLASSES: CLASSES + STATES], counts[-1]
    common = (emitted.sum(1) + 0.5) / (emitted.sum() + 0.5 * CLASSES)
    emit = emitted + 50 * common[:, None]
    return {"start": (first + 1) / (first + 1).sum(), "move": (moves + 1) / (moves + 1).sum(1, keepdims=True), "emit": emit / emit.sum(0)}


def first_guess(texts: list[np.ndarray]) -> dict:
    """A model trained on a few texts, from a random start."""
    draw = np.random.default_rng(11)
    seen = np.bincount(np.concatenate(texts), minlength=CLASSES)[:, None] + 0.1
    counts = np.concatenate([seen * draw.gamma(1.0, size=(CLASSES, STATES)), np.ones((STATES, STATES)) + 30 * np.eye(STATES), np.ones((1, STATES))])
    for _ in range(SEED_ROUNDS):
        counts = expected_counts(texts, updated(counts))
    return updated(counts)


def _texts(batches: Iterator[pa.RecordBatch], tokens: int = 400_000) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Keys and classes of about so many tokens at once."""
    keys, texts, n = [], [], 0
    for batch in batches:
        for key, classes in zip(batch.column("row_key").to_pylist(), batch.column("classes").to_pylist()):
            keys.append(key)
            texts.append(np.frombuffer(classes, "<i2"))
            n += len(texts[-1])
            if n >= tokens:
                yield keys, texts
                keys, texts, n = [], [], 0
    if texts:
        yield keys, texts


def train(encoded: DataFrame) -> dict:
    """Baum-Welch over all texts of ``encoded``."""
    # Keys are drawn first, so that only the drawn texts are sent; a long text gives a stretch from anywhere in it.
    drawn = encoded.select("row_key").orderBy(F.xxhash64("row_key"), "row_key").limit(SEED_TEXTS)
    spare = F.greatest(F.lit(0), F.octet_length("classes") / 2 - SEED_TOKENS).cast("int") + 1
    begin = (1 + 2 * F.pmod(F.xxhash64("row_key", F.lit("begin")), spare)).cast("int")
    seeds = encoded.join(F.broadcast(drawn), "row_key").orderBy("row_key").select(F.substring(F.col("classes"), begin, F.lit(2 * SEED_TOKENS)).alias("classes"))
    model = first_guess([np.frombuffer(r.classes, "<i2") for r in seeds.collect()])
    for _ in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            for _, texts in _texts(batches):
                total += expected_counts(texts, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["part", *_STATE_COLUMNS])

        parts = encoded.select("row_key", "classes").mapInArrow(run, "part long, " + ", ".join(f"{c} double" for c in _STATE_COLUMNS))
        sums = parts.groupBy("part").agg(*[F.sum(c).alias(c) for c in _STATE_COLUMNS]).collect()
        counts = np.zeros((CLASSES + STATES + 1, STATES))
        for row in sums:
            counts[row[0]] = row[1:]
        model = updated(counts)
    return model


def sequence_logs(texts: list[np.ndarray], model: dict) -> np.ndarray:
    """log10 of the exact probability of each sequence of classes."""
    move, emit = model["move"], model["emit"]
    codes, length, text, number = stretches(texts)
    total, state = np.zeros(len(texts)), np.zeros((len(texts), STATES))
    ends, logs = np.zeros((len(length), STATES, STATES)), np.zeros((len(length), STATES))
    for first in (True, False):
        mine = np.flatnonzero((number == 0) == first)
        # The first stretch has one start, later ones run from each state.
        rows = 1 if first else STATES
        a = np.broadcast_to(model["start"][None, None] if first else np.eye(STATES)[None], (len(mine), rows, STATES)).copy()
        log = np.zeros((len(mine), rows))
        for t in range(int(length[mine].max(initial=0))):
            n = int(np.searchsorted(-length[mine], -t))
            now = a[:n] if first and t == 0 else (a[:n].reshape(-1, STATES) @ move).reshape(n, rows, STATES)
            a[:n] = now * emit[codes[t, mine[:n]]][:, None]
            if t % 16 == 15:  # sixteen steps stay far from underflow
                scale = a[:n].sum(2)
                log[:n] += np.log10(scale)
                a[:n] /= scale[..., None]
        scale = a.sum(2)
        ends[mine, :rows], logs[mine, :rows] = a / scale[..., None], log + np.log10(scale)
    for k in range(int(number.max(initial=-1)) + 1):
        at = np.flatnonzero(number == k)
        doc = text[at]
        if k == 0:
            state[doc], total[doc] = ends[at, 0], logs[at, 0]
            continue
        most = logs[at].max(1)
        joined = ((state[doc] * 10 ** (logs[at] - most[:, None]))[:, None] @ ends[at])[:, 0]
        scale = joined.sum(1)
        state[doc], total[doc] = joined / scale[:, None], total[doc] + most + np.log10(scale)
    return total


def score_texts(spark: SparkSession, docs: DataFrame, training) -> DataFrame:
    """Scores of all ``docs``, which need ``row_key``, ``doc_id`` and ``text``; ``training`` tells which to learn from.

    Adds n_tokens, n_known, train_tokens, base_score (unigrams) and score (the model), as log10.
    """
    docs = docs.select("row_key", "doc_id", "text", training.alias("learn"))
    learned = docs.filter("learn")
    counts = stored(spark, word_counts(learned), "word-counts")
    vocabulary = fit_vocabulary(counts, learned.count())
    encoded = stored(spark, encode(docs, vocabulary), "encoded-texts")
    others = encoded.select("row_key", F.explode("others").alias("word"))
    rest = others.join(counts, "word").groupBy("row_key").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    if vocabulary.n_texts:
        model = train(encoded.filter("learn"))
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, texts in _texts(batches):
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sequence_logs(texts, shared.value))], names=["row_key", "class_score"])

        classes = encoded.select("row_key", "classes").mapInArrow(run, "row_key long, class_score double")
    else:
        classes = encoded.select("row_key", F.lit(None).cast("double").alias("class_score"))
    more = F.coalesce("more_logs", F.lit(0.0))
    base = F.col("count_logs") + more - F.col("n_tokens") * float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1))
    scored = encoded.drop("classes", "others", "learn").join(rest, "row_key", "left").join(classes, "row_key").select(
        "row_key", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        F.coalesce(F.col("class_score") + F.col("class_logs") + more, base).alias("score"))
    return docs.select("row_key", "doc_id").join(scored, "row_key")


def language_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document; a seventh of the ids is held out from learning."""
    docs = with_row_key(spark, read_documents(spark, source_dir).select("doc_id", "text"))
    scored = score_texts(spark, docs, ~in_fold("doc_id", 7, 2))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
