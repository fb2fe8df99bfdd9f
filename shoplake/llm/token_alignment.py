"""Align the tokens that two tokenizers give the same text.

Both tokenizers cut a text's bytes into tokens. Tokens whose byte ranges overlap,
directly or through others, form a *group*; a group ends where a token of
both tokenizers ends. Groups are found by pointer jumping: each token points
to the overlapping token that reaches farthest to the right, and all pointers are
doubled until they rest on the last token of their group.

Every token of the first tokenizer is linked with every token of the second one
in its group. A pair of ids counts once for each document that links it. The
counts of all documents come back to each document as follows:

* Workers gather documents in blocks of about ``BLOCK_BYTES`` of text and number
  the distinct pairs of each block. A document's links are stored as numbers.
* The blocks' pairs are summed by pair, and each block gets the counts of
  its own pairs back. So what is shuffled for a pair grows with the number of blocks
  that hold it, not with its links, and no table of pairs is held whole anywhere.

A null or empty text has no tokens, nor has one that a tokenizer does not give
back byte for byte. Repeated rows and ids are documents of their own. Columns other
than ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.text import byte_letters, read_documents, slices, stored

#: Text of the documents whose pairs are numbered together.
BLOCK_BYTES = 16 << 20

#: Pairs of larger groups are made from the group's distinct ids.
SMALL_GROUP = 64

#: How the first tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# -- tokenizers ----------------------------------------------------------------

def taken(values: pa.Array, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen values in a row, and where each starts in them."""
    if len(which) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.take(pa.array(which)).buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)


class Tokens:
    """The bytes of each id, to be looked up for many ids at once."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces], np.int64)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return taken(self.pieces, ids)[0]


class ByteBpeTokens(Tokens):
    """Byte-level BPE from a JSON definition whose ids are in the order of merging."""

    def __init__(self, definition: str):
        letters = byte_letters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        super().__init__(sorted(ranks, key=ranks.__getitem__))
        self.coder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Slower, but takes white space of any length.
        self.patient = Tokenizer.from_str(definition)
        self.patient.encode_special_tokens = True

    def encode_one(self, text: str) -> np.ndarray:
        try:
            return self.coder.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(self.patient.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with a space ahead, and the number of ids of each."""
        each = [self.encode_one(" " + t) for t in texts]
        return np.concatenate([np.zeros(0, np.int64), *each]).astype(np.int64), np.array([len(e) for e in each], np.int64)


class PieceTokens(Tokens):
    """Pieces of a serialised model that puts a space ahead of each text."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.coder.id_to_piece, range(self.coder.get_piece_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if self.coder.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = self.coder.encode(texts, num_threads=1) if texts else []
        sizes = np.array([len(e) for e in each], np.int64)
        return np.fromiter(chain.from_iterable(each), np.int64, sizes.sum()), sizes


# -- groups --------------------------------------------------------------------

def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token, given where the tokens end in the same bytes."""
    n = len(ends_a)
    own_b = np.arange(n, n + len(ends_b))
    # The token with a byte's position in it ends at the first end behind that byte.
    over_b = np.searchsorted(ends_a, ends_b)
    farthest = np.concatenate([n + np.searchsorted(ends_b, ends_a),
                               np.where(ends_a[over_b] > ends_b, over_b, own_b) if n else own_b])
    while not np.array_equal(farther := farthest[farthest], farthest):
        farthest = farther
    number = np.cumsum(farthest[n:] == own_b) - 1
    groups = number[farthest - n]
    return groups[:n], groups[n:]


def _pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
           n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair of ids, times) of all links; a pair is ``a << 32 | b`` and may come in several rows."""
    small = n_a * n_b <= SMALL_GROUP
    some = np.flatnonzero(small[group_a])
    times = n_b[group_a[some]]
    first_b = np.cumsum(n_b) - n_b
    which = np.repeat(some, times)
    place = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    groups = group_a[which]
    found = [(groups, a[which] << 32 | b[first_b[groups] + place], np.ones(len(which), np.int64))]
    first_a = np.cumsum(n_a) - n_a
    for g in np.flatnonzero(~small):
        ids_a, times_a = np.unique(a[first_a[g]: first_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g]: first_b[g] + n_b[g]], return_counts=True)
        pair = (ids_a[:, None] << 32 | ids_b).ravel()
        found.append((np.full(len(pair), g), pair, np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Aligns whole texts, many at once."""

    def __init__(self, first: Tokens, second: Tokens):
        self.first, self.second = first, second
        self.n = max(len(first.sizes), len(second.sizes))
        self.labels = pa.array([f"{mark}{i}" for mark in ",;|" for i in range(self.n)], pa.large_string())

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Counts and digest of each text, and its distinct pairs: ``ends[i]`` is where those of text i end."""
        n_a, n_b = np.zeros((2, len(texts)), np.int64)
        found = {"n_a": n_a, "n_b": n_b, "n_groups": np.zeros_like(n_a), "n_links": np.zeros_like(n_a),
                 "groups_sha256": [""] * len(texts)}
        spaced = [(" " + t).encode() if t else b"" for t in texts]
        with_text = [i for i, s in enumerate(spaced) if s]
        coded = []
        for tokens in (self.first, self.second):
            ids, sizes = tokens.encode([texts[i] for i in with_text])
            data, at, cuts = tokens.joined(ids), 0, np.concatenate([[0], np.cumsum(sizes)])
            n_bytes = np.add.reduceat(np.append(tokens.sizes[ids], 0), cuts[:-1]) if len(ids) else []
            same = []
            for i, n in zip(with_text, n_bytes):
                same.append(data[at: at + n].tobytes() == spaced[i])
                at += n
            coded.append((ids, sizes, np.array(same, bool)))
        (a, sizes_a, same_a), (b, sizes_b, same_b) = coded
        good = same_a & same_b
        if not good.any():
            return found | {"pairs": np.zeros(0, np.int64), "times": np.zeros(0, np.int64), "ends": np.zeros_like(n_a)}
        a, b = a[np.repeat(good, sizes_a)], b[np.repeat(good, sizes_b)]
        sizes_a, sizes_b, docs = sizes_a[good], sizes_b[good], np.array(with_text)[good]

        group_a, group_b = group_tokens(np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b]))
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        last_group = group_a[np.cumsum(sizes_a) - 1]
        n_groups = np.diff(last_group, prepend=-1)
        doc_of_group = np.repeat(np.arange(len(docs)), n_groups)
        n_a[docs], n_b[docs], found["n_groups"][docs] = sizes_a, sizes_b, n_groups
        found["n_links"][docs] = np.add.reduceat(in_a * in_b, last_group + 1 - n_groups)
        for i, digest in zip(docs, self._digests(a, b, group_a, group_b, in_a, in_b, sizes_a + sizes_b)):
            found["groups_sha256"][i] = digest

        groups, pairs, times = _pairs(a, b, group_a, group_b, in_a, in_b)
        doc = doc_of_group[groups]
        order = np.lexsort((pairs, doc))
        doc, pairs, times = doc[order], pairs[order], times[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(doc, prepend=-1))
        ends = np.zeros_like(n_a)
        ends[docs] = np.bincount(doc[new], minlength=len(docs))
        return found | {"pairs": pairs[new], "times": np.add.reduceat(times, new), "ends": np.cumsum(ends)}

    def _digests(self, a, b, group_a, group_b, in_a, in_b, sizes) -> Iterator[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        first = lambda groups: np.diff(groups, prepend=-1) > 0
        labels = np.empty(len(a) + len(b), np.int64)
        labels[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + self.n * first(group_a)
        labels[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + 2 * self.n * first(group_b)
        data, starts = taken(self.labels, labels)
        cuts = starts[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        for begin, end in zip(cuts, cuts[1:]):
            yield hashlib.sha256(data[begin + 1: end]).hexdigest()


@lru_cache(maxsize=1)
def worker_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker."""
    return Aligner(ByteBpeTokens(definition), PieceTokens(model))


# -- counts over all documents -----------------------------------------------------

COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[list[tuple]]:
    """Aligned parts of batches, about BLOCK_BYTES of text together."""
    held, size = [], 0
    for part in slices(batches):
        held.append((part.column("doc_id"), aligner.align(["" if t is None else t for t in part.column("text").to_pylist()])))
        size += part.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row a document: counts, digest and links.

    ``links`` holds the numbers (unsigned 32 bit) of the document's distinct pairs within its
    block, ``times`` how often each is linked. The first row of a block also has
    its pairs (``a << 32 | b``, in order of number) and in how many documents each occurs.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(COUNTED + ", block string, links binary, times binary, "
                                "block_pairs array<long>, block_counts array<long>")
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _blocks(batches, worker_aligner(*shared.value)):
            pairs, numbers, counts = np.unique(np.concatenate([f["pairs"] for _, f in held]),
                                               return_inverse=True, return_counts=True)
            block, at = uuid.uuid4().hex, 0
            for i, (doc_ids, found) in enumerate(held):
                n = len(doc_ids)
                own = numbers[at: at + len(found["pairs"])].astype("<u4")
                at += len(own)
                cuts = [0, *found["ends"].tolist()]
                cut = lambda x: [x[p:q].tobytes() for p, q in zip(cuts, cuts[1:])]
                once = lambda x: pa.array([x if i == 0 and k == 0 else None for k in range(n)], pa.list_(pa.int64()))
                columns = found | {"doc_id": doc_ids, "block": [block] * n, "links": cut(own),
                                   "times": cut(found["times"].astype("<u4")),
                                   "block_pairs": once(pairs), "block_counts": once(counts)}
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in arrow],
                    schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(home, number, count, best): in how many documents each pair of the block ``home`` occurs overall,
    and whether no other pair with the same first id occurs in more."""
    here = aligned.filter("block_pairs is not null").select(
        F.col("block").alias("home"), F.posexplode(F.arrays_zip("block_pairs", "block_counts")).alias("number", "x")).select(
        "home", "number", F.col("x.block_pairs").alias("pair"), F.col("x.block_counts").alias("here"))
    total = here.groupBy("pair").agg(F.sum("here").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    total = total.withColumn("best", F.col("count") == highest)
    return here.join(total, "pair").select("home", "number", "count", "best")


def with_pair_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` (links whose pair is the commonest of its first id) and ``count_sum`` (over all links)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(COUNTED + ", n_best long, count_sum long")
    arrow = to_arrow_schema(schema)

    def look_up(docs: pa.Table, block: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(block)), np.int64)
        number = block.column("number").to_numpy()
        count[number], best[number] = block.column("count").to_numpy(), block.column("best").to_numpy()
        sums = []
        for links, times in zip(docs.column("links"), docs.column("times")):
            numbers, often = (np.frombuffer(x.as_buffer(), "<u4") for x in (links, times))
            often = often.astype(np.int64)
            sums.append((int(best[numbers] @ often), int(count[numbers] @ often)))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        kept = [docs.column(f.name) for f in list(arrow)[:-2]]
        return pa.Table.from_arrays([*kept, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], schema=arrow)

    docs = aligned.drop("block_pairs", "block_counts")
    return docs.groupBy("block").cogroup(counts.groupBy("home")).applyInArrow(look_up, schema)


def alignment_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of every document's tokens by two tokenizers, weighed by corpus-wide counts.

    ``tokenizer_dir`` holds the tokenizers' files; it defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = stored(spark, align_documents(read_documents(spark, source_dir), definition, model), "aligned")
    return with_pair_counts(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
