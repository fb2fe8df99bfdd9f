"""Byte-level BPE encoding and decoding by a table of ranks.

A text is split into words by a pattern. Each distinct word starts as single
bytes; of all neighbouring pieces whose concatenation has a rank, the pair with
the lowest rank is merged (the leftmost one on ties) until none is left. The
pieces' ranks are the ids. Decoding concatenates the pieces of the ids.

Words repeat a lot, so each worker keeps the ids of the words it has met, in
a table of bounded size. A null or empty text has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.text import map_text, read_documents

#: How texts are split into words for the rank tables this module reads.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Most words whose ids a worker keeps.
KEPT_WORDS = 400_000

#: Words from this many bytes on are merged with a heap.
LONG_WORD = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by piece, from a file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a short word: find the best pair, merge it, repeat."""
    parts = [word[i: i + 1] for i in range(len(word))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same result for a long word, in n log n steps."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # pieces by start; end 0: merged away
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i: i + 2])) is not None]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n and (r := ranks.get(word[i: end[end[i]]])) is not None:
            heapq.heappush(heap, (r, i, end[end[i]]))

    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
        offer(i)
        offer(before[i])
    return [ranks[word[i: e]] for i, e in enumerate(end) if e]


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def word_ids(self, word: str) -> tuple[int, ...]:
        raw = word.encode()
        if raw in self.ranks:
            return (self.ranks[raw],)
        return tuple((merge_short if len(raw) < LONG_WORD else merge_long)(raw, self.ranks))

    def encode(self, text: str) -> list[int]:
        if len(self.known) > KEPT_WORDS:
            # Frequent words are among those met first.
            self.known = dict(islice(self.known.items(), KEPT_WORDS // 2))
        known, ids = self.known, []
        for word in self.split(text):
            found = known.get(word)
            if found is None:
                found = self.word_ids(word)
                if len(word) < LONG_WORD:
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


_coders: dict[str, ByteBpe] = {}


def worker_coder(ranks: dict[bytes, int], pattern: str) -> ByteBpe:
    """The coder of this Python worker; later tasks go on with the words that it knows."""
    key = f"{len(ranks)} {hash(frozenset(ranks.items()))} {pattern}"
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(ranks, pattern)
    return _coders[key]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (array of int): the ids of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work():
        coder = worker_coder(shared.value, pattern)
        return lambda texts: {"token_ids": pa.array([coder.encode(t) for t in texts], pa.list_(pa.int32()))}

    return map_text(docs, "token_ids array<int>", work)


def token_digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the number of ids, and digests of the ids and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work():
        coder = worker_coder(shared.value, pattern)

        def digests(texts: list[str]) -> dict[str, pa.Array]:
            n, of_ids, of_text = [], [], []
            for text in texts:
                ids = coder.encode(text)
                n.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            return {"n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(of_ids), "decoded_sha256": pa.array(of_text)}

        return digests

    return map_text(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", work)


def encoding_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of ids and digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds the rank table; it defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return token_digests(docs, ranks).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
