"""Pack tokenised documents into training sequences of balanced cost.

Each document is its token ids and an end token. The cost of a piece of n
tokens in a sequence is ``n + n**2 / QUADRATIC`` (the layers' linear work and
the attention within the document). Documents are packed in groups of about
``GROUP_TOKENS`` tokens, each by one task:

* The group's sequences are laid out first: as many of ``max_tokens`` as are
  filled, and for the rest sequences whose lengths are powers of two, which
  need no padding. So no sequence of a group has padding.
* Documents of ``max_tokens`` or more fill whole sequences.
* What remains is assigned in descending size, each piece to the sequence of
  least cost that has room. A piece that does not fit there is cut, and its
  rest takes part again.

A null or empty text is a document of one end token. Repeated rows and ids are
packed as documents of their own; ties in size keep the order of the rows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import read_documents, slices
from shoplake.llm.word_tokens import WordTokens, with_end, worker_tokens

MAX_TOKENS = 2048
END_ID = 1
GROUP_TOKENS = 2_000_000
QUADRATIC = 4096

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "input_ids binary")


def capacities(total: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Lengths of the sequences that hold ``total`` tokens without padding."""
    full, rest = divmod(total, max_tokens)
    return [max_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(sizes: list[int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given sizes."""
    room = capacities(sum(sizes), max_tokens)
    pieces, left, n = [], [], 0
    for doc, size in enumerate(sizes):
        for start in range(0, size - max_tokens + 1, max_tokens):
            pieces.append((doc, start, max_tokens, n, 0))
            n += 1
        if size % max_tokens:
            left.append((-(size % max_tokens), doc, size - size % max_tokens))
    offset = [0] * len(room)
    open_sequences = [(0.0, s) for s in range(n, len(room))]
    heapq.heapify(left)
    while left:
        size, doc, start = heapq.heappop(left)
        size = -size
        cost, s = heapq.heappop(open_sequences)
        placed = min(size, room[s] - offset[s])
        pieces.append((doc, start, placed, s, offset[s]))
        offset[s] += placed
        if offset[s] < room[s]:
            heapq.heappush(open_sequences, (cost + placed + placed ** 2 / QUADRATIC, s))
        if placed < size:
            heapq.heappush(left, (placed - size, doc, start + placed))
    return pieces


def _groups(batches: Iterator[pa.RecordBatch], coder: WordTokens, end_id: int):
    """(doc ids, token ids, starts) of about GROUP_TOKENS tokens each."""
    held, tokens = [], 0
    for part in slices(batches):
        texts = ["" if t is None else t for t in part.column("text").to_pylist()]
        held.append((part.column("doc_id"), *with_end(*coder.encode(texts), end_id)))
        tokens += len(held[-1][1])
        if tokens >= GROUP_TOKENS:
            yield held
            held, tokens = [], 0
    if held:
        yield held


def pack_documents(docs: DataFrame, definition: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their place in a sequence and their ids.

    ``definition`` is the tokenizer's JSON; the tokenizer must split at white
    space. ``input_ids`` holds little-endian unsigned 32-bit ids. The order in
    which a task reads its rows fixes the result, so pass a stored table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = worker_tokens(shared.value), TaskContext.get().partitionId() << 36
        for held in _groups(batches, coder, end_id):
            doc_ids = pa.concat_arrays([h[0] for h in held])
            sizes = np.concatenate([np.diff(h[2]) for h in held])
            ids = np.concatenate([h[1] for h in held]).astype("<u4")
            begins = np.cumsum(sizes) - sizes
            found = np.array(pack(sizes.tolist(), max_tokens), np.int64)
            for some in np.array_split(found, 1 + len(ids) // 500_000):
                doc, start, length, sequence, offset = some.T
                at = begins[doc] + start
                cut = pa.array([ids[a: a + n].tobytes() for a, n in zip(at.tolist(), length.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)).cast(pa.int64()), pa.array(start), pa.array(length),
                     pa.array(sizes[doc]), pa.array(first + sequence), pa.array(offset), cut], schema=arrow)
            first += int(found[:, 3].max()) + 1

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The word tokenizer's JSON; the folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def packing_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All pieces of all documents, with a checksum of their ids in place of the ids."""
    pieces = pack_documents(read_documents(spark, source_dir), read_definition(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
