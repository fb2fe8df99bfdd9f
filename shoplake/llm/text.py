"""Shared pieces of the text operations: reading documents, Arrow batches of
text, and word hashes computed over whole buffers of UTF-8 at once.

Words are maximal runs of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import ensure_checkpoint_dir, new_run_folder

#: Separators of words, as a Java or Python regular expression.
WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Most text, in bytes, that a Python worker handles at once (one document may exceed it).
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of documents below ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def in_fold(column: str, folds: int, fold: int):
    """True for rows whose CRC-32 of the id's text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    The copy cuts the lineage: a lost executor repeats no work before it, and
    later steps that read the rows several times compute them once.
    """
    path = new_run_folder(spark, label)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read, rather than compute again at each mention."""
    return rows.drop(name).select("*", F.explode(F.array(value)).alias(name))


def with_row_key(spark: SparkSession, docs: DataFrame, key: str = "row_key") -> DataFrame:
    """Add a unique long that orders rows as their ``doc_id`` does.

    Where ids are unique it is the id itself. Where some are null or repeated,
    the table is sorted by id (nulls first) and text, and rows are numbered in
    that order, so that each row stays a document of its own.
    """
    ensure_checkpoint_dir(spark)
    clash = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").limit(1).count()
    if not clash:
        return docs.withColumn(key, F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_first(), "text")
    return stored(spark, ordered.withColumn(key, F.monotonically_increasing_id()), "numbered")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row starts in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0]: starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``limit`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def with_columns(batch: pa.RecordBatch, schema: pa.Schema, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns of ``schema``, taken from ``added`` or else from the batch."""
    return pa.RecordBatch.from_arrays(
        [(added[f.name] if f.name in added else batch.column(f.name)).cast(f.type) for f in schema], schema=schema)


def map_text(docs: DataFrame, fields: str, work: Callable[[], Callable[[list[str]], dict[str, pa.Array]]]) -> DataFrame:
    """Add the columns ``fields`` (DDL), computed from whole texts in Python workers.

    ``work`` is called once in each task and returns the function that takes a
    list of texts and gives the new columns. Existing columns of the same names
    are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(fields)
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in new.names])
    schema = StructType(kept.schema.fields + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = work()
        for part in slices(batches):
            texts = ["" if t is None else t for t in part.column("text").to_pylist()]
            yield with_columns(part, arrow, compute(texts))

    return kept.mapInArrow(run, schema)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int = int(_BASE)):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            grow = lambda b: np.cumprod(np.concatenate([np.ones(1, _U64), np.full(size - 1, b, _U64)]), dtype=_U64)
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:n], self.down[:n]


def prefix_hashes(data: np.ndarray, powers: Powers) -> np.ndarray:
    """``h[i]``: sum of ``(byte + 1) * base**position`` over the first i bytes, modulo 2**64."""
    up, _ = powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, _U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * up[:-1], dtype=_U64, out=out[1:])
    return out


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[32, 9, 10, 11, 12, 13]] = True


def word_hashes(data: np.ndarray, starts: np.ndarray, powers: Powers, by_ending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, with A-Z lower-cased, and the first word of each row.

    Returns the hashes in order and ``first`` with one entry a row plus the total.
    With ``by_ending`` the upper eight bits depend on the last two bytes of the word only.
    """
    data = _LOWER[data]
    inside = ~_BREAK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = starts[:-1][starts[:-1] < len(data)]
    begins[row_starts] = inside[row_starts]
    begin = np.flatnonzero(begins)
    stop = ~inside
    stop[row_starts] = True
    limits = np.append(np.flatnonzero(stop | begins), len(data))
    end = limits[np.searchsorted(limits, begin, side="right")]
    sums = prefix_hashes(data, powers)
    _, down = powers.upto(len(data) + 1)
    hashes = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(_U64))
    if by_ending and len(hashes):
        ending = data[end - 1].astype(_U64) * _U64(256) + data[np.maximum(end - 2, begin)]
        hashes = (hashes >> _U64(8)) | (mix(ending) & _U64(255 << 56))
    return hashes, np.searchsorted(begin, starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; all words as one run if there are fewer."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, _U64)
    for i in range(size):
        total = mix(total * _U64(31) + words[i: len(words) - size + 1 + i])
    return np.unique(total)
