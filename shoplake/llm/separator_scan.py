"""Token counts of the documents in flat token files that have no index.

The files of a folder are one stream of little-endian unsigned 16-bit ids, in
the order of their paths. Each document ends with a separator id, the last one
may lack it. Documents may run on from one file to the next.

Each file is searched in blocks with vectorised comparisons. A prefix scan over
a few numbers for each block (its tokens, its separators, the last of them)
then tells which document is open where a block begins, and since when.

A file must fit in a task's memory; writers cut the stream into files of some
ten to hundred megabytes. Empty files and folders hold no documents. Two
separators in a row enclose a document without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.text import stored

#: Tokens searched at once.
BLOCK_TOKENS = 1 << 22


def find_separators(spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """For each block of each file: its number of tokens and the places of its separators."""
    schema = pa.schema([("path", pa.string()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                        ("ends", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                for k, start in enumerate(range(0, len(ids), block_tokens)):
                    block = ids[start: start + block_tokens]
                    ends = np.flatnonzero(block == separator)
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path.as_py(), "block": k, "n_tokens": len(block), "ends": ends.tolist()}], schema)

    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")
    return files.mapInArrow(run, "path string, block int, n_tokens long, ends array<int>")


def count_tokens(spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row a document: its number in the stream, first token, and tokens without the separator."""
    blocks = stored(spark, find_separators(spark, folder, separator, block_tokens), "separators")
    order = Window.orderBy("path", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select("path", "block", "n_tokens", F.size("ends").alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last_end"))
    base = summary.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    opened = base.select(
        "path", "block", "base",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("first_document"),
        F.coalesce(F.max(F.col("base") + F.col("last_end")).over(before) + 1, F.lit(0)).alias("open_since"),
        F.lead("path").over(order).isNull().alias("is_last"))
    # What follows the last separator of the stream is a document, too.
    rest = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1)) + 1 < F.col("n_tokens")
    all_ends = F.when(F.col("is_last") & rest, F.concat("ends", F.array(F.col("n_tokens").cast("int")))).otherwise(F.col("ends"))
    found = blocks.join(opened, ["path", "block"]).withColumn("ends", all_ends).select(
        "base", "first_document", "open_since", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open_since")).otherwise(
        F.col("base") + F.get("ends", F.col("k") - 1) + 1)
    return found.select((F.col("first_document") + F.col("k")).alias("document"), start.alias("start"),
                        (F.col("base") + F.col("end") - start).alias("n_tokens"))
