"""Near-duplicate documents: an LSH forest proposes pairs, full shingle sets decide.

A document is the set of its runs of ``words`` words. Its MinHash signature is
cut into ``TREES`` sequences of ``DEPTH`` values. Each tree holds all documents
in the order of their sequence, where similar sets stand close together.

* Documents with equal sets are one class; only one of each takes part.
* Documents with ``LEAST_DEPTH`` or more leading values in common share a region.
  In regions of up to ``FEW`` documents all pairs are candidates.
* Larger regions are linked in two steps. First each document is compared with
  its neighbours in the order of the tree and with the document of the region
  that shares most regions with others. This joins groups of copies at low cost.
* Then documents of large regions that are still in different groups are matched
  on their rarest shingles. Two sets that agree to the threshold must share one
  of these, so no link is lost, however many texts are made from one template.
* Pairs are confirmed on the full sets of both texts. Groups are the connected
  components of the confirmed links.

A pair at a threshold of 80 % shares no region of any tree once in some ten
thousand times (``(1 - 0.8 ** 4) ** 16``); all other links are found. All work on
regions and shingles is aggregation, joins and sorts, so groups of any size are
spread over tasks. Documents of one group are not matched with each other again;
documents of different groups are, where their rarest shingles leave a link possible.

Null, empty and blank texts have no shingles and no links; texts with fewer than
``words`` words are one shingle. Rows with a repeated or null id are documents
of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.text import (
    Powers, read_documents, shingle_hashes, slices, stored, text_buffer, with_row_key, word_hashes)
from shoplake.operators.components import linked_components

TREES, DEPTH, LEAST_DEPTH = 16, 8, 4
#: Largest region whose documents are all compared with each other at once.
FEW = 8
#: In larger regions each document is first compared with this many that follow it in the order of a tree.
NEIGHBOURS = 2

_MULTIPLIERS = np.random.default_rng(20240717).integers(1, 1 << 63, TREES * DEPTH, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """TREES * DEPTH least hashes, as big-endian 32-bit values."""
    low = np.full(len(_MULTIPLIERS), ~np.uint64(0))
    for i in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[i: i + 1024, None] * _MULTIPLIERS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(">u4").tobytes()


def shingle_sets(column: pa.Array, words: int, powers: Powers) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, starts = text_buffer(column)
    hashes, first = word_hashes(data, starts, powers)
    for a, b in zip(first, first[1:]):
        yield shingle_hashes(hashes[a:b], words)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(row_key, n_shingles, set_a, set_b, signature) of each document; set_a and set_b identify the set."""
    schema = pa.schema([("row_key", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches):
            sizes, a, b, signs = [], [], [], []
            for s in shingle_sets(part.column("text"), words, powers):
                sizes.append(len(s))
                a.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                b.append(int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                signs.append(signature(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(signs, pa.binary())], schema=schema)

    return docs.select("row_key", "text").mapInArrow(
        run, "row_key long, n_shingles long, set_a long, set_b long, signature binary")


def tree_neighbours(branches: DataFrame) -> DataFrame:
    """(a, b): documents close to each other in the order of a tree, within a region."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, key = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            region = np.concatenate([region[-NEIGHBOURS:], batch.column("region").to_numpy()])
            key = np.concatenate([key[-NEIGHBOURS:], batch.column("row_key").to_numpy()])
            for step in range(1, NEIGHBOURS + 1):
                near = region[step:] == region[:-step]
                yield pa.RecordBatch.from_arrays([pa.array(key[:-step][near]), pa.array(key[step:][near])], names=["a", "b"])

    order = ["tree", "branch", "row_key"]
    return branches.repartitionByRange(*order).sortWithinPartitions(*order).select("region", "row_key").mapInArrow(run, "a long, b long")


def ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a < b."""
    return pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def candidates(spark: SparkSession, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of documents that the forest puts close together, and the keys of documents in large regions."""
    width = 4 * DEPTH
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                        lambda t: F.struct(t.alias("tree"), F.substring("signature", t * width + 1, F.lit(width)).alias("branch")))
    branches = sets.select("row_key", F.inline(trees)).withColumn(
        "region", F.xxhash64("tree", F.substring("branch", 1, 4 * LEAST_DEPTH)))
    crowds = branches.groupBy("region").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    shared = stored(spark, branches.join(crowds, "region"), "forest")
    few = shared.filter(F.col("crowd") <= FEW).select("region", "row_key")
    every = few.toDF("region", "a").join(few.toDF("region", "b"), "region").filter("a < b").select("a", "b")
    large = shared.filter(F.col("crowd") > FEW)
    central = large.groupBy("row_key").agg(F.sum("crowd").alias("weight"))
    weighed = large.select("region", "row_key").join(central, "row_key")
    most = weighed.groupBy("region").agg(F.max("weight").alias("weight"))
    hubs = weighed.join(most, ["region", "weight"]).groupBy("region").agg(F.min("row_key").alias("hub"))
    with_hub = large.select("region", "row_key").join(hubs, "region").select(F.col("hub").alias("a"), F.col("row_key").alias("b"))
    return ordered(every.union(with_hub).union(tree_neighbours(large))), central.select("row_key")


def rarest_shingles(spark: SparkSession, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(row_key, size, shingle, rest) for the rarest shingles of each text that are not its own alone.

    Shingles are in one order for all texts, rare ones first. ``rest`` counts those
    of the text from this one on. Sets that agree to ``percent`` have their first
    common shingle among the rows kept.
    """
    schema = pa.schema([("row_key", pa.int64()), ("size", pa.int64()), ("shingle", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches):
            sets = list(shingle_sets(part.column("text"), words, powers))
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("row_key").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                 pa.array(np.concatenate(sets).view(np.int64))], schema=schema)

    found = stored(spark, docs.select("row_key", "text").mapInArrow(run, "row_key long, size long, shingle long"), "shingles")
    common = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("texts", "shingle"))
    # Shingles of one text alone come first in its order, so that the others are placed from the end.
    shared = found.join(common, "shingle").withColumn("place", place)
    last = F.count(F.lit(1)).over(Window.partitionBy("row_key"))
    return shared.withColumn("rest", last - F.col("place") + 1).filter(100 * F.col("rest") >= percent * F.col("size")) \
        .select("row_key", "size", "shingle", "rest")


def crowd_candidates(spark: SparkSession, docs: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs (a, b) of ``docs`` in different groups of ``found`` (node, component) that may agree to ``percent``."""
    grouped = rarest_shingles(spark, docs, words, percent).join(found.withColumnRenamed("node", "row_key"), "row_key", "left") \
        .withColumn("component", F.coalesce("component", "row_key"))
    rare = stored(spark, grouped, "rare-shingles")
    # Groups are matched before their documents, so that a large group is never joined with itself.
    groups = rare.groupBy("shingle", "component").agg(F.max("rest").alias("most"), F.min("size").alias("least"))
    enough = lambda rest, size: (100 + percent) * rest >= percent * size
    one, two = groups.toDF("shingle", "component_a", "most_a", "least_a"), groups.toDF("shingle", "component_b", "most_b", "least_b")
    met = one.join(two, "shingle").filter(F.col("component_a") < F.col("component_b")) \
        .filter(enough(F.least("most_a", "most_b"), F.col("least_a") + F.col("least_b"))).select("shingle", "component_a", "component_b")
    side = lambda x: rare.select("shingle", F.col("component").alias(f"component_{x}"), F.col("row_key").alias(x),
                                 F.col("size").alias(f"size_{x}"), F.col("rest").alias(f"rest_{x}"))
    both = met.join(side("a"), ["shingle", "component_a"]).join(side("b"), ["shingle", "component_b"])
    return ordered(both.filter(enough(F.least("rest_a", "rest_b"), F.col("size_a") + F.col("size_b"))).select("a", "b"))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets have ``100 * common >= percent * all``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, last, known = Powers(), None, None
        for batch in batches:
            for part in slices(slices([batch], "text_a"), "text_b"):
                keep = []
                mine = shingle_sets(part.column("text_a"), words, powers)
                for s, b, text in zip(mine, part.column("b").to_pylist(), part.column("text_b")):
                    if b != last:
                        last, (known,) = b, shingle_sets(pa.array([text.as_py()], pa.string()), words, powers)
                    common = len(np.intersect1d(s, known, assume_unique=True))
                    keep.append(100 * common >= percent * (len(s) + len(known) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = docs.select("row_key", "text")
    both = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(row_key, n_shingles, group_key) for each row of ``docs``, which needs ``row_key`` and ``text``.

    ``group_key`` is the least key that can be reached over links between texts
    whose sets agree to ``percent`` or more; a document without links has its own.
    """
    sets = stored(spark, signatures(docs, words), "signatures")
    filled = sets.filter("n_shingles > 0")
    of_set = ["n_shingles", "set_a", "set_b"]
    classes = filled.groupBy(*of_set).agg(F.min("row_key").alias("first"))
    members = filled.select("row_key", *of_set).join(classes, of_set).select("row_key", "first")
    members = stored(spark, members.filter("row_key != first"), "equal-sets")
    alone = filled.join(members, "row_key", "left_anti")
    pairs, crowded = candidates(spark, alone)
    pairs = stored(spark, pairs, "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("row_key")).distinct()
    # A merge join at every size: the involved keys grow with the corpus.
    texts = stored(spark, docs.select("row_key", "text").join(involved.hint("merge"), "row_key", "left_semi"), "candidate-texts")
    near = linked_components(confirmed(pairs, texts, words, percent))
    in_crowd = texts.join(crowded.hint("merge"), "row_key", "left_semi")
    others = stored(spark, crowd_candidates(spark, in_crowd, near, words, percent), "crowd-candidates")
    links = near.union(confirmed(others, texts, words, percent)).union(members.select("first", "row_key"))
    found = linked_components(links, "node", "component").select(F.col("node").alias("row_key"), F.col("component").alias("group_key"))
    return sets.select("row_key", "n_shingles").join(found, "row_key", "left") \
        .withColumn("group_key", F.coalesce("group_key", "row_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but the first document of each group, in order of ``doc_id``."""
    keyed = with_row_key(spark, docs)
    groups = near_duplicate_groups(spark, keyed, words, percent)
    return keyed.join(groups.filter("row_key != group_key").select("row_key"), "row_key", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, source_dir: str, words: int = 3, percent: int = 85) -> DataFrame:
    """Size of its set, group and verdict for every document."""
    docs = with_row_key(spark, read_documents(spark, source_dir).select("doc_id", "text"))
    groups = near_duplicate_groups(spark, docs, words, percent)
    ids = docs.select("row_key", "doc_id")
    named = groups.join(ids, "row_key").join(ids.select(F.col("row_key").alias("group_key"), F.col("doc_id").alias("component_id")), "group_key")
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
