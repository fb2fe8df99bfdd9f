"""Mix the sources of a corpus to target weights, in whole blocks of words.

Sources in order of their names (null last) take the weights in turn and share a
mix as large as the corpus. No source is taken more than ``MOST_PASSES`` times;
what it cannot give is shared among the others by weight.

The mix is made of equal blocks of ``BLOCK_WORDS`` words. Blocks go to sources by
Sainte-Laguë: the next block goes to the source with the highest quotient
``target / (2 * blocks + 1)``. A source's documents lie in shards of about
``SHARD_WORDS`` words, which share the source's blocks in the same way. In a
shard, documents stand in an order drawn from a seed and are read as one stream,
again from the start if need be; the mix takes the shard's blocks from its
beginning. So a shard has at most one document of which a part is taken.

Words are runs of characters other than ASCII white space. Null and empty
texts have none and are never taken. Repeated rows and ids are documents of
their own. Columns other than ``doc_id``, ``text`` and ``source`` are ignored; an
empty table gives an empty mix. The result depends on the rows and the seed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.text import read_documents, stored

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 8
SHARD_WORDS = 4_000_000
SEED = 17


def share_by_weight(sizes: np.ndarray, weights: np.ndarray, most: int = MOST_PASSES) -> np.ndarray:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size."""
    targets, left, total = most * sizes.astype(float), np.ones(len(sizes), bool), float(sizes.sum())
    while left.any():
        shares = (total - targets[~left].sum()) * weights / weights[left].sum()
        above = left & (shares > targets)
        if not above.any():
            return np.where(left, shares, targets)
        left &= ~above
    return targets


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest quotients ``votes / (2 * seats + 1)``, none above ``most``; ties go to the first
    and no votes give no seat.

    Rounding ``votes / divisor`` gives the same seats, so the divisor is searched for
    instead of dealing out seat by seat.
    """
    most = np.where(votes > 0, most, 0)
    seats = min(seats, int(most.sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    rounded = lambda divisor: np.minimum(np.floor(votes / divisor + 0.5), most).astype(np.int64)
    # Everybody has the most seats at the low end, and nobody has any at the high end.
    low, high = votes[most > 0].min() / (2.0 * most.max() + 2), 2.0 * votes.max() + 1
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if rounded(middle).sum() > seats else (low, middle)
    given = rounded(high)
    while (missing := seats - int(given.sum())) > 0:
        quotients = np.where(given < most, votes / (2 * given + 1), -1)
        given[np.argsort(-quotients, kind="stable")[: min(missing, (given < most).sum())]] += 1
    return given


def plan_sources(sources: pd.DataFrame, weights: tuple[int, ...] = WEIGHTS) -> pd.DataFrame:
    """Target, blocks and number of shards of each source (``source``, ``source_size``)."""
    names = sources["source"]
    order = sorted(range(len(names)), key=lambda i: (pd.isna(names.iloc[i]), names.iloc[i]))
    sources = sources.iloc[order].reset_index(drop=True)
    sizes = sources["source_size"].to_numpy(np.int64)
    targets = share_by_weight(sizes, np.resize(np.array(weights, float), len(sizes)))
    return sources.assign(
        place=np.arange(len(sizes)), target=targets, shards=1 + sizes // SHARD_WORDS,
        blocks=apportion(targets, round(sizes.sum() / BLOCK_WORDS), MOST_PASSES * sizes // BLOCK_WORDS))


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``plan_sources`` over one row a source."""
    if parts := list(batches):
        yield plan_sources(pd.concat(parts))


def _share_among_shards(shards: pd.DataFrame) -> pd.DataFrame:
    """The blocks of each shard of one source."""
    shards = shards.sort_values("shard")
    sizes = shards["shard_size"].to_numpy(np.int64)
    given = apportion(sizes.astype(float), int(shards["blocks"].iloc[0]), MOST_PASSES * sizes // BLOCK_WORDS)
    return shards[["place", "shard", "shard_size"]].assign(shard_blocks=given)


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document.

    Returns (doc_id, source, size, source_size, target, passes, first_words): the
    document is taken whole ``passes`` times, and its first ``first_words`` words once more.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(spark, docs.select("doc_id", "source", words.alias("size"),
                                      F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(spark, sources.repartition(1).mapInPandas(
        _plan, "source string, source_size long, place long, target double, shards long, blocks long"), "mix-plan")
    named = plan.withColumnRenamed("source", "name")
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", F.expr("pmod(draw, shards)"))
    quotas = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks")) \
        .groupBy("place").applyInPandas(_share_among_shards, "place long, shard long, shard_size long, shard_blocks long")

    # Where each document begins in its shard, and how far into the last pass the mix goes.
    ahead = Window.partitionBy("place", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.sum("size").over(ahead) - F.col("size")
    taken = F.col("shard_blocks") * BLOCK_WORDS
    cut = placed.withColumn("begin", begin).join(quotas, ["place", "shard"]) \
        .withColumn("whole", F.coalesce(F.floor(F.try_divide(taken, "shard_size")), F.lit(0))) \
        .withColumn("more", F.greatest(F.lit(0), F.least("size", taken - F.col("whole") * F.col("shard_size") - F.col("begin"))))
    full = (F.col("more") == F.col("size")) & (F.col("size") > 0)
    return cut.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + full.cast("long")).alias("passes"),
                      F.when(full, 0).otherwise(F.col("more")).alias("first_words"))


def mixing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    mix = mix_sources(spark, read_documents(spark, source_dir))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("passes") * F.col("size") + F.col("first_words")).alias("taken"))
