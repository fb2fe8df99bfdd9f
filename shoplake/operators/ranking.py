"""Exact global ranks without gathering all rows into one partition.

A global ``rank()`` window has no partition key, so Spark runs it in a single
task. ``count_better`` instead deals the distinct values out by range, adds up
their counts per range, and turns those totals (one row per range) into
running offsets. Each value then learns how many rows hold a strictly better
value, which is ``rank() - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.lake import stored


def count_better(df: DataFrame, value: str, higher_is_better: bool, out: str = "n_better") -> DataFrame:
    """Each distinct ``value`` of ``df`` with ``out``: the number of rows whose value is strictly better.

    Ties share the count, so ``out + 1`` equals ``rank()`` over the ordering.
    NULL values are placed after every non-NULL value.
    """
    order = F.col(value).desc_nulls_last() if higher_is_better else F.col(value).asc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    # Stored, since another run could draw the borders of the ranges elsewhere.
    ranges = stored(counts.repartitionByRange(order).withColumn("__range", F.spark_partition_id()), f"ranges_{value}")

    def rows_before(window) -> F.Column:
        return F.coalesce(F.sum("__c").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = ranges.groupBy("__range").agg(F.sum("__c").alias("__c")).select(
        "__range", rows_before(Window.orderBy("__range")).alias("__start"))
    within = ranges.select("__range", value, rows_before(Window.partitionBy("__range").orderBy(order)).alias("__seen"))
    return within.join(F.broadcast(starts), "__range").select(value, (F.col("__start") + F.col("__seen")).alias(out))


def quintile_score(n_better, n_total) -> F.Column:
    """Score 5 (best) to 1 from the rank: ``5 - floor(5 * (rank - 1) / n)``."""
    return (F.lit(5) - F.floor(F.lit(5) * n_better / n_total)).cast("int")
