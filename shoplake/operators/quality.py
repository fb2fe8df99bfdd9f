"""Data-quality checks that return DataFrames instead of printing.

Each check is one or two aggregates per table, combined map-side; none
collects rows to the driver. Results of several tables are unioned into
long (table_name, column_name, ...) frames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(df: DataFrame, table_name: str, by: list[str] | None = None) -> DataFrame:
    """(table_name, [by...], column_name, null_count): NULLs per column, one scan.

    Empty or blank text is not NULL. An empty table gives NULL counts. With
    ``by`` (for instance the batch column) the profile is per group.
    """
    by = by or []
    cols = [c for c in df.columns if c not in by]
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols]
    counts = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return counts.unpivot(by, cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), *by, "column_name", F.col("null_count").cast("bigint")
    )


def duplicate_row_count(df: DataFrame, table_name: str, by: list[str] | None = None) -> DataFrame:
    """(table_name, [by...], total_rows, repeated_rows, surplus_copies) over whole rows.

    Rows compare on every column with NULL equal to NULL. repeated_rows counts
    distinct rows seen twice or more; surplus_copies = total - distinct.
    """
    by = by or []
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_row.groupBy(*by) if by else per_row
    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"), *by, "total_rows", "repeated_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_copies"),
    )


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

SUMMARY_SCHEMA = ("table_name", "column_name", "count", "mean", "stddev", "min_num", "max_num",
                  "min_text", "max_text")


def summary_stats(df: DataFrame, table_name: str, by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric or text column.

    Dates, timestamps and booleans are skipped. Text min/max follow code point
    order (Spark compares UTF-8 bytes, which orders code points the same way).
    """
    by = by or []
    entries: list[Column] = []
    aggs: list[Column] = []
    for f in df.schema.fields:
        if f.name in by:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, _NUMERIC):
            x = c.cast("double")
            aggs += [F.count(c).alias(f"{f.name}__n"), F.avg(x).alias(f"{f.name}__mean"),
                     F.stddev_samp(x).alias(f"{f.name}__sd"), F.min(x).alias(f"{f.name}__lo"),
                     F.max(x).alias(f"{f.name}__hi")]
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"{f.name}__n").alias("count"),
                F.col(f"{f.name}__mean").alias("mean"), F.col(f"{f.name}__sd").alias("stddev"),
                F.col(f"{f.name}__lo").alias("min_num"), F.col(f"{f.name}__hi").alias("max_num"),
                F.lit(None).cast("string").alias("min_text"), F.lit(None).cast("string").alias("max_text"),
            ))
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.count(c).alias(f"{f.name}__n"), F.min(c).alias(f"{f.name}__lo"),
                     F.max(c).alias(f"{f.name}__hi")]
            none = F.lit(None).cast("double")
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"{f.name}__n").alias("count"),
                none.alias("mean"), none.alias("stddev"), none.alias("min_num"), none.alias("max_num"),
                F.col(f"{f.name}__lo").alias("min_text"), F.col(f"{f.name}__hi").alias("max_text"),
            ))
    per_group = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return per_group.select(*by, F.explode(F.array(*entries)).alias("s")).select(
        F.lit(table_name).alias("table_name"), *by, "s.*"
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str, by: list[str] | None = None) -> DataFrame:
    """(table_name, [by...], key_value, key_count) for keys on two or more rows; NULL is one group."""
    by = by or []
    return (
        df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("key_count"))
        .filter(F.col("key_count") > 1)
        .select(F.lit(table_name).alias("table_name"), *by, F.col(key).cast("string").alias("key_value"),
                "key_count")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str | None = None) -> DataFrame:
    """Child rows whose value matches no parent key; a NULL value never matches."""
    parent_col = parent_col or child_col
    keys = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull()).distinct()
    return child.join(keys, child_col, "left_anti").select(*child.columns)


def orphan_summary(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, link: str) -> DataFrame:
    """(link, orphan_rows, missing_keys) for one declared link."""
    orphans = orphan_rows(child.select(child_col), parent, child_col, parent_col)
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(F.col(child_col)).alias("missing_keys"),
    ).select(F.lit(link).alias("link"), "orphan_rows", "missing_keys")


def group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of a key group with two or more rows, with ``duplicate_count``.

    Counts are aggregated first (combined map-side) and joined back, so a key
    holding a large share of the rows is never gathered into one window.
    """
    repeated = group_sizes(df, keys).filter(F.col("duplicate_count") > 1)
    renamed = repeated.select(*[F.col(k).alias(f"__{k}") for k in keys], "duplicate_count")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__{k}"]) for k in keys])
    return df.join(renamed, cond).select(*df.columns, "duplicate_count")


def reject_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows minus every row of a repeated non-NULL key; NULL keys are kept."""
    repeated = (
        df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1).select(*keys)
    )
    return df.join(repeated, keys, "left_anti").select(*df.columns)


def schema_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table_name, column_name, position, data_type) from the frame's schema."""
    return [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
