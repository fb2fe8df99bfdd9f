"""Change rows between table states, and version history per key.

Change rows carry the table's columns plus ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``), ``_commit_version``
and ``_commit_timestamp``; applying them to the earlier state gives the later
one. Both operators are one shuffle on the key; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.landing import COMMITTED_AT, VERSION

CHANGE_TYPE = "_change_type"


def rows_differ(before: DataFrame, after: DataFrame, columns: list[str]):
    """True when any column differs, NULL equal to NULL."""
    return ~reduce(lambda a, b: a & b, [before[c].eqNullSafe(after[c]) for c in columns])


def capture_changes(before: DataFrame, after: DataFrame, key: str, version: int, committed_at) -> DataFrame:
    """Change rows turning ``before`` into ``after`` (both one row per key).

    A column missing from one side counts as NULL there. Equal rows produce
    nothing; an update produces a pre-image and a post-image row.
    """
    columns = after.columns + [c for c in before.columns if c not in after.columns]
    b = before.select(*[(F.col(c) if c in before.columns else F.lit(None).cast(after.schema[c].dataType)).alias(c)
                        for c in columns])
    a = after.select(*[(F.col(c) if c in after.columns else F.lit(None).cast(before.schema[c].dataType)).alias(c)
                       for c in columns])
    bs = b.select(F.col(key).alias("__key"), F.struct(*columns).alias("__before"))
    as_ = a.select(F.col(key).alias("__key"), F.struct(*columns).alias("__after"))
    joined = bs.join(as_, "__key", "full_outer")
    pre, post = F.col("__before"), F.col("__after")
    changed = ~reduce(lambda x, y: x & y, [pre[c].eqNullSafe(post[c]) for c in columns])
    entries = F.when(pre.isNull(), F.array(F.struct(F.lit("insert").alias("t"), post.alias("r")))) \
        .when(post.isNull(), F.array(F.struct(F.lit("delete").alias("t"), pre.alias("r")))) \
        .when(changed, F.array(F.struct(F.lit("update_preimage").alias("t"), pre.alias("r")),
                               F.struct(F.lit("update_postimage").alias("t"), post.alias("r"))))
    exploded = joined.select(F.explode(entries).alias("e"))
    return exploded.select(
        *[F.col(f"e.r.{c}").alias(c) for c in columns],
        F.col("e.t").alias(CHANGE_TYPE),
        F.lit(version).cast("bigint").alias(VERSION),
        F.lit(committed_at).cast("timestamp").alias(COMMITTED_AT),
    )


def apply_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply change rows to a state: drop deleted and pre-image keys, add new images."""
    gone = changes.filter(F.col(CHANGE_TYPE).isin("delete", "update_preimage")).select(key)
    new = changes.filter(F.col(CHANGE_TYPE).isin("insert", "update_postimage"))
    columns = [c for c in changes.columns if c not in (CHANGE_TYPE, VERSION, COMMITTED_AT)]
    kept = before.join(gone, key, "left_anti")
    return kept.unionByName(new.select(*columns), allowMissingColumns=True).select(*columns)


def version_history(states: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Type-2 history from (key, version, committed_at, row) states.

    ``states`` holds the row a key takes when a batch changes it (one row per
    key and batch). A new history row starts where the row differs from the
    key's previous state; ``valid_to`` is the next row's ``valid_from``.
    Windows are per key and hold one row per batch at most.
    """
    w = Window.partitionBy(key).orderBy(VERSION)
    row = F.struct(*[F.col(c) for c in columns])
    prev = F.lag(row).over(w)
    starts = states.withColumn("__row", row).withColumn("__prev", prev).filter(
        F.col("__prev").isNull() | ~F.col("__row").eqNullSafe(F.col("__prev"))
    )
    w2 = Window.partitionBy(key).orderBy(VERSION)
    return starts.select(
        *columns,
        F.col(COMMITTED_AT).alias("valid_from"),
        F.lead(COMMITTED_AT).over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
