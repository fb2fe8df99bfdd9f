"""Validation and per-key resolution of landing rows into one current row.

The rules, applied to landing rows of any number of batches:

* Validation: rows with a NULL key, a NULL in a NOT NULL column, or text
  longer than its declared length (in characters) are quarantined.
* ``consistent`` tables: a key takes its rows from its newest batch.
  Identical lines count once; if the lines of that batch still differ, all
  of them are rejected and the key falls back to its next older batch whose
  lines agree, else it is absent.
* ``unique_in_batch`` tables: a key on two or more rows of one batch loses
  every row of that batch (identical copies included); the key takes its row
  from the newest batch where it survived.
* ``keyless`` tables: lines identical in data and source file count once.

Scale: rows are shuffled once, by their key and with the columns that are asked for.
The rows of a key then lie together in the order of their batches, and both rules are
applied as they are read. Current rows stay dealt out by key, so a join on the
key does not move them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.schemas import TableSpec
from shoplake.sources.landing import COMMITTED_AT, SOURCE_FILE, VERSION

REASON = "_reject_reason"


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add declared columns a landing frame lacks (older files) as NULL text.

    Columns arriving later through schema evolution, such as a loyalty tier,
    are NULL on rows from files that did not carry them.
    """
    missing = [c for c, _ in spec.columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def rejection_reason(spec: TableSpec) -> Column:
    """First failed validation rule of a row, or NULL for a valid row."""
    checks: list[Column] = []
    for c in spec.required:
        label = "null_key" if c == spec.key else f"not_null:{c}"
        checks.append(F.when(F.col(c).isNull(), F.lit(label)))
    for c, limit in spec.lengths.items():
        checks.append(F.when(F.length(F.col(c)) > F.lit(limit), F.lit(f"max_length:{c}")))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def split_valid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a reason) of a landing frame."""
    flagged = conform_columns(df, spec).withColumn(REASON, rejection_reason(spec))
    valid = flagged.filter(F.col(REASON).isNull()).drop(REASON)
    invalid = flagged.filter(F.col(REASON).isNotNull())
    return valid, invalid


def _fingerprint(spec: TableSpec) -> Column:
    """64 bits of a row's declared columns. NULLs count by their place, as hashing skips them."""
    columns = [F.col(c) for c in spec.column_names]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def _judged(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with ``_copy``, their number among the key's rows of one batch, and ``_survives``, whether these hold.

    Where a key must be unique in its batch, counting its rows is enough. Otherwise they
    are compared by their fingerprints.
    """
    batch = Window.partitionBy(spec.key, VERSION)
    if spec.resolution == "unique_in_batch":
        return valid.repartition(F.col(spec.key)).select(
            "*", F.lit(1).alias("_copy"), (F.count(F.lit(1)).over(batch) == 1).alias("_survives"))
    ordered = batch.orderBy("_content")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    agree = F.min("_content").over(whole) == F.max("_content").over(whole)
    return valid.withColumn("_content", _fingerprint(spec)).repartition(F.col(spec.key)).select(
        "*", F.row_number().over(ordered).alias("_copy"), agree.alias("_survives"))


def surviving_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """One landing row for each key and batch whose rows survive."""
    return _judged(valid, spec).filter(F.col("_survives") & (F.col("_copy") == 1))


def rejected_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """All landing rows of a key and batch that do not survive."""
    return _judged(valid, spec).filter(~F.col("_survives"))


def current_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's row from its newest surviving batch: raw (untyped) data columns."""
    newest = F.max(VERSION).over(Window.partitionBy(spec.key))
    rows = surviving_rows(valid, spec).withColumn("_newest", newest)
    return rows.filter(F.col(VERSION) == F.col("_newest")).select(*spec.column_names)


def batch_states(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """The row each key takes in every batch whose lines survive resolution.

    Columns: the declared columns (typed), ``_commit_version`` and
    ``_commit_timestamp``. A key's state after batch b is its row from the
    newest surviving batch up to b, so these rows are exactly the points where
    the key's current row can change.
    """
    return surviving_rows(valid, spec).select(*spec.typed(), VERSION, COMMITTED_AT)


def keyless_distinct(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines identical in data columns and source file count once."""
    return valid.dropDuplicates(spec.column_names + [SOURCE_FILE]).select(*spec.column_names)


@dataclass
class SilverBuild:
    """A silver table and the landing rows it refused, with reasons."""

    table: DataFrame
    quarantine: DataFrame


def build_current(raw: DataFrame, spec: TableSpec) -> SilverBuild:
    """Validate, resolve per key and type a landing frame into a silver table."""
    valid, invalid = split_valid(raw, spec)
    quarantine_cols = spec.column_names + [SOURCE_FILE, VERSION, REASON]
    invalid = invalid.select(*quarantine_cols)
    if spec.key is None:
        return SilverBuild(table=keyless_distinct(valid, spec).select(*spec.typed()), quarantine=invalid)
    label = "repeated_in_batch" if spec.resolution == "unique_in_batch" else "conflicting_lines"
    conflicts = rejected_rows(valid, spec).select(*spec.column_names, SOURCE_FILE, VERSION, F.lit(label).alias(REASON))
    return SilverBuild(table=current_rows(valid, spec).select(*spec.typed()), quarantine=invalid.unionByName(conflicts))
