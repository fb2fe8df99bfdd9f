"""Incremental processing: change rows, upserts, history and the gold merge.

Batches are identified by their commit version and time (the load columns).
Silver is brought forward by upserting the rows of later batches, resolved
per key by the silver rules, into a table built from earlier batches; the
regional report is brought forward by adding a report computed over new
orders and lines only. Every result is written to a fresh snapshot before
readers are switched to it, and the gold merge stores the last batch it
applied, so reruns change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import changes as chg
from shoplake.operators import quality
from shoplake.operators.jobs import at_once
from shoplake.operators.merge import merge_accumulate, upsert
from shoplake.operators.resolve import batch_states, build_current, split_valid
from shoplake.plans.gold import REGIONAL_COLUMNS, regional_analysis
from shoplake.plans.silver import SilverSet
from shoplake.schemas import SILVER_SPECS
from shoplake.session import ensure_utc, new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import (
    COMMITTED_AT,
    VERSION,
    Landing,
    committed_before,
    committed_by,
    committed_since,
)

# Cut-offs of the incremental notebooks: raw changes are read from the bronze
# cut-off, silver changes are folded into gold from the silver cut-off (UTC).
BRONZE_CUTOFF = "2024-07-17 19:30:00"
SILVER_CUTOFF = "2024-07-17 19:34:00"

# Column rules of the regional merge.
REGIONAL_ADD = ["TotalCustomers", "TotalOrders", "TotalProductsSold", "TotalProductsReturned", "TotalRevenue"]
REGIONAL_KEEP = ["ReturnRate", "TopVendorByRevenue"]
REGIONAL_REPLACE = ["AvgDeliveryTime"]

# Silver tables maintained by the incremental silver job, in order.
INCREMENTAL_TABLES = ("customers", "orders", "payments", "order_items")

# Columns that reached a table through schema evolution after its first load.
LATE_COLUMNS = {"customers": ["LoyaltyTier"]}


def _version_filter(max_version: int) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.filter(F.col(VERSION) <= max_version)


def _only_version(version: int) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.filter(F.col(VERSION) == version)


def _start(spark: SparkSession, source_dir: str, label: str) -> tuple[Landing, Lake]:
    ensure_utc(spark)
    return Landing(spark, source_dir), Lake(spark, new_run_folder(spark, label))


def changes_since(df: DataFrame, cutoff: str = BRONZE_CUTOFF) -> DataFrame:
    """Raw change rows committed at or after ``cutoff``, unchanged."""
    return committed_since(df, cutoff)


def changes_since_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing order rows committed at or after the bronze cut-off."""
    ensure_utc(spark)
    return changes_since(Landing(spark, source_dir).table("shop_orders"), BRONZE_CUTOFF)


# -- upserts -----------------------------------------------------------

def upsert_batches(lake: Lake, read: Callable[[str], DataFrame], name: str,
                   target_filter: Callable[[DataFrame], DataFrame],
                   source_filter: Callable[[DataFrame], DataFrame],
                   drop_from_target: list[str] | None = None) -> DataFrame:
    """Store silver ``name`` built by ``target_filter``, then upsert the rows
    selected by ``source_filter`` (resolved by the silver rules). Rejected
    source rows go to quarantine. Returns the stored merged table."""
    key = SILVER_SPECS[name].key
    target = SilverSet(read, target_filter).table(name)
    if drop_from_target:
        target = target.drop(*drop_from_target)
    stored = lake.overwrite(target, "silver", name)
    source = SilverSet(read, source_filter).build(name)
    lake.overwrite(source.quarantine, "quarantine", name)
    return lake.overwrite(upsert(stored, source.table, [key]), "silver", name)


def upsert_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge batch 1 orders into silver orders built from batch 0."""
    landing, lake = _start(spark, source_dir, "upsert-orders")
    return upsert_batches(lake, landing.table, "orders", _only_version(0), _only_version(1))


def upsert_customers_evolve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge batch 2 customers, which add a loyalty tier, into silver built from
    batches 0-1; the stored table gains the new column."""
    landing, lake = _start(spark, source_dir, "upsert-customers")
    return upsert_batches(lake, landing.table, "customers", _version_filter(1), _only_version(2),
                          drop_from_target=LATE_COLUMNS["customers"])


def upsert_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge batch 1 order lines into silver order items from batch 0, after
    rejecting every copy of a line id repeated within the batch."""
    landing, lake = _start(spark, source_dir, "upsert-items")
    batch1 = landing.table("order_lines").filter(F.col(VERSION) == 1)
    lake.overwrite(quality.duplicate_key_rows(batch1, [VERSION, "OrderItemID"]), "quality", "repeated_line_ids")
    return upsert_batches(lake, landing.table, "order_items", _only_version(0), _only_version(1))


# -- states over time --------------------------------------------------

def customers_as_of(landing: Landing, as_of: str) -> DataFrame:
    """Silver customers from the batches committed at or before ``as_of``."""
    return SilverSet.from_landing(landing, lambda df: committed_by(df, as_of)).customers()


def customers_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers as they stood at the bronze cut-off."""
    ensure_utc(spark)
    return customers_as_of(Landing(spark, source_dir), BRONZE_CUTOFF)


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history of silver customers across batches."""
    spec = SILVER_SPECS["customers"]
    valid, _ = split_valid(raw_customers, spec)
    return chg.version_history(batch_states(valid, spec), spec.key, spec.column_names)


def customer_history_scd2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the version history of every customer."""
    landing, lake = _start(spark, source_dir, "customer-history")
    return lake.overwrite(customer_history(landing.table("shop_customers")), "silver", "customer_history")


def batch_commit_time(raw: DataFrame, version: int):
    """Commit time of one batch (a single value)."""
    return raw.filter(F.col(VERSION) == version).agg(F.max(COMMITTED_AT)).first()[0]


def capture_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows of silver customers between the states after batch 1 and
    after batch 2, appended to the customers change table."""
    landing, lake = _start(spark, source_dir, "capture-changes")
    raw = landing.table("shop_customers")
    before = SilverSet.from_landing(landing, _version_filter(1)).customers()
    after = SilverSet.from_landing(landing, _version_filter(2)).customers()
    rows = chg.capture_changes(before, after, "CustomerID", 2, batch_commit_time(raw, 2))
    lake.append(rows, "changes", "customers")
    return lake.read("changes", "customers")


# -- regional delta and the gold merge -----------------------------------

class OverlaySilver(SilverSet):
    """A silver set with some tables replaced by given frames."""

    def __init__(self, base: SilverSet, overrides: dict[str, DataFrame]):
        super().__init__(base._read, base._filter)
        self._base = base
        self._overrides = overrides

    def table(self, name: str) -> DataFrame:
        return self._overrides[name] if name in self._overrides else self._base.table(name)


def first_inserted_since(silver: SilverSet, name: str, cutoff: str, after_version: int = -1) -> DataFrame:
    """Current silver rows whose key first appeared in a batch committed at or
    after ``cutoff`` and later than batch ``after_version``.

    All landing rows of such a key are in those batches, so only their rows are
    resolved; of the earlier ones, nothing but the keys is read.
    """
    key, raw, at = SILVER_SPECS[name].key, silver.raw(name), F.to_timestamp(F.lit(cutoff))
    since, before = F.col(COMMITTED_AT) >= at, F.col(COMMITTED_AT) < at
    # Rows without a commit time can be current, but do not make a key a new one.
    recent = raw.filter((since | F.col(COMMITTED_AT).isNull()) & (F.col(VERSION) > after_version))
    table = build_current(recent, SILVER_SPECS[name]).table
    return table.join(raw.filter(before | (F.col(VERSION) <= after_version)).select(key), key, "left_anti").join(
        recent.filter(since).select(key), key, "left_semi")


def regional_delta(silver: SilverSet, cutoff: str = SILVER_CUTOFF, after_version: int = -1) -> DataFrame:
    """The regional report over orders and lines first inserted at or after the
    cut-off (current rows), with full products, addresses, returns and vendors.
    Batches up to ``after_version`` are left out."""
    return regional_analysis(OverlaySilver(silver, {
        name: first_inserted_since(silver, name, cutoff, after_version) for name in ("orders", "order_items")}))


def regional_delta_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional report over orders and lines inserted since the silver cut-off."""
    ensure_utc(spark)
    return regional_delta(SilverSet.from_landing(Landing(spark, source_dir)), SILVER_CUTOFF)


def merge_regional(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Accumulate a regional delta into the stored report, matched on (State, City).

    Totals add up, ReturnRate and the top vendor keep their stored value and
    AvgDeliveryTime takes the delta's. Tied delta rows of one city count once.
    """
    return merge_accumulate(target, delta, ["State", "City"], add=REGIONAL_ADD, keep=REGIONAL_KEEP,
                            replace=REGIONAL_REPLACE, null_safe=True,
                            within=[]).select(*REGIONAL_COLUMNS)


def _max_version(raw: DataFrame):
    return raw.agg(F.max(VERSION)).first()[0]


def fold_regional(lake: Lake, silver_all: SilverSet, cutoff: str) -> DataFrame:
    """Fold changes since ``cutoff`` into the stored regional report.

    The report stores the last batch it applied. Only orders and lines first seen
    in later batches are added, so each night adds its own batch, and a rerun (or a restart after the merge was written) adds nothing twice.
    """
    raw_orders, raw_items = silver_all.raw("orders"), silver_all.raw("order_items")
    last_batch = max(v for v in (_max_version(raw_orders), _max_version(raw_items)) if v is not None)
    applied = lake.meta("gold", "regional_analysis").get("applied_version")
    if applied is not None and applied >= last_batch:
        return lake.read("gold", "regional_analysis")
    delta = regional_delta(silver_all, cutoff, -1 if applied is None else applied)
    merged = merge_regional(lake.read("gold", "regional_analysis"), delta)
    return lake.overwrite(merged, "gold", "regional_analysis", meta={"applied_version": last_batch})


def seed_regional(lake: Lake, read: Callable[[str], DataFrame], cutoff: str) -> None:
    """Store the regional report over batches committed before ``cutoff``."""
    before = SilverSet(read, lambda df: committed_before(df, cutoff))
    raw = before.raw("orders")
    applied = _max_version(raw)
    lake.overwrite(regional_analysis(before), "gold", "regional_analysis",
                   meta={"applied_version": -1 if applied is None else applied})


def incremental_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional report over batches before the silver cut-off, then the changes
    since it folded in by the accumulating merge."""
    landing, lake = _start(spark, source_dir, "incremental-gold")
    seed_regional(lake, landing.table, SILVER_CUTOFF)
    return fold_regional(lake, SilverSet.from_landing(landing), SILVER_CUTOFF)


def merge_accumulate_city_only_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional merge keyed on City alone with plain SQL matching: cities
    sharing a name across states receive the totals of all of them, NULL cities never
    match, and every application adds the totals again (no applied-batch check).
    The delta is applied twice here to show the replay effect."""
    landing, lake = _start(spark, source_dir, "merge-city-only")
    silver = SilverSet.from_landing(landing)
    target = regional_analysis(SilverSet(landing.table, lambda df: committed_before(df, SILVER_CUTOFF)))
    stored = lake.overwrite(target, "gold", "regional_analysis")
    delta = lake.overwrite(regional_delta(silver, SILVER_CUTOFF), "gold", "regional_delta")
    once = lake.overwrite(merge_accumulate(stored, delta, ["City"], REGIONAL_ADD, REGIONAL_KEEP,
                                           REGIONAL_REPLACE, within=["State"]), "gold", "regional_analysis")
    return lake.overwrite(merge_accumulate(once, delta, ["City"], REGIONAL_ADD, REGIONAL_KEEP,
                                           REGIONAL_REPLACE, within=["State"]), "gold", "regional_analysis")


MEASURES = ["TotalCustomers", "TotalOrders", "TotalProductsSold", "TotalProductsReturned", "ReturnRate",
            "TotalRevenue", "AvgDeliveryTime"]


def report_differences(merged: DataFrame, rebuilt: DataFrame,
                       keys=("State", "City", "TopVendorByRevenue"), measures=MEASURES) -> DataFrame:
    """One row per (key, measure) whose value differs between two reports.

    Rows match on the keys with NULL equal to NULL; a side without the row
    contributes NULL values.
    """
    keys = list(keys)
    m = merged.select(F.struct(*keys).alias("__k"), F.struct(*[F.col(c).cast("double").alias(c) for c in measures]).alias("__m"))
    r = rebuilt.select(F.struct(*keys).alias("__k2"), F.struct(*[F.col(c).cast("double").alias(c) for c in measures]).alias("__r"))
    joined = m.join(r, m["__k"].eqNullSafe(r["__k2"]), "full_outer")
    key = F.coalesce(F.col("__k"), F.col("__k2"))
    entries = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"__m.{c}").alias("merged_value"),
                                 F.col(f"__r.{c}").alias("rebuilt_value")) for c in measures])
    out = joined.select(key.alias("k"), F.explode(entries).alias("e")).filter(
        ~F.col("e.merged_value").eqNullSafe(F.col("e.rebuilt_value")))
    return out.select(*[F.col(f"k.{c}").alias(c) for c in keys], "e.measure", "e.merged_value", "e.rebuilt_value")


def gold_merge_vs_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure where the incrementally merged regional report differs
    from a full rebuild over all batches."""
    landing, lake = _start(spark, source_dir, "merge-vs-rebuild")
    seed_regional(lake, landing.table, SILVER_CUTOFF)
    merged = fold_regional(lake, SilverSet.from_landing(landing), SILVER_CUTOFF)
    rebuilt = lake.overwrite(regional_analysis(SilverSet.from_landing(landing)), "gold", "regional_rebuilt")
    return report_differences(merged, rebuilt)


# -- incremental silver --------------------------------------------------

def profile_changes(lake: Lake, name: str, rows: DataFrame) -> None:
    """Store the profile of each batch of a table's change rows: NULLs,
    repeated rows, summary statistics and repeated keys, per commit version."""
    spec = SILVER_SPECS[name]
    by = [VERSION]
    lake.overwrite(quality.null_profile(rows, spec.landing, by), "quality", f"{name}_change_nulls")
    lake.overwrite(quality.duplicate_row_count(rows, spec.landing, by), "quality", f"{name}_change_duplicates")
    lake.overwrite(quality.summary_stats(rows, spec.landing, by), "quality", f"{name}_change_summary")
    lake.overwrite(quality.duplicate_keys(rows, spec.key, spec.landing, by), "quality", f"{name}_change_keys")


def apply_silver_changes(lake: Lake, read: Callable[[str], DataFrame], cutoff: str,
                         tables=INCREMENTAL_TABLES) -> DataFrame:
    """Upsert rows committed at or after ``cutoff`` into the stored silver tables.

    Returns (table_name, rows_inserted, rows_updated, rows_rejected). Running
    it again with the same cut-off leaves the tables unchanged: the same
    resolved rows replace themselves.
    """
    changes = SilverSet(read, lambda df: committed_since(df, cutoff))

    def one(name: str) -> DataFrame:
        key = SILVER_SPECS[name].key
        raw = changes.raw(name)
        profile_changes(lake, name, raw)
        build = build_current(raw, SILVER_SPECS[name])
        quarantine = lake.overwrite(build.quarantine, "quarantine", f"{name}_changes")
        source = lake.overwrite(build.table, "staging", f"{name}_changes")
        target = lake.read("silver", name)
        known = source.select(key).join(target.select(key, F.lit(1).alias("held")), key, "left")
        fates = known.select(F.when(F.col("held").isNull(), "inserted").otherwise("updated").alias("fate")).union(
            quarantine.select(F.lit("rejected")))
        stats = lake.overwrite(fates.agg(F.lit(name).alias("table_name"), *[
            F.count_if(F.col("fate") == f).alias(f"rows_{f}") for f in ("inserted", "updated", "rejected")]),
            "control", f"{name}_upsert")
        # The silver rules leave one source row per key.
        lake.overwrite(upsert(target, source, [key], check_unique=False), "silver", name)
        return stats

    return quality.union_all(at_once(one, tables))


def seed_silver(lake: Lake, read: Callable[[str], DataFrame], tables=INCREMENTAL_TABLES) -> None:
    """Store the silver tables of the first full load (batch 0)."""
    first = SilverSet(read, _only_version(0))
    for name in tables:
        table = first.table(name)
        if name in LATE_COLUMNS:
            table = table.drop(*LATE_COLUMNS[name])
        lake.overwrite(table, "silver", name)


def incremental_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver built from batch 0, then every batch since the bronze cut-off upserted."""
    landing, lake = _start(spark, source_dir, "incremental-silver")
    seed_silver(lake, landing.table)
    return apply_silver_changes(lake, landing.table, BRONZE_CUTOFF)
