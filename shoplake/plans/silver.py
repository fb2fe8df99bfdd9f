"""Silver layer: typed, validated, one current row per key.

``SilverSet`` builds every silver table lazily from a set of landing (or
raw) frames, so a report over silver tables is one optimised plan, and the
``*_job`` functions store a table together with its quarantined rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.operators.resolve import SilverBuild, build_current, conform_columns
from shoplake.schemas import SILVER_SPECS
from shoplake.session import ensure_utc, new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import VERSION, Landing

# Tables copied from their landing rows without per-key resolution: the two
# fixed method lists.
COPIED_TABLES = ("payment_methods", "shipping_methods")


class SilverSet:
    """Silver tables derived from landing frames.

    ``read`` maps a landing table name to its frame; ``row_filter`` (applied
    to every landing frame first) restricts the batches used, for instance to
    rebuild silver as it stood at an earlier batch.
    """

    def __init__(self, read: Callable[[str], DataFrame],
                 row_filter: Callable[[DataFrame], DataFrame] | None = None):
        self._read = read
        self._filter = row_filter or (lambda df: df)
        self._builds: dict[str, SilverBuild] = {}

    @classmethod
    def from_landing(cls, landing: Landing,
                     row_filter: Callable[[DataFrame], DataFrame] | None = None) -> "SilverSet":
        return cls(landing.table, row_filter)

    def raw(self, name: str) -> DataFrame:
        """Filtered landing rows of a silver table's landing table."""
        return self._filter(self._read(SILVER_SPECS[name].landing))

    def build(self, name: str) -> SilverBuild:
        if name not in self._builds:
            spec = SILVER_SPECS[name]
            raw = self.raw(name)
            if name in COPIED_TABLES:
                raw = conform_columns(raw, spec)
                empty = raw.limit(0).select(*spec.column_names).withColumns(
                    {"_source_file": F.lit(None).cast("string"),
                     "_commit_version": F.lit(None).cast("bigint"),
                     "_reject_reason": F.lit(None).cast("string")})
                self._builds[name] = SilverBuild(table=raw.select(*spec.typed()), quarantine=empty)
            else:
                self._builds[name] = build_current(raw, spec)
        return self._builds[name]

    def table(self, name: str) -> DataFrame:
        return self.build(name).table

    # Named accessors, for readability in the reports.
    def customers(self) -> DataFrame:
        return self.table("customers")

    def addresses(self) -> DataFrame:
        return self.table("addresses")

    def products(self) -> DataFrame:
        return self.table("products")

    def vendors(self) -> DataFrame:
        return self.table("vendors")

    def payment_methods(self) -> DataFrame:
        return self.table("payment_methods")

    def shipping_methods(self) -> DataFrame:
        return self.table("shipping_methods")

    def orders(self) -> DataFrame:
        return self.table("orders")

    def order_items(self) -> DataFrame:
        return self.table("order_items")

    def payments(self) -> DataFrame:
        return self.table("payments")

    def returns(self) -> DataFrame:
        return self.table("returns")


class StoredSilver(SilverSet):
    """Silver tables read back from a lake (after a load has written them)."""

    def __init__(self, lake: Lake):
        super().__init__(lambda name: lake.read("bronze", name))
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        return self.lake.read("silver", name)


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders whose CustomerID names no silver customer (NULL included)."""
    return orders.join(customers.select("CustomerID"), "CustomerID", "left_anti")


def store_silver(lake: Lake, silver: SilverSet, name: str) -> DataFrame:
    """Write one silver table and its quarantined rows; return the stored table."""
    build = silver.build(name)
    lake.overwrite(build.quarantine, "quarantine", name)
    return lake.overwrite(build.table, "silver", name)


def _silver_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    lake = Lake(spark, new_run_folder(spark, f"silver-{name}"))
    silver = SilverSet.from_landing(Landing(spark, source_dir))
    stored = store_silver(lake, silver, name)
    if name == "orders":
        lake.overwrite(orders_without_customer(stored, silver.customers()), "quality", "orders_without_customer")
    if name == "order_items":
        repeated = quality.duplicate_key_rows(silver.raw(name), [VERSION, "OrderItemID"])
        lake.overwrite(repeated, "quality", "repeated_line_ids")
    return stored


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers from all batches; the loyalty tier arrives by schema evolution."""
    return _silver_job(spark, source_dir, "customers")


def silver_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with the four landing time texts parsed; also reports
    orders whose customer is missing."""
    return _silver_job(spark, source_dir, "orders")


def silver_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines; a line id repeated inside one batch loses that batch's rows."""
    return _silver_job(spark, source_dir, "order_items")


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products with ratings read as numbers and prices as whole rupees."""
    return _silver_job(spark, source_dir, "products")


def silver_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments with the payment time parsed; flags kept as sent."""
    return _silver_job(spark, source_dir, "payments")


def silver_addresses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current addresses (many per customer) with the pin code as a number."""
    return _silver_job(spark, source_dir, "addresses")


def silver_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid return line; identical lines of one file count once."""
    return _silver_job(spark, source_dir, "returns")


def silver_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current vendors; shared and NULL names are kept."""
    return _silver_job(spark, source_dir, "vendors")
