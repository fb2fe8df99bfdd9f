"""Approximate dashboards and account households.

Approximate counts use mergeable sketches: an HLL sketch of order ids is
built once per customer, and the sketches of a city's customers are unioned,
so the (skewed) address join sees one row per customer instead of one per
order. Quantiles use Spark's streaming quantile summary, merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.components import hub_components
from shoplake.plans.gold import sold_lines
from shoplake.plans.silver import SilverSet
from shoplake.session import ensure_utc
from shoplake.sources.landing import Landing

# HLL sketch size (2^14 registers): about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_by_city(silver: SilverSet) -> DataFrame:
    """Approximate distinct buying customers and orders per (State, City)."""
    orders = sold_lines(silver).filter(F.col("CustomerID").isNotNull()).select("OrderID", "CustomerID")
    per_customer = orders.groupBy("CustomerID").agg(F.hll_sketch_agg("OrderID", HLL_LG_K).alias("orders_sketch"))
    places = silver.addresses().select("CustomerID", "State", "City").distinct()
    per_city = per_customer.join(places, "CustomerID").groupBy("State", "City").agg(
        F.count(F.lit(1)).alias("customers"),
        F.hll_union_agg("orders_sketch").alias("orders_sketch"),
    )
    return per_city.select(
        "State", "City", F.col("customers").cast("double").alias("approx_customers"),
        F.hll_sketch_estimate("orders_sketch").cast("double").alias("approx_orders"))


def approx_line_value_quantiles(silver: SilverSet) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per category."""
    lines = sold_lines(silver).filter(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("Product_Category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "Product_Category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_products(silver: SilverSet, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are exact (a combined-map-side count per product), which meets any
    error allowance; N is one number.
    """
    items = silver.order_items().filter(F.col("ProductID").isNotNull())
    per = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = per.agg(F.sum("approx_lines")).first()[0] or 0
    return per.filter(F.col("approx_lines") >= F.lit(share * n)).select(
        "ProductID", "approx_lines", (F.col("approx_lines") / F.lit(float(n) if n else None)).alias("share"))


WHITE_RUNS = r"\s+"


def household_memberships(silver: SilverSet) -> DataFrame:
    """(CustomerID, hub) rows: an account's normalised email, long phone number
    and normalised street address with pin code."""
    customers = silver.customers()
    email = F.lower(F.regexp_replace("Email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    phone = F.abs(F.col("PhoneNumber")).cast("string")
    by_email = customers.filter(F.col("Email").isNotNull()).select(
        "CustomerID", F.concat(F.lit("e:"), email).alias("hub"))
    by_phone = customers.filter(F.col("PhoneNumber").isNotNull() & (F.length(phone) >= 10)).select(
        "CustomerID", F.concat(F.lit("p:"), phone).alias("hub"))
    line = F.lower(F.trim(F.regexp_replace("AddressLine1", WHITE_RUNS, " ")))
    addresses = silver.addresses().filter(F.col("AddressLine1").isNotNull() & F.col("PinCode").isNotNull()) \
        .join(customers.select("CustomerID"), "CustomerID", "left_semi")
    by_address = addresses.select(
        "CustomerID", F.concat(F.lit("a:"), line, F.lit("|"), F.col("PinCode").cast("string")).alias("hub"))
    return by_email.unionByName(by_phone).unionByName(by_address)


def household_components(silver: SilverSet) -> DataFrame:
    """Accounts in households of two or more, linked transitively by shared
    email, phone or address; household_id is the least account id."""
    comp = hub_components(household_memberships(silver), node="CustomerID", hub="hub")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    return comp.join(sizes, "component").select(
        "CustomerID", F.col("component").alias("household_id"), "size")


def _silver(spark: SparkSession, source_dir: str) -> SilverSet:
    ensure_utc(spark)
    return SilverSet.from_landing(Landing(spark, source_dir))


def approx_distinct_customers_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers and orders per state and city."""
    return approx_distinct_customers_by_city(_silver(spark, source_dir))


def approx_line_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate line-value quantiles per product category."""
    return approx_line_value_quantiles(_silver(spark, source_dir))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return approx_top_products(_silver(spark, source_dir))


def household_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households of accounts linked by email, phone or address."""
    return household_components(_silver(spark, source_dir))
