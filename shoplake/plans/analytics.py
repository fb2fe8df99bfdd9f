"""Operational and commercial reports over the silver tables.

Sales reports start from *sold lines*: order lines joined (inner) to their
order and product, with ``value = Quantity * Discounted_Price``. Wherever a
report groups lines by something that is constant per order (a date, a
customer's band), lines are first reduced to one row per order so that the
skewed keys (one customer with a large share of orders, one product on a
tenth of all lines) are combined map-side before any join on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import clock
from shoplake.functions.measures import line_value, month_text, ratio
from shoplake.functions.parsing import (
    is_six_digit_pincode,
    parse_decimal_text,
    parse_landing_timestamp,
    parse_rupees,
)
from shoplake.operators.joins import join_small
from shoplake.operators.ranking import count_better, quintile_score
from shoplake.operators.resolve import batch_states, current_rows, split_valid
from shoplake.plans.gold import priced_lines, sold_lines
from shoplake.plans.silver import SilverSet
from shoplake.schemas import SILVER_SPECS
from shoplake.session import ensure_utc, new_run_folder
from shoplake.sources.lake import Lake, stored
from shoplake.sources.landing import COMMITTED_AT, VERSION, Landing

# Reference points of the time-based reports (UTC), pinned rather than read
# from the clock so the reports are reproducible.
AS_OF_DATE = "2024-07-20"
AGING_AS_OF = "2024-07-20 00:00:00"
LOCAL_NOW = "2024-07-20 01:00:00"


def _silver(spark: SparkSession, source_dir: str) -> SilverSet:
    ensure_utc(spark)
    return SilverSet.from_landing(Landing(spark, source_dir))


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def per_order_sales(silver: SilverSet) -> DataFrame:
    """Sold lines reduced to one row per order: lines, units, value, plus the order's columns."""
    per_order = priced_lines(silver.order_items(), silver.products()).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"), F.sum("value").alias("value"))
    return per_order.join(silver.orders(), "OrderID")


def sales_fact(silver: SilverSet) -> DataFrame:
    """Every order line once, with what is known of its order, product, customer and vendor.

    Customers and vendors are looked up per order, before the lines join.
    """
    returned = silver.returns().select("OrderID").distinct().withColumn("came_back", F.lit(True))
    orders = silver.orders().select("OrderID", "OrderDate", "CustomerID", "VendorID") \
        .join(silver.customers().select("CustomerID", "LoyaltyTier"), "CustomerID", "left") \
        .join(silver.vendors().select("VendorID", "VendorName"), "VendorID", "left")
    products = silver.products().select(F.col("Product_ID").alias("ProductID"), "Product_Category",
                                        F.col("Discounted_Price").alias("unit_price"))
    # An order can be returned without being known, so returns join the lines themselves.
    return silver.order_items().join(orders, "OrderID", "left").join(returned, "OrderID", "left") \
        .join(products, "ProductID", "left").select(
            "OrderItemID", "OrderID", "ProductID", "Quantity", "OrderDate", "CustomerID", "VendorID", "VendorName",
            "Product_Category", "LoyaltyTier", "unit_price", line_value("Quantity", "unit_price").alias("line_value"),
            F.coalesce("came_back", F.lit(False)).alias("returned"))


def order_invoices(silver: SilverSet) -> DataFrame:
    """One invoice per order: goods, shipping, discounts and what is left to pay.

    Lines, payments and returns are summed per order first, so none is counted twice.
    """
    prices = silver.products().select(F.col("Product_ID").alias("ProductID"), "Discounted_Price")
    goods = silver.order_items().join(prices, "ProductID", "left").withColumn("value", line_value()).groupBy("OrderID").agg(
        F.sum("value").alias("value"), F.count_if(F.col("value").isNull()).alias("unpriced"))
    paid = silver.payments().groupBy("OrderID").agg(F.sum("CouponAmount").alias("coupons"), F.sum("GiftCardAmount").alias("cards"))
    returned = silver.returns().select("OrderID").distinct().withColumn("came_back", F.lit(True))
    orders = join_small(silver.orders(), silver.shipping_methods().select("ShippingMethodID", "Cost_Rs"), "ShippingMethodID", "left")
    money = lambda c: F.coalesce(c, F.lit(0.0))
    return orders.join(goods, "OrderID", "left").join(paid, "OrderID", "left").join(returned, "OrderID", "left").select(
        "OrderID", "CustomerID", _zero("value").alias("goods_value"), _zero("unpriced").alias("unpriced_lines"),
        _zero("Cost_Rs").alias("shipping_cost"), money("coupons").alias("coupon_total"), money("cards").alias("gift_card_total"),
        (_zero("value") + _zero("Cost_Rs") - money("coupons") - money("cards")).alias("amount_due"),
        F.coalesce("came_back", F.lit(False)).alias("returned"))


# -- sales over time -------------------------------------------------------

def daily_revenue(silver: SilverSet) -> DataFrame:
    """Orders, lines, units and revenue per UTC day of ordering (NULL day kept)."""
    orders = per_order_sales(silver)
    return orders.groupBy(F.to_date("OrderDate").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        _zero(F.sum("lines")).alias("lines"),
        _zero(F.sum("units")).alias("units"),
        _zero(F.sum("value")).alias("revenue"),
    )


def monthly_category_revenue(silver: SilverSet) -> DataFrame:
    """Revenue, units and orders per month and category, ranked within the month."""
    lines = sold_lines(silver).filter(F.col("OrderDate").isNotNull())
    per = lines.groupBy(month_text("OrderDate").alias("month"), "Product_Category").agg(
        _zero(F.sum("value")).alias("revenue"),
        _zero(F.sum("Quantity")).alias("units"),
        F.count_distinct("OrderID").alias("orders"),
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return per.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def seller_monthly_rank(silver: SilverSet) -> DataFrame:
    """Monthly revenue rank of each vendor and its rank in the previous calendar month."""
    orders = per_order_sales(silver).filter(F.col("OrderDate").isNotNull() & F.col("VendorID").isNotNull())
    per = orders.groupBy(month_text("OrderDate").alias("month"), "VendorID").agg(
        _zero(F.sum("value")).alias("revenue"))
    ranked = per.withColumn(
        "revenue_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("revenue"))).cast("int"))
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    prev = ranked.select(following.alias("month"), "VendorID", F.col("revenue_rank").alias("prev_month_rank"))
    names = silver.vendors().select("VendorID", "VendorName")
    return (
        ranked.join(prev, ["month", "VendorID"], "left")
        .join(names, "VendorID", "left")
        .select("month", "VendorID", "VendorName", "revenue", "revenue_rank", "prev_month_rank")
    )


def top_products_per_category(silver: SilverSet, top: int = 3) -> DataFrame:
    """The best-selling products by revenue per category, ties kept."""
    lines = sold_lines(silver)
    per = lines.groupBy("ProductID", "Product_Category").agg(
        _zero(F.sum("value")).alias("revenue"), _zero(F.sum("Quantity")).alias("units"))
    names = silver.products().select(F.col("Product_ID").alias("ProductID"), "Product_Name")
    w = Window.partitionBy("Product_Category").orderBy(F.desc("revenue"))
    ranked = per.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.join(names, "ProductID").select(
        "Product_Category", F.col("ProductID").alias("Product_ID"), "Product_Name", "revenue", "units", "rank")


# -- customers ---------------------------------------------------------------

def customer_cohort_retention(silver: SilverSet) -> DataFrame:
    """Share of each first-order-month cohort ordering again in each later month."""
    orders = silver.orders().filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    active = orders.select("CustomerID", F.trunc("OrderDate", "month").alias("m")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("m").alias("cohort"))
    joined = active.join(first, "CustomerID")
    cells = joined.groupBy("cohort", F.months_between("m", "cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size",
        "active_customers", ratio("active_customers", "cohort_size").alias("retention"))


def customer_lifetime_value(silver: SilverSet) -> DataFrame:
    """Spend per customer of each first-order-month cohort, by months since that month.

    Lines are summed per order and then per customer and month, so a customer with
    a large share of the orders has a few rows when cohorts are joined.
    """
    spend = priced_lines(silver.order_items(), silver.products()).groupBy("OrderID").agg(F.sum("value").alias("value"))
    orders = silver.orders().filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    active = orders.join(spend, "OrderID", "left").groupBy("CustomerID", F.trunc("OrderDate", "month").alias("m")).agg(
        _zero(F.sum("value")).alias("value"))
    first = active.groupBy("CustomerID").agg(F.min("m").alias("cohort"))
    cells = active.join(first, "CustomerID").groupBy(
        "cohort", F.months_between("m", "cohort").cast("int").alias("months_since")).agg(F.sum("value").alias("revenue"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    until_now = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("months_since"))
    return cells.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "revenue",
        ratio("revenue", "cohort_size").alias("spend_per_customer"),
        ratio(until_now, "cohort_size").alias("lifetime_value"))


def registration_to_first_order(silver: SilverSet) -> DataFrame:
    """Days from registration to the first dated order, per customer."""
    per = silver.orders().filter(F.col("OrderDate").isNotNull() & F.col("CustomerID").isNotNull()) \
        .groupBy("CustomerID").agg(F.min("OrderDate").alias("first_order"), F.count(F.lit(1)).alias("orders"))
    return silver.customers().select("CustomerID", "RegistrationDate").join(per, "CustomerID").select(
        "CustomerID", "RegistrationDate", "first_order",
        F.datediff(F.to_date("first_order"), "RegistrationDate").cast("int").alias("days_to_first_order"),
        "orders")


AGE_BANDS = [(None, 18, "<18"), (18, 25, "18-24"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+")]


def completed_years(born, on) -> F.Column:
    """Whole years completed between two dates (a birthday counts on its day)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age) -> F.Column:
    expr = F.when(age.isNull() | (age < 0) | (age > 110), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def age_band_spend(silver: SilverSet) -> DataFrame:
    """Customers, orders and revenue by the buyer's age band at each order.

    Orders are summed per customer and day first, so a very busy customer has few rows to join.
    """
    days = per_order_sales(silver).groupBy("CustomerID", F.to_date("OrderDate").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    joined = days.join(silver.customers().select("CustomerID", "DateOfBirth"), "CustomerID")
    band = age_band(completed_years(F.col("DateOfBirth"), F.col("day")))
    return joined.groupBy(band.alias("band")).agg(
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("orders").alias("orders"),
        _zero(F.sum("value")).alias("revenue"))


def loyalty_tier_spend(silver: SilverSet) -> DataFrame:
    """Customers, orders and revenue per loyalty tier (NULL shown as 'none')."""
    buyers = per_order_sales(silver).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    tiers = silver.customers().select("CustomerID", F.coalesce("LoyaltyTier", F.lit("none")).alias("tier"))
    per = buyers.join(tiers, "CustomerID").groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        _zero(F.sum("value")).alias("revenue"))
    return per.withColumn("revenue_per_customer", ratio("revenue", "customers"))


def customer_rfm_scores(silver: SilverSet, as_of: str = AS_OF_DATE) -> DataFrame:
    """Recency, frequency and monetary values with 1-5 scores by exact rank.

    Ranks are global; they are computed by ``count_better`` (ranges of distinct
    values) instead of an unpartitioned window. Customers are stored first, as each rank reads them.
    """
    orders = per_order_sales(silver).filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    per = stored(orders.groupBy("CustomerID").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.max(F.to_date("OrderDate"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        _zero(F.sum("value")).alias("monetary"),
    ), "customer_values")
    # Neither value is ever NULL here, so plain joins find each customer's ranks.
    ranked = per.join(count_better(per, "recency_days", higher_is_better=False, out="r_better"), "recency_days") \
        .join(count_better(per, "frequency", higher_is_better=True, out="f_better"), "frequency") \
        .join(count_better(per, "monetary", higher_is_better=True, out="m_better"), "monetary")
    n = per.count()
    return ranked.select(
        "CustomerID", "recency_days", "frequency", "monetary",
        quintile_score(F.col("r_better"), F.lit(n)).alias("r_score"),
        quintile_score(F.col("f_better"), F.lit(n)).alias("f_score"),
        quintile_score(F.col("m_better"), F.lit(n)).alias("m_score"),
    )


def repeat_return_customers(silver: SilverSet) -> DataFrame:
    """Customers with two or more distinct returned orders and their return share."""
    orders = silver.orders().select("OrderID", "CustomerID").filter(F.col("CustomerID").isNotNull())
    returned = silver.returns().select("OrderID").distinct().join(orders, "OrderID") \
        .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("returned_orders")) \
        .filter(F.col("returned_orders") >= 2)
    totals = orders.groupBy("CustomerID").agg(F.count_distinct("OrderID").alias("total_orders"))
    return returned.join(totals, "CustomerID").select(
        "CustomerID", "returned_orders", "total_orders", ratio("returned_orders", "total_orders").alias("return_share"))


def preferred_payment_mismatch(silver: SilverSet) -> DataFrame:
    """Payments per customer made with a method other than the preferred one."""
    pay = silver.payments().select("OrderID", "PaymentMethodID").join(
        silver.orders().select("OrderID", "CustomerID"), "OrderID")
    per_method = pay.groupBy("CustomerID", "PaymentMethodID").agg(F.count(F.lit(1)).alias("n"))
    prefs = silver.customers().select("CustomerID", "PreferredPaymentMethodID").filter(
        F.col("PreferredPaymentMethodID").isNotNull())
    joined = per_method.join(prefs, "CustomerID")
    other = F.col("PaymentMethodID").isNotNull() & (F.col("PaymentMethodID") != F.col("PreferredPaymentMethodID"))
    return joined.groupBy("CustomerID", "PreferredPaymentMethodID").agg(
        F.sum("n").alias("payments"), _zero(F.sum(F.when(other, F.col("n")))).alias("other_method"),
    ).withColumn("share", ratio("other_method", "payments"))


UNICODE_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalise_email(c) -> F.Column:
    """Email without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, UNICODE_EDGE_SPACE, ""))


def shared_email_accounts(silver: SilverSet) -> DataFrame:
    """Emails (case and surrounding spaces ignored) used by several accounts."""
    pairs = silver.customers().filter(F.col("Email").isNotNull()).select(
        normalise_email(F.col("Email")).alias("email_norm"), "CustomerID").distinct()
    return pairs.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("CustomerID")).alias("customer_ids"),
    ).filter(F.col("accounts") >= 2)


# -- products ----------------------------------------------------------------

def discount_depth_by_category(silver: SilverSet) -> DataFrame:
    """Products priced, mean and largest discount percent, products above list price."""
    p = silver.products().filter(
        F.col("Discounted_Price").isNotNull() & F.col("Actual_Price").isNotNull() & (F.col("Actual_Price") > 0))
    pct = (F.col("Actual_Price").cast("bigint") - F.col("Discounted_Price")).cast("double") * 100 \
        / F.col("Actual_Price")
    return p.groupBy("Product_Category").agg(
        F.count(F.lit(1)).alias("products"), F.avg(pct).alias("avg_discount_pct"),
        F.max(pct).alias("max_discount_pct"),
        F.count_if(F.col("Discounted_Price") > F.col("Actual_Price")).alias("above_list"))


def product_price_changes(raw_products: DataFrame) -> DataFrame:
    """Every change of a product's parsed discounted price between consecutive
    batches carrying it (batches whose lines disagree are skipped)."""
    spec = SILVER_SPECS["products"]
    valid, _ = split_valid(raw_products, spec)
    states = batch_states(valid, spec).select("Product_ID", VERSION, "Discounted_Price")
    w = Window.partitionBy("Product_ID").orderBy(VERSION)
    withprev = states.select("Product_ID", VERSION, F.lag("Discounted_Price").over(w).alias("old_price"),
                             F.col("Discounted_Price").alias("new_price"),
                             F.row_number().over(w).alias("__n"))
    changed = withprev.filter((F.col("__n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when(F.col("old_price") != 0,
                 (F.col("new_price").cast("bigint") - F.col("old_price")).cast("double") * 100 / F.col("old_price"))
    return changed.select("Product_ID", VERSION, "old_price", "new_price", pct.alias("change_pct"))


def revenue_at_sale_price(silver: SilverSet) -> DataFrame:
    """Revenue per product at the price in force when each order was placed, beside today's price.

    A product's price is the one in its newest batch committed by the time of the order;
    orders older than the product take its first price. Each product carries its prices
    as a short list (one entry a batch), so lines are joined once by product
    and no time range is joined.
    """
    valid, _ = split_valid(silver.raw("products"), SILVER_SPECS["products"])
    price = F.struct(VERSION, COMMITTED_AT, F.col("Discounted_Price").alias("price"))
    prices = batch_states(valid, SILVER_SPECS["products"]).groupBy(F.col("Product_ID").alias("ProductID")).agg(
        F.sort_array(F.collect_list(price)).alias("prices"))
    orders = silver.orders().filter(F.col("OrderDate").isNotNull()).select("OrderID", "OrderDate")
    lines = priced_lines(silver.order_items(), silver.products()).join(orders, "OrderID").join(prices, "ProductID")
    known = F.filter("prices", lambda p: p[COMMITTED_AT] <= F.col("OrderDate"))
    then = F.coalesce(F.try_element_at(known, F.lit(-1)), F.element_at("prices", 1))["price"]
    per = lines.groupBy(F.col("ProductID").alias("Product_ID")).agg(
        _zero(F.sum("Quantity")).alias("units"),
        _zero(F.sum(line_value("Quantity", then))).alias("revenue_at_sale"),
        _zero(F.sum("value")).alias("revenue_today"))
    return per.withColumn("difference", F.col("revenue_today") - F.col("revenue_at_sale"))


# -- orders, delivery and payments ------------------------------------------

def delivery_performance(silver: SilverSet) -> DataFrame:
    """Per shipping method: orders, deliveries, late deliveries, on-time rate,
    mean transit days and shipping cost. The method list is tiny and is
    broadcast after a size check."""
    methods = silver.shipping_methods().select("ShippingMethodID", "MethodName", "Cost_Rs")
    o = join_small(silver.orders(), methods, "ShippingMethodID", "left")
    delivered = F.col("ActualDeliveryDate").isNotNull()
    late = delivered & F.col("ExpectedDeliveryDate").isNotNull() & (
        F.col("ActualDeliveryDate") > F.col("ExpectedDeliveryDate"))
    transit = (F.unix_timestamp("ActualDeliveryDate") - F.unix_timestamp("ShippingDate")) / 86400.0
    per = o.groupBy("ShippingMethodID", "MethodName").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered"),
        F.count_if(late).alias("late"), F.avg(transit).alias("avg_transit_days"),
        F.sum("Cost_Rs").cast("bigint").alias("shipping_cost"))
    return per.select(
        "ShippingMethodID", "MethodName", "orders", "delivered", "late",
        ratio(F.col("delivered") - F.col("late"), "delivered").alias("on_time_rate"),
        "avg_transit_days", "shipping_cost")


def vendor_delivery_sla(silver: SilverSet) -> DataFrame:
    """Delivered orders, late share and mean delay of late orders per vendor."""
    o = silver.orders().filter(F.col("VendorID").isNotNull() & F.col("ActualDeliveryDate").isNotNull()
                               & F.col("ExpectedDeliveryDate").isNotNull())
    late = F.col("ActualDeliveryDate") > F.col("ExpectedDeliveryDate")
    delay = (F.unix_timestamp("ActualDeliveryDate") - F.unix_timestamp("ExpectedDeliveryDate")) / 3600.0
    per = o.groupBy("VendorID").agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"),
                                    F.avg(F.when(late, delay)).alias("avg_delay_hours"))
    names = silver.vendors().select("VendorID", "VendorName")
    return per.join(names, "VendorID", "left").select(
        "VendorID", "VendorName", "delivered", "late", ratio("late", "delivered").alias("late_share"),
        "avg_delay_hours")


def vendor_return_rate(silver: SilverSet) -> DataFrame:
    """Delivered orders of each vendor and the share of them that was returned at least once."""
    delivered = silver.orders().filter(F.col("VendorID").isNotNull() & F.col("ActualDeliveryDate").isNotNull())
    returned = silver.returns().select("OrderID").distinct().withColumn("returned", F.lit(True))
    per = delivered.select("OrderID", "VendorID").join(returned, "OrderID", "left").groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("delivered"), F.count("returned").alias("returned"))
    names = silver.vendors().select("VendorID", "VendorName")
    return per.join(names, "VendorID", "left").select(
        "VendorID", "VendorName", "delivered", "returned", ratio("returned", "delivered").alias("return_rate"))


AGE_BUCKETS = [(2, "0-2"), (7, "3-7"), (30, "8-30")]


def undelivered_orders_aging(silver: SilverSet, as_of: str = AGING_AS_OF) -> DataFrame:
    """Open orders by age at ``as_of`` (whole days) and by shipping state."""
    o = silver.orders().filter(F.col("OrderDate").isNotNull() & F.col("ActualDeliveryDate").isNull())
    age = F.floor((F.unix_timestamp(F.to_timestamp(F.lit(as_of))) - F.unix_timestamp("OrderDate")) / 86400)
    bucket = F.when(age <= AGE_BUCKETS[0][0], AGE_BUCKETS[0][1])
    for limit, label in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, label)
    bucket = bucket.otherwise("31+")
    return o.groupBy(bucket.alias("age_bucket"), F.col("ShippingDate").isNotNull().alias("shipped")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("OrderDate").alias("oldest_order"))


def payment_reconciliation(silver: SilverSet) -> DataFrame:
    """Each order/payment link: unpaid, orphan_payment, paid or multi_paid."""
    pays = silver.payments().filter(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("CouponAmount"), F.lit(0.0)).alias("coupon_total"),
        F.coalesce(F.sum("GiftCardAmount"), F.lit(0.0)).alias("gift_card_total"))
    orders = silver.orders().select("OrderID", F.lit(True).alias("__order"))
    j = orders.join(pays, "OrderID", "full_outer")
    status = (F.when(F.col("__order").isNull(), "orphan_payment")
              .when(F.col("payments").isNull(), "unpaid")
              .when(F.col("payments") == 1, "paid").otherwise("multi_paid"))
    return j.select("OrderID", status.alias("status"), _zero(F.col("payments")).alias("payments"),
                    F.coalesce("coupon_total", F.lit(0.0)).alias("coupon_total"),
                    F.coalesce("gift_card_total", F.lit(0.0)).alias("gift_card_total"))


def late_arriving_orders(silver: SilverSet, days: int = 7) -> DataFrame:
    """Orders that first arrived more than ``days`` days after they were placed."""
    first = silver.raw("orders").filter(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.min(VERSION).alias("first_version"), F.min_by(COMMITTED_AT, VERSION).alias("arrived_at"))
    current = silver.orders().select("OrderID", F.col("OrderDate").alias("order_time")).filter(
        F.col("order_time").isNotNull())
    j = current.join(first, "OrderID")
    late = F.col("arrived_at") > F.col("order_time") + F.make_dt_interval(F.lit(days))
    return j.filter(late).select(
        "OrderID", "order_time", "first_version", "arrived_at",
        F.datediff(F.to_date("arrived_at"), F.to_date("order_time")).cast("int").alias("lag_days"))


def lines_before_orders(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Landing lines whose order had not arrived by the line's batch, or never."""
    first = raw_orders.filter(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.min(VERSION).alias("order_version"))
    lines = raw_lines.filter(F.col("OrderItemID").isNotNull()).select(
        "OrderItemID", F.col(VERSION).alias("line_version"), "OrderID").distinct()
    j = lines.join(first, "OrderID", "left")
    return j.filter(F.col("order_version").isNull() | (F.col("order_version") > F.col("line_version"))).select(
        "OrderItemID", "line_version", "OrderID", "order_version")


def recent_orders_local_time(silver: SilverSet, now: str = LOCAL_NOW, zone: str = clock.NEW_YORK) -> DataFrame:
    """Orders placed since the start of yesterday, New York time, flagged when
    within the last two local hours; ``now`` is pinned, not read from the clock."""
    cut = clock.lookback_cutoffs(F.to_timestamp(F.lit(now)), zone)
    o = silver.orders().filter(F.col("OrderDate").isNotNull()).select(
        "OrderID", "OrderDate", clock.utc_to_zone(F.col("OrderDate"), zone).alias("local_order_time"))
    return o.filter(F.col("local_order_time") >= cut["day_cutoff"]).withColumn(
        "within_two_hours", F.col("local_order_time") >= cut["hour_cutoff"])


# -- addresses ------------------------------------------------------------------

def city_name_collisions(silver: SilverSet) -> DataFrame:
    """City names found in more than one state (exact text)."""
    a = silver.addresses().filter(F.col("City").isNotNull() & F.col("State").isNotNull())
    per = a.groupBy("City", "State").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("City").agg(
        F.sort_array(F.collect_list("State")).alias("states"), F.sum("n").alias("addresses"),
    ).filter(F.size("states") >= 2)


def pincode_quality(raw_addresses: DataFrame) -> DataFrame:
    """Per state, current addresses with a missing, malformed or valid pin code,
    judged on the raw text of the landing row silver chose."""
    spec = SILVER_SPECS["addresses"]
    valid, _ = split_valid(raw_addresses, spec)
    current = current_rows(valid, spec)
    pin = F.col("PinCode")
    missing = pin.isNull() | (pin == "")
    malformed = ~missing & ~is_six_digit_pincode(pin)
    return current.groupBy("State").agg(
        F.count(F.lit(1)).alias("addresses"), F.count_if(missing).alias("missing"),
        F.count_if(malformed).alias("malformed"), F.count_if(~missing & ~malformed).alias("valid"))


# -- returns --------------------------------------------------------------------

def reason_label(c) -> F.Column:
    """Reason cut at its first line break, then at ' - ', trimmed and lower-cased."""
    first_line = F.split(c, r"\r\n|\r|\n").getItem(0)
    head = F.split(first_line, " - ").getItem(0)
    label = F.lower(F.regexp_replace(head, UNICODE_EDGE_SPACE, ""))
    return F.when(label.isNull() | (label == ""), F.lit("unknown")).otherwise(label)


def return_reason_summary(silver: SilverSet) -> DataFrame:
    """Return rows and distinct orders per normalised reason label."""
    return silver.returns().groupBy(reason_label(F.col("Return_reason")).alias("label")).agg(
        F.count(F.lit(1)).alias("return_rows"), F.count_distinct("OrderID").alias("orders"))


# -- landing text checks ----------------------------------------------------------

TIME_COLUMNS = {
    "shop_orders": ["OrderDate", "ShippingDate", "ExpectedDeliveryDate", "ActualDeliveryDate"],
    "order_payments": ["PaymentDate"],
}


def timestamp_parse_failures(landing: Landing) -> DataFrame:
    """Per landing time column: values, empty values, failed parses and the least failure."""
    parts = []
    for table, columns in TIME_COLUMNS.items():
        df = landing.table(table)
        aggs, entries = [], []
        for c in columns:
            x = F.col(c)
            empty = F.trim(x) == ""
            failed = x.isNotNull() & ~empty & parse_landing_timestamp(x).isNull()
            aggs += [F.count(x).alias(f"{c}__t"), F.count_if(empty).alias(f"{c}__e"),
                     F.count_if(failed).alias(f"{c}__f"), F.min(F.when(failed, x)).alias(f"{c}__m")]
            entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__t").alias("total"),
                                    F.col(f"{c}__e").alias("empty"), F.col(f"{c}__f").alias("failed"),
                                    F.col(f"{c}__m").alias("min_failed_text")))
        parts.append(df.agg(*aggs).select(F.explode(F.array(*entries)).alias("s")).select(
            F.lit(table).alias("table_name"), "s.*"))
    return parts[0].unionByName(parts[1])


PRICE_CHECKS = {
    "Discounted_Price": parse_rupees,
    "Actual_Price": parse_rupees,
    "Product_Rating": parse_decimal_text,
    "Number_of_product_ratings": parse_decimal_text,
}


def price_parse_failures(raw_products: DataFrame) -> DataFrame:
    """Product price and rating texts that become NULL when typed, with counts."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"),
                 (F.col(c).isNotNull() & parse(F.col(c)).isNull()).alias("bad"))
        for c, parse in PRICE_CHECKS.items()])
    cells = raw_products.select("Product_ID", F.explode(entries).alias("e")).filter("e.bad")
    return cells.groupBy("Product_ID", F.col("e.column_name").alias("column_name"),
                         F.col("e.raw_text").alias("raw_text")).agg(F.count(F.lit(1)).alias("count"))


# -- jobs ------------------------------------------------------------------------

def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per calendar day of ordering."""
    return daily_revenue(_silver(spark, source_dir))


def monthly_category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with its rank in the month."""
    return monthly_category_revenue(_silver(spark, source_dir))


def delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery counts, lateness, transit time and cost per shipping method."""
    return delivery_performance(_silver(spark, source_dir))


def seller_monthly_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor revenue rank per month and in the month before."""
    return seller_monthly_rank(_silver(spark, source_dir))


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three products by revenue in each category, ties kept."""
    return top_products_per_category(_silver(spark, source_dir))


def return_reason_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per normalised reason label."""
    return return_reason_summary(_silver(spark, source_dir))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention of buying customers."""
    return customer_cohort_retention(_silver(spark, source_dir))


def registration_to_first_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from registration to first order per customer."""
    return registration_to_first_order(_silver(spark, source_dir))


def age_band_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by the buyer's age band at the time of each order."""
    return age_band_spend(_silver(spark, source_dir))


def discount_depth_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount depth per product category."""
    return discount_depth_by_category(_silver(spark, source_dir))


def city_name_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names shared by several states."""
    return city_name_collisions(_silver(spark, source_dir))


def customer_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return customer_rfm_scores(_silver(spark, source_dir))


def loyalty_tier_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per loyalty tier."""
    return loyalty_tier_spend(_silver(spark, source_dir))


def repeat_return_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers returning two or more orders."""
    return repeat_return_customers(_silver(spark, source_dir))


def vendor_delivery_sla_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share and delay per vendor."""
    return vendor_delivery_sla(_silver(spark, source_dir))


def product_price_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted price changes between batches per product."""
    ensure_utc(spark)
    return product_price_changes(Landing(spark, source_dir).table("catalog_products"))


def pincode_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pin code quality of current addresses per state."""
    ensure_utc(spark)
    return pincode_quality(Landing(spark, source_dir).table("customer_addresses"))


def late_arriving_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders first received more than a week after they were placed."""
    return late_arriving_orders(_silver(spark, source_dir))


def lines_before_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that arrived before their order, or whose order never arrived."""
    ensure_utc(spark)
    landing = Landing(spark, source_dir)
    return lines_before_orders(landing.table("order_lines"), landing.table("shop_orders"))


def undelivered_orders_aging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders by age bucket and shipping state."""
    return undelivered_orders_aging(_silver(spark, source_dir))


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and payments classified by how they link."""
    return payment_reconciliation(_silver(spark, source_dir))


def preferred_payment_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments not made with the customer's preferred method."""
    return preferred_payment_mismatch(_silver(spark, source_dir))


def shared_email_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by several customer accounts."""
    return shared_email_accounts(_silver(spark, source_dir))


def recent_orders_local_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders since the start of yesterday in New York time."""
    return recent_orders_local_time(_silver(spark, source_dir))


def timestamp_parse_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing time texts that do not parse, per column."""
    ensure_utc(spark)
    return timestamp_parse_failures(Landing(spark, source_dir))


def price_parse_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing price and rating texts that become NULL when typed."""
    ensure_utc(spark)
    return price_parse_failures(Landing(spark, source_dir).table("catalog_products"))


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per customer and lifetime value of each monthly cohort."""
    return customer_lifetime_value(_silver(spark, source_dir))


def vendor_return_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned share of delivered orders per vendor."""
    return vendor_return_rate(_silver(spark, source_dir))


def revenue_at_sale_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product revenue at the price of the time of sale and at today's price."""
    return revenue_at_sale_price(_silver(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, name: str, report) -> DataFrame:
    """Write a report as a gold table of a new lake and return it."""
    return Lake(spark, new_run_folder(spark, name)).overwrite(report(_silver(spark, source_dir)), "gold", name)


def sales_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of order lines."""
    return _stored(spark, source_dir, "sales_fact", sales_fact)


def order_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of invoices."""
    return _stored(spark, source_dir, "order_invoices", order_invoices)
