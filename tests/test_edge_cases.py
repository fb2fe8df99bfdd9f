"""Hand-computed cases for the rules the reports and merges depend on.

All rows below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.functions import clock, parsing
from shoplake.operators import quality
from shoplake.operators.changes import apply_changes, capture_changes
from shoplake.operators.resolve import build_current
from shoplake.plans.silver import SilverSet
from shoplake.schemas import SILVER_SPECS

ORDERS = ("OrderID string, CustomerID string, OrderDate timestamp, ShippingDate timestamp, "
          "ExpectedDeliveryDate timestamp, ActualDeliveryDate timestamp, ShippingMethodID string, VendorID string")
ITEMS = "OrderItemID string, OrderID string, ProductID string, Quantity int"
PRODUCTS = ("Product_ID string, Product_Name string, Product_Category string, Product_Sub_Category string, "
            "Product_Rating double, Number_of_product_ratings double, Discounted_Price int, Actual_Price int")
ADDRESSES = ("AddressID string, CustomerID string, AddressLine1 string, City string, State string, "
             "PinCode float, AddressType string")
RETURNS = "OrderID string, Return_reason string"
VENDORS = "VendorID string, VendorName string"
CUSTOMERS = ("CustomerID string, FirstName string, LastName string, Email string, PhoneNumber bigint, "
             "DateOfBirth date, RegistrationDate date, PreferredPaymentMethodID string, LoyaltyTier string")
PAYMENTS = ("PaymentID string, OrderID string, PaymentDate timestamp, GiftCardUsage string, "
            "GiftCardAmount double, CouponUsage string, CouponAmount double, PaymentMethodID string")

T0 = datetime.datetime(2024, 1, 1, 10, 0)
T1 = datetime.datetime(2024, 1, 2, 10, 0)
T4 = datetime.datetime(2024, 1, 5, 10, 0)


class Given(SilverSet):
    """Silver tables given directly as frames."""

    def __init__(self, tables):
        super().__init__(lambda name: None)
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def silver(spark, **rows):
    schemas = {"orders": ORDERS, "order_items": ITEMS, "products": PRODUCTS, "addresses": ADDRESSES,
               "returns": RETURNS, "vendors": VENDORS, "customers": CUSTOMERS, "payments": PAYMENTS,
               "payment_methods": "PaymentMethodID string, MethodName string"}
    return Given({k: spark.createDataFrame(rows.get(k, []), schemas[k]) for k in schemas})


def product(pid, price, rating=None, actual=None):
    return (pid, "name", "cat", "sub", rating, None, price, actual if actual is not None else price)


def test_null_profile_of_an_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert [r.null_count for r in quality.null_profile(empty, "t").collect()] == [None, None]


def test_duplicate_rows_count_distinct_repeats(spark):
    df = spark.createDataFrame([("x", None)] * 3 + [("y", 1)], "a string, b int")
    r = quality.duplicate_row_count(df, "t").collect()[0]
    assert (r.total_rows, r.repeated_rows, r.surplus_copies) == (4, 1, 2)


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([("O1", None), ("O2", "C9"), ("O3", "C1")], "OrderID string, CustomerID string")
    parent = spark.createDataFrame([("C1",)], "CustomerID string")
    assert sorted(r.OrderID for r in quality.orphan_rows(child, parent, "CustomerID").collect()) == ["O1", "O2"]


def test_repeated_keys_lose_every_copy_but_nulls_stay(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    kept = sorted((r.k or "") for r in quality.reject_duplicate_keys(df, ["k"]).collect())
    assert kept == ["", "", "b"]
    sized = quality.duplicate_key_rows(df, ["k"]).collect()
    assert sorted((r.k or "", r.duplicate_count) for r in sized) == [("", 2), ("", 2), ("a", 2), ("a", 2)]


def test_price_and_rating_text(spark):
    df = spark.createDataFrame([(x,) for x in ["₹1,299", "₹1,29,999", "₹12.75", "", "n/a", None]], "s string")
    got = [r.p for r in df.select(parsing.parse_rupees("s").alias("p")).collect()]
    assert got == [1299, 129999, 12, None, None, None]
    rating = spark.createDataFrame([("Get",), ("1,234",), (" 4.1 ",)], "s string")
    assert [r.v for r in rating.select(parsing.parse_decimal_text("s").alias("v")).collect()] == [None, None, 4.1]


def test_landing_timestamps_are_strict(spark):
    df = spark.createDataFrame([(x,) for x in ["17-07-2024 19.30", "31-02-2024 10.00", "2024-07-17 19:30",
                                               "N/A", "", None]], "s string")
    got = [r.t for r in df.select(parsing.parse_landing_timestamp("s").alias("t")).collect()]
    assert got == [datetime.datetime(2024, 7, 17, 19, 30), None, None, None, None, None]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 1, 1, 23, 59), datetime.datetime(2024, 1, 2, 0, 1))],
                               "a timestamp, b timestamp")
    assert df.select(F.datediff("b", "a").alias("d")).collect()[0].d == 1


def test_new_york_lookbacks_convert_before_subtracting(spark):
    now = F.to_timestamp(F.lit("2024-03-10 07:30:00"))
    cut = clock.lookback_cutoffs(now)
    r = spark.range(1).select(cut["local_now"].alias("n"), cut["day_cutoff"].alias("d"),
                              cut["hour_cutoff"].alias("h")).collect()[0]
    assert r.n == datetime.datetime(2024, 3, 10, 3, 30)
    assert r.d == datetime.datetime(2024, 3, 9, 0, 0)
    assert r.h == datetime.datetime(2024, 3, 10, 1, 30)


def test_conflicting_newest_batch_falls_back(spark):
    spec = SILVER_SPECS["vendors"]
    raw = spark.createDataFrame([
        ("V1", "Old", "f0", 0, T0), ("V1", "Old", "f0", 0, T0),
        ("V1", "New A", "f1", 1, T1), ("V1", "New B", "f1", 1, T1),
        ("V2", "Only", "f0", 0, T0), ("V2", "Again", "f1", 1, T1), ("V2", "Again", "f1", 1, T1),
    ], "VendorID string, VendorName string, _source_file string, _commit_version bigint, _commit_timestamp timestamp")
    build = build_current(raw, spec)
    assert sorted(tuple(r) for r in build.table.collect()) == [("V1", "Old"), ("V2", "Again")]
    assert build.quarantine.count() == 2


def test_line_ids_repeated_in_a_batch_lose_that_batch(spark):
    spec = SILVER_SPECS["order_items"]
    raw = spark.createDataFrame([
        ("I1", "O1", "P1", 1, "f0", 0, T0),
        ("I1", "O1", "P1", 2, "f1", 1, T1), ("I1", "O1", "P1", 2, "f1", 1, T1),
        ("I2", "O1", "P2", 1, "f1", 1, T1), ("I2", "O1", "P3", 1, "f1", 1, T1),
    ], "OrderItemID string, OrderID string, ProductID string, Quantity int, _source_file string, "
       "_commit_version bigint, _commit_timestamp timestamp")
    table = build_current(raw, spec).table
    assert sorted(tuple(r) for r in table.collect()) == [("I1", "O1", "P1", 1)]
    # Lines are dealt out by their id, never by their whole content.
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(OrderItemID" in plan
    assert not [x for x in plan.splitlines() if "hashpartitioning" in x and "Quantity" in x]


def test_change_rows_turn_before_into_after(spark):
    before = spark.createDataFrame([("K1", "a"), ("K2", "b"), ("K3", None)], "k string, v string")
    after = spark.createDataFrame([("K1", "a"), ("K2", "c"), ("K4", "d"), ("K3", None)], "k string, v string")
    rows = capture_changes(before, after, "k", 2, datetime.datetime(2024, 7, 17, 19, 34))
    types = sorted(r._change_type for r in rows.collect())
    assert types == ["insert", "update_postimage", "update_preimage"]
    applied = sorted(tuple(r) for r in apply_changes(before, rows, "k").collect())
    assert applied == sorted(tuple(r) for r in after.collect())
