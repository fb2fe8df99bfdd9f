"""Silver tables against the plain-SQL statement of the silver rules."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators.resolve import build_current
from shoplake.plans import reference_sql
from shoplake.plans.silver import SilverSet
from shoplake.schemas import SILVER_SPECS
from shoplake.sources.landing import Landing
from tests.helpers import assert_same_rows

TABLES = ["customers", "addresses", "products", "vendors", "orders", "order_items", "payments", "returns"]


@pytest.mark.parametrize("name", TABLES)
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_silver_matches_sql(spark, request, name, where):
    source = request.getfixturevalue(where)
    silver = SilverSet.from_landing(Landing(spark, source))
    assert_same_rows(silver.table(name), reference_sql.statement(f"silver_{name}"), source)


def test_one_row_per_key(spark, sf001):
    silver = SilverSet.from_landing(Landing(spark, sf001))
    for name, key in [("customers", "CustomerID"), ("orders", "OrderID"), ("order_items", "OrderItemID"),
                      ("products", "Product_ID"), ("payments", "PaymentID"), ("addresses", "AddressID")]:
        dup = silver.table(name).groupBy(key).count().filter(F.col("count") > 1).count()
        assert dup == 0, name


def landing_orders(spark, rows):
    """Landing rows of orders: (id, customer, vendor, batch), the other columns being NULL."""
    given = spark.createDataFrame(rows, "OrderID string, CustomerID string, VendorID string, _commit_version long")
    missing = [c for c in SILVER_SPECS["orders"].column_names if c not in given.columns]
    return given.withColumns({c: F.lit(None).cast("string") for c in [*missing, "_source_file"]}
                             | {"_commit_timestamp": F.lit("2024-07-17").cast("timestamp")})


def test_rows_that_differ_only_in_where_a_value_stands_conflict(spark):
    raw = landing_orders(spark, [("a", "x", None, 0), ("a", "x", None, 0), ("a", "y", None, 1), ("a", None, "y", 1),
                                 ("b", "x", None, 0), ("b", "z", None, 2), ("b", "z", None, 2)])
    build = build_current(raw, SILVER_SPECS["orders"])
    assert sorted((r.OrderID, r.CustomerID) for r in build.table.collect()) == [("a", "x"), ("b", "z")]
    assert sorted((r.OrderID, r._commit_version) for r in build.quarantine.collect()) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("name", ["orders", "order_items"])
def test_current_rows_are_shuffled_once_and_stay_dealt_out_by_key(spark, sf0001, name):
    silver, key = SilverSet.from_landing(Landing(spark, sf0001)), SILVER_SPECS[name].key
    per_key = silver.table(name).groupBy(key).count()
    plan = per_key._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
