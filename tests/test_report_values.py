"""Profiles, estimates and forecasts against values worked out by hand or exactly. All rows are made up."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.operators.ranking import count_better
from shoplake.plans import analytics, approx
from shoplake.plans.silver import SilverSet
from shoplake.session import new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import Landing


class Given(SilverSet):
    """Silver tables given as they are."""

    def __init__(self, **tables):
        super().__init__(tables.get)
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def test_summary_of_numbers_and_text(spark):
    df = spark.createDataFrame([(1, "b", True), (4, None, True), (None, "é", None), (4, "Z", False)], "n int, t string, b boolean")
    got = {r.column_name: r for r in quality.summary_stats(df, "x").collect()}
    assert set(got) == {"n", "t"}
    n, t = got["n"], got["t"]
    assert (n["count"], n["mean"], n.min_num, n.max_num, n.min_text) == (3, 3.0, 1.0, 4.0, None)
    assert math.isclose(n.stddev, math.sqrt(3))
    assert (t["count"], t["mean"], t.min_text, t.max_text) == (3, None, "Z", "é")


def test_price_changes_skip_batches_that_disagree(spark, sf0001):
    schema = Landing(spark, sf0001).table("catalog_products").schema
    rows = [("P1", "₹100", 0), ("P1", "₹100", 1), ("P1", "₹150", 2), ("P1", "₹90", 3), ("P1", "₹80", 3), ("P1", "n/a", 4), ("P2", "₹7", 0)]
    make = lambda i, price, v: tuple({"Product_ID": i, "Product_Name": "x", "Discounted_Price": price, "_commit_version": v}.get(f.name) for f in schema)
    got = analytics.product_price_changes(spark.createDataFrame([make(*r) for r in rows], schema)).collect()
    assert sorted(map(tuple, got)) == [("P1", 2, 100, 150, 50.0), ("P1", 4, 150, None, None)]


def test_estimates_are_close_to_exact_values(spark, sf0001):
    silver = SilverSet.from_landing(Landing(spark, sf0001))
    lines = silver.order_items().filter("ProductID is not null").toPandas()
    share = lines.ProductID.value_counts() / len(lines)
    got = {r.ProductID: r.share for r in approx.approx_top_products(silver).collect()}
    assert got == pytest.approx(share[share >= 0.01].to_dict())
    sold = analytics.sales_fact(silver).filter("OrderDate is not null or CustomerID is not null or VendorID is not null").toPandas()
    for r in approx.approx_line_value_quantiles(silver).collect():
        values = sold[sold.Product_Category == r.Product_Category].line_value.dropna().sort_values()
        assert r.lines == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert abs((values < v).mean() - q) < 0.5 + 1 / len(values) and (values <= v).mean() >= q - 1e-9


@pytest.mark.parametrize("report", [analytics.customer_rfm_scores])
def test_orders_are_read_once_however_often_their_features_are_used(spark, sf0001, report):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    silver = SilverSet.from_landing(Landing(spark, sf0001))
    orders = Lake(spark, new_run_folder(spark, "orders")).overwrite(silver.orders(), "silver", "orders")
    tables = {n: silver.table(n) for n in ("order_items", "products", "payments", "customers", "returns")}
    assert report(Given(orders=orders.mapInArrow(count, orders.schema), **tables)).count()
    assert 0 < read.value <= orders.count()


def test_better_values_are_counted_across_ranges(spark):
    values = [None, 3, 1, 3, None, 2, 9, *range(100, 400)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for higher in (True, False):
        known = [v for v in values if v is not None]
        want = {v: sum((x > v) if higher else (x < v) for x in known) for v in known} | {None: len(known)}
        assert dict(map(tuple, count_better(df, "v", higher).collect())) == want


def test_appended_columns_take_the_stored_types(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(spark.createDataFrame([(1, "a")], "Id int, Name string"), "bronze", "t")
    lake.append(spark.createDataFrame([("b", "2.0", 5), ("c", "none", 6)], "name string, ID string, more int"), "bronze", "t")
    got = sorted(map(tuple, lake.read("bronze", "t").select("Name", "Id", "more").collect()))
    assert got == [("a", 1, None), ("b", 2, 5), ("c", None, 6)]
    assert lake.tables("bronze") == ["t"] and lake.tables("silver") == []
    assert lake.read("bronze", "t").select(F.count("*")).first()[0] == 3
