"""Streams over arriving order lines. All rows are made up."""

import datetime as dt

from shoplake.sources.lake import Lake
from shoplake.streaming import jobs


def test_city_totals_join_each_micro_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "OrderItemID string, OrderID string, ProductID string, Quantity int, _commit_version bigint"
    for version, rows in enumerate(([("L1", "O1", "P", 2, 0), ("L2", "O1", "P", 1, 0)],
                                    [("L1", "O1", "P", 2, 1), ("L3", "O2", "P", 4, 1)])):
        lines = spark.createDataFrame(rows, schema)
        lines.coalesce(1).write.parquet(f"{tmp_path}/lines/v{version}")
    day = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([("O1", "C", day), ("O2", "C", day)], "OrderID string, CustomerID string, OrderDate timestamp")
    products = spark.createDataFrame([("P", 10)], "Product_ID string, Discounted_Price int")
    places = spark.createDataFrame([("C", "S", None)], "CustomerID string, State string, City string")
    got = jobs.stream_city_order_totals(Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/lines/*/*.parquet", lines.schema, orders,
                                        products.mapInArrow(count, products.schema), places)
    assert [tuple(r) for r in got.collect()] == [("S", None, 2, 1, 3, 70)]
    assert read.value == 2
