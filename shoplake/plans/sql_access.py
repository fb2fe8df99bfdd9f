"""SQL text over the tables stored in a layer of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.silver import SilverSet, store_silver
from shoplake.schemas import SILVER_SPECS
from shoplake.session import ensure_utc, new_run_folder
from shoplake.sources.lake import Lake
from shoplake.sources.landing import Landing

#: How often orders are returned, by payment and shipping method.
RETURNS_BY_METHOD = """
WITH paid AS (
  SELECT DISTINCT pm.MethodName AS payment_method, sm.MethodName AS shipping_method, o.OrderID
  FROM payments p
  JOIN orders o ON p.OrderID = o.OrderID
  JOIN payment_methods pm ON p.PaymentMethodID = pm.PaymentMethodID
  JOIN shipping_methods sm ON o.ShippingMethodID = sm.ShippingMethodID),
returned AS (SELECT DISTINCT OrderID FROM returns)
SELECT payment_method, shipping_method, count(*) AS orders, count(r.OrderID) AS returned_orders,
       count(r.OrderID) / count(*) AS return_rate
FROM paid LEFT JOIN returned r ON paid.OrderID = r.OrderID
GROUP BY payment_method, shipping_method
"""


def open_layer(lake: Lake, layer: str) -> SparkSession:
    """A session in which every table stored in the layer is a view under its own name.

    Views of the caller's session are neither visible nor replaced there. Its settings are copied.
    """
    session = lake.spark.newSession()
    for name, value in lake.spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    stored = Lake(session, lake.root)
    for name in stored.tables(layer):
        stored.read(layer, name).createOrReplaceTempView(name)
    return session


def run_sql(lake: Lake, text: str, layer: str = "silver") -> DataFrame:
    """The result of a SQL text over a layer's tables; names may be written in any case."""
    return open_layer(lake, layer).sql(text)


def sql_over_silver_job(spark: SparkSession, source_dir: str, text: str = RETURNS_BY_METHOD) -> DataFrame:
    """Store the silver tables and answer a SQL text over them."""
    ensure_utc(spark)
    lake, silver = Lake(spark, new_run_folder(spark, "sql")), SilverSet.from_landing(Landing(spark, source_dir))
    for name in SILVER_SPECS:
        store_silver(lake, silver, name)
    return run_sql(lake, text)
