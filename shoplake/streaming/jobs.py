"""Structured Streaming versions of the loads.

Every job reads a folder of arriving landing files (Parquet, one or more
files per batch) as a file stream, one file per micro-batch, and keeps its
progress in a checkpoint below the lake. Sinks are ``foreachBatch``
functions that write to lake tables idempotently: a micro-batch replayed
after a restart replaces exactly what its first attempt wrote, or is
skipped when the lake already records it.

Stateful pieces:

* line de-duplication uses Spark's streaming ``dropDuplicates`` (state in the
  state store; RocksDB is selected when no provider is configured);
* hourly revenue is a streaming window aggregation without a watermark, so
  lines arriving days late still update their window;
* distinct orders and customers per city are kept as "seen" tables in the
  lake and advanced by anti-joins in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.merge import merge_accumulate, upsert
from shoplake.plans.gold import line_value
from shoplake.plans.silver import SilverSet
from shoplake.schemas import SILVER_SPECS
from shoplake.sources.lake import Lake
from shoplake.sources.landing import SOURCE_FILE, VERSION

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINE_CONTENT = ["OrderItemID", "OrderID", "ProductID", "Quantity"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Arriving Parquet files of one landing table, one file per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run_until_caught_up(stream_writer) -> None:
    """Process every file present now, then stop (restartable from the checkpoint)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _skip_applied(lake: Lake, layer: str, name: str, batch_id: int) -> bool:
    applied = lake.meta(layer, name).get("stream_batch")
    return applied is not None and batch_id <= applied


# -- raw tables ----------------------------------------------------------

def autoload_bronze(lake: Lake, table: str, incoming: str, schema: T.StructType) -> None:
    """Append arriving landing files of ``table`` to its raw table, exactly once.

    Rows are written into their source-file partitions with dynamic
    overwrite, so a replayed micro-batch rewrites the same partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch, "bronze", table, SOURCE_FILE)

    stream = file_stream(lake.spark, incoming, schema)
    run_until_caught_up(stream.writeStream.foreachBatch(write)
                        .option("checkpointLocation", f"{lake.root}/_checkpoints/bronze_{table}"))


def raw_table_totals(lake: Lake, tables) -> DataFrame:
    """(table_name, files, rows) of the raw tables."""
    parts = [lake.read("bronze", t).agg(
        F.count_distinct(SOURCE_FILE).alias("files"), F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(t).alias("table_name"), "files", "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- silver orders ---------------------------------------------------------

def stream_upsert_silver(lake: Lake, name: str, incoming: str, schema: T.StructType) -> DataFrame:
    """Validate, resolve and upsert each arriving batch into a silver table.

    Rejected rows of each batch go to quarantine. The table records the last
    micro-batch it applied, so a replay after a restart changes nothing.
    """
    spec = SILVER_SPECS[name]

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip_applied(lake, "silver", name, batch_id):
            return
        build = SilverSet(lambda _: batch).build(name)
        # A replayed batch replaces its own partition.
        lake.replace_partitions(build.quarantine.withColumn("stream_batch", F.lit(batch_id)), "quarantine", name, "stream_batch")
        if lake.exists("silver", name):
            merged = upsert(lake.read("silver", name), build.table, [spec.key])
        else:
            merged = build.table
        lake.overwrite(merged, "silver", name, meta={"stream_batch": batch_id})

    stream = file_stream(lake.spark, incoming, schema)
    run_until_caught_up(stream.writeStream.foreachBatch(write)
                        .option("checkpointLocation", f"{lake.root}/_checkpoints/silver_{name}"))
    return lake.read("silver", name)


# -- order lines -----------------------------------------------------------

def distinct_line_stream(spark: SparkSession, incoming: str, schema: T.StructType) -> DataFrame:
    """Arriving order lines, each distinct content passed on once, at first arrival."""
    use_rocksdb_state(spark)
    lines = file_stream(spark, incoming, schema)
    return lines.dropDuplicates(LINE_CONTENT).select(*LINE_CONTENT, F.col(VERSION).alias("first_version"))


def stream_distinct_lines(lake: Lake, incoming: str, schema: T.StructType) -> DataFrame:
    """Store each distinct line content once with the batch it first arrived in."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch.withColumn("stream_batch", F.lit(batch_id)),
                                "streams", "distinct_lines", "stream_batch")

    stream = distinct_line_stream(lake.spark, incoming, schema)
    run_until_caught_up(stream.writeStream.foreachBatch(write).outputMode("append")
                        .option("checkpointLocation", f"{lake.root}/_checkpoints/distinct_lines"))
    return lake.read("streams", "distinct_lines").drop("stream_batch")


def _sold(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    prod = products.select(F.col("Product_ID").alias("ProductID"), "Discounted_Price")
    return (lines.join(orders.select("OrderID", "CustomerID", "OrderDate"), "OrderID")
            .join(prod, "ProductID")
            .withColumn("value", line_value("Quantity", "Discounted_Price")))


def stream_hourly_revenue(lake: Lake, incoming: str, schema: T.StructType,
                          orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per hour of order time, maintained as de-duplicated lines arrive.

    No watermark: a window stays open for late lines. Each micro-batch writes
    the windows it changed over their stored values.
    """
    lines = distinct_line_stream(lake.spark, incoming, schema)
    sold = _sold(lines, orders, products).filter(F.col("OrderDate").isNotNull())
    hourly = sold.groupBy(F.window("OrderDate", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "lines", "units", "revenue")

    def write(changed: DataFrame, batch_id: int) -> None:
        if _skip_applied(lake, "streams", "hourly_revenue", batch_id):
            return
        changed = lake.overwrite(changed, "staging", "changed_hours")
        if lake.exists("streams", "hourly_revenue"):
            merged = upsert(lake.read("streams", "hourly_revenue"), changed, ["window_start"], check_unique=False)
        else:
            merged = changed
        lake.overwrite(merged, "streams", "hourly_revenue", meta={"stream_batch": batch_id})

    run_until_caught_up(hourly.writeStream.outputMode("update").foreachBatch(write)
                        .option("checkpointLocation", f"{lake.root}/_checkpoints/hourly_revenue"))
    return lake.read("streams", "hourly_revenue")


CITY_TOTALS = ["orders", "customers", "lines", "revenue"]


def stream_city_order_totals(lake: Lake, incoming: str, schema: T.StructType, orders: DataFrame,
                             products: DataFrame, addresses: DataFrame) -> DataFrame:
    """Running orders, customers, lines and revenue per (State, City).

    Lines and revenue are added per micro-batch; orders and customers are
    counted once per city through "seen" tables advanced by anti-joins.
    """
    places = addresses.select("CustomerID", "State", "City")
    lines = distinct_line_stream(lake.spark, incoming, schema)

    def seen_new(rows: DataFrame, name: str, column: str, batch_id: int) -> DataFrame:
        """(State, City, key) pairs of this batch not seen in earlier batches.

        Seen pairs are stored per micro-batch, so a replayed batch compares
        only against earlier batches and rewrites its own partition."""
        pairs = rows.select("State", "City", column).distinct()
        if lake.exists("streams", name):
            old = lake.read("streams", name).filter(F.col("stream_batch") < batch_id).select(
                F.col("State").alias("s"), F.col("City").alias("c"), F.col(column).alias("k"))
            cond = (pairs["State"].eqNullSafe(old["s"]) & pairs["City"].eqNullSafe(old["c"])
                    & (pairs[column] == old["k"]))
            pairs = pairs.join(old, cond, "left_anti")
        lake.replace_partitions(pairs.withColumn("stream_batch", F.lit(batch_id)), "streams", name, "stream_batch")
        return lake.read("streams", name).filter(F.col("stream_batch") == batch_id).drop("stream_batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip_applied(lake, "streams", "city_totals", batch_id):
            return
        # Stored, since each use of a micro-batch would run its query and restore its state again.
        rows = lake.overwrite(_sold(batch, orders, products).join(places, "CustomerID").select(
            "State", "City", "OrderID", "CustomerID", "value"), "staging", "city_lines")
        new_orders = seen_new(rows, "city_orders", "OrderID", batch_id)
        new_customers = seen_new(rows, "city_customers", "CustomerID", batch_id)
        keys = ["State", "City"]
        zero = F.lit(0).cast("bigint")
        delta = (
            rows.select(*keys, F.lit(1).cast("bigint").alias("lines"), F.col("value").alias("revenue"),
                        zero.alias("orders"), zero.alias("customers"))
            .unionByName(new_orders.select(*keys, zero.alias("lines"), F.lit(None).cast("bigint").alias("revenue"),
                                           F.lit(1).cast("bigint").alias("orders"), zero.alias("customers")))
            .unionByName(new_customers.select(*keys, zero.alias("lines"), F.lit(None).cast("bigint").alias("revenue"),
                                              zero.alias("orders"), F.lit(1).cast("bigint").alias("customers")))
            .groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CITY_TOTALS])
        )
        delta = lake.overwrite(delta, "staging", "city_delta")
        if lake.exists("streams", "city_totals"):
            merged = merge_accumulate(lake.read("streams", "city_totals"), delta, keys, add=CITY_TOTALS,
                                      keep=[], replace=[], null_safe=True)
        else:
            merged = delta
        lake.overwrite(merged.select(*keys, *CITY_TOTALS), "streams", "city_totals",
                       meta={"stream_batch": batch_id})

    run_until_caught_up(lines.writeStream.foreachBatch(write).outputMode("append")
                        .option("checkpointLocation", f"{lake.root}/_checkpoints/city_totals"))
    return lake.read("streams", "city_totals")


def landing_schema(read: Callable[[str], DataFrame], table: str) -> T.StructType:
    return read(table).schema
