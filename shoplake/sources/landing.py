"""Landing tables: the shop's raw CSV lines as its batch loads receive them.

Each landing table holds one row per CSV line, untyped where the files are
untyped, plus three load columns naming the file, the batch number and the
batch's commit time. The landing tables are stored as Parquet files named
``<table>.parquet`` in a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten landing tables, in load order (dimensions first).
LANDING_TABLES = (
    "shop_customers",
    "customer_addresses",
    "catalog_products",
    "sellers",
    "pay_methods",
    "ship_methods",
    "shop_orders",
    "order_lines",
    "order_payments",
    "order_returns",
)

SOURCE_FILE = "_source_file"
VERSION = "_commit_version"
COMMITTED_AT = "_commit_timestamp"
LOAD_COLUMNS = (SOURCE_FILE, VERSION, COMMITTED_AT)

LOAD_LOG = "load_log"


def landing_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landing table as stored in ``source_dir``."""
    return spark.read.parquet(landing_path(source_dir, name))


def read_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files already loaded into the raw layer: file_path, table_name, loaded_at."""
    return spark.read.parquet(landing_path(source_dir, LOAD_LOG))


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a landing frame other than the load columns."""
    return [c for c in df.columns if c not in LOAD_COLUMNS]


def drop_load_columns(df: DataFrame) -> DataFrame:
    """Remove the three load columns (the change-feed metadata of a batch)."""
    return df.drop(*[c for c in LOAD_COLUMNS if c in df.columns])


def up_to_version(df: DataFrame, version: int) -> DataFrame:
    """Rows of batches ``0..version``; pushed down to the Parquet scan."""
    return df.filter(F.col(VERSION) <= F.lit(version))


def committed_since(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows committed at or after ``cutoff`` (inclusive), a UTC time text."""
    return df.filter(F.col(COMMITTED_AT) >= F.to_timestamp(F.lit(cutoff)))


def committed_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows committed strictly before ``cutoff``, a UTC time text."""
    return df.filter(F.col(COMMITTED_AT) < F.to_timestamp(F.lit(cutoff)))


def committed_by(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows committed at or before ``cutoff`` (inclusive)."""
    return df.filter(F.col(COMMITTED_AT) <= F.to_timestamp(F.lit(cutoff)))


class Landing:
    """The landing tables of one source folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.source_dir, name)

    def load_log(self) -> DataFrame:
        return read_load_log(self.spark, self.source_dir)
