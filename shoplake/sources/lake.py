"""Table storage of the lake: Parquet snapshot folders behind pointer files.

Layout of a table ``<root>/<layer>/<name>/``::

    snap-000001-<id>/   Parquet files of one snapshot
    snap-000002-<id>/
    _pointer/000001.json  {"snapshot": "snap-000001-<id>", "meta": {...}}
    _pointer/000002.json

A reader follows the highest-numbered pointer. A replacing write goes to a
new snapshot folder first and only then adds a pointer, so a job stopped in
the middle of a write leaves the previous table in place, and a table being
read is never overwritten in place (Spark refuses that for Parquet). Appends
add files to the current snapshot. Pointer files are written once and never
changed, which keeps this safe on object stores without renames.

Old snapshots are kept; removing them is an operations decision.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.parsing import convert
from shoplake.session import new_run_folder
from shoplake.sources import fs

POINTER_DIR = "_pointer"

#: How table files are compressed: they are written once and read often, so smaller files are worth the effort.
COMPRESSION = "zstd"


def fitted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the spelling, order and types that ``schema`` gives its columns; other columns follow.

    Names match in any case. Values that cannot be read as the table's type become NULL.
    """
    given = {f.name.lower(): f for f in df.schema.fields}
    known = [(given.pop(f.name.lower()), f) for f in schema.fields if f.name.lower() in given]
    cols = [F.col(f"`{g.name}`") if g.dataType == f.dataType else
            convert(F.col(f"`{g.name}`"), g.dataType.simpleString(), f.dataType.simpleString()) for g, f in known]
    return df.select(*[c.alias(f.name) for c, (_, f) in zip(cols, known)], *[F.col(f"`{g.name}`") for g in given.values()])


class Lake:
    """Named tables in layers (``bronze``, ``silver``, ``gold``, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations -----------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _pointers(self, layer: str, name: str) -> list[str]:
        names = fs.list_names(self.spark, f"{self.table_dir(layer, name)}/{POINTER_DIR}")
        return [n for n in names if n.endswith(".json")]

    def pointer(self, layer: str, name: str) -> dict | None:
        """The current pointer of a table, or None if it was never written."""
        pointers = self._pointers(layer, name)
        if not pointers:
            return None
        text = fs.read_text(self.spark, f"{self.table_dir(layer, name)}/{POINTER_DIR}/{pointers[-1]}")
        return json.loads(text)

    def _next_seq(self, layer: str, name: str) -> int:
        pointers = self._pointers(layer, name)
        return int(pointers[-1].split(".")[0]) + 1 if pointers else 1

    def _publish(self, layer: str, name: str, seq: int, snapshot: str | None, meta: dict,
                 schema: T.StructType | None = None) -> None:
        body = json.dumps({"snapshot": snapshot, "meta": meta,
                           "schema": schema.jsonValue() if schema is not None else None}, sort_keys=True)
        fs.write_text(self.spark, f"{self.table_dir(layer, name)}/{POINTER_DIR}/{seq:06d}.json", body)

    def tables(self, layer: str) -> list[str]:
        """Names of the tables that a layer holds."""
        return [n for n in fs.list_names(self.spark, f"{self.root}/{layer}") if self.exists(layer, n)]

    # -- reading -------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        ptr = self.pointer(layer, name)
        return ptr is not None and ptr["snapshot"] is not None

    def meta(self, layer: str, name: str) -> dict:
        ptr = self.pointer(layer, name)
        return dict(ptr["meta"]) if ptr else {}

    def snapshot_path(self, layer: str, name: str) -> str | None:
        ptr = self.pointer(layer, name)
        if ptr is None or ptr["snapshot"] is None:
            return None
        return f"{self.table_dir(layer, name)}/{ptr['snapshot']}"

    def read(self, layer: str, name: str) -> DataFrame:
        """The current snapshot; files appended with extra columns are aligned by name."""
        path = self.snapshot_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist in {self.root}")
        schema = self.pointer(layer, name).get("schema")
        reader = self.spark.read.option("mergeSchema", "true")
        if schema:
            reader = reader.schema(T.StructType.fromJson(schema))
        return reader.parquet(path)

    # -- writing -------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str, meta: dict | None = None,
                  partition_by: str | None = None) -> DataFrame:
        """Replace a table: write a new snapshot, then point to it. Returns the stored table."""
        seq = self._next_seq(layer, name)
        snapshot = f"snap-{seq:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.table_dir(layer, name)}/{snapshot}")
        self._publish(layer, name, seq, snapshot, meta or {}, df.schema)
        return self.read(layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: str) -> None:
        """Write rows into their partitions, replacing only the partitions present in ``df``.

        Writing the same partitions again (a retry after a stop) replaces them
        instead of adding copies, which makes file-by-file loads exactly-once.
        """
        ptr = self.pointer(layer, name)
        if ptr is None or ptr["snapshot"] is None:
            self.overwrite(df, layer, name, partition_by=partition_by)
            return
        df = self._as_stored(df, ptr)
        (df.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(f"{self.table_dir(layer, name)}/{ptr['snapshot']}"))
        self._widen_schema(layer, name, ptr, df.schema)

    def append(self, df: DataFrame, layer: str, name: str, meta: dict | None = None) -> None:
        """Append rows, creating the table on the first write. New columns are admitted."""
        ptr = self.pointer(layer, name)
        if ptr is None or ptr["snapshot"] is None:
            self.overwrite(df, layer, name, meta)
            return
        df = self._as_stored(df, ptr)
        df.write.mode("append").option("compression", COMPRESSION).parquet(f"{self.table_dir(layer, name)}/{ptr['snapshot']}")
        self._widen_schema(layer, name, ptr, df.schema, meta)

    @staticmethod
    def _as_stored(df: DataFrame, ptr: dict) -> DataFrame:
        """Rows for an existing table, with its column names and types."""
        return fitted(df, T.StructType.fromJson(ptr["schema"])) if ptr.get("schema") else df

    def _widen_schema(self, layer: str, name: str, ptr: dict, schema: T.StructType,
                      meta: dict | None = None) -> None:
        """Record columns added by a write (schema evolution) and new metadata."""
        old = T.StructType.fromJson(ptr["schema"]) if ptr.get("schema") else None
        added = [f for f in schema.fields if old is not None and f.name not in old.fieldNames()]
        if not added and meta is None:
            return
        merged_meta = dict(ptr["meta"])
        merged_meta.update(meta or {})
        widened = T.StructType(old.fields + added) if old is not None else None
        self._publish(layer, name, self._next_seq(layer, name), ptr["snapshot"], merged_meta, widened)

    def set_meta(self, layer: str, name: str, meta: dict) -> None:
        """Record metadata (such as the last applied batch) with the current snapshot."""
        ptr = self.pointer(layer, name)
        if ptr is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist in {self.root}")
        merged = dict(ptr["meta"])
        merged.update(meta)
        schema = T.StructType.fromJson(ptr["schema"]) if ptr.get("schema") else None
        self._publish(layer, name, self._next_seq(layer, name), ptr["snapshot"], merged, schema)

    def drop(self, layer: str, name: str) -> None:
        """Forget a table's rows; the next append recreates it."""
        if self.pointer(layer, name) is not None:
            self._publish(layer, name, self._next_seq(layer, name), None, {})


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to a folder of its own, for steps that read it again and again."""
    lake = Lake(df.sparkSession, new_run_folder(df.sparkSession, name))
    return lake.overwrite(df, "staging", name)
