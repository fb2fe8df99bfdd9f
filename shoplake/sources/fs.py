"""Small file-system helpers over the Hadoop FileSystem API.

They work on any URI Spark can read (local, HDFS, object stores), so the
lake's pointer files live next to its Parquet data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it is missing."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file; fails if it already exists (single writer)."""
    hpath, fs = _path_and_fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path_and_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in UTF-8, without reading on; empty for an empty file.

    Of a folder that Spark wrote, it is the first line of its first part.
    """
    hpath, fs = _path_and_fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        hpath, fs = _path_and_fs(spark, f"{path}/{next(n for n in list_names(spark, path) if n.startswith('part-'))}")
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()
