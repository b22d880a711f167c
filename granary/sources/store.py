"""Path-based Parquet tables of a warehouse folder: read-or-empty, append, replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``; leftovers of an unfinished write do not count."""
    return any(not name.startswith(("_", ".")) or name == "_SUCCESS" for name in list_names(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` before its first write."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace the table whole. ``df`` must not read from ``path``."""
    df.write.mode("overwrite").parquet(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist), on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on the file system that Spark uses for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
