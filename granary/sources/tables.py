"""Parquet tables in a folder, one file or directory per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.sources.store import exists


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """``folder/name.parquet``, or ``folder/name`` when only that exists."""
    path = f"{folder.rstrip('/')}/{name}"
    single = f"{path}.parquet"
    return path if exists(spark, path) and not exists(spark, single) else single


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of the folder; the footer carries the declared types."""
    return spark.read.parquet(table_path(spark, folder, name))
