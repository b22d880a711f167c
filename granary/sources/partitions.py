"""Fact tables partitioned by calendar month (``part_month`` = first day of the month).

Tables are catalog tables over a folder. Reloads replace whole months: months
with source rows through one dynamic partition overwrite, months without
through a static overwrite of that partition with no rows, so months outside
the reload are never touched and no path is removed by hand.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.dates import as_date, month_start, month_starts

PART = "part_month"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class OutOfRange(ValueError):
    """A row's day is NULL or outside the table's allowed months."""


def with_month(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumn(PART, month_start(day))


def create_month_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Create an empty month-partitioned Parquet table at ``location``."""
    fields = [f for f in schema.fields if f.name != PART] + [T.StructField(PART, T.DateType())]
    (spark.createDataFrame([], T.StructType(fields)).write.format("parquet").partitionBy(PART)
     .option("path", location).mode("errorifexists").saveAsTable(table))


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Create an empty unpartitioned Parquet table at ``location``."""
    spark.createDataFrame([], schema).write.format("parquet").option("path", location).mode("errorifexists") \
        .saveAsTable(table)


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def _overwrite_months(df: DataFrame, table: str) -> tuple[int, set[dt.date]]:
    """Replace exactly the months present in ``df``; returns the rows written and their months."""
    spark = df.sparkSession
    seen = Observation("months written")
    # Rebalance by month: AQE splits a very large month into several writers. Rows are
    # counted behind that shuffle, so that a repeated map task does not count twice.
    rows = (df.select(*_table_columns(spark, table)).hint("rebalance", PART)
            .observe(seen, F.count(F.lit(1)).alias("n"), F.collect_set(PART).alias("months")))
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    return int(seen.get["n"] or 0), set(seen.get["months"] or [])


def empty_months(spark: SparkSession, table: str, months: list[dt.date | None]) -> None:
    """Replace each listed month with no rows; None stands for the rows without a day."""
    cols = [c for c in _table_columns(spark, table) if c != PART]
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != PART])
    view = f"empty_{uuid.uuid4().hex[:10]}"
    spark.createDataFrame([], schema).createOrReplaceTempView(view)
    try:
        for m in months:
            value = f"DATE '{m.isoformat()}'" if m else "NULL"
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PART} = {value}) "
                      f"SELECT {', '.join(cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def monthly_partition_write(df: DataFrame, table: str, day: str, start: str | dt.date, end: str | dt.date) -> int:
    """Store rows in the partition of their day's month; returns the rows written.

    Every day must lie in ``[start, end)``; otherwise the job fails before
    anything is written.
    """
    start, end = as_date(start), as_date(end)
    d = F.col(day)
    bad = df.agg(F.count_if(d.isNull() | (d < F.lit(start)) | (d >= F.lit(end))).alias("bad")).collect()[0]["bad"]
    if bad:
        raise OutOfRange(f"{bad} rows of {table} have {day} NULL or outside [{start}, {end})")
    return _overwrite_months(with_month(df, d), table)[0]


def load_months(df: DataFrame, table: str, day: str) -> None:
    """Store every row in its day's month (used to fill a table from history)."""
    _overwrite_months(with_month(df, F.col(day)), table)


def reload_undated(source: DataFrame, table: str, day: str) -> int:
    """Replace the table's rows without a day with those of the source, also when it has none left; returns their number."""
    written, _ = _overwrite_months(with_month(source.where(F.col(day).isNull()), F.col(day)), table)
    if not written:
        empty_months(source.sparkSession, table, [None])
    return written


def reload_months(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Months m with first_month(start) <= m < end."""
    return month_starts(as_date(start), as_date(end))


def partition_reload(source: DataFrame, table: str, day: str, start: str | dt.date, end: str | dt.date) -> int:
    """Replace the whole months from ``start``'s month up to ``end`` with the source rows
    of those months; returns the number of rows written (0 when there are none).

    Months of the range without source rows are emptied; other months stay.
    """
    months = reload_months(start, end)
    if not months:
        return 0
    spark = source.sparkSession
    last = months[-1]
    after = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    d = F.col(day)
    rows = with_month(source.filter((d >= F.lit(months[0])) & (d < F.lit(after))), d)
    written, loaded = _overwrite_months(rows, table)
    empty_months(spark, table, [m for m in months if m not in loaded])
    return written


def partition_scan(spark: SparkSession, table: str, day: str, date_from: str | dt.date, date_to: str | dt.date,
                   newest_first: bool = True, then_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose day lies in the inclusive range, reading only the months it spans.

    ``then_by`` orders the rows of a day, which lets several tasks sort a busy one.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    rows = (spark.table(table)
            .filter((F.col(PART) >= F.lit(dt.date(lo.year, lo.month, 1))) & (F.col(PART) <= F.lit(hi)))
            .filter(F.col(day).between(F.lit(lo), F.lit(hi))))
    return rows.orderBy(F.col(day).desc(), *then_by) if newest_first else rows


def analyze(spark: SparkSession, table: str) -> None:
    """Record table and column statistics in the catalog."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def analyze_months(spark: SparkSession, table: str, months: list[dt.date]) -> None:
    """Record row counts and sizes of the given months, and the table's size, in the catalog."""
    for month in months:
        spark.sql(f"ANALYZE TABLE {table} PARTITION ({PART} = DATE '{month.isoformat()}') COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
