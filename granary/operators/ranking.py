"""Ranking and time-series reports over small domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rising_days(weather: DataFrame) -> DataFrame:
    """Ids of days warmer than the previous calendar day, one row per matching pair.

    ``weather(id, recorddate, temperature)``. The previous day is the calendar
    day before, so a gap matches nothing. Yesterday's readings are reduced to a
    count per temperature before the equi-join on the shifted date, and each
    of today's rows is repeated once per colder reading of the day before.
    """
    yesterday = (weather.groupBy(F.date_add("recorddate", 1).alias("recorddate"), F.col("temperature").alias("t_prev"))
                 .agg(F.count(F.lit(1)).alias("n_prev")))
    today = weather.groupBy("recorddate", "temperature", "id").agg(F.count(F.lit(1)).alias("n_today"))
    colder = (today.join(yesterday, "recorddate")
              .filter(F.col("temperature") > F.col("t_prev"))
              .groupBy("recorddate", "temperature", "id", "n_today")
              .agg((F.sum("n_prev") * F.col("n_today")).alias("pairs")))
    return colder.select(F.explode(F.array_repeat(F.col("id").cast("bigint"), F.col("pairs").cast("int"))).alias("id"))


def top_customer_by_orders(orders: DataFrame) -> DataFrame:
    """The customer number with the most orders; the smallest number wins a tie."""
    counts = orders.filter(F.col("customer_number").isNotNull()).groupBy("customer_number").count()
    return counts.orderBy(F.desc("count"), F.asc("customer_number")).limit(1) \
        .select(F.col("customer_number").cast("bigint"))


def nth_highest_value(employee: DataFrame, n: int = 2, column: str = "salary",
                      name: str = "secondsalary") -> DataFrame:
    """The n-th largest distinct non-NULL value, always one row, NULL when absent.

    Only the top ``n`` distinct values are kept per partition and merged.
    """
    top = (employee.select(column).filter(F.col(column).isNotNull()).distinct()
           .orderBy(F.desc(column)).limit(n))
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min(column)).alias(name))


def top_item_per_year(orders: DataFrame, analysis: DataFrame) -> DataFrame:
    """Most-ordered analysis items per year (``yyyy`` text), ties kept, sorted."""
    counts = (orders.join(analysis, orders["ord_an"] == analysis["an_id"])
              .groupBy(F.date_format("ord_datetime", "yyyy").alias("year"), "an_id")
              .agg(F.count(F.lit(1)).alias("cnt")))
    best = counts.groupBy("year").agg(F.max("cnt").alias("top")).alias("b")
    c = counts.alias("c")
    # A NULL year is a group of its own, so it is matched null-safely.
    return (c.join(best, F.col("c.year").eqNullSafe(F.col("b.year")) & (F.col("c.cnt") == F.col("b.top")))
            .select(F.col("c.year").alias("year"), F.col("an_id").cast("bigint"), F.col("cnt").cast("bigint"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("an_id").asc_nulls_last()))


def ytd_count_by_group(orders: DataFrame, analysis: DataFrame, groups: DataFrame) -> DataFrame:
    """Running monthly order count per group, restarting each year; empty months absent."""
    joined = (orders.join(analysis, orders["ord_an"] == analysis["an_id"])
              .join(groups, analysis["an_group"] == groups["gr_id"]))
    monthly = (joined.groupBy(F.col("gr_id").alias("group"),
                              F.date_format("ord_datetime", "yyyy").alias("year"),
                              F.date_format("ord_datetime", "MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("cn")))
    w = Window.partitionBy("group", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("year", "month", F.col("group").cast("int"), F.sum("cn").over(w).cast("int").alias("sum"))
