"""Bank application reports.

Inputs: ``application(id, product_id, client_id, app_date, app_value)``,
``products(product_id, product_name, product_group_name)`` and
``clients(client_id, ..., birth_date)``. Months are English month names in
lower case padded to 9 characters, without the year, so the same month of two
years merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.dates import as_date, month_key


def _with_month(application: DataFrame, calendar: bool = False) -> DataFrame:
    return application.withColumn("month", month_key(F.col("app_date"), calendar))


def apps_by_month_product(application: DataFrame, products: DataFrame, calendar: bool = False) -> DataFrame:
    """Total application value by month name (or ``yyyy-MM`` with ``calendar``) and product."""
    return (_with_month(application, calendar).join(products, "product_id")
            .groupBy("month", "product_name")
            .agg(F.sum("app_value").cast("bigint").alias("total_value")))


def apps_in_period(application: DataFrame, products: DataFrame,
                   date_from: str | dt.date, date_to: str | dt.date, calendar: bool = False) -> DataFrame:
    """Count and value per month, product and group for applications dated in range."""
    apps = application.filter(F.col("app_date").between(F.lit(as_date(date_from)), F.lit(as_date(date_to))))
    return (_with_month(apps, calendar).join(products, "product_id")
            .groupBy("month", "product_name", "product_group_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("qnt_app"), F.sum("app_value").cast("bigint").alias("total_value"))
            .select("month", "qnt_app", "product_name", "product_group_name", "total_value"))


def birth_decade_label(birth_date) -> F.Column:
    """``'1980-1989'`` for any birth year from 1980 to 1989."""
    start = F.year(birth_date).cast("int") / 10
    start = F.floor(start).cast("int") * 10
    return F.concat(start.cast("string"), F.lit("-"), (start + 9).cast("string"))


def apps_by_birth_decade(application: DataFrame, products: DataFrame, clients: DataFrame,
                         calendar: bool = False) -> DataFrame:
    """Count and value by month, product, group and the client's birth decade."""
    c = clients.select("client_id", birth_decade_label(F.col("birth_date")).alias("client_age_group"))
    return (_with_month(application, calendar).join(products, "product_id").join(c, "client_id")
            .groupBy("month", "product_name", "product_group_name", "client_age_group")
            .agg(F.count(F.lit(1)).cast("bigint").alias("qnt_app"), F.sum("app_value").cast("bigint").alias("total_value"))
            .select("month", "qnt_app", "product_name", "product_group_name", "client_age_group", "total_value"))


def apps_running_in_month(application: DataFrame, products: DataFrame, calendar: bool = False) -> DataFrame:
    """Running count and value inside each month name, one row per (app_date, app_value).

    Groups are ordered by date, then value; every application counts, so a
    group of three equal values adds three times the value. The running total
    is split in two: offsets of whole earlier days (a window over one row per
    day) plus a running sum inside the day (a window per day), so no month
    name becomes a single window partition.
    """
    groups = (_with_month(application, calendar).join(products, "product_id")
              .groupBy("month", "app_date", "app_value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("app_value").alias("v")))
    days = groups.groupBy("month", "app_date").agg(F.sum("n").alias("day_n"), F.sum("v").alias("day_v"))
    # Ascending order puts NULL last, as the source system does.
    before = Window.partitionBy("month").orderBy(F.col("app_date").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("month", "app_date",
                          F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("off_n"),
                          F.coalesce(F.sum("day_v").over(before), F.lit(0)).alias("off_v"))
    inside = Window.partitionBy("month", "app_date").orderBy(F.col("app_value").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = groups.select("month", "app_date", F.sum("n").over(inside).alias("run_n"),
                            F.sum("v").over(inside).alias("run_v"))
    r, o = running.alias("r"), offsets.alias("o")
    on = F.col("r.month").eqNullSafe(F.col("o.month")) & F.col("r.app_date").eqNullSafe(F.col("o.app_date"))
    return (r.join(o, on)
            .select(F.col("r.month").alias("month"), (F.col("run_n") + F.col("off_n")).cast("bigint").alias("ac_qnt_app_res"),
                    (F.col("run_v") + F.col("off_v")).cast("bigint").alias("ac_app_res")))


def apps_cumulative_by_month(application: DataFrame, calendar: bool = False) -> DataFrame:
    """Monthly totals accumulated over month names in alphabetical order
    (with ``calendar``: over ``yyyy-MM`` months in date order).

    Only one row per month reaches the ordered window.
    """
    monthly = (_with_month(application, calendar).groupBy("month")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("app_value").alias("v")))
    w = Window.orderBy(F.col("month").asc_nulls_last())
    return monthly.select("month", F.sum("n").over(w).cast("bigint").alias("ac_qnt_app_res"),
                          F.sum("v").over(w).cast("bigint").alias("ac_app_res"))
