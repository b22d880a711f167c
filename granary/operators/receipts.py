"""Receipt lines by store: cleaning, article classes and outages of the visitor counters.

As in the KPI mart, a line pairs with every header of its receipt. Both sides are
spread by receipt, so a hot store or article only ever adds partial sums to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.text import store_code
from granary.operators.retail import traffic_days
from granary.session import run_folder
from granary.sources import store


def _receipt_stores(bills_head: DataFrame) -> DataFrame:
    """``(plant, billnum, n_head)``: how many headers name a store for a receipt."""
    return (bills_head.where("billnum IS NOT NULL").repartition("billnum")
            .groupBy(store_code(F.col("plant")).alias("plant"), "billnum").agg(F.count(F.lit(1)).alias("n_head")))


def article_abc_classes(bills_item: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Place every store's articles by revenue and class them by their share of it.

    Articles are 'A' until the ones placed before reach 80% of the store's
    positive revenue, 'B' until they reach 95%, and 'C' after that or without
    positive revenue. Ties in revenue go by article number.

    Articles are stored in ranges of this order, cut anywhere, so that a store of
    any size is spread over tasks. Each range is ordered alone and goes on from
    the number and revenue of its store's articles in the ranges before it.
    """
    spark = bills_item.sparkSession
    lines = bills_item.where("billnum IS NOT NULL AND material IS NOT NULL").select("billnum", "material", "rpa_sat")
    revenue = F.coalesce(F.sum(F.col("rpa_sat") * F.col("n_head")), F.lit(0)).cast("decimal(27,2)")
    sold = lines.join(_receipt_stores(bills_head), "billnum").groupBy("plant", "material").agg(revenue.alias("revenue"))
    path = run_folder(spark, "article-revenue")
    store.replace(sold.repartitionByRange("plant", F.desc("revenue"), "material")
                  .withColumn("part", F.spark_partition_id()), path)
    sold = spark.read.parquet(path)

    gain = F.greatest(F.col("revenue"), F.lit(0)).cast("decimal(27,2)")
    in_store = Window.partitionBy("plant")
    earlier = in_store.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sold.groupBy("plant", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(gain).cast("decimal(33,2)").alias("gain"))
             .select(F.col("plant").alias("in_plant"), F.col("part").alias("in_part"),
                     F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
                     F.coalesce(F.sum("gain").over(earlier), F.lit(0)).alias("gain_earlier"),
                     F.sum("gain").over(in_store).cast("decimal(33,2)").alias("total")))
    placed = Window.partitionBy("plant", "part").orderBy(F.desc("revenue"), "material")
    before = F.coalesce(F.sum(gain).over(placed.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = sold.select("*", F.row_number().over(placed).alias("at"), before.alias("before"))
    shares = ranked.join(parts, F.col("plant").eqNullSafe(F.col("in_plant")) & (F.col("part") == F.col("in_part"))).select(
        "plant", "material", "revenue", (F.col("n_earlier") + F.col("at")).cast("bigint").alias("place"),
        (F.col("gain_earlier") + F.col("before")).cast("decimal(33,2)").alias("before"), "total")
    # 80% and 95% as whole-number ratios, so that no share is rounded.
    return shares.select("plant", "material", "revenue", "place", F.expr(
        "CASE WHEN revenue <= 0 THEN 'C' WHEN before * 5 < total * 4 THEN 'A' WHEN before * 20 < total * 19 THEN 'B' ELSE 'C' END")
        .alias("abc"))


def counter_outages(bills_item: DataFrame, bills_head: DataFrame, traffic: DataFrame) -> DataFrame:
    """Runs of selling days on which a store's visitor counter saw nobody, with the sales made meanwhile.

    Days without sales neither end nor lengthen a run. A receipt with lines on
    several days of an outage counts once.
    """
    lines = (bills_item.where("billnum IS NOT NULL AND calday IS NOT NULL").repartition("billnum")
             .groupBy("billnum", F.col("calday").alias("day")).agg(F.sum("rpa_sat").alias("rev")))
    sold = (lines.join(_receipt_stores(bills_head).where("plant IS NOT NULL"), "billnum")
            .select("plant", "day", "billnum", (F.col("rev") * F.col("n_head")).alias("rev")))
    counted = (traffic_days(traffic).groupBy("plant", "day").agg(F.sum("quantity").alias("visitors"))
               .where("visitors != 0").select("plant", "day", F.lit(True).alias("seen")))
    by_day, outage = Window.partitionBy("plant").orderBy("day"), Window.partitionBy("plant", "seen_days")
    silent = (sold.select("plant", "day").distinct().join(counted, ["plant", "day"], "left")
              .withColumn("seen_days", F.count("seen").over(by_day)).where("seen IS NULL")
              .select("plant", "day", F.min("day").over(outage).alias("first_day"), F.max("day").over(outage).alias("last_day"),
                      F.count(F.lit(1)).over(outage).alias("days")))
    keys = ["plant", "first_day", "last_day", "days"]
    return (sold.join(silent, ["plant", "day"]).groupBy(*keys, "billnum").agg(F.sum("rev").alias("rev"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("receipts"), F.sum("rev").cast("decimal(27,2)").alias("rev")))


def checked_lines(bills_item: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Distinct receipt lines with their store and, for bad ones, the first ``reason`` that applies.

    ``null_key``: no receipt or line number; ``conflict``: another line has the
    same numbers, and nothing tells which is valid; ``null_value``: no article,
    quantity, value or day; ``no_header``: an unknown receipt; ``no_store``: its
    headers name no store or several. Returns and quantity 0 are valid.
    """
    columns = bills_item.columns
    # Lines without a receipt number would all meet in one task, so they take no part in the checks by receipt.
    keyed = bills_item.where("billnum IS NOT NULL").repartition("billnum").distinct()
    code = store_code(F.col("plant"))
    stores = (bills_head.where("billnum IS NOT NULL").groupBy("billnum").agg(F.min(code).alias("low"), F.max(code).alias("high"))
              .select("billnum", F.when(F.col("low") == F.col("high"), F.col("low")).alias("plant"), F.lit(True).alias("known")))
    same_key = F.count(F.lit(1)).over(Window.partitionBy("billnum", "billitem"))
    reason = F.expr("""CASE WHEN billitem IS NULL THEN 'null_key' WHEN same_key > 1 THEN 'conflict'
        WHEN material IS NULL OR qty IS NULL OR rpa_sat IS NULL OR calday IS NULL THEN 'null_value'
        WHEN known IS NULL THEN 'no_header' WHEN plant IS NULL THEN 'no_store' END""")
    checked = (keyed.withColumn("same_key", same_key).join(stores, "billnum", "left")
               .select(*columns, "plant", reason.alias("reason")))
    unkeyed = bills_item.where("billnum IS NULL").distinct().select(
        *columns, F.lit(None).cast("string").alias("plant"), F.lit("null_key").alias("reason"))
    return checked.union(unkeyed)
