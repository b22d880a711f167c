"""Per-store retail KPIs: sales, coupon discounts, visitor traffic and the mart.

All date ranges are inclusive at both ends. Store codes compare without
trailing blanks; a NULL code is its own group. Most jobs aggregate before they
join, so the joins move one row per receipt (or per store) instead of one
row per receipt line, and the per-store groupings combine map-side, which keeps
a hot store from landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.dates import as_date, parse_day_text
from granary.functions.decimals import rounded_ratio
from granary.functions.joins import broadcast_if_small
from granary.functions.text import integer_text, store_code

# Promotion types: money off the line, or percent off one unit's price.
PROMO_MONEY_OFF = "001"
PROMO_PERCENT_OFF = "002"

KPI_COLUMNS = [
    "plant", "rev", "coupon_calc", "trnvr_w_disc", "mat_qty", "bill_qty", "traffic",
    "coup_qty", "perc_promo_mat", "avg_mat_in_bill", "koef_conve", "avg_bill", "rev_by_client",
]


def _in_range(col: Column, date_from, date_to) -> Column:
    return col.between(F.lit(as_date(date_from)), F.lit(as_date(date_to)))


def _sales(items: DataFrame, bills_head: DataFrame, keys: list[str]) -> DataFrame:
    # Both sides are spread by receipt once; grouping and joining then need no further shuffle.
    lines = (items.filter(F.col("billnum").isNotNull()).repartition("billnum")
             .groupBy(*keys, "billnum")
             .agg(F.sum("rpa_sat").alias("rev_b"), F.sum("qty").alias("qty_b")))
    heads = (bills_head
             .filter(F.col("billnum").isNotNull()).repartition("billnum")
             .groupBy(store_code(F.col("plant")).alias("plant"), "billnum")
             .agg(F.count(F.lit(1)).alias("n_head")))
    return (heads.join(lines, "billnum")
            .groupBy(*keys, "plant")
            .agg(F.sum(F.col("rev_b") * F.col("n_head")).cast("decimal(27,2)").alias("rev"),
                 F.sum(F.col("qty_b") * F.col("n_head")).cast("bigint").alias("mat_qty"),
                 F.count(F.lit(1)).cast("bigint").alias("bill_qty")))


def store_sales(bills_item: DataFrame, bills_head: DataFrame,
                date_from: str | dt.date, date_to: str | dt.date) -> DataFrame:
    """Revenue, units and distinct receipts per header store for item days in range.

    Each item pairs with every header of its receipt (a header sent twice counts
    its lines twice); only the item's day is filtered. Lines are summed per
    receipt first, headers are counted per (store, receipt), and the two meet on
    ``billnum`` — both sides are already partitioned by it — so the distinct
    receipt count is a plain count of (store, receipt) rows.
    """
    items = bills_item.filter(_in_range(F.col("calday"), date_from, date_to))
    return _sales(items, bills_head, [])


def approx_store_receipts(bills_item: DataFrame, bills_head: DataFrame,
                          date_from: str | dt.date, date_to: str | dt.date, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct receipts per header store for item days in range.

    Headers are semi-joined to the receipts with a line in range, so no
    receipt-level aggregate is materialised.
    """
    receipts = bills_item.filter(_in_range(F.col("calday"), date_from, date_to)).select("billnum")
    heads = bills_head.join(receipts, "billnum", "left_semi")
    return (heads.groupBy(store_code(F.col("plant")).alias("plant"))
            .agg(F.approx_count_distinct("billnum", rsd).cast("double").alias("bill_qty_approx")))


def coupon_worth(promo_type: Column, promo_amount: Column, rpa_sat: Column, qty: Column) -> Column:
    """Value of one redeemed coupon line.

    Money off is worth the promotion amount; percent off is that percentage of
    one unit's price (``amount / 100 * rpa_sat / qty``, 6 places, half away from
    zero; NULL when qty is 0); any other type, NULL included, is worth 0.
    """
    percent = rounded_ratio(promo_amount.cast("decimal(38,0)") * rpa_sat, qty * F.lit(100), 6,
                            "decimal(38,6)", num_scale=2)
    return (F.when(promo_type == PROMO_MONEY_OFF, promo_amount.cast("decimal(38,6)"))
            .when(promo_type == PROMO_PERCENT_OFF, percent)
            .otherwise(F.lit(0).cast("decimal(38,6)")))


def _coupons(coupons: DataFrame, items: DataFrame, promos: DataFrame, keys: list[str]) -> DataFrame:
    c = coupons.select(
        store_code(F.col("plant")).alias("plant"), "c_num", "id_promo", "billnum",
        integer_text(F.col("material").cast("string")).alias("material"))
    it = items.select(*keys, "billnum", "material", "rpa_sat", "qty")
    # Promotions are a lookup table; the hot carrier-bag article has one.
    p = broadcast_if_small(promos.select("id_promo", "material", "promo_type", "promo_amount"))
    tuples = (c.join(it, ["billnum", "material"])
              .join(p, ["id_promo", "material"])
              .select(*keys, "plant", "c_num", "id_promo", "promo_type", "promo_amount", "rpa_sat", "qty")
              .distinct())
    worth = coupon_worth(F.col("promo_type"), F.col("promo_amount"), F.col("rpa_sat"), F.col("qty"))
    return (tuples.groupBy(*keys, "plant")
            .agg(F.sum(worth).cast("decimal(38,6)").alias("coupon_calc"),
                 F.count(F.lit(1)).cast("bigint").alias("coup_qty")))


def coupon_discounts(coupons: DataFrame, bills_item: DataFrame, promos: DataFrame,
                     date_from: str | dt.date, date_to: str | dt.date) -> DataFrame:
    """Value and number of redeemed coupon lines per coupon store.

    A coupon matches receipt lines of its receipt and article (article text read
    as an integer) dated in range, and promotions of its id and article. The
    distinct (store, coupon, promotion, type, amount, line value, line qty)
    tuples are valued and counted, so a coupon matching two identical lines
    counts once.
    """
    items = bills_item.filter(_in_range(F.col("calday"), date_from, date_to))
    return _coupons(coupons, items, promos, [])


def promo_effect_by_store(bills_item: DataFrame, bills_head: DataFrame, coupons: DataFrame, promos: DataFrame) -> DataFrame:
    """Revenue and units of articles sold with a coupon, against the same articles sold without one.

    Lines pair with every header of their receipt, as in ``store_sales``. A line
    is *promoted* if a coupon of its receipt and article has a promotion for
    that article, *plain* if no coupon names its receipt and article, and
    neither otherwise. One row per month of the line's day and store with a
    promoted line; plain sums cover the store's promoted articles of that month.

    The coupons of a receipt are gathered into two lists of articles, so a line
    is marked by looking itself up and is never multiplied by its coupons.
    """
    redeemed = coupons.select("billnum", "id_promo", integer_text(F.col("material").cast("string")).alias("material"))
    offers = promos.select("id_promo", "material", F.lit(True).alias("offered")).distinct()
    marks = (redeemed.where("billnum IS NOT NULL AND material IS NOT NULL")
             .join(broadcast_if_small(offers), ["id_promo", "material"], "left").repartition("billnum")
             .groupBy("billnum").agg(F.collect_set("material").alias("couponed"),
                                     F.collect_set(F.when(F.col("offered"), F.col("material"))).alias("promoted")))
    # Lines are summed after the joins only, without holding a group per receipt and article before them.
    lines = bills_item.where("billnum IS NOT NULL AND calday IS NOT NULL AND material IS NOT NULL").select(
        F.trunc("calday", "month").alias("month"), "billnum", "material", F.col("rpa_sat").alias("rev"), "qty")
    heads = (bills_head.where("billnum IS NOT NULL").repartition("billnum")
             .groupBy(store_code(F.col("plant")).alias("plant"), "billnum").agg(F.count(F.lit(1)).alias("n")))

    def listed(column):
        return F.coalesce(F.array_contains(column, F.col("material")), F.lit(False))

    promoted, plain = F.col("is_promoted"), ~F.col("is_couponed")
    per_article = (
        lines.join(marks, "billnum", "left").join(heads, "billnum")
        .select("month", "plant", "material", (F.col("rev") * F.col("n")).alias("rev"), (F.col("qty") * F.col("n")).alias("qty"),
                listed("promoted").alias("is_promoted"), listed("couponed").alias("is_couponed"))
        .groupBy("month", "plant", "material")
        .agg(F.max("is_promoted").alias("any"), *(F.sum(F.when(kind, F.col(c))).alias(f"{name}_{c}")
                                                  for name, kind in (("promo", promoted), ("plain", plain))
                                                  for c in ("rev", "qty"))).where("any"))
    return per_article.groupBy("month", "plant").agg(
        F.count(F.lit(1)).alias("articles"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(27,2)" if c.endswith("rev") else "bigint").alias(c)
          for c in ("promo_rev", "promo_qty", "plain_rev", "plain_qty")))


def traffic_days(traffic: DataFrame) -> DataFrame:
    """Counter frames with the store code cleaned and ``day`` as a date.

    The source sends the day as text; a typed warehouse table already holds a date.
    """
    is_text = isinstance(traffic.schema["date"].dataType, T.StringType)
    day = parse_day_text(F.col("date")) if is_text else F.col("date").cast("date")
    return traffic.withColumn("day", day).withColumn("plant", store_code(F.col("plant")))


def store_traffic(traffic: DataFrame, date_from: str | dt.date, date_to: str | dt.date) -> DataFrame:
    """Visitors per store over frames whose parsed day lies in range."""
    return (traffic_days(traffic)
            .filter(_in_range(F.col("day"), date_from, date_to))
            .groupBy("plant")
            .agg(F.sum("quantity").cast("bigint").alias("traffic")))


def kpi_measures(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Derive the six mart ratios; division by zero or NULL operands give NULL."""
    return df.select(
        *(keys or []), "plant", "rev", "coupon_calc",
        (F.col("rev") - F.col("coupon_calc")).cast("decimal(38,6)").alias("trnvr_w_disc"),
        "mat_qty", "bill_qty", "traffic", "coup_qty",
        rounded_ratio(F.col("coup_qty") * F.lit(100), F.col("mat_qty"), 1, "decimal(7,1)").alias("perc_promo_mat"),
        rounded_ratio(F.col("mat_qty"), F.col("bill_qty"), 2, "decimal(7,2)").alias("avg_mat_in_bill"),
        rounded_ratio(F.col("bill_qty") * F.lit(100), F.col("traffic"), 2, "decimal(10,2)").alias("koef_conve"),
        rounded_ratio(F.col("rev"), F.col("bill_qty"), 2, "decimal(17,2)", num_scale=2).alias("avg_bill"),
        F.when(F.col("traffic") == 0, F.lit(0).cast("decimal(10,1)"))
        .otherwise(rounded_ratio(F.col("rev"), F.col("traffic"), 1, "decimal(10,1)", num_scale=2))
        .alias("rev_by_client"),
    )


def store_kpi_mart(sales: DataFrame, coupons: DataFrame, traffic: DataFrame, fill_missing: bool = False) -> DataFrame:
    """``(sales LEFT JOIN coupons) RIGHT JOIN traffic`` on the store, with the ratios.

    One row per traffic store; a store without traffic drops out; a traffic
    store without sales has NULL ``plant`` and sales measures. All three inputs
    are one row per store, so these joins are small.
    """
    joined = _join_kpi(sales, coupons, traffic, [], fill_missing)
    return kpi_measures(joined)


def _join_kpi(sales: DataFrame, coupons: DataFrame, traffic: DataFrame, keys: list[str],
              fill_missing: bool = False) -> DataFrame:
    s, c, t = sales.alias("s"), coupons.alias("c"), traffic.alias("t")

    def on(a, b):
        cond = F.col(f"{a}.plant") == F.col(f"{b}.plant")
        for k in keys:
            cond = cond & (F.col(f"{a}.{k}") == F.col(f"{b}.{k}"))
        return cond
    # Plain equality, as in SQL: a NULL store code matches nothing.
    joined = s.join(c, on("s", "c"), "left").join(t, on("s", "t"), "right")
    plant, calc, qty = F.col("s.plant"), F.col("c.coupon_calc"), F.col("c.coup_qty")
    if fill_missing:
        # The store code comes from traffic when sales lack it; no coupons count as 0.
        plant = F.coalesce(plant, F.col("t.plant"))
        calc = F.coalesce(calc, F.lit(0).cast("decimal(38,6)"))
        qty = F.coalesce(qty, F.lit(0).cast("bigint"))
    return joined.select(*[F.col(f"t.{k}").alias(k) for k in keys],
                         plant.alias("plant"), F.col("s.rev").alias("rev"),
                         calc.alias("coupon_calc"), F.col("s.mat_qty").alias("mat_qty"),
                         F.col("s.bill_qty").alias("bill_qty"), F.col("t.traffic").alias("traffic"),
                         qty.alias("coup_qty"))


def store_kpi_by_month(bills_item: DataFrame, bills_head: DataFrame, coupons: DataFrame, promos: DataFrame,
                       traffic: DataFrame) -> DataFrame:
    """The mart for every calendar month with traffic, in one plan.

    Every input is tagged with its calendar month and the mart's joins and
    groupings run on (month, store), so all months are computed together
    rather than one job per month.
    """
    items = bills_item.filter(F.col("calday").isNotNull()).withColumn("month", F.trunc("calday", "month"))
    frames = traffic_days(traffic).filter(F.col("day").isNotNull()).withColumn("month", F.trunc("day", "month"))
    t = frames.groupBy("month", "plant").agg(F.sum("quantity").cast("bigint").alias("traffic"))
    joined = _join_kpi(_sales(items, bills_head, ["month"]), _coupons(coupons, items, promos, ["month"]), t, ["month"])
    return kpi_measures(joined, ["month"])


def store_kpi_for_range(bills_item: DataFrame, bills_head: DataFrame, coupons: DataFrame,
                        promos: DataFrame, traffic: DataFrame,
                        date_from: str | dt.date, date_to: str | dt.date, fill_missing: bool = False) -> DataFrame:
    """The KPI mart for one inclusive date range, from the raw sources."""
    return store_kpi_mart(store_sales(bills_item, bills_head, date_from, date_to),
                          coupon_discounts(coupons, bills_item, promos, date_from, date_to),
                          store_traffic(traffic, date_from, date_to), fill_missing)


def store_daily_conversion(bills_head: DataFrame, traffic: DataFrame) -> DataFrame:
    """Receipts per 100 visitors for every store and day with counter frames.

    receipts = distinct receipt numbers of the store's headers dated that day
    (0 when none); visitors = the day's counted visitors; koef_conve rounded to
    2 places half away from zero, NULL when there were no visitors.
    """
    receipts = (bills_head.filter(F.col("billnum").isNotNull() & F.col("calday").isNotNull())
                .select(store_code(F.col("plant")).alias("plant"), F.col("calday").alias("day"), "billnum").distinct()
                .groupBy("plant", "day").agg(F.count(F.lit(1)).alias("receipts")))
    visitors = (traffic_days(traffic).filter(F.col("day").isNotNull())
                .groupBy("plant", "day").agg(F.sum("quantity").cast("bigint").alias("visitors")))
    v, r = visitors.alias("v"), receipts.alias("r")
    joined = v.join(r, F.col("v.plant").eqNullSafe(F.col("r.plant")) & (F.col("v.day") == F.col("r.day")), "left")
    rec = F.coalesce(F.col("r.receipts"), F.lit(0)).cast("bigint")
    return joined.select(F.col("v.plant").alias("plant"), F.col("v.day").alias("day"), rec.alias("receipts"),
                         F.col("v.visitors").alias("visitors"),
                         rounded_ratio(rec * F.lit(100), F.col("v.visitors"), 2, "decimal(10,2)").alias("koef_conve"))
