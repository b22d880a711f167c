"""Retail KPI jobs over a folder holding the retail source tables.

Each function takes ``(spark, folder)`` and returns the job's result. The
``*_SQL`` constants state the same results in SQL over tables of the same
names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.functions.sqltext import DAY_TEXT_SQL, cents_sql, exact_ratio_sql
from granary.operators import baskets, retail
from granary.session import run_folder
from granary.sources import store
from granary.sources.tables import read_table

DATE_FROM = "2021-01-01"
DATE_TO = "2021-02-28"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def store_sales(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Revenue, units sold and receipt count per store for a date range."""
    return retail.store_sales(_t(spark, folder, "bills_item"), _t(spark, folder, "bills_head"), date_from, date_to)


def coupon_discounts(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Value and number of redeemed coupon lines per store for a date range."""
    return retail.coupon_discounts(_t(spark, folder, "coupons"), _t(spark, folder, "bills_item"),
                                   _t(spark, folder, "promos"), date_from, date_to)


def store_traffic(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Visitor count per store for a date range from counter frames."""
    return retail.store_traffic(_t(spark, folder, "traffic"), date_from, date_to)


def store_kpi_mart(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Per-store KPI mart for a date range (the flagship report)."""
    return retail.store_kpi_for_range(
        _t(spark, folder, "bills_item"), _t(spark, folder, "bills_head"), _t(spark, folder, "coupons"),
        _t(spark, folder, "promos"), _t(spark, folder, "traffic"), date_from, date_to)


def promo_effect_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Articles sold with a coupon against the same articles sold without one, per store and month."""
    return retail.promo_effect_by_store(*(_t(spark, folder, name) for name in ("bills_item", "bills_head", "coupons", "promos")))


def frequent_article_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Articles found together on at least a thousandth of all receipts."""
    path = f"{run_folder(spark, 'baskets')}/baskets"
    store.replace(baskets.receipt_baskets(_t(spark, folder, "bills_item")), path)
    return baskets.frequent_article_pairs(spark.read.parquet(path))


PROMO_EFFECT_BY_STORE_SQL = """
WITH c AS (SELECT billnum, TRY_CAST(trim(c.material) AS BIGINT) AS material,
                  max(CASE WHEN p.id_promo IS NOT NULL THEN 1 ELSE 0 END) AS promoted
           FROM coupons c LEFT JOIN promos p ON p.id_promo = c.id_promo AND p.material = TRY_CAST(trim(c.material) AS BIGINT)
           GROUP BY 1, 2),
     pair AS (SELECT CAST(date_trunc('month', i.calday) AS DATE) AS month, rtrim(h.plant) AS plant, i.material,
                     i.rpa_sat, i.qty, c.promoted
              FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
              LEFT JOIN c ON c.billnum = i.billnum AND c.material = i.material WHERE i.calday IS NOT NULL),
     a AS (SELECT DISTINCT month, plant, material FROM pair WHERE promoted = 1)
SELECT month, plant, count(DISTINCT material) AS articles,
       CAST(coalesce(sum(rpa_sat) FILTER (promoted = 1), 0) AS DECIMAL(27,2)) AS promo_rev,
       CAST(coalesce(sum(qty) FILTER (promoted = 1), 0) AS BIGINT) AS promo_qty,
       CAST(coalesce(sum(rpa_sat) FILTER (promoted IS NULL), 0) AS DECIMAL(27,2)) AS plain_rev,
       CAST(coalesce(sum(qty) FILTER (promoted IS NULL), 0) AS BIGINT) AS plain_qty
FROM pair SEMI JOIN a ON a.month = pair.month AND a.plant IS NOT DISTINCT FROM pair.plant AND a.material = pair.material
GROUP BY 1, 2
"""

FREQUENT_ARTICLE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT billnum, material FROM bills_item
           WHERE qty > 0 AND billnum IS NOT NULL AND material IS NOT NULL),
     t AS (SELECT count(DISTINCT billnum) AS n FROM b),
     m AS (SELECT material, count(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.material, y.material AS other_material, count(*) AS receipts
           FROM b x JOIN b y ON x.billnum = y.billnum AND x.material <> y.material GROUP BY 1, 2)
SELECT p.material, p.other_material, p.receipts, p.receipts / m.n AS confidence,
       p.receipts / m.n / (o.n / t.n) AS lift
FROM p JOIN m ON m.material = p.material JOIN m o ON o.material = p.other_material, t
WHERE p.receipts * 1000 >= t.n
"""

_RANGE = f"DATE '{DATE_FROM}' AND DATE '{DATE_TO}'"
_DAY = DAY_TEXT_SQL

STORE_SALES_SQL = f"""
SELECT rtrim(h.plant) AS plant, CAST(sum(i.rpa_sat) AS DECIMAL(27,2)) AS rev,
       CAST(sum(i.qty) AS BIGINT) AS mat_qty, CAST(count(DISTINCT i.billnum) AS BIGINT) AS bill_qty
FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
WHERE i.calday BETWEEN {_RANGE}
GROUP BY rtrim(h.plant)
"""

_WORTH_MICRO = (
    "CASE WHEN promo_type = '001' THEN CAST(promo_amount AS HUGEINT) * 1000000 "
    "WHEN promo_type = '002' THEN CASE WHEN qty = 0 THEN NULL ELSE "
    f"sign({cents_sql('rpa_sat')} * promo_amount * 100) * sign(qty) * "
    f"((2 * abs({cents_sql('rpa_sat')} * promo_amount * 100) + abs(CAST(qty AS HUGEINT))) // (2 * abs(CAST(qty AS HUGEINT)))) END "
    "ELSE 0 END")

COUPON_DISCOUNTS_SQL = f"""
SELECT plant, CAST(CAST(sum(w) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS coupon_calc,
       CAST(count(*) AS BIGINT) AS coup_qty
FROM (
  SELECT plant, {_WORTH_MICRO} AS w FROM (
    SELECT DISTINCT rtrim(c.plant) AS plant, c.c_num, c.id_promo, p.promo_type, p.promo_amount, i.rpa_sat, i.qty
    FROM coupons c
    JOIN bills_item i ON i.billnum = c.billnum AND i.material = TRY_CAST(trim(c.material) AS BIGINT)
    JOIN promos p ON p.id_promo = c.id_promo AND p.material = TRY_CAST(trim(c.material) AS BIGINT)
    WHERE i.calday BETWEEN {_RANGE}
  )
)
GROUP BY plant
"""

STORE_TRAFFIC_SQL = f"""
SELECT rtrim(plant) AS plant, CAST(sum(quantity) AS BIGINT) AS traffic
FROM traffic WHERE ({_DAY}) BETWEEN {_RANGE}
GROUP BY rtrim(plant)
"""


def _kpi_sql(sales: str, coupons: str, traffic: str, extra_select: str = "") -> str:
    rev_cents = cents_sql("s.rev")
    return f"""
SELECT {extra_select}s.plant, s.rev, c.coupon_calc, CAST(s.rev - c.coupon_calc AS DECIMAL(38,6)) AS trnvr_w_disc,
  s.mat_qty, s.bill_qty, t.traffic, c.coup_qty,
  {exact_ratio_sql('c.coup_qty * 100', 's.mat_qty', 1, 'DECIMAL(7,1)')} AS perc_promo_mat,
  {exact_ratio_sql('s.mat_qty', 's.bill_qty', 2, 'DECIMAL(7,2)')} AS avg_mat_in_bill,
  {exact_ratio_sql('s.bill_qty * 100', 't.traffic', 2, 'DECIMAL(10,2)')} AS koef_conve,
  {exact_ratio_sql(rev_cents, 's.bill_qty * 100', 2, 'DECIMAL(17,2)')} AS avg_bill,
  CASE WHEN t.traffic = 0 THEN CAST(0 AS DECIMAL(10,1))
       ELSE {exact_ratio_sql(rev_cents, 't.traffic * 100', 1, 'DECIMAL(10,1)')} END AS rev_by_client
FROM ({sales}) s LEFT JOIN ({coupons}) c ON s.plant = c.plant
RIGHT JOIN ({traffic}) t ON s.plant = t.plant
"""


STORE_KPI_MART_SQL = _kpi_sql(STORE_SALES_SQL, COUPON_DISCOUNTS_SQL, STORE_TRAFFIC_SQL)


_M_SALES = """
SELECT CAST(date_trunc('month', i.calday) AS DATE) AS month, rtrim(h.plant) AS plant, CAST(sum(i.rpa_sat) AS DECIMAL(27,2)) AS rev,
       CAST(sum(i.qty) AS BIGINT) AS mat_qty, CAST(count(DISTINCT i.billnum) AS BIGINT) AS bill_qty
FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum WHERE i.calday IS NOT NULL GROUP BY 1, 2
"""
_M_COUPONS = f"""
SELECT month, plant, CAST(CAST(sum(w) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS coupon_calc,
       CAST(count(*) AS BIGINT) AS coup_qty
FROM (SELECT month, plant, {_WORTH_MICRO} AS w FROM (
    SELECT DISTINCT CAST(date_trunc('month', i.calday) AS DATE) AS month, rtrim(c.plant) AS plant, c.c_num, c.id_promo,
           p.promo_type, p.promo_amount, i.rpa_sat, i.qty
    FROM coupons c
    JOIN bills_item i ON i.billnum = c.billnum AND i.material = TRY_CAST(trim(c.material) AS BIGINT)
    JOIN promos p ON p.id_promo = c.id_promo AND p.material = TRY_CAST(trim(c.material) AS BIGINT)
    WHERE i.calday IS NOT NULL))
GROUP BY month, plant
"""
_M_TRAFFIC = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, rtrim(plant) AS plant, CAST(sum(quantity) AS BIGINT) AS traffic
FROM (SELECT *, {_DAY} AS day FROM traffic) WHERE day IS NOT NULL GROUP BY 1, 2
"""

STORE_KPI_BY_MONTH_SQL = (_kpi_sql(_M_SALES, _M_COUPONS, _M_TRAFFIC, extra_select="t.month, ")
                          .replace("ON s.plant = c.plant", "ON s.plant = c.plant AND s.month = c.month")
                          .replace("ON s.plant = t.plant", "ON s.plant = t.plant AND s.month = t.month"))
