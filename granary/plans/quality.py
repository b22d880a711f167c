"""Data-quality jobs over the retail source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import parse_day_text
from granary.functions.sqltext import DAY_TEXT_SQL
from granary.functions.text import integer_text, store_code
from granary.operators import quality as Q
from granary.sources.tables import read_table

# Declared limits of the promotions table.
PROMOS_RULES = [
    Q.Rule("id_promo", "not_null"), Q.Rule("id_promo", "max_length", 36), Q.Rule("promo_name", "max_length", 30),
    Q.Rule("promo_type", "not_null"), Q.Rule("promo_type", "max_length", 3), Q.Rule("material", "not_null"),
    Q.Rule("promo_amount", "not_null"),
]
BUCKETS = 16


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and length violations of the promotions table, per declared rule."""
    return Q.check_columns(read_table(spark, folder, "promos"), PROMOS_RULES)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt-line keys (billnum, billitem) that repeat or have a NULL part."""
    return Q.check_primary_key(read_table(spark, folder, "bills_item"), ["billnum", "billitem"])


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt numbers of lines that have no receipt header."""
    return Q.check_foreign_key(read_table(spark, folder, "bills_item"), read_table(spark, folder, "bills_head"),
                               "billnum")


def distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines per bucket of billnum modulo 16."""
    return Q.distribution_profile(read_table(spark, folder, "bills_item"),
                                  Q.modulo_bucket(F.col("billnum"), BUCKETS), BUCKETS)


def skew_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of variation (percent) of receipt lines over 16 billnum buckets."""
    return Q.skew_coefficient(read_table(spark, folder, "bills_item"),
                              Q.modulo_bucket(F.col("billnum"), BUCKETS), BUCKETS)


def retail_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One findings table for the retail sources: rule breaks, repeated keys, orphans."""
    head = read_table(spark, folder, "bills_head")
    item = read_table(spark, folder, "bills_item")
    coupons = read_table(spark, folder, "coupons")
    promos = read_table(spark, folder, "promos")
    traffic = read_table(spark, folder, "traffic")

    def one(table: str, check: str, n: DataFrame) -> DataFrame:
        return n.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                        F.col("n").cast("bigint").alias("findings"))

    orphans = Q.check_foreign_key(item, head, "billnum").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    known = promos.select("id_promo").filter(F.col("id_promo").isNotNull()).distinct()
    unknown = coupons.join(known, "id_promo", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        Q.findings("bills_head", {"null_billnum": F.col("billnum").isNull(),
                                  "plant_too_long": F.length(store_code(F.col("plant"))) > 4}, head),
        one("bills_head", "repeated_billnum", Q.rows_with_repeated_key(head, ["billnum"])),
        one("bills_item", "repeated_line", Q.rows_with_repeated_key(item, ["billnum", "billitem"])),
        one("bills_item", "orphan_billnum", orphans),
        Q.findings("bills_item", {"null_qty": F.col("qty").isNull()}, item),
        one("coupons", "unknown_promo", unknown),
        Q.findings("coupons", {"bad_material": F.col("material").isNotNull() & integer_text(F.col("material")).isNull()},
                   coupons),
        Q.findings("promos", {"name_too_long": F.length("promo_name") > 30}, promos),
        Q.findings("traffic", {"bad_date": F.col("date").isNotNull() & parse_day_text(F.col("date")).isNull(),
                               "null_quantity": F.col("quantity").isNull()}, traffic),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('id_promo', 'not_null', (SELECT count(*) FROM promos WHERE id_promo IS NULL)),
  ('id_promo', 'max_length', (SELECT count(*) FROM promos WHERE length(id_promo) > 36)),
  ('promo_name', 'max_length', (SELECT count(*) FROM promos WHERE length(promo_name) > 30)),
  ('promo_type', 'not_null', (SELECT count(*) FROM promos WHERE promo_type IS NULL)),
  ('promo_type', 'max_length', (SELECT count(*) FROM promos WHERE length(promo_type) > 3)),
  ('material', 'not_null', (SELECT count(*) FROM promos WHERE material IS NULL)),
  ('promo_amount', 'not_null', (SELECT count(*) FROM promos WHERE promo_amount IS NULL))
) AS t(column_name, rule, violations)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT billnum, billitem, count(*) AS n FROM bills_item GROUP BY billnum, billitem
HAVING count(*) > 1 OR billnum IS NULL OR billitem IS NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT billnum, count(*) AS n FROM bills_item i
WHERE billnum IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bills_head h WHERE h.billnum = i.billnum)
GROUP BY billnum
"""

DISTRIBUTION_PROFILE_SQL = """
WITH c AS (SELECT CAST(coalesce(((billnum % 16) + 16) % 16, -1) AS INTEGER) AS bucket, count(*) AS n
           FROM bills_item GROUP BY 1)
SELECT b.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(16) UNION SELECT bucket FROM c) b LEFT JOIN c USING (bucket)
"""

SKEW_COEFFICIENT_SQL = """
WITH c AS (SELECT ((billnum % 16) + 16) % 16 AS bucket, count(*) AS n FROM bills_item WHERE billnum IS NOT NULL GROUP BY 1),
     b AS (SELECT r.range AS bucket, coalesce(c.n, 0) AS n FROM range(16) r LEFT JOIN c ON c.bucket = r.range)
SELECT CASE WHEN avg(n) = 0 THEN NULL ELSE 100.0 * stddev_samp(n) / avg(n) END AS skccoeff FROM b
"""

_DAY_OK = f"({DAY_TEXT_SQL}) IS NOT NULL"

RETAIL_QUALITY_REPORT_SQL = f"""
SELECT 'bills_head' AS table_name, 'null_billnum' AS "check", (SELECT count(*) FROM bills_head WHERE billnum IS NULL) AS findings
UNION ALL SELECT 'bills_head', 'plant_too_long', (SELECT count(*) FROM bills_head WHERE length(rtrim(plant)) > 4)
UNION ALL SELECT 'bills_head', 'repeated_billnum', (SELECT coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM bills_head WHERE billnum IS NOT NULL GROUP BY billnum HAVING count(*) > 1))
UNION ALL SELECT 'bills_item', 'repeated_line', (SELECT coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM bills_item WHERE billnum IS NOT NULL AND billitem IS NOT NULL
    GROUP BY billnum, billitem HAVING count(*) > 1))
UNION ALL SELECT 'bills_item', 'orphan_billnum', (SELECT count(*) FROM bills_item i WHERE billnum IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bills_head h WHERE h.billnum = i.billnum))
UNION ALL SELECT 'bills_item', 'null_qty', (SELECT count(*) FROM bills_item WHERE qty IS NULL)
UNION ALL SELECT 'coupons', 'unknown_promo', (SELECT count(*) FROM coupons c
    WHERE NOT EXISTS (SELECT 1 FROM promos p WHERE p.id_promo = c.id_promo))
UNION ALL SELECT 'coupons', 'bad_material', (SELECT count(*) FROM coupons
    WHERE material IS NOT NULL AND TRY_CAST(trim(material) AS BIGINT) IS NULL)
UNION ALL SELECT 'promos', 'name_too_long', (SELECT count(*) FROM promos WHERE length(promo_name) > 30)
UNION ALL SELECT 'traffic', 'bad_date', (SELECT count(*) FROM traffic WHERE date IS NOT NULL AND NOT coalesce({_DAY_OK}, false))
UNION ALL SELECT 'traffic', 'null_quantity', (SELECT count(*) FROM traffic WHERE quantity IS NULL)
"""
