"""Receipt-line jobs over a folder holding the retail source tables.

The ``*_SQL`` constants state the same results in SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from granary.functions.sqltext import DAY_TEXT_SQL
from granary.operators import receipts
from granary.plans.warehouse import open_warehouse
from granary.session import run_folder
from granary.sources import partitions
from granary.sources.tables import read_table

CLEAN_LINES = "receipt_lines"
REJECTED_LINES = "receipt_lines_rejected"


def article_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of every store in classes A, B and C by their share of its revenue."""
    return receipts.article_abc_classes(read_table(spark, folder, "bills_item"), read_table(spark, folder, "bills_head"))


def counter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a store sold goods but its visitor counter saw nobody."""
    return receipts.counter_outages(*(read_table(spark, folder, name) for name in ("bills_item", "bills_head", "traffic")))


def store_checked_lines(bills_item: DataFrame, bills_head: DataFrame, database: str, root: str) -> None:
    """Replace the tables of clean lines and of lines set aside, the latter with their reason."""
    spark = bills_item.sparkSession
    lines = receipts.checked_lines(bills_item, bills_head).persist(StorageLevel.DISK_ONLY)
    try:
        for name, rows in ((CLEAN_LINES, lines.where("reason IS NULL").drop("reason")),
                           (REJECTED_LINES, lines.where("reason IS NOT NULL"))):
            rows.write.format("parquet").mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")
            partitions.analyze(spark, f"{database}.{name}")
    finally:
        lines.unpersist()


def receipt_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean receipt lines and rejected ones in two tables; both together, with the reason of rejected lines."""
    root = run_folder(spark, "clean-lines")
    database = open_warehouse(spark, root)
    store_checked_lines(read_table(spark, folder, "bills_item"), read_table(spark, folder, "bills_head"), database, root)
    return spark.table(f"{database}.{CLEAN_LINES}").unionByName(
        spark.table(f"{database}.{REJECTED_LINES}"), allowMissingColumns=True)


ARTICLE_ABC_CLASSES_SQL = """
WITH s AS (SELECT rtrim(h.plant) AS plant, i.material, coalesce(sum(i.rpa_sat), 0) AS revenue
           FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum WHERE i.material IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT *, row_number() OVER w AS place, sum(greatest(revenue, 0)) OVER (PARTITION BY plant) AS total,
                  sum(greatest(revenue, 0)) OVER w - greatest(revenue, 0) AS before
           FROM s WINDOW w AS (PARTITION BY plant ORDER BY revenue DESC, material))
SELECT plant, material, CAST(revenue AS DECIMAL(27,2)) AS revenue, place,
       CASE WHEN revenue <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc
FROM p
"""

COUNTER_OUTAGES_SQL = f"""
WITH p AS (SELECT rtrim(h.plant) AS plant, i.calday AS day, i.billnum, i.rpa_sat
           FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum WHERE h.plant IS NOT NULL AND i.calday IS NOT NULL),
     t AS (SELECT rtrim(plant) AS plant, {DAY_TEXT_SQL} AS day, sum(quantity) AS visitors FROM traffic GROUP BY 1, 2),
     d AS (SELECT DISTINCT p.plant, p.day, coalesce(t.visitors, 0) = 0 AS silent
           FROM p LEFT JOIN t ON t.plant = p.plant AND t.day = p.day),
     r AS (SELECT *, row_number() OVER (PARTITION BY plant ORDER BY day)
                     - row_number() OVER (PARTITION BY plant, silent ORDER BY day) AS run FROM d)
SELECT p.plant, min(p.day) AS first_day, max(p.day) AS last_day, count(DISTINCT p.day) AS days,
       count(DISTINCT p.billnum) AS receipts, CAST(sum(p.rpa_sat) AS DECIMAL(27,2)) AS rev
FROM p JOIN r ON r.plant = p.plant AND r.day = p.day WHERE r.silent GROUP BY p.plant, r.run
"""

RECEIPT_LINES_CLEAN_SQL = """
WITH l AS (SELECT DISTINCT * FROM bills_item),
     h AS (SELECT billnum, CASE WHEN count(DISTINCT rtrim(plant)) = 1 THEN min(rtrim(plant)) END AS plant, true AS known
           FROM bills_head WHERE billnum IS NOT NULL GROUP BY 1),
     k AS (SELECT billnum, billitem FROM l GROUP BY 1, 2 HAVING count(*) > 1)
SELECT l.*, h.plant,
       CASE WHEN l.billnum IS NULL OR l.billitem IS NULL THEN 'null_key' WHEN k.billnum IS NOT NULL THEN 'conflict'
            WHEN material IS NULL OR qty IS NULL OR rpa_sat IS NULL OR calday IS NULL THEN 'null_value'
            WHEN known IS NULL THEN 'no_header' WHEN h.plant IS NULL THEN 'no_store' END AS reason
FROM l LEFT JOIN h ON h.billnum = l.billnum LEFT JOIN k ON k.billnum = l.billnum AND k.billitem = l.billitem
"""
