"""Retail warehouse loads: month-partitioned facts, small tables, the KPI mart.

A warehouse is a catalog database over a folder. ``retail_refresh`` is the
nightly job: reload whole months of the three facts, reload the two small
tables whole, then store the mart, refreshing statistics after every write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary import schemas
from granary.functions.sqltext import DAY_TEXT_SQL, exact_ratio_sql
from granary.functions.dates import as_date, parse_day_text
from granary.functions.text import integer_text, store_code
from granary.operators import retail
from granary.session import run_folder
from granary.sources import jdbc
from granary.sources import partitions as PT
from granary.sources.store import list_names
from granary.sources.tables import read_table

DATE_FROM = "2021-01-01"
DATE_TO = "2021-02-28"


def open_warehouse(spark: SparkSession, root: str, database: str | None = None) -> str:
    """Create (if needed) the catalog database of a warehouse folder; returns its name."""
    db = database or f"granary_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    return db


def typed_coupons(raw: DataFrame) -> DataFrame:
    """Raw coupon extract -> typed coupons: article text as an integer, codes without trailing blanks."""
    return raw.select(store_code(F.col("plant")).alias("plant"), "c_num", "id_promo",
                      integer_text(F.col("material")).alias("material"), "billnum", "price_in_bill",
                      store_code(F.col("promo_type")).alias("promo_type"), "amount_price", "date")


def typed_traffic(raw: DataFrame) -> DataFrame:
    """Counter frames with the day text parsed (unreadable days become NULL)."""
    return raw.select(store_code(F.col("plant")).alias("plant"), parse_day_text(F.col("date")).alias("date"),
                      "time", "frame_id", "quantity")


def typed_append(df: DataFrame, table: str) -> None:
    """Append to a table, matching columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)


def full_reload(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace a small table whole, refresh its statistics, return the rows loaded."""
    obs = Observation("full_reload")
    cols = spark.table(table).columns
    df.select(*cols).observe(obs, F.count(F.lit(1)).alias("n")).write.insertInto(table, overwrite=True)
    PT.analyze(spark, table)
    return int(obs.get["n"])


def load_traffic_months(raw: DataFrame, month_from: str | dt.date, month_to: str | dt.date) -> DataFrame:
    """Frames of months in ``[month_from, month_to)`` with a readable day, typed, with ``part_month``."""
    lo, hi = as_date(month_from), as_date(month_to)
    day = parse_day_text(F.col("date"))
    rows = raw.select(store_code(F.col("plant")).alias("plant"), day.alias("day"), "time", "frame_id", "quantity")
    rows = rows.filter((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
    return rows.withColumn(PT.PART, F.trunc("day", "month"))


def read_traffic_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                        month_from: str | dt.date, month_to: str | dt.date) -> DataFrame:
    """Visitor frames of ``[month_from, month_to)`` read from the store database.

    The remote table is read once with declared types, one partition per month
    (the month is selected at the source from the fixed positions of the day
    text); credentials go in ``properties`` and never appear in the result.
    """
    preds = jdbc.day_text_month_predicates("date", as_date(month_from), as_date(month_to))
    raw = jdbc.jdbc_scan(spark, url, table, schemas.TRAFFIC_RAW, properties, predicates=preds)
    return load_traffic_months(raw, month_from, month_to)


def mart_table_name(date_from: str | dt.date, date_to: str | dt.date) -> str:
    return f"s_fin_rep_{as_date(date_from):%Y%m%d}_{as_date(date_to):%Y%m%d}"


def materialize_mart(spark: SparkSession, mart: DataFrame, database: str, root: str,
                     date_from: str | dt.date, date_to: str | dt.date) -> tuple[str, int]:
    """Store the mart as ``s_fin_rep_<from>_<to>``, replacing it; refresh statistics; return (name, rows)."""
    name = mart_table_name(date_from, date_to)
    table = f"{database}.{name}"
    obs = Observation("mart")
    (mart.observe(obs, F.count(F.lit(1)).alias("n")).write.format("parquet").mode("overwrite")
     .option("path", f"{root}/{name}").saveAsTable(table))
    PT.analyze(spark, table)
    return name, int(obs.get["n"])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def _sources(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


RETAIL = ["bills_head", "bills_item", "coupons", "promos", "traffic"]


def retail_refresh_job(spark: SparkSession, src: dict[str, DataFrame], root: str, database: str,
                       date_from: str | dt.date = DATE_FROM, date_to: str | dt.date = DATE_TO) -> DataFrame:
    """Reload months of the facts and the small tables whole, then store the mart.

    A fact table that does not exist yet is first filled with all other months:
    a receipt's lines may be dated in another month than its header. Headers
    without a day belong to the mart too and are replaced on every run.
    Returns rows per target: rows loaded for facts and small tables, mart rows.
    """
    db = database
    months = PT.reload_months(date_from, date_to)
    facts = {"bills_head": (src["bills_head"], schemas.BILLS_HEAD, "calday"),
             "bills_item": (src["bills_item"], schemas.BILLS_ITEM, "calday"),
             "traffic": (typed_traffic(src["traffic"]), schemas.TRAFFIC, "date")}
    for name, (rows, schema, day) in facts.items():
        if not spark.catalog.tableExists(f"{db}.{name}"):
            PT.create_month_table(spark, f"{db}.{name}", schema, f"{root}/{name}")
            inside = F.coalesce(F.trunc(day, "month").isin(months), F.lit(False))
            PT.load_months(rows.where(~inside), f"{db}.{name}", day)
            PT.analyze(spark, f"{db}.{name}")
        elif name == "bills_head":
            PT.reload_undated(rows, f"{db}.{name}", day)
    for name, schema in {"coupons": schemas.COUPONS, "promos": schemas.PROMOS}.items():
        if not spark.catalog.tableExists(f"{db}.{name}"):
            PT.create_table(spark, f"{db}.{name}", schema, f"{root}/{name}")
    counts = [
        *((name, PT.partition_reload(rows, f"{db}.{name}", day, date_from, date_to))
          for name, (rows, _, day) in facts.items()),
        ("coupons", full_reload(spark, typed_coupons(src["coupons"]), f"{db}.coupons")),
        ("promos", full_reload(spark, src["promos"], f"{db}.promos")),
    ]
    for name in facts:
        PT.analyze_months(spark, f"{db}.{name}", months)
    counts.append(materialize_mart(spark, warehouse_mart(spark, db, date_from, date_to), db, root, date_from, date_to))
    return _counts(spark, counts)


def warehouse_mart(spark: SparkSession, database: str, date_from: str | dt.date, date_to: str | dt.date) -> DataFrame:
    """The KPI mart from a warehouse's tables, reading only the range's months of lines and visitors.

    Headers are read whole, since a receipt's header may be dated in another month.
    """
    first, last = as_date(date_from).replace(day=1), as_date(date_to)
    items, traffic = (spark.table(f"{database}.{name}").where(F.col(PT.PART).between(F.lit(first), F.lit(last)))
                      for name in ("bills_item", "traffic"))
    heads, coupons, promos = (spark.table(f"{database}.{name}") for name in ("bills_head", "coupons", "promos"))
    return retail.store_kpi_for_range(items, heads, coupons, promos, traffic, date_from, date_to)


def store_kpi_months(src: dict[str, DataFrame], path: str, months: list[dt.date] | None = None) -> None:
    """Store the monthly KPI mart by month; with ``months``, compute and rewrite only those."""
    mart = retail.store_kpi_by_month(*(src[name] for name in ("bills_item", "bills_head", "coupons", "promos", "traffic")))
    if months is not None:
        mart = mart.where(F.col("month").isin(months))
    mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def _month_revenue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rev").cast("decimal(27,2)").alias("rev"))


def catch_up_kpi_months(src: dict[str, DataFrame], new_lines: DataFrame, path: str) -> DataFrame:
    """Bring the stored monthly mart up to date after a later delivery of receipt lines.

    ``src`` holds all lines, ``new_lines`` only those delivered since. Months
    without new lines are neither computed nor written. Returns per month the mart's
    rows, the new lines and the revenue before and after. Lines without a day belong to
    no month. Doing it twice leaves the mart as it is.
    """
    spark = new_lines.sparkSession
    # One row per month each.
    added = new_lines.where("calday IS NOT NULL").groupBy(F.trunc("calday", "month").alias("month")).count().collect()
    before = _month_revenue(spark, path).select("month", "rev").collect()
    if added:
        store_kpi_months(src, path, [r.month for r in added])
    added = spark.createDataFrame(added, "month date, new_lines bigint")
    before = spark.createDataFrame(before, "month date, rev_before decimal(27,2)")
    return (_month_revenue(spark, path).join(added, "month", "left").join(before, "month", "left")
            .select("month", "n_rows", F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
                    "rev_before", F.col("rev").alias("rev_after")))


# Jobs over a folder of source tables -------------------------------------

def retail_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh for January-February 2021 into a new warehouse; rows per target."""
    root = run_folder(spark, "warehouse")
    db = open_warehouse(spark, root)
    return retail_refresh_job(spark, _sources(spark, folder, RETAIL), root, db)


def mart_materialize(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Store the KPI mart for a date range as a named table; its name and row count."""
    root = run_folder(spark, "mart")
    db = open_warehouse(spark, root)
    src = _sources(spark, folder, RETAIL)
    mart = retail.store_kpi_for_range(src["bills_item"], src["bills_head"], src["coupons"], src["promos"],
                                      src["traffic"], date_from, date_to)
    return _counts(spark, [materialize_mart(spark, mart, db, root, date_from, date_to)])


def store_kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """KPI mart for every calendar month with traffic, one row per month and store."""
    src = _sources(spark, folder, RETAIL)
    return retail.store_kpi_by_month(src["bills_item"], src["bills_head"], src["coupons"], src["promos"],
                                     src["traffic"])


def approx_store_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct receipts per store for January-February 2021."""
    return retail.approx_store_receipts(read_table(spark, folder, "bills_item"), read_table(spark, folder, "bills_head"),
                                        DATE_FROM, DATE_TO)


def monthly_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store receipt lines by calendar month (allowed months 2020-09 to 2021-05); read back."""
    root = run_folder(spark, "monthly")
    db = open_warehouse(spark, root)
    table = f"{db}.bills_item"
    PT.create_month_table(spark, table, schemas.BILLS_ITEM, f"{root}/bills_item")
    PT.monthly_partition_write(read_table(spark, folder, "bills_item"), table, "calday", "2020-09-01", "2021-06-01")
    return spark.table(table)


def reconcile_counts(spark: SparkSession, folder: str, date_from: str = DATE_FROM, date_to: str = DATE_TO) -> DataFrame:
    """Source versus loaded receipt lines for a range after reloading its months into an empty target."""
    root = run_folder(spark, "reconcile")
    db = open_warehouse(spark, root)
    table = f"{db}.bills_item"
    source = read_table(spark, folder, "bills_item")
    PT.create_month_table(spark, table, schemas.BILLS_ITEM, f"{root}/bills_item")
    PT.partition_reload(source, table, "calday", date_from, date_to)
    return reconcile(source, spark.table(table), "calday", date_from, date_to)


def reconcile(source: DataFrame, target: DataFrame, day: str, date_from, date_to) -> DataFrame:
    """One row: source_n, target_n and diff of rows whose day lies in the inclusive range."""
    lo, hi = F.lit(as_date(date_from)), F.lit(as_date(date_to))
    both = (source.select(F.col(day).alias("d"), F.lit(1).alias("src"))
            .unionByName(target.select(F.col(day).alias("d"), F.lit(0).alias("src")))
            .filter(F.col("d").between(lo, hi)))
    return both.agg(F.count_if(F.col("src") == 1).cast("bigint").alias("source_n"),
                    F.count_if(F.col("src") == 0).cast("bigint").alias("target_n")) \
        .withColumn("diff", F.col("source_n") - F.col("target_n"))


def coupons_typed_append(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw coupon extract and append it to an empty typed coupons table; read back."""
    root = run_folder(spark, "coupons")
    db = open_warehouse(spark, root)
    table = f"{db}.coupons"
    PT.create_table(spark, table, schemas.COUPONS, f"{root}/coupons")
    typed_append(typed_coupons(read_table(spark, folder, "coupons")), table)
    return spark.table(table)


def traffic_source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor frames of January-February 2021 from the store counter source, typed."""
    return load_traffic_months(read_table(spark, folder, "traffic"), "2021-01-01", "2021-03-01")


def remote_schema_import(spark: SparkSession, folder: str) -> DataFrame:
    """Register every table of a folder as a view by its name; list names, columns and rows."""
    names = [n[: -len(".parquet")] for n in list_names(spark, folder) if n.endswith(".parquet")]
    out = spark.createDataFrame([], "table_name string, n_columns int, n_rows bigint")
    for n in names:
        read_table(spark, folder, n).createOrReplaceTempView(n)
        out = out.union(spark.sql(f"SELECT '{n}', {len(spark.table(n).columns)}, count(*) FROM `{n}`"))
    return out


STATS_PREFIX = "exact_stats"


def table_stats(spark: SparkSession, table: str) -> DataFrame:
    """Count rows and, per column in table order, NULLs and distinct non-NULL values, and record the figures with the table.

    Spark's own statistics, which the planner reads, hold estimates of distinct
    values; they are refreshed too. The exact figures become properties of the
    table: see ``recorded_stats``.
    """
    PT.analyze(spark, table)
    df = spark.table(table)
    aggs = [F.count(F.lit(1))]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()), F.count_distinct(F.col(c))]
    n_rows, *counts = df.agg(*aggs).first()
    rows = [(c, n_rows, counts[2 * i], counts[2 * i + 1]) for i, c in enumerate(df.columns)]
    names = ("n_rows", "n_nulls", "n_distinct")
    pairs = ", ".join(f"'{STATS_PREFIX}.{name}.{c}' = '{n}'" for c, *figures in rows for name, n in zip(names, figures))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")
    return recorded_stats(spark, table)


def recorded_stats(spark: SparkSession, table: str) -> DataFrame:
    """The exact figures last recorded with a table by ``table_stats``, in table order."""
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    rows = [(c, *(int(found[f"{STATS_PREFIX}.{name}.{c}"]) for name in ("n_rows", "n_nulls", "n_distinct")))
            for c in spark.table(table).columns if f"{STATS_PREFIX}.n_rows.{c}" in found]
    return spark.createDataFrame(rows, "column_name string, n_rows bigint, n_nulls bigint, n_distinct bigint")


MONTHLY_PARTITION_WRITE_SQL = "SELECT *, CAST(date_trunc('month', calday) AS DATE) AS part_month FROM bills_item"

RECONCILE_COUNTS_SQL = """
SELECT count(*) AS source_n, count(*) AS target_n, 0 AS diff FROM bills_item
WHERE calday BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'
"""

COUPONS_TYPED_APPEND_SQL = """
SELECT rtrim(plant) AS plant, c_num, id_promo, TRY_CAST(trim(material) AS BIGINT) AS material, billnum, price_in_bill,
       rtrim(promo_type) AS promo_type, amount_price, date FROM coupons
"""

_DAY = DAY_TEXT_SQL

TRAFFIC_SOURCE_LOAD_SQL = f"""
SELECT rtrim(plant) AS plant, day, time, frame_id, quantity, CAST(date_trunc('month', day) AS DATE) AS part_month
FROM (SELECT *, {_DAY} AS day FROM traffic) WHERE day >= DATE '2021-01-01' AND day < DATE '2021-03-01'
"""

APPROX_STORE_RECEIPTS_EXACT_SQL = """
SELECT rtrim(h.plant) AS plant, count(DISTINCT i.billnum) AS bill_qty
FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
WHERE i.calday BETWEEN DATE '2021-01-01' AND DATE '2021-02-28' GROUP BY 1
"""


def _mart_count_sql() -> str:
    from granary.plans.retail import STORE_KPI_MART_SQL

    return f"SELECT count(*) FROM ({STORE_KPI_MART_SQL})"


MART_MATERIALIZE_SQL = f"SELECT 's_fin_rep_20210101_20210228' AS table_name, ({_mart_count_sql()}) AS n_rows"

RETAIL_REFRESH_SQL = f"""
SELECT 'bills_head' AS table_name, count(*) AS n_rows FROM bills_head
  WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'
UNION ALL SELECT 'bills_item', count(*) FROM bills_item WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'
UNION ALL SELECT 'traffic', count(*) FROM traffic WHERE ({_DAY}) >= DATE '2021-01-01' AND ({_DAY}) < DATE '2021-03-01'
UNION ALL SELECT 'coupons', count(*) FROM coupons
UNION ALL SELECT 'promos', count(*) FROM promos
UNION ALL SELECT 's_fin_rep_20210101_20210228', ({_mart_count_sql()})
"""


def store_daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per 100 visitors for every store and day with counter frames."""
    return retail.store_daily_conversion(read_table(spark, folder, "bills_head"), read_table(spark, folder, "traffic"))


STORE_DAILY_CONVERSION_SQL = f"""
WITH r AS (SELECT rtrim(plant) AS plant, calday AS day, count(DISTINCT billnum) AS receipts FROM bills_head
           WHERE billnum IS NOT NULL AND calday IS NOT NULL GROUP BY 1, 2),
     v AS (SELECT rtrim(plant) AS plant, day, CAST(sum(quantity) AS BIGINT) AS visitors
           FROM (SELECT *, {_DAY} AS day FROM traffic) WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT v.plant, v.day, CAST(coalesce(r.receipts, 0) AS BIGINT) AS receipts, v.visitors,
       {exact_ratio_sql('coalesce(r.receipts, 0) * 100', 'v.visitors', 2, 'DECIMAL(10,2)')} AS koef_conve
FROM v LEFT JOIN r ON v.plant IS NOT DISTINCT FROM r.plant AND v.day = r.day
"""
