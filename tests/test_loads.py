import datetime as dt
from decimal import Decimal

import pytest

from granary import schemas
from granary.plans import warehouse as W
from granary.plans.retail import store_kpi_mart
from granary.session import run_folder
from granary.sources import csv as CSV
from granary.sources import partitions as PT
from granary.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import rows_of, sql_rows

D = dt.date


def _coupons(spark, rows):
    return spark.createDataFrame(rows, schemas.COUPONS_RAW)


ODD = [
    # Made-up coupon rows with blanks, quotes, commas, Cyrillic text and NULLs.
    (" R1 ", 'c"1', "p,1", " 10 ", 1, 2, "001", Decimal("1.50"), D(2021, 1, 1)),
    ("", "c2", None, "н/д", None, None, None, None, None),
    ("R3", "", "p3", "12", 3, 4, "002", Decimal("0.00"), D(2021, 2, 28)),
]


def test_csv_round_trip_keeps_blanks_quotes_and_nulls(spark):
    root = run_folder(spark, "csv-test")
    src = _coupons(spark, ODD)
    CSV.write_csv(src, f"{root}/x")
    back = CSV.csv_scan(spark, f"{root}/x", schemas.COUPONS_RAW)
    assert rows_of(back) == rows_of(src)


def _bad_extract(spark, k):
    root = run_folder(spark, "csv-bad")
    CSV.write_csv(_coupons(spark, ODD), f"{root}/x")
    header = ",".join(schemas.COUPONS_RAW.fieldNames())
    # Made-up malformed lines: too few fields, too many, a bad decimal.
    bad = ["a,b", "a,b,c,1,1,1,001,1.00,2021-01-01,z", "a,b,c,1,1,1,001,x,2021-01-01"]
    lines = [header] + [bad[i % 3] for i in range(k)]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{root}/x")
    return f"{root}/x"


def test_reject_limit(spark):
    ok = CSV.csv_scan_reject_limit(spark, _bad_extract(spark, 9), schemas.COUPONS_RAW, limit=10)
    assert rows_of(ok) == rows_of(_coupons(spark, ODD))
    assert ok.count() == ok.select("plant").count() == len(ODD)
    with pytest.raises(CSV.RejectLimitReached):
        CSV.csv_scan_reject_limit(spark, _bad_extract(spark, 10), schemas.COUPONS_RAW, limit=10)
    with pytest.raises(Exception):
        CSV.csv_scan(spark, _bad_extract(spark, 1), schemas.COUPONS_RAW).count()


def test_typed_append_twice(spark):
    root = run_folder(spark, "append")
    db = W.open_warehouse(spark, root)
    PT.create_table(spark, f"{db}.coupons", schemas.COUPONS, f"{root}/coupons")
    typed = W.typed_coupons(_coupons(spark, ODD))
    W.typed_append(typed, f"{db}.coupons")
    W.typed_append(typed, f"{db}.coupons")
    got = spark.table(f"{db}.coupons")
    assert got.count() == 6
    assert sorted(r.material for r in got.collect() if r.material is not None) == [10, 10, 12, 12]
    assert {r.plant for r in got.collect()} == {" R1", "", "R3"}


def _items(spark, rows):
    return spark.createDataFrame(
        [(b, 1, 1, q, Decimal("1.00"), Decimal("0.10"), Decimal("1.10"), d) for b, q, d in rows], schemas.BILLS_ITEM)


def test_partition_reload_whole_months(spark):
    root = run_folder(spark, "reload-test")
    db = W.open_warehouse(spark, root)
    t = f"{db}.bills_item"
    PT.create_month_table(spark, t, schemas.BILLS_ITEM, f"{root}/bills_item")
    PT.load_months(_items(spark, [(1, 1, D(2020, 12, 5)), (2, 1, D(2021, 1, 3)), (3, 1, D(2021, 2, 20)),
                                   (4, 1, D(2021, 3, 1))]), t, "calday")
    source = _items(spark, [(10, 5, D(2021, 1, 2)), (11, 5, D(2021, 1, 20)), (12, 5, D(2021, 4, 2)),
                            (13, 5, D(2021, 3, 1))])
    # Mid-month start, end on the first: January and February are reloaded.
    n = PT.partition_reload(source, t, "calday", "2021-01-15", "2021-03-01")
    assert n == 2
    got = sorted(r.billnum for r in spark.table(t).collect())
    assert got == [1, 4, 10, 11]
    # A new month is created; an empty reload month is emptied; count is 0 not NULL.
    assert PT.partition_reload(source, t, "calday", "2021-04-01", "2021-05-01") == 1
    assert PT.partition_reload(source.filter("false"), t, "calday", "2021-01-01", "2021-02-01") == 0
    assert sorted(r.billnum for r in spark.table(t).collect()) == [1, 4, 12]


def test_monthly_write_rejects_out_of_range(spark):
    root = run_folder(spark, "mw")
    db = W.open_warehouse(spark, root)
    t = f"{db}.bills_item"
    PT.create_month_table(spark, t, schemas.BILLS_ITEM, f"{root}/bills_item")
    with pytest.raises(PT.OutOfRange):
        PT.monthly_partition_write(_items(spark, [(1, 1, D(2021, 1, 1)), (2, 1, None)]), t, "calday",
                                   "2020-09-01", "2021-06-01")
    assert spark.table(t).count() == 0
    assert PT.monthly_partition_write(_items(spark, [(1, 1, D(2021, 1, 1))]), t, "calday",
                                      "2020-09-01", "2021-06-01") == 1


def test_refresh_rerun_is_stable(spark):
    folder = data_dir("sf0.001")
    root = run_folder(spark, "refresh")
    db = W.open_warehouse(spark, root)
    src = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in W.RETAIL}
    first = rows_of(W.retail_refresh_job(spark, src, root, db))
    snapshot = {n: rows_of(spark.table(f"{db}.{n}")) for n in W.RETAIL}
    mart = rows_of(store_kpi_mart(spark, folder))
    assert rows_of(spark.table(f"{db}.{W.mart_table_name(W.DATE_FROM, W.DATE_TO)}")) == mart
    plan = W.warehouse_mart(spark, db, W.DATE_FROM, W.DATE_TO)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("part_month") and "PartitionFilters: [isnotnull(part_month" in plan
    second = rows_of(W.retail_refresh_job(spark, src, root, db))
    assert first == second
    assert rows_of(spark.table(f"{db}.{W.mart_table_name(W.DATE_FROM, W.DATE_TO)}")) == mart
    assert snapshot == {n: rows_of(spark.table(f"{db}.{n}")) for n in W.RETAIL}
    counts = dict(first)
    exact = sql_rows(folder, "SELECT count(*) FROM bills_item WHERE calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'")
    assert counts["bills_item"] == exact[0][0]
    assert counts["coupons"] == spark.read.parquet(f"{folder}/coupons.parquet").count()


def test_a_header_that_gets_its_day_later_counts_once(spark):
    root = run_folder(spark, "late-day")
    db = W.open_warehouse(spark, root)
    day = D(2021, 1, 10)
    src = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet").limit(0) for n in W.RETAIL}

    def with_row(name, **values):
        row = {c: values.get(c) for c in src[name].columns}
        return spark.createDataFrame([tuple(row.values())], src[name].schema)
    src["bills_item"] = with_row("bills_item", billnum=1, billitem=10, material=5, qty=2, rpa_sat=Decimal("100.00"), calday=day)
    src["traffic"] = with_row("traffic", plant="S1", date="10.01.2021", time="100000", frame_id="f", quantity=4)
    for known in (None, day, day):
        src["bills_head"] = with_row("bills_head", billnum=1, plant="S1", calday=known)
        W.retail_refresh_job(spark, src, root, db)
        mart, = spark.table(f"{db}.{W.mart_table_name(W.DATE_FROM, W.DATE_TO)}").collect()
        assert (mart.plant, mart.rev, mart.bill_qty) == ("S1", Decimal("100.00"), 1)
        assert [r.calday for r in spark.table(f"{db}.bills_head").collect()] == [known]


def test_schema_import_of_a_folder_without_tables(spark, workdir):
    assert W.remote_schema_import(spark, workdir).count() == 0


def test_tables_stored_as_plain_folders(spark, workdir):
    spark.range(3).write.parquet(f"{workdir}/numbers")
    assert read_table(spark, f"file:{workdir}", "numbers").count() == 3


def test_mart_materialize_twice(spark, sf):
    a = W.mart_materialize(spark, sf).collect()
    b = W.mart_materialize(spark, sf).collect()
    assert a == b and a[0].table_name == "s_fin_rep_20210101_20210228"


def test_approx_store_receipts_within_5_percent(spark, sf):
    got = {r.plant: r.bill_qty_approx for r in W.approx_store_receipts(spark, sf).collect()}
    exact = dict(sql_rows(sf, W.APPROX_STORE_RECEIPTS_EXACT_SQL))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_table_stats_records_statistics(spark):
    root = run_folder(spark, "stats")
    db = W.open_warehouse(spark, root)
    t = f"{db}.items"
    _items(spark, [(1, None, D(2021, 1, 1)), (1, 2, None)]).write.format("parquet") \
        .option("path", f"{root}/items").saveAsTable(t)
    stats = {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct) for r in W.table_stats(spark, t).collect()}
    assert stats["billnum"] == (2, 0, 1) and stats["qty"] == (2, 1, 1) and stats["calday"] == (2, 1, 1)
    assert rows_of(W.recorded_stats(spark, t)) == rows_of(W.table_stats(spark, t))
    desc = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t} qty").collect()}
    assert desc["num_nulls"] == "1"
