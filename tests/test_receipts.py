import datetime as dt
import os
from decimal import Decimal

import pytest

from granary.operators import bookings as B
from granary.operators import receipts as R
from granary.plans import bookings, receipts
from granary.plans import warehouse as W
from granary.session import run_folder
from tests.oracle import assert_same, rows_of

LINES = ("billnum long, billitem long, material long, qty long, netval decimal(17,2), tax decimal(17,2), "
         "rpa_sat decimal(17,2), calday date")
HEADS = "billnum long, plant string, calday date"
TRAFFIC = "plant string, date string, time string, frame_id string, quantity int"


def day(n):
    return dt.date(2021, 1, n)


def line(billnum, billitem, material, value, on, qty=1):
    value = None if value is None else Decimal(value)
    return billnum, billitem, material, qty, value, value, value, on


@pytest.mark.parametrize("module, name", [
    (receipts, "article_abc_classes"), (receipts, "counter_outages"), (receipts, "receipt_lines_clean"),
    (bookings, "booking_amount_audit")])
def test_matches_sql(spark, sf, module, name):
    assert_same(getattr(module, name)(spark, sf), sf, getattr(module, name.upper() + "_SQL"))


def test_the_article_that_crosses_a_limit_keeps_the_better_class(spark):
    # 80, 15 and 5 of 100 lie exactly on both limits; losses do not lower the total.
    items = spark.createDataFrame([line(1, i, m, v, day(1)) for i, (m, v) in enumerate(
        [(10, "50"), (10, "30"), (11, "15"), (12, "5"), (13, "-40"), (14, None), (None, "99")])], LINES)
    heads = spark.createDataFrame([(1, "S ", day(1))], HEADS)
    got = [(r.material, r.place, r.abc) for r in R.article_abc_classes(items, heads).orderBy("place").collect()]
    assert got == [(10, 1, "A"), (11, 2, "B"), (12, 3, "C"), (14, 4, "C"), (13, 5, "C")]
    more = items.union(spark.createDataFrame([line(1, 9, 12, "0.01", day(1))], LINES))
    got = {r.material: r.abc for r in R.article_abc_classes(more, heads).collect()}
    assert got[11] == "A" and got[12] == "B"


def test_articles_of_one_store_are_placed_in_several_tasks(spark):
    n = 3000
    items = spark.range(n).selectExpr("id AS billnum", "1L AS billitem", "id AS material", "1L AS qty",
                                      "CAST(id DIV 100 AS DECIMAL(17,2)) AS rpa_sat", "DATE'2021-01-01' AS calday")
    heads = spark.range(n).selectExpr("id AS billnum", "'S' AS plant")
    # So few rows would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = R.article_abc_classes(items, heads)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = sorted(range(n), key=lambda m: (-(m // 100), m))
    want, before, total = [], 0, sum(m // 100 for m in order)
    for place, m in enumerate(order, 1):
        worth = m // 100
        want.append((m, place, "C" if not worth else "A" if before * 100 < total * 80 else "B" if before * 100 < total * 95 else "C"))
        before += worth
    assert [(r.material, r.place, r.abc) for r in got.orderBy("place").collect()] == want
    stored = spark.read.parquet(os.path.dirname(got.inputFiles()[0]))
    assert stored.groupBy("part").count().agg({"count": "max"}).first()[0] < n


def test_outage_spans_days_without_sales(spark):
    items = spark.createDataFrame([
        line(1, 1, 1, "1", day(1)), line(2, 1, 1, "2", day(2)), line(2, 2, 1, "3", day(5)), line(3, 1, 1, None, day(5)),
        line(4, 1, 1, "4", day(6)), line(5, 1, 1, None, day(7)), line(6, 1, 1, "9", None)], LINES)
    heads = spark.createDataFrame([(n, "S ", None) for n in range(1, 7)] + [(1, None, None)], HEADS)
    frames = [("S", "01.01.2021", 5), ("S", "02.01.2021", 0), ("S", "03.01.2021", 7), ("S", "05.01.2021", None),
              ("S", "06/01/2021", 1), ("T", "07.01.2021", 3), ("S", "unread", 3)]
    traffic = spark.createDataFrame([(p, d, "090000", "f", q) for p, d, q in frames], TRAFFIC)
    got = {tuple(r) for r in R.counter_outages(items, heads, traffic).collect()}
    # Receipt 2 has lines on both silent days and counts once.
    assert got == {("S", day(2), day(5), 2, 2, Decimal("5.00")), ("S", day(7), day(7), 1, 1, None)}


def test_lines_are_set_aside_with_the_first_reason(spark):
    good = line(1, 1, 1, "1", day(1), qty=0)
    items = spark.createDataFrame([
        good, good, line(None, 1, 1, "1", day(1)), line(1, None, 1, "1", day(1)), line(1, 2, 1, "1", day(1)), line(1, 2, 2, None, day(1)),
        line(1, 3, None, "1", day(1)), line(7, 1, 1, "1", day(1)), line(2, 1, 1, "1", day(1)), line(3, 1, 1, "-1", day(1))], LINES)
    heads = spark.createDataFrame([(1, "S ", None), (1, "S", None), (1, None, None), (2, "S", None), (2, "T", None), (3, "T", None),
                                   (None, "S", None)], HEADS)
    root = run_folder(spark, "lines")
    db = W.open_warehouse(spark, root)
    for _ in range(2):
        receipts.store_checked_lines(items, heads, db, root)
        clean = {(r.billnum, r.billitem, r.plant) for r in spark.table(f"{db}.{receipts.CLEAN_LINES}").collect()}
        bad = sorted((r.billnum or 0, r.billitem or 0, r.reason) for r in spark.table(f"{db}.{receipts.REJECTED_LINES}").collect())
        assert clean == {(1, 1, "S"), (3, 1, "T")}
        assert bad == [(0, 1, "null_key"), (1, 0, "null_key"), (1, 2, "conflict"), (1, 2, "conflict"), (1, 3, "null_value"),
                       (2, 1, "no_store"), (7, 1, "no_header")]


def test_audit_compares_current_states(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    ten, five = Decimal("10.00"), Decimal("5.00")
    log = "last_update timestamp_ntz, deleted timestamp_ntz"
    orders = spark.createDataFrame([
        ("even", five, early, None), ("even", ten, late, None), ("short", ten, early, None), ("gone", ten, early, None),
        ("gone", ten, early, late), ("empty", ten, early, None), ("zero", Decimal(0), early, None)],
        f"book_ref string, total_amount decimal(10,2), {log}")
    tickets = spark.createDataFrame([
        ("t1", "even", early, None), ("t1", "even", early, None), ("t2", "short", early, None), ("t3", "gone", early, None),
        ("t4", "short", early, None), ("t4", "short", late, late)], f"ticket_no string, book_ref string, {log}")
    fares = spark.createDataFrame([
        ("t1", 1, five, early, None), ("t1", 2, five, early, None), ("t2", 1, five, early, None), ("t4", 1, five, early, None)],
        f"ticket_no string, flight_id long, amount decimal(10,2), {log}")
    got = {tuple(r) for r in B.booking_amount_audit(orders, tickets, fares).collect()}
    assert got == {("short", ten, five, 1, 1), ("gone", None, Decimal(0), 1, 0), ("empty", ten, Decimal(0), 0, 0)}


def test_catch_up_rewrites_only_touched_months(spark):
    feb = dt.date(2021, 2, 1)
    first = spark.createDataFrame([line(1, 1, 1, "10", day(1)), line(2, 1, 1, "20", feb)], LINES)
    late = spark.createDataFrame([line(3, 1, 1, "5", feb), line(3, 2, 1, "5", None)], LINES)
    src = {"bills_head": spark.createDataFrame([(n, "S", feb) for n in (1, 2, 3)], HEADS),
           "coupons": spark.createDataFrame([], "plant string, c_num string, id_promo string, material string, billnum long"),
           "promos": spark.createDataFrame([], "id_promo string, promo_type string, material long, promo_amount int"),
           "traffic": spark.createDataFrame([("S", f"01.0{m}.2021", "090000", "f", 5) for m in (1, 2, 3)], TRAFFIC)}
    path = f"{run_folder(spark, 'kpi-months')}/mart"
    W.store_kpi_months(src | {"bills_item": first}, path)
    january = [f for f in spark.read.parquet(path).inputFiles() if "month=2021-01-01" in f]
    everything = src | {"bills_item": first.union(late)}
    got = {tuple(r) for r in W.catch_up_kpi_months(everything, late, path).collect()}
    assert got == {(day(1), 1, 0, Decimal(10), Decimal(10)), (feb, 1, 1, Decimal(20), Decimal(25)),
                   (dt.date(2021, 3, 1), 1, 0, None, None)}
    stored = rows_of(spark.read.parquet(path))
    W.catch_up_kpi_months(everything, late, path)
    assert rows_of(spark.read.parquet(path)) == stored
    assert january == [f for f in spark.read.parquet(path).inputFiles() if "month=2021-01-01" in f]
