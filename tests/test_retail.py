import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from granary.operators import baskets
from granary.operators import retail as R
from granary.plans import retail as P
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["store_sales", "coupon_discounts", "store_traffic", "store_kpi_mart",
                                  "promo_effect_by_store", "frequent_article_pairs"])
def test_matches_sql(spark, sf, name):
    fn = getattr(P, name)
    assert_same(fn(spark, sf), sf, getattr(P, name.upper() + "_SQL"))


def test_hand_computed_mart(spark):
    # One store with 8 visitors; two receipts; a 10% and a fixed-5 coupon.
    D = dt.date(2021, 1, 10)
    items = spark.createDataFrame(
        [(1, 10, 10, 2, Decimal("200.00"), D), (1, 20, 11, 1, Decimal("50.00"), D),
         (2, 10, 10, 4, Decimal("400.00"), D)],
        "billnum long, billitem long, material long, qty long, rpa_sat decimal(17,2), calday date")
    heads = spark.createDataFrame([(1, "S1", D), (2, "S1 ", D)], "billnum long, plant string, calday date")
    coupons = spark.createDataFrame(
        [("S1", "c1", "P10", " 10", 1), ("S1", "c2", "P11", "11", 1)],
        "plant string, c_num string, id_promo string, material string, billnum long")
    promos = spark.createDataFrame([("P10", "002", 10, 10), ("P11", "001", 11, 5)],
                                   "id_promo string, promo_type string, material long, promo_amount int")
    traffic = spark.createDataFrame([("S1", "10.01.2021", 5), ("S1", "11/01/2021", 3), ("S1", "bad", 100)],
                                    "plant string, date string, quantity int")
    row = R.store_kpi_for_range(items, heads, coupons, promos, traffic, "2021-01-01", "2021-01-31").collect()[0]
    assert row.plant == "S1" and row.rev == Decimal("650.00")
    assert row.coupon_calc == Decimal("15") and row.trnvr_w_disc == Decimal("635")
    assert (row.mat_qty, row.bill_qty, row.traffic, row.coup_qty) == (7, 2, 8, 2)
    assert row.perc_promo_mat == Decimal("28.6") and row.avg_mat_in_bill == Decimal("3.50")
    assert row.koef_conve == Decimal("25.00") and row.avg_bill == Decimal("325.00")
    assert row.rev_by_client == Decimal("81.3")


def test_missing_sides_and_zero_traffic(spark):
    D = dt.date(2021, 1, 10)
    items = spark.createDataFrame([(1, 1, 1, 0, Decimal("5.00"), D)],
                                  "billnum long, billitem long, material long, qty long, rpa_sat decimal(17,2), calday date")
    heads = spark.createDataFrame([(1, "A", D)], "billnum long, plant string, calday date")
    coupons = spark.createDataFrame([], "plant string, c_num string, id_promo string, material string, billnum long")
    promos = spark.createDataFrame([], "id_promo string, promo_type string, material long, promo_amount int")
    traffic = spark.createDataFrame([("A", "10.01.2021", 0), ("B", "10.01.2021", 4)],
                                    "plant string, date string, quantity int")
    rows = {r.traffic: r for r in R.store_kpi_for_range(items, heads, coupons, promos, traffic,
                                                         "2021-01-01", "2021-01-31").collect()}
    a, b = rows[0], rows[4]
    assert a.plant == "A" and a.coupon_calc is None and a.trnvr_w_disc is None
    assert a.koef_conve is None and a.rev_by_client == Decimal("0") and a.perc_promo_mat is None
    assert b.plant is None and b.rev is None and b.rev_by_client is None


def test_fill_missing_takes_store_from_traffic(spark):
    D = dt.date(2021, 1, 10)
    items = spark.createDataFrame([(1, 1, 1, 2, Decimal("5.00"), D)],
                                  "billnum long, billitem long, material long, qty long, rpa_sat decimal(17,2), calday date")
    heads = spark.createDataFrame([(1, "A", D)], "billnum long, plant string, calday date")
    coupons = spark.createDataFrame([], "plant string, c_num string, id_promo string, material string, billnum long")
    promos = spark.createDataFrame([], "id_promo string, promo_type string, material long, promo_amount int")
    traffic = spark.createDataFrame([("A", "10.01.2021", 4), ("B", "10.01.2021", 4)], "plant string, date string, quantity int")
    rows = {r.plant: r for r in R.store_kpi_for_range(items, heads, coupons, promos, traffic, "2021-01-01",
                                                       "2021-01-31", fill_missing=True).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].coupon_calc == 0 and rows["A"].trnvr_w_disc == Decimal("5.00") and rows["A"].coup_qty == 0
    assert rows["B"].rev is None


def test_hand_computed_daily_conversion(spark):
    # Made-up rows: receipt 1 is sent twice and spelt with a trailing blank; R2 has visitors but no receipts.
    D = dt.date(2021, 1, 10)
    heads = spark.createDataFrame([(1, "R1", D), (1, "R1 ", D), (2, "R1", D), (3, "R1", None), (4, "R9", D)],
                                  "billnum long, plant string, calday date")
    traffic = spark.createDataFrame(
        [("R1", "10.01.2021", "090000", "a", 4), ("R1 ", "10/01/2021", "100000", "b", 12), ("R1", "11.01.2021", "090000", "c", 5),
         ("R2", "10.01.2021", "090000", "d", 0)], "plant string, date string, time string, frame_id string, quantity int")
    got = {tuple(r) for r in R.store_daily_conversion(heads, traffic).collect()}
    assert got == {("R1", D, 2, 16, Decimal("12.50")), ("R1", dt.date(2021, 1, 11), 0, 5, Decimal("0.00")),
                   ("R2", D, 0, 0, None)}


LINES = "billnum long, material long, qty long, rpa_sat decimal(17,2), calday date"


def test_promotion_marks_a_line_once(spark):
    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 1)
    cents = Decimal("10.00")
    items = spark.createDataFrame([
        (1, 7, 2, cents, jan),      # two coupons, both promoted
        (2, 7, 1, cents, jan),      # no coupon
        (3, 7, 4, cents, jan),      # a coupon without a promotion: neither
        (2, 8, 9, cents, jan),      # an article that no coupon promotes here
        (4, 7, 1, cents, feb),      # another month, without a promoted line
        (1, 7, None, None, jan), (5, 7, 1, cents, jan), (1, 7, 1, cents, None)], LINES)
    heads = spark.createDataFrame([(1, "S1 "), (2, "S1"), (2, "S1"), (3, "S1"), (4, "S1"), (None, "S1")], "billnum long, plant string")
    coupons = spark.createDataFrame([(1, "P", " 7"), (1, "Q", "7"), (3, "P", "8"), (3, "X", "7"), (None, "P", "7"), (1, "P", "n/a")],
                                    "billnum long, id_promo string, material string")
    promos = spark.createDataFrame([("P", 7), ("P", 7), ("Q", 7), ("P", None)], "id_promo string, material long")
    row, = R.promo_effect_by_store(items, heads, coupons, promos).collect()
    # The second receipt has two headers, so its line counts twice.
    assert tuple(row) == (dt.date(2021, 1, 1), "S1", 1, Decimal("10.00"), 2, Decimal("20.00"), 2)


def test_article_pairs_equal_brute_force(spark):
    r = random.Random(4)
    bought = [(b, r.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), r.choice([1, 2, 0, -1, None, 1])) for b in range(300) for _ in range(r.randint(0, 6))]
    items = spark.createDataFrame([*bought, (None, 1, 1)], "billnum long, material long, qty long")
    held = {}
    for b, m, q in bought:
        if m is not None and (q or 0) > 0:
            held.setdefault(b, set()).add(m)
    share = {m: sum(m in x for x in held.values()) for m in range(1, 7)}
    for support in ("0.05", "0.2", "0"):
        want = {}
        for a, b in itertools.permutations(range(1, 7), 2):
            n = sum({a, b} <= x for x in held.values())
            if n and n >= Decimal(support) * len(held):
                want[a, b] = (n, n / share[a], n / share[a] / (share[b] / len(held)))
        got = {(p.material, p.other_material): (p.receipts, p.confidence, p.lift)
               for p in baskets.frequent_article_pairs(baskets.receipt_baskets(items), support).collect()}
        assert set(got) == set(want)
        for pair, figures in want.items():
            assert got[pair] == pytest.approx(figures, rel=1e-12)
            assert got[pair][2] == got[pair[::-1]][2]
