import datetime as dt
from decimal import Decimal

from granary.operators import applications as A
from granary.operators import ranking as RK

D = Decimal


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "item string, category string, price decimal(17,2), quantity long, seq long")


SAMPLE = [("apple", "fruit", D("1.20"), 10, 1), ("banana", "fruit", D("0.50"), 5, 2),
          ("milk", "dairy", D("1.50"), 2, 3), ("bread", "bakery", D("2.00"), 3, 4)]


def test_nth_highest(spark):
    e = spark.createDataFrame([(D("10.00"),), (D("10.00"),), (None,), (D("5.00"),)], "salary decimal(17,2)")
    assert RK.nth_highest_value(e).collect()[0][0] == D("5.00")
    one = spark.createDataFrame([(D("10.00"),), (None,)], "salary decimal(17,2)")
    assert RK.nth_highest_value(one).collect()[0][0] is None


def test_top_customer_tie(spark):
    o = spark.createDataFrame([(3,), (3,), (1,), (1,), (None,), (None,), (None,)], "customer_number long")
    assert RK.top_customer_by_orders(o).collect()[0][0] == 1


def test_rising_days_gaps_and_repeats(spark):
    d = dt.date
    w = spark.createDataFrame(
        [(1, d(2020, 1, 1), 10), (2, d(2020, 1, 2), 15), (3, d(2020, 1, 4), 30),
         (4, d(2020, 1, 5), 20), (5, d(2020, 1, 5), 40), (6, d(2020, 1, 6), 41), (6, d(2020, 1, 6), 41)],
        "id long, recorddate date, temperature int")
    # 5 beats 2020-01-04; 6 appears twice and beats both readings of 2020-01-05: four pairs.
    assert sorted(r.id for r in RK.rising_days(w).collect()) == [2, 5, 6, 6, 6, 6]


def test_applications_month_merge_and_decades(spark):
    d = dt.date
    apps = spark.createDataFrame(
        [(1, 1, 1, d(2020, 4, 3), 5), (2, 1, 2, d(2021, 4, 9), 7), (3, 1, 1, d(2021, 1, 2), 1),
         (4, 1, 2, d(2021, 1, 2), 1), (5, 1, 1, d(2021, 1, 2), 1)],
        "id int, product_id int, client_id int, app_date date, app_value long")
    products = spark.createDataFrame([(1, "p", "g")], "product_id int, product_name string, product_group_name string")
    clients = spark.createDataFrame([(1, d(1989, 12, 31)), (2, d(1990, 1, 1))], "client_id int, birth_date date")
    by_month = {r.month: r.total_value for r in A.apps_by_month_product(apps, products).collect()}
    assert by_month == {"april    ": 12, "january  ": 3}
    groups = {(r.month, r.client_age_group): r.qnt_app for r in A.apps_by_birth_decade(apps, products, clients).collect()}
    assert groups[("april    ", "1980-1989")] == 1 and groups[("april    ", "1990-1999")] == 1
    cum = [tuple(r) for r in A.apps_cumulative_by_month(apps).orderBy("month").collect()]
    assert cum == [("april    ", 2, 12), ("january  ", 5, 15)]
    run = sorted(tuple(r) for r in A.apps_running_in_month(apps, products).collect())
    assert run == [("april    ", 1, 5), ("april    ", 2, 12), ("january  ", 3, 3)]


def test_applications_calendar_months(spark):
    d = dt.date
    apps = spark.createDataFrame([(1, 1, 1, d(2020, 4, 3), 5), (2, 1, 2, d(2021, 4, 9), 7), (3, 1, 1, d(2021, 1, 2), 1)],
                                 "id int, product_id int, client_id int, app_date date, app_value long")
    cum = [tuple(r) for r in A.apps_cumulative_by_month(apps, calendar=True).orderBy("month").collect()]
    assert cum == [("2020-04", 1, 5), ("2021-01", 2, 6), ("2021-04", 3, 13)]
