from decimal import Decimal
from pyspark.sql import functions as F

from granary.functions.dates import month_name_label, parse_day_text
from granary.functions.joins import rows_with_keys


def test_day_text_and_month_label(spark):
    df = spark.createDataFrame([("01.02.2021",), ("28/02/2021",), ("1.2.2021",), ("31.02.2021",), ("2021-02-01",),
                                (None,), ("01.02/2021",)], "t string")
    days = [r[0] for r in df.select(parse_day_text(F.col("t"))).collect()]
    assert [str(d) if d else None for d in days] == ["2021-02-01", "2021-02-28", None, None, None, None, None]
    labels = [r[0] for r in df.select(month_name_label(parse_day_text(F.col("t")))).collect()]
    assert labels[:2] == ["february ", "february "]


def test_rows_with_keys_and_the_others_make_up_the_table(spark):
    table = spark.createDataFrame([(i, f"t{i}") for i in range(1000)] + [(None, "none")], "id long, text string")
    keys = spark.range(0, 1000, 7)
    picked, others = (rows_with_keys(table, keys, ["id"], others=o) for o in (False, True))
    ids = {r.id for r in picked.collect()}
    assert {r.id for r in keys.collect()} <= ids
    assert {r.id for r in others.collect()} == {None, *range(1000)} - ids
    assert len(ids) < 200
    assert rows_with_keys(table, keys.limit(0), ["id"], others=True).count() == 1001
