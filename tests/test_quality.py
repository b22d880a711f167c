import pytest
from pyspark.sql import functions as F

from granary.operators import quality as Q
from granary.plans import quality as P
from tests.oracle import assert_same

NAMES = ["check_columns", "check_primary_key", "check_foreign_key", "distribution_profile", "skew_coefficient",
         "retail_quality_report"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, name):
    assert_same(getattr(P, name)(spark, sf), sf, getattr(P, name.upper() + "_SQL"))


def test_rules_and_keys(spark):
    df = spark.createDataFrame([(1, 1, "ёжик"), (1, 1, None), (None, 2, "abcde"), (2, None, "ab")],
                               "a long, b long, s string")
    got = [tuple(r) for r in Q.check_columns(df, [Q.Rule("s", "max_length", 4), Q.Rule("s", "not_null"),
                                                  Q.Rule("a", "range", (1, 1))]).collect()]
    assert got == [("s", "max_length", 1), ("s", "not_null", 1), ("a", "range", 1)]
    pk = sorted(((r.a, r.b, r.n) for r in Q.check_primary_key(df, ["a", "b"]).collect()), key=repr)
    assert pk == sorted([(1, 1, 2), (None, 2, 1), (2, None, 1)], key=repr)
    parent = spark.createDataFrame([(1,), (1,)], "a long")
    assert [(r.a, r.n) for r in Q.check_foreign_key(df, parent, "a").collect()] == [(2, 1)]
    prof = {r.bucket: r.n for r in Q.distribution_profile(df, Q.modulo_bucket(F.col("a"), 4), 4).collect()}
    assert prof == {-1: 1, 0: 0, 1: 2, 2: 1, 3: 0}
