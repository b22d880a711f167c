"""Declared types of the retail warehouse tables and of the raw extracts."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType()}


def _type(kind: str) -> T.DataType:
    if kind.startswith("decimal("):
        p, s = kind[len("decimal("):-1].split("|")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[kind]


def _schema(ddl: str) -> T.StructType:
    """Parse ``name type, ...`` (decimal written as ``decimal(p,s)``) without a Spark session."""
    ddl = ddl.replace("decimal(17,2)", "decimal(17|2)").replace("decimal(5,2)", "decimal(5|2)")
    return T.StructType([T.StructField(n, _type(k)) for n, k in (part.split() for part in ddl.split(","))])


# Raw coupon extract: article number as text.
COUPONS_RAW = _schema("plant string, c_num string, id_promo string, material string, billnum bigint, "
                      "price_in_bill bigint, promo_type string, amount_price decimal(5,2), date date")
COUPONS = _schema("plant string, c_num string, id_promo string, material bigint, billnum bigint, "
                  "price_in_bill bigint, promo_type string, amount_price decimal(5,2), date date")
PROMOS = _schema("id_promo string, promo_name string, promo_type string, material bigint, promo_amount int")
BILLS_HEAD = _schema("billnum bigint, plant string, calday date")
BILLS_ITEM = _schema("billnum bigint, billitem bigint, material bigint, qty bigint, netval decimal(17,2), "
                     "tax decimal(17,2), rpa_sat decimal(17,2), calday date")
# Counter frames as read from the store database: the day is text.
TRAFFIC_RAW = _schema("plant string, date string, time string, frame_id string, quantity int")
TRAFFIC = _schema("plant string, date date, time string, frame_id string, quantity int")
