"""Hash keys and change fingerprints for the Data Vault.

``norm(v)`` turns a value into text (integers in decimal, timestamps as UTC
``yyyy-MM-dd HH:mm:ss[.fraction]+00``, points as ``(x,y)``), removes outer
spaces and maps NULL to ''. A key is the MD5 of the upper-cased text, written
as 32 upper-case hex digits. Keys of several parts join the normalised parts
with ';' (not escaped, so ``('a;b','c')`` and ``('a','b;c')`` collide, as the
source system's keys do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = ";"
# Text of a UTC timestamp ends with the zone offset of the source database.
UTC_SUFFIX = "+00"


def _ts_utc_text(col: Column) -> Column:
    # Epoch microseconds are zone-free; adding them to the NTZ epoch gives the
    # UTC wall-clock time whatever the session zone is.
    return F.concat(
        F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .cast("string"),
        F.lit(UTC_SUFFIX),
    )


def _double_text(col: Column) -> Column:
    # Shortest decimal form: Spark prints 1.0 where the source prints 1.
    return F.regexp_replace(col.cast("string"), r"\.0$", "")


def text_of(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value of type ``dtype`` (NULL stays NULL)."""
    if isinstance(dtype, T.TimestampType):
        return _ts_utc_text(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _double_text(col)
    if isinstance(dtype, T.StructType):
        parts = [text_of(col.getField(f.name), f.dataType) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")))
    return col.cast("string")


def norm(col: Column, dtype: T.DataType = T.StringType()) -> Column:
    """``trim(coalesce(text, ''))``: the normalised text of one key part."""
    return F.trim(F.coalesce(text_of(col, dtype), F.lit("")))


def md5_key(text: Column) -> Column:
    """32 upper-case hex digits of the MD5 of the upper-cased text."""
    return F.upper(F.md5(F.upper(text)))


def hash_parts(parts: list[tuple[Column, T.DataType]]) -> Column:
    """Key over ordered parts: ``md5_key(norm(p1) || ';' || ... || norm(pn))``."""
    return md5_key(F.concat_ws(SEPARATOR, *[norm(c, t) for c, t in parts]))


def hash_columns(df: DataFrame, names: list[str]) -> Column:
    """``hash_parts`` over named columns of ``df``, typed from its schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_parts([(F.col(n), types[n]) for n in names])


def with_hub_key(df: DataFrame, business_key: str, key_name: str) -> DataFrame:
    """Add a hub hash key of one business-key column."""
    return df.withColumn(key_name, hash_columns(df, [business_key]))


def with_link_key(df: DataFrame, business_keys: list[str], key_name: str) -> DataFrame:
    """Add a link hash key over ordered business keys (not their hub hashes)."""
    return df.withColumn(key_name, hash_columns(df, business_keys))


def with_hash_diff(df: DataFrame, attributes: list[str], name: str) -> DataFrame:
    """Add a fingerprint of descriptive attributes, in the given order."""
    return df.withColumn(name, hash_columns(df, attributes))
