"""Delimited extracts: strict typed reads, reads with a reject limit, and writes.

The extract format: UTF-8, a header line, fields by position, ',' between
fields, '"' as quote and as escape (a doubled quote inside a quoted field).
An empty unquoted field is NULL while a quoted empty field is the empty
string; a sentinel ``nullValue`` that never occurs in data keeps the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.session import run_folder

# Never present in extracts; only unquoted empty fields become NULL.
NULL_SENTINEL = "\u0000"
CORRUPT = "_corrupt_record"

READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": NULL_SENTINEL, "dateFormat": "yyyy-MM-dd", "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


class RejectLimitReached(RuntimeError):
    """Too many malformed lines in one load."""


def _options(header: bool, mode: str) -> dict[str, str]:
    return {**READ_OPTIONS, "header": str(header).lower(), "mode": mode}


def _stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Spark parses only the columns that a query needs. Storing every column
    checks every field, whatever is asked of the result later.
    """
    path = run_folder(rows.sparkSession, "extract")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read an extract by position into ``schema``; any malformed line fails this call."""
    return _stored(spark.read.schema(schema).options(**_options(header, "FAILFAST")).csv(path))


def csv_scan_reject_limit(spark: SparkSession, path: str, schema: T.StructType, limit: int = 10,
                          header: bool = True) -> DataFrame:
    """Well-formed lines of an extract; fails when the malformed lines of the load reach ``limit``.

    A line is malformed if its number of fields is wrong or a value is not of
    its type. They are counted in the pass that stores the others.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt).options(**_options(header, "PERMISSIVE"))
           .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    seen = Observation("malformed lines")
    raw = raw.observe(seen, F.count_if(F.col(CORRUPT).isNotNull()).alias("bad"))
    good = _stored(raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT))
    bad = seen.get["bad"]
    if bad >= limit:
        raise RejectLimitReached(f"{bad} malformed lines in {path}; the limit is {limit}")
    return good


def write_csv(df: DataFrame, path: str) -> None:
    """Write an extract in the format above (NULL as an empty field, '' quoted)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
