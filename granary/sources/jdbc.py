"""Remote tables over JDBC with declared types, and whole remote schemas.

Credentials travel as connection properties, never inside the URL, and are
not logged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from granary.functions.dates import month_starts


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def jdbc_scan(spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict[str, str],
              predicates: list[str] | None = None) -> DataFrame:
    """Read a remote table with declared column types; one partition per predicate.

    Filters on the result are pushed to the remote database where they can be.
    """
    props = {**properties, "customSchema": _custom_schema(schema)}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def day_text_month_predicates(column: str, month_from: dt.date, month_to: dt.date) -> list[str]:
    """One remote predicate per month for a ``dd.MM.yyyy`` / ``dd/MM/yyyy`` text column.

    The month and year sit at fixed positions in both forms, so each predicate
    selects one month at the source and the months are read in parallel.
    """
    preds = []
    for m in month_starts(month_from, month_to):
        tail = f"{m.month:02d}.{m.year:04d}", f"{m.month:02d}/{m.year:04d}"
        preds.append(f"SUBSTR({column}, 4, 7) IN ('{tail[0]}', '{tail[1]}')")
    return preds


def remote_table_names(spark: SparkSession, url: str, schema: str, properties: dict[str, str]) -> list[str]:
    """Names of the tables and views of a remote schema, from the driver's JDBC metadata."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        kinds = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 2)
        kinds[0], kinds[1] = "TABLE", "VIEW"
        rs = conn.getMetaData().getTables(None, schema, "%", kinds)
        names = []
        while rs.next():
            names.append(rs.getString("TABLE_NAME"))
        return names
    finally:
        conn.close()


def import_remote_schema(spark: SparkSession, url: str, schema: str, properties: dict[str, str],
                         prefix: str = "") -> list[str]:
    """Register every table of a remote schema as a temporary view named after it."""
    names = remote_table_names(spark, url, schema, properties)
    for name in names:
        spark.read.jdbc(url, f"{schema}.{name}", properties=properties).createOrReplaceTempView(prefix + name.lower())
    return [prefix + n.lower() for n in names]
