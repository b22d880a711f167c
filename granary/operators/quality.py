"""Data-quality checks that return findings as DataFrames.

The source system enforced NOT NULL, lengths, primary and foreign keys; Parquet
tables do not, so these checks report violations instead of rejecting loads.
Every check is one aggregation (plus an anti-join for orphans) and combines
map-side before it shuffles.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Rule:
    """A column rule: ``not_null``, ``max_length`` (characters) or ``range`` (inclusive)."""
    column: str
    rule: str
    arg: object = None

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "max_length":
            return F.length(c) > F.lit(int(self.arg))
        if self.rule == "range":
            lo, hi = self.arg
            return (c < F.lit(lo)) | (c > F.lit(hi))
        if self.rule == "integer_text":
            return c.isNotNull() & F.trim(c).try_cast("bigint").isNull()
        raise ValueError(f"unknown rule {self.rule}")


def check_columns(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule, in order: column_name, rule, violations (repeats counted).

    All rules are counted in a single pass; NULL never breaks a length or range rule.
    """
    counts = df.agg(*[F.count_if(F.coalesce(r.broken(), F.lit(False))).alias(f"_{i}") for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                              F.col(f"_{i}").cast("bigint").alias("violations"), F.lit(i).alias("_order"))
                     for i, r in enumerate(rules)])
    return counts.select(F.inline(rows)).orderBy("_order").drop("_order")


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their row count."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .filter((F.col("n") > 1) | any_null))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct non-NULL child references with no parent row, with their child row count.

    The child is reduced to one row per reference before the anti-join.
    """
    parent_key = parent_key or child_key
    refs = (child.filter(F.col(child_key).isNotNull())
            .groupBy(child_key).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return refs.join(parents, child_key, "left_anti")


def modulo_bucket(col: Column, buckets: int) -> Column:
    """Non-negative remainder of ``col`` by ``buckets``; NULL goes to bucket -1."""
    return F.coalesce(F.pmod(col, F.lit(buckets)).cast("int"), F.lit(-1))


def distribution_profile(df: DataFrame, bucket: Column, buckets: int) -> DataFrame:
    """Rows per bucket 0..buckets-1 (empty ones as 0), plus bucket -1 when it has rows."""
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(counts, "bucket", "full")
            .select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def skew_coefficient(df: DataFrame, bucket: Column, buckets: int) -> DataFrame:
    """100 x sample standard deviation / mean of rows per bucket (empty buckets 0,
    bucket -1 ignored); NULL when the mean is 0."""
    profile = distribution_profile(df, bucket, buckets).filter(F.col("bucket") >= 0)
    return profile.agg(F.when(F.avg("n") != 0, F.lit(100.0) * F.stddev_samp("n") / F.avg("n"))
                       .cast("double").alias("skccoeff"))


def findings(table_name: str, checks: dict[str, Column], df: DataFrame) -> DataFrame:
    """Count rows matching each named condition of one table, in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("check"),
                              F.col(name).cast("bigint").alias("findings")) for name in checks])
    return counts.select(F.inline(rows))


def rows_with_repeated_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose (non-NULL) key occurs more than once, as one-row DataFrame ``n``."""
    per_key = df.filter(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("bigint").alias("n"))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
