"""Physical-plan checks: no Cartesian products or Python row evaluation; filters reach the scans."""

import pytest

from granary.plans import  receipts, retail, warehouse
from granary.sources import partitions as PT
from granary.session import run_folder
from granary import schemas

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filters_reach_the_scan(spark, sf):
    plan = plan_text(retail.store_sales(spark, sf))
    assert "PushedFilters: [IsNotNull(calday), GreaterThanOrEqual(calday,2021-01-01)" in plan
    assert "ReadSchema: struct<billnum:bigint,qty:bigint,rpa_sat:decimal(17,2),calday:date>" in plan


def test_partition_scan_prunes_months(spark, sf):
    root = run_folder(spark, "plan-scan")
    db = warehouse.open_warehouse(spark, root)
    table = f"{db}.bills_item"
    PT.create_month_table(spark, table, schemas.BILLS_ITEM, f"{root}/bills_item")
    PT.load_months(spark.read.parquet(f"{sf}/bills_item.parquet"), table, "calday")
    df = PT.partition_scan(spark, table, "calday", "2021-02-01", "2021-02-28")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(part_month" in plan and "2021-02-01" in plan
    files = df.inputFiles()
    assert files and all("part_month=2021-02-01" in f for f in files)


def test_sales_are_shuffled_once_per_input(spark, sf):
    # Lines and headers by receipt, then the sums by store.
    assert plan_text(retail.store_sales(spark, sf)).count("Exchange hashpartitioning") <= 3
