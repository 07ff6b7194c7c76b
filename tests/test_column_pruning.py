"""Reports read only the columns they use."""

import re

import pytest

from starload import jobs


def scanned(df, table):
    """The column sets that the plan's scans of a table read."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(rf"FileScan parquet \[([^\]]*)\][^\n]*/{table}\.parquet", plan)
    return [{re.sub(r"#\d+L?$", "", c) for c in scan.split(",")} for scan in scans]


@pytest.mark.parametrize(
    "job,table,unused",
    [
        ("cancelled_order_rate", "order1", {"customer_id", "order_special_instructions", "order_shipping_cost"}),
        ("top_products_by_revenue", "order_line_item", {"order_line_comments", "order_line_item_total_price"}),
        ("top_products_by_revenue", "store_sales", {"store_sales_cc_number", "store_sales_total_price"}),
    ],
)
def test_unused_columns_are_not_read(spark, small, job, table, unused):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    scans = scanned(getattr(jobs, job)(spark, small), table)
    assert scans
    assert not set.union(*scans) & unused
