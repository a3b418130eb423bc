"""Gold table of the store: what the staged orders add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.jobs.common import scratch_warehouse
from rookery.operators.payloads import normalize_handle
from rookery.sinks.warehouse import Warehouse
from rookery.sources.tables import read_table


def store_sales_gold(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly orders, sales, profit and customers per region and segment, replacing the gold table ``store_sales``.

    Repeated rows of an order count once.  Orders loaded late count in the month
    of their date, those without a date in a month of their own, NULL.
    """
    wh = warehouse or scratch_warehouse(spark, "store")
    orders = read_table(spark, data_dir, "staged_orders").dropDuplicates(["order_id"])
    groups = orders.groupBy(F.trunc("order_date", "month").alias("month"), "region", "segment")
    sums = groups.agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("sales").alias("sales"),
                      F.sum("profit").alias("profit"), F.count_distinct(normalize_handle(F.col("customer_name"))).alias("customers"))
    margin = F.when(F.col("sales") != 0, F.col("profit") / F.col("sales")).alias("margin")
    wh.publish(sums.select("month", "region", "segment", "orders", "units", "sales", "profit", margin, "customers"), "gold", "store_sales")
    return wh.read("gold", "store_sales")


STORE_SALES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM staged_orders)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, segment, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(sales) AS sales, sum(profit) AS profit, CASE WHEN sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin,
       count(DISTINCT lower(trim(customer_name))) AS customers
FROM o GROUP BY ALL
"""
