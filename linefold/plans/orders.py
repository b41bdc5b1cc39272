"""Customer and order queries over the ``.tbl`` directory line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linefold.operators import joins
from linefold.plans import tables


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_orders(tables.customers(spark, folder), tables.order_lines(spark, folder))


def customer_order_totals_full(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_order_totals(tables.customers(spark, folder), tables.order_lines(spark, folder), "full")


def running_order_total(spark: SparkSession, folder: str) -> DataFrame:
    return joins.running_order_total(tables.customers(spark, folder), tables.order_lines(spark, folder))


# DuckDB SQL stating each query's result over the line tables.

_C, _O = tables.CUSTOMERS_SQL, tables.ORDER_LINES_SQL
CUSTOMER_ORDERS_SQL = f"""
SELECT o.file_name, o.line_no, o.custkey, c.name, o.orderkey, o.totalprice, o.comment
FROM ({_O}) o JOIN ({_C}) c USING (custkey)
"""
CUSTOMER_ORDER_TOTALS_SQL = f"""
SELECT c.custkey, c.name, CAST(coalesce(t.total, 0) AS DOUBLE) AS total
FROM ({_C}) c LEFT JOIN (SELECT custkey, sum(totalprice) AS total FROM ({_O}) GROUP BY custkey) t USING (custkey)
"""
CUSTOMER_ORDER_TOTALS_FULL_SQL = f"""
SELECT coalesce(c.custkey, t.custkey) AS custkey, coalesce(c.name, '') AS name,
       CAST(coalesce(t.total, 0) AS DOUBLE) AS total
FROM ({_C}) c FULL JOIN (SELECT custkey, sum(totalprice) AS total FROM ({_O}) GROUP BY custkey) t
  ON c.custkey = t.custkey
"""
RUNNING_ORDER_TOTAL_SQL = f"""
SELECT file_name, line_no, custkey, name, orderkey, totalprice,
       CAST(sum(totalprice) OVER (PARTITION BY custkey ORDER BY orderkey
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM ({CUSTOMER_ORDERS_SQL})
"""
