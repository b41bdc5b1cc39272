"""Sales queries over the retail export line tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions import labels
from linefold.operators import sales as ops
from linefold.operators import sketches
from linefold.plans import tables
from linefold.sources import shop


def net_profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return ops.net_profit_by_customer(tables.sales(spark, folder))


def abs_profit_by_date_state(spark: SparkSession, folder: str) -> DataFrame:
    return ops.profit_by(tables.sales(spark, folder), ["order_date", "state"])


def abs_profit_by_date_category(spark: SparkSession, folder: str) -> DataFrame:
    return ops.profit_by(tables.sales(spark, folder), ["order_date", "category"])


def distinct_products_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_products_per_order(tables.sales(spark, folder))


def quantity_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quantity_per_order(tables.sales(spark, folder))


def concat_rows_by_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    return ops.concat_rows_by_ship_date(tables.sales(spark, folder))


def sales_by_ship_date_desc(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_ship_date_desc(tables.sales(spark, folder))


def ship_date_text_key_table(lines: DataFrame) -> DataFrame:
    """Distinct ship-date texts of valid rows with the legacy text key."""
    valid = shop.classify_shop(lines).where(F.col("kind") == "valid")
    return (
        valid.select("ship_date_text", "ship_date")
        .distinct()
        .select("ship_date_text", labels.ship_date_text_key(F.col("ship_date_text")).alias("date_key"), "ship_date")
    )


def ship_date_text_key(spark: SparkSession, folder: str) -> DataFrame:
    return ship_date_text_key_table(tables.lines(spark, folder, tables.SHOP))


def top_k_customers_by_abs_profit(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ops.top_k_customers_by_abs_profit(tables.sales(spark, folder), k)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_summary(tables.sales(spark, folder))


def combined_abs_profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return ops.combined_profit_by_customer(tables.sales(spark, folder), tables.legacy_sales(spark, folder))


def late_rows_by_delivery_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines per delivery month folder and how many arrived late."""
    return ops.late_rows_by_delivery_month(tables.sales(spark, folder))


def approx_distinct_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_by(tables.sales(spark, folder), ["state"], "customer_id", "n_customers_est", 0.01)


def approx_profit_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_quantiles_by(
        tables.sales(spark, folder), "category", "profit", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


# DuckDB SQL stating each query's result over the line tables.

_S = tables.SALES_SQL
NET_PROFIT_BY_CUSTOMER_SQL = (
    f"SELECT customer_id, CAST(sum(profit) AS DOUBLE) AS net_profit, count(*) AS n_lines FROM ({_S}) GROUP BY customer_id"
)
ABS_PROFIT_BY_CUSTOMER_SQL = (
    f"SELECT customer_id, CAST(sum(abs(profit)) AS DOUBLE) AS abs_profit FROM ({_S}) GROUP BY customer_id"
)
ABS_PROFIT_BY_DATE_STATE_SQL = (
    f"SELECT order_date, state, CAST(sum(abs(profit)) AS DOUBLE) AS abs_profit FROM ({_S}) GROUP BY order_date, state"
)
ABS_PROFIT_BY_DATE_CATEGORY_SQL = (
    f"SELECT order_date, category, CAST(sum(abs(profit)) AS DOUBLE) AS abs_profit FROM ({_S}) "
    "GROUP BY order_date, category"
)
DISTINCT_PRODUCTS_PER_ORDER_SQL = (
    f"SELECT order_id, count(DISTINCT product_id) AS n_products FROM ({_S}) GROUP BY order_id"
)
QUANTITY_PER_ORDER_SQL = f"SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({_S}) GROUP BY order_id"
DISTINCT_CUSTOMER_NAMES_SQL = f"SELECT DISTINCT customer_name FROM ({_S})"
ORDER_SUMMARY_SQL = f"""
SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id, count(*) AS n_lines,
       count(DISTINCT product_id) AS n_products, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(abs(profit)) AS DOUBLE) AS abs_profit, CAST(sum(profit) AS DOUBLE) AS net_profit
FROM ({_S}) GROUP BY order_id
"""
CONCAT_ROWS_BY_SHIP_DATE_SQL = f"""
SELECT ship_date, count(*) AS n,
       string_agg(order_id || ',' || customer_id || ',' || product_id, ';'
                  ORDER BY order_id || ',' || customer_id || ',' || product_id) AS records
FROM ({_S}) GROUP BY ship_date
"""
SALES_BY_SHIP_DATE_DESC_SQL = f"""
SELECT row_id, order_id, ship_date,
       row_number() OVER (ORDER BY ship_date DESC, row_id, file_name, line_no) AS position
FROM ({_S})
"""
SHIP_DATE_TEXT_KEY_SQL = f"""
SELECT DISTINCT ship_date_text,
       split_part(ship_date_text, '/', 3) || '/' || split_part(ship_date_text, '/', 1) || '/'
         || split_part(ship_date_text, '/', 2) AS date_key,
       ship_date
FROM ({_S})
"""
CUSTOMER_PROFITS_SQL = f"""
SELECT customer_id, customer_name, CAST(sum(abs(profit)) AS DOUBLE) AS abs_profit, sum(abs(profit)) AS exact
FROM ({_S}) GROUP BY customer_id, customer_name
"""
CUSTOMERS_BY_ABS_PROFIT_SQL = f"""
SELECT customer_id, customer_name, abs_profit,
       row_number() OVER (ORDER BY abs_profit DESC, customer_id, customer_name) AS position
FROM ({CUSTOMER_PROFITS_SQL})
"""
TOP_K_CUSTOMERS_BY_ABS_PROFIT_SQL = f"""
SELECT customer_id, customer_name, abs_profit,
       row_number() OVER (ORDER BY exact DESC, customer_id, customer_name) AS position
FROM ({CUSTOMER_PROFITS_SQL}) QUALIFY position <= 10
"""
BOTTOM_K_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, abs_profit,
       row_number() OVER (ORDER BY abs_profit DESC, customer_id, customer_name) AS position
FROM ({CUSTOMER_PROFITS_SQL})
WHERE abs_profit IN (SELECT DISTINCT abs_profit FROM ({CUSTOMER_PROFITS_SQL}) ORDER BY abs_profit LIMIT 10)
"""
RELOAD_SAVED_PROFITS_SQL = f"SELECT customer_id, customer_name, abs_profit FROM ({CUSTOMER_PROFITS_SQL})"
LATE_ROWS_BY_DELIVERY_MONTH_SQL = f"""
SELECT delivery_month, count(*) AS n_lines, count(*) FILTER (WHERE delay > 0) AS n_late,
       greatest(max(delay), 0) AS max_delay_months
FROM (
  SELECT regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) AS delivery_month,
         date_diff('month', date_trunc('month', order_date),
                   CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) || '-01' AS DATE)) AS delay
  FROM ({_S})
  WHERE regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) <> ''
)
GROUP BY delivery_month
"""
