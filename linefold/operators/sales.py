"""Aggregates and sorts over typed sales rows.

Money is summed as DECIMAL and converted to DOUBLE only in the result, so sums
are exact (0.1 + 0.2 is 0.3). "Absolute profit" adds losses as gains; the net
variant keeps signs. All grouping is two-phase, so a customer holding a large
share of the lines is combined inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.operators.ranking import descending_date, descending_number, top_k, with_position


def abs_profit_sum(profit: str = "profit") -> Column:
    """Exact sum of |profit| (DECIMAL)."""
    return F.sum(F.abs(F.col(profit)))


def net_profit_sum(profit: str = "profit") -> Column:
    """Exact signed sum of profit (DECIMAL)."""
    return F.sum(F.col(profit))


def profit_by(sales: DataFrame, keys: Sequence[str], absolute: bool = True, name: str | None = None) -> DataFrame:
    """Sum of absolute (or net) profit per key, as DOUBLE."""
    name = name or ("abs_profit" if absolute else "net_profit")
    total = abs_profit_sum() if absolute else net_profit_sum()
    return sales.groupBy(*keys).agg(total.cast("double").alias(name))


def distinct_values(sales: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared as exact text."""
    return sales.select(column).distinct()


def net_profit_by_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        net_profit_sum().cast("double").alias("net_profit"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def customer_profit_totals(sales: DataFrame) -> DataFrame:
    """abs_profit, net_profit and n_lines per customer_id."""
    return sales.groupBy("customer_id").agg(
        abs_profit_sum().cast("double").alias("abs_profit"),
        net_profit_sum().cast("double").alias("net_profit"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def distinct_products_per_order(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_id").agg(F.count_distinct("product_id").alias("n_products"))


def quantity_per_order(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def order_summary(sales: DataFrame) -> DataFrame:
    """One profile per order: date, customer, lines, products, quantity, profits."""
    return sales.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        abs_profit_sum().cast("double").alias("abs_profit"),
        net_profit_sum().cast("double").alias("net_profit"),
    )


def concat_rows_by_ship_date(sales: DataFrame, sep: str = ";", field_sep: str = ",") -> DataFrame:
    """All records of a ship date, sorted by byte order and joined by ``sep``.

    A record is order_id, customer_id and product_id. The text of one date is
    one value, so its size grows with that day's sales; only the three id
    columns enter the group.
    """
    record = F.concat_ws(field_sep, "order_id", "customer_id", "product_id")
    return sales.groupBy("ship_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list(record)), sep).alias("records"),
    )


def sales_by_ship_date_desc(sales: DataFrame) -> DataFrame:
    """Every row with its place by ship date (latest first), then row id,
    file and line."""
    order = [descending_date(F.col("ship_date")), F.col("row_id"), F.col("file_name"), F.col("line_no")]
    return with_position(sales.select("row_id", "order_id", "ship_date", "file_name", "line_no"), order).select(
        "row_id", "order_id", "ship_date", "position"
    )


def customer_name_profits(sales: DataFrame) -> DataFrame:
    """Exact |profit| per (customer_id, customer_name), kept as DECIMAL."""
    return sales.groupBy("customer_id", "customer_name").agg(abs_profit_sum().alias("abs_profit_exact"))


def top_k_customers_by_abs_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k (customer_id, customer_name) groups with the largest |profit|."""
    groups = customer_name_profits(sales)
    ranked = top_k(groups, [F.desc("abs_profit_exact"), F.asc("customer_id"), F.asc("customer_name")], k)
    return ranked.select(
        "customer_id", "customer_name", F.col("abs_profit_exact").cast("double").alias("abs_profit"), "position"
    )


def sort_customers_by_profit(groups: DataFrame) -> DataFrame:
    """Full descending sort of per-customer totals with positions."""
    order = [descending_number(F.col("abs_profit")), F.col("customer_id"), F.col("customer_name")]
    return with_position(groups.select("customer_id", "customer_name", "abs_profit"), order)


def combined_profit_by_customer(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Absolute and net profit per customer over two sales sources."""
    rows = current.select("customer_id", "profit", F.lit(0).alias("_legacy")).unionByName(
        legacy.select("customer_id", "profit", F.lit(1).alias("_legacy"))
    )
    return rows.groupBy("customer_id").agg(
        abs_profit_sum().cast("double").alias("abs_profit"),
        net_profit_sum().cast("double").alias("net_profit"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_legacy").cast("bigint").alias("n_legacy"),
    )


def late_rows_by_delivery_month(sales: DataFrame) -> DataFrame:
    """Per delivery folder month (the ``yyyy-mm`` folder of the file), how many
    valid lines it holds and how many belong to an earlier order month, with
    the largest delay in months."""
    folder_month = F.regexp_extract(F.col("file_name"), r"([0-9]{4}-[0-9]{2})/[^/]*$", 1)
    delivered = F.try_to_date(F.concat(folder_month, F.lit("-01")))
    ordered = F.trunc(F.col("order_date"), "month")
    delay = F.months_between(delivered, ordered).cast("int")
    rows = sales.where(folder_month != "").select(folder_month.alias("delivery_month"), delay.alias("_delay"))
    return rows.groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_delay") > 0).cast("bigint").alias("n_late"),
        F.greatest(F.max("_delay"), F.lit(0)).alias("max_delay_months"),
    )
