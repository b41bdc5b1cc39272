"""Customer and order joins.

Order totals are aggregated per custkey before joining, so the join sees one
row per key on each side whatever the order volume of a customer. The
line-level join relies on adaptive execution to split a skewed key's partition
(one customer can hold a large share of the orders) and lets the planner
broadcast the customer side only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.operators.ranking import sorted_parts
from linefold.session import shared_dir


def order_totals_per_key(orders: DataFrame) -> DataFrame:
    """Exact sum of totalprice per custkey (one row per key)."""
    return orders.groupBy("custkey").agg(F.sum("totalprice").alias("_total"))


def customer_order_totals(customers: DataFrame, orders: DataFrame, how: str = "left") -> DataFrame:
    """custkey, name, total (DOUBLE).

    ``how='left'``: every customer, 0 without orders; orders of unknown
    customers are left out. ``how='full'``: also every order key without a
    customer, with an empty name.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    joined = customers.select("custkey", "name").join(order_totals_per_key(orders), "custkey", how)
    name = F.col("name") if how == "left" else F.coalesce(F.col("name"), F.lit(""))
    return joined.select(
        "custkey",
        name.alias("name"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("double").alias("total"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line whose custkey is a customer, with its name."""
    return orders.join(customers.select("custkey", "name"), "custkey", "inner").select(
        "file_name", "line_no", "custkey", "name", "orderkey", "totalprice", "comment"
    )


def running_order_total(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative order total per customer in order-key order, per order line.

    Lines sharing an order key share its running total. A window over a whole
    customer would put a dominant customer into one task, so the totals per
    order key are sorted over all partitions, summed within each and shifted by
    the customer's totals in earlier partitions. The joined lines are stored
    first, since both the totals and the result need them.
    """
    shared_dir(orders.sparkSession)
    lines = customer_orders(customers, orders).checkpoint()
    per_key = lines.groupBy("custkey", "orderkey").agg(F.sum("totalprice").alias("_key_total"))
    parts = sorted_parts(per_key, ["custkey", "orderkey"])
    within = Window.partitionBy("custkey", "_part").orderBy("orderkey").rowsBetween(Window.unboundedPreceding, 0)
    local = parts.withColumn("_local", F.sum("_key_total").over(within))
    part_totals = parts.groupBy("custkey", "_part").agg(F.sum("_key_total").alias("_part_total"))
    before = Window.partitionBy("custkey").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "custkey", "_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")
    )
    running = local.join(offsets, ["custkey", "_part"]).select(
        "custkey", "orderkey", (F.col("_local") + F.col("_offset")).cast("decimal(38,2)").alias("running_total")
    )
    return lines.join(running, ["custkey", "orderkey"]).select(
        "file_name", "line_no", "custkey", "name", "orderkey", "totalprice", "running_total"
    )
