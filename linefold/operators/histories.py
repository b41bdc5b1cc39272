"""Sales over time: clean history, customers' details, retention, yearly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "product_id", "quantity", "sales", "discount", "profit",
]
CUSTOMER_DETAILS = ["customer_name", "segment", "city", "state", "postal_code"]
PLACE = ["region", "state", "city"]


def deduplicated_sales(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every order line (row_id) of two exports once, from its latest delivery.

    A current row counts before a legacy one, then the greatest file name and line
    number. Adds order_month, from the order date, and n_deliveries, the number of
    rows that the line had.
    """
    rows = current.withColumn("is_current", F.lit(True)).unionByName(legacy.withColumn("is_current", F.lit(False)))
    delivery = F.struct("is_current", "file_name", "line_no", *HISTORY_COLUMNS)
    latest = rows.groupBy("row_id").agg(F.max(delivery).alias("row"), F.count(F.lit(1)).alias("n_deliveries"))
    month = F.trunc("row.order_date", "month").alias("order_month")
    kept = latest.select("row_id", month, *(F.col(f"row.{name}") for name in HISTORY_COLUMNS), "n_deliveries")
    first = ["row_id", "order_month", "order_id", "order_date", "customer_id", "customer_name", "product_id"]
    return kept.select(*first, "quantity", "sales", "discount", "profit", "n_deliveries")


def customer_history(sales: DataFrame) -> DataFrame:
    """The periods in which a customer's details stayed the same: customer_id,
    valid_from, valid_to (NULL for the last period) and the details.

    The details of a day are those of its greatest row_id (then the greatest
    details, NULL lowest). Only days enter the windows, so a customer with very many
    order lines has no more rows there than the calendar has days.
    """
    details = F.struct(*CUSTOMER_DETAILS)
    days = sales.groupBy("customer_id", "order_date").agg(F.max(F.struct("row_id", details.alias("details"))).alias("last"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    changed = F.lag("last").over(by_date).isNull() | ~F.lag("last.details").over(by_date).eqNullSafe(F.col("last.details"))
    periods = days.withColumn("changed", changed).where("changed")
    return periods.select(
        "customer_id",
        F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(by_date), 1).alias("valid_to"),
        *(F.col(f"last.details.{name}") for name in CUSTOMER_DETAILS),
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order, in that and each later month:
    cohort_month, month_no, cohort_size, n_active, retention, net_profit.

    month_no counts calendar months from 0; months without an active customer of the
    cohort have no row. Profit is summed exactly before it becomes a double.
    """
    months = sales.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("profit").alias("profit"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    month_no = F.months_between("month", "cohort_month").cast("int").alias("month_no")
    active = (
        months.select("month", "profit", first)
        .groupBy("cohort_month", month_no)
        .agg(F.count(F.lit(1)).alias("n_active"), F.sum("profit").cast("double").alias("net_profit"))
    )
    # Every customer is active in its first month, the one with number 0.
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("month_no"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"), "net_profit"
    )


def yearly_sales_report(sales: DataFrame) -> DataFrame:
    """Sales by year for every city, state and region and in total, beside the year
    before: level, year, region, state, city, n_orders, n_customers, sales, profit,
    margin, sales_before.

    Place columns that a level doesn't use are ''. margin is NULL without sales, and
    sales_before where the place had no row in the preceding year.

    Distinct orders and customers aren't additive over places. So each id's cities of
    a year are put in order, and its first one in all, in a region and in a state are
    marked: the marks add up to the distinct numbers at each level, and only one row
    per city and year has to be rolled up.
    """
    rows = sales.withColumn("year", F.year("order_date"))
    levels = {"total": [], "region": PLACE[:1], "state": PLACE[:2], "city": PLACE}
    by_kind = F.create_map(F.lit("n_orders"), "order_id", F.lit("n_customers"), "customer_id")
    ids = rows.select("year", *PLACE, F.explode(by_kind).alias("kind", "id")).distinct()
    in_order = Window.partitionBy("year", "kind", "id").orderBy(*PLACE)
    places = {level: F.struct(F.lit(0), *keys) for level, keys in levels.items()}
    marks = {level: F.coalesce(F.lag(place).over(in_order) != place, F.lit(True)) for level, place in places.items()}
    counted = ids.select("year", *PLACE, "kind", *(mark.alias(f"first_{level}") for level, mark in marks.items())).groupBy("year", *PLACE).agg(
        *(F.count_if((F.col("kind") == kind) & F.col(f"first_{level}")).alias(f"{kind}_{level}") for kind in ("n_orders", "n_customers") for level in levels)
    )
    money = rows.groupBy("year", *PLACE).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    at_levels = F.array(*(
        F.struct(
            F.lit(level).alias("level"),
            *((F.col(name) if name in keys else F.lit("")).alias(f"_{name}") for name in PLACE),
            F.col(f"n_orders_{level}").alias("n_orders"), F.col(f"n_customers_{level}").alias("n_customers"),
        )
        for level, keys in levels.items()
    ))
    key = ["level", *(f"_{name}" for name in PLACE)]
    totals = (
        money.join(counted, ["year", *PLACE])
        .select("year", "sales", "profit", F.inline(at_levels))
        .groupBy("year", *key)
        .agg(*(F.sum(name).alias(name) for name in ("n_orders", "n_customers", "sales", "profit")))
    )
    by_year = Window.partitionBy(*key).orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("sales").over(by_year))
    return totals.select(
        "level", "year", *(F.col(f"_{name}").alias(name) for name in PLACE), "n_orders", "n_customers",
        F.col("sales").cast("double"), F.col("profit").cast("double"),
        F.when(F.col("sales") != 0, F.col("profit").cast("double") / F.col("sales").cast("double")).alias("margin"),
        before.cast("double").alias("sales_before"),
    )
