"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.session import shared_dir

#: Products of one order that are paired in one group; larger orders are split.
BASKET_BLOCK = 256


def products_bought_together(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """product_a, product_b, n_both, n_a, n_b, lift: every pair of products that
    some order holds, the smaller first.

    n_both, n_a and n_b count the distinct orders with both products and with each;
    lift is how much more often than by chance both meet in an order.

    The products of an order are paired within its group. An order with more than
    ``block`` products is dealt into blocks, and each two blocks form a group of
    their own, so that no task has to pair all products of a huge order.
    """
    shared_dir(sales.sparkSession)
    held = sales.select("order_id", "product_id").distinct().checkpoint()
    n_orders = held.select("order_id").distinct().count()
    huge = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where(F.col("blocks") > 1)
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = held.join(huge, "order_id", "left").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    groups = dealt.groupBy("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.sort_array(F.collect_list(F.struct("product_id", "own"))).alias("items")
    ).where(F.size("items") > 1)
    # Within a block all products meet; of two blocks only products of different ones do.
    partners = """
        flatten(transform(items, (a, i) -> transform(
            filter(slice(items, i + 2, size(items)), b -> low = high or a.own <> b.own),
            b -> struct(a.product_id as product_a, b.product_id as product_b))))
    """
    pairs = groups.select(F.inline(F.expr(partners))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))
    orders_with = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("n_both").cast("double") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        pairs.join(orders_with.toDF("product_a", "n_a"), "product_a")
        .join(orders_with.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )
