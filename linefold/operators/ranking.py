"""Sorting, positions and top-k / bottom-k without a single-task bottleneck.

* :func:`top_k` keeps the first k rows of an order. Spark plans it as a
  per-partition top-k followed by a merge of k rows per partition.
* :func:`with_position` numbers every row of a total order 1..N. A global
  ``row_number()`` would move all rows into one task, so the rows are sorted
  over all partitions, numbered within each and shifted by the sizes of the
  partitions before it.
* :func:`bottom_k_by_distinct_value` keeps every row whose value is among the
  k smallest distinct values, ties included.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefold.session import shared_dir


def _orders(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, position_col: str = "position") -> DataFrame:
    """First ``k`` rows of the order with their position 1..k.

    The window that numbers them sees at most ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    orders = _orders(order_by)
    head = df.orderBy(*orders).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*orders)).cast("bigint"))


def clamp_k(k) -> int:
    """Validate a k parameter: a non-integer is an error, k <= 0 means 1
    (with a warning)."""
    if isinstance(k, bool) or not isinstance(k, int):
        if isinstance(k, str) and k.strip().lstrip("+-").isdigit():
            k = int(k)
        else:
            raise TypeError(f"k must be an integer, got {k!r}")
    if k < 1:
        warnings.warn(f"k={k} is not positive; using k=1", stacklevel=2)
    return max(1, k)


def bottom_k_by_distinct_value(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose ``value_col`` is among the ``k`` smallest distinct values.

    The distinct values are cut to k by a per-partition top-k, so at most k
    values are broadcast to filter the rows.
    """
    k = clamp_k(k)
    smallest = df.select(value_col).where(F.col(value_col).isNotNull()).distinct().orderBy(value_col).limit(k)
    return df.join(F.broadcast(smallest), on=value_col, how="left_semi")


def sorted_parts(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """The rows in order over all partitions, kept in the shared folder.

    Adds ``_part``, the partition's place in the order, and ``_row``, the row's
    place in the partition (from 0).
    """
    shared_dir(df.sparkSession)
    # The id holds the partition in its upper bits and the row in the lower 33.
    row_id = F.monotonically_increasing_id()
    ordered = df.orderBy(*_orders(order_by)).withColumn("_id", row_id).checkpoint()
    return ordered.select(
        *df.columns, F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_row")
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """Add ``position`` = 1-based place of each row in a total order.

    The result is ordered by position across its partitions.
    """
    parts = sorted_parts(df, order_by)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough to broadcast, however large the table is.
    offsets = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = (F.col("_offset") + F.col("_row") + 1).cast("bigint")
    return parts.join(F.broadcast(offsets), "_part").select(*df.columns, position.alias(position_col))


def descending_date(date_col: Column) -> Column:
    """Ascending-comparable key for a date sorted latest first."""
    return -F.unix_date(date_col)


def descending_number(num_col: Column) -> Column:
    """Ascending-comparable key for a number sorted largest first."""
    return -num_col
