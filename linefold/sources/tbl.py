"""Directories of ``|``-separated, headerless customer and order files.

Lines are routed by the file's own name: ``customers.tbl`` holds customers and
``orders*.tbl`` holds orders; every other file (notes, backups) is ignored
whatever it contains. One trailing ``|`` is removed before splitting.

Customers: custkey | name | address | nationkey | phone | acctbal | mktsegment
| comment. When a custkey appears on several valid lines, the line with the
greatest name (byte order) wins, then the greatest whole line.

Orders: orderkey | custkey | status | totalprice | orderdate | priority | clerk
| shippriority | comment. Every valid line is a row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.text import computed_once, field, file_own_name, split_fields, strip_one_trailing
from linefold.functions.values import parse_decimal, parse_integer, parse_iso_date

SEPARATOR = "|"
CUSTOMER_FILE = "customers.tbl"
ORDER_PREFIX, ORDER_SUFFIX = "orders", ".tbl"
CUSTOMER_FIELDS = 8
ORDER_FIELDS = 9

CUSTOMER_COLUMNS = [
    "custkey", "name", "address", "nationkey", "phone", "acctbal", "mktsegment", "comment",
]
ORDER_COLUMNS = [
    "file_name", "line_no", "orderkey", "custkey", "status", "totalprice", "orderdate",
    "priority", "clerk", "shippriority", "comment",
]


def route_tbl_files(lines: DataFrame) -> DataFrame:
    """Lines of customer and order files with their ``source``; lines of
    every other file are dropped. Names compare case-sensitively."""
    own = file_own_name(F.col("file_name"))
    source = F.when(own == CUSTOMER_FILE, "customer").when(
        own.startswith(ORDER_PREFIX) & own.endswith(ORDER_SUFFIX), "order"
    )
    return lines.select("file_name", "line_no", source.alias("source"), "value").where(
        F.col("source").isNotNull()
    )


def _fields(routed: DataFrame) -> DataFrame:
    return computed_once(
        routed,
        ["file_name", "line_no", "source", "value"],
        {"_f": split_fields(strip_one_trailing(F.col("value"), SEPARATOR), SEPARATOR)},
    )


def classify_customer_lines(routed: DataFrame) -> DataFrame:
    """Customer lines with ``valid`` and typed columns."""
    df = _fields(routed.where(F.col("source") == "customer"))
    f = F.col("_f")
    custkey = parse_integer(field(f, 0), "bigint")
    nationkey = parse_integer(field(f, 3), "int")
    acctbal = parse_decimal(field(f, 5), 18, 2, max_fraction_digits=2)
    typed = computed_once(
        df,
        ["file_name", "line_no", "source", "value"],
        {
            "_n": F.size(f),
            "custkey": custkey,
            "name": field(f, 1),
            "address": field(f, 2),
            "nationkey": nationkey,
            "phone": field(f, 4),
            "acctbal": acctbal,
            "mktsegment": field(f, 6),
            "comment": field(f, 7),
        },
    )
    valid = (
        (F.col("_n") == CUSTOMER_FIELDS)
        & F.col("custkey").isNotNull()
        & F.col("nationkey").isNotNull()
        & F.col("acctbal").isNotNull()
    )
    return typed.select(
        "file_name", "line_no", "source", "value", F.coalesce(valid, F.lit(False)).alias("valid"), *CUSTOMER_COLUMNS
    )


def classify_order_lines(routed: DataFrame) -> DataFrame:
    """Order lines with ``valid`` and typed columns."""
    df = _fields(routed.where(F.col("source") == "order"))
    f = F.col("_f")
    orderkey = parse_integer(field(f, 0), "bigint")
    custkey = parse_integer(field(f, 1), "bigint")
    totalprice = parse_decimal(field(f, 3), 18, 2, max_fraction_digits=2)
    orderdate = parse_iso_date(field(f, 4))
    shippriority = parse_integer(field(f, 7), "int")
    typed = computed_once(
        df,
        ["file_name", "line_no", "source", "value"],
        {
            "_n": F.size(f),
            "orderkey": orderkey,
            "custkey": custkey,
            "status": field(f, 2),
            "totalprice": totalprice,
            "orderdate": orderdate,
            "priority": field(f, 5),
            "clerk": field(f, 6),
            "shippriority": shippriority,
            "comment": field(f, 8),
        },
    )
    valid = (
        (F.col("_n") == ORDER_FIELDS)
        & F.col("orderkey").isNotNull()
        & F.col("custkey").isNotNull()
        & F.col("totalprice").isNotNull()
        & F.col("orderdate").isNotNull()
        & F.col("shippriority").isNotNull()
    )
    return typed.select(
        "file_name", "line_no", "source", "value", F.coalesce(valid, F.lit(False)).alias("valid"), *ORDER_COLUMNS[2:]
    )


def pick_customer_per_key(valid_customer_lines: DataFrame) -> DataFrame:
    """One row per custkey: the line with the greatest (name, whole line).

    ``max`` over a struct is a partial aggregate, so repeated keys collapse
    before the shuffle and a key seen on many lines never gathers them in one
    task.
    """
    best = F.max(
        F.struct(
            F.col("name"), F.col("value"), *[F.col(c) for c in CUSTOMER_COLUMNS if c not in ("custkey", "name")]
        )
    ).alias("_best")
    return (
        valid_customer_lines.groupBy("custkey")
        .agg(best)
        .select("custkey", *[F.col(f"_best.{c}").alias(c) for c in CUSTOMER_COLUMNS if c != "custkey"])
    )


def customers(lines: DataFrame) -> DataFrame:
    """Typed customer table, one row per custkey."""
    valid = classify_customer_lines(route_tbl_files(lines)).where("valid")
    return pick_customer_per_key(valid)


def order_lines(lines: DataFrame) -> DataFrame:
    """Typed order table, one row per valid order line."""
    return classify_order_lines(route_tbl_files(lines)).where("valid").select(*ORDER_COLUMNS)


def tbl_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: routed customer and order lines that fail validation,
    blank lines included."""
    routed = route_tbl_files(lines)
    cols = ["file_name", "line_no", "source", "value"]
    bad_customers = classify_customer_lines(routed).where(~F.col("valid")).select(*cols)
    bad_orders = classify_order_lines(routed).where(~F.col("valid")).select(*cols)
    return bad_customers.unionByName(bad_orders)
