"""End-to-end programs: raw lines in, text results out.

Each ``run_*`` function takes an input (a line table, or a folder of text files
with ``input_format='text'`` and their ``encoding``), an output prefix, a run id
and its parameters. It computes its result once, into the typed table
``<prefix>-<run_id>-table``, writes the same rows as text lines to the new folder
``<prefix>-<run_id>``, and never overwrites an existing folder. Programs that
parse records first write the typed rows and the quarantined lines in one pass to
``<prefix>-<run_id>-ingest`` (partitions ``kind=valid`` and ``kind=invalid``)
and aggregate from the typed rows, so each line is parsed once and a lost
executor never forces a re-parse of finished input.

The two-stage programs save their first stage as text and let the second
stage read only that saved folder, as a separate job would.

The functions taking ``(spark, folder)`` run a program over the tables of a
tables folder, with outputs under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.labels import double_text, line_hour_label
from linefold.operators import joins, ranking, sales, transit, words
from linefold.plans import tables
from linefold.plans.ingest import read_kind, write_split_by_kind
from linefold.plans.programs import (
    ingested_departures,
    ingested_sales,
    job_prefix,
    output_of,
    read_input,
    stored_with_text,
)
from linefold.session import new_run_id
from linefold.sources import tbl, textio

DEFAULT_STATION = "PORTE DU LEVANT"


# Word count ----------------------------------------------------------------


def run_frequent_words(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    min_count: int = 2,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Words seen at least ``min_count`` times, written as ``word<TAB>n``."""
    out = output_of(output_prefix, run_id)
    counts = words.word_count(read_input(spark, input_path, input_format, encoding), min_count=min_count)
    return stored_with_text(counts, textio.key_value_line(F.col("word"), F.col("n")), out)


# Retail programs -------------------------------------------------------------


def run_distinct_customer_names(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Distinct customer names, one per line with no trailing tab."""
    out = output_of(output_prefix, run_id)
    names = sales.distinct_values(ingested_sales(spark, input_path, out, input_format, encoding), "customer_name")
    return stored_with_text(names, textio.key_value_line(F.col("customer_name")), out)


def run_abs_profit_by_customer(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Sum of |profit| per customer id, written as ``customer_id<TAB>abs_profit``."""
    out = output_of(output_prefix, run_id)
    totals = sales.profit_by(ingested_sales(spark, input_path, out, input_format, encoding), ["customer_id"])
    return stored_with_text(totals, textio.key_value_line(F.col("customer_id"), double_text(F.col("abs_profit"))), out)


def save_customer_profits(sales_rows: DataFrame, path: str) -> str:
    """Stage one of the sort programs: |profit| per (id, name), saved as
    ``customer_id,customer_name,abs_profit<TAB>``."""
    groups = sales.profit_by(sales_rows, ["customer_id", "customer_name"])
    return textio.write_lines(
        groups, textio.profit_line(F.col("customer_id"), F.col("customer_name"), F.col("abs_profit")), path
    )


def run_customers_by_abs_profit(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Two stages: save per-customer totals, then read them back and sort
    them descending, writing ``customer_id,customer_name`` lines."""
    out = output_of(output_prefix, run_id)
    saved = save_customer_profits(ingested_sales(spark, input_path, out, input_format, encoding), f"{out}-profits")
    ordered = sales.sort_customers_by_profit(textio.read_saved_profits(spark, saved))
    line = F.concat(F.col("customer_id"), F.lit(","), F.col("customer_name"))
    textio.write_lines(ordered.orderBy("position"), line, out)
    return ordered.select("customer_id", "customer_name", "abs_profit", "position")


def run_bottom_k_customers(
    spark: SparkSession, saved_profits: str, output_prefix: str, run_id: str | None = None, k=10,
) -> DataFrame:
    """Groups holding the k smallest distinct totals of a saved per-customer
    result, listed descending (ties kept as separate rows)."""
    k = ranking.clamp_k(k)
    out = output_of(output_prefix, run_id)
    groups = textio.read_saved_profits(spark, saved_profits)
    tail = ranking.bottom_k_by_distinct_value(groups, "abs_profit", k)
    ordered = sales.sort_customers_by_profit(tail)
    line = F.concat(F.col("customer_id"), F.lit(","), F.col("customer_name"), F.lit("\t"), double_text(F.col("abs_profit")))
    textio.write_lines(ordered.orderBy("position"), line, out)
    return ordered.select("customer_id", "customer_name", "abs_profit", "position")


# Orders ----------------------------------------------------------------------


def run_customer_order_totals(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Every customer with the total of its orders (0 without), from one
    directory of customer and order files, written as ``name<TAB>total``."""
    out = output_of(output_prefix, run_id)
    routed = tbl.route_tbl_files(read_input(spark, input_path, input_format, encoding))
    ingest = f"{out}-ingest"
    cust_kind = tbl.classify_customer_lines(routed).withColumn(
        "kind", F.when(F.col("valid"), "valid").otherwise("invalid")
    )
    order_kind = tbl.classify_order_lines(routed).withColumn(
        "kind", F.when(F.col("valid"), "valid").otherwise("invalid")
    )
    cust_cols = ["file_name", "line_no"] + tbl.CUSTOMER_COLUMNS + ["line_text"]
    cust_schema = write_split_by_kind(
        cust_kind.withColumn("line_text", F.col("value")), cust_cols, f"{ingest}/customers"
    )
    order_schema = write_split_by_kind(order_kind, tbl.ORDER_COLUMNS, f"{ingest}/orders")
    valid_customers = read_kind(spark, f"{ingest}/customers", cust_schema, "valid", cust_cols).withColumnRenamed(
        "line_text", "value"
    )
    customers = tbl.pick_customer_per_key(valid_customers)
    orders = read_kind(spark, f"{ingest}/orders", order_schema, "valid", tbl.ORDER_COLUMNS)
    totals = joins.customer_order_totals(customers, orders, "left")
    return stored_with_text(totals, textio.key_value_line(F.col("name"), double_text(F.col("total"))), out)


# Timetable -------------------------------------------------------------------


def run_station_line_hour_counts(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    station: str = DEFAULT_STATION,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Departures per line and hour at one station, written as
    ``Ligne <line><TAB><hour>h, <n>``."""
    out = output_of(output_prefix, run_id)
    counts = transit.station_line_hour_counts(ingested_departures(spark, input_path, out, input_format, encoding), station)
    return stored_with_text(counts, line_hour_label(F.col("line"), F.col("hour"), F.col("n")), out)


def run_traffic_band(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Departures per station and hour with their band, written as
    ``<station> <hour><TAB><band>``."""
    out = output_of(output_prefix, run_id)
    bands = transit.traffic_band(ingested_departures(spark, input_path, out, input_format, encoding))
    line = F.concat(F.col("station"), F.lit(" "), F.col("hour"), F.lit("\t"), F.col("band"))
    return stored_with_text(bands, line, out)


def run_top_stations(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None, k: int = 10,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Two stages: save departures per station as ``station,<TAB>n``, then
    read the saved counts back and write the k busiest as ``station<TAB>n``."""
    out = output_of(output_prefix, run_id)
    counts = transit.station_counts(ingested_departures(spark, input_path, out, input_format, encoding))
    saved = textio.write_lines(counts, textio.count_line(F.col("station"), F.col("n")), f"{out}-counts")
    top = transit.top_stations_from_counts(textio.read_saved_counts(spark, saved), k)
    textio.write_lines(top.orderBy("position"), textio.key_value_line(F.col("station"), F.col("n")), out)
    return top


# Runs over a tables folder ---------------------------------------------------


def frequent_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_frequent_words(spark, tables.table_path(folder, tables.PROSE), job_prefix(spark, "frequent_words"))


def distinct_customer_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_distinct_customer_names(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "distinct_names"))


def abs_profit_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_abs_profit_by_customer(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "abs_profit"))


def customers_by_abs_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_customers_by_abs_profit(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "profit_sort"))


def bottom_k_customers_job(spark: SparkSession, folder: str, k=10) -> DataFrame:
    """Stage one from the exports, then the bottom-k over the saved folder."""
    rid = new_run_id()
    saved = save_customer_profits(
        tables.sales(spark, folder), textio.output_folder(job_prefix(spark, "profits"), rid)
    )
    return run_bottom_k_customers(spark, saved, job_prefix(spark, "bottom_k"), rid, k)


def customer_order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_customer_order_totals(spark, tables.table_path(folder, tables.TBL), job_prefix(spark, "order_totals"))


def station_line_hour_counts_job(spark: SparkSession, folder: str, station: str = DEFAULT_STATION) -> DataFrame:
    return run_station_line_hour_counts(
        spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "station_line_hour"), station=station
    )


def traffic_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_traffic_band(spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "traffic_band"))


def top_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_top_stations(spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "top_stations"))


def reload_saved_profits(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: save per-customer profit as text, read the folder back."""
    saved = save_customer_profits(
        tables.sales(spark, folder), textio.output_folder(job_prefix(spark, "saved_profits"), new_run_id())
    )
    return textio.read_saved_profits(spark, saved)
