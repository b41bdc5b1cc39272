"""Ingest queries: raw line tables to typed tables plus quarantines.

The ingest jobs parse each line once and write the typed rows and the
quarantined lines in the same pass, as two partitions of one output folder
split by line kind. The typed table and the quarantine are then read back from
what was written, so a query's answer is exactly the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linefold.plans import tables
from linefold.session import new_run_id, work_path
from linefold.sources import shop, tbl, timetable
from linefold.sources.lines import read_line_table, read_text_files
from linefold.sources.textio import output_folder

REJECT_COLUMNS = ["file_name", "line_no", "value"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_split_by_kind(classified: DataFrame, typed_columns: list[str], path: str) -> StructType:
    """Write valid and invalid lines of a classified line table in one pass.

    Valid lines keep their typed columns; invalid lines keep their raw text.
    Returns the written schema; read a part back with :func:`read_kind`.
    """
    carry = [c for c in typed_columns if c not in ("file_name", "line_no")]
    extra = [c for c in ("source",) if c in classified.columns and c not in carry]
    out = classified.where(F.col("kind").isin("valid", "invalid")).select(
        "file_name",
        "line_no",
        *extra,
        *[F.when(F.col("kind") == "valid", F.col(c)).alias(c) for c in carry],
        F.when(F.col("kind") == "invalid", F.col("value")).alias("value"),
        "kind",
    )
    # With a file open for each kind, no task has to hold and sort its lines by kind. Spark
    # goes over to sorting as soon as the greatest number of files is open, so one more is allowed.
    conf = classified.sparkSession.conf
    usual = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "3")
    try:
        out.write.mode("errorifexists").partitionBy("kind").parquet(path)
    finally:
        conf.set(OPEN_FILES, usual)
    return out.schema


def read_kind(spark: SparkSession, path: str, schema: StructType, kind: str, columns: list[str]) -> DataFrame:
    """One part of a folder written by :func:`write_split_by_kind`; empty
    when no line of that kind exists. The filter on the partition column
    reads only that part."""
    return spark.read.schema(schema).parquet(path).where(F.col("kind") == kind).select(*columns)


def ingest_timetable_lines(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed departures and the timetable quarantine; return both."""
    schema = write_split_by_kind(timetable.classify_timetable(lines), timetable.DEPARTURE_COLUMNS, path)
    return (
        read_kind(spark, path, schema, "valid", timetable.DEPARTURE_COLUMNS),
        read_kind(spark, path, schema, "invalid", REJECT_COLUMNS),
    )


def ingest_shop_lines(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed sales rows and the shop quarantine; return both."""
    schema = write_split_by_kind(shop.classify_shop(lines), shop.SALES_COLUMNS, path)
    return (
        read_kind(spark, path, schema, "valid", shop.SALES_COLUMNS),
        read_kind(spark, path, schema, "invalid", REJECT_COLUMNS),
    )


def run_text_import(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None, encoding: str = "UTF-8",
) -> DataFrame:
    """Turn a folder of text files into a line table in the new folder
    ``<prefix>-<run_id>``, which every other program can read."""
    path = output_folder(output_prefix, run_id or new_run_id())
    read_text_files(spark, input_path, encoding).write.mode("errorifexists").parquet(path)
    return read_line_table(spark, path)


# Queries over a tables folder ------------------------------------------------


def _stored_rejects(rejects: DataFrame, name: str) -> DataFrame:
    spark = rejects.sparkSession
    path = work_path(spark, name, new_run_id())
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def ingest_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Typed departures, written with their quarantine to the shared folder."""
    path = work_path(spark, "ingest_timetable", new_run_id())
    return ingest_timetable_lines(spark, tables.lines(spark, folder, tables.TIMETABLE), path)[0]


def timetable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The timetable quarantine, written as its own table."""
    return _stored_rejects(timetable.timetable_rejects(tables.lines(spark, folder, tables.TIMETABLE)), "timetable_rejects")


def ingest_shop_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows, written with their quarantine to the shared folder."""
    path = work_path(spark, "ingest_shop_exports", new_run_id())
    return ingest_shop_lines(spark, tables.lines(spark, folder, tables.SHOP), path)[0]


def shop_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The retail export quarantine, written as its own table."""
    return _stored_rejects(shop.shop_rejects(tables.lines(spark, folder, tables.SHOP)), "shop_export_rejects")


LEGACY_COLUMNS = [
    "file_name", "line_no", "row_id", "order_id", "customer_id", "customer_name", "city", "state", "profit",
]


def decode_legacy_shop_export(spark: SparkSession, folder: str, encoding: str = tables.LEGACY_ENCODING) -> DataFrame:
    """Legacy export decoded with its declared encoding and parsed like the
    current export; its quarantine holds the decoded text."""
    path = work_path(spark, "decode_legacy_shop_export", new_run_id())
    decoded = tables.legacy_lines(spark, folder, encoding)
    schema = write_split_by_kind(shop.classify_shop(decoded), LEGACY_COLUMNS, path)
    return read_kind(spark, path, schema, "valid", LEGACY_COLUMNS)


def lenient_shop_rows(spark: SparkSession, folder: str) -> DataFrame:
    return shop.lenient_sales(tables.lines(spark, folder, tables.SHOP))


def route_tbl_files(spark: SparkSession, folder: str) -> DataFrame:
    return tbl.route_tbl_files(tables.lines(spark, folder, tables.TBL))


def ingest_customer_tbl(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer table (one row per custkey), written then read back."""
    path = work_path(spark, "ingest_customer_tbl", new_run_id())
    tables.customers(spark, folder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*tbl.CUSTOMER_COLUMNS)


def ingest_order_tbl(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order table (one row per valid line), written then read back."""
    path = work_path(spark, "ingest_order_tbl", new_run_id())
    tables.order_lines(spark, folder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*tbl.ORDER_COLUMNS)


def tbl_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of customer and order lines, written as its own table."""
    path = work_path(spark, "tbl_rejects", new_run_id())
    tbl.tbl_rejects(tables.lines(spark, folder, tables.TBL)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "source", "value")


def _kind_counts(classified: DataFrame, source: str) -> DataFrame:
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "blank").cast("bigint").alias("n_blank"),
        F.count_if(kind == "header").cast("bigint").alias("n_header"),
        F.count_if(kind == "valid").cast("bigint").alias("n_valid"),
        F.count_if(kind == "invalid").cast("bigint").alias("n_invalid"),
    )


def file_summary(timetable_lines: DataFrame, shop_lines: DataFrame, tbl_lines: DataFrame) -> DataFrame:
    """Per-file counts of blank, header, valid and invalid lines.

    ``.tbl`` files have no headers and count blank lines as invalid.
    """
    routed = tbl.route_tbl_files(tbl_lines)
    cust = tbl.classify_customer_lines(routed)
    orders = tbl.classify_order_lines(routed)
    tbl_kinds = cust.select("file_name", "valid").unionByName(orders.select("file_name", "valid")).select(
        "file_name", F.when(F.col("valid"), "valid").otherwise("invalid").alias("kind")
    )
    parts = [
        _kind_counts(timetable.classify_timetable(timetable_lines).select("file_name", "kind"), "timetable"),
        _kind_counts(shop.classify_shop(shop_lines).select("file_name", "kind"), "shop"),
        _kind_counts(tbl_kinds, "tbl"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "file_name", "n_lines", "n_blank", "n_header", "n_valid", "n_invalid")


def ingest_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return file_summary(
        tables.lines(spark, folder, tables.TIMETABLE),
        tables.lines(spark, folder, tables.SHOP),
        tables.lines(spark, folder, tables.TBL),
    )


# DuckDB SQL stating each query's result over the line tables.

INGEST_TIMETABLE_SQL = tables.DEPARTURES_SQL
TIMETABLE_REJECTS_SQL = f"SELECT file_name, line_no, value FROM ({tables.TIMETABLE_KINDS_SQL}) WHERE kind = 'invalid'"
INGEST_SHOP_EXPORTS_SQL = f"SELECT * EXCLUDE (ship_date_text) FROM ({tables.SALES_SQL})"
SHOP_EXPORT_REJECTS_SQL = f"SELECT file_name, line_no, value FROM ({tables.SHOP_KINDS_SQL}) WHERE kind = 'invalid'"
ROUTE_TBL_FILES_SQL = tables.ROUTED_TBL_SQL
INGEST_CUSTOMER_TBL_SQL = tables.CUSTOMERS_SQL
INGEST_ORDER_TBL_SQL = tables.ORDER_LINES_SQL
TBL_REJECTS_SQL = f"SELECT file_name, line_no, source, value FROM ({tables.TBL_KINDS_SQL}) WHERE NOT valid"
INGEST_FILE_SUMMARY_SQL = f"""
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind = 'header') AS n_header, count(*) FILTER (WHERE kind = 'valid') AS n_valid,
       count(*) FILTER (WHERE kind = 'invalid') AS n_invalid
FROM (
  SELECT 'timetable' AS source, file_name, kind FROM ({tables.TIMETABLE_KINDS_SQL})
  UNION ALL SELECT 'shop', file_name, kind FROM ({tables.SHOP_KINDS_SQL})
  UNION ALL SELECT 'tbl', file_name, CASE WHEN valid THEN 'valid' ELSE 'invalid' END FROM ({tables.TBL_KINDS_SQL})
)
GROUP BY source, file_name
"""
