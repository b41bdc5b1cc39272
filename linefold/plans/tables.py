"""Typed tables of a tables folder.

A tables folder holds one ``<name>.parquet`` line table per raw source:
``timetable_lines``, ``timetable_revision_lines``, ``shop_export_lines``, ``legacy_shop_bytes``,
``tbl_dir_lines`` and ``prose_lines``. These helpers read and parse them; every
query in :mod:`linefold.plans` starts here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linefold.sources import lines as line_io
from linefold.sources import shop, tbl, timetable

TIMETABLE = "timetable_lines"
SHOP = "shop_export_lines"
LEGACY_SHOP = "legacy_shop_bytes"
TIMETABLE_REVISION = "timetable_revision_lines"
TBL = "tbl_dir_lines"
PROSE = "prose_lines"

LEGACY_ENCODING = "ISO-8859-1"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw line table."""
    return line_io.read_table(spark, folder, name)


def departures(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.departures(lines(spark, folder, TIMETABLE))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return shop.sales(lines(spark, folder, SHOP))


def legacy_lines(spark: SparkSession, folder: str, encoding: str = LEGACY_ENCODING) -> DataFrame:
    return line_io.decode_lines(lines(spark, folder, LEGACY_SHOP), encoding)


def legacy_sales(spark: SparkSession, folder: str, encoding: str = LEGACY_ENCODING) -> DataFrame:
    return shop.sales(legacy_lines(spark, folder, encoding))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return tbl.customers(lines(spark, folder, TBL))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tbl.order_lines(lines(spark, folder, TBL))


def prose(spark: SparkSession, folder: str) -> DataFrame:
    return lines(spark, folder, PROSE)


# DuckDB SQL stating the same parses over the line tables (registered as views
# under their table names); the query SQL in the plan modules builds on these.

TIMETABLE_KINDS_SQL = r"""
SELECT file_name, line_no, value, f,
  CASE
    WHEN value = '' THEN 'blank'
    WHEN split_part(value, ';', 1) = 'course' THEN 'header'
    WHEN len(f) = 9 AND f[1] <> '' AND f[4] <> ''
         AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
         AND regexp_full_match(f[7], '[0-9]+') AND regexp_full_match(f[9], '[0-9]+')
         AND contains(f[8], ':')
         AND try_cast(f[3] AS INTEGER) IS NOT NULL AND try_cast(f[5] AS INTEGER) IS NOT NULL
         AND try_cast(f[7] AS INTEGER) IS NOT NULL AND try_cast(f[9] AS INTEGER) IS NOT NULL
      THEN 'valid'
    ELSE 'invalid'
  END AS kind
FROM (SELECT *, string_split(regexp_replace(value, ';+$', ''), ';') AS f FROM timetable_lines)
"""

DEPARTURES_SQL = f"""
SELECT file_name, line_no, f[1] AS course, f[2] AS stop_code, try_cast(f[3] AS INTEGER) AS stop_sequence,
       f[4] AS station, try_cast(f[5] AS INTEGER) AS line, f[6] AS headsign,
       try_cast(f[7] AS INTEGER) AS direction_id, f[8] AS departure_time, split_part(f[8], ':', 1) AS hour,
       try_cast(f[9] AS INTEGER) AS pickup_type
FROM ({TIMETABLE_KINDS_SQL}) WHERE kind = 'valid'
"""

TOKENS_SQL = r"""
SELECT unnest(regexp_extract_all(value, '[^ \t\n\v\f\r]+')) AS word FROM prose_lines
"""

_SHOP_NUMBER = r"regexp_replace(f[{i}], '[ \t]', '', 'g')"
_DEC4 = r"'[+-]?([0-9]+(\.[0-9]{{0,4}})?|\.[0-9]{{1,4}})'"

SHOP_KINDS_SQL = r"""
SELECT file_name, line_no, value, f, unclosed,
  CASE
    WHEN value = '' THEN 'blank'
    WHEN split_part(value, ',', 1) = 'Row ID' THEN 'header'
    WHEN NOT unclosed AND len(f) = 21
         AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(f[3], '%m/%d/%Y') IS NOT NULL
         AND regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(f[4], '%m/%d/%Y') IS NOT NULL
         AND regexp_full_match(QTY, '[+-]?[0-9]+') AND try_cast(QTY AS BIGINT) IS NOT NULL
         AND regexp_full_match(SALES, DEC4) AND regexp_full_match(DISC, DEC4) AND regexp_full_match(PROFIT, DEC4)
      THEN 'valid'
    ELSE 'invalid'
  END AS kind
FROM (
  SELECT file_name, line_no, value,
         (length(value) - length(replace(value, '"', ''))) % 2 = 1 AS unclosed,
         list_transform(
           string_split(
             array_to_string(
               list_transform(string_split(value, '"'),
                              lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(1)) ELSE s END),
               '"'),
             chr(1)),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM shop_export_lines
)
""".replace("QTY", _SHOP_NUMBER.format(i=19)).replace("SALES", _SHOP_NUMBER.format(i=18)) \
   .replace("DISC", _SHOP_NUMBER.format(i=20)).replace("PROFIT", _SHOP_NUMBER.format(i=21)) \
   .replace("DEC4", _DEC4.format())

SALES_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS row_id, f[2] AS order_id,
       CAST(strptime(f[3], '%m/%d/%Y') AS DATE) AS order_date, CAST(strptime(f[4], '%m/%d/%Y') AS DATE) AS ship_date,
       f[4] AS ship_date_text, f[5] AS ship_mode, f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment,
       f[9] AS country, f[10] AS city, f[11] AS state, nullif(f[12], '') AS postal_code, f[13] AS region,
       f[14] AS product_id, f[15] AS category, f[16] AS sub_category, f[17] AS product_name,
       CAST({_SHOP_NUMBER.format(i=18)} AS DECIMAL(18,4)) AS sales,
       CAST({_SHOP_NUMBER.format(i=19)} AS BIGINT) AS quantity,
       CAST({_SHOP_NUMBER.format(i=20)} AS DECIMAL(18,4)) AS discount,
       CAST({_SHOP_NUMBER.format(i=21)} AS DECIMAL(18,4)) AS profit
FROM ({SHOP_KINDS_SQL}) WHERE kind = 'valid'
"""

ROUTED_TBL_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN regexp_extract(file_name, '[^/]*$') = 'customers.tbl' THEN 'customer'
            WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'orders')
             AND ends_with(regexp_extract(file_name, '[^/]*$'), '.tbl') THEN 'order' END AS source,
       value
FROM tbl_dir_lines
WHERE source IS NOT NULL
"""

TBL_KINDS_SQL = f"""
SELECT file_name, line_no, source, value, f,
  CASE WHEN source = 'customer' THEN
         len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[6], '[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})')
       ELSE
         len(f) = 9 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[8], '[+-]?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})')
         AND regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(f[5], '%Y-%m-%d') IS NOT NULL
  END AS valid
FROM (SELECT *, string_split(regexp_replace(value, '\\|$', ''), '|') AS f FROM ({ROUTED_TBL_SQL}))
"""

CUSTOMERS_SQL = f"""
SELECT custkey, name, address, nationkey, phone, acctbal, mktsegment, comment FROM (
  SELECT CAST(f[1] AS BIGINT) AS custkey, f[2] AS name, f[3] AS address, CAST(f[4] AS INTEGER) AS nationkey,
         f[5] AS phone, CAST(f[6] AS DECIMAL(18,2)) AS acctbal, f[7] AS mktsegment, f[8] AS comment,
         row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT) ORDER BY f[2] DESC, value DESC) AS pick
  FROM ({TBL_KINDS_SQL}) WHERE source = 'customer' AND valid
) WHERE pick = 1
"""

ORDER_LINES_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS orderkey, CAST(f[2] AS BIGINT) AS custkey, f[3] AS status,
       CAST(f[4] AS DECIMAL(18,2)) AS totalprice, CAST(f[5] AS DATE) AS orderdate, f[6] AS priority,
       f[7] AS clerk, CAST(f[8] AS INTEGER) AS shippriority, f[9] AS comment
FROM ({TBL_KINDS_SQL}) WHERE source = 'order' AND valid
"""
