"""Programs that report on retail exports and on the words of a corpus.

The ``run_*`` programs take an input (see :mod:`linefold.plans.programs`), store
typed and quarantined lines beside their result where they parse records, and write
the result as a Parquet table to the new folder ``<prefix>-<run_id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators import baskets, histories, search, spelling
from linefold.plans import tables
from linefold.plans.ingest import ingest_shop_lines
from linefold.plans.programs import ingested_sales, job_prefix, output_of, read_input, stored
from linefold.sources.lines import decode_lines, read_line_table


def run_products_bought_together(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    out = output_of(output_prefix, run_id)
    return stored(baskets.products_bought_together(ingested_sales(spark, input_path, out, input_format, encoding)), out)


def run_customer_retention(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """How many customers of each first month order again, and what they earn."""
    out = output_of(output_prefix, run_id)
    return stored(histories.customer_retention(ingested_sales(spark, input_path, out, input_format, encoding)), out)


def run_customer_history(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Each customer's name, segment and address by period."""
    out = output_of(output_prefix, run_id)
    return stored(histories.customer_history(ingested_sales(spark, input_path, out, input_format, encoding)), out)


def run_yearly_sales_report(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Sales by year, region, state and city with subtotals and the year before."""
    out = output_of(output_prefix, run_id)
    return stored(histories.yearly_sales_report(ingested_sales(spark, input_path, out, input_format, encoding)), out)


def run_deduplicated_sales(
    spark: SparkSession, current: DataFrame, legacy: DataFrame, output_prefix: str, run_id: str | None = None,
) -> DataFrame:
    """One row per order line of the current and the legacy export's lines, in a
    folder per order month. ``<out>-current`` and ``<out>-legacy`` hold the typed and
    the quarantined lines of each."""
    out = output_of(output_prefix, run_id)
    exports = [ingest_shop_lines(spark, lines, f"{out}-{name}")[0] for name, lines in (("current", current), ("legacy", legacy))]
    # Rebalancing gathers a month in few files, and splits one with very many rows.
    return stored(histories.deduplicated_sales(*exports).hint("rebalance", "order_month"), out, split_by="order_month")


def run_search_index(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """A search index of text files, in word order, so that a search reads few of its
    row groups. Ask it with :func:`linefold.operators.search.search`."""
    out = output_of(output_prefix, run_id)
    index = search.search_index(read_input(spark, input_path, input_format, encoding))
    return stored(index.orderBy("word", "file_name"), out)


def run_spelling_suggestions(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """For each word of text files, the commonest word one typing slip away."""
    out = output_of(output_prefix, run_id)
    counts = search.file_words(read_input(spark, input_path, input_format, encoding)).groupBy("word").agg(F.sum("n").alias("n"))
    return stored(spelling.spelling_suggestions(counts), out)


# Runs over a tables folder ---------------------------------------------------


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_products_bought_together(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "bought_together"))


def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_customer_retention(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "customer_retention"))


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_customer_history(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "customer_history"))


def yearly_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_yearly_sales_report(spark, tables.table_path(folder, tables.SHOP), job_prefix(spark, "yearly_sales"))


def deduplicated_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    current = read_line_table(spark, tables.table_path(folder, tables.SHOP))
    legacy = decode_lines(read_line_table(spark, tables.table_path(folder, tables.LEGACY_SHOP)), tables.LEGACY_ENCODING)
    return run_deduplicated_sales(spark, current, legacy, job_prefix(spark, "clean_sales"))


def prose_search_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_search_index(spark, tables.table_path(folder, tables.PROSE), job_prefix(spark, "search_index"))


def spelling_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_spelling_suggestions(spark, tables.table_path(folder, tables.PROSE), job_prefix(spark, "spelling"))


# DuckDB SQL stating each query's result over the line tables.

_S = tables.SALES_SQL
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({_S})),
products AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
"""
CUSTOMER_RETENTION_SQL = f"""
WITH months AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(profit) AS profit FROM ({_S}) GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS month_no, cohort_size, count(*) AS n_active,
       count(*) / cohort_size AS retention, CAST(sum(profit) AS DOUBLE) AS net_profit
FROM months JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
CUSTOMER_HISTORY_SQL = f"""
WITH days AS (
  SELECT DISTINCT ON (customer_id, order_date) customer_id, order_date, customer_name, segment, city, state, postal_code
  FROM ({_S})
  ORDER BY customer_id, order_date, row_id DESC, customer_name DESC, segment DESC, city DESC, state DESC, postal_code DESC NULLS LAST
), periods AS (
  SELECT * FROM days
  QUALIFY (customer_name, segment, city, state, coalesce(postal_code, 'none'))
          IS DISTINCT FROM lag((customer_name, segment, city, state, coalesce(postal_code, 'none'))) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, order_date AS valid_from, CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS DATE) AS valid_to,
       customer_name, segment, city, state, postal_code
FROM periods
"""
YEARLY_SALES_REPORT_SQL = f"""
WITH rows AS (SELECT *, year(order_date) AS y FROM ({_S})), totals AS (
  SELECT CASE WHEN grouping(region) = 1 THEN 'total' WHEN grouping(state) = 1 THEN 'region' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS level,
         y AS year, coalesce(region, '') AS region, coalesce(state, '') AS state, coalesce(city, '') AS city,
         count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers, sum(sales) AS s, sum(profit) AS p
  FROM rows GROUP BY GROUPING SETS ((y), (y, region), (y, region, state), (y, region, state, city))
)
SELECT t.level, t.year, t.region, t.state, t.city, t.n_orders, t.n_customers, CAST(t.s AS DOUBLE) AS sales, CAST(t.p AS DOUBLE) AS profit,
       CAST(t.p AS DOUBLE) / nullif(CAST(t.s AS DOUBLE), 0) AS margin, CAST(b.s AS DOUBLE) AS sales_before
FROM totals t LEFT JOIN totals b
  ON b.year = t.year - 1 AND (b.level, b.region, b.state, b.city) = (t.level, t.region, t.state, t.city)
"""
PROSE_WORDS_SQL = r"""
SELECT file_name, nfc_normalize(lower(unnest(regexp_extract_all(value, '[\p{L}\p{M}\p{Nd}]+')))) AS word FROM prose_lines
"""
PROSE_SEARCH_INDEX_SQL = f"""
WITH counts AS (SELECT word, file_name, count(*) AS n FROM ({PROSE_WORDS_SQL}) GROUP BY ALL)
SELECT word, file_name, n, count(*) OVER (PARTITION BY word) AS n_files,
       n * ln((SELECT count(DISTINCT file_name) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
