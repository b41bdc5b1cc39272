"""Each query against the DuckDB SQL that states its result."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from linefold.plans import ingest, jobs, journeys, orders, reports, sales, transit, words

TABLES = ["timetable_lines", "timetable_revision_lines", "shop_export_lines", "legacy_shop_bytes", "tbl_dir_lines", "prose_lines"]

CASES = [
    (ingest.ingest_timetable, ingest.INGEST_TIMETABLE_SQL),
    (ingest.timetable_rejects, ingest.TIMETABLE_REJECTS_SQL),
    (ingest.ingest_shop_exports, ingest.INGEST_SHOP_EXPORTS_SQL),
    (ingest.shop_export_rejects, ingest.SHOP_EXPORT_REJECTS_SQL),
    (ingest.route_tbl_files, ingest.ROUTE_TBL_FILES_SQL),
    (ingest.ingest_customer_tbl, ingest.INGEST_CUSTOMER_TBL_SQL),
    (ingest.ingest_order_tbl, ingest.INGEST_ORDER_TBL_SQL),
    (ingest.tbl_rejects, ingest.TBL_REJECTS_SQL),
    (ingest.ingest_file_summary, ingest.INGEST_FILE_SUMMARY_SQL),
    (jobs.frequent_words_job, words.FREQUENT_WORDS_SQL),
    (jobs.distinct_customer_names_job, sales.DISTINCT_CUSTOMER_NAMES_SQL),
    (jobs.abs_profit_by_customer_job, sales.ABS_PROFIT_BY_CUSTOMER_SQL),
    (jobs.customer_order_totals_job, orders.CUSTOMER_ORDER_TOTALS_SQL),
    (jobs.station_line_hour_counts_job, transit.STATION_LINE_HOUR_COUNTS_SQL),
    (jobs.customers_by_abs_profit_job, sales.CUSTOMERS_BY_ABS_PROFIT_SQL),
    (jobs.bottom_k_customers_job, sales.BOTTOM_K_CUSTOMERS_SQL),
    (jobs.traffic_band_job, transit.TRAFFIC_BAND_SQL),
    (jobs.top_stations_job, transit.TOP_STATIONS_SQL),
    (jobs.reload_saved_profits, sales.RELOAD_SAVED_PROFITS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.top_k_words, words.TOP_K_WORDS_SQL),
    (words.words_sorted_bytewise, words.WORDS_SORTED_BYTEWISE_SQL),
    (sales.net_profit_by_customer, sales.NET_PROFIT_BY_CUSTOMER_SQL),
    (sales.abs_profit_by_date_state, sales.ABS_PROFIT_BY_DATE_STATE_SQL),
    (sales.abs_profit_by_date_category, sales.ABS_PROFIT_BY_DATE_CATEGORY_SQL),
    (sales.distinct_products_per_order, sales.DISTINCT_PRODUCTS_PER_ORDER_SQL),
    (sales.quantity_per_order, sales.QUANTITY_PER_ORDER_SQL),
    (sales.concat_rows_by_ship_date, sales.CONCAT_ROWS_BY_SHIP_DATE_SQL),
    (sales.sales_by_ship_date_desc, sales.SALES_BY_SHIP_DATE_DESC_SQL),
    (sales.ship_date_text_key, sales.SHIP_DATE_TEXT_KEY_SQL),
    (sales.top_k_customers_by_abs_profit, sales.TOP_K_CUSTOMERS_BY_ABS_PROFIT_SQL),
    (sales.order_summary, sales.ORDER_SUMMARY_SQL),
    (orders.customer_orders, orders.CUSTOMER_ORDERS_SQL),
    (orders.customer_order_totals_full, orders.CUSTOMER_ORDER_TOTALS_FULL_SQL),
    (orders.running_order_total, orders.RUNNING_ORDER_TOTAL_SQL),
    (transit.line_hour_counts, transit.LINE_HOUR_COUNTS_SQL),
    (transit.all_station_line_hour_counts, transit.ALL_STATION_LINE_HOUR_COUNTS_SQL),
    (transit.station_counts, transit.STATION_COUNTS_SQL),
    (transit.station_counts_by_mode, transit.STATION_COUNTS_BY_MODE_SQL),
    (transit.traffic_band_per_direction, transit.TRAFFIC_BAND_PER_DIRECTION_SQL),
    (transit.traffic_band_by_mode, transit.TRAFFIC_BAND_BY_MODE_SQL),
    (transit.station_hour_traffic_report, transit.STATION_HOUR_TRAFFIC_REPORT_SQL),
    (transit.mode_hour_counts, transit.MODE_HOUR_COUNTS_SQL),
    (transit.top_k_tram_stations, transit.TOP_K_TRAM_STATIONS_SQL),
    (transit.top_k_bus_stations, transit.TOP_K_BUS_STATIONS_SQL),
    (transit.station_pair_travel_time, transit.STATION_PAIR_TRAVEL_TIME_SQL),
    (sales.late_rows_by_delivery_month, sales.LATE_ROWS_BY_DELIVERY_MONTH_SQL),
    (journeys.earliest_arrivals_job, journeys.EARLIEST_ARRIVALS_SQL),
    (journeys.fleet_needed_job, journeys.FLEET_NEEDED_SQL),
    (journeys.timetable_consistency_job, journeys.TIMETABLE_CONSISTENCY_SQL),
    (journeys.timetable_revision_changes_job, journeys.TIMETABLE_REVISION_CHANGES_SQL),
    (journeys.connection_waits, journeys.CONNECTION_WAITS_SQL),
    (journeys.station_service_blocks, journeys.STATION_SERVICE_BLOCKS_SQL),
    (reports.products_bought_together_job, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (reports.customer_retention_job, reports.CUSTOMER_RETENTION_SQL),
    (reports.customer_history_job, reports.CUSTOMER_HISTORY_SQL),
    (reports.yearly_sales_report_job, reports.YEARLY_SALES_REPORT_SQL),
    (reports.prose_search_index_job, reports.PROSE_SEARCH_INDEX_SQL),
]


def normal(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, duck, query, sql):
    folder, con = duck
    df = query(spark, folder)
    cols = df.columns
    expected_rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    expected = Counter(tuple(normal(v) for v in r) for r in expected_rel.fetchall())
    actual = Counter(tuple(normal(r[c]) for c in cols) for r in df.collect())
    assert actual == expected, f"only spark: {list((actual - expected))[:3]} only sql: {list((expected - actual))[:3]}"
