"""Physical plans keep the work in the JVM, aggregate in two phases and read
only the needed columns."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from linefold.operators import graph, journeys
from linefold.operators.sales import profit_by
from linefold.plans import ingest, jobs, orders, sales, tables, transit, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PLAIN = [
    words.word_count, words.top_k_words, transit.station_counts, transit.station_hour_traffic_report,
    transit.mode_hour_counts, transit.top_k_bus_stations, sales.order_summary, sales.concat_rows_by_ship_date,
    sales.net_profit_by_customer, sales.top_k_customers_by_abs_profit, orders.customer_orders,
    orders.customer_order_totals_full, orders.running_order_total, ingest.lenient_shop_rows,
    ingest.route_tbl_files, sales.approx_distinct_customers_by_state, sales.approx_profit_quantiles_by_category,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", PLAIN, ids=[q.__name__ for q in PLAIN])
def test_no_python_in_plan(spark, folder, query):
    plan = plan_text(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_counts_combine_before_the_shuffle(spark, folder):
    plan = plan_text(transit.station_counts(spark, folder))
    assert "partial_count" in plan
    plan = plan_text(sales.net_profit_by_customer(spark, folder))
    assert "partial_sum" in plan


def test_top_k_is_a_per_partition_top_k(spark, folder):
    assert "TakeOrderedAndProject" in plan_text(words.top_k_words(spark, folder))


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(words.word_count(spark, folder))
    assert "ReadSchema: struct<value:string>" in plan
    plan = plan_text(profit_by(ingest.ingest_shop_exports(spark, folder), ["customer_id"]))
    assert "ReadSchema: struct<customer_id:string,profit:decimal(18,4)>" in plan


def test_ingest_keeps_a_file_open_for_each_kind(spark, folder, monkeypatch):
    """Otherwise each task would hold and sort all its lines. Spark begins to when the greatest number is reached, so that is one above the two kinds."""
    writer, usual, found = type(spark.range(1).write), spark.conf.get(ingest.OPEN_FILES), []
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: found.append(spark.conf.get(ingest.OPEN_FILES)) or write(self, path))
    ingest.ingest_timetable(spark, folder)
    assert found == ["3"] and spark.conf.get(ingest.OPEN_FILES) == usual


@pytest.mark.parametrize("job", [jobs.station_line_hour_counts_job, jobs.top_stations_job, jobs.traffic_band_job])
def test_timetable_programs_ingest_without_sorting(spark, folder, monkeypatch, job):
    writer, found = type(spark.range(1).write), []
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: found.append(spark.conf.get(ingest.OPEN_FILES)) or write(self, path))
    job(spark, folder)
    assert found[0] == "3"


def test_steps_of_a_journey_leave_the_calls_where_they_are(spark, folder, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *args: plans.append(plan_text(self)) or checkpoint(self, *args))
    departures = tables.departures(spark, folder)
    journeys.earliest_arrivals(departures, departures.first()["station"], 0)
    steps = [plan for plan in plans if "Window" in plan]
    assert steps
    for plan in steps:
        assert "hashpartitioning(course" not in plan.replace(" ", "").split("InMemoryRelation")[0] and "InMemoryTableScan" in plan


def test_links_of_stations_need_no_join(spark, folder):
    assert "Join" not in plan_text(graph.directed_links(tables.departures(spark, folder)))
