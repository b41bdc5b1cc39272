"""Streaming jobs over landing folders written by the test, with restarts
between arrivals and a file delivered twice. All rows are made up for these
tests."""

from __future__ import annotations

from collections import Counter

import pytest

from linefold.streaming import merge

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def land(spark, landing, arrival, files):
    rows = [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival_{arrival:03d}")


def shop_line(row_id, customer, profit):
    return (f"{row_id},US-1,1/8/2023,1/9/2023,Std,{customer},Name,Seg,US,City,St,,Reg,P-{row_id},Cat,Sub,"
            f"Prod,1.0000,1,0,{profit}")


def test_profit_upsert_applies_each_file_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    first = {"s/2023-01/e.csv": ["Row ID,x", shop_line(1, "A", "10.0000"), shop_line(2, "A", "-4.0000")]}
    land(spark, landing, 0, first)
    merge.customer_profit_upsert(spark, landing, out)
    land(spark, landing, 1, {"s/2023-02/e.csv": [shop_line(3, "B", "1.5000"), shop_line(4, "A", "#N/A")]})
    land(spark, landing, 2, first)  # the same file delivered again
    merge.customer_profit_upsert(spark, landing, out)
    got = {r["customer_id"]: (r["abs_profit"], r["net_profit"], r["n_lines"]) for r in merge.read_customer_profit(spark, out).collect()}
    assert got == {"A": (14.0, 6.0, 2), "B": (1.5, 1.5, 1)}


def test_order_totals_merge_takes_orders_before_customers(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, {"d1/orders.tbl": ["1|7|O|5.00|2024-01-01|1|C|0|x|", "2|8|O|3.00|2024-01-01|1|C|0|x|"]})
    merge.customer_order_totals_merge(spark, landing, out)
    assert merge.read_customer_order_totals(spark, out).count() == 0
    land(spark, landing, 1, {"d2/customers.tbl": ["7|Customer#7|a|1|p|0.00|S|c|", "9|Customer#9|a|1|p|0.00|S|c|"],
                             "d2/orders_01.tbl": ["3|7|O|2.50|2024-01-02|1|C|0|x|"], "d2/README.txt": ["7|Zed|a|1|p|0.00|S|c|"]})
    merge.customer_order_totals_merge(spark, landing, out)
    got = {r["custkey"]: (r["name"], r["total"]) for r in merge.read_customer_order_totals(spark, out).collect()}
    assert got == {7: ("Customer#7", 7.5), 9: ("Customer#9", 0.0)}


def test_incremental_ingest_skips_redelivered_files(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    file1 = {"s/2023-01/e.csv": [shop_line(1, "A", "1.0000"), shop_line(2, "A", "x")]}
    land(spark, landing, 0, file1)
    merge.shop_export_incremental_ingest(spark, landing, out)
    land(spark, landing, 1, file1)
    land(spark, landing, 2, {"s/2023-02/e.csv": [shop_line(3, "B", "2.0000")]})
    merge.shop_export_incremental_ingest(spark, landing, out)
    rows = Counter((r["file_name"], r["line_no"]) for r in merge.read_ingested_sales(spark, out).collect())
    assert rows == Counter({("s/2023-01/e.csv", 1): 1, ("s/2023-02/e.csv", 1): 1})
    assert [(r["file_name"], r["line_no"]) for r in merge.read_ingest_rejects(spark, out).collect()] == [("s/2023-01/e.csv", 2)]


def test_a_delivery_in_two_parts_is_applied_whole(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    name = "s/2023-03/e.csv"
    rows = [(name, i, shop_line(i, "A", "1.0000")) for i in range(1, 7)]
    for folder, part in (("first", rows[:3]), ("first", rows[3:]), ("second", rows)):
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/{folder}")
        merge.shop_export_incremental_ingest(spark, landing, out)
    assert sorted(r["line_no"] for r in merge.read_ingested_sales(spark, out).collect()) == [1, 2, 3, 4, 5, 6]


def test_a_load_that_was_cut_off_is_applied_once(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0, {"s/2023-01/e.csv": [shop_line(1, "A", "1.0000")]})
    merge.customer_profit_upsert(spark, landing, out)
    land(spark, landing, 1, {"s/2023-02/e.csv": [shop_line(2, "A", "2.0000")]})
    write = merge._write

    def stop_before_the_ledger(rows, path, load):
        if path.endswith("/files"):
            raise RuntimeError("stopped")
        write(rows, path, load)

    monkeypatch.setattr(merge, "_write", stop_before_the_ledger)
    with pytest.raises(Exception, match="stopped"):
        merge.customer_profit_upsert(spark, landing, out)
    assert [r["n_lines"] for r in merge.read_customer_profit(spark, out).collect()] == [1]
    monkeypatch.setattr(merge, "_write", write)
    merge.customer_profit_upsert(spark, landing, out)
    assert [(r["abs_profit"], r["n_lines"]) for r in merge.read_customer_profit(spark, out).collect()] == [(3.0, 2)]
