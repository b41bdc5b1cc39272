"""End-to-end programs: input folders in, text folders out. All lines are
made up for these tests."""

from __future__ import annotations

import glob
import os

import pytest

from linefold.plans import ingest, jobs

TT_HEADER = "course;stop_code;stop_sequence;stop_name;route_short_name;trip_headsign;direction_id;departure_time;pickup_type"


def written_lines(folder):
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def write_text(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_frequent_words_from_a_text_folder(spark, scratch):
    write_text(f"{scratch}/corpus/a/doc1.txt", "the cat  the\n\n  dog\n")
    write_text(f"{scratch}/corpus/doc2.md", "The cat\tthe")
    counts = jobs.run_frequent_words(spark, f"{scratch}/corpus", f"{scratch}/out/words", "r1", input_format="text")
    assert sorted(tuple(r) for r in counts.collect()) == [("cat", 2), ("the", 3)]
    assert sorted(written_lines(f"{scratch}/out/words-r1")) == ["cat\t2", "the\t3"]
    with pytest.raises(Exception):
        jobs.run_frequent_words(spark, f"{scratch}/corpus", f"{scratch}/out/words", "r1", input_format="text")


def test_timetable_programs_write_their_layouts(spark, scratch):
    write_text(f"{scratch}/tt/net/stop_times_00.csv", "\n".join([
        TT_HEADER,
        "1;S1;1;HUB;4;B;0;06:05:00;0",
        "2;S1;1;HUB;4;B;0;06:15:00;0",
        "3;S1;1;HUB;12;B;0;6:20:00;1",
        "3;S2;2;B;12;B;0;6:25:00;1",
        "4;S1;1;HUB;N1;B;0;07:00:00;0",
    ]) + "\n")
    src = f"{scratch}/tt"
    counts = jobs.run_station_line_hour_counts(spark, src, f"{scratch}/out/slh", "r1", station="HUB", input_format="text")
    assert sorted(tuple(r) for r in counts.collect()) == [(4, "06", 2), (12, "6", 1)]
    assert sorted(written_lines(f"{scratch}/out/slh-r1")) == ["Ligne 12\t6h, 1", "Ligne 4\t06h, 2"]
    rejects = spark.read.parquet(f"{scratch}/out/slh-r1-ingest").where("kind = 'invalid'").collect()
    assert [r["value"] for r in rejects] == ["4;S1;1;HUB;N1;B;0;07:00:00;0"]
    jobs.run_traffic_band(spark, src, f"{scratch}/out/band", "r1", input_format="text")
    assert sorted(written_lines(f"{scratch}/out/band-r1")) == ["B 6\tfaible", "HUB 06\tfaible", "HUB 6\tfaible"]
    top = jobs.run_top_stations(spark, src, f"{scratch}/out/top", "r1", k=1, input_format="text")
    assert [tuple(r) for r in top.collect()] == [("HUB", 3, 1)]
    assert sorted(written_lines(f"{scratch}/out/top-r1-counts")) == ["B,\t1", "HUB,\t3"]
    assert written_lines(f"{scratch}/out/top-r1") == ["HUB\t3"]


def test_sales_programs_write_their_layouts(spark, scratch):
    header = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
              "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit")

    def line(i, cid, name, profit):
        return f"{i},O-{i},1/2/2024,1/3/2024,Std,{cid},{name},S,US,C,St,1,R,P-{i},Cat,Sub,\"Desk, Oak\",1.0,1,0,{profit}"

    write_text(f"{scratch}/shop/2024-01/e.csv", "\n".join([
        header, line(1, "A", '"Lee, Ann"', "10.0"), line(2, "A", '"Lee, Ann"', "-4.0"), line(3, "B", "Bo", "2.5"),
        line(4, "C", "Cy", "#N/A"),
    ]))
    src = f"{scratch}/shop"
    ordered = jobs.run_customers_by_abs_profit(spark, src, f"{scratch}/out/sort", "r1", input_format="text")
    assert [tuple(r) for r in ordered.orderBy("position").collect()] == [("A", "Lee, Ann", 14.0, 1), ("B", "Bo", 2.5, 2)]
    assert sorted(written_lines(f"{scratch}/out/sort-r1-profits")) == ["A,Lee, Ann,14.0\t", "B,Bo,2.5\t"]
    assert written_lines(f"{scratch}/out/sort-r1") == ["A,Lee, Ann", "B,Bo"]
    tail = jobs.run_bottom_k_customers(spark, f"{scratch}/out/sort-r1-profits", f"{scratch}/out/bottom", "r1", k=0)
    assert [tuple(r) for r in tail.collect()] == [("B", "Bo", 2.5, 1)]
    totals = jobs.run_abs_profit_by_customer(spark, src, f"{scratch}/out/abs", "r1", input_format="text")
    assert sorted(tuple(r) for r in totals.collect()) == [("A", 14.0), ("B", 2.5)]
    assert sorted(written_lines(f"{scratch}/out/abs-r1")) == ["A\t14.0", "B\t2.5"]
    names = jobs.run_distinct_customer_names(spark, src, f"{scratch}/out/names", "r1", input_format="text")
    assert sorted(r[0] for r in names.collect()) == ["Bo", "Lee, Ann"]
    assert sorted(written_lines(f"{scratch}/out/names-r1")) == ["Bo", "Lee, Ann"]


def test_order_totals_program(spark, scratch):
    write_text(f"{scratch}/tbl/customers.tbl", "1|Ash, J|a|1|p|0.00|S|c|\n2|Birch|a|1|p|0.00|S|c|\n")
    write_text(f"{scratch}/tbl/orders.tbl", "10|1|O|5.00|2024-01-01|1|C|0|x|\n11|1|O|7.00|2024-01-02|1|C|0|x|\n12|3|O|4.00|2024-01-02|1|C|0|x|\n")
    write_text(f"{scratch}/tbl/README.txt", "2|Zed|a|1|p|0.00|S|c|\n")
    totals = jobs.run_customer_order_totals(spark, f"{scratch}/tbl", f"{scratch}/out/tot", "r1", input_format="text")
    assert sorted(tuple(r) for r in totals.collect()) == [(1, "Ash, J", 12.0), (2, "Birch", 0.0)]
    assert sorted(written_lines(f"{scratch}/out/tot-r1")) == ["Ash, J\t12.0", "Birch\t0.0"]


def test_programs_read_text_in_its_own_encoding(spark, scratch):
    write_text(f"{scratch}/old/notes.txt", "café\rcafé\r\nthé\n", "iso-8859-1")
    counts = jobs.run_frequent_words(spark, f"{scratch}/old", f"{scratch}/out/w", "r1", 1, "text", "ISO-8859-1")
    assert sorted(tuple(r) for r in counts.collect()) == [("café", 2), ("thé", 1)]
    lines = ingest.run_text_import(spark, f"{scratch}/old", f"{scratch}/out/lines", "r1", "ISO-8859-1")
    assert sorted((r["line_no"], r["value"]) for r in lines.collect()) == [(1, "café"), (2, "café"), (3, "thé")]
    again = jobs.run_frequent_words(spark, f"{scratch}/out/lines-r1", f"{scratch}/out/w", "r2", 1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))
