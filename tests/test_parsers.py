"""Line parsers on small line tables built here, odd lines included.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
import random

import pytest

from linefold.sources import lines as line_io
from linefold.sources import shop, tbl, timetable

HEADER_TT = "course;stop_code;stop_sequence;stop_name;route_short_name;trip_headsign;direction_id;departure_time;pickup_type"
SHOP_HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
               "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit")


def line_table(spark, name, values_):
    return spark.createDataFrame(
        [(name, i + 1, v) for i, v in enumerate(values_)], "file_name string, line_no bigint, value string"
    )


def kinds(df):
    return [r["kind"] for r in df.orderBy("line_no").collect()]


def test_timetable_kinds(spark):
    df = line_table(spark, "t/stop_times_00.csv", [
        HEADER_TT,
        "1;S1;1;PORTE DU LEVANT;4;GARE;0;06:05:00;0",
        "1;S2;2;GARE;4;GARE;0;6:10:00;1;;",
        "",
        HEADER_TT,
        "2;S1;1;PORTE DU LEVANT;4 ;GARE;0;06:05:00;0",
        "2;S1;1;PORTE DU LEVANT;N1;GARE;0;06:05:00;0",
        "3;S1;1;PORTE DU",
        "4;S1;1;porte du levant ;12;GARE;1;25:01:00;0",
    ])
    classified = timetable.classify_timetable(df)
    assert kinds(classified) == ["header", "valid", "valid", "blank", "header", "invalid", "invalid", "invalid", "valid"]
    rows = {r["line_no"]: r for r in timetable.departures(df).collect()}
    assert rows[3]["hour"] == "6" and rows[3]["pickup_type"] == 1
    assert rows[9]["station"] == "porte du levant " and rows[9]["hour"] == "25" and rows[9]["line"] == 12
    assert [r["line_no"] for r in timetable.timetable_rejects(df).collect()] == [6, 7, 8]


def shop_line(row_id, name='"Chair, Heavy Duty"', qty="2", profit="-1.5000", ship="1/15/2023"):
    return (f"{row_id},US-2023-1,1/8/2023,{ship},Standard Class,AB-1,Ann  Lee,Consumer,United States,Town,State,,"
            f"Central,FUR-CH-1,Furniture,Chairs,{name},10.0000,{qty},0.2,{profit}")


def test_shop_kinds_and_values(spark):
    df = line_table(spark, "s/2023-01/extract_b000.csv", [
        SHOP_HEADER,
        shop_line(1),
        shop_line(2, name='"12"" x 18"" Frame"', profit=" 12.5000 "),
        shop_line(3, profit="#N/A"),
        shop_line(4, qty=""),
        "",
        SHOP_HEADER,
        shop_line(5, name='"Broken, name'),
        "5,US-2023-1,1/8/2023,1/15/",
        shop_line(6, ship="2/29/2023"),
    ])
    assert kinds(shop.classify_shop(df)) == [
        "header", "valid", "valid", "invalid", "invalid", "blank", "header", "invalid", "invalid", "invalid"]
    rows = {r["row_id"]: r for r in shop.sales(df).collect()}
    assert rows[1]["product_name"] == "Chair, Heavy Duty" and rows[1]["customer_name"] == "Ann  Lee"
    assert rows[1]["postal_code"] is None and rows[1]["quantity"] == 2
    assert rows[2]["product_name"] == '12" x 18" Frame' and float(rows[2]["profit"]) == 12.5
    lenient = {r["line_no"]: r for r in shop.lenient_sales(df).collect()}
    assert set(lenient) == {2, 3, 4, 5, 10}
    assert lenient[4]["profit"] is None and lenient[5]["quantity"] is None and lenient[10]["row_id"] == 6


def test_legacy_bytes_decode(spark):
    raw = spark.createDataFrame([("l/2023/x.csv", 1, "Zoë".encode("iso-8859-1"))], "file_name string, line_no bigint, raw binary")
    assert line_io.decode_lines(raw, "ISO-8859-1").first()["value"] == "Zoë"


def test_tbl_routing_and_customer_choice(spark):
    cust = ["1|Customer#1|addr|3|phone|10.50|AUTO|c|", "1|Customer#1 (old)|addr|3|phone|1.00|AUTO|c|",
            "2|Ash, J|a|1|p|-2.00|B|x|", "", "3|short|"]
    orders = ["10|1|O|5.00|2024-01-02|1-URGENT|Clerk#1|0|note|", "11|9|F||2024-01-03|2|Clerk#2|0|n|",
              "12|1|F|7.00|2024-01-04|2|Clerk#2|0|n|"]
    df = (
        line_table(spark, "d/customers.tbl", cust)
        .unionByName(line_table(spark, "d/orders_03.tbl", orders))
        .unionByName(line_table(spark, "d/orders.tbl.bak", orders))
        .unionByName(line_table(spark, "d/README.txt", ["1|Customer#9|a|1|p|1.00|A|c|"]))
    )
    routed = {r["file_name"] for r in tbl.route_tbl_files(df).collect()}
    assert routed == {"d/customers.tbl", "d/orders_03.tbl"}
    names = {r["custkey"]: r["name"] for r in tbl.customers(df).collect()}
    assert names == {1: "Customer#1 (old)", 2: "Ash, J"}
    assert sorted(r["orderkey"] for r in tbl.order_lines(df).collect()) == [10, 12]
    rejects = sorted((r["file_name"], r["line_no"]) for r in tbl.tbl_rejects(df).collect())
    assert rejects == [("d/customers.tbl", 4), ("d/customers.tbl", 5), ("d/orders_03.tbl", 2)]


def test_text_folder_reader(spark, scratch):
    os.makedirs(f"{scratch}/in/a")
    with open(f"{scratch}/in/a/one.csv", "wb") as fh:
        fh.write("x;1\r\ny;2\n\nZoë".encode("iso-8859-1"))
    with open(f"{scratch}/in/two.txt", "wb") as fh:
        fh.write(b"only line\n\n")
    got = sorted(
        (r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["value"])
        for r in line_io.read_text_files(spark, f"{scratch}/in", "ISO-8859-1").collect()
    )
    assert got == [("one.csv", 1, "x;1"), ("one.csv", 2, "y;2"), ("one.csv", 3, ""), ("one.csv", 4, "Zoë"),
                   ("two.txt", 1, "only line"), ("two.txt", 2, "")]


def test_line_numbers_of_a_file_read_in_splits(spark, scratch):
    os.makedirs(f"{scratch}/in")
    values = [f"line {i}" * (i % 7) for i in range(5000)]
    with open(f"{scratch}/in/long.txt", "w") as fh:
        fh.write("\n".join(values) + "\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = line_io.read_text_files(spark, f"{scratch}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted((r["line_no"], r["value"]) for r in rows) == list(enumerate(values, 1))


@pytest.mark.parametrize("split_bytes", [7, 8, 9, 50, 1_000_000])
def test_all_three_line_ends_in_files_read_in_splits(spark, scratch, split_bytes):
    """Made-up text: accents in ISO-8859-1, blank lines, and every kind of line end."""
    rng = random.Random(split_bytes)
    files = {}
    os.makedirs(f"{scratch}/in/deep")
    for i in range(6):
        lines = ["é" * rng.randrange(4) for _ in range(60)]
        ends = [rng.choice(["\n", "\r\n", "\r"]) for _ in lines]
        # A line feed after a lone carriage return would make one line end of the two.
        for j in range(1, len(lines)):
            if ends[j - 1] == "\r" and ends[j] == "\n" and not lines[j]:
                lines[j] = "x"
        name = f"é {i}+%20.{'csv' if i % 2 else 'weird'}"
        files[name] = lines
        with open(f"{scratch}/in/{'deep/' * (i % 2)}{name}", "wb") as fh:
            fh.write("".join(map(str.__add__, lines, ends)).encode("iso-8859-1"))
    usual = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = line_io.read_text_files(spark, f"{scratch}/in", "ISO-8859-1").collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    found = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["value"]) for r in rows)
    assert found == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_encodings_without_single_byte_line_ends_are_refused(spark, scratch):
    with pytest.raises(ValueError):
        line_io.read_text_files(spark, scratch, "utf-16le")


def test_balances_with_three_decimals_go_to_quarantine(spark):
    df = line_table(spark, "d/customers.tbl", ["1|A|a|1|p|1.234|S|c|", "2|B|a|1|p|1.23|S|c|"])
    assert [r["custkey"] for r in tbl.customers(df).collect()] == [2]
    assert [r["line_no"] for r in tbl.tbl_rejects(df).collect()] == [1]
