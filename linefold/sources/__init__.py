"""Readers, parsers with quarantine, and text sinks."""

from linefold.sources.lines import decode_lines, read_line_table, read_table, read_text_files
from linefold.sources.shop import classify_shop, lenient_sales, sales, shop_rejects
from linefold.sources.tbl import (
    classify_customer_lines,
    classify_order_lines,
    customers,
    order_lines,
    route_tbl_files,
    tbl_rejects,
)
from linefold.sources.timetable import classify_timetable, departures, timetable_rejects

__all__ = [
    "classify_customer_lines",
    "classify_order_lines",
    "classify_shop",
    "classify_timetable",
    "customers",
    "decode_lines",
    "departures",
    "lenient_sales",
    "order_lines",
    "read_line_table",
    "read_table",
    "read_text_files",
    "route_tbl_files",
    "sales",
    "shop_rejects",
    "tbl_rejects",
    "timetable_rejects",
]
