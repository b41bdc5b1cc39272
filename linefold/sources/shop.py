"""Retail order-line exports: comma-separated, 21 fields, with a header.

Fields are split at commas outside double quotes; a quoted field loses its
quotes and doubled quotes inside it become single ones, so product names with
commas do not shift the fields after them. A valid line has no unclosed quote,
exactly 21 fields, an integer Row ID, real ``M/d/yyyy`` order and ship dates,
and, once spaces and tabs are removed, an integer Quantity and Sales, Discount
and Profit with at most four fraction digits. Text fields stay exactly as
written. The same rules apply to exports in other encodings once decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.text import computed_once, field, has_unclosed_quote, split_outside_quotes, unquote
from linefold.functions.values import parse_decimal, parse_integer, parse_month_day_year, without_blanks
from linefold.sources.lines import is_blank

SEPARATOR = ","
HEADER_MARKER = "Row ID"
N_FIELDS = 21

# Column names in the order of the export header.
FIELD_NAMES = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

SALES_COLUMNS = ["file_name", "line_no"] + FIELD_NAMES

_TEXT_FIELDS = {
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
    "state", "region", "product_id", "category", "sub_category", "product_name",
}


def _typed_fields(raw):
    """Typed value of every field (NULL where it does not parse)."""
    typed = {name: raw[name] for name in _TEXT_FIELDS}
    typed["row_id"] = parse_integer(raw["row_id"], "bigint")
    typed["order_date"] = parse_month_day_year(raw["order_date"])
    typed["ship_date"] = parse_month_day_year(raw["ship_date"])
    typed["postal_code"] = F.when(raw["postal_code"] != "", raw["postal_code"])
    typed["quantity"] = parse_integer(without_blanks(raw["quantity"]), "bigint")
    for name in ("sales", "discount", "profit"):
        typed[name] = parse_decimal(without_blanks(raw[name]), 18, 4, max_fraction_digits=4)
    return typed


# Fields whose parse failure makes a line invalid.
_CHECKED = ["row_id", "order_date", "ship_date", "quantity", "sales", "discount", "profit"]


def classify_shop(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line with ``kind`` (blank, header, valid, invalid), ``well_formed``
    (no unclosed quote and 21 fields) and the typed fields, NULL where a
    field does not parse.

    The split, the unquoting and the typed parse are each computed once per
    line (see :func:`computed_once`), so validity filters stay cheap.
    """
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    split = computed_once(
        lines.withColumnRenamed(value_col, "value") if value_col != "value" else lines,
        keep + ["value"],
        {
            "_f": F.transform(split_outside_quotes(F.col("value"), SEPARATOR), lambda x: unquote(x)),
            "_unclosed": has_unclosed_quote(F.col("value")),
        },
    )
    f = F.col("_f")
    well_formed = (~F.col("_unclosed")) & (F.size(f) == N_FIELDS)
    raw = {name: field(f, i) for i, name in enumerate(FIELD_NAMES)}
    typed = _typed_fields(raw)
    parsed = computed_once(
        split,
        keep + ["value"],
        {
            "well_formed": well_formed,
            **{name: F.when(well_formed, typed[name]) for name in FIELD_NAMES},
            "ship_date_text": F.when(well_formed, raw["ship_date"]),
        },
    )
    all_parse = F.lit(True)
    for name in _CHECKED:
        all_parse = all_parse & F.col(name).isNotNull()
    kind = (
        F.when(is_blank(F.col("value")), "blank")
        .when(F.substring_index(F.col("value"), SEPARATOR, 1) == HEADER_MARKER, "header")
        .when(F.col("well_formed") & all_parse, "valid")
        .otherwise("invalid")
    )
    return parsed.select(*keep, "value", kind.alias("kind"), "well_formed", *FIELD_NAMES, "ship_date_text")


def sales(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed sales rows: one per valid line, repeats kept."""
    return classify_shop(lines, value_col).where(F.col("kind") == "valid").select(*SALES_COLUMNS)


def shop_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Quarantine: non-blank, non-header lines that fail validation."""
    return (
        classify_shop(lines, value_col)
        .where(F.col("kind") == "invalid")
        .select("file_name", "line_no", "value")
    )


def lenient_sales(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Non-strict reading: every well-formed non-blank, non-header line, with
    NULL for fields that do not parse instead of rejecting the line."""
    return (
        classify_shop(lines, value_col)
        .where(F.col("kind").isin("valid", "invalid") & F.col("well_formed"))
        .select(
            "file_name", "line_no", "row_id", "order_id", "customer_id",
            "order_date", "quantity", "profit",
        )
    )
