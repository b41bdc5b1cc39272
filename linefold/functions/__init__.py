"""Column expressions: tokens, quote-aware splitting, parsing, labels and bands."""

from linefold.functions.labels import (
    band_label,
    departure_hour,
    double_text,
    line_hour_label,
    ship_date_text_key,
    transport_mode,
)
from linefold.functions.text import (
    explode_tokens,
    field,
    has_unclosed_quote,
    split_dropping_trailing_empty,
    split_fields,
    split_outside_quotes,
    tokens,
    unquote,
)
from linefold.functions.values import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    without_blanks,
)

__all__ = [
    "band_label",
    "departure_hour",
    "double_text",
    "explode_tokens",
    "field",
    "has_unclosed_quote",
    "line_hour_label",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "ship_date_text_key",
    "split_dropping_trailing_empty",
    "split_fields",
    "split_outside_quotes",
    "tokens",
    "transport_mode",
    "unquote",
    "without_blanks",
]
