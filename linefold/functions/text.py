"""Column expressions over text: tokens, delimited fields and quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not ASCII whitespace
# (space, tab, line feed, vertical tab, form feed, carriage return). Java's
# \S matches exactly that set, so U+00A0 and other Unicode spaces stay inside
# tokens and no empty token can be produced.
TOKEN_PATTERN = r"\S+"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, in order; empty for blank text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def explode_tokens(text: Column) -> Column:
    """One row per token (use in ``select``)."""
    return F.explode(tokens(text))


def split_fields(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields."""
    return F.split(text, re.escape(sep), -1)


def split_dropping_trailing_empty(text: Column, sep: str) -> Column:
    """Split on ``sep`` after removing trailing separators, so trailing empty
    fields disappear (``a;b;;`` gives ``[a, b]``)."""
    esc = re.escape(sep)
    return F.split(F.regexp_replace(text, rf"(?:{esc})+\z", ""), esc, -1)


def strip_one_trailing(text: Column, sep: str) -> Column:
    """Remove one trailing separator, if present."""
    return F.regexp_replace(text, rf"{re.escape(sep)}\z", "")


def split_outside_quotes(text: Column, sep: str = ",", quote: str = '"') -> Column:
    """Split at separators that stand outside double quotes, in one pass.

    A field is text without separators or quotes, with any number of quoted
    sections in it. Quotes are kept; see :func:`unquote`. The fields of a line
    with an unclosed quote mean nothing; see :func:`has_unclosed_quote`.
    """
    s, q = re.escape(sep), re.escape(quote)
    # Every field is found with the separator before it, so one goes in front of the line.
    pattern = f"{s}([^{s}{q}]*+(?:{q}[^{q}]*+{q}[^{s}{q}]*+)*+)"
    fields = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(pattern), 1)
    # Lines without quotes (most of them) take the plain split.
    return F.when(text.contains(quote), fields).otherwise(F.split(text, s, -1))


def has_unclosed_quote(text: Column, quote: str = '"') -> Column:
    """True when the line holds an odd number of quote characters."""
    n_quotes = F.length(text) - F.length(F.replace(text, F.lit(quote), F.lit("")))
    return (n_quotes % 2) == 1


def unquote(field: Column, quote: str = '"') -> Column:
    """A field wrapped in quotes loses them, and doubled quotes inside become
    single ones; any other field is returned unchanged. Plain string
    functions only, no regular expressions: this runs for every field."""
    quoted = field.startswith(quote) & field.endswith(quote) & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(field)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position (negative counts from the end); NULL when
    the line is too short, instead of an error."""
    index = position + 1 if position >= 0 else position
    return F.try_element_at(fields, F.lit(index))


def file_own_name(path: Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def computed_once(df, keep: list[str], exprs: dict):
    """Select ``keep`` plus new columns whose expressions run once per row.

    Catalyst substitutes projected expressions into later filters, so an
    expensive parse can be evaluated again for every reference in a filter.
    The output of a generator cannot be substituted, so the new columns are
    produced by inlining a one-element array of structs.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))
