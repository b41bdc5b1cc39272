"""Strict and lenient parsing of numbers and dates held as text.

Each parser returns NULL for text that does not have the expected form, never
an error, so a parsed column can both fill a typed table and decide whether a
line goes to quarantine (``parsed.isNull()``). Patterns end in ``\\z``: ``$`` would
also match before a final carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def decimal_pattern(max_fraction_digits: int | None) -> str:
    """Plain decimal notation, optionally bounding the fraction digits."""
    frac = "*" if max_fraction_digits is None else "{0,%d}" % max_fraction_digits
    frac1 = "+" if max_fraction_digits is None else "{1,%d}" % max_fraction_digits
    return rf"^[+-]?(?:[0-9]+(?:\.[0-9]{frac})?|\.[0-9]{frac1})\z"


def without_blanks(text: Column) -> Column:
    """Text with every space and tab removed (for padded numbers)."""
    return F.translate(text, " \t", "")


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer of the given SQL type, or NULL when not an integer or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(
    text: Column, precision: int = 18, scale: int = 4, max_fraction_digits: int | None = None
) -> Column:
    """Decimal in plain notation, or NULL; ``max_fraction_digits`` rejects
    values that would need rounding."""
    return F.when(
        text.rlike(decimal_pattern(max_fraction_digits)),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def parse_date(text: Column, pattern: str) -> Column:
    """Calendar date in the given pattern, or NULL for text that is not a
    real date in it (``2/29/2023`` is NULL)."""
    return F.try_to_date(text, pattern)


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` date with exactly that layout, or NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), parse_date(text, "yyyy-MM-dd"))


def parse_month_day_year(text: Column) -> Column:
    """A real ``M/d/yyyy`` date with one or two digits for month and day and
    four for the year, or NULL."""
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), parse_date(text, "M/d/yyyy"))


def parse_clock(text: Column) -> Column:
    """Seconds after midnight of an ``H:MM:SS`` or ``HH:MM:SS`` time, or NULL.

    Hours run past 23 on a service day that ends after midnight (``24:10:00`` is
    87000), so there are at most 360,000 different times.
    """
    parts = F.split(text, ":")
    seconds = sum(F.get(parts, F.lit(i)).try_cast("bigint") * unit for i, unit in enumerate((3600, 60, 1)))
    return F.when(text.rlike(r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"), seconds)


def all_digits(text: Column) -> Column:
    """True for a non-empty run of ASCII digits."""
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))
