"""Labels, bands and keys derived from single columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic band thresholds: up to LOW departures is "faible" (light), up to
# HIGH is "moyen" (medium), more is "fort" (heavy).
BAND_LOW = 8
BAND_HIGH = 18
BAND_LIGHT, BAND_MEDIUM, BAND_HEAVY = "faible", "moyen", "fort"

TRAM_MAX_LINE = 4  # lines 1-4 are trams, 5 and above buses


def band_label(n: Column, low: int = BAND_LOW, high: int = BAND_HIGH) -> Column:
    """Band of a count; NULL stays NULL."""
    return (
        F.when(n <= low, F.lit(BAND_LIGHT))
        .when(n <= high, F.lit(BAND_MEDIUM))
        .when(n > high, F.lit(BAND_HEAVY))
    )


def transport_mode(line: Column) -> Column:
    """'tram' for lines up to 4, 'bus' above."""
    return F.when(line <= TRAM_MAX_LINE, F.lit("tram")).when(line > TRAM_MAX_LINE, F.lit("bus"))


def departure_hour(time_text: Column) -> Column:
    """Text before the first ':' of a departure time, unchanged: '06', '6'
    and '25' stay as written (service days run past midnight)."""
    return F.substring_index(time_text, ":", 1)


def ship_date_text_key(date_text: Column) -> Column:
    """Legacy text sort key of an M/d/yyyy date: year/month/day with no padding
    added, so '9/1/2020' becomes '2020/9/1'."""
    parts = F.split(date_text, "/", -1)
    return F.concat_ws(
        "/",
        F.try_element_at(parts, F.lit(3)),
        F.try_element_at(parts, F.lit(1)),
        F.try_element_at(parts, F.lit(2)),
    )


def line_hour_label(line: Column, hour: Column, n: Column) -> Column:
    """'Ligne <line>\\t<hour>h, <n>', the labelled line of the station report."""
    return F.format_string("Ligne %s\t%sh, %s", line, hour, n)


def double_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back to the same value.

    Without an exponent (``12345678.5``) for all amounts below 10^26 that have at
    most twelve fraction digits; only other values are written with one.
    """
    shortest = value.cast("double").cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    same = plain.try_cast("double") == value.cast("double")
    return F.when(shortest.contains("E") & same, plain).otherwise(shortest)
