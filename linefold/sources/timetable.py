"""Timetable stop-time exports: ``;``-separated, one line per departure.

Header ``course;stop_code;stop_sequence;stop_name;route_short_name;
trip_headsign;direction_id;departure_time;pickup_type`` heads every file and
may repeat mid-file. Trailing empty fields are dropped before counting, so a
line ending in ``;;`` is still valid. A valid line has exactly nine fields, a
course and a station, digits in stop_sequence, line, direction_id and
pickup_type, and a ``:`` in the departure time. Station names and hours are
kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.labels import departure_hour
from linefold.functions.text import computed_once, field, split_dropping_trailing_empty
from linefold.functions.values import all_digits, parse_integer
from linefold.sources.lines import is_blank

SEPARATOR = ";"
HEADER_MARKER = "course"
N_FIELDS = 9

DEPARTURE_COLUMNS = [
    "file_name",
    "line_no",
    "course",
    "stop_code",
    "stop_sequence",
    "station",
    "line",
    "headsign",
    "direction_id",
    "departure_time",
    "hour",
    "pickup_type",
]


def classify_timetable(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind`` (blank, header, valid, invalid) and, for
    valid lines, the typed departure columns. The split and the typed parse
    are each computed once per line."""
    keep = ["file_name", "line_no", "value"]
    split = computed_once(lines, keep, {"_f": split_dropping_trailing_empty(F.col("value"), SEPARATOR)})
    f = F.col("_f")
    stop_sequence = parse_integer(field(f, 2), "int")
    line = parse_integer(field(f, 4), "int")
    direction = parse_integer(field(f, 6), "int")
    pickup = parse_integer(field(f, 8), "int")
    well_formed = (
        (F.size(f) == N_FIELDS)
        & (field(f, 0) != "")
        & (field(f, 3) != "")
        & all_digits(field(f, 2))
        & all_digits(field(f, 4))
        & all_digits(field(f, 6))
        & all_digits(field(f, 8))
        & field(f, 7).contains(":")
    )
    parsed = computed_once(
        split,
        keep,
        {
            "_ok": F.coalesce(well_formed, F.lit(False)),
            "course": field(f, 0),
            "stop_code": field(f, 1),
            "stop_sequence": stop_sequence,
            "station": field(f, 3),
            "line": line,
            "headsign": field(f, 5),
            "direction_id": direction,
            "departure_time": field(f, 7),
            "hour": departure_hour(field(f, 7)),
            "pickup_type": pickup,
        },
    )
    ints_fit = (
        F.col("stop_sequence").isNotNull()
        & F.col("line").isNotNull()
        & F.col("direction_id").isNotNull()
        & F.col("pickup_type").isNotNull()
    )
    value = F.col("value")
    kind = (
        F.when(is_blank(value), "blank")
        .when(F.substring_index(value, SEPARATOR, 1) == HEADER_MARKER, "header")
        .when(F.col("_ok") & ints_fit, "valid")
        .otherwise("invalid")
    )
    return parsed.select("file_name", "line_no", "value", kind.alias("kind"), *DEPARTURE_COLUMNS[2:])


def departures(lines: DataFrame) -> DataFrame:
    """Typed departures: one row per valid line, repeats kept."""
    return classify_timetable(lines).where(F.col("kind") == "valid").select(*DEPARTURE_COLUMNS)


def timetable_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank, non-header lines that fail validation."""
    return (
        classify_timetable(lines)
        .where(F.col("kind") == "invalid")
        .select("file_name", "line_no", "value")
    )
