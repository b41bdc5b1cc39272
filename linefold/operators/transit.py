"""Departure counts and traffic bands over typed timetable rows.

Stations and hours are exact text. Every count is a two-phase aggregate, so
the interchange station that sees a large share of all departures is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.labels import TRAM_MAX_LINE, band_label, transport_mode
from linefold.operators.ranking import top_k

def _rows():
    return F.count(F.lit(1))


def is_tram(line: str = "line"):
    return F.col(line) <= TRAM_MAX_LINE


def is_bus(line: str = "line"):
    return F.col(line) > TRAM_MAX_LINE


def filter_mode(departures: DataFrame, mode: str) -> DataFrame:
    """Keep trams (line < 5) or buses (line > 4)."""
    if mode == "tram":
        return departures.where(is_tram())
    if mode == "bus":
        return departures.where(is_bus())
    raise ValueError("mode must be 'tram' or 'bus'")


def departures_by(departures: DataFrame, keys: list[str]) -> DataFrame:
    """Number of departures (``n``) per key; only keys with departures."""
    return departures.groupBy(*keys).agg(_rows().alias("n"))


def station_counts(departures: DataFrame) -> DataFrame:
    return departures_by(departures, ["station"])


def station_counts_by_mode(departures: DataFrame) -> DataFrame:
    return departures.groupBy("station", transport_mode(F.col("line")).alias("mode")).agg(_rows().alias("n"))


def line_hour_counts(departures: DataFrame) -> DataFrame:
    return departures_by(departures, ["line", "hour"])


def station_line_hour_counts(departures: DataFrame, station: str) -> DataFrame:
    """Departures per line and hour at one station (exact match)."""
    return departures_by(departures.where(F.col("station") == F.lit(station)), ["line", "hour"])


def all_station_line_hour_counts(departures: DataFrame) -> DataFrame:
    return departures_by(departures, ["station", "line", "hour"])


def traffic_band(departures: DataFrame) -> DataFrame:
    """station, hour, n, band (on n)."""
    return departures_by(departures, ["station", "hour"]).withColumn("band", band_label(F.col("n")))


def traffic_band_per_direction(departures: DataFrame) -> DataFrame:
    """station, hour, n, band on n div 2 (one direction's share)."""
    return departures_by(departures, ["station", "hour"]).withColumn(
        "band", band_label(F.floor(F.col("n") / 2))
    )


def _mode_counts(departures: DataFrame) -> DataFrame:
    return departures.groupBy("station", "hour").agg(
        _rows().alias("n"),
        F.count_if(is_tram()).cast("bigint").alias("tram_n"),
        F.count_if(is_bus()).cast("bigint").alias("bus_n"),
    )


def traffic_band_by_mode(departures: DataFrame) -> DataFrame:
    """Separate tram and bus bands per station and hour; NULL for a mode with
    no departure there."""
    return _mode_counts(departures).select(
        "station",
        "hour",
        "tram_n",
        "bus_n",
        band_label(F.nullif(F.col("tram_n"), F.lit(0))).alias("tram_band"),
        band_label(F.nullif(F.col("bus_n"), F.lit(0))).alias("bus_band"),
    )


def station_hour_traffic_report(departures: DataFrame) -> DataFrame:
    """Counts by mode and all four bands per station and hour, in one pass."""
    return _mode_counts(departures).select(
        "station",
        "hour",
        "n",
        "tram_n",
        "bus_n",
        band_label(F.col("n")).alias("band"),
        band_label(F.floor(F.col("n") / 2)).alias("direction_band"),
        band_label(F.nullif(F.col("tram_n"), F.lit(0))).alias("tram_band"),
        band_label(F.nullif(F.col("bus_n"), F.lit(0))).alias("bus_band"),
    )


def mode_hour_counts(departures: DataFrame) -> DataFrame:
    """Departures, distinct stations and distinct courses per mode and hour."""
    return departures.groupBy(transport_mode(F.col("line")).alias("mode"), "hour").agg(
        _rows().alias("n"),
        F.count_distinct("station").alias("n_stations"),
        F.count_distinct("course").alias("n_courses"),
    )


def top_k_stations(departures: DataFrame, k: int = 10, mode: str | None = None) -> DataFrame:
    """The k stations with most departures (of one mode if given); ties go to
    the smaller station name in byte order."""
    rows = departures if mode is None else filter_mode(departures, mode)
    return top_stations_from_counts(station_counts(rows), k)


def top_stations_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts, [F.desc("n"), F.asc("station")], k).select("station", "n", "position")


def time_of_day_seconds(time_text):
    """Seconds since the start of the service day for 'H:MM:SS' text; hours
    past 23 stay as written (25:10:00 is 90600). NULL when malformed."""
    parts = F.split(time_text, ":", -1)
    h, m, s = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    ok = (F.size(parts) == 3) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def station_pair_travel_time(departures: DataFrame) -> DataFrame:
    """Scheduled minutes between consecutive stops of a course, per line and
    station pair: number of trips, shortest, mean and longest run.

    Repeated lines are de-duplicated first; pairs are joined on course and
    neighbouring stop numbers, so the join key is near-unique.
    """
    stops = departures.select(
        "course", "stop_sequence", "station", "line", time_of_day_seconds(F.col("departure_time")).alias("_t")
    ).distinct()
    a = stops.select("course", F.col("stop_sequence").alias("_seq"), "line",
                     F.col("station").alias("from_station"), F.col("_t").alias("_t0"))
    b = stops.select("course", (F.col("stop_sequence") - 1).alias("_seq"), F.col("line").alias("_line"),
                     F.col("station").alias("to_station"), F.col("_t").alias("_t1"))
    runs = a.join(b, ["course", "_seq"]).where(
        (F.col("line") == F.col("_line")) & F.col("_t0").isNotNull() & F.col("_t1").isNotNull()
    )
    minutes = (F.col("_t1") - F.col("_t0")) / 60.0
    return runs.groupBy("line", "from_station", "to_station").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min(minutes).alias("min_minutes"),
        F.avg(minutes).alias("avg_minutes"),
        F.max(minutes).alias("max_minutes"),
    )
