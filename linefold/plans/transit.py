"""Timetable queries over the timetable line table of a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.text import file_own_name
from linefold.operators import graph, learn, transit
from linefold.plans import tables
from linefold.sources import timetable

HUB_STATION = "PORTE DU LEVANT"


def line_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transit.line_hour_counts(tables.departures(spark, folder))


def all_station_line_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transit.all_station_line_hour_counts(tables.departures(spark, folder))


def station_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transit.station_counts(tables.departures(spark, folder))


def station_counts_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return transit.station_counts_by_mode(tables.departures(spark, folder))


def traffic_band_per_direction(spark: SparkSession, folder: str) -> DataFrame:
    return transit.traffic_band_per_direction(tables.departures(spark, folder))


def traffic_band_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return transit.traffic_band_by_mode(tables.departures(spark, folder))


def station_hour_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return transit.station_hour_traffic_report(tables.departures(spark, folder))


def mode_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transit.mode_hour_counts(tables.departures(spark, folder))


def top_k_tram_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return transit.top_k_stations(tables.departures(spark, folder), k, mode="tram")


def top_k_bus_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return transit.top_k_stations(tables.departures(spark, folder), k, mode="bus")


def station_pair_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled minutes between consecutive stations per line."""
    return transit.station_pair_travel_time(tables.departures(spark, folder))


def station_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the network of consecutive stops."""
    stops = graph.distinct_stops(tables.departures(spark, folder))
    comps = graph.connected_components(graph.stations(stops), graph.undirected_links(stops))
    return graph.component_sizes(comps)


def station_hops_from_hub(spark: SparkSession, folder: str, source: str = HUB_STATION) -> DataFrame:
    """Fewest links from the hub station to every reachable station."""
    stops = graph.distinct_stops(tables.departures(spark, folder))
    return graph.hops_from(graph.stations(stops), graph.undirected_links(stops), source)


def station_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Damped random-walk rank of each station on the directed network."""
    departures = tables.departures(spark, folder)
    return graph.page_rank(graph.stations(departures), graph.directed_links(departures))


def _is_late_patch() -> Column:
    return file_own_name(F.col("file_name")) == "late_patch.csv"


def departure_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per station and hour to expect once late courses have joined the
    current timetable, of which only their number is known. Stations and hours that
    only late courses serve have a row too, with nothing to expect there."""
    departures = tables.departures(spark, folder)
    n_courses = departures.select("course").distinct().count()
    forecast = learn.departure_forecast(departures.where(~_is_late_patch()), n_courses)
    served = departures.select("station", "hour").distinct()
    return served.join(forecast, ["station", "hour"], "left").fillna(0, ["n_current", "n_forecast"])


def departure_count_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast from the regular files beside the actual departures of the late
    courses and of the revised timetable."""
    departures = tables.departures(spark, folder)
    is_late = _is_late_patch()
    targets = {
        "late_patch": departures.where(is_late),
        "revision": timetable.departures(tables.lines(spark, folder, tables.TIMETABLE_REVISION)),
    }
    late, revision = (
        learn.forecast_accuracy(departures.where(~is_late), target).select(F.lit(name).alias("target"), "*") for name, target in targets.items()
    )
    return late.unionByName(revision)


# DuckDB SQL stating each query's result over the line tables.

_BAND = "CASE WHEN {x} <= 8 THEN 'faible' WHEN {x} <= 18 THEN 'moyen' WHEN {x} > 18 THEN 'fort' END"
_MODE = "CASE WHEN line <= 4 THEN 'tram' ELSE 'bus' END"

LINE_HOUR_COUNTS_SQL = f"SELECT line, hour, count(*) AS n FROM ({tables.DEPARTURES_SQL}) GROUP BY line, hour"
ALL_STATION_LINE_HOUR_COUNTS_SQL = (
    f"SELECT station, line, hour, count(*) AS n FROM ({tables.DEPARTURES_SQL}) GROUP BY station, line, hour"
)
STATION_COUNTS_SQL = f"SELECT station, count(*) AS n FROM ({tables.DEPARTURES_SQL}) GROUP BY station"
STATION_COUNTS_BY_MODE_SQL = (
    f"SELECT station, {_MODE} AS mode, count(*) AS n FROM ({tables.DEPARTURES_SQL}) GROUP BY station, mode"
)
STATION_HOUR_TRAFFIC_REPORT_SQL = f"""
SELECT station, hour, n, tram_n, bus_n, {_BAND.format(x='n')} AS band, {_BAND.format(x='n // 2')} AS direction_band,
       {_BAND.format(x='nullif(tram_n, 0)')} AS tram_band, {_BAND.format(x='nullif(bus_n, 0)')} AS bus_band
FROM (SELECT station, hour, count(*) AS n, count(*) FILTER (WHERE line <= 4) AS tram_n,
             count(*) FILTER (WHERE line > 4) AS bus_n
      FROM ({tables.DEPARTURES_SQL}) GROUP BY station, hour)
"""
TRAFFIC_BAND_PER_DIRECTION_SQL = (
    f"SELECT station, hour, n, direction_band AS band FROM ({STATION_HOUR_TRAFFIC_REPORT_SQL})"
)
TRAFFIC_BAND_BY_MODE_SQL = (
    f"SELECT station, hour, tram_n, bus_n, tram_band, bus_band FROM ({STATION_HOUR_TRAFFIC_REPORT_SQL})"
)
MODE_HOUR_COUNTS_SQL = f"""
SELECT {_MODE} AS mode, hour, count(*) AS n, count(DISTINCT station) AS n_stations, count(DISTINCT course) AS n_courses
FROM ({tables.DEPARTURES_SQL}) GROUP BY mode, hour
"""
_TOP_STATIONS = """
SELECT station, n, row_number() OVER (ORDER BY n DESC, station) AS position
FROM (SELECT station, count(*) AS n FROM ({dep}) {where} GROUP BY station)
QUALIFY position <= 10
"""
TOP_K_TRAM_STATIONS_SQL = _TOP_STATIONS.format(dep=tables.DEPARTURES_SQL, where="WHERE line <= 4")
TOP_K_BUS_STATIONS_SQL = _TOP_STATIONS.format(dep=tables.DEPARTURES_SQL, where="WHERE line > 4")
TOP_STATIONS_SQL = _TOP_STATIONS.format(dep=tables.DEPARTURES_SQL, where="")
TRAFFIC_BAND_SQL = f"SELECT station, hour, n, band FROM ({STATION_HOUR_TRAFFIC_REPORT_SQL})"
STATION_LINE_HOUR_COUNTS_SQL = (
    f"SELECT line, hour, count(*) AS n FROM ({tables.DEPARTURES_SQL}) "
    f"WHERE station = '{HUB_STATION}' GROUP BY line, hour"
)

STATION_PAIR_TRAVEL_TIME_SQL = f"""
WITH stops AS (
  SELECT DISTINCT course, stop_sequence, station, line,
         CASE WHEN len(string_split(departure_time, ':')) = 3
               AND try_cast(string_split(departure_time, ':')[2] AS INTEGER) < 60
               AND try_cast(string_split(departure_time, ':')[3] AS INTEGER) < 60
              THEN try_cast(string_split(departure_time, ':')[1] AS INTEGER) * 3600
                 + try_cast(string_split(departure_time, ':')[2] AS INTEGER) * 60
                 + try_cast(string_split(departure_time, ':')[3] AS INTEGER) END AS t
  FROM ({tables.DEPARTURES_SQL})
)
SELECT a.line, a.station AS from_station, b.station AS to_station, count(*) AS n_trips,
       min((b.t - a.t) / 60.0) AS min_minutes, avg((b.t - a.t) / 60.0) AS avg_minutes,
       max((b.t - a.t) / 60.0) AS max_minutes
FROM stops a JOIN stops b ON a.course = b.course AND b.stop_sequence = a.stop_sequence + 1 AND a.line = b.line
WHERE a.t IS NOT NULL AND b.t IS NOT NULL
GROUP BY a.line, a.station, b.station
"""
