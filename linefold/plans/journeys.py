"""Programs and queries that plan journeys and service on the timetable, and
compare or check timetables.

The ``run_*`` programs take an input (see :mod:`linefold.plans.programs`), store
typed and quarantined lines beside their result, and write the result as a Parquet
table to the new folder ``<prefix>-<run_id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linefold.operators import journeys, revisions
from linefold.plans import tables
from linefold.plans.jobs import DEFAULT_STATION
from linefold.plans.programs import ingested_departures, job_prefix, output_of, stored


def clock_seconds(text: str) -> int:
    """Seconds after midnight of an ``H:MM:SS`` time."""
    hours, minutes, seconds = map(int, text.split(":"))
    return hours * 3600 + minutes * 60 + seconds


def run_earliest_arrivals(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    source: str = DEFAULT_STATION, start: str = "08:00:00", input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """The earliest time each station can be reached from ``source`` after ``start``."""
    out = output_of(output_prefix, run_id)
    departures = ingested_departures(spark, input_path, out, input_format, encoding)
    return stored(journeys.earliest_arrivals(departures, source, clock_seconds(start)), out)


def run_fleet_needed(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Trams and buses that must stand at each stop before the service day."""
    out = output_of(output_prefix, run_id)
    return stored(journeys.fleet_needed(ingested_departures(spark, input_path, out, input_format, encoding)), out)


def run_timetable_check(
    spark: SparkSession, input_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """Faults of a timetable that no single line shows, before it is published."""
    out = output_of(output_prefix, run_id)
    return stored(revisions.timetable_problems(ingested_departures(spark, input_path, out, input_format, encoding)), out)


def run_revision_changes(
    spark: SparkSession, before_path: str, after_path: str, output_prefix: str, run_id: str | None = None,
    input_format: str = "lines", encoding: str = "UTF-8",
) -> DataFrame:
    """What a revised timetable changes, course by course. The lines of both
    timetables are stored in ``<out>-before`` and ``<out>-after``."""
    out = output_of(output_prefix, run_id)
    before = ingested_departures(spark, before_path, out, input_format, encoding, "before")
    after = ingested_departures(spark, after_path, out, input_format, encoding, "after")
    return stored(revisions.revision_changes(before, after), out)


# Runs over a tables folder ---------------------------------------------------


def earliest_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_earliest_arrivals(spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "earliest_arrivals"))


def fleet_needed_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_fleet_needed(spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "fleet_needed"))


def timetable_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_timetable_check(spark, tables.table_path(folder, tables.TIMETABLE), job_prefix(spark, "timetable_check"))


def timetable_revision_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    paths = [tables.table_path(folder, name) for name in (tables.TIMETABLE, tables.TIMETABLE_REVISION)]
    return run_revision_changes(spark, *paths, job_prefix(spark, "revision_changes"))


def connection_waits(spark: SparkSession, folder: str, max_wait: int = 900) -> DataFrame:
    """The next departure of another line within 15 minutes of every departure."""
    return journeys.connection_waits(tables.departures(spark, folder), max_wait)


def station_service_blocks(spark: SparkSession, folder: str, max_gap: int = 3600) -> DataFrame:
    """Periods in which a station is served without a break of over an hour."""
    return journeys.service_blocks(tables.departures(spark, folder), max_gap)


# DuckDB SQL stating each query's result over the line tables.

CALLS_SQL = f"""
SELECT *, CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
          + CAST(split_part(departure_time, ':', 3) AS BIGINT) AS time
FROM ({tables.DEPARTURES_SQL}) WHERE regexp_full_match(departure_time, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]')
"""
EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE calls AS (SELECT DISTINCT course, stop_sequence, station, time FROM ({CALLS_SQL})),
rides AS (SELECT DISTINCT a.station AS origin, a.time AS leaves, b.station AS target, b.time AS arrives
          FROM calls a JOIN calls b ON a.course = b.course AND b.stop_sequence > a.stop_sequence AND b.time >= a.time),
reached(station, arrival) AS (
  SELECT DISTINCT station, 8 * 3600 FROM calls WHERE station = '{DEFAULT_STATION}'
  UNION
  SELECT target, arrives FROM reached JOIN rides ON origin = station AND leaves >= arrival
)
SELECT station, min(arrival) AS arrival FROM reached GROUP BY station
"""
CONNECTION_WAITS_SQL = f"""
WITH calls AS (SELECT * FROM ({CALLS_SQL})), seconds AS (SELECT DISTINCT station, line, time FROM calls),
found AS (
  SELECT a.station, a.line, a.time, min((b.time, b.line)) AS next
  FROM seconds a JOIN seconds b ON a.station = b.station AND a.line <> b.line AND b.time BETWEEN a.time AND a.time + 900
  GROUP BY ALL
)
SELECT file_name, line_no, station, line, time AS departure, next[2] AS next_line, next[1] AS next_departure, next[1] - time AS wait
FROM calls LEFT JOIN found USING (station, line, time)
"""
STATION_SERVICE_BLOCKS_SQL = f"""
SELECT station, min(time) AS first_departure, max(time) AS last_departure, count(*) AS n FROM (
  SELECT station, time, sum(starts) OVER (PARTITION BY station ORDER BY time, place ROWS UNBOUNDED PRECEDING) AS block FROM (
    SELECT station, time, place, CASE WHEN time - before <= 3600 THEN 0 ELSE 1 END AS starts FROM (
      SELECT station, time, row_number() OVER w AS place, lag(time) OVER w AS before FROM ({CALLS_SQL})
      WINDOW w AS (PARTITION BY station ORDER BY time, file_name, line_no, course)
    )
  )
) GROUP BY station, block
"""
TIMETABLE_REVISION_CHANGES_SQL = f"""
WITH calls AS (
  SELECT course, stop_code, time, bool_or(b) AS before, bool_or(NOT b) AS after FROM (
    SELECT course, stop_code, regexp_replace(departure_time, '^0([0-9]):', '\\1:') AS time, true AS b FROM ({tables.DEPARTURES_SQL})
    UNION ALL
    SELECT course, stop_code, regexp_replace(departure_time, '^0([0-9]):', '\\1:'), false
    FROM ({tables.DEPARTURES_SQL.replace(tables.TIMETABLE, tables.TIMETABLE_REVISION)})
  ) GROUP BY ALL
)
SELECT course, count(*) FILTER (WHERE before) AS calls_before, count(*) FILTER (WHERE after) AS calls_after,
       count(*) FILTER (WHERE before AND after) AS calls_kept,
       CASE WHEN calls_before = 0 THEN 'added' WHEN calls_after = 0 THEN 'withdrawn'
            WHEN calls_kept = count(*) THEN 'unchanged'
            WHEN list_sort(list(DISTINCT stop_code) FILTER (WHERE before)) = list_sort(list(DISTINCT stop_code) FILTER (WHERE after))
            THEN 'retimed' ELSE 'rerouted' END AS status
FROM calls GROUP BY course
"""
FLEET_NEEDED_SQL = f"""
WITH courses AS (
  SELECT s.course, CASE WHEN s.line < 5 THEN 'tram' ELSE 'bus' END AS mode, s.stop_code AS s_stop, s.time AS s_time,
         e.stop_code AS e_stop, e.time AS e_time
  FROM (SELECT DISTINCT ON (course) * FROM ({CALLS_SQL}) ORDER BY course, stop_sequence, time, stop_code, line) s
  JOIN (SELECT DISTINCT ON (course) * FROM ({CALLS_SQL}) ORDER BY course, stop_sequence DESC, time DESC, stop_code) e USING (course)
  WHERE e.time > s.time
), events AS (
  SELECT mode, s_stop AS stop_code, s_time AS time, 1 AS change FROM courses UNION ALL SELECT mode, e_stop, e_time, -1 FROM courses
)
SELECT mode, stop_code, count(*) FILTER (WHERE change = 1) AS n_starts, count(*) FILTER (WHERE change = -1) AS n_ends,
       greatest(max(missing), 0) AS n_vehicles
FROM (SELECT *, sum(change) OVER (PARTITION BY mode, stop_code ORDER BY time, change ROWS UNBOUNDED PRECEDING) AS missing FROM events)
GROUP BY mode, stop_code
"""
TIMETABLE_CONSISTENCY_SQL = f"""
WITH stops AS (
  SELECT course, stop_sequence AS place, min(time) AS earliest, max(time) AS latest, count(DISTINCT stop_code) AS codes,
         count(DISTINCT time) AS times
  FROM (SELECT d.*, c.time FROM ({tables.DEPARTURES_SQL}) d LEFT JOIN (SELECT DISTINCT departure_time, time FROM ({CALLS_SQL})) c
        USING (departure_time))
  GROUP BY ALL
)
SELECT 'missing_stop' AS problem, course AS subject, max(place) - count(*) FILTER (WHERE place >= 1) AS n FROM stops GROUP BY course HAVING n > 0
UNION ALL
SELECT 'conflicting_stop', course, count(*) FROM stops WHERE codes > 1 OR times > 1 GROUP BY course
UNION ALL
SELECT 'running_back', course, count(*) FROM stops a
WHERE EXISTS (SELECT 1 FROM stops b WHERE b.course = a.course AND b.place < a.place AND b.latest > a.earliest) GROUP BY course
UNION ALL
SELECT 'station_spelling', stop_code, count(DISTINCT station) AS n FROM ({tables.DEPARTURES_SQL}) GROUP BY stop_code HAVING n > 1
"""
