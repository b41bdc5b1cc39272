"""Passengers and vehicles on the timetable: reachable stations, connections,
periods of service and the vehicles a day needs.

All of these work on *calls*: timetable rows whose departure time is a real
``H:MM:SS`` or ``HH:MM:SS`` time, in seconds after midnight. A service day has at
most 360,000 such seconds, so once rows are combined per station (or stop) and
second, a window over one station stays small, however many departures it has.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.functions.labels import transport_mode
from linefold.functions.values import parse_clock
from linefold.session import shared_dir

#: Most stations whose arrival times are sent to every executor (about 50 MB).
BROADCAST_STATIONS = 500_000


def timed_calls(departures: DataFrame) -> DataFrame:
    """Departures with a real time, as ``time`` in seconds after midnight; repeats kept."""
    return departures.withColumn("time", parse_clock(F.col("departure_time"))).where(F.col("time").isNotNull())


def earliest_arrivals(departures: DataFrame, source: str, start: int) -> DataFrame:
    """station, arrival: the earliest time each station can be reached from
    ``source`` when setting out at ``start`` (seconds after midnight).

    A ride leads from one call of a course to a later one (greater stop number, no
    earlier time). Changing takes no time and may happen any number of times.
    Stations out of reach have no row; an unknown source gives an empty result.

    Each step boards every course that calls at a station whose arrival time has
    just improved, and rides it to all later calls: within a course, a call is
    reached if the earliest boarding before it isn't later than the call. That is a
    running minimum, so no pairs of calls are formed. Steps repeat until no arrival
    improves, one more than the changes that the longest useful journey needs. The
    calls are kept by course, so a step shuffles only one row per station and task.
    """
    shared_dir(departures.sparkSession)
    calls = (
        timed_calls(departures)
        .select("course", "stop_sequence", "station", "time")
        .repartition("course")
        .distinct()
        # unlike a checkpoint, this remembers how the rows are partitioned
        .persist(StorageLevel.DISK_ONLY)
    )
    calls.count()
    found = calls.where(F.col("station") == source).limit(1).select("station", F.lit(start).cast("bigint").alias("arrival"))
    found = found.withColumn("improved", F.lit(True)).checkpoint()
    earlier = Window.partitionBy("course").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    while n_improved := found.where("improved").count():
        reached_at = found.where("improved").select("station", "arrival")
        if n_improved <= BROADCAST_STATIONS:
            reached_at = F.broadcast(reached_at)
        boarded = F.when(F.col("time") >= F.col("arrival"), F.col("time"))
        rides = calls.join(reached_at, "station", "left").select("course", "stop_sequence", "station", "time", boarded.alias("boarded"))
        arrivals = (
            rides.withColumn("boarded", F.min("boarded").over(earlier))
            .where(F.col("boarded") <= F.col("time"))
            .groupBy("station")
            .agg(F.min("time").alias("ridden"))
        )
        better = F.col("arrival").isNull() | (F.col("ridden") < F.col("arrival"))
        found = (
            found.drop("improved")
            .join(arrivals, "station", "full")
            .select("station", F.least("arrival", "ridden").alias("arrival"), F.coalesce(better, F.lit(False)).alias("improved"))
            .checkpoint()
        )
    calls.unpersist()
    return found.select("station", "arrival")


def connection_waits(departures: DataFrame, max_wait: int = 900) -> DataFrame:
    """For every timed departure, the next one of another line at its station.

    Looks from the departure itself to ``max_wait`` seconds later, both included;
    of several lines leaving then, the lowest counts. Without one, next_line,
    next_departure and wait are NULL. Rows: file_name, line_no, station, line,
    departure, next_line, next_departure, wait.

    Rows are combined per station and second, keeping the two lowest lines. Where
    one line leaves alone, the next other line comes with the next second whose
    lines differ, so a running minimum from the end of the day finds it.
    """
    calls = timed_calls(departures)
    seconds = (
        calls.groupBy("station", "time", "line").agg(F.lit(1))
        .groupBy("station", "time")
        .agg(F.min("line").alias("first"), F.get(F.sort_array(F.collect_set("line")), F.lit(1)).alias("second"))
    )
    by_time = Window.partitionBy("station").orderBy("time")
    alone = F.col("second").isNull()
    same = alone & F.lag(alone).over(by_time) & (F.lag("first").over(by_time) == F.col("first"))
    change = F.when(~F.coalesce(same, F.lit(False)), F.struct("time", "first", "second"))
    after = Window.partitionBy("station").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("change", change).withColumn("next", F.min("change").over(after))

    def other(first, second):
        return F.when(first == F.col("line"), second).otherwise(first)

    now = other(F.col("first"), F.col("second"))
    later = F.col("next.time") - F.col("time") <= max_wait
    matched = calls.select("file_name", "line_no", "station", "line", "time").join(seconds.drop("change"), ["station", "time"])
    found = matched.select(
        "file_name", "line_no", "station", "line", F.col("time").alias("departure"),
        F.when(now.isNotNull(), now).when(later, other(F.col("next.first"), F.col("next.second"))).alias("next_line"),
        F.when(now.isNotNull(), F.col("time")).when(later, F.col("next.time")).alias("next_departure"),
    )
    return found.withColumn("wait", F.col("next_departure") - F.col("departure"))


def service_blocks(departures: DataFrame, max_gap: int = 3600) -> DataFrame:
    """station, first_departure, last_departure, n: periods in which no two
    successive departures of a station lie more than ``max_gap`` seconds apart."""
    seconds = timed_calls(departures).groupBy("station", "time").agg(F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("station").orderBy("time")
    starts = F.coalesce((F.col("time") - F.lag("time").over(by_time) > max_gap).cast("int"), F.lit(1))
    blocks = seconds.withColumn("starts", starts).withColumn("block", F.sum("starts").over(by_time))
    return (
        blocks.groupBy("station", "block")
        .agg(F.min("time").alias("first_departure"), F.max("time").alias("last_departure"), F.sum("n").alias("n"))
        .drop("block")
    )


def course_ends(departures: DataFrame) -> DataFrame:
    """One row per course: mode, and the stop and time where it starts and ends.

    It starts at the lowest stop number (then the earliest time, smallest stop code,
    lowest line) and ends at the highest (then the latest time, smallest stop code).
    Its first line gives the mode. Courses that don't end later than they start are
    left out.
    """
    courses = timed_calls(departures).groupBy("course").agg(
        F.min(F.struct("stop_sequence", "time", "stop_code", "line")).alias("start"),
        F.min(F.struct(-F.col("stop_sequence"), (-F.col("time")).alias("before"), F.col("stop_code"))).alias("end"),
    )
    return courses.select(
        "course", transport_mode(F.col("start.line")).alias("mode"),
        F.col("start.stop_code").alias("start_stop"), F.col("start.time").alias("start_time"),
        F.col("end.stop_code").alias("end_stop"), (-F.col("end.before")).alias("end_time"),
    ).where(F.col("end_time") > F.col("start_time"))


def fleet_needed(departures: DataFrame) -> DataFrame:
    """mode, stop_code, n_starts, n_ends, n_vehicles: the fewest vehicles that must
    stand at each stop before the day for all courses to run without empty runs.

    A vehicle goes on with any course of its mode that starts where it has arrived,
    then or later. So a stop needs as many as its starts ever run ahead of its ends.
    """
    shared_dir(departures.sparkSession)
    courses = course_ends(departures).checkpoint()
    starts = courses.selectExpr("mode", "start_stop as stop_code", "start_time as time", "1 as starts", "0 as ends")
    ends = courses.selectExpr("mode", "end_stop as stop_code", "end_time as time", "0 as starts", "1 as ends")
    seconds = starts.unionByName(ends).groupBy("mode", "stop_code", "time").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    missing = F.sum(F.col("starts") - F.col("ends")).over(Window.partitionBy("mode", "stop_code").orderBy("time"))
    return seconds.withColumn("missing", missing).groupBy("mode", "stop_code").agg(
        F.sum("starts").alias("n_starts"), F.sum("ends").alias("n_ends"), F.greatest(F.max("missing"), F.lit(0)).alias("n_vehicles")
    )
