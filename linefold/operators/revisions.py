"""Comparing and checking timetables, course by course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.functions.values import parse_clock


def revision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a revision does to each course: course, status, calls_before,
    calls_after, calls_kept.

    A call is a distinct stop code and departure time of a course (``06:05:00`` and
    ``6:05:00`` are one time). A course is ``added`` or ``withdrawn`` if only one
    timetable has it, ``unchanged`` if both have the same calls, ``retimed`` if only
    times differ, and ``rerouted`` if it serves other stops. Swapping the timetables
    swaps ``added`` with ``withdrawn`` and nothing else.
    """
    time = F.regexp_replace("departure_time", "^0([0-9]):", "$1:").alias("time")
    sides = [
        rows.select("course", "stop_code", time, F.lit(is_before).alias("before"), F.lit(not is_before).alias("after"))
        for rows, is_before in ((before, True), (after, False))
    ]
    calls = sides[0].unionByName(sides[1]).groupBy("course", "stop_code", "time").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    count = {"calls_before": F.col("before"), "calls_after": F.col("after"), "calls_kept": F.col("before") & F.col("after")}
    stops = calls.groupBy("course", "stop_code").agg(
        *(F.count_if(found).alias(name) for name, found in count.items()),
        (F.max("before") & F.max("after")).alias("on_both"),
    )
    courses = stops.groupBy("course").agg(*(F.sum(name).alias(name) for name in count), F.min("on_both").alias("same_stops"))
    n_before, n_after, n_kept = (F.col(name) for name in count)
    status = (
        F.when(n_before == 0, "added")
        .when(n_after == 0, "withdrawn")
        .when((n_kept == n_before) & (n_kept == n_after), "unchanged")
        .when(F.col("same_stops"), "retimed")
        .otherwise("rerouted")
    )
    return courses.select("course", status.alias("status"), *count)


def timetable_problems(departures: DataFrame) -> DataFrame:
    """Faults that no single line shows: problem, subject, n (how often).

    * ``missing_stop``: stop numbers from 1 to the course's last one that it lacks;
    * ``conflicting_stop``: stop numbers of a course with several stop codes or times;
    * ``running_back``: stop numbers of a course with a time before an earlier stop's;
    * ``station_spelling``: station names of a stop code, where it has several.

    Rows without a real time take no part in comparing times.
    """
    stops = (
        departures.withColumn("time", parse_clock(F.col("departure_time")))
        .groupBy("course", "stop_sequence")
        .agg(
            F.min("time").alias("earliest"), F.max("time").alias("latest"),
            (F.min("stop_code") != F.max("stop_code")).alias("moved"),
        )
    )
    passed = Window.partitionBy("course").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, -1)
    faults = stops.withColumn("passed", F.max("latest").over(passed)).groupBy("course").agg(
        (F.max("stop_sequence") - F.count_if(F.col("stop_sequence") >= 1)).alias("missing_stop"),
        F.count_if(F.col("moved") | F.coalesce(F.col("earliest") != F.col("latest"), F.lit(False))).alias("conflicting_stop"),
        F.count_if(F.col("earliest") < F.col("passed")).alias("running_back"),
    )
    kinds = ["missing_stop", "conflicting_stop", "running_back"]
    of_courses = faults.select(
        F.inline(F.array(*(F.struct(F.lit(k).alias("problem"), F.col("course").alias("subject"), F.col(k).cast("bigint").alias("n")) for k in kinds)))
    ).where(F.col("n") > 0)
    spellings = departures.select("stop_code", "station").distinct().groupBy("stop_code").agg(F.count(F.lit(1)).alias("n"))
    return of_courses.unionByName(
        spellings.where(F.col("n") > 1).select(F.lit("station_spelling").alias("problem"), F.col("stop_code").alias("subject"), "n")
    )
