"""What the end-to-end programs share: reading inputs, ingest and stored results.

A program takes an input (a line table, or a folder of text files with
``input_format='text'`` in the given ``encoding``), an output prefix, a run id and
its parameters. Every folder it writes starts with ``<prefix>-<run_id>``, and an
existing folder is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from linefold.plans.ingest import ingest_shop_lines, ingest_timetable_lines
from linefold.session import new_run_id, work_path
from linefold.sources import lines as line_io
from linefold.sources import textio


def read_input(spark: SparkSession, path: str, input_format: str = "lines", encoding: str = "UTF-8") -> DataFrame:
    """Lines of a program's input: a Parquet line table or a text folder."""
    if input_format == "lines":
        return line_io.read_line_table(spark, path)
    if input_format == "text":
        return line_io.read_text_files(spark, path, encoding)
    raise ValueError("input_format must be 'lines' or 'text'")


def output_of(output_prefix: str, run_id: str | None) -> str:
    """The folder of a run; a new run id is made up where none is given."""
    return textio.output_folder(output_prefix, run_id or new_run_id())


def ingested_sales(spark: SparkSession, input_path: str, out: str, input_format: str, encoding: str) -> DataFrame:
    """Typed sales rows, stored with the quarantined lines in ``<out>-ingest``."""
    return ingest_shop_lines(spark, read_input(spark, input_path, input_format, encoding), f"{out}-ingest")[0]


def ingested_departures(
    spark: SparkSession, input_path: str, out: str, input_format: str, encoding: str, part: str = "ingest",
) -> DataFrame:
    """Typed departures, stored with the quarantined lines in ``<out>-ingest``."""
    return ingest_timetable_lines(spark, read_input(spark, input_path, input_format, encoding), f"{out}-{part}")[0]


def stored(result: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Compute ``result`` once into a new Parquet folder and return what it holds."""
    writer = result.write.mode("errorifexists")
    (writer.partitionBy(split_by) if split_by else writer).parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path).select(*result.columns)


def stored_with_text(result: DataFrame, line: Column, out: str) -> DataFrame:
    """Compute ``result`` once into ``<out>-table``, write its text lines to ``out``
    from there, and return the stored table."""
    table = stored(result, f"{out}-table")
    textio.write_lines(table, line, out)
    return table


def job_prefix(spark: SparkSession, name: str) -> str:
    """Where a job over a tables folder keeps its outputs."""
    return work_path(spark, "jobs", name)
