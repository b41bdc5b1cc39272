"""Line tables: one row per physical line of a source file.

A line table has ``file_name`` (path of the source file), ``line_no`` (1-based
line number within that file) and the line itself, ``value`` as text or ``raw``
as bytes when the encoding must be chosen later. Every parser in this package
takes a line table, so it does not matter whether the lines came from a
columnar table written by an ingest system or straight from text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.session import shared_dir

LINE_KEY = ["file_name", "line_no"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def decode_lines(raw_lines: DataFrame, encoding: str, raw_col: str = "raw") -> DataFrame:
    """Turn a byte line table into a text line table with the given encoding
    (for ISO-8859-1 every byte is one character, so nothing is replaced)."""
    others = [c for c in raw_lines.columns if c != raw_col]
    return raw_lines.select(*others, F.decode(F.col(raw_col), encoding).alias("value"))


def read_text_files(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    path_glob: str | None = None,
) -> DataFrame:
    """Read every file below ``folder`` as a line table, whatever its extension.

    A line ends at a line feed, a carriage return or the two together, and nowhere
    else; after the last line end there is no further line, and blank lines count.
    Text is decoded with ``encoding``, which must write line ends as single bytes
    (UTF-16 and UTF-32 don't and are refused); bytes that it doesn't define are an
    error, never replaced. A UTF-8 byte order mark at the start of a file is dropped.
    Lines are numbered from 1 in every file. A large file is read by several tasks:
    lines are numbered within each split and shifted by the lines of earlier splits.
    """
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        raise ValueError(f"{encoding} can't be read line by line; convert the files to UTF-8 first")
    shared_dir(spark)
    reader = spark.read.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    split = ["file_name", "_start"]
    lines = (
        reader.text(folder)
        .select(
            url_text(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
            F.decode(F.col("value").cast("binary"), encoding).alias("value"),
        )
        .checkpoint()
    )
    splits = lines.groupBy(*split).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(offsets, split).select(
        "file_name", (F.col("_row") + F.col("_shift") + 1).alias("line_no"), "value"
    )


def url_text(url: Column) -> Column:
    """The text that a URL spells with percent signs; a plus sign stands for itself."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def is_blank(value: Column) -> Column:
    """An empty line (whitespace is content)."""
    return value == F.lit("")
