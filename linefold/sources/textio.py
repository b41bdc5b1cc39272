"""Text results: key-tab-value sinks and readers for saved results.

Results are written as plain lines with ``write.text`` (never the CSV writer,
which would quote, escape and trim) into a new folder named by a prefix and a
run id; an existing folder is never overwritten. Readers accept the trailing
tab that key-only saved results carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.labels import double_text


def output_folder(prefix: str, run_id: str) -> str:
    """Folder of one run: ``<prefix>-<run_id>``."""
    return f"{prefix.rstrip('/')}-{run_id}"


def write_lines(df: DataFrame, line: Column, path: str) -> str:
    """Write one text line per row to a new folder and return its path.

    Fails if the folder exists. Every partition writes its own part file, so
    the write is as parallel as the data.
    """
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def key_value_line(key: Column, value: Column | None = None) -> Column:
    """``key<TAB>value``, or just ``key`` with no trailing tab; NULLs are
    written as empty text so fields never shift."""
    key_text = F.coalesce(key.cast("string"), F.lit(""))
    if value is None:
        return key_text
    return F.concat(key_text, F.lit("\t"), F.coalesce(value.cast("string"), F.lit("")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a result folder as non-blank lines (``value``)."""
    return spark.read.text(folder).where(F.col("value") != "")


# Saved per-customer profit: 'customer_id,customer_name,abs_profit<TAB>'.


def profit_line(customer_id: Column, customer_name: Column, abs_profit: Column) -> Column:
    return F.concat(customer_id, F.lit(","), customer_name, F.lit(","), double_text(abs_profit), F.lit("\t"))


def parse_profit_lines(lines: DataFrame) -> DataFrame:
    """customer_id before the first ',', abs_profit between the last ',' and
    the tab (spaces ignored), customer_name in between, commas and all."""
    body = F.regexp_replace(F.col("value"), "\t$", "")
    cid = F.substring_index(body, ",", 1)
    amount = F.substring_index(body, ",", -1)
    name_len = F.length(body) - F.length(cid) - F.length(amount) - 2
    return lines.select(
        cid.alias("customer_id"),
        F.substring(body, F.length(cid) + 2, name_len).alias("customer_name"),
        F.regexp_replace(amount, " ", "").cast("double").alias("abs_profit"),
    )


def read_saved_profits(spark: SparkSession, folder: str) -> DataFrame:
    return parse_profit_lines(read_lines(spark, folder))


# Saved per-station counts: 'station,<TAB>n'.


def count_line(key: Column, n: Column) -> Column:
    return F.concat(key, F.lit(",\t"), n.cast("string"))


def parse_count_lines(lines: DataFrame, key_name: str = "station") -> DataFrame:
    """Key before the last ',' of the text before the last tab; count after it."""
    value = F.col("value")
    n_text = F.substring_index(value, "\t", -1)
    head = F.expr("substring(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    key = F.regexp_replace(head, ",$", "")
    return lines.select(
        key.alias(key_name),
        F.regexp_replace(n_text, r"\s", "").cast("bigint").alias("n"),
    )


def read_saved_counts(spark: SparkSession, folder: str, key_name: str = "station") -> DataFrame:
    return parse_count_lines(read_lines(spark, folder), key_name)
