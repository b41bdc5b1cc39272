"""A search index of text files.

Words are maximal runs of Unicode letters, combining marks and digits,
lower-cased and in composed form (NFC). So ``Café,`` and ``CAFÉ`` are one word
however their accents are encoded, and ``cafe`` is another.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linefold.session import shared_dir

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
#: Text whose characters all lie below U+0300 is in composed form already.
MAY_CHANGE = r"[\x{300}-\x{10FFFF}]"


@F.pandas_udf(StringType())
def _composed(words: pd.Series) -> pd.Series:
    return words.map(lambda word: unicodedata.normalize("NFC", word))


def file_words(lines: DataFrame) -> DataFrame:
    """word, file_name, n: occurrences of each word in each file.

    Spark has no function for composed form. So spellings are counted first, and
    each distinct one that might change is composed once.
    """
    shared_dir(lines.sparkSession)
    spelt = lines.select("file_name", F.explode(F.regexp_extract_all("value", F.lit(WORD_PATTERN), 0)).alias("word"))
    counts = spelt.groupBy(F.lower("word").alias("word"), "file_name").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    odd = counts.where(F.col("word").rlike(MAY_CHANGE)).select("word").distinct().withColumn("composed", _composed("word"))
    changed = odd.where(F.col("composed") != F.col("word"))
    return (
        counts.join(changed, "word", "left")
        .groupBy(F.coalesce("composed", "word").alias("word"), "file_name")
        .agg(F.sum("n").alias("n"))
    )


def search_index(lines: DataFrame) -> DataFrame:
    """word, file_name, n, n_files, weight: which files hold a word, how often, and
    how telling it is for each: ``n * ln(files / files with the word)``.

    Only files with at least one word count. Words of all files stay, with weight 0.
    """
    shared_dir(lines.sparkSession)
    found = file_words(lines).checkpoint()
    n_all = found.select("file_name").distinct().count()
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_files"))
    return found.join(spread, "word").select("word", "file_name", "n", "n_files", weight.alias("weight"))


def search(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """file_name, score: the ``k`` files that the words of ``text`` tell most about.

    Files that hold more of the weight come first, then the smaller name.
    """
    question = index.sparkSession.createDataFrame([("question", text)], "file_name string, value string")
    wanted = [row["word"] for row in file_words(question).collect()]
    hits = index.where(F.col("word").isin(*wanted)).groupBy("file_name").agg(F.sum("weight").alias("score"))
    return hits.orderBy(F.desc("score"), "file_name").limit(k)
