"""Property checks of the text expressions against plain Python on random
lines (quotes, separators, Unicode spaces), many lines per Spark job."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linefold.functions import text
from tests import brute

CSV_ALPHABET = st.sampled_from(list("ab ,\"x\t;\u00e9\u00a0"))
TOKEN_ALPHABET = st.sampled_from(list("ab \t\n\x0b\x0c\r,.\u00e9\u00a0\u2003\u0301"))

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(CSV_ALPHABET, max_size=30), min_size=1, max_size=200))
def test_split_outside_quotes_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {
        r["i"]: (r["f"], r["odd"])
        for r in df.select(
            "i",
            F.transform(text.split_outside_quotes(F.col("v")), lambda x: text.unquote(x)).alias("f"),
            text.has_unclosed_quote(F.col("v")).alias("odd"),
        ).collect()
    }
    for i, v in enumerate(lines):
        fields, unclosed = brute.split_quoted(v)
        assert got[i][1] == unclosed
        if not unclosed:
            assert got[i][0] == [brute.unquote(f) for f in fields]


@SETTINGS
@given(st.lists(st.text(TOKEN_ALPHABET, max_size=40), min_size=1, max_size=200))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", text.tokens(F.col("v")).alias("t")).collect()}
    for i, v in enumerate(lines):
        assert got[i] == brute.TOKEN.findall(v)
