"""Ranking, joins, sinks, sketches and graph operators on rows built here."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from linefold.operators import graph, joins, ranking, sketches
from linefold.sources import textio


@pytest.fixture()
def many_parts(spark):
    """Keep small sorted tables in several partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_positions_across_partitions(spark, many_parts):
    rng = random.Random(3)
    data = [(rng.choice(["a", "b", "É", "Z", "b,"]) + str(rng.randint(0, 500)), rng.randint(0, 9), i) for i in range(3000)]
    df = spark.createDataFrame(data, "w string, g int, i int").repartition(5)
    order = [F.col("w"), ranking.descending_number(F.col("g")), F.col("i")]
    assert ranking.sorted_parts(df, order).select("_part").distinct().count() > 1
    rows = ranking.with_position(df, order).collect()
    assert [r["position"] for r in rows] == list(range(1, 3001))
    expected = sorted(data, key=lambda t: (t[0].encode(), -t[1], t[2]))
    assert [r["i"] for r in rows] == [t[2] for t in expected]


def test_bottom_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", 9.0)], "customer_id string, abs_profit double")
    assert sorted(r["customer_id"] for r in ranking.bottom_k_by_distinct_value(df, "abs_profit", 2).collect()) == ["a", "b", "c"]
    assert sorted(r["customer_id"] for r in ranking.bottom_k_by_distinct_value(df, "abs_profit", 0).collect()) == ["a", "b"]
    with pytest.raises(TypeError):
        ranking.clamp_k(2.5)


def order_rows(spark, rows):
    return spark.createDataFrame(
        [(f"o.tbl", i + 1, ok, ck, Decimal(p), "c") for i, (ok, ck, p) in enumerate(rows)],
        "file_name string, line_no bigint, orderkey bigint, custkey bigint, totalprice decimal(18,2), comment string",
    )


def test_joins_on_small_tables(spark):
    cust = spark.createDataFrame([(1, "Ash, J"), (2, "Birch")], "custkey bigint, name string")
    ords = order_rows(spark, [(1, 1, "5.00"), (2, 1, "7.00"), (3, 3, "4.00")])
    left = {r[0]: (r[1], r[2]) for r in joins.customer_order_totals(cust, ords, "left").collect()}
    assert left == {1: ("Ash, J", 12.0), 2: ("Birch", 0.0)}
    full = {r[0]: (r[1], r[2]) for r in joins.customer_order_totals(cust, ords, "full").collect()}
    assert full == {1: ("Ash, J", 12.0), 2: ("Birch", 0.0), 3: ("", 4.0)}
    assert joins.customer_orders(cust, ords).count() == 2
    running = sorted((r["orderkey"], r["running_total"]) for r in joins.running_order_total(cust, ords).collect())
    assert running == [(1, Decimal("5.00")), (2, Decimal("12.00"))]


def test_running_totals_across_partitions_match_a_plain_cumulative_sum(spark, many_parts):
    rng = random.Random(5)
    # One dominant customer and a few small ones; repeated order keys included.
    rows = [(rng.randint(1, 400), 1 if rng.random() < 0.6 else rng.randint(2, 6), f"{rng.randint(1, 999)}.{rng.randint(0, 99):02d}")
            for _ in range(600)]
    rows += rows[:20]
    cust = spark.createDataFrame([(k, f"C{k}") for k in range(1, 7)], "custkey bigint, name string")
    ords = order_rows(spark, rows)
    got = {(r["line_no"]): r["running_total"] for r in joins.running_order_total(cust, ords).collect()}
    for i, (ok, ck, _) in enumerate(rows):
        expected = sum(Decimal(p) for (o, c, p) in rows if c == ck and o <= ok)
        assert got[i + 1] == expected


def test_saved_results_round_trip(spark, scratch):
    df = spark.createDataFrame([("AB-1", "Lee, Ann", 0.30000000000000004), ("CD-2", "", 12.5)],
                               "customer_id string, customer_name string, abs_profit double")
    path = textio.write_lines(df, textio.profit_line(F.col("customer_id"), F.col("customer_name"), F.col("abs_profit")),
                              f"{scratch}/profits")
    back = sorted(tuple(r) for r in textio.read_saved_profits(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    with pytest.raises(Exception):
        textio.write_lines(df, F.col("customer_id"), path)
    counts = spark.createDataFrame([("PORTE, DU", 3)], "station string, n bigint")
    saved = textio.write_lines(counts, textio.count_line(F.col("station"), F.col("n")), f"{scratch}/counts")
    assert [tuple(r) for r in textio.read_saved_counts(spark, saved).collect()] == [("PORTE, DU", 3)]
    keys = spark.createDataFrame([("",), ('a"b',)], "k string")
    written = textio.write_lines(keys, textio.key_value_line(F.col("k")), f"{scratch}/keys")
    assert sorted(r[0] for r in spark.read.text(written).collect()) == ["", 'a"b']


def test_heavy_hitters_bounds_with_truncation(spark):
    rng = random.Random(11)
    tokens = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(t,) for t in tokens], "word string").repartition(6)
    phi, eps = 0.02, 0.005
    got = dict((r[0], r[1]) for r in sketches.heavy_hitters(df, phi, eps).collect())
    exact, n = Counter(tokens), len(tokens)
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got
        if c < (phi - eps) * n:
            assert w not in got
    assert all(abs(got[w] - exact[w]) <= eps * n for w in got)


def test_page_rank_matches_exact_solution(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    stations = ["a", "b", "c", "d", "e"]
    nodes = spark.createDataFrame([(s,) for s in stations], "station string")
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r[0]: r[1] for r in graph.page_rank(nodes, edges).collect()}
    n, d = len(stations), 0.85
    idx = {s: i for i, s in enumerate(stations)}
    out = Counter(s for s, _ in links)
    m = np.zeros((n, n))
    for s, t in links:
        m[idx[t], idx[s]] = 1 / out[s]
    for s in stations:
        if out[s] == 0:
            m[:, idx[s]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert all(abs(got[s] - exact[idx[s]]) <= 1e-4 * exact[idx[s]] for s in stations)


def test_components_and_hops(spark):
    nodes = spark.createDataFrame([(s,) for s in "abcdxyz"], "station string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "src string, dst string")
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    comps = {r[0]: (r[1], r[2]) for r in graph.component_sizes(graph.connected_components(nodes, both)).collect()}
    assert comps == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}
    assert dict(tuple(r) for r in graph.hops_from(nodes, both, "b").collect()) == {"b": 0, "a": 1, "c": 1, "d": 2}
    assert graph.hops_from(nodes, both, "nowhere").count() == 0


def test_components_of_a_long_path(spark):
    names = [f"S{i:03d}" for i in range(300)]
    random.Random(4).shuffle(names)
    edges = spark.createDataFrame(list(zip(names[:-1], names[1:], strict=True)), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "ALONE"]], "station string")
    found = dict(tuple(r) for r in graph.connected_components(nodes, edges).collect())
    assert found == {**dict.fromkeys(names, "S000"), "ALONE": "ALONE"}
