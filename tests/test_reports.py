"""Reports, search, spelling and journeys on small tables against plain Python.
All rows are made up for these tests."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from linefold.operators import baskets, histories, journeys, revisions, search, spelling

DEPARTURE = "course string, stop_code string, stop_sequence int, station string, line int, departure_time string"


def clock(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def random_departures(rng, n_courses=60, n_stations=14):
    rows = []
    for course in range(n_courses):
        time, line = rng.randrange(6 * 3600, 25 * 3600), rng.randrange(1, 8)
        for place in range(1, rng.randrange(2, 8)):
            station = rng.randrange(n_stations)
            time += rng.choice([-60, 0, 60, 300, 600])
            rows.append((f"c{course}", f"S{station}", place, f"station {station}", line, clock(time)))
    return rows + rng.sample(rows, 10) + [("c1", "S1", 9, "station 1", 3, "8:61:00"), ("c2", "S2", 9, "station 2", 3, "noon:")]


def seconds_of(text):
    hours, minutes, seconds = text.split(":")
    return int(hours) * 3600 + int(minutes) * 60 + int(seconds)


def calls_of(rows):
    return [(c, code, place, station, line, seconds_of(t)) for c, code, place, station, line, t in rows if t not in ("8:61:00", "noon:")]


def search_arrivals(rows, source, start):
    calls = calls_of(rows)
    if source not in {call[3] for call in calls}:
        return {}
    best, changed = {source: start}, True
    while changed:
        changed = False
        for a, b in itertools.product(calls, calls):
            if a[0] == b[0] and a[2] < b[2] and best.get(a[3], 1e9) <= a[5] <= b[5] < best.get(b[3], 1e9):
                best[b[3]], changed = b[5], True
    return best


@pytest.mark.parametrize("seed", range(3))
def test_earliest_arrivals_equal_a_plain_search(spark, seed):
    rows = random_departures(random.Random(seed))
    departures = spark.createDataFrame(rows, DEPARTURE)
    for source, start in (("station 3", 8 * 3600), ("station 5", 0), ("nowhere", 0)):
        found = journeys.earliest_arrivals(departures, source, start).collect()
        assert {r["station"]: r["arrival"] for r in found} == search_arrivals(rows, source, start)


def test_a_long_chain_of_changes_is_followed_to_its_end(spark):
    rows = [row for i in range(25) for row in ((f"c{i}", "", 1, f"s{i}", 1, clock(3600 + i)), (f"c{i}", "", 2, f"s{i + 1}", 1, clock(3601 + i)))]
    found = journeys.earliest_arrivals(spark.createDataFrame(rows, DEPARTURE), "s0", 0).collect()
    assert {r["station"]: r["arrival"] for r in found} == {"s0": 0, **{f"s{i + 1}": 3601 + i for i in range(25)}}


def test_connections_equal_a_plain_search(spark):
    rows = random_departures(random.Random(5), n_courses=150, n_stations=3)
    numbered = [("f", i, *row) for i, row in enumerate(rows)]
    departures = spark.createDataFrame(numbered, f"file_name string, line_no long, {DEPARTURE}")
    expected = {}
    calls = calls_of(rows)
    for i, row in enumerate(rows):
        if row[5] in ("8:61:00", "noon:"):
            continue
        time = seconds_of(row[5])
        others = [(c[5], c[4]) for c in calls if c[3] == row[3] and c[4] != row[4] and time <= c[5] <= time + 900]
        leaves, line = min(others, default=(None, None))
        expected[i] = (time, line, leaves, leaves - time if others else None)
    found = journeys.connection_waits(departures).collect()
    assert {r["line_no"]: (r["departure"], r["next_line"], r["next_departure"], r["wait"]) for r in found} == expected


def test_service_runs_across_midnight_and_stops_after_long_gaps(spark):
    times = ["22:59:59", "23:59:59", "24:10:00", "24:10:00", "25:10:01", "6:00:00"]
    rows = [(str(i), "S", 1, "HUB", 1, t) for i, t in enumerate(times)]
    found = journeys.service_blocks(spark.createDataFrame(rows, DEPARTURE)).collect()
    assert sorted(tuple(r) for r in found) == [("HUB", 21600, 21600, 1), ("HUB", 82799, 87000, 4), ("HUB", 90601, 90601, 1)]


def test_fleet_waits_for_returning_vehicles(spark):
    def course(name, line, start, leaves, end, arrives):
        return [(name, start, 1, start, line, leaves), (name, end, 2, end, line, arrives)]

    rows = course("a", 1, "X", "8:00:00", "Y", "8:20:00") + course("b", 1, "Y", "8:20:00", "X", "8:40:00")
    rows += course("c", 1, "X", "9:00:00", "Y", "9:20:00") + course("d", 7, "X", "9:00:00", "Y", "9:20:00")
    rows += course("e", 1, "X", "9:00:00", "Y", "9:00:00") + rows[:2]
    found = journeys.fleet_needed(spark.createDataFrame(rows, DEPARTURE)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("bus", "X", 1, 0, 1), ("bus", "Y", 0, 1, 0), ("tram", "X", 2, 1, 1), ("tram", "Y", 1, 2, 0),
    ]


def test_revision_changes_and_their_mirror(spark):
    before = [("kept", "A", 1, "", 1, "06:05:00"), ("moved", "A", 1, "", 1, "7:00:00"), ("moved", "B", 2, "", 1, "7:05:00"),
              ("cut", "A", 1, "", 1, "8:00:00"), ("cut", "B", 2, "", 1, "8:05:00"), ("gone", "A", 1, "", 1, "9:00:00")]
    after = [("kept", "A", 1, "", 1, "6:05:00"), ("kept", "A", 1, "", 1, "6:05:00"), ("moved", "A", 1, "", 1, "7:00:00"),
             ("moved", "B", 2, "", 1, "7:06:00"), ("cut", "B", 1, "", 1, "8:05:00"), ("new", "A", 1, "", 1, "9:00:00")]
    old, new = spark.createDataFrame(before, DEPARTURE), spark.createDataFrame(after, DEPARTURE)
    there = {r["course"]: tuple(r)[1:] for r in revisions.revision_changes(old, new).collect()}
    assert there == {"kept": ("unchanged", 1, 1, 1), "moved": ("retimed", 2, 2, 1), "cut": ("rerouted", 2, 1, 1),
                     "gone": ("withdrawn", 1, 0, 0), "new": ("added", 0, 1, 0)}
    back = {r["course"]: r["status"] for r in revisions.revision_changes(new, old).collect()}
    swapped = {"added": "withdrawn", "withdrawn": "added"}
    assert back == {course: swapped.get(values[0], values[0]) for course, values in there.items()}


def test_timetable_problems(spark):
    rows = [("a", "S1", 1, "HUB", 1, "8:00:00"), ("a", "S2", 4, "END", 1, "7:59:00"), ("a", "S2", 4, "End", 1, "x:y"),
            ("b", "S3", 1, "MID", 1, "9:00:00"), ("b", "S1", 1, "HUB", 1, "9:00:00"), ("b", "S3", 2, "MID", 1, "9:00:00")]
    found = revisions.timetable_problems(spark.createDataFrame(rows + rows[:1], DEPARTURE)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("conflicting_stop", "b", 1), ("missing_stop", "a", 2), ("running_back", "a", 1), ("station_spelling", "S2", 2),
    ]


@pytest.mark.parametrize("block", [256, 3])
def test_products_bought_together_with_a_huge_order(spark, block):
    rng = random.Random(1)
    orders = {f"o{i}": [f"p{rng.randrange(12):02d}" for _ in range(rng.randrange(1, 5))] for i in range(40)}
    orders["huge"] = [f"p{i:02d}" for i in range(40)] + ["p03"]
    rows = [(order, product) for order, products in orders.items() for product in products]
    n_with, n_both = Counter(), Counter()
    for products in orders.values():
        n_with.update(set(products))
        n_both.update(itertools.combinations(sorted(set(products)), 2))
    expected = {(a, b): (n, n_with[a], n_with[b], n * len(orders) / (n_with[a] * n_with[b])) for (a, b), n in n_both.items()}
    found = baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block).collect()
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[row["product_a"], row["product_b"]])


def test_latest_delivery_of_an_order_line_counts(spark):
    schema = ("file_name string, line_no long, row_id long, order_id string, order_date date, customer_id string, customer_name string, "
              "product_id string, quantity long, sales decimal(18,4), discount decimal(18,4), profit decimal(18,4)")

    def rows(*found):
        values = [(f, n, row, "o", None, "c", name, "p", 1, None, None, None) for f, n, row, name in found]
        return spark.createDataFrame(values, schema)

    current = rows(("a", 1, 1, "old"), ("b", 1, 1, "new"), ("b", 0, 1, "newer, but earlier in the file"))
    legacy = rows(("z", 9, 1, "legacy"), ("z", 9, 2, "only legacy"))
    found = histories.deduplicated_sales(current, legacy).collect()
    assert {r["row_id"]: (r["customer_name"], r["n_deliveries"]) for r in found} == {1: ("new", 4), 2: ("only legacy", 1)}


LINES = "file_name string, value string"


def test_search_index_takes_spellings_together(spark):
    decomposed = unicodedata.normalize("NFD", "CAFÉ")
    rows = [("a", "Café, café"), ("a", decomposed), ("b", "cafe word’s"), ("c", "word 42"), ("d", " — "), ("d", "")]
    index = search.search_index(spark.createDataFrame(rows, LINES)).cache()
    counts = {(r["word"], r["file_name"]): (r["n"], r["n_files"]) for r in index.collect()}
    assert counts == {("café", "a"): (3, 1), ("cafe", "b"): (1, 1), ("word", "b"): (1, 2), ("s", "b"): (1, 1),
                      ("word", "c"): (1, 2), ("42", "c"): (1, 1)}
    assert [r["file_name"] for r in search.search(index, f"{decomposed} word").collect()] == ["a", "b", "c"]


def slips(word, letters):
    """All words one slip away from ``word``."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)
        if i + 1 < len(word):
            yield word[:i] + word[i + 1] + word[i] + word[i + 2:]


def test_spelling_suggestions_equal_trying_all_slips(spark):
    rng = random.Random(2)
    letters = "abé語"
    counts = {"".join(rng.choices(letters, k=rng.randrange(1, 7))): rng.randrange(1, 9) for _ in range(400)}
    long_word = "".join(rng.choices(letters, k=3000))
    counts |= {long_word: 9, long_word[:1500] + long_word[1501:]: 2, "teh": 2, "then": 1, "the": 9}
    letters = sorted({c for word in counts for c in word})
    expected = defaultdict(set)
    for word, n in counts.items():
        if len(word) < 100:
            near = [(-counts[other], other.encode(), other) for other in slips(word, letters) if counts.get(other, 0) > n]
            if near:
                expected[word] = min(near)[2]
    expected[long_word[:1500] + long_word[1501:]] = long_word
    found = spelling.spelling_suggestions(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: r["suggestion"] for r in found} == dict(expected)
    assert all(r["n_suggestion"] == counts[r["suggestion"]] > r["n"] == counts[r["word"]] for r in found)
