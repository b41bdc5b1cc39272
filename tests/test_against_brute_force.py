"""Every query against a plain-Python computation of the same result.

Runs on the small copy with odd rows (nulls, repeated rows and keys) and on
the smallest scale, where the brute-force versions stay fast.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from linefold.plans import ingest, jobs, orders, sales, transit, words
from tests import brute

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def same(actual, expected, tol=1e-9):
    """Multiset equality, floats compared with a relative tolerance."""
    def norm(row):
        return tuple(round(v, 6) if isinstance(v, float) else (float(v) if isinstance(v, Decimal) else v) for v in row)
    a, e = Counter(map(norm, actual)), Counter(map(norm, expected))
    assert a == e, f"only actual: {list((a - e).items())[:5]} only expected: {list((e - a).items())[:5]}"


# Words ---------------------------------------------------------------------------


def prose_tokens(folder):
    return [t for r in brute.read(folder, "prose_lines") for t in brute.TOKEN.findall(r["value"])]


def test_word_count(spark, folder):
    expected = Counter(prose_tokens(folder))
    same(rows(words.word_count(spark, folder)), list(expected.items()))


def test_top_k_words(spark, folder):
    expected = brute.top_k(Counter(prose_tokens(folder)).items(), 10)
    assert sorted(rows(words.top_k_words(spark, folder), ["word", "n", "position"]), key=lambda r: r[2]) == expected


def test_words_sorted_bytewise(spark, folder):
    counts = Counter(prose_tokens(folder))
    ordered = sorted(counts, key=str.encode)
    expected = [(w, counts[w], i + 1) for i, w in enumerate(ordered)]
    same(rows(words.words_sorted_bytewise(spark, folder), ["word", "n", "position"]), expected)


def test_frequent_words_job(spark, folder):
    expected = [(w, n) for w, n in Counter(prose_tokens(folder)).items() if n >= 2]
    same(rows(jobs.frequent_words_job(spark, folder)), expected)


# Timetable ------------------------------------------------------------------------


def test_ingest_timetable(spark, folder):
    cols = ["file_name", "line_no", "course", "stop_code", "stop_sequence", "station", "line", "headsign",
            "direction_id", "departure_time", "hour", "pickup_type"]
    same(rows(ingest.ingest_timetable(spark, folder), cols), [tuple(r[c] for c in cols) for r in brute.departures(folder)])


def test_timetable_rejects(spark, folder):
    expected = [(r["file_name"], r["line_no"], r["value"]) for r in brute.timetable_rows(folder) if r["kind"] == "invalid"]
    same(rows(ingest.timetable_rejects(spark, folder)), expected)


def test_station_counts_and_modes(spark, folder):
    dep = brute.departures(folder)
    same(rows(transit.station_counts(spark, folder)), brute.count_by(dep, lambda r: r["station"]))
    same(rows(transit.station_counts_by_mode(spark, folder)),
         brute.count_by(dep, lambda r: (r["station"], brute.mode(r["line"]))))
    same(rows(transit.line_hour_counts(spark, folder)), brute.count_by(dep, lambda r: (r["line"], r["hour"])))
    same(rows(transit.all_station_line_hour_counts(spark, folder)),
         brute.count_by(dep, lambda r: (r["station"], r["line"], r["hour"])))


def test_traffic_bands(spark, folder):
    report = brute.station_hour_report(folder)
    same(rows(transit.station_hour_traffic_report(spark, folder)), report)
    same(rows(jobs.traffic_band_job(spark, folder), ["station", "hour", "n", "band"]), [r[:3] + (r[5],) for r in report])
    same(rows(transit.traffic_band_per_direction(spark, folder)), [r[:3] + (r[6],) for r in report])
    same(rows(transit.traffic_band_by_mode(spark, folder)), [r[:2] + r[3:5] + r[7:9] for r in report])


def test_mode_hour_counts(spark, folder):
    acc = defaultdict(lambda: [0, set(), set()])
    for r in brute.departures(folder):
        a = acc[(brute.mode(r["line"]), r["hour"])]
        a[0] += 1
        a[1].add(r["station"])
        a[2].add(r["course"])
    same(rows(transit.mode_hour_counts(spark, folder)), [(m, h, n, len(s), len(c)) for (m, h), (n, s, c) in acc.items()])


def test_top_stations(spark, folder):
    dep = brute.departures(folder)
    all_counts = brute.count_by(dep, lambda r: r["station"])
    assert sorted(rows(jobs.top_stations_job(spark, folder), ["station", "n", "position"]), key=lambda r: r[2]) == \
        brute.top_k(all_counts, 10)
    for m, fn in (("tram", transit.top_k_tram_stations), ("bus", transit.top_k_bus_stations)):
        counts = brute.count_by([r for r in dep if brute.mode(r["line"]) == m], lambda r: r["station"])
        assert sorted(rows(fn(spark, folder), ["station", "n", "position"]), key=lambda r: r[2]) == brute.top_k(counts, 10)


def test_station_line_hour_counts_job(spark, folder):
    dep = [r for r in brute.departures(folder) if r["station"] == "PORTE DU LEVANT"]
    same(rows(jobs.station_line_hour_counts_job(spark, folder), ["line", "hour", "n"]),
         brute.count_by(dep, lambda r: (r["line"], r["hour"])))


def test_network(spark, folder):
    same(rows(transit.station_components(spark, folder), ["station", "component", "n_stations"]), brute.components(folder))
    same(rows(transit.station_hops_from_hub(spark, folder), ["station", "hops"]), brute.hops(folder, "PORTE DU LEVANT"))
    exact = brute.page_rank(folder)
    got = dict(rows(transit.station_rank(spark, folder), ["station", "rank"]))
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 1e-4 * exact[s] for s in exact)


# Retail exports --------------------------------------------------------------------


def test_ingest_shop_exports(spark, folder):
    cols = ["file_name", "line_no"] + brute.SHOP_FIELDS
    same(rows(ingest.ingest_shop_exports(spark, folder), cols), [tuple(r[c] for c in cols) for r in brute.sales(folder)])
    expected = [(r["file_name"], r["line_no"], r["value"]) for r in brute.shop_rows(folder) if r["kind"] == "invalid"]
    same(rows(ingest.shop_export_rejects(spark, folder)), expected)


def test_lenient_rows(spark, folder):
    cols = ["file_name", "line_no", "row_id", "order_id", "customer_id", "order_date", "quantity", "profit"]
    expected = [tuple(r.get(c) for c in cols) for r in brute.shop_rows(folder) if r.get("well_formed")]
    same(rows(ingest.lenient_shop_rows(spark, folder), cols), expected)


def test_legacy_decode(spark, folder):
    cols = ["file_name", "line_no", "row_id", "order_id", "customer_id", "customer_name", "city", "state", "profit"]
    got = rows(ingest.decode_legacy_shop_export(spark, folder), cols)
    same(got, [tuple(r[c] for c in cols) for r in brute.sales(folder, "legacy_shop_bytes")])
    assert not any("�" in str(v) for r in got for v in r)


def test_profit_aggregates(spark, folder):
    s = brute.sales(folder)
    absp = brute.sum_by(s, lambda r: r["customer_id"], lambda r: abs(r["profit"]))
    net = brute.sum_by(s, lambda r: r["customer_id"], lambda r: r["profit"])
    n = Counter(r["customer_id"] for r in s)
    same(rows(jobs.abs_profit_by_customer_job(spark, folder)), [(k, float(v)) for k, v in absp.items()])
    same(rows(sales.net_profit_by_customer(spark, folder)), [(k, float(v), n[k]) for k, v in net.items()])
    by_state = brute.sum_by(s, lambda r: (r["order_date"], r["state"]), lambda r: abs(r["profit"]))
    same(rows(sales.abs_profit_by_date_state(spark, folder)), [(*k, float(v)) for k, v in by_state.items()])
    by_cat = brute.sum_by(s, lambda r: (r["order_date"], r["category"]), lambda r: abs(r["profit"]))
    same(rows(sales.abs_profit_by_date_category(spark, folder)), [(*k, float(v)) for k, v in by_cat.items()])


def test_order_measures(spark, folder):
    s = brute.sales(folder)
    per = defaultdict(list)
    for r in s:
        per[r["order_id"]].append(r)
    same(rows(sales.distinct_products_per_order(spark, folder)), [(o, len({r["product_id"] for r in rs})) for o, rs in per.items()])
    same(rows(sales.quantity_per_order(spark, folder)), [(o, sum(r["quantity"] for r in rs)) for o, rs in per.items()])
    expected = [
        (o, min(r["order_date"] for r in rs), min((r["customer_id"] for r in rs), key=str.encode), len(rs),
         len({r["product_id"] for r in rs}), sum(r["quantity"] for r in rs),
         float(sum(abs(r["profit"]) for r in rs)), float(sum(r["profit"] for r in rs)))
        for o, rs in per.items()
    ]
    same(rows(sales.order_summary(spark, folder)), expected)


def test_ship_dates(spark, folder):
    s = brute.sales(folder)
    per = defaultdict(list)
    for r in s:
        per[r["ship_date"]].append(",".join([r["order_id"], r["customer_id"], r["product_id"]]))
    expected = [(d, len(v), ";".join(sorted(v, key=str.encode))) for d, v in per.items()]
    same(rows(sales.concat_rows_by_ship_date(spark, folder)), expected)
    ordered = sorted(s, key=lambda r: (-r["ship_date"].toordinal(), r["row_id"], r["file_name"].encode(), r["line_no"]))
    expected = [(r["row_id"], r["order_id"], r["ship_date"], i + 1) for i, r in enumerate(ordered)]
    same(rows(sales.sales_by_ship_date_desc(spark, folder), ["row_id", "order_id", "ship_date", "position"]), expected)
    keys = {(r["ship_date_text"], "/".join([*r["ship_date_text"].split("/")[2:3], *r["ship_date_text"].split("/")[0:2]]),
             r["ship_date"]) for r in s}
    same(rows(sales.ship_date_text_key(spark, folder)), list(keys))


def customer_groups(s):
    return brute.sum_by(s, lambda r: (r["customer_id"], r["customer_name"]), lambda r: abs(r["profit"]))


def sorted_groups(groups):
    return sorted(groups.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))


def test_customer_sorts(spark, folder):
    s = brute.sales(folder)
    ordered = sorted_groups(customer_groups(s))
    expected = [(cid, name, float(v), i + 1) for i, ((cid, name), v) in enumerate(ordered)]
    cols = ["customer_id", "customer_name", "abs_profit", "position"]
    same(rows(jobs.customers_by_abs_profit_job(spark, folder), cols), expected)
    same(rows(sales.top_k_customers_by_abs_profit(spark, folder), cols), expected[:10])
    smallest = sorted({v for v in customer_groups(s).values()})[:10]
    tail = [(cid, name, v) for (cid, name), v in ordered if v in smallest]
    same(rows(jobs.bottom_k_customers_job(spark, folder), cols), [(c, n, float(v), i + 1) for i, (c, n, v) in enumerate(tail)])
    same(rows(jobs.reload_saved_profits(spark, folder)), [(c, n, float(v)) for (c, n), v in customer_groups(s).items()])


def test_distinct_names(spark, folder):
    same(rows(jobs.distinct_customer_names_job(spark, folder)), [(n,) for n in {r["customer_name"] for r in brute.sales(folder)}])


def test_combined_profit(spark, folder):
    cur, old = brute.sales(folder), brute.sales(folder, "legacy_shop_bytes")
    acc = defaultdict(lambda: [Decimal(0), Decimal(0), 0, 0])
    for legacy, rs in ((0, cur), (1, old)):
        for r in rs:
            a = acc[r["customer_id"]]
            a[0] += abs(r["profit"])
            a[1] += r["profit"]
            a[2] += 1
            a[3] += legacy
    same(rows(sales.combined_abs_profit_by_customer(spark, folder)), [(k, float(a), float(b), c, d) for k, (a, b, c, d) in acc.items()])


def test_sketches(spark, folder):
    s = brute.sales(folder)
    exact = defaultdict(set)
    for r in s:
        exact[r["state"]].add(r["customer_id"])
    got = dict(rows(sales.approx_distinct_customers_by_state(spark, folder)))
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)
    toks = prose_tokens(folder)
    (n_tokens, est), = rows(words.approx_distinct_words(spark, folder))
    assert n_tokens == len(toks) and abs(est - len(set(toks))) <= 0.02 * len(set(toks))
    counts = Counter(toks)
    total = len(toks)
    got = dict(rows(words.approx_heavy_hitter_words(spark, folder)))
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
        if n < (0.001 - 0.0001) * total:
            assert w not in got
    assert all(abs(got[w] - counts[w]) <= 0.0001 * total for w in got)
    per_cat = defaultdict(list)
    for r in s:
        per_cat[r["category"]].append(r["profit"])
    for cat, m, *qs in rows(sales.approx_profit_quantiles_by_category(spark, folder)):
        vals = sorted(per_cat[cat])
        assert m == len(vals)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.005 * m)


# Customer and order files --------------------------------------------------------------


def test_tbl_ingest(spark, folder):
    names = brute.customers(folder)
    got = rows(ingest.ingest_customer_tbl(spark, folder), ["custkey", "name"])
    same(got, list(names.items()))
    orders_ = brute.valid_orders(folder)
    same(rows(ingest.ingest_order_tbl(spark, folder), ["file_name", "line_no", "orderkey", "custkey", "totalprice", "comment"]),
         [(o["file_name"], o["line_no"], o["orderkey"], o["custkey"], o["totalprice"], o["comment"]) for o in orders_])
    bad = [(r["file_name"], r["line_no"], r["source"], r["value"])
           for r in brute.customer_lines(folder) + brute.order_lines(folder) if not r["valid"]]
    same(rows(ingest.tbl_rejects(spark, folder)), bad)
    same(rows(ingest.route_tbl_files(spark, folder)), [(r["file_name"], r["line_no"], r["source"], r["value"]) for r in brute.routed(folder)])


def test_order_joins(spark, folder):
    names = brute.customers(folder)
    orders_ = brute.valid_orders(folder)
    totals = brute.sum_by(orders_, lambda o: o["custkey"], lambda o: o["totalprice"])
    same(rows(jobs.customer_order_totals_job(spark, folder)), [(k, n, float(totals.get(k, 0))) for k, n in names.items()])
    keys = set(names) | set(totals)
    same(rows(orders.customer_order_totals_full(spark, folder)), [(k, names.get(k, ""), float(totals.get(k, 0))) for k in keys])
    joined = [o for o in orders_ if o["custkey"] in names]
    same(rows(orders.customer_orders(spark, folder)),
         [(o["file_name"], o["line_no"], o["custkey"], names[o["custkey"]], o["orderkey"], o["totalprice"], o["comment"]) for o in joined])
    running = [
        (o["file_name"], o["line_no"], o["custkey"], names[o["custkey"]], o["orderkey"], o["totalprice"],
         sum(p["totalprice"] for p in joined if p["custkey"] == o["custkey"] and p["orderkey"] <= o["orderkey"]))
        for o in joined
    ]
    same(rows(orders.running_order_total(spark, folder)), running)


def test_file_summary(spark, folder):
    got = {(r[0], r[1]): r[2:] for r in rows(ingest.ingest_file_summary(spark, folder))}
    for source, items in (("timetable", brute.timetable_rows(folder)), ("shop", brute.shop_rows(folder))):
        per = defaultdict(Counter)
        for r in items:
            per[r["file_name"]][r["kind"]] += 1
        for f, c in per.items():
            assert got[(source, f)] == (sum(c.values()), c["blank"], c["header"], c["valid"], c["invalid"])
    per = defaultdict(Counter)
    for r in brute.customer_lines(folder) + brute.order_lines(folder):
        per[r["file_name"]]["valid" if r["valid"] else "invalid"] += 1
    for f, c in per.items():
        assert got[("tbl", f)] == (sum(c.values()), 0, 0, c["valid"], c["invalid"])
