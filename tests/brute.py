"""Brute-force versions of the queries in plain Python, for small tables.

Each function reads the line tables with pyarrow, parses every line with
ordinary Python, and returns rows as tuples, so the Spark plans can be checked
against an independent, obviously-correct computation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

TOKEN = re.compile(r"[^ \t\n\x0b\x0c\r]+")
INT = re.compile(r"[+-]?[0-9]+")
DEC4 = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]{0,4})?|\.[0-9]{1,4})")
DEC2 = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
YMD = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
DIGITS = re.compile(r"[0-9]+")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _date(m) -> dt.date | None:
    if not m:
        return None
    try:
        if m.re is MDY:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _int(text: str, bits: int = 64) -> int | None:
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


# Timetable -------------------------------------------------------------------


def timetable_rows(folder: str) -> list[dict]:
    out = []
    for r in read(folder, "timetable_lines"):
        v = r["value"]
        row = {"file_name": r["file_name"], "line_no": r["line_no"], "value": v}
        if v == "":
            row["kind"] = "blank"
        elif v.split(";", 1)[0] == "course":
            row["kind"] = "header"
        else:
            f = re.sub(";+$", "", v).split(";")
            ok = (
                len(f) == 9 and f[0] != "" and f[3] != ""
                and all(DIGITS.fullmatch(f[i]) for i in (2, 4, 6, 8)) and ":" in f[7]
            )
            ints = [_int(f[i], 32) for i in (2, 4, 6, 8)] if ok else []
            if ok and all(x is not None for x in ints):
                row.update(kind="valid", course=f[0], stop_code=f[1], stop_sequence=ints[0], station=f[3],
                           line=ints[1], headsign=f[5], direction_id=ints[2], departure_time=f[7],
                           hour=f[7].split(":", 1)[0], pickup_type=ints[3])
            else:
                row["kind"] = "invalid"
        out.append(row)
    return out


def departures(folder: str) -> list[dict]:
    return [r for r in timetable_rows(folder) if r["kind"] == "valid"]


def band(n):
    if n is None:
        return None
    return "faible" if n <= 8 else "moyen" if n <= 18 else "fort"


def mode(line):
    return "tram" if line <= 4 else "bus"


def count_by(rows, key) -> list[tuple]:
    c = Counter(key(r) for r in rows)
    return [(*k, n) if isinstance(k, tuple) else (k, n) for k, n in c.items()]


def top_k(pairs, k):
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0].encode()))[:k]
    return [(s, n, i + 1) for i, (s, n) in enumerate(ordered)]


def station_hour_report(folder):
    agg = defaultdict(lambda: [0, 0, 0])
    for r in departures(folder):
        a = agg[(r["station"], r["hour"])]
        a[0] += 1
        a[1 if r["line"] <= 4 else 2] += 1
    return [
        (s, h, n, t, b, band(n), band(n // 2), band(t or None), band(b or None))
        for (s, h), (n, t, b) in agg.items()
    ]


def links(folder):
    stops = {(r["course"], r["stop_sequence"], r["station"]) for r in departures(folder)}
    by_key = defaultdict(set)
    for c, q, s in stops:
        by_key[(c, q)].add(s)
    out = set()
    for (c, q), srcs in by_key.items():
        for s in srcs:
            for d in by_key.get((c, q + 1), ()):
                if s != d:
                    out.add((s, d))
    return out


def components(folder):
    stations = {r["station"] for r in departures(folder)}
    parent = {s: s for s in stations}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links(folder):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups = defaultdict(list)
    for s in stations:
        groups[find(s)].append(s)
    out = []
    for members in groups.values():
        smallest = min(members, key=str.encode)
        out.extend((s, smallest, len(members)) for s in members)
    return out


def hops(folder, source):
    adj = defaultdict(set)
    for a, b in links(folder):
        adj[a].add(b)
        adj[b].add(a)
    stations = {r["station"] for r in departures(folder)}
    if source not in stations:
        return []
    dist = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for s in frontier:
            for t in adj[s]:
                if t not in dist:
                    dist[t] = dist[s] + 1
                    nxt.append(t)
        frontier = nxt
    return list(dist.items())


def page_rank(folder, d=0.85):
    stations = sorted({r["station"] for r in departures(folder)})
    n = len(stations)
    out = defaultdict(list)
    for a, b in links(folder):
        out[a].append(b)
    r = {s: 1 / n for s in stations}
    for _ in range(2000):
        m = sum(r[s] for s in stations if s not in out)
        new = {s: (1 - d) / n + d * m / n for s in stations}
        for a, bs in out.items():
            for b in bs:
                new[b] += d * r[a] / len(bs)
        done = sum(abs(new[s] - r[s]) for s in stations) < 1e-15
        r = new
        if done:
            break
    return r


# Retail exports ----------------------------------------------------------------

SHOP_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]


def split_quoted(line: str):
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, inside


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def parse_shop_value(v: str) -> dict:
    if v == "":
        return {"kind": "blank"}
    if v.split(",", 1)[0] == "Row ID":
        return {"kind": "header"}
    raw, unclosed = split_quoted(v)
    if unclosed or len(raw) != 21:
        return {"kind": "invalid", "well_formed": False}
    f = dict(zip(SHOP_FIELDS, (unquote(x) for x in raw)))
    num = {k: re.sub("[ \t]", "", f[k]) for k in ("sales", "quantity", "discount", "profit")}
    typed = dict(f)
    typed["row_id"] = _int(f["row_id"])
    typed["order_date"] = _date(MDY.fullmatch(f["order_date"]))
    typed["ship_date"] = _date(MDY.fullmatch(f["ship_date"]))
    typed["postal_code"] = f["postal_code"] or None
    typed["quantity"] = _int(num["quantity"])
    for k in ("sales", "discount", "profit"):
        typed[k] = Decimal(num[k]) if DEC4.fullmatch(num[k]) else None
    typed["ship_date_text"] = f["ship_date"]
    checked = ("row_id", "order_date", "ship_date", "quantity", "sales", "discount", "profit")
    typed["kind"] = "valid" if all(typed[k] is not None for k in checked) else "invalid"
    typed["well_formed"] = True
    return typed


def shop_rows(folder: str, table: str = "shop_export_lines") -> list[dict]:
    out = []
    for r in read(folder, table):
        v = r["value"] if "value" in r else r["raw"].decode("iso-8859-1")
        row = parse_shop_value(v)
        row.update(file_name=r["file_name"], line_no=r["line_no"], value=v)
        out.append(row)
    return out


def sales(folder: str, table: str = "shop_export_lines") -> list[dict]:
    return [r for r in shop_rows(folder, table) if r["kind"] == "valid"]


def sum_by(rows, key, value):
    acc = defaultdict(lambda: Decimal(0))
    for r in rows:
        acc[key(r)] += value(r)
    return acc


# Customer and order files ------------------------------------------------------


def routed(folder):
    out = []
    for r in read(folder, "tbl_dir_lines"):
        own = r["file_name"].rsplit("/", 1)[-1]
        src = "customer" if own == "customers.tbl" else "order" if own.startswith("orders") and own.endswith(".tbl") else None
        if src:
            out.append({**r, "source": src})
    return out


def tbl_fields(v):
    return (v[:-1] if v.endswith("|") else v).split("|")


def customer_lines(folder):
    out = []
    for r in routed(folder):
        if r["source"] != "customer":
            continue
        f = tbl_fields(r["value"])
        ok = len(f) == 8 and _int(f[0]) is not None and _int(f[3], 32) is not None and DEC2.fullmatch(f[5])
        out.append({**r, "valid": bool(ok), "f": f})
    return out


def order_lines(folder):
    out = []
    for r in routed(folder):
        if r["source"] != "order":
            continue
        f = tbl_fields(r["value"])
        ok = (
            len(f) == 9 and _int(f[0]) is not None and _int(f[1]) is not None and _int(f[7], 32) is not None
            and DEC2.fullmatch(f[3]) and _date(YMD.fullmatch(f[4])) is not None
        )
        out.append({**r, "valid": bool(ok), "f": f})
    return out


def customers(folder):
    best = {}
    for r in customer_lines(folder):
        if r["valid"]:
            key = int(r["f"][0])
            cand = (r["f"][1].encode(), r["value"].encode(), r)
            if key not in best or cand[:2] > best[key][:2]:
                best[key] = cand
    return {k: v[2]["f"][1] for k, v in best.items()}


def valid_orders(folder):
    return [
        {"file_name": r["file_name"], "line_no": r["line_no"], "orderkey": int(r["f"][0]), "custkey": int(r["f"][1]),
         "totalprice": Decimal(r["f"][3]), "comment": r["f"][8]}
        for r in order_lines(folder) if r["valid"]
    ]
