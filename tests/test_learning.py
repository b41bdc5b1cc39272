"""Model queries: held-out accuracy, determinism and shape."""

from __future__ import annotations

import bisect
import os
from linefold.plans import tables, transit


def auc(scores_pos, scores_neg):
    neg = sorted(scores_neg)
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in scores_pos)
    return wins / (len(scores_pos) * len(neg))


def test_forecast_tracks_current_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = transit.departure_count_forecast(spark, folder).collect()
    keys = {(r["station"], r["hour"]) for r in rows}
    assert len(keys) == len(rows) == transit.traffic_band_per_direction(spark, folder).count()
    assert all(r["n_forecast"] >= 0 for r in rows)
    current = [r["n_current"] for r in rows]
    forecast = [r["n_forecast"] for r in rows]
    mean_c, mean_f = sum(current) / len(current), sum(forecast) / len(forecast)
    cov = sum((c - mean_c) * (f - mean_f) for c, f in zip(current, forecast))
    var_c = sum((c - mean_c) ** 2 for c in current)
    var_f = sum((f - mean_f) ** 2 for f in forecast)
    assert cov / (var_c * var_f) ** 0.5 > 0.5


def test_forecasts_keep_their_error_bounds(spark, data_root):
    for tables_of in ("odd", "sf0.001", "sf0.01"):
        rows = transit.departure_count_forecast_accuracy(spark, os.path.join(data_root, tables_of)).collect()
        late, revised = ([r for r in rows if r["target"] == target] for target in ("late_patch", "revision"))
        assert len({(r["target"], r["station"], r["hour"]) for r in rows}) == len(rows)
        assert sum((r["forecast"] - r["actual"]) ** 2 for r in late) <= 2 * sum(r["actual"] for r in late)
        assert sum(abs(r["forecast"] - r["actual"]) for r in revised) <= 0.2 * sum(r["actual"] for r in revised)
