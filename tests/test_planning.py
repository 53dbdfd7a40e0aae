"""Capacity planning queries: forecast against a least-squares fit, load classes."""

import numpy as np
from pyspark.sql import functions as F

from metricweave.functions.decode import is_finite
from metricweave.plans.context import Telemetry
from metricweave.plans.planning_queries import cpu_util_forecast, device_load_clusters
from metricweave.specs import CPU


def test_forecast_trend_matches_least_squares(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r["id"]: r for r in cpu_util_forecast(spark, folder, min_minutes=5).collect()}
    m = Telemetry(spark, folder).matched(CPU).filter(is_finite(F.col("util")))
    per = {}
    for r in m.select("id", "ts_ms", "util").collect():
        per.setdefault(r["id"], {}).setdefault(r["ts_ms"] // 60000, []).append(float(r["util"]))
    checked = 0
    for key, minutes in per.items():
        if len(minutes) < 5:
            assert got[key]["trend_per_hour"] == 0  # too little data for a trend, but a forecast
            continue
        x = np.array(sorted(minutes), dtype=float)
        y = np.array([np.mean(minutes[int(v)]) for v in x])
        slope = np.polyfit(x, y, 1)[0] if x.std() > 0 else 0.0
        assert abs(got[key]["trend_per_hour"] - slope * 60) < 1e-6 * max(1, abs(slope * 60))
        assert 0.0 <= got[key]["forecast_avg_util"] <= 100.0
        checked += 1
    assert checked > 0


def test_every_device_gets_one_class(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = device_load_clusters(spark, folder, k=3)
    rows = out.collect()
    assert len(rows) == len({r["device_id"] for r in rows})
    assert {r["load_class"] for r in rows} <= {1, 2, 3}
    means = {}
    for r in rows:
        means.setdefault(r["load_class"], []).append(r["cpu_mean"])
    centre = [np.mean(means[c]) for c in sorted(means)]
    assert centre == sorted(centre)
