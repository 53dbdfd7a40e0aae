"""Per-id sequential statistics against a plain sequential replay."""

import math

import numpy as np
import pytest
from metricweave.operators.smoothing import with_ewma, with_zscores
from metricweave.plans.context import Telemetry
from metricweave.specs import CPU


def _expected(rows, alpha=0.2):
    ewma, hist, out = {}, {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        u, k = r["util"], r["id"]
        finite = u is not None and math.isfinite(u)
        h = hist.setdefault(k, [])
        z = None
        if finite and len(h) >= 10:
            arr = np.array(h[-30:])
            if arr.std() > 0:
                z = (u - arr.mean()) / arr.std()
        if finite:
            ewma[k] = u if k not in ewma else alpha * u + (1 - alpha) * ewma[k]
            h.append(float(u))
        out[r["seq"]] = (ewma.get(k), z)
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a))


@pytest.mark.parametrize("buckets", [1, 9])
def test_ewma_and_zscore_match_replay(spark, data_dir, buckets):
    m = Telemetry(spark, f"{data_dir}/sf0.001").matched(CPU).select("seq", "id", "util")
    rows = [r.asDict() for r in m.collect()]
    expected = _expected(rows)
    e = {r["seq"]: r["ewma"] for r in with_ewma(m, buckets=buckets).collect()}
    z = {r["seq"]: r["zscore"] for r in with_zscores(m, buckets=buckets).collect()}
    assert set(e) == set(z) == set(expected)
    for seq, (ee, zz) in expected.items():
        assert _close(ee, e[seq], 1e-9), seq
        assert _close(zz, z[seq], 1e-6), seq


@pytest.mark.parametrize("buckets", [1, 4])
def test_high_util_runs(spark, buckets):
    from metricweave.plans.util_queries import high_util_runs

    utils = [95, 96, 97, 50, 91, 92, float("nan"), 99, 99, 99, 99, 10, 90, 90]
    rows = [(i + 1, "a", 1000 * (i + 1), float(u)) for i, u in enumerate(utils)]
    rows += [(100 + i, "b", 5, 95.0) for i in range(2)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, util float")
    got = sorted((r["id"], r["first_seq"], r["last_seq"], r["samples"], r["start_ts_ms"], r["end_ts_ms"], r["peak_util"])
                 for r in high_util_runs(df, buckets=buckets).collect())
    assert got == [("a", 1, 3, 3, 1000, 3000, 97.0), ("a", 8, 11, 4, 8000, 11000, 99.0)]


def test_ewma_keeps_nan(spark):
    rows = spark.createDataFrame([("a", 1, 4.0), ("a", 2, float("nan")), ("a", 3, 9.0)], "id string, seq long, util float")
    found = {r["seq"]: (str(r["util"]), r["ewma"]) for r in with_ewma(rows, alpha=0.2, buckets=2).collect()}
    assert found == {1: ("4.0", 4.0), 2: ("nan", 4.0), 3: ("9.0", 5.0)}


def test_ewma_splits_only_busy_ids(spark):
    utils = [float("nan"), 3.0, 8.0, None, float("inf"), 1.0, 9.0, 4.0]
    rows = [{"id": k, "seq": 10 * i + n, "util": u} for n, k in enumerate(["busy", "calm", "idle"]) for i, u in enumerate(utils * 5)]
    expected = {seq: value for seq, (value, _) in _expected(rows).items()}
    samples = spark.createDataFrame([(r["id"], r["seq"], r["util"]) for r in rows], "id string, seq bigint, util float")
    for busy in (None, [], ["busy"]):
        found = {r["seq"]: r["ewma"] for r in with_ewma(samples, buckets=7, busy=busy).collect()}
        assert set(found) == set(expected)
        assert all(_close(expected[seq], found[seq], 1e-9) for seq in expected), busy
