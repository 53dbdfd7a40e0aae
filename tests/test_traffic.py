"""Statistics over traffic and load."""

import pytest

from metricweave.plans.traffic_queries import correlated_minutes


def test_correlation_is_null_where_a_value_never_changes(spark):
    rows = [("up", float(i), 2.0 * i) for i in range(4)] + [("flat", float(i), 5.0) for i in range(4)] + [("short", 1.0, 1.0)]
    found = {r["device_id"]: r for r in correlated_minutes(spark.createDataFrame(rows, "device_id string, cpu double, traffic double"), 4).collect()}
    assert set(found) == {"up", "flat"}
    assert found["up"]["correlation"] == pytest.approx(1) and found["up"]["minutes"] == 4
    assert found["flat"]["correlation"] is None
