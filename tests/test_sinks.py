"""Delivery of points: nothing is lost to failures, and nothing changes when it is repeated."""

import os

import pytest
from pyspark.sql import functions as F

from metricweave.functions.lineproto import is_skipped_line, parse_lines
from metricweave.sinks.points import PointDelivery, delivered_points, file_transport, latest_points, point_requests, stored_points


def points_of(spark, rows):
    """(seq, measurement, id, ts_ms, value) as points."""
    frame = spark.createDataFrame(rows, "seq long, measurement string, id string, ts_ms long, value double")
    return frame.select("seq", "measurement", "ts_ms", F.create_map(F.lit("id"), "id").alias("tags"), F.create_map(F.lit("util"), "value").alias("fields"))


def failing(transport, folder, times):
    """A transport that fails the first ``times`` tries of every request, half of them after the store has taken it."""

    def send(name, body):
        tries = sum(entry.startswith(name) for entry in os.listdir(folder))
        if tries < times:
            open(os.path.join(folder, f"{name}.{tries}"), "w").close()
            if tries % 2:
                transport(name, body)
            raise OSError("made up for the test")
        transport(name, body)

    return send


def stored(spark, folder):
    return {tuple(r[:3]): r["value"] for r in stored_points(spark, folder).select("measurement", "id", "ts_ms", "value").collect()}


def test_store_ends_with_the_latest_values(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    rows = [(i, "cpu_util", f"id {i % 700}", 1000 * (i % 3), float(i)) for i in range(5000)]
    rows += [(9000, "cpu_util", "a,b=c\\", 1, 1.5), (9001, "cpu_util", "", 1, 2.5), (9002, "cpu_util", "id 0", 0, nan), (9003, "cpu_util", "x", 1, inf), (9004, "cpu_util", "x", 2, None)]
    want = {(m, i or None, t): v for _, m, i, t, v in rows if v is not None and v == v and v != inf}
    tries, store = f"{scratch_dir}/tries", f"{scratch_dir}/store"
    os.mkdir(tries)
    delivery = PointDelivery(spark, f"{scratch_dir}/log", failing(file_transport(store), tries, 2), batch_size=100, pause_s=0.01)
    delivery.update(latest_points(points_of(spark, rows)))
    assert stored(spark, store) == want
    files = len(os.listdir(store))
    delivery.update(latest_points(points_of(spark, rows)))
    assert stored(spark, store) == want and len(os.listdir(store)) == files  # nothing was due

    late = [(9100, "cpu_util", "id 0", 0, -1.0), (9101, "cpu_util", "new", 0, -2.0), (10, "cpu_util", "id 1", 1000, -3.0)]
    broken = PointDelivery(spark, f"{scratch_dir}/log", failing(file_transport(store), tries, 9), attempts=1)
    with pytest.raises(Exception, match="made up for the test"):
        broken.update(latest_points(points_of(spark, rows + late)))
    later = [(9200, "cpu_util", "last", 0, -4.0)]
    PointDelivery(spark, f"{scratch_dir}/log", file_transport(store)).update(latest_points(points_of(spark, rows + late + later)))
    want |= {("cpu_util", "id 0", 0): -1.0, ("cpu_util", "new", 0): -2.0, ("cpu_util", "last", 0): -4.0}
    assert stored(spark, store) == want
    assert {tuple(r[:3]): r["value"] for r in delivered_points(spark, f"{scratch_dir}/log").select("measurement", "id", "ts_ms", "value").collect()} == want


def test_requests_hold_so_many_points(spark):
    rows = points_of(spark, [(i, "m", "a", i, 1.0) for i in range(4500)])
    sizes = [r["points"] for r in point_requests(latest_points(rows)).collect()]
    assert sum(sizes) == 4500 and max(sizes) <= 2000


def test_separator_and_comments_in_lines(spark):
    lines = spark.createDataFrame([("m,id=a\u0001b x=1.5 7",), ("m,id=a\u0001b x= 7",), ("# note\r",), (" \t",)], "line string")
    found = parse_lines(lines.where(~is_skipped_line(F.col("line")))).collect()
    assert [(r["ok"], r["tags"], r["fields"], r["ts_ms"]) for r in found] == [(True, {"id": "a\u0001b"}, {"x": 1.5}, 7), (False, None, None, None)]
