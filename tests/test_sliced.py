"""Tables that rewrite only what changes: hourly values, and inventories fed by a change log."""

import json

import pytest

from metricweave.plans.rollups import HOUR_MS, roll_up_lines
from metricweave.sources.change_log import apply_log, change_records, inventory_table
from metricweave.specs import INTERFACE


def test_late_points_rewrite_only_their_hours(spark, scratch_dir):
    def run(*lines):
        rows = [(name, n, text) for name, n, text in lines]
        return roll_up_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch_dir)

    def hours(table):
        return {(r["field"], r["slice"]): (r["points"], r["mean_value"], r["min_value"], r["max_value"], r["last_value"]) for r in table.read().collect()}

    first = [("f1", 1, "m,b=2,a=1 x=1,y=5i 10"), ("f1", 2, "m,a=1,b=2 x=3 20"), ("f1", 3, f"m,a=1,b=2 x=7 {HOUR_MS}"),
             ("f1", 4, "m,a=1,b=2 x=9 9000000000000000000"), ("f1", 5, 'm,a=1,b=2 s="text" 10'), ("f1", 6, "m,a=1,b=2 x=8 -1")]
    table = run(*first)
    beyond = min(table.index())
    want = {("x", 0): (2, 2.0, 1.0, 3.0, 3.0), ("y", 0): (1, 5.0, 5.0, 5.0, 5.0), ("x", 1): (1, 7.0, 7.0, 7.0, 7.0),
            ("x", beyond): (1, 9.0, 9.0, 9.0, 9.0), ("x", -1): (1, 8.0, 8.0, 8.0, 8.0)}
    assert hours(table) == want
    version, index = table.version, table.index()
    assert run(*first).version == version  # lines seen before change nothing

    late = [("f2", 1, "m,a=1,b=2 x=5 10"), ("f2", 2, "m,a=1,b=2 x=6 5"), ("f0", 1, f"m,a=1,b=2 x=0 {HOUR_MS}")]  # the last is older than what is stored
    want["x", 0] = (3, 14 / 3, 3.0, 6.0, 3.0)
    assert hours(run(*late)) == want
    assert {s for s, folder in table.index().items() if index[s] != folder} == {0}


def row(region, device, intf, name, **more):
    return {"nms_region": region, "id": name, "intf_id": intf, "device_id": device, "nms_device_name": "ü\n\"x\" ", **more}


def test_log_continues_the_snapshot(spark, scratch_dir):
    far = 1_800_000_000_000_000_001  # positions of this size don't fit a double

    def log(*records):
        return spark.createDataFrame([(json.dumps(dict(zip(("op", "position", "before", "after"), r))),) for r in records], "value string")

    snapshot = change_records(log(*[("r", 1, None, row(1, "d", str(i), f"id{i}")) for i in range(40)]), INTERFACE)
    records = [
        ("INSERT", far - 1, None, row(1, "d", "0", "in the snapshot already")),
        ("UPDATE_BEFORE", far + 1, row(1, "d", "0", "id0"), None),
        ("UPDATE_AFTER", far + 2, None, row(1, "d", "0", "new")),
        ("d", far + 3, row(1, "d", "1", "id1"), None),
        ("d", far + 4, row(9, "d", "9", "never there"), None),
        ("u", far + 5, row(1, "d", "2", "id2"), row(1, "d", "2", "id2", inv_acna="ABC")),
        ("c", far + 6, None, row(2, "d", "0", "more")),
        ("d", far + 7, row(2, "d", "0", "more"), None),
        ("UPDATE_BEFORE", far + 8, row(1, "d", "3", "id3"), None),
    ]
    want = {("1", str(i)): (f"id{i}", far, None) for i in range(3, 40)} | {("1", "0"): ("new", far + 2, None), ("1", "2"): ("id2", far + 5, "ABC")}
    for name, cuts in {"at once": [(0, 9)], "with repeats": [(0, 4), (0, 6), (3, 9), (0, 9)]}.items():
        for start, end in cuts:  # each cut is a run of its own
            table = inventory_table(snapshot, far, INTERFACE, f"{scratch_dir}/{name}", 4)
            apply_log(table, log(*records[start:end], *records[start:end]), INTERFACE, 4)
        rows = table.read().collect()
        assert {(str(r["nms_region"]), r["intf_id"]): (r["id"], r["log_pos"], r["inv_acna"]) for r in rows} == want and len(rows) == len(want)
        assert {r["nms_device_name"] for r in rows} == {"ü\n\"x\" "} and table.version == far + 8


@pytest.mark.parametrize("text", ["{", '{"op": "x", "position": 1, "after": {}}', '{"op": "c", "after": {"id": "a"}}', '{"op": "d", "position": 1, "after": {"id": "a"}}', None])
def test_unusable_records_stop_the_job(spark, text):
    with pytest.raises(Exception, match="unusable change record"):
        change_records(spark.createDataFrame([(text,)], "value string"), INTERFACE).collect()
