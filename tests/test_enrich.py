"""Arrival-order enrichment: the golden scenario, rates and a model check."""

from decimal import Decimal

import pytest

from metricweave.operators.derive import with_gaps, with_rates
from metricweave.operators.enrich import attach_inventory, busy_keys
from metricweave.operators.ingest import decoded_samples
from metricweave.sources.jdbc import numbered_inserts
from metricweave.sources.tables import family_changes, family_messages
from metricweave.specs import CPU, INTERFACE
from tests import model

INV = ("id", "attr")

# (seq, id, record, ts_ms, attr): the worked scenario of the enrichment rules.
SCENARIO = [
    (1, "a", "metric", 1000, None),
    (2, "a", "INSERT", None, "v1"),
    (3, "a", "metric", 20000, None),
    (4, "a", "metric", 35000, None),
    (5, "a", "metric", 50999, None),
    (6, "a", "metric", 66999, None),
    (7, "a", "UPDATE_BEFORE", None, "v1"),
    (8, "a", "metric", 70000, None),
    (9, "a", "UPDATE_AFTER", None, "v2"),
    (10, "a", "metric", 70000, None),
    (11, "a", "metric", 40000, None),
    (12, "a", "metric", 71000, None),
    (13, "a", "DELETE", None, "v2"),
    (14, "a", "metric", 80000, None),
    (15, "a", "INSERT", None, "v3"),
    (16, "a", "metric", 90000, None),
    (17, "b", "DELETE", None, "w0"),
    (18, "b", "metric", 90000, None),
    (19, "b", "UPDATE_AFTER", None, "w1"),
    (20, "b", "metric", 91000, None),
    (21, "b", "UPDATE_AFTER", None, None),
    (22, "b", "metric", 92000, None),
]
# seq -> (emitted, attr met, prev_ts_ms, is_gap)
EXPECTED = {
    1: (False, None, None, None), 3: (True, "v1", None, False), 4: (True, "v1", 20000, False),
    5: (True, "v1", 35000, False), 6: (True, "v1", 50999, True), 8: (True, "v1", 66999, False),
    10: (True, "v2", 70000, False), 11: (True, "v2", 70000, False), 12: (True, "v2", 40000, True),
    14: (False, None, None, None), 16: (True, "v3", 71000, True), 18: (False, None, None, None),
    20: (True, "w1", None, False), 22: (True, None, 91000, False),
}


def _frames(spark, rows, duplicate=False):
    samples = [(s, i, ts, 1.0) for s, i, r, ts, _ in rows if r == "metric"]
    changes = [(s, r, i, a) for s, i, r, _, a in rows if r != "metric"]
    if duplicate:
        samples += samples[:3]
        changes += changes[:3]
    sdf = spark.createDataFrame(samples, "seq bigint, id string, ts_ms bigint, util float")
    cdf = spark.createDataFrame(changes, "seq bigint, op string, id string, attr string")
    return sdf, cdf


@pytest.mark.parametrize("buckets", [1, 3, 50])
@pytest.mark.parametrize("duplicate", [False, True])
def test_golden_scenario(spark, buckets, duplicate):
    sdf, cdf = _frames(spark, SCENARIO, duplicate)
    out = with_gaps(attach_inventory(sdf, cdf, inventory_columns=INV, value_columns=("util",), buckets=buckets))
    got = {r["seq"]: r for r in out.collect()}
    assert set(got) == set(EXPECTED)
    for seq, (emitted, attr, prev_ts, gap) in EXPECTED.items():
        r = got[seq]
        assert r["matched"] == emitted, seq
        if emitted:
            assert r["inv"]["attr"] == attr, seq
            assert r["prev_ts_ms"] == prev_ts, seq
            assert r["is_gap"] == gap, seq
    assert got[1]["reason"] == "never" and got[14]["reason"] == "deleted" and got[18]["reason"] == "never"
    assert sum(r["matched"] for r in got.values()) == 11
    assert sum(r["is_gap"] for r in got.values()) == 3


RATE_ROWS = [  # ts_ms, in_bytes, out_bytes, expected max_bps
    (0, 0, 0, None), (10000, 1000, 5000, 4000.0), (20000, 11000, 6000, 8000.0),
    (30000, 500, 8500, 2000.0), (30000, 600, 8600, None), (40000, 100, 100, None),
    (40500, 200, 100, 1600.0),
]


def test_peak_bit_rate(spark):
    samples = spark.createDataFrame(
        [(i + 10, "x", ts, float(a), float(b)) for i, (ts, a, b, _) in enumerate(RATE_ROWS)],
        "seq bigint, id string, ts_ms bigint, in_bytes float, out_bytes float",
    )
    changes = spark.createDataFrame([(1, "INSERT", "x", "row")], "seq bigint, op string, id string, attr string")
    out = with_rates(attach_inventory(samples, changes, inventory_columns=INV,
                                      value_columns=("in_bytes", "out_bytes"), buckets=2))
    rows = out.orderBy("seq").collect()
    assert [r["max_bps"] for r in rows] == [e for *_, e in RATE_ROWS]


def test_late_sample_keeps_its_direction_rates(spark):
    samples = spark.createDataFrame([(2, "x", 2000, 100.0, 100.0), (3, "x", 1000, 225.0, 50.0)],
                                    "seq bigint, id string, ts_ms bigint, in_bytes float, out_bytes float")
    changes = spark.createDataFrame([(1, "INSERT", "x", "row")], "seq bigint, op string, id string, attr string")
    late = with_rates(attach_inventory(samples, changes, inventory_columns=INV,
                                       value_columns=("in_bytes", "out_bytes"))).where("seq = 3").first()
    assert (late["in_bps"], late["out_bps"], late["max_bps"]) == (-1000.0, None, None)


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_changes_that_share_a_position_stay_with_their_ids(spark, buckets):
    ids = [f"m{i}" for i in range(20)]
    changes = spark.createDataFrame([(1, "INSERT", i, f"row of {i}") for i in ids], "seq bigint, op string, id string, attr string")
    samples = spark.createDataFrame([(10 + 7 * n, i, 1000, 1.0) for n, i in enumerate(ids)], "seq bigint, id string, ts_ms bigint, util float")
    out = attach_inventory(samples, changes, inventory_columns=INV, value_columns=("util",), buckets=buckets).collect()
    assert sorted((r["id"], r["inv"]["attr"]) for r in out) == sorted((i, f"row of {i}") for i in ids)


def test_snapshot_rows_get_positions_below_later_changes(spark):
    fields = CPU.inventory_schema().fields
    rows = spark.range(100, numPartitions=7).selectExpr(*[f"cast({'id' if f.name == 'id' else 1} as {f.dataType.simpleString()}) as {f.name}" for f in fields])
    found = numbered_inserts(rows, CPU, 5000)
    assert sorted(r["seq"] for r in found.collect()) == list(range(4900, 5000))
    assert numbered_inserts(rows.where("false"), CPU, 5000).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("spec", [CPU, INTERFACE], ids=["cpu", "interface"])
def test_matches_sequential_model(spark, data_dir, folder, spec):
    path = f"{data_dir}/{folder}"
    samples = decoded_samples(family_messages(spark, path, spec), spec, distinct=False)
    changes = family_changes(spark, path, spec)
    out = attach_inventory(samples, changes, inventory_columns=spec.inventory_columns,
                           value_columns=spec.value_columns, buckets=13)
    got = {r["seq"]: r for r in out.select("seq", "matched", "reason", "inv.inv_seq", "prev.seq").collect()}
    expected = model.replay([r.asDict() for r in samples.collect()], [r.asDict() for r in changes.collect()])
    assert set(got) == set(expected)
    for seq, e in expected.items():
        g = got[seq]
        assert (g["matched"], g["reason"]) == (e["matched"], e["reason"]), seq
        if e["matched"]:
            assert g["inv_seq"] == e["inv"]["seq"]
            assert g[4] == (e["prev"]["seq"] if e["prev"] else None)
    # matched plus unmatched equals the distinct decoded samples
    assert len(got) == samples.select("seq").distinct().count()


def test_only_busy_ids_are_split(spark):
    quiet = spark.range(100_000).selectExpr("id * 3 + 7 as seq", "concat('q', id % 50000) as id", "id as ts_ms", "cast(1 as float) as util")
    hot = spark.range(20_000).selectExpr("id * 15 + 8 as seq", "'hot' as id", "id as ts_ms", "cast(1 as float) as util")
    samples = quiet.unionByName(hot)
    changes = samples.select("id").distinct().selectExpr("row_number() over (order by id) % 7 as seq", "'INSERT' as op", "id", "id as attr")
    assert busy_keys(samples.select("id"), 1000) == ["hot"]

    def matched(**how):
        out = attach_inventory(samples, changes, inventory_columns=INV, value_columns=("util",), **how)
        return out.selectExpr("seq", "matched", "inv.attr as attr", "prev.seq as prev_seq")

    whole = matched(buckets=1)
    split = matched(buckets=500, busy_rows=1000)
    assert whole.where("matched").count() > 100_000
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_a_snapshot_may_lie_far_before_the_samples(spark):
    start = 10**37
    samples = spark.createDataFrame([(Decimal(start + i), "a", i) for i in range(8)], "seq decimal(38,0), id string, ts_ms bigint")
    changes = spark.createDataFrame([(Decimal(0), "INSERT", "a", "d")], "seq decimal(38,0), op string, id string, device_id string")
    found = attach_inventory(samples, changes, inventory_columns=["id", "device_id"], value_columns=[], buckets=4, seq_bounds=(start, start + 7), busy_rows=5).collect()
    assert [(r["inv"]["device_id"], r["prev"] and r["prev"]["ts_ms"]) for r in sorted(found, key=lambda r: r["ts_ms"])] == [("d", None), *[("d", i) for i in range(7)]]
