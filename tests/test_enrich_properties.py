"""Property test: the distributed enrichment equals a sequential replay for
random interleavings of samples and changes, repeated records included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metricweave.operators.derive import with_gaps
from metricweave.operators.enrich import attach_inventory
from tests import model

KEYS = ["a", "b", "c"]
OPS = ["INSERT", "UPDATE_AFTER", "UPDATE_BEFORE", "DELETE"]

record = st.one_of(
    st.tuples(st.just("metric"), st.sampled_from(KEYS), st.integers(0, 200_000)),
    st.tuples(st.sampled_from(OPS), st.sampled_from(KEYS), st.sampled_from(["v1", "v2", None])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, min_size=1, max_size=40), buckets=st.integers(1, 9), repeats=st.integers(0, 3))
def test_enrichment_equals_sequential_replay(spark, records, buckets, repeats):
    samples, changes = [], []
    for i, (kind, key, x) in enumerate(records, start=1):
        seq = i * 10
        if kind == "metric":
            samples.append((seq, key, x, 1.0))
        else:
            changes.append((seq, kind, key, x))
    samples += samples[:repeats]
    changes += changes[:repeats]
    sdf = spark.createDataFrame(samples, "seq bigint, id string, ts_ms bigint, util float")
    cdf = spark.createDataFrame(changes, "seq bigint, op string, id string, attr string")
    out = with_gaps(attach_inventory(sdf, cdf, inventory_columns=("id", "attr"), value_columns=("util",),
                                     buckets=buckets))
    got = {r["seq"]: r for r in out.collect()}

    s_dicts = [dict(seq=s, id=k, ts_ms=t) for s, k, t, _ in samples]
    c_dicts = [dict(seq=s, op=o, id=k, attr=a) for s, o, k, a in changes]
    expected = model.replay(s_dicts, c_dicts)
    assert set(got) == set(expected)
    for seq, e in expected.items():
        g = got[seq]
        assert g["matched"] == e["matched"] and g["reason"] == e["reason"]
        if e["matched"]:
            assert g["inv"]["attr"] == e["inv"]["attr"] and g["inv"]["inv_seq"] == e["inv"]["seq"]
            prev = e["prev"]
            assert g["prev_ts_ms"] == (prev["ts_ms"] if prev else None)
            assert g["is_gap"] == bool(prev and g["ts_ms"] - prev["ts_ms"] >= 16000)
