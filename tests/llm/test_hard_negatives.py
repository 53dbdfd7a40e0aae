import numpy as np
import pytest
from pyspark.sql import functions as F

from metricweave.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, window int, rank int"


def brute_force(rows, every):
    """The same search, one anchor and one positive at a time."""
    known = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, (own, q) in known.items():
        if anchor % every:
            continue
        scored = sorted((-int(q @ v), i, label) for i, (label, v) in known.items() if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == own][:5]:
            fit = [(-n, i) for n, i, label in scored if label != own and -80 * s <= -100 * n <= -100 * s][:5]
            found |= {(anchor, positive, rank, i, -s, n) for rank, (n, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("dims, chunk", [(64, 16_384), (5, 20), (70, 16_384)])
def test_equals_brute_force(spark, dims, chunk):
    random = np.random.default_rng(dims)
    rows = [(i, int(random.integers(0, 4)), (random.normal(size=dims) / dims**0.5).round(2).tolist()) for i in range(900)]
    rows += [(900 + i, int(random.integers(0, 4)), rows[0][2]) for i in range(60)]  # ties
    rows += [(None, 1, rows[0][2]), (1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * dims), (1030, 1, [float("nan")] * dims), (1040, 1, [float("inf")] * dims), (1050, 1, [0.0] * dims)]
    table = spark.createDataFrame([(*r, 1, 1, 1) for r in rows + rows[:50]], SCHEMA).repartition(5)
    mined = hard_negatives(table, F.col("vec_id") % 10 == 0, chunk=chunk)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 10)


def test_no_rows_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, 1, [], 1, 1, 1), (10, 1, [1.0], 1, 1, 1)], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
