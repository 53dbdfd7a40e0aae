"""Exact percentiles on hand-worked groups."""

from pyspark.sql import functions as F

from metricweave.operators.ranks import nearest_rank, ranked_values


def test_nearest_ranks_keep_type_and_skip_nulls(spark):
    large = 2**53 + 1  # no DOUBLE has this value
    rows = [("a", v) for v in (5, 1, 1, 9, None)] + [("b", large)] + [("c", None)] + [(None, v) for v in range(1, 101)]
    ranked = ranked_values(spark.createDataFrame(rows, "id string, v long"), ["id"], "v")
    found = ranked.groupBy("id").agg(F.sum("n").alias("n"), *[nearest_rank("v", p).alias(f"p{p}") for p in (0.5, 0.75, 0.99)])
    assert {tuple(r) for r in found.collect()} == {
        ("a", 5, 1, 5, 9), ("b", 1, large, large, large), ("c", 1, None, None, None), (None, 100, 50, 75, 99),
    }
