"""Plan shape of the batch jobs: built-in operators only, and the core shuffle
keyed by (id, seq bucket) so one hot id spreads over many tasks."""

from pyspark.sql import functions as F

from metricweave.operators.enrich import attach_inventory
from metricweave.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_without_python(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for df in (jobs.cpu_util_batch_job(spark, sf), jobs.interface_traffic_batch_job(spark, sf)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "hashpartitioning(_k" in plan and ", _b" in plan


def test_hot_key_spreads_over_buckets(spark):
    # made-up feed: one key carries most rows, as a hub router does
    rows = [(i, "hot" if i % 10 else f"k{i}", i * 1000, 1.0) for i in range(1, 4001)]
    samples = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, util float")
    changes = spark.createDataFrame([(0, "INSERT", "hot", "x")], "seq bigint, op string, id string, attr string")
    out = attach_inventory(samples, changes, inventory_columns=("id", "attr"), value_columns=("util",), buckets=16)
    hot = out.filter(F.col("id") == "hot")
    assert hot.filter("matched").count() == hot.count() == 3600
    # every hot sample after the first has its predecessor, across bucket edges
    assert hot.filter(F.col("prev").isNull()).count() == 1
    # AQE would merge this tiny shuffle into one partition; look at the plan's own partitions
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        parts = {r["p"] for r in hot.select(F.spark_partition_id().alias("p")).collect()}
    finally:
        spark.conf.set(key, before)
    assert len(parts) > 1
