from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from metricweave.llm.resharding import cheapest_transfers, numbered, place_blocks, read_layout, reshard, write_layout
from metricweave.session import run_folder


def test_transfers_cost_the_least():
    draw = np.random.default_rng(3)
    for _ in range(60):
        units, receivers = 5, 3
        supply = np.bincount(draw.integers(0, 3, units), minlength=3)
        room = np.bincount(draw.integers(0, receivers, units), minlength=receivers)
        cost = draw.integers(0, 9, (3, receivers)).astype(float)
        sent = cheapest_transfers(supply, room, cost)
        assert (sent >= 0).all() and (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) == room).all()
        sources, seats = np.repeat(np.arange(3), supply), np.repeat(np.arange(receivers), room)
        assert (sent * cost).sum() == min(cost[sources, list(order)].sum() for order in permutations(seats))


def test_blocks_move_little_and_fill_evenly():
    draw = np.random.default_rng(1)
    owner, sizes = draw.integers(0, 8, 4000), draw.integers(1, 100, 4000)
    place = place_blocks(owner, sizes, 10)
    load = np.bincount(place, sizes, minlength=10)
    assert load.max() - load.min() <= 2 and sizes[place != owner].sum() < 0.23 * sizes.sum()
    assert (place_blocks(place, sizes, 10) == place).all()
    large = place_blocks(np.array([0, 0, 0, 1, 1]), np.array([1000, 900, 10, 10, 10]), 4)
    assert large[0] == 0 and sorted(np.bincount(large, [1000, 900, 10, 10, 10])) == [10, 20, 900, 1000]


def test_only_changed_shards_are_written(spark):
    rows = [(i, "x" * (84 if i % 4 else 85), i % 4, "a", 7) for i in range(4000)] + [(None, None, 2, "b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard int, block string, new_shard int")
    even = write_layout(docs.withColumn("to", F.expr("if(doc_id < 2000, 0, if(doc_id < 2800, 1, if(doc_id < 3600, 2, 3)))")).na.fill({"to": 3}), "to", run_folder(spark, "test-shards"))
    balanced = reshard(spark, even, docs.schema, 4, run_folder(spark, "test-shards"))
    again = reshard(spark, balanced, docs.schema, 4, run_folder(spark, "test-shards"))
    assert again == balanced and not set(balanced.values()) & set(even.values())
    found = read_layout(spark, balanced, docs.schema, "shard")
    assert sorted(map(str, found.drop("shard").collect())) == sorted(map(str, docs.collect()))
    sizes = [r["n"] for r in found.groupBy("shard").agg(F.sum(F.length("text") + 16).alias("n")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_slots_have_no_gap(spark):
    rows = spark.createDataFrame([(i % 3, i // 2 if i else None) for i in range(500)], "shard int, doc_id long")
    found = numbered(rows, "shard", ["doc_id"], part_rows=20).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert reshard(spark, {}, docs.schema, 4, run_folder(spark, "test-shards")) == {}
    assert read_layout(spark, {}, docs.schema, "shard").count() == 0
