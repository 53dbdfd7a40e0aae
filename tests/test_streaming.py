"""Streaming pieces on a small feed: quarantine stream and restart behaviour."""

import pytest
from pyspark.sql import functions as F

from metricweave.operators.ingest import decoded_samples
from metricweave.plans.ingest_queries import message_rejects
from metricweave.sources.tables import family_changes, family_messages
from metricweave.sinks.versioned import read_batches
from metricweave.specs import CPU
from metricweave.streaming import jobs as sj
from metricweave.streaming.ordered import by_source_time
from tests.model import replay


def test_quarantine_stream_writes_each_reject_once(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    msgs = family_messages(spark, sf, CPU)
    # the feed: the message table split in two files, appended in arrival order
    lo, hi = msgs.agg(F.min("seq"), F.max("seq")).first()
    cut = (lo + hi) // 2
    msgs.filter(F.col("seq") <= cut).coalesce(1).write.parquet(f"{scratch_dir}/feed", mode="append")
    stream = sj.read_message_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1)
    sj.start_quarantine_stream(stream, CPU, f"{scratch_dir}/q", f"{scratch_dir}/ckpt").awaitTermination()
    msgs.filter(F.col("seq") > cut).coalesce(1).write.parquet(f"{scratch_dir}/feed", mode="append")
    stream = sj.read_message_stream(spark, f"{scratch_dir}/feed", max_files_per_trigger=1)
    sj.start_quarantine_stream(stream, CPU, f"{scratch_dir}/q", f"{scratch_dir}/ckpt").awaitTermination()
    got = sorted((r["seq"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/q").collect())
    want = sorted((r["seq"], r["reason"]) for r in message_rejects(spark, sf).filter(f"topic = '{CPU.topic}'").collect())
    assert got == want


def appended(feed, folder, parts, first, last):
    """Append the parts ``first`` up to ``last`` of a feed cut into ``parts``, one file each, in order."""
    low, high = feed.agg(F.min("seq"), F.max("seq")).first()
    for number in range(first, last):
        part = F.floor((F.col("seq") - low) * parts / (high - low + 1)) == number
        feed.where(part).coalesce(1).write.parquet(folder, mode="append")


@pytest.fixture(scope="module")
def replayed_by_time(spark, data_dir):
    """What a processor that takes one record at a time, in the sources' order of time, gives each sample."""
    sf = f"{data_dir}/sf0.001"
    samples = [r.asDict() for r in decoded_samples(family_messages(spark, sf, CPU), CPU, keep=("kafka_ts", "kafka_partition", "kafka_offset")).collect()]
    changes = [r.asDict() for r in family_changes(spark, sf, CPU).dropDuplicates(["seq"]).collect()]
    keys = [(r["kafka_ts"].timestamp(), 1, r["kafka_partition"], r["kafka_offset"]) for r in samples]
    keys += [(r["commit_ts"].timestamp() if r["commit_ts"] else 0, 0, r["seq"], 0) for r in changes]
    for place, (_, record) in enumerate(sorted(zip(keys, samples + changes), key=lambda x: x[0])):
        record["position"], record["seq"] = record["seq"], place
    found = {}
    at = {r["seq"]: r for r in samples}
    for seq, result in replay(samples, changes).items():
        previous = result["prev"] and result["prev"]["ts_ms"]
        found[at[seq]["kafka_partition"], at[seq]["kafka_offset"]] = (result["matched"], previous, result["inv"] and result["inv"]["device_id"])
    return found


@pytest.mark.parametrize("cuts", [(1, 3), (3, 1), (2, 2)], ids=["changes ahead", "messages ahead", "in step"])
def test_live_feeds_give_one_result_for_any_cut(spark, data_dir, scratch_dir, replayed_by_time, cuts):
    sf = f"{data_dir}/sf0.001"
    feeds = {"changes": family_changes(spark, sf, CPU), "messages": family_messages(spark, sf, CPU)}
    job = sj.enrichment_job(spark, CPU, f"{scratch_dir}/job", by_source_time())
    for half in (0, 1):  # stopped in between, and resumed with a file that repeats earlier records
        for (name, feed), parts in zip(feeds.items(), cuts):
            appended(feed, f"{scratch_dir}/{name}", parts, *((0, (parts + 1) // 2), ((parts + 1) // 2 - 1, parts))[half])
        job.start(
            sj.read_message_stream(spark, f"{scratch_dir}/messages", max_files_per_trigger=1),
            sj.read_change_stream(spark, f"{scratch_dir}/changes", CPU, max_files_per_trigger=1),
        ).awaitTermination()
    job.finish()
    rows = read_batches(spark, f"{scratch_dir}/job/enriched").select("kafka_partition", "kafka_offset", "matched", "prev.ts_ms", "inv.device_id").collect()
    assert len(rows) == len(replayed_by_time)
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == replayed_by_time


def test_live_records_of_one_millisecond_keep_their_order(spark):
    rows = spark.range(1990, 2010).selectExpr("id as offset", "timestamp_millis(1790000000123 + id div 2005) as appended")
    placed = rows.select("offset", sj.arrival_position(rows["appended"], rows["offset"]).alias("seq")).collect()
    assert [r["offset"] for r in sorted(placed, key=lambda r: r["seq"])] == list(range(1990, 2010))
    assert len({r["seq"] for r in placed}) == 20
