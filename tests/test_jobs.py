"""Batch job writers: outputs, quarantine, strict mode and idempotent re-runs."""

import os

import pytest

from metricweave.plans import jobs
from metricweave.plans.enrichment_queries import cpu_unmatched_samples
from metricweave.plans.ingest_queries import message_rejects
from metricweave.sinks.versioned import latest_path, read_latest
from metricweave.specs import CPU, INTERFACE


def test_family_batch_outputs(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    out = jobs.run_family_batch(spark, sf, f"{scratch_dir}/cpu", CPU)
    rows = read_latest(spark, out["rows"])
    assert rows.drop("kafka_ts").exceptAll(jobs.cpu_util_batch_job(spark, sf)).count() == 0
    assert read_latest(spark, out["unmatched"]).count() == cpu_unmatched_samples(spark, sf).count()
    assert read_latest(spark, out["gaps"]).count() == rows.filter("is_gap").count()
    lines = spark.read.text(latest_path(spark, out["points"]))
    assert 0 < lines.count() <= rows.count()
    rejects = message_rejects(spark, sf).filter(f"topic = '{CPU.topic}'")
    assert read_latest(spark, out["quarantine"]).count() == rejects.count()


def test_interface_batch_skips_points_without_field(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    out = jobs.run_family_batch(spark, sf, f"{scratch_dir}/intf", INTERFACE)
    rows = read_latest(spark, out["rows"])
    points = spark.read.text(latest_path(spark, out["points"]))
    assert points.count() == rows.filter("max_bps is not null and not isnan(max_bps)").count()


def test_strict_mode_fails_on_reject(spark, data_dir, scratch_dir):
    with pytest.raises(Exception, match="undecodable payload"):
        jobs.run_family_batch(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/strict", CPU, mode="strict")


def test_landing_is_idempotent(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    jobs.land_messages(spark, sf, scratch_dir)
    first = read_latest(spark, f"{scratch_dir}/metrics")
    first_path = latest_path(spark, f"{scratch_dir}/metrics")
    jobs.land_messages(spark, sf, scratch_dir)
    second = read_latest(spark, f"{scratch_dir}/metrics")
    assert latest_path(spark, f"{scratch_dir}/metrics") != first_path
    # Spark compares NaN equal to NaN, so exceptAll checks the rows exactly.
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert read_latest(spark, f"{scratch_dir}/quarantine").count() == message_rejects(spark, sf).count()


def test_backfill_replaces_only_its_window(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    jobs.run_cpu_util_backfill(spark, sf, scratch_dir, "2026-11-02 00:00:00", "2026-11-02 01:00:00")
    jobs.run_cpu_util_backfill(spark, sf, scratch_dir, "2026-11-02 01:00:00", "2026-11-02 01:30:00")
    before = read_latest(spark, f"{scratch_dir}/rows")
    jobs.run_cpu_util_backfill(spark, sf, scratch_dir, "2026-11-02 01:00:00", "2026-11-02 01:30:00")
    after = read_latest(spark, f"{scratch_dir}/rows")
    assert after.count() == before.count() > 0
    assert after.exceptAll(before).count() == 0
    window = jobs.cpu_util_backfill_job(spark, sf)
    batch = jobs.cpu_util_batch_job(spark, sf)
    assert window.exceptAll(batch).count() == 0


def test_backfill_over_the_batch_job_output(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    jobs.run_family_batch(spark, sf, scratch_dir, jobs.CPU)
    before = read_latest(spark, f"{scratch_dir}/rows")
    jobs.run_cpu_util_backfill(spark, sf, scratch_dir, "2026-11-02 01:00:00", "2026-11-02 01:30:00")
    after = read_latest(spark, f"{scratch_dir}/rows")
    assert after.count() == before.count() > 0
    assert after.exceptAll(before.select(*after.columns)).count() == 0


def test_cpu_job_needs_only_the_cpu_tables(spark, data_dir, scratch_dir):
    for table in ("cpu_messages", "cpu_inventory_changes"):
        os.symlink(f"{data_dir}/sf0.001/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    assert jobs.cpu_util_batch_job(spark, scratch_dir).count() == jobs.cpu_util_batch_job(spark, f"{data_dir}/sf0.001").count()


def test_point_file_load_quarantines_bad_lines(spark, data_dir, scratch_dir):
    sf = f"{data_dir}/sf0.001"
    jobs.load_point_files(spark, sf, scratch_dir)
    good = read_latest(spark, f"{scratch_dir}/points").count()
    bad = read_latest(spark, f"{scratch_dir}/quarantine")
    assert good > 0 and bad.count() > 0
    assert set(bad.columns) == {"file_name", "line_no", "line"}


def test_inventory_tables_written(spark, data_dir, scratch_dir):
    from metricweave.plans.inventory_queries import interface_inventory_current

    sf = f"{data_dir}/sf0.001"
    paths = jobs.write_inventory_tables(spark, sf, scratch_dir)
    cpu = read_latest(spark, paths["cpu"])
    assert cpu.filter("t_proctime is null").count() == 0 and cpu.count() > 0
    assert read_latest(spark, paths["interface"]).count() == interface_inventory_current(spark, sf).count()


def test_point_store_merge_is_idempotent(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F

    from metricweave.plans.point_queries import point_upsert_job
    from metricweave.sources.tables import read_point_lines, table_path

    sf = f"{data_dir}/sf0.001"
    lines = read_point_lines(spark, table_path(sf, "point_lines"))
    first_file = lines.agg(F.min("file_name")).first()[0]
    jobs.merge_point_files(spark, lines.filter(F.col("file_name") == first_file), scratch_dir)
    jobs.merge_point_files(spark, lines, scratch_dir)
    once = jobs.read_point_store(spark, scratch_dir)
    jobs.merge_point_files(spark, lines, scratch_dir)
    twice = jobs.read_point_store(spark, scratch_dir)
    expected = point_upsert_job(spark, sf)

    def rows(df):
        return sorted((r["measurement"], tuple(sorted(r["tags"].items())), r["ts_ms"],
                       tuple(sorted(r["fields"].items())), r["writes"]) for r in df.collect())

    assert rows(once) == rows(twice) == rows(expected)


def test_replay_restates_only_what_mended_messages_change(spark, data_dir, scratch_dir):
    from metricweave.plans.replay import quarantine_replay_job, replay_quarantine

    sf = f"{data_dir}/sf0.001"
    jobs.run_family_batch(spark, sf, scratch_dir, CPU)

    def table(name):
        return {r["seq"]: r for r in read_latest(spark, f"{scratch_dir}/{name}").drop("payload").collect()}

    rows, rejects = table("rows"), table("quarantine")
    replay_quarantine(spark, sf, scratch_dir, CPU)
    after, left = table("rows"), table("quarantine")
    changed = {r["seq"]: r for r in quarantine_replay_job(spark, sf).where("family = 'cpu'").collect()}
    assert {r["change"] for r in changed.values()} == {"added", "revised"}
    assert after.keys() - rows.keys() == {seq for seq, r in changed.items() if r["change"] == "added"} and rows.keys() <= after.keys()
    assert all(str(after[seq]) == str(row) for seq, row in rows.items() if seq not in changed)
    assert all(after[seq]["prev_ts_ms"] == r["prev_ts_ms"] and after[seq]["is_gap"] == r["is_gap"] for seq, r in changed.items())
    assert left.keys() < rejects.keys() and after.keys() - rows.keys() <= rejects.keys() - left.keys()
    version = latest_path(spark, f"{scratch_dir}/rows")
    replay_quarantine(spark, sf, scratch_dir, CPU)
    assert latest_path(spark, f"{scratch_dir}/rows") == version and table("quarantine") == left
