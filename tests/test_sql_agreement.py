"""Each query agrees with its DuckDB restatement on the smallest tables."""

import datetime
import math

import duckdb
import pytest

from metricweave.plans import duckdb_sql as dsql
from metricweave.plans import (
    enrichment_queries as enq,
    ingest_queries as inq,
    inventory_queries as ivq,
    jobs,
    point_queries as ptq,
    replay,
    traffic_queries as trq,
    util_queries as utq,
)

CASES = {
    "cpu_message_decode": (inq.cpu_message_decode, dsql.CPU_MESSAGE_DECODE),
    "interface_message_decode": (inq.interface_message_decode, dsql.INTERFACE_MESSAGE_DECODE),
    "message_rejects": (inq.message_rejects, dsql.MESSAGE_REJECTS),
    "message_redelivery_dedup": (inq.message_redelivery_dedup, dsql.MESSAGE_REDELIVERY_DEDUP),
    "producer_retry_duplicates": (inq.producer_retry_duplicates, dsql.PRODUCER_RETRY_DUPLICATES),
    "message_key_mismatch": (inq.message_key_mismatch, dsql.MESSAGE_KEY_MISMATCH),
    "future_timestamp_ids": (inq.future_timestamp_ids, dsql.FUTURE_TIMESTAMP_IDS),
    "ingest_delay_per_minute": (inq.ingest_delay_per_minute, dsql.INGEST_DELAY_PER_MINUTE),
    "message_volume_per_minute": (inq.message_volume_per_minute, dsql.MESSAGE_VOLUME_PER_MINUTE),
    "interface_inventory_by_id": (ivq.interface_inventory_by_id, dsql.INTERFACE_INVENTORY_BY_ID),
    "cpu_inventory_as_of": (ivq.cpu_inventory_as_of, dsql.CPU_INVENTORY_AS_OF),
    "cpu_inventory_versions": (ivq.cpu_inventory_versions, dsql.CPU_INVENTORY_VERSIONS),
    "inventory_change_anomalies": (ivq.inventory_change_anomalies, dsql.INVENTORY_CHANGE_ANOMALIES),
    "cpu_enriched_samples": (enq.cpu_enriched_samples, dsql.CPU_ENRICHED_SAMPLES),
    "interface_unmatched_samples": (enq.interface_unmatched_samples, dsql.INTERFACE_UNMATCHED_SAMPLES),
    "unmatched_summary": (enq.unmatched_summary, dsql.UNMATCHED_SUMMARY),
    "cpu_inventory_never_reporting": (enq.cpu_inventory_never_reporting, dsql.CPU_INVENTORY_NEVER_REPORTING),
    "duplicate_timestamp_samples": (enq.duplicate_timestamp_samples, dsql.DUPLICATE_TIMESTAMP_SAMPLES),
    "silent_metric_ids": (enq.silent_metric_ids, dsql.SILENT_METRIC_IDS),
    "reporting_sessions": (enq.reporting_sessions, dsql.REPORTING_SESSIONS),
    "reporting_interval_per_id": (enq.reporting_interval_per_id, dsql.REPORTING_INTERVAL_PER_ID),
    "interface_peak_bit_rate": (trq.interface_peak_bit_rate, dsql.INTERFACE_PEAK_BIT_RATE),
    "counter_resets": (trq.counter_resets, dsql.COUNTER_RESETS),
    "top_interfaces_by_peak_hourly": (trq.top_interfaces_by_peak_hourly, dsql.TOP_INTERFACES_BY_PEAK_HOURLY),
    "interface_traffic_volume_per_device": (trq.interface_traffic_volume_per_device,
                                            dsql.INTERFACE_TRAFFIC_VOLUME_PER_DEVICE),
    "cpu_util_sliding_5min": (utq.cpu_util_sliding_5min, dsql.CPU_UTIL_SLIDING_5MIN),
    "cpu_util_region_account_rollup": (utq.cpu_util_region_account_rollup, dsql.CPU_UTIL_REGION_ACCOUNT_ROLLUP),
    "cpu_util_percentiles_exact": (utq.cpu_util_percentiles_exact, dsql.CPU_UTIL_PERCENTILES_EXACT),
    "top_busy_cpus_hourly": (utq.top_busy_cpus_hourly, dsql.TOP_BUSY_CPUS_HOURLY),
    "sustained_high_cpu": (utq.sustained_high_cpu, dsql.SUSTAINED_HIGH_CPU),
    "cpu_util_anomaly_scores": (utq.cpu_util_anomaly_scores, dsql.CPU_UTIL_ANOMALY_SCORES),
    "interface_points": (ptq.interface_points, dsql.INTERFACE_POINTS),
    "point_line_parse": (ptq.point_line_parse, dsql.POINT_LINE_PARSE),
    "point_upsert_job": (ptq.point_upsert_job, dsql.POINT_UPSERT_JOB),
    "interface_traffic_batch_job": (jobs.interface_traffic_batch_job, dsql.INTERFACE_TRAFFIC_BATCH_JOB),
    "cpu_util_backfill_job": (jobs.cpu_util_backfill_job, dsql.CPU_UTIL_BACKFILL_JOB),
}

TABLES = ("inventory_moves", "cpu_messages", "interface_messages", "cpu_inventory_changes", "interface_inventory_changes", "point_lines")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_agrees_with_sql(spark, data_dir, duck, name):
    fn, sql = CASES[name]
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in fn(spark, f"{data_dir}/sf0.001").collect()), key=repr)
    assert got == want
