"""Every query returns its published columns, in order, with their types."""

import pytest
from pyspark.sql.types import _parse_datatype_string

from metricweave.plans import (
    enrichment_queries as enq,
    ingest_queries as inq,
    inventory_queries as ivq,
    jobs,
    point_queries as ptq,
    traffic_queries as trq,
    util_queries as utq,
)

MODULES = (enq, inq, ivq, jobs, ptq, trq, utq)

# Published output schema of each query.
SCHEMAS = {
    "counter_resets": "id STRING, samples BIGINT, with_prev BIGINT, in_resets BIGINT, out_resets BIGINT, both_resets BIGINT",
    "cpu_effective_changes": "key STRING, seq BIGINT, kind STRING, row STRUCT<nms_region: SMALLINT, id: STRING, device_id: STRING, nms_device_name: STRING, nms_instance_description: STRING, nms_ds0_description: STRING, inv_acna: STRING>",
    "cpu_enriched_samples": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, nms_region SMALLINT, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, inv_acna STRING, inv_seq BIGINT",
    "cpu_inventory_as_of": "id STRING, nms_region SMALLINT, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, inv_acna STRING, inv_seq BIGINT",
    "cpu_inventory_current": "id STRING, nms_region SMALLINT, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, inv_acna STRING, inv_seq BIGINT, t_proctime TIMESTAMP",
    "cpu_inventory_never_reporting": "id STRING, device_id STRING, nms_device_name STRING, nms_region SMALLINT, inv_acna STRING, inv_seq BIGINT",
    "cpu_inventory_sync_stream": "id STRING, nms_region SMALLINT, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, inv_acna STRING, inv_seq BIGINT",
    "cpu_inventory_versions": "id STRING, from_seq BIGINT, to_seq BIGINT, ended_by STRING, nms_region SMALLINT, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, inv_acna STRING",
    "cpu_join_final_inventory": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, nms_region SMALLINT, device_id STRING, inv_acna STRING",
    "cpu_message_decode": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT",
    "cpu_points": "seq BIGINT, measurement STRING, ts_ms BIGINT, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>",
    "cpu_reporting_gaps": "seq BIGINT, id STRING, ts_ms BIGINT, prev_ts_ms BIGINT, gap_ms BIGINT",
    "cpu_unmatched_samples": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, reason STRING",
    "cpu_util_anomaly_scores": "seq BIGINT, id STRING, util FLOAT, zscore DOUBLE, is_anomaly BOOLEAN",
    "cpu_util_backfill_job": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, prev_ts_ms BIGINT, is_gap BOOLEAN",
    "cpu_util_batch_job": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, prev_ts_ms BIGINT, is_gap BOOLEAN",
    "cpu_util_ewma": "seq BIGINT, id STRING, util FLOAT, ewma DOUBLE",
    "cpu_util_minute_stream": "id STRING, minute_start TIMESTAMP, samples BIGINT, avg_util DOUBLE",
    "cpu_util_out_of_range": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, matched BOOLEAN",
    "cpu_util_per_account_hour": "inv_acna STRING, hour_start TIMESTAMP, samples BIGINT, devices BIGINT, avg_util DOUBLE, max_util DOUBLE",
    "cpu_util_per_id_5min": "id STRING, window_start TIMESTAMP, samples BIGINT, avg_util DOUBLE, min_util DOUBLE, max_util DOUBLE",
    "cpu_util_per_region_hour": "nms_region SMALLINT, hour_start TIMESTAMP, samples BIGINT, ids BIGINT, avg_util DOUBLE, max_util DOUBLE, busy_samples BIGINT",
    "cpu_util_percentiles_approx": "id STRING, n BIGINT, p50 FLOAT, p95 FLOAT, p99 FLOAT",
    "cpu_util_percentiles_exact": "id STRING, n BIGINT, p50 FLOAT, p95 FLOAT, p99 FLOAT",
    "cpu_util_region_account_rollup": "nms_region SMALLINT, inv_acna STRING, samples BIGINT, avg_util DOUBLE",
    "cpu_util_sliding_5min": "id STRING, window_start TIMESTAMP, window_end TIMESTAMP, samples BIGINT, avg_util DOUBLE, max_util DOUBLE",
    "cpu_util_streaming_job": "seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, prev_ts_ms BIGINT, is_gap BOOLEAN",
    "decode_by_family": "family STRING, seq BIGINT, id STRING, ts_ms BIGINT, util FLOAT, in_bytes FLOAT, out_bytes FLOAT",
    "device_cpu_traffic_correlation": "device_id STRING, minutes BIGINT, correlation DOUBLE",
    "duplicate_timestamp_samples": "family STRING, seq BIGINT, id STRING, ts_ms BIGINT, prev_seq BIGINT, same_values BOOLEAN",
    "future_timestamp_ids": "topic STRING, id STRING, ahead_samples BIGINT, max_ahead_ms BIGINT, samples BIGINT",
    "gap_counts_per_region_hour": "nms_region SMALLINT, hour_start TIMESTAMP, samples BIGINT, gaps BIGINT, gap_ratio DOUBLE",
    "gap_time_per_device": "device_id STRING, gaps BIGINT, ids BIGINT, total_gap_ms BIGINT, max_gap_ms BIGINT",
    "heavy_hitter_ids_approx": "topic STRING, id STRING, approx_count BIGINT, total BIGINT",
    "ingest_delay_per_minute": "topic STRING, minute_start TIMESTAMP, messages BIGINT, p50_ms BIGINT, p99_ms BIGINT, max_ms BIGINT, late_messages BIGINT",
    "interface_enriched_samples": "seq BIGINT, id STRING, ts_ms BIGINT, in_bytes FLOAT, out_bytes FLOAT, nms_region SMALLINT, intf_id STRING, device_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, nms_ds1_description STRING, inv_acna STRING, inv_seq BIGINT",
    "interface_inventory_by_id": "id STRING, nms_region SMALLINT, device_id STRING, intf_id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, nms_ds1_description STRING, inv_acna STRING, inv_seq BIGINT, live_keys BIGINT",
    "interface_inventory_current": "nms_region SMALLINT, device_id STRING, intf_id STRING, id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, nms_ds1_description STRING, inv_acna STRING, inv_seq BIGINT",
    "interface_inventory_sync_stream": "nms_region SMALLINT, device_id STRING, intf_id STRING, id STRING, nms_device_name STRING, nms_instance_description STRING, nms_ds0_description STRING, nms_ds1_description STRING, inv_acna STRING, inv_seq BIGINT",
    "interface_message_decode": "seq BIGINT, id STRING, ts_ms BIGINT, in_bytes FLOAT, out_bytes FLOAT",
    "interface_peak_bit_rate": "seq BIGINT, id STRING, ts_ms BIGINT, prev_ts_ms BIGINT, in_bps DOUBLE, out_bps DOUBLE, max_bps DOUBLE",
    "interface_peak_per_minute": "id STRING, minute_start TIMESTAMP, rates BIGINT, peak_bps DOUBLE, mean_bps DOUBLE",
    "interface_points": "seq BIGINT, measurement STRING, ts_ms BIGINT, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>",
    "interface_reporting_gaps": "seq BIGINT, id STRING, ts_ms BIGINT, prev_ts_ms BIGINT, gap_ms BIGINT",
    "interface_traffic_batch_job": "seq BIGINT, id STRING, ts_ms BIGINT, in_bytes FLOAT, out_bytes FLOAT, prev_ts_ms BIGINT, is_gap BOOLEAN, max_bps DOUBLE",
    "interface_traffic_streaming_job": "seq BIGINT, id STRING, ts_ms BIGINT, in_bytes FLOAT, out_bytes FLOAT, prev_ts_ms BIGINT, is_gap BOOLEAN, max_bps DOUBLE",
    "interface_traffic_volume_per_device": "device_id STRING, samples BIGINT, in_octets DOUBLE, out_octets DOUBLE",
    "interface_unmatched_samples": "seq BIGINT, id STRING, ts_ms BIGINT, in_bytes FLOAT, out_bytes FLOAT, reason STRING",
    "inventory_change_anomalies": "family STRING, seq BIGINT, op STRING, id STRING, kind STRING",
    "last_matched_sample": "family STRING, id STRING, seq BIGINT, ts_ms BIGINT",
    "late_samples": "family STRING, seq BIGINT, id STRING, ts_ms BIGINT, prev_ts_ms BIGINT, lateness_ms BIGINT",
    "message_key_mismatch": "topic STRING, kafka_partition INT, kafka_offset BIGINT, seq BIGINT, msg_key BINARY, payload_id BINARY",
    "message_redelivery_dedup": "seq BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, msg_key BINARY, payload BINARY, copies BIGINT",
    "message_rejects": "topic STRING, kafka_partition INT, kafka_offset BIGINT, seq BIGINT, payload BINARY, reason STRING",
    "message_volume_per_minute": "topic STRING, minute_start TIMESTAMP, rows_in BIGINT, records BIGINT, rejects BIGINT, ids BIGINT, null_keys BIGINT",
    "metric_decode_landing_job": "topic STRING, kafka_partition INT, kafka_offset BIGINT, seq BIGINT, kafka_ts TIMESTAMP, ok BOOLEAN, id STRING, ts_ms BIGINT, util FLOAT, in_bytes FLOAT, out_bytes FLOAT",
    "point_file_load_job": "file_name STRING, line_no BIGINT, measurement STRING, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>, ts_ms BIGINT",
    "point_line_parse": "file_name STRING, line_no BIGINT, ok BOOLEAN, measurement STRING, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>, ts_ms BIGINT",
    "point_line_render": "seq BIGINT, measurement STRING, line STRING",
    "point_roundtrip_mismatches": "seq BIGINT, line STRING",
    "point_upsert_job": "measurement STRING, tags MAP<STRING,STRING>, ts_ms BIGINT, fields MAP<STRING,DOUBLE>, writes BIGINT",
    "producer_retry_duplicates": "topic STRING, payload BINARY, copies BIGINT, first_seq BIGINT, last_seq BIGINT",
    "reporting_ids_per_minute_approx": "family STRING, minute_start TIMESTAMP, samples BIGINT, approx_ids BIGINT",
    "reporting_ids_per_minute_exact": "family STRING, minute_start TIMESTAMP, samples BIGINT, ids BIGINT",
    "reporting_interval_per_id": "id STRING, intervals BIGINT, median_ms BIGINT, min_ms BIGINT, max_ms BIGINT",
    "reporting_sessions": "id STRING, session_no INT, first_seq BIGINT, last_seq BIGINT, start_ts_ms BIGINT, end_ts_ms BIGINT, samples BIGINT",
    "silent_metric_ids": "family STRING, id STRING, last_ts_ms BIGINT, silent_ms BIGINT",
    "sustained_high_cpu": "id STRING, first_seq BIGINT, last_seq BIGINT, samples BIGINT, start_ts_ms BIGINT, end_ts_ms BIGINT, peak_util FLOAT",
    "top_busy_cpus_hourly": "hour_start TIMESTAMP, rank INT, id STRING, samples BIGINT, avg_util DOUBLE",
    "top_interfaces_by_peak_hourly": "hour_start TIMESTAMP, rank INT, id STRING, peak_bps DOUBLE",
    "unmatched_summary": "family STRING, reason STRING, samples BIGINT, ids BIGINT, first_seq BIGINT, last_seq BIGINT",
}


def _function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


BATCH = sorted(n for n in SCHEMAS if _function(n) is not None)


def _normalise(ddl):
    return _parse_datatype_string(ddl.replace(": ", ":"))


@pytest.mark.parametrize("name", BATCH)
def test_query_schema(spark, data_dir, name):
    df = _function(name)(spark, f"{data_dir}/sf0.001")
    expected = _normalise(SCHEMAS[name])
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    assert got == want
