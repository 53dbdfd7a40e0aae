"""The queries restated in DuckDB SQL, used to check the Spark plans.

Each constant is a complete statement over views named like the landed tables
(``cpu_messages``, ``interface_messages``, ``cpu_inventory_changes``,
``interface_inventory_changes``, ``point_lines``). The SQL is written
independently of the Spark design: the arrival-order match is DuckDB's
``ASOF JOIN`` and predecessors are plain ``lag`` windows, so agreement between
the two is a real check. Queries whose result is an estimate, a model or a
stream-only behaviour have no constant here.
"""

from __future__ import annotations

# Bytes to text with invalid UTF-8 replaced by U+FFFD: DuckDB's decode when the
# bytes are valid, else a byte-wise rebuild keeping ASCII and replacing the rest.
_UTF8 = r"""CASE WHEN {p} IS NULL THEN NULL ELSE coalesce(try(decode({p})), array_to_string(list_transform(
    range(0, octet_length({p})),
    lambda i: CASE WHEN ('0x' || substr(hex({p}), 2 * i + 1, 2))::INTEGER < 128
              THEN chr(('0x' || substr(hex({p}), 2 * i + 1, 2))::INTEGER) ELSE chr(65533) END), '')) END"""

_LONG = r"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"
_TRIMMED = r"regexp_replace({t}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_FLOAT = (
    r"CASE WHEN regexp_full_match(" + _TRIMMED + r", '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
    r"THEN try_cast(regexp_replace(" + _TRIMMED + r", '[fFdD]$', '') AS FLOAT) END"
)


def _decode_ctes(prefix: str, table: str, values: list[str]) -> str:
    """CTEs <prefix>_records (distinct records), <prefix>_parsed (all records
    with ok), <prefix>_samples (decoded samples)."""
    value_exprs = ",\n        ".join(
        _FLOAT.format(t=f"tok[{3 + i}]") + f" AS {v}" for i, v in enumerate(values)
    )
    value_ok = " AND ".join(f"{v} IS NOT NULL" for v in values)
    return f"""{prefix}_records AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM {table}
), {prefix}_tok AS (
    SELECT *, string_split({_UTF8.format(p='payload')}, ',') AS tok FROM {prefix}_records
), {prefix}_typed AS (
    SELECT *, tok[2] AS id, {_LONG.format(t='tok[1]')} AS ts_ms,
        {value_exprs}
    FROM {prefix}_tok
), {prefix}_parsed AS (
    SELECT *, (payload IS NOT NULL AND len(tok) >= {2 + len(values)} AND ts_ms IS NOT NULL AND {value_ok}) AS ok
    FROM {prefix}_typed
), {prefix}_samples AS (
    SELECT seq, id, ts_ms, {', '.join(values)} FROM {prefix}_parsed WHERE ok
)"""


def _enrich_ctes(prefix: str, table: str, values: list[str], inv: list[str]) -> str:
    """CTEs <prefix>_changes, <prefix>_att (every sample with matched, reason,
    inventory columns) and <prefix>_m (matched samples with predecessors)."""
    inv_cols = ", ".join(f"c.{c}" for c in inv)
    prev_cols = ", ".join(f"lag({v}) OVER w AS prev_{v}" for v in values)
    return f"""{prefix}_changes AS (
    SELECT DISTINCT ON (seq) * FROM {table} WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')
), {prefix}_live AS (
    SELECT s.*, c.op AS c_op, c.seq AS inv_seq, {inv_cols}
    FROM {prefix}_samples s ASOF LEFT JOIN {prefix}_changes c ON s.id = c.id AND s.seq >= c.seq
), {prefix}_up AS (
    SELECT s.seq, u.seq AS up_seq
    FROM {prefix}_samples s ASOF LEFT JOIN (SELECT id, seq FROM {prefix}_changes WHERE op <> 'DELETE') u
    ON s.id = u.id AND s.seq >= u.seq
), {prefix}_att AS (
    SELECT l.*, coalesce(l.c_op <> 'DELETE', false) AS matched,
        CASE WHEN coalesce(l.c_op <> 'DELETE', false) THEN NULL WHEN u.up_seq IS NULL THEN 'never' ELSE 'deleted' END AS reason
    FROM {prefix}_live l JOIN {prefix}_up u USING (seq)
), {prefix}_m AS (
    SELECT *, lag(seq) OVER w AS prev_seq, lag(ts_ms) OVER w AS prev_ts_ms, {prev_cols},
        coalesce(lag(ts_ms) OVER w IS NOT NULL AND ts_ms::HUGEINT - (lag(ts_ms) OVER w)::HUGEINT >= 16000, false) AS is_gap
    FROM {prefix}_att WHERE matched WINDOW w AS (PARTITION BY id ORDER BY seq)
)"""


_CPU_INV = ["nms_region", "device_id", "nms_device_name", "nms_instance_description", "nms_ds0_description", "inv_acna"]
_INTF_INV = ["nms_region", "intf_id", "device_id", "nms_device_name", "nms_instance_description",
             "nms_ds0_description", "nms_ds1_description", "inv_acna"]

CPU_DECODE = _decode_ctes("cpu", "cpu_messages", ["util"])
INTERFACE_DECODE = _decode_ctes("intf", "interface_messages", ["in_bytes", "out_bytes"])
CPU_ENRICH = _enrich_ctes("cpu", "cpu_inventory_changes", ["util"], _CPU_INV)
INTERFACE_ENRICH = _enrich_ctes("intf", "interface_inventory_changes", ["in_bytes", "out_bytes"], _INTF_INV)
CPU = f"WITH {CPU_DECODE}, {CPU_ENRICH}"
INTERFACE = f"WITH {INTERFACE_DECODE}, {INTERFACE_ENRICH}"
BOTH = f"WITH {CPU_DECODE}, {CPU_ENRICH}, {INTERFACE_DECODE}, {INTERFACE_ENRICH}"

# Interface rates per matched sample (bits per byte 8).
_INTF_RATES = """intf_r AS (
    SELECT *, ts_ms - prev_ts_ms AS el,
        CASE WHEN prev_seq IS NOT NULL AND ts_ms - prev_ts_ms <> 0
             AND in_bytes::DOUBLE - prev_in_bytes::DOUBLE >= 0
             AND isfinite((in_bytes::DOUBLE - prev_in_bytes::DOUBLE) * 8 * 1000 / (ts_ms - prev_ts_ms)::DOUBLE)
             THEN (in_bytes::DOUBLE - prev_in_bytes::DOUBLE) * 8 * 1000 / (ts_ms - prev_ts_ms)::DOUBLE END AS in_bps,
        CASE WHEN prev_seq IS NOT NULL AND ts_ms - prev_ts_ms <> 0
             AND out_bytes::DOUBLE - prev_out_bytes::DOUBLE >= 0
             AND isfinite((out_bytes::DOUBLE - prev_out_bytes::DOUBLE) * 8 * 1000 / (ts_ms - prev_ts_ms)::DOUBLE)
             THEN (out_bytes::DOUBLE - prev_out_bytes::DOUBLE) * 8 * 1000 / (ts_ms - prev_ts_ms)::DOUBLE END AS out_bps
    FROM intf_m
), intf_rates AS (
    SELECT *, CASE WHEN el <= 0 THEN NULL WHEN in_bps IS NULL THEN out_bps WHEN out_bps IS NULL THEN in_bps ELSE greatest(in_bps, out_bps) END AS max_bps
    FROM intf_r
)"""

_MINUTE = "make_timestamp((ts_ms // 60000) * 60000 * 1000)"
_HOUR = "make_timestamp((ts_ms // 3600000) * 3600000 * 1000)"
_FINITE_UTIL = "CASE WHEN isfinite(util) THEN util::DOUBLE END"

# --- decoding ---------------------------------------------------------------

CPU_MESSAGE_DECODE = f"WITH {CPU_DECODE} SELECT seq, id, ts_ms, util FROM cpu_samples"
INTERFACE_MESSAGE_DECODE = f"WITH {INTERFACE_DECODE} SELECT seq, id, ts_ms, in_bytes, out_bytes FROM intf_samples"
DECODE_BY_FAMILY_CPU = (
    f"WITH {CPU_DECODE} SELECT 'cpu' AS family, seq, id, ts_ms, util, NULL::FLOAT AS in_bytes, "
    "NULL::FLOAT AS out_bytes FROM cpu_samples"
)
_REASON = """CASE WHEN payload IS NULL THEN 'null payload' WHEN len(tok) < {n} THEN 'too few tokens'
    WHEN ts_ms IS NULL THEN 'bad timestamp' ELSE 'bad value' END"""
MESSAGE_REJECTS = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}
SELECT topic, kafka_partition, kafka_offset, seq, payload, {_REASON.format(n=3)} AS reason FROM cpu_parsed WHERE NOT ok
UNION ALL
SELECT topic, kafka_partition, kafka_offset, seq, payload, {_REASON.format(n=4)} FROM intf_parsed WHERE NOT ok"""
MESSAGE_REDELIVERY_DEDUP = """SELECT any_value(seq) AS seq, topic, kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts,
    any_value(msg_key) AS msg_key, any_value(payload) AS payload, count(*) AS copies
FROM (SELECT * FROM cpu_messages UNION ALL SELECT * FROM interface_messages)
GROUP BY topic, kafka_partition, kafka_offset"""
PRODUCER_RETRY_DUPLICATES = """WITH r AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM (SELECT * FROM cpu_messages UNION ALL SELECT * FROM interface_messages)
)
SELECT topic, payload, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM r WHERE payload IS NOT NULL GROUP BY topic, payload HAVING count(*) >= 2"""
# Byte-exact: work on the hex text, where a comma is "2C" at an even offset.
MESSAGE_KEY_MISMATCH = r"""WITH r AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, hex(payload) AS h
    FROM (SELECT * FROM cpu_messages UNION ALL SELECT * FROM interface_messages)
), a AS (
    SELECT *, regexp_matches(h, '^(?:..)*?2C') AS has_comma,
        substr(h, length(regexp_extract(h, '^((?:..)*?)2C', 0)) + 1) AS rest
    FROM r WHERE msg_key IS NOT NULL AND payload IS NOT NULL
), b AS (
    SELECT *, CASE WHEN regexp_matches(rest, '^(?:..)*?2C') THEN regexp_extract(rest, '^((?:..)*?)2C', 1)
                   ELSE rest END AS pid
    FROM a WHERE has_comma
)
SELECT topic, kafka_partition, kafka_offset, seq, msg_key, unhex(pid) AS payload_id FROM b WHERE hex(msg_key) <> pid"""
FUTURE_TIMESTAMP_IDS = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}, d AS (
    SELECT 'cpu_utilization' AS topic, p.id, p.ts_ms, epoch_ms(p.kafka_ts) AS k FROM cpu_parsed p WHERE ok
    UNION ALL SELECT 'interface_total_byte', p.id, p.ts_ms, epoch_ms(p.kafka_ts) FROM intf_parsed p WHERE ok
)
SELECT topic, id, count(*) FILTER (WHERE ts_ms::HUGEINT - k > 60000) AS ahead_samples,
    max(ts_ms::HUGEINT - k)::BIGINT AS max_ahead_ms, count(*) AS samples
FROM d GROUP BY topic, id HAVING count(*) FILTER (WHERE ts_ms::HUGEINT - k > 60000) > 0"""
INGEST_DELAY_PER_MINUTE = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}, d AS (
    SELECT topic, epoch_ms(kafka_ts) AS k, ts_ms FROM cpu_parsed WHERE ok
    UNION ALL SELECT topic, epoch_ms(kafka_ts), ts_ms FROM intf_parsed WHERE ok
)
SELECT topic, make_timestamp((k // 60000) * 60000 * 1000) AS minute_start, count(*) AS messages,
    quantile_disc(k - ts_ms, 0.5) AS p50_ms, quantile_disc(k - ts_ms, 0.99) AS p99_ms, max(k - ts_ms) AS max_ms,
    count(*) FILTER (WHERE k - ts_ms > 15000) AS late_messages
FROM d GROUP BY ALL"""
METRIC_DECODE_LANDING_JOB = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}
SELECT topic, kafka_partition, kafka_offset, seq, kafka_ts, ok, CASE WHEN ok THEN id END AS id,
    CASE WHEN ok THEN ts_ms END AS ts_ms, CASE WHEN ok THEN util END AS util,
    NULL::FLOAT AS in_bytes, NULL::FLOAT AS out_bytes FROM cpu_parsed
UNION ALL
SELECT topic, kafka_partition, kafka_offset, seq, kafka_ts, ok, CASE WHEN ok THEN id END,
    CASE WHEN ok THEN ts_ms END, NULL::FLOAT, CASE WHEN ok THEN in_bytes END, CASE WHEN ok THEN out_bytes END
FROM intf_parsed"""
MESSAGE_VOLUME_PER_MINUTE = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}, allrows AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts FROM cpu_messages
    UNION ALL SELECT topic, kafka_partition, kafka_offset, kafka_ts FROM interface_messages
), recs AS (
    SELECT topic, kafka_ts, ok, id, msg_key FROM cpu_parsed UNION ALL SELECT topic, kafka_ts, ok, id, msg_key FROM intf_parsed
), a AS (
    SELECT topic, make_timestamp((epoch_ms(kafka_ts) // 60000) * 60000 * 1000) AS minute_start, count(*) AS rows_in
    FROM allrows GROUP BY ALL
), b AS (
    SELECT topic, make_timestamp((epoch_ms(kafka_ts) // 60000) * 60000 * 1000) AS minute_start, count(*) AS records,
        count(*) FILTER (WHERE NOT ok) AS rejects, count(DISTINCT CASE WHEN ok THEN id END) AS ids,
        count(*) FILTER (WHERE msg_key IS NULL) AS null_keys
    FROM recs GROUP BY ALL
)
SELECT topic, minute_start, rows_in, records, rejects, ids, null_keys FROM a JOIN b USING (topic, minute_start)"""
HEAVY_HITTER_IDS_APPROX = f"""WITH {CPU_DECODE}, {INTERFACE_DECODE}, d AS (
    SELECT topic, id FROM cpu_parsed WHERE ok UNION ALL SELECT topic, id FROM intf_parsed WHERE ok
), c AS (SELECT topic, id, count(*) AS approx_count FROM d GROUP BY ALL),
t AS (SELECT topic, count(*) AS total FROM d GROUP BY ALL)
SELECT topic, id, approx_count, total FROM c JOIN t USING (topic) WHERE approx_count >= total * 0.01"""

# --- inventory --------------------------------------------------------------

_CPU_LATEST = """cpu_last AS (
    SELECT DISTINCT ON (id) * FROM (SELECT DISTINCT ON (seq) * FROM cpu_inventory_changes
        WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE') {filter}) ORDER BY id, seq DESC
)"""
CPU_INVENTORY_CURRENT = (
    "WITH " + _CPU_LATEST.format(filter="") + """
SELECT id, nms_region, device_id, nms_device_name, nms_instance_description, nms_ds0_description, inv_acna,
    seq AS inv_seq FROM cpu_last WHERE op <> 'DELETE'"""
)
INTERFACE_INVENTORY_CURRENT = """WITH l AS (
    SELECT DISTINCT ON (nms_region, device_id, intf_id) * FROM (SELECT DISTINCT ON (seq) * FROM interface_inventory_changes
        WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')) ORDER BY nms_region, device_id, intf_id, seq DESC
)
SELECT nms_region, device_id, intf_id, id, nms_device_name, nms_instance_description, nms_ds0_description,
    nms_ds1_description, inv_acna, seq AS inv_seq FROM l WHERE op <> 'DELETE'"""
INTERFACE_INVENTORY_BY_ID = f"""WITH cur AS ({INTERFACE_INVENTORY_CURRENT}), s AS (
    SELECT DISTINCT ON (id) * FROM (SELECT DISTINCT ON (seq) * FROM interface_inventory_changes
        WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')) ORDER BY id, seq DESC
)
SELECT s.id, s.nms_region, s.device_id, s.intf_id, s.nms_device_name, s.nms_instance_description,
    s.nms_ds0_description, s.nms_ds1_description, s.inv_acna, s.seq AS inv_seq,
    (SELECT count(*) FROM cur WHERE cur.id = s.id) AS live_keys
FROM s WHERE s.op <> 'DELETE'"""
CPU_INVENTORY_AS_OF = (
    "WITH m AS (SELECT quantile_disc(seq, 0.5) AS q FROM (SELECT DISTINCT seq FROM cpu_inventory_changes)), "
    + _CPU_LATEST.format(filter="AND seq <= (SELECT q FROM m)")
    + """
SELECT id, nms_region, device_id, nms_device_name, nms_instance_description, nms_ds0_description, inv_acna,
    seq AS inv_seq FROM cpu_last WHERE op <> 'DELETE'"""
)
CPU_INVENTORY_VERSIONS = """WITH e AS (
    SELECT DISTINCT ON (seq) * FROM cpu_inventory_changes WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')
), n AS (
    SELECT *, lead(seq) OVER w AS to_seq, lead(op) OVER w AS ended_by FROM e WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, seq AS from_seq, to_seq, ended_by, nms_region, device_id, nms_device_name, nms_instance_description,
    nms_ds0_description, inv_acna FROM n WHERE op IN ('INSERT', 'UPDATE_AFTER')"""
INVENTORY_CHANGE_ANOMALIES = """WITH cpu AS (SELECT DISTINCT ON (seq) seq, op, id, id AS k FROM cpu_inventory_changes),
intf AS (SELECT DISTINCT ON (seq) seq, op, id, concat_ws('|', nms_region, device_id, intf_id) AS k
         FROM interface_inventory_changes),
allc AS (SELECT 'cpu' AS family, * FROM cpu UNION ALL SELECT 'interface', * FROM intf),
st AS (
    SELECT *, lag(op) OVER (PARTITION BY family, k ORDER BY seq) AS prev_op
    FROM allc WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')
), nx AS (
    SELECT *, lead(op) OVER (PARTITION BY family ORDER BY seq) AS next_op FROM allc
)
SELECT * FROM (SELECT family, seq, op, id, CASE
    WHEN op = 'DELETE' AND coalesce(prev_op, 'DELETE') = 'DELETE' THEN 'delete_absent'
    WHEN op = 'UPDATE_AFTER' AND coalesce(prev_op, 'DELETE') = 'DELETE' THEN 'update_absent'
    WHEN op = 'INSERT' AND coalesce(prev_op, 'DELETE') <> 'DELETE' THEN 'insert_live' END AS kind
FROM st) WHERE kind IS NOT NULL
UNION ALL
SELECT family, seq, op, id, 'orphan_before' FROM nx WHERE op = 'UPDATE_BEFORE' AND coalesce(next_op, '') <> 'UPDATE_AFTER'"""
CPU_EFFECTIVE_CHANGES = """SELECT id AS key, seq, CASE WHEN op = 'DELETE' THEN 'delete' ELSE 'upsert' END AS kind,
    {'nms_region': nms_region, 'id': id, 'device_id': device_id, 'nms_device_name': nms_device_name,
     'nms_instance_description': nms_instance_description, 'nms_ds0_description': nms_ds0_description,
     'inv_acna': inv_acna} AS row
FROM (SELECT DISTINCT ON (seq) * FROM cpu_inventory_changes) WHERE op IN ('INSERT', 'UPDATE_AFTER', 'DELETE')"""

# --- enrichment, drops, gaps ------------------------------------------------

CPU_ENRICHED_SAMPLES = f"""{CPU} SELECT seq, id, ts_ms, util, {', '.join(_CPU_INV)}, inv_seq FROM cpu_att WHERE matched"""
INTERFACE_ENRICHED_SAMPLES = (
    f"""{INTERFACE} SELECT seq, id, ts_ms, in_bytes, out_bytes, {', '.join(_INTF_INV)}, inv_seq FROM intf_att WHERE matched"""
)
CPU_UNMATCHED_SAMPLES = f"{CPU} SELECT seq, id, ts_ms, util, reason FROM cpu_att WHERE NOT matched"
INTERFACE_UNMATCHED_SAMPLES = f"{INTERFACE} SELECT seq, id, ts_ms, in_bytes, out_bytes, reason FROM intf_att WHERE NOT matched"
UNMATCHED_SUMMARY = f"""{BOTH}, u AS (
    SELECT 'cpu' AS family, reason, id, seq FROM cpu_att WHERE NOT matched
    UNION ALL SELECT 'interface', reason, id, seq FROM intf_att WHERE NOT matched
)
SELECT family, reason, count(*) AS samples, count(DISTINCT id) AS ids, min(seq) AS first_seq, max(seq) AS last_seq
FROM u GROUP BY ALL"""
CPU_JOIN_FINAL_INVENTORY = f"""WITH {CPU_DECODE}, cur AS ({CPU_INVENTORY_CURRENT})
SELECT s.seq, s.id, s.ts_ms, s.util, cur.nms_region, cur.device_id, cur.inv_acna FROM cpu_samples s JOIN cur USING (id)"""
LAST_MATCHED_SAMPLE = f"""{BOTH}
SELECT 'cpu' AS family, id, max(seq) AS seq, arg_max(ts_ms, seq) AS ts_ms FROM cpu_att WHERE matched GROUP BY id
UNION ALL
SELECT 'interface', id, max(seq), arg_max(ts_ms, seq) FROM intf_att WHERE matched GROUP BY id"""
CPU_INVENTORY_NEVER_REPORTING = f"""{CPU}, cur AS ({CPU_INVENTORY_CURRENT})
SELECT id, device_id, nms_device_name, nms_region, inv_acna, inv_seq FROM cur
WHERE id NOT IN (SELECT id FROM cpu_att WHERE matched)"""
CPU_UTIL_OUT_OF_RANGE = f"""{CPU}
SELECT seq, id, ts_ms, util, matched FROM cpu_att WHERE NOT isfinite(util) OR util < 0 OR util > 100"""
CPU_REPORTING_GAPS = f"{CPU} SELECT seq, id, ts_ms, prev_ts_ms, ts_ms - prev_ts_ms AS gap_ms FROM cpu_m WHERE is_gap"
INTERFACE_REPORTING_GAPS = f"{INTERFACE} SELECT seq, id, ts_ms, prev_ts_ms, ts_ms - prev_ts_ms AS gap_ms FROM intf_m WHERE is_gap"
LATE_SAMPLES = f"""{BOTH}
SELECT 'cpu' AS family, seq, id, ts_ms, prev_ts_ms, prev_ts_ms - ts_ms AS lateness_ms FROM cpu_m WHERE ts_ms < prev_ts_ms
UNION ALL
SELECT 'interface', seq, id, ts_ms, prev_ts_ms, prev_ts_ms - ts_ms FROM intf_m WHERE ts_ms < prev_ts_ms"""
DUPLICATE_TIMESTAMP_SAMPLES = f"""{BOTH}
SELECT 'cpu' AS family, seq, id, ts_ms, prev_seq, (util = prev_util OR (isnan(util) AND isnan(prev_util))) AS same_values
FROM cpu_m WHERE ts_ms = prev_ts_ms
UNION ALL
SELECT 'interface', seq, id, ts_ms, prev_seq,
    (in_bytes = prev_in_bytes OR (isnan(in_bytes) AND isnan(prev_in_bytes)))
    AND (out_bytes = prev_out_bytes OR (isnan(out_bytes) AND isnan(prev_out_bytes)))
FROM intf_m WHERE ts_ms = prev_ts_ms"""
SILENT_METRIC_IDS = f"""{BOTH}, l AS (
    SELECT 'cpu' AS family, id, max(ts_ms) AS last_ts_ms FROM cpu_m GROUP BY id
    UNION ALL SELECT 'interface', id, max(ts_ms) FROM intf_m GROUP BY id
), e AS (SELECT family, max(last_ts_ms) AS end_ms FROM l GROUP BY family)
SELECT family, id, last_ts_ms, end_ms - last_ts_ms AS silent_ms FROM l JOIN e USING (family) WHERE end_ms - last_ts_ms >= 16000"""
GAP_TIME_PER_DEVICE = f"""{CPU}
SELECT device_id, count(*) AS gaps, count(DISTINCT id) AS ids, sum(ts_ms - prev_ts_ms)::BIGINT AS total_gap_ms,
    max(ts_ms - prev_ts_ms) AS max_gap_ms FROM cpu_m WHERE is_gap GROUP BY device_id"""
REPORTING_SESSIONS = f"""{CPU}, s AS (
    SELECT *, (1 + sum(is_gap::INTEGER) OVER (PARTITION BY id ORDER BY seq))::INTEGER AS session_no FROM cpu_m
)
SELECT id, session_no, min(seq) AS first_seq, max(seq) AS last_seq, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
    count(*) AS samples FROM s GROUP BY id, session_no"""
REPORTING_INTERVAL_PER_ID = f"""{CPU}
SELECT id, count(*) AS intervals, quantile_disc(ts_ms - prev_ts_ms, 0.5) AS median_ms, min(ts_ms - prev_ts_ms) AS min_ms,
    max(ts_ms - prev_ts_ms) AS max_ms FROM cpu_m WHERE ts_ms - prev_ts_ms > 0 GROUP BY id"""
GAP_COUNTS_PER_REGION_HOUR = f"""{CPU}
SELECT nms_region, {_HOUR} AS hour_start, count(*) AS samples, count(*) FILTER (WHERE is_gap) AS gaps,
    (count(*) FILTER (WHERE is_gap))::DOUBLE / count(*) AS gap_ratio FROM cpu_m GROUP BY ALL"""

# --- traffic ----------------------------------------------------------------

INTERFACE_PEAK_BIT_RATE = f"""{INTERFACE}, {_INTF_RATES}
SELECT seq, id, ts_ms, prev_ts_ms, in_bps, out_bps, max_bps FROM intf_rates"""
COUNTER_RESETS = f"""{INTERFACE}
SELECT id, count(*) AS samples, count(prev_seq) AS with_prev,
    count(*) FILTER (WHERE in_bytes < prev_in_bytes AND NOT isnan(in_bytes) AND NOT isnan(prev_in_bytes)) AS in_resets,
    count(*) FILTER (WHERE out_bytes < prev_out_bytes AND NOT isnan(out_bytes) AND NOT isnan(prev_out_bytes)) AS out_resets,
    count(*) FILTER (WHERE in_bytes < prev_in_bytes AND NOT isnan(in_bytes) AND NOT isnan(prev_in_bytes)
                     AND out_bytes < prev_out_bytes AND NOT isnan(out_bytes) AND NOT isnan(prev_out_bytes)) AS both_resets
FROM intf_m GROUP BY id"""
INTERFACE_PEAK_PER_MINUTE = f"""{INTERFACE}, {_INTF_RATES}
SELECT id, {_MINUTE} AS minute_start, count(*) AS rates, max(max_bps) AS peak_bps, avg(max_bps) AS mean_bps
FROM intf_rates WHERE max_bps IS NOT NULL GROUP BY ALL"""
TOP_INTERFACES_BY_PEAK_HOURLY = f"""{INTERFACE}, {_INTF_RATES}, p AS (
    SELECT {_HOUR} AS hour_start, id, max(max_bps) AS peak_bps FROM intf_rates WHERE max_bps IS NOT NULL GROUP BY ALL
), r AS (SELECT *, (row_number() OVER (PARTITION BY hour_start ORDER BY peak_bps DESC, id))::INTEGER AS rank FROM p)
SELECT hour_start, rank, id, peak_bps FROM r WHERE rank <= 10"""
INTERFACE_TRAFFIC_VOLUME_PER_DEVICE = f"""{INTERFACE}
SELECT device_id, count(*) AS samples,
    coalesce(sum(CASE WHEN in_bytes::DOUBLE - prev_in_bytes::DOUBLE > 0 AND isfinite(in_bytes::DOUBLE - prev_in_bytes::DOUBLE)
                 THEN in_bytes::DOUBLE - prev_in_bytes::DOUBLE END), 0) AS in_octets,
    coalesce(sum(CASE WHEN out_bytes::DOUBLE - prev_out_bytes::DOUBLE > 0 AND isfinite(out_bytes::DOUBLE - prev_out_bytes::DOUBLE)
                 THEN out_bytes::DOUBLE - prev_out_bytes::DOUBLE END), 0) AS out_octets
FROM intf_m GROUP BY device_id"""
DEVICE_CPU_TRAFFIC_CORRELATION = f"""{BOTH}, {_INTF_RATES}, c AS (
    SELECT device_id, ts_ms // 60000 AS m, avg(util::DOUBLE) AS cpu FROM cpu_m WHERE isfinite(util) GROUP BY ALL
), t AS (
    SELECT device_id, ts_ms // 60000 AS m, max(max_bps) AS traffic FROM intf_rates WHERE max_bps IS NOT NULL GROUP BY ALL
), p AS (SELECT * FROM c JOIN t USING (device_id, m))
SELECT device_id, count(*) AS minutes,
    CASE WHEN var_pop(cpu) > 0 AND var_pop(traffic) > 0 THEN corr(cpu, traffic) END AS correlation
FROM p GROUP BY device_id HAVING count(*) >= 10"""

# --- utilisation rollups ----------------------------------------------------

CPU_UTIL_PER_ID_5MIN = f"""{CPU}
SELECT id, make_timestamp((ts_ms // 300000) * 300000 * 1000) AS window_start, count(*) AS samples,
    avg({_FINITE_UTIL}) AS avg_util, min({_FINITE_UTIL}) AS min_util, max({_FINITE_UTIL}) AS max_util
FROM cpu_m GROUP BY ALL"""
CPU_UTIL_SLIDING_5MIN = f"""{CPU}, e AS (
    SELECT id, util, (ts_ms // 60000) * 60000 - k * 60000 AS s FROM cpu_m, range(0, 5) t(k) WHERE isfinite(util)
)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 300000) * 1000) AS window_end,
    count(*) AS samples, avg(util::DOUBLE) AS avg_util, max(util::DOUBLE) AS max_util FROM e GROUP BY id, s"""
CPU_UTIL_PER_REGION_HOUR = f"""{CPU}
SELECT nms_region, {_HOUR} AS hour_start, count(*) AS samples, count(DISTINCT id) AS ids,
    avg({_FINITE_UTIL}) AS avg_util, max({_FINITE_UTIL}) AS max_util,
    count(*) FILTER (WHERE isfinite(util) AND util >= 90) AS busy_samples FROM cpu_m GROUP BY ALL"""
CPU_UTIL_PER_ACCOUNT_HOUR = f"""{CPU}
SELECT inv_acna, {_HOUR} AS hour_start, count(*) AS samples, count(DISTINCT device_id) AS devices,
    avg({_FINITE_UTIL}) AS avg_util, max({_FINITE_UTIL}) AS max_util FROM cpu_m GROUP BY ALL"""
CPU_UTIL_REGION_ACCOUNT_ROLLUP = f"""{CPU}
SELECT nms_region, inv_acna, count(*) AS samples, avg({_FINITE_UTIL}) AS avg_util
FROM cpu_m GROUP BY ROLLUP (nms_region, inv_acna)"""
CPU_UTIL_PERCENTILES_EXACT = f"""{CPU}
SELECT id, count(*) AS n, quantile_disc(util, 0.5) AS p50, quantile_disc(util, 0.95) AS p95, quantile_disc(util, 0.99) AS p99
FROM cpu_m WHERE isfinite(util) GROUP BY id"""
REPORTING_IDS_PER_MINUTE_EXACT = f"""{BOTH}, m AS (
    SELECT 'cpu' AS family, id, ts_ms FROM cpu_m UNION ALL SELECT 'interface', id, ts_ms FROM intf_m
)
SELECT family, {_MINUTE} AS minute_start, count(*) AS samples, count(DISTINCT id) AS ids FROM m GROUP BY ALL"""
TOP_BUSY_CPUS_HOURLY = f"""{CPU}, p AS (
    SELECT {_HOUR} AS hour_start, id, count(*) AS samples, avg(util::DOUBLE) AS avg_util
    FROM cpu_m WHERE isfinite(util) GROUP BY ALL HAVING count(*) >= 10
), r AS (SELECT *, (row_number() OVER (PARTITION BY hour_start ORDER BY avg_util DESC, id))::INTEGER AS rank FROM p)
SELECT hour_start, rank, id, samples, avg_util FROM r WHERE rank <= 10"""
SUSTAINED_HIGH_CPU = f"""{CPU}, f AS (
    SELECT *, isfinite(util) AND util >= 90 AS high,
        sum(CASE WHEN isfinite(util) AND util >= 90 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY seq) AS run
    FROM cpu_m
)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS samples, arg_min(ts_ms, seq) AS start_ts_ms,
    arg_max(ts_ms, seq) AS end_ts_ms, max(util) AS peak_util
FROM f WHERE high GROUP BY id, run HAVING count(*) >= 3"""
CPU_UTIL_ANOMALY_SCORES = f"""{CPU}, f AS (
    SELECT seq, util::DOUBLE AS u,
        count(*) OVER w AS cnt, avg(util::DOUBLE) OVER w AS mu, stddev_pop(util::DOUBLE) OVER w AS sd
    FROM cpu_m WHERE isfinite(util)
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT m.seq, m.id, m.util, CASE WHEN f.cnt >= 10 AND f.sd > 0 THEN (f.u - f.mu) / f.sd END AS zscore,
    coalesce(abs(CASE WHEN f.cnt >= 10 AND f.sd > 0 THEN (f.u - f.mu) / f.sd END) >= 4, false) AS is_anomaly
FROM cpu_m m LEFT JOIN f USING (seq)"""

# --- jobs and points --------------------------------------------------------

CPU_UTIL_BATCH_JOB = f"{CPU} SELECT seq, id, ts_ms, util, prev_ts_ms, is_gap FROM cpu_m"
INTERFACE_TRAFFIC_BATCH_JOB = f"""{INTERFACE}, {_INTF_RATES}
SELECT seq, id, ts_ms, in_bytes, out_bytes, prev_ts_ms, is_gap, max_bps FROM intf_rates"""
CPU_UTIL_BACKFILL_JOB = (
    f"{CPU} SELECT m.seq, m.id, m.ts_ms, m.util, m.prev_ts_ms, m.is_gap FROM cpu_m m JOIN cpu_records r USING (seq) "
    "WHERE r.kafka_ts >= TIMESTAMPTZ '2026-11-02 01:00:00+00' AND r.kafka_ts < TIMESTAMPTZ '2026-11-02 01:30:00+00'"
)
CPU_POINTS = f"""{CPU} SELECT seq, 'cpu_util' AS measurement, ts_ms, MAP {{'id': id}} AS tags,
    MAP {{'util': util::DOUBLE}} AS fields FROM cpu_m"""
INTERFACE_POINTS = f"""{INTERFACE}, {_INTF_RATES} SELECT seq, 'interface' AS measurement, ts_ms, MAP {{'id': id}} AS tags,
    MAP {{'maxBps': max_bps}} AS fields FROM intf_rates"""
CPU_UTIL_MINUTE_STREAM = f"""{CPU}
SELECT id, {_MINUTE} AS minute_start, count(*) AS samples, avg({_FINITE_UTIL}) AS avg_util FROM cpu_m GROUP BY ALL"""

# --- line protocol ----------------------------------------------------------
# RE2 has no atomic groups; reading every backslash together with the next
# character accepts the same lines as the escape rules.
_LP_MEAS = r"(?:\\.|[^, \\])+"
_LP_NAME = r"(?:\\.|[^,= \\])+"
_LP_FLOAT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LP_INT = r"[+-]?[0-9]+[iu]"
_LP_VALUE = rf'(?:{_LP_INT}|{_LP_FLOAT}|(?:t|T|true|True|TRUE|f|F|false|False|FALSE)|"(?:[^"\\]|\\.)*")'
_LP_LINE = (
    rf"^({_LP_MEAS})((?:,{_LP_NAME}={_LP_NAME})*) ({_LP_NAME}={_LP_VALUE}(?:,{_LP_NAME}={_LP_VALUE})*)"
    r"(?: ([+-]?[0-9]+))?[ \t]*$"
)
_LP_UNESCAPE = r"regexp_replace({x}, '\\([,= \\])', '\1', 'g')"


def _last_wins(entries: str) -> str:
    return (f"map_from_entries(list_filter({entries}, lambda e, i: NOT coalesce(list_bool_or(list_transform("
            f"list_slice({entries}, i + 1, len({entries})), lambda o: o.k = e.k)), false)))")


POINT_LINE_PARSE = rf"""WITH l AS (
    SELECT file_name, line_no, line FROM point_lines
    WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*(#.*)?')
), p AS (
    SELECT *, regexp_matches(line, '{_LP_LINE}') AS m,
        regexp_extract(line, '{_LP_LINE}', 1) AS meas, regexp_extract(line, '{_LP_LINE}', 2) AS tag_text,
        regexp_extract(line, '{_LP_LINE}', 3) AS field_text, regexp_extract(line, '{_LP_LINE}', 4) AS ts_text
    FROM l
), q AS (
    SELECT *, m AND (ts_text = '' OR try_cast(ts_text AS BIGINT) IS NOT NULL) AS ok,
        list_transform(regexp_extract_all(tag_text, ',({_LP_NAME})=({_LP_NAME})', 1), lambda x: {_LP_UNESCAPE.format(x='x')}) AS tk,
        list_transform(regexp_extract_all(tag_text, ',({_LP_NAME})=({_LP_NAME})', 2), lambda x: {_LP_UNESCAPE.format(x='x')}) AS tv,
        list_transform(regexp_extract_all(field_text, '({_LP_NAME})=({_LP_VALUE})', 1), lambda x: {_LP_UNESCAPE.format(x='x')}) AS fk,
        list_transform(regexp_extract_all(field_text, '({_LP_NAME})=({_LP_VALUE})', 2), lambda v:
            CASE WHEN regexp_full_match(v, '{_LP_INT}') THEN try_cast(substr(v, 1, length(v) - 1) AS DOUBLE)
                 WHEN regexp_full_match(v, '{_LP_FLOAT}') THEN try_cast(v AS DOUBLE) END) AS fv
    FROM p
), r AS (
    SELECT *, list_transform(range(1, len(tk) + 1), lambda i: {{'k': tk[i], 'v': tv[i]}}) AS tags_e,
        list_filter(list_transform(range(1, len(fk) + 1), lambda i: {{'k': fk[i], 'v': fv[i]}}), lambda e: e.v IS NOT NULL) AS fields_e
    FROM q
)
SELECT file_name, line_no, ok,
    CASE WHEN ok THEN {_LP_UNESCAPE.format(x='meas')} END AS measurement,
    CASE WHEN ok THEN {_last_wins('tags_e')} END AS tags,
    CASE WHEN ok THEN {_last_wins('fields_e')} END AS fields,
    CASE WHEN ok AND ts_text <> '' THEN try_cast(ts_text AS BIGINT) END AS ts_ms
FROM r"""
POINT_FILE_LOAD_JOB = f"""SELECT file_name, line_no, measurement, tags, fields, ts_ms FROM ({POINT_LINE_PARSE}) WHERE ok"""
POINT_UPSERT_JOB = f"""WITH v AS (
    SELECT *, list_sort(map_entries(tags)) AS tk FROM ({POINT_LINE_PARSE}) WHERE ok AND ts_ms IS NOT NULL
), w AS (
    SELECT measurement, tk, ts_ms, count(*) AS writes FROM v GROUP BY ALL
), f AS (
    SELECT measurement, tk, ts_ms, e.key AS k, arg_max(e.value, {{'f': file_name, 'l': line_no}}) AS val
    FROM (SELECT *, unnest(map_entries(fields)) AS e FROM v) GROUP BY ALL
), g AS (
    SELECT measurement, tk, ts_ms, map_from_entries(list({{'k': k, 'v': val}})) AS fields FROM f GROUP BY ALL
)
SELECT w.measurement, map_from_entries(w.tk) AS tags, w.ts_ms, coalesce(g.fields, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS fields,
    w.writes
FROM w LEFT JOIN g ON w.measurement = g.measurement AND w.tk = g.tk AND w.ts_ms = g.ts_ms"""
POINT_STORE_ROLLUP_JOB = f"""WITH points AS ({POINT_UPSERT_JOB}), f AS (
    SELECT measurement, list_sort(map_entries(tags)) AS tk, ts_ms, unnest(map_entries(fields)) AS e FROM points
)
SELECT measurement, map_from_entries(tk) AS tags, e.key AS field, date_trunc('hour', epoch_ms(ts_ms)) AS hour_start, count(*) AS points,
    avg(e.value) AS mean_value, min(e.value) AS min_value, max(e.value) AS max_value, arg_max(e.value, ts_ms) AS last_value
FROM f GROUP BY measurement, tk, e.key, date_trunc('hour', epoch_ms(ts_ms))"""

# --- second looks -----------------------------------------------------------

_RECOVERED = """SELECT '{f}' AS family, s.seq, s.id, s.ts_ms, {values}, c.seq AS inv_seq, c.device_id, c.nms_region, c.inv_acna
FROM (SELECT * FROM {p}_att WHERE reason = 'never') s
ASOF JOIN (SELECT * FROM {p}_changes WHERE op <> 'DELETE') c ON s.id = c.id AND s.seq < c.seq"""
DROPPED_SAMPLE_RECOVERY_JOB = f"""{BOTH}
{_RECOVERED.format(f='cpu', p='cpu', values='s.util, NULL::FLOAT AS in_bytes, NULL::FLOAT AS out_bytes')}
UNION ALL {_RECOVERED.format(f='interface', p='intf', values='NULL::FLOAT, s.in_bytes, s.out_bytes')}"""

_DRIFT_CTES = """{p}_all AS (
    SELECT DISTINCT ON (seq) * FROM (
        SELECT seq, op, id, device_id, nms_region FROM {p}_changes
        UNION ALL SELECT seq, 'UPDATE_AFTER', id, device_id, nms_region FROM inventory_moves WHERE family = '{f}')
), {p}_met AS (
    SELECT s.seq, s.id, s.ts_ms, c.op, c.device_id, c.nms_region FROM {p}_samples s ASOF JOIN {p}_all c ON s.id = c.id AND s.seq >= c.seq
), {p}_drift AS (
    SELECT '{f}' AS family, seq, id, ts_ms, lag(seq) OVER w AS prev_seq, lag(device_id) OVER w AS prev_device_id, device_id,
        lag(nms_region) OVER w AS prev_nms_region, nms_region
    FROM {p}_met WHERE op <> 'DELETE' WINDOW w AS (PARTITION BY id ORDER BY seq)
)"""
DEVICE_INVENTORY_DRIFT = f"""{BOTH}, {_DRIFT_CTES.format(p='cpu', f='cpu')}, {_DRIFT_CTES.format(p='intf', f='interface')}
SELECT * FROM (SELECT * FROM cpu_drift UNION ALL SELECT * FROM intf_drift)
WHERE prev_seq IS NOT NULL AND (prev_device_id <> device_id OR prev_nms_region <> nms_region)"""

_REVIEW = """SELECT '{f}' AS family, a.seq, a.id, a.prev_ts_ms, a.ts_ms, max(s.ts_ms - s.before) AS longest_ms, max(s.ts_ms - s.before) >= 16000 AS confirmed
FROM {p}_m a JOIN (SELECT id, ts_ms, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS before FROM (SELECT DISTINCT id, ts_ms FROM {p}_m)) s
ON s.id = a.id AND s.before >= a.prev_ts_ms AND s.ts_ms <= a.ts_ms
WHERE a.is_gap GROUP BY a.seq, a.id, a.prev_ts_ms, a.ts_ms"""
GAP_ALERT_REVIEW = f"{BOTH} {_REVIEW.format(f='cpu', p='cpu')} UNION ALL {_REVIEW.format(f='interface', p='intf')}"

_MOVED = """CASE WHEN {c}::DOUBLE >= b_{c}::DOUBLE THEN {c}::DOUBLE - b_{c}::DOUBLE
    WHEN b_{c}::DOUBLE - {c}::DOUBLE > 2147483648 AND b_{c} BETWEEN 0 AND 4294967296 AND {c} BETWEEN 0 AND 4294967296
    THEN {c}::DOUBLE - b_{c}::DOUBLE + 4294967296 ELSE 0 END"""
ACCOUNT_TRAFFIC_BILLING_JOB = f"""{INTERFACE}, pairs AS (
    SELECT inv_acna, id, ts_ms, in_bytes, out_bytes, lag(in_bytes) OVER w AS b_in_bytes, lag(out_bytes) OVER w AS b_out_bytes
    FROM intf_m WHERE isfinite(in_bytes) AND isfinite(out_bytes) WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)
), rates AS (
    SELECT inv_acna, id, ts_ms // 300000 AS win, sum({_MOVED.format(c='in_bytes')}) * 8 / 300 AS i, sum({_MOVED.format(c='out_bytes')}) * 8 / 300 AS o
    FROM pairs WHERE b_in_bytes IS NOT NULL GROUP BY ALL
), months AS (
    SELECT inv_acna, id, date_trunc('month', make_timestamp(win * 300000000))::DATE AS month_start, count(*) AS windows,
        list_sort(list(i))[((95 * count(*) + 99) // 100)::INT] AS in_p95_bps, list_sort(list(o))[((95 * count(*) + 99) // 100)::INT] AS out_p95_bps
    FROM rates GROUP BY ALL
)
SELECT *, greatest(in_p95_bps, out_p95_bps) AS billed_bps FROM months"""

METRIC_FAMILY_FROM_SPEC_JOB = f"""{INTERFACE}
SELECT seq, 'interface_octets' AS measurement, ts_ms, MAP {{'id': id, 'device_id': device_id, 'inv_acna': inv_acna}} AS tags,
    MAP {{'inOctets': in_bytes::DOUBLE, 'outOctets': out_bytes::DOUBLE}} AS fields,
    coalesce(ts_ms::HUGEINT - prev_ts_ms::HUGEINT >= 61000, false) AS is_gap
FROM intf_m"""

# Payloads with commas for lone semicolons, and without blanks or ".0" around the time. Mending changes no payload that decodes.
_MENDED = r"""(SELECT * REPLACE (encode(regexp_replace(regexp_replace(
    CASE WHEN contains({text}, ',') THEN {text} ELSE replace({text}, ';', ',') END, '^ *([^,]*?) *(,|$)', '\1\2'), '^([^,]*)\.0(,|$)', '\1\2')) AS payload)
    FROM {t})"""
_REPLAYED = """SELECT '{f}' AS family, a.seq, a.id, a.ts_ms, a.{v}::DOUBLE AS value, a.prev_ts_ms, a.is_gap,
    CASE WHEN b.seq IS NULL THEN 'added' ELSE 'revised' END AS change
FROM ({after}) a LEFT JOIN ({before}) b USING (seq)
WHERE b.seq IS NULL OR a.prev_ts_ms IS DISTINCT FROM b.prev_ts_ms OR a.{v} IS DISTINCT FROM b.{v}"""


def _replayed(family: str, value: str, job: str, table: str) -> str:
    mended = _MENDED.format(t=table, text=f"({_UTF8.format(p='payload')})")
    return _REPLAYED.format(f=family, v=value, before=job, after=job.replace(f"FROM {table}", f"FROM {mended}"))


QUARANTINE_REPLAY_JOB = (
    _replayed("cpu", "util", CPU_UTIL_BATCH_JOB, "cpu_messages")
    + " UNION ALL "
    + _replayed("interface", "max_bps", INTERFACE_TRAFFIC_BATCH_JOB, "interface_messages")
)
