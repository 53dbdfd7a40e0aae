"""Complete batch jobs: raw records and change feeds in, points and logs out.

Each job has a query form (returning the job rows as a DataFrame) and
a ``run_*`` form that writes the outputs. The run forms write the enrichment
once to a staging table in the shared checkpoint folder and derive points, gap
log and drop log from it, so the expensive step is neither recomputed per
output nor lost with an executor: the staged files cut the lineage.

Outputs are append-only: every run adds a new committed version of each
output folder (``<output>/v=<n>-<token>``) and nothing is deleted; readers
take the newest version (``sinks.versioned.read_latest``). Re-running a job
over the same input therefore yields the same newest table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import payload_tokens
from metricweave.operators.derive import DEFAULT_GAP_THRESHOLD_S, point_fields, point_tags, with_gaps, with_job_values, with_rates
from metricweave.operators.enrich import attach_inventory
from metricweave.operators.ingest import decode_landing, decoded_samples, rejected_records, strict
from metricweave.plans.context import BUSY_ROWS, Telemetry
from metricweave.plans.point_queries import cpu_point_frame, interface_point_frame, parse_point_lines, rendered_lines
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.sinks.points import PointDelivery, delivered_points, file_transport, latest_points, stored_points
from metricweave.sinks.versioned import latest_version, read_latest, read_version, write_version
from metricweave.specs import CPU, INTERFACE, MetricSpec

CPU_JOB_COLUMNS = ["seq", "id", "ts_ms", "util", "prev_ts_ms", "is_gap"]
INTERFACE_JOB_COLUMNS = ["seq", "id", "ts_ms", "in_bytes", "out_bytes", "prev_ts_ms", "is_gap", "max_bps"]


def cpu_util_batch_job(spark: SparkSession, folder: str, threshold_s: int = DEFAULT_GAP_THRESHOLD_S) -> DataFrame:
    """Matched CPU samples with their predecessor's time and the gap flag."""
    return Telemetry(spark, folder).gaps(CPU, threshold_s).select(*CPU_JOB_COLUMNS)


def interface_traffic_batch_job(spark: SparkSession, folder: str, threshold_s: int = DEFAULT_GAP_THRESHOLD_S,
                                bits_per_byte: float = 8.0) -> DataFrame:
    """Matched interface samples with gap flag and peak bit rate."""
    t = Telemetry(spark, folder)
    return with_rates(with_gaps(t.matched(INTERFACE), threshold_s), bits_per_byte).select(*INTERFACE_JOB_COLUMNS)


# A further family: the octet counters of the interfaces, with their account.
OCTETS = {
    "family": "octets",
    "topic": INTERFACE.topic,
    "message_table": "interface_messages",
    "value_columns": ["in_bytes", "out_bytes"],
    "change_table": "interface_inventory_changes",
    "inventory_columns": list(INTERFACE.inventory_columns),
    "primary_key": ["id"],
    "gap_threshold_s": 60,
    "measurement": "interface_octets",
    "tags": {"id": "id", "device_id": "device_id", "inv_acna": "inv_acna"},
    "fields": {"inOctets": "in_bytes", "outOctets": "out_bytes"},
}


def metric_family_from_spec_job(spark: SparkSession, folder: str, specification: dict = OCTETS) -> DataFrame:
    """The points of a metric family that only a specification describes, with their gap flags."""
    spec = MetricSpec.from_dict(specification)
    rows = with_job_values(Telemetry(spark, folder).matched(spec), spec)
    return rows.select("seq", F.lit(spec.measurement).alias("measurement"), "ts_ms", point_tags(spec).alias("tags"), point_fields(spec).alias("fields"), "is_gap")


def _utc(ts: str | datetime) -> datetime:
    """A time in UTC, which it is taken to be in unless it says otherwise."""
    ts = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def backfill_frame(spark: SparkSession, folder: str, window_start, window_end,
                   threshold_s: int = DEFAULT_GAP_THRESHOLD_S) -> DataFrame:
    """Job rows for the messages that arrived in [window_start, window_end).

    Records after the window's last arrival cannot influence it, so both
    inputs are cut at that position before the enrichment; the filters reach
    the parquet scans.
    """
    start, end = _utc(window_start), _utc(window_end)
    t = Telemetry(spark, folder)
    msgs = t.messages(CPU)
    in_window = (F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(end))
    last_seq = msgs.filter(in_window).agg(F.max("seq")).first()[0]
    if last_seq is None:
        return spark.createDataFrame([], "seq bigint, id string, ts_ms bigint, util float, "
                                         "prev_ts_ms bigint, is_gap boolean, kafka_ts timestamp")
    upto = msgs.filter(F.col("seq") <= last_seq)
    samples = decoded_samples(upto, CPU, distinct=False, keep=("kafka_ts",))
    changes = t.changes(CPU).filter(F.col("seq") <= last_seq)
    lo = t.seq_bounds(CPU)[0]
    attached = attach_inventory(
        samples, changes, inventory_columns=CPU.inventory_columns, value_columns=CPU.value_columns,
        buckets=t.bucket_count(CPU), seq_bounds=(lo, last_seq), busy_rows=BUSY_ROWS,
        sample_keys=upto.select("seq", F.get(payload_tokens(F.col("payload")), 1).alias("id")),
    )
    rows = with_gaps(attached.filter("matched"), threshold_s)
    return rows.filter(in_window).select(*CPU_JOB_COLUMNS, "kafka_ts")


def cpu_util_backfill_job(spark: SparkSession, folder: str, window_start="2026-11-02 01:00:00",
                          window_end="2026-11-02 01:30:00") -> DataFrame:
    """Recomputed CPU job rows for one arrival window."""
    return backfill_frame(spark, folder, window_start, window_end).drop("kafka_ts")


def run_cpu_util_backfill(spark: SparkSession, folder: str, out_dir: str, window_start, window_end) -> int:
    """Replace the window's rows in the job output, leaving other rows as they were.

    The output is versioned: the new version holds the previous version's
    rows outside the window plus the recomputed window. Returns the version.
    """
    start, end = _utc(window_start), _utc(window_end)
    fresh = backfill_frame(spark, folder, start, end)
    root = f"{out_dir}/rows"
    if latest_version(spark, root) is not None:
        kept = read_latest(spark, root).filter((F.col("kafka_ts") < F.lit(start)) | (F.col("kafka_ts") >= F.lit(end)))
        fresh = kept.unionByName(fresh)
    return write_version(fresh, root)


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared checkpoint folder and
    read it back; later outputs reuse the files."""
    path = run_folder(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def run_family_batch(spark: SparkSession, folder: str, out_dir: str, spec: MetricSpec, *,
                     mode: str = "quarantine", threshold_s: int | None = None,
                     bits_per_byte: float = 8.0) -> dict[str, str]:
    """Run one family's whole batch job and write its outputs.

    mode 'quarantine' writes undecodable records to ``quarantine/``; 'strict'
    fails the job on the first one. Outputs: ``points/`` (line-protocol text),
    ``gaps/``, ``unmatched/`` and ``rows/`` (the job rows with
    their arrival time, which a backfill needs).
    """
    if mode not in ("quarantine", "strict"):
        raise ValueError("mode must be 'quarantine' or 'strict'")
    t = Telemetry(spark, folder)
    msgs = t.messages(spec)
    rejects = rejected_records(msgs, spec)
    if mode == "strict":
        strict(rejects).write.format("noop").mode("overwrite").save()
    else:
        write_version(rejects, f"{out_dir}/quarantine")
    staged = _stage(t.attached(spec, keep=("kafka_ts",)), f"staged-{spec.family}-enrichment")
    matched = with_job_values(staged.filter("matched"), spec, threshold_s, bits_per_byte)
    rates = ["max_bps"] if spec.has_rates else []
    rows = matched.select("seq", "id", "ts_ms", *spec.value_columns, "prev_ts_ms", "is_gap", *rates, "kafka_ts")
    points = matched.select("seq", F.lit(spec.measurement).alias("measurement"), "ts_ms",
                            point_tags(spec).alias("tags"), point_fields(spec).alias("fields"))
    write_version(rows, f"{out_dir}/rows")
    write_version(rendered_lines(points).select("line"), f"{out_dir}/points", fmt="text", compression="gzip")
    write_version(matched.filter("is_gap").select("seq", "id", "ts_ms", "prev_ts_ms", "gap_ms"), f"{out_dir}/gaps")
    write_version(staged.filter(~F.col("matched")).select("seq", "id", "ts_ms", *spec.value_columns, "reason"),
                  f"{out_dir}/unmatched")
    return {k: f"{out_dir}/{k}" for k in ("rows", "points", "gaps", "unmatched", "quarantine")}


def land_messages(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Land both topics as one typed table partitioned by topic and arrival
    hour, with undecodable records (raw payload kept) in ``quarantine/``.

    Each run adds a version; a re-run over the same input adds an identical
    one, so the newest table is unchanged.
    """
    landed = decode_landing(Telemetry(spark, folder).all_messages(), [CPU, INTERFACE]).withColumn(
        "hour", F.date_format(F.date_trunc("hour", "kafka_ts"), "yyyy-MM-dd'T'HH")
    )
    landed = _stage(landed, "landing")
    write_version(landed.drop("reason", "payload"), f"{out_dir}/metrics", partition_by=["topic", "hour"])
    write_version(landed.filter(~F.col("ok")).select("topic", "kafka_partition", "kafka_offset", "seq", "payload",
                                                    "reason", "hour"),
                  f"{out_dir}/quarantine", partition_by=["topic", "hour"])


def load_point_files(spark: SparkSession, folder: str, out_dir: str, precision: str = "ms") -> None:
    """Write valid point lines as a table and invalid ones, with file name and
    line number, to ``quarantine/``."""
    parsed = parse_point_lines(Telemetry(spark, folder).point_lines(), precision)
    staged = _stage(parsed, "parsed-point-files")
    write_version(staged.filter("ok").drop("ok"), f"{out_dir}/points")
    lines = Telemetry(spark, folder).point_lines()
    bad = staged.filter(~F.col("ok")).select("file_name", "line_no").join(lines, ["file_name", "line_no"])
    write_version(bad, f"{out_dir}/quarantine")


def write_inventory_tables(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write both current inventory tables (the CPU one with its processing
    time) under ``out_dir``."""
    from metricweave.plans.inventory_queries import cpu_inventory_current, interface_inventory_current

    paths = {"cpu": f"{out_dir}/cpu_inventory", "interface": f"{out_dir}/interface_inventory"}
    write_version(cpu_inventory_current(spark, folder), paths["cpu"])
    write_version(interface_inventory_current(spark, folder), paths["interface"])
    return paths


def merge_point_files(spark: SparkSession, lines: DataFrame, store_dir: str, *, precision: str = "ms") -> int:
    """Merge point files into a point store kept as committed versions.

    The store keeps the parsed lines it has applied, keyed by (file_name,
    line_no), and the points they produce. New lines join the applied set
    (a line already applied counts once), and the points are rebuilt from the
    whole set, so merging the same files again leaves the store unchanged.
    Returns the version written.
    """
    from metricweave.plans.point_queries import upsert_points

    parsed = parse_point_lines(lines, precision).filter("ok")
    applied_root, points_root = f"{store_dir}/applied", f"{store_dir}/points"
    last = latest_version(spark, applied_root)
    if last is not None:
        parsed = read_version(spark, applied_root, last).unionByName(parsed)
    applied = parsed.dropDuplicates(["file_name", "line_no"])
    version = 0 if last is None else last + 1
    write_version(applied, applied_root, version)
    write_version(upsert_points(read_version(spark, applied_root, version)), points_root, version)
    return version


def read_point_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_latest(spark, f"{store_dir}/points")


def deliver_points(spark: SparkSession, folder: str, delivery: PointDelivery) -> int:
    """Send what the store lacks of the points of both metric jobs; returns the delivery's number.

    Of several samples that give one point, the store gets the one that arrived
    last. Sending again, or after a failure, leaves it with the same points.
    """
    t = Telemetry(spark, folder)
    return delivery.update(latest_points(cpu_point_frame(t).unionByName(interface_point_frame(t))))


def point_store_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """The points that a store holds after the delivery, with the position of the sample each came from.

    The store here is a folder of the delivered files.
    """
    root = run_folder(spark, "delivery")
    deliver_points(spark, folder, PointDelivery(spark, root, file_transport(f"{root}/store")))
    stored, sent = stored_points(spark, f"{root}/store"), delivered_points(spark, root)
    same = [stored[c].eqNullSafe(sent[c]) for c in ("measurement", "id", "ts_ms", "field")]
    return stored.join(sent, same, "left").select(*[stored[c] for c in ("measurement", "id", "ts_ms", "value")], sent["last_seq"])
