"""Restartable streaming jobs: enrichment with its logs, the minute rollup and
inventory sync.

Sources are the bus (Kafka) or landed files read as a file stream; both yield
the message schema. Every query gets its own checkpoint location. Sinks write
through ``foreachBatch`` into attempt folders under ``batch=<id>``; a batch
whose output is already committed is not written again, and readers take one
committed attempt per batch. Delivery is at least once, output exactly once,
and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricweave.functions.decode import floor_ms, is_finite, truncate_ts
from metricweave.functions.lineproto import has_field, render_line
from metricweave.operators.derive import point_fields, point_tags, with_job_values
from metricweave.operators.enrich import EFFECTIVE_OPS
from metricweave.operators.ingest import with_decoded
from metricweave.sinks.points import PointDelivery, Transport, latest_points
from metricweave.sinks.versioned import (
    latest_version,
    read_batches,
    read_version,
    version_exists,
    write_version,
)
from metricweave.specs import MESSAGE_SCHEMA, MetricSpec
from metricweave.streaming.ordered import FeedOrder, OrderedEnrichment

MINUTE_MS = 60_000
# Partial minute sums written per release.
PARTIALS_SCHEMA = "id string, samples bigint, finite bigint, util_sum double, minute_ms bigint"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bus records as a file stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_change_stream(spark: SparkSession, path: str, spec: MetricSpec,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A change feed (snapshot rows first, then binlog changes) as a file stream."""
    reader = spark.readStream.schema(spec.changes_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def arrival_position(appended: Column, offset: Column) -> Column:
    """Position of a live record: the broker's append time in milliseconds, then
    the last six digits of the offset.

    Records of one partition keep their order, except where the offset passes a
    multiple of a million within a millisecond. Records of different partitions
    can share a position, which is harmless where the bus is keyed by id.
    """
    return F.unix_millis(appended) * F.lit(1_000_000) + F.pmod(offset, F.lit(1_000_000))


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "latest") -> DataFrame:
    """Bus records from Kafka in the message schema.

    Needs the Spark Kafka connector on the classpath. Live records carry no
    shared arrival position, so ``seq`` is their ``arrival_position``.
    The default start is the newest offset: a live job begins with what arrives next.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        arrival_position(F.col("timestamp"), F.col("offset")).alias("seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def rendered(points: DataFrame) -> DataFrame:
    line = render_line(F.col("measurement"), F.col("tags"), F.col("fields"), F.col("ts_ms"))
    return points.filter(has_field(F.col("fields"))).select(line.alias("line"))


def job_columns(spec: MetricSpec) -> list[str]:
    cols = ["seq", "id", "ts_ms", *spec.value_columns, "prev_ts_ms", "is_gap"]
    return cols + (["max_bps"] if spec.has_rates else [])


def enrichment_job(spark: SparkSession, spec: MetricSpec, out_dir: str, order: FeedOrder, *, partitions: int = 1,
                   threshold_s: int | None = None, bits_per_byte: float = 8.0,
                   transport: Transport | None = None) -> OrderedEnrichment:
    """The whole job of one family as a stream; ``start`` it over its feeds.

    With a ``transport``, the points of each release also go to a time-series
    store, at the latest when the next micro-batch starts, by default after 2
    seconds.

    Each release of samples writes ``enriched/`` (all samples with match
    result), ``rows/`` (matched samples with bus coordinates, gap flag and the
    device met), ``points/`` (line-protocol text), ``gaps/`` and
    ``unmatched/``, every one under ``batch=<id>``. The enriched samples are
    written first and the other outputs derived from those files.
    """

    delivery = PointDelivery(spark, f"{out_dir.rstrip('/')}/delivery", transport) if transport else None

    def write_outputs(enriched: DataFrame, number: int, once) -> None:
        rows = with_job_values(enriched.filter("matched"), spec, threshold_s, bits_per_byte)
        once("rows", rows.select(*job_columns(spec), "topic", "kafka_partition", "kafka_offset", "inv.device_id", "inv.nms_region"))
        points = rows.select("position", F.lit(spec.measurement).alias("measurement"), "ts_ms", point_tags(spec).alias("tags"), point_fields(spec).alias("fields"))
        once("points", rendered(points), fmt="text", compression="gzip")
        if delivery:
            delivery.send(latest_points(points.withColumnRenamed("position", "seq")), number)
        once("gaps", rows.filter("is_gap").select("seq", "id", "ts_ms", "prev_ts_ms", "gap_ms"))
        once("unmatched", enriched.filter(~F.col("matched")).select("seq", "id", "ts_ms", *spec.value_columns, "reason"))

    return OrderedEnrichment(spark, spec, out_dir, order, write_outputs, partitions)


def start_quarantine_stream(messages: DataFrame, spec: MetricSpec, out_dir: str, checkpoint_dir: str, *,
                            available_now: bool = True) -> StreamingQuery:
    """Write undecodable bus records (raw payload and the broken rule) as a
    stream into a parquet folder. Re-delivered records are dropped by
    coordinate; the state holds reject coordinates only, so it stays small.
    The file sink's own commit log makes the output exactly once across
    restarts."""
    rejects = (
        with_decoded(messages, spec)
        .filter(F.col("_d.reason").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "seq", "payload", F.col("_d.reason").alias("reason"))
        .dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    )
    writer = rejects.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_job_rows(spark: SparkSession, out_dir: str, spec: MetricSpec) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows").select(*job_columns(spec))


def minute_rollup_job(spark: SparkSession, spec: MetricSpec, out_dir: str, order: FeedOrder, *, partitions: int = 1) -> OrderedEnrichment:
    """Per-id, per-minute sample count and mean finite utilisation, updated
    with every release; late samples fold into their own minute.

    Each release writes its partial sums under ``partials/``;
    ``read_minute_rollup`` adds them up.
    """

    def write_outputs(enriched: DataFrame, number: int, once) -> None:
        u = F.when(is_finite(F.col("util")), F.col("util").cast("double"))
        minute = floor_ms(F.col("ts_ms"), MINUTE_MS).alias("minute_ms")
        once("partials", enriched.filter("matched").groupBy("id", minute).agg(
            F.count(F.lit(1)).alias("samples"), F.count(u).alias("finite"), F.sum(u).alias("util_sum")
        ))

    return OrderedEnrichment(spark, spec, out_dir, order, write_outputs, partitions)


def minute_totals(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("id", "minute_ms").agg(
        F.sum("samples").cast("bigint").alias("samples"), F.sum("finite").alias("finite"), F.sum("util_sum").alias("s")
    )
    return agg.select(
        "id",
        truncate_ts(F.col("minute_ms"), MINUTE_MS).alias("minute_start"),
        "samples",
        F.when(F.col("finite") > 0, F.col("s") / F.col("finite")).alias("avg_util"),
    )


def read_minute_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    return minute_totals(read_batches(spark, f"{out_dir}/partials", PARTIALS_SCHEMA))


def start_inventory_sync(
    changes: DataFrame,
    key_columns: tuple[str, ...] | list[str],
    columns: tuple[str, ...] | list[str],
    target_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep an inventory table current from its change feed.

    Each micro-batch is merged into a new committed version of the target:
    per key the change with the largest seq wins among the previous version's
    rows and the batch's effective changes, with deletes kept as tombstones so
    a re-delivered older change can never resurrect a row. A batch whose
    version is already committed is skipped, so re-applying it changes
    nothing.
    """
    spark = changes.sparkSession
    key_columns, columns = list(key_columns), list(columns)
    others = [c for c in columns if c not in key_columns]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if version_exists(spark, target_dir, batch_id):
            return
        eff = batch.filter(F.col("op").isin(*EFFECTIVE_OPS)).select(
            *key_columns, (F.col("op") == "DELETE").alias("deleted"), F.col("seq").alias("inv_seq"), *others
        )
        prev = latest_version(spark, target_dir, before=batch_id)
        merged = eff if prev is None else read_version(spark, target_dir, prev).unionByName(eff)
        latest = merged.groupBy(*key_columns).agg(
            F.max_by(F.struct("deleted", "inv_seq", *others), F.col("inv_seq")).alias("_r")
        )
        write_version(latest.select(*key_columns, "_r.*"), target_dir, batch_id)  # v=<batch id>

    writer = changes.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_inventory(spark: SparkSession, target_dir: str, columns: list[str]) -> DataFrame:
    """The live rows of the newest committed version of a synced inventory."""
    v = latest_version(spark, target_dir)
    if v is None:
        raise FileNotFoundError(f"no committed inventory version under {target_dir}")
    return read_version(spark, target_dir, v).filter(~F.col("deleted")).select(*columns, "inv_seq")
