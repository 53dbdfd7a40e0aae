"""Queries over the raw bus records: decoding, rejects, duplicates, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import payload_id_bytes, truncate_ts
from metricweave.operators.ingest import (
    COORDINATE,
    decode_landing,
    decoded_samples,
    distinct_records,
    rejected_records,
)
from metricweave.operators.ranks import nearest_rank, ranked_values
from metricweave.plans.context import Telemetry
from metricweave.specs import CPU, INTERFACE, spec_for

MINUTE_MS = 60_000


def cpu_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed CPU samples (seq, id, ts_ms, util) of the records that decode."""
    return Telemetry(spark, folder).samples(CPU)


def interface_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed interface samples (seq, id, ts_ms, in_bytes, out_bytes)."""
    return Telemetry(spark, folder).samples(INTERFACE)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records of both topics whose payload does not decode."""
    t = Telemetry(spark, folder)
    return rejected_records(t.messages(CPU), CPU).unionByName(rejected_records(t.messages(INTERFACE), INTERFACE))


def decode_by_family(spark: SparkSession, folder: str, family: str = "cpu") -> DataFrame:
    """Decode the messages of one family picked by its exact name.

    CPU rows carry util, interface rows the two counters; the other columns
    are NULL. An unknown family raises ``ValueError`` before any work starts.
    """
    spec = spec_for(family)
    t = Telemetry(spark, folder)
    s = decoded_samples(t.messages(spec), spec)
    cols = {c: (F.col(c) if c in spec.value_columns else F.lit(None).cast("float")) for c in
            ("util", "in_bytes", "out_bytes")}
    return s.select(F.lit(spec.family).alias("family"), "seq", "id", "ts_ms",
                    *[v.alias(k) for k, v in cols.items()])


def message_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bus coordinate of both topics with the number of copies."""
    msgs = Telemetry(spark, folder).all_messages()
    return msgs.groupBy(*COORDINATE).agg(
        F.any_value("seq").alias("seq"),
        F.any_value("kafka_ts").alias("kafka_ts"),
        F.any_value("msg_key").alias("msg_key"),
        F.any_value("payload").alias("payload"),
        F.count(F.lit(1)).alias("copies"),
    ).select("seq", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "payload", "copies")


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent in two or more distinct records of the same topic."""
    recs = distinct_records(Telemetry(spark, folder).all_messages()).filter(F.col("payload").isNotNull())
    return (
        recs.groupBy("topic", "payload")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(F.col("copies") >= 2)
    )


def message_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose producer key differs, byte for byte, from the payload id."""
    recs = distinct_records(Telemetry(spark, folder).all_messages())
    pid = payload_id_bytes(F.col("payload"))
    return (
        recs.filter(F.col("msg_key").isNotNull() & F.col("payload").isNotNull())
        .withColumn("payload_id", pid)
        .filter(F.col("payload_id").isNotNull() & (F.col("msg_key") != F.col("payload_id")))
        .select(*COORDINATE, "seq", "msg_key", "payload_id")
    )


def _decoded_both(t: Telemetry) -> DataFrame:
    out = None
    for spec in (CPU, INTERFACE):
        s = t.samples(spec, keep=("topic", "kafka_ts")).select("topic", "seq", "id", "ts_ms", "kafka_ts")
        out = s if out is None else out.unionByName(s)
    return out


def future_timestamp_ids(spark: SparkSession, folder: str, ahead_threshold_ms: int = 60_000) -> DataFrame:
    """Ids whose sample time runs more than a minute ahead of the broker clock."""
    d = _decoded_both(Telemetry(spark, folder)).withColumn(
        "ahead_ms", F.try_subtract(F.col("ts_ms"), F.unix_millis("kafka_ts"))
    )
    return (
        d.groupBy("topic", "id")
        .agg(
            F.count_if(F.col("ahead_ms") > ahead_threshold_ms).alias("ahead_samples"),
            F.max("ahead_ms").alias("max_ahead_ms"),
            F.count(F.lit(1)).alias("samples"),
        )
        .filter(F.col("ahead_samples") > 0)
    )


def ingest_delay_per_minute(spark: SparkSession, folder: str, late_ms: int = 15_000) -> DataFrame:
    """Delivery delay (broker append time minus sample time) per topic and minute."""
    d = _decoded_both(Telemetry(spark, folder))
    kts = F.unix_millis("kafka_ts")
    d = d.withColumn("delay_ms", F.try_subtract(kts, F.col("ts_ms"))).withColumn(
        "minute_start", truncate_ts(kts, MINUTE_MS)
    )
    return ranked_values(d, ["topic", "minute_start"], "delay_ms").groupBy("topic", "minute_start").agg(
        F.sum("n").alias("messages"),
        nearest_rank("delay_ms", 0.5).alias("p50_ms"),
        nearest_rank("delay_ms", 0.99).alias("p99_ms"),
        F.max("delay_ms").alias("max_ms"),
        F.sum(F.when(F.col("delay_ms") > late_ms, F.col("n")).otherwise(0)).alias("late_messages"),
    )


def metric_decode_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct record of both topics, ``ok`` telling whether
    it decoded (see ``jobs.land_messages`` for the writing job)."""
    landed = decode_landing(Telemetry(spark, folder).all_messages(), [CPU, INTERFACE])
    return landed.drop("reason", "payload")


def message_volume_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and minute of arrival: rows, records, rejects, ids and null keys."""
    msgs = Telemetry(spark, folder).all_messages()
    per_record = msgs.groupBy(*COORDINATE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("kafka_ts").alias("kafka_ts"),
        F.any_value("msg_key").alias("msg_key"),
        F.any_value("payload").alias("payload"),
        F.any_value("seq").alias("seq"),
    )
    landed = decode_landing(per_record, [CPU, INTERFACE], distinct=False, keep=("copies", "msg_key"))
    return (
        landed.withColumn("minute_start", truncate_ts(F.unix_millis("kafka_ts"), MINUTE_MS))
        .groupBy("topic", "minute_start")
        .agg(
            F.sum("copies").cast("bigint").alias("rows_in"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("ok")).alias("rejects"),
            F.count_distinct(F.when(F.col("ok"), F.col("id"))).alias("ids"),
            F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
        )
    )


def heavy_hitter_ids_approx(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of a topic's decoded records.

    Counting per (topic, id) is a partial aggregation: every map task combines
    its own rows first, so a hot id costs one row per task in the shuffle. The
    counts are therefore exact, which is within any error bound; the topic
    totals are a second tiny aggregation (one row per topic) joined back.
    """
    d = _decoded_both(Telemetry(spark, folder))
    counts = d.groupBy("topic", "id").agg(F.count(F.lit(1)).alias("approx_count"))
    totals = d.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.join(F.broadcast(totals), on="topic")
        .filter(F.col("approx_count") >= F.col("total") * F.lit(min_share))
        .select("topic", "id", "approx_count", "total")
    )
