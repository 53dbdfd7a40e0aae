"""Queries over the arrival-order enrichment: matches, drops, gaps and the
sample sequence of each metric id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import is_finite, truncate_ts
from metricweave.operators.derive import DEFAULT_GAP_THRESHOLD_S
from metricweave.operators.ranks import nearest_rank, ranked_values
from metricweave.operators.sequence import with_running_sum
from metricweave.plans.context import Telemetry, enriched_columns
from metricweave.plans.inventory_queries import cpu_current
from metricweave.specs import CPU, INTERFACE

HOUR_MS = 3_600_000
SILENCE_MS = 16_000


def cpu_enriched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched CPU sample with the inventory row live when it arrived."""
    return Telemetry(spark, folder).matched(CPU).select(*enriched_columns(CPU))


def interface_enriched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched interface sample with the id's live inventory slot."""
    return Telemetry(spark, folder).matched(INTERFACE).select(*enriched_columns(INTERFACE))


def _unmatched(t: Telemetry, spec) -> DataFrame:
    return t.attached(spec).filter(~F.col("matched")).select(
        "seq", "id", "ts_ms", *spec.value_columns, "reason"
    )


def cpu_unmatched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """CPU samples dropped because no inventory row was live on arrival."""
    return _unmatched(Telemetry(spark, folder), CPU)


def interface_unmatched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Interface samples dropped because the id had no live slot on arrival."""
    return _unmatched(Telemetry(spark, folder), INTERFACE)


def unmatched_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped samples per family and reason."""
    t = Telemetry(spark, folder)
    out = None
    for spec in (CPU, INTERFACE):
        s = _unmatched(t, spec).groupBy("reason").agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct("id").alias("ids"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        ).select(F.lit(spec.family).alias("family"), "reason", "samples", "ids", "first_seq", "last_seq")
        out = s if out is None else out.unionByName(s)
    return out


def cpu_join_final_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill-style join of every CPU sample to the final inventory.

    A plain equi-join: Catalyst plans a sort-merge join, AQE broadcasts the
    inventory when its measured size allows and splits a hot id's partition
    when the join is skewed.
    """
    t = Telemetry(spark, folder)
    final = cpu_current(t.changes(CPU)).select("id", "nms_region", "device_id", "inv_acna")
    return t.samples(CPU).join(final, on="id", how="inner").select(
        "seq", "id", "ts_ms", "util", "nms_region", "device_id", "inv_acna"
    )


def last_matched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and id, the matched sample with the largest seq."""
    t = Telemetry(spark, folder)
    out = None
    for spec in (CPU, INTERFACE):
        s = t.matched(spec).groupBy("id").agg(
            F.max_by(F.struct("seq", "ts_ms"), F.col("seq")).alias("m")
        ).select(F.lit(spec.family).alias("family"), "id", F.col("m.seq").alias("seq"),
                 F.col("m.ts_ms").alias("ts_ms"))
        out = s if out is None else out.unionByName(s)
    return out


def cpu_inventory_never_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Final CPU inventory rows whose id never received a matched sample."""
    t = Telemetry(spark, folder)
    reporting = t.matched(CPU).select("id").distinct()
    final = cpu_current(t.changes(CPU))
    return final.join(reporting, on="id", how="left_anti").select(
        "id", "device_id", "nms_device_name", "nms_region", "inv_acna", "inv_seq"
    )


def cpu_util_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded CPU values outside 0-100 % or not finite, matched or not."""
    a = Telemetry(spark, folder).attached(CPU)
    bad = ~is_finite(F.col("util")) | (F.col("util") < 0) | (F.col("util") > 100)
    return a.filter(bad).select("seq", "id", "ts_ms", "util", "matched")


# --- reporting gaps and the sample sequence ---------------------------------


def _gap_rows(t: Telemetry, spec, threshold_s: int) -> DataFrame:
    return t.gaps(spec, threshold_s).filter("is_gap").select("seq", "id", "ts_ms", "prev_ts_ms", "gap_ms")


def cpu_reporting_gaps(spark: SparkSession, folder: str, threshold_s: int = DEFAULT_GAP_THRESHOLD_S) -> DataFrame:
    """Matched CPU samples more than ``threshold_s`` whole seconds after the
    id's previous matched sample."""
    return _gap_rows(Telemetry(spark, folder), CPU, threshold_s)


def interface_reporting_gaps(spark: SparkSession, folder: str,
                             threshold_s: int = DEFAULT_GAP_THRESHOLD_S) -> DataFrame:
    """The same gap rule over matched interface samples."""
    return _gap_rows(Telemetry(spark, folder), INTERFACE, threshold_s)


def late_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Matched samples older than their predecessor, still emitted by the job."""
    t = Telemetry(spark, folder)
    out = None
    for spec in (CPU, INTERFACE):
        g = t.gaps(spec).filter(F.col("ts_ms") < F.col("prev_ts_ms")).select(
            F.lit(spec.family).alias("family"), "seq", "id", "ts_ms", "prev_ts_ms",
            F.try_subtract(F.col("prev_ts_ms"), F.col("ts_ms")).alias("lateness_ms"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def duplicate_timestamp_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Matched samples repeating their predecessor's timestamp."""
    t = Telemetry(spark, folder)
    out = None
    for spec in (CPU, INTERFACE):
        same = F.lit(True)
        for c in spec.value_columns:
            # Spark compares NaN equal to NaN, as the point store does.
            same = same & F.col(c).eqNullSafe(F.col("prev")[c])
        g = t.gaps(spec).filter(F.col("ts_ms") == F.col("prev_ts_ms")).select(
            F.lit(spec.family).alias("family"), "seq", "id", "ts_ms", "prev_seq", same.alias("same_values")
        )
        out = g if out is None else out.unionByName(g)
    return out


def silent_metric_ids(spark: SparkSession, folder: str, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Ids whose last matched sample is at least ``silence_ms`` before the
    family's newest matched sample: gaps no later sample will reveal."""
    t = Telemetry(spark, folder)
    out = None
    for spec in (CPU, INTERFACE):
        per_id = t.matched(spec).groupBy("id").agg(F.max("ts_ms").alias("last_ts_ms"))
        # The family's end time is a one-row aggregate of the same per-id rows;
        # joining it on a constant broadcasts exactly one row.
        end = per_id.agg(F.max("last_ts_ms").alias("end_ms")).withColumn("_one", F.lit(1))
        s = (
            per_id.withColumn("_one", F.lit(1))
            .join(F.broadcast(end), on="_one")
            .withColumn("silent_ms", F.try_subtract(F.col("end_ms"), F.col("last_ts_ms")))
            .filter(F.col("silent_ms") >= silence_ms)
            .select(F.lit(spec.family).alias("family"), "id", "last_ts_ms", "silent_ms")
        )
        out = s if out is None else out.unionByName(s)
    return out


def gap_time_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting-gap count and time per device of the inventory row met."""
    g = Telemetry(spark, folder).gaps(CPU).filter("is_gap")
    return g.groupBy(F.col("inv.device_id").alias("device_id")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_distinct("id").alias("ids"),
        F.sum("gap_ms").alias("total_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"),
    )


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per CPU id, runs of matched samples between reporting gaps."""
    t = Telemetry(spark, folder)
    g = t.gaps(CPU).select("seq", "id", "ts_ms", F.col("is_gap").cast("int").alias("_gap"))
    numbered = with_running_sum(g, ["id"], "seq", "_gap", name="_gaps_so_far", buckets=t.bucket_count(CPU),
                                bounds=t.seq_bounds(CPU))
    return numbered.groupBy("id", (F.col("_gaps_so_far") + 1).cast("int").alias("session_no")).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts_ms").alias("start_ts_ms"),
        F.max("ts_ms").alias("end_ts_ms"),
        F.count(F.lit(1)).alias("samples"),
    )


def reporting_interval_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each CPU id's reporting period from positive intervals between
    consecutive matched samples (lower median, min, max)."""
    g = Telemetry(spark, folder).gaps(CPU).filter(F.col("gap_ms") > 0)
    return ranked_values(g, ["id"], "gap_ms").groupBy("id").agg(
        F.sum("n").alias("intervals"),
        nearest_rank("gap_ms", 0.5).alias("median_ms"),
        F.min("gap_ms").alias("min_ms"),
        F.max("gap_ms").alias("max_ms"),
    )


def gap_counts_per_region_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Matched CPU samples, gaps and gap share per region and hour."""
    g = Telemetry(spark, folder).gaps(CPU)
    return (
        g.groupBy(F.col("inv.nms_region").alias("nms_region"), truncate_ts(F.col("ts_ms"), HOUR_MS).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if("is_gap").alias("gaps"))
        .withColumn("gap_ratio", F.col("gaps").cast("double") / F.col("samples").cast("double"))
    )
