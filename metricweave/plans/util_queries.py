"""CPU utilisation rollups over matched samples, by sample time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.decode import floor_ms, from_epoch_ms, is_finite, truncate_ts
from metricweave.operators.enrich import busy_keys
from metricweave.operators.ranks import nearest_rank, ranked_values
from metricweave.operators.sequence import with_running_sum
from metricweave.operators.smoothing import with_ewma, with_zscores
from metricweave.plans.context import BUSY_ROWS, Telemetry
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.specs import CPU, INTERFACE

MINUTE_MS = 60_000
FIVE_MIN_MS = 300_000
HOUR_MS = 3_600_000
BUSY_UTIL = 90.0


def _finite_util() -> F.Column:
    """util widened to DOUBLE when finite, NULL otherwise (ignored by avg/min/max)."""
    return F.when(is_finite(F.col("util")), F.col("util").cast("double"))


def cpu_util_per_id_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute tumbling statistics per id by sample time."""
    m = Telemetry(spark, folder).matched(CPU).withColumn("_u", _finite_util())
    return m.groupBy("id", truncate_ts(F.col("ts_ms"), FIVE_MIN_MS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("_u").alias("avg_util"),
        F.min("_u").alias("min_util"),
        F.max("_u").alias("max_util"),
    )


def cpu_util_sliding_5min(spark: SparkSession, folder: str, size_min: int = 5) -> DataFrame:
    """Sliding five-minute average per id, one window per whole minute.

    Each finite sample is expanded to the ``size_min`` windows holding it,
    then one partial aggregation per (id, window start).
    """
    m = Telemetry(spark, folder).matched(CPU).filter(is_finite(F.col("util")))
    start = floor_ms(F.col("ts_ms"), MINUTE_MS) - F.col("_k") * F.lit(MINUTE_MS)
    expanded = m.select("id", "util", F.explode(F.sequence(F.lit(0), F.lit(size_min - 1))).alias("_k"), "ts_ms")
    return (
        expanded.groupBy("id", start.alias("_start"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg(F.col("util").cast("double")).alias("avg_util"),
            F.max(F.col("util").cast("double")).alias("max_util"),
        )
        .select(
            "id",
            from_epoch_ms(F.col("_start")).alias("window_start"),
            from_epoch_ms(F.try_add("_start", F.lit(size_min * MINUTE_MS))).alias("window_end"),
            "samples",
            "avg_util",
            "max_util",
        )
    )


def cpu_util_per_region_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly utilisation per monitoring region of the inventory row met."""
    m = Telemetry(spark, folder).matched(CPU).withColumn("_u", _finite_util())
    return m.groupBy(F.col("inv.nms_region").alias("nms_region"), truncate_ts(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("id").alias("ids"),
        F.avg("_u").alias("avg_util"),
        F.max("_u").alias("max_util"),
        F.count_if(F.col("_u") >= BUSY_UTIL).alias("busy_samples"),
    )


def cpu_util_per_account_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly utilisation per customer account code of the inventory row met."""
    m = Telemetry(spark, folder).matched(CPU).withColumn("_u", _finite_util())
    return m.groupBy(F.col("inv.inv_acna").alias("inv_acna"), truncate_ts(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("inv.device_id").alias("devices"),
        F.avg("_u").alias("avg_util"),
        F.max("_u").alias("max_util"),
    )


def cpu_util_region_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sample counts and mean utilisation by region and account with
    per-region subtotals and a grand total (ROLLUP)."""
    m = Telemetry(spark, folder).matched(CPU).select(
        F.col("inv.nms_region").alias("nms_region"), F.col("inv.inv_acna").alias("inv_acna"), _finite_util().alias("_u")
    )
    return m.rollup("nms_region", "inv_acna").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("_u").alias("avg_util")
    )


def _finite_matched(t: Telemetry) -> DataFrame:
    return t.matched(CPU).filter(is_finite(F.col("util")))


def cpu_util_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank p50, p95 and p99 of finite utilisation per id."""
    ranked = ranked_values(_finite_matched(Telemetry(spark, folder)), ["id"], "util")
    return ranked.groupBy("id").agg(
        F.sum("n").alias("n"),
        nearest_rank("util", 0.5).alias("p50"),
        nearest_rank("util", 0.95).alias("p95"),
        nearest_rank("util", 0.99).alias("p99"),
    )


def cpu_util_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 per id from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so the rank error is at most ``n / accuracy`` (0.1 % by default,
    inside a 1 % budget) whatever the id's volume.
    """
    m = _finite_matched(Telemetry(spark, folder))
    q = F.percentile_approx(F.col("util"), [0.5, 0.95, 0.99], accuracy)
    return m.groupBy("id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "id", "n",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p95"),
        F.col("_q")[2].cast("float").alias("p99"),
    )


def _matched_both(t: Telemetry) -> DataFrame:
    out = None
    for spec in (CPU, INTERFACE):
        s = t.matched(spec).select(F.lit(spec.family).alias("family"), "id", "ts_ms")
        out = s if out is None else out.unionByName(s)
    return out


def reporting_ids_per_minute_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Matched samples and exact distinct reporting ids per family and minute."""
    m = _matched_both(Telemetry(spark, folder))
    return m.groupBy("family", truncate_ts(F.col("ts_ms"), MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("id").alias("ids")
    )


def reporting_ids_per_minute_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """As the exact version, with a HyperLogLog++ estimate of distinct ids
    (relative standard deviation ``rsd``): fixed memory per group, mergeable
    map-side."""
    m = _matched_both(Telemetry(spark, folder))
    return m.groupBy("family", truncate_ts(F.col("ts_ms"), MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def top_busy_cpus_hourly(spark: SparkSession, folder: str, top_n: int = 10, min_samples: int = 10) -> DataFrame:
    """The ``top_n`` CPUs per hour by mean utilisation among ids with at least
    ``min_samples`` finite samples in the hour."""
    m = _finite_matched(Telemetry(spark, folder))
    per = (
        m.groupBy(truncate_ts(F.col("ts_ms"), HOUR_MS).alias("hour_start"), "id")
        .agg(F.count(F.lit(1)).alias("samples"), F.avg(F.col("util").cast("double")).alias("avg_util"))
        .filter(F.col("samples") >= min_samples)
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("avg_util").desc(), F.col("id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("hour_start", "rank", "id", "samples", "avg_util")
    )


def high_util_runs(matched: DataFrame, *, high_util: float = BUSY_UTIL, min_samples: int = 3,
                   buckets: int | None = None, bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Runs of at least ``min_samples`` consecutive rows (id, seq, ts_ms, util)
    of an id with finite util at or above ``high_util``.

    A run is labelled by the number of non-high rows seen so far in the id's
    sequence (a skew-safe running count), then aggregated.
    """
    high = is_finite(F.col("util")) & (F.col("util") >= F.lit(high_util))
    flagged = matched.select("seq", "id", "ts_ms", "util", high.alias("_high"),
                             (~high).cast("int").alias("_breaks"))
    labelled = with_running_sum(flagged, ["id"], "seq", "_breaks", name="_run", buckets=buckets, bounds=bounds)
    return (
        labelled.filter("_high")
        .groupBy("id", "_run")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("samples"),
            F.min_by("ts_ms", "seq").alias("start_ts_ms"),
            F.max_by("ts_ms", "seq").alias("end_ts_ms"),
            F.max("util").alias("peak_util"),
        )
        .filter(F.col("samples") >= min_samples)
        .drop("_run")
    )


def sustained_high_cpu(spark: SparkSession, folder: str, high_util: float = BUSY_UTIL, min_samples: int = 3) -> DataFrame:
    """Overload episodes: runs of consecutive high matched CPU samples per id."""
    t = Telemetry(spark, folder)
    return high_util_runs(t.matched(CPU), high_util=high_util, min_samples=min_samples, buckets=t.bucket_count(CPU),
                          bounds=t.seq_bounds(CPU))


def cpu_util_ewma(spark: SparkSession, folder: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed utilisation per id, updated per matched sample."""
    t = Telemetry(spark, folder)
    # The samples are read several times; stage them once in the shared
    # checkpoint folder instead of enriching each time.
    staged = run_folder(spark, "ewma-input")
    write_table(t.matched(CPU).select("seq", "id", "util"), staged)
    matched = spark.read.parquet(staged)
    return with_ewma(matched, alpha=alpha, buckets=t.bucket_count(CPU), bounds=t.seq_bounds(CPU),
                     busy=busy_keys(matched.select("id"), BUSY_ROWS)).select(
        "seq", "id", "util", "ewma"
    )


def cpu_util_anomaly_scores(spark: SparkSession, folder: str, history: int = 30, min_history: int = 10,
                            threshold: float = 4.0) -> DataFrame:
    """Z-score of each matched sample against the id's previous finite values."""
    t = Telemetry(spark, folder)
    return with_zscores(t.matched(CPU).select("seq", "id", "util"), history=history, min_history=min_history,
                        threshold=threshold, buckets=t.bucket_count(CPU), bounds=t.seq_bounds(CPU)).select(
        "seq", "id", "util", "zscore", "is_anomaly")
