"""Interface traffic: peak bit rates from cumulative byte counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.decode import is_finite, truncate_ts
from metricweave.operators.derive import counter_increase
from metricweave.plans.context import Telemetry
from metricweave.specs import CPU, INTERFACE

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def interface_peak_bit_rate(spark: SparkSession, folder: str, bits_per_byte: float = 8.0) -> DataFrame:
    """Per matched interface sample: the in and out rates since the previous
    matched sample of the id and the larger of the two."""
    r = Telemetry(spark, folder).rates(bits_per_byte)
    return r.select("seq", "id", "ts_ms", F.col("prev.ts_ms").alias("prev_ts_ms"), "in_bps", "out_bps", "max_bps")


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Counter resets and wraps per interface id (values compared as read)."""
    m = Telemetry(spark, folder).matched(INTERFACE)
    has_prev = F.col("prev").isNotNull()

    def smaller(c):
        cur, prev = F.col(c), F.col("prev")[c]
        return has_prev & ~F.isnan(cur) & ~F.isnan(prev) & (cur < prev)

    return m.groupBy("id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(has_prev).alias("with_prev"),
        F.count_if(smaller("in_bytes")).alias("in_resets"),
        F.count_if(smaller("out_bytes")).alias("out_resets"),
        F.count_if(smaller("in_bytes") & smaller("out_bytes")).alias("both_resets"),
    )


def _rates_with_value(t: Telemetry) -> DataFrame:
    return t.rates().filter(F.col("max_bps").isNotNull())


def interface_peak_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and mean bit rate per interface and minute of sample time."""
    r = _rates_with_value(Telemetry(spark, folder))
    return r.groupBy("id", truncate_ts(F.col("ts_ms"), MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rates"),
        F.max("max_bps").alias("peak_bps"),
        F.avg("max_bps").alias("mean_bps"),
    )


def top_interfaces_by_peak_hourly(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` interfaces per hour by peak bit rate (ties by id).

    Ranking runs over one row per (hour, id), already reduced by a partial
    aggregation, so the per-hour window sees ids rather than samples.
    """
    r = _rates_with_value(Telemetry(spark, folder))
    peaks = r.groupBy(truncate_ts(F.col("ts_ms"), HOUR_MS).alias("hour_start"), "id").agg(
        F.max("max_bps").alias("peak_bps")
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("peak_bps").desc(), F.col("id").asc())
    return (
        peaks.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("hour_start", "rank", "id", "peak_bps")
    )


def interface_traffic_volume_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Octets moved per device: positive counter increases between
    consecutive matched samples, summed."""
    t = Telemetry(spark, folder)
    m = t.matched(INTERFACE)
    return m.groupBy(F.col("inv.device_id").alias("device_id")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum(counter_increase(F.col("in_bytes"), F.col("prev.in_bytes"))), F.lit(0.0)).alias("in_octets"),
        F.coalesce(F.sum(counter_increase(F.col("out_bytes"), F.col("prev.out_bytes"))), F.lit(0.0)).alias(
            "out_octets"
        ),
    )


def correlated_minutes(pairs: DataFrame, min_minutes: int) -> DataFrame:
    """device_id, minutes and the Pearson correlation of cpu and traffic, NULL where one of them never changes."""
    # F.corr divides by zero where a value never changes, which ANSI mode refuses.
    spread = F.stddev_pop("cpu") * F.stddev_pop("traffic")
    stats = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("minutes"), F.try_divide(F.covar_pop("cpu", "traffic"), spread).alias("correlation")
    )
    return stats.filter(F.col("minutes") >= min_minutes)


def device_cpu_traffic_correlation(spark: SparkSession, folder: str, min_minutes: int = 10) -> DataFrame:
    """Pearson correlation of per-minute CPU load and peak traffic per device.

    Both sides are reduced to one row per (device, minute) before they meet,
    so the join moves aggregates, not samples.
    """
    t = Telemetry(spark, folder)
    cpu = (
        t.matched(CPU)
        .filter(is_finite(F.col("util")))
        .groupBy(F.col("inv.device_id").alias("device_id"), truncate_ts(F.col("ts_ms"), MINUTE_MS).alias("minute"))
        .agg(F.avg(F.col("util").cast("double")).alias("cpu"))
    )
    traffic = (
        t.rates()
        .filter(F.col("max_bps").isNotNull())
        .groupBy(F.col("inv.device_id").alias("device_id"), truncate_ts(F.col("ts_ms"), MINUTE_MS).alias("minute"))
        .agg(F.max("max_bps").alias("traffic"))
    )
    pairs = cpu.join(traffic, on=["device_id", "minute"])
    return correlated_minutes(pairs, min_minutes)
