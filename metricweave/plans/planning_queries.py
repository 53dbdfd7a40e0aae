"""Capacity planning: per-id utilisation forecasts and device load classes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.decode import from_epoch_ms, is_finite
from metricweave.plans.context import Telemetry
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.specs import CPU

MINUTE_MS = 60_000
BUSY_UTIL = 90.0


def cpu_util_forecast(spark: SparkSession, folder: str, horizon_min: int = 60, min_minutes: int = 10,
                      alert_util: float = BUSY_UTIL) -> DataFrame:
    """Forecast each CPU id's utilisation over the next hour.

    The model is a least-squares line through the id's per-minute mean
    utilisation (by sample time). Its sufficient statistics (n, sums of x, y,
    xy, x^2) are plain aggregates, merged map-side, so fitting costs one
    partial aggregation per id however much the id reports. The forecast is
    the line over the ``horizon_min`` minutes after the id's last minute,
    clamped to 0-100 %; ``alert`` marks ids whose forecast peak reaches
    ``alert_util``. Ids with fewer than ``min_minutes`` minutes
    show no trend yet; their mean is their forecast.
    """
    m = Telemetry(spark, folder).matched(CPU).filter(is_finite(F.col("util")))
    per_minute = m.groupBy("id", F.floor(F.col("ts_ms") / MINUTE_MS).cast("bigint").alias("minute")).agg(
        F.avg(F.col("util").cast("double")).alias("y")
    )
    stats = per_minute.groupBy("id").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.avg("y").alias("mean_util"),
        F.covar_pop("minute", "y").alias("_cxy"),
        F.var_pop("minute").alias("_vx"),
        F.avg("minute").alias("_mx"),
    )
    slope = F.when((F.col("_vx") > 0) & (F.col("minutes") >= min_minutes), F.col("_cxy") / F.col("_vx")).otherwise(F.lit(0.0))
    fitted = stats.withColumn("_slope", slope).withColumn(
        "_intercept", F.col("mean_util") - F.col("_slope") * F.col("_mx")
    )

    def at(minute):
        return F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("_intercept") + F.col("_slope") * minute))

    start = F.col("last_minute") + 1
    end = F.col("last_minute") + horizon_min
    mid = (start + end) / 2.0
    return fitted.select(
        "id",
        "minutes",
        from_epoch_ms(start * MINUTE_MS).alias("forecast_start"),
        from_epoch_ms((end + 1) * MINUTE_MS).alias("forecast_end"),
        "mean_util",
        (F.col("_slope") * 60.0).alias("trend_per_hour"),
        at(mid).alias("forecast_avg_util"),
        F.greatest(at(start), at(end)).alias("forecast_peak_util"),
        (F.greatest(at(start), at(end)) >= alert_util).alias("alert"),
    )


def device_load_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group devices into ``k`` load classes by CPU and traffic profile.

    Per device (of the inventory rows met): mean and approximate 95th
    percentile CPU utilisation, and log-scaled mean and peak interface bit
    rate. Features are standardised and clustered with Spark ML's k-means
    (k-means|| initialisation, distributed). Classes are numbered by their
    centre's mean CPU utilisation, lowest first.
    """
    t = Telemetry(spark, folder)
    cpu = (
        t.matched(CPU)
        .filter(is_finite(F.col("util")))
        .groupBy(F.col("inv.device_id").alias("device_id"))
        .agg(F.avg(F.col("util").cast("double")).alias("cpu_mean"),
             F.percentile_approx(F.col("util").cast("double"), 0.95, 1000).alias("cpu_p95"))
    )
    traffic = (
        t.rates()
        .filter(F.col("max_bps").isNotNull())
        .groupBy(F.col("inv.device_id").alias("device_id"))
        .agg(F.log10(F.avg("max_bps") + 1).alias("bps_mean_log"), F.log10(F.max("max_bps") + 1).alias("bps_peak_log"))
    )
    # One row per device: staged once, because fitting reads it several times
    # and every read would otherwise redo the enrichment.
    staged = run_folder(spark, "load-features")
    write_table(cpu.join(traffic, on="device_id", how="outer").na.fill(0.0), staged)
    features = spark.read.parquet(staged)
    cols = ["cpu_mean", "cpu_p95", "bps_mean_log", "bps_peak_log"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    assigned = model.transform(features)
    order = assigned.groupBy("_cluster").agg(F.avg("cpu_mean").alias("_c"))
    ranked = order.withColumn("load_class", F.row_number().over(Window.orderBy("_c", "_cluster")).cast("int"))
    return assigned.join(F.broadcast(ranked.select("_cluster", "load_class")), on="_cluster").select(
        "device_id", "load_class", *cols
    )
