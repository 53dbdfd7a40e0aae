"""The streaming jobs over the tables of a landing folder, read as file streams.

Each query runs its job over all that the folder holds, to the end, and returns
what the job wrote. The jobs' own files lie in a new folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.plans.inventory_queries import CPU_CURRENT_COLUMNS, INTERFACE_CURRENT_COLUMNS
from metricweave.session import run_folder
from metricweave.sources.tables import table_path
from metricweave.specs import CPU, INTERFACE, MetricSpec
from metricweave.streaming import jobs as sj
from metricweave.streaming.ordered import OrderedEnrichment, by_arrival, by_source_time


def stream_path(folder: str, table: str) -> str:
    """A table's path for file streams. As a pattern, it may name a single file as well as a folder."""
    return table_path(folder, table)[:-1] + "[t]"


def _run(job: OrderedEnrichment, folder: str) -> None:
    spark, spec = job.spark, job.spec
    messages = sj.read_message_stream(spark, stream_path(folder, spec.message_table))
    changes = sj.read_change_stream(spark, stream_path(folder, spec.change_table), spec)
    job.start(messages, changes).awaitTermination()
    job.finish()


def _job_rows(spark: SparkSession, folder: str, spec: MetricSpec) -> DataFrame:
    out = run_folder(spark, f"stream-{spec.family}")
    _run(sj.enrichment_job(spark, spec, out, by_arrival()), folder)
    return sj.read_job_rows(spark, out, spec)


def cpu_util_streaming_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matched CPU samples with their predecessor's time and the gap flag, as the stream writes them."""
    return _job_rows(spark, folder, CPU)


def interface_traffic_streaming_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matched interface samples with gap flag and peak bit rate, as the stream writes them."""
    return _job_rows(spark, folder, INTERFACE)


def cpu_util_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and mean utilisation per CPU and minute, added up by the stream."""
    out = run_folder(spark, "stream-minutes")
    _run(sj.minute_rollup_job(spark, CPU, out, by_arrival()), folder)
    return sj.read_minute_rollup(spark, out)


def live_feeds_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both metric jobs on feeds that share no arrival number, ordered by broker and commit times.

    One row per matched sample, by its bus coordinates, with the device it met.
    """
    found = []
    for spec in (CPU, INTERFACE):
        out = run_folder(spark, f"live-{spec.family}")
        _run(sj.enrichment_job(spark, spec, out, by_source_time()), folder)
        found.append(live_rows(spark, out, spec))
    return found[0].unionByName(found[1])


def live_rows(spark: SparkSession, out: str, spec: MetricSpec) -> DataFrame:
    """What a live job wrote for its matched samples."""
    rows = sj.read_batches(spark, f"{out}/rows")
    rate = F.col("max_bps") if spec.has_rates else F.lit(None).cast("double").alias("max_bps")
    return rows.select(F.lit(spec.family).alias("family"), "topic", "kafka_partition", "kafka_offset", "id", "ts_ms", "prev_ts_ms", "is_gap", rate, "device_id", "nms_region")


def _synced(spark: SparkSession, folder: str, spec: MetricSpec, columns: tuple[str, ...]) -> DataFrame:
    root = run_folder(spark, f"sync-{spec.family}")
    changes = sj.read_change_stream(spark, stream_path(folder, spec.change_table), spec)
    sj.start_inventory_sync(changes, spec.primary_key, columns, f"{root}/target", f"{root}/checkpoint").awaitTermination()
    return sj.read_inventory(spark, f"{root}/target", list(columns))


def cpu_inventory_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The CPU inventory as the stream keeps it."""
    return _synced(spark, folder, CPU, CPU_CURRENT_COLUMNS)


def interface_inventory_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The interface inventory as the stream keeps it."""
    return _synced(spark, folder, INTERFACE, INTERFACE_CURRENT_COLUMNS)
