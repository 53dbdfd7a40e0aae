"""Queries over the inventory change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.operators.changelog import (
    change_anomalies,
    current_table,
    effective_changes,
    live_keys_per_id,
    versions,
    with_proctime,
)
from metricweave.operators.sequence import kth_smallest
from metricweave.plans.context import Telemetry
from metricweave.specs import CPU, INTERFACE

CPU_CURRENT_COLUMNS = ("id", "nms_region", "device_id", "nms_device_name", "nms_instance_description",
                       "nms_ds0_description", "inv_acna")
INTERFACE_CURRENT_COLUMNS = ("nms_region", "device_id", "intf_id", "id", "nms_device_name",
                             "nms_instance_description", "nms_ds0_description", "nms_ds1_description",
                             "inv_acna")


def cpu_current(changes: DataFrame, as_of_seq: int | None = None) -> DataFrame:
    return current_table(changes, CPU.primary_key, CPU_CURRENT_COLUMNS, as_of_seq=as_of_seq)


def interface_current(changes: DataFrame) -> DataFrame:
    return current_table(changes, INTERFACE.primary_key, INTERFACE_CURRENT_COLUMNS)


def cpu_inventory_current(spark: SparkSession, folder: str) -> DataFrame:
    """CPU inventory after the whole change feed, with a processing-time column."""
    return with_proctime(cpu_current(Telemetry(spark, folder).changes(CPU)))


def interface_inventory_current(spark: SparkSession, folder: str) -> DataFrame:
    """Interface inventory after the whole feed, keyed by (region, device, interface)."""
    return interface_current(Telemetry(spark, folder).changes(INTERFACE))


def interface_inventory_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One slot per metric id as the enrichment sees it, with the number of
    primary keys live for that id in the current table."""
    changes = Telemetry(spark, folder).changes(INTERFACE)
    cols = ("id", "nms_region", "device_id", "intf_id", "nms_device_name", "nms_instance_description",
            "nms_ds0_description", "nms_ds1_description", "inv_acna")
    slots = current_table(changes, ("id",), cols)
    live = live_keys_per_id(interface_current(changes))
    return slots.join(live, on="id", how="left").select(
        *cols, "inv_seq", F.coalesce(F.col("live_keys"), F.lit(0)).cast("bigint").alias("live_keys")
    )


def median_change_seq(changes: DataFrame) -> int:
    """Lower median of the distinct change positions, found without sorting
    the whole feed in one place (see ``kth_smallest``)."""
    seqs = changes.select("seq").distinct()
    n = seqs.count()
    return int(kth_smallest(seqs, "seq", (n + 1) // 2))


def cpu_inventory_as_of(spark: SparkSession, folder: str, as_of_seq: int | None = None) -> DataFrame:
    """CPU inventory as it stood just after ``as_of_seq`` (default: the median
    position of the feed)."""
    changes = Telemetry(spark, folder).changes(CPU)
    if as_of_seq is None:
        as_of_seq = median_change_seq(changes)
    return cpu_current(changes, as_of_seq=as_of_seq)


def cpu_inventory_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every CPU inventory row with the positions it was live."""
    return versions(Telemetry(spark, folder).changes(CPU), CPU)


def inventory_change_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Ghost deletes, blind updates, double inserts and orphan pre-images."""
    t = Telemetry(spark, folder)
    return change_anomalies(t.changes(CPU), CPU).unionByName(change_anomalies(t.changes(INTERFACE), INTERFACE))


def cpu_effective_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The CPU feed as keyed upserts and deletes, copies and pre-images removed."""
    return effective_changes(Telemetry(spark, folder).changes(CPU), CPU)
