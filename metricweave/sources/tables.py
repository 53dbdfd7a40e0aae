"""Batch readers for the landed bus records, change feeds and point files.

Every reader applies a fixed schema, so nothing is inferred and a column that
changes type upstream fails loudly instead of flowing through. Paths are
arguments; ``table_path`` joins a folder and a table name the way the landing
area lays them out (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricweave.specs import MESSAGE_SCHEMA, MOVES_SCHEMA, POINT_LINES_SCHEMA, MetricSpec


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw bus records: seq, topic, kafka_partition, kafka_offset, kafka_ts, msg_key, payload."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_changes(spark: SparkSession, path: str, spec: MetricSpec) -> DataFrame:
    """Inventory change feed rows with the family's fixed schema."""
    return spark.read.schema(spec.changes_schema()).parquet(path)


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line-protocol text already split into (file_name, line_no, line)."""
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(path)


def read_moves(spark: SparkSession, path: str) -> DataFrame:
    """Metric ids moved to another device or region, by family."""
    return spark.read.schema(MOVES_SCHEMA).parquet(path)


def family_messages(spark: SparkSession, folder: str, spec: MetricSpec) -> DataFrame:
    return read_messages(spark, table_path(folder, spec.message_table))


def family_changes(spark: SparkSession, folder: str, spec: MetricSpec) -> DataFrame:
    return read_changes(spark, table_path(folder, spec.change_table), spec)
