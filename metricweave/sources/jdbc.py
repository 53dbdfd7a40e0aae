"""Inventory snapshots from the relational source.

A change feed starts with a snapshot of the table. Reading it over JDBC gives
rows tagged ``INSERT`` with a ``seq`` below every later change, so the
snapshot and the binlog changes form one feed ordered before the first
metric. Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.session import run_folder
from metricweave.specs import MetricSpec


def snapshot_changes(spark: SparkSession, url: str, table: str, spec: MetricSpec, *, snapshot_seq: int,
                     properties: dict | None = None, partition_column: str | None = None,
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` and shape it as INSERT changes just below ``snapshot_seq``,
    the position of the first later change.

    Give ``partition_column`` with bounds and ``num_partitions`` to read the
    table in parallel slices instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    path = run_folder(spark, "inventory-snapshot")
    reader.load().write.parquet(path)  # read once, so that all later reads see the same rows
    return numbered_inserts(spark.read.parquet(path), spec, snapshot_seq)


def numbered_inserts(rows: DataFrame, spec: MetricSpec, before_seq: int) -> DataFrame:
    """Inventory rows as INSERT changes, each at a position of its own just below ``before_seq``.

    Positions count up without gaps: the rows of each partition are counted
    first, which gives every partition its offset.
    """
    place = F.monotonically_increasing_id()  # partition in the upper 31 bits, row in the lower 33
    rows = rows.withColumn("_place", place)
    sizes = sorted(rows.groupBy(F.shiftright("_place", 33)).count().collect())
    first, offsets = before_seq - sum(n for _, n in sizes), {}
    for part, n in sizes:
        offsets[part], first = first, first + n
    start = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in offsets.items() for x in pair]), F.shiftright("_place", 33)) if offsets else F.lit(before_seq)
    schema = spec.inventory_schema()
    return rows.select(
        (start + F.col("_place").bitwiseAND(F.lit(2**33 - 1))).cast("bigint").alias("seq"),
        F.lit("INSERT").alias("op"),
        F.lit(None).cast("timestamp").alias("commit_ts"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
    )
