"""Inventory tables kept current from a database snapshot and a log of JSON change records.

A record is ``{"op": ..., "position": ..., "before": {...}, "after": {...}}``. Its
operation is one of the change feeds' four, or one of the single letters that
database log readers write, where ``u`` is an update with both images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricweave.operators.changelog import current_table
from metricweave.operators.enrich import EFFECTIVE_OPS
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.sinks.sliced import SlicedTable
from metricweave.specs import MetricSpec

LETTERS = {"c": "INSERT", "r": "INSERT", "u": "UPDATE_AFTER", "d": "DELETE"}


def change_records(log: DataFrame, spec: MetricSpec) -> DataFrame:
    """seq, op and the inventory columns of the JSON records in column ``value``.

    A record without a known operation, a position or the image that it needs
    stops the job: leaving it out would leave a hole in the table.
    """
    row = spec.inventory_schema()
    envelope = T.StructType.fromDDL("op string, position long").add("before", row).add("after", row)
    record = log.select("value", F.from_json("value", envelope).alias("r")).select("value", "r.*")
    names = F.create_map(*[F.lit(x) for pair in LETTERS.items() for x in pair])
    op = F.coalesce(names[F.col("op")], F.col("op"))
    image = F.when(op.isin("DELETE", "UPDATE_BEFORE"), F.col("before")).when(op.isin("INSERT", "UPDATE_AFTER"), F.col("after"))
    unusable = F.raise_error(F.concat(F.lit("unusable change record: "), F.coalesce("value", F.lit("NULL"))))
    decoded = record.select(op.alias("op"), image.alias("image"), F.when(image.isNotNull() & F.col("position").isNotNull(), F.col("position")).otherwise(unusable).alias("seq"))
    return decoded.select("seq", "op", "image.*")


def inventory_table(snapshot: DataFrame, position: int, spec: MetricSpec, root: str, slices: int = 32) -> SlicedTable:
    """The table under ``root``, which starts as the ``snapshot`` taken just after ``position``.

    The table's version is the log position up to which it is current; its column
    ``log_pos`` holds the position of the change that last set a row. Rows are
    spread over ``slices`` by their primary key, a number that stays as it is.
    """
    table = SlicedTable(snapshot.sparkSession, root, spec.inventory_schema().add("log_pos", T.LongType()))
    if table.version is None:
        rows = snapshot.select(*spec.inventory_columns, F.lit(position).cast("bigint").alias("log_pos"))
        table.commit(table.write(rows.withColumn("slice", _slice(spec, slices)), range(slices)), position)
    return table


def _slice(spec: MetricSpec, slices: int):
    return F.pmod(F.xxhash64(*spec.primary_key), F.lit(slices))


def apply_log(table: SlicedTable, log: DataFrame, spec: MetricSpec, slices: int = 32) -> None:
    """Apply the records later than the table's version, and rewrite only the slices they touch.

    Positions count up from one call to the next, so records up to that version
    are in the table already: a restart may read the log again from any earlier place.
    """
    spark = log.sparkSession
    staged = run_folder(spark, "change-records")
    write_table(change_records(log, spec).where(F.col("seq") > table.version), staged)
    changes = spark.read.parquet(staged).withColumn("slice", _slice(spec, slices))
    last = changes.agg(F.max("seq")).first()[0]
    if last is None:
        return
    touched = [r["slice"] for r in changes.where(F.col("op").isin(*EFFECTIVE_OPS)).select("slice").distinct().collect()]
    rows = table.read(touched).withColumnRenamed("log_pos", "seq").withColumn("op", F.lit("INSERT"))
    merged = current_table(rows.unionByName(changes), spec.primary_key, spec.inventory_columns).withColumnRenamed("inv_seq", "log_pos")
    table.commit(table.write(merged.withColumn("slice", _slice(spec, slices)), touched), last)
