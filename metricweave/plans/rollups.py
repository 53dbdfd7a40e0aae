"""Hourly values of a point store, kept for longer than its raw points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import MAX_TS_MS, floor_ms, truncate_ts
from metricweave.functions.lineproto import point_key
from metricweave.plans.context import Telemetry
from metricweave.plans.point_queries import parse_point_lines
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.sinks.sliced import SlicedTable

HOUR_MS = 3_600_000
NO_HOUR = -(2**40)  # the slice of times that a TIMESTAMP can't hold
VALUES = ("measurement string, tags array<struct<key: string, value: string>>, field string, ts_ms long, "
          "value double, file_name string, line_no long")
HOURLY = ("measurement string, tags map<string, string>, field string, hour_start timestamp, points long, "
          "mean_value double, min_value double, max_value double, last_value double")
_VALUE_KEY = ["slice", "measurement", "tags", "field", "ts_ms"]


def last_values(values: DataFrame) -> DataFrame:
    """Of several values written to a field of a point, the one from the last line."""
    last = F.max_by(F.struct("value", "file_name", "line_no"), F.struct("file_name", "line_no"))
    return values.groupBy(*_VALUE_KEY).agg(last.alias("last")).select(*_VALUE_KEY, "last.*")


def written_values(parsed: DataFrame) -> DataFrame:
    """One row per field of each point in parsed lines, with the line it came from."""
    hour = F.when(F.col("ts_ms").between(-MAX_TS_MS, MAX_TS_MS), F.round(floor_ms(F.col("ts_ms"), HOUR_MS) / HOUR_MS))
    return last_values(parsed.where("ok AND ts_ms IS NOT NULL").select(
        F.coalesce(hour, F.lit(NO_HOUR)).cast("bigint").alias("slice"), "measurement", point_key(F.col("tags")).alias("tags"),
        "ts_ms", "file_name", "line_no", F.explode("fields").alias("field", "value"),
    ))


def hourly_values(values: DataFrame) -> DataFrame:
    """Count, mean, extremes and last value per series, field and hour."""
    v = F.col("value")
    hours = values.groupBy("slice", "measurement", "tags", "field").agg(
        truncate_ts(F.min("ts_ms"), HOUR_MS).alias("hour_start"), F.count("*").alias("points"), F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.max_by(v, F.col("ts_ms")).alias("last_value"),
    )
    return hours.withColumn("tags", F.map_from_entries("tags"))


def hourly_table(spark: SparkSession, root: str) -> SlicedTable:
    return SlicedTable(spark, f"{root}/hourly", HOURLY)


def roll_up_lines(lines: DataFrame, root: str, precision: str = "ms") -> SlicedTable:
    """Bring the hourly values under ``root`` up to date with further point lines.

    Only hours in which a line adds or changes a value are read and rewritten, so
    late points correct their own hours, and lines seen before change nothing.
    Points whose time no TIMESTAMP can hold are summed up under a NULL hour.
    The hourly values are committed before the values they come from: after a
    failure in between, the next run writes them again.
    """
    spark = lines.sparkSession
    values, hourly = SlicedTable(spark, f"{root}/values", VALUES), hourly_table(spark, root)
    staged = run_folder(spark, "written-values")
    write_table(written_values(parse_point_lines(lines, precision)), staged)
    new = spark.read.parquet(staged)
    stored = values.read(row["slice"] for row in new.select("slice").distinct().collect())
    known = [new[c] == stored[c] for c in _VALUE_KEY]
    known.append(F.struct(stored["file_name"], stored["line_no"]) >= F.struct(new["file_name"], new["line_no"]))
    hours = [row["slice"] for row in new.join(stored, known, "left_anti").select("slice").distinct().collect()]
    if hours:
        merged = last_values(values.read(hours).unionByName(new.where(F.col("slice").isin(hours))))
        index = values.write(merged, hours)
        hourly.commit(hourly.write(hourly_values(values.read(hours, index)), hours))
        values.commit(index)
    return hourly


def point_store_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly values per series and field of all point files."""
    return roll_up_lines(Telemetry(spark, folder).point_lines(), run_folder(spark, "rollup")).read().drop("slice")
