"""Time-series points: shaping matched samples, rendering and reading
line-protocol text, and the overwrite semantics of a point store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.lineproto import has_field, is_skipped_line, parse_lines, parsed_line, point_key, render_line
from metricweave.plans.context import Telemetry
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.specs import CPU, INTERFACE


def cpu_point_frame(t: Telemetry) -> DataFrame:
    """Matched CPU samples as points: tag id, field util (DOUBLE)."""
    return t.matched(CPU).select(
        "seq",
        F.lit(CPU.measurement).alias("measurement"),
        "ts_ms",
        F.create_map(F.lit("id"), F.col("id")).alias("tags"),
        F.create_map(F.lit("util"), F.col("util").cast("double")).alias("fields"),
    )


def interface_point_frame(t: Telemetry, bits_per_byte: float = 8.0) -> DataFrame:
    """Matched interface samples as points: tag id, field maxBps (may be NULL)."""
    return t.rates(bits_per_byte).select(
        "seq",
        F.lit(INTERFACE.measurement).alias("measurement"),
        "ts_ms",
        F.create_map(F.lit("id"), F.col("id")).alias("tags"),
        F.create_map(F.lit("maxBps"), F.col("max_bps")).alias("fields"),
    )


def cpu_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of all matched CPU samples, late and duplicate timestamps included."""
    return cpu_point_frame(Telemetry(spark, folder))


def interface_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of all matched interface samples carrying the peak bit rate."""
    return interface_point_frame(Telemetry(spark, folder))


def rendered_lines(points: DataFrame) -> DataFrame:
    """seq, measurement, line for every point that still has a field.

    Points without a field are filtered before rendering, on a cheap test,
    so the optimizer has no rendered column to push a filter through.
    """
    return points.filter(has_field(F.col("fields"))).select(
        "seq", "measurement", render_line(F.col("measurement"), F.col("tags"), F.col("fields"), F.col("ts_ms")).alias("line")
    )


def point_line_render(spark: SparkSession, folder: str) -> DataFrame:
    """Line-protocol text of the CPU and interface points at ms precision."""
    t = Telemetry(spark, folder)
    return rendered_lines(cpu_point_frame(t)).unionByName(rendered_lines(interface_point_frame(t)))


def parse_point_lines(lines: DataFrame, precision: str = "ms") -> DataFrame:
    """file_name, line_no, ok, measurement, tags, fields, ts_ms per non-blank,
    non-comment line."""
    return parse_lines(lines.filter(~is_skipped_line(F.col("line"))), "line", precision).select(
        "file_name", "line_no", "ok", "measurement", "tags", "fields", "ts_ms"
    )


def point_line_parse(spark: SparkSession, folder: str, precision: str = "ms") -> DataFrame:
    """Read line-protocol point files back into points."""
    return parse_point_lines(Telemetry(spark, folder).point_lines(), precision)


def point_file_load_job(spark: SparkSession, folder: str, precision: str = "ms") -> DataFrame:
    """Valid lines as a point table (see ``jobs.load_point_files`` for the
    writing job and its quarantine)."""
    parsed = point_line_parse(spark, folder, precision)
    return parsed.filter("ok").drop("ok")


def _clean_point(tags, fields):
    clean_tags = F.map_filter(tags, lambda k, v: v != "")
    clean_fields = F.map_filter(
        fields, lambda k, v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
    return clean_tags, clean_fields


def point_roundtrip_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered lines that do not read back to their source point (expected empty)."""
    t = Telemetry(spark, folder)
    points = cpu_point_frame(t).unionByName(interface_point_frame(t))
    tags, fields = _clean_point(F.col("tags"), F.col("fields"))
    with_line = points.filter(has_field(F.col("fields"))).select(
        "seq", "measurement", "ts_ms", tags.alias("tags"), fields.alias("fields"),
        render_line(F.col("measurement"), F.col("tags"), F.col("fields"), F.col("ts_ms")).alias("line"),
    )
    renamed = with_line.select("seq", "line", *[F.col(c).alias(f"src_{c}") for c in
                                                ("measurement", "tags", "fields", "ts_ms")])
    # Write the rendered lines once as a table in the shared checkpoint folder
    # and parse what was written. Without this barrier the optimizer pushes
    # the final comparison through every projection and re-evaluates
    # rendering once per referenced column.
    staged = run_folder(spark, "rendered-points")
    write_table(renamed, staged)

    def same(point):
        return (
            (point["measurement"] == F.col("src_measurement"))
            & (point_key(point["tags"]) == point_key(F.col("src_tags")))
            & (point_key(point["fields"]) == point_key(F.col("src_fields")))
            & point["ts_ms"].eqNullSafe(F.col("src_ts_ms"))
        )

    # As one expression, the comparison reads each line once.
    differs = F.exists(F.array(parsed_line(F.col("line"))), lambda point: ~F.coalesce(same(point), F.lit(False)))
    return spark.read.parquet(staged).filter(differs).select("seq", "line")


def upsert_points(parsed: DataFrame) -> DataFrame:
    """Merge parsed lines into one row per (measurement, tags, ts_ms).

    Lines apply in (file_name, line_no) order; each written field key keeps
    the value of the last line writing it, other keys survive. The merge is a
    partial aggregation per (point, field key) followed by one per point; no
    group ever holds more than one point's field keys.
    """
    valid = parsed.filter(F.col("ok") & F.col("ts_ms").isNotNull()).withColumn("_tk", point_key(F.col("tags")))
    ident = ["measurement", "_tk", "ts_ms"]
    writes = valid.groupBy(*ident).agg(F.count(F.lit(1)).alias("writes"))
    per_field = (
        valid.select(*ident, "file_name", "line_no", F.explode("fields").alias("_k", "_v"))
        .groupBy(*ident, "_k")
        .agg(F.max_by("_v", F.struct("file_name", "line_no")).alias("_v"))
    )
    merged = per_field.groupBy(*ident).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("fields"))
    return writes.join(merged, on=ident, how="left").select(
        "measurement",
        F.map_from_entries("_tk").alias("tags"),
        "ts_ms",
        F.coalesce(F.col("fields"), F.create_map().cast("map<string,double>")).alias("fields"),
        "writes",
    )


def point_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The point store after merging every parsed line with a timestamp.

    The parsed lines are written once to the shared checkpoint folder and
    merged from there: the merge reads them in two branches, and each branch
    would otherwise re-run the parsing for every column it touches.
    """
    staged = run_folder(spark, "parsed-points")
    write_table(point_line_parse(spark, folder), staged)
    return upsert_points(spark.read.parquet(staged))
