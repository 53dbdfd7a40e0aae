"""Replay of quarantined messages through a mended decoder.

Only ids with a mended message are computed again, once without and once with
their mended samples; what differs is all that has to be restated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import utf8_text
from metricweave.operators.derive import with_job_values
from metricweave.operators.enrich import attach_inventory
from metricweave.operators.ingest import COORDINATE, decoded_samples, distinct_records, with_decoded
from metricweave.plans.context import BUSY_ROWS, Telemetry
from metricweave.session import run_folder
from metricweave.sinks.files import write_table
from metricweave.sinks.versioned import latest_version, read_latest, write_version
from metricweave.specs import CPU, INTERFACE, MetricSpec

KEPT = ("kafka_ts",)


def mend_separators_and_times(payload: Column) -> Column:
    """Semicolons for commas where there are no commas, and a time with blanks around it or ``.0`` behind it."""
    text = utf8_text(payload)
    text = F.when(text.contains(","), text).otherwise(F.replace(text, F.lit(";"), F.lit(",")))
    first = F.substring_index(text, ",", 1)
    return F.encode(F.concat(F.regexp_replace(F.trim(first), r"\.0\z", ""), F.substring(text, F.length(first) + 1, F.length(text))), "UTF-8")


def _staged(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def mended_samples(records: DataFrame, spec: MetricSpec, mend: Callable[[Column], Column]) -> DataFrame:
    """The samples of those records that decode once mended. Payloads are written first: each decoding rule would mend them anew."""
    texts = _staged(records.withColumn("payload", mend(F.col("payload"))), f"{spec.family}-mended-payloads")
    return _staged(decoded_samples(texts, spec, distinct=False, keep=KEPT), f"{spec.family}-mended")


def restated_rows(t: Telemetry, spec: MetricSpec, samples: DataFrame, mended: DataFrame) -> DataFrame:
    """The job's rows that are new (``change`` 'added') or differ ('revised') once ``mended`` joins the ``samples``.

    A row differs in its predecessor's time or in the value that the family publishes.
    """
    ids = mended.select("id").distinct()
    touched = _staged(samples.join(ids, "id", "left_semi").select(*mended.columns), f"{spec.family}-replayed-ids")
    changes = t.changes(spec).join(ids, "id", "left_semi")

    def job_rows(of: DataFrame) -> DataFrame:
        attached = attach_inventory(
            of, changes, inventory_columns=spec.inventory_columns, value_columns=spec.value_columns,
            buckets=t.bucket_count(spec), seq_bounds=t.seq_bounds(spec), busy_rows=BUSY_ROWS,
        )
        return with_job_values(attached.filter("matched"), spec)

    published = next(iter(spec.fields.values()))
    before = job_rows(touched).select("seq", F.struct("prev_ts_ms", published).alias("before"))
    after = job_rows(touched.unionByName(mended)).join(before, "seq", "left")
    same = F.col("before").eqNullSafe(F.struct("prev_ts_ms", published))
    rates = ["max_bps"] if spec.has_rates else []
    return after.where(~same).select(
        "seq", "id", "ts_ms", *spec.value_columns, "prev_ts_ms", "is_gap", *rates, *KEPT,
        F.when(F.col("before").isNull(), F.lit("added")).otherwise(F.lit("revised")).alias("change"),
    )


def replay_quarantine(spark: SparkSession, folder: str, out_dir: str, spec: MetricSpec,
                      mend: Callable[[Column], Column] = mend_separators_and_times) -> None:
    """Restate the outputs of ``jobs.run_family_batch`` under ``out_dir`` with the quarantined messages that ``mend`` makes readable.

    ``rows/`` gets the added and revised rows, ``quarantine/`` keeps what still
    doesn't decode, and ``replayed/`` holds all samples mended so far, which later
    replays build on. Nothing changes where no message can be mended. A run that
    fails in between is made good by the next one.
    """
    t = Telemetry(spark, folder)
    quarantine = read_latest(spark, f"{out_dir}/quarantine")
    records = distinct_records(t.messages(spec)).join(quarantine.select(*COORDINATE), list(COORDINATE), "left_semi")
    mended = mended_samples(records, spec, mend)
    if mended.isEmpty():
        return
    samples = decoded_samples(t.messages(spec), spec, distinct=False, keep=KEPT)
    replayed = mended
    if latest_version(spark, f"{out_dir}/replayed") is not None:
        earlier = read_latest(spark, f"{out_dir}/replayed")
        samples, replayed = samples.unionByName(earlier), earlier.unionByName(mended).dropDuplicates(["seq"])
    restated = _staged(restated_rows(t, spec, samples, mended).drop("change"), f"{spec.family}-restated")
    rows = read_latest(spark, f"{out_dir}/rows")
    write_version(rows.join(restated.select("seq"), "seq", "left_anti").unionByName(restated), f"{out_dir}/rows")
    write_version(replayed, f"{out_dir}/replayed")
    write_version(quarantine.join(mended.select("seq"), "seq", "left_anti").select(*quarantine.columns), f"{out_dir}/quarantine")


def quarantine_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both metric jobs that the mended messages add or revise."""
    t = Telemetry(spark, folder)

    def family(spec: MetricSpec) -> DataFrame:
        rejects = with_decoded(distinct_records(t.messages(spec)), spec).where("_d.reason IS NOT NULL").drop("_d")
        samples = decoded_samples(t.messages(spec), spec, distinct=False, keep=KEPT)
        rows = restated_rows(t, spec, samples, mended_samples(rejects, spec, mend_separators_and_times))
        value = F.col(next(iter(spec.fields.values()))).cast("double").alias("value")
        return rows.select(F.lit(spec.family).alias("family"), "seq", "id", "ts_ms", value, "prev_ts_ms", "is_gap", "change")

    return family(CPU).unionByName(family(INTERFACE))
