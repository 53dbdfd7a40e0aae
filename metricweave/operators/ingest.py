"""Decoding raw bus records into typed samples, with a quarantine for rejects.

A record is identified by its bus coordinate (topic, partition, offset); a
re-delivered record repeats the whole row, ``seq`` included. Queries that are
about records de-duplicate on the coordinate. The enrichment de-duplicates on
``seq`` inside its own exchange instead, which saves one full shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricweave.functions.decode import decode_payload, decode_tokens, payload_tokens
from metricweave.specs import MetricSpec

COORDINATE = ("topic", "kafka_partition", "kafka_offset")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per bus coordinate; copies are identical, so any copy serves."""
    return messages.dropDuplicates(list(COORDINATE))


def with_decoded(messages: DataFrame, spec: MetricSpec) -> DataFrame:
    """Add a ``_d`` struct (id, ts_ms, values, reason) to every record.

    The payload is split once into a token column and every rule reads the
    tokens, so the UTF-8 repair and the split run once per record.
    """
    return (
        messages.withColumn("_tok", payload_tokens(F.col("payload")))
        .withColumn("_d", decode_tokens(F.col("_tok"), spec.value_columns))
        .drop("_tok")
    )


def decoded_samples(messages: DataFrame, spec: MetricSpec, *, distinct: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed samples ``seq, id, ts_ms, <values>`` of the records that decode.

    ``distinct`` drops repeated records first; ``keep`` carries extra record
    columns (for example ``kafka_ts``) through.
    """
    src = distinct_records(messages) if distinct else messages
    d = with_decoded(src, spec)
    return d.filter(F.col("_d.reason").isNull()).select(
        "seq",
        F.col("_d.id").alias("id"),
        F.col("_d.ts_ms").alias("ts_ms"),
        *[F.col("_d")[c].alias(c) for c in spec.value_columns],
        *keep,
    )


def rejected_records(messages: DataFrame, spec: MetricSpec) -> DataFrame:
    """Distinct records whose payload does not decode, with the broken rule."""
    d = with_decoded(distinct_records(messages), spec)
    return d.filter(F.col("_d.reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "seq", "payload", F.col("_d.reason").alias("reason")
    )


def strict(samples_with_reason: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Fail the job on the first reject.

    The check sits in a filter predicate, so the optimizer cannot prune it;
    ``raise_error`` runs inside the executors and the first failing task
    stops the job with the reason.
    """
    check = F.when(
        F.col(reason_col).isNotNull(),
        F.raise_error(F.concat(F.lit("undecodable payload at seq "), F.col("seq").cast("string"),
                               F.lit(": "), F.col(reason_col))),
    )
    return samples_with_reason.filter(check.isNull())


def decode_landing(messages: DataFrame, specs: list[MetricSpec], *, distinct: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per distinct record of any of the given topics.

    ``ok`` tells whether the payload decoded under its topic's rules; the
    value columns of other families are NULL. ``distinct=False`` skips the
    de-duplication for input that is already one row per record; ``keep``
    carries extra columns through.
    """
    all_values: list[str] = []
    for s in specs:
        all_values += [c for c in s.value_columns if c not in all_values]

    def family_struct(s: MetricSpec | None):
        if s is None:
            d = None
            reason = F.lit("unknown topic")
        else:
            d = decode_payload(F.col("payload"), s.value_columns)
            reason = d["reason"]
        def pick(name, dtype):
            return d[name] if d is not None else F.lit(None).cast(dtype)
        values = [
            (d[c] if s is not None and c in s.value_columns else F.lit(None).cast("float")).alias(c)
            for c in all_values
        ]
        return F.struct(pick("id", "string").alias("id"), pick("ts_ms", "bigint").alias("ts_ms"),
                        *values, reason.alias("reason"))

    decoded = F.when(F.col("topic") == specs[0].topic, family_struct(specs[0]))
    for s in specs[1:]:
        decoded = decoded.when(F.col("topic") == s.topic, family_struct(s))
    decoded = decoded.otherwise(family_struct(None))
    src = distinct_records(messages) if distinct else messages
    d = src.withColumn("_d", decoded)
    ok = F.col("_d.reason").isNull()
    return d.select(
        "topic", "kafka_partition", "kafka_offset", "seq", "kafka_ts",
        ok.alias("ok"),
        F.when(ok, F.col("_d.id")).alias("id"),
        F.when(ok, F.col("_d.ts_ms")).alias("ts_ms"),
        *[F.when(ok, F.col("_d")[c]).alias(c) for c in all_values],
        F.col("_d.reason").alias("reason"),
        "payload",
        *keep,
    )
