"""Per-sample values derived from a matched sample and its predecessor.

All functions take the output of ``attach_inventory`` (one row per distinct
sample with ``matched``, ``inv`` and ``prev``) and add plain column
expressions, so they cost no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricweave.functions.decode import is_finite
from metricweave.specs import MetricSpec

DEFAULT_GAP_THRESHOLD_S = 15


def elapsed_whole_seconds(ts_ms: Column, prev_ts_ms: Column) -> Column:
    """floor((ts - prev) / 1000) in exact decimal arithmetic (no overflow)."""
    diff = ts_ms.cast("decimal(21,0)") - prev_ts_ms.cast("decimal(21,0)")
    return F.floor(diff / F.lit(1000))


def with_gaps(attached: DataFrame, threshold_s: int = DEFAULT_GAP_THRESHOLD_S) -> DataFrame:
    """Add prev_seq, prev_ts_ms, gap_ms and is_gap to every row.

    A matched sample is a gap when the whole seconds elapsed since its
    predecessor exceed ``threshold_s``; the first match of a key and samples
    older than or as old as their predecessor are never gaps. Unmatched rows get
    NULLs and is_gap false.
    """
    prev_ts = F.col("prev.ts_ms")
    gap = (
        F.col("matched")
        & prev_ts.isNotNull()
        & (elapsed_whole_seconds(F.col("ts_ms"), prev_ts) > F.lit(threshold_s))
    )
    return (
        attached.withColumn("prev_seq", F.col("prev.seq"))
        .withColumn("prev_ts_ms", prev_ts)
        .withColumn("gap_ms", F.try_subtract(F.col("ts_ms"), prev_ts))
        .withColumn("is_gap", F.coalesce(gap, F.lit(False)))
    )


def _rate(cur: Column, prev: Column, elapsed_ms: Column, bits_per_byte: float) -> Column:
    diff = cur.cast("double") - prev.cast("double")
    rate = F.try_divide(diff * F.lit(float(bits_per_byte)) * F.lit(1000.0), elapsed_ms.cast("double"))
    ok = (diff >= 0) & is_finite(diff) & is_finite(rate)
    return F.when(ok, rate)


def with_rates(attached: DataFrame, bits_per_byte: float = 8.0) -> DataFrame:
    """Add in_bps, out_bps and max_bps from cumulative byte counters.

    Counters are widened from FLOAT to DOUBLE before subtracting. A negative
    difference is a counter reset and gives NULL for that direction. A late
    sample, older than its predecessor, has direction rates below zero; max_bps
    is the larger non-NULL rate, NULL without a predecessor or unless time
    elapsed.
    """
    elapsed = F.try_subtract(F.col("ts_ms"), F.col("prev.ts_ms"))
    follows = F.col("matched") & F.col("prev").isNotNull()
    in_bps = F.when(follows, _rate(F.col("in_bytes"), F.col("prev.in_bytes"), elapsed, bits_per_byte))
    out_bps = F.when(follows, _rate(F.col("out_bytes"), F.col("prev.out_bytes"), elapsed, bits_per_byte))
    return (
        attached.withColumn("in_bps", in_bps)
        .withColumn("out_bps", out_bps)
        .withColumn("max_bps", F.when(elapsed > 0, F.greatest("in_bps", "out_bps")))
    )


def with_job_values(attached: DataFrame, spec: MetricSpec, threshold_s: int | None = None, bits_per_byte: float = 8.0) -> DataFrame:
    """Add the gap flag and, for families that publish them, the bit rates."""
    rows = with_gaps(attached, spec.gap_threshold_s if threshold_s is None else threshold_s)
    return with_rates(rows, bits_per_byte) if spec.has_rates else rows


def point_tags(spec: MetricSpec) -> Column:
    """A matched sample's tags, from the sample itself or the row it met."""
    return F.create_map(*[x for tag, c in spec.tags.items() for x in (F.lit(tag), F.col(c) if c == spec.join_key else F.col("inv")[c].cast("string"))])


def point_fields(spec: MetricSpec) -> Column:
    return F.create_map(*[x for name, c in spec.fields.items() for x in (F.lit(name), F.col(c).cast("double"))])


def counter_increase(cur: Column, prev: Column) -> Column:
    """Positive, finite counter increase in DOUBLE; NULL otherwise."""
    diff = cur.cast("double") - prev.cast("double")
    return F.when((diff > 0) & is_finite(diff), diff)
