"""Arrival-order enrichment: attach to each sample the inventory row live for its
key when the sample arrived, and the key's previous matched sample.

Semantics (one key at a time, records taken in ``seq`` order):

* ``INSERT`` and ``UPDATE_AFTER`` make their row the key's live row, every column
  included; ``DELETE`` clears it; ``UPDATE_BEFORE`` does nothing. A change to a
  key never inserted acts like any other.
* A sample is *matched* when its key has a live row at its ``seq``; it meets that
  row. The sample's own timestamp plays no part.
* An unmatched sample is dropped for good. Its reason is ``never`` when no upsert
  of the key came before it and ``deleted`` otherwise.
* Only matched samples become predecessors; a delete does not reset the
  predecessor.
* Records repeated with the same ``seq`` count once.

Plan shape
----------
The naive form is one window partitioned by key, which sends a hot key (a hub
router can carry a large share of all rows) to a single task. Instead rows are
partitioned by ``(key, seq bucket)``: contiguous ``seq`` ranges of equal width.
With ``busy_rows``, only keys with more rows than that are split; all others
stay whole in one bucket and take no part in the steps that carry rows over.
Each bucket scans its own rows with running window functions, and what a bucket
needs from the buckets before it -- the live change and the last matched sample
-- comes from small per-``(key, bucket)`` summaries scanned per key over bucket
numbers (at most ``buckets`` rows per key):

1. summary of the last change per (key, bucket) -> carry row placed first in
   every later bucket of that key (a union, so it rides the same exchange).
   Summaries hold fixed-width values only, so they run as hash aggregates
   with map-side combining;
2. one exchange on (key, bucket), one sort on (key, bucket, seq): de-duplicate,
   running last change, match;
3. summary of the last matched sample per (key, bucket) -> carried predecessor,
   joined back on (key, bucket). The big side is already partitioned and sorted
   on the join keys, so only the summary moves; AQE turns the join into a
   broadcast when the measured summary is small.

Everything is built-in Spark SQL: no Python evaluation, whole-stage codegen.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPSERT_OPS = ("INSERT", "UPDATE_AFTER")
EFFECTIVE_OPS = ("INSERT", "UPDATE_AFTER", "DELETE")
_MIN_SEQ = -(2**63)


def default_buckets(spark) -> int:
    """Twice the shuffle parallelism: a key holding a third of all rows then
    spreads over enough tasks, while the per-key summaries stay tiny."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 2 * parts)


def seq_range(*frames: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest ``seq`` over the given frames (one small job)."""
    lo = hi = None
    for df in frames:
        row = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if row is None or row["lo"] is None:
            continue
        lo = row["lo"] if lo is None else min(lo, row["lo"])
        hi = row["hi"] if hi is None else max(hi, row["hi"])
    return lo, hi


def bucket_plan(samples: DataFrame, changes: DataFrame, buckets: int | None,
                bucket_width: int | None, seq_origin: int | None = None,
                seq_bounds: tuple[int | None, int | None] | None = None) -> tuple[int, int]:
    """Return ``(origin, width)`` of the seq buckets.

    ``seq_bounds`` (any range covering the input, such as the raw tables'
    smallest and largest seq) saves the job that would otherwise find it.
    """
    if bucket_width is not None:
        return (seq_origin or 0), max(1, int(bucket_width))
    spark = samples.sparkSession
    n = buckets or default_buckets(spark)
    lo, hi = seq_bounds if seq_bounds is not None else seq_range(samples.select("seq"), changes.select("seq"))
    if lo is None:
        return 0, 1
    width = max(1, math.ceil((hi - lo + 1) / n))
    return lo, width


def _bucket(seq: Column, kind: str, origin: int, width: int) -> Column:
    seq = seq.cast("decimal(20,0)") if kind == "bigint" else seq
    seq = F.greatest(seq, F.lit(Decimal(origin - width)))  # all that comes before the origin is one bucket
    return F.floor((seq - F.lit(Decimal(origin))) / F.lit(Decimal(width))).cast("bigint")


def busy_keys(keys: DataFrame, busy_rows: int) -> list:
    """The keys (first column) that more than ``busy_rows`` rows hold; at most one per ``busy_rows`` rows of input."""
    key = keys.columns[0]
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > busy_rows) & F.col(key).isNotNull())
    return [row[0] for row in counts.select(key).collect()]


def attach_inventory(
    samples: DataFrame,
    changes: DataFrame,
    *,
    inventory_columns: tuple[str, ...] | list[str],
    value_columns: tuple[str, ...] | list[str],
    key: str = "id",
    buckets: int | None = None,
    bucket_width: int | None = None,
    seq_origin: int | None = None,
    seq_bounds: tuple[int | None, int | None] | None = None,
    sample_keys: DataFrame | None = None,
    busy_rows: int | None = None,
) -> DataFrame:
    """Match every sample against the live inventory at its arrival.

    ``samples`` has ``seq``, ``key``, ``ts_ms``, the value columns and optionally
    more columns, which are carried through. ``changes`` has ``seq``, ``op`` and
    the inventory columns (``key`` among them). Both may contain repeated
    records. ``seq`` is a BIGINT or a DECIMAL without fraction, alike in both.

    ``sample_keys`` (``seq`` and ``key``) may be any cheap superset of the
    samples' keys, for example ids cut from raw payloads without validating
    them; the bucket summary then skips the full decoding.

    ``busy_rows`` leaves keys with up to so many rows whole, at the price of one
    count per key; without it every key is split into buckets. With ``buckets=1``
    none is.

    Returns one row per distinct sample: its own columns, ``matched``,
    ``reason`` (NULL when matched), ``inv`` (the live row plus ``inv_seq``,
    NULL when unmatched) and ``prev`` (the previous matched sample's ``seq``,
    ``ts_ms`` and values; NULL when unmatched or first).
    """
    inventory_columns = list(inventory_columns)
    value_columns = list(value_columns)
    seq_type = samples.schema["seq"].dataType.simpleString()
    keys_src = samples if sample_keys is None else sample_keys
    split = buckets != 1 or bucket_width is not None
    bucket = F.lit(0).cast("bigint")
    is_busy = F.lit(True)
    if split and busy_rows is not None:
        busy = busy_keys(keys_src.select(key).unionByName(changes.select(key)), busy_rows)
        split, is_busy = bool(busy), F.col("_k").isin(busy)
    if split:
        origin, width = bucket_plan(samples, changes, buckets, bucket_width, seq_origin, seq_bounds)
        bucket = F.when(is_busy, _bucket(F.col("seq"), seq_type, origin, width)).otherwise(bucket)

    extra = [c for c in samples.columns if c not in {key, "seq"}]
    sample_struct = F.struct(*[F.col(c) for c in extra])
    prev_fields = ["seq", "ts_ms"] + value_columns

    change_struct = F.struct(
        (F.col("op") == "DELETE").alias("is_delete"),
        F.col("seq").alias("inv_seq"),
        *[F.col(c) for c in inventory_columns],
    )
    change_type = changes.select(change_struct.alias("c")).schema["c"].dataType
    sample_type = samples.select(sample_struct.alias("s")).schema["s"].dataType

    s_rows = samples.select(
        F.col(key).alias("_k"),
        F.col("seq"),
        F.lit(True).alias("_is_sample"),
        sample_struct.alias("_s"),
        F.lit(None).cast(change_type).alias("_c"),
        F.lit(0).alias("_up"),
    )
    c_rows = changes.filter(F.col("op").isin(*EFFECTIVE_OPS)).select(
        F.col(key).alias("_k"),
        F.col("seq"),
        F.lit(False).alias("_is_sample"),
        F.lit(None).cast(sample_type).alias("_s"),
        change_struct.alias("_c"),
        F.col("op").isin(*UPSERT_OPS).cast("int").alias("_up"),
    )
    # Decoded samples and changes always carry a key and a seq. Saying so up
    # front keeps the filters Spark infers from later joins identical in every
    # branch, which lets the branches share one exchange.
    not_null = F.col("_k").isNotNull() & F.col("seq").isNotNull()
    s_rows = s_rows.filter(not_null)
    c_rows = c_rows.filter(not_null)
    rows = s_rows.unionByName(c_rows).withColumn("_b", bucket)
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    # 1. last change per (key, bucket), carried into every later bucket. The
    #    summary keeps only the change's seq (fixed-width, so a hash
    #    aggregate); the carried row is fetched from the change feed by key and seq.
    if split:
        summary_rows = keys_src.select(
            F.col(key).alias("_k"), "seq", F.lit(True).alias("_is_sample"), F.lit(0).alias("_up")
        ).filter(not_null).unionByName(c_rows.select("_k", "seq", "_is_sample", "_up")).filter(is_busy).withColumn("_b", bucket)
        per_bucket = summary_rows.groupBy("_k", "_b").agg(
            F.max(F.when(~F.col("_is_sample"), F.col("seq"))).alias("_last_cseq"),
            F.max("_up").alias("_any_up"),
        )
        carried_seq = per_bucket.select(
            "_k",
            "_b",
            F.last("_last_cseq", ignorenulls=True).over(before).alias("_carry_seq"),
            F.max("_any_up").over(before).alias("_up"),
        ).filter(F.col("_carry_seq").isNotNull())
        # Repeated changes yield identical carry rows, removed by the in-bucket
        # de-duplication below.
        change_rows = c_rows.select("_k", F.col("seq").alias("_carry_seq"), "_c")
        rows = rows.unionByName(carried_seq.join(change_rows, on=["_k", "_carry_seq"], how="inner").select(
            "_k",
            F.lit(_MIN_SEQ).cast(seq_type).alias("seq"),
            F.lit(False).alias("_is_sample"),
            F.lit(None).cast(sample_type).alias("_s"),
            "_c",
            "_up",
            "_b",
        ))

    # 2. one exchange on (key, bucket); running scans inside each bucket.
    w = Window.partitionBy("_k", "_b").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (
        rows.withColumn("_dup", F.lag("seq").over(w) == F.col("seq"))
        .filter(F.col("_dup").isNull() | ~F.col("_dup"))
        .withColumn("_cur", F.last("_c", ignorenulls=True).over(upto))
        .withColumn("_seen", F.max("_up").over(upto))
        .filter(F.col("_is_sample"))
        .withColumn("matched", F.col("_cur").isNotNull() & ~F.col("_cur.is_delete"))
    )

    # 3. previous matched sample: inside the bucket, else carried from earlier ones.
    prev_struct = F.struct(
        F.col("seq").alias("seq"), *[F.col("_s")[c].alias(c) for c in prev_fields[1:]]
    )
    strictly_before = w.rowsBetween(Window.unboundedPreceding, -1)
    joined = scanned.withColumn(
        "_local_prev", F.last(F.when(F.col("matched"), prev_struct), ignorenulls=True).over(strictly_before)
    )
    if split:
        # Per-field max_by keeps the aggregation buffer fixed-width (hash aggregate).
        m_seq = F.when(F.col("matched"), F.col("seq"))
        # Busy keys are told apart after the aggregation: a filter before it would
        # reach the scan, and this branch couldn't share the exchange any more.
        last_matched = scanned.groupBy("_k", "_b").agg(
            F.max(is_busy).alias("_busy"),
            F.max(m_seq).alias("_m_seq"),
            *[F.max_by(F.col("_s")[c], m_seq).alias(f"_m_{c}") for c in prev_fields[1:]],
        )
        carry_prev = last_matched.filter("_busy").select(
            "_k",
            "_b",
            F.last(
                F.when(F.col("_m_seq").isNotNull(),
                       F.struct(F.col("_m_seq").alias("seq"), *[F.col(f"_m_{c}").alias(c) for c in prev_fields[1:]])),
                ignorenulls=True,
            ).over(before).alias("_carry_prev"),
        ).filter(F.col("_carry_prev").isNotNull())
        joined = joined.join(carry_prev, on=["_k", "_b"], how="left")
    else:
        joined = joined.withColumn("_carry_prev", F.lit(None).cast(joined.schema["_local_prev"].dataType))

    inv_fields = [F.col("_cur")[c].alias(c) for c in inventory_columns] + [F.col("_cur.inv_seq").alias("inv_seq")]
    return joined.select(
        F.col("seq"),
        F.col("_k").alias(key),
        *[F.col("_s")[c].alias(c) for c in extra],
        F.col("matched"),
        F.when(~F.col("matched"), F.when(F.col("_seen") > 0, F.lit("deleted")).otherwise(F.lit("never"))).alias(
            "reason"
        ),
        F.when(F.col("matched"), F.struct(*inv_fields)).alias("inv"),
        F.when(F.col("matched"), F.coalesce("_local_prev", "_carry_prev")).alias("prev"),
    )
