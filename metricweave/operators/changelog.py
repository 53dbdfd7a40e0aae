"""Inventory change feeds: normalisation, current table, history and audits.

A change row carries the full row image and one of four ops. ``INSERT`` and
``UPDATE_AFTER`` replace the key's row (NULLs included), ``DELETE`` removes it,
``UPDATE_BEFORE`` does nothing, and a re-delivered change (same ``seq``) counts
once.

The current table is a single partial aggregation: ``max_by(row, seq)`` per
key, computed map-side first, so a key with many changes never lands whole in
one task and repeated changes need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricweave.operators.enrich import EFFECTIVE_OPS, UPSERT_OPS
from metricweave.operators.sequence import order_range, with_neighbour
from metricweave.specs import MetricSpec


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``; rows repeating a seq are copies."""
    return changes.dropDuplicates(["seq"])


def effective_changes(changes: DataFrame, spec: MetricSpec, key: str = "id") -> DataFrame:
    """Keyed, ordered effective changes: pre-images and copies removed.

    Columns: key, seq, kind ('upsert' or 'delete'), row (the stored columns).
    """
    return (
        distinct_changes(changes.filter(F.col("op").isin(*EFFECTIVE_OPS)))
        .select(
            F.col(key).alias("key"),
            "seq",
            F.when(F.col("op") == "DELETE", F.lit("delete")).otherwise(F.lit("upsert")).alias("kind"),
            F.struct(*[F.col(c) for c in spec.inventory_columns]).alias("row"),
        )
    )


def current_table(
    changes: DataFrame,
    key_columns: tuple[str, ...] | list[str],
    columns: tuple[str, ...] | list[str],
    *,
    as_of_seq: int | None = None,
) -> DataFrame:
    """Rows live after the last change (or after ``as_of_seq``), per key.

    Columns: the stored ``columns`` plus ``inv_seq``, the seq of the change
    that set the row.
    """
    src = changes.filter(F.col("op").isin(*EFFECTIVE_OPS))
    if as_of_seq is not None:
        src = src.filter(F.col("seq") <= F.lit(as_of_seq))
    others = [c for c in columns if c not in key_columns]
    last = F.max_by(
        F.struct(F.col("op"), F.col("seq"), *[F.col(c) for c in others]), F.col("seq")
    ).alias("_last")
    latest = src.groupBy(*key_columns).agg(last)
    return latest.filter(F.col("_last.op") != "DELETE").select(
        *[F.col(c) if c in key_columns else F.col("_last")[c].alias(c) for c in columns],
        F.col("_last.seq").alias("inv_seq"),
    )


def with_proctime(df: DataFrame) -> DataFrame:
    """Processing-time column, the time the current micro-batch or job ran."""
    return df.withColumn("t_proctime", F.current_timestamp())


def live_keys_per_id(current: DataFrame) -> DataFrame:
    return current.groupBy("id").agg(F.count(F.lit(1)).alias("live_keys"))


def versions(changes: DataFrame, spec: MetricSpec, key: str = "id",
             buckets: int | None = None) -> DataFrame:
    """Version history: each upsert starts a version that ends at the key's next
    effective change. Columns: id, from_seq, to_seq, ended_by, stored columns.
    """
    eff = distinct_changes(changes.filter(F.col("op").isin(*EFFECTIVE_OPS)))
    bounds = order_range(changes, "seq")  # raw feed: a plain column scan
    nxt = with_neighbour(eff, [key], "seq", ["seq", "op"], direction="next", name="_next", buckets=buckets,
                         bounds=bounds)
    others = [c for c in spec.inventory_columns if c != key]
    return nxt.filter(F.col("op").isin(*UPSERT_OPS)).select(
        F.col(key).alias("id"),
        F.col("seq").alias("from_seq"),
        F.col("_next.seq").alias("to_seq"),
        F.col("_next.op").alias("ended_by"),
        *others,
    )


def change_anomalies(changes: DataFrame, spec: MetricSpec, buckets: int | None = None) -> DataFrame:
    """Changes that do not fit the table state when replayed in seq order.

    kinds: delete_absent, update_absent, insert_live (by the family's primary
    key) and orphan_before (an UPDATE_BEFORE whose next change in the feed is
    not an UPDATE_AFTER).
    """
    dedup = distinct_changes(changes)
    keys = list(spec.primary_key)
    bounds = order_range(changes, "seq")  # raw feed: a plain column scan
    eff = dedup.filter(F.col("op").isin(*EFFECTIVE_OPS))
    with_prev = with_neighbour(eff, keys, "seq", ["op"], direction="prev", name="_prev", buckets=buckets,
                               bounds=bounds)
    live_before = F.col("_prev.op").isNotNull() & F.col("_prev.op").isin(*UPSERT_OPS)
    kind = (
        F.when((F.col("op") == "DELETE") & ~live_before, F.lit("delete_absent"))
        .when((F.col("op") == "UPDATE_AFTER") & ~live_before, F.lit("update_absent"))
        .when((F.col("op") == "INSERT") & live_before, F.lit("insert_live"))
    )
    state_kinds = with_prev.select("seq", "op", "id", kind.alias("kind")).filter(F.col("kind").isNotNull())

    befores = with_neighbour(
        dedup.select("seq", "op", "id"), [], "seq", ["op"], direction="next", name="_next", buckets=buckets,
        bounds=bounds,
    )
    orphans = befores.filter(
        (F.col("op") == "UPDATE_BEFORE")
        & (F.col("_next.op").isNull() | (F.col("_next.op") != "UPDATE_AFTER"))
    ).select("seq", "op", "id", F.lit("orphan_before").alias("kind"))
    return state_kinds.unionByName(orphans).select(
        F.lit(spec.family).alias("family"), "seq", "op", "id", "kind"
    )
