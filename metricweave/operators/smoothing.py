"""Per-id sequential statistics over matched samples in arrival order:
trailing-window z-scores and exponentially weighted moving averages.

Both split each id into contiguous ``seq`` buckets like the enrichment, so a hot
id spreads over many tasks.

* Z-scores need the previous ``n`` finite values. Each bucket gets the last
  ``n`` finite values of the buckets before it as extra "halo" rows (at most
  ``n`` earlier non-empty buckets can contribute), then a plain
  ``rowsBetween(-n, -1)`` window runs inside the bucket. All built-in.
* The moving average is a recurrence, which no built-in window expresses
  without overflowing weights, so numpy runs it over Arrow batches of sorted rows.
  Each bucket begins anew. What the average before it adds fades by ``1 - a`` with
  every finite value, so it is added afterwards, from one summary per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metricweave.functions.decode import is_finite
from metricweave.operators.sequence import bucket_column, plan_buckets


def with_zscores(samples: DataFrame, *, history: int = 30, min_history: int = 10, threshold: float = 4.0,
                 buckets: int | None = None, bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Score rows (id, seq, util): returns seq, id, util, zscore, is_anomaly.

    History is the finite util of the id's previous ``history`` finite rows.
    """
    lo, width = plan_buckets(samples, "seq", buckets, bounds)
    data = samples.withColumn("_b", bucket_column(F.col("seq"), lo, width))
    finite = data.filter(is_finite(F.col("util"))).select(
        "id", "_b", "seq", "util", F.col("util").cast("double").alias("_u")
    )

    w = Window.partitionBy("id", "_b").orderBy("seq")
    whole = Window.partitionBy("id", "_b")
    ranked = finite.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(whole))
    tails = (
        ranked.filter(F.col("_rn") > F.col("_n") - history)
        .groupBy("id", "_b")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "_u"))).alias("_tail"))
    )
    prior = Window.partitionBy("id").orderBy("_b").rowsBetween(-history, -1)
    halos = (
        tails.select("id", "_b", F.flatten(F.collect_list("_tail").over(prior)).alias("_h"))
        .select("id", "_b", F.array_sort("_h").alias("_h"))
        .select("id", "_b", F.slice("_h", F.greatest(F.size("_h") - history + 1, F.lit(1)), F.lit(history)).alias("_h"))
        .select("id", "_b", F.explode("_h").alias("_e"))
        .select("id", "_b", F.col("_e.seq").alias("seq"), F.lit(None).cast("float").alias("util"),
                F.col("_e._u").alias("_u"), F.lit(True).alias("_halo"))
    )
    frame = w.rowsBetween(-history, -1)
    scored = (
        finite.withColumn("_halo", F.lit(False))
        .unionByName(halos)
        .withColumn("_cnt", F.count("_u").over(frame))
        .withColumn("_mean", F.avg("_u").over(frame))
        .withColumn("_sd", F.stddev_pop("_u").over(frame))
        .filter(~F.col("_halo"))
        .select(
            "seq", "id", "util",
            F.when((F.col("_cnt") >= min_history) & (F.col("_sd") > 0),
                   (F.col("_u") - F.col("_mean")) / F.col("_sd")).alias("zscore"),
        )
    )
    others = data.filter(~is_finite(F.col("util"))).select("seq", "id", "util", F.lit(None).cast("double").alias("zscore"))
    out = scored.unionByName(others)
    return out.withColumn("is_anomaly", F.coalesce(F.abs(F.col("zscore")) >= F.lit(threshold), F.lit(False)))


def _smoothed(samples: DataFrame, alpha: float) -> DataFrame:
    """Add ewma to rows that lie sorted by id, _b and seq; each (id, _b) begins anew.

    Every finite value maps the average before it to ``keep * before + level``. A
    batch puts these maps together in steps of 1, 2, 4, ... rows, for all ids at once.
    """

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, np.nan
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, pieces = batch["id"].dictionary_encode("encode").indices.to_numpy(), batch["_b"].to_numpy()
            group = np.cumsum(np.concatenate([[False], (ids[1:] != ids[:-1]) | (pieces[1:] != pieces[:-1])]))
            if last != (batch["id"][0].as_py(), pieces[0]):
                state = np.nan
            util = batch["util"].cast(pa.float64()).to_numpy(zero_copy_only=False)
            finite = np.isfinite(util)
            values, owner = util[finite], group[finite]
            first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(values)]
            level, keep = np.where(first, values, alpha * values), np.where(first, 0.0, 1.0 - alpha)
            if len(values) and owner[0] == 0 and not np.isnan(state):
                level[0] = alpha * values[0] + (1.0 - alpha) * state
            step = 1
            while keep.any():
                level[step:] += keep[step:] * level[:-step]
                keep[step:] = keep[step:] * keep[:-step]
                step *= 2
            latest = np.cumsum(finite) - 1  # the last finite value up to each row
            ewma = np.where(group == 0, state, np.nan)
            own = np.flatnonzero(latest >= 0)
            own = own[owner[latest[own]] == group[own]]
            ewma[own] = level[latest[own]]
            last, state = (batch["id"][-1].as_py(), pieces[-1]), ewma[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ewma, mask=np.isnan(ewma))], names=[*batch.schema.names, "ewma"])

    return samples.mapInArrow(smooth, StructType([*samples.schema.fields, StructField("ewma", DoubleType())]))


def with_ewma(samples: DataFrame, *, alpha: float = 0.2, buckets: int | None = None,
              bounds: tuple[int | None, int | None] | None = None, busy: list | None = None) -> DataFrame:
    """Rows (id, seq, util) with ewma: NULL until the id's first finite util,
    then ``alpha * u + (1 - alpha) * previous`` for every finite util; NaN and
    infinite values leave it unchanged.

    With ``busy``, only the ids in it are split into buckets."""
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    data = samples.select("id", "seq", "util")
    whole = None
    if busy is not None:
        is_busy = F.coalesce(F.col("id").isin(busy), F.lit(False))
        calm = data.where(~is_busy).withColumn("_b", F.lit(0).cast("bigint"))
        whole = _smoothed(calm.repartition("id").sortWithinPartitions("id", "seq"), alpha).select("seq", "id", "util", "ewma")
        if not busy:
            return whole
        data = data.where(is_busy)
    lo, width = plan_buckets(samples, "seq", buckets, bounds)
    w = Window.partitionBy("id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.when(is_finite(F.col("util")), F.col("util").cast("double"))
    pieces = data.withColumn("_b", bucket_column(F.col("seq"), lo, width)).withColumn("_m", F.count(value).over(w)).withColumn("_first", F.first(value, ignorenulls=True).over(w))
    pieces = _smoothed(pieces.sortWithinPartitions("id", "_b", "seq"), alpha)

    def after(state: Column, ewma: Column, m: Column, first: Column) -> Column:
        """A piece's average once the average before it is known to be ``state``."""
        return F.when(state.isNull(), ewma).when(m == 0, state).otherwise(ewma + F.pow(F.lit(1.0 - alpha), m) * (state - first))

    ends = pieces.groupBy("id", "_b").agg(F.max_by(F.struct("ewma", "_m", "_first"), "seq").alias("_end"))
    before = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    entering = F.aggregate(F.collect_list("_end").over(before), F.lit(None).cast("double"), lambda state, end: after(state, end["ewma"], end["_m"], end["_first"]))
    joined = pieces.join(ends.select("id", "_b", entering.alias("_in")), ["id", "_b"], "left")
    split = joined.select("seq", "id", "util", after(F.col("_in"), F.col("ewma"), F.col("_m"), F.col("_first")).alias("ewma"))
    return split if whole is None else whole.unionByName(split)
