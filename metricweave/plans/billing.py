"""What customer accounts pay for their traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import is_finite, truncate_ts
from metricweave.operators.sequence import with_neighbour
from metricweave.plans.context import Telemetry
from metricweave.plans.review_queries import arrival_times
from metricweave.specs import INTERFACE

WINDOW_MS = 300_000
_WRAP = float(2**32)


def moved_octets(now: Column, before: Column) -> Column:
    """What a counter has counted since its previous value.

    A fall of more than 2^31 between 32-bit values is a wrap; any other fall is a
    reset, which moves nothing.
    """
    grown = now.cast("double") - before.cast("double")
    wrapped = (grown < -(_WRAP / 2)) & before.between(0, _WRAP) & now.between(0, _WRAP)
    return F.when(grown >= 0, grown).when(wrapped, grown + _WRAP).otherwise(0.0)


def account_traffic_billing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's interfaces with the 95th percentile of their five-minute rates in a month.

    Late samples take their place by sample time. A month has fewer than 9,000
    windows, so an interface's rates fit in one array.
    """
    t = Telemetry(spark, folder)
    samples = t.matched(INTERFACE).where(is_finite(F.col("in_bytes")) & is_finite(F.col("out_bytes"))).select("seq", "id", "ts_ms", "in_bytes", "out_bytes", "inv.inv_acna")
    both = with_neighbour(
        samples, ["id"], "ts_ms", ["in_bytes", "out_bytes"], direction="prev", name="prev", ties=("seq",),
        buckets=t.bucket_count(INTERFACE), bounds=arrival_times(t, INTERFACE), busy=t.busy_ids(INTERFACE),
    ).where("prev IS NOT NULL")
    start = truncate_ts(F.col("ts_ms"), WINDOW_MS)
    windows = both.groupBy("inv_acna", "id", start.alias("start")).agg(*[
        (F.sum(moved_octets(F.col(c), F.col("prev")[c])) * 8 / 300).alias(name) for c, name in (("in_bytes", "in_bps"), ("out_bytes", "out_bps"))
    ])
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp("start", F.current_timezone())))
    ranked = lambda c: F.element_at(F.array_sort(F.collect_list(c)), F.expr("cast((95 * count(*) + 99) div 100 as int)"))
    billed = windows.where("start IS NOT NULL").groupBy("inv_acna", "id", month.alias("month_start")).agg(
        F.count("*").alias("windows"), ranked("in_bps").alias("in_p95_bps"), ranked("out_bps").alias("out_p95_bps")
    )
    return billed.withColumn("billed_bps", F.greatest("in_p95_bps", "out_p95_bps"))
