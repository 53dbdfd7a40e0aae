"""Reviews of earlier decisions on small, hand-made rows."""

from pyspark.sql import functions as F

from metricweave.plans.billing import moved_octets
from metricweave.specs import CPU


def test_counters_wrap_or_start_anew(spark):
    rows = spark.createDataFrame([(5.0, 2.0), (100.0, 4294967000.0), (1.0, 1000.0), (10.0, 9e12)], "now double, before double")
    assert [r[0] for r in rows.select(moved_octets(F.col("now"), F.col("before"))).collect()] == [3.0, 396.0, 0.0, 0.0]
