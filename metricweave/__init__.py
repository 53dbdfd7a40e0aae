"""metricweave: device telemetry enrichment on Spark.

Decode metric messages from the bus, keep device inventory current from its
change feed, match every sample to the inventory row live when it arrived,
flag reporting gaps, derive peak bit rates and write time-series points, in
batch and as restartable streams.
"""
