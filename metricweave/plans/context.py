"""Shared building blocks for the queries over one landing folder.

``Telemetry`` reads the bus records and change feeds of a folder and builds the
enrichment once per family, so a query that needs both the enriched samples and
the drops plans the expensive step a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.decode import payload_tokens
from metricweave.operators.derive import with_gaps, with_rates
from metricweave.operators.enrich import attach_inventory, busy_keys
from metricweave.operators.ingest import decoded_samples
from metricweave.sources.tables import family_changes, family_messages, read_point_lines, table_path
from metricweave.specs import CPU, INTERFACE, MetricSpec


ROWS_PER_BUCKET = 2_000_000
BUSY_ROWS = 1_000_000  # ids with more rows are split into buckets


class Telemetry:
    """Lazily built DataFrames over one folder of landed tables."""

    def __init__(self, spark: SparkSession, folder: str, *, buckets: int | None = None):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self._attached: dict[tuple[str, tuple[str, ...]], DataFrame] = {}
        self._stats: dict[str, tuple] = {}
        self._busy: dict[str, list] = {}

    def messages(self, spec: MetricSpec) -> DataFrame:
        return family_messages(self.spark, self.folder, spec)

    def changes(self, spec: MetricSpec) -> DataFrame:
        return family_changes(self.spark, self.folder, spec)

    def all_messages(self) -> DataFrame:
        return self.messages(CPU).unionByName(self.messages(INTERFACE))

    def point_lines(self) -> DataFrame:
        return read_point_lines(self.spark, table_path(self.folder, "point_lines"))

    def samples(self, spec: MetricSpec, *, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
        return decoded_samples(self.messages(spec), spec, distinct=distinct, keep=keep)

    def _feed_stats(self, spec: MetricSpec) -> tuple[int | None, int | None, int]:
        if spec.family not in self._stats:
            seqs = self.messages(spec).select("seq").unionByName(self.changes(spec).select("seq"))
            self._stats[spec.family] = tuple(seqs.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first())
        return self._stats[spec.family]

    def seq_bounds(self, spec: MetricSpec) -> tuple[int | None, int | None]:
        """Smallest and largest seq over the family's raw feeds: one scan of two
        seq columns, no decoding. Every frame derived from the feeds lies inside."""
        return self._feed_stats(spec)[:2]

    def bucket_count(self, spec: MetricSpec) -> int:
        """Seq buckets per key: one per ``ROWS_PER_BUCKET`` rows of the family's
        feeds, so that what one task sorts of a hot key doesn't grow with them."""
        return self.buckets or max(1, -(-self._feed_stats(spec)[2] // ROWS_PER_BUCKET))

    def busy_ids(self, spec: MetricSpec) -> list:
        """The ids with so many messages that their rows should be split into buckets."""
        if spec.family not in self._busy:
            ids = self.messages(spec).select(F.get(payload_tokens(F.col("payload")), 1).alias("id"))
            self._busy[spec.family] = busy_keys(ids, BUSY_ROWS)
        return self._busy[spec.family]

    def attached(self, spec: MetricSpec, keep: tuple[str, ...] = ()) -> DataFrame:
        """Every distinct decoded sample with matched, reason, inv and prev, and
        the message columns named in ``keep``."""
        if (spec.family, keep) not in self._attached:
            self._attached[spec.family, keep] = attach_inventory(
                self.samples(spec, distinct=False, keep=keep),
                self.changes(spec),
                inventory_columns=spec.inventory_columns,
                value_columns=spec.value_columns,
                buckets=self.bucket_count(spec),
                seq_bounds=self.seq_bounds(spec),
                busy_rows=BUSY_ROWS,
                sample_keys=self.messages(spec).select(
                    "seq", F.get(payload_tokens(F.col("payload")), 1).alias("id")
                ),
            )
        return self._attached[spec.family, keep]

    def matched(self, spec: MetricSpec) -> DataFrame:
        return self.attached(spec).filter(F.col("matched"))

    def gaps(self, spec: MetricSpec, threshold_s: int | None = None) -> DataFrame:
        """Matched samples with prev_seq, prev_ts_ms, gap_ms and is_gap."""
        return with_gaps(self.matched(spec), spec.gap_threshold_s if threshold_s is None else threshold_s)

    def rates(self, bits_per_byte: float = 8.0) -> DataFrame:
        """Matched interface samples with in_bps, out_bps and max_bps."""
        return with_rates(self.matched(INTERFACE), bits_per_byte)


def enriched_columns(spec: MetricSpec) -> list:
    """Flattened enriched-sample columns in the published order."""
    value_cols = [F.col(c) for c in spec.value_columns]
    inv = [c for c in spec.inventory_columns if c != spec.join_key]
    return [F.col("seq"), F.col("id"), F.col("ts_ms"), *value_cols,
            *[F.col("inv")[c].alias(c) for c in inv], F.col("inv.inv_seq").alias("inv_seq")]
