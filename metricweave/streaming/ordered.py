"""Enrichment of live feeds in one order, whichever feed runs ahead.

A metric bus and a change feed are read as streams that know nothing of each
other. Every record has a position that both feeds share: the time its source
gave it, or an arrival number where the feeds have one. A record waits until
all feeds have passed its position; then it is enriched with the same operator
as in batch, so the result doesn't depend on how the feeds are cut into
micro-batches.

Each micro-batch, under the job's folder:

1. lands its records in ``landed/``, without those a feed delivers again (a bus
   partition counts its offsets up, the change feed its ``seq``);
2. moves the horizon to the position that the slowest feed has passed;
3. takes the held records up to the horizon, and for their ids what earlier
   releases left in ``state/``: the last change and the last matched sample;
4. writes ``enriched/`` and what is derived from it, the new state of the
   touched ids, and at last ``ledger/``: how far each feed is, the horizon, and
   which folders are still needed.

A restarted job repeats the micro-batch that has no ledger yet and skips what it
had written. All steps are joins, windows and aggregates of Spark over columns;
a busy id is split over tasks as in batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricweave.operators.enrich import EFFECTIVE_OPS, UPSERT_OPS, attach_inventory
from metricweave.operators.ingest import with_decoded
from metricweave.sinks.versioned import batch_committed, last_batch, read_batch, write_batch
from metricweave.specs import MetricSpec

POSITION = "decimal(38,0)"
HEARTBEAT = "HEARTBEAT"  # op of a change record that only says how far an idle change feed is
ROWS_PER_BUCKET = 2_000_000
BUSY_ROWS = 1_000_000  # ids with more rows in a release are split into buckets
_TIME = Decimal(10**21)  # a position is the time in microseconds, then 21 digits that order records of one time


@dataclass(frozen=True)
class FeedOrder:
    """Positions of messages and changes, and how far a feed may fall back behind what it delivered before."""

    message: Column
    change: Column
    slack: Decimal = Decimal(0)


def by_arrival() -> FeedOrder:
    """Both feeds share one arrival number, ``seq``."""
    return FeedOrder(F.col("seq").cast(POSITION), F.col("seq").cast(POSITION))


def by_source_time(slack_ms: int = 5_000) -> FeedOrder:
    """Snapshot rows first, then messages by broker time and changes by commit time.

    At equal times changes come first. Changes of one time keep the order of the
    feed, messages that of partition and offset. Concurrent transactions may be
    logged up to ``slack_ms`` out of commit order.
    """

    def position(time: str, later: int, tie: Column) -> Column:
        micros = F.when(F.col(time).isNull(), 0).otherwise(F.greatest(F.unix_micros(time), F.lit(1)))
        return (micros.cast("decimal(17,0)") * F.lit(_TIME) + F.lit(Decimal(later * 10**20)) + tie.cast("decimal(20,0)")).cast(POSITION)

    place = F.col("kafka_partition").cast("decimal(5,0)") * F.lit(Decimal(10**15)) + F.col("kafka_offset")
    return FeedOrder(position("kafka_ts", 1, place), position("commit_ts", 0, F.col("seq")), slack_ms * 1000 * _TIME)


def feed_records(messages: DataFrame, changes: DataFrame, spec: MetricSpec, order: FeedOrder) -> DataFrame:
    """Decoded samples and effective changes as one stream: feed, mark, position, id, op, sample, change."""
    change = F.struct(*spec.inventory_columns, F.col("seq").alias("change_seq"))
    sample = F.struct("seq", "topic", "kafka_partition", "kafka_offset", F.col("_d.ts_ms").alias("ts_ms"), *[F.col("_d")[c].alias(c) for c in spec.value_columns])
    decoded = with_decoded(messages, spec).where("_d.reason IS NULL")
    sample_type = decoded.select(sample.alias("x")).schema["x"].dataType
    change_type = changes.select(change.alias("x")).schema["x"].dataType
    samples = decoded.select(
        F.concat(F.lit("partition "), F.col("kafka_partition")).alias("feed"), F.col("kafka_offset").alias("mark"), order.message.alias("position"),
        F.col("_d.id").alias("id"), F.lit(None).cast("string").alias("op"), sample.alias("sample"), F.lit(None).cast(change_type).alias("change"),
    )
    return samples.unionByName(changes.where(F.col("op").isin(*EFFECTIVE_OPS, HEARTBEAT)).select(
        F.lit("changes").alias("feed"), F.col("seq").alias("mark"), order.change.alias("position"),
        F.col(spec.join_key).alias("id"), "op", F.lit(None).cast(sample_type).alias("sample"), change.alias("change"),
    ))


class OrderedEnrichment:
    """The enrichment of one metric family as a restartable job over two feeds.

    ``write_outputs(enriched, number, once)`` derives a release's outputs from its
    enriched samples, which have the columns that ``attach_inventory`` gives;
    ``once(name, frame, **options)`` writes one of them, unless an earlier attempt
    did. With ``partitions``, nothing is released before so many bus partitions
    were heard; else a partition first heard later may bring samples that meet a
    newer inventory row than they should.
    """

    def __init__(self, spark: SparkSession, spec: MetricSpec, root: str, order: FeedOrder, write_outputs: Callable, partitions: int = 1, compact_every: int = 20):
        self.spark, self.spec, self.root, self.order = spark, spec, root.rstrip("/"), order
        self.write_outputs, self.partitions, self.compact_every = write_outputs, partitions, compact_every

    def start(self, messages: DataFrame, changes: DataFrame, available_now: bool = True, processing_time: str = "2 seconds") -> StreamingQuery:
        """Start or resume the job: over what the feeds hold now, or for good."""
        records = feed_records(messages, changes, self.spec, self.order)
        writer = records.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()

    def finish(self) -> None:
        """Release all that still waits, once both feeds have ended for good."""
        last = last_batch(self.spark, f"{self.root}/ledger")
        if last is not None and not self._ledger(last)["closed"]:
            self._release(last + 1, self._ledger(last), None)

    def _ledger(self, number: int) -> dict:
        if number < 0:
            return {"feeds": {}, "open": {}, "states": [], "horizon": -1, "closed": False}
        return json.loads(read_batch(self.spark, f"{self.root}/ledger", number).first()["ledger"])

    def _once(self, name: str, number: int, frame: DataFrame, **options) -> None:
        if not batch_committed(self.spark, f"{self.root}/{name}", number):
            write_batch(frame, f"{self.root}/{name}", number, **options)

    def _take(self, batch: DataFrame, number: int) -> None:
        done = batch_committed(self.spark, f"{self.root}/ledger", number)
        before = self._ledger(number if done else number - 1)
        if before["closed"]:
            raise RuntimeError("the job was finished and can't take more records")
        if done:
            return
        fresh = batch
        if before["feeds"]:
            marks = F.create_map(*[F.lit(x) for feed, (mark, _) in before["feeds"].items() for x in (feed, mark)])
            fresh = batch.where(F.coalesce(F.col("mark") > F.try_element_at(marks, F.col("feed")), F.lit(True)))
        self._once("landed", number, fresh)
        self._release(number, before, batch.schema)

    def _release(self, number: int, before: dict, schema) -> None:
        feeds, open_batches, horizon = dict(before["feeds"]), dict(before["open"]), int(before["horizon"])
        landed = f"{self.root}/landed"
        held = [read_batch(self.spark, landed, int(k)).where(F.col("position") > F.lit(Decimal(horizon))) for k in open_batches]
        if schema is None:
            after = 10**38 - 1
        else:
            new = read_batch(self.spark, landed, number)
            heard = new.groupBy("feed").agg(F.max("mark").alias("mark"), F.max("position").alias("position")).collect()
            for row in heard:
                feeds[row["feed"]] = [row["mark"], max(int(row["position"]), int(feeds.get(row["feed"], [0, 0])[1]))]
            if heard:
                open_batches[str(number)] = max(int(row["position"]) for row in heard)
                held.append(new)
            passed = min(int(position) for _, position in feeds.values()) - int(self.order.slack) if feeds else -1
            after = max(horizon, passed) if "changes" in feeds and len(feeds) > self.partitions else horizon
        states = before["states"]
        released = None
        for part in held:
            part = part.where(F.col("position") <= F.lit(Decimal(after)))
            released = part if released is None else released.unionByName(part)
        if released is not None:
            # Buckets are cut where the samples are: a snapshot's rows may lie far before them.
            first_sample = F.min(F.when(F.col("sample").isNotNull(), F.col("position")))
            low, high, rows = released.agg(first_sample, F.max("position"), F.count("*")).first()
            if rows:
                states = self._enrich(number, released, before["states"], (int(high if low is None else low), int(high)), -(-rows // ROWS_PER_BUCKET))
        ledger = {
            "feeds": feeds, "open": {k: high for k, high in open_batches.items() if int(high) > after},
            "states": states, "horizon": after, "closed": schema is None,
        }
        self._once("ledger", number, self.spark.createDataFrame([(json.dumps(ledger),)], "ledger string"))

    def _known(self, states: list[int]) -> DataFrame | None:
        """The latest state of every id: sample, last (change with its op) and seen (whether any upsert came)."""
        parts = [read_batch(self.spark, f"{self.root}/state", k).withColumn("release", F.lit(k)) for k in states]
        if not parts:
            return None
        known = parts[0]
        for part in parts[1:]:
            known = known.unionByName(part)
        return known.groupBy("id").agg(F.max_by(F.struct("sample", "last", "seen"), "release").alias("s")).select("id", "s.*")

    def _enrich(self, number: int, released: DataFrame, states: list[int], bounds: tuple[int, int], buckets: int) -> list[int]:
        spec, values = self.spec, list(self.spec.value_columns)
        records = released.where("id IS NOT NULL").select("id", "position", "op", "sample", "change")
        known = self._known(states)
        if known is not None:
            # What is known goes before all new records: an upsert that lets the last
            # sample match again, that sample, and then the last change.
            known = known.join(records.select("id").distinct(), "id", "left_semi")
            no_sample, no_change = [F.lit(None).cast(records.schema[c].dataType).alias(c) for c in ("sample", "change")]
            change = F.col("last.change").alias("change")
            for place, condition, op, columns in (
                (-3, "seen", F.lit("INSERT"), [no_sample, change]),
                (-2, "sample IS NOT NULL", F.lit(None).cast("string"), ["sample", no_change]),
                (-1, "last IS NOT NULL", F.col("last.op"), [no_sample, change]),
            ):
                records = records.unionByName(known.where(condition).select("id", F.lit(place).cast(POSITION).alias("position"), op.alias("op"), *columns))
        place = F.col("position").alias("seq")
        samples = records.where("sample IS NOT NULL").select("id", place, "sample.ts_ms", *[f"sample.{c}" for c in values], F.col("sample.seq").alias("arrival"), "sample.topic", "sample.kafka_partition", "sample.kafka_offset")
        changes = records.where("change IS NOT NULL").select(place, "op", "change.*")
        attached = attach_inventory(samples, changes, inventory_columns=[*spec.inventory_columns, "change_seq"], value_columns=[*values, "arrival"], key=spec.join_key, buckets=buckets, seq_bounds=bounds, busy_rows=BUSY_ROWS)
        inventory = F.struct(*[F.col("inv")[c].alias(c) for c in spec.inventory_columns], F.col("inv.change_seq").alias("inv_seq"))
        previous = F.struct(F.col("prev.arrival").alias("seq"), "prev.ts_ms", *[F.col("prev")[c].alias(c) for c in values])
        self._once("enriched", number, attached.where("seq >= 0").select(
            F.col("arrival").alias("seq"), F.col("seq").alias("position"), "topic", "kafka_partition", "kafka_offset", "id", "ts_ms", *values, "matched", "reason",
            F.when(F.col("inv").isNotNull(), inventory).alias("inv"), F.when(F.col("prev").isNotNull(), previous).alias("prev"),
        ))
        enriched = read_batch(self.spark, f"{self.root}/enriched", number)
        self.write_outputs(enriched, number, lambda name, frame, **options: self._once(name, number, frame, **options))

        sample = F.struct("seq", "topic", "kafka_partition", "kafka_offset", "ts_ms", *values)
        matched = enriched.where("matched").select("id", "position", F.lit(None).cast("string").alias("op"), sample.alias("sample"))
        latest = records.where("sample IS NULL OR position < 0").unionByName(matched, allowMissingColumns=True)
        is_change = F.col("op").isin(*EFFECTIVE_OPS)
        state = latest.groupBy("id").agg(
            F.max_by("sample", F.when(F.col("sample").isNotNull(), F.col("position"))).alias("sample"),
            F.max_by(F.struct("op", "change"), F.when(is_change, F.col("position"))).alias("last"),
            F.coalesce(F.bool_or(F.col("op").isin(*UPSERT_OPS)), F.lit(False)).alias("seen"),
        )
        if len(states) + 1 < self.compact_every:
            self._once("state", number, state)
            return [*states, number]
        whole = self._known(states)
        self._once("state", number, state.unionByName(whole.join(state, "id", "left_anti")))
        return [number]
