"""Mix the sources of a corpus to target weights, in words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents, staged

WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats for each party by the Sainte-Laguë method: the highest quotients votes / (2 * seats + 1) win.

    No party gets more than ``most``. Ties go to the earlier party. As a divisor
    method it gives each party votes / divisor, rounded: the divisor is found by
    bisection, and the highest quotients win the few seats that are then left.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    most = np.where(votes > 0, most, 0)
    seats = int(min(seats, most.sum()))

    def rounded(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(votes / divisor, 2.0**52) + 0.5), most).astype(np.int64)

    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = votes[votes > 0].min() / (2.0 * most.max() + 2), 4 * votes.max()  # all seats at low, none at high
    while high - low > 1e-12 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if rounded(middle).sum() > seats else (low, middle)
    given = rounded(high)
    while given.sum() < seats:
        given[np.argmax(np.where(given < most, votes / (2 * given + 1), -1))] += 1
    return given


def mix_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``most_repeats`` times a source's size is shared anew by the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        rest = total - most_repeats * sizes[full].sum()
        targets = np.where(full, most_repeats * sizes, rest * weights / weights[~full].sum())
        above = ~full & (targets > most_repeats * sizes)
        if not above.any():
            return targets
        full |= above
    return most_repeats * sizes


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 100,
    shard_words: int = 1_000_000,
    seed: int = 42,
    most_sources: int = 100_000,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources, in code point order with null last, weigh ``weights``, repeating.
    Together they get ``total_share`` of all words, each at most ``most_repeats``
    times its own. The mix is dealt out in blocks of ``block_words`` words: the
    sources get whole numbers of blocks by highest quotients, and so do each
    source's shards, which hold about ``shard_words`` words of its documents. A
    shard's documents stand in an order given by ``seed``, cut into blocks; the
    first blocks are taken, starting over after the last.

    Returns doc_id, size, source_size, target (of the source), taken. Null text
    and text without words have size 0, of which nothing is taken. Repeated
    rows count as so many documents. More than ``most_sources`` sources are
    refused, as one row for each goes through the driver.
    """
    sized = staged(
        docs.select(
            docs["doc_id"].alias("doc_id"),
            docs["source"].alias("source"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), docs["doc_id"]).alias("place"),
        ),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("source")).limit(most_sources + 1).collect()
    if len(sources) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    words = np.array([r["words"] for r in sources], np.int64)
    targets = mix_targets(words, np.resize(np.asarray(weights, float), len(words)), total_share * words.sum(), most_repeats)
    blocks = apportion(targets, round(targets.sum() / block_words), -(-most_repeats * words // block_words))
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(r["source"], i, int(w), float(t), int(b), max(1, -(-int(w) // shard_words))) for i, (r, w, t, b) in enumerate(zip(sources, words, targets, blocks))],
        "source string, party int, source_size long, target double, blocks long, shards long",
    )
    placed = (
        sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["source"]))
        .drop("source")
        .withColumn("shard", F.expr("pmod(xxhash64(place), shards)"))
    )

    def quotas(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("shard")
        most = -(-most_repeats * source["words"].to_numpy() // block_words)
        return source.assign(quota=apportion(source["words"].to_numpy(), int(source["blocks"].iloc[0]), most))[["party", "shard", "words", "quota"]]

    shards = (
        placed.groupBy("party", "shard", "blocks").agg(F.sum("size").alias("words"))
        .groupBy("party").applyInPandas(quotas, "party int, shard long, words long, quota long")
        .withColumn("drawn", F.least(F.col("quota") * block_words, F.col("words") * most_repeats))
    )
    before = F.sum("size").over(Window.partitionBy("party", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    return (
        placed.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(shards, ["party", "shard"])
        .select(
            "doc_id", "size", "source_size", "target",
            F.expr("if(size = 0, 0L, (drawn div words) * size + greatest(0L, least(size, drawn % words - before)))").alias("taken"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources, half as large again as the corpus, takes of each document."""
    return mixed_documents(read_documents(spark, folder))
