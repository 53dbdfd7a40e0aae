"""Links between near-equal texts: confirmed on whole shingle sets, and joined into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricweave.llm.fingerprints import MinHasher
from metricweave.llm.tables import staged


_BITS = 1 << 26


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of 8 MB over ``doc_id``: a bit for each hash that occurs, 64 to a word."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_BITS))
    words = ids.select(bit.alias("bit")).selectExpr("bit >> 6 as word", "1L << cast(bit & 63 as int) as bits")
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(_BITS // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table


def shingle_sets(docs: DataFrame, ids: DataFrame, hasher: MinHasher) -> DataFrame:
    """doc_id and shingles (the set of their hashes) of the documents in ``ids``, and of a few others.

    The documents are read again. A Bloom filter finds the wanted ones where they
    are read, so that no text is shuffled; the few others that pass it are left to
    the joins that follow.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((wanted.value[bit >> 6] >> (bit & 63)) & 1 == 1))
            hashes, bounds = hasher.shingles(batch["text"])
            distinct = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            ends = np.cumsum([0, *map(len, distinct)])
            values = np.concatenate([*distinct, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "shingles"])

    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(_BITS)).alias("bit"))
    return staged(rows.mapInArrow(sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>"), "shingle-sets")


def confirmed_links(docs: DataFrame, pairs: DataFrame, hasher: MinHasher, percent: int = 80) -> DataFrame:
    """The ``pairs`` (a, b) of doc_id whose shingle sets share at least ``percent`` of their union."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), hasher)
    both = F.size(F.array_intersect("left", "right")).cast("long")
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * both >= percent * (F.size("left") + F.size("right") - both))
        .select("a", "b")
    )


def joining_links(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (places in ``sets``) that join all labels between which there is a pair of near-equal sets.

    Every set is compared with all sets of other labels, by lists of the sets that
    hold each shingle. Those with the most common shingles come first: the centre of
    a star joins its rays at once, and these are then not compared with each other.
    """
    sizes, labels, found = np.array([*map(len, sets)], np.int64), np.unique(labels, return_inverse=True)[1], []
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    firsts, bounds = np.cumsum(counts) - counts, np.concatenate([[0], np.cumsum(sizes)])
    common = np.add.reduceat(counts[codes], bounds[:-1]) / sizes
    for i in np.argsort(-common, kind="stable"):
        other = labels != labels[i]
        if not other.any():
            break
        own = codes[bounds[i] : bounds[i + 1]]
        own = own[counts[own] > 1]
        ends = np.cumsum(counts[own])
        places = np.arange(ends[-1] if len(own) else 0) + np.repeat(firsts[own] - ends + counts[own], counts[own])
        both = np.bincount(holders[places], minlength=len(sets))
        near = np.flatnonzero(other & (100 * both >= percent * (sizes + sizes[i] - both)))
        _, one = np.unique(labels[near], return_index=True)
        found += [(i, j) for j in near[one]]
        labels[np.isin(labels, labels[near])] = labels[i]
    return found


def region_links(docs: DataFrame, regions: DataFrame, groups: DataFrame, hasher: MinHasher, percent: int = 80, block: int = 500_000) -> DataFrame:
    """Links (a, b) that join all groups of a region between which there is a pair of near-equal texts.

    ``regions`` and ``groups`` have node and group; a text without a group is one of
    its own. All pairs of a region's texts are compared, except those within a group.
    To spread this, a region is cut into blocks of about ``block`` shingles, and each
    two blocks meet in a cell. Large groups have blocks of their own, which do not
    meet each other.
    """
    members = regions.select("node", F.col("group").alias("region")).join(groups, "node", "left").select("node", "region", F.coalesce("group", "node").alias("label"))
    mixed = members.groupBy("region").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    members = staged(members.join(mixed.select("region"), "region"), "region-members")
    sets = shingle_sets(docs, members.select(F.col("node").alias("doc_id")), hasher)
    sized = staged(members.join(sets.select(F.col("doc_id").alias("node"), (F.size("shingles") + 500).alias("load")), "node"), "region-loads")
    labels = sized.groupBy("region", "label").agg(F.sum("load").alias("load")).withColumn("large", F.col("load") >= block)
    labels = labels.withColumn("party", F.when(F.col("large"), F.col("label")).otherwise(F.col("region")))
    parties = labels.groupBy("region", "large", "party").agg(F.ceil(F.sum("load") / block).alias("blocks"))
    placed = (
        members.distinct().join(labels.drop("load"), ["region", "label"]).join(parties, ["region", "large", "party"])
        .select("node", "label", "region", F.struct("large", "party", F.expr("pmod(xxhash64(node), blocks)").alias("part")).alias("block"))
    )
    blocks = parties.select("region", F.explode(F.expr("transform(sequence(0L, blocks - 1), part -> struct(large, party, part))")).alias("block"))
    cells = blocks.withColumnRenamed("block", "left").join(blocks.withColumnRenamed("block", "right"), "region")
    cells = cells.where("left <= right and not (left.large and right.large and left.party = right.party)")
    cells = cells.select("region", F.xxhash64("region", "left", "right").alias("cell"), F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    kind = members.schema["node"].dataType.simpleString()

    def link(cell: pa.Table) -> pa.Table:
        ids = cell["node"].to_numpy()
        shingles = cell["shingles"].combine_chunks()
        found = joining_links(cell["label"].to_numpy(), np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1]), percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    met = placed.join(cells, ["region", "block"]).select("cell", "node", "label")
    met = met.join(sets.where(F.size("shingles") > 0).select(F.col("doc_id").alias("node"), "shingles"), "node")
    return met.groupBy("cell").applyInArrow(lambda cell: link(cell.select(["node", "label", "shingles"])), f"a {kind}, b {kind}")


def connected_groups(links: DataFrame) -> DataFrame:
    """node and group: for each node of ``links`` (a, b), the smallest node that it is connected with.

    Nodes are tied ever closer to the smallest node they know: first those
    above a node, then those below it, until nothing changes. Links are
    combined before each shuffle, and each round starts from a written table.
    """
    tied = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct(), "links")
    state = None
    while state != (state := tied.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()):
        either = tied.union(tied.select("to", "node"))
        least = either.groupBy("node").agg(F.min("to").alias("least")).select(F.col("node").alias("middle"), F.least("least", "node").alias("least"))
        above = tied.join(least, tied["to"] == least["middle"]).select("node", F.col("least").alias("to")).distinct()
        least = above.groupBy("node").agg(F.min("to").alias("least"))
        below = above.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("tie"))
        tied = staged(below.select("tie.*").where("node != to").distinct(), "links")
    groups = tied.select("node", F.col("to").alias("group"))
    return groups.union(groups.select("group", "group").distinct())


def near_equal_pairs(docs: DataFrame, hasher: MinHasher = MinHasher(), rows: int = 4, reach: int = 16, percent: int = 80) -> DataFrame:
    """Pairs (a, b) of doc_id whose fingerprints agree in a band of ``rows`` minima and whose shingle sets confirm it.

    Equal bands are brought together in Spark, where each document meets the
    ``reach`` next ones by doc_id, so a band that many share gives a chain of
    pairs, not all of them. Texts without words and null ids are in no pair;
    repeated ids pair with others once.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = hasher.shingles(batch["text"])
            batch = batch.filter(pa.array(np.diff(bounds) > 0))
            found = hasher(batch["text"]).reshape(len(batch), hasher.size // rows, rows)
            yield pa.record_batch([batch["doc_id"], pa.array([[band.tobytes() for band in row] for row in found], pa.list_(pa.binary()))], names=["doc_id", "bands"])

    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where("doc_id is not null")
    banded = docs.mapInArrow(bands, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bands array<binary>")
    order = Window.partitionBy("band", "minima").orderBy("doc_id")
    following = F.array(*[F.lead("doc_id", ahead).over(order) for ahead in range(1, reach + 1)])
    met = banded.select("doc_id", F.posexplode("bands").alias("band", "minima")).distinct()
    met = met.select("doc_id", following.alias("following")).select(F.col("doc_id").alias("a"), F.explode("following").alias("b"))
    return confirmed_links(docs, staged(met.where("a < b").distinct(), "band-pairs"), hasher, percent).distinct()
