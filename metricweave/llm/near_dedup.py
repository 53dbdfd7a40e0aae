"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.fingerprints import MinHasher
from metricweave.llm.links import confirmed_links, connected_groups, region_links
from metricweave.llm.tables import read_documents, staged

TREES, DEPTH = 16, 8  # each tree sorts the texts by so many minima of its own


def sketched(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """doc_id, n_shingles, content (hash of the shingle set), signature, and sketch: a byte of every second minimum."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = hasher.shingles(batch["text"])
            distinct = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([*map(len, distinct)], np.int64)
            found = hasher.signatures(np.concatenate([*distinct, hashes[:0]]), np.cumsum([0, *sizes]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": sizes,
                "content": pa.array([hashlib.blake2b(d.tobytes(), digest_size=16).digest() for d in distinct], pa.binary()),
                "signature": pa.array([row.tobytes() for row in found], pa.binary()),
                "sketch": pa.array([row.tobytes() for row in found[:, ::2].astype(np.uint8)], pa.binary()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, content binary, signature binary, sketch binary")


def forest_pairs(texts: DataFrame, trees: int = TREES, reach: int = 16, least_depth: int = 3, least_alike: float = 0.6) -> DataFrame:
    """Candidate pairs (a, b) of doc_id from sorted signature orders, and members of crowded runs.

    ``texts`` have the columns of :func:`sketched` and group: texts of one group are
    known to belong together and give no pair.

    In each tree a text meets the ``reach`` texts that follow it, provided that
    they have at least the first ``least_depth`` minima in common. As the order
    puts those with the longest common prefix next to each other, a region full
    of alike texts is searched at a greater depth than a sparse one, and no
    region costs more than ``reach`` comparisons a text. Pairs whose sketches
    agree in less than ``least_alike`` are left out.

    Where more than ``reach`` texts follow each other with those minima in common,
    some do not meet. Rows with ``crowded`` name these: b is such a text, and a the
    first text of its run.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, heads = None, None
        for batch in batches:
            column = lambda name, kind, width: np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(-1, width)
            rows = [batch["tree"].to_numpy(), column("key", np.uint32, DEPTH), column("sketch", np.uint8, TREES * DEPTH // 2), batch["group"].to_numpy(), batch["doc_id"].to_numpy()]
            old = len(held[0]) if held else 0
            if held:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            tree, key, sketch, group, doc = rows
            found = []
            for ahead in range(1, reach + 1):
                first = np.arange(max(0, old - ahead), len(tree) - ahead)
                second = first + ahead
                near = (tree[first] == tree[second]) & (group[first] != group[second]) & (key[first, :least_depth] == key[second, :least_depth]).all(axis=1)
                first, second = first[near], second[near]
                alike = (sketch[first] == sketch[second]).mean(axis=1) >= least_alike
                found.append(np.stack([doc[first[alike]], doc[second[alike]]]))
            starts = np.arange(len(tree))
            starts[1:][(tree[1:] == tree[:-1]) & (key[1:, :least_depth] == key[:-1, :least_depth]).all(axis=1)] = 0
            starts = np.maximum.accumulate(starts)
            heads = np.where(starts == 0, heads[0], doc[starts]) if old else doc[starts]
            last = np.arange(max(old, reach + 1), len(tree))
            last = last[starts[last] == starts[last - reach - 1]]
            members = np.unique(np.concatenate([last, last - reach - 1]))
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({
                "a": np.concatenate([np.minimum(a, b), heads[members]]), "b": np.concatenate([np.maximum(a, b), doc[members]]),
                "crowded": np.repeat([False, True], [len(a), len(members)]),
            })
            held, heads = [r[-reach - 1 :] for r in rows], heads[-reach - 1 :]

    grown = texts.select("doc_id", "group", "sketch", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    grown = grown.select("tree", F.expr(f"substring(signature, tree * {DEPTH * 4} + 1, {DEPTH * 4})").alias("key"), "doc_id", "group", "sketch")
    ordered = grown.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(neighbours, f"a {kind}, b {kind}, crowded boolean").distinct()


def crowded_regions(members: DataFrame) -> DataFrame:
    """node and group (region) of the texts b in crowded runs a: runs with a text in common are one region."""
    texts = members.groupBy("b").agg(F.min("a").alias("run"), F.collect_set("a").alias("runs"))
    joined = connected_groups(texts.select(F.col("run").alias("a"), F.explode("runs").alias("b")).where("a != b").distinct())
    return texts.select("b", "run").join(joined, F.col("run") == joined["node"], "left").select(F.col("b").alias("node"), F.coalesce("group", "run").alias("group"))


def near_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-equal texts that each document belongs to.

    Two texts are linked if their sets of ``shingle``-word runs share at least
    ``percent`` of their union; linked texts form a group, also over several
    links. Texts with the same set are one text in the search. Candidates come
    from :func:`forest_pairs` and are confirmed on the whole sets: a pair at the
    threshold is missed by all trees once in 50,000 times. A few neighbours in a few
    trees come first. They already join most of a large group, and the search in all
    trees then only pairs texts of different groups. In crowded regions, where not all
    texts meet, the groups found so far are compared in full.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether it is this document). Texts without words, empty or null,
    have 0 shingles and are linked with nothing. Repeated rows are returned once.
    A null id belongs to the group of its equal texts, or to none. A doc_id with
    several texts links all that its texts are linked with. Other columns are ignored.
    """
    hasher = MinHasher(TREES * DEPTH, shingle)
    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    texts = staged(sketched(docs, hasher), "signatures")
    copies = texts.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    searched = texts.join(copies.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi")
    nearest = staged(forest_pairs(searched.withColumn("group", F.col("doc_id")), trees=4, reach=4).where("not crowded"), "nearest-pairs")
    groups = connected_groups(confirmed_links(docs, nearest.select("a", "b"), hasher, percent))
    searched = searched.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    pairs = staged(forest_pairs(searched), "near-pairs")
    links = confirmed_links(docs, pairs.where("not crowded").select("a", "b"), hasher, percent)
    groups = connected_groups(groups.toDF("a", "b").union(links))
    regions = crowded_regions(pairs.where("crowded"))
    groups = connected_groups(groups.toDF("a", "b").union(region_links(docs, regions, groups, hasher, percent)))
    found = copies.join(groups, copies["first_id"] == groups["node"], "left").select("content", F.coalesce("group", "first_id").alias("component_id"))
    return (
        texts.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
        .join(found, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .distinct()
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-equal documents, by runs of four words."""
    return near_groups(read_documents(spark, folder), shingle=4)
