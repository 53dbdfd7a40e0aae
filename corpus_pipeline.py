"""From raw documents to training tokens: grade, deduplicate, mix and encode.

Every stage works on all that the one before it kept, written as Parquet. All but
the last return the columns they got, whatever further ones there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.exact_dedup import exact_groups
from metricweave.llm.mixing import mixed_documents
from metricweave.llm.near_dedup import near_groups
from metricweave.llm.quality import accepted_documents, label_grades, learn_grades
from metricweave.llm.subwords import default_model, encode_pieces
from metricweave.llm.tables import read_documents, staged, unused_name
from metricweave.sources.tables import table_path


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; rows that repeat an id and its text once."""
    wanted = kept.select(F.col("doc_id").alias("wanted_id")).distinct()
    content = unused_name("content", docs.columns)
    return (
        docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi")
        .withColumn(content, F.struct(F.md5("text"), F.length("text"))).dropDuplicates(["doc_id", content]).select(*docs.columns)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely of the top grade than below it, by a model of the labelled ones.

    Null and empty texts get the odds of a text without features. Each repeated row is judged alike.
    """
    model = learn_grades(docs, label_grades(spark.read.parquet(table_path(folder, "labels"))))
    return accepted_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of equal texts; null text equals empty text."""
    return only(docs, exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their runs of five words.

    Texts without words, null ones included, are like no other and stay.
    """
    return only(docs, near_groups(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or twice.

    The one document at which a shard's share ends counts as taken if half of it is.
    Texts without words are never taken; a null source is a source of its own.
    """
    taken_id, times, copy = (unused_name(name, docs.columns) for name in ("taken_id", "times", "copy"))
    taken = mixed_documents(docs).groupBy(F.col("doc_id").alias(taken_id)).agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias(times)).where(F.col(times) > 0)
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken[taken_id]))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as piece ids; null text counts as empty."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
