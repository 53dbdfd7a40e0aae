"""Exact deduplication: rows whose texts are equal, byte for byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents


def exact_groups(docs: DataFrame, keep: str = "min", content_hash=F.md5) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are grouped by a 128-bit hash of their bytes and, within it, by the
    bytes themselves, so a collision never merges two texts. Equal texts are
    combined where they are read: a text that a third of the rows share costs
    one row per task in the shuffle.

    Returns doc_id, keep_id, group_size, kept, text_sha256. ``keep`` is "min"
    or "max": which doc_id of a group stays. Null text counts as empty. A null
    doc_id stays only where a group has no other. Rows that agree in doc_id and
    text count in group_size, but are one document and are returned once. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    pick = {"min": F.min, "max": F.max}[keep]
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text"))
    hashed: list[Column] = [content_hash("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")]
    copies = (
        rows.groupBy(content_hash("text").alias("hash"), "text")
        .agg(F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id")
    )
    return (
        rows.select("doc_id", *hashed)
        .join(copies, ["hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            "text_sha256",
        )
        .distinct()
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts, of which the latest document (largest doc_id) stays."""
    return exact_groups(read_documents(spark, folder), keep="max")
