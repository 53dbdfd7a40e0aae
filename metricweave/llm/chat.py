"""Render logged chats as training texts, once for each whole conversation.

Chat services often log a conversation anew after every turn, so the log holds
many snapshots that are beginnings of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.llm.tables import staged
from metricweave.sources.tables import table_path


def whole_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no beginning of another; of equal ones the smallest.

    Every turn gets a 128-bit hash of the conversation up to it. A conversation
    whose last hash occurs inside a longer one is a snapshot of it. Only hashes
    are shuffled, and equal beginnings are combined before they are compared.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), F.asc_nulls_first("role"), "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "turn", "role", "digest").distinct().withColumn("place", F.row_number().over(order))
    prefixes = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64("place", "role", "digest")).over(so_far).alias("one"),
        F.bit_xor(F.xxhash64("digest", "role", "place")).over(so_far).alias("two"),
        F.lead(F.lit(True), 1, False).over(order).alias("goes_on"),
    )
    prefixes = staged(prefixes, "chat-prefixes")
    ends = prefixes.where("not goes_on").groupBy("place", "one", "two").agg(F.min("conv_id").alias("conv_id"))
    return ends.join(prefixes.where("goes_on").select("place", "one", "two").distinct(), ["place", "one", "two"], "left_anti").select("conv_id")


def render_chats(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """conv_id, n_turns, text: every whole conversation with marked turns, in order of ``turn``.

    Snapshots of longer conversations and repeated conversations are left out.
    Turns repeated with the same role and text count once; turns that share a
    number follow by role, then content. A null turn comes first, a null role
    is "unknown", a null text is empty, and rows with a null conv_id make up one
    conversation. ``<|`` inside a text becomes ``<\\|``, so that texts can't
    forge a mark. Other columns are ignored.
    """
    role, text = F.coalesce(turns["role"], F.lit("unknown")), F.coalesce(turns["text"], F.lit(""))
    turns = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), text.alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    whole = whole_conversations(turns).select(F.col("conv_id").alias("whole_id"))
    before, after = opening.split("{role}")
    mark = lambda t: F.concat(F.lit(before), t["role"], F.lit(after), F.replace(t["text"], F.lit("<|"), F.lit("<\\|")), F.lit("\n" + closing))
    return (
        turns.join(whole, turns["conv_id"].eqNullSafe(whole["whole_id"]), "left_semi")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "digest", "text"))).alias("turns"))
        .select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", mark), "").alias("text"))
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all logged conversations."""
    return render_chats(spark.read.parquet(table_path(folder, "conversations")))
