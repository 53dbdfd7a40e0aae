"""MinHash fingerprints of texts, and near-equal texts found by them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents
from metricweave.llm.words import shingle_hashes, text_bytes, word_hashes, word_spans


@dataclass(frozen=True)
class MinHasher:
    """The least value of a text's shingles under each of ``size`` universal hash permutations."""

    size: int = 128
    shingle: int = 5
    seed: int = 11

    def shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of all word shingles of whole texts, and the bounds of the texts in them."""
        data, offsets = text_bytes(column)
        starts, ends, bounds = word_spans(data, offsets)
        return shingle_hashes(word_hashes(data, starts, ends), bounds, self.shingle)

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A row of ``size`` 32-bit values for each text; all ones where it has no shingle."""
        random = np.random.default_rng(self.seed)
        times = random.integers(0, 2**32, self.size, dtype=np.uint32) | np.uint32(1)
        plus = random.integers(0, 2**32, self.size, dtype=np.uint32)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        found = np.full((len(bounds) - 1, self.size), 2**32 - 1, np.uint32)
        for row, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            for at in range(first, last, 512):  # blocks that stay in the processor's cache
                np.minimum(found[row], (hashes[at : min(at + 512, last), None] * times + plus).min(axis=0), out=found[row])
        return found

    def __call__(self, column: pa.Array) -> np.ndarray:
        return self.signatures(*self.shingles(column))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame) -> DataFrame:
    """The documents in runs of ascending doc_id, each run ending with the document that follows it.

    Returns run, extra (whether the row only ends the run), doc_id and text. Runs
    are as many as ``spark.sql.shuffle.partitions`` and hold about equally many
    documents. Each is one partition, sorted. The first document follows the last.
    """
    docs = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = np.unique(docs.approxQuantile("doc_id", list(np.arange(1, runs) / runs), 0.2 / runs))

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.astype(float).fillna(-np.inf), "right"))

    heads = docs.select("doc_id", run_of("doc_id").alias("run")).groupBy("run").agg(F.min(F.struct("doc_id")).alias("head")).orderBy("run").collect()
    before = {row["head"]["doc_id"]: heads[i - 1]["run"] for i, row in enumerate(heads)}  # one for each run

    @F.pandas_udf("array<int>")
    def runs_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(limits, ids.astype(float).fillna(-np.inf), "right")
        return pd.Series([[run, before[key]] if (key := None if pd.isna(i) else int(i)) in before else [run] for run, i in zip(own, ids)])

    return (
        docs.select("doc_id", "text", F.posexplode(runs_of("doc_id")).alias("extra", "run"))
        .select("run", (F.col("extra") == 1).alias("extra"), "doc_id", "text")
        .repartitionById(len(limits) + 1, F.col("run"))
        .sortWithinPartitions("extra", F.asc_nulls_first("doc_id"), "text")
    )


def compare_with_edits(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Fingerprint every text and the same text with its last half exchanged for the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex
    of the low 16 bits of each minimum), near_edited and near_next: the share of
    minima that the text has in common with its edited text and with the next
    document. Null text counts as empty; two texts without words are alike (1).
    Null ids come first; rows that repeat an id follow by text. An empty table
    gives an empty result, and a single document follows itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, False
        for batch in batches:
            rows = batch.to_pydict()
            ids, texts, extra = rows["doc_id"], rows["text"], rows["extra"]
            if done:
                continue
            if held:
                ids, texts, extra = [held[0], *ids], [held[1], *texts], [False, *extra]
            if True in extra:
                texts, done = texts[: extra.index(True) + 1], True
            held = ids[len(texts) - 1], texts[-1]
            if len(texts) > 1:
                yield compared(ids[: len(texts) - 1], texts)

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = [edited_text(text, following) for text, following in zip(texts, texts[1:])]
        own, changed = hasher(pa.array(texts, pa.large_string())), hasher(pa.array(edited, pa.large_string()))
        written = lambda signatures: [row.tobytes().hex() for row in signatures.astype(np.uint16)]
        return pa.record_batch({
            "doc_id": pa.array(ids, id_type), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": written(own[:-1]), "edited_fingerprint": written(changed),
            "near_edited": (own[:-1] == changed).mean(axis=1), "near_next": (own[:-1] == own[1:]).mean(axis=1),
        })

    rows = with_following(docs)
    id_type = {"int": pa.int32(), "bigint": pa.int64()}[kind := rows.schema["doc_id"].dataType.simpleString()]
    return rows.mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how far they tell an edited text and a different one from the original."""
    return compare_with_edits(read_documents(spark, folder))
