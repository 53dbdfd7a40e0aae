"""Text quality by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents
from metricweave.llm.words import text_bytes, word_hashes, word_spans
from metricweave.sources.tables import table_path

_WORDS = 1 << 18  # hashed words, then one feature for each last pair of bytes, then repetition
_FEATURES = _WORDS + (1 << 16) + 1


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of whole texts: feature numbers, values, and the bounds of the texts in them.

    Every word that occurs counts 1, however often; the last two bytes of words,
    and words equal to the one before, count as their share of the words, which
    shows shouting, symbols and repetition.
    """
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1])) + 1
    last = _WORDS + data[ends - 1].astype(np.int64) * 256 + data[np.maximum(ends - 2, starts)]
    shares = np.concatenate([text * _FEATURES + last, text[again] * _FEATURES + _FEATURES - 1])
    known = np.unique(text * _FEATURES + (words % np.uint64(_WORDS)).astype(np.int64))
    shares, counts = np.unique(shares, return_counts=True)
    keys = np.concatenate([known, shares])
    values = np.concatenate([np.ones(len(known)), counts / np.diff(bounds)[shares // _FEATURES]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return (keys % _FEATURES).astype(np.int32), values[order].astype(np.float32), np.searchsorted(keys, np.arange(len(column) + 1) * _FEATURES)


@dataclass
class GradeModel:
    """P(grade > k) = 1 / (1 + exp(thresholds[k] - weights . features)), the thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above 0, above 1, and so on."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[ids] * values.astype(float))])
        return 1 / (1 + np.exp(np.clip(self.thresholds - (sums[bounds[1:]] - sums[bounds[:-1]])[:, None], -500, 500)))


def fit_grades(ids: np.ndarray, values: np.ndarray, bounds: np.ndarray, grades: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.15, least_texts: int = 10, least_deviation: float = 4.0) -> GradeModel:
    """Fit a proportional-odds model by adaptive gradient steps on the log-likelihood.

    Features in fewer than ``least_texts`` texts keep the weight 0, and so do
    those whose texts have a mean grade within ``least_deviation`` standard errors
    of the overall one: the many words that tell nothing would drown the few that
    do. The gaps between thresholds are kept positive, so the grades stay in order.
    """
    top = max(1, int(grades.max(initial=1)))
    above = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(top)])
    thresholds = -np.log(np.clip(above, 0.01, 0.99) / np.clip(1 - above, 0.01, 0.99)) + np.arange(top) * 1e-3
    weights, squares, moved = np.zeros(_FEATURES), np.full(_FEATURES, 1e-3), np.full(top, 1e-3)
    texts = np.bincount(ids, minlength=_FEATURES)
    apart = np.bincount(ids, np.repeat(grades - (grades.mean() if len(grades) else 0), np.diff(bounds)), minlength=_FEATURES)
    used = (texts >= least_texts) & (np.abs(apart) >= least_deviation * np.sqrt(texts) * (grades.std() if len(grades) else 0))
    values = np.where(used[ids], values, 0)
    random = np.random.default_rng(1)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(grades)), max(1, len(grades) // batch)):
            if not len(rows):
                continue
            sizes = bounds[rows + 1] - bounds[rows]
            at = np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row = np.repeat(np.arange(len(rows)), sizes)
            score = np.bincount(row, weights[ids[at]] * values[at], minlength=len(rows))
            below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -500, 500)))  # P(grade <= k)
            below = np.concatenate([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))], axis=1)
            own = grades[rows]
            upper, lower = below[np.arange(len(rows)), own + 1], below[np.arange(len(rows)), own]
            slope = np.bincount(ids[at], (upper + lower - 1)[row] * values[at], minlength=_FEATURES) / len(rows)
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
            chance = np.maximum(upper - lower, 1e-9)
            steps = np.zeros(top)
            np.add.at(steps, own[own < top], (upper * (1 - upper) / chance)[own < top])
            np.add.at(steps, own[own > 0] - 1, -(lower * (1 - lower) / chance)[own > 0])
            steps /= len(rows)
            moved += steps**2
            thresholds = np.maximum.accumulate(thresholds + rate * steps / np.sqrt(moved) - np.arange(top) * 1e-3) + np.arange(top) * 1e-3
    return GradeModel(weights, thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, most_rated: int = 12_000, seed: int = 3) -> GradeModel:
    """Fit a model to ``ratings`` (doc_id, grade) of ``docs``.

    At most about ``most_rated`` rated documents are used, chosen by a seeded
    hash of their id; this bounds what reaches the driver. Null grades and null
    ids teach nothing. Without any rating every document gets even odds.
    """
    ratings = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, most_rated / max(1, ratings.count()))
    ratings = ratings.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rated = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).join(F.broadcast(ratings), "doc_id").select("doc_id", "text", "grade")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values, bounds = text_features(batch["text"])
            bounds = pa.array(bounds, pa.int32())
            yield pa.record_batch([batch["doc_id"].cast(pa.string()), batch["grade"], pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(bounds, values)], names=["doc_id", "grade", "ids", "values"])

    found = rated.mapInArrow(featured, "doc_id string, grade int, ids array<int>, values array<float>").toArrow().sort_by("doc_id").combine_chunks()
    if not len(found):
        return GradeModel(np.zeros(_FEATURES), np.zeros(1))
    ids, values = found["ids"].combine_chunks(), found["values"].combine_chunks()
    return fit_grades(ids.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]), found["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade and tail_probability (that of the top grade) of every whole text.

    Null and empty texts have no features and get the odds that the thresholds
    alone give. Each repeated row is graded; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(*text_features(batch["text"]))
            yield pa.record_batch([batch["doc_id"], pa.array(tails.sum(axis=1)), pa.array(tails[:, -1].copy())], names=["doc_id", "expected_grade", "tail_probability"])

    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(grade, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, expected_grade double, tail_probability double")


def text_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """A batch in slices with at most ``most_bytes`` of text, or one text, each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def accepted_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose top grade has at least the probability ``least``.

    Rows are kept or dropped where they are read, with all their columns, so that
    no text is shuffled. Texts are graded as in ``grade_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(shared.value.tails(*text_features(part["text"]))[:, -1] >= least))

    return docs.mapInArrow(accept, docs.schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: one point for good quality and one for text that isn't toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and probability of the top grade of every document; those more likely below the top are rejected."""
    docs = read_documents(spark, folder)
    model = learn_grades(docs, label_grades(spark.read.parquet(table_path(folder, "labels"))))
    return grade_documents(docs, model).withColumn("accepted", F.col("tail_probability") >= 0.5)
