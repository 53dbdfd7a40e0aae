"""Hard negatives for contrastive training: other-label vectors that score almost like an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricweave.llm.tables import staged

_LARGEST = 1 << 26  # of a component as an integer, so that scores fit in 64 bits
_PLANES = 6  # bits for each component of an anchor
_TILE = 1 << 20  # pairs estimated at once


@dataclass
class BitCoder:
    """Rotated one-bit codes: what a vector's signs leave over is coded again, ``codes`` times.

    With each code goes its alignment, the length along the code's direction that
    comes nearest to the vector. The rotation spreads a vector's length over all
    components, so that no code is wasted on a few large ones.
    """

    dims: int
    codes: int = 4

    def __post_init__(self):
        self.width = max(64, -(-self.dims // 64) * 64)
        self.rotation = np.linalg.qr(np.random.default_rng(7).standard_normal((self.width, self.width)))[0][: self.dims]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes (row, code, word), alignments (row, code) and the length of the rest that no code covers."""
        rest = vectors @ self.rotation
        words, alignments = [], []
        for _ in range(self.codes):
            up = rest >= 0
            along = np.abs(rest).mean(axis=1)
            rest = rest - np.where(up, along[:, None], -along[:, None])
            words.append(np.packbits(up, axis=1, bitorder="little").view(np.uint64))
            alignments.append(along)
        return np.stack(words, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class AnchorScan:
    """Looks through coded vectors for the first few in each of many score windows.

    A window belongs to an anchor and admits scores from ``low`` to ``high``, of
    vectors with the anchor's label (``same``) or with any other. An anchor's
    rotated components are held as bit planes, so one count of common bits for
    each plane and code estimates a score. By the Cauchy-Schwarz inequality the
    true score differs by at most the lengths of what codes and planes leave
    out. Only vectors whose interval meets a window that they could still enter
    are scored in full, in integers.
    """

    def __init__(self, coder: BitCoder, ids, labels, vectors, owner, low, high, same: bool, most: int):
        self.ids, self.labels, self.vectors, self.same, self.most = ids, labels, vectors, same, most
        order = np.argsort(owner, kind="stable")
        self.window, self.owner, self.low, self.high = order, owner[order], low[order], high[order]
        self.first = np.searchsorted(self.owner, np.arange(len(ids) + 1))
        rotated = vectors.astype(float) @ coder.rotation
        self.base = rotated.min(axis=1, initial=0.0)
        self.step = np.maximum((rotated.max(axis=1, initial=0.0) - self.base) / (2**_PLANES - 1), 1e-12)
        levels = np.rint((rotated - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = np.stack([np.packbits(levels >> j & 1, axis=1, bitorder="little").view(np.uint64) for j in range(_PLANES)])
        held = self.base[:, None] + self.step[:, None] * levels
        self.sums, self.missed, self.length = held.sum(axis=1), np.linalg.norm(rotated - held, axis=1), np.linalg.norm(rotated, axis=1)
        self.found = np.zeros((0, 3), np.int64)  # window (in the order of owners), score, vector id
        self.least = self.low.copy()  # scores below can't enter the window any more

    def intervals(self, anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores of all given anchors and vectors."""
        width = codes.shape[2] * 64
        score = np.zeros((len(anchors), len(codes)))
        for k in range(codes.shape[1]):
            common = np.zeros(score.shape, np.int32)
            for word in range(codes.shape[2]):
                own = codes[:, k, word]
                for j in range(_PLANES):
                    common += np.bitwise_count(own & self.planes[j, anchors, word][:, None]).astype(np.int32) << j
            ones = np.bitwise_count(codes[:, k]).sum(axis=1, dtype=np.int32)
            score += alignments[:, k] * (2 * (self.base[anchors, None] * ones + self.step[anchors, None] * common) - self.sums[anchors, None])
        covered = alignments.sum(axis=1) * np.sqrt(width)
        error = self.length[anchors, None] * rest + self.missed[anchors, None] * covered
        error += 1e-9 * self.length[anchors, None] * (rest + covered) + 1e-6  # of floating point
        return score - error, score + error

    def add(self, ids, labels, vectors, codes, alignments, rest) -> None:
        """Takes note of a block of vectors."""
        active = np.flatnonzero(np.diff(self.first) > 0)
        least, most = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), np.int64)
        if len(active):
            least[active] = np.minimum.reduceat(self.least, self.first[active])
            most[active] = np.maximum.reduceat(self.high, self.first[active])
        for label in np.unique(labels) if self.same else [None]:
            rows = np.arange(len(ids)) if label is None else np.flatnonzero(labels == label)
            anchors = active if label is None else active[self.labels[active] == label]
            size = max(1, _TILE // len(rows))
            for some in (anchors[at : at + size] for at in range(0, len(anchors), size)):
                low, high = self.intervals(some, codes[rows], alignments[rows], rest[rows])
                near = (high >= least[some, None]) & (low <= most[some, None]) & (self.ids[some, None] != ids[rows])
                if not self.same:
                    near &= self.labels[some, None] != labels[rows]
                a, r = np.nonzero(near)
                self.enter(some[a], rows[r], ids, vectors)

    def enter(self, anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = np.concatenate([np.einsum("ij,ij->i", self.vectors[anchors[at : at + 65536]], vectors[rows[at : at + 65536]]) for at in range(0, len(rows), 65536)] or [np.zeros(0, np.int64)])
        counts = np.diff(self.first)[anchors]
        pair = np.repeat(np.arange(len(rows)), counts)
        window = self.first[anchors][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        score = scores[pair]
        fits = (score >= self.least[window]) & (score <= self.high[window])
        if not fits.any():
            return
        new = np.stack([window[fits], score[fits], ids[rows[pair[fits]]]], axis=1)
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        found = found[np.concatenate([[True], (found[1:] != found[:-1]).any(axis=1)])]  # a repeated row counts once
        starts = np.searchsorted(found[:, 0], np.arange(len(self.owner) + 1))
        self.found = found[np.arange(len(found)) - starts[found[:, 0]] < self.most]
        full = np.flatnonzero(np.diff(starts) >= self.most)
        self.least[full] = np.maximum(self.least[full], found[starts[full] + self.most - 1, 1])


def _matrix(column: pa.Array, kind) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def coded_vectors(vectors: DataFrame, scale: int, coder: BitCoder) -> DataFrame:
    """vec_id, label, the vector in integers, its codes with their alignments, and the length of the rest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["embedding"]
            sizes = column.value_lengths().to_numpy()
            values = np.zeros((len(column), coder.dims))
            values[np.arange(coder.dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(scale * values)
                fit = np.flatnonzero((np.abs(values) <= _LARGEST).all(axis=1))  # false for NaN
            codes, alignments, rest = coder.encode(values[fit])
            lists = [values[fit].astype(np.int32), codes.reshape(len(fit), -1).view(np.int64), alignments]
            chosen = batch.take(pa.array(fit))
            yield pa.record_batch({
                "vec_id": chosen["vec_id"], "label": chosen["label"],
                **{name: pa.ListArray.from_arrays(pa.array(np.arange(len(fit) + 1) * x.shape[1], pa.int32()), x.ravel()) for name, x in zip(("vector", "codes", "alignments"), lists)},
                "rest": rest,
            })

    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), vectors["embedding"].cast("array<double>").alias("embedding"))
    rows = rows.dropna().where(~F.exists("embedding", lambda x: x.isNull()))
    return rows.mapInArrow(encode, "vec_id long, label long, vector array<int>, codes array<long>, alignments array<double>, rest double")


def _first_in_windows(coded: DataFrame, coder: BitCoder, anchors: pa.Table, owner, low, high, same: bool, most: int) -> DataFrame:
    """window, score, vec_id, rank: the first ``most`` vectors of every window, over all tasks."""
    given = (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"].combine_chunks(), np.int64).reshape(-1, coder.dims), owner, low, high)
    shared = coded.sparkSession.sparkContext.broadcast(given)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanned = AnchorScan(coder, *shared.value, same, most)
        for batch in batches:
            if len(batch):
                codes = _matrix(batch["codes"], np.int64).view(np.uint64).reshape(len(batch), coder.codes, -1)
                scanned.add(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], np.int64), codes, _matrix(batch["alignments"], float), batch["rest"].to_numpy())
        found = scanned.found
        yield pa.record_batch({"window": scanned.window[found[:, 0]], "score": found[:, 1].copy(), "vec_id": found[:, 2].copy()})

    best = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    found = coded.mapInArrow(scan, "window long, score long, vec_id long").distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_share: int = 80,
    chunk: int = 16_384,
) -> DataFrame:
    """The hardest negatives of every anchor and positive, exactly.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id. Scores are inner products of the vectors floor(``scale`` * x). An
    anchor's positives are the first ``positives`` other vectors of its label, by
    falling score and then by vec_id. For each of them follow the first
    ``negatives`` vectors of other labels that score at least ``least_share``
    percent as high as the positive, and no higher.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without such negatives has no row. Rows with a
    null id, label, vector or component take no part, nor do those with
    components that aren't finite or exceed 2**26 in integers. Shorter vectors
    count as filled up with zeros, repeated rows as one. Further columns are
    ignored.

    All anchors meet all vectors, ``chunk`` anchors at a time: so many, with
    their positives, are what the driver and each task hold.
    """
    spark = vectors.sparkSession
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0]
    coder = BitCoder(max(1, dims or 1))
    coded = staged(coded_vectors(vectors, scale, coder), "coded-vectors")
    wanted = coded.where(is_anchor).select("vec_id", "label", "vector").distinct()
    parts = max(1, -(-wanted.count() // (chunk * 9 // 10)))
    results = []
    for part in range(parts):
        anchors = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().sort_by("vec_id")
        size = len(anchors)
        far = np.full(size, np.iinfo(np.int64).max // 2)
        best = _first_in_windows(coded, coder, anchors, np.arange(size), -far, far, True, positives).toArrow()
        owner, score = best["window"].to_numpy(), best["score"].to_numpy()
        low = -(-score * least_share // 100)
        found = _first_in_windows(coded, coder, anchors, owner, low, score, False, negatives)
        known = pa.table({"window": np.arange(len(best)), "anchor_id": anchors["vec_id"].to_numpy()[owner], "positive_id": best["vec_id"], "positive_score": score})
        mined = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(spark.createDataFrame(known)), "window")
        mined = mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        results.append(staged(mined, f"hard-negatives-{part}") if parts > 1 else mined)
    while len(results) > 1:  # in pairs, so that the plan stays shallow
        results = [a.union(b) for a, b in zip(results[::2], results[1::2])] + results[len(results) // 2 * 2 :]
    return results[0]
