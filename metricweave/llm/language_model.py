"""Score texts with a log-bilinear language model, next to a smoothed unigram model.

The neural model predicts symbols: the most frequent words, the end of the
text, and classes of all other words by their last byte. A word of a class then
has its smoothed share of the class, so every word, also an unseen one, has a
probability, and the probabilities of all words add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents, staged
from metricweave.llm.words import text_bytes, word_hashes, word_spans

CLASSES = 32
END = CLASSES  # symbols: the classes, the end of a text, then words


@dataclass(frozen=True)
class BilinearModel:
    """The next symbol's score is (sum of position * vectors[context]) . targets[symbol] + bias[symbol]."""

    vectors: np.ndarray
    positions: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, width: int = 16, context: int = 4) -> BilinearModel:
        random = np.random.default_rng(5)
        vectors, targets = (random.normal(0, 0.1, (len(shares), width)).astype(np.float32) for _ in range(2))
        return cls(vectors, np.ones((context, width), np.float32), targets, np.log(shares).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.positions.ravel(), self.targets.ravel(), self.bias])

    def filled(self, flat: np.ndarray) -> BilinearModel:
        parts = np.split(flat.astype(np.float32), np.cumsum([self.vectors.size, self.positions.size, self.targets.size]))
        return replace(self, vectors=parts[0].reshape(self.vectors.shape), positions=parts[1].reshape(self.positions.shape), targets=parts[2].reshape(self.targets.shape), bias=parts[3])

    def contexts(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The symbols before each, a column for each distance; before a text's first stands the end of one."""
        place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
        found = np.full((len(symbols), len(self.positions)), END, symbols.dtype)
        for back in range(1, len(self.positions) + 1):
            found[back:, back - 1] = np.where(place[back:] >= back, symbols[:-back], END)
        return found

    def log_probabilities(self, symbols: np.ndarray, starts: np.ndarray, block: int = 4096) -> np.ndarray:
        """Normalised natural log-probability of each symbol in its context, by matrix products over blocks."""
        contexts, found = self.contexts(symbols, starts), np.empty(len(symbols), np.float32)
        by_position = [self.vectors * position for position in self.positions]
        for at in range(0, len(symbols), block):
            hidden = sum(table[contexts[at : at + block, i]] for i, table in enumerate(by_position))
            scores = hidden @ self.targets.T
            scores += self.bias
            own = scores[np.arange(len(scores)), symbols[at : at + block]]
            top = scores.max(axis=1)
            scores -= top[:, None]
            np.exp(scores, out=scores)
            found[at : at + block] = own - top - np.log(scores.sum(axis=1))
        return found

    def trained(self, symbols: np.ndarray, starts: np.ndarray, shares: np.ndarray, rate: float, noise: int = 64, batch: int = 2048, seed: int = 0) -> BilinearModel:
        """One pass of noise-contrastive estimation: tell each symbol from ``noise`` ones drawn by ``shares``.

        A batch shares its noise, so that the contrast is a matrix product.
        """
        random = np.random.default_rng(seed)
        contexts, expected = self.contexts(symbols, starts), np.log(noise * shares).astype(np.float32)
        vectors, positions, targets, bias = (p.copy() for p in (self.vectors, self.positions, self.targets, self.bias))
        squares = [np.full_like(p, 1e-2) for p in (vectors, positions, targets, bias)]
        size, width = vectors.shape
        add = lambda rows, values: np.stack([np.bincount(rows, values[:, i], size) for i in range(width)], axis=1)
        order = random.permutation(-(-len(symbols) // batch))
        for at in order * batch:
            own, before = symbols[at : at + batch], contexts[at : at + batch]
            drawn = random.choice(size, noise, p=shares)
            read = [vectors[before[:, i]] for i in range(len(positions))]
            hidden = sum(r * p for r, p in zip(read, positions))
            true = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, targets[own]) + bias[own] - expected[own]))  # how far each is from certain
            false = -1 / (1 + np.exp(-(hidden @ targets[drawn].T + bias[drawn] - expected[drawn])))
            pull = true[:, None] * targets[own] + false @ targets[drawn]
            slopes = [
                sum(add(before[:, i], pull * p) for i, p in enumerate(positions)),
                np.stack([(pull * r).sum(axis=0) for r in read]),
                add(own, true[:, None] * hidden) + add(drawn, false.T @ hidden),
                np.bincount(own, true, size) + np.bincount(drawn, false.sum(axis=0), size),
            ]
            for values, square, slope in zip((vectors, positions, targets, bias), squares, slopes):
                slope = (slope / len(own)).astype(np.float32)
                square += slope * slope
                values += rate * slope / np.sqrt(square)
        return BilinearModel(vectors, positions, targets, bias)


@dataclass(frozen=True)
class WordCounts:
    """Training counts: of everything, of each class's words outside the vocabulary, and of each frequent word."""

    tokens: int
    distinct: int
    ends: int
    classes: np.ndarray  # tokens and distinct words of each class
    words: np.ndarray  # hashes, ascending
    counts: np.ndarray
    symbols: np.ndarray  # -1 outside the vocabulary

    def shares(self) -> np.ndarray:
        """The smoothed share of each symbol in the training tokens."""
        inside = self.symbols >= 0
        found = np.ones(END + 1 + inside.sum())
        found[:CLASSES] += self.classes[:, 0]
        found[END] += self.ends
        found[self.symbols[inside]] += self.counts[inside]
        return found / found.sum()


def _spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of whole texts, the words' classes, and the bounds of the texts in them."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets)
    last = data[ends - 1]
    return word_hashes(data, starts, ends), last % CLASSES, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), class and n for every word of all texts, a row for each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, classes, _ = _spelled(batch["text"])
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch([words.view(np.int64), classes[first].astype(np.int32), counts], names=["word", "class", "n"])

    return docs.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def gather_counts(counted: DataFrame, ends: int, vocabulary: int = 223, least_share: float = 1e-6) -> WordCounts:
    """Totals, and the words that make up more than ``least_share`` of all: at most 1 / least_share of them."""
    classes = np.zeros((CLASSES, 2), np.int64)
    for row in counted.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        classes[row[0]] = row[1], row[2]
    tokens, distinct = (int(x) for x in classes.sum(axis=0))
    frequent = counted.where(F.col("n") > least_share * tokens).toArrow()
    words, kinds, counts = (frequent[c].to_numpy() for c in ("word", "class", "n"))
    order = np.argsort(words.view(np.uint64))
    words, kinds, counts = words.view(np.uint64)[order], kinds[order], counts[order]
    symbols = np.full(len(words), -1)
    top = np.argsort(-counts, kind="stable")[:vocabulary]
    symbols[top] = END + 1 + np.arange(len(top))
    np.subtract.at(classes, kinds[top], np.stack([counts[top], np.ones_like(top)], axis=1))
    return WordCounts(tokens + ends, distinct + (ends > 0), ends, classes, words, counts, symbols)


def encode_texts(docs: DataFrame, known: WordCounts) -> DataFrame:
    """Each text as symbols, with the part of its scores that frequent words settle and the hashes of its other words.

    A word's count c adds log10(c + 1) to both scores; the constants below that are in ``base`` and ``own``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        below = np.log10(known.tokens + known.distinct + 1)
        below_class = np.log10(known.classes.sum(axis=1) + 1)
        for batch in batches:
            words, classes, bounds = _spelled(batch["text"])
            at = np.minimum(np.searchsorted(known.words, words), max(0, len(known.words) - 1))
            found = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
            gain = np.where(found, np.log10(known.counts[at] + 1.0), 0) if len(known.words) else np.zeros(len(words))
            symbols = np.where(found, known.symbols[at], -1) if len(known.words) else np.full(len(words), -1)
            rare = symbols < 0
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
            tokens = np.diff(bounds) + 1
            symbols = np.insert(np.where(rare, classes, symbols), bounds[1:], END).astype(np.uint16)
            ends = np.cumsum(tokens)
            rest = np.concatenate([[0], np.cumsum(~found)])[bounds]
            yield pa.record_batch({
                **{name: batch[name] for name in ("row", "doc_id", "held_out")},
                "n_tokens": tokens, "n_known": sums(found) + (known.ends > 0),
                "base": sums(gain) + np.log10(known.ends + 1) - tokens * below,
                "own": sums(np.where(rare, gain - below_class[classes], 0)),
                "symbols": pa.array([symbols[end - size : end].tobytes() for end, size in zip(ends, tokens)], pa.binary()),
                "rest": pa.ListArray.from_arrays(pa.array(rest, pa.int32()), words[~found].view(np.int64)),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(
        encode, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, own double, symbols binary, rest array<long>"
    )


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a batch of texts, and where each text starts."""
    texts = batch["symbols"].to_pylist()
    sizes = np.array([*map(len, texts)], np.int64) // 2
    return np.frombuffer(b"".join(texts), np.uint16).astype(np.int64), np.cumsum(sizes) - sizes


def train_model(encoded: DataFrame, shares: np.ndarray, rates: tuple[float, ...] = (0.2, 0.1)) -> BilinearModel:
    """Train on every text of ``encoded`` once, in as many rounds as ``rates``.

    In a round each partition trains on its part of the texts from the common
    model; the mean of the results, weighted by symbols, is the next one. Only
    that mean reaches the driver, whose size the vocabulary bounds.
    """
    model = BilinearModel.start(shares)
    for number, rate in enumerate(rates):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value, 0
            for batch in batches:
                symbols, starts = _joined(batch)
                if len(symbols):
                    own, seen = own.trained(symbols, starts, shares, rate, seed=seen), seen + len(symbols)
            if seen:
                flat = own.flat().astype(float)
                yield pa.record_batch([np.arange(len(flat)), flat * seen, np.full(len(flat), seen)], names=["at", "value", "weight"])

        part = encoded.where(F.pmod(F.xxhash64("row"), F.lit(len(rates))) == number).select("symbols")
        found = part.mapInArrow(train, "at long, value double, weight long").groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value"))
        found = found.toArrow().sort_by("at")
        if len(found):
            model = model.filled(found["value"].to_numpy())
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, held_out), learning from those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, base_score (log10 probability under unigrams
    with one added to each count) and score (that of the neural model). Null text
    counts as empty, null held_out as false. Repeated rows are scored, and learned
    from, one by one. Without training texts all tokens are unknown. Words are
    told apart by 64-bit hashes. Other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"), F.coalesce(docs["held_out"], F.lit(False)).alias("held_out"))
    learned = docs.where(~F.col("held_out"))
    counted = staged(count_words(learned), "word-counts")
    known = gather_counts(counted, learned.count())
    encoded = staged(encode_texts(docs, known), "encoded-texts")
    model = docs.sparkSession.sparkContext.broadcast(train_model(encoded.where(~F.col("held_out")), known.shares()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, starts = _joined(batch)
            sums = np.add.reduceat(model.value.log_probabilities(symbols, starts).astype(float), starts) if len(starts) else np.zeros(0)
            yield pa.record_batch([*(batch[c] for c in fields), pa.array(sums / np.log(10))], names=[*fields, "neural"])

    fields = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "own"]
    scored = encoded.select(*fields, "symbols")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema if f.name in fields)
    rest = (
        encoded.select("row", F.explode("rest").alias("word"))
        .join(counted.select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.mapInArrow(score, f"{types}, neural double").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"),
        (F.col("neural") + F.col("own") + gain).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them; the others are held out for tests."""
    docs = read_documents(spark, folder)
    return score_texts(docs.withColumn("held_out", F.crc32(docs["doc_id"].cast("string")) % 7 == 2))
