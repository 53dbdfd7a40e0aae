"""Language identification: known words first, ever shorter character n-grams for the rest."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.llm.tables import read_documents, staged

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
_PIECE = 1_000_000  # code points of a text that are looked at together


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``scores`` for each word and each n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    longest: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of the whole text, and its share of the likelihood.

        A word that the model doesn't know counts as the mean of its longest
        known n-grams. The likelihood is taken to the power 1 / sqrt(words), as
        the words of a text depend on each other. Without a letter: ``und``, 0.
        """
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for piece in pieces(text):
            found = LETTERS.findall(piece.lower())
            count += len(found)
            rows = [self.words.get(word, -1) for word in found]
            shares = [1.0] * len(rows)
            for at in [i for i, row in enumerate(rows) if row < 0]:
                known = self.known_grams(f"<{found[at]}>")
                rows[at] = known[0] if known else 0
                shares[at] = 1 / len(known) if known else 0.0
                rows += known[1:]
                shares += [shares[at]] * (len(known) - 1)
            if rows:
                total += np.asarray(shares) @ self.scores[rows]
        likely = np.exp((total - total.max()) / math.sqrt(count))
        best = int(likely.argmax())
        return self.languages[best], float(likely[best] / likely.sum())

    def known_grams(self, word: str) -> list[int]:
        for size in range(min(self.longest, len(word)), 0, -1):
            if known := [row for i in range(len(word) - size + 1) if (row := self.grams.get(word[i : i + size])) is not None]:
                return known
        return []


def pieces(text: str) -> Iterator[str]:
    """The whole text, cut between words where it is very long."""
    start = 0
    while len(text) - start > _PIECE:
        blank = text.find(" ", start + _PIECE)
        if blank < 0:
            break
        yield text[start:blank]
        start = blank
    yield text[start:]


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Logarithms of relative frequencies, one added to each count; a row for each token."""
    table = counts.pivot_table(index="token", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(columns=languages, fill_value=0)
    smooth = table.to_numpy(float) + 1
    return {token: i for i, token in enumerate(table.index)}, np.log(smooth / smooth.sum(axis=0))


def learn_languages(
    labelled: DataFrame, docs_per_language: int = 1500, most_words: int = 30_000, most_grams: int = 20_000, longest: int = 4, seed: int = 7
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled documents.

    About ``docs_per_language`` documents of each language are used, chosen by
    a seeded hash of their text; for each language the ``most_words`` most
    frequent words and, for each length, the ``most_grams`` most frequent
    n-grams enter the model, which bounds its size. Rows without text or
    language teach nothing.
    """
    labelled = labelled.select(labelled["text"].alias("text"), labelled["lang"].alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), longest)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    words = staged(
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("token")).groupBy("lang", "token").agg(F.count("*").alias("n")),
        "language-words",
    )
    grams = words.withColumn("token", F.concat(F.lit("<"), "token", F.lit(">"))).select(
        "lang", "n",
        F.explode(F.flatten(F.array(*[
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("token") - size + 1, F.lit(1))), lambda at, size=size: F.substring(F.col("token"), at, F.lit(size)))
            for size in range(1, longest + 1)
        ]))).alias("token"),
    ).groupBy("lang", "token").agg(F.sum("n").alias("n"))

    def most_frequent(counts: DataFrame, most: int, *kind: Column) -> pd.DataFrame:
        order = Window.partitionBy("lang", *kind).orderBy(F.desc("n"), "token")
        return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("lang", "token", "n").toArrow().to_pandas()

    known, word_scores = _log_frequencies(most_frequent(words, most_words), languages)
    by_gram, gram_scores = _log_frequencies(most_frequent(grams, most_grams, F.length("token")), languages)
    return LanguageModel(languages, known, {g: i + len(known) for g, i in by_gram.items()}, np.concatenate([word_scores, gram_scores]), longest)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its text alone.

    ``und`` and 0 where the text is null or has no letter. Repeated rows are
    each predicted; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInPandas(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the others are held out for tests."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
