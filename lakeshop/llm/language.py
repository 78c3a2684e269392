"""Language identification by nearest centroid.

A text is the normalised TF-IDF vector of its letter n-grams.  Each language has
several centroids, clustered from labelled documents, since one language comes
in several styles.  A text gets the language of the centroid with the highest
cosine, and is rejected if even that one is further away than texts of its
length in that language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.llm.words import mixed, small_batches

FEATURES = 4096
LONGEST_NGRAM = 3
BATCH_ROWS = 256
#: Classes of text length; two of them double it.
LENGTHS = 32
#: The share of a sample that sets the limits instead of the centroids, and the fewest texts of a language for that.
HELD_BACK, FEWEST = 0.2, 20
#: A text is rejected below so much of the cosine that all but a few (`LOWEST`) known texts reach.
MARGIN, LOWEST = 0.8, 0.02


def letter_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has the letter n-grams of each hashed feature, as one row per text.

    Case and everything but letters are ignored; words are set apart by one
    space.  A text without letters has a row of zeros.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\pL\pM]+", " ")
    spaced = pc.binary_join_element_wise("", pc.utf8_trim(plain, " "), "", " ")
    points = np.frombuffer("".join(spaced.to_pylist()).encode("utf-32-le"), "<u4").astype("u8")
    row = np.repeat(np.arange(len(texts)), pc.utf8_length(spaced).to_numpy())
    counts = np.zeros(len(texts) * FEATURES)
    gram = np.zeros(len(points), "u8")
    for n in range(1, LONGEST_NGRAM + 1):
        gram = gram[: len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1 :]
        inside = row[: len(gram)] == row[n - 1 :]
        place = (mixed(gram + np.uint64(n)) % np.uint64(FEATURES)).astype("i8")
        counts += np.bincount((row[: len(gram)] * FEATURES + place)[inside], minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES)
    counts[~pc.match_substring_regex(plain, r"\pL").to_numpy(zero_copy_only=False)] = 0  # nothing, or marks alone
    return counts


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length == 0, 1, length)


def length_class(counts: np.ndarray) -> np.ndarray:
    """Class of each text's length, by its number of different n-grams: a word said over and over adds nothing."""
    return (2 * np.log2(np.maximum(1, (counts > 0).sum(1)))).astype("i8").clip(0, LENGTHS - 1)


@dataclass
class LanguageModel:
    """Centroids of unit length, the language of each and its least cosine by length, and the weight of every feature."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.weights)

    def predict(self, texts: pa.Array) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        """Nearest language, its cosine and whether the text is rejected; None, 0 and true for a text without letters."""
        counts = letter_counts(texts)
        if not len(self.languages):
            return [None] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosine = self.vectors(counts) @ self.centroids.T
        best, known = cosine.argmax(1), counts.any(1)
        score = np.where(known, np.clip(cosine.max(1), 0, 1), 0.0)
        return [self.languages[b] if k else None for b, k in zip(best, known)], score, ~known | (score < self.least[best, length_class(counts)])


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids by k-means on the cosine, starting from rows far from each other."""
    centres = unit_rows(vectors.mean(0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.concatenate([centres, vectors[(vectors @ centres.T).max(1).argmin()][None]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = unit_rows(centres)
    return centres


def training_rows(labelled: DataFrame, per_language: int) -> tuple[DataFrame, DataFrame]:
    """`lang` and `text` of about `per_language` documents of each language, chosen by a hash of doc_id and text.

    The first table is for the centroids, the second, with none of its rows, for the limits.
    Each language is sampled at its own rate, so no language is sorted or
    gathered as a whole.  Twice the expected number of rows is a hard bound.
    """
    sizes = labelled.where("lang is not null").groupBy("lang").count().collect()  # one row per language
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    chosen, held = F.lit(False), F.lit(False)
    for row in sizes:
        own, rate = F.col("lang") == row["lang"], min(1.0, per_language / row["count"])
        first = rate * (1 - HELD_BACK) if row["count"] >= FEWEST else 1.0
        chosen, held = chosen | (own & (turn < first)), held | (own & (turn >= first) & (turn < rate))
    most = 2 * per_language * max(1, len(sizes))
    return labelled.where(chosen).select("lang", "text").limit(most), labelled.where(held).select("lang", "text").limit(most)


def least_cosines(held: DataFrame, model: LanguageModel, lowest: float) -> np.ndarray:
    """The cosine below which a text is rejected, for each centroid's language and each class of length.

    Every text in `held` is measured whole and cut to many lengths, so limits
    for short texts do not need short documents.  Longer texts than those
    known have the limit of the longest.  A language without such texts has
    the lowest limits of the others; no limit is under `lowest`.
    """
    sent = held.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array(known.languages, object)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                cuts = [text[: 4 << i] for i in range(LENGTHS) if i == 0 or len(text) > 2 << i]
                counts = letter_counts(pa.array(cuts, pa.string()))
                counts = counts[counts.any(1)]
                cosine = (known.vectors(counts) @ known.centroids[names == lang].T).max(1, initial=0)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(length_class(counts)), pa.array(cosine)], ["lang", "length", "cosine"])

    rows = held.mapInArrow(measure, "lang string, length long, cosine double").toArrow()
    langs, lengths, cosines = np.array(rows["lang"].to_pylist(), object), rows["length"].to_numpy(), rows["cosine"].to_numpy()
    limits = {}
    for lang in set(langs):
        found = [cosines[(langs == lang) & (lengths == i)] for i in range(LENGTHS)]
        limits[lang] = np.maximum.accumulate([MARGIN * np.quantile(x, LOWEST) if len(x) else 0.0 for x in found])
    others = np.min(list(limits.values()), axis=0) if limits else np.zeros(LENGTHS)
    return np.maximum(lowest, np.stack([limits.get(lang, others) for lang in model.languages]))


def train(labelled: DataFrame, per_language: int = 400, clusters: int = 4, least_cosine: float = 0.05) -> LanguageModel:
    """Fit centroids on a bounded sample: about `per_language` documents of each language.

    `labelled` has `doc_id`, `text` and `lang`.  Only the samples' n-gram
    counts reach the driver.  A fifth of the sample is held back to learn how
    far texts of each language and length are from its centroids; documents
    further away, or below `least_cosine`, count as rejected.  Without labelled
    text the model knows no language and rejects everything.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                rows = [x.tobytes() for x in letter_counts(batch.column(1)).astype("f4")]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    sample, held = training_rows(labelled, per_language)
    rows = sample.mapInArrow(count, "lang string, counts binary").toArrow()
    langs = np.array(rows["lang"].to_pylist(), object)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "f4").reshape(-1, FEATURES).astype("f8")
    langs, counts = langs[counts.any(1)], counts[counts.any(1)]
    if not len(langs):
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros((0, LENGTHS)))
    order = np.lexsort((counts.sum(1), counts @ np.arange(FEATURES), langs.astype(str)))  # the sample arrives in any order
    langs, counts = langs[order], counts[order]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    vectors = unit_rows(np.log1p(counts) * weights)
    names, centres = [], []
    for lang in sorted(set(langs)):
        found = clustered(vectors[langs == lang], clusters)
        names += [lang] * len(found)
        centres.append(found)
    model = LanguageModel(names, np.concatenate(centres), weights, np.full((len(names), LENGTHS), least_cosine))
    model.least = least_cosines(held, model, least_cosine)
    return model


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of `docs`, then `found`: `lang` (null without letters), `score` (the cosine) and `rejected`.

    `found` comes as a struct in the last column, whatever names `docs` has.
    Predictions use the whole text and nothing else.  No shuffle.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    found = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    @F.pandas_udf(found)
    def identify(texts):
        import pandas as pd

        known, parts = sent.value, []
        whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for batch in small_batches(whole, column=0):
            for at in range(0, batch.num_rows, BATCH_ROWS):
                langs, scores, rejected = known.predict(batch.column(0).slice(at, BATCH_ROWS))
                parts.append(pd.DataFrame({"lang": langs, "score": scores, "rejected": rejected}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})

    return docs.withColumn("found", identify("text"))
