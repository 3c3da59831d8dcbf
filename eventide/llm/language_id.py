"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter trigrams, hashed into a fixed number of
places, weighted by TF-IDF and scaled to length one. Each language's training
texts are clustered into a few centroids, so that a language of several styles
is not one blurred average. A text takes the language of the most similar
centroid; one that is farther from it than its training texts were is marked
as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, remainder, sample_classes
from eventide.llm.textblocks import mix

PLACES = 1 << 14
BLOCK_CHARS = 1 << 20


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of a text's letter trigrams and how often each occurs.

    Anything but letters separates words; trigrams reach over a word's borders.
    A long text is taken in pieces that overlap by a trigram, and counted whole.
    """
    total = np.zeros(PLACES, np.int64)
    for start in range(0, max(len(text), 1), BLOCK_CHARS):
        piece = text[start:start + BLOCK_CHARS + 2].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        # ASCII signs and digits are blanks; other scripts' letters lie above.
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 192)), np.uint64(32), codes)
        grams = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
        grams = grams[(codes[1:-1] != 32)]
        total += np.bincount((mix(grams) >> np.uint64(50)).astype(np.int64), minlength=PLACES)
    places = np.flatnonzero(total)
    return places, total[places]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    owners: np.ndarray
    """Index into ``languages`` for each centroid."""
    centroids: np.ndarray
    """Places by centroids, so that a text reads whole rows."""
    idf: np.ndarray
    reach: np.ndarray
    """Least similarity to its centroid that a text of the language has."""

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        places, counts = trigram_counts(text)
        weights = (1 + np.log(counts)) * self.idf[places]
        return places, weights / max(np.linalg.norm(weights), 1e-12)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too far to trust."""
        places, weights = self.vector(text)
        similar = weights @ self.centroids[places]
        best = int(similar.argmax())
        return (self.languages[self.owners[best]], float(np.clip(similar[best], 0, 1)),
                bool(similar[best] < self.reach[best]))


def cluster(vectors: np.ndarray, count: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from the farthest-first vectors: centroids and each vector's cluster."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == k].sum(0) for k in range(len(centroids))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-12), centroids)
    return centroids, (vectors @ centroids.T).argmax(1)


def fit_languages(texts: pd.DataFrame, centroids: int, reject: float) -> LanguageModel:
    """A model from rows ``(text, lang)``; ``reject`` is the share of them outside its reach."""
    counted = [trigram_counts(text) for text in texts.text]
    seen = np.zeros(PLACES)
    for places, _ in counted:
        seen[places] += 1
    idf = np.log((1 + len(texts)) / (1 + seen)) + 1
    languages, owners, centers, reach = sorted(texts.lang.unique()), [], [], []
    for number, language in enumerate(languages):
        rows = np.flatnonzero((texts.lang == language).to_numpy())
        vectors = np.zeros((len(rows), PLACES), np.float32)
        for row, text in enumerate(rows):
            places, counts = counted[text]
            vectors[row, places] = (1 + np.log(counts)) * idf[places]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        found, own = cluster(vectors, centroids)
        similar = (vectors * found[own]).sum(1)
        for k in range(len(found)):
            inside = similar[own == k]
            owners.append(number)
            centers.append(found[k])
            reach.append(float(np.quantile(inside, reject)) if len(inside) else 1.0)
    return LanguageModel(tuple(languages), np.array(owners), np.stack(centers, 1).astype(np.float32),
                         idf, np.array(reach))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(labelled: DataFrame, per_language: int = 400, centroids: int = 4,
                         reject: float = 0.01) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language of ``(doc_id, text, lang)``.

    Rows without a language or a letter are left out. None if nothing is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sample = sample_classes(usable, "doc_id", "lang", per_language)
    texts = sample.select("text", "lang").toPandas()
    return fit_languages(texts, centroids, reject) if len(texts) else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``language`` (``name, score, rejected``) for the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    without a model. ``rejected`` marks texts farther from their language than
    nearly all of its training texts; they keep the nearest language's name.
    """
    unknown = ("und", 0.0, True)

    @F.pandas_udf("name string, score double, rejected boolean")
    def nearest(texts: pd.Series, letters: pd.Series) -> pd.DataFrame:
        rows = [model.predict(text) if known and model else unknown
                for text, known in zip(texts, letters)]
        return pd.DataFrame(rows, columns=["name", "score", "rejected"])

    return docs.withColumn("language", nearest("text", has_letter(F.col("text"))))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    named = identify_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        "language.score", "language.rejected")
