"""A quality classifier that asks which text compresses a document better.

Two zstandard dictionaries are built, from good and from bad labelled text. A
document is cut into chunks that are compressed with each dictionary. The
difference of the summed sizes, divided by their sum, says which kind of text it
resembles; the compressed share of its bytes tells text that merely repeats
itself, which either dictionary compresses well. A logistic curve over both,
fitted on other labelled documents, gives the chance that the document is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, remainder, sample_classes

CHUNK_BYTES = 2048
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
# Ordinary text, of which this many bytes are mixed into every document's figures.
SMOOTHING, ORDINARY_SHARE = 64, 0.35


def chunks(text: str) -> list[bytes]:
    """The whole text in pieces short enough for the dictionaries to matter in each."""
    raw = text.encode()
    return [raw[at:at + CHUNK_BYTES] for at in range(0, len(raw), CHUNK_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_dict_id=False)


def compressed_sizes(text: str, dictionary: bytes) -> int:
    """Bytes that the text's chunks take with a dictionary, without the empty frames."""
    compressor = _compressor(dictionary)
    frame = len(compressor.compress(b""))
    return sum(len(compressor.compress(chunk)) - frame for chunk in chunks(text))


def features(text: str, good: bytes, bad: bytes) -> np.ndarray:
    """Normalised size difference, compressed share, and their squares and product.

    Some bytes of ordinary text are added to each, so that a few words decide little.
    """
    with_good, with_bad = compressed_sizes(text, good), compressed_sizes(text, bad)
    difference = (with_bad - with_good) / (with_bad + with_good + 2 * ORDINARY_SHARE * SMOOTHING)
    share = (with_good + ORDINARY_SHARE * SMOOTHING) / (len(text.encode()) + SMOOTHING)
    return np.array([difference, share, np.log(share), difference ** 2, share ** 2,
                     difference * share])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    """One for each feature, then the constant."""

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that a text is good."""
        scaled = (features(text or "", self.good, self.bad) - self.center) / self.spread
        return float(chance(np.append(scaled, 1) @ self.weights))


def chance(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_logistic(x: np.ndarray, labels: np.ndarray, trust: np.ndarray, pull: float = 0.3,
                 steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression by Newton's method with shortened steps."""
    def loss(weights: np.ndarray) -> float:
        margin = np.where(labels == 1, 1, -1) * (x @ weights)
        return (trust * np.logaddexp(0, -margin)).sum() + pull / 2 * (weights ** 2).sum()

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = chance(x @ weights)
        gradient = x.T @ (trust * (labels - p)) - pull * weights
        curve = (x * (trust * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def fit_quality(texts: pd.DataFrame, share: float) -> QualityModel:
    """A model from rows ``(text, quality)`` in any order: half for dictionaries, half to calibrate.

    ``share`` is how many of all documents are good.
    """
    half = np.arange(len(texts)) % 2 == 0

    def dictionary(label: int) -> bytes:
        pieces = [piece for text in texts.text[half & (texts.quality == label)]
                  for piece in chunks(text)]
        # Take as many whole pieces as fit, evenly from all texts.
        fits = max(1, DICTIONARY_BYTES // CHUNK_BYTES)
        picked = np.linspace(0, len(pieces) - 1, min(fits, len(pieces))).astype(int)
        return b"".join(pieces[i] for i in picked) or b"\0" * 8

    good, bad = dictionary(1), dictionary(0)
    rest = texts[~half]
    x = np.stack([features(text, good, bad) for text in rest.text])
    center, spread = x.mean(0), np.maximum(x.std(0), 1e-9)
    labels = rest.quality.to_numpy(float)
    rate = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    trust = np.where(labels == 1, share / rate, (1 - share) / (1 - rate))
    scaled = np.column_stack([(x - center) / spread, np.ones(len(x))])
    return QualityModel(good, bad, center, spread, fit_logistic(scaled, labels, trust))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1500
                        ) -> QualityModel | None:
    """Fit on about ``per_class`` documents of each label in ``labels`` ``(doc_id, quality)``.

    Labels that are null, and documents without text, are left out. None if a
    class is then empty.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    picked = sample_classes(known, "doc_id", "quality", per_class)
    # The sample is bounded by per_class, so it fits into every task.
    texts = (docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(picked), "doc_id")
             .toPandas().sort_values("doc_id", key=lambda ids: ids * 2654435761 % 2**32))
    if texts.quality.nunique() < 2:
        return None
    share = known.where("quality = 1").count() / max(known.count(), 1)
    return fit_quality(texts, share)


def quality_of(text: str, model: QualityModel | None) -> Column:
    """Score of a text column, whole texts; null and empty texts score alike.

    Without a model every text scores 0.5.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) if model else 0.5 for text in texts], dtype=float)

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score``, see :func:`quality_of`; it replaces a column of that name."""
    return docs.withColumn("quality_score", quality_of("text", model))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document, learning from the labels of four fifths of them; the rest is held out."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(remainder("doc_id", 5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
