"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed byte n-grams.  Each language's
vectors fall into a few clusters; a text gets the language of the centroid with
the highest cosine, and is rejected if it is too far from all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ngrams import bounded_sample, letters_only, ngram_counts, scored, texts_with_ngram

SIZES, BITS = (1, 2, 3), 12
UNKNOWN = "und"


def letter_ngrams(text: bytes) -> np.ndarray:
    """N-gram counts of the text's letters; digits, symbols and punctuation say nothing about its language."""
    return ngram_counts(letters_only(text), SIZES, BITS)


@dataclass
class LanguageModel:
    """Languages of the centroids, the centroids as rows, n-gram weights, and the least cosine per centroid."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / max(np.linalg.norm(v), 1e-12)

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from all centroids."""
        if not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids @ self.vector(letter_ngrams(text))
        best = int(np.argmax(near))
        return self.languages[best], float(np.clip(near[best], 0.0, 1.0)), bool(near[best] < self.least[best])


def _clusters(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids by spherical k-means, started from vectors far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(count, len(vectors)):
        far = int(np.argmin((vectors @ centroids.T).max(axis=1)))
        centroids = np.vstack([centroids, vectors[far]])
    for _ in range(10):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_languages(rows: DataFrame, clusters: int = 4, texts_per_language: int = 400) -> LanguageModel:
    """Fit centroids on rows of ``id``, binary ``text`` and ``label``.

    N-gram weights come from all rows, centroids from at most
    ``texts_per_language`` texts of each language.  Rows without a text or label
    are left out; without any row the model knows no language.
    """
    rows = rows.where("text is not null and label is not null")
    counts = texts_with_ngram(rows, letter_ngrams, BITS)
    total = sum(counts.values(), np.zeros(1 << BITS))
    weights = np.log((1 + total.max()) / (1 + total)) + 0.1
    model = LanguageModel([], np.zeros((0, 1 << BITS)), weights, np.zeros(0))
    languages, centroids, least = [], [], []
    for language, texts in sorted(bounded_sample(rows, texts_per_language, letter_ngrams).items()):
        counts = np.zeros((len(texts), 1 << BITS))
        for row, (slots, found) in zip(counts, texts, strict=True):
            row[slots] = found
        vectors = np.array([model.vector(row) for row in counts])
        found = _clusters(vectors, clusters)
        nearest = (vectors @ found.T).max(axis=1)
        languages += [language] * len(found)
        centroids.append(found)
        least += [float(np.quantile(nearest, 0.01)) / 3] * len(found)
    if languages:
        model = LanguageModel(languages, np.vstack(centroids), weights, np.array(least))
    return model


def identify_languages(texts: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """``id``, ``language``, ``score`` (cosine, 0 to 1) and ``rejected`` for every row.

    Texts that are null or have no letter are ``und`` with score 0, and rejected.
    ``rejected`` also marks texts unlike any language of the model.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.when(
        F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).cast("binary").alias("text"))

    def predict(text: bytes) -> tuple[str, float, bool]:
        return model.predict(text) if text else (UNKNOWN, 0.0, True)

    kind = rows.schema["id"].dataType.simpleString()
    return scored(rows, predict, f"id {kind}, language string, score double, rejected boolean",
                  [pa.string(), pa.float64(), pa.bool_()])
