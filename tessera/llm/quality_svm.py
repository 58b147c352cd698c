"""Text quality by a linear support vector machine over naive Bayes features.

The indicators of a text's n-grams are scaled by the log-count ratio of the two
classes, which is what naive Bayes would weigh them with.  A linear model with
hinge loss is fitted to these by dual coordinate descent, and its margins are
turned into probabilities on texts that the fit did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ngrams import bounded_sample, ngram_counts, scored, texts_with_ngram

SIZES, BITS = (1, 2, 3, 4), 14


def text_ngrams(text: bytes | None) -> np.ndarray:
    return ngram_counts(text, SIZES, BITS)


@dataclass
class QualityModel:
    """Weight of each n-gram's indicator, bias, and slope and shift of the probability."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, text: bytes) -> float:
        there = np.flatnonzero(text_ngrams(text))
        return float(self.weights[there].sum()) / max(1.0, len(there)) ** 0.5 + self.bias

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -30, 30))))


def hinge_fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, cost: float = 1.0,
              epochs: int = 15) -> np.ndarray:
    """Weights of an L2-regularised linear model with hinge loss; the last one is the bias.

    ``features`` holds positions and values of each example's non-zero features.
    """
    weights, alphas = np.zeros(size + 1), np.zeros(len(features))
    norms = [float(v @ v) + 1.0 for _, v in features]
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(len(features)):
            at, values = features[i]
            gradient = labels[i] * (weights[at] @ values + weights[-1]) - 1
            new = min(max(alphas[i] - gradient / norms[i], 0.0), cost)
            if new != alphas[i]:
                step = (new - alphas[i]) * labels[i]
                weights[at] += step * values
                weights[-1] += step
                alphas[i] = new
    return weights


def _probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by Newton steps."""
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        g = np.array([((p - good) * margins).sum() + 0.01 * slope, (p - good).sum()])
        w = p * (1 - p) + 1e-6
        h = np.array([[(w * margins**2).sum() + 0.01, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-6]])
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(h, g), -2, 2)
    return float(max(slope, 0.0)), float(shift)


def fit_quality(rows: DataFrame, texts_per_class: int = 2000) -> QualityModel:
    """Fit on rows of ``id``, binary ``text`` and ``label`` ("1" for good, "0" for bad).

    Log-count ratios come from all rows, the linear model from at most
    ``texts_per_class`` texts of each class.  With one class only, every text
    gets that class's smoothed share as its score.
    """
    rows = rows.where("text is not null and label in ('0', '1')")
    counts = texts_with_ngram(rows, text_ngrams, BITS)
    sample = bounded_sample(rows, texts_per_class, text_ngrams)
    size = 1 << BITS
    if len(sample) < 2:
        share = (len(sample.get("1", [])) + 1) / (sum(map(len, sample.values())) + 2)
        return QualityModel(np.zeros(size), shift=float(np.log(share / (1 - share))))
    good, bad = (counts.get(label, np.zeros(size)) + 1 for label in ("1", "0"))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    slots = [at for label in ("0", "1") for at, _ in sample[label]]
    features = [(at, ratio[at] / max(1.0, len(at)) ** 0.5) for at in slots]
    labels = np.repeat([-1.0, 1.0], [len(sample["0"]), len(sample["1"])])
    held = np.arange(len(slots)) % 4 == 0
    fitted = hinge_fit([f for f, h in zip(features, held, strict=True) if not h], labels[~held], size)
    margins = np.array([fitted[at] @ v + fitted[-1] for (at, v), h in zip(features, held, strict=True) if h])
    slope, shift = _probability(margins, (labels[held] > 0).astype(float))
    return QualityModel(fitted[:-1] * ratio, float(fitted[-1]), slope, shift)


def score_quality(texts: DataFrame, id_col: str, text_col: str, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) for every row; null texts score as empty ones."""
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return scored(rows, lambda text: (model.score(text),), f"id {kind}, score double", [pa.float64()])
