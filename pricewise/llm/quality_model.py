"""Score text quality with a classifier learned from trusted examples and unlabelled text.

The model is fitted by non-negative positive-unlabelled learning (Kiryo et al., 2017):
unlabelled text stands in for bad text once the share of good text in it, the class
prior, is taken off.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "long_words", "short_words", "repeated_neighbours", "distinct_words",
    "top_word", "repeated_lines", "capitals", "digits", "symbols", "punctuation", "letters",
    "symbol_words",
)
_SYMBOL_BYTES = np.zeros(256, bool)
_SYMBOL_BYTES[list(b"#*$%&|<>{}[]\\^~=@_")] = True
_PUNCTUATION_BYTES = np.zeros(256, bool)
_PUNCTUATION_BYTES[list(b".,;:!?\"'()-/")] = True


def text_features(text: str | None) -> list[float]:
    """``FEATURES`` of a whole text; all zero for NULL or blank text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    chars = max(1, int(counts.sum() - counts[9:14].sum() - counts[32]))
    lines = [line for line in text.split("\n") if line]
    word_counts = Counter(words)
    capitals, lower = counts[65:91].sum(), counts[97:123].sum()
    return [
        float(np.log1p(n)),
        float(lengths.mean()),
        float((lengths > 15).mean()),
        float((lengths <= 3).mean()),
        sum(map(eq, words, words[1:])) / n,
        len(word_counts) / n ** 0.85,
        max(word_counts.values()) / (n + 10),
        1 - len(set(lines)) / max(1, len(lines)),
        float(capitals / max(1, capitals + lower)),
        float(counts[48:58].sum() / chars),
        float(counts[_SYMBOL_BYTES].sum() / chars),
        float(counts[_PUNCTUATION_BYTES].sum() / chars),
        float((capitals + lower + counts[128:].sum()) / chars),
        sum(c for w, c in word_counts.items() if not w[0].isalnum() and not w[-1].isalnum()) / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.maximum(np.column_stack([x, np.ones(len(x))]) @ self.hidden, 0)
        return np.column_stack([h, np.ones(len(h))]) @ self.output

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500,
    rate: float = 0.01, seed: int = 5,
) -> QualityModel:
    """Minimise the non-negative unbiased risk by full-batch Adam steps.

    risk = prior * E_p[loss(g)] + max(0, E_u[loss(-g)] - prior * E_p[loss(-g)]) with the
    logistic loss. While the second term is negative, the step undoes it instead, which
    keeps a flexible model from calling every unlabelled text bad.
    """
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0, 0.3, (both.shape[1] + 1, hidden))
    w2 = rng.normal(0, 0.3, hidden + 1)
    x = np.column_stack([np.clip((both - mean) / scale, -8, 8), np.ones(len(both))])
    n_p, n_u = len(positive), len(unlabelled)
    moments = [np.zeros_like(w1), np.zeros_like(w1), np.zeros_like(w2), np.zeros_like(w2)]
    for step in range(1, steps + 1):
        h = np.maximum(x @ w1, 0)
        g = np.column_stack([h, np.ones(len(h))]) @ w2
        good = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        bad_risk = np.logaddexp(0, g[n_p:]).mean() - prior * np.logaddexp(0, g[:n_p]).mean()
        slope = np.concatenate([-prior * good[:n_p] / n_p, good[n_p:] / n_u])
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:n_p] += prior * (good[:n_p] - 1) / n_p
        back = np.outer(slope, w2[:-1]) * (h > 0)
        grads = [x.T @ back + 1e-4 * w1, np.column_stack([h, np.ones(len(h))]).T @ slope + 1e-4 * w2]
        for i, (weight, grad) in enumerate(zip((w1, w2), grads)):
            m, v = moments[2 * i], moments[2 * i + 1]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w1, w2)


def _sample(ids: DataFrame, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` ids, the first in hash order: a uniform, repeatable sample."""
    return ids.select("doc_id").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = 20_000, seed: int = 5
) -> QualityModel | None:
    """Fit on at most ``max_rows`` trusted texts (``quality`` 1) and as many unlabelled ones.

    ``prior``, the share of good texts among ``docs``, is estimated from ``labels`` where
    it isn't given. Only the features of the sampled texts reach the Spark driver. Returns
    None where there are no trusted texts.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    if prior is None:
        prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    trusted = _sample(labels.where("quality = 1"), max_rows, seed).withColumn("trusted", F.lit(True))
    unlabelled = _sample(docs, max_rows, seed + 1).withColumn("trusted", F.lit(False))
    chosen = F.broadcast(trusted.unionByName(unlabelled))  # at most 2 * max_rows ids
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("trusted", features("text").alias("x"))
    sample = rows.toPandas()
    x = np.array(sample["x"].tolist(), dtype=float)
    is_trusted = sample["trusted"].to_numpy(dtype=bool)
    if not is_trusted.any() or is_trusted.all():
        return None
    order = np.lexsort(x.T)  # the same rows in any order give the same model
    x, is_trusted = x[order], is_trusted[order]
    return fit_positive_unlabelled(x[is_trusted], x[~is_trusted], min(max(prior, 0.01), 0.99), seed=seed)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, 0 to 1 and higher for better text, to every document.

    Reads the whole ``text`` and nothing else; a NULL or blank text gets the score of its
    zero features. Without a model every score is 0.5, which keeps every document. A
    column named ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
            yield pd.Series(model.scores(features))

    return docs.withColumn("score", score("text"))
