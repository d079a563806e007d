"""A quality classifier: regularised quadratic discriminant analysis on statistics of whole documents.

Each text is reduced to a few statistics, transformed so that they spread evenly: shares become log odds, counts
logarithms. For each class, a bounded sample of labelled documents gives the mean and the covariance. The
covariance is shrunk towards its diagonal and factored once by Cholesky, and a document's score is the probability
that follows from the difference of the two log densities.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from landfall.llm.labelled import features_of, sampled, score_column, training_labels

SHRINKAGE = 0.1
#: Added to every variance, so that a statistic that never varies in a class can still be compared.
FLOOR = 0.05
#: The most labelled texts that a model is learned from.
LABELLED_TEXTS = 20_000
#: Each text is judged as if so many words of ordinary prose stood before it, so that a few words alone are not odd.
PRIOR_WORDS = 10
#: Letters in a word of ordinary prose, and the shares there of what the other statistics count.
PROSE_LETTERS = 5
PROSE = {
    "distinct_words": 0.8, "repeated_words": 0.01, "short_words": 0.3, "marked_words": 0.01, "bare_marks": 0.01,
    "capitals": 0.03, "marks": 0.03, "digits": 0.01,
}


def _kinds() -> np.ndarray:
    """The kind of each byte of UTF-8 text: 1 small letter or other, 2 capital, 3 digit, 4 mark, 0 white space."""
    kinds = np.ones(256, np.uint8)
    for low, high, kind in ((0x00, 0x20, 0), (0x21, 0x2F, 4), (0x30, 0x39, 3), (0x3A, 0x40, 4), (0x41, 0x5A, 2), (0x5B, 0x60, 4), (0x7B, 0x7E, 4)):
        kinds[low : high + 1] = kind
    return kinds


KINDS = _kinds()
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text: mean word length, then the shares in the order of ``PROSE``."""
    words = text.split()
    kinds = np.bincount(KINDS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)], minlength=5)
    solid, n = int(kinds[1:].sum()), len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    stripped = np.fromiter((len(w.rstrip(MARKS)) for w in words), np.int64, n)
    counts = (
        (len(set(words)), n),
        (sum(map(str.__eq__, words, words[1:])), n),
        (int((lengths <= 3).sum()), n),
        (int((lengths - stripped >= 2).sum()), n),
        (int((stripped == 0).sum()), n),
        (int(kinds[2]), solid),
        (int(kinds[4]), solid),
        (int(kinds[3]), solid),
    )
    values = [math.log((lengths.sum() + PRIOR_WORDS * PROSE_LETTERS) / (n + PRIOR_WORDS))]
    for (part, whole), share, letters in zip(counts, PROSE.values(), (1,) * 5 + (PROSE_LETTERS,) * 3, strict=True):
        prior = PRIOR_WORDS * letters
        values.append(math.log((part + prior * share) / (whole - part + prior * (1 - share))))
    return values


class ClassDensity(NamedTuple):
    """A normal distribution of statistics, with its share of all texts."""

    mean: np.ndarray
    unscale: np.ndarray  # the inverse of the covariance's Cholesky factor
    log_weight: float

    @classmethod
    def fit(cls, rows: np.ndarray, share: float) -> ClassDensity:
        covariance = np.atleast_2d(np.cov(rows.T, bias=True))
        spread = np.diag(np.diag(covariance))
        factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * spread + FLOOR * np.eye(len(spread)))
        return cls(rows.mean(axis=0), np.linalg.inv(factor), math.log(share) - float(np.log(np.diag(factor)).sum()))

    def log_density(self, values: np.ndarray) -> float:
        distance = self.unscale @ (values - self.mean)
        return self.log_weight - float(distance @ distance) / 2


class QualityModel(NamedTuple):
    """The densities of bad and good texts; without examples of both, the share of good ones is every text's score."""

    bad: ClassDensity | None
    good: ClassDensity | None
    share: float

    def scorer(self) -> Callable[[str], float]:
        if self.bad is None or self.good is None:
            return lambda text: self.share

        def score(text: str) -> float:
            values = np.array(text_statistics(text))
            odds = self.good.log_density(values) - self.bad.log_density(values)
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

        return score


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text", labelled_texts: int = LABELLED_TEXTS
) -> QualityModel:
    """Learn from at most ``labelled_texts`` documents labelled 1 (good) or 0, none of them held out.

    ``docs`` and ``labels`` share the column ``doc_id``. If labels of one class are missing, every text scores
    the share of good ones; 0.5 without any label.
    """
    found = features_of(docs, sampled(training_labels(labels, label_col), labelled_texts), text_col, text_statistics, "array<double>")
    values, label = np.array(found["features"].to_pylist()), found["label"].to_numpy()
    share = float(label.mean()) if len(label) else 0.5
    if share in (0.0, 1.0) or not len(label):
        return QualityModel(None, None, share)
    return QualityModel(ClassDensity.fit(values[label == 0], 1 - share), ClassDensity.fit(values[label == 1], share), share)


def quality(model: QualityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that each whole text is good. A null text is scored like an empty one."""
    return score_column(model.scorer, text)
