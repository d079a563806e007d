"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Unlabelled texts are a mixture: a known share of them, the class prior, is toxic too. The risk of calling
unlabelled texts toxic, less what toxic ones among them contribute, estimates the risk on clean texts. That
difference can't be negative; when training drives it below zero, the model has begun to fit single examples, and
the step goes the other way (non-negative positive-unlabelled learning).

A text is described by its distinct words and their beginnings, hashed. Only features that occur in several toxic
texts and are clearly more frequent there enter the model.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from landfall.llm.labelled import features_of, held_out, sampled, score_column, training_labels

#: The most texts of either kind that a model is learned from.
TOXIC_TEXTS, UNLABELLED_TEXTS = 2_000, 8_000
FEATURES = 1 << 18
PREFIXES = range(3, 8)
#: A feature enters the model if so many toxic texts have it and it is so much more frequent there.
LEAST_TEXTS, LEAST_LIFT = 3, 4.0
STEPS, RATE, PENALTY = 300, 0.1, 1e-4
#: A text of fewer distinct words is weighed as if it had so many.
LEAST_WORDS = 20
WORD = re.compile(r"\w+")
REMEMBERED = 500_000


def word_features(word: str) -> list[int]:
    return [xxh32_intdigest(f) % FEATURES for f in (f"{word} ", *(word[:n] for n in PREFIXES if n <= len(word)))]


def weight(count: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """How much a feature counts that ``count`` of the text's distinct ``words`` have."""
    return np.sqrt(count / np.maximum(words, LEAST_WORDS)) * 10


def text_features(text: str) -> bytes:
    """The number of distinct words, then the features of a text and how many of its words have each, packed."""
    words = set(WORD.findall(text.lower()))
    features, counts = np.unique([f for w in words for f in word_features(w)], return_counts=True)
    return np.concatenate([[len(words)], features, counts]).astype("<u4").tobytes()


class ToxicityModel(NamedTuple):
    """A linear model: the weight of each feature that has one, and what a text without any scores as log odds."""

    weights: dict[int, float]
    bias: float

    def scorer(self) -> Callable[[str], float]:
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str) -> float:
            words = set(WORD.findall(text.lower()))
            if len(known) > REMEMBERED:
                known.clear()
            for word in words.difference(known):
                known[word] = tuple(f for f in word_features(word) if f in self.weights)
            found: dict[int, int] = {}
            for features in filter(None, map(known.__getitem__, words)):
                for f in features:
                    found[f] = found.get(f, 0) + 1
            total = sum(self.weights[f] * float(weight(np.float64(n), len(words))) for f, n in sorted(found.items()))
            odds = total + self.bias
            return 0.0 if odds < -500 else float(1 / (1 + np.exp(-odds)))

        return score


def fit(toxic: list[bytes], unlabelled: list[bytes], prior: float) -> ToxicityModel:
    """Minimise the non-negative risk over packed features of both kinds of texts. ``prior``: toxic among unlabelled."""
    if not toxic or not unlabelled:
        return ToxicityModel({}, -np.inf)
    texts = [np.frombuffer(t, "<u4") for t in (*toxic, *unlabelled)]
    is_toxic = np.arange(len(texts)) < len(toxic)
    with_feature = np.zeros((2, FEATURES), np.int64)
    for kind, text in zip(is_toxic.astype(int), texts, strict=True):
        with_feature[kind, text[1 : 1 + len(text) // 2]] += 1
    lift = with_feature[1] / len(toxic) * len(unlabelled) / (with_feature[0] + 1)
    used = (with_feature[1] >= LEAST_TEXTS) & (lift >= LEAST_LIFT)

    entries = []
    for number, packed in enumerate(texts):
        features, counts = packed[1:].reshape(2, -1)
        kept = used[features]
        entries.append((np.full(kept.sum(), number), features[kept], weight(counts[kept], int(packed[0]))))
    text, chosen, value = map(np.concatenate, zip(*entries, strict=True))
    names, column = np.unique(chosen, return_inverse=True)

    weights, mean, spread = np.zeros(len(names) + 1), np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    weights[-1] = -2.0
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))
    for step in range(1, STEPS + 1):
        odds = np.bincount(text, weights[column] * value, len(texts)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        as_clean = share * np.where(is_toxic, -1, 1)
        clean_risk = as_clean @ np.logaddexp(0, odds)
        slope = as_clean * chance - share * is_toxic * (1 - chance) if clean_risk >= 0 else -as_clean * chance
        gradient = np.append(np.bincount(column, slope[text] * value, len(names)), slope.sum())
        gradient[:-1] += PENALTY * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text", prior: float | None = None,
    toxic_texts: int = TOXIC_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS,
) -> ToxicityModel:
    """Learn from at most ``toxic_texts`` texts labelled 1 and ``unlabelled_texts`` texts whose labels are not looked at.

    ``docs`` and ``labels`` share the column ``doc_id``. Held-out documents take no part. ``prior`` is the share of
    toxic texts among all; by default that among the labels. Without any toxic text, every score is 0.
    """
    known = training_labels(labels, label_col)
    if prior is None:
        prior = known.agg(F.avg("label")).first()[0] or 0.0
    toxic = sampled(known.filter("label = 1").select("doc_id"), toxic_texts)
    anyone = docs.select("doc_id").dropna().filter(~held_out(F.col("doc_id")))
    found = [
        features_of(docs, ids, text_col, text_features, "binary")["features"].to_pylist()
        for ids in (toxic, sampled(anyone, unlabelled_texts))
    ]
    return fit(*found, prior)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that each whole text is toxic. A null text is scored like an empty one."""
    return score_column(model.scorer, text)
