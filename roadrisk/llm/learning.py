"""Shared utilities for the text classifiers: bounded sampling of labelled texts and sparse logistic regression."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit, xxhash64

SAMPLE_SIZE = 20_000

_NEWTON_STEPS = 30
_SWEEPS = 40
_TOLERANCE = 1e-4


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for up to ``sample_size`` documents, sampled by id hash.

    Null labels and labels with no matching document are ignored. A document with several labels gets 1 if any is
    non-zero. Duplicate ids resolve to the lexicographically smallest text, with null text treated as empty.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    binary_labels = binary_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = binary_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def base_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of label 1, smoothed to be finite for a single class and 0 for empty input."""
    return math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010), which gives uninformative
    features a weight of exactly 0. Unless both classes are present, all weights are 0 and the intercept is
    :func:`base_log_odds`.
    """
    intercept = base_log_odds(labels)
    weights = np.zeros(features.shape[1])
    if len(np.unique(labels)) < 2:
        return intercept, weights
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(intercept + features @ weights)
        # The lower bound limits the step size when the classes are already well separated.
        hessians = np.maximum(probs * (1 - probs), np.abs(labels - probs) / 4) + 1e-9
        means = hessians @ features / hessians.sum()
        centred = features - means
        neg_gradient = (labels - probs) @ centred
        centred *= np.sqrt(hessians)[:, None]
        step = (
            _coordinate_descent(centred.T @ centred, neg_gradient, weights, penalty)
            - weights
        )
        intercept_step = (labels - probs).sum() / hessians.sum()
        intercept = intercept + intercept_step - means @ step
        weights = weights + step
        if max(abs(intercept_step), np.abs(step).max(initial=0)) < _TOLERANCE:
            break
    return float(intercept), weights


def _coordinate_descent(
    gram: np.ndarray, neg_gradient: np.ndarray, init_weights: np.ndarray, penalty: float
) -> np.ndarray:
    weights = init_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        active_set = np.flatnonzero(
            ((weights != 0) | (np.abs(neg_gradient) > penalty))
            & (gram.diagonal() > 1e-12)
        )
        for index in active_set:
            correlation = neg_gradient[index] + gram[index, index] * weights[index]
            weight = (
                math.copysign(max(abs(correlation) - penalty, 0), correlation)
                / gram[index, index]
            )
            neg_gradient -= gram[index] * (weight - weights[index])
            weights[index] = weight
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return weights
