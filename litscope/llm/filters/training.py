"""Bounded sampling of labelled documents, and logistic regression for small feature sets."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.support.documents import text_or_empty
from litscope.llm.support.staging import stage

_RIDGE_PENALTY = 0.1
_TOLERANCE = 1e-8


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct (``text``, ``label``) pairs, deterministically by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with both counts as 1.
    If an id has several texts, the lexicographically smallest is used.
    """
    sampled_labels = stage(
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return stage(
        documents.select("doc_id", text_or_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for a feature vector or matrix."""
        return features @ self.weights + self.intercept

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, prior: float) -> "Logistic":
        """Minimise the ridge-penalised log loss using damped Newton steps.

        Adds a pseudo-example at the feature means with the label ``prior``. This ensures a solution exists even
        with only one class, and makes the model predict ``prior`` when there are no examples.
        """
        mean = features.sum(axis=0) / max(1, len(features))
        centred = np.vstack((features, mean)) - mean
        scale = np.maximum(centred.std(axis=0), 1e-6)
        inputs = np.column_stack((centred / scale, np.ones(len(centred))))
        targets = np.append(labels, prior)
        penalty = np.append(np.full(len(scale), _RIDGE_PENALTY), 0)

        def loss(params: np.ndarray) -> float:
            log_odds = inputs @ params
            return (
                np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
                + penalty @ params**2 / 2
            )

        params, improvement = np.zeros(len(penalty)), np.inf
        while improvement > _TOLERANCE:
            previous_loss = loss(params)
            predicted = sigmoid(inputs @ params)
            hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + np.diag(
                penalty + _TOLERANCE
            )
            step = np.linalg.solve(
                hessian, inputs.T @ (predicted - targets) + penalty * params
            )
            while loss(params - step) > previous_loss:
                step /= 2
            params -= step
            improvement = previous_loss - loss(params)
        weights = params[:-1] / scale
        return cls(weights, float(params[-1] - weights @ mean))
