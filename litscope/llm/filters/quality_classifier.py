"""Document quality scoring using hierarchical empirical Bayes.

A classifier gives a likelihood ratio for each text independently. The prior is the rate of good documents under
the same path, shrunk toward the host rate, which is in turn shrunk toward the corpus rate. Shrinkage strength is
estimated from the variance between paths and between hosts, so a small site stays close to its parent's rate and a
large site relies mostly on its own data.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.llm.filters.training import Logistic, labelled_sample
from litscope.llm.support.documents import bytes_or_empty
from litscope.llm.support.staging import stage
from litscope.llm.support.workers import apply_to_rows
from litscope.scale.joins import lookup_join
from litscope.scale.sizing import spread

# Score assigned to every text when there is no training data.
DEFAULT_SCORE = 0.9
# Bounds on the parent rate's weight, in documents. The maximum applies when there is no between-group variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e12

_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(members))
        for members in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.whitespace.encode(),
            string.punctuation.encode(),
            b".,",
            b"aeiou",
            range(128, 256),
        )
    ],
    float,
)


def _extract_features(text: bytes) -> np.ndarray:
    """Return length, repetition, layout and character class features, followed by their square roots."""
    word_counts = Counter(text.lower().split())
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes = max(1, len(text))
    n_words = max(1, word_counts.total())
    n_lines = max(1, len(lines))
    features = np.array(
        [
            math.log(n_words),
            1 / n_words,
            math.log(n_bytes / n_words),
            len(word_counts) / n_words,
            max(word_counts.values(), default=0) / n_words,
            min(1, len(zlib.compress(text, 1)) / n_bytes),
            len(set(lines)) / n_lines,
            sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
            *_BYTE_CLASSES
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes,
        ]
    )
    return np.concatenate((features, np.sqrt(features)))


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier and the fraction of good examples in its training data."""

    classifier: Logistic
    good_share: float

    def log_odds(self, text: bytes) -> float:
        """Return the log-odds that the text is good, without host or path priors."""
        return float(self.classifier.log_odds(_extract_features(text)))


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Train on the text of at most ``max_examples`` documents. ``labels`` has ``doc_id`` and ``label`` (1: good)."""
    features = apply_to_rows(_extract_features, "array<double>", bytes_or_empty("text"))
    sample = labelled_sample(documents, labels, max_examples)
    examples = sample.select(
        F.xxhash64("text", "label").alias("order"), "label", features.alias("features")
    )
    table = examples.toArrow().sort_by("order")
    inputs = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_extract_features(b"")))
    )
    targets = table["label"].to_numpy()
    good_share = float(targets.sum() + DEFAULT_SCORE) / (len(targets) + 1)
    return QualityModel(Logistic.fit(inputs, targets, DEFAULT_SCORE), good_share)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercased host and first path segment, or nulls if it cannot be parsed."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    probability = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(probability / (1 - probability))


def _shrinkage_strength(
    ss_within: float,
    ss_between: float,
    n_rows: int,
    n_groups: int,
    n_parents: int,
    size_correction: float,
) -> float:
    """Estimate the ratio of within-group to between-group variance from one-way ANOVA sums of squares."""
    if n_rows == n_groups or n_groups == n_parents:
        return MAX_STRENGTH
    var_within = ss_within / (n_rows - n_groups)
    var_between = (ss_between - var_within * (n_groups - n_parents)) / (
        n_rows - size_correction
    )
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the shrinkage strengths for hosts and paths."""
    totals = host_stats.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "good", "squares", "n_paths", "by_path", "path_crowding")
        ),
        F.count("*").alias("n_hosts"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("by_host"),
        (F.sum(F.col("n") ** 2) / F.sum("n")).alias("host_crowding"),
    ).first()
    if not totals.n:
        return DEFAULT_SCORE, MAX_STRENGTH, MAX_STRENGTH
    n = totals.n
    ss_total = totals.squares
    ss_path = totals.by_path
    ss_host = totals.by_host
    return (
        totals.good / n,
        _shrinkage_strength(
            ss_total - ss_host,
            ss_host - totals.good**2 / n,
            n,
            totals.n_hosts,
            1,
            totals.host_crowding,
        ),
        _shrinkage_strength(
            ss_total - ss_path,
            ss_path - ss_host,
            n,
            totals.n_paths,
            totals.n_hosts,
            totals.path_crowding,
        ),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Score each document's full text, using priors from the other documents under its host and path.

    Returns one row per input row: ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, ``host_prior``,
    ``path_prior``, the combined ``score``, and ``kept`` (score >= 0.5). Each document is left out of its own priors,
    and duplicate rows count as separate documents. A null text, host or path is treated as an empty string.
    """
    predictions = spread(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        apply_to_rows(model.log_odds, "double", bytes_or_empty("text")).alias(
            "log_odds"
        ),
    )
    predictions = stage(predictions)
    text_score = _sigmoid(F.col("log_odds"))
    path_stats = stage(
        predictions.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum(text_score).alias("path_good"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("n"),
            F.sum("path_good").alias("good"),
            F.sum("squares").alias("squares"),
            F.count("*").alias("n_paths"),
            F.sum(F.col("path_good") ** 2 / F.col("path_n")).alias("by_path"),
            (F.sum(F.col("path_n") ** 2) / F.sum("path_n")).alias("path_crowding"),
        )
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = stage(
        lookup_join(
            path_stats.drop("squares"), host_stats.select("host", "n", "good"), ["host"]
        )
    )

    host_prior = (F.col("good") - text_score + host_strength * corpus_rate) / (
        F.col("n") - 1 + host_strength
    )
    path_prior = (F.col("path_good") - text_score + path_strength * host_prior) / (
        F.col("path_n") - 1 + path_strength
    )
    score = _sigmoid(
        F.col("log_odds") - _logit(F.lit(model.good_share)) + _logit(path_prior)
    )
    score_cols = {
        "text_score": text_score,
        "host_prior": host_prior,
        "path_prior": path_prior,
        "score": score,
    }
    scored = lookup_join(predictions, site_stats, ["host", "path"]).withColumns(
        score_cols
    )
    return scored.select(
        "doc_id", "host", "path", *score_cols, (F.col("score") >= 0.5).alias("kept")
    )
