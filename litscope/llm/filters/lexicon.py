"""Per-token log-odds of toxic versus clean text under a Dirichlet prior (Monroe, Colaresi and Quinn, 2008).

In a large vocabulary some terms correlate with a class by chance, so log-odds are shrunk according to the strength
of the evidence. Tokens with the same prefix share a stem, which provides a backoff for rare and unseen tokens.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from litscope.llm.filters.training import sigmoid

# Dirichlet pseudocount per term, split between the classes in the term's expected proportions.
PRIOR_COUNT = 1.0
STEM_LENGTH = 4

# Must match the seed of Spark's ``xxhash64``.
_SEED = 42


class LogOdds(NamedTuple):
    """Log-odds lookup table keyed by sorted 64-bit term hashes, to keep memory use low on each worker."""

    hashes: np.ndarray
    values: np.ndarray

    def of(self, terms: Sequence[str]) -> np.ndarray:
        """Look up each term's log-odds, returning NaN for unknown terms."""
        if not len(self.hashes):
            return np.full(len(terms), np.nan)
        digests = map(xxhash.xxh64_intdigest, map(str.encode, terms), repeat(_SEED))
        hashes = np.fromiter(digests, np.uint64, len(terms)).view(np.int64)
        indices = self.hashes[:-1].searchsorted(hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], np.nan)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of all tokens and stems seen in training."""

    tokens: LogOdds
    stems: LogOdds

    def log_odds(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-odds. Unseen tokens fall back to their stem, or to 0 if the stem is also unseen."""
        log_odds = self.tokens.of(tokens)
        if unseen := np.flatnonzero(np.isnan(log_odds)).tolist():
            log_odds[unseen] = np.nan_to_num(
                self.stems.of([tokens[index][:STEM_LENGTH] for index in unseen])
            )
        return log_odds


class _Counts(NamedTuple):
    clean: np.ndarray
    toxic: np.ndarray
    share: np.ndarray
    """Expected toxic fraction of each term's count, assuming the term is neutral."""

    def without_one(self, label: int | None) -> "_Counts":
        """Return leave-one-out counts, removing one text with this label from each term's count."""
        clean, toxic = (
            np.maximum(count - (class_id == label), 0)
            for class_id, count in enumerate((self.clean, self.toxic))
        )
        return _Counts(clean, toxic, self.share)

    def log_odds(self, prior_log_odds: np.ndarray | float = 0.0) -> np.ndarray:
        """Return the posterior log-odds under a prior centred on ``prior_log_odds``."""
        baseline = np.log(self.share / (1 - self.share))
        toxic = self.toxic + PRIOR_COUNT * sigmoid(baseline + prior_log_odds)
        clean = self.clean + PRIOR_COUNT * sigmoid(-baseline - prior_log_odds)
        return np.log(toxic / clean) - baseline

    def evidence(self) -> np.ndarray:
        """Return the log Bayes factor for each term's toxic rate differing from the expected rate."""
        return sum(
            _log_rising_factorial(PRIOR_COUNT * expected, count)
            - count * np.log(expected)
            for count, expected in (
                (self.toxic, self.share),
                (self.clean, 1 - self.share),
            )
        ) - _log_rising_factorial(np.array([PRIOR_COUNT]), self.clean + self.toxic)

    def presumption(self) -> np.ndarray:
        """Return the prior log-odds that each term's toxic rate differs from the expected rate.

        The log-odds decrease with frequency rank. The intercept is chosen to maximise the likelihood of all counts.
        """
        total = self.clean + self.toxic
        rank_prior = -np.log(len(total) - np.sort(total).searchsorted(total))
        # Skip terms seen only once, as their likelihood does not depend on the intercept.
        prior = rank_prior[total > 1]
        evidence = self.evidence()[total > 1]

        def log_likelihood(intercept: float) -> float:
            return np.sum(
                np.logaddexp(0, intercept + prior + evidence)
                - np.logaddexp(0, intercept + prior)
            )

        return rank_prior + max(
            np.linspace(0, math.log1p(len(total)), 64), key=log_likelihood
        )


def _log_rising_factorial(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the logarithm of the rising factorial."""

    def log_gamma(values: np.ndarray) -> np.ndarray:
        distinct, index = np.unique(values, return_inverse=True)
        return np.fromiter(map(math.lgamma, distinct), float)[index]

    return log_gamma(start + steps) - log_gamma(start)


def _expected_toxic_rate(
    doc_freq: np.ndarray, size_counts: Sequence[Row]
) -> np.ndarray:
    """Return the expected toxic fraction of texts containing a neutral token, given its document frequency.

    Rare tokens are split between the classes by token count, and common tokens by text count. Each class is
    smoothed with one extra text of average size, so the rate is never 0 or 1.
    """
    mean_size = (1 + sum(size * count for _, size, count in size_counts)) / (
        1 + sum(count for *_, count in size_counts)
    )
    label, size, count = np.array(
        [*size_counts, (0, mean_size, 1), (1, mean_size, 1)]
    ).T
    expected_freq = (
        -np.expm1(-np.outer(np.geomspace(1 / (size @ count), 10, 64), size)) * count
    )
    return np.interp(
        doc_freq,
        expected_freq.sum(axis=1),
        expected_freq @ label / expected_freq.sum(axis=1),
    )


def fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return leave-one-out lexicons for the clean and toxic examples, followed by the full lexicon for new texts.

    ``examples`` contains each text's distinct ``tokens`` and its ``label``.
    """
    size_counts = sorted(
        examples.select("label", F.size("tokens").alias("size"))
        .groupBy("label", "size")
        .count()
        .collect()
    )
    counts = (
        examples.select(F.explode("tokens").alias("token"), "label")
        .groupBy("token")
        .agg(
            F.sum(1 - F.col("label")).cast("int").alias("clean"),
            F.sum("label").cast("int").alias("toxic"),
        )
        .select(
            F.xxhash64("token").alias("hash"),
            F.xxhash64(F.substring("token", 1, STEM_LENGTH)),
            "clean",
            "toxic",
        )
    )
    hashes, stem_hashes, clean, toxic = (
        column.to_numpy() for column in counts.toArrow().sort_by("hash").columns
    )
    stem_hashes, stem_ids = np.unique(stem_hashes, return_inverse=True)
    total = clean + toxic
    tokens = _Counts(clean, toxic, _expected_toxic_rate(total, size_counts))
    stem_rate = np.bincount(stem_ids, total * tokens.share) / np.bincount(
        stem_ids, total
    )
    stems = _Counts(
        np.bincount(stem_ids, clean), np.bincount(stem_ids, toxic), stem_rate
    )
    sibling_log_odds = _Counts(
        stems.clean[stem_ids] - clean,
        stems.toxic[stem_ids] - toxic,
        stem_rate[stem_ids],
    ).log_odds()
    token_prior = tokens.presumption()
    stem_prior = stems.presumption()

    def build_lexicon(token_counts: _Counts, stem_counts: _Counts) -> Lexicon:
        # Blend a prior from the stem's other tokens with a token-only estimate, weighted by the stem's evidence.
        stem_weight = sigmoid(stem_prior + stem_counts.evidence())
        token_weight = sigmoid(token_prior + token_counts.evidence())
        log_odds = (
            stem_weight[stem_ids] * token_counts.log_odds(sibling_log_odds)
            + (1 - stem_weight[stem_ids]) * token_weight * token_counts.log_odds()
        )
        return Lexicon(
            LogOdds(hashes, log_odds.astype(np.float32)),
            LogOdds(stem_hashes, stem_weight * stem_counts.log_odds()),
        )

    return [
        build_lexicon(tokens.without_one(label), stems.without_one(label))
        for label in (0, 1, None)
    ]
