"""Toxicity detection using maximal scoring segments, so a long clean text does not dilute one abusive passage.

Tokens are scored by their log-odds of toxic versus clean text under a Dirichlet prior (Monroe, Colaresi and Quinn,
2008). A linear scan finds all maximal segments. In clean text, segments occur at a constant rate per token with
exponentially distributed scores, so the maximum follows a Gumbel distribution (Karlin and Altschul, 1990). This
gives each segment an E-value, the number of such segments expected by chance. The negative log E-values are then
combined and calibrated into a probability.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from litscope.llm.filters.lexicon import Lexicon, fit_lexicons
from litscope.llm.filters.segments import Segment, maximal_segments
from litscope.llm.filters.training import Logistic, labelled_sample, sigmoid
from litscope.llm.support.documents import wrap_documents, expand_struct, text_or_empty
from litscope.llm.support.workers import apply_to_rows

# Fraction of a toxic passage's tokens that indicate toxicity. Each token scores its log-odds plus log(1 - density).
PASSAGE_DENSITY = 0.2
# Score assigned to every text when there is no training data.
DEFAULT_SCORE = 0.1

_TOKEN_PATTERN = re.compile(r"\w+")
_RESULT_SCHEMA = "score double, passages array<struct<start: long, stop: long, log_odds: double, p_value: double>>"


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _TOKEN_PATTERN.findall(text)))


def _distinct_tokens(text: str) -> list[str]:
    return list(dict.fromkeys(_tokenize(text)))


def _scan(lexicon: Lexicon, text: str) -> tuple[int, list[Segment]]:
    """Return the text's token count and maximal segments."""
    scores = lexicon.log_odds(_tokenize(text)) + math.log(1 - PASSAGE_DENSITY)
    return len(scores), maximal_segments(enumerate(scores.tolist()))


@dataclass(frozen=True)
class Chance:
    """Null model for clean text: the segment rate per token and the mean excess of segment scores over zero."""

    rate: float
    mean_excess: float

    @classmethod
    def fit(cls, clean_scans: Sequence[Row]) -> "Chance":
        """Estimate the parameters from scans of clean texts, smoothed with one extra segment of score 1."""
        scores = [1.0, *(score for scan in clean_scans for score in scan.scores)]
        return cls(
            len(scores) / (1 + sum(scan.n_tokens for scan in clean_scans)),
            float(np.mean(scores)),
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value of a segment with this score in a clean text of ``n_tokens`` tokens."""
        return score / self.mean_excess - math.log(self.rate * n_tokens)

    def p_value(self, score: float, n_tokens: int) -> float:
        """Return the probability that a clean text of ``n_tokens`` tokens has a segment scoring at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, n_tokens)))

    def evidence(self, scores: Sequence[float], n_tokens: int) -> list[float]:
        """Return the calibration feature: log1p of the total ``surprise`` of segments with an E-value below 1."""
        return [
            math.log1p(
                sum(max(0.0, self.surprise(score, n_tokens)) for score in scores)
            )
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, null model and probability calibration fitted by ``fit_toxicity``."""

    lexicon: Lexicon
    chance: Chance
    calibration: Logistic

    def judge(self, text: str, significance: float) -> tuple[float, list[tuple]]:
        """Return the probability that the text is toxic, and its significant passages with character offsets."""
        n_tokens, segments = _scan(self.lexicon, text)
        features = self.chance.evidence(
            [segment.score for segment in segments], n_tokens
        )
        significant = [
            (*segment, p_value)
            for segment in segments
            if (p_value := self.chance.p_value(segment.score, n_tokens)) <= significance
        ]
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(text)]
            if significant
            else []
        )
        passages = [
            (spans[start][0], spans[stop - 1][1], *stats)
            for start, stop, *stats in significant
        ]
        return float(sigmoid(self.calibration.log_odds(np.array(features)))), passages


def _rescore_example(
    lexicons: Sequence[Lexicon], text: str, label: int
) -> tuple[int, list[float]]:
    n_tokens, segments = _scan(lexicons[label], text)
    return n_tokens, [segment.score for segment in segments]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train on the text of at most ``max_examples`` documents. ``labels`` has ``doc_id`` and ``label`` (1: toxic).

    A token counts once per distinct text, so duplicates and repetition cannot inflate its frequency. Calibration
    uses leave-one-out counts, so each training text is scored as if it were unseen.
    """
    sample = labelled_sample(documents, labels, max_examples)
    tokens = apply_to_rows(_distinct_tokens, "array<string>", F.make_valid_utf8("text"))
    *leave_one_out_lexicons, lexicon = fit_lexicons(
        sample.select(tokens.alias("tokens"), "label")
    )
    scan_col = apply_to_rows(
        partial(_rescore_example, leave_one_out_lexicons),
        "n_tokens long, scores array<double>",
        F.make_valid_utf8("text"),
        "label",
    )
    scans = sorted(sample.select("label", expand_struct(scan_col)).collect())
    null_model = Chance.fit([scan for scan in scans if not scan.label])
    features = np.array(
        [null_model.evidence(scan.scores, scan.n_tokens) for scan in scans]
    ).reshape(-1, 1)
    calibration = Logistic.fit(
        features, np.array([scan.label for scan in scans]), DEFAULT_SCORE
    )
    return ToxicityModel(lexicon, null_model, calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Score each document's full text, without a shuffle. Scores depend only on the text.

    Returns one row per input row, including duplicates: ``document``, ``doc_id``, ``score`` from 0 to 1, ``toxic``
    (score >= 0.5), and all ``passages`` with a p-value of at most ``significance``. A null or empty text gets the
    same score as any text with no tokens that indicate toxicity.
    """
    prediction = apply_to_rows(
        partial(model.judge, significance=significance),
        _RESULT_SCHEMA,
        F.make_valid_utf8(text_or_empty()),
    )
    return (
        wrap_documents(documents)
        .select("document", "doc_id", expand_struct(prediction))
        .withColumn("toxic", F.col("score") >= 0.5)
    )
