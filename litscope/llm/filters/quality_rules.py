"""Quality rules by distribution divergence, in built-in functions only.

Prose in one language has a steady mix of character classes and of common words. Lists, markup, shouting and
gibberish don't. A document's two histograms are compared with those of its language by Jensen-Shannon distance.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.llm.filters import text_statistics as statistics
from litscope.llm.filters.text_statistics import CLASS_NAMES, evaluate_once
from litscope.llm.support.documents import wrap_documents, expand_struct, text_or_empty
from litscope.scale.ranking import order_by_count, top_k

# References are part of the query plan, so there must not be more of them than this.
MAX_LANGUAGES = 1000

_REFERENCES_SCHEMA = "array<struct<lang: string, characters: array<double>, vocabulary: array<string>, words: array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.28
    noise: float = 2.0
    """A histogram of n items in k bins diverges by about k / (8 n ln 2) by chance. So many times that is forgiven."""


@dataclass(frozen=True)
class LanguageReference:
    """The usual shares of the character classes, and of the words of ``vocabulary`` followed by all other words."""

    lang: str
    characters: Sequence[float]
    vocabulary: Sequence[str]
    words: Sequence[float]


def _typed_literal(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return evaluate_once(
        counts,
        lambda bins: evaluate_once(
            _array_sum(bins),
            lambda total: F.transform(bins, lambda n: F.try_divide(n, total)),
        ),
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The distance, from 0 to 1, between two arrays of shares; null if a share is."""

    def term(own: Column, other: Column) -> Column:
        return F.when(own == 0, 0.0).otherwise(own * F.log2(2 * own / (own + other)))

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(first, second, lambda p, q: (term(p, q) + term(q, p)) / 2)
            )
        )
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    words = F.struct(statistics.split_words(text_or_empty()).alias("words"))
    return wrap_documents(documents).select(
        "document",
        "doc_id",
        text_or_empty("document.lang").alias("lang"),
        expand_struct(words),
    )


def _common_words(vocabularies: Sequence[Sequence[str]]) -> Column:
    """The text's words that some vocabulary has, be they capitalised or in capitals, as it spells them."""
    known = {
        case(word)
        for words in vocabularies
        for word in words
        for case in (str, str.capitalize, str.upper)
    }
    return F.transform(
        F.filter("words", lambda word: word.isin(sorted(known))),
        lambda word: F.lower(word),
    )


def _word_distribution(common: Column, vocabulary: Column) -> Column:
    counts = F.transform(
        vocabulary, lambda word: F.size(common) - F.size(F.array_remove(common, word))
    )
    return _normalize_counts(
        evaluate_once(
            counts,
            lambda known: F.array_append(
                known, F.size("words") - _array_sum(known).cast("int")
            ),
        )
    )


def _build_vocabularies(
    texts: DataFrame, n_words: int, min_documents: int
) -> Mapping[str, list[str]]:
    """For each language, the words of letters alone that most of its documents have."""
    counts = (
        texts.select("lang", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .where(
            (F.col("n") >= min_documents / 2)
            & F.col("word").rlike(r"^[\p{Ll}\p{Lo}\p{M}]+\z")
        )
    )
    leading = top_k(counts, order_by_count("word"), n_words, within=["lang"])
    found = (
        leading.groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(found) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} common values, so it can hardly name languages."
        )
    return dict(found)


def fit_references(
    documents: DataFrame,
    n_common_words: int = 20,
    min_documents: int = 10,
    rules: QualityRules = QualityRules(),
) -> list[LanguageReference]:
    """Learn a reference for each ``lang`` from all its documents that are long enough.

    A language needs ``min_documents`` with different histograms, so copies count once. Character shares are
    medians and word shares are means over documents, which a minority of junk, however long, hardly moves.
    """
    texts = _prepare_texts(documents).where(
        (F.col("lang") != "") & (F.size("words") >= max(1, rules.min_words))
    )
    vocabularies = _build_vocabularies(texts, n_common_words, min_documents)
    vocabulary = _typed_literal(vocabularies, "map<string, array<string>>")[
        F.col("lang")
    ]
    histograms = texts.where(F.col("lang").isin(list(vocabularies))).select(
        "lang",
        _normalize_counts(
            statistics.character_counts(text_or_empty(), F.col("words"))
        ).alias("characters"),
        evaluate_once(
            _common_words(list(vocabularies.values())),
            lambda common: _word_distribution(common, vocabulary),
        ).alias("words"),
    )
    # Rounding leaves a median at most a thousand different values to remember.
    medians = (
        F.median(F.round(F.col("characters")[index], 3))
        for index in range(len(CLASS_NAMES))
    )
    means = (
        F.round(F.avg(F.get("words", index)), 6) for index in range(n_common_words + 1)
    )
    usual = (
        histograms.distinct()
        .groupBy("lang")
        .agg(
            F.array(*medians).alias("characters"),
            F.array(*means).alias("words"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= min_documents)
        .select(
            "lang",
            _normalize_counts(F.col("characters")),
            _normalize_counts(F.array_compact("words")),
        )
        .collect()
    )
    return [
        LanguageReference(lang, shares, vocabularies[lang], words)
        for lang, shares, words in sorted(usual)
    ]


def _reference_distances(
    references: Sequence[LanguageReference], characters: Column
) -> Column:
    """The distances to the reference of the document's language, or else to the nearest one."""
    every = _typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    has_own = F.col("lang").isin([reference.lang for reference in references])
    candidates = F.filter(
        every, lambda reference: ~has_own | (reference["lang"] == F.col("lang"))
    )

    def distances(common: Column, reference: Column) -> Column:
        words = jensen_shannon_distance(
            _word_distribution(common, reference["vocabulary"]), reference["words"]
        )
        return F.struct(
            words.alias("word_distance"),
            jensen_shannon_distance(
                _normalize_counts(characters), reference["characters"]
            ).alias("character_distance"),
            reference["lang"].alias("compared_with"),
            F.size(reference["words"]).alias("word_bins"),
        )

    return evaluate_once(
        _common_words([reference.vocabulary for reference in references]),
        lambda common: F.array_min(
            F.transform(candidates, lambda reference: distances(common, reference))
        ),
    )


def apply_rules(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Measure and judge every whole text, without a shuffle.

    Returns one row per input row, repeated or not: ``document``, ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` for a text that is too short or too
    repetitive, ``kept``, both distances, and the language it was ``compared_with``.

    A null or empty text has zero counts and null distances, and fails. A document whose ``lang`` is null or has no
    reference is compared with the nearest one. Without any reference, only ``base_failed`` rejects.
    """
    characters = F.struct(
        statistics.character_counts(text_or_empty(), F.col("words")).alias("characters")
    )
    of_class = dict(
        zip(
            CLASS_NAMES,
            (F.col("characters")[index] for index in range(len(CLASS_NAMES))),
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(text_or_empty()) - of_class["space"],
        "n_symbols": of_class["symbol"],
        "n_dup_lines": statistics.count_repeated_lines(text_or_empty()),
        "n_repeat_words": statistics.count_repeated_words(F.col("words")),
    }
    measures = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _reference_distances(references, F.col("characters")).alias("nearest"),
    )
    measured = (
        _prepare_texts(documents)
        .select("*", expand_struct(characters))
        .select("document", "doc_id", expand_struct(measures))
        .select("*", "nearest.*")
    )

    def too_far(distance: str, limit: float, bins: Column, items: str) -> Column:
        by_chance = F.try_divide(bins, 8 * F.log(F.lit(2.0)) * F.col(items))
        return F.coalesce(
            F.col(distance) ** 2 > limit**2 + rules.noise * by_chance, F.lit(False)
        )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    odd_characters = too_far(
        "character_distance",
        rules.max_character_distance,
        F.lit(len(CLASS_NAMES)),
        "word_chars",
    )
    odd_words = too_far(
        "word_distance", rules.max_word_distance, F.col("word_bins"), "n_words"
    )
    verdict = {
        "base_failed": base_failed,
        "kept": ~(base_failed | odd_characters | odd_words),
    }
    return measured.withColumns(verdict).select(
        "document",
        "doc_id",
        *counts,
        *verdict,
        "character_distance",
        "word_distance",
        "compared_with",
    )
