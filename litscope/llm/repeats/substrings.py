"""Substring deduplication: remove later occurrences of repeated passages, found by seed-and-extend matching."""

import re

from pyspark.sql import DataFrame

from litscope.llm.repeats.extension import match_earlier
from litscope.llm.repeats.fragments import Span, slices_outside_spans, remove_repeats
from litscope.llm.repeats.winnowing import UnitCodec, Winnowing

_WORD_PATTERN = re.compile(rb"\S+")


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    word_offsets = [*map(re.Match.start, _WORD_PATTERN.finditer(text)), len(text)]
    return b"".join(
        slices_outside_spans(
            text, [(word_offsets[start], word_offsets[stop]) for start, stop in spans]
        )
    )


def dedup_substrings(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the text, and are matched against the original input.
    Words are split on ASCII whitespace and compared exactly. Documents are joined on winnowed anchors covering a
    third of ``min_words``, and matches are extended in both directions. Matches that reach ``min_words`` are merged
    into maximal spans.

    Returns one row per input row: ``document``, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` of
    words, and the ``kept`` text, in which every remaining word retains its trailing whitespace. A null or empty text
    has no words. Rows with the same id and text get the same result, as neither precedes the other.
    """
    winnowing = Winnowing(
        UnitCodec(bytes.split, b" ".join), length=min_words, seed=(min_words + 2) // 3
    )
    result = remove_repeats(documents, winnowing, match_earlier, _remove_word_spans)
    return result.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", result["kept"].cast("string")
    )
