"""Tokenization, relevance scoring and hashing."""

import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Term-frequency saturation and length normalisation of BM25 (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# Unicode blocks from Latin-1 through Cyrillic, plus the extended Latin and Greek blocks.
_ACCENTED_RANGES = [range(0x00C0, 0x0500), range(0x1E00, 0x2000)]


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode collation, since plain ``lower`` depends on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(lower_case(text), F.lit(TOKEN_PATTERN), 0)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip accents from Latin, Greek and Cyrillic letters, and join the tokens with single spaces."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for block in _ACCENTED_RANGES
        for code in block
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if len(parts) > 1 and letter.islower()
    }
    unaccented = F.translate(
        lower_case(text), "".join(base_letters), "".join(base_letters.values())
    )
    return F.array_join(
        F.regexp_extract_all(
            F.regexp_replace(unaccented, r"\p{M}", ""), F.lit(TOKEN_PATTERN), 0
        ),
        " ",
    )


def article_text() -> Column:
    """Concatenate an article's title and abstract sections into searchable text, skipping nulls."""
    return F.concat_ws(" ", "title", "abstract_sections")


def contains_all_tokens(text: Column, query_tokens: Sequence[str]) -> Column:
    """Check whether the text contains every query token. A substring prefilter avoids tokenizing most rows."""
    prefilter = lower_case(text).contains(max(query_tokens, key=len))
    return prefilter & (
        F.size(F.array_except(F.lit(list(query_tokens)), tokens(text))) == 0
    )


def count_occurrences(token_list: Column, token: str) -> Column:
    """Count the occurrences of a token in the array."""
    return F.size(token_list) - F.size(F.array_remove(token_list, token))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced inside an array lambda."""
    return F.transform(F.array(value), func)[0]


def term_frequencies(token_list: Column | str) -> Column:
    """Return a ``(token, tf)`` struct for each distinct token in the array.

    Unlike a ``groupBy``, this holds only one array in memory at a time.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            return F.struct(sorted_tokens[end].alias("token"), length.alias("tf"))

        indices = F.transform(sorted_tokens, lambda _, index: index)
        run_ends = F.filter(
            indices,
            lambda index: ~sorted_tokens[index].eqNullSafe(
                F.get(sorted_tokens, index + 1)
            ),
        )
        return _evaluate_once(
            run_ends,
            lambda ends: F.transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return _evaluate_once(F.sort_array(token_list), run_length_encode)


def bm25(
    tf: Column,
    doc_length: Column,
    doc_freq: Column,
    n_articles: Column,
    avg_doc_length: Column,
) -> Column:
    """Return one token's contribution to an article's BM25 score. The result is never negative."""
    idf = F.log1p((n_articles - doc_freq + 0.5) / (doc_freq + 0.5))
    length_penalty = BM25_K1 * (
        1 - BM25_B + BM25_B * F.try_divide(doc_length, avg_doc_length)
    )
    return idf * (BM25_K1 + 1) * tf / (tf + length_penalty)


def digest(*values: Column | str) -> Column:
    """Return a SHA-256 hash to shuffle in place of large values. Null and empty hash differently at any depth."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
