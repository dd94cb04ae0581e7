"""Tests for line, substring and suffix-array deduplication against brute-force reference implementations."""

from random import Random

import pytest

from litscope.llm.repeats import fragments, winnowing
from litscope.llm.repeats.fragments import to_cleaned_documents
from litscope.llm.repeats.lines import dedup_lines
from litscope.llm.repeats.substrings import dedup_substrings
from litscope.llm.repeats.suffixes import dedup_suffixes
from litscope.scale.hot_keys import HotKeys
from tests.llm import brute_force
from tests.llm.brute_force import as_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_tuples


def generate_repetitive_texts() -> list[str | None]:
    """Generate small-vocabulary texts with overlapping repeats of every length, plus edge cases."""
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "a\n", "b\n", "é\n\n"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    long_text = generate_text(rng, winnowing.BLOCK_WINDOWS + 500).replace(" ", "\n")
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        texts[0],
        "x" * 3000,
        "x\n" * 3000,
        long_text,
        long_text[-9000:],
        *EDGE_CASE_TEXTS,
    ]


TEXTS = generate_repetitive_texts()


@pytest.mark.parametrize("length", [1, 3, 7])
def test_line_dedup_matches_brute_force(length):
    units = [
        [line.strip() for line in as_bytes(text).split(b"\n") if line.strip()]
        for text in TEXTS
    ]
    result = collect_sorted_by_id(
        dedup_lines(with_conflicting_columns(documents(TEXTS)), length)
    )
    for row, lines, mask in zip(
        result, units, brute_force.later_repeats(units, length), strict=True
    ):
        assert (row.n_lines, row.n_removed, row.spans) == (
            len(lines),
            sum(mask),
            brute_force.spans(mask),
        )
        assert (
            row.kept.encode().split()
            == b" ".join(brute_force.without(lines, mask)).split()
        )


@pytest.mark.parametrize(
    ("length", "min_bytes", "bucket_bytes"),
    [(3, 12, fragments.BUCKET_BYTES), (7, 6, 200)],
)
def test_line_dedup_with_min_bytes_matches_brute_force(
    monkeypatch, length, min_bytes, bucket_bytes
):
    monkeypatch.setattr(fragments, "BUCKET_BYTES", bucket_bytes)
    units = [
        [line.strip() for line in as_bytes(text).split(b"\n") if line.strip()]
        for text in TEXTS
    ]
    result = collect_sorted_by_id(
        dedup_lines(with_conflicting_columns(documents(TEXTS)), length, min_bytes)
    )
    for row, lines, mask in zip(
        result,
        units,
        brute_force.mark_repeated_spans(units, length, min_bytes),
        strict=True,
    ):
        assert (row.n_lines, row.n_removed, row.spans) == (
            len(lines),
            sum(mask),
            brute_force.spans(mask),
        )
        assert (
            row.kept.encode().split()
            == b" ".join(brute_force.without(lines, mask)).split()
        )


@pytest.mark.parametrize("length", [7, 20])
def test_substring_dedup_matches_brute_force(length):
    units = [as_bytes(text).split() for text in TEXTS]
    result = collect_sorted_by_id(
        dedup_substrings(with_conflicting_columns(documents(TEXTS)), length)
    )
    for row, words, mask in zip(
        result, units, brute_force.later_repeats(units, length), strict=True
    ):
        assert (row.n_words, row.n_removed, row.spans) == (
            len(words),
            sum(mask),
            brute_force.spans(mask),
        )
        assert row.kept.encode().split() == brute_force.without(words, mask)


@pytest.mark.parametrize("length", [18, 200])
def test_suffix_dedup_matches_brute_force(length):
    units = [as_bytes(text) for text in TEXTS]
    result = collect_sorted_by_id(
        dedup_suffixes(with_conflicting_columns(documents(TEXTS)), length)
    )
    for row, text, mask in zip(
        result, units, brute_force.all_repeats(units, length), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.spans) == (
            len(text),
            sum(mask),
            brute_force.spans(mask),
        )
        assert row.kept == bytes(brute_force.without(text, mask))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("operator", "length", "split", "expected"),
    [
        (dedup_substrings, 20, bytes.split, brute_force.later_repeats),
        (dedup_suffixes, 100, bytes, brute_force.all_repeats),
    ],
)
def test_passage_shared_by_all_documents_is_split_across_small_buckets(
    monkeypatch, operator, length, split, expected
):
    def spy_map_groups(df, key, *args):
        bucket_sizes.extend(
            size
            for _, size in df.selectExpr(key, "length(body) AS n")
            .groupBy(key)
            .sum("n")
            .collect()
        )
        return map_groups(df, key, *args)

    rng = Random(2)
    bucket_sizes = []
    map_groups = fragments.map_groups
    monkeypatch.setattr(fragments, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(fragments, "map_groups", spy_map_groups)
    passage = generate_text(rng, 25)
    texts = [
        f"{generate_text(rng, 8)} {passage} {generate_text(rng, 8)}" for _ in range(300)
    ]
    masks = expected([split(text.encode()) for text in texts], length)
    assert [
        row.spans for row in collect_sorted_by_id(operator(documents(texts), length))
    ] == list(map(brute_force.spans, masks))
    assert max(bucket_sizes) < 5 * 2000


@pytest.fixture
def join_loads(monkeypatch, as_if_large) -> list[int]:
    """Record the number of full documents joined per salted join key."""

    def spy_join(hot_keys, salted_df, *args):
        if "document" in salted_df.columns:
            row_counts.extend(
                row["count"]
                for row in salted_df.groupBy(hot_keys.salted_columns).count().collect()
            )
        return join(hot_keys, salted_df, *args)

    row_counts, join = [], HotKeys.join
    monkeypatch.setattr(HotKeys, "join", spy_join)
    return row_counts


def test_documents_without_repeats_skip_the_shuffle(join_loads):
    texts = [*(f"a{i}\nb{i}\nc{i}" for i in range(500)), "a7\nb7\nc7\nend"]
    assert [
        row.kept for row in collect_sorted_by_id(dedup_lines(documents(texts)))
    ] == [*texts[:-1], "end"]
    assert 2 <= sum(join_loads) < 50


def test_heavily_duplicated_row_is_salted_across_tasks(join_loads):
    texts = [f"a{i}\nb{i}\nc{i}" for i in range(2000)]
    result = collect_sorted_by_id(
        dedup_lines(
            documents(
                [*texts, *["a7\nb7\nc7\nend"] * 1000], [*range(2000), *[None] * 1000]
            )
        )
    )
    assert [row.kept for row in result] == [*texts, *["end"] * 1000]
    assert max(join_loads) < 1000 < sum(join_loads)


def test_line_dedup_ignores_indentation_and_preserves_remaining_layout():
    texts = ["a\nb\nc", "top\r\n  a\r\n\r\nb\r\nc\r\n\nend\n", "a\nb\nother\nb\nc"]
    assert [
        row.kept for row in collect_sorted_by_id(dedup_lines(documents(texts)))
    ] == [texts[0], "top\r\n\nend\n", texts[2]]


@pytest.mark.parametrize("operator", [dedup_lines, dedup_substrings])
def test_dedup_treats_identical_rows_equally_orders_nulls_last_and_breaks_id_ties(
    operator,
):
    ids, texts = zip(
        (-5, "a\nb"),
        (-5, "a\nb"),
        (None, "a\nb"),
        (None, None),
        (7, "c\nd\ne"),
        (7, "c\nd\nf"),
    )
    result = collect_tuples(operator(documents(texts, ids), 2), "doc_id", "n_removed")
    assert result == [(-5, 0), (-5, 0), (7, 0), (7, 2), (None, 0), (None, 2)]


def test_suffix_dedup_counts_duplicate_rows_as_separate_occurrences():
    result = dedup_suffixes(
        documents(["abcd", "abcd", "efgh", "fgh"], [1, 1, None, None]), 3
    )
    assert collect_tuples(result, "doc_id", "kept") == [
        (1, b""),
        (1, b""),
        (None, b""),
        (None, b"e"),
    ]


def test_cleaned_documents_preserve_schema_and_character_boundaries():
    df = with_conflicting_columns(
        documents(["1abcé", "2abcè", "abc ", None], n_chars=[5, 5, 4, None])
    )
    cleaned_df = to_cleaned_documents(dedup_suffixes(df, 3, whole_characters=True))
    assert cleaned_df.dtypes == df.dtypes
    assert collect_tuples(cleaned_df, "text", "n_chars", "kept") == [
        ("1", 1, "kept"),
        ("2", 1, "kept"),
        (None, None, "kept"),
    ]
