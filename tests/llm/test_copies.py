"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

from collections import Counter
from random import Random

import pytest

from litscope.llm.copies import popcount_grid
from litscope.llm.copies.exact import find_exact_duplicates
from litscope.llm.copies.simhash import drop_near_duplicates, find_near_duplicates
from litscope.scale.components import connected_components, with_component
from tests.llm import brute_force
from tests.llm.brute_force import as_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_tuples


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("false_alarms", [0.001, 50])
def test_exact_duplicates_match_brute_force_despite_fingerprint_collisions(
    false_alarms,
):
    long_text = generate_text(Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(str, range(1500)),
        *["Hot", "hOT"] * 400,
        "Ä",
        "ä",
        "7",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    normalised = [as_bytes(text).lower() for text in texts]
    group_sizes = Counter(normalised)
    keep_ids = {text: doc_id for doc_id, text in enumerate(normalised)}
    result = collect_sorted_by_id(
        find_exact_duplicates(
            with_conflicting_columns(documents(texts)).repartition(5), false_alarms
        ).drop("document")
    )
    assert result == [
        (doc_id, text, keep_ids[text], group_sizes[text], doc_id == keep_ids[text])
        for doc_id, text in enumerate(normalised)
    ]


def test_exact_dedup_keeps_one_row_per_group_with_duplicate_rows_and_null_ids():
    ids, texts = zip(
        (1, "a"), (1, "a"), (None, "A"), (1, "b"), (None, "c"), (None, "c")
    )
    result = find_exact_duplicates(documents(texts, ids))
    assert result.count() == 6
    assert collect_tuples(
        result.where("kept"), "normalised", "doc_id", "keep_id", "group_size"
    ) == [
        (b"a", 1, 1, 3),
        (b"b", 1, 1, 1),
        (b"c", None, None, 2),
    ]


def test_simhash_fingerprints_and_components_match_brute_force():
    rng = Random(2)
    originals = [generate_text(rng, 300) for _ in range(10)]
    edited = [
        f"{text} {generate_text(rng, extra_words)}"
        for text in originals
        for extra_words in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE Two",
        "a b c d",
        *edited,
        generate_text(rng, 40_000),
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.components(fingerprints, 3)
    result = collect_sorted_by_id(
        find_near_duplicates(with_conflicting_columns(documents(texts)))
    )
    assert {row.doc_id: row.fingerprint % 2**64 for row in result} == fingerprints
    assert {row.doc_id: row.component_id for row in result} == components
    assert len(set(components.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(("strip_points", "cell_points"), [(2048, 512), (16, 0.001)])
def test_hamming_components_match_brute_force_for_dense_clusters_and_chains(
    monkeypatch, configure, strip_points, cell_points
):
    def flip_random_bits(value: int, bits: range, n: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, n))

    monkeypatch.setattr(popcount_grid, "STRIP_POINTS", strip_points)
    monkeypatch.setattr(popcount_grid, "CELL_POINTS", cell_points)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng = Random(3)
    values = [rng.getrandbits(64)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], range(64), rng.choice([3, 3, 4])))
    values += [
        0,
        2**64 - 1,
        *(flip_random_bits(values[0], range(44, 64), 7) for _ in range(300)),
    ]
    fingerprints = {(value + 2**63) % 2**64 - 2**63: value for value in values}
    points_df = make_df(
        "fingerprint long", [{"fingerprint": value} for value in fingerprints]
    )
    components = connected_components(popcount_grid.find_hamming_edges(points_df, 3))
    actual = dict(collect_tuples(with_component(points_df, "fingerprint", components)))
    expected = brute_force.components(fingerprints, 3)
    assert (
        len({(actual[key], expected[key]) for key in fingerprints})
        == len({*actual.values()})
        == len({*expected.values()})
    )


def test_skewed_cell_matches_brute_force_without_all_pairs_comparison(monkeypatch):
    def spy_map_batches(df, *args):
        tile_sizes.extend(size for _, size in df.groupBy("tile").count().collect())
        return map_batches(df, *args)

    rng = Random(4)
    tile_sizes = []
    map_batches = popcount_grid.map_batches
    monkeypatch.setattr(popcount_grid, "STRIP_POINTS", 64)
    monkeypatch.setattr(popcount_grid, "map_batches", spy_map_batches)
    # Vary only bits that no axis of the first grid uses, so all points fall in the same cell.
    centre = rng.getrandbits(64)
    free_bits = [bit for bit in range(24, 64) if bit % 8 >= 2]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(free_bits, rng.choice([6, 7])))
        for _ in range(2500)
    }
    fingerprints = {(value + 2**63) % 2**64 - 2**63: value for value in values}
    points_df = make_df(
        "fingerprint long", [{"fingerprint": value} for value in fingerprints]
    )
    components = connected_components(popcount_grid.find_hamming_edges(points_df, 3))
    actual = dict(collect_tuples(with_component(points_df, "fingerprint", components)))
    expected = brute_force.components(fingerprints, 3)
    assert (
        len({(actual[key], expected[key]) for key in fingerprints})
        == len({*actual.values()})
        == len({*expected.values()})
    )
    assert 100 < len({*expected.values()}) < len(fingerprints) - 100
    assert (
        max(tile_sizes) < 3 * 64
        and sum(size**2 for size in tile_sizes) < len(fingerprints) ** 2
    )


def test_drop_near_duplicates_keeps_one_row_per_group():
    duplicates = [(2, "a b c"), (2, "a b c"), (3, "A  b c"), (None, "a b c")]
    ids, texts = zip(*duplicates, (2, "d"), (None, "e"), (5, None), (4, ""))
    df = with_conflicting_columns(documents(texts, ids))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (2, "a b c"),
        (2, "d"),
        (4, ""),
        (None, "e"),
    ]
