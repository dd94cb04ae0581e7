"""Tests for task-local kernels against reference implementations on generated input."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litscope.llm.copies import golomb, popcount_grid
from litscope.llm.filters.segments import maximal_segments
from litscope.llm.filters.training import Logistic, sigmoid
from litscope.llm.repeats import bwt
from litscope.llm.repeats.winnowing import UnitCodec, Winnowing
from litscope.llm.tokens.bin_packing import pack_vectors
from tests.llm import brute_force

hypothesis_settings = settings(deadline=None, max_examples=200)
strings = st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes) | st.just(
    bytes(range(256))
)


@hypothesis_settings
@given(
    st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(collections, depth):
    shards = [bwt.build_bwt_shard(collection) for collection in collections]
    rows = []
    for collection, shard in zip(collections, shards):
        suffixes = [
            string[start:] for string in collection for start in range(len(string) + 1)
        ]
        assert [suffixes[pos] for pos in shard.suffixes] == sorted(suffixes)
        rows += (suffixes[pos][:depth] for pos in shard.suffixes)
    interleave, lcp = bwt.merge(shards, depth)
    merged = [rows[row] for row in interleave]
    assert sorted(interleave) == list(range(len(rows))) and merged == sorted(rows)
    assert list(lcp) == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@hypothesis_settings
@given(
    st.lists(st.sampled_from([b"a", b"b"]), max_size=80),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_winnowing_selects_one_consistent_anchor_per_window(
    words, seed_length, max_offset
):
    winnowing = Winnowing(
        UnitCodec(bytes.split, b" ".join), seed_length + max_offset, seed_length
    )
    selection_by_window = {}
    selections = [
        selection for block in winnowing.picks(words) for selection in zip(*block)
    ]
    windows = [
        (pos, anchor, seed_pos)
        for anchor, seed_pos, start, stop in selections
        for pos in range(start, stop)
    ]
    assert [pos for pos, _, _ in windows] == list(
        range(len(words) - winnowing.length + 1)
    )
    for pos, anchor, seed_pos in windows:
        selection = (anchor, seed_pos - pos)
        assert (
            0 <= seed_pos - pos <= max_offset
            and selection_by_window.setdefault(
                tuple(words[pos : pos + winnowing.length]), selection
            )
            == selection
        )


@hypothesis_settings
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**55), min_size=1).map(sorted))
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values))).tolist() == values


def test_golomb_encoded_size_is_near_entropy():
    values = np.sort(np.random.default_rng(0).integers(2**10 * 10_000, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.6


@hypothesis_settings
@given(st.lists(st.integers(1, 4) | st.just(-2), max_size=25))
def test_maximal_segments_match_brute_force_with_sparse_scores(scores):
    hits = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == brute_force.maximal_segments(scores)


@hypothesis_settings
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force_with_per_token_scores(scores):
    assert maximal_segments(enumerate(scores)) == brute_force.maximal_segments(scores)


@hypothesis_settings
@given(st.integers(0, 11), st.integers(0, 5), st.data())
def test_points_within_distance_share_a_cell_at_any_corpus_size(
    log10_size, distance, data
):
    differing = data.draw(st.sets(st.integers(0, 31), max_size=distance))
    assert any(
        differing.isdisjoint(axes)
        for axes in popcount_grid.choose_grid_axes(10**log10_size, distance)
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 9)), min_size=1)
)
def test_every_item_is_packed_once_within_capacity(items):
    demands = np.array(items)
    capacity = np.array([20, 3, 9])
    bins = pack_vectors(demands, capacity)
    assert sorted(sum(bins, [])) == list(range(len(items)))
    assert all(
        (demands[item_indices].sum(axis=0) <= capacity).all() for item_indices in bins
    )


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([(7, 1, 1)] * 10 + [(3, 1, 1)] * 9 + [(3, 1, 3)] * 10)
    assert len(pack_vectors(demands, np.array([10, 8, 4]))) == 13


def test_logistic_regression_recovers_weights_and_handles_single_class_or_empty_input():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < sigmoid(features @ [1, -0.5] - 1), prior=0.5
    )
    assert [*model.weights, model.intercept] == pytest.approx([1, -0.5, -1], abs=0.1)
    assert (
        Logistic.fit(features, np.ones(20_000), prior=0.5).log_odds(features).min() > 3
    )
    assert sigmoid(
        Logistic.fit(features[:0], np.ones(0), prior=0.2).log_odds(features[0])
    ) == pytest.approx(0.2)
