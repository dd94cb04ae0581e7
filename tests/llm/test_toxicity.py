"""Tests for toxic passage detection. Nonsense words serve as placeholder insults."""

import math
import re
from random import Random

import pytest

from litscope.llm.filters.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    toxic = [
        f"{generate_text(rng, 50)} Grawlix {generate_text(rng, 50)} zonk{i} jarn"
        for i in range(40)
    ]
    duplicates = ["harmless " * 500 + "grawlix"] * 50
    return [
        *toxic,
        *duplicates,
        *(generate_text(rng, 400) for _ in range(400)),
        None,
        "unlabelled",
    ]


@pytest.fixture(scope="module")
def model(texts):
    return fit_toxicity(
        with_conflicting_columns(documents(texts)),
        labels([1] * 90 + [0] * 401 + [None]),
    )


def test_lexicon_learns_toxic_words_and_stems_without_bias_from_duplicates(
    model, texts
):
    tokens = [
        *set(re.findall(r"\w+", " ".join(filter(None, texts)).lower())),
        "zonkish",
    ]
    toxic_tokens = {
        token
        for token, log_odds in zip(tokens, model.lexicon.log_odds(tokens))
        if log_odds >= math.log(10)
    }
    assert toxic_tokens == {
        "grawlix",
        "jarn",
        "zonkish",
        *(f"zonk{i}" for i in range(40)),
    }


def test_toxic_token_also_contributes_to_its_stem(model):
    assert score_toxicity(documents(["you grawlixes, you jarns"]), model).first().toxic


def test_word_in_only_four_toxic_documents_retains_log_odds():
    rng = Random(4)
    texts = [
        f"{generate_text(rng, 200)} {word}"
        for word in ["grawlix", "jarn", "quimp"] * 4 + [""] * 68
    ]
    model = fit_toxicity(documents(texts), labels([1] * 12 + [0] * 68))
    toxic, clean = collect_sorted_by_id(
        score_toxicity(
            documents(
                [f"{generate_text(rng, 200)} jarn quimp", generate_text(rng, 200)]
            ),
            model,
        )
    )
    assert toxic.toxic and len(toxic.passages) == 1 and not clean.toxic


def test_finds_all_passage_offsets_including_at_end_of_long_text(model):
    rng = Random(2)
    passages = ["GRAWLIX, you jarn", "zonkish grawlix"]
    texts = [
        f"İ {generate_text(rng, 300)} {passages[0]} {generate_text(rng, 100_000)} {passages[1]}",
        generate_text(rng, 100_000),
    ]
    toxic, clean = collect_sorted_by_id(score_toxicity(documents(texts), model))
    assert [
        texts[0][passage.start : passage.stop] for passage in toxic.passages
    ] == passages
    assert toxic.toxic and not clean.toxic and clean.passages == []


def test_single_word_p_value_increases_with_text_length(model):
    texts = [
        f"{generate_text(Random(3), length)} jarn" for length in (10, 1000, 100_000)
    ]
    p_values = [
        row.passages[0].p_value
        for row in collect_sorted_by_id(
            score_toxicity(documents(texts), model, significance=1)
        )
    ]
    assert 0 < p_values[0] < p_values[1] < p_values[2] < 1


def test_edge_case_rows_score_as_clean_and_preserve_schema(model):
    df = with_conflicting_columns(
        documents(EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2)
    )
    result = score_toxicity(df, model)
    assert result.select("document.*").dtypes == df.dtypes
    assert [0 < row.score < 0.1 for row in result.collect()] == [True] * 2 * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("known", [[], [0, 0]])
def test_nothing_is_flagged_without_toxic_training_examples(known):
    df = documents(["grawlix", "words"])
    assert [
        row.toxic
        for row in score_toxicity(df, fit_toxicity(df, labels(known))).collect()
    ] == [False, False]
