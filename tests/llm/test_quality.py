"""Tests for the quality rules and quality classifier. Junk texts are deliberately corrupted."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from litscope.llm.filters.quality_classifier import (
    fit_quality,
    score_quality,
    parse_host_and_path,
)
from litscope.llm.filters.quality_rules import (
    apply_rules,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df, get_executed_plan, collect_tuples

GERMAN_STOP_WORDS = ("der", "die", "und", "zu", "für")


def junk(rng: Random) -> list[str]:
    text = generate_text(rng, 200)
    return [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        re.sub("[aeiou]", "7", text),
    ]


@pytest.fixture(scope="module")
def references():
    rng = Random(1)
    english = [
        *(generate_text(rng, 200) for _ in range(30)),
        *junk(rng),
        *[junk(rng)[1]] * 15,
    ]
    texts = [
        *english,
        *(generate_text(rng, 200, GERMAN_STOP_WORDS) for _ in range(30)),
        generate_text(rng, 200),
    ]
    return fit_references(
        with_conflicting_columns(
            documents(texts, lang=["en"] * len(english) + ["de"] * 30 + ["rare"])
        )
    )


def test_counts_match_brute_force(references):
    rng = Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "c\r\n", " \n", "|"], k=rng.randrange(150)))
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a a",
        "x " * 100_000,
        generate_text(rng, 100_000),
    ]
    for row, text in zip(
        collect_sorted_by_id(
            apply_rules(with_conflicting_columns(documents(texts)), references)
        ),
        texts,
        strict=True,
    ):
        counts = brute_force.text_counts(text)
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_rules_keep_prose_in_known_or_unknown_languages_and_reject_junk(references):
    rng = Random(3)
    prose = [
        generate_text(rng, 60),
        generate_text(rng, 300, GERMAN_STOP_WORDS),
        generate_text(rng, 300, GERMAN_STOP_WORDS),
        generate_text(rng, 3000),
    ]
    texts = [
        *prose,
        *junk(rng),
        generate_text(rng, 300, ("qq", "ww", "rr", "tt", "zz")),
    ]
    result = collect_sorted_by_id(
        apply_rules(
            documents(texts, lang=["en", "de", None, "rare", *["en"] * 5]), references
        )
    )
    assert [reference.lang for reference in references] == ["de", "en"]
    assert [row.compared_with for row in result[:4]] == ["en", "de", "de", "en"]
    assert [(row.base_failed, row.kept) for row in result] == [(False, True)] * 4 + [
        (False, False)
    ] * 5


def test_all_rows_fall_back_to_base_rules_without_references():
    df = documents(
        [generate_text(Random(4), 60).upper()] * 3 + ["short"], ids=[1, 1, None, None]
    )
    assert collect_tuples(apply_rules(df, fit_references(df)), "doc_id", "kept") == [
        (1, True),
        (1, True),
        (None, False),
        (None, True),
    ]


def test_filtered_rules_plan_has_no_python_udfs_or_recomputation(references):
    plan = get_executed_plan(apply_rules(documents(["text"]), references).where("kept"))
    assert not re.search("Python|Pandas|Arrow|Join|Exchange hash", plan)
    assert plan.count("array_remove(split(") == 1


def test_jensen_shannon_distance():
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5], [0.5, 0.5]),
        ([0.1, 0.0, 0.9, 0.0], [0.3, 0.3, 0.4, 0.0]),
    ]
    df = make_df(
        "p array<double>, q array<double>", [{"p": p, "q": q} for p, q in pairs]
    )
    actual = [
        row[0]
        for row in df.select(jensen_shannon_distance(F.col("p"), F.col("q"))).collect()
    ]
    assert actual == pytest.approx(
        [brute_force.jensen_shannon(*pair) for pair in pairs]
    )


class StubClassifier:
    """Classifier stub that parses the input text as its log-odds."""

    good_share = 0.5
    log_odds = float


def score_sites(sites: list[tuple[str, str, float, int]]) -> dict:
    hosts, paths, texts = zip(
        *(
            (host, path, str(log_odds))
            for host, path, log_odds, n in sites
            for _ in range(n)
        )
    )
    result = score_quality(
        documents(texts, source=hosts, lang=paths),
        StubClassifier,
        F.col("source"),
        F.col("lang"),
    )
    return {
        (row.host, row.path): row for row in result.where("text_score = 0.5").collect()
    }


def test_ambiguous_text_falls_back_to_path_then_host_then_corpus_prior():
    host_paths = [
        ("good", "a"),
        ("good", "spam"),
        ("good", "new"),
        ("bad", "a"),
        ("bad", "new"),
    ]
    host_paths += [("tiny", "a"), ("new", "a")]
    known_sites = [
        ("good", "a", 4, 200),
        ("good", "spam", -4, 40),
        ("bad", "a", -4, 100),
        ("tiny", "b", -4, 1),
    ]
    scored = score_sites(
        [*known_sites, *((*host_path, 0, 1) for host_path in host_paths)]
    )
    assert [scored[host_path].kept for host_path in host_paths[:5]] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert scored["new", "a"].score == pytest.approx(
        (200 * 0.982 + 141 * 0.018 + 3.5) / 348, abs=1e-3
    )
    assert (
        scored["bad", "new"].score
        < scored["tiny", "a"].score
        < scored["new", "a"].score
    )


def test_indistinguishable_sites_shrink_to_the_same_prior():
    scored = score_sites(
        [
            (host, "a", log_odds, 9 + (host == "x") * (log_odds > 0))
            for host in "xyz"
            for log_odds in (-4, 0, 4)
        ]
    )
    assert scored["x", "a"].score == pytest.approx(scored["y", "a"].score)


@pytest.mark.usefixtures("as_if_large")
def test_classifier_separates_unseen_junk_from_prose_and_scores_edge_cases():
    def generate_batch(n: int) -> list[str]:
        return [
            text
            for _ in range(n)
            for text in (
                *(generate_text(rng, 100 * i) for i in range(1, 5)),
                *junk(rng),
            )
        ]

    rng, true_labels = Random(5), [1] * 4 + [0] * 4
    train_df = with_conflicting_columns(documents([*generate_batch(10), None, ""]))
    model = fit_quality(train_df, labels([*true_labels * 10, None, 7]), max_examples=60)
    texts = [
        *generate_batch(3),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        "twice",
        "twice",
    ]
    test_df = with_conflicting_columns(
        documents(texts, [*range(len(texts) - 2), None, None])
    )
    result = collect_sorted_by_id(
        score_quality(test_df, model, F.col("source"), F.col("lang"))
    )
    assert [int(row.kept) for row in result[:24]] == true_labels * 3
    assert (
        len(result) == len(texts)
        and all(0 <= row.score <= 1 for row in result)
        and result[-1] == result[-2]
    )


def test_parses_host_and_first_path_segment_from_url():
    urls_df = make_df(
        "url string",
        [
            {"url": url}
            for url in ("https://Ex.org:8/en/1?q=/x", "http://ex.org", "a b", None)
        ],
    )
    assert urls_df.select(*parse_host_and_path("url")).collect() == [
        ("ex.org", "en"),
        ("ex.org", ""),
        (None, None),
        (None, None),
    ]
