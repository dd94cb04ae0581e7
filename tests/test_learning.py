"""Evaluate model outputs against independent brute-force results or held-out ground truth."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from litscope.learning.related import related_articles
from litscope.learning.themes import keyword_communities
from litscope.operators.institutions import affiliation_institutions
from litscope.plans import enrichment
from litscope.queries import authors, subjects
from litscope.sources.tables import read_table
from tests.support import brute_force
from tests.support.rows import (
    make_article,
    collect_dicts,
    make_df,
    person,
    read_rows,
    stored,
    collect_tuples,
)


def cosines(records: list[dict]) -> np.ndarray:
    """Return the pairwise TF-IDF cosine similarity matrix with the diagonal set to zero."""
    term_freqs = [Counter(brute_force.article_tokens(record)) for record in records]
    doc_freqs = Counter(token for counts in term_freqs for token in counts)
    token_index = {token: i for i, token in enumerate(doc_freqs)}
    vectors = np.zeros((len(records), len(token_index)))
    for i, counts in enumerate(term_freqs):
        for token, tf in counts.items():
            vectors[i, token_index[token]] = tf * math.log(
                len(records) / doc_freqs[token]
            )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return (vectors @ vectors.T) * (1 - np.eye(len(records)))


def make_articles_with_titles(*titles: str):
    return make_df(
        "articles",
        [
            make_article(str(i), title=title, abstract_sections=None)
            for i, title in enumerate(titles)
        ],
    )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_related_articles_are_approximate_nearest_neighbors_with_exact_similarities(
    spark, data_dir
):
    records = brute_force.read_latest_articles(data_dir)
    similarity_matrix = cosines(records)
    row_index = {record["article_id"]: i for i, record in enumerate(records)}
    scores_by_article = defaultdict(list)
    for row in sorted(
        collect_dicts(subjects.related_articles(spark, data_dir)),
        key=lambda row: row["position"],
    ):
        assert (
            0
            < row["similarity"]
            == pytest.approx(
                similarity_matrix[
                    row_index[row["article_id"]], row_index[row["related_id"]]
                ]
            )
        )
        scores_by_article[row["article_id"]].append(row["similarity"])
        assert row["position"] == len(scores_by_article[row["article_id"]]) <= 5
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_article.values()
    )
    assert (
        sum(map(sum, scores_by_article.values()))
        >= 0.9 * np.sort(similarity_matrix)[:, -5:].sum()
    )


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_related_articles_stay_near_optimal_as_corpus_grows(size):
    rng = np.random.default_rng(size)
    zipf_weights = 1 / np.arange(1, 201)
    corpus = 200 * rng.integers(40, size=(size, 1)) + rng.choice(
        200, (size, 30), p=zipf_weights / zipf_weights.sum()
    )
    related_df = related_articles(
        make_articles_with_titles(
            *(" ".join(f"w{token_id}" for token_id in doc) for doc in corpus)
        )
    )
    actual_total = (
        related_df.where(F.col("article_id").cast("int") < 200)
        .agg(F.sum("similarity"))
        .first()[0]
    )

    optimal_total = 0
    for topic in range(40):
        doc_ids = np.flatnonzero(corpus[:, 0] // 200 == topic)
        term_freqs = np.array(
            [np.bincount(doc % 200, minlength=200) for doc in corpus[doc_ids]]
        )
        vectors = term_freqs * np.log(
            size / np.maximum(1, (term_freqs > 0).sum(axis=0))
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        optimal_total += np.sort(vectors[doc_ids < 200] @ vectors.T)[:, -6:-1].sum()
    assert 0.95 * optimal_total <= actual_total <= optimal_total + 1e-6


def test_duplicate_texts_are_related_even_when_not_top_ranked_for_any_token():
    articles_df = make_articles_with_titles(
        *["alpha beta gamma"] * 60, *["alpha", "beta", "gamma", "delta"] * 20
    )
    duplicate_matches_df = related_articles(articles_df).where(
        F.col("article_id").cast("int") < 60
    )
    assert [
        similarity
        for (similarity,) in collect_tuples(duplicate_matches_df, "similarity")
    ] == pytest.approx([1.0] * 300)


def test_abstract_topics_clusters_similar_articles_and_writes_summaries(
    spark, medium_dir, output
):
    records = [
        record
        for record in brute_force.read_latest_articles(medium_dir)
        if brute_force.article_tokens(record)
    ]
    topic_by_article = dict(
        collect_tuples(
            enrichment.abstract_topics(
                read_table(spark, medium_dir, "articles"), output
            )
        )
    )
    assert len(topic_by_article) == len(records)
    assert 8 <= len(set(topic_by_article.values())) and set(
        topic_by_article.values()
    ) <= set(range(16))
    topics = np.array([topic_by_article[record["article_id"]] for record in records])
    similarity_matrix = cosines(records)
    off_diagonal = ~np.eye(len(records), dtype=bool)
    assert (
        similarity_matrix[(topics[:, None] == topics) & off_diagonal].mean()
        >= 2 * similarity_matrix[off_diagonal].mean()
    )
    topic_summaries = collect_dicts(spark.read.parquet(f"{output}/topics"))
    assert {row["topic"]: row["n_articles"] for row in topic_summaries} == Counter(
        topic_by_article.values()
    )
    assert all(
        len(row["leading_tokens"]) == 10 and "the" not in row["leading_tokens"]
        for row in topic_summaries
    )


def test_heavily_duplicated_text_occupies_only_one_topic(output):
    distinct_titles = [f"subject{i % 40} detail{i // 2}" for i in range(200)]
    assignments_df = enrichment.abstract_topics(
        make_articles_with_titles(*["always the same"] * 800, *distinct_titles), output
    )
    assert assignments_df.select("topic").distinct().count() == 16


@pytest.mark.parametrize(
    "titles", [["same text"] * 3, ["alone"], ["a b", "b a", "c", "c", "d", "--"] * 4]
)
def test_duplicate_texts_share_a_topic_in_degenerate_corpus(output, titles):
    assignments = collect_tuples(
        enrichment.abstract_topics(make_articles_with_titles(*titles), output)
    )
    token_sets = {
        str(i): frozenset(brute_force.tokens(title))
        for i, title in enumerate(titles)
        if title != "--"
    }
    assert sorted(article_id for article_id, _ in assignments) == sorted(token_sets)
    assert len(
        {(token_sets[article_id], topic) for article_id, topic in assignments}
    ) == len(set(token_sets.values()))


@pytest.mark.parametrize(
    ("data_dir", "least_gain"), [("medium", 1.8), ("awkward", 0)], indirect=["data_dir"]
)
def test_suggestions_use_training_labels_and_beat_frequency_baseline_on_predictive_text(
    spark, data_dir, least_gain, output
):
    labels = {
        record["article_id"]: {
            keyword.lower()
            for keywords in record["keyword_lists"] or []
            for keyword in keywords or []
            if keyword
        }
        for record in brute_force.read_latest_articles(data_dir)
    }
    target_ids = {
        article_id
        for article_id in labels
        if article_id.endswith("0") or not labels[article_id]
    }
    train_label_counts = Counter(
        label
        for article_id in labels.keys() - target_ids
        for label in labels[article_id]
    )
    baseline_labels = set(
        sorted(
            train_label_counts, key=lambda label: (-train_label_counts[label], label)
        )[:5]
    )
    suggestions = collect_tuples(
        enrichment.suggest_keywords(read_table(spark, data_dir, "articles"), output)
    )
    assert sorted(row[:2] for row in suggestions) == sorted(
        (article_id, rank) for article_id in target_ids for rank in range(1, 6)
    )
    assert len(
        {
            (article_id, keyword)
            for article_id, _, keyword in suggestions
            if keyword in train_label_counts
        }
    ) == len(suggestions)
    hits = sum(keyword in labels[article_id] for article_id, _, keyword in suggestions)
    baseline_hits = sum(
        len(labels[article_id] & baseline_labels) for article_id in target_ids
    )
    n_held_out = sum(bool(labels[article_id]) for article_id in target_ids)
    assert collect_tuples(spark.read.parquet(f"{output}/suggestion_quality")) == [
        (n_held_out, hits, baseline_hits)
    ]
    assert hits >= least_gain * baseline_hits


def test_token_suggests_all_its_keywords_and_long_keyword_lists_are_used_in_training(
    output,
):
    def make_labelled_articles(
        start_index: int, title: str, keywords: list[str], n_articles: int
    ) -> list[dict]:
        fields = {
            "title": title,
            "abstract_sections": None,
            "keyword_lists": [keywords],
        }
        return [
            make_article(f"{start_index + i}1", **fields) for i in range(n_articles)
        ]

    long_keyword_list = [f"k{i:03}" for i in range(100)]
    rows = [
        *make_labelled_articles(0, "usual", list("abcde"), 30),
        *make_labelled_articles(100, "other", list("vwxyz"), 20),
    ]
    rows += make_labelled_articles(200, "broad", long_keyword_list, 20)
    rows += [
        *make_labelled_articles(300, "other other", [], 1),
        *make_labelled_articles(400, "broad " * 2, [], 1),
    ]
    suggestions = collect_tuples(
        enrichment.suggest_keywords(make_df("articles", rows), output),
        "article_id",
        "keyword",
    )
    assert suggestions == [
        *(("3001", keyword) for keyword in "vwxyz"),
        *(("4001", keyword) for keyword in long_keyword_list[:5]),
    ]


def test_held_out_keywords_do_not_leak_into_suggestions(spark, small_dir, output):
    articles_df = read_table(spark, small_dir, "articles")
    masked_keywords = F.when(
        F.col("article_id").endswith("0"), F.lit([["other"]])
    ).otherwise(F.col("keyword_lists"))
    masked_df = articles_df.withColumn("keyword_lists", masked_keywords).repartition(5)
    assert collect_tuples(
        enrichment.suggest_keywords(articles_df, output)
    ) == collect_tuples(enrichment.suggest_keywords(masked_df, output))


def f1(predicted_labels: list, true_labels: list) -> float:
    def count_pairs(labels):
        return sum(math.comb(n, 2) for n in Counter(labels).values())

    return (
        2
        * count_pairs(zip(predicted_labels, true_labels))
        / (count_pairs(predicted_labels) + count_pairs(true_labels))
    )


@pytest.mark.parametrize(
    ("data_dir", "learnable"),
    [("medium", True), ("awkward", False)],
    indirect=["data_dir"],
)
def test_disambiguation_respects_identifiers_and_beats_exact_name_baseline_on_learnable_data(
    spark, data_dir, learnable, output
):
    entries = brute_force.byline_entries(data_dir)
    result = collect_tuples(
        enrichment.disambiguate_authors(read_table(spark, data_dir, "articles"), output)
    )
    person_labels = {
        (article_id, position): label for article_id, position, label in result
    }
    assert (
        len(result) == len(entries)
        and person_labels.keys() == entries.keys()
        and None not in person_labels.values()
    )
    identifiers = {
        key: entry["identifier"]
        for key, entry in entries.items()
        if entry["identifier"]
    }
    held_out_keys = [key for key in identifiers if key[0][-1] in "012"]
    train_pairs = {
        (identifiers[key], person_labels[key])
        for key in identifiers.keys() - held_out_keys
    }
    assert (
        len(train_pairs)
        == len({identifier for identifier, _ in train_pairs})
        == len({label for _, label in train_pairs})
    )
    true_labels = [identifiers[key] for key in held_out_keys]
    model_f1 = f1([person_labels[key] for key in held_out_keys], true_labels)
    baseline_f1 = f1(
        [
            (entries[key]["fore_name"], entries[key]["last_name"])
            for key in held_out_keys
        ],
        true_labels,
    )
    reported_scores = dict(
        collect_tuples(spark.read.parquet(f"{output}/disambiguation_quality"))
    )
    assert reported_scores == pytest.approx(
        {"model": model_f1, "baseline": baseline_f1}
    )
    assert model_f1 > baseline_f1 or not learnable


def test_same_name_authors_are_disambiguated_by_institution_without_held_out_identifiers(
    output,
):
    north_affiliation = "Dept. of X, North University, Leeds"
    south_affiliation = "Dept. of Y, South Hospital, Bath"
    author_by_article = {
        "13": person("Ana", "Réyes", north_affiliation, identifier="A"),
        "14": person("Ana", "Reyes", south_affiliation, identifier="B"),
        "20": person("A", "Reyes", "Unit of Z, NORTH UNIV., Leeds", identifier="B"),
        "25": person("Ana", "Reyes", south_affiliation),
        "26": person("Ana", "Reyes"),
    }
    articles_df = make_df(
        "articles",
        [
            make_article(article_id, authors=[author])
            for article_id, author in author_by_article.items()
        ],
    )
    person_labels = dict(
        collect_tuples(
            enrichment.disambiguate_authors(articles_df, output), "article_id", "person"
        )
    )
    assert (
        person_labels["13"]
        == person_labels["20"]
        != person_labels["14"]
        == person_labels["25"]
    )
    assert len(set(person_labels.values())) == 3
    labels_without_holdout = dict(
        collect_tuples(
            enrichment.disambiguate_authors(articles_df, output, ""),
            "article_id",
            "person",
        )
    )
    assert labels_without_holdout["20"] == labels_without_holdout["14"]


def test_planted_communities_are_recovered_despite_high_frequency_keyword():
    rng = Random(5)
    rows = [stored("solo", keyword="alone"), stored("none", keyword=None)]
    for i in range(400):
        keywords = [f"{'abcd'[i % 4]}{n}" for n in rng.sample(range(30), 4)] + [
            "common"
        ] * (i % 3 > 0)
        rows += [stored(str(i), keyword=keyword) for keyword in keywords]
    communities = defaultdict(set)
    for row in collect_dicts(keyword_communities(make_df("pub_keywords", rows))):
        communities[row["community"], row["community_size"]].add(row["keyword"])
    assert all(
        name in keywords and size == len(keywords)
        for (name, size), keywords in communities.items()
    )
    expected = [{f"{prefix}{n}" for n in range(30)} for prefix in "abcd"] + [{"alone"}]
    assert sorted(
        sorted(keywords - {"common"}) for keywords in communities.values()
    ) == sorted(map(sorted, expected))


def test_keyword_communities_have_high_modularity_in_cooccurrence_graph(
    spark, medium_dir
):
    adjacency = brute_force.count_shared_articles(
        read_rows(medium_dir, "pub_keywords"), "keyword"
    )
    community_by_keyword = dict(
        collect_tuples(
            subjects.keyword_communities(spark, medium_dir), "keyword", "community"
        )
    )
    assert community_by_keyword.keys() == adjacency.keys()
    volumes = Counter()
    for keyword, neighbors in adjacency.items():
        volumes[community_by_keyword[keyword]] += neighbors.total()
    internal_weight = sum(
        weight
        for keyword, neighbors in adjacency.items()
        for neighbor, weight in neighbors.items()
        if community_by_keyword[keyword] == community_by_keyword[neighbor]
    )
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.38
    )


def test_institution_resolution_merges_spelling_variants_but_not_distinct_institutions():
    # The addresses and contact details are synthetic.
    expected = {
        ("Öst University", "Lund"): [
            "Department of Surgery, Öst University, Lund, Northland.",
            "Dept. of Virology, Öst University, Lund, Northland, Republic of. Contact: a@mail.example.",
            "AFFILIATION UNIT OF X,  OST UNIV., LUND, NORTHLAND",
            "Institute of Virology; The Öst University; 22100 Lund",
            "Öst University. b@mail.example",
            "School of Nursing, University of Öst, Lund",
        ],
        ("North Research & Care Centre", "Bath"): [
            "North Research & Care Centre, Bath",
            "Dept. of X, North Research & Care Centre, Bath",
            "Division of Y, North Res. and Care Center, Bath",
        ],
        ("General Hospital", "Bath"): ["Dept. of X, General Hospital, Bath"],
        ("General Hospital", "Leeds"): ["Dept. of X, General Hospital, Leeds"],
        ("General Hospital", None): ["General Hospital."],
        ("Deptford University", "Bath"): [
            "Centre for Trials, Deptford University, Bath"
        ],
        ("Acme Ltd", "Bath"): ["Department of Trials, Acme Ltd, Bath"],
    }
    institution_by_affiliation = {
        affiliation: institution
        for institution, variants in expected.items()
        for affiliation in variants
    }
    authors_df = make_df(
        "pub_authors",
        [
            stored("1", affiliation=affiliation)
            for affiliation in [*institution_by_affiliation, None, "", " -- "]
        ],
    )
    assert {
        affiliation: (name, city)
        for affiliation, name, city in collect_tuples(
            affiliation_institutions(authors_df)
        )
    } == institution_by_affiliation


def test_publications_are_counted_once_per_institution(spark, medium_dir):
    articles_by_institution = defaultdict(set)
    for row in read_rows(medium_dir, "pub_authors"):
        if row["affiliation"]:
            name, city = row["affiliation"].split(",")[1:3]
            articles_by_institution[tuple(brute_force.tokens(f"{name} {city}"))].add(
                row["article_id"]
            )
    result = collect_tuples(
        authors.resolve_institutions(spark, medium_dir),
        "institution",
        "city",
        "n_publications",
    )
    assert sorted(
        (tuple(brute_force.tokens(f"{name} {city}")), n) for name, city, n in result
    ) == sorted((key, len(ids)) for key, ids in articles_by_institution.items())
