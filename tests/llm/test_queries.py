"""Tests for the built-in queries and the corpus pipeline on sample and synthetic tables."""

import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from litscope.llm import queries
from litscope.llm.support.documents import read_documents
from litscope.llm.support.staging import stage
from litscope.llm.tokens.vocabularies import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import documents, labels, generate_text, with_conflicting_columns
from tests.support.rows import read_rows, collect_tuples

COLUMNS = {
    queries.line_dedup: "doc_id bigint, n_lines bigint, n_removed bigint, "
    "spans array<struct<start:bigint,stop:bigint>>, text string",
    queries.quality_classifier: "doc_id bigint, host string, path string, text_score double, host_prior double",
    queries.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.sequence_packing: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    queries.exact_dedup: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.byte_bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    corpus_pipeline.run: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint",
}


def write_tables(data_dir, docs_df, toxic_labels: list[int | None]) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels(toxic_labels).selectExpr(
        "doc_id", "label AS toxic", "1 AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, bytes]:
    return dict(
        sorted(
            (row["doc_id"], brute_force.as_bytes(row["text"]))
            for row in read_rows(small_dir, "documents")
        )
    )


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(
        spark, write_tables(tmp_path, with_conflicting_columns(documents([])), [])
    )
    assert result.collect() == []
    assert ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes).startswith(
        COLUMNS[query]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact", "substrings"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        assert sorted(query(spark, small_dir).collect()) == sorted(
            conn.sql(statement).fetchall()
        )


def test_deduplicated_text_digests_match_brute_force(spark, small_dir, texts):
    words = [text.split() for text in texts.values()]
    assert sorted(queries.substring_dedup(spark, small_dir).collect()) == [
        (
            doc_id,
            len(doc_words),
            sum(mask),
            digest(b" ".join(brute_force.without(doc_words, mask))),
        )
        for doc_id, doc_words, mask in zip(
            texts, words, brute_force.later_repeats(words, 20)
        )
    ]
    assert sorted(queries.suffix_array_dedup(spark, small_dir).collect()) == [
        (
            doc_id,
            len(text),
            sum(mask),
            len(brute_force.spans(mask)),
            digest(bytes(brute_force.without(text, mask))),
        )
        for (doc_id, text), mask in zip(
            texts.items(), brute_force.all_repeats(list(texts.values()), 200)
        )
    ]


def test_document_hashes_match_brute_force(spark, small_dir, texts):
    digests = dict(
        collect_tuples(queries.exact_dedup(spark, small_dir), "doc_id", "text_sha256")
    )
    assert digests == {doc_id: digest(text.lower()) for doc_id, text in texts.items()}
    fingerprints = dict(
        collect_tuples(
            queries.simhash_near_dedup(spark, small_dir), "doc_id", "fingerprint"
        )
    )
    assert fingerprints == {
        doc_id: f"{brute_force.simhash(text.decode()):016x}"
        for doc_id, text in texts.items()
    }


def test_token_id_digests_match_reference_tokenizer(spark, small_dir, texts):
    def encode_texts(name: str) -> dict[int, list[int]]:
        tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
        return {
            doc_id: tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for doc_id, text in texts.items()
        }

    assert sorted(queries.byte_bpe_round_trip(spark, small_dir).collect()) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids)).encode()),
            digest(texts[doc_id]),
        )
        for doc_id, ids in encode_texts("byte_bpe_50k.json").items()
    ]
    ids_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in encode_texts(queries.PACKING_TOKENIZER).items()
    }
    packed_lengths = Counter()
    for piece in queries.sequence_packing(spark, small_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, medium_dir, query, label):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(medium_dir, "labels")}
    result = query(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    for class_label in (0, 1):
        class_rows = [
            row
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert np.mean([row.predicted == class_label for row in class_rows]) > 0.9


def test_line_dedup_removes_one_and_two_line_duplicates_but_keeps_incidental_word(
    spark, tmp_path
):
    # The licence line is synthetic test data.
    passage = generate_text(Random(1), 60)
    line_pair = "Read more\nShare it"
    licence = "Licensed for any use."
    texts = [
        f"{passage}\nLes.",
        line_pair,
        f"a\n{licence}",
        passage,
        f"b\n{line_pair}\nc",
        f"Les.\n {licence}\nd",
    ]
    data_dir = write_tables(tmp_path, documents(texts), [])
    expected = [*texts[:3], "", "b\nc", "Les.\nd"]
    assert collect_tuples(
        queries.line_dedup(spark, data_dir), "doc_id", "text"
    ) == list(enumerate(expected))
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, read_documents(spark, data_dir), data_dir
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, text in enumerate(expected) if text
    ]


def test_each_pipeline_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, 100) for _ in range(200)]
    # "grawlix" is a placeholder insult for this test.
    toxic = [f"{generate_text(rng, 50)} grawlix" for _ in range(20)]
    lines = "one\ntwo\nthree"
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    dedup_cases = [
        lines,
        f"{lines}\nfour",
        lines,
        long_text,
        f"{long_text} more",
        f"<{passage}>",
        f"[{passage}]",
        None,
        "",
        "x",
        "x",
    ]
    ids = [*range(229), None, None]
    input_df = with_conflicting_columns(documents([*clean, *toxic, *dedup_cases], ids))
    data_dir = write_tables(tmp_path, input_df, [0] * 200 + [1] * 20)

    expected, docs_df = Counter(
        zip(ids, [*clean, *toxic, *dedup_cases])
    ), read_documents(spark, data_dir)
    changes = [
        (zip(range(200, 220), toxic), []),
        ([(221, dedup_cases[1]), (222, lines)], [(221, "four")]),
        ([(224, dedup_cases[4]), (228, ""), (None, "x")], []),
        ([(225, dedup_cases[5]), (226, dedup_cases[6])], [(225, "<>"), (226, "[]")]),
    ]
    for (_, transform), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        docs_df, expected = stage(
            transform(spark, docs_df, data_dir)
        ), expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == input_df.dtypes and collect_tuples(
            docs_df.select("id", "kept").distinct()
        ) == [("id", "kept")]
        assert Counter(collect_tuples(docs_df, "doc_id", "text")) == expected
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == {doc_id for doc_id, _ in expected}
