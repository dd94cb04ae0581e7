"""Tests for byte-level BPE and sequence packing against reference tokenizers run on full texts."""

import base64
from collections import defaultdict
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from litscope.llm.tokens import packing
from litscope.llm.tokens.byte_bpe import SPLIT_PATTERN, ByteBpe
from litscope.llm.tokens.packing import SequenceLimits, pack_sequences
from litscope.llm.tokens.piece_model import read_ranks
from litscope.llm.tokens.vocabularies import tokenizer_file
from tests.llm.brute_force import as_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import make_df, get_executed_plan, collect_tuples


def generate_varied_texts() -> list[str | None]:
    rng = Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)
    ]
    multiscript_text = "".join(chr(rng.randrange(1, 0x800)) for _ in range(5000))
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        multiscript_text,
        "a" * 5000,
        " " * 300 + "!" * 301,
        generate_text(rng, 20_000),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = generate_varied_texts()
    path = tokenizer_file(name)
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )
    codec = ByteBpe.from_ranks(spark, path)
    encoded_df = with_conflicting_columns(documents(texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    for row, text in zip(
        collect_sorted_by_id(encoded_df.withColumn("decoded", codec.decode("ids"))),
        texts,
        strict=True,
    ):
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(text or ""),
            as_bytes(text),
        )


def test_vocabulary_supports_rank_gaps_and_tokens_unreachable_by_merges(
    spark, tmp_path
):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 258}
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), ranks[token]) for token in ranks
        )
    )
    codec = ByteBpe.from_ranks(spark, tmp_path / "ranks")
    assert collect_tuples(documents(["xyz,xyzaaa"]).select(codec.encode("text"))) == [
        ([258, 44, 120, 121, 122, 256, 97],)
    ]
    ids_df = make_df(
        "ids array<int>",
        [{"ids": ids} for ids in ([258, 255], [], None, [None], [-1], [257], [259])],
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"xyz\xff",
        b"",
        *[None] * 5,
    ]


def unpack_sequences(
    sequences: list, limits: SequenceLimits
) -> dict[int, list[tuple[int, bool]]]:
    """Validate sequences against the limits and reassemble each example's (token ID, loss flag) pairs."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        lengths = [piece.length for piece in sequence.pieces]
        assert (
            len(ids) == sequence.n_tokens == sum(lengths) <= limits.tokens
            and len(lengths) <= limits.segments
        )
        assert (
            sequence.n_loss_tokens
            == sum(piece.loss_tokens for piece in sequence.pieces)
            <= limits.loss_tokens
        )
        assert [piece.offset for piece in sequence.pieces] == [
            0,
            *np.cumsum(lengths[:-1]),
        ]
        for piece in sequence.pieces:
            for pos in range(piece.length):
                is_loss_token = pos >= piece.length - piece.loss_tokens
                tokens_by_doc[piece.doc_id].append(
                    (piece.start + pos, ids[piece.offset + pos], is_loss_token)
                )
    return {
        doc_id: [token[1:] for token in sorted(tokens)]
        for doc_id, tokens in tokens_by_doc.items()
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_instruction_examples_round_trip_and_respect_limits(name):
    texts = generate_varied_texts()
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    encodings = Tokenizer.from_file(str(tokenizer_file(name))).encode_batch(
        [text or "" for text in texts], False, False
    )
    rows = [
        {"doc_id": doc_id, "question": texts[doc_id - 1], "text": text}
        for doc_id, text in enumerate(texts)
    ]
    examples_df = with_conflicting_columns(
        make_df("doc_id int, question string, text string", rows)
    ).repartition(2)
    sequences = pack_sequences(
        examples_df, tokenizer_file(name), 1, limits, prompt="question"
    ).collect()
    assert unpack_sequences(sequences, limits) == {
        doc_id: [(token, False) for token in encodings[doc_id - 1].ids]
        + [(token, True) for token in [*encoding.ids, 1]]
        for doc_id, encoding in enumerate(encodings)
    }


def test_documents_are_packed_unsplit_with_little_padding_and_no_shuffle():
    rng = Random(2)
    limits = SequenceLimits(tokens=128)
    texts = ["word " * rng.randrange(100) for _ in range(2 * packing.POOL_PIECES + 100)]
    packed_df = pack_sequences(
        documents(texts).coalesce(1), tokenizer_file("word_bpe_49k.json"), 1, limits
    )
    sequences = packed_df.collect()
    assert "Exchange" not in get_executed_plan(packed_df)
    assert (
        sum(len(sequence.pieces) for sequence in sequences)
        == len(unpack_sequences(sequences, limits))
        == len(texts)
    )
    assert sum(
        sequence.n_tokens for sequence in sequences
    ) > 0.99 * limits.tokens * len(sequences)


def test_duplicate_rows_and_null_ids_are_all_packed():
    packed_df = pack_sequences(
        documents(["a", "a", None], [1, 1, None]),
        tokenizer_file("word_bpe_49k.json"),
        1,
    )
    assert collect_tuples(packed_df.select(F.inline("pieces")), "doc_id", "length") == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
