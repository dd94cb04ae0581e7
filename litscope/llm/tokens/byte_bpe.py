"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from litscope.llm.support.workers import apply_to_batches
from litscope.llm.tokens.distinct_words import (
    TOKEN_IDS_TYPE,
    WordEncoder,
    slice_by_size,
)
from litscope.llm.tokens.piece_model import read_ranks, serialise, to_bytes, to_letters
from litscope.llm.tokens.vocabularies import broadcast_model

# Standard byte-level BPE pre-tokenisation: contractions, then runs of letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BATCH_SIZE = 2**20


@lru_cache(maxsize=1)
def _get_encoder(model: bytes, pattern: str) -> WordEncoder:
    """Build the encoder, cached per worker."""
    processor = SentencePieceProcessor(model_proto=model)
    compiled_pattern = regex.compile(pattern)
    unk_id = processor.unk_id()

    def pre_tokenise(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                compiled_pattern.findall(text, concurrent=False)
                for text in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    def encode(pre_tokens: list[str]) -> pa.ListArray:
        pieces = [to_letters(pre_token.encode()) for pre_token in pre_tokens]
        # A rank file may contain tokens unreachable by merges, so an exact vocabulary match takes precedence.
        merged_ids = processor.encode(pieces, num_threads=1)
        exact_ids = processor.piece_to_id(pieces)
        return pa.array(
            [
                ids if exact_id == unk_id else [exact_id]
                for ids, exact_id in zip(merged_ids, exact_ids)
            ],
            TOKEN_IDS_TYPE,
        )

    return WordEncoder(pre_tokenise, encode)


@lru_cache(maxsize=1)
def _token_bytes(model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)
    ranks = range(processor.unk_id())
    return pa.array(
        [
            None if processor.is_unused(rank) else to_bytes(processor.id_to_piece(rank))
            for rank in ranks
        ]
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class ByteBpe:
    """Row-wise column functions for one BPE vocabulary, independent of other rows and columns."""

    model: Broadcast
    pattern: str

    @classmethod
    def from_ranks(
        cls, spark: SparkSession, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a vocabulary from a rank file. Each match of ``pattern`` is encoded independently."""
        return cls(broadcast_model(spark, serialise(read_ranks(path))), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text gives an empty array.

        Invalid UTF-8 bytes are encoded as U+FFFD.
        """
        return apply_to_batches(self._encode, "array<int>", _to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has a null or out-of-vocabulary id."""
        return apply_to_batches(self._decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self._encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, pa.concat_arrays(self._decode(ids))], ["ids", "decoded"]
                )

        return apply_to_batches(
            encode_and_decode, "ids array<int>, decoded binary", _to_valid_utf8(text)
        )

    def _encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        return _get_encoder(self.model.value, self.pattern)(texts)

    def _decode(self, id_lists: pa.ListArray) -> Iterator[pa.Array]:
        tokens = _token_bytes(self.model.value)
        for row_slice in slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        ):
            batch = id_lists[row_slice]
            ids = id_lists[row_slice].flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
            )
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, tokens.take(valid_ids), mask=batch.is_null()
                ),
                b"",
            )
