"""Pack examples into training sequences subject to simultaneous token, segment and loss-token limits.

Each task tokenises its examples and packs them from a bounded pool, so no shuffle is needed. Pieces from the
least-filled sequences are carried over into the next pool and repacked with later examples.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from litscope.llm.support.documents import text_or_empty
from litscope.llm.support.workers import map_to_rows
from litscope.llm.tokens.bin_packing import pack_vectors
from litscope.llm.tokens.distinct_words import (
    TOKEN_IDS_TYPE,
    WordEncoder,
    to_list_array,
)
from litscope.llm.tokens.vocabularies import broadcast_model

ID_BYTES = 4
# Pool size for the bin-packing heuristic. A larger pool packs more tightly but takes longer per piece.
POOL_PIECES = 4096

_CARRYOVER_DIVISOR = 8
_PROBE_TEXT = "It's  two\n\nlines,\t42 words .\r\n"
_SEQUENCE_SCHEMA = """
    ids binary, n_tokens long, n_loss_tokens long,
    pieces array<struct<doc_id: long, start: long, length: long, loss_tokens: long, doc_tokens: long, offset: long>>
"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


@lru_cache(maxsize=1)
def _get_text_encoder(model: bytes) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Build a function that encodes texts as token ids, cached per worker.

    A tokenizer that discards whitespace gives the same ids word by word, so each distinct word is encoded only once.
    """
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        token_to_word = np.searchsorted(
            word_ends, [start for start, _ in encoding.offsets], side="right"
        )
        return to_list_array(
            encoding.ids, np.bincount(token_to_word, minlength=len(words))
        )

    def encode_texts(texts: pa.Array) -> Iterator[pa.ListArray]:
        return (
            pa.array(
                [tokenizer.encode(text.as_py(), add_special_tokens=False).ids],
                TOKEN_IDS_TYPE,
            )
            for text in texts
        )

    word_encoder = WordEncoder(pc.ascii_split_whitespace, encode_words)
    probe = pa.array([_PROBE_TEXT])
    return (
        word_encoder
        if list(word_encoder(probe)) == list(encode_texts(probe))
        else encode_texts
    )


def _encode_examples(
    model: bytes, batch: pa.RecordBatch
) -> Iterator[tuple[int | None, bytes, bytes]]:
    """Yield each row's ``doc_id`` with its prompt and response encoded as little-endian token ids."""

    def encode_to_bytes(texts: pa.Array) -> Iterator[bytes]:
        return (
            ids.values.to_numpy().astype("<u4").tobytes()
            for chunk in _get_text_encoder(model)(texts)
            for ids in chunk
        )

    return zip(
        batch["doc_id"].to_pylist(),
        encode_to_bytes(batch["prompt"]),
        encode_to_bytes(batch["response"]),
    )


def _split_example(
    doc_id: int | None, prompt: bytes, response: bytes, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit within the limits."""
    ids = prompt + response
    n_prompt = len(prompt) // ID_BYTES
    n_tokens = len(ids) // ID_BYTES
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt)
        stop = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        piece_ids = ids[start * ID_BYTES : stop * ID_BYTES]
        yield _Piece(
            doc_id, start, stop - start, max(0, stop - loss_start), n_tokens, piece_ids
        )
        start = stop


def _pack_pieces(
    pieces: Iterator[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    capacity = np.array(astuple(limits))
    carryover: list[list[_Piece]] = []
    while new_pieces := list(islice(pieces, POOL_PIECES)):
        pool = [piece for sequence in carryover for piece in sequence] + new_pieces
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
        bins = sorted(
            pack_vectors(demands, capacity),
            key=lambda items: (demands[items].sum(axis=0) / capacity).max(),
        )
        n_carryover = np.searchsorted(
            np.cumsum([len(items) for items in bins]), POOL_PIECES // _CARRYOVER_DIVISOR
        )
        sequences = [[pool[item] for item in items] for items in bins]
        carryover = sequences[:n_carryover]
        yield from sequences[n_carryover:]
    yield from carryover


def _build_sequences(
    model: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    pieces = (
        piece
        for batch in batches
        for doc_id, prompt, response in _encode_examples(model.value, batch)
        for piece in _split_example(doc_id, prompt, response + end_bytes, limits)
    )
    for sequence in _pack_pieces(pieces, limits):
        piece_metadata, offset = [], 0
        for piece in sequence:
            piece_metadata.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.loss_tokens,
                    piece.doc_tokens,
                    offset,
                )
            )
            offset += piece.length
        yield b"".join(piece.ids for piece in sequence), offset, sum(
            piece.loss_tokens for piece in sequence
        ), piece_metadata


def pack_sequences(
    examples: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise examples with a ``tokenizers`` model file and pack every token into exactly one sequence.

    An example consists of the optional column named by ``prompt``, then ``text`` and ``end_id``. Only the prompt is
    excluded from the loss. An example is split only if it exceeds a limit on its own. Null text is treated as empty,
    leaving just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are packed too. Other columns are ignored.

    Returns one row per sequence: a unique but non-consecutive ``sequence_id``, the unpadded ``ids`` as little-endian
    32-bit integers, ``n_tokens``, ``n_loss_tokens`` and ``pieces``. Each piece holds ``length`` of the ``doc_tokens``
    tokens of ``doc_id``, beginning at ``start`` in the example and at ``offset`` in the sequence. Its last
    ``loss_tokens`` tokens contribute to the loss.
    """
    model = broadcast_model(examples.sparkSession, Path(tokenizer_path).read_bytes())
    texts = examples.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty(prompt) if prompt else F.lit("")).alias(
            "prompt"
        ),
        F.make_valid_utf8(text_or_empty("text")).alias("response"),
    )
    # Sort for determinism, so a retried task produces the same sequences with the same ids.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    sequences = map_to_rows(
        sorted_texts, partial(_build_sequences, model, end_id, limits), _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
