"""Serialise a byte-level BPE vocabulary as a SentencePiece model, without training.

Both algorithms merge the best-scoring adjacent pair, choosing the leftmost on a tie. They therefore tokenise a word
identically when each byte maps to one character, each piece's score is its negative rank and normalisation is off.
"""

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

# Map byte b to code point 256 + b to avoid whitespace and control characters.
_CODE_POINT_OFFSET = 256
_TO_LETTERS = {byte: _CODE_POINT_OFFSET + byte for byte in range(256)}
_TO_BYTES = {code_point: byte for byte, code_point in _TO_LETTERS.items()}

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_UNKNOWN, _UNUSED = 2, 5
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def to_letters(data: bytes) -> str:
    """Map bytes to characters in the model's alphabet."""
    return data.decode("latin-1").translate(_TO_LETTERS)


def to_bytes(letters: str) -> bytes:
    """Map characters in the model's alphabet back to bytes (the inverse of ``to_letters``)."""
    return letters.translate(_TO_BYTES).encode("latin-1")


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Encode fields in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            )
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            parts += _encode_varint(field_number << 3), _encode_varint(value)
    return b"".join(parts)


def serialise(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a model that uses ranks as token ids. The required ``<unk>`` piece comes last and is never emitted."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must have all 256 single bytes.")
    tokens = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            {_TEXT: to_letters(tokens[rank]).encode(), _SCORE: -float(rank)}
            if rank in tokens
            else {_TEXT: b"<unused %d>" % rank, _TYPE: _UNUSED}
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append({_TEXT: b"<unk>", _TYPE: _UNKNOWN})
    normalizer_spec = {
        _NAME: b"identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACES: 0,
        _ESCAPE_WHITESPACES: 0,
    }
    settings = _encode_message(
        {
            _TRAINER: _encode_message({_MODEL_TYPE: _BPE}),
            _NORMALIZER: _encode_message(normalizer_spec),
        }
    )
    return (
        b"".join(_encode_message({_PIECES: _encode_message(piece)}) for piece in pieces)
        + settings
    )
