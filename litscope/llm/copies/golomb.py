"""Golomb-Rice coding of sorted integers, using about log2(range / count) + 1.5 bits per value."""

import math
import struct

import numpy as np

# Header fields: number of values, bits per remainder.
_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of one or more sorted non-negative values: all remainders, then all quotients in unary."""
    deltas = np.diff(values, prepend=0)
    n_bits = round(math.log2(max(1, deltas.mean() * math.log(2))))
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :n_bits]
    ends = np.cumsum((deltas >> n_bits) + 1)
    quotients = np.zeros(ends[-1], np.uint8)
    quotients[ends - 1] = 1
    return (
        _HEADER.pack(len(deltas), n_bits)
        + np.packbits(np.concatenate((remainders.ravel(), quotients))).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original values."""
    count, n_bits = _HEADER.unpack_from(encoded)
    stream = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = stream[: count * n_bits].reshape(count, n_bits) @ (
        1 << np.arange(n_bits)
    )
    quotients = np.diff(np.flatnonzero(stream[count * n_bits :]), prepend=-1) - 1
    return np.cumsum(quotients << n_bits | remainders)
