"""Batch tokenisation that deduplicates and caches words to avoid repeated tokenizer calls."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litscope.llm.support.arrays import offsets, is_run_start

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Word frequencies follow a power law, so at least 90% of the words in a batch of this size are duplicates.
SLICE_BYTES = 2**23
# Size limit of the word-to-ids cache. Frequent words appear early, so they are cached before it fills up.
MEMORY_BYTES = 2**25

_SPLIT_BYTES = 2**20
_WORD_BATCH_SIZE = 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(is_run_start(offsets(sizes) // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def to_list_array(
    values: pa.Array | Sequence[int], lengths: np.ndarray
) -> pa.ListArray:
    """Split a flat sequence of token ids into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(values, pa.int32())
    )


class WordEncoder:
    """Caching text encoder. ``split`` splits texts into words and ``encode`` maps each word in a batch to token ids."""

    def __init__(
        self,
        split: Callable[[pa.Array], pa.ListArray],
        encode: Callable[[list[str]], pa.ListArray],
    ) -> None:
        self._split, self._encode = split, encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of all texts in chunks."""
        for row_slice in slice_by_size(byte_lengths(texts), SLICE_BYTES):
            batch = texts[row_slice].cast(pa.string())
            chunks = [
                self._split(batch[chunk_slice])
                for chunk_slice in slice_by_size(byte_lengths(batch), _SPLIT_BYTES)
            ]
            words = (
                pa.chunked_array([chunk.flatten() for chunk in chunks])
                .dictionary_encode()
                .combine_chunks()
            )
            ids_by_word = self._look_up(words.dictionary)
            word_offset = 0
            for chunk in chunks:
                ids = ids_by_word.take(
                    words.indices.slice(word_offset, len(chunk.values))
                )
                word_offset += len(chunk.values)
                yield pa.ListArray.from_arrays(
                    ids.offsets.take(chunk.offsets), ids.values
                )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batch_starts = range(0, len(misses), _WORD_BATCH_SIZE)
        encoded = (
            self._encode(misses.slice(start, _WORD_BATCH_SIZE).to_pylist())
            for start in batch_starts
        )
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)
