"""NumPy and Arrow helpers for code that runs on the executors.

Ragged arrays are stored as flat values plus offsets, named ``bounds``: list ``i`` is the slice
``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly, at row boundaries, into at most about ``size`` bytes of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        if len(end_offsets):
            num_slices = -(-end_offsets[-1] // size)
            split_indices = np.searchsorted(
                end_offsets,
                np.arange(num_slices + 1) * end_offsets[-1] // num_slices,
                side="right",
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(np.unique(split_indices).tolist())
            )
    # The Python worker is reused by other tasks, which cannot use memory held in Arrow's pool.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an Arrow string array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode to Python strings, substituting the replacement character for invalid UTF-8."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw_texts]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise on ASCII whitespace, lowercasing only ASCII letters.

    Returns the 64-bit hashes of the vocabulary, each word's index into it, and the offsets of
    each text's words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, longest: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, yield the hashes of the n-grams ending at each token.

    N-grams never cross list boundaries: near the start of a list they are padded to length n.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    hashes = np.zeros(len(tokens), np.uint64)
    for size in range(1, longest + 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = size - 1
        hashes = mix_hash64(prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + tokens)
        yield hashes
