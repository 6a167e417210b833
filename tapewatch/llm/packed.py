"""Flat NumPy representations of the texts in an Arrow batch, for vectorized byte- and word-level processing.

``bounds`` always holds each text's start offset in the flat array, followed by the end offset of the last text.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class PackedWords(NamedTuple):
    """Each word's 64-bit hash, and its start offset and size in the flat byte array."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.cumulative_sum(sizes, include_initial=True)


def local_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rebuild an Arrow array from flat bytes and bounds. The zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Iterate over slices of consecutive texts that start in the same block of ``block_bytes`` bytes."""
    _, bounds = flatten_bytes(texts)
    return starmap(
        slice,
        pairwise(
            [
                *np.flatnonzero(is_run_start(bounds[:-1] // block_bytes)).tolist(),
                len(texts),
            ]
        ),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def flatten_words(texts: pa.Array) -> PackedWords:
    """Split texts on ASCII whitespace and hash each word."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    chunk_counts = (sizes + 7) // 8
    chunk_offsets = 8 * local_offsets(chunk_counts)
    remaining_bytes = (np.repeat(sizes, chunk_counts) - chunk_offsets).astype(np.uint64)
    # The shift drops the bytes past the end of the word.
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] << 8 * (8 - np.minimum(remaining_bytes, 8))
    hash_prefix_sums = offsets(mix64(mix64(chunks) + remaining_bytes))
    return PackedWords(
        np.diff(hash_prefix_sums[offsets(chunk_counts)]),
        starts,
        sizes,
        np.searchsorted(starts, bounds),
    )
