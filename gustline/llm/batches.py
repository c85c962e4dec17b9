"""Vectorized tokenization and hashing of Arrow string batches, without a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 20
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_BYTES = ~byte_lookup_table(b" \t\n\v\f\r")


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about 1 MB, split at text boundaries, to limit memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(segment_offsets(sizes)[:-1] // _CHUNK_BYTES)) + 1
    )
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, stop)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are maximal runs of allowed bytes; null texts have none.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts, each terminated by a newline.
        text_offsets: Start offset of each text in `data`.
        starts, ends: Start and end offsets of each word in `data`.
        offsets: Index of each text's first word.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE_BYTES
    ) -> "Words":
        empty_string, newline = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(""), empty_string, newline
        )
        text_offsets = segment_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, text_offsets[-1])
        boundaries = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        num_blocks = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, num_blocks) + 8 * positions_in_segments(
            num_blocks
        )
        remaining_bytes = (np.repeat(self.ends, num_blocks) - block_starts).view(
            np.uint64
        )
        blocks = block_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        block_hashes = _mix_hash_bits(
            _mix_hash_bits(blocks) + remaining_bytes * _GOLDEN
        )
        return np.add.reduceat(block_hashes, segment_offsets(num_blocks)[:-1])

    def shingle_sets(self, shingle_size: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's shingles (word n-grams).

        A text with at least one word but fewer than `shingle_size` yields one hash of all its words.
        """
        word_counts = self.counts
        word_hashes = self.hashes()
        # Zero-pad between texts so a short text's only shingle doesn't extend into the next text.
        padded = np.zeros(
            len(word_hashes) + shingle_size * (len(word_counts) + 1), np.uint64
        )
        padded[np.arange(len(word_hashes)) + shingle_size * self.owners] = word_hashes
        shingles = padded[:-shingle_size].copy()
        for shift in range(1, shingle_size):
            shingles *= _GOLDEN
            shingles += padded[shift : shift - shingle_size]
        shingles = _mix_hash_bits(shingles).view(np.int64)
        starts = self.offsets[:-1] + shingle_size * np.arange(len(word_counts))
        num_shingles = np.minimum(
            word_counts, np.maximum(word_counts - shingle_size + 1, 1)
        )
        return [
            _distinct(shingles[start : start + n])
            for start, n in zip(starts, num_shingles)
        ]


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Convert int64 NumPy arrays to a single Arrow list array."""
    offsets = segment_offsets(np.array([len(array) for array in arrays], np.int64))
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)
