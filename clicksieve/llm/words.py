"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each pair of integers into one order-sensitive hash."""
    return mix64(
        left.astype(np.uint64, copy=False) * _GOLDEN
        + np.asarray(right).astype(np.uint64, copy=False)
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values at each position by repeated doubling, zero-padding past the end."""
    ngrams = np.concatenate([hashes, np.zeros(length - 1, np.uint64)])
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        ngrams = combine_hashes(ngrams[:-step], ngrams[step:])
        current_length = current_length + step
    return ngrams


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``to_utf8_buffer``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, as byte ranges into ``data``, where each text is space-terminated."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        data, text_offsets = _to_space_terminated_buffer(texts)
        return cls(data, text_offsets, *find_true_runs(_is_non_whitespace(data)))

    @classmethod
    def terms_of(cls, texts: pa.Array) -> Words:
        """Split like ``of``, but lowercase the texts and treat each run of punctuation or symbols as its own word."""
        data, text_offsets = _to_space_terminated_buffer(pc.utf8_lower(texts))
        is_alnum = (
            (data >= 0x80)
            | (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
        )
        # UTF-8 lead bytes of Latin-1 punctuation, general punctuation and symbols, and emoji.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            is_alnum[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        char_class = _is_non_whitespace(data).view(np.int8) + is_alnum.view(np.int8)
        boundaries = np.flatnonzero(np.diff(char_class, prepend=np.int8(0)) != 0)
        word_runs = np.flatnonzero(char_class[boundaries] > 0)
        return cls(data, text_offsets, boundaries[word_runs], boundaries[word_runs + 1])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to a prefix of ``first_bytes`` bytes before hashing if set."""
        lengths = self.ends - self.starts
        if first_bytes:
            lengths = np.minimum(lengths, first_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                uint64_view[self.starts[indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            )

        hashes = combine_hashes(lengths, read_block(slice(None), 0))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            hashes[remaining] = combine_hashes(
                hashes[remaining], read_block(remaining, offset)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxh3_64_intdigest(
                self.data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        return hashes


def _to_space_terminated_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_utf8_buffer(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 4)
