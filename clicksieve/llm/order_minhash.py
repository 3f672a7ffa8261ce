"""Order MinHash (Marçais et al., 2019): sketches that collide when two texts share shingles in the same order.

Each shingle is labelled with its number of prior occurrences in the text, so repeats affect similarity. A sketch
consists of the k labelled shingles that rank lowest under a hash function, listed in text order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clicksieve.llm.words import (
    counts_to_offsets,
    combine_hashes,
    mix64,
    offsets_to_group_ids,
    ngram_hashes,
)

_RANK = np.uint64(0xFFFFFFFF00000000)
_PLACE = np.uint64(0x00000000FFFFFFFF)


class Shingles(NamedTuple):
    """Flattened labelled shingles for a batch of texts, with each text's offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray

    def distinct(self) -> Shingles:
        """Keep only the first occurrence of each shingle per text."""
        is_first = self.labels == 0
        return Shingles(
            self.hashes[is_first],
            counts_to_offsets(is_first)[self.bounds],
            self.labels[is_first],
        )


def build_labelled_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, length: int
) -> Shingles:
    """Build all labelled shingles of ``length`` words. A shorter or empty text is padded to a single shingle."""
    padded_offsets = counts_to_offsets(np.maximum(word_counts, length))
    padded = np.insert(
        word_hashes,
        np.repeat(word_counts.cumsum(), np.maximum(length - word_counts, 0)),
        0,
    )
    offsets = padded_offsets - (length - 1) * np.arange(len(padded_offsets))
    doc_indices = offsets_to_group_ids(offsets)
    hashes = ngram_hashes(padded, length)[
        np.arange(len(doc_indices)) + (length - 1) * doc_indices
    ]
    labels = _count_prior_occurrences(combine_hashes(hashes, doc_indices))
    return Shingles(combine_hashes(hashes, labels), offsets, labels)


def sketches(shingles: Shingles, n_sketches: int, sample_size: int) -> np.ndarray:
    """Compute ``n_sketches`` sketches per text, each a single hash of ``sample_size`` shingles."""
    positions = np.arange(len(shingles.hashes), dtype=np.uint64)
    starts = shingles.bounds[:-1]
    signatures = np.empty((len(starts), n_sketches), np.uint64)
    for sketch_index, multiplier in enumerate(
        mix64(np.arange(1, n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        # Pack the position into the low bits so that each text's minimum rank also gives its argmin.
        ranked = shingles.hashes * multiplier & _RANK | positions
        sampled_positions = np.empty((sample_size, len(starts)), np.int64)
        for min_positions in sampled_positions:
            min_positions[:] = np.minimum.reduceat(ranked, starts) & _PLACE
            ranked[min_positions] |= _RANK
        sketch = np.full(len(starts), multiplier)
        for next_positions in np.sort(sampled_positions, axis=0):
            sketch = combine_hashes(sketch, shingles.hashes[next_positions])
        signatures[:, sketch_index] = sketch
    return signatures


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    # Few values are repeated, and only they need the slower stable sort.
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    repeated = np.flatnonzero(is_repeated)
    repeated = repeated[np.argsort(values[repeated], kind="stable")]
    prior_counts = np.zeros(len(values), np.int64)
    prior_counts[repeated] = np.arange(len(repeated)) - np.searchsorted(
        values[repeated], values[repeated]
    )
    return prior_counts
