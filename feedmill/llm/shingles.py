"""Task-local hashing, sketching and exact comparison of word shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.arrays import change_mask, lengths_to_offsets, concat_ranges, mix64
from feedmill.llm.words import Words

# Sketch values pack the round number above this many hash bits, so earlier rounds always compare lower.
_HASH_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text has one
    shingle, and a text with no words has none. Sketches are split into enough LSH bands of ``band_rows``
    values that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Sizes must be positive, the percentage at most 100 and the miss rate below 1."
            )
        if 2 * self.bands * self.band_rows >= 1 << (64 - _HASH_BITS):
            raise ValueError("So low a threshold needs shorter bands.")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


class ShingleSets:
    """The shingle sets for a batch of non-null texts."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self.words = Words(pc.ascii_lower(texts))
        self._similarity = similarity
        shingle_size = similarity.shingle_words
        word_counts = self.words.counts
        shingle_counts = np.minimum(
            word_counts, np.maximum(word_counts - shingle_size + 1, 1)
        )
        # Pad each text so that a short text still fills one complete shingle.
        offsets = lengths_to_offsets(word_counts + shingle_size)
        self._length = offsets[-1]
        self._word_places = concat_ranges(offsets[:-1], word_counts)
        self._starts = concat_ranges(offsets[:-1], shingle_counts)
        self._owners = np.repeat(np.arange(len(texts)), shingle_counts)

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each set and the 64-bit shingle hashes, concatenated in set order."""
        hashes = np.zeros(len(self._starts), np.uint64)
        for column in self._columns(self.words.hashes()):
            hashes = mix64(hashes + column)
        for text_hashes in np.split(hashes, np.flatnonzero(change_mask(self._owners))):
            text_hashes.sort()
        is_distinct = change_mask(hashes) | change_mask(self._owners)
        return self._per_text(self._owners[is_distinct]), hashes[is_distinct]

    def linked_groups(self) -> np.ndarray:
        """Label each text with the lowest index in its connected component within the batch.

        Compares actual shingles rather than hashes. Each component is traversed from its first text, and visited
        texts are removed from the candidates, so many duplicates cost little more than the time to read them.
        """
        percent = self._similarity.percent
        text_indices, shingles = self._numbered()
        sizes = self._per_text(text_indices)
        is_shared = np.bincount(shingles)[shingles] > 1
        text_indices = text_indices[is_shared]
        shingles = shingles[is_shared]
        shared_counts = self._per_text(text_indices)
        offsets = lengths_to_offsets(shared_counts)
        all_shingles = shingles

        components = np.arange(len(sizes))
        is_candidate = (100 * shared_counts >= percent * sizes) & (sizes > 0)
        in_current_text = np.zeros(shingles.max(initial=0) + 1, bool)
        for root in np.flatnonzero(is_candidate):
            frontier = [root] if is_candidate[root] else []
            while frontier and len(text_indices):
                current = frontier.pop()
                current_shingles = all_shingles[offsets[current] : offsets[current + 1]]
                in_current_text[current_shingles] = True
                overlap = self._per_text(text_indices[in_current_text[shingles]])
                in_current_text[current_shingles] = False
                neighbours = np.flatnonzero(
                    is_candidate
                    & (100 * overlap >= percent * (sizes[current] + sizes - overlap))
                )
                if len(neighbours):
                    components[neighbours], is_candidate[neighbours] = root, False
                    frontier.extend(neighbours[neighbours != current])
                    text_indices, shingles = (
                        text_indices[is_candidate[text_indices]],
                        shingles[is_candidate[text_indices]],
                    )
        return components

    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the shingles and return the distinct (text index, shingle ID) pairs as two arrays."""
        rows = np.stack(self._columns(self.words.codes + 1), axis=1)
        packed = pa.Array.from_buffers(
            pa.binary(rows.shape[1] * rows.itemsize),
            len(rows),
            [None, pa.py_buffer(rows)],
        )
        pairs = np.sort(
            self._owners << 32 | packed.dictionary_encode().indices.to_numpy()
        )
        return np.divmod(pairs[change_mask(pairs)], 1 << 32)

    def _columns(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Return the word values of all shingles, one array per word position, with 0 for padding."""
        padded = np.zeros(self._length, word_values.dtype)
        padded[self._word_places] = word_values
        return [
            padded[self._starts + position]
            for position in range(self._similarity.shingle_words)
        ]

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.words.counts))


def compute_fast_sketches(
    sizes: np.ndarray, elements: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute ``num_bins`` sketch values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Implements fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes every element
    to a bin, which keeps its minimum value, and a set is complete once all its bins are filled. After
    ``num_bins`` rounds, each further round assigns all elements to one bin, so even a single element fills
    every bin. A large set needs only one round, whereas standard MinHash would hash it ``num_bins`` times.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * num_bins, sizes[active_sets])
    for round_index, salt in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements ^ salt)
        bin_indices = (
            ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        np.minimum.at(
            sketches.ravel(),
            row_offsets + bin_indices,
            hashes >> (64 - _HASH_BITS) | round_index << _HASH_BITS,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            element_mask = np.repeat(has_empty_bins, sizes[active_sets])
            active_sets = active_sets[has_empty_bins]
            row_offsets = row_offsets[element_mask]
            elements = elements[element_mask]
    return sketches


def compute_band_keys(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing the index and values of every band."""
    keys = np.arange(sketches.shape[1] // band_rows, dtype=np.uint64)
    for row in range(band_rows):
        keys = mix64(keys) + sketches[:, row::band_rows]
    return keys
