"""Vectorised whitespace tokenisation for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.arrays import hash_bytes, to_list_array, lengths_to_offsets


class Words:
    """The words of non-null texts, split on ASCII whitespace and flattened in input order.

    ``codes`` holds each word's dictionary index, ``owners`` the index of its source text, and
    ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        self._words = tokens.flatten().filter(is_word)
        encoded = self._words.dictionary_encode()
        self._spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``letters`` characters, to 64 bits. Stable across batches, unlike ``codes``."""
        vocabulary = (
            pc.utf8_slice_codeunits(self._spellings, 0, letters)
            if letters
            else self._spellings
        )
        return hash_bytes(vocabulary)[self.codes]

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces, as bytes."""
        return pc.binary_join(
            to_list_array(
                self._words.cast(pa.binary()), lengths_to_offsets(self.counts)
            ),
            b" ",
        )
