"""Split batches of text into pre-tokens, which BPE then encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from feedmill.llm.arrays import change_mask, flatten_binary, to_list_array

# The split pattern for GPT-2 style vocabularies, and the contraction suffixes it keeps attached to an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Splits texts into the matches of ``pattern``.

    :data:`SPLIT_PATTERN` has a vectorized fast path: its match boundaries can be derived from the classes
    of adjacent characters, so they are computed for a whole batch at once.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._class_starts, self._classes = (
            _character_class_ranges() if pattern == SPLIT_PATTERN else (None, None)
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the matches in each text as bytes. ``texts`` must not contain nulls."""
        if self._classes is None:
            matches = (
                [match[0] for match in self._pattern.finditer(text.as_py())]
                for text in texts
            )
            return pa.concat_arrays(
                [
                    pa.array([pre_tokens], pa.list_(pa.binary()))
                    for pre_tokens in matches
                ]
            )
        data, offsets = flatten_binary(texts)
        is_lead_byte = data & 0xC0 != 0x80
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        lead_bytes = data[is_lead_byte]
        is_text_start = is_boundary[:-1][is_lead_byte]
        is_boundary[:-1][is_lead_byte] = _match_start_mask(
            lead_bytes, self._classify(data, lead_bytes), is_text_start
        )
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        matches = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        return to_list_array(matches, np.searchsorted(starts, offsets.astype(np.int32)))

    def _classify(self, data: np.ndarray, lead_bytes: np.ndarray) -> np.ndarray:
        """Return the class of each character in the UTF-8 encoded ``data``."""

        def lookup_classes(code_points: np.ndarray) -> np.ndarray:
            return self._classes[
                np.searchsorted(self._class_starts, code_points, "right") - 1
            ]

        classes = np.frombuffer(
            bytearray(lead_bytes).translate(lookup_classes(np.arange(256)).tobytes()),
            np.uint8,
        )
        non_ascii_utf32 = data[data >= 0x80].tobytes().decode().encode("utf-32-le")
        classes[lead_bytes >= 0x80] = lookup_classes(
            np.frombuffer(non_ascii_utf32, "<u4")
        )
        return classes


def _character_class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Split Unicode into ranges by the pattern's character classes and return each range's start and class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    starts = np.flatnonzero(change_mask(classes))
    return starts, classes[starts]


def _match_start_mask(
    lead_bytes: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the characters that start a match of :data:`SPLIT_PATTERN`."""
    is_boundary = np.append(change_mask(classes) | is_text_start, True)

    # Split off the last character of a whitespace run if more text follows. If it is a space, it prefixes the next match.
    is_last_whitespace = (
        (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_start[1:]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes[apostrophes + len(suffix) < len(lead_bytes)]
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (lead_bytes[positions + offset] == letter)
                & ~is_text_start[positions + offset]
            ]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_boundary[:-1]
