"""Token counting for unigram tokenizers, without materialising tokens or shuffling.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass over the matches
tracks only the best score and its token count, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedmill.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    chunk_texts,
)
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.memory import iter_with_memory_release

# Unknown characters score this far below the lowest-scoring piece, as in SentencePiece and Hugging Face tokenizers.
_UNKNOWN_PENALTY = 10.0
# Segments are deduplicated within chunks of this size. Other steps use smaller chunks to fit in the CPU cache.
_CHUNK_BYTES = 32 << 20
_STEP_BYTES = 1 << 18
# Below this many active segments, a scalar loop is faster than a vectorised step.
_MIN_STEP_SIZE = 24
_NEIGHBOUR_SLOTS = 1 << 20
# Code point boundaries between UTF-8 lengths. Symbols 1 to 4 represent out-of-vocabulary characters of that byte length.
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000, sys.maxunicode + 1)


@dataclass(frozen=True)
class UnigramVocabulary:
    """A tokenizer's piece ``scores`` and the ``normalise`` function applied to text before matching.

    With ``byte_fallback``, a character not covered by any piece becomes one token per UTF-8 byte. Otherwise,
    consecutive unknown characters are fused into one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalise: Callable[[str], str] = str

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the pieces, scores and normaliser from a model file, treating it as unigram regardless of model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(id): model.get_score(id)
            for id in ids
            if not any(check(id) for check in special_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``, replacing any existing column of that name.

    Rows are processed independently, regardless of ID. Null and empty texts have 0 tokens. Invalid
    UTF-8 bytes are treated as U+FFFD.
    """

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            chunks = iter_with_memory_release(chunk_texts(texts, _CHUNK_BYTES))
            yield pa.array(
                np.concatenate([counter.count(texts[chunk]) for chunk in chunks])
            )

    return docs.withColumn("n_tokens", count(valid_utf8_text()))


class TokenCounter:
    """Counts the tokens in a text's highest-scoring tokenization.

    Ties at a position go to the path whose last piece starts earliest, matching the reference tokenizers.
    Scores are summed in double precision, as in Hugging Face. SentencePiece uses single precision, so it
    misses the best path when some scores are millions of times larger than others. Texts are split into
    segments at boundaries that no piece can cross, and each distinct segment is counted once.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores or "" in vocabulary.scores:
            raise ValueError("A vocabulary needs pieces, none of which is empty.")
        self._normalise = vocabulary.normalise
        self._fuses_unknown = not vocabulary.byte_fallback
        alphabet = sorted(set("".join(vocabulary.scores)))
        symbol_dtype = np.min_scalar_type(len(alphabet) + 4)
        self._symbols = np.repeat(
            np.arange(1, 5, dtype=symbol_dtype), np.diff(_UTF8_LIMITS)
        )
        self._symbols[_to_code_points("".join(alphabet))] = 5 + np.arange(len(alphabet))

        # Add fallback entries for characters with no single-character piece, so every position is reachable.
        unknown_sizes = {chr(size): size for size in range(1, 5)}
        unknown_sizes |= {
            self._spelt(c): len(c.encode())
            for c in alphabet
            if c not in vocabulary.scores
        }
        unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        entries = [
            (self._spelt(piece), score, 1, False)
            for piece, score in vocabulary.scores.items()
        ]
        entries += [
            (key, unknown_score, 1 if self._fuses_unknown else size, True)
            for key, size in unknown_sizes.items()
        ]
        keys, *value_columns = zip(*entries)
        self._lengths, self._scores, self._tokens, self._is_unknown = map(
            np.array, (list(map(len, keys)), *value_columns)
        )
        self._automaton = ahocorasick.Automaton()
        # This entry never matches, but avoids scanning all of the root's children at each NUL segment separator.
        self._automaton.add_word("\0\0", -1)
        for piece_id, key in enumerate(keys):
            self._automaton.add_word(key, piece_id)
        self._automaton.make_automaton()

        self._may_join = np.zeros(_NEIGHBOUR_SLOTS, bool)
        unknown_pairs = (
            map("".join, itertools.product(unknown_sizes, repeat=2))
            if self._fuses_unknown
            else ()
        )
        self._may_join[
            _neighbour_pair_slots(_to_code_points("\0".join([*keys, *unknown_pairs])))
        ] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must contain at least one value and no nulls."""
        split_chunks = [
            self._cut(texts[chunk].to_pylist())
            for chunk in chunk_texts(texts, _STEP_BYTES)
        ]
        offsets = lengths_to_offsets(
            np.concatenate([segment_counts for _, segment_counts in split_chunks])
        )
        segments = (
            pa.chunked_array([chunk_segments for chunk_segments, _ in split_chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        del split_chunks
        counts = [
            self._viterbi(segments.dictionary[chunk])
            for chunk in chunk_texts(segments.dictionary, _STEP_BYTES)
        ]
        counts = np.concatenate([np.zeros(0, np.int32), *counts])
        return np.diff(lengths_to_offsets(counts[segments.indices.to_numpy()])[offsets])

    def _spelt(self, text: str) -> str:
        return _from_code_points(self._symbols[_to_code_points(text)])

    def _cut(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the symbol-encoded segments and the segment count per text."""
        texts = list(map(self._normalise, texts))
        symbols = self._symbols.take(_to_code_points("".join(texts)))
        offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(_neighbour_pair_slots(symbols))
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(starts.astype(np.int32) * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers), np.diff(
            np.searchsorted(starts, offsets)
        )

    def _viterbi(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each segment, advancing all segments by one match per vectorised step."""
        data, offsets = flatten_binary(segments)
        offsets = offsets // self._symbols.itemsize
        symbols = np.insert(data.view(self._symbols.dtype), offsets[1:], 0)
        offsets += np.arange(len(offsets))
        matches = np.fromiter(
            itertools.chain.from_iterable(
                self._automaton.iter(_from_code_points(symbols))
            ),
            np.int64,
        )
        ends, piece_ids = matches[::2] + 1, matches[1::2]
        starts = ends - self._lengths[piece_ids]
        match_scores = self._scores[piece_ids]
        tokens_per_match = self._tokens[piece_ids]
        is_fusable = self._is_unknown[piece_ids] & self._fuses_unknown

        best_scores = np.full(len(symbols), -np.inf)
        counts = np.zeros(len(symbols), np.int32)
        ends_in_unknown = np.zeros(len(symbols), bool)
        best_scores[offsets[:-1]] = 0

        def update_best_path(
            match: np.ndarray | int, score: np.ndarray | float
        ) -> None:
            start, end = starts[match], ends[match]
            counts[end] = (
                counts[start]
                + tokens_per_match[match]
                - (is_fusable[match] & ends_in_unknown[start])
            )
            best_scores[end], ends_in_unknown[end] = score, is_fusable[match]

        # Matches are ordered by end position, then longest first, so only a strictly higher score may replace the best.
        match_offsets = np.searchsorted(ends, offsets)
        cursors = match_offsets[:-1]
        stops = match_offsets[1:]
        while len(cursors) >= _MIN_STEP_SIZE:
            candidate_score = best_scores[starts[cursors]] + match_scores[cursors]
            is_better = candidate_score > best_scores[ends[cursors]]
            update_best_path(cursors[is_better], candidate_score[is_better])
            has_next = cursors + 1 < stops
            cursors = cursors[has_next] + 1
            stops = stops[has_next]
        for match in concat_ranges(cursors, stops - cursors).tolist():
            if (
                candidate_score := best_scores[starts[match]] + match_scores[match]
            ) > best_scores[ends[match]]:
                update_best_path(match, candidate_score)
        return counts[offsets[1:] - 1]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _from_code_points(symbols: np.ndarray) -> str:
    return symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _neighbour_pair_slots(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols to a slot. Collisions are safe, as they can only cause a missed split."""
    return (symbols[:-1] * np.uint32(1021) + symbols[1:]) & (_NEIGHBOUR_SLOTS - 1)
