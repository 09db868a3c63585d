"""Shuffle-free byte-level BPE encoding and decoding, using a file of merge ranks.

The distinct pre-tokens of a batch are concatenated into one linked list of symbols. Each mergeable
adjacent pair is queued in the bucket for its rank, and a hierarchical bitmap finds the
lowest non-empty bucket. Stale entries are skipped when their bucket is popped.
Nothing is rescanned, so a million-byte pre-token costs no more per byte than a single word.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedmill.llm.arrays import (
    change_mask,
    flatten_binary,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.memory import iter_with_memory_release
from feedmill.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

# Each distinct pre-token is merged once per chunk of this size. The other steps use smaller chunks to bound memory.
_CHUNK_BYTES = 16 << 20
_SPLIT_BYTES = 1 << 20
_MERGE_BYTES = 2 << 20
_CHUNK_TOKENS = 1 << 20
_SLOT_BITS = 20
_WORD_BITS = 64
_NONE = -1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, replacing any existing column of that name.

    Each match of ``pattern`` is encoded independently, with no special tokens. Every row is encoded
    regardless of its id, and null or empty text produces no tokens. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    encoder = BytePairEncoder(ranks, pattern)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoder.encode_batches(batches)

    return docs.withColumn("token_ids", encode(valid_utf8_text()))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run the equivalent of :func:`encode_texts` then :func:`decode_tokens` in one pass through one Python worker."""
    encoder = BytePairEncoder(ranks, pattern)
    vocab = _spellings(ranks)

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in encoder.encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [token_ids, _decode_token_ids(token_ids, vocab)],
                ["token_ids", "decoded"],
            )

    result = round_trip(valid_utf8_text())
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def decode_tokens(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    vocab = _spellings(ranks)

    @arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        chunks = chunk_by_size(_lengths(token_ids), _CHUNK_TOKENS)
        return pa.concat_arrays(
            [_decode_token_ids(token_ids[chunk], vocab) for chunk in chunks]
        )

    return df.withColumn("decoded", decode("token_ids"))


class RankQueue:
    """A bucket priority queue of linked-list positions, with one bucket for each rank below ``num_ranks``.

    The bottom level of the bitmap sets a bit for each non-empty bucket, and each higher level sets a bit for
    each non-zero word below it. One find-first-set per level locates the lowest rank.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * (num_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        entries = np.left_shift(ranks, 32, dtype=np.int64) | positions
        entries = np.sort(entries[entries >= 0])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(change_mask(ranks)).tolist()
        for index, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self._buckets[index].append(positions[start:end])
            for words in self._levels:
                index, bit = divmod(index, _WORD_BITS)
                words[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = rank * _WORD_BITS + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairEncoder:
    """Merges the lowest-rank pair first, leftmost on ties. A pre-token in the vocabulary is emitted as one token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._pre_tokenizer = PreTokenizer(pattern)
        self._spellings = _spellings(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ranks = zip(*merges, (np.iinfo(np.int64).max, _NONE))
        self._pairs = np.array(pairs)
        self._merged = np.array(merged_ranks, np.int32)
        self._slots = np.full(1 << _SLOT_BITS, _NONE, np.int32)
        self._slots[_hash_slot(self._pairs)] = np.arange(len(pairs))
        self._byte_pair_ranks = self._rank_of(
            np.repeat(self._byte_tokens, 256), np.tile(self._byte_tokens, 256)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must have at least one element and no nulls."""
        return pa.concat_arrays(list(self.encode_batches([texts])))

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of all texts in order, in chunks, to avoid holding a whole batch's ids in memory."""
        for texts in batches:
            for chunk in iter_with_memory_release(chunk_texts(texts, _CHUNK_BYTES)):
                yield from self._encode_portion(texts[chunk])

    def _encode_portion(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        split_texts = pa.concat_arrays(
            [
                self._pre_tokenizer.split(texts[c])
                for c in chunk_texts(texts, _SPLIT_BYTES)
            ]
        )
        starts = split_texts.offsets.to_numpy()
        pre_tokens = split_texts.flatten().dictionary_encode()
        del split_texts
        distinct = pre_tokens.dictionary
        merged = [
            self._merge(distinct[c])
            for c in iter_with_memory_release(chunk_texts(distinct, _MERGE_BYTES))
        ]
        merged = pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()
        for chunk in chunk_texts(texts, _SPLIT_BYTES):
            offsets = starts[chunk.start : chunk.stop + 1]
            encoded = merged.take(pre_tokens.indices[offsets[0] : offsets[-1]])
            yield to_list_array(
                encoded.flatten(), encoded.offsets.to_numpy()[offsets - offsets[0]]
            )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        # Insert an unmergeable sentinel before, between and after the pre-tokens.
        data, offsets = flatten_binary(pre_tokens)
        sentinel_pos = offsets + np.arange(len(offsets))
        positions = np.arange(sentinel_pos[-1] + 1, dtype=np.int32)
        # Store each symbol's four values contiguously for cache locality during merges.
        tokens, prev_links, next_links, pair_ranks = np.empty(
            (len(positions), 4), np.int32
        ).T
        tokens[:], prev_links[:], next_links[:] = (
            np.insert(self._byte_tokens[data], offsets, _NONE),
            positions - 1,
            positions + 1,
        )
        pair_ranks[:] = np.insert(
            self._byte_pair_ranks[data * np.uint16(256) + np.roll(data, -1)],
            offsets,
            _NONE,
        )
        pair_ranks[sentinel_pos[1:] - 1] = _NONE

        vocab_ids = pc.index_in(pre_tokens, self._spellings).fill_null(_NONE).to_numpy()
        in_vocab_pos = np.flatnonzero(np.repeat(vocab_ids >= 0, np.diff(sentinel_pos)))
        tokens[in_vocab_pos] = pair_ranks[in_vocab_pos] = _NONE
        tokens[sentinel_pos[:-1][vocab_ids >= 0] + 1] = vocab_ids[vocab_ids >= 0]

        queue = RankQueue(len(self._spellings))
        for chunk in np.array_split(positions, 4):
            queue.push(pair_ranks[chunk], chunk)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            left_pos = _drop_overlapping_pairs(candidates, next_links)
            prev_pos = prev_links[left_pos]
            next_pos = next_links[next_links[left_pos]]
            prev_tokens = tokens[prev_pos]
            adjacent = np.flatnonzero(next_pos[:-1] == left_pos[1:])
            prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = left_pos[adjacent], rank
            prev_ranks = self._rank_of(prev_tokens, rank)
            next_ranks = self._rank_of(rank, tokens[next_pos])

            # Stop after the first merge that creates a lower-rank pair, which takes priority over the rest of this bucket.
            creates_lower_rank = ((0 <= prev_ranks) & (prev_ranks < rank)) | (
                (0 <= next_ranks) & (next_ranks < rank)
            )
            if creates_lower_rank.any():
                to_merge = slice(creates_lower_rank.argmax() + 1)
                left_pos = left_pos[to_merge]
                prev_pos = prev_pos[to_merge]
                next_pos = next_pos[to_merge]
                prev_ranks = prev_ranks[to_merge]
                next_ranks = next_ranks[to_merge]
                deferred = candidates[candidates > left_pos[-1]]
                queue.push(pair_ranks[deferred], deferred)

            tokens[next_links[left_pos]] = pair_ranks[next_links[left_pos]] = _NONE
            tokens[left_pos], next_links[left_pos], prev_links[next_pos] = (
                rank,
                next_pos,
                left_pos,
            )
            pair_ranks[left_pos], pair_ranks[prev_pos] = next_ranks, prev_ranks
            queue.push(
                np.concatenate([next_ranks, prev_ranks]),
                np.concatenate([left_pos, prev_pos]),
            )

        remaining = np.flatnonzero(tokens >= 0)
        return to_list_array(
            tokens[remaining], np.searchsorted(remaining, sentinel_pos)
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or a negative number if the pair cannot be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._slots[_hash_slot(pairs)]
        # Each slot points to one of the merges that hash to it. Fall back to binary search only on a collision.
        collisions = np.flatnonzero((indices >= 0) & (self._pairs[indices] != pairs))
        indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def _hash_slot(pairs: np.ndarray) -> np.ndarray:
    """Map pairs to slots by Fibonacci hashing: multiply by 2 ** 64 / golden ratio and take the top bits."""
    return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - _SLOT_BITS)).view(
        np.int64
    )


def _drop_overlapping_pairs(left_pos: np.ndarray, next_links: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = next_links[left_pos[:-1]] == left_pos[1:]
    if not overlaps.any():
        return left_pos
    indices = np.arange(len(left_pos))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left_pos[(indices - run_starts) % 2 == 0]


def _spellings(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return the token bytes indexed by rank, with null for unused ranks."""
    by_rank = {rank: token for token, rank in ranks.items() if token}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


def _decode_token_ids(token_ids: pa.Array, vocab: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(_NONE).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    joined = pc.binary_join(
        to_list_array(tokens, lengths_to_offsets(_lengths(token_ids))), b""
    )
    return pc.if_else(token_ids.is_valid(), joined, None)


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
