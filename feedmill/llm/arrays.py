"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit unsigned integers, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary ``texts`` and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_bytes(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty text by summing its 8-byte words, each mixed with its position."""
    data, offsets = flatten_binary(texts)
    word_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    word_counts = (np.diff(offsets) + 7) // 8
    word_offsets = lengths_to_offsets(word_counts)
    starts = np.repeat(offsets[:-1] - 8 * word_offsets[:-1], word_counts) + np.arange(
        0, 8 * word_offsets[-1], 8
    )
    remaining_bytes = (np.repeat(offsets[1:], word_counts) - starts).view(np.uint64)
    words = word_view[starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
    return np.add.reduceat(mix64(mix64(words) + remaining_bytes), word_offsets[:-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``limit`` by at most the size of its last item."""
    starts = np.flatnonzero(change_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def chunk_texts(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    """Chunk non-null texts with :func:`chunk_by_size` to keep task memory independent of Spark's batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit_bytes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the integer ``key`` so that no group is split, yielding batches and group offsets."""
    pending: list[pa.RecordBatch] = []

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(pending)
        pending.clear()
        return combined, np.append(
            np.flatnonzero(change_mask(combined[key].to_numpy())), len(combined)
        )

    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.flatnonzero(change_mask(keys))[-1]):
            pending.append(batch[:last_group_start])
        if pending and pending[-1][key][-1].as_py() != keys[-1]:
            yield flush()
        pending.append(batch[last_group_start:])
    if pending:
        yield flush()
