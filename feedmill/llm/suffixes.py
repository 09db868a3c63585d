"""Task-local suffix operations: content-defined anchors (minimizers) and depth-limited radix sort."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from feedmill.llm.arrays import change_mask, concat_ranges, mix64

_DIGIT_BYTES = 8
# Compute anchors in chunks small enough for their hashes to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_RUN_LENGTH = 1024


class WindowRuns(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor.

    ``is_periodic`` marks runs that contain their anchor more than once and may therefore contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[WindowRuns]:
    """Yield all windows of the texts, grouped into runs that share an anchor.

    A window's anchor is the minimum hash of its substrings of length ``anchor_bytes``. Identical windows have
    the same anchor regardless of position, and adjacent windows usually share one, so a text produces about
    two runs per ``window - anchor_bytes`` bytes.
    """
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    position_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + window).bit_length()) - 1)
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
        hashes = mix64(
            _rolling_reduce(chunk.astype(np.uint64), anchor_bytes, _combine_hashes)
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = (
            _rolling_reduce(packed_keys, window - anchor_bytes + 1, np.minimum)
            & position_mask
        ).view(np.int64)
        anchors = hashes[anchor_positions].view(np.int64)

        is_run_start = change_mask(anchors)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        split_points = np.arange(
            max(_MAX_RUN_LENGTH, window), len(anchors), _MAX_RUN_LENGTH
        )
        is_run_start[split_points] |= (
            anchors[split_points] == anchors[split_points - window]
        )
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(anchors))
        text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        is_periodic = anchor_positions[starts] != anchor_positions[ends - 1]
        runs = (
            text_indices,
            chunk_start + starts - offsets[text_indices],
            ends - starts,
            anchors[starts],
            is_periodic,
        )
        is_within_text = chunk_start + starts < stops[text_indices]
        yield WindowRuns(*(values[is_within_text] for values in runs))


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return, in sorted order, the ``suffixes`` of ``data`` whose first ``depth`` bytes repeat within their group.

    Each group must be contiguous. Uses an MSD radix sort: each pass reads the next eight-byte digit, sorts and
    splits the groups whose digits differ, and drops the resulting singleton groups.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    is_group_start = change_mask(groups)
    for offset in range(0, depth, _DIGIT_BYTES):
        suffixes, is_group_start = _drop_singleton_groups(suffixes, is_group_start)
        digits = digits_by_offset[offset:][suffixes] >> 8 * max(
            offset + _DIGIT_BYTES - depth, 0
        )
        if (split_mask := change_mask(digits) & ~is_group_start).any():
            group_offsets = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups_to_split = (
                np.searchsorted(group_offsets, np.flatnonzero(split_mask), "right") - 1
            )
            groups_to_split = groups_to_split[change_mask(groups_to_split)]
            sizes = group_offsets[groups_to_split + 1] - group_offsets[groups_to_split]
            indices = concat_ranges(group_offsets[groups_to_split], sizes)
            sorted_indices = indices[
                np.lexsort((digits[indices], np.repeat(groups_to_split, sizes)))
            ]
            suffixes[indices] = suffixes[sorted_indices]
            is_group_start[indices] |= change_mask(digits[sorted_indices])
    return _drop_singleton_groups(suffixes, is_group_start)[0]


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton_mask = ~(is_group_start & np.append(is_group_start[1:], True))
    return suffixes[non_singleton_mask], is_group_start[non_singleton_mask]


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= 0x9E3779B97F4A7C15
    combined += right
    return combined
