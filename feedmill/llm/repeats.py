"""Exact substring deduplication of a corpus using a depth-limited suffix sort.

Suffixes are sorted by their first ``window`` bytes only, so the remaining ties are exactly the
duplicate windows. One row per suffix would be far too much to shuffle, so suffixes are packed into
*segments*: runs of consecutive windows that share an anchor (minimizer). Segments are sorted per anchor.

1. Count anchor occurrences. A window whose anchor occurs once is unique and needs no sorting.
2. Split the remaining windows into segments, repartition by anchor and radix sort.
3. For skewed anchors with too many windows for one task, deduplicate the segments and split them
   again using longer anchors. The longest anchor is the window itself.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.

A set of windows is encoded as ``edges``, the unordered start and end offsets of its runs. Equal edges
cancel in pairs, so appending the edges of a subset subtracts that subset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, length

from feedmill.llm.arrays import (
    change_mask,
    flatten_binary,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    chunk_texts,
    rebatch_by_group,
)
from feedmill.llm.corpus import texts_by_id, semi_join_ids, anti_join_ids
from feedmill.llm.suffixes import WindowRuns, iter_anchored_runs, find_repeated_suffixes
from feedmill.operators.lookup import BROADCAST_LIMIT_BYTES
from feedmill.workspace import Stage, scratch_tables, stage_table

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 1 << 20
_WINDOWS_PER_SORT = 1 << 17
_SEGMENT_SCHEMA = (
    "anchor bigint, doc_id bigint, start bigint, copies bigint, bytes binary"
)


def remove_repeats(
    docs: DataFrame, window: int = 200, windows_per_anchor: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Texts are treated as UTF-8. All occurrences are removed, including overlapping ones and those within a single
    text. Windows never span two texts. The result contains ``doc_id``, the original length ``n_bytes``, the maximal
    removed ``spans`` as ``start`` and ``end`` byte offsets, and the ``kept`` bytes, which may contain partial
    characters. ``windows_per_anchor`` limits how many windows are sorted together and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``window`` are unchanged. Rows with a null ID are
    dropped, and the rest are deduplicated by ID. Empty input produces empty output.
    """
    if min(window, windows_per_anchor) < 1:
        raise ValueError("A window needs a byte, and an anchor a window.")
    spark = docs.sparkSession
    texts = texts_by_id(docs).selectExpr("doc_id", "binary(text) AS bytes")
    with scratch_tables(spark, "repeats") as stage:
        with scratch_tables(spark, "anchors") as stage_anchors:
            candidates = stage(
                _merge_edges_by_document(
                    _find_candidate_windows(texts, window, stage_anchors)
                )
            )
        unique = _find_unique_windows(
            _join_edges(texts, candidates, "inner"), window, windows_per_anchor, stage
        )
        repeated = stage_table(
            _merge_edges_by_document(candidates.union(unique)), "repeated-windows"
        )

    def remove_repeated_windows(batches: Batches) -> Batches:
        return (_remove_windows(batch, window) for batch in _chunk_batches(batches))

    return _join_edges(texts, repeated, "left").mapInArrow(
        remove_repeated_windows,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _merge_edges_by_document(windows: DataFrame) -> DataFrame:
    """Merge each document's ``edges`` and drop pairs that cancel, leaving two edges per run."""

    def compact_edges(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, starts, ends = _edges_to_runs(batch["edges"])
            offsets = 2 * lengths_to_offsets(
                np.bincount(row_indices, minlength=len(batch))
            )
            edges = to_list_array(np.column_stack([starts, ends]).ravel(), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "edges": edges})

    edges_by_doc = windows.groupBy("doc_id").agg(
        flatten(collect_list("edges")).alias("edges")
    )
    return edges_by_doc.mapInArrow(
        compact_edges, "doc_id bigint, edges array<bigint>"
    ).filter("size(edges) > 0")


def _join_edges(texts: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    """Join edges to texts, broadcasting the edges if their estimated size allows, to avoid shuffling the texts."""
    estimated_bytes = edges.selectExpr(
        "coalesce(sum(8 * size(edges) + 64), 0)"
    ).first()[0]
    return texts.join(
        edges.hint(
            "broadcast" if estimated_bytes <= BROADCAST_LIMIT_BYTES else "shuffle_hash"
        ),
        "doc_id",
        how,
    )


def _find_candidate_windows(texts: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return the windows whose anchor occurs more than once, using anchors of half the window size."""

    def compute_anchors(batches: Batches) -> Batches:
        for batch in _chunk_batches(batches):
            if runs := _collect_anchored_runs(
                *flatten_binary(batch["bytes"]), window, (window + 1) // 2
            ):
                yield pa.record_batch(
                    [batch["doc_id"].take(runs.text), *runs[1:]],
                    ["doc_id", *WindowRuns._fields[1:]],
                )

    runs = stage(
        texts.mapInArrow(
            compute_anchors,
            "doc_id long, start long, windows long, anchor long, is_periodic boolean",
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(
        expr("sum(1 + int(is_periodic)) AS occurrences")
    )
    repeated_anchors = stage(anchor_counts.filter("occurrences > 1").select("anchor"))
    candidates = runs.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
    return candidates.selectExpr("doc_id", "array(start, start + windows) AS edges")


def _find_unique_windows(
    candidates: DataFrame, window: int, windows_per_anchor: int, stage: Stage
) -> DataFrame:
    """Return the windows that occur exactly once in ``candidates``, which holds texts and their ``edges``."""

    def split_texts(batches: Batches) -> Batches:
        return _split_into_segments(
            (_extract_spans(batch, window) for batch in _chunk_batches(batches)),
            window,
            window // 6 + 1,
        )

    def split_skewed_segments(batches: Batches) -> Batches:
        return _split_into_segments(
            _chunk_batches(batches), window, window - window // 8
        )

    def find_unique_in_partition(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, "anchor"):
            window_counts = np.diff(
                flatten_binary(batch["bytes"])[1][offsets] - offsets * (window - 1)
            )
            for chunk in chunk_by_size(window_counts, _WINDOWS_PER_SORT):
                yield _find_unique_windows_in_segments(
                    batch[offsets[chunk.start] : offsets[chunk.stop]], window
                )

    def process_unskewed_anchors(
        pieces: DataFrame,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the unique windows of unskewed anchors and the deduplicated segments of skewed ones, if any."""
        window_counts = pieces.groupBy("anchor").agg(
            F.sum(length("bytes") - window + 1).alias("windows")
        )
        skewed_anchors = stage(
            window_counts.filter(col("windows") > windows_per_anchor)
        )
        by_anchor = (
            anti_join_ids(pieces, skewed_anchors, "anchor")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        unique = stage(
            by_anchor.mapInArrow(
                find_unique_in_partition, "doc_id bigint, edges array<bigint>"
            )
        )
        return unique, (
            None
            if skewed_anchors.isEmpty()
            else _deduplicate_segments(semi_join_ids(pieces, skewed_anchors, "anchor"))
        )

    unique, skewed = process_unskewed_anchors(
        stage(candidates.mapInArrow(split_texts, _SEGMENT_SCHEMA))
    )
    if skewed is not None:
        second_pass_unique, skewed = process_unskewed_anchors(
            stage(skewed.mapInArrow(split_skewed_segments, _SEGMENT_SCHEMA))
        )
        unique = unique.union(second_pass_unique)
    if skewed is not None:
        exploded = skewed.selectExpr(
            "*", f"explode(sequence(0, length(bytes) - {window})) AS shift"
        )
        windows = exploded.selectExpr(
            "doc_id",
            "start + shift AS start",
            "copies",
            f"substring(bytes, shift + 1, {window}) AS bytes",
        )
        unique = unique.union(
            _deduplicate_segments(windows)
            .filter("copies = 1")
            .selectExpr("doc_id", "array(start, start + 1)")
        )
    return unique


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    """Deduplicate segments by content, summing their ``copies``.

    ``doc_id`` and ``start`` are only meaningful when ``copies`` is 1, as duplicated segments have no unique windows.
    """
    return pieces.groupBy("bytes").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )


def _deduplicate_segments_in_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Map-side version of :func:`_deduplicate_segments` that avoids shuffling most copies of a common passage."""
    codes = pieces["bytes"].dictionary_encode().indices.to_numpy()
    copies = pa.array(np.bincount(codes, pieces["copies"].to_numpy()).astype(np.int64))
    deduplicated = pieces.take(np.unique(codes, return_index=True)[1])
    return deduplicated.set_column(
        pieces.schema.get_field_index("copies"), "copies", copies
    )


def _chunk_batches(batches: Batches) -> Batches:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["bytes"], _CHUNK_BYTES)
    )


def _collect_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> WindowRuns | None:
    chunks = list(iter_anchored_runs(data, offsets, window, anchor_bytes))
    return WindowRuns(*map(np.concatenate, zip(*chunks))) if chunks else None


def _edges_to_runs(edges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each row's ``edges`` into maximal window runs, returned as row indices, starts and ends."""
    keys = edges.value_parent_indices().to_numpy() << 32 | edges.flatten().to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    row_indices, positions = np.divmod(keys[counts % 2 == 1], 1 << 32)
    return row_indices[::2], positions[::2], positions[1::2]


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [bytes(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _extract_spans(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the bytes covered by each window run encoded in ``edges``."""
    data, offsets = flatten_binary(texts["bytes"])
    row_indices, starts, ends = _edges_to_runs(texts["edges"])
    spans = _slice_bytes(
        data, offsets[row_indices] + starts, offsets[row_indices] + ends + window - 1
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(row_indices),
            "start": starts,
            "copies": np.ones_like(starts),
            "bytes": spans,
        }
    )


def _split_into_segments(
    span_batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Batches:
    for batch in map(_deduplicate_segments_in_batch, span_batches):
        data, offsets = flatten_binary(batch["bytes"])
        if not (
            all_runs := _collect_anchored_runs(data, offsets, window, anchor_bytes)
        ):
            continue
        for chunk in chunk_by_size(all_runs.windows + window, _CHUNK_BYTES):
            runs = WindowRuns(*(values[chunk] for values in all_runs))
            starts = offsets[runs.text] + runs.start
            segments = {
                "anchor": runs.anchor,
                "doc_id": batch["doc_id"].take(runs.text),
                "start": batch["start"].to_numpy()[runs.text] + runs.start,
                "copies": batch["copies"].take(runs.text),
                "bytes": _slice_bytes(data, starts, starts + runs.windows + window - 1),
            }
            yield _deduplicate_segments_in_batch(pa.record_batch(segments))


def _find_unique_windows_in_segments(
    pieces: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the windows that occur once in ``pieces``, which must hold complete anchor groups sorted by anchor."""
    pieces = _deduplicate_segments_in_batch(pieces)
    data, offsets = flatten_binary(pieces["bytes"])
    window_counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)

    is_unique = np.zeros(len(data), bool)
    is_unique[suffixes] = np.repeat(pieces["copies"].to_numpy() == 1, window_counts)
    is_unique[
        find_repeated_suffixes(
            data,
            suffixes,
            np.repeat(pieces["anchor"].to_numpy(), window_counts),
            window,
        )
    ] = False
    boundaries = np.union1d(np.flatnonzero(change_mask(is_unique)), offsets)
    edges = np.column_stack([boundaries[:-1], boundaries[1:]])[
        is_unique[boundaries[:-1]]
    ]
    segment_indices = np.searchsorted(offsets, edges[:, 0], "right") - 1
    edges += (pieces["start"].to_numpy() - offsets[:-1])[segment_indices, None]
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(segment_indices),
            "edges": to_list_array(edges.ravel(), 2 * np.arange(len(edges) + 1)),
        }
    )


def _remove_windows(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_binary(texts["bytes"])
    row_indices, starts, ends = _edges_to_runs(texts["edges"])
    ends = ends + window - 1
    is_span_start = change_mask(row_indices) | (starts > np.roll(ends, 1))
    row_indices = row_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))

    # Removing n spans leaves n + 1 parts, each from the text start or a span end to the next span or the text end.
    kept_starts = np.insert(
        offsets[row_indices] + ends, span_offsets[:-1], offsets[:-1]
    )
    kept_ends = np.insert(offsets[row_indices] + starts, span_offsets[1:], offsets[1:])
    kept_parts = to_list_array(
        _slice_bytes(data, kept_starts, kept_ends),
        span_offsets + np.arange(len(span_offsets)),
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": pc.binary_join(kept_parts, b""),
        }
    )
