"""Near-duplicate detection using similarity sketches, LSH banding and exact verification of shingle sets.

Texts with identical words are deduplicated first, and the rest are bucketed by the bands of their
sketches. Candidate pairs are never materialized. Instead, documents that share buckets are grouped into
tiles of bounded size, each of which compares its texts exactly and emits at most one edge per text.

Boilerplate shared by many texts creates oversized buckets of false positives. Those documents are
rebucketed by their rarest shingles, at least one of which any two near-duplicates must share (prefix
filtering). A cluster too large for one tile is first compared with its most central text, and only the
unmatched members are compared with all the others. No candidates are dropped to meet a size limit.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from feedmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_texts,
    rebatch_by_group,
)
from feedmill.llm.corpus import (
    deduplicate_by_id,
    texts_by_id,
    semi_join_ids,
    anti_join_ids,
)
from feedmill.llm.memory import iter_with_memory_release
from feedmill.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    compute_band_keys,
    compute_fast_sketches,
)
from feedmill.operators.components import connected_components
from feedmill.workspace import Stage, scratch_tables, stage_table

_CHUNK_BYTES = 2 << 20
# Each text counts as at least this many shingles when sizing blocks, which bounds the texts per block.
_MIN_LOAD = 128


@dataclass(frozen=True)
class TilingConfig:
    """Size thresholds that control how work is partitioned without affecting the result.

    A bucket or candidate cluster with more than ``bucket_documents`` documents is oversized. A tile holds
    two blocks, each of at most roughly ``block_shingles`` shingles.
    """

    bucket_documents: int = 64
    block_shingles: int = 200_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Texts
    that are null or have no words match nothing. Rows with a null id are dropped, and the rest are
    deduplicated by id. Empty input produces an empty result.
    """
    texts = texts_by_id(docs)
    with scratch_tables(docs.sparkSession, "near-duplicates") as stage:
        sketches = stage(_compute_sketches(texts, similarity))
        digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
        canonical_ids = stage(
            digest_groups.agg(
                F.min("doc_id").alias("original"), count("*").alias("n")
            ).filter("n > 1")
        )
        exact_duplicates = stage(
            sketches.join(canonical_ids, "digest")
            .filter("doc_id != original")
            .select("doc_id", "original")
        )

        lsh_members = stage(
            _find_shared_buckets(anti_join_ids(sketches, exact_duplicates), stage)
        )
        candidates = stage(
            semi_join_ids(texts, stage(lsh_members.select("doc_id").distinct()))
        )
        is_oversized = col("size") > tiling.bucket_documents
        texts_to_rebucket = semi_join_ids(
            candidates,
            stage(lsh_members.filter(is_oversized).select("doc_id").distinct()),
        )
        members = lsh_members.filter(~is_oversized).unionByName(
            _bucket_by_rarest_shingles(texts_to_rebucket, similarity, stage)
        )
        components = connected_components(
            _find_duplicate_edges(members, candidates, similarity, tiling, stage)
        )

        groups = (
            sketches.join(exact_duplicates, "doc_id", "left")
            .selectExpr("doc_id", "n_shingles", "coalesce(original, doc_id) AS node")
            .join(components.hint("merge"), "node", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
            )
        )
        return stage_table(
            groups.withColumn("kept", expr("doc_id = component_id")),
            "near-duplicate-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group and all rows with a null id, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs, near_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, a ``digest`` of its words, and its LSH band ``keys``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_shingle_sets(batches, similarity):
            sizes, hashes = shingle_sets.hashed()
            sketches = compute_fast_sketches(
                sizes, hashes, similarity.bands * similarity.band_rows
            )
            keys = (
                compute_band_keys(sketches[sizes > 0], similarity.band_rows)
                .ravel()
                .view(np.int64)
            )
            digests = [
                hashlib.sha256(words).digest()[:16]
                for words in shingle_sets.words.joined().to_pylist()
            ]
            keys = to_list_array(
                keys, lengths_to_offsets((sizes > 0) * similarity.bands)
            )
            yield pa.record_batch(
                {"doc_id": ids, "n_shingles": sizes, "digest": digests, "keys": keys}
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>",
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[pa.Array, ShingleSets]]:
    for batch in iter_with_memory_release(batches):
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            yield batch["doc_id"][chunk], ShingleSets(batch["text"][chunk], similarity)


def _find_shared_buckets(keyed_docs: DataFrame, stage: Stage) -> DataFrame:
    """Explode ``keys`` to one row per document and shared ``bucket``, with its ``size`` and minimum id (``first``)."""
    members = keyed_docs.select("doc_id", "n_shingles", explode("keys").alias("bucket"))
    buckets = stage(
        members.groupBy("bucket").agg(*_bucket_aggregates()).filter("size > 1")
    )
    return members.join(buckets.hint("shuffle_hash"), "bucket")


def _bucket_aggregates() -> list[Column]:
    return [count("*").alias("size"), F.min("doc_id").alias("first")]


def _bucket_by_rarest_shingles(
    texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Bucket ``texts`` by shingle using prefix filtering, so that every near-duplicate pair shares a bucket.

    With shingles ordered from rarest to most common, the overlap of two texts is bounded by ``remain``, the
    number of shingles in each from their first shared one onward. A text is therefore added only to buckets
    where enough shingles remain to meet the similarity threshold.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_shingle_sets(batches, similarity):
            sizes, hashes = shingle_sets.hashed()
            keys = to_list_array(hashes.view(np.int64), lengths_to_offsets(sizes))
            yield pa.record_batch({"doc_id": ids, "n_shingles": sizes, "keys": keys})

    percent = similarity.percent
    shingle_hashes = stage(
        texts.mapInArrow(
            hash_shingles, "doc_id bigint, n_shingles bigint, keys array<bigint>"
        )
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "bucket")
    )
    ranked_shingles = _find_shared_buckets(shingle_hashes, stage).select(
        "bucket", "doc_id", "n_shingles", suffix_length.alias("remain")
    )
    members = stage(ranked_shingles.filter(f"100 * remain >= {percent} * n_shingles"))
    buckets = members.groupBy("bucket").agg(
        *_bucket_aggregates(), F.min("n_shingles").alias("smallest")
    )
    candidates = members.join(
        stage(buckets.filter("size > 1")).hint("shuffle_hash"), "bucket"
    )
    can_meet_threshold = (
        f"{100 + percent} * remain >= {percent} * (n_shingles + smallest)"
    )
    return stage(candidates.filter(can_meet_threshold).drop("remain", "smallest"))


def _find_duplicate_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingConfig,
    stage: Stage,
) -> DataFrame:
    """Return edges that connect every pair of near-duplicates sharing a bucket in ``members``.

    Each document is assigned to a candidate cluster (``home``) keyed by the smallest id in its buckets, which
    is usually the same across a group of duplicates. It also probes any lower-keyed cluster that it shares a
    bucket with. A cluster's members (``residents``) and probes (``visitors``) are each split into blocks, and
    every pair of a member block and a probe block forms a tile. To balance tasks, member blocks are no larger
    than needed to amortize the probes replicated to each.
    """
    load = greatest(F.max("n_shingles"), lit(_MIN_LOAD)).alias("load")
    max_bucket_size = tiling.bucket_documents
    min_blocks = ceil(F.sum("load") / tiling.block_shingles)
    clustered_docs = stage(
        members.groupBy("doc_id").agg(
            F.min("first").alias("home"), F.sum("size").alias("company"), load
        )
    )
    clusters = stage(
        clustered_docs.groupBy("home").agg(
            count("*").alias("residents"),
            min_blocks.alias("fewest_blocks"),
            greatest(min_blocks, ceil(count("*") / max_bucket_size)).alias("blocks"),
            max_by("doc_id", struct("company", "doc_id")).alias("hub"),
        )
    )

    large_clusters = clusters.filter("blocks > 1")
    large_cluster_docs = clustered_docs.join(large_clusters, "home")
    hub_assignments = _assign_tiles(
        large_clusters.withColumnRenamed("hub", "doc_id"),
        _explode_blocks("blocks"),
        leads=True,
    )
    hub_edges = stage(
        _find_edges_in_tiles(
            hub_assignments.union(
                _assign_tiles(large_cluster_docs, _hash_block("blocks"))
            ),
            texts,
            similarity,
        )
    )
    hub_matches = hub_edges.selectExpr("source AS hub", "target AS doc_id")
    unmatched_docs = large_cluster_docs.join(
        hub_matches, ["hub", "doc_id"], "left_anti"
    ).select("doc_id", "home", "load")

    clustered_members = stage(
        members.select("bucket", "doc_id")
        .join(clustered_docs, "doc_id")
        .select("bucket", "doc_id", "home", "load")
    )
    bucket_clusters = stage(
        clustered_members.selectExpr("bucket", "home AS host").distinct()
    )
    cross_cluster_probes = (
        clustered_members.join(bucket_clusters, "bucket")
        .filter("host < home")
        .selectExpr("doc_id", "host AS home", "load")
        .distinct()
    )
    probes = stage(cross_cluster_probes.union(unmatched_docs))
    probe_stats = probes.groupBy("home").agg(
        min_blocks.alias("turns"), count("*").alias("visitors")
    )
    clusters = stage(
        clusters.join(probe_stats, "home", "left")
        .filter("blocks = 1 OR visitors > 0")
        .selectExpr(
            "home",
            "coalesce(turns, 1) AS turns",
            f"greatest(fewest_blocks, ceil(residents / greatest(visitors / turns, {max_bucket_size}))) AS blocks",
        )
    )

    member_assignments = _assign_tiles(
        clustered_docs.join(clusters, "home"),
        _hash_block("blocks"),
        _explode_blocks("turns"),
    )
    probe_assignments = _assign_tiles(
        probes.join(clusters, "home"), _explode_blocks("blocks"), _hash_block("turns")
    )
    return hub_edges.union(
        stage(
            _find_edges_in_tiles(
                member_assignments.union(probe_assignments), texts, similarity
            )
        )
    )


def _assign_tiles(
    docs: DataFrame,
    member_block_expr: str,
    probe_block_expr: str = "0",
    leads: bool = False,
) -> DataFrame:
    return docs.selectExpr(
        "doc_id",
        "home",
        f"{member_block_expr} AS block",
        f"{probe_block_expr} AS turn",
        f"{leads} AS leads",
    )


def _hash_block(count_column: str) -> str:
    return f"pmod(xxhash64(doc_id), {count_column})"


def _explode_blocks(count_column: str) -> str:
    return f"explode(sequence(0L, {count_column} - 1))"


def _find_edges_in_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group near-duplicates within each tile and emit an edge from each group's root to its other members.

    The root is the document flagged with ``leads`` if there is one, and otherwise the one with the smallest id.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in iter_with_memory_release(
            rebatch_by_group(batches, "tile")
        ):
            tile_bounds = itertools.pairwise(offsets)
            roots = np.concatenate(
                [
                    start
                    + ShingleSets(rows["text"][start:end], similarity).linked_groups()
                    for start, end in tile_bounds
                ]
            )
            ids = rows["doc_id"].to_numpy()
            is_duplicate = roots != np.arange(len(rows))
            yield pa.record_batch(
                {"source": ids[roots[is_duplicate]], "target": ids[is_duplicate]}
            )

    assignments = assignments.select(
        "doc_id", xxhash64("home", "block", "turn").alias("tile"), "leads"
    )
    tiles = texts.join(assignments.hint("shuffle_hash"), "doc_id").repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", desc("leads"), "doc_id")
    return sorted_tiles.mapInArrow(find_edges, "source bigint, target bigint")
