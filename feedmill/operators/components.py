"""Connected components of a graph with integer node ids, computed by iterative contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.workspace import cut_lineage


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Label each ``node`` of the ``source``/``target`` edges with its ``component``, the smallest connected node id.

    Each iteration sorts the edges and contracts bounded chunks of them within tasks. A node that appears
    in several chunks links their local components, and these links form the much smaller graph of the
    next iteration, until it fits in one chunk. When nearby ids are also close in the graph, a chain of
    any length takes only a few iterations.
    """
    if edges_per_chunk < 2:
        raise ValueError("A chunk must hold at least two edges.")
    levels = []
    contract_partition = _make_contraction_task(edges_per_chunk)
    edges = cut_lineage(
        edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
    )
    while edges.count() > edges_per_chunk:
        sorted_edges = edges.repartitionByRange(
            "source", "target"
        ).sortWithinPartitions("source", "target")
        local_labels = cut_lineage(
            sorted_edges.mapInArrow(contract_partition, "node bigint, piece bigint")
        )
        level_labels = cut_lineage(
            local_labels.groupBy("node").agg(F.min("piece").alias("component"))
        )
        levels.append(level_labels)
        cross_chunk_links = local_labels.join(
            level_labels.hint("merge"), "node"
        ).filter("piece != component")
        edges = cut_lineage(
            cross_chunk_links.selectExpr(
                "component AS source", "piece AS target"
            ).distinct()
        )

    last_chunk = edges.coalesce(1).mapInArrow(
        contract_partition, "node bigint, piece bigint"
    )
    labels = cut_lineage(last_chunk.toDF("node", "component"))
    for level_labels in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        joined_df = level_labels.join(parent_labels.hint("merge"), "component", "left")
        labels = cut_lineage(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return labels


def _make_contraction_task(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors can run it without this package installed."""

    def contract_chunk(chunk: np.ndarray) -> pa.RecordBatch:
        nodes, endpoints = np.unique(chunk, return_inverse=True)
        endpoints = endpoints.reshape(chunk.shape)
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
        return pa.record_batch(
            [pa.array(nodes, pa.int64()), pa.array(nodes[parent], pa.int64())],
            ["node", "piece"],
        )

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            while sum(part.shape[1] for part in buffer) >= edges_per_chunk:
                buffered_edges = np.hstack(buffer)
                yield contract_chunk(buffered_edges[:, :edges_per_chunk])
                buffer = [buffered_edges[:, edges_per_chunk:]]
        if buffer:
            yield contract_chunk(np.hstack(buffer))

    return contract_chunks
