"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import to_numpy
from tillcast.llm.frames import checkpoint_compacted
from tillcast.operators.joins import broadcast_or_salted_join

LINKS = "doc_id bigint, component_id bigint"

# Number of edges a task buffers before contracting them.
LINKS_AT_ONCE = 1_000_000


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest node in its component, preserving connectivity."""
    endpoints = np.stack(
        [to_numpy(column) for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"doc_id": nodes[is_non_root], "component_id": nodes[root][is_non_root]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_AT_ONCE:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the smallest ID in its component, given edges as two ID columns.

    The smallest node of each component is omitted from the result.

    Each iteration contracts the edges within each partition, then applies pointer jumping to halve long paths.
    High-degree nodes are contracted before any shuffle.
    """
    edges_df = edges_df.select(*(F.col(name).cast("long") for name in edges_df.columns))
    edges_df = edges_df.coalesce(edges_df.count() // LINKS_AT_ONCE + 1)
    while True:
        edges_df = checkpoint_compacted(edges_df.mapInArrow(_contract_partition, LINKS))
        targets_df = edges_df.select("component_id", F.lit(None).cast("long"))
        by_node = edges_df.union(targets_df).toDF("node", "target").groupBy("node")
        needs_update = (F.min("target") < F.max("target")) | (
            F.count("target") < F.count("*")
        )
        nodes_df = checkpoint_compacted(
            by_node.agg(
                F.min("target").alias("next"), needs_update.alias("unsettled")
            ).dropna()
        )
        updates_df = nodes_df.filter("unsettled").select(
            F.col("node").alias("component_id"), "next"
        )
        if updates_df.isEmpty():
            return nodes_df.select("node", "next").toDF("doc_id", "component_id")
        joined_df = broadcast_or_salted_join(
            edges_df, updates_df, "component_id", ["doc_id"]
        )
        edges_df = joined_df.select(
            "doc_id", F.coalesce("next", "component_id").alias("component_id")
        ).repartition("doc_id")
