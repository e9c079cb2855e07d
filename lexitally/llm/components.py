"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nvl,
    when,
    xxhash64,
)

from lexitally.llm.frames import numpy_columns, stored

MAX_TASK_LINKS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that appears in ``edges`` with its connected ``component``.

    ``edges`` has the integer columns ``a`` and ``b``. Each iteration merges every node into its first
    neighbour in a pseudo-random order, which shrinks any graph, including long chains, by a
    constant factor (Łącki, Mirrokni and Włodarczyk, 2018). Adjacency lists are never materialized.
    Once the contracted graph has at most ``MAX_TASK_LINKS`` edges, it is labelled in a single task.
    """
    edges, merge_maps = stored(edges), []
    while not merge_maps or edges.count() > MAX_TASK_LINKS:
        merge_maps.append(stored(_select_merge_targets(edges, seed=len(merge_maps))))
        edges = stored(_contract_edges(edges, merge_maps[-1]))

    components = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node long, component long"
    )
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(
            components.withColumnRenamed("node", "target"), "target", "left"
        )
        components = stored(
            joined.select("node", nvl("component", "target").alias("component"))
        )
    return components


def merge_component_labels(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Merge components joined by edges ``(a, b)``. Each is labelled with its smallest node."""
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str):
        return xxhash64(node, lit(seed))

    target = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), target.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", priority("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = edges.join(merge_map.toDF(endpoint, "target"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.stack(numpy_columns(pa.concat_batches(batches), "a", "b"))
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = merge_component_labels(
            np.arange(len(nodes)), *node_indices.reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
