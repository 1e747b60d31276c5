"""Connected components of a graph of any size.

Each pass sorts the edges, contracts the components found locally within each task, and keeps one
new edge for each node seen by several tasks. The graph is expected to shrink by at least a constant
factor, and far faster where neighbours have similar ids. The edges of a high-degree node are spread
over tasks like any other range of rows. Once the remaining graph is measured to fit within the
broadcast threshold, a single task finishes it.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    explode,
    lit,
    xxhash64,
)

from beatbook.operators.joins import lookup_join
from beatbook.operators.sizing import fits_broadcast
from beatbook.workspace import materialize

# A task merges this many Arrow batches at a time, which bounds its memory.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges as two non-null columns.

    The component id is an arbitrary node of that component.
    """
    # Co-located edges tend to form dense subgraphs, so contract them before any shuffle.
    edges = materialize(_merge_within_tasks(edges.toDF("node", "component"), seed=0))
    levels = []
    while not fits_broadcast(edges):
        symmetric = edges.union(edges.select("component", "node")).orderBy(
            "node", "component"
        )
        by_node = _merge_within_tasks(symmetric, seed=len(levels) + 1).groupBy("node")
        merged = materialize(by_node.agg(collect_set("component").alias("parts")))
        level = merged.withColumn("component", array_min("parts"))
        levels.append(level.drop("parts"))
        contracted_edges = level.select(explode("parts").alias("node"), "component")
        edges = materialize(contracted_edges.filter("node != component").distinct())

    labels = materialize(_merge_within_tasks(edges.coalesce(1), seed=0, batches=None))
    for level in reversed(levels):
        joined = lookup_join(
            level, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_within_tasks(
    edges: DataFrame, seed: int, batches: int | None = _BATCHES_PER_MERGE
) -> DataFrame:
    """Link each node to the one with the lowest seeded hash in its task-local component.

    Reseeding in every pass keeps a worst-case id order from slowing the contraction.
    """
    hashes = (xxhash64(lit(seed), name).alias(f"{name}_draw") for name in edges.columns)
    merge = functools.partial(_merge_batches, at_once=batches)
    return edges.select("*", *hashes).mapInArrow(merge, edges.schema.toNullable())


def _merge_batches(
    batches: Iterator[pa.RecordBatch], at_once: int | None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, at_once)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(edges["node"].chunks + edges["component"].chunks)
        endpoints = endpoints.dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate([edges["node_draw"], edges["component_draw"]])
        hash_order = np.argsort(hashes, kind="stable")
        nodes = endpoints.dictionary.take(hash_order)
        ranks = np.argsort(hash_order)[codes]
        roots = label_components(ranks.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component. Indices are zero-based."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
