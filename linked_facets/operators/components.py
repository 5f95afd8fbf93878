"""Connected components by randomized contraction.

Each iteration merges every node into the minimum node of its neighbourhood, under a new
pseudo-random ordering. This removes a constant fraction of the nodes for any graph topology, so
even a path of a billion edges takes only tens of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Here the neighbourhood is the node's component
within one batch of edges. This acts as a map-side combiner: it merges more nodes per iteration,
and a high-degree node contributes only one row per batch to the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.session import register_pickle_by_value
from linked_facets.sources.scratch import materialize, materialize_observed, release

register_pickle_by_value(__name__)

EDGES_PER_BATCH = 1_000_000


def find_linked_groups(
    nodes: DataFrame,
    memberships: DataFrame,
    key: str,
    shared_column: str,
    edges_per_batch: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Group nodes that share a value, directly or transitively.

    `nodes` has the unique integer column `key`; `memberships` has `key` and `shared_column`.
    Memberships of unknown nodes are ignored. Returns every node with `group_id` (the minimum key
    in its group) and `group_size`.
    """
    nodes = nodes.select(F.col(key).alias("node"))
    node_values = memberships.select(
        F.col(key).alias("node"), F.col(shared_column).alias("shared")
    ).dropna()
    members = lookup_join(
        node_values, nodes, "node", "left_semi", Salting(node_values, "shared")
    )
    # Link each node to the minimum node with the same value to avoid generating all pairs.
    node_ranges = members.groupBy("shared").agg(
        F.min("node").alias("b"), F.max("node").alias("last")
    )
    min_nodes = node_ranges.where("b < last").drop("last")
    joined = lookup_join(
        members, min_nodes, "shared", salting=Salting(node_values, "node")
    )
    edges = joined.where("node != b").selectExpr("bigint(node) AS a", "bigint(b) AS b")

    labels = component_labels(edges, edges_per_batch)
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    node_groups = lookup_join(
        labels, group_stats, "label", salting=Salting(labels, "node")
    )
    grouped = nodes.join(node_groups, "node", "left")
    return grouped.selectExpr(
        f"node AS `{key}`",
        "coalesce(lowest, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def component_labels(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with a `label` unique to its component."""
    mappings = []
    while True:
        mapping, converged = _contract_edges(edges, len(mappings), edges_per_batch)
        mappings.append(mapping)
        previous_edges = edges
        if not converged:
            for endpoint in "ab":
                relabelled = lookup_join(
                    edges, mapping.selectExpr(f"node AS {endpoint}", "label"), endpoint
                )
                edges = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
            canonical_edges = edges.where("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges = materialize(canonical_edges.distinct())
        if len(mappings) > 1:
            release(previous_edges)
        if converged:
            break

    labels = mappings.pop()
    for earlier_labels in reversed(mappings):
        later_labels = labels
        joined = lookup_join(
            earlier_labels,
            later_labels.selectExpr("node AS label", "label AS final"),
            "label",
            "left",
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
        release(earlier_labels, later_labels)
    return labels.select("node", "label")


def _contract_edges(
    edges: DataFrame, seed: int, edges_per_batch: int
) -> tuple[DataFrame, bool]:
    """Run one contraction step and return the `node` to `label` mapping and a convergence flag.

    The labels have converged when no node has conflicting candidate labels, because both
    endpoints of an edge always receive the same candidate.
    """
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_order", f"xxhash64({seed}, b) AS b_order"
    )
    candidates = hashed_edges.mapInArrow(
        lambda batches: map(_propose_labels, _rebatch(batches, edges_per_batch)),
        "node bigint, label bigint, label_order bigint",
    )
    mapping, metrics = materialize_observed(
        candidates.groupBy("node").agg(
            F.expr("min_by(label, label_order) AS label"),
            F.expr("min(label) < max(label) AS is_disputed"),
        ),
        disputed=F.count_if("is_disputed"),
    )
    return mapping, not metrics["disputed"]


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `batch_size` rows. The last one may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        while n_buffered >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
            n_buffered = n_buffered - batch_size
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _propose_labels(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the first node, in hash order, of its component within this batch."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    sort_keys = np.concatenate(
        [edges["a_order"].to_numpy(), edges["b_order"].to_numpy()]
    )
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(sort_keys[first_indices], kind="stable")
    nodes = nodes[order]
    sort_keys = sort_keys[first_indices][order]
    root = min_connected_node_ids(len(nodes), *np.split(np.argsort(order)[inverse], 2))
    return pa.record_batch(
        {"node": nodes, "label": nodes[root], "label_order": sort_keys[root]}
    )


def min_connected_node_ids(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's component, given edges (`a`, `b`) over 0-based IDs."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a][roots_differ]
        b = root[b][roots_differ]
    return root
