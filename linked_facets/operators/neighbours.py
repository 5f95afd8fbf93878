"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

A k-d tree partitions the space into cells (the `box` column) with roughly equal point counts. Each
query first searches its own cell to get a search radius (the `reach` column), and is then routed
only to the cells within that radius. No other cell can hold a closer point, so the result is exact.

Cells are split on the executors, level by level, until they are small enough. The number of levels
scales with the number of points, so task size stays bounded as the data grows.
"""

import itertools
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.ranking import top_per_group
from linked_facets.session import register_pickle_by_value
from linked_facets.sources.scratch import materialize, materialize_with_count, release

register_pickle_by_value(__name__)

POINTS_PER_CELL = 1024
# Approximate maximum number of child cells per cell at each level, and points sampled per child.
BOXES_PER_CUT = 1024
SAMPLES_PER_CELL = 32
# The rows of a large cell are routed through its k-d tree in shards of about this size.
ROWS_PER_SHARE = 250_000
# Approximate maximum number of distances that a task holds in memory at a time.
DISTANCES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Wall:
    """A k-d tree node that splits `axis` into `low` (<= `at`) and `high`, each a node or a cell ID."""

    axis: int
    at: float
    low: "Wall | int"
    high: "Wall | int"


def nearest_neighbours(
    points: DataFrame,
    queries: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    points_per_box: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each query's `k` nearest other points by Euclidean distance, breaking ties by key.

    Both tables must have a unique integer `key` and finite doubles in `axes`. Returns the query's
    key, `neighbour`, `rank` and `distance`.
    """
    axes, n_nearest = list(axes), k + 1
    # Among duplicate points only the lowest keys can rank, and duplicate queries share one search.
    eligible = top_per_group(points.select(key, *axes), axes, [key], n_nearest)
    candidates = eligible.select(
        F.col(key).alias("id"), *axes, F.lit(False).alias("is_query")
    )
    distinct_queries = queries.groupBy(*axes).agg(
        F.min(key).alias("id"), F.lit(True).alias("is_query")
    )
    rows, n_rows = materialize_with_count(candidates.unionByName(distinct_queries))

    partitioned = rows.selectExpr("*", "0L AS box", "0D AS reach")
    levels = []
    while n_rows >= 2 * points_per_box * BOXES_PER_CUT ** len(levels):
        levels.append(
            _partition_into_cells(partitioned, axes, points_per_box, n_nearest)
        )
        previous = partitioned
        partitioned = materialize(_descend(partitioned, levels[-1], axes))
        release(previous)

    def add_search_radius(box: pd.DataFrame) -> pd.DataFrame:
        return _with_search_radius(box, axes, n_nearest)

    def search_cell(box: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_in_cell(box, axes, n_nearest)

    # Compute each query's search radius, then route the queries again from the root.
    routed_queries = partitioned.groupBy("box").applyInPandas(
        add_search_radius, partitioned.schema
    )
    routed_queries = routed_queries.withColumn("box", F.expr("0L"))
    for level in levels:
        routed_queries = _descend(materialize(routed_queries), level, axes)
    cell_neighbours = (
        routed_queries.unionByName(partitioned.where("NOT is_query"))
        .groupBy("box")
        .applyInPandas(search_cell, "id bigint, neighbour bigint, distance double")
    )
    nearest = top_per_group(
        cell_neighbours, ["id"], ["distance", "neighbour"], n_nearest
    ).drop("rank")

    all_queries = queries.select(F.col(key).alias("query"), *axes)
    query_ids = lookup_join(all_queries, rows.where("is_query"), axes)
    neighbours = lookup_join(query_ids.select("query", "id"), nearest, "id").where(
        "neighbour != query"
    )
    ranked = top_per_group(neighbours, ["query"], ["distance", "neighbour"], k)
    return ranked.select(F.col("query").alias(key), "neighbour", "rank", "distance")


def _partition_into_cells(
    rows: DataFrame, axes: list[str], points_per_box: int, n_nearest: int
) -> DataFrame:
    """Return the serialized k-d tree (`walls`) and shard count (`shares`) of each cell."""
    cell_sizes = materialize(rows.groupBy("box").count())
    n_cells = F.expr(
        f"greatest(least(count div {points_per_box:d}, {BOXES_PER_CUT}), 1)"
    )
    points = lookup_join(
        rows.where("NOT is_query"), cell_sizes, "box", salting=Salting(rows, "id")
    )
    sampled = points.withColumn("n_boxes", n_cells).where(
        f"pmod(xxhash64(id, box), count) < n_boxes * {SAMPLES_PER_CELL}"
    )

    def build_cell_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree = _build_kd_tree(
            sample[axes].to_numpy(), sample.n_boxes.iloc[0], n_nearest
        )
        return pd.DataFrame(
            {"box": sample.box.iloc[:1], "walls": [cloudpickle.dumps(tree)]}
        )

    trees = sampled.groupBy("box").applyInPandas(
        build_cell_tree, "box bigint, walls binary"
    )
    shard_counts = cell_sizes.selectExpr(
        "box", f"ceil(count / {ROWS_PER_SHARE}) AS shares"
    )
    return materialize(shard_counts.join(trees, "box", "left"))


def _descend(rows: DataFrame, level: DataFrame, axes: list[str]) -> DataFrame:
    """Route each row down one level, replicating it to every child cell within its search radius."""
    shard_counts = level.select("box", "shares")
    sharded = lookup_join(
        rows, shard_counts, "box", salting=Salting(rows, "id")
    ).select(*rows.columns, F.expr("pmod(xxhash64(id), shares) AS share"))
    trees = level.selectExpr(
        "box AS box", "explode(sequence(0L, shares - 1)) AS share", "walls"
    )
    schema = sharded.withColumnRenamed("share", "part").schema

    def route_shard(shard: pd.DataFrame, tree_pdf: pd.DataFrame) -> pd.DataFrame:
        tree = pickle.loads(tree_pdf.walls.iloc[0]) if tree_pdf.walls.iloc[0] else 0
        indices, cell_ids = _find_cells_within_radius(
            tree, shard[axes].to_numpy(), shard.reach.to_numpy()
        )
        return shard.drop(columns="share").iloc[indices].assign(part=cell_ids)

    cogrouped = sharded.groupBy("box", "share").cogroup(trees.groupBy("box", "share"))
    routed = cogrouped.applyInPandas(route_shard, schema)
    return routed.withColumn("box", F.xxhash64("box", "part")).drop("part")


def _build_kd_tree(sample: np.ndarray, n_cells: int, n_nearest: int) -> Wall | int:
    """Split at sample medians, like a range partitioner. The splits only affect load balancing."""
    cell_ids = itertools.count()

    def split(subset: np.ndarray) -> Wall | int:
        # Keep at least `n_nearest` sampled points per cell, so a query's own cell bounds its search.
        min_size = max(n_nearest, len(subset) // (4 * sample.shape[1]))
        if len(subset) > 1.5 * len(sample) / n_cells:
            for axis in np.argsort(-subset.var(axis=0)):
                values, counts = np.unique(subset[:, axis], return_counts=True)
                n_low = np.cumsum(counts)
                median_index = np.abs(n_low - len(subset) / 2).argmin()
                if (
                    min(n_low[median_index], len(subset) - n_low[median_index])
                    >= min_size
                ):
                    is_low = subset[:, axis] <= values[median_index]
                    return Wall(
                        int(axis),
                        values[median_index],
                        split(subset[is_low]),
                        split(subset[~is_low]),
                    )
        return next(cell_ids)

    return split(sample)


def _find_cells_within_radius(
    walls: Wall | int, points: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point index with the cells within its radius. Radius 0 gives only its own cell."""
    indices = [np.empty(0, dtype=np.int64)]
    cell_ids = [np.empty(0, dtype=np.int64)]
    stack = [(walls, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, rows, axis_offsets = stack.pop()
        if not isinstance(node, Wall):
            indices.append(rows)
            cell_ids.append(np.full(len(rows), node))
            continue
        offset = points[rows, node.axis] - node.at
        for child, is_on_side in ((node.low, offset <= 0), (node.high, offset > 0)):
            child_offsets = axis_offsets.copy()
            child_offsets[~is_on_side, node.axis] = offset[~is_on_side]
            in_radius = is_on_side | (
                np.sqrt((child_offsets**2).sum(axis=1)) < reach[rows]
            )
            if in_radius.any():
                stack.append((child, rows[in_radius], child_offsets[in_radius]))
    return np.concatenate(indices), np.concatenate(cell_ids)


def _distance_blocks(
    box: pd.DataFrame, axes: list[str], n_nearest: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield blocks of a cell's queries, their distance matrix, and each `n_nearest`-th distance."""
    queries = box[box.is_query]
    points = box.loc[~box.is_query, axes].to_numpy()
    block_size = max(DISTANCES_PER_BLOCK // max(len(points), 1), 1)
    for start in range(0, len(queries), block_size):
        block = queries.iloc[start : start + block_size]
        squared_distances = np.zeros((len(block), len(points)))
        for axis, values in enumerate(block[axes].to_numpy().T):
            squared_distances += np.subtract.outer(values, points[:, axis]) ** 2
        distances = np.sqrt(squared_distances)
        if len(points) < n_nearest:
            yield block, distances, np.full(len(block), np.inf)
        else:
            yield block, distances, np.partition(distances, n_nearest - 1, axis=1)[
                :, n_nearest - 1
            ]


def _with_search_radius(
    box: pd.DataFrame, axes: list[str], n_nearest: int
) -> pd.DataFrame:
    """Return a cell's queries with `reach` set to an upper bound on their neighbours' distances."""
    bounds = [bound for _, _, bound in _distance_blocks(box, axes, n_nearest)]
    # Pad the radius so that floating-point error can't exclude points exactly on the bound.
    radius = np.nextafter(np.concatenate([[], *bounds]) * (1 + 1e-12), np.inf)
    return box[box.is_query].assign(reach=radius)


def _find_nearest_in_cell(
    box: pd.DataFrame, axes: list[str], n_nearest: int
) -> pd.DataFrame:
    """Return the cell's nearest points within each routed query's search radius, including ties."""
    ids = box.loc[~box.is_query, "id"].to_numpy()
    results = [
        pd.DataFrame({"id": ids[:0], "neighbour": ids[:0], "distance": np.empty(0)})
    ]
    for block, distances, bound in _distance_blocks(box, axes, n_nearest):
        rows, columns = np.nonzero(
            distances <= np.minimum(bound, block.reach.to_numpy())[:, None]
        )
        pairs = {"id": block.id.to_numpy()[rows], "neighbour": ids[columns]}
        results.append(pd.DataFrame(pairs | {"distance": distances[rows, columns]}))
    return pd.concat(results)
