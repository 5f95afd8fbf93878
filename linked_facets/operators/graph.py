"""Breadth-first search and PageRank on an undirected graph with edge columns `a` and `b`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import Salting, broadcast_threshold, lookup_join
from linked_facets.sources import filesystem
from linked_facets.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    create_scratch_folder,
)
from linked_facets.sources.versions import write_with_count

# Checkpoint PageRank scores at this interval to bound plan size and recomputation.
ITERATIONS_PER_CHECKPOINT = 5
# The optimizer can't estimate the size of later iterations, but each score is an ID and a double.
BYTES_PER_SCORE = 16


def bfs_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from the `node`s in `start_nodes`, with its `distance` in hops.

    The search runs level by level with no depth limit. A node's neighbours can only be in the
    previous, current or next level, so no step needs to scan the full visited set.
    """
    spark = edges.sparkSession
    arcs = _symmetrize_edges(edges)
    scratch_dir = create_scratch_folder(spark, "levels")
    paths = []
    salting = Salting(arcs, "neighbour")
    level = start_nodes.select("node").distinct()
    while True:
        distances = level.selectExpr("node", f"{len(paths)}L AS distance")
        paths.append(filesystem.join_path(scratch_dir, str(len(paths))))
        if not write_with_count(distances, lambda df: df.write.parquet(paths[-1])):
            return spark.read.schema(distances.schema).parquet(*paths)
        recently_visited = (
            spark.read.schema(distances.schema).parquet(*paths[-2:]).select("node")
        )
        frontier = spark.read.schema(distances.schema).parquet(paths[-1]).select("node")
        outgoing = lookup_join(arcs, frontier, "node", "left_semi", salting)
        level = (
            outgoing.selectExpr("neighbour AS node")
            .distinct()
            .join(recently_visited, "node", "left_anti")
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `degree` and PageRank `score` after a fixed number of iterations.

    Duplicate edges count once, and the scores sum to 1.
    """
    raw_arcs = _symmetrize_edges(edges)
    # Assign integer IDs once, so iterations shuffle integers regardless of the node key type.
    degrees = raw_arcs.groupBy("node").agg(F.expr("count(*) AS degree"))
    nodes, n_nodes = materialize_with_count(
        degrees.withColumn("id", F.monotonically_increasing_id())
    )
    arcs = _index_arcs(raw_arcs, nodes)
    release(raw_arcs)
    salting = Salting(arcs, "receiver")

    uniform_score = 1 / max(n_nodes, 1)
    score_sql = f"{(1 - damping) * uniform_score!r}D + {float(damping)!r}D * sum(share) AS score"
    scores = checkpoint = nodes.selectExpr(
        "id", "degree", f"{uniform_score!r}D AS score"
    )
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr("id", "score / degree AS share")
        if n_nodes * BYTES_PER_SCORE <= broadcast_threshold(edges.sparkSession):
            messages = arcs.join(F.broadcast(contributions), "id")
        else:
            messages = lookup_join(arcs, contributions, "id", salting=salting)
        scores = messages.groupBy(F.expr("receiver AS id")).agg(
            F.expr("count(*) AS degree"), F.expr(score_sql)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    return nodes.join(scores.drop("degree"), "id").select("node", "degree", "score")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, materialized because it is read repeatedly."""
    both_directions = (
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    return materialize(edges.selectExpr(f"inline({both_directions})").distinct())


def _index_arcs(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map arc endpoints to integer IDs: `id` for the source and `receiver` for the destination."""
    src_ids = nodes.select("node", "id")
    dst_ids = nodes.selectExpr("node AS neighbour", "id AS receiver")
    with_src_ids = lookup_join(
        arcs, src_ids, "node", salting=Salting(arcs, "neighbour")
    )
    indexed = lookup_join(
        with_src_ids, dst_ids, "neighbour", salting=Salting(arcs, "node")
    )
    # Add the not-null filter that later joins would infer, so all iterations reuse one shuffle.
    return materialize(indexed.select("id", "receiver")).where("receiver IS NOT NULL")
