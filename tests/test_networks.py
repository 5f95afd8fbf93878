"""Tests for connected components, BFS, PageRank, set similarity and k-NN against brute force."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from linked_facets.operators import neighbours, similarity
from linked_facets.operators.components import component_labels, find_linked_groups
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.graph import bfs_distances, page_rank
from linked_facets.operators.neighbours import nearest_neighbours
from tests.support import assert_rows, rows

EDGES_SCHEMA = "a bigint, b bigint"
MEMBERS_SCHEMA = "id bigint, item bigint"


def test_finds_connected_components_across_edge_batches(spark, as_if_large):
    rng = random.Random(2)
    members = [(rng.randrange(320), rng.randrange(200)) for _ in range(330)]
    members += [(node, -1) for node in range(200, 300)] + [
        (1, None),
        (2, None),
        (None, 3),
    ]
    groups = {node: {node} for node in range(300)}
    for (a, item_a), (b, item_b) in itertools.combinations(members, 2):
        if item_a is not None and item_a == item_b and a in groups and b in groups:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)

    result = find_linked_groups(
        spark.range(300),
        create_small_dataframe(spark, members, MEMBERS_SCHEMA),
        "id",
        "item",
        edges_per_batch=10,
    )
    assert_rows(
        result, [(node, min(group), len(group)) for node, group in groups.items()]
    )


def test_long_chain_forms_one_component(spark):
    chain = (
        spark.range(20_000)
        .selectExpr("id AS a", "id + 1 AS b")
        .orderBy("a")
        .repartition(4)
    )
    labels = component_labels(chain, edges_per_batch=1000)
    assert_rows(labels.selectExpr("count(*)", "count(DISTINCT label)"), [(20_001, 1)])


def test_bfs_handles_odd_cycles_self_loops_and_disconnected_components(
    spark, as_if_large
):
    edges = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (3, 3),
        (3, 4),
        (5, 4),
        (6, 5),
        (6, 7),
        (8, 9),
    ]
    sources = create_small_dataframe(spark, [(1,), (1,), (7,), (20,)], "node bigint")
    result = bfs_distances(create_small_dataframe(spark, edges, EDGES_SCHEMA), sources)
    assert_rows(result, {1: 0, 7: 0, 20: 0, 2: 1, 3: 1, 6: 1, 4: 2, 5: 2}.items())


def test_page_rank_on_star_graph(spark):
    edges = create_small_dataframe(
        spark, [(0, 1), (1, 0), (0, 2), (0, 3), (0, 3)], EDGES_SCHEMA
    )
    hub_rank = leaf_rank = 1 / 4
    for _ in range(5):
        hub_rank, leaf_rank = (
            0.5 / 4 + 0.5 * 3 * leaf_rank,
            0.5 / 4 + 0.5 * hub_rank / 3,
        )
    assert_rows(
        page_rank(edges, 5, 0.5),
        [(0, 3, hub_rank), *((n, 1, leaf_rank) for n in (1, 2, 3))],
    )


@pytest.mark.parametrize(
    ("least", "min_shared"), [(Fraction(1, 5), 3), (Fraction(1, 2), 1)]
)
def test_similar_sets_match_brute_force_jaccard(spark, as_if_large, least, min_shared):
    rng = random.Random(4)
    sets = {
        set_id: {
            int(rng.paretovariate(0.5)) % 60
            for _ in range(rng.choice([2, 5, 12, 40, 200]))
        }
        for set_id in range(120)
    }
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), overlap, overlap / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        >= max(min_shared, least * len(sets[a] | sets[b]))
    ]
    df = create_small_dataframe(
        spark, [*members, *members[:50], (None, 1), (1, None)], MEMBERS_SCHEMA
    )
    result = similarity.similar_sets(
        df, "id", "item", least, min_shared, 16, pairs_per_tile=50
    )
    assert_rows(result, expected)


def test_items_common_to_all_sets_do_not_generate_candidate_pairs(spark):
    members = spark.range(30_000).selectExpr(
        "id", "explode(array(-1, -2, if(id = 1, 0, id))) AS item"
    )
    result = similarity.similar_sets(members, "id", "item", Fraction(1, 5), 3)
    assert_rows(result, [(0, 1, 3, 3, 3, 1.0)])


def test_recursive_partitioning_bounds_box_size(spark, monkeypatch):
    max_box_sizes = []
    original_descend = neighbours._descend

    def descend_spy(*args):
        assigned = original_descend(*args)
        max_box_sizes.append(
            max(size for _, size in assigned.groupBy("box").count().collect())
        )
        return assigned

    monkeypatch.setattr(neighbours, "BOXES_PER_CUT", 8)
    monkeypatch.setattr(neighbours, "_descend", descend_spy)
    points = spark.range(6000).selectExpr(
        "id", "double(hash(id)) AS x", "double(hash(-id)) AS y"
    )
    result = nearest_neighbours(
        points, points.limit(3), "id", "xy", 2, points_per_box=50
    )
    assert result.count() == 6
    assert max_box_sizes[0] > 500 and max_box_sizes[1] < 4 * 50


@pytest.mark.parametrize(
    ("n_points", "boxes_per_cut"), [(1, 64), (3, 64), (900, 64), (900, 4)]
)
def test_nearest_neighbours_are_exact_with_ties_and_duplicates(
    spark, as_if_large, monkeypatch, n_points, boxes_per_cut
):
    monkeypatch.setattr(neighbours, "BOXES_PER_CUT", boxes_per_cut)
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARE", 100)
    rng = random.Random(6)

    def random_point() -> tuple[float, ...]:
        if rng.random() < 1 / 3:
            return 1.0, 1.0, 1.0
        return (
            float(rng.randrange(4)),
            float(rng.randrange(30)),
            float(rng.randrange(9) ** 3),
        )

    points = {2**62 + n: random_point() for n in range(n_points)}
    queries = list(points)[::2]
    expected = []
    for query in queries:
        squared_distances = sorted(
            (sum((x - y) ** 2 for x, y in zip(points[query], coords)), other)
            for other, coords in points.items()
            if other != query
        )
        expected += [
            (query, other, rank, math.sqrt(sq_dist))
            for rank, (sq_dist, other) in enumerate(squared_distances[:4], 1)
        ]

    def create_points_df(ids):
        data = [(key, *points[key]) for key in ids]
        return create_small_dataframe(
            spark, data, "key bigint, x double, y double, z double"
        )

    result = nearest_neighbours(
        create_points_df(points),
        create_points_df(queries),
        "key",
        "xyz",
        4,
        points_per_box=40,
    )
    assert_rows(result, expected)


def test_empty_graph_returns_empty_results(spark):
    edges = create_small_dataframe(spark, [], EDGES_SCHEMA)
    assert rows(component_labels(edges)) == []
    assert rows(page_rank(edges, 2)) == []
    assert rows(bfs_distances(edges, edges.selectExpr("a AS node"))) == []
