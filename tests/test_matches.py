"""Tests for filtering across cyclic relations and the joins used by linked selections and counts."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    COLLECTIONS,
    MOLECULES,
    PAPERS,
    RELATIONS,
    relation,
)
from linked_facets.operators import bloom, joins
from linked_facets.operators.bitmaps import build_link_bitmaps, count_distinct_links
from linked_facets.operators.filters import Range
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.matches import count_matches
from linked_facets.operators.relations import related_filter
from linked_facets.plans.charts import exact_related_counts
from linked_facets.schema import (
    CollectionSpec,
    FieldType,
    Relation,
    list_fields,
    scalar_fields,
)
from tests.support import StubCollections, assert_rows, physical_plan, plan_metrics

CYCLE_SPECS = [
    CollectionSpec(
        name, "id", scalar_fields(id=FieldType.LONG) + list_fields(next=FieldType.LONG)
    )
    for name in "abcd"
]


def make_cyclic_relations(size: int) -> list[Relation]:
    return [
        Relation(CYCLE_SPECS[n], "next", CYCLE_SPECS[(n + 1) % size], "id")
        for n in range(size)
    ]


def random_documents(
    spec: CollectionSpec, relations: list[Relation], rng: Random
) -> list[dict]:
    def random_foreign_key(rel: Relation):
        if rel.left_is_list:
            return sorted(rng.sample(range(5), rng.choice([0, 3, 3, 4, 4]))) or None
        return rng.choice([0, 1, 1, 1, 2, 2, 3, 99, None])

    outgoing = [rel for rel in relations if rel.left == spec]
    keys = range({ACTIVITIES: 200, ASSAYS: 6}.get(spec, 4))
    return [
        {spec.key: key} | {rel.left_key: random_foreign_key(rel) for rel in outgoing}
        for key in keys
    ]


def relation_matches(rel: Relation, match: dict) -> bool:
    foreign_key = match[rel.left][rel.left_key]
    key = match[rel.right][rel.right_key]
    return key in (foreign_key or ()) if rel.left_is_list else key == foreign_key


@pytest.mark.parametrize(
    "relations",
    [
        RELATIONS,
        RELATIONS[:2] + RELATIONS[3:],
        RELATIONS[:2] + RELATIONS[3::2],
        make_cyclic_relations(3),
        make_cyclic_relations(4),
    ],
    ids=["all six", "triangle", "chain", "ring of three lists", "ring of four lists"],
)
def test_match_counts_equal_brute_force(spark, relations):
    rng = Random(4)
    specs = list(
        dict.fromkeys(spec for rel in relations for spec in (rel.left, rel.right))
    )
    documents = {spec: random_documents(spec, relations, rng) for spec in specs}
    filtered_docs = (
        [doc for doc in documents[spec] if doc[spec.key] >= 1] for spec in specs
    )
    combinations = (dict(zip(specs, docs)) for docs in product(*filtered_docs))
    matches = [
        match
        for match in combinations
        if all(relation_matches(rel, match) for rel in relations)
    ]
    assert matches

    randomly_reversed = [
        rel.reversed() if rng.random() < 0.5 else rel for rel in relations
    ]
    conditions = {spec: [Range(spec.key, 1)] for spec in specs}
    counts = count_matches(
        StubCollections.of(spark, documents), randomly_reversed, conditions
    )
    for spec in specs:
        assert_rows(
            counts[spec], Counter(match[spec][spec.key] for match in matches).items()
        )


def test_disconnected_collections_are_filtered_independently(spark):
    documents = dict.fromkeys(COLLECTIONS, []) | {
        PAPERS: [{"doc_id": 1}, {"doc_id": 2}]
    }
    counts = count_matches(
        StubCollections.of(spark, documents),
        RELATIONS[:1],
        {PAPERS: [Range("doc_id", 2)]},
    )
    assert_rows(counts[PAPERS], [(2, 1)])
    assert counts[ACTIVITIES].isEmpty() and counts[MOLECULES].isEmpty()


def test_skewed_join_key_is_distributed_across_tasks(spark, as_if_large):
    skewed_key = "if(id % 3 = 0, 0, id % 997)"
    tables = {
        ACTIVITIES: spark.range(30_000).selectExpr(
            "id AS activity_id", f"{skewed_key} AS assay_id", f"{skewed_key} AS doc_id"
        ),
        ASSAYS: spark.range(997).selectExpr("id AS assay_id", "id AS doc_id"),
        PAPERS: spark.range(997).toDF("doc_id"),
    }
    cycle = [
        relation(ACTIVITIES, ASSAYS),
        relation(ACTIVITIES, PAPERS),
        relation(ASSAYS, PAPERS),
    ]
    matched = count_matches(StubCollections(tables), cycle, {})[ACTIVITIES]
    files = matched.select(F.input_file_name().alias("file"))
    rows_per_task = [n for _, n in files.groupBy("file").count().collect()]
    assert (
        sum(rows_per_task) == 30_000
        and len(rows_per_task) == 3
        and max(rows_per_task) < 13_500
    )


def test_triangle_join_avoids_quadratic_blowup_on_hub_nodes(spark, monkeypatch):
    """Joining two of these star graphs yields a million rows, but there are only 3,001 triangles."""
    star = [(0, 0), *(edge for n in range(1, 1001) for edge in ((0, n), (n, 0)))]
    edge_dfs = [
        create_small_dataframe(spark, star, f"{a} bigint, {b} bigint")
        for a, b in ("xy", "yz", "zx")
    ]
    intermediate_dfs = []
    original_tiled_join = joins.tiled_join

    def tiled_join_spy(*args):
        intermediate_dfs.append(original_tiled_join(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(joins, "tiled_join", tiled_join_spy)
    vertex_sets = [{0, n} for n in range(1001)]
    expected = {
        t
        for vertices in vertex_sets
        for t in product(vertices, repeat=3)
        if t.count(0) >= 2
    }
    assert_rows(joins.triangle_join(*edge_dfs).select(*"xyz"), expected)
    assert sum(df.count() for df in intermediate_dfs) < 4_000


@pytest.mark.parametrize("negate", [False, True])
def test_bloom_filter_reduces_shuffled_rows(spark, as_if_large, monkeypatch, negate):
    foreign_key_expr = "if(id % 101 = 0, NULL, int(id % 50000 - 100)) AS molregno"
    activities = spark.range(200_000).selectExpr("id AS activity_id", foreign_key_expr)
    selected = spark.range(-100, 50_000, 50).toDF("molregno")
    is_linked = F.expr("(molregno % 50 = 0) IS TRUE")
    checksum_exprs = "count(*)", "sum(activity_id)"
    expected = activities.where(is_linked != negate).selectExpr(*checksum_exprs)

    def count_shuffled_rows() -> int:
        filtered = related_filter(
            activities, selected, relation(ACTIVITIES, MOLECULES), negate
        )
        assert_rows(summary := filtered.selectExpr(*checksum_exprs), expected)
        return sum(plan_metrics(summary, "Exchange", "shuffleRecordsWritten"))

    assert count_shuffled_rows() < 8_000
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 1_000)
    assert count_shuffled_rows() > 190_000


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = bloom.bloom_filter(spark.range(100_000), "id", 100_000)
    count_exprs = "count_if(id < 100000)", "count(*)"
    counts = spark.range(400_000).where(might_contain).selectExpr(*count_exprs).first()
    assert counts[0] == 100_000 and counts[1] - counts[0] < 3_000


def test_bitmaps_from_two_batches_merge_into_exact_distinct_counts(spark):
    rng = Random(4)
    ids = [None, 0, 1, -1, 32768, 32769, -32768, 2**63 - 1, -(2**63), 7 << 40]
    rows = [(rng.choice(["a", "", None]), *rng.choices(ids, k=2)) for _ in range(40)]
    rows.append(("only nulls", None, None))
    first, second = (
        build_link_bitmaps(
            create_small_dataframe(spark, batch, "kind string, x bigint, y bigint"),
            ["kind"],
            "xy",
        )
        for batch in (rows[:20], rows[20:])
    )
    kinds = "a", "", "only nulls"
    buckets = {
        ("kind", kind): [row for row in rows if row[0] == kind] for kind in kinds
    }
    assert_rows(
        count_distinct_links(first.union(second), ["kind"], {"n_x": "x", "n_y": "y"}),
        [
            (
                *bucket,
                len(bucket_rows),
                *(len({row[n] for row in bucket_rows} - {None}) for n in (1, 2)),
            )
            for bucket, bucket_rows in (buckets | {("all", ""): rows}).items()
        ],
    )


def test_exact_related_counts_scans_once_without_shuffling_bitmaps(
    spark, small_release
):
    plan_nodes = physical_plan(exact_related_counts(spark, small_release)).splitlines()
    assert sum("FileScan" in node and "molregno" in node for node in plan_nodes) == 1
    shuffle_inputs = [
        child for node, child in zip(plan_nodes, plan_nodes[1:]) if "Exchange" in node
    ]
    assert shuffle_inputs and not any(
        "partial_bitmap" in node for node in shuffle_inputs
    )
