"""Tests for filters, relations, facets and dashboards."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    MOLECULES,
    PAPERS,
    TARGETS,
    relation,
)
from linked_facets.operators import facets, quantiles
from linked_facets.operators.filters import Exists, Range, Term, bool_filter
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.relations import (
    audit_relations,
    related_counts,
    related_filter,
)
from linked_facets.plans import charts
from linked_facets.plans.dashboards import build_dashboard, stack_panels
from linked_facets.plans.entities import DerivedCollections
from linked_facets.plans.navigation import molecules_with_potent_activity
from linked_facets.sources.release import Release
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, physical_plan, settings


def keys(df):
    return sorted(row[0] for row in df.collect())


@pytest.fixture
def things(spark):
    return create_small_dataframe(
        spark,
        [
            (1, "x", 1.0, [1, 5]),
            (2, "X", math.nan, [9]),
            (3, None, None, None),
            (4, "y", 2.0, []),
        ],
        "id bigint, name string, size double, marks array<bigint>",
    )


@pytest.fixture
def molecules(spark):
    links = [(1, [9, 10]), (2, [10, 11]), (3, None), (4, [11, 99])]
    return create_small_dataframe(
        spark, links, "molregno bigint, compound_doc_id array<bigint>"
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ({}, [1, 2, 3, 4]),
        ({"must": [Term("name", ["x", "y"])]}, [1, 4]),
        ({"must": [Term("name", [])]}, []),
        ({"must": [Term("marks", [5, 9])]}, [1, 2]),
        ({"must": [Range("size", 1)]}, [1, 4]),
        ({"must": [Range("size", 1, 2, include_low=False)]}, [4]),
        ({"must": [Range("marks", 2, 4)]}, []),
        ({"must": [Exists("marks")]}, [1, 2]),
        ({"must_not": [Term("name", ["x"])]}, [2, 3, 4]),
        ({"must_not": [Exists("name")]}, [3]),
        (
            {
                "must": [Exists("size")],
                "should": [Term("name", ["X"]), Range("marks", 5, 5)],
            },
            [1, 2],
        ),
    ],
)
def test_bool_filter_returns_matching_rows(things, search, found):
    assert keys(bool_filter(things, **search)) == found


def test_filters_are_pushed_down_to_the_scan(spark, small_release):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(molecules_with_potent_activity(spark, small_release))
    assert "EqualTo(standard_units,nM)" in plan
    assert "LessThanOrEqual(standard_value,100.0)" in plan
    assert "activity_comment" not in plan


def test_array_foreign_key_joins_in_both_directions_without_duplicates(
    spark, molecules
):
    papers = create_small_dataframe(spark, [(9,), (10,), (12,)], "doc_id bigint")
    forward = relation(MOLECULES, PAPERS)
    backward = relation(PAPERS, MOLECULES)
    assert keys(related_filter(molecules, papers, forward)) == [1, 2]
    assert keys(related_filter(molecules, papers, forward, negate=True)) == [3, 4]
    assert keys(related_filter(papers, molecules, backward)) == [9, 10]
    assert keys(related_filter(papers, molecules, backward, negate=True)) == [12]
    assert_rows(
        related_counts(molecules.limit(1), {forward: papers}), [("papers", 2, 1)]
    )
    assert_rows(
        audit_relations({forward: molecules}, {MOLECULES: molecules, PAPERS: papers}),
        [("molecules.compound_doc_id", 4, 1, 6, 3, 1)],
    )


def test_relation_raises_for_unrelated_collections():
    with pytest.raises(ValueError, match="not directly related"):
        relation(ACTIVITIES, TARGETS)


def test_facets_count_each_document_once_per_bucket(spark):
    df = create_small_dataframe(
        spark,
        [
            (4, ["x", "y", "x"]),
            (4, None),
            (3, ["y"]),
            (None, ["x", None]),
            (None, ["x"]),
        ],
        "phase bigint, term array<string>",
    )
    assert_rows(facets.terms_facet(df, "term", 5), [("x", 3, 1), ("y", 2, 2)])
    assert_rows(facets.heatmap(df, "phase", "term", (5, 1)), [(4, "x", 1)])
    assert_rows(
        facets.nested_facet(df, "phase", "term", (1, 5)),
        [(4, "x", 2, 1, 1), (4, "y", 2, 1, 2)],
    )
    assert_rows(
        facets.percent_facet(df, ["phase"], "term"),
        [(4, "x", 1, 0.5), (4, "y", 1, 0.5), (3, "y", 1, 1.0)],
    )


def test_linked_facets_treat_exploded_rows_like_arrays(spark):
    phases = create_small_dataframe(
        spark, [(1, 4), (2, 4), (3, 3), (4, None)], "id bigint, phase bigint"
    )
    pairs = [(1, "x"), (1, "y"), (3, "y"), (4, "x"), (4, None), (5, "x")]
    terms = create_small_dataframe(spark, pairs, "id bigint, term string")
    assert_rows(facets.linked_heatmap(phases, terms, (5, 1)), [(4, "x", 1)])
    assert_rows(
        facets.linked_nested_facet(phases, terms, (1, 5)),
        [(4, "x", 2, 1, 1), (4, "y", 2, 1, 2)],
    )


@pytest.mark.parametrize(
    "chart",
    [
        charts.molecule_indication_heatmap,
        charts.phase_indication_donut,
        charts.source_indication_donut,
    ],
)
def test_chart_does_not_collect_arrays_per_molecule(spark, odd_release, chart):
    assert "collect_" not in physical_plan(chart(spark, odd_release))


def test_word_cloud_uses_document_frequency(spark):
    df = create_small_dataframe(
        spark, [("cell cell",), ("The cell line",), (None,)], "text string"
    )
    assert_rows(facets.word_cloud(df, "text", 9), [("cell", 2, 1), ("line", 1, 2)])


def test_box_plot_interpolates_over_finite_values(spark):
    values = [("a", v) for v in (1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf)] + [
        (None, 1.0)
    ]
    boxes = facets.box_plot(
        create_small_dataframe(spark, values, "g string, v double"), "v", ["g"]
    )
    assert_rows(boxes, [("a", 4, 1.0, 1.75, 2.5, 3.25, 4.0)])


def test_exact_quantiles_collect_a_bounded_number_of_values(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-300, 300)
            for _ in range(4001)
        ],
        "narrow": [7 + rng.random() * 1e-9 for _ in range(3998)] + [7.001, 7.00001],
        "capped": [min(rng.uniform(0, 200), 100.0) for _ in range(3000)],
        "two values": [-1.0, 1e300] * 500,
        "small": [3.0, 1.0, 2.0],
    }
    probabilities = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9}
    df = create_small_dataframe(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "g string, v double",
    )
    captured = []
    original_gather = quantiles._gather_in_brackets

    def gather_spy(*args):
        captured.append(original_gather(*args))
        return captured[0]

    monkeypatch.setattr(quantiles, "_gather_in_brackets", gather_spy)

    result = quantiles.exact_quantiles(
        df, "v", ["g"], probabilities, max_values=20, top=F.max("v")
    )

    assert_rows(
        result,
        [
            (
                name,
                max(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
            for name, values in groups.items()
        ],
    )
    assert (
        captured[0].selectExpr("max(size(_sorted))").first()[0]
        <= 2 * len(probabilities) * 20
    )


@pytest.mark.parametrize(
    ("spec", "filters"),
    [
        (
            MOLECULES,
            {
                PAPERS: [Range("year", date(2010, 1, 1))],
                MOLECULES: [Exists("efo_term")],
            },
        ),
        (ASSAYS, {PAPERS: [Term("doc_type", ["PUBLICATION"])]}),
    ],
    ids=["molecules", "assays"],
)
def test_dashboard_is_identical_for_derived_and_published_collections(
    spark, small_release, spec, filters
):
    derived = DerivedCollections(Release(spark, small_release))
    published = Warehouse(spark)
    for required_spec in {spec, *filters}:
        published.publish(required_spec, derived.documents(required_spec))
    panels = build_dashboard(published, spec, filters)
    assert 0 < panels["total"].rows.first().n < published.documents(spec).count()
    assert_rows(
        stack_panels(panels), stack_panels(build_dashboard(derived, spec, filters))
    )
