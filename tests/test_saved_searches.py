"""Tests for batch evaluation of saved searches against a Python reference, on synthetic data."""

import math
from datetime import date
from random import Random

import pytest

from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.saved_searches import (
    SEARCH_SCHEMA,
    search_hits,
    with_hit_counts,
)
from linked_facets.schema import CollectionSpec, FieldType, list_fields, scalar_fields
from linked_facets.sources.scratch import materialize
from linked_facets.sources.warehouse import Warehouse
from tests.support import (
    UNSCALABLE_OPERATORS,
    StubCollections,
    assert_rows,
    physical_plan,
    plan_metrics,
)

THINGS_SPEC = CollectionSpec(
    "things",
    "id",
    scalar_fields(id=FieldType.LONG, kind=FieldType.KEYWORD, size=FieldType.DOUBLE)
    + scalar_fields(year=FieldType.YEAR, done=FieldType.BOOLEAN, text=FieldType.ENGLISH)
    + list_fields(tags=FieldType.KEYWORD, links=FieldType.LONG),
)
SCHEMA = f"name bigint, {SEARCH_SCHEMA}"
SIZES = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -2.5,
    1e-9,
    1.0,
    1.0000001,
    7.0,
    1e30,
]
WORDS = ["red", "fox", "hen", "the"]
VALUES = {
    "kind": ["a", "A", "", "a b"],
    "size": SIZES[3:],
    "year": [1999, 2000, 2001],
    "done": [True, False],
    "text": WORDS,
    "tags": ["x", "y", "z"],
    "links": [-3, 1, 7],
    "unknown": ["a"],
}


def make_filter(
    field, filter_type, values=None, low=None, high=None, low_open=None, high_open=None
) -> tuple:
    return (
        field,
        filter_type,
        values and list(map(str, values)),
        low,
        high,
        low_open,
        high_open,
    )


def random_document(key: int, rng: Random) -> dict:
    document = {
        "kind": rng.choice(VALUES["kind"]),
        "size": rng.choice(SIZES),
        "year": date(rng.choice(VALUES["year"]), 1, 1),
        "done": rng.random() < 0.5,
        "text": " ".join(rng.choices(WORDS, k=rng.randrange(4))).title(),
        "tags": sorted(rng.sample(VALUES["tags"], rng.randint(1, 3))),
        "links": sorted(rng.sample(VALUES["links"], rng.randint(1, 3))),
    }
    return {"id": key} | {
        name: value for name, value in document.items() if rng.random() < 0.8
    }


def random_filter(rng: Random) -> tuple:
    field = rng.choice(list(VALUES))
    filter_type = rng.choice(
        ["term", "term", "range", "range", "exists", "match", "faulty"]
    )
    bounds = [None, *(VALUES[field] if field in ("size", "year", "links") else [0])]
    low, high = (
        bound if bound is None else float(bound) for bound in rng.choices(bounds, k=2)
    )
    values = rng.choices(VALUES[field], k=rng.randrange(3))
    return field, filter_type, values, low, high, *rng.choices([None, False, True], k=2)


def filter_matches(
    document: dict, field, filter_type, filter_values, low, high, low_open, high_open
) -> bool:
    if field not in document or filter_type == "exists":
        return field in document
    value = document[field].year if field == "year" else document[field]
    if field == "text":
        value = [word for word in value.lower().split() if word != "the"]
    values = value if isinstance(value, list) else [value]
    if filter_type == "range" and field in ("size", "year", "links"):
        return any(
            not math.isnan(v)
            and (low is None or (v > low if low_open else v >= low))
            and (high is None or (v < high if high_open else v <= high))
            for v in values
        )
    compares_values = filter_type == "term" or (filter_type, field) == ("match", "text")
    return compares_values and any(v in filter_values for v in values)


@pytest.mark.parametrize("plan", ["broadcast", "as_if_large"])
def test_hits_match_reference_implementation(spark, request, plan):
    if plan == "as_if_large":
        request.getfixturevalue(plan)
    rng = Random(7)
    documents = [random_document(key, rng) for key in range(120)]
    clause_sizes = (0, 1, 2), (0, 3), (0, 1)
    searches = [
        [
            [random_filter(rng) for _ in range(rng.choice(sizes))]
            for sizes in clause_sizes
        ]
        for _ in range(1500)
    ]
    expected = [(-1, 0, None), (-2, 120, 0), (-2, 120, 0)]
    for name, (must, should, must_not) in enumerate(searches):
        matched_keys = [
            document["id"]
            for document in documents
            if all(filter_matches(document, *f) for f in must)
            and (not should or any(filter_matches(document, *f) for f in should))
            and not any(filter_matches(document, *f) for f in must_not)
        ]
        expected.append((name, len(matched_keys), min(matched_keys, default=None)))
    assert sum(0 < hits < 120 for _, hits, _ in expected) > 300

    rows = [
        (n, "things", *([make_filter(*f) for f in clause] for clause in s))
        for n, s in enumerate(searches)
    ]
    rows += [(-1, "others", [], [], []), *[(-2, "things", None, None, None)] * 2]
    collections = StubCollections.of(spark, {THINGS_SPEC: documents})
    result_df = with_hit_counts(
        create_small_dataframe(spark, rows, SCHEMA), collections, [THINGS_SPEC]
    )
    assert_rows(result_df.select("name", "hits", "first_key"), expected)


def test_ten_thousand_searches_use_one_scan_and_bounded_join_output(
    spark, tmp_path, written_plans
):
    """All searches share a match-all filter; for half, the only selective one is a narrow range."""
    spec = THINGS_SPEC.only(["kind", "size", "links"])
    warehouse = Warehouse(spark, tmp_path)
    column_exprs = (
        "id",
        "'a' AS kind",
        "double(id) AS size",
        "array(id % 5000) AS links",
    )
    documents_df = spark.range(20_000).selectExpr(*column_exprs)
    warehouse.publish(spec, documents_df)
    selective_filters = [make_filter("links", "term", [n]) for n in range(5_000)]
    selective_filters += [
        make_filter("size", "range", low=4.0 * n, high=4.0 * n + 3)
        for n in range(5_000)
    ]
    rows = [
        (n, "things", [make_filter("kind", "term", ["a"]), f], [], [])
        for n, f in enumerate(selective_filters)
    ]
    searches_df = materialize(create_small_dataframe(spark, rows, SCHEMA))

    hit_counts_df = (
        search_hits(searches_df, "name", warehouse, spec).groupBy("name").count()
    )
    plans = "".join([*written_plans, physical_plan(hit_counts_df)])
    assert (
        sum("FileScan" in node and "links#" in node for node in plans.splitlines()) == 1
    )
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
    assert_rows(hit_counts_df, [(name, 4) for name in range(10_000)])
    assert (
        max(plan_metrics(hit_counts_df, "BroadcastHashJoin", "numOutputRows"))
        < 3 * 40_000
    )


def test_long_text_is_excluded_from_join_payload(spark):
    words = [f"w{n}" for n in range(5_000)]
    documents = [
        {"id": n, "kind": kind, "text": " ".join(words)} for n, kind in enumerate("abc")
    ]
    must_not = [make_filter("kind", "term", ["b"])]
    searches = [
        (
            n,
            "things",
            [],
            [make_filter("text", "term", [word]), make_filter("kind", "term", ["a"])],
            must_not,
        )
        for n, word in enumerate(words)
    ]
    collections = StubCollections.of(spark, {THINGS_SPEC: documents})
    searches_df = materialize(create_small_dataframe(spark, searches, SCHEMA))
    hits_df = search_hits(searches_df, "name", collections, THINGS_SPEC)
    assert_rows(hits_df.groupBy("id").count(), [(0, 5_000), (2, 5_000)])

    plan = hits_df._jdf.queryExecution().analyzed().toString()
    payload_expr = plan.partition(" AS carried#")[0].rpartition(" AS facts#")[2]
    assert "kind#" in payload_expr and "text#" not in payload_expr
