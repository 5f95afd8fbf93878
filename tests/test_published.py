"""Tests for querying collections published by imports and later upserts, on synthetic releases."""

import inspect
import json
import math
from typing import get_args

import pytest

from linked_facets.catalog import COLLECTIONS, PAPERS
from linked_facets.cli import discover_jobs
from linked_facets.operators.filters import bool_filter
from linked_facets.operators.undeclared import has_undeclared_value
from linked_facets.plans import charts, listings, navigation, publishing, text_search
from linked_facets.plans.entities import DerivedCollections
from linked_facets.plans.exploration import explore_published_collections
from linked_facets.plans.staged import discover_undeclared_fields, load_dynamic_fields
from linked_facets.sources import bulk
from linked_facets.sources.release import Release
from linked_facets.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    physical_plan,
    run_sql,
    settings,
    make_staged_line,
    write_release,
)

EXPLORATION_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if inspect.getmodule(job) in (charts, listings, navigation, text_search)
    and Warehouse in get_args(inspect.signature(job).parameters["source"].annotation)
    and name not in ("approx_activity_box_plot", "approx_word_cloud")
}
PAPER_ROWS = [
    {"doc_id": 1, "year": 2010, "title": "Old", "abstract": "selective protease"},
    {"doc_id": 2, "year": 2010, "title": "Kept", "abstract": "protease"},
]
LATER_LINES = [
    make_staged_line(1, "papers", doc_id=1, year=2010, title="Withdrawn"),
    make_staged_line(
        2,
        "papers",
        doc_id=3,
        year=2020,
        title="New",
        journal="J",
        abstract="A selective protease",
    ),
    make_staged_line(3, "assays", assay_id=5, doc_id=3, tid=7, assay_type="unknown"),
]


def line(line_no: int, text: str) -> dict:
    return {"line_no": line_no, "collection": "target", "line": text}


@pytest.fixture(scope="module")
def clean_release(spark, small_release, tmp_path_factory) -> tuple[str, Warehouse]:
    """Return a release that imports without rejected rows and the warehouse built from it."""
    valid_row_filters = {
        "assays": "assay_type IN ('B', 'F') AND relationship_type IN ('D', 'H')",
        "docs": "year IS NULL OR year BETWEEN 1000 AND 9999",
        "molecule_dictionary": "usan_year IS NULL OR usan_year BETWEEN 1000 AND 9999",
    }
    tables = {
        name: run_sql(
            small_release, f"FROM {name} WHERE {valid_row_filters.get(name, 'true')}"
        ).to_pylist()
        for name in Release(spark, small_release).delivered_tables()
    }
    release_dir = write_release(tmp_path_factory.mktemp("clean"), **tables)
    warehouse = Warehouse(spark)
    for spec in COLLECTIONS:
        warehouse.publish(
            spec, DerivedCollections(Release(spark, release_dir)).documents(spec)
        )
    return release_dir, warehouse


@pytest.mark.parametrize("name", EXPLORATION_JOBS)
def test_job_results_match_between_warehouse_and_release(spark, clean_release, name):
    release_df, warehouse_df = (
        EXPLORATION_JOBS[name](spark, source) for source in clean_release
    )
    assert_rows(warehouse_df, release_df)


def test_search_finds_documents_present_only_in_staged_lines(spark, tmp_path):
    source = write_release(
        tmp_path / "release",
        LATER_LINES,
        docs=PAPER_ROWS,
        activities=[{"activity_id": 8, "doc_id": 1}, {"activity_id": 9, "doc_id": 3}],
        target_dictionary=[{"tid": 7}],
    )
    assert_rows(
        explore_published_collections(spark, source, tmp_path / "out"),
        [
            ("papers", "hit", "3", 1, 1),
            ("papers", "facet", "J", 1, 1),
            ("assays", "hit", "5", 1, 1),
            ("activities", "hit", "9", 1, 0),
            ("target", "hit", "7", 1, 0),
        ],
    )
    ranked_df = text_search.ranked_search_papers(
        spark, Warehouse(spark, tmp_path / "out"), "selective"
    )
    assert_rows(ranked_df.select("doc_id", "title"), [(3, "New")])


def test_updated_index_returns_staged_titles_and_scores(spark, tmp_path, as_if_large):
    source = write_release(tmp_path / "release", LATER_LINES, docs=PAPER_ROWS)
    for _ in range(2):
        text_search.update_term_postings(spark, source, tmp_path)
    hits_df = text_search.indexed_search_papers(
        spark, source, tmp_path, "selective protease"
    )
    both_terms_score = ((1 + math.log(3 / 2)) ** 2 + 1) / math.sqrt(2)
    assert_rows(hits_df, [(3, 1, "New", both_terms_score), (2, 2, "Kept", 0.5)])

    postings_df = text_search.abstract_index(Warehouse(spark, tmp_path)).postings()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_lines = physical_plan(postings_df.where("term = 'protease'")).splitlines()
    scans = [
        node for node in plan_lines if "FileScan" in node and "term:string" in node
    ]
    assert len(scans) == 1 and all("EqualTo(term,protease)" in scan for scan in scans)

    with pytest.raises(ValueError, match="built from other papers"):
        text_search.indexed_search_papers(
            spark, write_release(tmp_path / "other"), tmp_path
        )


def test_index_files_are_range_partitioned_by_term(
    spark, small_release, tmp_path, as_if_large
):
    text_search.build_term_postings(spark, small_release, tmp_path)
    postings_df = text_search.abstract_index(Warehouse(spark, tmp_path)).postings()
    by_file = postings_df.selectExpr(
        "input_file_name() AS file", "term", "term AS same"
    ).groupBy("file")
    ranges = sorted(
        by_file.agg({"term": "min", "same": "max"})
        .select("min(term)", "max(same)")
        .collect()
    )
    assert (
        len(ranges) == 3
        and ranges[0][1] <= ranges[1][0]
        and ranges[1][1] <= ranges[2][0]
    )


def test_duplicate_json_keys_count_once_using_last_value(spark, tmp_path):
    lines = [
        line(1, '{"tid":1,"x":1,"x":null}'),
        line(2, '{"tid":2,"y":{"a":1,"a":2},"z":5}'),
    ]
    assert_rows(
        discover_undeclared_fields(spark, write_release(tmp_path, lines)).drop(
            "collection"
        ),
        [
            ("x", "unknown", False, 1, 0),
            ("y", "object", False, 1, 1),
            ("z", "long", False, 1, 1),
        ],
    )


def test_undeclared_values_come_from_latest_valid_line(spark, tmp_path):
    lines = [
        line(1, '{"tid":1,"lost":1}'),
        line(
            2,
            '{"tid":"1","xref":{"no":[4,"5",null]},"xref.no":[[4.0,""],true,false,1],"none":{}}',
        ),
        line(3, '{"tid":1,"refused":1,"organism":{}}'),
        line(4, r'{"tid":2,"TID":"\ud800","a":[{"b":1,"b":{"c":"é"}}]}'),
        line(5, '{"tid":3}'),
    ]
    assert_rows(
        load_dynamic_fields(
            spark, write_release(tmp_path / "in", lines), tmp_path
        ).drop("collection"),
        [
            (1, "xref.no", ["", "5"], [1.0, 4.0], [False, True]),
            (2, "TID", ["?"], [], []),
            (2, "a.b.c", ["é"], [], []),
        ],
    )
    targets_df = Warehouse(spark, tmp_path).table("collections/target").read()
    for value, expected in [("5", [(1,)]), (4, [(1,)]), (5, [])]:
        matched_df = bool_filter(targets_df, [has_undeclared_value("xref.no", value)])
        assert_rows(matched_df.select("tid"), expected)


def test_staged_documents_map_to_one_bulk_action_each_in_full_chunks(
    spark, odd_release, tmp_path
):
    actions = publishing.release_to_bulk_actions(
        spark, odd_release, tmp_path, 7
    ).collect()
    lines = publishing.write_staging_files(spark, odd_release, tmp_path).collect()
    assert len(actions) == len(lines)
    assert {
        (a["_index"], a["_id"]): (json.loads(a["_source"]), a.n_null) for a in actions
    } == {
        (row.collection, str(row.doc_key)): (json.loads(row.line), row.n_null)
        for row in lines
    }
    for spec in COLLECTIONS:
        chunk_numbers = sorted(
            action.chunk_no for action in actions if action["_index"] == spec.name
        )
        assert chunk_numbers == [
            position // 7 for position in range(len(chunk_numbers))
        ]


def test_published_documents_convert_to_bulk_actions(spark, tmp_path):
    papers_df = publishing.build_papers(
        spark, write_release(tmp_path, docs=PAPER_ROWS[:1])
    )
    (action,) = bulk.build_document_actions({PAPERS: papers_df}).collect()
    assert action[:3] == ("papers", "document", "1")
    assert json.loads(action["_source"]) == dict.fromkeys(PAPERS.names) | PAPER_ROWS[0]
