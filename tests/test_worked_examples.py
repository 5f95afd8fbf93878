"""Tests that run jobs on a small synthetic release and compare with hand-computed results."""

import math
from datetime import date

import pytest

from linked_facets.catalog import ACTIVITIES, ASSAYS, MOLECULES, PAPERS, TARGETS
from linked_facets.cli import discover_jobs
from linked_facets.operators.filters import Range, Term
from linked_facets.operators.selection import AnyOf, Not, select
from linked_facets.plans.dashboards import (
    ResultTableConfig,
    build_dashboard,
    build_path_condition,
)
from linked_facets.plans.published import open_collections
from tests.support import assert_rows, make_staged_line, write_release

JOBS = discover_jobs()
HUMAN = "Hominella ficta"
PROTEIN = "SINGLE PROTEIN"


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


@pytest.fixture(scope="module")
def release(tmp_path_factory) -> str:
    exact_ki_fields = {
        "standard_type": "Ki",
        "standard_units": "nM",
        "standard_relation": "=",
    }
    first_activity_fields = {
        "molregno": 1,
        "assay_id": 1,
        "doc_id": 1,
        "standard_value": 10,
        **exact_ki_fields,
    }
    return write_release(
        tmp_path_factory.mktemp("tiny"),
        [
            make_staged_line(1, "activities", activity_id=1, **first_activity_fields),
            make_staged_line(2, "activities", activity_id=2, **first_activity_fields),
            make_staged_line(3, "activities", activity_id=9),
        ],
        activities=table(
            "activity_id molregno assay_id doc_id standard_value activity_comment",
            (1, 1, 1, 1, 10.0),
            (2, 1, 2, 1, 100.0, "Not active"),
            (3, 2, 1, 2, 10.0),
            (4, 2, 1, None, 10.0),
            (5, 2, 3, 10, 1e6),
            **exact_ki_fields,
        ),
        assays=table(
            "assay_id assay_type tid doc_id confidence_score",
            *[(1, "B", 1, 1, 9), (2, "B", 2, 10, 5), (3, "b", 1, 10, 9)],
            relationship_type="D",
        ),
        code_lists=table(
            "code_id code_set code description",
            (1, "assay_type", "B", "Binding"),
            (2, "relationship_type", "D", "Direct"),
            (3, "source", "LIT", "Literature"),
        ),
        molecule_dictionary=table(
            "molregno pref_name therapeutic_flag usan_year",
            *[(1, "One", 1, 1999), (2, "Two", 0), (3, "Three", 1), (4, "Typo", 1, 99)],
            molecule_type="Small molecule",
        ),
        compound_records=table(
            "molregno compound_name doc_id src_id",
            *[
                (1, "b", 10, 3),
                (1, "b", 10, 3),
                (1, "a", 2),
                (2, None, 1),
                (3, None, 10),
            ],
        ),
        drug_indication=table(
            "molregno max_phase_for_ind efo_term",
            *[
                (1, 2, "ague"),
                (1, 4, "velmoric fever"),
                (1, 4, "gout"),
                (1, None, "ache"),
            ],
        ),
        docs=table(
            "doc_id year doc_type journal title abstract",
            (1, 2015, "PUBLICATION", "J", "First", "kinase kinase rare study"),
            (2, 2015, "PATENT", "J", "Second", "selective kinase rare study"),
            (3, 20015, "BOOK", "J", "Third", "rare study"),
            (10, 2001, "PUBLICATION", "K", "Tenth", "study"),
        ),
        target_dictionary=table(
            "tid pref_name organism target_type public_id",
            *[
                (1, "A", HUMAN, PROTEIN, "T 1/β*"),
                (2, "B", HUMAN, "CELL"),
                (3, "C", None, PROTEIN),
            ],
        ),
        target_components=table(
            "tid component_id accession", (1, 1, "Q+&"), (1, 2, "R")
        ),
    )


def score(n_matched: int, length: int, *tf_and_df: tuple[int, int]) -> float:
    weights = (
        math.sqrt(tf) * (1 + math.log(4 / (doc_freq + 1))) ** 2
        for tf, doc_freq in tf_and_df
    )
    return n_matched / 3 * sum(weights) / math.sqrt(length)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "build_assays",
            "assay_id assay_desc relationship_desc",
            [(1, "Binding", "Direct"), (2, "Binding", "Direct")],
        ),
        (
            "collection_counts",
            "*",
            [
                ("activities", 5),
                ("assays", 2),
                ("molecules", 3),
                ("papers", 3),
                ("target", 3),
            ],
        ),
        (
            "concat_compound_records",
            "molregno n_records compound_name compound_doc_id src_short_name",
            [
                (1, 3, "a|b|b", "2|10|10", "LIT|LIT"),
                (2, 1, None, "1", None),
                (3, 1, None, "10", None),
            ],
        ),
        ("lead_indication", "molregno max_phase_for_ind efo_term", [(1, 4, "gout")]),
        (
            "year_histograms",
            "*",
            [
                ("molecules", date(1999, 1, 1), 1),
                ("papers", date(2001, 1, 1), 1),
                ("papers", date(2015, 1, 1), 2),
            ],
        ),
        (
            "target_links",
            "registry_url protein_url",
            [
                (
                    "https://registry.example/target/T+1%2F%CE%B2*",
                    "https://proteins.example/entry/Q%2B%26",
                ),
                *[(None, None)] * 2,
            ],
        ),
        ("targets_of_indication", "tid n_assays", [(1, 1), (2, 1)]),
        ("molecules_without_recent_papers", "*", [(3, "Three", 1)]),
        (
            "ranked_search_papers",
            "*",
            [
                (2, 1, "Second", score(2, 4, (1, 1), (1, 2))),
                (1, 2, "First", score(1, 4, (2, 2))),
            ],
        ),
        (
            "distinctive_terms_by_journal",
            "*",
            [("J", "rare", 1, 3, 3, (1 - 3 / 4) / (3 / 4))],
        ),
        ("activity_outliers", "activity_id side fence", [(5, "high", 10**3.5)]),
        ("molecule_selectivity", "*", [(1, 2, 1, 10.0, 2, 100.0, 10.0)]),
        (
            "target_evidence_summary",
            "*",
            [
                (1, 2, 4, 0, 2, 3, 2001, 2015),
                (2, 1, 1, 1, 1, 1, 2015, 2015),
                (3, 0, 0, 0, 0, 0, None, None),
            ],
        ),
        (
            "staged_activity_changes",
            "*",
            [
                (1, 1, "unchanged", []),
                (2, 2, "changed", ["activity_comment", "assay_id", "standard_value"]),
                (9, 3, "added", []),
            ],
        ),
        (
            "multi_hop_dashboard",
            "panel key1 n median",
            [
                ("total", "", 2, None),
                ("box", "Ki", 2, 10.0),
                ("table", "1", 1, None),
                ("table", "4", 2, None),
            ],
        ),
        (
            "targets_dashboard",
            "panel key1 key2 n",
            [
                ("total", "", "", 1),
                ("organism", HUMAN, "", 1),
                ("heatmap", HUMAN, PROTEIN, 1),
                ("table", "1", "", 1),
            ],
        ),
        (
            "narrow_linked_collections",
            "*",
            [
                *[
                    (collection, key, 2)
                    for collection in ("papers", "molecules")
                    for key in (1, 2)
                ],
                *[("activities", key, 3) for key in (1, 3, 4)],
                *[("assays", 1, 1), ("target", 1, 1)],
            ],
        ),
        ("narrow_cyclic_relations", "*", []),
        (
            "narrow_by_assay_papers",
            "*",
            [
                *[("activities", 3, 1), ("activities", 4, 1), ("molecules", 2, 2)],
                *[("assays", 1, 2), ("papers", 1, 2), ("target", 1, 2)],
            ],
        ),
        (
            "activities_of_approved_medicines",
            "activity_id inactive",
            [(1, None), (2, True)],
        ),
        (
            "exact_related_counts",
            "*",
            [
                *[("all", "", 5, 2, 3), ("organism", HUMAN, 5, 2, 3)],
                *[("target_type", PROTEIN, 4, 2, 3), ("target_type", "CELL", 1, 1, 1)],
            ],
        ),
        (
            "activity_wide_table",
            "activity_id molecule_name assay_type target_name journal year",
            [
                (1, "One", "B", "A", "J", 2015),
                (2, "One", "B", "B", "J", 2015),
                (3, "Two", "B", "A", "J", 2015),
                (4, "Two", "B", "A", None, None),
                (5, "Two", "b", "A", "K", 2001),
            ],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_job_returns_expected_rows(spark, release, job, columns, expected):
    assert_rows(JOBS[job](spark, release).select(*columns.split()), expected)


def test_result_tables(spark, release):
    cells_df = JOBS["dashboard_result_tables"](spark, release)
    assert_rows(
        cells_df.where("field IN ('year', 'title', 'standard_value')").drop(
            "collection"
        ),
        [
            *[(1, "year", 1, 3, 2015.0, None), (1, "title", 1, 3, None, ["First"])],
            *[(2, "year", 2, 3, 2015.0, None), (2, "title", 2, 3, None, ["Second"])],
            *[(10, "year", 3, 3, 2001.0, None), (10, "title", 3, 3, None, ["Tenth"])],
            *[
                (5, "standard_value", 1, 5, 1e6, None),
                (2, "standard_value", 2, 5, 100.0, None),
            ],
            *[
                (key, "standard_value", rank, 5, 10.0, None)
                for rank, key in enumerate((1, 3, 4), 3)
            ],
        ],
    )


def test_field_profiles(spark, release):
    profile_df = JOBS["profile_fields"](spark, release)
    assert_rows(
        profile_df.where("field IN ('compound_doc_id', 'year', 'journal')"),
        [
            ("molecules", "compound_doc_id", 3, 4, 3, 1.0, 10.0),
            ("papers", "year", 3, 3, 2, 2001.0, 2015.0),
            ("papers", "journal", 3, 3, 2, None, None),
        ],
    )


def test_dashboard_supports_multi_hop_filter_and_custom_result_table(spark, release):
    collections = open_collections(spark, release)
    filters = {TARGETS: [Term("target_type", [PROTEIN])]}
    second_page = ResultTableConfig(
        ["doc_id"], ["standard_type", "-doc_id"], page=2, size=2
    )
    panels = build_dashboard(collections, ACTIVITIES, filters, second_page)
    assert_rows(panels["total"].rows, [(3,)])
    assert_rows(panels["table"].rows, [(4, 3, None)])
    with pytest.raises(ValueError, match="several paths"):
        build_dashboard(collections, MOLECULES, filters)


@pytest.mark.parametrize(
    ("condition", "keys"),
    [
        (
            build_path_condition(
                [MOLECULES, ACTIVITIES, ASSAYS, TARGETS], Term("target_type", ["CELL"])
            ),
            [1],
        ),
        (
            build_path_condition(
                [MOLECULES, PAPERS, ASSAYS, TARGETS], Term("target_type", ["CELL"])
            ),
            [1, 3],
        ),
        (
            AnyOf(
                [
                    Not(build_path_condition([MOLECULES, ACTIVITIES])),
                    build_path_condition([MOLECULES, PAPERS], Term("doc_id", [1])),
                ]
            ),
            [2, 3],
        ),
        (Not(AnyOf([Range("usan_year"), Term("pref_name", ["Two"])])), [3]),
        (AnyOf([]), []),
    ],
)
def test_select_supports_join_paths_disjunction_and_negation(
    spark, release, as_if_large, condition, keys
):
    assert_rows(
        select(open_collections(spark, release), MOLECULES, [condition]), zip(keys)
    )
