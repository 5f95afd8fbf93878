"""Tests for document deletes and diff-based table and warehouse sync. All rows are synthetic."""

import math
from datetime import datetime

import pytest

from linked_facets.catalog import COLLECTIONS, PAPERS
from linked_facets.operators.differences import diff_documents, sync_table
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.plans.entities import DerivedCollections
from linked_facets.plans.maintenance import sync_release
from linked_facets.plans.publishing import build_papers
from linked_facets.sources import store
from linked_facets.sources.release import Release
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, write_release

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path, monkeypatch) -> StoredTable:
    """Create a table with keys 0-299 in six key ranges and the version column `value` set to 5."""
    monkeypatch.setattr(store, "ROWS_PER_RANGE", 50)
    stored_table = StoredTable(spark, tmp_path, ["id"], "value")
    stored_table.replace(make_df(spark, dict.fromkeys(range(300), 5)))
    assert len(stored_table.ranges()) == 6
    return stored_table


def make_df(spark, values: dict):
    return create_small_dataframe(spark, values.items(), SCHEMA).coalesce(1)


def test_diff_detects_near_identical_values_and_ignores_equal_rows(spark):
    schema = (
        "id bigint, a string, b string, x double, tags array<string>, at timestamp_ntz"
    )
    base_row = "a", None, math.nan, ["p", "q"], datetime(2020, 1, 1)
    edits = [(0, "a "), (1, ""), (1, "null"), (2, None), (3, ['p","q']), (3, None)]
    edits.append((4, datetime(2020, 1, 1, microsecond=1)))
    changed_rows = [
        (*base_row[:index], value, *base_row[index + 1 :]) for index, value in edits
    ]
    changed_rows.append((None, "a", *base_row[2:]))

    old_df = create_small_dataframe(
        spark, [(key, *base_row) for key in range(-2, len(changed_rows))], schema
    )
    new_rows = [
        (-3, *[None] * 5),
        (-1, *base_row),
        *((key, *row) for key, row in enumerate(changed_rows)),
    ]
    expected = [
        (-3, "added"),
        (-2, "removed"),
        *((key, "changed") for key in range(len(changed_rows))),
    ]
    assert_rows(
        diff_documents(old_df, create_small_dataframe(spark, new_rows, schema), "id"),
        expected,
    )


def test_sync_rewrites_only_changed_ranges(spark, table, as_if_large):
    ranges_before = table.ranges()
    expected = dict.fromkeys({*range(300)} - {120}, 5) | {121: 4, 400: None}
    diff_df = sync_table(table, make_df(spark, expected))
    assert_rows(diff_df, [(120, "removed"), (121, "changed"), (400, "added")])
    assert_rows(table.read(), expected.items())
    assert len(set(ranges_before) & set(table.ranges())) == 4

    version_before = table.mark()
    assert_rows(sync_table(table, make_df(spark, expected)), [])
    assert table.mark() == version_before


def test_sync_shuffles_truncated_hashes_and_prefilters_documents(
    spark, table, as_if_large, written_plans
):
    expected = dict.fromkeys(range(300), 5) | {7: 6}
    assert_rows(sync_table(table, make_df(spark, expected)), [(7, "changed")])
    (diff_plan,) = (plan for plan in written_plans if "FullOuter" in plan)
    (semi_join_plan,) = (plan for plan in written_plans if "LeftSemi" in plan)
    assert "256), 1, 32)" in diff_plan and "Subquery" in semi_join_plan
    assert_rows(table.read(), expected.items())


def test_ranges_can_be_emptied_and_repopulated(spark, table):
    for keys in [
        range(110, 300),
        range(-90, 300),
        range(-80, 20),
        range(0),
        range(7, 9),
    ]:
        expected = dict.fromkeys(keys, 5)
        sync_table(table, make_df(spark, expected))
        assert_rows(table.read(), expected.items())
        assert table.count() == len(expected) and all(
            key_range.rows for key_range in table.ranges()
        )
        matched_df = table.read_keys(make_df(spark, dict.fromkeys([-85, 8, 115])))
        assert_rows(matched_df, [(key, 5) for key in (-85, 8, 115) if key in expected])


def test_delete_handles_null_duplicate_unknown_and_reinserted_keys(spark, table):
    deleted_keys_df = create_small_dataframe(
        spark, [(None,), (298,), (298,), (299,), (999,)], "id bigint"
    )
    table.overwrite(make_df(spark, {299: 1}), deleted_keys_df)
    assert_rows(table.read(), (dict.fromkeys(range(298), 5) | {299: 1}).items())


def test_synced_warehouse_matches_full_import(spark, tmp_path):
    def make_release(name: str, years: dict[int, int], **extra_tables) -> str:
        docs = [{"doc_id": key, "year": year} for key, year in years.items()]
        return write_release(tmp_path / name, docs=docs, **extra_tables)

    warehouse = Warehouse(spark, tmp_path / "out")
    build_papers(
        spark,
        make_release("old", {1: 2001, 2: 2002, 3: 2003, 4: 2004}),
        warehouse.location,
    )
    new_release = make_release(
        "new", {1: 2001, 2: 1999, 4: 99, 5: 2005}, target_dictionary=[{"tid": 7}]
    )
    paper_changes = {2: "changed", 3: "removed", 4: "removed", 5: "added"}
    assert_rows(
        sync_release(spark, new_release, warehouse.location),
        [
            ("target", 7, "added"),
            *(("papers", *change) for change in paper_changes.items()),
        ],
    )
    assert warehouse.refused(PAPERS.name).count() == 1
    imported = DerivedCollections(Release(spark, new_release))
    for spec in COLLECTIONS:
        assert_rows(warehouse.documents(spec), imported.documents(spec))
