"""Tests for Z-order clustering, snapshot restores and undeclared fields across incremental loads."""

import json
import math
import shutil
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linked_facets.catalog import ACTIVITIES, ASSAYS, COLLECTIONS, PAPERS, TARGETS
from linked_facets.operators.filters import Exists, Range, Term
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.saved_searches import SEARCH_SCHEMA
from linked_facets.operators.selection import select
from linked_facets.operators.undeclared import (
    booleans_field,
    has_undeclared_value,
    keywords_field,
    numbers_field,
)
from linked_facets.operators.z_order import cluster_table, with_block_ids
from linked_facets.plans import exploration, maintenance, publishing
from linked_facets.plans.dashboards import ResultTableConfig, build_dashboard
from linked_facets.plans.entities import DerivedCollections
from linked_facets.plans.staged import merge_staged_documents
from linked_facets.sources import store
from linked_facets.sources.release import Release
from linked_facets.sources.snapshot import IncompleteSnapshot, Snapshot, write_snapshot
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, plan_metrics, make_staged_line, write_release

LOOKUP_FIELDS = ("standard_type", "molregno", "standard_value")


def read_overhead_fraction(rows: list, field: str) -> float:
    """Return the mean fraction of all rows that a point lookup on `field` scans but doesn't match."""
    blocks = defaultdict(list)
    for row in rows:
        blocks[row.block].append(row[field])
    non_null_blocks = [
        ([v for v in values if v is not None], len(values))
        for values in blocks.values()
    ]
    block_stats = [
        (min(values), max(values), size) for values, size in non_null_blocks if values
    ]
    counts = Counter(row[field] for row in rows if row[field] is not None)
    rows_scanned = {
        value: sum(n for low, high, n in block_stats if low <= value <= high)
        for value in counts
    }
    return (
        sum(n * (rows_scanned[value] - n) for value, n in counts.items())
        / counts.total()
        / len(rows)
    )


def count_scanned_rows(df) -> int:
    df.collect()
    return sum(plan_metrics(df, "Scan", "numOutputRows"))


def test_filter_on_any_clustering_column_skips_most_row_groups(
    spark, medium_release, tmp_path
):
    rows = maintenance.optimize_collection_layout(
        spark, medium_release, tmp_path
    ).collect()
    assert all(read_overhead_fraction(rows, field) < 0.42 for field in LOOKUP_FIELDS)
    documents = Warehouse(spark, tmp_path).documents(ACTIVITIES)
    expected = DerivedCollections(Release(spark, medium_release)).documents(ACTIVITIES)
    assert len(rows) == expected.count() and expected.exceptAll(documents).isEmpty()

    row_group_sizes = {}
    for file in documents.inputFiles():
        footer = pq.read_metadata(unquote(urlparse(file).path))
        for n in range(footer.num_row_groups):
            row_group_sizes[f"{'/'.join(file.split('/')[-2:])}#{n}"] = footer.row_group(
                n
            ).num_rows
    assert (
        Counter(row.block for row in rows) == row_group_sizes
        and len(rows) / len(row_group_sizes) >= 250
    )
    for field in LOOKUP_FIELDS:
        values = sorted({row[field] for row in rows} - {None})
        lookup = documents.where(F.col(field) == values[len(values) // 3])
        assert count_scanned_rows(lookup) < len(rows) / 2


def test_upsert_and_replace_preserve_clustering(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_RANGE", 15_000)
    grid = spark.range(45_000).selectExpr(
        "id", "pmod(hash(id), 100) x", "pmod(hash(-id), 100) y"
    )
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(grid)
    cluster_table(table, ["x", "y"])
    for write in table.upsert, table.replace:
        write(grid.withColumn("x", 99 - F.col("x")))
        assert len(table.ranges()) == 3
        assert all(
            count_scanned_rows(table.read().where(f"{column} = 40")) < 12_000
            for column in "xy"
        )
    assert table.replace(grid.drop("y")) == table.read().count() == 45_000


@pytest.mark.parametrize("n_copies", [0, 100], ids=["empty", "odd values"])
def test_clustering_preserves_values(spark, tmp_path, n_copies):
    edge_cases = [
        ("it's \\ ${x}", math.nan),
        ("😀" * 99, -math.inf),
        ("", -0.0),
        (None, None),
    ]
    edge_cases.append(("\n", 1e300))
    data = [(key, *values, None) for key, values in enumerate(edge_cases * n_copies)]
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(
        create_small_dataframe(
            spark, data, "id bigint, name string, size double, day date"
        )
    )
    cluster_table(table, ["name", "size", "day"])
    assert_rows(with_block_ids(table).where("block IS NOT NULL").drop("block"), data)


def test_restored_snapshot_matches_direct_import(spark, odd_release, tmp_path):
    publishing.export_snapshot(spark, odd_release, tmp_path)
    outcomes = maintenance.restore_collections(
        spark, tmp_path / "snapshot", tmp_path / "new"
    )
    lines = publishing.write_staging_files(spark, odd_release, tmp_path).collect()

    def get_expected_outcome(document: dict) -> tuple:
        year = document.get("year", document.get("usan_year"))
        values = [value for value in document.values() if value is not None]
        outcome = "published" if year is None or 1000 <= year <= 9999 else "refused"
        return (
            outcome,
            document,
            sum(len(v) if isinstance(v, list) else 1 for v in values),
        )

    actual = [
        (*row[:3], json.loads(row.document), row.n_values) for row in outcomes.collect()
    ]
    assert sorted(actual) == sorted(
        (*row[:2], *get_expected_outcome(json.loads(row.line))) for row in lines
    )
    derived = DerivedCollections(Release(spark, odd_release))
    for spec in COLLECTIONS:
        restored = Warehouse(spark, tmp_path / "new").documents(spec)
        assert restored.dtypes == derived.documents(spec).dtypes


def test_incomplete_snapshot_is_rejected_without_modifying_warehouse(spark, tmp_path):
    papers = PAPERS.only([])
    targets = TARGETS.only([])
    tables = {
        papers: spark.range(0, 6, 1, 2).toDF("doc_id"),
        targets: spark.range(3).toDF("tid"),
    }
    write_snapshot(spark, tables, tmp_path / "snapshot")
    for _ in range(2):
        restored = maintenance.restore_collections(
            spark, tmp_path / "snapshot", tmp_path / "new"
        )
    assert restored.count() == 9
    files_before = set((tmp_path / "new").rglob("*"))
    snapshot_dir = Snapshot(spark, tmp_path / "snapshot").folder

    expected_errors = {
        "part-00001*": "3 of 6 documents",
        "target": "is missing",
        "snapshot.json": "has no",
    }
    for index, (excluded_pattern, message) in enumerate(expected_errors.items()):
        ignore = shutil.ignore_patterns(excluded_pattern)
        incomplete_dir = shutil.copytree(
            snapshot_dir, tmp_path / str(index), ignore=ignore
        )
        with pytest.raises(IncompleteSnapshot, match=message):
            maintenance.restore_collections(spark, incomplete_dir, tmp_path / "new")
    assert set((tmp_path / "new").rglob("*")) == files_before


def test_undeclared_fields_are_preserved_by_merges_and_queryable(spark, tmp_path):
    first_batch = [
        make_staged_line(
            5,
            "assays",
            assay_id=1,
            tid=7,
            tags=["panel", 3],
            Tags="x",
            xref={"a_x b": True},
        ),
        make_staged_line(
            6,
            "target",
            tid=7,
            organism="A",
            family=["kinase", "enzyme"],
            depth=[1, 12.5],
        ),
        make_staged_line(7, "target", tid=8, organism="B", family="enzyme", depth="12"),
        make_staged_line(8, "papers", doc_id=1, year="n/a"),
    ]
    second_batch = [
        make_staged_line(1, "target", tid=7),
        make_staged_line(2, "assays", assay_id=2, tid=8),
        first_batch[0],
    ]
    second_batch.append(make_staged_line(3, "papers", year=2000))
    warehouse = Warehouse(spark, tmp_path / "out")
    merge_staged_documents(
        spark, write_release(tmp_path / "1", first_batch), warehouse.location
    )
    second_release = write_release(tmp_path / "2", second_batch)
    counts = merge_staged_documents(spark, second_release, warehouse.location)
    assert_rows(counts.where("n_documents > 0"), [("assays", 2)])
    assert_rows(
        warehouse.refused("staged_lines").read().select("line_no"), [(3,), (8,)]
    )

    fields = [
        keywords_field("tags"),
        keywords_field("Tags"),
        numbers_field("tags"),
        booleans_field("xref.a_x b"),
    ]
    assert_rows(
        warehouse.documents(ASSAYS, fields),
        [(1, ["panel"], ["x"], [3.0], [True]), (2, None, None, None, None)],
    )
    assert_rows(select(warehouse, ASSAYS, [has_undeclared_value("tags", 3)]), [(1,)])
    assert_rows(select(warehouse, TARGETS, [Range(numbers_field("depth"), 10)]), [(7,)])
    imported_release = write_release(tmp_path / "3", docs=[{"doc_id": 1}])
    derived = DerivedCollections(Release(spark, imported_release))
    assert select(derived, PAPERS, [Exists(keywords_field("tags"))]).isEmpty()

    family = keywords_field("family")
    filters = {ASSAYS: [Term(keywords_field("tags"), ["panel"])]}
    panels = build_dashboard(
        warehouse,
        TARGETS,
        filters,
        ResultTableConfig([numbers_field("depth")]),
        [family],
    )
    assert_rows(panels[family].rows, [("enzyme", 1, 1), ("kinase", 1, 2)])
    assert_rows(panels["table"].rows, [(7, 1, [1.0, 12.5])])

    conditions = [
        ("family", "term", ["enzyme"], None),
        ("depth", "range", None, 10.0),
        ("depth", "term", ["1"], None),
    ]
    searches = [
        ("target", [(*condition, None, None, None)], [], [], n)
        for n, condition in enumerate(conditions)
    ]
    searches_df = create_small_dataframe(spark, searches, f"{SEARCH_SCHEMA}, n int")
    searches_df.write.parquet(warehouse.path("saved_searches.parquet"))
    hits = exploration.run_saved_searches(spark, warehouse, warehouse.location)
    assert_rows(hits.select("n", "hits"), [(0, 2), (1, 1), (2, 1)])
