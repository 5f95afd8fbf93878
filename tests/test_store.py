"""Tests for stored tables and temporary materialization."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from linked_facets.catalog import PAPERS
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.sources import store
from linked_facets.sources.scratch import materialize_with_count, materialized
from linked_facets.sources.store import StoredTable, replace_collection
from linked_facets.sources.versions import VersionedFolder
from tests.support import assert_rows, physical_plan, rows

SCHEMA = "id bigint, value bigint"


def make_df(spark, *pairs):
    return create_small_dataframe(spark, pairs, SCHEMA).coalesce(1)


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "new")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(make_df(spark, (1, 1), (2, 2))) == 2
    snapshot_df = table.read()
    assert table.replace(make_df(spark)) == 0
    assert rows(table.read()) == [] and table.read().dtypes == snapshot_df.dtypes
    assert_rows(snapshot_df, [(1, 1), (2, 2)])
    assert len(table.folder.unused_parts()) == 1


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(make_df(spark, (1, 1)))
    failing_df = spark.range(0, 100, numPartitions=4).withColumn(
        "value", F.expr("if(id = 99, raise_error('lost'), id)")
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert_rows(table.read(), [(1, 1)])


def test_retried_task_writes_and_counts_rows_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 50_000, numPartitions=2)
    table = StoredTable(spark, tmp_path)
    assert table.replace(df.mapInArrow(fail_first_attempt, df.schema)) == 50_000
    assert_rows(
        table.read().selectExpr("count(*)", "count(DISTINCT id)"), [(50_000, 50_000)]
    )


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for _ in range(2):
        StoredTable(spark, tmp_path).replace(make_df(spark, (1, 1)))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_commit_from_stale_version_fails(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    base_version = folder.commit(None, ["a"])
    folder.commit(base_version, ["b"])
    with pytest.raises(FileExistsError):
        folder.commit(base_version, ["c"])
    assert folder.current()["parts"] == ["b"]


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_RANGE", 50)


def get_input_files(df) -> set[str]:
    return set(df.inputFiles())


@pytest.mark.parametrize("n_first", [2, 300], ids=["one range", "several ranges"])
@pytest.mark.parametrize("order_by", [None, "value"])
def test_upserts_match_reference_dict(spark, tmp_path, small_ranges, n_first, order_by):
    table = StoredTable(spark, tmp_path / "with space", ["id"], order_by)
    expected = dict.fromkeys(range(n_first), 5)
    table.replace(make_df(spark, *expected.items()))
    boundary_rows = {-(2**63): 3, 2**63 - 1: 3}
    for changes in [
        {0: 9, 1: 2},
        {0: 7, 200: 1} | boundary_rows,
        {},
        {200: 0, 0: 8, 1: 6, 2**63 - 1: 4},
    ]:
        applied = {
            k: v for k, v in changes.items() if not order_by or v >= expected.get(k, v)
        }
        assert table.upsert(make_df(spark, *changes.items())) == len(applied)
        expected |= applied
        assert_rows(StoredTable(spark, table.folder.location).read(), expected.items())
        assert table.count() == len(expected)


def test_upsert_reads_and_rewrites_only_affected_ranges(
    spark, tmp_path, small_ranges, as_if_large
):
    table = StoredTable(spark, tmp_path, ["id"], "value")
    table.replace(make_df(spark, *((key**5, 5) for key in range(-250, 250))))
    ranges_before = table.ranges()
    marker = table.mark()
    files_before = get_input_files(table.read())
    assert (
        len(ranges_before) == 10
        and max(key_range.rows for key_range in ranges_before) <= 60
    )
    assert table.folder.unused_parts() == []

    # Corrupt an unaffected range so that any attempt to read it fails.
    (unaffected_file,) = Path(table.folder.path(ranges_before[0].part)).glob(
        "*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    assert table.upsert(make_df(spark, (20**5, 6), (20**5 + 1, 0), (200**5, 4))) == 2
    assert_rows(table.read_keys(make_df(spark, (20**5, None), (3, None))), [(20**5, 6)])
    unaffected_file.write_bytes(original_bytes)

    (old_range,), (new_range,) = set(ranges_before) - set(table.ranges()), set(
        table.ranges()
    ) - set(ranges_before)
    assert (new_range.start, new_range.rows) == (old_range.start, old_range.rows + 1)
    assert len(files_before & get_input_files(table.read())) == len(files_before) - 1
    assert (
        table.read_since(marker).count() == new_range.rows
        and table.read_since("") is None
    )
    assert [path.endswith(old_range.part) for path in table.folder.unused_parts()] == [
        True
    ]
    plan = physical_plan(table.read())
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_oversized_range_is_split_on_key_boundaries(spark, tmp_path, small_ranges):
    table = StoredTable(spark, tmp_path, ["id"])
    table.create(SCHEMA)
    assert rows(table.read()) == []
    table.upsert(
        make_df(spark, *((key, value) for key in range(100) for value in range(3)))
    )
    assert len(table.ranges()) == 6 and all(
        key_range.rows % 3 == 0 for key_range in table.ranges()
    )
    table.create(SCHEMA)
    table.upsert(make_df(spark, *((key, None) for key in range(-120, 100, 2))))
    assert max(key_range.rows for key_range in table.ranges()) <= 100
    assert_rows(
        table.read().groupBy("value").count(), [(None, 110), (0, 50), (1, 50), (2, 50)]
    )


def test_range_count_is_capped_at_max_ranges(
    spark, tmp_path, small_ranges, monkeypatch
):
    monkeypatch.setattr(store, "MAX_RANGES", 4)
    table = StoredTable(spark, tmp_path, ["id"])
    assert table.replace(spark.range(5_000)) == table.read().count() == 5_000
    assert len(table.ranges()) == 4


def test_table_with_string_key_uses_single_range(spark, tmp_path, small_ranges):
    table = StoredTable(spark, tmp_path, ["name", "id"])
    table.replace(spark.range(200).selectExpr("'a' AS name", "id", "0 AS value"))
    table.upsert(spark.range(199, 201).selectExpr("'a' AS name", "id", "1 AS value"))
    assert_rows(table.read().groupBy("value").count(), [(0, 199), (1, 2)])
    assert len(table.ranges()) == 1


def test_rejects_writes_with_mismatched_schema_or_key(spark, tmp_path):
    StoredTable(spark, tmp_path, ["id"]).create(SCHEMA)
    with pytest.raises(ValueError, match="columns"):
        StoredTable(spark, tmp_path, ["id"]).upsert(spark.range(1))
    with pytest.raises(ValueError, match="key and order"):
        StoredTable(spark, tmp_path, ["value"]).upsert(make_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="mistyped fields of papers: year"):
        documents_df = spark.range(1).selectExpr("id AS doc_id", "id AS year")
        replace_collection(documents_df, PAPERS.only(["year"]), tmp_path / "papers")


def test_boundary_years_round_trip(spark, tmp_path):
    papers = [(1, date(1000, 1, 1)), (2, date(9999, 1, 1))]
    documents_df = create_small_dataframe(spark, papers, "doc_id bigint, year date")
    assert_rows(
        replace_collection(documents_df, PAPERS.only(["year"]), tmp_path).read(), papers
    )


def test_notes_persist_until_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(make_df(spark, (1, 1)), batch=3)
    table.annotate(quality=0.5)
    assert table.notes() == {"batch": 3, "quality": 0.5}
    assert json.loads(max(Path(tmp_path, "versions").glob("*.json")).read_text())[
        "rows"
    ] == [1]
    table.replace(make_df(spark, (1, 2)))
    assert table.notes() == {}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df, row_count = materialize_with_count(spark.range(5))
    assert row_count == 5
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(5)) as materialized_df:
        files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
