"""Tests for shuffle volume when range-partitioning or upserting into a table, on synthetic data."""

import pytest
from pyspark.sql import DataFrameWriter

from linked_facets.catalog import PAPERS
from linked_facets.operators.postings import term_postings
from linked_facets.operators.text_index import TextIndex
from linked_facets.plans.maintenance import restore_collections
from linked_facets.session import with_settings
from linked_facets.sources import store
from linked_facets.sources.snapshot import write_snapshot
from linked_facets.sources.store import KeyPreview, StoredTable
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, plan_metrics, settings


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_RANGE", 1_000)


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Record the DataFrame and path of each Parquet write, including intermediate writes."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        recorded_writes.append((writer._df, path))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return recorded_writes


def count_shuffled_rows(action) -> int:
    """Count the rows shuffled by all Parquet writes in `action`, including intermediate writes."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        writer._df.collect()
        shuffle_counts.extend(
            plan_metrics(writer._df, "Exchange", "shuffleRecordsWritten")
        )
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        action()
    return sum(shuffle_counts)


def test_index_build_and_update_avoid_shuffling_postings(spark, tmp_path, as_if_large):
    body_expr = (
        "concat_ws(' ', transform(sequence(1, 20), n -> 'w' || (id + n) % 30)) AS body"
    )
    source = StoredTable(spark, tmp_path / "documents", ["id"])
    source.replace(spark.range(300, numPartitions=1).selectExpr("id", body_expr))
    index = TextIndex(spark, tmp_path / "index", "id", "body")
    assert count_shuffled_rows(lambda: index.follow(source)) < 1_000
    assert index.table.count() == 6_300 and len(index.table.ranges()) == 6

    source.upsert(spark.range(0, 330, 30).selectExpr("id", "'fresh words' AS body"))
    assert count_shuffled_rows(lambda: index.follow(source)) < 6_000
    assert_rows(index.postings(), term_postings(source.read(), "id", "body"))
    assert index.phrase("fresh words").count() == 11


def test_derived_session_inherits_config_and_isolates_overrides(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        derived = with_settings(spark, {max_bytes_key: "12345"})
    assert (derived.conf.get(timezone_key), derived.conf.get(max_bytes_key)) == (
        "Asia/Tokyo",
        "12345",
    )
    assert spark.conf.get(max_bytes_key) != "12345"


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["filtered", "broadcast"])
def test_sparse_upsert_shuffles_few_existing_rows(spark, tmp_path, threshold):
    table = StoredTable(spark, tmp_path, ["id"], "value")
    table.replace(spark.range(8_000, numPartitions=1).selectExpr("id", "1 AS value"))
    updates_df = spark.range(0, 8_000, 100).selectExpr(
        "id", "if(id % 200 = 0, 2, 0) AS value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert count_shuffled_rows(lambda: table.upsert(updates_df)) < 4_000
    assert_rows(table.read(), [(key, 1 if key % 200 else 2) for key in range(8_000)])


def test_repeated_upserts_keep_file_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FILES_PER_RANGE", 2)
    table = StoredTable(spark, tmp_path, ["id"])
    table.replace(spark.range(3_000, numPartitions=1).selectExpr("id", "0 AS value"))
    for offset in range(4):
        table.upsert(spark.range(offset, 3_000, 100).selectExpr("id", "1 AS value"))
        assert len(table.read().inputFiles()) <= 3 * len(table.ranges())
    assert_rows(table.read(), [(key, int(key % 100 < 4)) for key in range(3_000)])


def test_range_partitioning_shuffles_only_unsorted_input(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["id"])
    sorted_df = spark.range(5_000, numPartitions=20)
    assert count_shuffled_rows(lambda: table.replace(sorted_df)) < 500
    assert_rows(table.read(), sorted_df)

    assert (
        count_shuffled_rows(
            lambda: table.replace(sorted_df.selectExpr("id * 77 % 5000 AS id"))
        )
        == 5_000
    )
    assert len(table.read().inputFiles()) == len(table.ranges()) == 5
    assert_rows(table.read(), sorted_df)


@pytest.mark.parametrize(
    "key", [["name"], ["name", "id"]], ids=["one column", "two columns"]
)
def test_upsert_into_single_range_shuffles_few_rows(spark, tmp_path, as_if_large, key):
    def build_documents(ids_df, value_expr: str):
        return ids_df.selectExpr(
            "'name ' || id AS name", "id", f"{value_expr} AS value"
        )

    table = StoredTable(spark, tmp_path, key)
    table.replace(build_documents(spark.range(8_000), "1"))
    updates_df = build_documents(spark.range(0, 8_001, 100), "2")
    assert count_shuffled_rows(lambda: table.upsert(updates_df)) < 2_000
    assert len(table.ranges()) == 1
    assert_rows(
        table.read(), build_documents(spark.range(8_001), "if(id % 100 = 0, 2, 1)")
    )


@pytest.mark.parametrize("n_lost", [0, 4, 10])
def test_upsert_materializes_documents_once(spark, tmp_path, writes, n_lost):
    table = StoredTable(spark, tmp_path, ["id"], "version")
    ids_df = spark.range(10, numPartitions=1)
    table.replace(ids_df.selectExpr("id", "1 AS version", "'old' AS body"))
    updates_df = ids_df.selectExpr(
        "id", f"if(id < {n_lost}, 0, 2) AS version", "'new' AS body"
    )
    assert table.upsert(updates_df) == 10 - n_lost
    assert (
        sum("body" in df.columns and str(tmp_path) not in path for df, path in writes)
        == 1
    )
    assert_rows(
        table.read(),
        [(n, 1, "old") if n < n_lost else (n, 2, "new") for n in range(10)],
    )


def load_papers(spark, base_dir, n_papers: int) -> Warehouse:
    """Publish papers from JSON Lines. Every 100th paper has an invalid year and is rejected."""
    ids_df = spark.range(n_papers, numPartitions=3)
    papers_df = ids_df.selectExpr(
        "id AS doc_id", "if(id % 100 = 0, 99L, 2001L) AS year"
    )
    write_snapshot(
        spark, {PAPERS.only(["year"]): papers_df}, str(base_dir / "snapshot")
    )
    restore_collections(spark, str(base_dir / "snapshot"), str(base_dir / "out"))
    return Warehouse(spark, base_dir / "out")


def test_partitioned_write_of_validated_lines_avoids_sort(spark, tmp_path, writes):
    warehouse = load_papers(spark, tmp_path, 200)
    assert (
        warehouse.collection(PAPERS).count(),
        warehouse.refused("papers").count(),
    ) == (198, 2)

    ((session, path),) = [
        (df.sparkSession, path) for df, path in writes if "year" in df.columns
    ]
    session.read.parquet(path).createOrReplaceTempView("dealt_lines")
    (plan,) = session.sql(
        "EXPLAIN INSERT INTO dealt_lines SELECT * FROM dealt_lines"
    ).first()
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_large_collection_is_range_partitioned_in_single_write(spark, tmp_path, writes):
    warehouse = load_papers(spark, tmp_path, 5_000)
    table = warehouse.collection(PAPERS)
    assert sum("year" in df.columns for df, _ in writes) == 1
    assert len(table.ranges()) == 5 and table.count() == 4_950
    assert_rows(
        table.read().select("doc_id"), [(key,) for key in range(5_000) if key % 100]
    )
    assert table.read_keys(spark.range(2_400, 2_410).toDF("doc_id")).count() == 9
    rejected_df = warehouse.refused("papers").read().select("reason", "line")
    expected_lines = [f'{{"doc_id":{key},"year":99}}' for key in range(0, 5_000, 100)]
    assert_rows(rejected_df, [("bad_value", line) for line in expected_lines])


@pytest.mark.parametrize("seen", ["id", "id - 9000", "bigint(NULL)"])
def test_unsorted_rows_form_balanced_ranges_regardless_of_key_preview(
    spark, tmp_path, seen
):
    def handle_rejected(rejected_df) -> int:
        assert_rows(rejected_df, [(None,), (7,)])
        return 2

    table = StoredTable(spark, tmp_path, ["id"])
    unsorted_df = spark.range(5_002, numPartitions=20).selectExpr(
        "nullif(id * 77 % 5002, 0) AS id"
    )
    preview = KeyPreview(unsorted_df.selectExpr(f"{seen} AS id"), 5_002)
    assert (
        table.replace_where(unsorted_df, "id != 7", ["id"], handle_rejected, preview)
        == 5_000
    )
    assert len(table.ranges()) == 5
    assert len(table.read().inputFiles()) <= 5 * store.MAX_FILES_PER_RANGE
    assert_rows(table.read(), unsorted_df.where("id != 7"))
