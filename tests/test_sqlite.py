"""Tests for reading tables from SQLite files."""

import json
import math
import pickle
import shutil
import sqlite3
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from linked_facets.catalog import COLLECTIONS, SOURCE_TABLES
from linked_facets.operators.joins import fits_broadcast
from linked_facets.plans.entities import extract
from linked_facets.plans.publishing import build_assays, ingest_release_dump
from linked_facets.sources import fetching, sqlite
from linked_facets.sources.normalized import NormalizedRelease
from linked_facets.sources.release import Release, scan_table
from tests.support import assert_rows, physical_plan, rows, run_sql

COLUMNS = {"id": "bigint", "size": "double", "name": "string"}


def create_database(path, definition, records=()):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE {definition}")
        for row in records:
            table_name, placeholders = definition.split()[0], ", ".join("?" * len(row))
            connection.execute(f"INSERT INTO {table_name} VALUES ({placeholders})", row)
    return path


def read(spark, path, **options):
    return sqlite.read_sqlite_tables(spark, str(path), {"things": COLUMNS}, **options)[
        "things"
    ]


def test_reads_values_unchanged_from_all_files(spark, tmp_path):
    first_rows = [
        (2**63 - 1, 0.1 + 0.2, " é😀\0\r\n"),
        (None, None, None),
        (None, None, None),
    ]
    second_rows = [(-(2**63), math.inf, "")]
    create_database(
        tmp_path / "first 100%.db",
        "things (id INTEGER, size REAL, name TEXT)",
        first_rows,
    )
    create_database(tmp_path / "second.sqlite", "things (ID, size, name)", second_rows)
    create_database(tmp_path / "unrelated.db", "others (x)", [(1,)])
    (tmp_path / "README.txt").write_text("not a database")
    assert rows(read(spark, tmp_path)) == sorted(first_rows + second_rows, key=repr)


@pytest.mark.parametrize(
    ("definition", "step", "n_tasks"),
    [
        ("things (id, size, name)", 1, 4),
        ("things (id INTEGER PRIMARY KEY, size, name)", 10**15, 4),
        ("things (id PRIMARY KEY, size, name) WITHOUT ROWID", 1, 4),
    ],
    ids=["dense row ids", "sparse row ids", "no row ids"],
)
def test_single_file_is_split_into_multiple_partitions(
    spark, tmp_path, definition, step, n_tasks
):
    records = [(n * step, n, n) for n in range(-5, 30)]
    df = read(
        spark,
        create_database(tmp_path / "a.db", definition, records),
        rows_per_split=10,
    )
    assert_rows(df, [(key, float(n), str(n)) for key, n, _ in records])
    assert df.rdd.getNumPartitions() == n_tasks


def test_small_dump_is_partitioned_by_default_parallelism(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sqlite, "MIN_ROWS_PER_SPLIT", 1)
    parallelism = spark.sparkContext.defaultParallelism
    records = [(n, 0.5, "a") for n in range(parallelism * 10)]
    df = read(
        spark, create_database(tmp_path / "a.db", "things (id, size, name)", records)
    )
    assert_rows(df, records)
    assert df.rdd.getNumPartitions() == parallelism


def test_pickled_reader_size_is_independent_of_split_count():
    splits = [sqlite.Split("file:/a.db", True, n, n, None, []) for n in range(1000)]
    small_reader, large_reader = (
        sqlite.SqliteReader("things", COLUMNS, subset)
        for subset in (splits[:1], splits)
    )
    assert (
        len(pickle.dumps(large_reader)) == len(pickle.dumps(small_reader))
        and large_reader.partitions() == splits
    )


def test_missing_table_or_column_fails_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="has the table things"):
        read(spark, create_database(tmp_path / "a.db", "others (id, size, name)"))
    with pytest.raises(PySparkException, match="lacks the column name"):
        read(spark, create_database(tmp_path / "b.db", "things (id, size)"))


def test_lossy_cast_raises_error(spark, tmp_path):
    df = read(
        spark,
        create_database(tmp_path / "a.db", "things (id, size, name)", [(1.5, 1, "a")]),
    )
    with pytest.raises(PySparkException, match="truncated"):
        df.collect()


@pytest.fixture
def fetches(tmp_path, monkeypatch) -> list:
    """Record each file copy. Paths without the 'file:' scheme are treated as remote."""
    copy_calls, original_copy = [], shutil.copyfileobj
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    monkeypatch.setattr(
        shutil, "copyfileobj", lambda *args: copy_calls.append(original_copy(*args))
    )
    return copy_calls


def get_splits(path: str, rows_per_split: int) -> list[sqlite.Split]:
    path_batches = [pa.record_batch({"path": [path]})]
    (split_batch,) = sqlite._plan_splits(
        path_batches, {"things": {"id": "bigint"}}, rows_per_split
    )
    return [
        sqlite.Split(**json.loads(split)) for split in split_batch["split"].to_pylist()
    ]


def test_remote_file_is_fetched_once_for_all_splits(tmp_path, fetches):
    path = str(
        create_database(tmp_path / "a.db", "things (id)", [(n,) for n in range(1000)])
    )
    reader = sqlite.SqliteReader("things", {"id": "bigint"}, get_splits(path, 10))
    assert 8 < len(reader.partitions()) <= sqlite.SPLITS_PER_FETCHED_TABLE
    with ThreadPoolExecutor(8) as pool:
        batches = pool.map(lambda split: next(reader.read(split)), reader.partitions())
    assert pa.Table.from_batches(batches)["id"].to_pylist() == list(range(1000))
    assert len(fetches) == 1


def test_old_cached_copies_are_evicted_but_stay_readable_while_open(
    tmp_path, fetches, monkeypatch
):
    paths = [
        create_database(tmp_path / f"{n}.db", "things (id)", [(n,)]) for n in range(3)
    ]
    monkeypatch.setattr(fetching, "MAX_KEPT_BYTES", 2 * paths[0].stat().st_size)
    connections = [sqlite._connect(str(path)) for path in paths]
    assert len(list(tmp_path.glob("fetched/*.copy"))) == 2 and all(
        map(Path.exists, paths)
    )
    for expected_id, connection in enumerate(connections):
        with closing(connection):
            assert connection.execute("SELECT id FROM things").fetchall() == [
                (expected_id,)
            ]


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("condition", "ids", "n_tasks"),
    [
        ("id >= 25 AND id < 40", range(25, 40), 2),
        ("id > 89 AND name = 'even'", range(90, 100, 2), 1),
        ("id IN (3, 7, 95, 1000) AND size <= 95", [3, 7, 95], 2),
        ("id < 0", [], 1),
    ],
)
def test_primary_key_filter_prunes_splits(spark, tmp_path, condition, ids, n_tasks):
    records = [(n, n, "odd" if n % 2 else "even") for n in range(100)]
    db_path = create_database(
        tmp_path / "a.db", "things (id INTEGER PRIMARY KEY, size REAL, name)", records
    )
    df = read(spark, db_path, rows_per_split=10, where={"things": condition})
    assert count_scanned_rows(df) == len(ids)
    assert sorted(row[0] for row in rows(df)) == list(ids)
    assert df.rdd.getNumPartitions() == n_tasks


@pytest.mark.parametrize(
    "definition",
    [
        "things (id, size, name TEXT COLLATE NOCASE)",
        "things (id BIGINT PRIMARY KEY, size DOUBLE, name)",
        "things (id INTEGER PRIMARY KEY, size, name) WITHOUT ROWID",
    ],
)
def test_filter_pushdown_keeps_matching_rows_for_any_affinity_or_collation(
    spark, tmp_path, definition
):
    records = [(str(100 - n), n, "aB"[n % 2]) for n in range(40)]
    db_path = create_database(tmp_path / "a.db", definition, records)
    condition = "id <= 75 AND name < 'a'"
    df = read(spark, db_path, rows_per_split=10, where={"things": condition})
    assert_rows(df, [(100 - n, float(n), "B") for n in range(25, 40, 2)])


def test_filtered_dataframe_can_be_reused_with_other_filters(spark, tmp_path):
    records = [(n, n, "") for n in range(10)]
    db_path = create_database(
        tmp_path / "a.db", "things (id INTEGER PRIMARY KEY, size, name)", records
    )
    filtered_df = read(spark, db_path, where={"things": "id >= 3"})
    unfiltered_df = read(spark, db_path)
    for df, n_rows in (filtered_df, 7), (unfiltered_df, 10):
        assert df.where("id >= 7").count() == 3 and df.count() == n_rows
        assert df.where("id >= 0").union(df.where("id >= 8")).count() == n_rows + 2


def test_ingested_release_matches_source(spark, small_release, tmp_path):
    dump_path = tmp_path / "release.db"
    output_dir = tmp_path / "saved"
    tables = {
        name: pq.read_table(f"{small_release}/{name}.parquet") for name in SOURCE_TABLES
    }
    for name, table in tables.items():
        create_database(
            dump_path, f"{name} ({', '.join(table.column_names)})", rows(table)
        )

    report = ingest_release_dump(spark, dump_path, output_dir).collect()

    assert {(row.table_name, row.n_rows) for row in report} == {
        (name, table.num_rows) for name, table in tables.items()
    }
    for name, table in tables.items():
        assert rows(scan_table(spark, output_dir, name, "stored")) == rows(table)
    assert rows(scan_table(spark, str(dump_path), "docs", "sqlite")) == rows(
        tables["docs"]
    )
    assert_rows(
        build_assays(spark, Release(spark, dump_path, "sqlite")),
        build_assays(spark, small_release),
    )


def test_normalized_schema_produces_same_documents(spark, small_release, tmp_path):
    rename_clause = "RENAME (public_id AS registry_id)"
    table_queries = {
        "activities": "FROM activities",
        "assays": f"SELECT * {rename_clause} FROM assays",
        "assay_type": """SELECT code AS assay_type, description AS assay_desc
            FROM code_lists WHERE code_set = 'assay_type'""",
        "relationship_type": """SELECT code AS relationship_type, description AS relationship_desc
            FROM code_lists WHERE code_set = 'relationship_type'""",
        "source": """SELECT code_id AS src_id, description AS src_description,
            code AS src_short_name FROM code_lists WHERE code_set = 'source'""",
        "molecule_dictionary": f"""SELECT * EXCLUDE (canonical_smiles, description, helm_notation)
            {rename_clause} FROM molecule_dictionary""",
        "compound_structures": """SELECT molregno, canonical_smiles
            FROM molecule_dictionary WHERE canonical_smiles IS NOT NULL""",
        "biotherapeutics": "SELECT molregno, description, helm_notation FROM molecule_dictionary",
        "molecule_synonyms": """SELECT molregno, synonym AS synonyms
            FROM entity_synonyms WHERE molregno IS NOT NULL""",
        "compound_properties": "FROM compound_properties",
        "compound_records": "FROM compound_records",
        "drug_indication": "FROM drug_indication",
        "docs": f"SELECT * REPLACE (pubmed_id::BIGINT AS pubmed_id) {rename_clause} FROM docs",
        "target_dictionary": f"SELECT * {rename_clause} FROM target_dictionary",
        "target_components": "SELECT tid, component_id FROM target_components",
        "component_sequences": "SELECT DISTINCT component_id, accession FROM target_components",
        "component_synonyms": """SELECT component_id, synonym AS component_synonym
            FROM entity_synonyms WHERE component_id IS NOT NULL""",
    }
    for name, query in table_queries.items():
        table = run_sql(small_release, query)
        create_database(
            tmp_path / "release.db",
            f"{name} ({', '.join(table.column_names)})",
            rows(table),
        )

    normalized = NormalizedRelease(
        spark, tmp_path / "release.db", id_column="registry_id"
    )
    for spec in COLLECTIONS:
        assert_rows(
            extract(normalized, spec), extract(Release(spark, small_release), spec)
        )


def test_table_of_unknown_size_is_not_broadcast(spark, tmp_path):
    df = read(
        spark,
        create_database(tmp_path / "a.db", "things (id, size, name)", [(1, 1, "a")]),
    )
    assert not fits_broadcast(df)
    assert "Broadcast" not in physical_plan(spark.range(10**9).join(df, "id"))
