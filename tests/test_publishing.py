"""Tests for staging, import, refresh and export jobs, including reruns on the same location."""

import gzip
import json
import math
import os
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from linked_facets.catalog import ACTIVITIES, ASSAYS, COLLECTIONS, MOLECULES, PAPERS
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.plans import publishing, staged
from linked_facets.plans.entities import DerivedCollections, extract
from linked_facets.sources.ndjson import materialize_once, write_ndjson
from linked_facets.sources.release import Release
from linked_facets.sources.snapshot import Snapshot, write_snapshot
from linked_facets.sources.versions import VersionedFolder
from linked_facets.sources.warehouse import Warehouse
from tests import support
from tests.support import assert_rows, rows, write_release


def to_staged_value(value):
    """Convert a value to its staged JSON form: non-finite floats to None, booleans to integers."""
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return int(value) if isinstance(value, bool) else value


def expected_staged_documents(release: Release) -> dict:
    return {
        (spec.name, row[spec.key]): {
            name: to_staged_value(row[name]) for name in spec.names
        }
        for spec in COLLECTIONS
        for row in extract(release, spec).collect()
    }


def test_staged_lines_round_trip_to_documents(spark, odd_release):
    lines = publishing.write_staging_files(spark, odd_release).collect()
    documents = expected_staged_documents(Release(spark, odd_release))
    assert len(lines) == len(documents)
    for row in lines:
        document = documents[row.collection, row.doc_key]
        assert json.loads(row.line) == document
        assert len(row.line.splitlines()) == 1
        assert (row.n_fields, row.n_null) == (
            len(document),
            list(document.values()).count(None),
        )


def test_reuses_only_complete_extract_of_same_release(spark, tmp_path):
    def build_failing_df():
        return spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")

    with pytest.raises(Exception, match="lost"):
        materialize_once(spark, build_failing_df, tmp_path, "first")
    initial = materialize_once(spark, lambda: spark.range(3), tmp_path, "first")
    rerun = materialize_once(spark, build_failing_df, tmp_path, "first")
    rebuilt = materialize_once(spark, lambda: spark.range(0), tmp_path, "second")

    assert (initial.lines, initial.reused) == (3, False)
    assert (rerun.path, rerun.lines, rerun.reused) == (initial.path, 3, True)
    assert (rebuilt.lines, rebuilt.reused) == (0, False)
    assert spark.read.text(initial.path).count() == 3


def test_resumed_import_matches_uninterrupted_import(
    spark, small_release, tmp_path, monkeypatch
):
    def fail_on_molecules(tables, spec):
        documents_df = extract(tables, spec)
        return (
            documents_df.where("raise_error('lost') IS NULL")
            if spec == MOLECULES
            else documents_df
        )

    release = Release(spark, small_release)
    warehouse = Warehouse(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(publishing, "extract", fail_on_molecules)
        publishing.run_import(release, warehouse)
    report = {
        row.collection: row
        for row in publishing.run_import(release, warehouse).collect()
    }

    for spec in COLLECTIONS:
        row = report[spec.name]
        assert row.action == ("rebuilt" if spec == MOLECULES else "reused")
        assert row.extracted == row.loaded + row.failed
        assert warehouse.refused(spec.name).read().count() == row.failed
        assert rows(warehouse.documents(spec)) == rows(
            DerivedCollections(release).documents(spec)
        )


@pytest.mark.parametrize("job", [publishing.build_assays, publishing.import_release])
def test_missing_column_fails_before_publishing(spark, odd_release, tmp_path, job):
    published_df = publishing.build_assays(spark, odd_release, tmp_path / "out")
    invalid_release = shutil.copytree(odd_release, tmp_path / "broken")
    assays = pq.read_table(invalid_release / "assays.parquet")
    pq.write_table(
        assays.drop_columns("assay_type"), invalid_release / "assays.parquet"
    )
    with pytest.raises(ValueError, match="lacks the column assay_type"):
        job(spark, str(invalid_release), tmp_path / "out")
    assert_rows(Warehouse(spark, tmp_path / "out").documents(ASSAYS), published_df)
    assert [folder.name for folder in tmp_path.glob("out/collections/*")] == ["assays"]


def test_same_size_change_to_partition_file_rebuilds_extract(spark, tmp_path):
    def write_paper(title: str, mtime: int) -> int:
        release = write_release(tmp_path / title, docs=[{"doc_id": 1, "title": title}])
        pq.write_table(
            pq.read_table(f"{release}/docs.parquet").drop_columns("year"), part_file
        )
        os.utime(part_file, (mtime, mtime))
        return part_file.stat().st_size

    ignore_docs = shutil.ignore_patterns("docs.*")
    release_dir = shutil.copytree(
        write_release(tmp_path / "empty"), tmp_path / "release", ignore=ignore_docs
    )
    part_file = release_dir / "docs.parquet" / "year=2001" / "part-0.parquet"
    part_file.parent.mkdir(parents=True)
    file_sizes = set()
    warehouse = Warehouse(spark, tmp_path / "out")
    for mtime, title in enumerate(["tpyo", "typo"], 1):
        file_sizes.add(write_paper(title, mtime))
        (staged_extract,) = publishing.stage_collections(
            Release(spark, release_dir), warehouse, [PAPERS]
        )
        assert_rows(
            spark.read.json(staged_extract.path).select("title", "year"),
            [(title, 2001)],
        )
    assert len(file_sizes) == 1


def test_rejected_paper_is_stored_with_reason(spark, tmp_path):
    docs = [{"doc_id": 1, "year": 2001}, {"doc_id": 2, "year": 20011, "title": "typo"}]
    source = write_release(tmp_path / "release", docs=docs)
    published_df = publishing.build_papers(spark, source, tmp_path / "out")
    assert_rows(published_df.select("doc_id", "year"), [(1, date(2001, 1, 1))])
    (rejected_row,) = (
        Warehouse(spark, tmp_path / "out").refused("papers").read().collect()
    )
    assert (rejected_row.reason, rejected_row.bad_fields) == ("bad_value", ["year"])
    assert json.loads(rejected_row.line) == dict.fromkeys(PAPERS.names) | docs[1]


def test_refresh_drops_unstaged_documents(spark, tmp_path):
    lines = [
        support.make_staged_line(1, "papers", doc_id="2", title="draft"),
        support.make_staged_line(2, "papers", doc_id=2, title="final"),
        support.make_staged_line(3, "papers", doc_id=2, title="refused", year="n/a"),
    ]
    source = write_release(tmp_path / "release", lines, docs=[{"doc_id": 1}])
    publishing.build_papers(spark, source, tmp_path / "out")
    staged.refresh_collection(spark, source, tmp_path / "out", "papers")
    assert_rows(
        Warehouse(spark, tmp_path / "out").documents(PAPERS, ["title"]), [(2, "final")]
    )


def test_upsert_is_idempotent(spark, small_release, tmp_path):
    first_df = staged.upsert_activities(spark, small_release, tmp_path)
    second_df = staged.upsert_activities(spark, small_release, tmp_path)
    assert_rows(second_df.select(ACTIVITIES.names), first_df.select(ACTIVITIES.names))
    assert first_df.where("outcome = 'added'").count() > 0
    assert second_df.where("outcome = 'added'").count() == 0


def test_copied_snapshot_contains_all_documents_from_latest_export(
    spark, odd_release, tmp_path
):
    previous_export = {
        PAPERS.only([]): create_small_dataframe(spark, [(424242,)], "doc_id bigint")
    }
    write_snapshot(spark, previous_export, tmp_path / "snapshot")
    publishing.export_snapshot(spark, odd_release, tmp_path)
    copy_dir = shutil.copytree(
        Snapshot(spark, tmp_path / "snapshot").folder, tmp_path / "elsewhere"
    )
    assert not any(
        b"424242" in gzip.decompress(file.read_bytes())
        for file in copy_dir.rglob("*.gz")
    )

    snapshot = Snapshot(spark, copy_dir)
    keyed_documents = [
        ((spec.name, row[spec.key]), row.asDict())
        for spec in snapshot.specs
        for row in snapshot.documents(spec).collect()
    ]
    assert snapshot.specs == list(COLLECTIONS)
    assert len(keyed_documents) == len(dict(keyed_documents))
    assert dict(keyed_documents) == expected_staged_documents(
        Release(spark, odd_release)
    )
    manifest = json.loads((copy_dir / "snapshot.json").read_text())
    assert "the" in manifest["collections"][0]["analyzers"]["english"]["stop_words"]


def test_modified_snapshot_fails_verification(spark, small_release, tmp_path):
    report_df = publishing.export_snapshot(spark, small_release, tmp_path)
    (file,) = tmp_path.glob("snapshot/data/*/papers/*.json.gz")
    file.write_bytes(gzip.compress(b'{"doc_id": 1}\n'))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(PySparkException, match="documents of papers"):
        report_df.collect()


def test_bulk_actions_are_partitioned_by_index(spark, tmp_path):
    lines = [
        support.make_staged_line(10 * n, "papers", doc_id=n, extra=None)
        for n in range(5)
    ]
    lines += [
        lines[0],
        support.make_staged_line(1, "target", tid=1.5),
        support.make_staged_line(2, "other", tid=1),
    ]
    staged.bulk_load_actions(
        spark, write_release(tmp_path / "release", lines), tmp_path, 2
    )

    def read_actions(index: str) -> list[dict]:
        files = sorted(tmp_path.glob(f"bulk_actions/data/*/index={index}/part-*"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert [action["chunk_no"] for action in read_actions("papers")] == [0, 0, 1, 1, 2]
    assert read_actions("papers")[3]["_source"] == {"doc_id": 3, "extra": None}
    metadata = {"_index": "target", "_type": "document", "_id": None}
    assert read_actions("target") == [
        {"line_no": 1, "chunk_no": 0, **metadata, "_source": {"tid": 1.5}}
    ]
    assert read_actions("other") == []


def test_staging_files_are_compressed_and_respect_max_records_per_file(spark, tmp_path):
    staged_extract = materialize_once(
        spark, lambda: spark.range(25).coalesce(1), tmp_path, "first", 10
    )
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("data/*/part-*")
    ]
    assert sorted(len(text.splitlines()) for text in file_contents) == [5, 10, 10]
    assert staged_extract.lines == 25
    assert_rows(spark.read.json(staged_extract.path), spark.range(25))


def test_import_reuses_uncompressed_extracts_and_compresses_new_ones(spark, tmp_path):
    tables = {"docs": [{"doc_id": 1}], "activities": [{"activity_id": 2}]}
    release = Release(spark, write_release(tmp_path / "release", **tables))
    warehouse = Warehouse(spark, tmp_path / "out")
    staging_folder = VersionedFolder(spark, warehouse.staging(PAPERS))
    extract(release, PAPERS).write.json(staging_folder.path("plain"))
    staging_folder.commit(None, ["plain"], origin=release.fingerprint(), lines=1)

    report = {
        row.collection: row
        for row in publishing.run_import(release, warehouse).collect()
    }
    assert (report["papers"].action, report["papers"].loaded) == ("reused", 1)
    assert (report["activities"].action, report["activities"].loaded) == ("rebuilt", 1)
    assert {
        file.suffix for file in tmp_path.glob("out/staging/activities/**/part-*")
    } == {".gz"}


def test_extracts_have_higher_compression_ratio_than_default(
    spark, small_release, tmp_path
):
    activities_df = extract(Release(spark, small_release), ACTIVITIES).coalesce(1)
    materialize_once(spark, lambda: activities_df, tmp_path / "dense", "first")
    write_ndjson(activities_df, str(tmp_path / "quick"))
    (extract_file,), (default_file,) = (
        (tmp_path / name).rglob("part-*") for name in ("dense", "quick")
    )
    assert gzip.decompress(extract_file.read_bytes()) == gzip.decompress(
        default_file.read_bytes()
    )
    assert extract_file.stat().st_size < 0.9 * default_file.stat().st_size
