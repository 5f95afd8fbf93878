"""Tests that streaming results are independent of batching, ordering, duplicates and failures."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from linked_facets.catalog import ACTIVITIES, COLLECTIONS, MOLECULES
from linked_facets.operators.undeclared import numbers_field
from linked_facets.plans.entities import activities_view
from linked_facets.plans.staged import load_staged_documents, upsert_activities
from linked_facets.sources.release import Release
from linked_facets.sources.versions import VersionedFolder
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming import alerts, documents, progress
from linked_facets.streaming.activity_facet import ActivityFacet
from linked_facets.streaming.lines import read_line_stream
from tests.support import assert_rows, make_staged_line, write_lines, write_release

# This hour falls in a daylight saving time gap in the session time zone.
EARLY_TIMESTAMP = datetime(2024, 3, 10, 2)
LATE_TIMESTAMP = datetime(2024, 3, 20, 23, 59, 59)
POTENT_FIELDS = {"assay_id": 1, "standard_units": "nM", "standard_value": 5}

FIRST_BATCH = [
    make_staged_line(
        10,
        "activities",
        LATE_TIMESTAMP,
        activity_id=1,
        standard_type="Ki",
        inactive=1,
        **POTENT_FIELDS
    ),
    make_staged_line(
        11, "activities", LATE_TIMESTAMP, activity_id=3, standard_type="Kd"
    ),
    make_staged_line(12, "papers", LATE_TIMESTAMP, doc_id=1, year="n/a"),
]
SECOND_BATCH = [
    make_staged_line(
        1,
        "activities",
        EARLY_TIMESTAMP,
        activity_id="1",
        standard_type="late",
        **POTENT_FIELDS
    ),
    make_staged_line(
        13, "activities", LATE_TIMESTAMP, activity_id=3, standard_type="Ki"
    ),
    make_staged_line(
        14, "activities", None, activity_id=2, standard_type="refused", inactive="maybe"
    ),
    make_staged_line(
        15,
        "molecules",
        LATE_TIMESTAMP,
        molregno=1,
        pref_name="A",
        synonyms="a",
        doses=[5, 20],
    ),
    make_staged_line(16, "Papers", LATE_TIMESTAMP, doc_id=1),
    *FIRST_BATCH,
    *FIRST_BATCH,
]


@pytest.fixture
def release(spark, tmp_path) -> Release:
    release_dir = write_release(
        tmp_path / "release",
        FIRST_BATCH + SECOND_BATCH,
        activities=[
            {"activity_id": 1, "standard_type": "gone"},
            {"activity_id": 2, "standard_type": "IC50", "activity_comment": "Inactive"},
        ],
        assays=[{"assay_id": 1, "tid": 7}],
        target_dictionary=[
            {"tid": 7, "pref_name": "T", "target_type": "SINGLE PROTEIN"}
        ],
    )
    return Release(spark, release_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Stream both batches, failing the second right after a given table commits, then restart."""
    input_dir = tmp_path / "inbox"
    original_commit = VersionedFolder.commit

    def run_with_failure(build_writer, failing_table: str) -> None:
        def process_available() -> None:
            writer = build_writer(read_line_stream(spark, input_dir))
            writer.trigger(availableNow=True).start().awaitTermination()

        def commit_then_fail(folder, *args, **kwargs):
            original_commit(folder, *args, **kwargs)
            if folder.location.endswith(failing_table):
                raise OSError("lost")

        write_lines(input_dir / "first.parquet", FIRST_BATCH)
        process_available()
        write_lines(input_dir / "later" / "second.parquet", SECOND_BATCH)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(VersionedFolder, "commit", commit_then_fail)
            process_available()
        process_available()

    return run_with_failure


def test_streaming_load_matches_batch_load(spark, run, release, warehouse):
    run(
        lambda lines_df: documents.load_documents(lines_df, warehouse),
        "collections/activities",
    )

    batch_warehouse = Warehouse(spark)
    load_staged_documents(spark, release.location, batch_warehouse.location)
    for spec in COLLECTIONS:
        assert_rows(warehouse.documents(spec), batch_warehouse.documents(spec))
    assert_rows(
        warehouse.refused("staged_lines").read(),
        batch_warehouse.refused("staged_lines").read(),
    )
    assert_rows(
        warehouse.documents(MOLECULES, [numbers_field("doses")]), [(1, [5.0, 20.0])]
    )
    assert_rows(
        documents.read_loaded_documents(warehouse),
        [
            ("activities", 1, 10, LATE_TIMESTAMP, "Ki"),
            ("activities", 3, 13, LATE_TIMESTAMP, "Ki"),
            ("molecules", 1, 15, LATE_TIMESTAMP, "A"),
        ],
    )


def test_progress_counts_late_and_duplicate_lines_once_by_event_hour(run, warehouse):
    run(lambda lines_df: progress.track_progress(lines_df, warehouse), "load_progress")
    last_hour = datetime(2024, 3, 20, 23)
    assert_rows(
        progress.progress_table(warehouse).read(),
        [
            ("activities", EARLY_TIMESTAMP, 1, 0),
            ("activities", last_hour, 3, 0),
            ("molecules", last_hour, 1, 0),
            ("papers", last_hour, 0, 1),
            ("Papers", last_hour, 0, 1),
        ],
    )


@pytest.mark.parametrize("failing_table", ["chart", "versions"])
def test_facet_counts_exclude_superseded_versions(
    run, release, warehouse, failing_table
):
    facet = ActivityFacet(warehouse)
    run(
        lambda lines_df: facet.follow(lines_df, activities_view(release)), failing_table
    )
    assert_rows(facet.chart.read(), [("IC50", 1, 1), ("Ki", 2, 1)])


def test_alerts_emit_each_matching_version_exactly_once(run, release, warehouse):
    run(
        lambda lines_df: alerts.emit_potent_hits(lines_df, release, warehouse),
        "potent_hits",
    )
    assert_rows(
        alerts.hits_table(warehouse).read(),
        [(line_no, 1, None, 5.0, 7, "T") for line_no in (1, 10)],
    )


def test_import_stream_and_batch_upsert_update_same_table(
    spark, release, warehouse, tmp_path
):
    warehouse.publish(ACTIVITIES, activities_view(release))
    write_lines(tmp_path / "inbox" / "first.parquet", FIRST_BATCH)
    writer = documents.load_documents(
        read_line_stream(spark, tmp_path / "inbox"), warehouse
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    current_df = warehouse.documents(ACTIVITIES, ["standard_type"])
    assert_rows(current_df, [(1, "Ki"), (2, "IC50"), (3, "Kd")])

    merged_df = upsert_activities(spark, release.location, warehouse.location)
    assert_rows(
        merged_df.select("activity_id", "standard_type"),
        [(1, "Ki"), (2, "IC50"), (3, "Ki")],
    )

    stale_release_dir = write_release(
        tmp_path / "older", [make_staged_line(2, "activities", activity_id=3)]
    )
    outcomes_df = upsert_activities(
        spark, stale_release_dir, warehouse.location
    ).select("outcome")
    assert_rows(outcomes_df, [("kept",)] * 3)
