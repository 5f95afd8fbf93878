"""Tests for converting a full release to bulk actions. All rows are synthetic."""

import gzip
import json

from linked_facets.operators.ranking import number_rows
from linked_facets.plans import publishing
from tests.support import assert_rows, physical_plan, settings, write_release


def test_staged_release_and_bulk_actions_are_compressed_on_disk(spark, tmp_path):
    activities = [{"activity_id": key} for key in range(2_500)]
    source = write_release(
        tmp_path / "release", activities=activities, docs=[{"doc_id": 1}]
    )
    actions_df = publishing.release_to_bulk_actions(spark, source, tmp_path / "out")
    chunks = [
        ("activities", 0, 1_000),
        ("activities", 1, 1_000),
        ("activities", 2, 500),
    ]
    assert_rows(
        actions_df.groupBy("_index", "chunk_no").count(), [*chunks, ("papers", 0, 1)]
    )

    for folder in ("staging", "release_actions"):
        compressed = b"".join(
            file.read_bytes() for file in (tmp_path / "out" / folder).rglob("part-*")
        )
        text = gzip.decompress(compressed)
        assert len(list(map(json.loads, text.splitlines()))) == 2_501
        assert len(compressed) < len(text) / 10


def test_empty_release_produces_no_actions(spark, tmp_path):
    assert_rows(
        publishing.release_to_bulk_actions(spark, write_release(tmp_path / "release")),
        [],
    )


def test_number_rows_avoids_shuffle_above_broadcast_threshold(spark):
    lines_df = spark.range(50_000, numPartitions=2).selectExpr(
        "sha2(string(id), 256) AS line"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        numbered_df = number_rows(lines_df, [], None, "position")
        assert "Exchange hashpartitioning" not in physical_plan(numbered_df)
        stats_df = numbered_df.selectExpr(
            "count(DISTINCT position)", "min(position)", "max(position)"
        )
        assert_rows(stats_df, [(50_000, 0, 49_999)])
