"""Tests for the command-line interface."""

from datetime import date

import pytest

from linked_facets import cli
from linked_facets.catalog import TARGETS
from linked_facets.plans.navigation import range_filter_activities
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, make_staged_line, write_lines


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_passed_to_job(spark, small_release, tmp_path):
    options = [
        "--since",
        "1990-01-01",
        "--below",
        "5000",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["range_filter_activities", small_release, *options])
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        range_filter_activities(
            spark, small_release, since=date(1990, 1, 1), below=5000
        ),
    )


def test_publishing_job_requires_output_option(spark, small_release, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_targets", small_release])
    cli.main(["build_targets", small_release, "--output", str(tmp_path), "--show", "1"])
    assert "accession" in capsys.readouterr().out
    assert Warehouse(spark, tmp_path).documents(TARGETS).count() > 1


def test_streaming_job_stops_after_processing_available_data(
    spark, small_release, tmp_path
):
    line = make_staged_line(1, "activities", activity_id=1, standard_type="new")
    write_lines(tmp_path / "inbox" / "a.parquet", [line])
    options = ["--output", str(tmp_path), "--release", small_release]
    cli.main(["stream_activity_facet", str(tmp_path / "inbox"), *options])
    chart_df = Warehouse(spark, tmp_path).table("activity_facet/chart").read()
    assert_rows(chart_df.where("standard_type = 'new'"), [("new", 1, 0)])
