"""Command-line interface: each job and stream is a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from linked_facets.plans import (
    charts,
    dashboards,
    exploration,
    indexes,
    listings,
    maintenance,
    navigation,
    networks,
    potency,
    predictions,
    publishing,
    quality,
    staged,
    text_search,
)
from linked_facets.plans.entities import activities_view
from linked_facets.session import session_builder
from linked_facets.sources.normalized import NormalizedRelease
from linked_facets.sources.release import FORMATS, Release
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming.activity_facet import ActivityFacet
from linked_facets.streaming.alerts import emit_potent_hits
from linked_facets.streaming.documents import load_documents
from linked_facets.streaming.lines import read_line_stream
from linked_facets.streaming.progress import track_progress

JOB_MODULES = (
    publishing,
    staged,
    maintenance,
    quality,
    text_search,
    indexes,
    listings,
    navigation,
    charts,
    dashboards,
    exploration,
    potency,
    networks,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `JOB_MODULES` that take `(spark, source, ...)`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linked_facets").setLevel(logging.INFO)
    options.run(
        session_builder(f"linked-facets {options.command}").getOrCreate(), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linked-facets",
        description="Build, publish and explore linked bioactivity collections.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in discover_jobs().items():
        _configure_job_command(_add_command(subparsers, name, job), job)
    for name, stream in [
        ("stream_load_documents", load_documents),
        ("stream_load_progress", track_progress),
        ("stream_activity_facet", ActivityFacet),
        ("stream_related_filter", emit_potent_hits),
    ]:
        _configure_stream_command(_add_command(subparsers, name, stream), stream)
    return parser


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(handler)
    return subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )


def _add_format_arguments(
    command: argparse.ArgumentParser, may_be_published: bool = False
) -> None:
    formats = [
        *FORMATS,
        "normalized",
        "normalized-parquet",
        *(["warehouse"] if may_be_published else []),
    ]
    command.add_argument(
        "--format", choices=formats, default="parquet", help="of the input"
    )
    command.add_argument(
        "--id-column", default="public_id", help="as a normalized dump names it"
    )


def _open(
    spark: SparkSession, location: str, options: argparse.Namespace
) -> Release | Warehouse:
    if options.format == "warehouse":
        return Warehouse(spark, location)
    if options.format == "normalized":
        return NormalizedRelease(spark, location, options.id_column)
    if options.format == "normalized-parquet":
        return NormalizedRelease(spark, location, options.id_column, "parquet")
    return Release(spark, location, options.format)


def _configure_job_command(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, source_parameter, *parameters = inspect.signature(job).parameters.values()
    command.add_argument("source", help="where the input lies")
    if Release in get_args(source_parameter.annotation):
        _add_format_arguments(
            command, may_be_published=Warehouse in get_args(source_parameter.annotation)
        )
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output":
            command.add_argument(
                flag, required=True, help="the warehouse to publish to"
            )
        elif isinstance(default, tuple):
            command.add_argument(
                flag, nargs="*", default=default, help="default: %(default)s"
            )
        else:
            converter = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            command.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
    command.add_argument(
        "--save", metavar="FOLDER", help="write the result here, as Parquet"
    )
    command.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or print this many"
    )
    command.set_defaults(run=_run_job, job=job, parameters=[p.name for p in parameters])


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    source = (
        _open(spark, options.source, options) if "format" in options else options.source
    )
    job_kwargs = {name: getattr(options, name) for name in options.parameters}
    result_df = options.job(spark, source, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)


def _configure_stream_command(
    command: argparse.ArgumentParser, stream: Callable
) -> None:
    command.add_argument(
        "inbox", help="the folder in which Parquet files of staged lines arrive"
    )
    command.add_argument(
        "--output", required=True, help="the warehouse to keep current"
    )
    if stream in (ActivityFacet, emit_potent_hits):
        command.add_argument(
            "--release", required=True, help="the release that the lines revise"
        )
        _add_format_arguments(command)
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say; otherwise stop when caught up",
    )
    command.set_defaults(run=_run_stream, stream=stream)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    lines_df = read_line_stream(spark, options.inbox)
    warehouse = Warehouse(spark, options.output)
    release = _open(spark, options.release, options) if "release" in options else None
    if options.stream is ActivityFacet:
        writer = ActivityFacet(warehouse).follow(lines_df, activities_view(release))
    elif options.stream is emit_potent_hits:
        writer = emit_potent_hits(lines_df, release, warehouse)
    else:
        writer = options.stream(lines_df, warehouse)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
