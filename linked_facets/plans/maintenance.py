"""Warehouse maintenance: release sync, layout optimization and snapshot restore."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import COLLECTIONS, get_collection
from linked_facets.functions.text import ANALYZER_SETTINGS
from linked_facets.operators.differences import sync_table
from linked_facets.operators.frames import union_all
from linked_facets.operators.z_order import cluster_table, with_block_ids
from linked_facets.plans.entities import DerivedCollections
from linked_facets.plans.publishing import (
    build_collection,
    value_count_sql,
    publish_extract,
    read_published_json,
    store_rejected_rows,
)
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources.release import Source, open_release
from linked_facets.sources.scratch import materialized
from linked_facets.sources.snapshot import Snapshot, get_staged_schema
from linked_facets.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def sync_release(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Sync the five collections with a full release, writing only the differences.

    The collections end up with the documents that an import would publish, so previously merged
    data that is not in the release is deleted. Unlike with an import, unchanged key ranges keep
    their files and the text indexes analyze only the changed text. Each collection is updated
    atomically, and an interrupted job can safely be rerun.

    Returns `collection`, `doc_key` and `change` for each document 'added', 'changed' or 'removed'.
    """
    release = open_release(spark, source)
    warehouse = Warehouse(spark, output)
    release.delivered_tables()

    def sync_collection(spec: CollectionSpec) -> DataFrame:
        store_rejected_rows(release, warehouse, spec)
        with materialized(
            DerivedCollections(release).documents(spec), "zstd"
        ) as documents:
            changes = sync_table(warehouse.mergeable(spec), documents)
        return changes.selectExpr(
            f"'{spec.name}' AS collection", f"{spec.key} AS doc_key", "change"
        )

    return union_all(run_concurrently(spark, sync_collection, COLLECTIONS))


def optimize_collection_layout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    collection: str = "activities",
    fields: Sequence[str] = ("standard_type", "molregno", "standard_value"),
) -> DataFrame:
    """Z-order a published collection by `fields` so that a filter on any of them skips most data.

    The collection is published first if it does not exist. Later imports and merges preserve the
    layout. Returns each document's key and `fields` as read back, with its row group as `block`.
    """
    spec = get_collection(collection)
    warehouse = Warehouse(spark, output)
    output_columns = dict.fromkeys([spec.only(fields).key, *fields])
    table = warehouse.collection(spec)
    if not table.exists():
        build_collection(open_release(spark, source), warehouse, spec)
    cluster_table(table, fields)
    return with_block_ids(table).select(*output_columns, "block")


def restore_collections(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the collections from the snapshot at `source`, using the snapshot's schemas.

    An incomplete snapshot raises `IncompleteSnapshot` before anything is written. Returns each of
    its documents as read back, with the `outcome` 'published' or 'refused'.
    """
    snapshot = Snapshot(spark, source)
    warehouse = Warehouse(spark, output)
    snapshot.verify()

    def restore_collection(spec: CollectionSpec) -> None:
        analyzers = snapshot.analyzers[spec.name]
        if any(
            ANALYZER_SETTINGS.get(name) != settings
            for name, settings in analyzers.items()
        ):
            log.warning(
                "%s was exported with other analyzers; searches may differ", spec.name
            )
        path = snapshot.path(spec)
        n_lines = snapshot.sizes[spec.name]
        n_restored = publish_extract(
            warehouse, spec, path, n_lines, analyzers=analyzers
        )
        log.info("%s: %d of %d documents restored", spec.name, n_restored, n_lines)

    run_concurrently(spark, restore_collection, snapshot.specs)
    return document_outcomes(warehouse, snapshot.specs)


def document_outcomes(
    warehouse: Warehouse, specs: Sequence[CollectionSpec]
) -> DataFrame:
    """Return every document published or rejected by an import or restore, as a JSON string."""

    def read_rejected(spec: CollectionSpec) -> DataFrame:
        rejected_lines = warehouse.refused(spec.name).read()
        parsed_df = rejected_lines.select(
            "line", F.inline(F.array(F.from_json("line", get_staged_schema(spec))))
        )
        return parsed_df.selectExpr(
            f"'{spec.name}' AS collection",
            f"`{spec.key}` AS doc_key",
            "'refused' AS outcome",
            "line AS document",
            f"{value_count_sql(spec)} AS n_values",
        )

    published_df = read_published_json(warehouse, specs).selectExpr(
        "*", "'published' AS outcome"
    )
    return union_all([*map(read_rejected, specs), published_df])
