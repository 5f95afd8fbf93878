"""Jobs that stage, validate and publish a database release as collections."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    COLLECTIONS,
    MOLECULES,
    PAPERS,
    ROOT_TABLES,
    SOURCE_TABLES,
    TARGETS,
)
from linked_facets.functions.values import is_finite
from linked_facets.operators import validation
from linked_facets.operators.denormalize import left_lookup, project
from linked_facets.operators.frames import create_small_dataframe, union_all
from linked_facets.operators.mapping import load_with_rejects
from linked_facets.operators.profiles import aggregate_and_unpivot
from linked_facets.plans.entities import DerivedCollections, extract
from linked_facets.schema import CollectionSpec, Field, FieldType
from linked_facets.session import run_concurrently
from linked_facets.sources import bulk
from linked_facets.sources.ndjson import (
    Extract,
    to_json_line,
    compute_lines_per_file,
    materialize_once,
    read_lines,
    read_ndjson,
    preview_keys,
)
from linked_facets.sources.release import Release, Source, open_release, scan_dump
from linked_facets.sources.snapshot import Snapshot, write_snapshot
from linked_facets.sources.store import KeyPreview, create_load_session
from linked_facets.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_release(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import a release into the five published collections and report the counts for each.

    `extracted` documents were staged; of these, `loaded` were published and `failed` were rejected
    for an invalid year. `source_rows` also counts the assays dropped for an unknown code.
    """
    return run_import(open_release(spark, source), Warehouse(spark, output)).drop(
        "action"
    )


def run_import(release: Release, warehouse: Warehouse) -> DataFrame:
    """Stage, validate and publish every collection. Safe to rerun after any failure.

    The report's `action` says whether the collection's extract was 'reused' or 'rebuilt'. A release
    with a missing table or column fails before anything is written.
    """
    release.delivered_tables()
    spark = release.spark
    origin = release.fingerprint()

    def import_collection(spec: CollectionSpec) -> tuple:
        staged = _stage_collection(release, warehouse, spec, origin)
        n_loaded = publish_extract(warehouse, spec, staged.path, staged.lines)
        n_rejected = warehouse.refused(spec.name).count()
        log.info("%s: %d documents loaded, %d refused", spec.name, n_loaded, n_rejected)
        action = "reused" if staged.reused else "rebuilt"
        n_source_rows = release.count(ROOT_TABLES[spec.name])
        return spec.name, action, n_source_rows, staged.lines, n_loaded, n_rejected

    return create_small_dataframe(
        spark,
        run_concurrently(spark, import_collection, COLLECTIONS),
        "collection string, action string, "
        "source_rows bigint, extracted bigint, loaded bigint, failed bigint",
    )


def stage_collections(
    release: Release,
    warehouse: Warehouse,
    specs: Sequence[CollectionSpec] = COLLECTIONS,
) -> list[Extract]:
    """Extract collections to JSON Lines, reusing complete extracts of the same release."""
    origin = release.fingerprint()
    return run_concurrently(
        release.spark,
        lambda spec: _stage_collection(release, warehouse, spec, origin),
        specs,
    )


def write_staging_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stage the five collections as JSON Lines and read every line back.

    Each line is returned with its document key, field count and null count.
    """
    extracts = stage_collections(open_release(spark, source), Warehouse(spark, output))
    return union_all(
        read_lines(spark, staged.path, spec)
        .selectExpr("*", "from_json(line, 'map<string, string>') AS fields")
        .selectExpr(
            "collection",
            f"bigint(fields['{spec.key}']) AS doc_key",
            "line",
            "bigint(size(fields)) AS n_fields",
            "bigint(size(fields) - size(array_compact(map_values(fields)))) AS n_null",
        )
        for spec, staged in zip(COLLECTIONS, extracts)
    )


def release_to_bulk_actions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    chunk_size: int = bulk.CHUNK_SIZE,
) -> DataFrame:
    """Stage the five collections, write them as chunked, gzipped bulk actions, and read them back.

    Documents that an import would reject are included; the search index validates them itself.
    `n_null` is the number of null fields in each document.
    """
    warehouse = Warehouse(spark, output)
    extracts = stage_collections(open_release(spark, source), warehouse)
    lines = union_all(
        read_lines(spark, e.path, spec) for spec, e in zip(COLLECTIONS, extracts)
    )
    location = warehouse.path("release_actions")
    chunked_actions = bulk.build_bulk_actions(lines, COLLECTIONS, chunk_size)
    counts = bulk.write_bulk_actions(chunked_actions, location, gzipped=True)
    for spec in COLLECTIONS:
        log.info("%s: %d actions", spec.name, counts.get(spec.name, 0))
    actions = bulk.read_bulk_actions(spark, location)
    values_sql = "map_values(from_json(_source, 'map<string, string>'))"
    null_count_sql = (
        f"bigint(size(filter({values_sql}, value -> value IS NULL))) AS n_null"
    )
    return actions.selectExpr(
        "_index", "_type", "_id", "_source", null_count_sql, "chunk_no"
    )


def publish_extract(
    warehouse: Warehouse, spec: CollectionSpec, path: str, n_lines: int, **notes
) -> int:
    """Publish an extract's valid lines and store the rejected ones, parsing each line only once."""

    def store_rejected(df: DataFrame) -> int:
        return warehouse.refused(spec.name).replace(validation.refused(df))

    spark = create_load_session(warehouse.spark)
    rows = validation.drop_accepted_raw_text(read_ndjson(spark, path, spec)).selectExpr(
        *validation.document_fields(spec), *validation.VALIDATION_COLUMNS
    )
    table = warehouse.collection(spec)
    preview = KeyPreview(preview_keys(spark, path, spec), n_lines)
    return table.replace_where(
        rows, "reason IS NULL", spec.names, store_rejected, preview, **notes
    )


def value_count_sql(spec: CollectionSpec) -> str:
    """Return SQL that counts a document's non-null scalar values and array elements."""

    def field_count_sql(field: Field) -> str:
        if field.is_list:
            return f"nvl(array_size(`{field.name}`), 0)"
        return f"int(`{field.name}` IS NOT NULL)"

    return f"bigint({' + '.join(map(field_count_sql, spec.fields))})"


def read_published_json(
    warehouse: Warehouse, specs: Sequence[CollectionSpec] = COLLECTIONS
) -> DataFrame:
    """Return every published `document` as a JSON string, with its value count."""

    def serialize_collection(spec: CollectionSpec) -> DataFrame:
        documents = warehouse.documents(spec)
        finite_columns = {
            field.name: F.when(is_finite(field.name), F.col(field.name))
            for field in spec.fields
            if field.type is FieldType.DOUBLE
        }
        return documents.withColumns(finite_columns).select(
            F.lit(spec.name).alias("collection"),
            F.col(spec.key).alias("doc_key"),
            to_json_line(documents).alias("document"),
            F.expr(value_count_sql(spec)).alias("n_values"),
        )

    return union_all(map(serialize_collection, specs))


def build_collection(
    release: Release, warehouse: Warehouse, spec: CollectionSpec
) -> DataFrame:
    """Publish one collection directly from the source tables and read it back."""
    store_rejected_rows(release, warehouse, spec)
    return warehouse.publish(spec, DerivedCollections(release).documents(spec))


def store_rejected_rows(
    release: Release, warehouse: Warehouse, spec: CollectionSpec
) -> None:
    """Store the release rows that fail a collection's validation, with the rejection reason.

    Only root table values can cause a rejection, so only the root row is stored. This avoids
    aggregating the child tables a second time.
    """
    root_spec = spec.only(field.name for field in SOURCE_TABLES[ROOT_TABLES[spec.name]])
    rejected = load_with_rejects(
        extract(release, root_spec), root_spec
    ).refused.selectExpr(
        f"'{spec.name}' AS collection",
        "reason",
        "bad_fields",
        f"to_json(struct({', '.join(root_spec.names)}), map('ignoreNullFields', 'false')) AS line",
    )
    log.info(
        "%s: %d rows refused", spec.name, warehouse.refused(spec.name).replace(rejected)
    )


def build_activities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish every measurement, flagged if its comment says that the molecule was inactive."""
    return build_collection(
        open_release(spark, source), Warehouse(spark, output), ACTIVITIES
    )


def build_assays(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the assays with known type and relationship codes, decoding both."""
    return build_collection(
        open_release(spark, source), Warehouse(spark, output), ASSAYS
    )


def build_molecules(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each molecule with its properties, names, indications, papers and sources."""
    return build_collection(
        open_release(spark, source), Warehouse(spark, output), MOLECULES
    )


def build_papers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the papers with their year as a date, rejecting years that are not four digits."""
    return build_collection(
        open_release(spark, source), Warehouse(spark, output), PAPERS
    )


def build_targets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each target with its components' synonyms and one protein accession."""
    return build_collection(
        open_release(spark, source), Warehouse(spark, output), TARGETS
    )


def ingest_release_dump(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest a SQLite release dump into typed tables and return per-column statistics.

    The output can be read as a release of format 'stored'. The report gives row and null counts,
    total string lengths and integer maxima, for reconciliation with the provider's figures.
    """
    tables = scan_dump(spark, source)
    warehouse = Warehouse(spark, output)

    def ingest_table(name: str) -> DataFrame:
        stored_table = warehouse.table(name)
        stored_table.replace(tables[name])
        return _build_column_report(name, stored_table.read())

    return union_all(run_concurrently(spark, ingest_table, tables))


def export_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all extracted documents as a compressed snapshot and report on its fields.

    Documents that a load would reject are included. The report is built from the snapshot alone
    and gives each field's type and non-null count.
    """
    release = open_release(spark, source)
    location = Warehouse(spark, output).path("snapshot")
    write_snapshot(
        spark, {spec: extract(release, spec) for spec in COLLECTIONS}, location
    )
    snapshot = Snapshot(spark, location)
    return union_all(_build_field_report(snapshot, spec) for spec in snapshot.specs)


def activity_wide_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store a denormalized table of activities with their molecule, assay, target and paper.

    A null or dangling foreign key leaves the corresponding joined columns null.
    """
    release = open_release(spark, source)
    activity_columns = ["activity_id", "molregno", "assay_id", "doc_id"]
    activity_columns += [
        "standard_type",
        "standard_relation",
        "standard_value",
        "standard_units",
    ]
    molecules = release["molecule_dictionary"].selectExpr(
        "molregno", "pref_name AS molecule_name", "molecule_type"
    )
    targets = release["target_dictionary"].selectExpr(
        "tid", "pref_name AS target_name", "organism", "target_type"
    )
    assays = project(
        release["assays"], "assay_id", "assay_type", "confidence_score", "tid"
    )
    papers = project(release["docs"], "doc_id", "journal", "year")

    # Join targets to assays first, since there are far fewer assays than activities.
    assays_with_target = left_lookup(assays, {"tid": targets}, salt_by="assay_id")
    denormalized = left_lookup(
        project(release["activities"], *activity_columns),
        {"doc_id": papers, "molregno": molecules, "assay_id": assays_with_target},
        salt_by="activity_id",
    )
    lookup_columns = [
        name
        for lookup in (molecules, assays, targets, papers)
        for name in lookup.columns[1:]
    ]

    table = Warehouse(spark, output).table("activity_wide")
    table.replace(project(denormalized, *activity_columns, *lookup_columns))
    return table.read()


def _stage_collection(
    release: Release, warehouse: Warehouse, spec: CollectionSpec, origin: str
) -> Extract:
    spark = release.spark
    location = warehouse.staging(spec)
    lines_per_file = compute_lines_per_file(
        spark, release.count(ROOT_TABLES[spec.name])
    )
    staged = materialize_once(
        spark, lambda: extract(release, spec), location, origin, lines_per_file
    )
    log.info(
        "%s: %d lines %s",
        spec.name,
        staged.lines,
        "reused" if staged.reused else "staged",
    )
    return staged


def _build_column_report(name: str, table: DataFrame) -> DataFrame:
    row_exprs = [
        {
            "table_name": f"'{name}'",
            "column_name": f"'{column}'",
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_chars": (
                f"nvl(sum(length({column})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            ),
            "max_integer": f"max({column})" if dtype == "bigint" else "bigint(NULL)",
        }
        for column, dtype in table.dtypes
    ]
    return aggregate_and_unpivot(table, row_exprs)


def _build_field_report(snapshot: Snapshot, spec: CollectionSpec) -> DataFrame:
    expected_count = snapshot.sizes[spec.name]
    mismatch_error_sql = f"raise_error('the snapshot should hold {expected_count} documents of {spec.name}')"
    row_exprs = [
        {
            "collection": f"'{spec.name}'",
            "field": f"'{field.name}'",
            "field_type": f"'{field.type}'",
            "is_list": str(field.is_list),
            "n_documents": f"if(count(*) = {expected_count}, count(*), {mismatch_error_sql})",
            "n_filled": f"count(`{field.name}`)",
        }
        for field in spec.fields
    ]
    return aggregate_and_unpivot(snapshot.documents(spec), row_exprs)
