"""Loading a later release that arrives as JSON lines. `source` holds `staged_lines.parquet`.

Rows with equal `line_no` are one line. Of the accepted lines with one key, the highest `line_no`
wins as a whole document, and a refused line never displaces an accepted one.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    COLLECTIONS,
    MOLECULES,
    TARGETS,
    get_collection,
)
from linked_facets.operators import validation
from linked_facets.operators.frames import (
    create_small_dataframe,
    repartition_for_parallelism,
    union_all,
)
from linked_facets.operators.mapping import with_stored_version
from linked_facets.operators.profiles import collection_counts
from linked_facets.operators.undeclared import (
    UNDECLARED,
    infer_fields,
    with_undeclared_values,
)
from linked_facets.plans.entities import activities_view
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources import bulk
from linked_facets.sources.release import Release, scan_staged_lines
from linked_facets.sources.scratch import materialize
from linked_facets.sources.store import COMPRESSION
from linked_facets.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Extracted fields whose types a search index infers from their values (dynamic mapping).
DYNAMIC_FIELDS = {
    ASSAYS: (
        "assay_test_type",
        "assay_strain",
        "assay_tissue",
        "assay_subcellular_fraction",
    ),
    TARGETS: ("accession",),
}


def quarantine_staged_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate staged lines and quarantine rejected ones with their reason and invalid fields."""
    validated_df = validation.validate_lines(
        _read_staged_lines(spark, source), COLLECTIONS
    )
    results_df = materialize(
        validation.drop_accepted_raw_text(validated_df).drop(
            *(spec.name for spec in COLLECTIONS)
        )
    )
    warehouse = Warehouse(spark, output)
    n_rejected = _quarantine_rejected_lines(warehouse, results_df, "staged_lines")
    n_accepted = results_df.where("reason IS NULL").select("line_no").distinct().count()
    log.info("staged lines: %d accepted, %d refused", n_accepted, n_rejected)
    quarantine = warehouse.refused("staged_lines")
    quarantine.annotate(accepted=n_accepted, refused=n_rejected)
    return quarantine.read()


def load_staged_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the staged lines as the five collections and return a reconciliation report.

    The lines are read and parsed once. The report has one row per collection name in the input,
    including unknown names; `n_replaced` counts accepted lines superseded by a later line.
    """
    warehouse = Warehouse(spark, output)
    validated_df = _validate_and_quarantine(
        warehouse, _read_staged_lines(spark, source)
    )

    def publish_collection(spec: CollectionSpec) -> tuple[str, DataFrame]:
        return spec.name, warehouse.publish(
            spec, _get_latest_documents(validated_df, spec)
        )

    counts_df = collection_counts(
        dict(run_concurrently(spark, publish_collection, COLLECTIONS))
    )
    lines = validated_df.selectExpr(
        "collection", "line_no", "reason IS NULL AS is_accepted"
    ).distinct()
    return (
        union_all([lines, counts_df], fill_missing=True)
        .groupBy("collection")
        .agg(
            F.expr("count(line_no) AS n_lines"),
            F.expr("count_if(is_accepted) AS n_accepted"),
            F.expr("count_if(NOT is_accepted) AS n_refused"),
            F.expr("nvl(sum(n_documents), 0) AS n_documents"),
        )
        .where("n_lines > 0")
        .selectExpr("*", "n_accepted - n_documents AS n_replaced")
    )


def load_dynamic_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the staged lines with their undeclared fields, and return those fields as stored.

    Each document stores the undeclared fields of its latest line in the `undeclared` column, with
    strings typed as keywords. `operators/undeclared.py` assigns their field names. Undeclared
    fields never cause a line to be rejected.
    """
    warehouse = Warehouse(spark, output)
    validated_df = _validate_and_quarantine(
        warehouse, _read_staged_lines(spark, source), keep_undeclared=True
    )

    def publish_collection(spec: CollectionSpec) -> DataFrame:
        table = warehouse.collection(spec)
        table.replace(_get_latest_documents(validated_df, spec, UNDECLARED))
        return table.read().selectExpr(
            f"'{spec.name}' AS collection",
            f"{spec.key} AS doc_key",
            f"inline({UNDECLARED})",
        )

    return union_all(run_concurrently(spark, publish_collection, COLLECTIONS))


def merge_staged_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged lines into the five collections, each atomically, and return the counts."""
    return merge_staged_batch(
        Warehouse(spark, output), scan_staged_lines(spark, source)
    )


def merge_staged_batch(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert staged lines with their undeclared fields, and add rejected lines to the quarantine.

    `n_documents` counts the documents written. It excludes those superseded by a later line that
    arrived in an earlier batch.
    """
    validated_df = _parse_lines(
        repartition_for_parallelism(lines), keep_undeclared=True
    )
    rejected_df = validation.refused(
        validated_df.where("part = 'refused'"), "line_no"
    ).distinct()
    quarantine = warehouse.refused("staged_lines", ["line_no"])
    (quarantine.upsert if quarantine.exists() else quarantine.replace)(rejected_df)

    def upsert_collection(spec: CollectionSpec) -> tuple[str, int]:
        table = warehouse.mergeable(spec)
        latest_df = _get_latest_documents(validated_df, spec, "written_at", UNDECLARED)
        return spec.name, table.upsert(table.padded(latest_df))

    upsert_counts = run_concurrently(warehouse.spark, upsert_collection, COLLECTIONS)
    return create_small_dataframe(
        warehouse.spark, upsert_counts, "collection string, n_documents bigint"
    )


def read_staged_molecules(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest staged version of each molecule as typed columns, with its `line_no`.

    A multi-valued field may arrive as null, a scalar or an array; it becomes a sorted list.
    """
    return validation.latest_documents(
        _read_validated_lines(spark, source, MOLECULES), MOLECULES
    )


def discover_undeclared_fields(spark: SparkSession, source: str) -> DataFrame:
    """Find the fields of staged documents that are not in their mapping, and infer their types."""
    declared_specs = [
        spec.without(DYNAMIC_FIELDS.get(spec, ())) for spec in COLLECTIONS
    ]
    return infer_fields(_read_staged_lines(spark, source), declared_specs)


def bulk_load_actions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    chunk_size: int = bulk.CHUNK_SIZE,
) -> DataFrame:
    """Write the staged documents as chunked bulk actions for a search index, and read them back."""
    location = Warehouse(spark, output).path("bulk_actions")
    actions_df = bulk.build_bulk_actions(
        _read_staged_lines(spark, source), COLLECTIONS, chunk_size
    )
    bulk.write_bulk_actions(actions_df, location)
    return bulk.read_bulk_actions(spark, location)


def refresh_collection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    collection: str = "papers",
) -> DataFrame:
    """Overwrite one collection with its staged documents, removing any that are not staged.

    If the refresh fails at any point, readers still see the previous version.
    """
    spec = get_collection(collection)
    warehouse = Warehouse(spark, output)
    return warehouse.publish(spec, get_latest_staged_documents(source, warehouse, spec))


def upsert_activities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Atomically upsert the staged activities into the published collection by key.

    If nothing is published yet, the release's activities are published first. Returns the merged
    collection, with each document's `outcome`: 'kept', 'replaced' or 'added'. A stored document
    that a previous upsert loaded from a later line is kept. Undeclared fields are dropped.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.collection(ACTIVITIES).exists():
        warehouse.publish(ACTIVITIES, activities_view(Release(spark, source)))
    table = warehouse.mergeable(ACTIVITIES)
    updates_df = materialize(
        get_latest_staged_documents(source, warehouse, ACTIVITIES, "line_no")
    )
    join_keys = ["activity_id", "line_no"]
    outcomes_df = with_stored_version(
        updates_df.select(*join_keys),
        table.read_keys(updates_df).select("activity_id"),
        "activity_id",
    ).selectExpr(*join_keys, "if(old IS NULL, 'added', 'replaced') AS outcome")

    table.upsert(table.padded(updates_df))
    merged_df = table.read().join(materialize(outcomes_df), join_keys, "left")
    return merged_df.selectExpr(*ACTIVITIES.names, "nvl(outcome, 'kept') AS outcome")


def staged_activity_changes(spark: SparkSession, source: str) -> DataFrame:
    """Preview which activities the staged lines would add or change, and which fields differ."""
    stored_df = Release(spark, source)["activities"]
    staged_df = validation.latest_documents(
        _read_validated_lines(spark, source, ACTIVITIES), ACTIVITIES
    )
    joined_df = with_stored_version(materialize(staged_df), stored_df, "activity_id")

    compare_columns = sorted(set(stored_df.columns) - {"activity_id"})
    diff_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in compare_columns
    )
    return joined_df.selectExpr(
        "*",
        f"if(old IS NULL, array(), array_compact(array({diff_sql}))) AS changed_fields",
    ).selectExpr(
        "activity_id",
        "line_no",
        "CASE WHEN old IS NULL THEN 'added' WHEN size(changed_fields) = 0 THEN 'unchanged' "
        "ELSE 'changed' END AS change",
        "changed_fields",
    )


def get_latest_staged_documents(
    source: str, warehouse: Warehouse, spec: CollectionSpec, *extra_columns: str
) -> DataFrame:
    """Return a collection's latest staged document per key, and quarantine its rejected lines."""
    validated_df = materialize(
        validation.drop_accepted_raw_text(
            _read_validated_lines(warehouse.spark, source, spec)
        )
    )
    n_rejected = _quarantine_rejected_lines(
        warehouse, validated_df, f"staged_{spec.name}"
    )
    log.info("staged %s: %d lines refused", spec.name, n_rejected)
    return validation.latest_documents(validated_df, spec).select(
        *spec.names, *extra_columns
    )


def _read_staged_lines(spark: SparkSession, source: str) -> DataFrame:
    return repartition_for_parallelism(scan_staged_lines(spark, source)).drop(
        "written_at"
    )


def _read_validated_lines(
    spark: SparkSession, source: str, spec: CollectionSpec
) -> DataFrame:
    return validation.validate_collection_lines(_read_staged_lines(spark, source), spec)


def _validate_and_quarantine(
    warehouse: Warehouse, lines: DataFrame, keep_undeclared: bool = False
) -> DataFrame:
    validated_df = _parse_lines(lines, keep_undeclared)
    _quarantine_rejected_lines(
        warehouse, validated_df.where("part = 'refused'"), "staged_lines"
    )
    return validated_df


def _parse_lines(lines: DataFrame, keep_undeclared: bool) -> DataFrame:
    """Parse the lines once and materialize them partitioned by `part` (collection or 'refused')."""
    validated_df = validation.validate_lines(lines, COLLECTIONS)
    if keep_undeclared:
        validated_df = with_undeclared_values(validated_df, COLLECTIONS)
    validated_df = validation.drop_accepted_raw_text(validated_df)
    labeled_df = validated_df.selectExpr(
        "*", "nvl2(reason, 'refused', collection) part"
    )
    return materialize(labeled_df, "part", compression=COMPRESSION)


def _get_latest_documents(
    validated_df: DataFrame, spec: CollectionSpec, *extra_columns: str
) -> DataFrame:
    return validation.latest_documents(
        validated_df.where(f"part = '{spec.name}'"), spec, *extra_columns
    )


def _quarantine_rejected_lines(
    warehouse: Warehouse, validated_df: DataFrame, name: str
) -> int:
    rejected_df = validation.refused(validated_df, "line_no").distinct()
    return warehouse.refused(name, ["line_no"]).replace(rejected_df)
