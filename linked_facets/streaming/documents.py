"""Streaming upserts into the five collections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    COLLECTIONS,
    MOLECULES,
    PAPERS,
    TARGETS,
)
from linked_facets.operators import validation
from linked_facets.operators.frames import cached, union_all
from linked_facets.operators.undeclared import UNDECLARED, with_undeclared_values
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming.lines import create_checkpointed_writer

# The field used as the human-readable label in each collection.
LABEL_FIELDS = {
    ACTIVITIES: "standard_type",
    ASSAYS: "description",
    MOLECULES: "pref_name",
    PAPERS: "title",
    TARGETS: "pref_name",
}


def load_documents(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming lines into the collections, and quarantine each rejected line once.

    Documents are versioned by `line_no`, and the highest is kept regardless of arrival order, so
    merging a batch is idempotent. Undeclared fields are preserved.
    Previously imported collections are merged into; any line supersedes an imported document.
    """
    tables = {spec: warehouse.mergeable(spec) for spec in COLLECTIONS}
    validated_df = with_undeclared_values(
        validation.validate_lines(lines, COLLECTIONS), COLLECTIONS
    )
    validated_df = validation.drop_accepted_raw_text(validated_df)
    quarantine = warehouse.refused("staged_lines", ["line_no"])
    quarantine.create(validation.refused(validated_df, "line_no").schema)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def merge_collection(spec: CollectionSpec) -> None:
            changes_df = validation.latest_documents(
                batch_df, spec, "written_at", UNDECLARED
            )
            tables[spec].upsert(tables[spec].padded(changes_df))

        with cached(batch_df):
            quarantine.upsert(validation.refused(batch_df, "line_no").distinct())
            run_concurrently(batch_df.sparkSession, merge_collection, tables)

    return create_checkpointed_writer(
        validated_df, warehouse, "load_documents"
    ).foreachBatch(merge_batch)


def read_loaded_documents(warehouse: Warehouse) -> DataFrame:
    """Read the key, `label` and source line metadata of every streamed document."""
    return union_all(
        warehouse.collection(spec)
        .read()
        .selectExpr(
            f"'{spec.name}' AS collection",
            f"{spec.key} AS doc_key",
            "line_no",
            "written_at",
            f"{label_field} AS label",
        )
        for spec, label_field in LABEL_FIELDS.items()
    )
