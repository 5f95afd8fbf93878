"""Streaming alerts that evaluate a saved cross-collection search on each incoming activity."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linked_facets.catalog import ACTIVITIES
from linked_facets.operators import validation
from linked_facets.operators.filters import Range, Term, bool_filter, term_filter
from linked_facets.operators.frames import cached
from linked_facets.operators.joins import Salting, fits_broadcast, lookup_join
from linked_facets.sources.release import Release
from linked_facets.sources.scratch import materialize
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming.lines import create_checkpointed_writer

_ACTIVITY_COLUMNS = ["line_no", "activity_id", "molregno", "standard_value"]
_HIT_SCHEMA = (
    "line_no bigint, activity_id bigint, molregno bigint, standard_value double, "
    "tid bigint, target_name string"
)


def emit_potent_hits(
    lines: DataFrame,
    release: Release,
    warehouse: Warehouse,
    target_type: str = "SINGLE PROTEIN",
    max_nanomolar: float = 1000.0,
) -> DataStreamWriter:
    """Store each line that reports a potent activity against `target_type`, exactly once.

    Assays and targets come from `release`. The hits table is the job's only state: each batch
    inserts the line numbers not yet stored, reading only the affected key ranges.
    """
    targets_df = term_filter(release["target_dictionary"], "target_type", [target_type])
    assays_df = materialize(
        lookup_join(
            release["assays"].select("assay_id", "tid"),
            targets_df.selectExpr("tid", "pref_name AS target_name"),
            "tid",
        )
    )
    potent_df = bool_filter(
        validation.accepted(
            validation.validate_collection_lines(lines, ACTIVITIES),
            ACTIVITIES,
            "line_no",
        ),
        [
            Term("standard_units", ["nM"]),
            Range("standard_value", 0, max_nanomolar, include_low=False),
        ],
    ).select(*_ACTIVITY_COLUMNS, "assay_id")
    table = hits_table(warehouse)
    table.create(_HIT_SCHEMA)

    def append_new_hits(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            if not deduplicated_df.count():
                return
            lookup_df = assays_df
            if not fits_broadcast(assays_df):
                # The batch size is now known, so a small batch filters the assays without a shuffle.
                lookup_df = assays_df.join(
                    deduplicated_df.select("assay_id").distinct(),
                    "assay_id",
                    "left_semi",
                )
            salting = Salting(deduplicated_df, "line_no")
            hits_df = lookup_join(
                deduplicated_df, lookup_df, "assay_id", salting=salting
            ).drop("assay_id")
            table.upsert(
                hits_df.join(table.read_keys(deduplicated_df), "line_no", "left_anti")
            )

    return create_checkpointed_writer(potent_df, warehouse, "potent_hits").foreachBatch(
        append_new_hits
    )


def hits_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of all hits emitted so far."""
    return warehouse.table("potent_hits", ["line_no"])
