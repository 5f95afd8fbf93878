"""Progress metrics for a running load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linked_facets.catalog import COLLECTIONS
from linked_facets.operators.validation import validate_lines
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming.lines import create_checkpointed_writer


def track_progress(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count accepted and rejected lines per collection and hourly `written_at` window.

    Streaming state holds the line numbers seen, for deduplication, and the running counts. Each
    batch upserts the new totals for only the windows it updated, so the write is idempotent.
    """
    validated_df = validate_lines(
        lines.where("written_at IS NOT NULL"), COLLECTIONS
    ).select("line_no", "collection", "written_at", "reason")
    counts_df = (
        validated_df.dropDuplicates(["line_no"])
        .groupBy("collection", F.window("written_at", "1 hour"))
        .agg(
            F.expr("count_if(reason IS NULL) AS n_accepted"),
            F.expr("count(reason) AS n_refused"),
        )
        .selectExpr(
            "collection", "window.start AS hour_start", "n_accepted", "n_refused"
        )
    )
    table = progress_table(warehouse)
    table.create(counts_df.schema)

    def upsert_totals(totals_df: DataFrame, _batch_id: int) -> None:
        table.upsert(totals_df)

    return (
        create_checkpointed_writer(counts_df, warehouse, "load_progress")
        .outputMode("update")
        .foreachBatch(upsert_totals)
    )


def progress_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of hourly accepted and rejected counts."""
    return warehouse.table("load_progress", ["collection", "hour_start"])
