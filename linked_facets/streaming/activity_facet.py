"""Incrementally maintain facet counts as documents are inserted and updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linked_facets.catalog import ACTIVITIES
from linked_facets.operators import validation
from linked_facets.operators.frames import cached
from linked_facets.operators.mapping import deduplicate_by_key, with_stored_version
from linked_facets.sources.warehouse import Warehouse
from linked_facets.streaming.lines import create_checkpointed_writer

_VERSION_COLUMNS = ["activity_id", "standard_type", "inactive", "line_no"]


class ActivityFacet:
    """Total and inactive activity counts per measurement type, maintained with signed deltas.

    Alongside the counts in `chart`, a narrow state table holds each activity's current version. It
    is used to identify newer incoming versions and to retract the counts of those they replace. A
    batch reads and rewrites only the affected key ranges.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.chart = warehouse.table("activity_facet/chart", ["standard_type"])
        self.versions = warehouse.table("activity_facet/versions", ["activity_id"])

    def follow(self, lines: DataFrame, activities_df: DataFrame) -> DataStreamWriter:
        """Seed the counts from `activities_df` if absent, and return a writer applying `lines`."""
        if not self.chart.exists():
            initial_df = activities_df.withColumn("line_no", F.lit(None).cast("bigint"))
            self.versions.replace(initial_df.select(*_VERSION_COLUMNS))
            self.chart.replace(
                _sum_counts(_to_signed_counts(self.versions.read(), +1)), batch_id=-1
            )
        validated_df = validation.validate_collection_lines(lines, ACTIVITIES)
        updates_df = validation.accepted(validated_df, ACTIVITIES, "line_no").select(
            *_VERSION_COLUMNS
        )
        return create_checkpointed_writer(
            updates_df, self.warehouse, "activity_facet"
        ).foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of versions. Safe to retry after a failure at any point.

        The counts are committed first, with the batch ID, so a replayed batch skips that step. The
        versions are committed second, because the deltas are computed against them.
        """
        with cached(
            deduplicate_by_key(batch_df, "activity_id", "line_no")
        ) as deduplicated_df:
            # Counting also gives the planner the batch's size, so it can broadcast a small one.
            if not deduplicated_df.count():
                return
            joined_df = with_stored_version(
                deduplicated_df, self.versions.read_keys(deduplicated_df), "activity_id"
            )
            with cached(
                joined_df.where("old.line_no IS NULL OR line_no > old.line_no")
            ) as newer_df:
                if self.chart.notes()["batch_id"] < batch_id:
                    deltas_df = _to_signed_counts(newer_df, +1).unionByName(
                        _to_signed_counts(newer_df.select("old.*"), -1)
                    )
                    totals_df = _sum_counts(deltas_df.unionByName(self.chart.read()))
                    self.chart.replace(totals_df, batch_id=batch_id)
                self.versions.upsert(newer_df.select(*_VERSION_COLUMNS))


def _to_signed_counts(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.where("standard_type IS NOT NULL").selectExpr(
        "standard_type", f"{sign}L AS n", f"if(inactive, {sign}L, 0L) AS n_inactive"
    )


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("standard_type").agg(
        F.expr("sum(n) AS n"), F.expr("sum(n_inactive) AS n_inactive")
    )
    return totals_df.where("n > 0")
