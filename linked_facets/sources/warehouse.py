"""Directory layout of the warehouse.

<location>/staging/<collection>       extracts as JSON Lines
<location>/collections/<collection>   published documents
<location>/indexes/<collection>       postings for each text field
<location>/refused/<name>             records rejected by a load, with reasons
<location>/<name>                     any other stored result
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linked_facets.operators.undeclared import (
    UNDECLARED,
    VALUES_TYPE,
    field_names,
    select_fields,
)
from linked_facets.schema import CollectionSpec, Relation
from linked_facets.sources import filesystem
from linked_facets.sources.scratch import create_scratch_folder
from linked_facets.sources.store import StoredTable, replace_collection


class Warehouse:
    """The output location for jobs. Defaults to scratch space removed when the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location) if location else create_scratch_folder(spark, "output")
        )

    def path(self, *segments: str) -> str:
        """Return a path inside the warehouse."""
        return filesystem.join_path(self.location, *segments)

    def table(
        self, name: str, key: Sequence[str] = (), order_by: str | None = None
    ) -> StoredTable:
        """Return a handle to a table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), key, order_by)

    def staging(self, spec: CollectionSpec) -> str:
        """Return the staging path for a collection's extract."""
        return self.path("staging", spec.name)

    def refused(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the quarantine table for records rejected by the named load."""
        return self.table(f"refused/{name}", key)

    def collection(
        self, spec: CollectionSpec, order_by: str | None = None
    ) -> StoredTable:
        """Return the table that stores a collection."""
        return self.table(f"collections/{spec.name}", [spec.key], order_by)

    def publish(self, spec: CollectionSpec, documents_df: DataFrame) -> DataFrame:
        """Overwrite a collection and return a DataFrame that reads the published data."""
        return replace_collection(
            documents_df, spec, self.collection(spec).folder.location
        ).read()

    def mergeable(self, spec: CollectionSpec) -> StoredTable:
        """Return a collection's table, prepared for batch or streaming upserts of staged lines.

        Documents are versioned by `line_no`, and the highest is kept regardless of merge order.
        Imported documents have no `line_no`, so any staged line supersedes them. They also have no
        undeclared values.
        """
        table = self.collection(spec, order_by="line_no")
        line_columns_ddl = (
            f"line_no bigint, written_at timestamp_ntz, {UNDECLARED} {VALUES_TYPE}"
        )
        table.create(f"{spec.ddl}, {line_columns_ddl}")
        return table

    def documents(
        self, spec: CollectionSpec, fields: Iterable[str] | None = None
    ) -> DataFrame:
        """Read published documents, selecting the key and `fields` (default: all declared)."""
        return select_fields(self.collection(spec).read(), field_names(spec, fields))

    def links(self, relation: Relation) -> DataFrame:
        """Read the left side of a relation, selecting only the document key and join key."""
        return self.documents(relation.left, [relation.left_key])
