"""Adapters that let jobs read a warehouse's published collections in place of a release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    COLLECTIONS,
    MOLECULES,
    ROOT_TABLES,
    SOURCE_TABLES,
    TARGETS,
)
from linked_facets.operators.selection import Collections
from linked_facets.plans.entities import DerivedCollections, extract, molecule_values
from linked_facets.schema import CollectionSpec, FieldType
from linked_facets.sources.release import Release, Source, open_release
from linked_facets.sources.warehouse import Warehouse


class PublishedTables:
    """A source-table view of a warehouse's current documents, including merged and streamed ones.

    Documents store child values only as sets, so each child table has just the columns that can be
    reconstructed from one such set. Each target is treated as its own single component.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def __getitem__(self, table: str) -> DataFrame:
        for spec in COLLECTIONS:
            if table == ROOT_TABLES[spec.name]:
                fields = SOURCE_TABLES[table]
                year_columns = {
                    f.name: F.year(f.name).cast("bigint")
                    for f in fields
                    if f.type is FieldType.YEAR
                }
                return self.warehouse.documents(
                    spec, [f.name for f in fields]
                ).withColumns(year_columns)

        match table:
            case "drug_indication":
                return self._rows(
                    MOLECULES, "molregno", "explode(efo_term) AS efo_term"
                )
            case "compound_records":
                return self._rows(
                    MOLECULES, "molregno", "explode(compound_doc_id) AS doc_id"
                )
            case "target_components":
                return self._rows(TARGETS, "tid", "tid AS component_id", "accession")
            case "entity_synonyms":
                return self._rows(
                    TARGETS, "tid AS component_id", "explode(synonyms) AS synonym"
                )
        raise ValueError(f"the table {table} can't be told from published documents")

    def _rows(self, spec: CollectionSpec, *columns: str) -> DataFrame:
        return self.warehouse.documents(spec).selectExpr(*columns)


SourceTables = Release | PublishedTables


def open_tables(spark: SparkSession, source: Source | Warehouse) -> SourceTables:
    """Open the tables of a release, or a source-table view of a warehouse's published documents."""
    return (
        PublishedTables(source)
        if isinstance(source, Warehouse)
        else open_release(spark, source)
    )


def get_collections(tables: SourceTables) -> Collections:
    """Return the warehouse's published collections, or collections derived from the release."""
    return (
        tables.warehouse
        if isinstance(tables, PublishedTables)
        else DerivedCollections(tables)
    )


def open_collections(spark: SparkSession, source: Source | Warehouse) -> Collections:
    """Open a release or warehouse and return its collections; see `get_collections`."""
    return get_collections(open_tables(spark, source))


def select_collection_fields(
    tables: SourceTables, spec: CollectionSpec, fields: Sequence[str]
) -> DataFrame:
    """Select fields from all documents. For a release, this includes ones an import would reject."""
    if isinstance(tables, PublishedTables):
        return tables.warehouse.documents(spec, fields)
    return extract(tables, spec.only(fields))


def select_molecule_field(tables: SourceTables, field: str) -> DataFrame:
    """Select `molregno` and a field to chart, without collecting release child rows into arrays."""
    if isinstance(tables, PublishedTables):
        return tables.warehouse.documents(MOLECULES, [field])
    return molecule_values(tables, field)
