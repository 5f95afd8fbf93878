"""Reader for a release in the fully normalized 17-table schema.

Jobs read an 11-table schema in which small lookup tables are unioned and one-to-one tables are
joined to their parents. This module derives that schema from the one a registry publishes.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linked_facets.operators.denormalize import extend_entity, left_lookup, project
from linked_facets.operators.frames import union_all
from linked_facets.sources import filesystem
from linked_facets.sources.release import Release, scan_parquet, source_columns
from linked_facets.sources.scratch import materialize
from linked_facets.sources.sqlite import read_sqlite_tables

# Tables present in both schemas, mapped to the columns that are joined in from other tables.
_RETAINED_TABLES = {
    "activities": (),
    "assays": (),
    "molecule_dictionary": ("canonical_smiles", "description", "helm_notation"),
    "compound_properties": (),
    "compound_records": (),
    "drug_indication": (),
    "docs": (),
    "target_dictionary": (),
    "target_components": ("accession",),
}
_ADDITIONAL_TABLES = {
    "assay_type": {"assay_type": "string", "assay_desc": "string"},
    "relationship_type": {"relationship_type": "string", "relationship_desc": "string"},
    "source": {
        "src_id": "bigint",
        "src_short_name": "string",
        "src_description": "string",
    },
    "compound_structures": {"molregno": "bigint", "canonical_smiles": "string"},
    "biotherapeutics": {
        "molregno": "bigint",
        "description": "string",
        "helm_notation": "string",
    },
    "molecule_synonyms": {"molregno": "bigint", "synonyms": "string"},
    "component_synonyms": {"component_id": "bigint", "component_synonym": "string"},
    "component_sequences": {"component_id": "bigint", "accession": "string"},
}


def get_normalized_schemas(id_column: str = "public_id") -> dict[str, dict[str, str]]:
    """Return the column names and Spark types of each of the 17 normalized tables."""
    retained_schemas = {
        table: {
            id_column if name == "public_id" else name: sql_type
            for name, sql_type in source_columns(table).items()
            if name not in joined_columns
        }
        for table, joined_columns in _RETAINED_TABLES.items()
    }
    return retained_schemas | _ADDITIONAL_TABLES


class NormalizedRelease(Release):
    """A `Release` backed by normalized tables.

    Args:
        id_column: Name of the registry's ID column in the source files. Renamed to `public_id`.
        format: 'sqlite' or 'parquet'. See `Release`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        id_column: str = "public_id",
        format: str = "sqlite",
    ):
        super().__init__(spark, location, format)
        self.id_column = id_column

    def fingerprint(self, tables: Iterable[str] = ()) -> str:
        """Fingerprint all 17 tables, since most of the 11 derived tables have multiple inputs."""
        return super().fingerprint(get_normalized_schemas())

    def delivered_tables(self) -> dict[str, DataFrame]:
        """Return the 17 normalized tables. Raises if any table or column is missing."""
        return self._dump

    def _open(self, table: str) -> DataFrame:
        denormalized_df = project(self._fold(table), *source_columns(table))
        return (
            materialize(denormalized_df) if self.format == "sqlite" else denormalized_df
        )

    def _fold(self, table: str) -> DataFrame:
        tables = self._dump
        match table:
            case "code_lists":
                columns_by_table = {
                    "assay_type": ["code", "description"],
                    "relationship_type": ["code", "description"],
                    "source": ["code_id", "code", "description"],
                }
                lookup_dfs = (
                    tables[name].toDF(*columns).selectExpr("*", f"'{name}' AS code_set")
                    for name, columns in columns_by_table.items()
                )
                return union_all(lookup_dfs, fill_missing=True)
            case "entity_synonyms":
                molecule_df = tables["molecule_synonyms"].toDF("molregno", "synonym")
                component_df = tables["component_synonyms"].toDF(
                    "component_id", "synonym"
                )
                return union_all([molecule_df, component_df], fill_missing=True)
            case "molecule_dictionary":
                extension_dfs = [
                    tables["compound_structures"],
                    tables["biotherapeutics"],
                ]
                return extend_entity(tables[table], extension_dfs, "molregno")
            case "target_components":
                accession_lookup = {"component_id": tables["component_sequences"]}
                return left_lookup(tables[table], accession_lookup, salt_by="tid")
            case _:
                return tables[table]

    @cached_property
    def _dump(self) -> dict[str, DataFrame]:
        schemas = get_normalized_schemas(self.id_column)
        if self.format == "sqlite":
            tables = read_sqlite_tables(self.spark, self.location, schemas)
        else:
            paths = {
                name: filesystem.join_path(self.location, f"{name}.parquet")
                for name in schemas
            }
            tables = {
                name: scan_parquet(self.spark, paths[name], schemas[name])
                for name in schemas
            }
        return {
            name: df.withColumnRenamed(self.id_column, "public_id")
            for name, df in tables.items()
        }
