"""Saved searches and result tables within one collection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import TARGETS
from linked_facets.operators.denormalize import (
    SEPARATOR,
    group_concat,
    first_row_per_group,
    split_multivalue,
    value_set,
)
from linked_facets.operators.facets import add_url_column
from linked_facets.operators.filters import (
    Exists,
    Match,
    Range,
    Term,
    bool_filter,
    term_filter,
)
from linked_facets.operators.frames import union_all
from linked_facets.operators.ranking import table_page
from linked_facets.plans.entities import records_with_sources
from linked_facets.plans.published import open_tables, select_collection_fields
from linked_facets.sources.release import Source, open_release, scan_table
from linked_facets.sources.warehouse import Warehouse

REGISTRY_URL = "https://registry.example/target/{}"
PROTEIN_URL = "https://proteins.example/entry/{}"


def keyword_filter_molecules(
    spark: SparkSession,
    source: Source | Warehouse,
    molecule_types: Sequence[str] = ("Small molecule", "Antibody"),
    indications: Sequence[str] = ("drusal carcinoma", "tavéric disorder, chronic"),
) -> DataFrame:
    """Find molecules of the given types with any of the given indications, listing the matches."""
    tables = open_tables(spark, source)
    molecules = term_filter(
        tables["molecule_dictionary"], "molecule_type", molecule_types
    )
    matches = (
        term_filter(tables["drug_indication"], "efo_term", indications)
        .groupBy("molregno")
        .agg(value_set("efo_term").alias("matched_terms"))
    )
    return molecules.select("molregno", "pref_name", "molecule_type").join(
        matches, "molregno"
    )


def potent_activities_in_dump(
    spark: SparkSession,
    source: str,
    max_nanomolar: float = 100.0,
    from_id: int = -(2**63),
) -> DataFrame:
    """Read potent activities directly from a release's SQLite files, without ingesting it.

    The filters are pushed down to SQLite. To read only the rows that a release added, set `from_id`
    to the first new ID.
    """
    is_potent = (F.col("standard_value") > 0) & (
        F.col("standard_value") <= max_nanomolar
    )
    predicate = (
        is_potent
        & (F.col("standard_units") == "nM")
        & (F.col("activity_id") >= from_id)
    )
    return scan_table(spark, source, "activities", "sqlite", where=predicate)


def saved_search_assays(
    spark: SparkSession,
    source: Source | Warehouse,
    min_confidence: int = 4,
    assay_types: Sequence[str] = ("B",),
    query: str = "agonist",
    excluded_organisms: Sequence[str] = ("Murella parva",),
    excluded_tissues: Sequence[str] = ("Liver",),
) -> DataFrame:
    """Find high-confidence assays that have a target and match either an assay type or the query.

    Assays with an excluded organism or tissue are dropped; a null in either does not exclude one.
    """
    matching_assays = bool_filter(
        open_tables(spark, source)["assays"],
        must=[Range("confidence_score", min_confidence), Exists("tid")],
        should=[Term("assay_type", assay_types), Match("description", query)],
        must_not=[
            Term("assay_organism", excluded_organisms),
            Term("assay_tissue", excluded_tissues),
        ],
    )
    return matching_assays.select(
        "assay_id",
        "assay_type",
        "tid",
        "confidence_score",
        "assay_organism",
        "assay_tissue",
    )


def activity_table_page(
    spark: SparkSession, source: Source | Warehouse, page: int = 3, size: int = 500
) -> DataFrame:
    """Fetch one page (1-based) of activities, sorted by value descending and then by type."""
    columns = [
        "molregno",
        "assay_id",
        "standard_type",
        "standard_relation",
        "standard_value",
    ]
    return table_page(
        open_tables(spark, source)["activities"],
        "activity_id",
        [*columns, "standard_units"],
        sort=[F.desc_nulls_last("standard_value"), F.asc_nulls_last("standard_type")],
        offset=(page - 1) * size,
        size=size,
    )


def target_links(
    spark: SparkSession,
    source: Source | Warehouse,
    registry_url: str = REGISTRY_URL,
    protein_url: str = PROTEIN_URL,
) -> DataFrame:
    """Return every target with its public registry and protein registry URLs."""
    targets = select_collection_fields(
        open_tables(spark, source), TARGETS, ["public_id", "accession"]
    )
    return with_target_links(targets, registry_url, protein_url).drop("public_id")


def with_target_links(
    targets: DataFrame, registry_url: str = REGISTRY_URL, protein_url: str = PROTEIN_URL
) -> DataFrame:
    """Add `registry_url` and `protein_url`; a target gets no URL where its identifier is missing."""
    with_registry_url = add_url_column(
        targets, "public_id", registry_url, "registry_url"
    )
    return add_url_column(with_registry_url, "accession", protein_url, "protein_url")


def split_piped_values(
    spark: SparkSession, source: Source | Warehouse, separator: str = SEPARATOR
) -> DataFrame:
    """Split sequences, comments and titles on the separator into distinct values.

    The import does not split these fields, since the separator can be part of their syntax.
    """
    tables = open_tables(spark, source)
    texts = union_all(
        tables[table].selectExpr(
            f"'{field}' AS field", f"{key} AS doc_key", f"{field} AS items"
        )
        for table, key, field in [
            ("molecule_dictionary", "molregno", "helm_notation"),
            ("activities", "activity_id", "activity_comment"),
            ("docs", "doc_id", "title"),
        ]
    )
    return split_multivalue(texts.where("items IS NOT NULL"), ["items"], separator)


def concat_compound_records(
    spark: SparkSession, source: Source, separator: str = SEPARATOR
) -> DataFrame:
    """Concatenate each molecule's records into delimited strings, keeping duplicates.

    Intended for consumers that do not support array columns.
    """
    records = records_with_sources(open_release(spark, source)).where(
        "molregno IS NOT NULL"
    )
    columns = [
        "compound_name",
        "compound_doc_id",
        "src_short_name",
        "compound_source_description",
    ]
    concatenated_df = group_concat(records, ["molregno"], columns, separator)
    return concatenated_df.withColumnRenamed("n_rows", "n_records")


def lead_indication(spark: SparkSession, source: Source) -> DataFrame:
    """Return the single indication with the highest trial phase for each molecule."""
    indications = open_release(spark, source)["drug_indication"].where(
        "molregno IS NOT NULL"
    )
    tiebreakers = map(
        F.asc_nulls_last, ["efo_term", "efo_id", "mesh_heading", "mesh_id"]
    )
    return first_row_per_group(
        indications,
        ["molregno"],
        [F.desc_nulls_last("max_phase_for_ind"), *tiebreakers],
    )
