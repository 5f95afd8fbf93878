"""Views of the five entities, denormalized from the source tables.

A view holds the documents as extracted: years are still numeric and no rows have been rejected yet.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    MOLECULES,
    PAPERS,
    PROPERTY_FIELDS,
    TARGETS,
)
from linked_facets.operators.denormalize import (
    bridge_rollup,
    extend_entity,
    flag_contains_any,
    inner_lookup,
    join_children,
    join_rollup,
    left_lookup,
    project,
    value_set,
)
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.mapping import load_with_rejects
from linked_facets.operators.undeclared import field_names, select_fields
from linked_facets.schema import CollectionSpec, Relation
from linked_facets.sources.release import Release

Tables = Release | Mapping[str, DataFrame]

# An activity is flagged as inactive if its comment contains any of these (case-insensitive).
INACTIVE_PHRASES = ("not active", "inactive")


class DerivedCollections:
    """The documents that an import would publish, computed on demand from the release."""

    def __init__(self, tables: Tables):
        self.tables = tables

    def documents(
        self, spec: CollectionSpec, fields: Iterable[str] | None = None
    ) -> DataFrame:
        """Return one row per document, reading only the source tables needed for `fields`."""
        requested_fields = field_names(spec, fields)
        validated_fields = [
            f.name for f in spec.fields if f.type.source_sql != f.type.sql
        ]
        pruned_spec = spec.only(
            {*requested_fields, *validated_fields} & set(spec.names)
        )
        load_result = load_with_rejects(extract(self.tables, pruned_spec), pruned_spec)
        return select_fields(load_result.accepted, requested_fields)

    def links(self, relation: Relation) -> DataFrame:
        """Return the document key and join key of the relation's left side.

        Molecule-to-paper links are returned as rows and are never collected into an array.
        """
        if relation.left_is_list:
            return paper_links_for_molecules(self.tables, self.documents(MOLECULES, []))
        return self.documents(relation.left, [relation.left_key])


def extract(tables: Tables, spec: CollectionSpec) -> DataFrame:
    """Return the view of a collection, with the fields listed in `spec`."""
    view_builders = {
        ACTIVITIES.name: activities_view,
        ASSAYS.name: assays_view,
        MOLECULES.name: molecules_view,
        PAPERS.name: papers_view,
        TARGETS.name: target_view,
    }
    return view_builders[spec.name](tables, spec.names)


def activities_view(
    tables: Tables, fields: Iterable[str] = ACTIVITIES.names
) -> DataFrame:
    """Return all activities, flagging those whose comment reports the molecule as inactive."""
    flagged_df = flag_contains_any(
        tables["activities"], "activity_comment", INACTIVE_PHRASES, "inactive"
    )
    return project(flagged_df, *ACTIVITIES.only(fields).names)


def assays_view(tables: Tables, fields: Iterable[str] = ASSAYS.names) -> DataFrame:
    """Return the assays with known type and relationship codes, joined to both descriptions."""
    label_columns = {
        "assay_type": "assay_desc",
        "relationship_type": "relationship_desc",
    }
    lookups = {
        code: project(
            get_code_lookup(tables, code), **{code: "code", label: "description"}
        )
        for code, label in label_columns.items()
    }
    decoded_df = inner_lookup(tables["assays"], lookups, salt_by="assay_id")
    return project(decoded_df, *ASSAYS.only(fields).names)


def molecules_view(
    tables: Tables, fields: Iterable[str] = MOLECULES.names
) -> DataFrame:
    """Return one row per molecule with its properties, names, indications, papers and sources.

    The arrays are independent sets: the nth `efo_id` may not correspond to the nth `efo_term`.
    """
    requested_fields = MOLECULES.only(fields).names
    molecules = tables["molecule_dictionary"]
    if any(field.name in requested_fields for field in PROPERTY_FIELDS):
        molecules = extend_entity(
            molecules, [tables["compound_properties"]], "molregno"
        )

    def build_set_aggs(*columns: str) -> dict:
        return {
            column: value_set(column)
            for column in columns
            if column in requested_fields
        }

    synonym_aggs = build_set_aggs("synonyms")
    indication_aggs = build_set_aggs("efo_id", "efo_term", "mesh_id", "mesh_heading")
    if "max_phase_for_ind" in requested_fields:
        indication_aggs["max_phase_for_ind"] = F.max("max_phase_for_ind")
    record_aggs = build_set_aggs(
        "compound_name",
        "compound_doc_id",
        "compound_source_description",
        "src_short_name",
    )

    children = []
    if synonym_aggs:
        children.append(
            (
                project(tables["entity_synonyms"], "molregno", synonyms="synonym"),
                synonym_aggs,
            )
        )
    if indication_aggs:
        children.append((tables["drug_indication"], indication_aggs))
    if record_aggs:
        children.append((records_with_sources(tables), record_aggs))
    return project(join_children(molecules, children, "molregno"), *requested_fields)


def molecule_values(tables: Tables, field: str) -> DataFrame:
    """Return `molregno` and one field, with indications and sources as distinct rows, not arrays."""
    if field == "efo_term":
        child_df = tables["drug_indication"]
    elif field == "src_short_name":
        child_df = records_with_sources(tables)
    else:
        return molecules_view(tables, [field])
    values_df = project(child_df, "molregno", field).dropna()
    molecule_keys = tables["molecule_dictionary"].select("molregno")
    return lookup_join(
        values_df.distinct(),
        molecule_keys,
        "molregno",
        "left_semi",
        Salting(values_df, field),
    )


def papers_view(tables: Tables, fields: Iterable[str] = PAPERS.names) -> DataFrame:
    """Return all papers, patents, books and deposited datasets."""
    return project(tables["docs"], *PAPERS.only(fields).names)


def target_view(tables: Tables, fields: Iterable[str] = TARGETS.names) -> DataFrame:
    """Return one row per target, with the synonyms and minimum accession of its components."""
    requested_fields = TARGETS.only(fields).names
    targets = tables["target_dictionary"]
    if "synonyms" in requested_fields:
        synonyms = project(
            tables["entity_synonyms"], "component_id", synonyms="synonym"
        )
        bridge = tables["target_components"]
        targets = bridge_rollup(
            targets, bridge, synonyms, ("tid", "component_id"), "synonyms"
        )
    if "accession" in requested_fields:
        accession_aggs = {"accession": F.min("accession")}
        targets = join_rollup(
            targets, tables["target_components"], "tid", accession_aggs
        )
    return project(targets, *requested_fields)


def get_code_lookup(tables: Tables, code_set: str) -> DataFrame:
    """Return the lookup table for one code set from the combined `code_lists` table."""
    return tables["code_lists"].where(F.col("code_set") == code_set)


def records_with_sources(tables: Tables) -> DataFrame:
    """Left join compound records to their sources, using the molecule schema's field names.

    Records with an unknown source have nulls in the source columns.
    """
    records = tables["compound_records"].withColumnRenamed("doc_id", "compound_doc_id")
    sources = project(
        get_code_lookup(tables, "source"),
        src_id="code_id",
        src_short_name="code",
        compound_source_description="description",
    )
    return left_lookup(records, {"src_id": sources}, salt_by="molregno")


def paper_links(tables: Tables) -> DataFrame:
    """Return one molecule-to-paper link per compound record, so duplicates are possible."""
    return project(
        tables["compound_records"], "molregno", compound_doc_id="doc_id"
    ).dropna()


def paper_links_for_molecules(tables: Tables, molecules: DataFrame) -> DataFrame:
    """Return the deduplicated `paper_links` of the given molecules."""
    links = paper_links(tables)
    molecule_keys = molecules.select("molregno")
    salting = Salting(links, "compound_doc_id")
    return lookup_join(
        links, molecule_keys, "molregno", "left_semi", salting
    ).distinct()
