"""The bioactivity data model: eleven source tables, five collections and six relations."""

from linked_facets.schema import (
    CollectionSpec,
    FieldType,
    Relation,
    list_fields,
    scalar_fields,
)

LONG = FieldType.LONG
DOUBLE = FieldType.DOUBLE
BOOLEAN = FieldType.BOOLEAN
YEAR = FieldType.YEAR
KEYWORD = FieldType.KEYWORD
STANDARD = FieldType.STANDARD
ENGLISH = FieldType.ENGLISH

# Source table schemas for a release. Each column is declared with its collection field type.
SOURCE_TABLES = {
    "activities": scalar_fields(
        activity_id=LONG,
        molregno=LONG,
        assay_id=LONG,
        doc_id=LONG,
        standard_relation=KEYWORD,
        standard_value=DOUBLE,
        standard_units=KEYWORD,
        standard_flag=LONG,
        standard_type=KEYWORD,
        activity_comment=ENGLISH,
        data_validity_comment=KEYWORD,
    ),
    "assays": scalar_fields(
        assay_id=LONG,
        assay_type=KEYWORD,
        description=ENGLISH,
        assay_category=KEYWORD,
        tid=LONG,
        confidence_score=LONG,
        public_id=KEYWORD,
        doc_id=LONG,
        relationship_type=KEYWORD,
        assay_test_type=KEYWORD,
        assay_organism=KEYWORD,
        assay_strain=KEYWORD,
        assay_tissue=KEYWORD,
        assay_subcellular_fraction=KEYWORD,
    ),
    "code_lists": scalar_fields(
        code_id=LONG, code_set=KEYWORD, code=KEYWORD, description=KEYWORD
    ),
    "molecule_dictionary": scalar_fields(
        molregno=LONG,
        pref_name=KEYWORD,
        public_id=KEYWORD,
        therapeutic_flag=LONG,
        molecule_type=KEYWORD,
        chirality=LONG,
        inorganic_flag=LONG,
        polymer_flag=LONG,
        indication_class=KEYWORD,
        structure_type=KEYWORD,
        usan_year=YEAR,
        availability_type=LONG,
        canonical_smiles=KEYWORD,
        description=STANDARD,
        helm_notation=KEYWORD,
    ),
    "compound_properties": scalar_fields(
        molregno=LONG,
        acd_logd=DOUBLE,
        acd_logp=DOUBLE,
        acd_most_apka=DOUBLE,
        acd_most_bpka=DOUBLE,
        alogp=DOUBLE,
        full_mwt=DOUBLE,
        mw_freebase=DOUBLE,
        mw_monoisotopic=DOUBLE,
        psa=DOUBLE,
        qed_weighted=DOUBLE,
        aromatic_rings=LONG,
        hba=LONG,
        hba_lipinski=LONG,
        hbd=LONG,
        hbd_lipinski=LONG,
        heavy_atoms=LONG,
        num_alerts=LONG,
        num_lipinski_ro5_violations=LONG,
        num_ro5_violations=LONG,
        rtb=LONG,
        full_molformula=KEYWORD,
        molecular_species=KEYWORD,
        ro3_pass=STANDARD,
    ),
    "compound_records": scalar_fields(
        molregno=LONG, compound_name=KEYWORD, doc_id=LONG, src_id=LONG
    ),
    "drug_indication": scalar_fields(
        molregno=LONG,
        max_phase_for_ind=LONG,
        efo_id=KEYWORD,
        efo_term=KEYWORD,
        mesh_id=KEYWORD,
        mesh_heading=KEYWORD,
    ),
    "entity_synonyms": scalar_fields(molregno=LONG, component_id=LONG, synonym=KEYWORD),
    "docs": scalar_fields(
        doc_id=LONG,
        journal=KEYWORD,
        year=YEAR,
        volume=KEYWORD,
        issue=KEYWORD,
        first_page=KEYWORD,
        pubmed_id=KEYWORD,
        last_page=KEYWORD,
        doi=KEYWORD,
        public_id=KEYWORD,
        title=ENGLISH,
        authors=KEYWORD,
        abstract=ENGLISH,
        doc_type=KEYWORD,
    ),
    "target_dictionary": scalar_fields(
        tid=LONG,
        pref_name=KEYWORD,
        organism=KEYWORD,
        public_id=KEYWORD,
        target_type=KEYWORD,
    ),
    "target_components": scalar_fields(tid=LONG, component_id=LONG, accession=KEYWORD),
}

# JSON documents from a later release, in arrival order. Rows with the same line_no are duplicates.
STAGED_LINES_SCHEMA = (
    "line_no bigint, collection string, written_at timestamp_ntz, line string"
)

PROPERTY_FIELDS = SOURCE_TABLES["compound_properties"][1:]

ACTIVITIES = CollectionSpec(
    "activities",
    "activity_id",
    SOURCE_TABLES["activities"] + scalar_fields(inactive=BOOLEAN),
)
ASSAYS = CollectionSpec(
    "assays",
    "assay_id",
    SOURCE_TABLES["assays"]
    + scalar_fields(assay_desc=KEYWORD, relationship_desc=KEYWORD),
)
MOLECULES = CollectionSpec(
    "molecules",
    "molregno",
    SOURCE_TABLES["molecule_dictionary"]
    + PROPERTY_FIELDS
    + scalar_fields(max_phase_for_ind=LONG)
    + list_fields(
        synonyms=KEYWORD,
        efo_id=KEYWORD,
        efo_term=KEYWORD,
        mesh_id=KEYWORD,
        mesh_heading=KEYWORD,
        compound_name=KEYWORD,
        compound_doc_id=LONG,
        compound_source_description=KEYWORD,
        src_short_name=KEYWORD,
    ),
)
PAPERS = CollectionSpec("papers", "doc_id", SOURCE_TABLES["docs"])
TARGETS = CollectionSpec(
    "target",
    "tid",
    SOURCE_TABLES["target_dictionary"]
    + list_fields(synonyms=KEYWORD)
    + scalar_fields(accession=KEYWORD),
)

COLLECTIONS = (ACTIVITIES, ASSAYS, MOLECULES, PAPERS, TARGETS)

# Maps each collection to the source table that has one row per document.
ROOT_TABLES = {
    ACTIVITIES.name: "activities",
    ASSAYS.name: "assays",
    MOLECULES.name: "molecule_dictionary",
    PAPERS.name: "docs",
    TARGETS.name: "target_dictionary",
}

RELATIONS = (
    Relation(ACTIVITIES, "molregno", MOLECULES, "molregno"),
    Relation(ACTIVITIES, "assay_id", ASSAYS, "assay_id"),
    Relation(ACTIVITIES, "doc_id", PAPERS, "doc_id"),
    Relation(ASSAYS, "tid", TARGETS, "tid"),
    Relation(ASSAYS, "doc_id", PAPERS, "doc_id"),
    Relation(MOLECULES, "compound_doc_id", PAPERS, "doc_id"),
)


def get_collection(name: str) -> CollectionSpec:
    """Look up a collection by name."""
    for spec in COLLECTIONS:
        if spec.name == name:
            return spec
    raise ValueError(f"there is no collection {name!r}")


def get_relation(name: str) -> Relation:
    """Look up a relation by name, such as 'assays.tid'."""
    for rel in RELATIONS:
        if rel.name == name:
            return rel
    raise ValueError(f"there is no relation {name!r}")


def get_relations_from(spec: CollectionSpec) -> list[Relation]:
    """Return all relations involving a collection, oriented with that collection as `left`."""
    directed_relations = (*RELATIONS, *(rel.reversed() for rel in RELATIONS))
    return [rel for rel in directed_relations if rel.left.name == spec.name]


def relation(left: CollectionSpec, right: CollectionSpec) -> Relation:
    """Return the direct relation between two collections."""
    for rel in get_relations_from(left):
        if rel.right.name == right.name:
            return rel
    raise ValueError(f"{left.name} and {right.name} are not directly related")


def find_shortest_path(start: CollectionSpec, end: CollectionSpec) -> list[Relation]:
    """Return the shortest join path between two collections, raising if it is ambiguous."""
    paths = [[rel] for rel in get_relations_from(start)]
    while not (
        shortest_paths := [path for path in paths if path[-1].right.name == end.name]
    ):
        paths = [
            [*path, rel] for path in paths for rel in get_relations_from(path[-1].right)
        ]
    if len(shortest_paths) > 1:
        raise ValueError(
            f"several paths lead from {start.name} to {end.name}; name one"
        )
    return shortest_paths[0]
