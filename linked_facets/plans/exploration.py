"""Queries that span all five collections."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    COLLECTIONS,
    MOLECULES,
    PAPERS,
    RELATIONS,
    TARGETS,
    relation,
    get_relation,
)
from linked_facets.operators import undeclared
from linked_facets.operators.filters import Match, Range, Term, bool_filter, exclude
from linked_facets.operators.frames import union_all
from linked_facets.operators.matches import count_matches
from linked_facets.operators.relations import related_filter
from linked_facets.operators.saved_searches import with_hit_counts
from linked_facets.operators.selection import (
    AnyOf,
    Linked,
    filter_relation_chain,
    select,
)
from linked_facets.plans.published import open_collections
from linked_facets.plans.publishing import import_release
from linked_facets.plans.staged import merge_staged_documents
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources.release import Source
from linked_facets.sources.scratch import materialize
from linked_facets.sources.warehouse import Warehouse

# The facet field used to group the search hits of each collection.
FACETS = {
    PAPERS: "journal",
    ACTIVITIES: "standard_type",
    ASSAYS: "assay_organism",
    MOLECULES: "molecule_type",
    TARGETS: "target_type",
}


def narrow_linked_collections(
    spark: SparkSession,
    source: Source | Warehouse,
    since: date = date(2005, 1, 1),
    molecule_type: str = "Small molecule",
    max_nanomolar: float = 1000.0,
    min_confidence: int = 7,
    organism: str = "Hominella ficta",
) -> DataFrame:
    """Cross-filter all five dashboards and return the documents that remain in each.

    Filters propagate in both directions along the chain of papers, molecules, activities, assays
    and targets. `n_selected` is the number of documents remaining in the row's collection.
    """
    potency_filter = Range("standard_value", 0, max_nanomolar, include_low=False)
    filters = {
        PAPERS: [Range("year", since)],
        MOLECULES: [Term("molecule_type", [molecule_type])],
        ACTIVITIES: [Term("standard_units", ["nM"]), potency_filter],
        ASSAYS: [Range("confidence_score", min_confidence)],
        TARGETS: [Term("organism", [organism])],
    }
    relation_chain = list(starmap(relation, pairwise(filters)))
    return union_all(
        filtered_df.selectExpr(
            f"'{spec.name}' AS collection",
            f"{spec.key} AS doc_key",
            f"{filtered_df.count()}L AS n_selected",
        )
        for spec, filtered_df in filter_relation_chain(
            open_collections(spark, source), relation_chain, filters
        ).items()
    )


def narrow_cyclic_relations(
    spark: SparkSession,
    source: Source | Warehouse,
    relations: Sequence[str] = tuple(link.name for link in RELATIONS),
    doc_types: Sequence[str] = ("PUBLICATION", "DATASET"),
    molecule_type: str = "Small molecule",
    min_confidence: int = 4,
    target_type: str = "SINGLE PROTEIN",
) -> DataFrame:
    """Filter all five dashboards so that every enabled relation holds at once, including cycles.

    With all six relations enabled, an activity, its assay and its molecule must link to the same
    paper. Activities flagged as inactive are excluded. `n_matches` is the number of matching
    combinations that contain the document.
    """
    filters = {
        PAPERS: [Term("doc_type", doc_types)],
        MOLECULES: [Term("molecule_type", [molecule_type])],
        ACTIVITIES: [exclude(Term("inactive", [True]))],
        ASSAYS: [Range("confidence_score", min_confidence)],
        TARGETS: [Term("target_type", [target_type])],
    }
    enabled_relations = [get_relation(name) for name in relations]
    return union_all(
        counts.selectExpr(
            f"'{spec.name}' AS collection", f"{spec.key} AS doc_key", "n_matches"
        )
        for spec, counts in count_matches(
            open_collections(spark, source), enabled_relations, filters
        ).items()
    )


def narrow_by_assay_papers(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Filter all five dashboards to activities whose molecule appears in their assay's paper.

    Unlike `narrow_cyclic_relations`, this keeps activities whose own paper is missing or different.
    """
    relation_names = [
        link.name for link in RELATIONS if link != relation(ACTIVITIES, PAPERS)
    ]
    return narrow_cyclic_relations(spark, source, relation_names)


def run_saved_searches(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    searches: str = "",
) -> DataFrame:
    """Run the saved searches in a Parquet table and write each with its `hits` and `first_key`.

    See `operators/saved_searches.py` for the table schema. The path defaults to
    `saved_searches.parquet` in the output location.
    """
    warehouse = Warehouse(spark, output)
    searches_df = spark.read.parquet(
        searches or warehouse.path("saved_searches.parquet")
    )
    hits_table = warehouse.table("saved_search_hits")
    hits_table.replace(
        with_hit_counts(searches_df, open_collections(spark, source), COLLECTIONS)
    )
    return hits_table.read()


def undeclared_field_dashboards(
    spark: SparkSession,
    source: str,
    tag: str = "panel",
    min_log_potency: float = 6.5,
    batch: str = "B-17",
    dose_above: float = 10.0,
    since: date = date(2005, 1, 1),
    registry: str = "fict",
) -> DataFrame:
    """Filter a warehouse's collections on undeclared fields and compute facets for all such fields.

    Selects assays with the given tag; activities that are potent, in the given batch or linked to a
    tagged assay; molecules with a high dose; recent papers that are not open access; and targets in
    the given registry. The 'hit' panel lists their keys in `value`. See `undeclared_facets` for the
    other panels.
    """
    tag_filters = [Term(undeclared.keywords_field("tags"), [tag])]
    activity_conditions = [
        Range(undeclared.numbers_field("log_potency"), min_log_potency),
        Term(undeclared.keywords_field("batch"), [batch]),
        Linked(relation(ACTIVITIES, ASSAYS), tag_filters),
    ]
    filters = {
        ASSAYS: tag_filters,
        ACTIVITIES: [AnyOf(activity_conditions)],
        MOLECULES: [
            Range(undeclared.numbers_field("doses"), dose_above, include_low=False)
        ],
        PAPERS: [
            Range("year", since),
            exclude(Term(undeclared.booleans_field("open_access"), [True])),
        ],
        TARGETS: [Term(undeclared.keywords_field("xref.db"), [registry])],
    }

    def build_panels(spec: CollectionSpec) -> DataFrame:
        filtered_df = select(
            Warehouse(spark, source), spec, filters[spec], [undeclared.UNDECLARED]
        )
        selection = materialize(filtered_df)
        hits = selection.selectExpr(
            "'hit' panel", "'' field", f"string({spec.key}) value", "1L n"
        )
        panels_df = union_all(
            [undeclared.undeclared_facets(selection), hits], fill_missing=True
        )
        return panels_df.selectExpr(f"'{spec.name}' AS collection", "*")

    return union_all(run_concurrently(spark, build_panels, filters))


def explore_published_collections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    query: str = "selective protease",
    since: date = date(2005, 1, 1),
) -> DataFrame:
    """Import a release, merge its staged lines, then search and facet the published collections.

    See `search_papers_with_related` for the result.
    """
    warehouse = Warehouse(spark, output)
    import_release(spark, source, warehouse.location)
    merge_staged_documents(spark, source, warehouse.location)
    return search_papers_with_related(warehouse, query, since)


def search_papers_with_related(
    warehouse: Warehouse, query: str, since: date
) -> DataFrame:
    """Find recent papers whose abstract matches all query terms, plus their related documents.

    The related documents are the papers' activities, assays and molecules, and the targets of those
    assays. The 'hit' panel lists documents by key, and 'facet' counts them by their field in
    `FACETS`. In each row, `n` is the document count and `n_staged` the count from staged lines.
    """

    def read_published(spec: CollectionSpec) -> DataFrame:
        documents = warehouse.collection(spec).read()
        is_staged = "line_no IS NOT NULL" if "line_no" in documents.columns else "false"
        return documents.selectExpr("*", f"{is_staged} AS is_staged")

    def materialize_hits(
        spec: CollectionSpec, documents: DataFrame, *join_keys: str
    ) -> DataFrame:
        return materialize(
            documents.select(spec.key, FACETS[spec], "is_staged", *join_keys)
        )

    def find_related(spec: CollectionSpec, hit_spec: CollectionSpec) -> DataFrame:
        return related_filter(
            read_published(spec), hits[hit_spec], relation(spec, hit_spec)
        )

    paper_filters = [Range("year", since), Match("abstract", query, "all")]
    hits = {
        PAPERS: materialize_hits(
            PAPERS, bool_filter(read_published(PAPERS), paper_filters)
        )
    }
    hits[ASSAYS] = materialize_hits(ASSAYS, find_related(ASSAYS, PAPERS), "tid")
    for spec, hit_spec in (ACTIVITIES, PAPERS), (MOLECULES, PAPERS), (TARGETS, ASSAYS):
        hits[spec] = find_related(spec, hit_spec)

    panel_entries = union_all(
        documents.selectExpr(
            f"'{spec.name}' AS collection",
            f"explode(map('hit', string({spec.key}), 'facet', {FACETS[spec]})) AS (panel, key1)",
            "is_staged",
        )
        for spec, documents in hits.items()
    )
    return (
        panel_entries.where("key1 IS NOT NULL")
        .groupBy("collection", "panel", "key1")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(is_staged) AS n_staged"))
    )
