"""Cross-collection filters that propagate a selection through relations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    MOLECULES,
    PAPERS,
    TARGETS,
    relation,
    get_relations_from,
)
from linked_facets.functions.values import is_year_sql
from linked_facets.operators import relations
from linked_facets.operators.denormalize import inner_lookup, join_children, value_set
from linked_facets.operators.facets import box_plot
from linked_facets.operators.filters import (
    Match,
    Range,
    Term,
    bool_filter,
    range_filter,
    term_filter,
)
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.mapping import year_to_date
from linked_facets.operators.relations import (
    matching_links,
    related_filter,
    traverse_relations,
)
from linked_facets.operators.selection import Linked, Not, select
from linked_facets.plans.charts import MEASURE_COLUMNS
from linked_facets.plans.entities import paper_links, paper_links_for_molecules
from linked_facets.plans.potency import filter_exact_concentrations
from linked_facets.plans.published import (
    get_collections,
    open_collections,
    open_tables,
    select_collection_fields,
)
from linked_facets.sources.release import Source
from linked_facets.sources.scratch import materialize
from linked_facets.sources.warehouse import Warehouse


def range_filter_activities(
    spark: SparkSession,
    source: Source | Warehouse,
    units: str = "nM",
    at_least: float = 1.0,
    below: float = 100.0,
    since: date = date(2004, 7, 1),
    until: date = date(2015, 1, 1),
) -> DataFrame:
    """Filter activities by value range and paper date, taken as 1 January of the paper's year."""
    tables = open_tables(spark, source)
    activities = bool_filter(
        tables["activities"],
        [
            Term("standard_units", [units]),
            Range("standard_value", at_least, below, include_high=False),
        ],
    )
    papers = year_to_date(tables["docs"].select("doc_id", "year"), ["year"])
    papers_in_range = range_filter(papers, "year", since, until)
    joined = inner_lookup(
        activities, {"doc_id": papers_in_range}, salt_by="activity_id"
    )
    return joined.select(
        "activity_id", "standard_type", "standard_value", "doc_id", "year"
    )


def molecules_with_potent_activity(
    spark: SparkSession, source: Source | Warehouse, max_nanomolar: float = 100.0
) -> DataFrame:
    """Return the molecules that have at least one potent measurement."""
    tables = open_tables(spark, source)
    molecules = tables["molecule_dictionary"].select(
        "molregno", "public_id", "pref_name", "molecule_type"
    )
    potent_activities = filter_exact_concentrations(tables["activities"], max_nanomolar)
    return related_filter(molecules, potent_activities, relation(MOLECULES, ACTIVITIES))


def activities_of_approved_medicines(
    spark: SparkSession, source: Source | Warehouse, excluded_doc_type: str = "PATENT"
) -> DataFrame:
    """Return full activity records for phase 4 molecules, excluding patents by default.

    The molecule filter is highly selective, so shuffle volume scales with the matching molecules
    rather than with the size of activities, the largest collection.
    """
    conditions = [
        Linked(relation(ACTIVITIES, MOLECULES), [Term("max_phase_for_ind", [4])]),
        Not(
            Linked(
                relation(ACTIVITIES, PAPERS), [Term("doc_type", [excluded_doc_type])]
            )
        ),
    ]
    return select(
        open_collections(spark, source), ACTIVITIES, conditions, ACTIVITIES.names
    )


def unmeasured_targets(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Find the targets with no activities in any assay, along with their assay counts."""
    tables = open_tables(spark, source)
    assays = tables["assays"].select("assay_id", "tid")
    measured_assays = related_filter(
        assays, tables["activities"], relation(ASSAYS, ACTIVITIES)
    )
    unmeasured = related_filter(
        tables["target_dictionary"],
        measured_assays,
        relation(TARGETS, ASSAYS),
        negate=True,
    )
    return _join_assay_counts(unmeasured, assays, "left")


def papers_of_late_phase_molecules(
    spark: SparkSession, source: Source | Warehouse, phase: int = 4
) -> DataFrame:
    """Find the papers that report molecules whose highest trial phase is `phase`."""
    tables = open_tables(spark, source)
    molecules = get_collections(tables).documents(MOLECULES, ["max_phase_for_ind"])
    links = paper_links_for_molecules(
        tables, term_filter(molecules, "max_phase_for_ind", [phase])
    )
    counts = links.groupBy(F.expr("compound_doc_id AS doc_id")).agg(
        F.expr("count(*) AS n_molecules")
    )
    return tables["docs"].select("doc_id", "journal", "title").join(counts, "doc_id")


def molecules_of_matching_papers(
    spark: SparkSession, source: Source | Warehouse, query: str = "selective protease"
) -> DataFrame:
    """Find the molecules reported in papers whose abstract contains every query term."""
    tables = open_tables(spark, source)
    papers = bool_filter(tables["docs"], [Match("abstract", query, "all")])
    links = paper_links(tables)
    links = matching_links(
        links, papers, relation(MOLECULES, PAPERS), Salting(links, "molregno")
    )
    matches = links.groupBy("molregno").agg(
        value_set("compound_doc_id").alias("matched_doc_ids")
    )
    return (
        tables["molecule_dictionary"]
        .select("molregno", "public_id")
        .join(matches, "molregno")
    )


def molecules_without_recent_papers(
    spark: SparkSession, source: Source | Warehouse, since: date = date(2010, 1, 1)
) -> DataFrame:
    """Find the medicines that no paper has reported since a date, as candidates for review."""
    tables = open_tables(spark, source)
    collections = get_collections(tables)
    molecules = collections.documents(MOLECULES, ["pref_name", "therapeutic_flag"])
    medicines = term_filter(molecules, "therapeutic_flag", [1]).drop("therapeutic_flag")
    # Each medicine has one row with its name, plus one row per linked paper.
    rows = medicines.unionByName(
        paper_links_for_molecules(tables, medicines), allowMissingColumns=True
    )
    recent_papers = range_filter(collections.documents(PAPERS, ["year"]), "year", since)
    unmatched = related_filter(
        rows, recent_papers, relation(MOLECULES, PAPERS), negate=True
    )
    return unmatched.groupBy("molregno").agg(
        F.expr("max(pref_name) AS pref_name"),
        F.expr("count(compound_doc_id) AS n_papers"),
    )


def targets_of_indication(
    spark: SparkSession,
    source: Source | Warehouse,
    indication: str = "velmoric fever",
    max_nanomolar: float = 1000.0,
    min_confidence: int = 4,
) -> DataFrame:
    """Find the targets hit by molecules indicated for a disease, with supporting assay counts."""
    tables = open_tables(spark, source)
    indications = term_filter(tables["drug_indication"], "efo_term", [indication])
    molecules = tables["molecule_dictionary"].join(
        indications.select("molregno").distinct(), "molregno", "left_semi"
    )
    hits = filter_exact_concentrations(tables["activities"], max_nanomolar)
    confident_assays = range_filter(
        tables["assays"], "confidence_score", min_confidence
    )
    assays = traverse_relations(
        molecules,
        [
            (relation(MOLECULES, ACTIVITIES), hits),
            (relation(ACTIVITIES, ASSAYS), confident_assays),
        ],
    )
    return _join_assay_counts(tables["target_dictionary"], assays, "inner")


def related_counts(
    spark: SparkSession,
    source: Source | Warehouse,
    doc_type: str = "PUBLICATION",
    first_year: int = 2005,
    last_year: int = 2020,
) -> DataFrame:
    """Count the documents linked to the selected papers in each directly related collection.

    `n_papers` is the number of selected papers with at least one link to that collection.
    """
    tables = open_tables(spark, source)
    papers = bool_filter(
        tables["docs"],
        [Term("doc_type", [doc_type]), Range("year", first_year, last_year)],
    )
    collections = get_collections(tables)
    links_by_relation = {
        rel: collections.links(rel.reversed()) for rel in get_relations_from(PAPERS)
    }
    return relations.related_counts(papers, links_by_relation).withColumnRenamed(
        "n_selected", "n_papers"
    )


def box_plot_for_target_type(
    spark: SparkSession, source: Source | Warehouse, target_type: str = "SINGLE PROTEIN"
) -> DataFrame:
    """Compute box plot statistics of activity values for the assays on one target type."""
    tables = open_tables(spark, source)
    activities = traverse_relations(
        term_filter(tables["target_dictionary"], "target_type", [target_type]),
        [
            (relation(TARGETS, ASSAYS), tables["assays"]),
            (relation(ASSAYS, ACTIVITIES), tables["activities"]),
        ],
    )
    values = materialize(activities.select(*MEASURE_COLUMNS, "standard_value").dropna())
    return box_plot(values, "standard_value", MEASURE_COLUMNS)


def target_evidence_summary(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Aggregate assay, activity, molecule and paper counts and the year range per target."""
    tables = open_tables(spark, source)
    assays = tables["assays"].select("assay_id", "tid").where("tid IS NOT NULL")
    activities = select_collection_fields(
        tables, ACTIVITIES, ["molregno", "assay_id", "doc_id", "inactive"]
    )

    # Pre-aggregate to shrink the join input: most activities of an assay share the same paper.
    activity_counts = activities.groupBy("assay_id", "doc_id").agg(
        F.expr("count(*) AS n"), F.expr("count_if(inactive) AS inactive")
    )
    papers = (
        lookup_join(activity_counts, assays, "assay_id")
        .groupBy("tid", "doc_id")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(inactive) AS inactive"))
    )
    years = tables["docs"].select("doc_id", "year").where(is_year_sql("year"))
    activities_with_target = inner_lookup(
        activities, {"assay_id": assays}, salt_by="activity_id"
    )
    molecules = activities_with_target.select("tid", "molregno").distinct()

    paper_aggs = {
        "n_activities": F.sum("n"),
        "n_inactive": F.sum("inactive"),
        "n_papers": F.count("doc_id"),
        "first_year": F.min("year"),
        "last_year": F.max("year"),
    }
    children = [
        (assays, {"n_assays": F.count("assay_id")}),
        (molecules, {"n_molecules": F.count("molregno")}),
        (lookup_join(papers, years, "doc_id", "left"), paper_aggs),
    ]
    summary = join_children(tables["target_dictionary"].select("tid"), children, "tid")
    count_columns = [
        "n_assays",
        "n_activities",
        "n_inactive",
        "n_molecules",
        "n_papers",
    ]
    return summary.fillna(0, count_columns).select(
        "tid", *count_columns, "first_year", "last_year"
    )


def _join_assay_counts(targets: DataFrame, assays: DataFrame, how: str) -> DataFrame:
    counts = assays.groupBy("tid").agg(F.expr("count(*) AS n"))
    return targets.join(counts, "tid", how).selectExpr(
        "tid", "pref_name", "organism", "target_type", "nvl(n, 0) AS n_assays"
    )
