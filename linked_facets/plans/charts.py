"""Jobs that each compute the data for a single chart over full tables."""

from pyspark.sql import DataFrame, SparkSession

from linked_facets.operators import bitmaps, facets, sketches
from linked_facets.operators.denormalize import inner_lookup
from linked_facets.operators.frames import repartition_for_parallelism, union_all
from linked_facets.operators.mapping import year_to_date
from linked_facets.plans.published import select_molecule_field, open_tables
from linked_facets.sources.release import Source
from linked_facets.sources.warehouse import Warehouse

# Activity values are comparable only within the same measurement type and unit.
TARGET_FACETS = ("organism", "target_type")
MEASURE_COLUMNS = ("standard_type", "standard_units")

# Number of top values shown by each chart type.
FACET_SIZE = 20
CLOUD_SIZE = 100
TYPE_AXIS_SIZE = 10
DONUT_SIZES = (5, 10)


def keyword_facets(
    spark: SparkSession, source: Source | Warehouse, size: int = FACET_SIZE
) -> DataFrame:
    """Count the top target organisms, assay organisms and assay types."""
    tables = open_tables(spark, source)
    return union_all(
        facets.terms_facet(tables[table], field, size).selectExpr(
            f"'{facet}' AS facet", f"{field} AS value", "rank", "n"
        )
        for facet, table, field in [
            ("target_organism", "target_dictionary", "organism"),
            ("assay_organism", "assays", "assay_organism"),
            ("assay_type", "assays", "assay_type"),
        ]
    )


def target_organism_heatmap(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Count targets per top organism and top target type."""
    targets = open_tables(spark, source)["target_dictionary"]
    return facets.heatmap(
        targets, "organism", "target_type", (FACET_SIZE, TYPE_AXIS_SIZE)
    )


def molecule_indication_heatmap(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Count molecules per top molecule type and top indication; a molecule can be in many cells."""
    tables = open_tables(spark, source)
    types, indications = (
        select_molecule_field(tables, field) for field in ("molecule_type", "efo_term")
    )
    return facets.linked_heatmap(types, indications, (TYPE_AXIS_SIZE, FACET_SIZE))


def phase_indication_donut(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Count molecules by maximum trial phase and by the top indications within each phase."""
    donut = _indication_donut(spark, source, "max_phase_for_ind")
    return donut.withColumnsRenamed(
        {"max_phase_for_ind": "phase", "outer_n": "phase_n"}
    )


def source_indication_donut(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Count molecules by top reporting source and by the top indications within each source."""
    donut = _indication_donut(spark, source, "src_short_name")
    return donut.withColumnRenamed("outer_n", "source_n")


def assay_confidence_shares(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Compute the share of each confidence score per assay type and tissue."""
    assays = open_tables(spark, source)["assays"]
    return facets.percent_facet(
        assays, ["assay_type", "assay_tissue"], "confidence_score"
    )


def word_clouds(
    spark: SparkSession, source: Source | Warehouse, size: int = CLOUD_SIZE
) -> DataFrame:
    """Find the top terms by document frequency in titles, abstracts and assay descriptions."""
    tables = open_tables(spark, source)
    return union_all(
        facets.word_cloud(
            repartition_for_parallelism(tables[table]), field, size
        ).selectExpr(f"'{field}' AS field", "term", "rank", "n")
        for table, field in [
            ("docs", "title"),
            ("docs", "abstract"),
            ("assays", "description"),
        ]
    )


def distinctive_terms_by_journal(
    spark: SparkSession, source: Source | Warehouse, size: int = 10, min_papers: int = 3
) -> DataFrame:
    """Find the terms overrepresented in each journal's abstracts relative to all papers."""
    papers = repartition_for_parallelism(open_tables(spark, source)["docs"])
    terms = facets.distinctive_terms(papers, "journal", "abstract", size, min_papers)
    return terms.withColumnRenamed("n_group", "n_journal")


def activity_box_plot(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Compute the count, min, max and exact quartiles of activity values per type and unit."""
    return facets.box_plot(
        open_tables(spark, source)["activities"], "standard_value", MEASURE_COLUMNS
    )


def year_histograms(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Count papers per publication year and molecules per USAN naming year."""
    tables = open_tables(spark, source)
    return union_all(
        facets.year_histogram(year_to_date(tables[table], [field]), field).selectExpr(
            f"'{collection}' AS collection", "year", "n"
        )
        for collection, table, field in [
            ("papers", "docs", "year"),
            ("molecules", "molecule_dictionary", "usan_year"),
        ]
    )


def approx_activity_box_plot(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Estimate the box plot of activity values in one pass, with a rank error of at most 0.1%."""
    activities = open_tables(spark, source)["activities"]
    return sketches.approx_box_plot(activities, "standard_value", MEASURE_COLUMNS)


def exact_related_counts(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Count the distinct molecules and papers per organism, per target type and overall."""
    distinct_columns = {"n_molecules": "molregno", "n_papers": "doc_id"}
    activities = _activities_by_target(spark, source)
    link_bitmaps = bitmaps.build_link_bitmaps(
        activities, TARGET_FACETS, list(distinct_columns.values())
    )
    counts = bitmaps.count_distinct_links(link_bitmaps, TARGET_FACETS, distinct_columns)
    return counts.withColumnRenamed("n", "n_activities")


def approx_related_counts(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Estimate the distinct molecules and papers per organism, per target type and overall."""
    counts = sketches.approx_distinct_facets(
        _activities_by_target(spark, source),
        TARGET_FACETS,
        {"approx_molecules": "molregno", "approx_papers": "doc_id"},
    )
    return counts.withColumnRenamed("n", "n_activities")


def approx_word_cloud(
    spark: SparkSession,
    source: Source | Warehouse,
    min_share: float = 0.05,
    max_error: float = 0.01,
) -> DataFrame:
    """Estimate the frequent terms of all abstracts without counting the whole vocabulary."""
    papers = repartition_for_parallelism(open_tables(spark, source)["docs"])
    terms = sketches.frequent_terms(papers, "abstract", min_share, max_error)
    return terms.withColumnRenamed("n_documents", "n_papers")


def _activities_by_target(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    tables = open_tables(spark, source)
    targets = tables["target_dictionary"].select("tid", *TARGET_FACETS)
    assays = tables["assays"].select("assay_id", "tid")
    assays_with_targets = inner_lookup(assays, {"tid": targets}, salt_by="assay_id")
    return inner_lookup(
        tables["activities"], {"assay_id": assays_with_targets}, salt_by="activity_id"
    )


def _indication_donut(
    spark: SparkSession, source: Source | Warehouse, ring: str
) -> DataFrame:
    tables = open_tables(spark, source)
    ring_values, indications = (
        select_molecule_field(tables, field) for field in (ring, "efo_term")
    )
    return facets.linked_nested_facet(ring_values, indications, DONUT_SIZES)
