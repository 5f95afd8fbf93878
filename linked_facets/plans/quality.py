"""Data quality reports for curators: completeness, referential integrity and outliers."""

from pyspark.sql import DataFrame, SparkSession

from linked_facets.catalog import COLLECTIONS, RELATIONS
from linked_facets.operators import profiles
from linked_facets.operators.facets import filter_box_plot_rows
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.quantiles import exact_quantiles
from linked_facets.operators.relations import audit_relations
from linked_facets.plans.charts import MEASURE_COLUMNS
from linked_facets.plans.published import open_collections
from linked_facets.sources.release import Source, open_release
from linked_facets.sources.scratch import materialize
from linked_facets.sources.warehouse import Warehouse

# Floating-point tolerance in log space, so that a value exactly on a fence is not an outlier.
FENCE_TOLERANCE = 1e-9


def collection_counts(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Count the documents that an import would publish in each collection, without running it."""
    collections = open_collections(spark, source)
    keys_by_collection = {
        spec.name: collections.documents(spec, []) for spec in COLLECTIONS
    }
    return profiles.collection_counts(keys_by_collection)


def audit_links(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Check the six relations for missing links, dangling links and unreferenced documents.

    A link to an assay or paper that the import drops or rejects counts as dangling.
    """
    collections = open_collections(spark, source)
    return audit_relations(
        {relation: collections.links(relation) for relation in RELATIONS},
        {spec: collections.documents(spec, []) for spec in COLLECTIONS},
    )


def profile_fields(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Profile every field of the collections, to show which are worth filtering or charting."""
    collections = open_collections(spark, source)
    return profiles.field_profiles(
        {spec: collections.documents(spec) for spec in COLLECTIONS}
    )


def activity_outliers(
    spark: SparkSession, source: Source, whisker: float = 1.5
) -> DataFrame:
    """Find outlier measurements, such as unit errors, using IQR fences on a log scale.

    Positive values are compared within their type and unit. Each outlier has its `side`, 'low'
    or 'high', and the `fence` that it crossed.
    """
    activities = open_release(spark, source)["activities"]
    measurements = (
        filter_box_plot_rows(activities, "standard_value", MEASURE_COLUMNS)
        .where("standard_value > 0")
        .selectExpr(
            "activity_id",
            *MEASURE_COLUMNS,
            "standard_value",
            "log10(standard_value) AS x",
        )
    )
    fences = exact_quantiles(
        measurements, "x", MEASURE_COLUMNS, {"q1": 0.25, "q3": 0.75}
    ).selectExpr(
        *MEASURE_COLUMNS,
        f"q1 - {float(whisker)!r}D * (q3 - q1) AS low",
        f"q3 + {float(whisker)!r}D * (q3 - q1) AS high",
    )
    salting = Salting(measurements, "activity_id")
    return (
        lookup_join(measurements, materialize(fences), MEASURE_COLUMNS, salting=salting)
        .where(f"low - x > {FENCE_TOLERANCE} OR x - high > {FENCE_TOLERANCE}")
        .selectExpr(
            "activity_id",
            *MEASURE_COLUMNS,
            "standard_value",
            "if(x < low, 'low', 'high') AS side",
            "pow(10, if(x < low, low, high)) AS fence",
        )
    )
