"""Machine-learned facets: nearest neighbours, clusters, topics and predictions.

Each prediction job holds out a fifth of its rows, masking their labels during training. It scores
and stores all rows, and records the holdout metric in the stored table's notes.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linked_facets.functions.values import all_of, is_finite
from linked_facets.models import metrics
from linked_facets.models.clustering import cluster_points
from linked_facets.models.regression import predict_number, predict_probability
from linked_facets.models.text_classifier import classify_text
from linked_facets.models.topics import find_topics
from linked_facets.operators.denormalize import left_lookup
from linked_facets.operators.frames import repartition_for_parallelism
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.neighbours import nearest_neighbours
from linked_facets.operators.quantiles import exact_quantiles
from linked_facets.operators.scaling import standardize
from linked_facets.plans.entities import activities_view, get_code_lookup
from linked_facets.plans.potency import PAIR_KEY_COLUMNS, compute_potencies
from linked_facets.sources.release import Release, Source, open_release
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Molecular weight, lipophilicity, polar surface area, H-bond acceptors and donors, rotatable bonds.
PROPERTY_COLUMNS = ("mw_freebase", "alogp", "psa", "hba", "hbd", "rtb")
FEATURE_COLUMNS = (*PROPERTY_COLUMNS, "aromatic_rings", "heavy_atoms", "qed_weighted")

# Rows whose split key is divisible by this value form the holdout set.
HOLDOUT_MODULUS = 5


def approx_similar_molecules(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Find the `k` nearest molecules to each medicine by computed properties."""
    release = open_release(spark, source)
    points = _standardize_properties(release)
    medicines = (
        release["molecule_dictionary"].where("therapeutic_flag = 1").select("molregno")
    )
    queries = points.join(medicines, "molregno", "left_semi")
    neighbours = nearest_neighbours(points, queries, "molregno", PROPERTY_COLUMNS, k)
    return neighbours.withColumnRenamed("neighbour", "neighbour_molregno")


def cluster_molecules(
    spark: SparkSession, source: Source, k: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster molecules by their computed properties, for use as a facet."""
    points = _standardize_properties(open_release(spark, source))
    return cluster_points(points, "molregno", PROPERTY_COLUMNS, k, seed)


def paper_topics(
    spark: SparkSession,
    source: Source,
    n_topics: int = 12,
    cloud_size: int = 15,
    seed: int = 1,
) -> DataFrame:
    """Fit a topic model on abstracts and return each paper's dominant topic and its word cloud."""
    papers = repartition_for_parallelism(open_release(spark, source)["docs"], "doc_id")
    return find_topics(papers, "doc_id", "abstract", n_topics, cloud_size, seed)


def predict_inactive(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train on commented activities and score all activities with a probability of inactivity.

    The features are the molecule's properties, the measurement type and the assay's target.
    The holdout split is grouped by molecule.
    """
    release = open_release(spark, source)
    activities = activities_view(
        release, ["molregno", "assay_id", "standard_type", "inactive"]
    )
    assays = release["assays"].select("assay_id", "tid")
    salting = Salting(activities, "activity_id")
    dataset = lookup_join(activities, assays, "assay_id", "left", salting)
    dataset = lookup_join(
        dataset, _standardize_features(release), "molregno", "inner", salting
    )
    dataset = _add_holdout_split(dataset, "molregno", "inactive")
    scored = predict_probability(
        dataset, "label", FEATURE_COLUMNS, {"tid": 8, "standard_type": 40}, "p_inactive"
    )
    return _store_with_metric(
        Warehouse(spark, output).table("inactivity_predictions"),
        scored.select("activity_id", "inactive", "held_out", "p_inactive"),
        metrics.area_under_roc,
    )


def classify_assay_type(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict assay types from descriptions, to suggest one where the import has no known type."""
    release = open_release(spark, source)
    type_lookup = get_code_lookup(release, "assay_type").selectExpr(
        "code AS assay_type", "code AS known_type"
    )
    assays = left_lookup(
        repartition_for_parallelism(release["assays"]),
        {"assay_type": type_lookup},
        salt_by="assay_id",
    )
    assays = _add_holdout_split(assays, "assay_id", "known_type")
    predictions = classify_text(
        assays, "assay_id", "description", "label", "predicted_type"
    )
    return _store_with_metric(
        Warehouse(spark, output).table("assay_type_predictions"),
        assays.select("assay_id", "known_type", "held_out").join(
            predictions, "assay_id"
        ),
        metrics.accuracy,
    )


def predict_potency(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a regression model on measured molecule-target pairs to predict potency for others."""
    release = open_release(spark, source)
    pairs = exact_quantiles(
        compute_potencies(release), "potency", PAIR_KEY_COLUMNS, {"potency": 0.5}
    )
    pairs = _add_holdout_split(
        pairs, f"molregno % {HOLDOUT_MODULUS} + tid % {HOLDOUT_MODULUS}", "potency"
    )
    dataset = lookup_join(pairs, _standardize_features(release), "molregno", "left")
    scored = predict_number(
        dataset, "label", FEATURE_COLUMNS, {"tid": 2, "molregno": 3}, "predicted"
    )
    return _store_with_metric(
        Warehouse(spark, output).table("potency_predictions"),
        scored.select(*PAIR_KEY_COLUMNS, "potency", "held_out", "predicted"),
        metrics.root_mean_squared_error,
    )


def _standardize_properties(release: Release) -> DataFrame:
    """Return standardized properties for the molecules where all six are finite."""
    properties = release["compound_properties"].select("molregno", *PROPERTY_COLUMNS)
    return standardize(
        properties.where(all_of(map(is_finite, PROPERTY_COLUMNS))), PROPERTY_COLUMNS
    )


def _standardize_features(release: Release) -> DataFrame:
    return standardize(
        release["compound_properties"].select("molregno", *FEATURE_COLUMNS),
        FEATURE_COLUMNS,
    )


def _add_holdout_split(
    df: DataFrame, number: str, ground_truth_column: str
) -> DataFrame:
    """Add a `held_out` flag and a `label` column: the ground truth, or null for holdout rows."""
    flagged = df.selectExpr("*", f"({number}) % {HOLDOUT_MODULUS} = 0 AS held_out")
    return flagged.selectExpr(
        "*", f"if(held_out, NULL, {ground_truth_column}) AS label"
    )


def _store_with_metric(
    table: StoredTable,
    scored: DataFrame,
    metric: Callable[[DataFrame, str, str], float | None],
) -> DataFrame:
    """Store the predictions and annotate the table with the holdout metric.

    The last three columns of `scored` must be the ground truth, `held_out` and the prediction.
    """
    ground_truth_column, _, prediction_column = scored.columns[-3:]
    table.replace(scored)
    stored = table.read()
    metric_value = metric(
        stored.where("held_out"), ground_truth_column, prediction_column
    )
    table.annotate(**{f"held_out_{metric.__name__}": metric_value})
    log.info("%s: held-out %s is %s", prediction_column, metric.__name__, metric_value)
    return stored
