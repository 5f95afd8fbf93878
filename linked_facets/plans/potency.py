"""Molecule-target potency metrics computed from exact concentration measurements."""

import sys
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.operators.denormalize import inner_lookup
from linked_facets.operators.filters import Range, Term, bool_filter
from linked_facets.operators.quantiles import exact_quantiles
from linked_facets.operators.ranking import top_per_group
from linked_facets.operators.similarity import similar_sets
from linked_facets.sources.release import Release, Source, open_release
from linked_facets.sources.scratch import materialize

PAIR_KEY_COLUMNS = ("molregno", "tid")


def filter_exact_concentrations(
    activities: DataFrame, max_nanomolar: float = sys.float_info.max
) -> DataFrame:
    """Keep activities with a positive, finite concentration in nM that is exact, not a bound."""
    return bool_filter(
        activities,
        [
            Term("standard_units", ["nM"]),
            Term("standard_relation", ["="]),
            Range("standard_value", 0, max_nanomolar, include_low=False),
        ],
    )


def get_measurements(release: Release) -> DataFrame:
    """Return the exact concentrations that have a molecule and, via their assay, a target."""
    activities = filter_exact_concentrations(release["activities"]).where(
        "molregno IS NOT NULL"
    )
    assays = release["assays"].select("assay_id", "tid").where("tid IS NOT NULL")
    activities_with_target = inner_lookup(
        activities, {"assay_id": assays}, salt_by="activity_id"
    )
    return activities_with_target.select(
        *PAIR_KEY_COLUMNS, "assay_id", "standard_value"
    )


def compute_potencies(release: Release) -> DataFrame:
    """Compute each measurement's `potency` as the negative log10 of its molar concentration."""
    potency_sql = "9 - log10(standard_value) AS potency"
    return materialize(
        get_measurements(release).selectExpr(*PAIR_KEY_COLUMNS, "assay_id", potency_sql)
    )


def molecule_target_potency(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate measurements into min, median and max potency per molecule-target pair."""
    pairs = exact_quantiles(
        compute_potencies(open_release(spark, source)),
        "potency",
        PAIR_KEY_COLUMNS,
        {"median_potency": 0.5},
        n=F.count("potency"),
        n_assays=F.count_distinct("assay_id"),
        min_potency=F.min("potency"),
        max_potency=F.max("potency"),
    )
    return pairs.select(
        *PAIR_KEY_COLUMNS,
        "n",
        "n_assays",
        "min_potency",
        "median_potency",
        "max_potency",
    )


def molecule_selectivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each molecule's `fold` selectivity for its best target over the second best.

    A molecule's value for a target is its minimum measured concentration on that target.
    """
    min_concentrations = (
        get_measurements(open_release(spark, source))
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(F.expr("min(standard_value) AS value"))
    )
    target_counts = min_concentrations.groupBy("molregno").agg(
        F.expr("count(value) AS n_targets")
    )
    top_targets = (
        top_per_group(min_concentrations, ["molregno"], ["value", "tid"], 2)
        .groupBy("molregno")
        .agg(
            *(
                F.expr(f"max(if(rank = {rank}, {column}, NULL)) AS {prefix}_{column}")
                for rank, prefix in [(1, "best"), (2, "second")]
                for column in ["tid", "value"]
            )
        )
    )
    joined = target_counts.where("n_targets >= 2").join(top_targets, "molregno")
    return joined.selectExpr("*", "second_value / best_value AS fold")


def similar_targets(
    spark: SparkSession,
    source: Source,
    max_nanomolar: float = 100.0,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Find all pairs of similar targets by Jaccard similarity of the molecules that hit them."""
    hits = get_measurements(open_release(spark, source)).where(
        F.col("standard_value") <= max_nanomolar
    )
    pairs = similar_sets(hits, "tid", "molregno", min_jaccard, min_shared)
    return pairs.withColumnsRenamed({"a": "tid_a", "b": "tid_b"})
