"""Naive Bayes implemented with joins and aggregations, to scale to any number of terms and classes.

Most terms are uninformative, and their sampling noise would outweigh the informative ones. A term
is therefore selected only if a likelihood-ratio test (G-test) finds it associated with the class.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize, materialize_observed

# A term's test statistic must exceed its expectation by this many standard deviations.
SIGNIFICANCE_THRESHOLD = 3
# Pseudo-count of documents added to each term, distributed according to the class priors.
SMOOTHING = 5
# Log weights are summed as fixed-point integers, so summation order can't affect ties.
_SCALE = 1_000_000


def classify_text(
    df: DataFrame,
    key: str,
    field: str,
    label: str,
    out: str,
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Predict a class for each unique `key`, training on the rows with a non-null `label`.

    A text with no significant terms gets the majority class. `out` is null only if there are no
    labelled rows.
    """
    terms_col = text.distinct_terms(field, analyzer).alias("terms")
    documents = materialize(df.select(key, F.col(label).alias("label"), terms_col))
    labelled = documents.where("label IS NOT NULL")
    class_counts, metrics = materialize_observed(
        labelled.groupBy("label").count(), classes=F.count("*"), texts=F.sum("count")
    )
    if not metrics["classes"]:
        return documents.select(key, F.col("label").alias(out))
    priors = class_counts.selectExpr("label", f"count / {metrics['texts']} AS share")

    # An empty sentinel term in every text makes the majority class a candidate with zero weight.
    majority_class = priors.orderBy(F.desc("share"), "label").limit(1)
    weights = materialize(
        _compute_term_weights(labelled, priors, metrics["classes"] - 1).unionByName(
            majority_class.selectExpr("*", "'' AS term", "0L AS weight")
        )
    )
    terms = documents.selectExpr(
        f"`{key}`", "explode(array_append(nvl(terms, array()), '')) AS term"
    )
    weighted_terms = lookup_join(terms, weights, "term", salting=Salting(terms, key))
    scores = weighted_terms.groupBy(key, "label", "share").agg(
        F.sum("weight").alias("weight")
    )
    sort_key = f"struct(-bigint({_SCALE} * ln(share)) - weight, -share, label)"
    return scores.groupBy(key).agg(F.expr(f"min({sort_key}).label").alias(out))


def _compute_term_weights(
    labelled: DataFrame, priors: DataFrame, dof: int
) -> DataFrame:
    """Compute each significant `term`'s log-likelihood per `label`, relative to a zero-count label."""
    pair_counts = (
        labelled.selectExpr("label", "explode(terms) AS term")
        .groupBy("term", "label")
        .count()
    )
    counts = materialize(lookup_join(pair_counts, priors, "label"))
    g_statistic_sql = (
        "2 * (sum(count * ln(count / share)) - sum(count) * ln(sum(count))) AS surprise"
    )
    term_stats = counts.groupBy("term").agg(F.expr(g_statistic_sql))
    significant_terms = term_stats.where(
        F.col("surprise") > dof + SIGNIFICANCE_THRESHOLD * math.sqrt(2 * dof)
    )
    weight_sql = f"bigint({_SCALE} * ln(1 + count / share / {SMOOTHING})) AS weight"
    return counts.join(significant_terms, "term", "left_semi").selectExpr(
        "term", "label", "share", weight_sql
    )
