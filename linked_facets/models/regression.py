"""Linear models with per-group effects, such as one per target or molecule.

Spark ML fits the few numeric features. There can be as many groups as rows, so group effects are
stored as tables rather than model coefficients: each is computed with one aggregation of the
residuals, shrunk towards zero, and joined back. Groups unseen in training have zero effect.

Both functions train on the rows with a non-null `label` and predict for all rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize, materialize_observed

REGULARIZATION = 1e-3
MAX_ITERATIONS = 15

_PROBABILITY_SQL = "1 / (1 + exp(-_score))"


def predict_number(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    groups: Mapping[str, float],
    out: str,
) -> DataFrame:
    """Add the predicted label as `out`.

    `features` must be standardized, so that imputing nulls with 0 imputes the mean. `groups` maps
    each group column to its shrinkage: the row count at which a group's effect is half its mean
    residual.
    """
    materialized_df, label_stats = _materialize_with_label_stats(df, label)
    if label_stats["vary"]:
        estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
        score = _fit_linear_predictor(materialized_df, label, features, estimator)
    else:
        score = F.lit(label_stats["total"] / max(label_stats["n"], 1))
    adjusted = _add_group_effects(
        materialized_df.withColumn("_score", score), label, groups, "_score", weight="1"
    )
    return adjusted.select(*df.columns, F.col("_score").alias(out))


def predict_probability(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    groups: Mapping[str, float],
    out: str,
) -> DataFrame:
    """Add the probability that a boolean label is true as `out`. See `predict_number`."""
    materialized_df, label_stats = _materialize_with_label_stats(df, label)
    if label_stats["vary"]:
        estimator = LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        score = _fit_linear_predictor(materialized_df, label, features, estimator)
    else:
        score = F.lit(
            math.log(
                (label_stats["total"] + 1)
                / (label_stats["n"] - label_stats["total"] + 1)
            )
        )
    weight = f"({_PROBABILITY_SQL}) * (1 - {_PROBABILITY_SQL})"
    # A row's weight p * (1 - p) is at most 1/4, so scale the shrinkage to match `predict_number`.
    shrinkage = {group: n_rows / 4 for group, n_rows in groups.items()}
    scored = materialized_df.withColumn("_score", score)
    adjusted = _add_group_effects(scored, label, shrinkage, _PROBABILITY_SQL, weight)
    return adjusted.select(*df.columns, F.expr(_PROBABILITY_SQL).alias(out))


def _materialize_with_label_stats(df: DataFrame, label: str) -> tuple[DataFrame, dict]:
    label_sql = f"double(`{label}`)"
    return materialize_observed(
        df.selectExpr("*", "hash(*) AS _row"),
        n=F.expr(f"count({label_sql})"),
        total=F.expr(f"nvl(sum({label_sql}), 0D)"),
        vary=F.expr(f"min({label_sql}) < max({label_sql})"),
    )


def _fit_linear_predictor(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
) -> Column:
    feature_exprs = [f"nvl(`{feature}`, 0D)" for feature in features]
    train_df = df.where(f"`{label}` IS NOT NULL").select(
        F.expr(f"double(`{label}`) AS label"),
        array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias("features"),
    )
    model = estimator.fit(train_df)
    terms = (
        f"{float(coef)!r}D * {expr}"
        for coef, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))


def _add_group_effects(
    scored: DataFrame,
    label: str,
    groups: Mapping[str, float],
    prediction_sql: str,
    weight: str,
) -> DataFrame:
    """Update `_score` with one regularized Newton step for each group column in turn."""
    salting = Salting(scored, "_row")
    for group, shrinkage in groups.items():
        step_sql = f"sum(double(`{label}`) - ({prediction_sql})) / (sum({weight}) + {float(shrinkage)!r}D)"
        labelled = scored.where(f"`{label}` IS NOT NULL")
        effects = materialize(
            labelled.groupBy(group).agg(F.expr(f"{step_sql} AS _effect"))
        )
        scored = (
            lookup_join(scored, effects, group, "left", salting)
            .withColumn("_score", F.expr("_score + nvl(_effect, 0D)"))
            .drop("_effect")
        )
    return scored
