"""Model evaluation metrics. Each returns None if it is undefined for the input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.operators.ranking import range_partition_with_row_ids
from linked_facets.sources.scratch import materialized


def accuracy(df: DataFrame, label: str, predicted: str) -> float | None:
    """Return the fraction of labelled rows whose prediction equals the label."""
    return df.selectExpr(f"avg(int(`{label}` = `{predicted}`))").first()[0]


def root_mean_squared_error(df: DataFrame, label: str, predicted: str) -> float | None:
    """Return the root mean squared error (RMSE) of the predictions."""
    return df.selectExpr(f"sqrt(avg(pow(`{label}` - `{predicted}`, 2)))").first()[0]


def area_under_roc(df: DataFrame, label: str, probability: str) -> float | None:
    """Return the ROC AUC: the probability that a positive outranks a negative. Ties count half."""
    class_counts = df.groupBy(F.col(probability).alias("p")).agg(
        F.expr(f"double(count_if(`{label}`)) AS hits"),
        F.expr(f"double(count_if(NOT `{label}`)) AS misses"),
    )

    def add_concordant_pairs(
        counts: DataFrame, partition_by: Column | str, order_by: str
    ) -> DataFrame:
        """Increase `wins` by each row's positives times the negatives in the preceding rows."""
        cum_negatives = F.sum("misses").over(
            Window.partitionBy(partition_by).orderBy(order_by)
        )
        return counts.withColumn(
            "wins", F.col("wins") + F.col("hits") * (cum_negatives - F.col("misses"))
        )

    # Count concordant pairs within each range partition, then across partitions using their totals.
    with materialized(
        range_partition_with_row_ids(class_counts, ["p"]).selectExpr(
            "*", "hits * misses / 2 AS wins"
        )
    ) as partitioned:
        sum_exprs = (F.sum(name).alias(name) for name in ("hits", "misses", "wins"))
        partition_totals = (
            add_concordant_pairs(partitioned, "_slice", "p")
            .groupBy("_slice")
            .agg(*sum_exprs)
        )
        overall = add_concordant_pairs(partition_totals, F.col("_slice") < 0, "_slice")
        return overall.selectExpr(
            "try_divide(sum(wins), sum(hits) * sum(misses))"
        ).first()[0]
