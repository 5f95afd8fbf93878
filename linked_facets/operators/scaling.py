"""Feature scaling for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores, using the population standard deviation.

    Constant columns become 0. Null and non-finite values are ignored in the statistics and become null.
    """
    finite_exprs = {
        column: f"if(abs(double(`{column}`)) < double('Infinity'), double(`{column}`), NULL)"
        for column in columns
    }
    stats = df.selectExpr(
        *(
            f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
            for x in finite_exprs.values()
        )
    ).first()
    scaled_exprs = {
        column: (
            f"({x} - {mean!r}D) / {stddev!r}D"
            if has_variance and stddev
            else f"abs({x}) * 0"
        )
        for (column, x), (mean, stddev, has_variance) in zip(
            finite_exprs.items(), stats
        )
    }
    return df.withColumns({column: F.expr(sql) for column, sql in scaled_exprs.items()})
