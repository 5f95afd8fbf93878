"""Facet aggregations for charts.

Buckets count documents: an array field counts once per distinct value, and nulls are excluded.
Buckets are ranked by count, with ties broken by value. All counts are partially aggregated before
the shuffle, so a hot value costs no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from linked_facets.functions import text
from linked_facets.functions.values import is_finite, build_url
from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.operators.joins import lookup_join
from linked_facets.operators.postings import SCORE_DECIMALS
from linked_facets.operators.quantiles import exact_quantiles
from linked_facets.operators.ranking import top_per_group, top_rows
from linked_facets.sources.scratch import materialize_observed

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def explode_distinct_values(df: DataFrame, field: str) -> DataFrame:
    """Explode each row into one row per distinct non-null value of an array or scalar field."""
    if isinstance(df.schema[field].dataType, ArrayType):
        df = df.withColumn(field, F.expr(f"explode_outer(array_distinct(`{field}`))"))
    return df.where(f"`{field}` IS NOT NULL")


def terms_facet(df: DataFrame, field: str, size: int) -> DataFrame:
    """Return the `size` most frequent values of a field, with their count `n` and `rank`."""
    return top_rows(
        _count_by(explode_distinct_values(df, field), field), [F.desc("n"), field], size
    )


def heatmap(df: DataFrame, x: str, y: str, sizes: tuple[int, int]) -> DataFrame:
    """Cross-tabulate the top values of two fields, returning `x`, `y` and `n` per non-empty cell.

    Each axis is ranked independently, so a document counts towards one even if it lacks the other.
    """
    cells = df.select(x, y)
    for axis, size in zip((x, y), sizes):
        cells = _filter_to_top_values(
            cells, terms_facet(df, axis, size).select(axis), axis
        )
    return _count_by(cells, x, y)


def nested_facet(
    df: DataFrame, outer: str, inner: str, sizes: tuple[int, int]
) -> DataFrame:
    """Return the top inner values for each top outer value, with `outer_n`, `n` and `rank`.

    `outer_n` is the document count of the outer value. It isn't the sum of `n`, because a document
    can have several inner values or none.
    """
    top_outer = terms_facet(df, outer, sizes[0]).selectExpr(
        f"`{outer}`", "n AS outer_n"
    )
    pairs = explode_distinct_values(
        _filter_to_top_values(df.select(outer, inner), top_outer, outer), inner
    )
    counts = _count_by(pairs, outer, inner, "outer_n")
    return top_per_group(counts, [outer], [F.desc("n"), inner], sizes[1])


def linked_heatmap(
    x_df: DataFrame, y_df: DataFrame, sizes: tuple[int, int]
) -> DataFrame:
    """Compute a `heatmap` from two tables of distinct (document key, value) rows.

    Both are filtered to their top values before the join, which limits the fan-out per document
    to the number of cells in the chart.
    """
    (key, x), (_, y) = x_df.columns, y_df.columns
    filtered_x, filtered_y = (
        _filter_to_top_values(
            axis_df, terms_facet(axis_df, axis, size).select(axis), axis
        )
        for axis_df, axis, size in zip((x_df, y_df), (x, y), sizes)
    )
    return _count_by(filtered_x.join(filtered_y, key), x, y)


def linked_nested_facet(
    outer_df: DataFrame, inner_df: DataFrame, sizes: tuple[int, int]
) -> DataFrame:
    """Compute a `nested_facet` from two tables of distinct (document key, value) rows."""
    (key, outer), (_, inner) = outer_df.columns, inner_df.columns
    top_outer = terms_facet(outer_df, outer, sizes[0]).selectExpr(
        f"`{outer}`", "n AS outer_n"
    )
    pairs = lookup_join(
        explode_distinct_values(inner_df, inner),
        _filter_to_top_values(outer_df, top_outer, outer),
        key,
    )
    counts = _count_by(pairs, outer, inner, "outer_n")
    return top_per_group(counts, [outer], [F.desc("n"), inner], sizes[1])


def percent_facet(df: DataFrame, group_by: Sequence[str], series: str) -> DataFrame:
    """Return each series value's count `n` and `share` of the total within each group."""
    exploded = df.select(*group_by, series)
    for field in (*group_by, series):
        exploded = explode_distinct_values(exploded, field)
    counts = _count_by(exploded, *group_by, series)
    group_totals = counts.groupBy(*group_by).agg(F.expr("sum(n) AS _bar"))
    return (
        lookup_join(counts, group_totals, group_by)
        .selectExpr("*", "n / _bar AS share")
        .drop("_bar")
    )


def year_histogram(df: DataFrame, field: str) -> DataFrame:
    """Count documents per year of a date field, returning `year` (as 1 January) and `n`."""
    years = explode_distinct_values(df, field).select(
        F.trunc(field, "year").alias("year")
    )
    return _count_by(years, "year")


def word_cloud(
    df: DataFrame, field: str, size: int, analyzer: text.Analyzer = text.english
) -> DataFrame:
    """Return the top terms by document frequency as `term`, `n` and `rank`."""
    terms = df.select(F.explode(text.distinct_terms(field, analyzer)).alias("term"))
    return terms_facet(terms, "term", size)


def distinctive_terms(
    df: DataFrame,
    group: str,
    field: str,
    size: int,
    min_documents: int,
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Return each group's significant terms as `term`, `rank`, `n_group`, `n_all` and `score`.

    The score is (f - b) * f / b, where f (foreground) and b (background) are the fractions of
    documents containing the term in the group and overall. It favours terms that are both frequent
    and overrepresented. Documents without terms are ignored.
    """
    analyzed = with_column_no_pushdown(
        df, "_terms", text.distinct_terms(field, analyzer)
    )
    # Append a null sentinel term to each document so the same pass also counts documents.
    terms = analyzed.where("size(_terms) > 0").selectExpr(
        f"`{group}`", "explode(array_append(_terms, string(NULL))) AS term"
    )
    counts, metrics = materialize_observed(
        _count_by(terms, group, "term"), documents=F.expr("sum(if(term IS NULL, n, 0))")
    )
    term_totals = counts.groupBy("term").agg(F.expr("sum(n) AS n_all"))
    group_sizes = counts.where("term IS NULL").selectExpr(
        f"`{group}`", "n AS group_size"
    )

    frequent_terms = counts.where(f"n >= {min_documents:d}").withColumnRenamed(
        "n", "n_group"
    )
    term_stats = lookup_join(
        lookup_join(frequent_terms, term_totals, "term"), group_sizes, group
    )
    foreground = F.expr("n_group / group_size")
    background = F.col("n_all") / (metrics["documents"] or 1)
    scored = term_stats.where(foreground > background).withColumn(
        "score", (foreground - background) * foreground / background
    )
    top_terms = top_per_group(
        scored, [group], [F.round("score", SCORE_DECIMALS).desc(), "term"], size
    )
    return top_terms.select(group, "term", "rank", "n_group", "n_all", "score")


def filter_box_plot_rows(
    df: DataFrame, value_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Keep rows that have a finite value and non-null grouping columns."""
    return df.where(is_finite(value_column)).where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in group_by)
    )


def box_plot(df: DataFrame, value_column: str, group_by: Sequence[str]) -> DataFrame:
    """Compute the exact `n`, `min_value`, `q1`, `median`, `q3` and `max_value` per group.

    `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    stats = exact_quantiles(
        filter_box_plot_rows(
            df.select(*group_by, value_column), value_column, group_by
        ),
        value_column,
        group_by,
        QUARTILES,
        n=F.count(value_column),
        min_value=F.min(value_column),
        max_value=F.max(value_column),
    )
    return stats.select(*group_by, "n", "min_value", *QUARTILES, "max_value")


def add_url_column(
    df: DataFrame, field: str, template: str, output_column: str
) -> DataFrame:
    """Add a URL column by replacing '{}' in the template with the URL-encoded field."""
    return df.withColumn(output_column, build_url(field, template))


def _count_by(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy(*fields).agg(F.expr("count(*) AS n"))


def _filter_to_top_values(
    df: DataFrame, top_values: DataFrame, field: str
) -> DataFrame:
    """Explode the field and keep values in `top_values`, which is limited and safe to broadcast."""
    return explode_distinct_values(df, field).join(F.broadcast(top_values), field)
