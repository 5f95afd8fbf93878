"""Exact distinct counts of linked documents per bucket for multiple facets, in a single scan.

Distinct counts are not additive, but ID bitmaps are mergeable. `build_link_bitmaps` builds them for
each combination of facet values. Bitmaps from multiple batches can be stored and unioned, and
`count_distinct_links` rolls them up to any of the facets without rereading the source rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.values import literal


def build_link_bitmaps(
    df: DataFrame, facets: Sequence[str], link_columns: Sequence[str]
) -> DataFrame:
    """Build an ID bitmap (`ids`) and row count (`n`) per facet combination, `link` and `span`.

    `link` names an integer link column and `span` is a range of 32,768 IDs. Rows with a null link
    are counted under a null span. Duplicates are pre-aggregated before the shuffle to avoid hot
    keys. IDs are then repartitioned by span, so the bitmaps themselves are never shuffled.
    """
    stack_args = ", ".join(
        f"{literal(link)}, bigint(`{link}`)" for link in link_columns
    )
    unpivoted = df.select(
        *facets, F.expr(f"stack({len(link_columns)}, {stack_args}) AS (link, id)")
    )
    id_counts = unpivoted.groupBy(*facets, "link", "id").count()
    partitioned = id_counts.withColumn(
        "span", F.bitmap_bucket_number("id")
    ).repartition("link", "span")
    return partitioned.groupBy(*facets, "link", "span").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"),
        F.sum("count").alias("n"),
    )


def count_distinct_links(
    bitmaps: DataFrame, facets: Sequence[str], links_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return the row count `n` and each link's distinct ID count per `facet` and `value`.

    `links_by_alias` maps output column names to link columns. Null facet values are excluded.
    The 'all' facet is a single bucket covering all rows, with an empty string as its value.
    """
    stack_args = "".join(f"{literal(facet)}, string(`{facet}`), " for facet in facets)
    buckets = bitmaps.selectExpr(
        f"stack({len(facets) + 1}, {stack_args}'all', '') AS (facet, value)",
        "link",
        "span",
        "ids",
        "n",
    )
    span_counts = (
        buckets.where("value IS NOT NULL")
        .groupBy("facet", "value", "link", "span")
        .agg(F.expr("bitmap_count(bitmap_or_agg(ids)) AS n_ids"), F.expr("sum(n) AS n"))
    )

    def build_sum_sql(column: str, link: str) -> str:
        return f"sum(if(link = {literal(link)}, {column}, 0))"

    agg_exprs = {"n": build_sum_sql("n", next(iter(links_by_alias.values())))}
    agg_exprs |= {
        name: build_sum_sql("n_ids", link) for name, link in links_by_alias.items()
    }
    return span_counts.groupBy("facet", "value").agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
