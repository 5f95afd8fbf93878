"""Single-pass, bounded-memory approximations for charts where exact results are too expensive."""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.facets import QUARTILES, filter_box_plot_rows
from linked_facets.operators.frames import coalesce_large_scan
from linked_facets.session import register_pickle_by_value
from linked_facets.sources.scratch import materialize_observed

register_pickle_by_value(__name__)

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256

_MERGE_GROUP_SQL = f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS _merger"


def approx_box_plot(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute `box_plot` with approximate quartiles. The count, min and max are exact."""
    probabilities = list(QUARTILES.values())
    stats_df = (
        coalesce_large_scan(filter_box_plot_rows(df, value, by))
        .groupBy(*by)
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                "_quartiles"
            ),
            F.max(value).alias("max_value"),
        )
    )
    quartiles = (
        F.expr(f"_quartiles[{index}] AS {name}") for index, name in enumerate(QUARTILES)
    )
    return stats_df.select(*by, "n", "min_value", *quartiles, "max_value")


def approx_distinct_facets(
    df: DataFrame, facets: Sequence[str], distinct_columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact row count `n` and approximate distinct counts per `facet` and `value`.

    `distinct_columns` maps each output column to the input column it counts. The 'all' facet has a
    single bucket whose value is the empty string. Each row is added to one HyperLogLog sketch per
    counted column, and the sketches are then merged per bucket.
    """
    input_df = df.select(*facets, *distinct_columns.values(), F.expr(_MERGE_GROUP_SQL))
    sketches_df = input_df.groupBy(*facets, "_merger").agg(
        F.expr("count(*) AS n"),
        *(
            F.hll_sketch_agg(column, HLL_PRECISION).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    buckets_sql = ", ".join(f"'{facet}', string(`{facet}`)" for facet in facets)
    return (
        sketches_df.selectExpr(
            "*", f"explode(map('all', '', {buckets_sql})) AS (facet, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("facet", "value")
        .agg(
            F.sum("n").alias("n"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
    )


def frequent_terms(
    df: DataFrame,
    field: str,
    min_share: float,
    max_error: float,
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Find the terms that occur in at least `min_share` of the documents.

    Returns `term`, `approx_n` and `n_documents`.

    Uses lossy counting (Manku and Motwani, 2002). Each batch emits only the terms that occur in
    more than `max_error` of its documents, so the long tail of the vocabulary is never shuffled.
    `approx_n` therefore undercounts by at most `max_error` of all documents, regardless of their
    number and length, and there are no false negatives.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("the shares must satisfy 0 < max_error < min_share <= 1")

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_documents = pc.sum(
                pc.greater(batch[0].value_lengths(), 0), min_count=0
            ).as_py()
            terms, counts = batch[0].flatten().value_counts().flatten()
            term_counts = pa.record_batch({"term": terms, "n": counts})
            yield term_counts.filter(pc.greater(counts, max_error * n_documents))
            # The null term is a sentinel that counts the documents with at least one term.
            yield pa.record_batch([[None], [n_documents]], term_counts.schema)

    partial_counts_df = df.select(
        text.distinct_terms(field, analyzer).alias("terms")
    ).mapInArrow(count_batch_terms, "term string, n bigint")
    counts_df, metrics = materialize_observed(
        partial_counts_df.groupBy("term").agg(F.sum("n").alias("approx_n")),
        documents=F.max("approx_n"),
    )
    n_documents = metrics["documents"] or 0
    min_count = math.ceil(Fraction(str(min_share)) * n_documents) - int(
        max_error * n_documents
    )
    frequent_df = counts_df.where(f"term IS NOT NULL AND approx_n >= {min_count}")
    return frequent_df.selectExpr("*", f"{n_documents}L AS n_documents")
