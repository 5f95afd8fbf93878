"""Semi-joins and anti-joins that propagate a document selection to related collections.

A multi-valued link field may be passed as an array, or exploded to one row per document and value.
The exploded form suits documents with too many links for a single row.

A selection too large to broadcast pre-filters the other side before the shuffle (see `bloom.py`).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.bloom import filter_by_keys
from linked_facets.operators.facets import explode_distinct_values
from linked_facets.operators.frames import union_all
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.schema import CollectionSpec, Relation


def related_filter(
    df: DataFrame,
    other: DataFrame,
    relation: Relation,
    negate: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Semi-join `df` to `other` on the relation, or anti-join if `negate` is set.

    `df` belongs to the relation's left collection and `other` to its right. No row is duplicated.
    Skewed join keys are detected from `df`, unless `salting` names a table that is cheaper to scan.
    """
    if relation.left_is_list:
        return related_filter_multi(df, other, relation, negate)
    key = relation.left.key
    salting = None if relation.left_key == key else salting or Salting(df, key)
    filtered_df = filter_by_keys(
        df, _distinct_join_keys(other, relation), relation.left_key, negate, salting
    )
    return filtered_df.selectExpr(*(f"`{column}`" for column in df.columns))


def related_filter_multi(
    df: DataFrame, other: DataFrame, relation: Relation, negate: bool = False
) -> DataFrame:
    """Apply `related_filter` to a multi-valued link field; a row matches if any of its links does."""
    key = relation.left.key
    matched_keys = matching_links(df, other, relation).select(key).distinct()
    filtered_df = filter_by_keys(df, matched_keys, key, negate)
    return filtered_df.selectExpr(*(f"`{column}`" for column in df.columns))


def with_link_flag(
    df: DataFrame,
    other: DataFrame,
    relation: Relation,
    flag_col: str,
    salting: Salting | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` to `df` that is true for the rows `related_filter` would keep."""
    key = relation.left.key
    join_key = relation.left_key
    if relation.left_is_list:
        join_key = key
        lookup_keys = matching_links(df, other, relation).select(key).distinct()
    else:
        lookup_keys = _distinct_join_keys(other, relation)
    salting = None if join_key == key else salting or Salting(df, key)
    flagged_df = lookup_join(
        df, lookup_keys.withColumn(flag_col, F.lit(True)), join_key, "left", salting
    )
    return flagged_df.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def matching_links(
    df: DataFrame, other: DataFrame, relation: Relation, salting: Salting | None = None
) -> DataFrame:
    """Return the document key and link value for each link in `df` that has a match in `other`."""
    links = explode_distinct_values(
        df.select(relation.left.key, relation.left_key), relation.left_key
    )
    right_keys = _distinct_join_keys(other, relation)
    return filter_by_keys(links, right_keys, relation.left_key, salting=salting)


def traverse_relations(
    start: DataFrame, steps: Sequence[tuple[Relation, DataFrame]]
) -> DataFrame:
    """Propagate a selection along several relations and return the last collection's matches.

    Each step pairs a relation from the previous collection to the next with the next collection's
    documents, which may already be filtered.
    """
    selection = start
    for relation, documents in steps:
        selection = related_filter(documents, selection, relation.reversed())
    return selection


def related_counts(
    selection: DataFrame, neighbours: Mapping[Relation, DataFrame]
) -> DataFrame:
    """Count the linked documents on both sides of the relation to each neighbouring `collection`.

    `n_linked` counts the neighbour's documents with a link to the selection, and `n_selected`
    the selected documents with a link to the neighbour.
    """

    def count_links(relation: Relation, neighbour: DataFrame) -> DataFrame:
        if relation.right_key == relation.right.key:
            counts = _count_linked_documents(selection, neighbour, relation).toDF(
                "n_selected", "n_linked"
            )
        else:
            reversed_relation = relation.reversed()
            counts = _count_linked_documents(
                neighbour, selection, reversed_relation
            ).toDF("n_linked", "n_selected")
        return counts.selectExpr(
            f"'{relation.right.name}' AS collection", "n_linked", "n_selected"
        )

    return union_all(
        count_links(relation, neighbour) for relation, neighbour in neighbours.items()
    )


def audit_relations(
    links: Mapping[Relation, DataFrame], documents: Mapping[CollectionSpec, DataFrame]
) -> DataFrame:
    """Check referential integrity: count missing links, broken links and unreferenced documents.

    Returns one row per relation. `links` holds the key and link field of each relation's left side,
    and `documents` the keys of each collection. Links and keys are unioned and grouped instead of
    joined, so the links of a hot key are partially aggregated before the shuffle.
    """
    key_dfs, count_dfs = [], []
    for relation, left_df in links.items():
        label = f"'{relation.name}' AS relation"
        field = relation.left_key
        exploded_links = explode_distinct_values(left_df, field)
        key_dfs.append(
            exploded_links.selectExpr(
                label, f"`{field}` AS value", "1L AS links", "0 AS known"
            )
        )
        key_dfs.append(
            documents[relation.right].selectExpr(
                label, f"`{relation.right_key}` AS value", "0L AS links", "1 AS known"
            )
        )
        count_dfs.append(
            documents[relation.left].selectExpr(label, "count(*) AS documents")
        )
        if relation.left_is_list:
            surplus_sql = f"count(*) - count(DISTINCT `{relation.left.key}`) AS surplus"
            count_dfs.append(exploded_links.selectExpr(label, surplus_sql))

    # `surplus` counts the links beyond a document's first, which only array fields can have.
    key_stats = (
        union_all(key_dfs)
        .groupBy("relation", "value")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("max(known) AS known"),
            F.expr("0L AS surplus"),
        )
    )
    metric_exprs = {
        "n_documents": "documents",
        "n_unlinked": "nvl(documents, 0) - nvl(links, 0) + nvl(surplus, 0)",
        "n_links": "links",
        "n_broken": "if(known = 0, links, 0)",
        "n_unreferenced": "if(links = 0, 1, 0)",
    }
    return (
        union_all([key_stats, *count_dfs], fill_missing=True)
        .groupBy("relation")
        .agg(
            *(
                F.expr(f"nvl(sum({sql}), 0) AS {name}")
                for name, sql in metric_exprs.items()
            )
        )
    )


def _count_linked_documents(
    left_df: DataFrame, right_df: DataFrame, relation: Relation
) -> DataFrame:
    """Return one row counting the referencing `left_df` and the referenced `right_df` documents."""
    field = relation.left_key
    if relation.left_is_list:
        links = matching_links(left_df, right_df, relation)
        return links.agg(F.count_distinct(relation.left.key), F.count_distinct(field))
    key_counts = (
        left_df.groupBy(field)
        .count()
        .join(_distinct_join_keys(right_df, relation), field, "left_semi")
    )
    return key_counts.selectExpr("nvl(sum(count), 0)", "count(*)")


def _distinct_join_keys(other: DataFrame, relation: Relation) -> DataFrame:
    """Return the relation's distinct right-side join keys, renamed to the left-side join column."""
    join_keys = explode_distinct_values(
        other.select(relation.right_key), relation.right_key
    )
    if relation.right_key != relation.right.key:
        join_keys = join_keys.distinct()
    return join_keys.toDF(relation.left_key)
