"""Denormalize tables into one row per entity.

Each child table is aggregated to one row per parent before it is joined. This avoids join
fan-out: every join key is unique on at least one side.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.values import contains_any
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.ranking import Order, top_per_group

# Delimiter for multi-valued fields that are flattened to a string.
SEPARATOR = "|"

Aggregates = Mapping[str, Column]


def project(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select `columns` unchanged, plus renamed columns given as `new="old"`."""
    return df.selectExpr(
        *(f"`{name}`" for name in columns),
        *(f"`{old}` AS `{new}`" for new, old in aliases.items()),
    )


def flag_contains_any(
    df: DataFrame, column: str, phrases: Iterable[str], output_column: str
) -> DataFrame:
    """Flag rows whose raw text contains any phrase, ignoring case. Null text gives a null flag."""
    return df.withColumn(output_column, contains_any(column, phrases))


def inner_lookup(
    df: DataFrame, lookups: Mapping[str, DataFrame], salt_by: str
) -> DataFrame:
    """Inner join each lookup table on its key column, dropping unmatched rows.

    `salt_by` is the column used to salt skewed join keys, such as the primary key of `df`.
    """
    return _join_lookups(df, lookups, "inner", Salting(df, salt_by))


def left_lookup(
    df: DataFrame, lookups: Mapping[str, DataFrame], salt_by: str
) -> DataFrame:
    """Left join variant of `inner_lookup`. Null or unmatched keys leave the added columns null."""
    return _join_lookups(df, lookups, "left", Salting(df, salt_by))


def extend_entity(
    parent: DataFrame, extensions: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join tables that have at most one row per parent, shuffling the parent only once."""
    for extension in extensions:
        parent = parent.join(extension, key, "left")
    return parent


def join_rollup(
    parent: DataFrame, child: DataFrame, key: str, aggregates: Aggregates
) -> DataFrame:
    """Join aggregates of each parent's child rows. They are null for parents with no children."""
    keyed_child = child.where(f"`{key}` IS NOT NULL")
    rollup = keyed_child.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return extend_entity(parent, [rollup], key)


def join_children(
    parent: DataFrame, children: Iterable[tuple[DataFrame, Aggregates]], key: str
) -> DataFrame:
    """Apply `join_rollup` to each of several independent child tables."""
    for child, aggregates in children:
        parent = join_rollup(parent, child, key, aggregates)
    return parent


def bridge_rollup(
    parent: DataFrame,
    bridge: DataFrame,
    child: DataFrame,
    keys: tuple[str, str],
    column: str,
) -> DataFrame:
    """Join the distinct values of a child column through a many-to-many bridge table.

    `keys` are the bridge's parent and child key columns. Child rows are first aggregated by key.
    """
    parent_key, child_key = keys
    keyed_child = child.where(f"`{child_key}` IS NOT NULL")
    joined = lookup_join(
        bridge, group_set(keyed_child, [child_key], [column]), child_key
    )
    values = joined.select(parent_key, F.explode_outer(column).alias(column))
    return join_rollup(parent, values, parent_key, {column: value_set(column)})


def value_set(column: str) -> Column:
    """Aggregate a column into a sorted array of distinct non-null values, or null if empty.

    Used for every list field. Values are deduplicated before the shuffle, so a group's aggregation
    buffer is never larger than its result.
    """
    return F.expr(f"nullif(sort_array(collect_set(`{column}`)), array())")


def group_set(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Group by `keys` and aggregate each column with `value_set`."""
    return df.groupBy(*keys).agg(
        *(value_set(column).alias(column) for column in columns)
    )


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def group_concat(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    separator: str = SEPARATOR,
) -> DataFrame:
    """Group by `keys`, returning `n_rows` and each column's non-null values as a delimited string.

    Values are sorted ascending by their original type, and duplicates are kept. The result is null
    if there are no values. Duplicates are shuffled as counts and only expanded in the final string.
    """
    counts = df.groupBy(*keys, *columns).agg(F.expr("count(*) AS _times"))
    delimiter = F.lit(separator)

    def concat_values(column: str) -> Column:
        run_sql = f"CASE WHEN `{column}` IS NOT NULL THEN struct(`{column}` AS value, _times) END"
        runs = F.expr(f"nullif(sort_array(collect_list({run_sql})), array())")
        expanded = F.transform(
            runs,
            lambda run: F.repeat(
                F.concat(delimiter, run.value.cast("string")), run["_times"]
            ),
        )
        return F.substr(F.array_join(expanded, ""), F.lit(len(separator) + 1)).alias(
            column
        )

    return counts.groupBy(*keys).agg(
        F.expr("sum(_times) AS n_rows"), *map(concat_values, columns)
    )


def split_multivalue(
    df: DataFrame, columns: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Split string columns on a literal separator into sorted arrays of distinct values.

    Values are not trimmed and empty strings are kept. Non-string columns are left unchanged.
    """
    dtypes = dict(df.dtypes)
    split_columns = {
        column: F.sort_array(F.array_distinct(F.split(column, re.escape(separator))))
        for column in columns
        if dtypes[column] == "string"
    }
    return df.withColumns(split_columns)


def _join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str, salting: Salting
) -> DataFrame:
    for key, lookup in lookups.items():
        df = lookup_join(df, lookup, key, how, salting)
    return df
