"""Exact quantiles for groups of any size.

Sorting a group's values in a single task is fastest for small groups, but does not scale to a
skewed group that holds a third of a large table, so group sizes are computed first. For large
groups, histograms iteratively narrow down *brackets*: small value ranges that contain the target
ranks, each with the count of values below it. Only values in these brackets are collected and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.operators.joins import lookup_join
from linked_facets.sources.scratch import materialize_with_count, materialize_observed

# Maximum number of values a task collects for a small group, or for one bracket of a large group.
MAX_VALUES = 250_000
# The first histogram is log-scaled, with this many bins per power of two regardless of value range.
BINS_PER_DOUBLING = 32
# Each subsequent histogram splits a bracket into this many equal-width bins.
BINS_PER_BRACKET = 4096

_SORTED_VALUES_SQL = "sort_array(collect_list(_x)) AS _sorted"


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    fractions: Mapping[str, float],
    max_values: int = MAX_VALUES,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group with any `aggregates` and the named, linearly interpolated quantiles.

    Values must be finite and group columns non-null. `df` is scanned twice if all groups are small,
    and otherwise once more per histogram; each histogram narrows a bracket roughly a thousandfold.
    """
    positions = {
        name: f"((_n - 1) * {float(fraction)!r}D)"
        for name, fraction in fractions.items()
    }
    ranks = [
        f"{round_fn}{position}"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    agg_exprs = [
        F.expr("count(*) AS _n"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    ]

    rows = df.withColumn("_x", F.expr(f"double(`{value}`)"))
    group_sizes = rows.groupBy(*by).agg(F.expr("count(*) AS _n"))
    large_groups, n_large = materialize_with_count(
        group_sizes.where(f"_n > {max_values:d}")
    )
    if n_large:
        brackets = _find_rank_brackets(
            rows.select(*by, "_x"), large_groups, by, ranks, max_values
        )
        groups = _gather_in_brackets(rows, brackets, by, len(ranks), agg_exprs)
        value_exprs = [
            _value_in_bracket_sql(rank, f"_bracket{n}") for n, rank in enumerate(ranks)
        ]
    else:
        groups = rows.groupBy(*by).agg(F.expr(_SORTED_VALUES_SQL), *agg_exprs)
        value_exprs = [f"_sorted[int({rank})]" for rank in ranks]

    rank_values = groups.selectExpr(
        "*", *(f"{sql} AS _value{n}" for n, sql in enumerate(value_exprs))
    )
    quantile_exprs = (
        f"{_interpolate_sql(f'_value{2 * n}', f'_value{2 * n + 1}', f'({position} % 1)')} AS `{name}`"
        for n, (name, position) in enumerate(positions.items())
    )
    return rank_values.selectExpr(
        *(f"`{name}`" for name in [*by, *aggregates]), *quantile_exprs
    )


def _interpolate_sql(low: str, high: str, share: str) -> str:
    return f"if({low} = {high}, {low}, (1 - {share}) * {low} + {share} * {high})"


def _find_rank_brackets(
    values: DataFrame,
    large_groups: DataFrame,
    by: Sequence[str],
    ranks: list[str],
    max_values: int,
) -> DataFrame:
    """Return one row per large group, with the range containing its nth target rank as `_bracket<n>`."""
    rank_conditions = [
        f"(_below <= {rank} AND {rank} < _below + _size)" for rank in ranks
    ]
    # log2 of any finite nonzero magnitude exceeds -1100, so applying the sign keeps the bins ordered.
    bin_sql = (
        f"if(_x = 0, 0, sign(_x) * floor((log2(abs(_x)) + 1100) * {BINS_PER_DOUBLING}))"
    )
    candidates = lookup_join(values, large_groups.selectExpr("*", "0L AS _below"), by)

    while True:
        histogram = candidates.groupBy(
            *by, "_n", "_below", F.expr(f"{bin_sql} AS _cell")
        ).agg(
            F.expr("count(*) AS _size"),
            F.expr("min(_x) AS _low"),
            F.expr("max(_x) AS _high"),
        )
        running_count = F.sum("_size").over(
            Window.partitionBy(*by, "_below").orderBy("_cell")
        )
        bin_offsets = histogram.withColumn(
            "_below", F.col("_below") + running_count - F.col("_size")
        )
        target_bins, metrics = materialize_observed(
            bin_offsets.where(" OR ".join(rank_conditions)).drop("_cell"),
            too_wide=F.expr(f"count_if(_size > {max_values:d} AND _low < _high)"),
        )
        if not metrics["too_wide"]:
            break
        candidates = lookup_join(values, target_bins, by).where(
            "_x >= _low AND _x <= _high"
        )
        bin_sql = f"if(_low = _high, 0, floor((_x - _low) / (_high - _low) * {BINS_PER_BRACKET}))"

    return target_bins.groupBy(*by).agg(
        *(
            F.expr(
                f"max(if({condition}, struct(_low, _high, _below), NULL)) AS _bracket{n}"
            )
            for n, condition in enumerate(rank_conditions)
        )
    )


def _gather_in_brackets(
    rows: DataFrame,
    brackets: DataFrame,
    by: Sequence[str],
    n_ranks: int,
    totals: list[Column],
) -> DataFrame:
    """Return each group's aggregates, its brackets, and its candidate values as `_sorted`.

    Small groups collect all their values. Brackets with a single distinct value collect none.
    """
    in_any_bracket = " OR ".join(
        f"(_x >= {b}._low AND _x <= {b}._high AND {b}._low < {b}._high)"
        for b in (f"_bracket{n}" for n in range(n_ranks))
    )
    candidates = lookup_join(rows, brackets, by, "left").where(
        f"_bracket0 IS NULL OR {in_any_bracket}"
    )
    sorted_values = candidates.groupBy(*by).agg(F.expr(_SORTED_VALUES_SQL))
    groups = rows.groupBy(*by).agg(*totals)
    return groups.join(sorted_values, list(by), "left").join(brackets, list(by), "left")


def _value_in_bracket_sql(rank: str, bracket: str) -> str:
    start = f"array_position(_sorted, {bracket}._low) - 1"
    return (
        f"CASE WHEN {bracket} IS NULL THEN _sorted[int({rank})] "
        f"WHEN {bracket}._low = {bracket}._high THEN {bracket}._low "
        f"ELSE _sorted[int({start} + {rank} - {bracket}._below)] END"
    )
