"""Z-order clustering of stored tables, for data skipping on any one of several fields.

A plain sort only helps filters on the sort field. Here each field's values are mapped to quantile
ranks, and rows are sorted by the interleaved bits of those ranks. Consecutive rows then span a
narrow range in every field, which Parquet's min/max statistics capture.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from linked_facets.functions.values import count_at_most_sql, literal
from linked_facets.sources.store import Layout, StoredTable

RANK_BITS = 6
# Approximate sample size and string prefix length used to estimate quantiles. They affect only the
# data layout, never which rows are kept.
SAMPLE_ROWS = 20_000
STRING_PREFIX_LENGTH = 32
# Target number of row groups per key range, subject to the row group size limits below.
BLOCKS_PER_RANGE = 512
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 275, 100_000


def cluster_table(table: StoredTable, fields: Sequence[str]) -> None:
    """Atomically rewrite a table, Z-ordered by the given scalar fields.

    Each key range is sorted independently, so a merge preserves the clustering by rewriting only
    the affected ranges.
    """
    n_rows = table.count()
    n_ranges = max(len(table.ranges()), 1)
    rows_per_block = min(
        max(n_rows // n_ranges // BLOCKS_PER_RANGE, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    table.rearrange(
        Layout(list(fields), z_order_sql(table.read(), fields, n_rows), rows_per_block)
    )


def with_block_ids(table: StoredTable) -> DataFrame:
    """Read a clustered table with a `block` column identifying each row's file and row group."""
    rows_per_block = table.folder.current()["layout"]["rows_per_block"]
    file_sql = "substring_index(_metadata.file_path, '/', -2)"
    block_sql = (
        f"concat({file_sql}, '#', _metadata.row_index DIV {rows_per_block}) AS block"
    )
    return table.read().selectExpr("*", block_sql)


def z_order_sql(df: DataFrame, fields: Sequence[str], n_rows: int) -> str:
    """Return SQL for a row's Z-value over the quantile ranks of `fields`. Nulls rank lowest."""
    if not 0 < len(fields) <= 63 // RANK_BITS:
        raise ValueError(f"a table can be ordered by 1 to {63 // RANK_BITS} fields")
    if nested_fields := [
        name for name in fields if not isinstance(df.schema[name].dataType, AtomicType)
    ]:
        raise ValueError(
            f"no filter can skip by the values of {', '.join(nested_fields)}"
        )
    dtypes, n_ranks = dict(df.dtypes), 1 << RANK_BITS
    value_exprs = [
        (
            f"left(`{name}`, {STRING_PREFIX_LENGTH})"
            if dtypes[name] == "string"
            else f"`{name}`"
        )
        for name in fields
    ]
    sample_df = df.select(*fields).sample(min(SAMPLE_ROWS / max(n_rows, 1), 1.0), 0)
    sorted_df = sample_df.limit(2 * SAMPLE_ROWS).selectExpr(
        *(
            f"sort_array(collect_list(struct({v} AS v))).v AS f{n}"
            for n, v in enumerate(value_exprs)
        )
    )
    quantiles_template = "transform(sequence(1, {1} - 1), i -> string(get({0}, int(i * size({0}) DIV {1}))))"
    quantiles = sorted_df.selectExpr(
        *(quantiles_template.format(c, n_ranks) for c in sorted_df.columns)
    ).first()

    return " | ".join(
        _rank_bits_sql(
            value_sql, dtypes[name], bounds, len(fields) - 1 - n, len(fields)
        )
        for n, (name, value_sql, bounds) in enumerate(
            zip(fields, value_exprs, quantiles)
        )
    )


def _rank_bits_sql(
    value_sql: str, sql_type: str, bounds: list[str | None], first_bit: int, stride: int
) -> str:
    """Return SQL for a value's quantile rank, with its bits spaced `stride` apart from `first_bit`.

    A value that spans several quantiles gets their middle rank.
    """
    distinct_bounds = [bound for bound in dict.fromkeys(bounds) if bound is not None]
    if not distinct_bounds:
        return "0L"
    ranks = [
        bounds.count(None) // 2,
        *(bounds.index(b) + (bounds.count(b) + 1) // 2 for b in distinct_bounds),
    ]
    spread_ranks = (
        sum((r >> n & 1) << (first_bit + n * stride) for n in range(RANK_BITS))
        for r in ranks
    )
    bounds_sql = (
        f"CAST(array({', '.join(map(literal, distinct_bounds))}) AS array<{sql_type}>)"
    )
    bucket_index_sql = count_at_most_sql(bounds_sql, len(distinct_bounds), value_sql)
    return f"get(array({', '.join(f'{bits}L' for bits in spread_ranks)}), {bucket_index_sql})"
