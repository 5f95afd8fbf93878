"""Top-N, pagination and row numbering that never sort a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.operators.frames import (
    with_column_no_pushdown,
    union_all,
    coalesce_large_scan,
)
from linked_facets.operators.joins import lookup_join
from linked_facets.sources.scratch import materialize, materialized

Order = Sequence[Column | str]

# Pages that end within this many rows use a top-N query instead of a full sort.
MAX_LEADING_ROWS = 2_000


def top_rows(
    df: DataFrame, order: Order, size: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `size` rows, ranked from 1. Each task emits only its local top `size`."""
    # The limit bounds the window. A constant partition key avoids Spark's unpartitioned window warning.
    top_df = with_column_no_pushdown(df.orderBy(*order).limit(size), "_all", F.lit(0))
    row_number = F.row_number().over(Window.partitionBy("_all").orderBy(*order))
    return top_df.withColumn(rank_col, row_number.cast("bigint")).drop("_all")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    size: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `size` rows of each group, ranked from 1.

    For limits of up to 1,000, Spark also applies the limit in each task before the shuffle, so a
    skewed group shuffles at most `size` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_df = df.withColumn(rank_col, row_number).where(f"`{rank_col}` <= {size:d}")
    return top_df.withColumn(rank_col, F.expr(f"bigint(`{rank_col}`)"))


def table_page(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    sort: Order,
    offset: int = 0,
    size: int = 50,
) -> DataFrame:
    """Return one page of a sorted result table, with each row's global `position`.

    Ties are broken by the unique `key`, so consecutive pages neither overlap nor skip rows. For
    deep pages, the keys are range-partitioned and only partitions overlapping the page are read.
    """
    if offset < 0 or size < 1:
        raise ValueError("a page needs an offset of 0 or more and a size of 1 or more")
    if offset + size <= MAX_LEADING_ROWS:
        top_df = top_rows(
            coalesce_large_scan(df), [*sort, key], offset + size, "position"
        )
        return top_df.where(f"position > {offset:d}").select(key, "position", *columns)

    with materialized(
        range_partition_with_row_ids(df, [*sort, key]).select(key, "_slice", "_serial")
    ) as sorted_keys:
        page_partitions = _compute_partition_offsets(sorted_keys, []).where(
            f"_end > {offset} AND _end - _rows < {offset + size}"
        )
        page_parts = [sorted_keys.limit(0).selectExpr(f"`{key}`", "0L AS position")]
        for partition in page_partitions.take(size):
            shift = partition["_end"] - partition["_rows"] - partition["_first"]
            in_page = F.col("_serial").between(
                offset - shift, offset + size - 1 - shift
            )
            rows = sorted_keys.where((F.col("_slice") == partition["_slice"]) & in_page)
            page_parts.append(
                rows.select(key, (F.col("_serial") + shift + 1).alias("position"))
            )
        page = materialize(union_all(page_parts))
    return lookup_join(df, page, key).select(key, "position", *columns)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_col: str | None, output_col: str
) -> DataFrame:
    """Number each group's rows from 0, ordered by a column that is unique within the group.

    A window would sort each group in a single task. Instead, rows are range-partitioned evenly and
    only the partition row counts go through a cumulative sum. Group columns must be non-null.
    Without `order_col`, rows are numbered in their existing partitions and are not shuffled.
    """
    if order_col:
        partitioned_df = materialize(
            range_partition_with_row_ids(df, [*group_cols, order_col])
        )
    else:
        sorted_df = df.sortWithinPartitions(*group_cols) if group_cols else df
        partitioned_df = materialize(
            _with_partition_and_row_ids(sorted_df), compression="zstd"
        )
    # Materialize the offsets so the planner can see that they are small enough to broadcast.
    with_offsets = lookup_join(
        partitioned_df,
        materialize(_compute_partition_offsets(partitioned_df, group_cols)),
        [*group_cols, "_slice"],
    )
    return with_offsets.select(
        *df.columns, F.expr("_end - _rows + (_serial - _first)").alias(output_col)
    )


def range_partition_with_row_ids(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID (`_slice`) and row ID (`_serial`).

    Partitions are evenly sized, and row IDs are consecutive within each. Materialize the result
    before reusing it: recomputation may choose different partition boundaries.
    """
    return _with_partition_and_row_ids(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def _with_partition_and_row_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the count (`_rows`), `_first` row ID and running count (`_end`) per group and partition."""
    partition_stats = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_serial) AS _first")
    )
    # One row per partition bounds the window. The constant key avoids the unpartitioned window warning.
    window = Window.partitionBy(*group_cols, F.col("_slice") < 0).orderBy("_slice")
    return partition_stats.withColumn("_end", F.sum("_rows").over(window))
