"""DataFrame helpers for controlling partitioning, caching and query plans."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Below this size, task scheduling overhead outweighs the extra parallelism.
MIN_BYTES_PER_TASK = 128 * 1024
# Amount of Parquet data that one task can sort in memory.
SORTED_BYTES_PER_TASK = 8 << 20
# Cap the task count, since the optimizer can greatly overestimate anything but a plain scan.
MAX_SORTING_TASKS = 20_000
# Enough tasks to saturate a large cluster, but few enough for one task to merge their results.
MAX_AGGREGATION_TASKS = 10_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across the available cores ahead of expensive per-row work.

    An input with at least one full split per core is already parallel and is not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    n_partitions = min(n_cores, size_bytes // MIN_BYTES_PER_TASK)
    if n_partitions < 2 or size_bytes >= n_cores * split_bytes:
        return df
    return df.repartition(n_partitions, *unique_key)


def range_repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Range partition a scan by `key` and sort each partition. Tiny inputs are left unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_partitions = max(
        min(n_cores, size_bytes // MIN_BYTES_PER_TASK),
        size_bytes // SORTED_BYTES_PER_TASK,
    )
    if n_partitions < 2:
        return df
    return df.repartitionByRange(
        min(n_partitions, MAX_SORTING_TASKS), key
    ).sortWithinPartitions(key)


def coalesce_large_scan(df: DataFrame) -> DataFrame:
    """Coalesce a very large scan whose tasks each send a large partial aggregate to one reducer."""
    return df.coalesce(MAX_AGGREGATION_TASKS)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from re-evaluating it.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It can't do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, without truncating its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
