"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table cuts the lineage, survives the loss of any executor, and tells the planner its
true size. A scratch folder is removed when it is released, or else when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linked_facets.sources import filesystem

_FOLDERS: WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return _create_temp_folder(spark, label).location


def materialize(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return a DataFrame that reads it back."""
    folder = _create_temp_folder(df.sparkSession, "table")
    path = filesystem.join_path(folder.location, "rows")
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files behind `materialize` results no longer in use. Other inputs are ignored."""
    for table in tables:
        if folder := _FOLDERS.pop(table, None):
            folder.remove()


@contextmanager
def materialized(df: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block and delete its files on exit."""
    materialized_df = materialize(df, compression=compression)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def materialize_observed(
    df: DataFrame, compression: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics collected during the write."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(df.observe(observation, *metric_cols), compression=compression),
        observation.get,
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_observed(df, rows=F.expr("count(*)"))
    return materialized_df, metrics["rows"]


def _create_temp_folder(spark: SparkSession, label: str) -> filesystem.TemporaryFolder:
    return filesystem.TemporaryFolder(
        spark, _get_shared_root(spark), f"linked-facets-{label}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
