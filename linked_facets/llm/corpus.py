"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from linked_facets.operators.frames import repartition_for_parallelism
from linked_facets.sources import filesystem

# Set to true if one source dominates the corpus; otherwise packed sequences would be nearly empty.
ALLOW_SAME_SOURCE_SETTING = "spark.linked_facets.packing.allowSameSource"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the corpus directory."""
    return spark.read.parquet(filesystem.join_path(corpus_dir, f"{table_name}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read documents (`doc_id`, `text`, `lang`, `source`, `n_chars`), partitioned to use all cores."""
    return repartition_for_parallelism(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )


def get_packing_source_column(spark: SparkSession) -> str | None:
    """Return the column that must be unique within a packed sequence, or None if disabled by config."""
    return (
        None
        if spark.conf.get(ALLOW_SAME_SOURCE_SETTING, "false").lower() == "true"
        else "source"
    )
