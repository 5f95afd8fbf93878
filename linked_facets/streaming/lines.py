"""Streaming source and checkpointed writer for staged lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linked_facets.catalog import STAGED_LINES_SCHEMA
from linked_facets.sources.warehouse import Warehouse

MAX_BYTES_PER_BATCH = 32 << 30


def read_line_stream(
    spark: SparkSession, input_path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream staged lines from Parquet files anywhere under `input_path`, oldest files first."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes_per_batch}
    return (
        spark.readStream.schema(STAGED_LINES_SCHEMA)
        .options(**options)
        .parquet(str(input_path))
    )


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the warehouse, alongside its output tables."""
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path("checkpoints", job_name)
    )
