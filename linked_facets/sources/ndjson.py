"""Read and write staging files, which store documents as gzipped JSON Lines."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.operators.validation import validate_extracted_lines
from linked_facets.schema import CollectionSpec
from linked_facets.sources.versions import VersionedFolder, write_with_count

# Every line repeats the field names, so even a fast gzip level reduces the size by about 90%.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
# Extracts are retained alongside their derived data, so a higher compression level is worth it.
HIGH_COMPRESSION_GZIP_OPTIONS = GZIP_OPTIONS | {"zlib.compress.level": "FIVE"}
# Gzip is not splittable, so each file is read by a single task.
MIN_LINES_PER_FILE = 5_000
MAX_LINES_PER_FILE = 250_000


@dataclass(frozen=True)
class Extract:
    """A complete folder of JSON Lines, and whether it was reused from a previous run."""

    path: str
    lines: int
    reused: bool


def write_ndjson(
    df: DataFrame,
    path: str,
    lines_per_file: int = MAX_LINES_PER_FILE,
    gzip_options: Mapping[str, str] = GZIP_OPTIONS,
) -> int:
    """Write one JSON object per row to a new folder, and return the number of lines.

    Null fields are included. Booleans are encoded as 1 and 0, dates as their year, and NaN and
    infinity as null. Non-ASCII characters are escaped, so no reader can treat them as line breaks.
    """
    options = {
        **gzip_options,
        "maxRecordsPerFile": lines_per_file,
        "ignoreNullFields": False,
        "writeNonAsciiCharacterAsCodePoint": True,
    }
    return write_with_count(
        df.selectExpr(*_encode_columns(df)),
        lambda encoded_df: encoded_df.write.options(**options).json(path),
    )


def compute_lines_per_file(spark: SparkSession, n_lines: int) -> int:
    """Return the lines per file that spread `n_lines` across all cores, within the file limits."""
    lines_per_core = n_lines // spark.sparkContext.defaultParallelism + 1
    return min(max(lines_per_core, MIN_LINES_PER_FILE), MAX_LINES_PER_FILE)


def to_json_line(df: DataFrame) -> Column:
    """Serialize each row to a JSON string, with the same value encoding as `write_ndjson`."""
    return F.to_json(
        F.struct(*map(F.expr, _encode_columns(df))), {"ignoreNullFields": "false"}
    )


def read_lines(spark: SparkSession, path: str, spec: CollectionSpec) -> DataFrame:
    """Read one collection's files as unparsed text, with columns `collection` and `line`."""
    lines_df = spark.read.text(path, lineSep="\n").toDF("line")
    return lines_df.select(F.lit(spec.name).alias("collection"), "line")


def preview_keys(spark: SparkSession, path: str, spec: CollectionSpec) -> DataFrame:
    """Extract each line's integer key, or null, using a best-effort regex instead of parsing."""
    key_text = F.regexp_extract("line", rf'"{re.escape(spec.key)}":\s*(-?[0-9]+)', 1)
    keyed_df = with_column_no_pushdown(
        read_lines(spark, path, spec), "key", key_text.try_cast("bigint")
    )
    return keyed_df.select(F.col("key").alias(spec.key))


def read_ndjson(spark: SparkSession, path: str, spec: CollectionSpec) -> DataFrame:
    """Read and validate one collection's files, with results in the format of `validate_lines`."""
    return validate_extracted_lines(read_lines(spark, path, spec), spec)


def materialize_once(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    location: str,
    source_fingerprint: str,
    lines_per_file: int = MAX_LINES_PER_FILE,
) -> Extract:
    """Stage the output of `build_df()` unless a complete extract of `source_fingerprint` exists.

    Files from an incomplete extract have no manifest, so they are never reused or read.
    """
    folder = VersionedFolder(spark, location)
    manifest = folder.latest()
    reused = manifest is not None and manifest["origin"] == source_fingerprint
    if not reused:
        part = folder.new_part()
        n_lines = write_ndjson(
            build_df(), folder.path(part), lines_per_file, HIGH_COMPRESSION_GZIP_OPTIONS
        )
        manifest = folder.commit(
            manifest, [part], origin=source_fingerprint, lines=n_lines
        )
    return Extract(folder.path(manifest["parts"][0]), manifest["lines"], reused)


def _encode_columns(df: DataFrame) -> list[str]:
    return [
        f"{_encode_value(f'`{name}`', sql_type)} AS `{name}`"
        for name, sql_type in df.dtypes
    ]


def _encode_value(value_sql: str, sql_type: str) -> str:
    if sql_type == "date":
        return f"year({value_sql})"
    if sql_type == "boolean":
        return f"int({value_sql})"
    if sql_type == "double":
        return f"CASE WHEN abs({value_sql}) < double('Infinity') THEN {value_sql} END"
    if sql_type in ("array<boolean>", "array<double>"):
        element_type = sql_type.removeprefix("array<").removesuffix(">")
        return f"transform({value_sql}, item -> {_encode_value('item', element_type)})"
    return value_sql
