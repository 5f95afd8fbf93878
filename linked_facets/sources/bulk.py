"""Build, write and read search index bulk actions in the format that bulk clients expect."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.functions import json_values
from linked_facets.operators.frames import with_column_no_pushdown, union_all
from linked_facets.operators.ranking import number_rows
from linked_facets.schema import CollectionSpec, Field, FieldType
from linked_facets.session import run_concurrently
from linked_facets.sources import filesystem
from linked_facets.sources.ndjson import GZIP_OPTIONS, MAX_LINES_PER_FILE, to_json_line
from linked_facets.sources.versions import VersionedFolder

# The mapping type of every action, and the number of actions sent in one request.
DOCUMENT_TYPE = "document"
CHUNK_SIZE = 1000

_METADATA_COLUMNS = ("_index", "_type", "_id")


def build_bulk_actions(
    lines_df: DataFrame, specs: Sequence[CollectionSpec], chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build an action with a chunk number for each JSON object `line`, routed by `collection`.

    Field type validation is left to the index. `_id` is the key as a string, or null if the key is
    neither a string nor an integer. If `line_no` is present, lines are deduplicated and chunked in
    `line_no` order within each collection. Otherwise they are chunked in their existing order,
    without a shuffle.
    """
    order_columns = ["line_no"] if "line_no" in lines_df.columns else []
    key_fields = {spec.name: Field(spec.key, FieldType.KEYWORD) for spec in specs}
    known_lines_df = lines_df.where(F.col("collection").isin(*key_fields))
    raw_fields_sql = json_values.raw_fields(
        "line", tuple(dict.fromkeys(key_fields.values()))
    )
    parsed_df = with_column_no_pushdown(
        known_lines_df, "raw", F.expr(raw_fields_sql)
    ).where("raw IS NOT NULL")
    id_cases_sql = " ".join(
        f"WHEN '{name}' THEN {json_values.cast_scalar_sql(f'raw.`{key.name}`', key, 'line')}"
        for name, key in key_fields.items()
    )
    actions_df = parsed_df.selectExpr(
        *order_columns,
        "collection AS _index",
        f"'{DOCUMENT_TYPE}' AS _type",
        f"CASE collection {id_cases_sql} END AS _id",
        # In valid JSON, an unescaped line break can only be whitespace between tokens.
        r"replace(replace(line, '\n', ' '), '\r', ' ') AS _source",
    )

    def number_in_input_order(index: str) -> DataFrame:
        return number_rows(
            actions_df.where(F.col("_index") == index), [], None, "position"
        )

    if order_columns:
        numbered_df = number_rows(
            actions_df.distinct(), ["_index"], "line_no", "position"
        )
    else:
        # Number each index separately to avoid a sort, which would spill to disk.
        numbered_df = union_all(
            run_concurrently(lines_df.sparkSession, number_in_input_order, key_fields)
        )
    return numbered_df.selectExpr(
        *actions_df.columns, f"position DIV {chunk_size:d} AS chunk_no"
    )


def build_document_actions(
    collections: Mapping[CollectionSpec, DataFrame], chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Serialize extracted or published documents to JSON and apply `build_bulk_actions`."""
    lines_df = union_all(
        documents_df.select(
            F.lit(spec.name).alias("collection"),
            to_json_line(documents_df).alias("line"),
        )
        for spec, documents_df in collections.items()
    )
    return build_bulk_actions(lines_df, list(collections), chunk_size)


def write_bulk_actions(
    actions_df: DataFrame, location: str, gzipped: bool = False
) -> dict[str, int]:
    """Write actions as JSON Lines, one folder per index, with `_source` as a nested object.

    Returns the action count of each non-empty index. The counts are also stored in the manifest.
    """
    sequence_columns = [
        name
        for name in actions_df.columns
        if name not in (*_METADATA_COLUMNS, "_source")
    ]
    fields_sql = ", ".join([*sequence_columns, *_METADATA_COLUMNS])
    metadata_sql = f"to_json(struct({fields_sql}), map('ignoreNullFields', 'false'))"
    lines_df = actions_df.selectExpr(
        "_index AS index",
        f"""concat(trim(TRAILING '}}' FROM {metadata_sql}), ',"_source":', _source, '}}') AS action""",
    )
    folder = VersionedFolder(actions_df.sparkSession, location)
    previous_manifest = folder.latest()
    part = folder.new_part()
    options = (
        GZIP_OPTIONS | {"maxRecordsPerFile": MAX_LINES_PER_FILE} if gzipped else {}
    )

    # Write each index separately; a single partitioned write would first sort all lines by index.
    def write_index(index: str) -> None:
        index_df = lines_df.where(F.col("index") == index).select("action")
        index_df.write.options(**options).text(
            folder.path(part, f"index={quote(index, safe='')}")
        )

    counts = dict(actions_df.groupBy("_index").count().toLocalIterator())
    filesystem.make_folder(actions_df.sparkSession, folder.path(part))
    run_concurrently(actions_df.sparkSession, write_index, counts)
    folder.commit(
        previous_manifest, [part], schema=actions_df.schema.toDDL(), actions=counts
    )
    return counts


def read_bulk_actions(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest actions written to a location, with `_source` as a JSON string."""
    folder = VersionedFolder(spark, location)
    manifest = folder.current()
    reader = spark.read.schema(manifest["schema"]).options(
        mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.json(folder.path(*manifest["parts"]))
