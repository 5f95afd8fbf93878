"""Read and write self-describing snapshots of collections as compressed JSON Lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from linked_facets.functions.json_values import get_staging_type
from linked_facets.functions.text import ANALYZER_SETTINGS
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources import filesystem
from linked_facets.sources.ndjson import read_lines, write_ndjson
from linked_facets.sources.versions import VersionedFolder

METADATA_FILE = "snapshot.json"


class IncompleteSnapshot(ValueError):
    """Raised when a snapshot's metadata is missing or doesn't match its contents."""


def write_snapshot(
    spark: SparkSession, collections: Mapping[CollectionSpec, DataFrame], location: str
) -> None:
    """Export documents with their field types and analyzer settings.

    Once fully written, the snapshot atomically replaces any previous one. It is stored in a single
    self-contained folder, `Snapshot.folder`, which contains no files from other exports.
    """
    folder = VersionedFolder(spark, location)
    previous_version = folder.latest()
    part = folder.new_part()

    def export_collection(spec: CollectionSpec) -> dict:
        doc_count = write_ndjson(collections[spec], folder.path(part, spec.name))
        field_types = {field.type for field in spec.fields}
        analyzers = {
            name: steps
            for name, steps in ANALYZER_SETTINGS.items()
            if name in field_types
        }
        return {**spec.to_dict(), "analyzers": analyzers, "documents": doc_count}

    metadata = {"collections": run_concurrently(spark, export_collection, collections)}
    filesystem.create_json(spark, folder.path(part, METADATA_FILE), metadata)
    folder.commit(previous_version, [part], **metadata)


class Snapshot:
    """Reads the latest snapshot at a location, or a copy of its `folder`, with no external state."""

    def __init__(self, spark: SparkSession, location: str):
        versioned_folder = VersionedFolder(spark, location)
        self._spark = spark
        latest_version = versioned_folder.latest()
        self.folder = (
            versioned_folder.path(*latest_version["parts"])
            if latest_version
            else str(location)
        )
        metadata_path = filesystem.join_path(self.folder, METADATA_FILE)
        if not filesystem.glob_paths(spark, metadata_path):
            raise IncompleteSnapshot(f"{self.folder} has no {METADATA_FILE}")
        entries = filesystem.read_json(spark, metadata_path)["collections"]
        self.specs = [CollectionSpec.from_dict(entry) for entry in entries]
        self.sizes = {entry["name"]: entry["documents"] for entry in entries}
        self.analyzers = {entry["name"]: entry["analyzers"] for entry in entries}

    def path(self, spec: CollectionSpec) -> str:
        """Return the folder containing a collection's JSON Lines files."""
        return filesystem.join_path(self.folder, spec.name)

    def documents(self, spec: CollectionSpec) -> DataFrame:
        """Read documents with the staging schema, in which years and flags are integers.

        Malformed records fail the read.
        """
        reader = self._spark.read.schema(get_staged_schema(spec)).option(
            "mode", "FAILFAST"
        )
        return reader.json(self.path(spec))

    def verify(self) -> None:
        """Read every line and raise `IncompleteSnapshot` if the counts don't match the metadata.

        Reading also validates each file's checksum.
        """

        def validate_collection(spec: CollectionSpec) -> str | None:
            if not filesystem.glob_paths(self._spark, self.path(spec)):
                return f"the folder {spec.name} is missing"
            actual = read_lines(self._spark, self.path(spec), spec).count()
            expected = self.sizes[spec.name]
            return (
                None
                if actual == expected
                else f"{spec.name} has {actual} of {expected} documents"
            )

        if errors := list(
            filter(None, run_concurrently(self._spark, validate_collection, self.specs))
        ):
            raise IncompleteSnapshot(f"in {self.folder}, {' and '.join(errors)}")


def get_staged_schema(spec: CollectionSpec) -> str:
    """Return the DDL schema of a collection's JSON documents."""
    return ", ".join(
        f"`{field.name}` {get_staging_type(field)}" for field in spec.fields
    )
