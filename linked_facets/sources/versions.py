"""Versioned directories with atomic updates: write the data first, then commit a manifest.

    <location>/data/<part>/      immutable files from one write
    <location>/versions/N.json   manifest listing the parts of version N

Readers use the highest-numbered manifest, and a manifest is written only after its data, so partial
writes are never visible on any file system. Committed data is never deleted, because a running
query may still be reading an earlier version; see `unused_parts`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linked_facets.sources import filesystem


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned location that supports a single writer and concurrent readers."""

    spark: SparkSession
    location: str

    def new_part(self) -> str:
        """Generate a unique name for a new part."""
        return uuid4().hex

    def new_draft(self) -> filesystem.TemporaryFolder:
        """Create a temporary part. Call its `keep` method before referencing it in a manifest."""
        return filesystem.TemporaryFolder(self.spark, self.path(""), "write")

    def path(self, part: str, *segments: str) -> str:
        """Return the path of a part, or of a file or directory inside it."""
        return filesystem.join_path(self.location, "data", part, *segments)

    def latest(self) -> dict | None:
        """Return the current manifest, or None if nothing has been committed."""
        pattern = filesystem.join_path(self.location, "versions", "*.json")
        manifest_path = filesystem.find_last_glob_match(self.spark, pattern)
        return (
            filesystem.read_json(self.spark, manifest_path) if manifest_path else None
        )

    def current(self) -> dict:
        """Return the current manifest, raising FileNotFoundError if there is none."""
        if manifest := self.latest():
            return manifest
        raise FileNotFoundError(f"nothing complete has been written to {self.location}")

    def version(self, number: int) -> dict:
        """Return the manifest of the given version."""
        return filesystem.read_json(self.spark, self._manifest_path(number))

    def commit(self, previous: dict | None, parts: list[str], **details) -> dict:
        """Commit `parts` as a new version. Fails if another writer committed after `previous`."""
        version = previous["version"] + 1 if previous else 1
        manifest = {"version": version, "parts": parts, **details}
        filesystem.create_json(self.spark, self._manifest_path(version), manifest)
        return manifest

    def unused_parts(self) -> list[str]:
        """List directories that a retention job may delete once no reader or writer is active."""
        used_parts = set((self.latest() or {}).get("parts", []))
        used_write_ids = {part.partition("/")[0] for part in used_parts}

        def is_unused(path: str) -> bool:
            write_id, _, partition = (part := path.rpartition("/data/")[2]).partition(
                "/"
            )
            return (
                write_id in used_write_ids - used_parts and part not in used_parts
                if partition
                else write_id not in used_write_ids
            )

        patterns = self.path("*"), self.path("*", "*=*")
        paths = (
            path
            for pattern in patterns
            for path in filesystem.glob_paths(self.spark, pattern)
        )
        return list(filter(is_unused, paths))

    def _manifest_path(self, version: int) -> str:
        return filesystem.join_path(self.location, "versions", f"{version:012d}.json")


def write_with_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write `df` with `write_fn` and return its row count, without a second pass over the data."""
    observation = Observation()
    write_fn(df.observe(observation, F.expr("count(*) AS rows")))
    return observation.get["rows"]
