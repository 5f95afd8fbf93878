"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import json
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, without transferring the others to Python."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Fingerprint the path, size and modification time of every data file at these locations."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    checksum_sql = "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38)))"
    return "{} files, {}".format(
        *reader.load(list(locations)).selectExpr("count(*)", checksum_sql).first()
    )


def find_missing_columns(df: DataFrame) -> list[str]:
    """Return the columns missing from a Parquet scan's first or last file, which read as null."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    missing_columns = set()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    for file in {files[0], files[len(files) - 1]} if len(files) else ():
        path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
            _get_jvm_class(spark, "java.net.URI")(file)
        )
        file_schema = (
            reader.readFooter(hadoop_conf, path)
            .getFileMetaData()
            .getSchema()
            .toString()
        )
        missing_columns.update(
            name
            for name in df.columns
            if f"/{name}=" not in file
            and not re.search(rf"(?i) {re.escape(name)}[ ;]", file_schema)
        )
    return sorted(missing_columns)


def read_json(spark: SparkSession, location: str) -> dict:
    """Read and parse a small JSON file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, content: dict) -> None:
    """Write a small JSON file atomically, failing if it already exists."""
    temp_location = f"{location}.{uuid4().hex}.draft"
    filesystem, path = _resolve_hadoop_path(spark, temp_location)
    stream = filesystem.create(path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    filesystem, destination_path = _resolve_hadoop_path(spark, destination)
    if filesystem.exists(destination_path):
        raise FileExistsError(destination)
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


class TemporaryFolder:
    """A temporary folder that is deleted on application exit unless `keep` is called."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self._filesystem, self._path = _resolve_hadoop_path(
            spark, join_path(parent, self.name)
        )
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)
        self.location = self._filesystem.makeQualified(self._path).toString()

    def keep(self) -> None:
        """Cancel the folder's deletion on application exit."""
        self._filesystem.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
