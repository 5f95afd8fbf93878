"""Read the source tables of a database release using their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from linked_facets.catalog import SOURCE_TABLES, STAGED_LINES_SCHEMA
from linked_facets.sources import filesystem
from linked_facets.sources.scratch import materialize
from linked_facets.sources.sqlite import read_sqlite_tables
from linked_facets.sources.store import StoredTable

FORMATS = ("parquet", "sqlite", "stored")


class Release:
    """Provides access to a release's tables by name, e.g. `release["assays"]`.

    Args:
        format: 'parquet' for a folder with one `<table>.parquet` per table, 'sqlite' for a
            database file or a folder of them, 'stored' for the output of `ingest_release_dump`.
    """

    def __init__(self, spark: SparkSession, location: str, format: str = "parquet"):
        if format not in FORMATS:
            raise ValueError(
                f"the format must be one of {', '.join(FORMATS)}, not {format!r}"
            )
        self.spark = spark
        self.location = str(location)
        self.format = format
        self._opened: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def fingerprint(self, tables: Iterable[str] = SOURCE_TABLES) -> str:
        """Return a short fingerprint that identifies the tables without scanning their rows."""
        paths = [_table_path(self.location, table, self.format) for table in tables]
        return filesystem.fingerprint(
            self.spark, [self.location] if self.format == "sqlite" else paths
        )

    def count(self, table: str) -> int:
        """Return a table's row count. The result is cached because counting may require joins."""
        if table not in self._counts:
            self._counts[table] = self[table].count()
        return self._counts[table]

    def delivered_tables(self) -> dict[str, DataFrame]:
        """Return all raw source tables. Raises if any table or column is missing."""
        if self.format == "sqlite":
            return self._dump
        return {name: self[name] for name in SOURCE_TABLES}

    def _open(self, table: str) -> DataFrame:
        if self.format == "sqlite":
            # Jobs run repeated partial scans of a table, which are only cheap on a columnar copy.
            return materialize(self._dump[table])
        return scan_table(self.spark, self.location, table, self.format)

    @cached_property
    def _dump(self) -> dict[str, DataFrame]:
        return scan_dump(self.spark, self.location)


Source = Release | str


def open_release(spark: SparkSession, source: Source) -> Release:
    """Return `source` if it is a `Release`, otherwise open it as a folder of Parquet tables."""
    return source if isinstance(source, Release) else Release(spark, source)


def source_columns(table: str) -> dict[str, str]:
    """Return the declared column names and Spark types of a source table."""
    return {field.name: field.type.source_sql for field in SOURCE_TABLES[table]}


def scan_table(
    spark: SparkSession,
    location: str,
    table: str,
    format: str = "parquet",
    where: Column | str | None = None,
) -> DataFrame:
    """Read one source table from the release at `location`. See `Release` for the formats.

    The `where` predicate is pushed down to the data source for every format.
    """
    columns = source_columns(table)
    path = _table_path(location, table, format)
    if format == "sqlite":
        predicates = None if where is None else {table: where}
        return read_sqlite_tables(spark, location, {table: columns}, where=predicates)[
            table
        ]
    is_stored = format == "stored"
    df = (
        StoredTable(spark, path).read()
        if is_stored
        else scan_parquet(spark, path, columns)
    )
    return df if where is None else df.where(where)


def scan_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table with an explicit schema. Raises if a column is missing."""
    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
    df = spark.read.schema(schema).parquet(path)
    if missing_columns := filesystem.find_missing_columns(df):
        raise ValueError(f"{path} lacks the column {', '.join(missing_columns)}")
    return df


def scan_dump(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read all source tables from a SQLite dump. Raises if a table or column is missing."""
    schemas = {name: source_columns(name) for name in SOURCE_TABLES}
    return read_sqlite_tables(spark, location, schemas)


def scan_staged_lines(spark: SparkSession, location: str) -> DataFrame:
    """The table `staged_lines.parquet` in a folder: JSON documents waiting to be loaded."""
    path = _table_path(location, "staged_lines", "parquet")
    return spark.read.schema(STAGED_LINES_SCHEMA).parquet(path)


def _table_path(location: str, table: str, format: str) -> str:
    return filesystem.join_path(
        location, f"{table}.parquet" if format == "parquet" else table
    )
