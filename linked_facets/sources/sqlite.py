"""A Spark data source for tables in SQLite database files.

A table may span any number of files. Each file is split into rowid ranges, so even a single large
file is read in parallel. Filters are pushed down to SQLite, which may use an index. A filter on an
`INTEGER PRIMARY KEY`, which aliases the rowid, also prunes splits that cannot match.

Files on a mounted file system are opened in place. SQLite can't seek in an object store or HDFS, so
each executor downloads a remote file once for all its tasks. The driver never opens a file.
"""

import json
import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing, nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linked_facets.operators.frames import estimated_bytes
from linked_facets.session import run_concurrently, register_pickle_by_value
from linked_facets.sources.fetching import fetched

register_pickle_by_value(__name__)

Columns = Mapping[str, str]

FILE_PATTERN = "*.{db,sqlite,sqlite3}"
ROWS_PER_SPLIT = 500_000
# Lower bound on split size when splits are shrunk to avoid leaving cores idle.
MIN_ROWS_PER_SPLIT = 100_000
# Every executor that reads a split of a remote file downloads the file, so use few, large splits.
SPLITS_PER_FETCHED_TABLE = 16
ROWS_PER_BATCH = 10_000
# SQLite limits the number of bind parameters per statement. Spark evaluates longer IN lists.
MAX_PUSHED_VALUES = 500

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

_OPERATORS = {
    datasource.EqualTo: "IN",
    datasource.In: "IN",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
}


def read_sqlite_tables(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, Columns],
    rows_per_split: int = ROWS_PER_SPLIT,
    where: Mapping[str, Column | str] | None = None,
) -> dict[str, DataFrame]:
    """Read tables from a SQLite file, or from all SQLite files in a folder.

    `tables` maps each table to the columns to read and their types: 'bigint', 'double' or
    'string'. A missing table or column raises immediately, before any rows are read.

    Only the per-table predicates in `where` are pushed down; passing any enables Python data source
    filter pushdown for the session. Spark 4.1 caches the filters last pushed to such a source and
    reapplies them on every later use, so the results block further pushdown to be safe to reuse.
    """
    file_reader = spark.read.format("binaryFile").option("pathGlobFilter", FILE_PATTERN)
    files_df = file_reader.load(str(location))
    bytes_per_core = estimated_bytes(files_df) // spark.sparkContext.defaultParallelism
    plan_splits = partial(
        _plan_splits, tables=tables, rows_per_split=rows_per_split, share=bytes_per_core
    )
    splits_df = files_df.select("path").mapInArrow(
        plan_splits, "name string, split string"
    )
    splits = {name: [] for name in tables}
    # Collects only one row per task, which the driver tracks for any scan anyway.
    for name, split in splits_df.collect():
        splits[name].append(split)
    if missing_tables := [name for name in tables if not splits[name]]:
        raise ValueError(
            f"no database file in {location} has the table {', '.join(missing_tables)}"
        )
    spark.dataSource.register(SqliteSource)
    if where:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")

    def read_table(name: str) -> DataFrame:
        schema = ", ".join(
            f"{_quoted(column)} {sql_type}" for column, sql_type in tables[name].items()
        )
        reader = spark.read.format(SqliteSource.name()).schema(schema)
        reader = reader.options(table=name, splits=f"[{','.join(splits[name])}]")
        if name not in (where or ()):
            return reader.load()
        filtered_df = reader.option("pushdown", True).load().where(where[name])
        # Pushdown barrier: Spark won't push later filters past a nondeterministic predicate.
        return filtered_df.where(F.monotonically_increasing_id() >= 0)

    return dict(zip(tables, run_concurrently(spark, read_table, tables)))


@dataclass
class Split(datasource.InputPartition):
    """An inclusive range of a table's rows in one file, by rowid or, without rowids, by offset.

    Attributes:
        row_key: The column that aliases the rowid, if any.
        numeric: Columns with numeric affinity, where SQLite stores numeric text as numbers.
    """

    path: str
    has_row_ids: bool
    first: int
    last: int
    row_key: str | None
    numeric: list[str]


class SqliteSource(datasource.DataSource):
    """Reads a `table` from JSON-encoded `splits`. The `pushdown` option enables filter pushdown."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_splits"

    def reader(self, schema: StructType) -> "SqliteReader":
        reader_cls = (
            FilteringSqliteReader
            if self.options.get("pushdown") == "true"
            else SqliteReader
        )
        splits = [Split(**split) for split in json.loads(self.options["splits"])]
        columns = {field.name: field.dataType.simpleString() for field in schema}
        return reader_cls(self.options["table"], columns, splits)


class SqliteReader(datasource.DataSourceReader):
    """Reads each split with a single query and yields Arrow batches."""

    def __init__(self, table: str, columns: Columns, splits: list[Split]):
        self.table = table
        self.columns = columns
        self.splits = splits
        self.tests: list[tuple[str, str, tuple]] = []

    def __getstate__(self) -> dict:
        """Exclude `splits` from pickling so that each task deserializes only its own split."""
        return {name: value for name, value in vars(self).items() if name != "splits"}

    def partitions(self) -> list[Split]:
        return [
            split
            for split in self.splits
            if all(_split_may_match(split, *pred) for pred in self.tests)
        ]

    def read(self, split: Split | None) -> Iterator[pa.RecordBatch]:
        if split is None:
            return
        with closing(_connect(split.path)) as database:
            cursor = database.execute(*self._statement(split))
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                yield _to_arrow(rows, self.columns)

    def _statement(self, split: Split) -> tuple[str, list]:
        from_clause = f"{_quoted(self.table)} WHERE _rowid_ BETWEEN ? AND ?"
        parameters = [split.first, split.last]
        if not split.has_row_ids:
            # LIMIT/OFFSET is safe because every task scans the table in the same order.
            from_clause = (
                f"(SELECT * FROM {_quoted(self.table)} LIMIT ? OFFSET ?) WHERE 1"
            )
            parameters = [split.last - split.first + 1, split.first]
        for column, operator, values in self.tests:
            if self.columns[column] == "string" or column.lower() in split.numeric:
                from_clause += f" AND {self._value(column)} {operator} ({', '.join('?' * len(values))})"
                parameters += values
        return (
            f"SELECT {', '.join(map(self._value, self.columns))} FROM {from_clause}",
            parameters,
        )

    def _value(self, column: str) -> str:
        """Return a column's SQL expression, casting string columns since they may hold numbers."""
        is_text = self.columns[column] == "string"
        return f"CAST({_quoted(column)} AS TEXT)" if is_text else _quoted(column)


class FilteringSqliteReader(SqliteReader):
    """Pushes down only the predicates for which SQLite keeps every row that Spark would."""

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Record supported filters and return all filters so that Spark re-evaluates them."""
        for predicate in filters:
            if operator := _OPERATORS.get(type(predicate)):
                (column,) = predicate.attribute
                values = (
                    predicate.value
                    if isinstance(predicate, datasource.In)
                    else (predicate.value,)
                )
                # SQLite may sort text with a different collation, and it doesn't support NaN.
                is_comparable = operator == "IN" or self.columns[column] != "string"
                are_bindable = all(
                    isinstance(v, int | float | str) and v == v for v in values
                )
                if is_comparable and are_bindable and len(values) <= MAX_PUSHED_VALUES:
                    self.tests.append((column, operator, tuple(values)))
        return filters


def _split_may_match(split: Split, column: str, operator: str, values: tuple) -> bool:
    if column.lower() != split.row_key:
        return True
    if operator == "IN":
        return any(split.first <= value <= split.last for value in values)
    margin = split.last - values[0] if operator[0] == ">" else values[0] - split.first
    return margin >= 0 if operator[-1] == "=" else margin > 0


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _to_arrow(rows: list[tuple], columns: Columns) -> pa.RecordBatch:
    """Convert rows to an Arrow batch, casting after type inference so lossy conversions raise."""
    types = (ARROW_TYPES[sql_type] for sql_type in columns.values())
    arrays = [
        pa.array(values).cast(arrow_type)
        for values, arrow_type in zip(zip(*rows), types)
    ]
    return pa.record_batch(arrays, names=list(columns))


def _is_local_path(path: str) -> bool:
    return path.startswith("file:")


def _connect(path: str) -> sqlite3.Connection:
    file_context = (
        nullcontext(Path(path.removeprefix("file:")))
        if _is_local_path(path)
        else fetched(path)
    )
    with file_context as local_path:
        return sqlite3.connect(f"{local_path.as_uri()}?mode=ro&immutable=1", uri=True)


def _plan_splits(
    files: Iterator[pa.RecordBatch],
    tables: Mapping[str, Columns],
    rows_per_split: int,
    share: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each table's splits as JSON. `share` is the number of input bytes per core."""
    for path in (path for batch in files for path in batch["path"].to_pylist()):
        with closing(_connect(path)) as database:
            for name, columns in tables.items():
                if splits := _plan_table_splits(
                    database, path, name, columns, rows_per_split, share
                ):
                    json_splits = [json.dumps(asdict(split)) for split in splits]
                    yield pa.record_batch(
                        {"name": [name] * len(splits), "split": json_splits}
                    )


def _plan_table_splits(
    database: sqlite3.Connection,
    path: str,
    name: str,
    columns: Columns,
    size: int,
    share: int | None,
) -> list[Split]:
    """Return disjoint splits covering a table, or an empty list if the table isn't in the file."""
    schema_query = "SELECT lower(name), upper(type), pk FROM pragma_table_xinfo(?)"
    if not (column_info := database.execute(schema_query, [name]).fetchall()):
        return []
    if missing := [
        c for c in columns if c.lower() not in [column for column, _, _ in column_info]
    ]:
        raise ValueError(f"{name} in {path} lacks the column {', '.join(missing)}")
    # Substrings of a declared type that give a column numeric affinity.
    numeric_types = ("INT", "REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL")
    numeric_cols = [
        column
        for column, col_type, _ in column_info
        if any(t in col_type for t in numeric_types)
    ]
    # A primary key aliases the rowid if and only if it has no separate index.
    pk_index = database.execute(
        "SELECT 1 FROM pragma_index_list(?) WHERE origin = 'pk'", [name]
    )
    rowid_col = (
        None
        if pk_index.fetchone()
        else next((c for c, _, pk in column_info if pk), None)
    )

    table = _quoted(name)
    bounds_query = (
        f"SELECT (SELECT min(_rowid_) FROM {table}), (SELECT max(_rowid_) FROM {table})"
    )
    try:
        lowest, highest = (
            bound or 0 for bound in database.execute(bounds_query).fetchone()
        )
        has_row_ids, starts = True, _compute_split_start_ids(
            database, table, lowest, highest, size, share
        )
    except sqlite3.OperationalError:
        (highest,) = database.execute(
            f"SELECT max(count(*) - 1, 0) FROM {table}"
        ).fetchone()
        has_row_ids, starts = False, list(range(0, highest + 1, size))
    if not _is_local_path(path):
        starts = starts[:: -(-len(starts) // SPLITS_PER_FETCHED_TABLE)]
    ends = [*(start - 1 for start in starts[1:]), highest]
    return [
        Split(path, has_row_ids, *bounds, rowid_col, numeric_cols)
        for bounds in zip(starts, ends)
    ]


def _compute_split_start_ids(
    database: sqlite3.Connection,
    table: str,
    lowest: int,
    highest: int,
    size: int,
    share: int | None,
) -> list[int]:
    """Return the starting rowid of each split, with at most `size` rows per split."""
    file_size_query = (
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    )
    (file_bytes,) = database.execute(file_size_query).fetchone()
    if highest - lowest <= file_bytes:
        if share:
            size = min(
                size,
                max((highest - lowest) * share // file_bytes + 1, MIN_ROWS_PER_SPLIT),
            )
        starts = list(range(lowest, highest + 1, size))
    else:
        # Rowids are sparse, so equal-width ranges would be mostly empty. Split by row count instead.
        next_start_query = f"SELECT _rowid_ FROM {table} WHERE _rowid_ >= ? ORDER BY 1 LIMIT 1 OFFSET ?"
        starts = [lowest]
        while next_start := database.execute(
            next_start_query, [starts[-1], size]
        ).fetchone():
            starts.append(next_start[0])
    return starts
