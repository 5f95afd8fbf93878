"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linked_facets.catalog import SOURCE_TABLES
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.undeclared import field_names, select_fields
from linked_facets.schema import CollectionSpec, Relation
from linked_facets.sources.release import source_columns
from linked_facets.sources.sqlite import ARROW_TYPES

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

LINES_SCHEMA = pa.schema(
    {
        "line_no": pa.int64(),
        "collection": pa.string(),
        "written_at": pa.timestamp("us"),
        "line": pa.string(),
    }
)


def write_release(
    folder: Path, staged_lines: Iterable[dict] = (), **tables: list[dict]
) -> str:
    """Write a release with the given rows. Omitted tables are empty and omitted columns null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        schema = pa.schema(
            {c: ARROW_TYPES[dtype] for c, dtype in source_columns(name).items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    write_lines(folder / "staged_lines.parquet", staged_lines)
    return str(folder)


def write_lines(path: Path, lines: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(lines), LINES_SCHEMA), path)


def make_staged_line(
    line_no: int, collection: str, written_at: datetime | None = None, **document
) -> dict:
    """Build a `staged_lines` row with the document serialized as JSON."""
    line = json.dumps(document)
    return {
        "line_no": line_no,
        "collection": collection,
        "written_at": written_at,
        "line": line,
    }


@dataclass
class StubCollections:
    """Stub collections backed by the given DataFrames."""

    tables: Mapping[CollectionSpec, DataFrame]

    @classmethod
    def of(cls, spark: SparkSession, documents: Mapping[CollectionSpec, list[dict]]):
        def build_df(spec: CollectionSpec) -> DataFrame:
            values = (map(document.get, spec.names) for document in documents[spec])
            return create_small_dataframe(spark, values, spec.ddl)

        return cls({spec: build_df(spec) for spec in documents})

    def documents(
        self, spec: CollectionSpec, fields: Iterable[str] | None = None
    ) -> DataFrame:
        return select_fields(self.tables[spec], field_names(spec, fields))

    def links(self, relation: Relation) -> DataFrame:
        return self.documents(relation.left, [relation.left_key])


def run_sql(release: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the tables of a release."""
    with duckdb.connect() as connection:
        for name in [*SOURCE_TABLES, "staged_lines"]:
            connection.read_parquet(f"{release}/{name}.parquet").to_table(name)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        return sorted(map(tuple, result.collect()), key=_row_sort_key)
    return sorted(zip(*result.to_pydict().values()), key=_row_sort_key)


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple] | DataFrame | pa.Table
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.columns == list(expected.schema.names)
        expected = rows(expected)
    actual_rows = rows(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, it reflects AQE changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def plan_metrics(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Return `metric` for each plan node matching `node_prefix`. Run an action on `df` first."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(node_prefix):
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))
    return values


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-300)
    return type(one) is type(other) and one == other
