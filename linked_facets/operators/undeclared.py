"""Fields of staged documents that are not declared in their collection's mapping.

Spark's built-in JSON functions select the lines with undeclared fields. Only those are parsed in
Python, because Spark can't flatten arbitrarily nested values and rejects objects with duplicate
keys. If a key is duplicated within an object, the last value wins.

Published documents store these fields in a single column. `keywords_field`, `numbers_field` and
`booleans_field` expose them as list fields that can be used anywhere a declared field can:
`Range(numbers_field("log_potency"), 6.5)`.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linked_facets.functions import json_values
from linked_facets.operators.filters import Filter
from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.schema import CollectionSpec
from linked_facets.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The column that stores a published document's undeclared values.
UNDECLARED = "undeclared"

_VALUE_LIST_NAMES = {str: "keywords", float: "numbers", bool: "booleans"}
_VALUE_ENTRY_FIELDS = {
    "field": pa.string(),
    "keywords": pa.list_(pa.string()),
    "numbers": pa.list_(pa.float64()),
    "booleans": pa.list_(pa.bool_()),
}
VALUES_TYPE = from_arrow_type(pa.list_(pa.struct(_VALUE_ENTRY_FIELDS))).simpleString()
_FIELD_NAME_PATTERN = re.compile(rf"({'|'.join(_VALUE_LIST_NAMES.values())})__(\w*)")
_OBSERVATION_FIELDS = {
    "field": pa.string(),
    "is_filled": pa.bool_(),
    "is_list": pa.bool_(),
    "kinds": pa.list_(pa.string()),
}


class _JsonInteger(float):
    """A JSON number written without a fraction or exponent."""


_TYPE_NAMES = {_JsonInteger: "long", float: "double", bool: "boolean", dict: "object"}


def infer_fields(lines_df: DataFrame, specs: Sequence[CollectionSpec]) -> DataFrame:
    """Find the undeclared top-level fields and infer a type for each.

    The inferred type is the narrowest that fits all values, with array elements considered
    individually: 'long', 'double', 'boolean' or 'object'. Strings and mixed types are 'keyword',
    and a field with no non-null values is 'unknown'. Duplicates of a line are counted once.
    """
    candidates_df = lines_df.where(_has_undeclared_sql(specs))
    is_object = F.expr(f"{json_values.raw_fields('line', ())} IS NOT NULL")
    objects_df = with_column_no_pushdown(candidates_df, "is_object", is_object).where(
        "is_object"
    )
    observations = _describe(
        specs, _observe_field_types, _OBSERVATION_FIELDS
    ).asNondeterministic()("collection", "line")
    observations_df = objects_df.select(
        "collection", "line_no", F.inline(observations)
    ).distinct()

    def has_only_types_sql(*type_names: str) -> str:
        return f"every(size(array_except(kinds, array({', '.join(map(repr, type_names))}))) = 0)"

    field_type_sql = f"""CASE
        WHEN every(size(kinds) = 0) THEN 'unknown'
        WHEN {has_only_types_sql("long")} THEN 'long'
        WHEN {has_only_types_sql("long", "double")} THEN 'double'
        WHEN {has_only_types_sql("boolean")} THEN 'boolean'
        WHEN {has_only_types_sql("object")} THEN 'object'
        ELSE 'keyword' END"""
    return observations_df.groupBy("collection", "field").agg(
        F.expr(f"{field_type_sql} AS field_type"),
        F.expr("any(is_list) AS has_list"),
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(is_filled) AS n_filled"),
    )


def with_undeclared_values(
    validated_df: DataFrame, specs: Sequence[CollectionSpec]
) -> DataFrame:
    """Add the `undeclared` column, which lists `keywords`, `numbers` and `booleans` per `field`.

    Objects and arrays are flattened recursively. Nested members are named by their dot-separated
    path, and array elements use the path of their array. Each list is deduplicated and sorted in
    ascending order. Rejected lines get no fields.
    """
    line = F.expr(f"if(reason IS NULL AND {_has_undeclared_sql(specs)}, line, '{{}}')")
    return validated_df.withColumn(
        UNDECLARED,
        _describe(specs, _flatten_members, _VALUE_ENTRY_FIELDS)("collection", line),
    )


def keywords_field(path: str) -> str:
    """Return the name of the list field with the string values of an undeclared field."""
    return _escaped_field_name("keywords", path)


def numbers_field(path: str) -> str:
    """Return the name of the list field with the numeric values of an undeclared field."""
    return _escaped_field_name("numbers", path)


def booleans_field(path: str) -> str:
    """Return the name of the list field with the boolean values of an undeclared field."""
    return _escaped_field_name("booleans", path)


def field_names(spec: CollectionSpec, fields: Iterable[str] | None) -> list[str]:
    """Return the key and `fields` (all declared fields if None), deduplicated, undeclared last."""
    fields = spec.names if fields is None else list(fields)
    undeclared_names = [
        name
        for name in fields
        if name == UNDECLARED or _FIELD_NAME_PATTERN.fullmatch(name)
    ]
    return [
        *spec.only(set(fields) - set(undeclared_names)).names,
        *dict.fromkeys(undeclared_names),
    ]


def select_fields(documents_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select declared and undeclared fields. An undeclared field is null where it has no value."""
    undeclared_column = (
        F.col(UNDECLARED)
        if UNDECLARED in documents_df.columns
        else F.lit(None).cast(VALUES_TYPE)
    )

    def resolve_column(name: str) -> Column:
        if not (name_match := _FIELD_NAME_PATTERN.fullmatch(name)):
            return undeclared_column.alias(name) if name == UNDECLARED else F.col(name)
        path = re.sub(
            r"_x([0-9a-f]+)_", lambda escape: chr(int(escape[1], 16)), name_match[2]
        )
        matching_entries = F.filter(
            undeclared_column,
            lambda f: (f["field"] == path) & (F.size(f[name_match[1]]) > 0),
        )
        return F.get(matching_entries, 0)[name_match[1]].alias(name)

    return documents_df.select(*map(resolve_column, names))


def undeclared_facets(documents_df: DataFrame) -> DataFrame:
    """Compute facets for all undeclared fields in one pass. `n` is the document count.

    The 'keyword' and 'boolean' `panel`s have one row per `field` and `value`. The 'number' panel
    has one row per field, with an empty value and the range in `min_value` and `max_value`.
    """

    def panel_entries_sql(
        panel: str, values_sql: str, min_sql: str = "NULL", max_sql: str = "NULL"
    ) -> str:
        bounds_sql = f"double({min_sql}) AS low, double({max_sql}) AS high"
        entry_sql = f"struct('{panel}' AS panel, string(v) AS value, {bounds_sql})"
        return f"transform({values_sql}, v -> {entry_sql})"

    placeholder_sql = "array_repeat('', least(size(numbers), 1))"
    panels = [
        panel_entries_sql("keyword", "keywords"),
        panel_entries_sql("boolean", "booleans"),
        panel_entries_sql(
            "number", placeholder_sql, "array_min(numbers)", "array_max(numbers)"
        ),
    ]
    return (
        documents_df.select(F.inline(UNDECLARED))
        .selectExpr("field", f"inline(concat({', '.join(panels)}))")
        .groupBy("panel", "field", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(low) min_value"),
            F.expr("max(high) max_value"),
        )
    )


@dataclass(frozen=True)
class _UndeclaredTerm(Filter):
    path: str
    value: str | float | bool

    def condition(self, df: DataFrame) -> Column:
        list_name = _VALUE_LIST_NAMES.get(type(self.value), "numbers")
        matching_entries = F.filter(
            self.field, lambda entry: entry["field"] == self.path
        )
        return F.array_contains(F.get(matching_entries, 0)[list_name], self.value)


def has_undeclared_value(path: str, value: str | float | bool) -> Filter:
    """Return a filter that matches documents whose undeclared field `path` contains `value`.

    The documents must have been published with their undeclared values.
    """
    return _UndeclaredTerm(UNDECLARED, path, value)


def _escaped_field_name(list_name: str, path: str) -> str:
    """Build a safe column name: Spark names are case-insensitive and dots denote nested fields."""
    escaped = re.sub(r"[^a-z0-9_]|_(?=x)", lambda match: f"_x{ord(match[0]):x}_", path)
    return f"{list_name}__{escaped}"


def _has_unmapped_keys_sql(spec: CollectionSpec) -> str:
    declared_names = ", ".join(map(repr, spec.names))
    return f"exists(json_object_keys(line), name -> name NOT IN ({declared_names}))"


def _has_undeclared_sql(specs: Sequence[CollectionSpec]) -> str:
    cases = " ".join(
        f"WHEN '{spec.name}' THEN {_has_unmapped_keys_sql(spec)}" for spec in specs
    )
    return f"CASE collection {cases} END"


def _describe(
    specs: Sequence[CollectionSpec],
    extract_entries,
    entry_schema: dict[str, pa.DataType],
):
    """Build a (collection, line) UDF that applies `extract_entries` to the undeclared members."""
    declared_names = {s.name: set(s.names) for s in specs}
    return_type = pa.list_(pa.struct(entry_schema))

    @F.arrow_udf(from_arrow_type(return_type))
    def parse_undeclared(collections: pa.Array, lines: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_int=_JsonInteger).decode
        results = []
        for collection, line in zip(
            collections.to_pylist(), lines.cast(pa.binary()).to_pylist()
        ):
            members = decode(line.decode(errors="replace")).items()
            results.append(
                extract_entries(
                    {
                        n: value
                        for n, value in members
                        if n not in declared_names[collection]
                    }
                )
            )
        return pa.array(results, return_type)

    return parse_undeclared


def _observe_field_types(members: dict[str, Any]) -> list[tuple]:
    def observe_field(name: str, value: Any) -> tuple:
        items = value if isinstance(value, list) else [value]
        type_names = {
            _TYPE_NAMES.get(type(item), "keyword") for item in items if item is not None
        }
        return (
            _replace_lone_surrogates(name),
            value is not None,
            isinstance(value, list),
            sorted(type_names),
        )

    return [observe_field(*member) for member in members.items()]


def _flatten_members(members: dict[str, Any]) -> list[tuple]:
    values_by_path = defaultdict(
        lambda: {value_type: set() for value_type in _VALUE_LIST_NAMES}
    )
    stack = list(members.items())
    while stack:
        match stack.pop():
            case path, dict(nested):
                stack += [(f"{path}.{name}", value) for name, value in nested.items()]
            case path, list(items):
                stack += [(path, item) for item in items]
            case path, str(text):
                values_by_path[_replace_lone_surrogates(path)][str].add(
                    _replace_lone_surrogates(text)
                )
            case path, bool(flag):
                values_by_path[_replace_lone_surrogates(path)][bool].add(flag)
            case path, float(number):
                values_by_path[_replace_lone_surrogates(path)][float].add(number + 0.0)
    return [
        (path, *map(sorted, values_by_path[path].values()))
        for path in sorted(values_by_path)
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can encode, with '?' as Spark does."""
    return text.encode(errors="replace").decode()
