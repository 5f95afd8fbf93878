"""Validate table columns and cast them to the types declared in the collection schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.values import is_year_sql, year_date_sql
from linked_facets.schema import CollectionSpec, Field, FieldType

# Rejection reasons in order of precedence. Only the first that applies is reported.
UNKNOWN_COLLECTION = "unknown_collection"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"


class LoadResult(NamedTuple):
    """Typed documents, and the rejected rows with their `reason` and `bad_fields`."""

    accepted: DataFrame
    refused: DataFrame


def year_to_date(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert four-digit years to 1 January of that year. Other values become null."""
    return df.withColumns(
        {column: F.expr(year_date_sql(f"`{column}`")) for column in columns}
    )


def apply_mapping(df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Select the schema's fields and cast them to their declared types. Invalid values become null."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(f"{_coerce_field_sql(f, dtypes[f.name])} AS `{f.name}`" for f in spec.fields)
    )


def load_with_rejects(df: DataFrame, spec: CollectionSpec) -> LoadResult:
    """Split rows into typed documents and rejects, so that an invalid row doesn't fail the load."""
    dtypes = dict(df.dtypes)
    checks = {
        f.name: check
        for f in spec.fields
        if (check := _field_is_valid_sql(f, dtypes[f.name]))
    }
    has_key = f"`{spec.key}` IS NOT NULL"
    is_valid = " AND ".join([has_key, *checks.values()])
    rejected = df.where(f"NOT ({is_valid})").selectExpr(
        f"if({has_key}, '{BAD_VALUE}', '{MISSING_KEY}') AS reason",
        f"if({has_key}, {failed_check_names_sql(checks)}, array()) AS bad_fields",
        "*",
    )
    return LoadResult(apply_mapping(df.where(is_valid), spec), rejected)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the highest `order_by` value for each key.

    Partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    latest = df.groupBy(key).agg(F.expr(f"max_by(struct(*), `{order_by}`) AS _winner"))
    return latest.selectExpr(
        *(f"`{c}`" if c == key else f"_winner.`{c}`" for c in df.columns)
    )


def with_stored_version(changes: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Attach the matching stored row to each change as the struct `old`, or null for a new key.

    Filtering `stored` with a semi join first avoids shuffling it when there are few changes.
    """
    matched = stored.join(changes.select(key), key, "left_semi")
    return changes.join(matched.selectExpr(f"`{key}`", "struct(*) AS old"), key, "left")


def failed_check_names_sql(checks: dict[str, str]) -> str:
    """Return SQL for a sorted array of the names of the checks whose condition is false."""
    failed = (
        f"CASE WHEN NOT ({checks[name]}) THEN '{name}' END" for name in sorted(checks)
    )
    return (
        f"array_remove(split(concat_ws(' ', {', '.join(failed) or 'NULL'}), ' '), '')"
    )


def sorted_set_sql(items: str) -> str:
    """Return SQL that normalizes an array for publishing: deduplicated, sorted, and null if empty."""
    return f"CASE WHEN size({items}) > 0 THEN sort_array(array_distinct({items})) END"


def _coerce_field_sql(field: Field, source_type: str) -> str:
    column = f"`{field.name}`"
    if source_type == field.sql:
        return column
    if not field.is_list:
        return _coerce_value_sql(column, source_type, field.type)
    items, item_type = _as_array_sql(column, source_type)
    values = f"transform({items}, item -> {_coerce_value_sql('item', item_type, field.type)})"
    return sorted_set_sql(f"array_compact({values})")


def _field_is_valid_sql(field: Field, source_type: str) -> str | None:
    """Return a SQL predicate that validates the field, or None if the types already match."""
    column = f"`{field.name}`"
    if source_type == field.sql:
        return None
    if not field.is_list:
        return _value_is_valid_sql(column, source_type, field.type)
    items, item_type = _as_array_sql(column, source_type)
    return f"coalesce(forall({items}, item -> {_value_is_valid_sql('item', item_type, field.type)}), true)"


def _as_array_sql(column: str, source_type: str) -> tuple[str, str]:
    if source_type.startswith("array<"):
        return column, source_type.removeprefix("array<").removesuffix(">")
    return f"array({column})", source_type


def _value_is_valid_sql(value: str, source_type: str, field_type: FieldType) -> str:
    if field_type is FieldType.YEAR and source_type == "bigint":
        # A plain comparison supports predicate pushdown, whereas the conversion doesn't.
        return f"({value} IS NULL OR {is_year_sql(value)})"
    return f"({value} IS NULL OR {_coerce_value_sql(value, source_type, field_type)} IS NOT NULL)"


def _coerce_value_sql(value: str, source_type: str, field_type: FieldType) -> str:
    if source_type == field_type.sql:
        return value
    if source_type.startswith(("array<", "map<", "struct<")):
        return f"CAST(NULL AS {field_type.sql})"
    if field_type is FieldType.YEAR:
        return year_date_sql(_coerce_value_sql(value, source_type, FieldType.LONG))
    # Casting via string rejects 1.9 as an integer and 2 as a boolean, which a direct cast accepts.
    return f"try_cast(string({value}) AS {field_type.sql})"
