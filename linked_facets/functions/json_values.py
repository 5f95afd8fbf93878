"""Strict JSON parsing using Spark's built-in JSON functions.

`from_json` with a typed schema is too permissive for validation: it ignores trailing text and
can't distinguish an invalid value from a missing one. This module first parses each field as a
*raw* string, then casts it with an expression that returns null if the value is invalid.

The functions return SQL strings because building Columns for a hundred fields takes seconds.
"""

from linked_facets.functions.values import year_date_sql
from linked_facets.schema import Field, FieldType

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_INTEGER = r"-?[0-9]++"
# How `from_json` represents a number that overflows a double.
_OVERFLOW = r'"-?Infinity"'
# Raw text that could come from something other than a JSON string or integer.
_AMBIGUOUS_VALUE = rf"[\[{{]|(?:true|false|{_OVERFLOW}|{_INTEGER}[.eE][-+.0-9eE]+)\z"
_STRING_OR_INTEGER_ARRAY = rf"\[(?:{_STRING}|{_INTEGER}|null|[,\s])*+\]"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '__error')"
)
_END_OF_LINE_FIELD = "__end_of_line"
# Matches how `write_ndjson` serializes a document.
_STAGING_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'writeNonAsciiCharacterAsCodePoint', 'true')"
)


def get_staging_type(field: Field) -> str:
    """Return the field's SQL type in a staging file."""
    value_type = "bigint" if field.type is FieldType.BOOLEAN else field.type.source_sql
    return f"array<{value_type}>" if field.is_list else value_type


def parse_staged_fields_sql(line: str, fields: tuple[Field, ...]) -> str:
    """Return SQL that parses the line into a struct, with field types from `get_staging_type`.

    Parsing is permissive, so the result must be checked with `validate_round_trip_sql`.
    """
    schema_ddl = ", ".join(
        f"`{field.name}` {get_staging_type(field)}" for field in fields
    )
    return f"from_json({line}, '{schema_ddl}')"


def validate_round_trip_sql(
    staged_struct: str, fields: tuple[Field, ...], line: str
) -> str:
    """Return SQL for the typed document, or null if round-trip validation fails.

    The struct from `parse_staged_fields_sql` must contain only valid values and serialize back to
    the exact input line. In that case permissive parsing lost nothing, so strict parsing can be
    skipped.
    """
    checks = [f"to_json({staged_struct}, {_STAGING_JSON_OPTIONS}) = {line}"]
    projections = []
    for field in fields:
        staged_value = f"{staged_struct}.`{field.name}`"
        value = _cast_staged_value_sql(
            "item" if field.is_list else staged_value, field.type
        )
        if field.is_list:
            checks.append(
                f"nvl(forall(array_compact({staged_value}), item -> {value} IS NOT NULL), true)"
            )
            value = f"transform(array_compact({staged_value}), item -> {value})"
        elif value != staged_value:
            checks.append(f"({staged_value} IS NULL OR {value} IS NOT NULL)")
        projections.append(f"{value} AS `{field.name}`")
    return f"CASE WHEN {' AND '.join(checks)} THEN struct({', '.join(projections)}) END"


def raw_fields(line: str, fields: tuple[Field, ...]) -> str:
    """Return SQL for a struct of raw field values; null unless the line is a single JSON object."""
    schema_ddl = ", ".join(
        f"`{name}`: string" for name in [*(f.name for f in fields), _END_OF_LINE_FIELD]
    )
    return _parse_single_object_sql(line, f"struct<{schema_ddl}>")


def cast_scalar_sql(raw: str, field: Field, line: str) -> str:
    """Return SQL that casts a raw scalar to the field's type; null if it is null or invalid."""
    is_string = _is_json_string_sql(field, line)
    if field.type is FieldType.BOOLEAN:
        is_string = f"if({may_have_string_prefix_sql(line, raw)}, {is_string}, false)"
    return _cast_text_sql(raw, field.type, is_string)


def cast_list_sql(
    raw: str, field: Field, line: str, may_have_bracket_prefix: str
) -> str:
    """Return SQL that casts a raw scalar or array to an array of its non-null items.

    The result is null if the input is null or invalid. `may_have_bracket_prefix` is
    `may_have_string_prefix_sql(line, "'['")`, computed once per line and shared by all list fields.
    """
    # Whether items were JSON strings is checked once for the whole array, from its raw text.
    item = _cast_text_sql("item", field.type, is_string=str(field.type.is_text))
    items = (
        f"transform(array_compact(from_json({raw}, 'array<string>')), item -> {item})"
    )
    if field.type.is_text:
        items = f"CASE WHEN {raw} RLIKE r'^{_STRING_OR_INTEGER_ARRAY}' THEN {items} END"
    elif field.type is FieldType.BOOLEAN:
        items = f"""CASE WHEN NOT contains({raw}, '"') THEN {items} END"""
    is_string = (
        f"if({may_have_bracket_prefix}, {_is_json_string_sql(field, line)}, false)"
    )
    singleton_array = f"array({cast_scalar_sql(raw, field, line)})"
    parsed_array = (
        f"if(startswith({raw}, '[') AND NOT {is_string}, {items}, {singleton_array})"
    )
    validated_array = _bind_sql(
        parsed_array,
        "found",
        "CASE WHEN forall(found, x -> x IS NOT NULL) THEN found END",
    )
    return f"CASE WHEN {raw} IS NOT NULL THEN {validated_array} END"


def may_have_string_prefix_sql(line: str, start: str) -> str:
    """Return a cheap SQL check for a JSON string in the line with the ASCII prefix `start`.

    False positives are possible, but false negatives are not.
    """
    return rf"""(contains({line}, '"' || {start}) OR {line} RLIKE r'\\u00[2-7]')"""


def _parse_single_object_sql(line: str, object_type: str) -> str:
    """Return SQL that parses the line as the first element of an array, followed by its checksum.

    The checksum ends up as the second element only if the line contains exactly one JSON value.
    """
    checksum = f"string(xxhash64({line}))"
    wrapped = f"""concat('{{"pair":[', {line}, ',{{"{_END_OF_LINE_FIELD}":"', {checksum}, '"}}]}}')"""
    parsed = f"from_json({wrapped}, 'pair array<{object_type}>, __error string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"parsed.__error IS NULL AND string(get(parsed.pair, 1)['{_END_OF_LINE_FIELD}']) = {checksum}"
    return _bind_sql(parsed, "parsed", f"CASE WHEN {is_valid} THEN parsed.pair[0] END")


def _is_json_string_sql(field: Field, line: str) -> str:
    """Return SQL that checks whether raw text such as 1.5 or [1] was written as a JSON string.

    This requires a second parse, so it is only used when the raw text is ambiguous.
    """
    variant_value = f"from_json({line}, '`{field.name}` variant').`{field.name}`"
    return f"schema_of_variant({variant_value}) <=> 'STRING'"


def _cast_staged_value_sql(value: str, field_type: FieldType) -> str:
    match field_type:
        case FieldType.YEAR:
            return f"({year_date_sql(value)})"
        case FieldType.DOUBLE:
            return f"(CASE WHEN abs({value}) < double('Infinity') THEN {value} END)"
        case FieldType.BOOLEAN:
            return f"(CASE WHEN {value} IN (0, 1) THEN {value} = 1 END)"
        case _:
            return value


def _cast_text_sql(text: str, field_type: FieldType, is_string: str) -> str:
    is_integer = rf"{text} RLIKE r'^{_INTEGER}\z'"
    integer = f"try_cast({text} AS bigint)"
    match field_type:
        case FieldType.LONG:
            return f"CASE WHEN {is_integer} THEN {integer} END"
        case FieldType.YEAR:
            return f"CASE WHEN {is_integer} THEN {year_date_sql(integer)} END"
        case FieldType.DOUBLE:
            infinity = (
                f"""CASE WHEN NOT {is_string} THEN double(btrim({text}, '"')) END"""
            )
            return (
                rf"CASE WHEN {text} RLIKE r'^{_NUMBER}\z' THEN double({text}) "
                rf"WHEN {text} RLIKE r'^{_OVERFLOW}\z' THEN {infinity} END"
            )
        case FieldType.BOOLEAN:
            is_boolean = f"{text} IN ('true', 'false', '1', '0') AND NOT {is_string}"
            return f"CASE WHEN {is_boolean} THEN boolean({text}) END"
        case _:
            return (
                f"CASE WHEN {text} RLIKE r'^(?:{_AMBIGUOUS_VALUE})' "
                f"THEN CASE WHEN {is_string} THEN {text} END ELSE {text} END"
            )


def _bind_sql(value: str, name: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
