"""Validation of staged JSON lines against their collection mappings.

Valid values for each field type, in addition to null:

    long      a 64-bit integer, or a string representation of one
    double    a number, or a string representation of a JSON number
    boolean   true, false, 0 or 1
    year      same as long, from 1000 to 9999
    text      a string, or an integer, which is cast to a string
    list      a single valid value, or an array of valid values and nulls
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import json_values
from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.operators.mapping import (
    BAD_VALUE,
    MALFORMED,
    MISSING_KEY,
    UNKNOWN_COLLECTION,
    sorted_set_sql,
    failed_check_names_sql,
    deduplicate_by_key,
)
from linked_facets.schema import CollectionSpec, Field

# Columns retained for rejected lines.
VALIDATION_COLUMNS = ("collection", "reason", "bad_fields", "line")


def validate_lines(lines_df: DataFrame, specs: Sequence[CollectionSpec]) -> DataFrame:
    """Parse each `line` once and validate it against the mapping of its `collection`.

    Adds `reason` (null for accepted lines), `bad_fields`, and one struct column per spec, named
    after it, with the typed document. Requires no shuffle, so it also works on streams.
    """
    passthrough_columns = [f"`{column}`" for column in lines_df.columns]
    parsed_df = lines_df.selectExpr(
        *passthrough_columns,
        json_values.may_have_string_prefix_sql("line", "'['")
        + " AS _may_quote_bracket",
        *(f"{_parse_sql(spec)} AS {_raw_column(spec)}" for spec in specs),
    )
    typed_df = parsed_df.selectExpr(
        "*", *(f"{_convert_sql(spec)} AS {_typed_column(spec)}" for spec in specs)
    )
    invalid_field_cases = " ".join(
        f"WHEN {_has_key_sql(spec)} THEN {_invalid_fields_sql(spec)}" for spec in specs
    )
    validated_df = typed_df.selectExpr(
        "*", f"CASE {invalid_field_cases} ELSE array() END AS _misfits"
    )

    reason_cases = " ".join(
        f"WHEN '{spec.name}' THEN {_reject_reason_sql(spec)}" for spec in specs
    )
    result_columns = [
        f"CASE collection {reason_cases} ELSE '{UNKNOWN_COLLECTION}' END AS reason",
        "_misfits AS bad_fields",
        *(f"{_typed_column(spec)} AS `{spec.name}`" for spec in specs),
    ]
    # The generator blocks predicate pushdown, which would duplicate the parsing in later filters.
    return validated_df.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(result_columns)})))"
    )


def validate_extracted_lines(lines_df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Run `validate_lines` for one spec, with a fast path for lines written by `write_ndjson`.

    A line is accepted immediately if its typed values round-trip to the same bytes. All other
    lines fall back to strict parsing, so the results are identical.
    """
    staged_df = lines_df.selectExpr(
        "*", f"{json_values.parse_staged_fields_sql('line', spec.fields)} AS _staged"
    )
    is_candidate_sql = (
        f"collection = '{spec.name}' AND _staged.`{spec.key}` IS NOT NULL"
    )
    document_sql = json_values.validate_round_trip_sql("_staged", spec.fields, "line")
    fast_path_df = with_column_no_pushdown(
        staged_df,
        "_plain",
        F.expr(f"CASE WHEN {is_candidate_sql} THEN {document_sql} END"),
    )
    fallback_df = fast_path_df.drop("_staged").withColumns(
        {
            "_line": F.col("line"),
            "line": F.expr("CASE WHEN _plain IS NULL THEN line END"),
        }
    )
    return validate_lines(fallback_df, [spec]).selectExpr(
        *(
            "_line AS line" if column == "line" else f"`{column}`"
            for column in lines_df.columns
        ),
        "CASE WHEN _plain IS NULL THEN reason END AS reason",
        "bad_fields",
        f"coalesce(_plain, `{spec.name}`) AS `{spec.name}`",
    )


def document_fields(spec: CollectionSpec) -> list[str]:
    """Return SQL expressions that select each field of a validated document in published form."""
    return [
        (
            f"{sorted_set_sql(f'`{spec.name}`.`{field.name}`')} AS `{field.name}`"
            if field.is_list
            else f"`{spec.name}`.`{field.name}` AS `{field.name}`"
        )
        for field in spec.fields
    ]


def accepted(
    validated_df: DataFrame, spec: CollectionSpec, *passthrough_columns: str
) -> DataFrame:
    """Return one collection's accepted lines as typed documents, then `passthrough_columns`."""
    accepted_df = validated_df.where(f"collection = '{spec.name}' AND reason IS NULL")
    return accepted_df.selectExpr(*document_fields(spec), *passthrough_columns)


def refused(validated_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the raw rejected lines with their rejection reason, `passthrough_columns` first."""
    return validated_df.where("reason IS NOT NULL").selectExpr(
        *passthrough_columns, *VALIDATION_COLUMNS
    )


def drop_accepted_raw_text(validated_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines, which would otherwise double the stored size."""
    return validated_df.withColumn(
        "line", F.expr("CASE WHEN reason IS NOT NULL THEN line END")
    )


def validate_collection_lines(lines_df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Filter to one collection's lines and run `validate_lines` on them."""
    return validate_lines(lines_df.where(f"collection = '{spec.name}'"), [spec])


def latest_documents(
    validated_df: DataFrame, spec: CollectionSpec, *passthrough_columns: str
) -> DataFrame:
    """Deduplicate accepted documents by key, keeping the whole row with the highest `line_no`."""
    return deduplicate_by_key(
        accepted(validated_df, spec, "line_no", *passthrough_columns),
        spec.key,
        "line_no",
    )


def _raw_column(spec: CollectionSpec) -> str:
    return f"`_raw_{spec.name}`"


def _typed_column(spec: CollectionSpec) -> str:
    return f"`_typed_{spec.name}`"


def _parse_sql(spec: CollectionSpec) -> str:
    raw_sql = json_values.raw_fields("line", spec.fields)
    return f"CASE WHEN collection = '{spec.name}' THEN {raw_sql} END"


def _convert_sql(spec: CollectionSpec) -> str:
    def cast_field_sql(field: Field) -> str:
        raw_sql = f"{_raw_column(spec)}.`{field.name}`"
        if field.is_list:
            return json_values.cast_list_sql(
                raw_sql, field, "line", "_may_quote_bracket"
            )
        return json_values.cast_scalar_sql(raw_sql, field, "line")

    fields_sql = ", ".join(
        f"{cast_field_sql(field)} AS `{field.name}`" for field in spec.fields
    )
    return f"CASE WHEN {_raw_column(spec)} IS NOT NULL THEN struct({fields_sql}) END"


def _has_key_sql(spec: CollectionSpec) -> str:
    return f"{_raw_column(spec)}.`{spec.key}` IS NOT NULL"


def _invalid_fields_sql(spec: CollectionSpec) -> str:
    """Return SQL that lists the fields whose non-null raw value becomes null when cast."""
    checks = {
        name: f"{_typed_column(spec)}.`{name}` IS NOT NULL OR {_raw_column(spec)}.`{name}` IS NULL"
        for name in spec.names
    }
    return failed_check_names_sql(checks)


def _reject_reason_sql(spec: CollectionSpec) -> str:
    return (
        f"CASE WHEN {_raw_column(spec)} IS NULL THEN '{MALFORMED}' "
        f"WHEN NOT {_has_key_sql(spec)} THEN '{MISSING_KEY}' "
        f"WHEN size(_misfits) > 0 THEN '{BAD_VALUE}' END"
    )
