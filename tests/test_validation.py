"""Tests for document validation and type coercion. The corrupted lines are synthetic."""

import json
import math
import random
from datetime import date

import pytest

from linked_facets.operators import validation
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.mapping import (
    apply_mapping,
    deduplicate_by_key,
    load_with_rejects,
)
from linked_facets.schema import CollectionSpec, FieldType, list_fields, scalar_fields
from tests.support import assert_rows, physical_plan

SPEC = CollectionSpec(
    "things",
    "id",
    scalar_fields(
        id=FieldType.LONG,
        count=FieldType.LONG,
        size=FieldType.DOUBLE,
        flag=FieldType.BOOLEAN,
        year=FieldType.YEAR,
        name=FieldType.KEYWORD,
    )
    + list_fields(tags=FieldType.KEYWORD, links=FieldType.LONG),
)
REJECTED = object()

# For each field, a mapping from raw JSON to the expected parsed value.
PARSING_CASES = {
    "count": {
        "7": 7,
        '"-7"': -7,
        "9223372036854775807": 2**63 - 1,
        '"-9223372036854775808"': -(2**63),
        "null": None,
        **dict.fromkeys(
            ["9223372036854775808", "3.0", "1e2", '"3.0"', '" 7"', '"7\\n"'], REJECTED
        ),
        **dict.fromkeys(['"+7"', '"٣"', '""', "true", "[7]", "{}"], REJECTED),
    },
    "size": {
        "3": 3.0,
        "0.30000000000000004": 0.1 + 0.2,
        '"-1.5E+3"': -1500.0,
        "1e400": math.inf,
        **dict.fromkeys(
            ['"NaN"', '"Infinity"', '".5"', '"1."', '"1d"', '"01"', "false"], REJECTED
        ),
    },
    "flag": {
        "true": True,
        "0": False,
        "1": True,
        "null": None,
        **dict.fromkeys(["2", "1.0", '"1"', '"true"', '"tr\\u0075e"', "[1]"], REJECTED),
    },
    "year": {
        "1000": date(1000, 1, 1),
        '"9999"': date(9999, 1, 1),
        **dict.fromkeys(
            ["999", "10000", "4294969296", '"2015-16"', "2015.0"], REJECTED
        ),
    },
    "name": {
        '" a|b "': " a|b ",
        '"\\u00e9\\ud83d\\ude00"': "é😀",
        "58": "58",
        "9" * 45: "9" * 45,
        **{json.dumps(text): text for text in ["", "1.5", "true", "[1]", "{}", "null"]},
        **dict.fromkeys(["1.5", "3.0", "1e400", "true", '["a"]', "[]", "{}"], REJECTED),
    },
    "tags": {
        '"a"': ["a"],
        '"[\\"a\\"]"': ['["a"]'],
        '"\\u005b1]"': ["[1]"],
        '["b", null, "a", "b", 5, "1.5"]': ["1.5", "5", "a", "b"],
        f"[null, {'9' * 45}]": ["9" * 45],
        **dict.fromkeys(["null", "[]", "[null]"], None),
        **dict.fromkeys(['["a", 3.0]', '[["a"]]', "[[]]", "[{}]", "true"], REJECTED),
    },
    "links": {
        '"10"': [10],
        '["10", 9, 10]': [9, 10],
        '[1, "x"]': REJECTED,
        "[2.0]": REJECTED,
    },
}


def check(spark, lines, collection="things"):
    rows = [(line_no, collection, line) for line_no, line in enumerate(lines)]
    df = create_small_dataframe(
        spark, rows, "line_no bigint, collection string, line string"
    )
    return validation.validate_lines(df, [SPEC])


def collect_rejection_reasons(validated_df):
    return [
        row.reason for row in sorted(validated_df.select("line_no", "reason").collect())
    ]


@pytest.mark.parametrize("field", PARSING_CASES)
def test_parses_or_rejects_values_by_field_type(spark, field):
    cases = PARSING_CASES[field]
    validated_df = check(
        spark, [f'{{"id": 1, "{field}": {raw_json}}}' for raw_json in cases]
    )
    actual = {
        r.line_no: r[field]
        for r in validation.accepted(validated_df, SPEC, "line_no").collect()
    }
    for row in validation.refused(validated_df, "line_no").collect():
        assert (row.reason, row.bad_fields) == ("bad_value", [field])
        actual[row.line_no] = REJECTED
    assert {
        raw_json: actual[line_no] for line_no, raw_json in enumerate(cases)
    } == cases


def test_reports_first_applicable_rejection_reason(spark):
    cases = {
        ' {"ID": 2, "\\u0069d": "1", "other": [[{}]]}\n': None,
        '{"id": 1} x': "malformed",
        '{"id": 1},{"id": 2}': "malformed",
        '{"id": 1}]}': "malformed",
        '{"id": 1, "name": "\\q}': "malformed",
        '{"id": 1, "size": NaN}': "malformed",
        "{'id': 1}": "malformed",
        '[{"id": 1}]': "malformed",
        "null": "malformed",
        "": "malformed",
        "{}": "missing_key",
        '{"id": null, "count": "x"}': "missing_key",
        '{"id": "x"}': "bad_value",
    }
    assert collect_rejection_reasons(check(spark, cases)) == list(cases.values())
    assert collect_rejection_reasons(check(spark, ["{"], collection="Things")) == [
        "unknown_collection"
    ]


def test_lists_all_bad_fields_only_for_bad_value_rejections(spark):
    validated_df = check(
        spark, ['{"year": 5, "id": 1, "count": "x"}', '{"count": "x"}', "{"]
    )
    assert_rows(
        validated_df.select("line_no", "bad_fields"),
        [(0, ["count", "year"]), (1, []), (2, [])],
    )


def test_malformed_line_detection_matches_python_json_parser(spark):
    rng = random.Random(3)
    valid_line = '{"id": 1, "name": "a\\u00e9\\"b", "tags": ["x", null], "z": {"y": [1.5e3, true]}}'
    lines = []
    for _ in range(3000):
        characters = list(valid_line)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.choice([0, 1, 1, 9])] = rng.choices(
                '{}[]",:\\ 0e.\t/', k=1
            )
        lines.append("".join(characters))

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    parsed_flags = [
        reason != "malformed"
        for reason in collect_rejection_reasons(check(spark, lines))
    ]
    assert [
        line
        for line, is_parsed in zip(lines, parsed_flags)
        if is_parsed != is_json_object(line)
    ] == []


def test_filtering_validated_lines_does_not_reparse_them(spark):
    lines_df = spark.range(1).selectExpr("'things' AS collection", "string(id) AS line")
    documents_df = validation.accepted(
        validation.validate_lines(lines_df, [SPEC]), SPEC
    )
    baseline_count = physical_plan(documents_df).count("xxhash64")
    assert (
        physical_plan(documents_df.where("size > 1 AND name = 'a'")).count("xxhash64")
        == baseline_count
    )


def test_mapping_coerces_typed_columns_and_returns_rejected_rows(spark):
    spec = SPEC.only(["count", "flag", "year", "links"])
    df = create_small_dataframe(
        spark,
        [
            (1, "7", 1, "2001", ["10", None, "9", "10"]),
            (2, None, None, None, []),
            (3, "1.9", 2, "n/a", ["1", "x"]),
            (None, "x", 0, "2001", None),
        ],
        "id int, count string, flag int, year string, links array<string>",
    )
    accepted_df, rejected_df = load_with_rejects(df, spec)
    assert_rows(
        accepted_df,
        [(1, 7, True, date(2001, 1, 1), [9, 10]), (2, None, None, None, None)],
    )
    assert_rows(
        rejected_df.select("id", "reason", "bad_fields"),
        [
            (3, "bad_value", ["count", "flag", "links", "year"]),
            (None, "missing_key", []),
        ],
    )
    assert apply_mapping(df, spec).dtypes == [
        (field.name, field.sql) for field in spec.fields
    ]


def test_deduplicate_by_key_keeps_latest_row_including_nulls(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, -5, "only")]
    df = create_small_dataframe(
        spark, versions, "id bigint, serial bigint, name string"
    )
    assert_rows(deduplicate_by_key(df, "id", "serial"), [(1, 2, None), (2, -5, "only")])
