"""Tests for fast-path validation of extracted lines, using synthetic and corrupted documents."""

import json

import pytest

from linked_facets.catalog import COLLECTIONS
from linked_facets.functions import json_values
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.validation import validate_extracted_lines, validate_lines
from linked_facets.plans.entities import extract
from linked_facets.schema import CollectionSpec, Field, FieldType
from linked_facets.sources.ndjson import read_ndjson, write_ndjson
from linked_facets.sources.release import Release

VALUES = r"""null 0 1 2 -7 999 2001 9223372036854775808 1.0 -0.0 1.5 1.0E300 1e999 NaN "NaN" true
    "Infinity" "1" "1.5" "true" "[1]" "" "\u00E9" "\uD800" "é" 'a' {} [] [null] [0,1] [1,2]
    [2001,null] [1.5] ["NaN"] ["b","a","b"] [["a"]] 1}x 1,"value":2 1,"more":2""".split()


@pytest.mark.parametrize("is_list", [False, True])
@pytest.mark.parametrize("field_type", FieldType)
def test_fast_path_matches_strict_validation(spark, field_type, is_list):
    fields = Field("id", FieldType.LONG), Field("value", field_type, is_list=is_list)
    spec = CollectionSpec(name="things", key="id", fields=fields)
    texts = [f'{{"id":1,"value":{value}}}' for value in VALUES]
    texts += ['{"id":null,"value":null}', json.dumps({"id": 1}), "", None]
    data = [*(("things", text) for text in texts), ("other", texts[0])]
    lines = create_small_dataframe(
        spark, data, "collection string, line string"
    ).coalesce(1)
    fast_df = validate_extracted_lines(lines, spec)
    strict_df = validate_lines(lines, [spec])
    assert fast_df.dtypes == strict_df.dtypes
    assert list(map(repr, fast_df.collect())) == list(map(repr, strict_df.collect()))


@pytest.mark.parametrize("spec", COLLECTIONS, ids=lambda spec: spec.name)
def test_valid_extracts_skip_strict_parsing(
    spark, small_release, tmp_path, monkeypatch, spec
):
    path = str(tmp_path / "lines")
    write_ndjson(extract(Release(spark, small_release), spec), path)
    valid_count = read_ndjson(spark, path, spec).where("reason IS NULL").count()

    original_raw_fields = json_values.raw_fields
    monkeypatch.setattr(
        json_values, "raw_fields", lambda _, fields: original_raw_fields("''", fields)
    )
    assert (
        read_ndjson(spark, path, spec).where("reason IS NULL").count()
        == valid_count
        > 0
    )
