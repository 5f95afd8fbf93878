"""Tests for denormalizing child tables and for the underlying join and ranking operators."""

import pytest
from hypothesis import given, strategies
from hypothesis import settings as example_settings
from pyspark.sql import functions as F

from linked_facets.operators import denormalize
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.joins import Salting, lookup_join, tiled_join
from linked_facets.operators.ranking import number_rows, table_page, top_per_group
from linked_facets.plans.entities import activities_view, molecules_view, target_view
from linked_facets.sources.release import Release
from tests.support import assert_rows, physical_plan, rows, settings, write_release

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def test_inactive_flag_uses_substring_match_on_raw_comment(spark, tmp_path):
    cases = {
        **dict.fromkeys(["Not Active", "INACTIVE at 10 uM", "not inactive"], True),
        **dict.fromkeys(["Active", "not-active", "not  active", ""], False),
        None: None,
    }
    activities = [
        {"activity_id": n, "activity_comment": text} for n, text in enumerate(cases)
    ]
    view_df = activities_view(
        Release(spark, write_release(tmp_path, activities=activities))
    )
    assert_rows(view_df.select("activity_comment", "inactive"), cases.items())


def test_child_tables_are_aggregated_independently(spark, tmp_path):
    release = write_release(
        tmp_path,
        molecule_dictionary=[{"molregno": 1, "helm_notation": "A|B"}, {"molregno": 2}],
        entity_synonyms=[
            {"molregno": 1, "synonym": name} for name in ["b|c", "a", "a", None]
        ]
        + [{"component_id": 8, "synonym": name} for name in "yx"],
        drug_indication=[
            {"molregno": 1, "max_phase_for_ind": phase} for phase in (2, 4)
        ],
        compound_records=[
            {"molregno": 1, "doc_id": doc_id, "src_id": 5} for doc_id in (10, 9, 10)
        ],
        target_dictionary=[{"tid": 1}, {"tid": 2}],
        target_components=[
            {"tid": 1, "component_id": 8, "accession": "P2"},
            {"tid": 1, "component_id": 9, "accession": "P1"},
        ],
    )
    fields = (
        "helm_notation psa max_phase_for_ind synonyms efo_term compound_doc_id".split()
    )
    assert_rows(
        molecules_view(Release(spark, release), fields),
        [(1, "A|B", None, 4, ["a", "b|c"], None, [9, 10]), (2, *[None] * 6)],
    )
    assert_rows(
        target_view(Release(spark, release), ["synonyms", "accession"]),
        [(1, ["x", "y"], "P1"), (2, None, None)],
    )


def test_view_prunes_unused_tables_and_columns(spark, small_release):
    plan = physical_plan(molecules_view(Release(spark, small_release), ["efo_term"]))
    assert plan.count("FileScan") == 2
    assert "struct<molregno:bigint,efo_term:string>" in plan


@example_settings(max_examples=6, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.integers(0, 5), strategies.none() | strategies.text("aB é")
        ),
        min_size=20,
    ),
    strategies.sampled_from(["|", ".", "::"]),
)
def test_splitting_group_concat_matches_group_set(spark, pairs, separator):
    df = create_small_dataframe(spark, pairs, "id bigint, name string")
    concatenated_df = denormalize.group_concat(df, ["id"], ["name"], separator)
    assert_rows(
        denormalize.split_multivalue(concatenated_df, ["name", "id"], separator).drop(
            "n_rows"
        ),
        denormalize.group_set(df, ["id"], ["name"]),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_plain_join(spark, as_if_large, how):
    fact_df = create_small_dataframe(
        spark, enumerate([0, 0, 1, 5, None]), "n bigint, key bigint"
    )
    lookup_df = create_small_dataframe(
        spark, [(0, "zero"), (1, None), (None, "none")], "key bigint, label string"
    )
    assert_rows(
        lookup_join(fact_df, lookup_df, "key", how), fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    fact_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        joined_df = lookup_join(
            fact_df, fact_df.groupBy("key").count().where("key % 5 != 1"), "key", how
        )
        result_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        result_df.collect()
    assert "skew=true" in physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_dropping_rows(
    spark, as_if_large, how
):
    fact_df = spark.range(9000).selectExpr(
        "element_at(array(0, NULL, id), int(id % 3 + 1)) key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("int(id) AS key", "-id AS label")
    with settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        joined_df = lookup_join(fact_df, lookup_df, "key", how, Salting(fact_df, "id"))
        assert_rows(joined_df, fact_df.join(lookup_df, "key", how))
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, ["side"], [F.desc("id")], 2)
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_pagination_does_not_duplicate_or_skip_tied_rows(spark):
    df = spark.range(0, 10, numPartitions=4).selectExpr(
        "id", "nullif(id % 3, 0) AS value"
    )
    order_by = [F.desc_nulls_last("value")]
    pages = [
        rows(table_page(df, "id", [], order_by, offset, 4)) for offset in (0, 4, 8, 12)
    ]
    assert list(map(len, pages)) == [4, 4, 2, 0]
    ordered_rows = sorted((position, key) for page in pages for key, position in page)
    assert ordered_rows == list(enumerate([2, 5, 8, 1, 4, 7, 0, 3, 6, 9], 1))


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(1500).selectExpr("if(id < 1000, 0, id) AS key", "id AS a")
    right_df = spark.range(1100).selectExpr(
        "if(id < 200, 0, nullif(id, 1001)) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, "key", pairs_per_tile=2000)
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 1000 * 200 + 99
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_deep_pagination_avoids_single_task_top_k(spark, as_if_large):
    df = spark.range(0, 30_000, numPartitions=4).selectExpr("id", "id div 2 AS value")
    for offset, size in [(9_000, 12_000), (29_990, 50), (40_000, 50)]:
        page_df = table_page(df, "id", ["value"], [F.desc("value")], offset, size)
        keys = sorted(range(30_000), key=lambda key: -(key // 2))[
            offset : offset + size
        ]
        assert_rows(
            page_df,
            [
                (key, position, key // 2)
                for position, key in enumerate(keys, offset + 1)
            ],
        )
        assert "TakeOrdered" not in physical_plan(page_df)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(0, 500, numPartitions=4).selectExpr(
        "if(id < 490, 'large', 'small') AS side", "-id * id * 1000003 AS serial"
    )
    ordered_rows = sorted(rows(df))
    expected = [
        (side, serial, n % 490) for n, (side, serial) in enumerate(ordered_rows)
    ]
    assert_rows(number_rows(df, ["side"], "serial", "position"), expected)
