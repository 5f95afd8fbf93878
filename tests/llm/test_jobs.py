"""Tests common to all corpus jobs: query plans, the CLI, and fault tolerance."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from linked_facets.llm import jobs
from linked_facets.llm.__main__ import main
from tests.support import UNSCALABLE_OPERATORS, physical_plan, rows


def compute_with_shuffle_loss(
    df: DataFrame, recomputed_shuffles: list[int]
) -> DataFrame:
    """Compute `df`, dropping all shuffle outputs before the final stage to simulate executor loss.

    The IDs of the shuffles that Spark had to recompute are appended to `recomputed_shuffles`.
    """
    spark = df.sparkSession
    sc = df.sparkSession.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    first_shuffle_id = sc.newShuffleId()
    df._jdf.queryExecution().executedPlan().execute()
    shuffle_ids = range(first_shuffle_id, sc.newShuffleId())

    tracker.removeOutputsOnExecutor(sc.env().executorId())
    assert not any(map(tracker.getNumAvailableOutputs, shuffle_ids))

    java_rows = df._jdf.collectAsList()
    recomputed_shuffles.extend(filter(tracker.getNumAvailableOutputs, shuffle_ids))
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_rows, df._jdf.schema()), spark
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.documents_with_surrogates,
        jobs.simhash_groups,
        jobs.page_main_texts,
        jobs.documents_without_repeated_lines,
        jobs.repeated_span_report,
        jobs.benchmark_leaks,
        jobs.packing_plan,
        jobs.token_alignment_report,
        jobs.spelling_groups,
    ],
)
def test_job_has_scalable_plan_and_recovers_from_shuffle_loss(
    spark, small_release, written_plans, monkeypatch, job
):
    result = job(spark, small_release)
    expected = rows(result)
    plans = "".join([*written_plans, physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
    if job is jobs.documents_without_repeated_lines:
        assert "Python" not in plans and "Arrow" not in plans

    recomputed_shuffles = []
    original_write = DataFrameWriter.parquet

    def write_with_shuffle_loss(writer, *args, **kwargs):
        original_write(
            compute_with_shuffle_loss(writer._df, recomputed_shuffles).write,
            *args,
            **kwargs,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_loss)
    assert (
        rows(compute_with_shuffle_loss(job(spark, small_release), recomputed_shuffles))
        == expected
    )
    assert recomputed_shuffles


def test_cli_writes_job_output(spark, small_release, tmp_path):
    main(["benchmark_leaks", small_release, str(tmp_path / "leaks")])
    documents = spark.read.parquet(f"{small_release}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "leaks")).count() == documents.count()
