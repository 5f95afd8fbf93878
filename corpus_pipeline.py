"""Turn raw documents into a packing plan for training sequences.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

CORPUS is a directory containing `documents.parquet` and `benchmark.parquet`. Each stage reads the
previous stage's output, materialized as Parquet in the shared `spark.checkpoint.dir` directory.

Every stage keeps or drops duplicate rows together, and each remaining copy is packed. Rows with a
null id are filtered by language but never compared with other rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.llm.corpus import get_packing_source_column, read_table
from linked_facets.llm.decontamination import drop_contaminated
from linked_facets.llm.documents import unique_column_name
from linked_facets.llm.language import filter_by_language, train_language_model
from linked_facets.llm.line_runs import remove_repeated_line_runs
from linked_facets.llm.packing import pack_documents
from linked_facets.llm.simhash import drop_near_duplicates
from linked_facets.operators.frames import repartition_for_parallelism
from linked_facets.session import session_builder
from linked_facets.sources.scratch import materialize, release

# Low enough to keep bilingual text, high enough to reject text matching none of four languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the `lang` labels and drop documents in unrecognized languages.

    The language is predicted from the text, so `lang` may be null. A document is dropped if its
    text is null, has no letters, or its top language score is below `MIN_LANGUAGE_SCORE`. If no
    document has a label, all documents are dropped.
    """
    model = train_language_model(docs)
    return filter_by_language(
        repartition_for_parallelism(docs, "doc_id"), model, min_score=MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first copy, and drop documents left blank.

    `n_chars` is recomputed for modified texts. Other rows, including null and empty texts, pass
    through unchanged.
    """
    runs_column = unique_column_name(docs, "removed_runs")
    deduplicated_df = remove_repeated_line_runs(docs, min_lines=1, runs=runs_column)
    is_changed = F.size(runs_column) > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduplicated_df.where(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(runs_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest id. Texts without words form one group."""
    return drop_near_duplicates(
        repartition_for_parallelism(docs, "doc_id"), max_distance=2, shingle_words=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one. Keep null and empty texts."""
    return drop_contaminated(
        repartition_for_parallelism(docs, "doc_id"),
        read_table(spark, sf_dir, "benchmark"),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Texts without tokens get a null bin."""
    return pack_documents(
        repartition_for_parallelism(docs, "doc_id"),
        source=get_packing_source_column(spark),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    options = parser.parse_args()
    session = session_builder("corpus pipeline").getOrCreate()
    run(session, options.corpus).write.parquet(options.output)
