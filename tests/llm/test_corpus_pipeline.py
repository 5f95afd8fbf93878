from random import Random

import pytest

import corpus_pipeline
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.sources.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_kept,
    random_text,
    with_clashing_columns,
)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = "Which of these four planets is the closest one to the sun?"


def write_corpus(spark, corpus_dir, rows, item: str = BENCHMARK_ITEM) -> str:
    docs = with_clashing_columns(create_small_dataframe(spark, rows, COLUMNS))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, item), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    shared_text = "one line\nanother line"
    unique_text = random_text(rng, 30)
    long_text = random_text(rng, 30_000)
    texts = {
        1: shared_text,
        2: None,
        3: "12345 !!!",
        4: shared_text,
        5: f"{unique_text}\n{shared_text}",
        6: long_text,
        7: long_text.upper() + " more",
        8: f"{random_text(rng, 30)} {BENCHMARK_ITEM}",
        9: "",
    }
    rows = [(n, text, "made-up", "web", len(text or "")) for n, text in texts.items()]
    rows += [(10, random_text(rng, 30), None, None, None)] * 2 + [
        (None, "no id", None, "web", 5)
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)

    docs, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 4, 5, 6, 7, 8, 10, 10],
        [0, 1, 5, 6, 7, 8, 10, 10],
        [0, 1, 5, 6, 8, 10, 10],
        [0, 1, 5, 6, 10, 10],
    ]
    assert docs.where("doc_id = 5").select("text", "n_chars").first() == (
        unique_text,
        len(unique_text),
    )
    assert_clashing_columns_kept(docs.collect())

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert (
        sorted(row.doc_id or 0 for row in pieces if row.piece == 0) == ids_by_stage[-1]
    )


def test_drops_text_without_dominant_language(spark):
    words = {"first": "abc ", "second": "def ", "third": "ghi ", "fourth": "jkl "}
    texts = [(word * 50, language) for language, word in words.items()]
    texts += [("".join(text for text, _ in texts[:n]), None) for n in (2, 4)]
    rows = [
        (n, text, language, "web", len(text))
        for n, (text, language) in enumerate(texts)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_small_dataframe(spark, rows, COLUMNS), ""
    )
    assert sorted(filtered_df.collect()) == rows[:-1]


def test_removes_single_repeated_line(spark):
    line = random_text(Random(0), 120)
    texts = [f"a\n{line}\nb", f"c\n{line}\nd", line]
    rows = [(n, text, "made-up", "web", len(text)) for n, text in enumerate(texts)]
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, create_small_dataframe(spark, rows, COLUMNS), ""
    )
    assert sorted(deduped_df.collect()) == [rows[0], (1, "c\nd", "made-up", "web", 3)]


def test_detects_leak_after_inner_lines_are_deduplicated(spark, tmp_path):
    rng = Random(0)
    item = "\n".join(random_text(rng, 15) for _ in range(4))
    texts = [
        f"{random_text(rng, 40)} {quote} {random_text(rng, 40)}"
        for quote in (item, item, "")
    ]
    rows = [(n, text, "made-up", "web", len(text)) for n, text in enumerate(texts)]
    packing_plan = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, item))
    assert {row.doc_id for row in packing_plan.collect()} == {2}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )
