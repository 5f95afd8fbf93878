from os.path import commonprefix
from random import Random

import pytest

from linked_facets.llm import jobs, suffix_array
from linked_facets.llm.line_runs import remove_repeated_line_runs
from linked_facets.llm.suffix_array import SuffixArray
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def non_blank_lines(text: str | None, start_line: int = 0) -> list[tuple[int, str]]:
    numbered_lines = enumerate((text or "").split("\n"))
    return [
        (line_no, line)
        for line_no, line in numbered_lines
        if line.strip() and line_no >= start_line
    ]


def reference_removal(rows: list[tuple], min_lines: int) -> dict[tuple, list[str]]:
    """Return each row's non-blank lines, excluding those in a previously seen window of lines."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        lines, removed = [line for _, line in non_blank_lines(text)], set()
        for i in range(len(lines) - min_lines + 1) if doc_id is not None else ():
            if (window := tuple(lines[i : i + min_lines])) in seen:
                removed.update(range(i, i + min_lines))
            seen.add(window)
        results[doc_id, text] = [
            line for i, line in enumerate(lines) if i not in removed
        ]
    return results


def reference_runs(
    rows: list[tuple], min_lines: int
) -> dict[tuple, list[tuple[int, int]]]:
    """Return the first and last line of each longest previous factor not contained in another."""
    seen_suffixes, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        numbered_lines, runs = non_blank_lines(text) if doc_id is not None else [], []
        for i in range(len(numbered_lines)):
            suffix = [line for _, line in numbered_lines[i:]]
            run_length = max(
                (len(commonprefix([suffix, other])) for other in seen_suffixes),
                default=0,
            )
            if run_length >= min_lines and (
                not runs or numbered_lines[i + run_length - 1][0] > runs[-1][1]
            ):
                runs.append(
                    (numbered_lines[i][0], numbered_lines[i + run_length - 1][0])
                )
            seen_suffixes.append(suffix)
        results[doc_id, text] = runs
    return results


def test_suffix_array_is_sorted_with_correct_lcp(spark, as_if_large):
    rng = Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 20)) for _ in range(25)]
    sequences += [[7] * 70, [7] * 64 + [1], [1, 2] * 17, sequences[0]]
    array = SuffixArray(
        create_small_dataframe(
            spark, enumerate(sequences), "sequence long, symbols array<long>"
        )
    )

    entries = array.entries.sort("place").collect()
    suffixes = [tuple(sequences[row.first.sequence][row.first.at :]) for row in entries]
    assert suffixes == sorted({tuple(s[i:]) for s in sequences for i in range(len(s))})
    assert [row.lcp for row in entries] == [
        len(commonprefix(p)) for p in zip([(), *suffixes], suffixes)
    ]


def test_skewed_line_pair_is_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    partition_sizes = []
    original_join = suffix_array.lookup_join

    def spy_join(*args, **kwargs):
        partition_ids_df = original_join(*args, **kwargs).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes.extend(
            n for _, n in partition_ids_df.groupBy("task").count().collect()
        )
        return original_join(*args, **kwargs)

    monkeypatch.setattr(suffix_array, "lookup_join", spy_join)
    ranks_df = spark.range(3_000).selectExpr(
        "id AS sequence", "array(7L, 7, 7, 7, 7, id) AS ranks"
    )
    assert suffix_array._double_prefix_ranks(ranks_df, 1).count() == 3_000
    assert sum(partition_sizes) == 18_000 and max(partition_sizes) < 9_000


def test_removes_later_duplicates_and_records_their_source(spark):
    rows = [
        (1, "intro\na\nb\nc\nend"),
        (2, "other\n\na\n \nb\nc\n\nlast\n"),
        (3, "b\nsingle lines stay\nc"),
        (4, "x\ny\nz\nx\ny"),
        (5, "intro\na\nb\nc\nend"),
    ]
    assert_rows(
        remove_repeated_line_runs(documents(spark, rows)),
        [
            (1, "intro\na\nb\nc\nend", []),
            (2, "other\n\n\nlast\n", [(2, 5, 1, 1)]),
            (3, "b\nsingle lines stay\nc", []),
            (4, "x\ny\nz", [(3, 4, 4, 0)]),
            (5, "", [(0, 4, 1, 0)]),
        ],
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removal_matches_brute_force_reference(spark, as_if_large, min_lines):
    rng = Random(min_lines)
    lines = ["", "  ", "a", "b", "c", "d", "e", "a ", "x" * 100_000]
    texts = ["\n".join(rng.choices(lines[:-1], k=rng.randrange(14))) for _ in range(60)]
    texts += [texts[0]] * 40 + ["\n".join(lines)] * 2
    rows = [*zip(rng.sample(range(5_000), len(texts)), texts), *EDGE_CASE_ROWS]

    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_line_runs(
        docs.withColumn("input", docs.text), min_lines
    ).collect()

    expected_lines = reference_removal(rows, min_lines)
    expected_runs = reference_runs(rows, min_lines)
    assert len(result) == len(rows)
    for row in result:
        assert [line for _, line in non_blank_lines(row.text)] == expected_lines[
            row.doc_id, row.input
        ]
        assert [run[:2] for run in row.removed_runs] == expected_runs[
            row.doc_id, row.input
        ]
        assert row.removed_runs or row.text == row.input
        for first_line, last_line, source_id, source_line in row.removed_runs:
            duplicate, source = non_blank_lines(row.input, first_line), non_blank_lines(
                dict(rows)[source_id], source_line
            )
            lcp = len(
                commonprefix(
                    [[line for _, line in side] for side in (duplicate, source)]
                )
            )
            assert lcp >= min_lines and duplicate[lcp - 1][0] == last_line
    assert_clashing_columns_kept(result)


def test_detects_very_long_run_as_single_match(spark):
    text = "\n".join(map(str, range(2_100)))
    result_df = remove_repeated_line_runs(
        documents(spark, [(1, text), (2, f"head\n{text}\ntail")])
    )
    assert_rows(result_df, [(1, text, []), (2, "head\ntail", [(1, 2_100, 1, 0)])])


def test_handles_empty_input(spark):
    assert remove_repeated_line_runs(documents(spark, [])).collect() == []


def test_job_removes_single_repeated_line(spark, tmp_path):
    line = random_text(Random(0), 120)
    rows = [(1, f"a\n{line}\nb"), (2, f"c\n{line}\nd"), (3, line), (4, "e\nb\nf")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        jobs.documents_without_repeated_lines(spark, str(tmp_path)),
        [
            (*rows[0], 0, []),
            (2, "c\nd", 1, [(1, 1, 1, 1)]),
            (3, "", 1, [(0, 0, 1, 1)]),
            (4, "e\nf", 1, [(1, 1, 1, 2)]),
        ],
    )


def test_job_matches_reference_on_sample_corpus(spark, small_release):
    docs = spark.read.parquet(f"{small_release}/documents.parquet").select(
        "doc_id", "text"
    )
    expected_lines = reference_removal(list(map(tuple, docs.collect())), 1)
    result_df = jobs.documents_without_repeated_lines(spark, small_release).select(
        "doc_id", "text"
    )
    assert_rows(
        result_df,
        [(doc_id, "\n".join(lines)) for (doc_id, _), lines in expected_lines.items()],
    )
