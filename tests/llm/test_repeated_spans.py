import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linked_facets.llm import jobs
from linked_facets.llm.prefix_free import argsort_suffixes
from linked_facets.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows
from tests.support import settings as spark_settings


def reference_removal(
    rows: list[tuple], length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return each row's removed spans and remaining bytes by indexing every sliding window."""
    first_doc_by_window, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        text_bytes = (text or "").encode()
        removal_mask = bytearray(len(text_bytes))
        for offset in range(len(text_bytes) - length + 1) if doc_id is not None else ():
            if (
                first_doc_by_window.setdefault(
                    text_bytes[offset : offset + length], doc_id
                )
                < doc_id
            ):
                removal_mask[offset : offset + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text_bytes, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def generate_overlapping_texts(rng: Random, count: int) -> list[tuple]:
    """Generate rows mixing random text with variable-length copies from the same or other rows."""
    texts = ["é" * 300, "ab" * 400, "x" * 49, "x" * 50, "x" * 51]
    for _ in range(count):
        text = random_text(rng, 10)
        for _ in range(rng.randrange(6)):
            source = rng.choice([*texts, text])
            start = rng.randrange(len(source))
            text += source[start : start + rng.choice([30, 49, 50, 51, 200, 2000])]
            text += random_text(rng, rng.choice([0, 1, 30]))
        texts += [text] * rng.choice([1, 1, 3])
    return list(zip(rng.sample(range(5_000), len(texts)), texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abaabab"])),
    st.integers(1, 5),
)
def test_prefix_free_parsing_matches_naive_suffix_sort(chunks, width):
    text = b"".join(chunks) * 3
    order = argsort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), width, spacing=3
    )
    assert order.tolist() == sorted(range(len(text)), key=lambda offset: text[offset:])


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"spacing": 4, "max_group_fragments": 12}), (13, {"spacing": 40})],
)
def test_removal_matches_brute_force_reference(spark, as_if_large, length, options):
    rng = Random(length)
    long_text = random_text(rng, 25_000)
    rows = [
        *generate_overlapping_texts(rng, 80),
        (6000, long_text),
        (6001, "new " + long_text[9:]),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, long_text[:200]), (9999, EDGE_CASE_ROWS[3][1])]

    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_spans(docs, length, **options).collect()

    expected = reference_removal(rows, length)
    assert len(result) == len(rows)
    for row in result:
        assert (list(map(tuple, row.removed_spans)), row.kept) == expected[
            row.doc_id, row.text
        ]
    assert_clashing_columns_kept(result)


def test_skewed_boilerplate_group_is_split_and_sorted_correctly(spark, written_plans):
    rng = Random(1)
    boilerplate = "all rights reserved, and none of them is granted to any reader"
    texts = (
        f"{random_text(rng, 6)} {boilerplate[: 45 + n % 20]} {random_text(rng, 6)}"
        for n in range(900)
    )
    rows = list(enumerate(texts))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        result = remove_repeated_spans(
            documents(spark, rows), max_group_fragments=20
        ).collect()
    expected = reference_removal(rows, 50)
    assert all(row.kept == expected[row.doc_id, row.text][1] for row in result)
    assert not [plan for plan in written_plans if "substr" in plan]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    result_df = remove_repeated_spans(documents(spark, rows)).select("doc_id", "kept")
    assert_rows(result_df, [(doc_id, (text or "").encode()) for doc_id, text in rows])


def test_job_matches_reference_on_sample_corpus(spark, medium_release):
    docs = spark.read.parquet(f"{medium_release}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = []
    for (doc_id, text), (spans, kept_bytes) in reference_removal(
        list(map(tuple, docs.collect())), 50
    ).items():
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(jobs.repeated_span_report(spark, medium_release), expected)
