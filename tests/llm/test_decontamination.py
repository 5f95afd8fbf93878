import gc
import weakref
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linked_facets.llm import decontamination, jobs
from linked_facets.llm.cgk import CgkHash
from linked_facets.llm.decontamination import (
    MatchConfig,
    find_closest_span,
    drop_contaminated,
    find_leaks,
)
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)

BENCHMARK_ITEM = "Which of these four planets is the closest one to the sun?"


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def reference_edit_distance(item, text, match_substring: bool = True) -> int:
    """Compute the edit distance to the closest span of `text`, or to all of it, using full DP."""
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(rng: Random, item: list[str], n_edits: int) -> list[str]:
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice(
            [[], random_words(rng, 1), [item[pos], *random_words(rng, 1)]]
        )
    return edited


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_closest_span_matches_reference_edit_distance(item, text):
    distance, start, end = find_closest_span(item, text)
    assert (
        distance
        == reference_edit_distance(item, text)
        == reference_edit_distance(item, text[start:end], False)
    )


def test_cgk_embedding_preserves_symbol_order_then_pads():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 2**64, 30, np.uint64)
    embedded = CgkHash.draw(20, 50, rng).embed(symbols, np.array([3]), np.array([15]))
    for walk in embedded[:, :, 0].T.tolist():
        visited = list(dict.fromkeys(walk))
        assert visited == [*symbols[3:15].tolist(), 0][: len(visited)]


def test_recall_against_brute_force_at_max_edit_distance(spark):
    rng, config = Random(0), MatchConfig()
    items = [random_words(rng, size) for size in (5, 9, 14, 20, 21, 33, 47, 64, 150)]
    rows = []
    for n in range(360):
        item = items[n % len(items)]
        leak = apply_random_edits(
            rng, item, config.edits(len(item)) + 2 * (n % 10 == 0)
        )
        context = [random_words(rng, rng.choice([0, 20])) for _ in range(2)]
        rows.append((n, " ".join([*context[0], *leak, *context[1]])))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))

    result = find_leaks(
        documents(spark, rows), benchmark_df, config, block_bytes=1_500
    ).collect()

    actual = {
        (row.doc_id, leak.item_id, leak.distance)
        for row in result
        for leak in row.leaks
    }
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text.split()))
        <= config.edits(len(item))
    }
    full_matches = {
        leak for leak in actual if leak[2] <= config.edits(len(items[leak[1]]))
    }
    assert full_matches <= expected and len(expected) < len(rows)
    assert len(full_matches) >= config.recall * len(expected)
    for doc_id, item_id, distance in actual - full_matches:
        item, text, width = (
            items[item_id],
            rows[doc_id][1].split(),
            config.passage_words,
        )
        passages = (
            item[start : start + width] for start in range(len(item) - width + 1)
        )
        assert any(
            reference_edit_distance(passage, text) <= config.edits(width)
            for passage in passages
        )
        assert distance >= reference_edit_distance(item, text) > config.edits(len(item))


def test_detects_every_verbatim_passage(spark):
    item = random_words(Random(0), 150)
    quotes = [item[start : start + 13] for start in range(138)] + [item[40:104]]
    rows = [
        (n, f"Before {' '.join(quote)} after")
        for n, quote in enumerate([*quotes, item[:10]])
    ]

    result = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, [(7, " ".join(item))])
    ).collect()

    assert {row.doc_id: list(map(tuple, row.leaks)) for row in result if row.leaks} == {
        n: [(7, 150 - len(quote), 7, 7 + len(" ".join(quote)), 1)]
        for n, quote in enumerate(quotes)
    }


def test_passage_recall_at_max_edit_distance(spark):
    rng, config = Random(0), MatchConfig()
    item = random_words(rng, 312)
    quotes = (
        apply_random_edits(rng, item[start : start + 13], config.edits(13))
        for start in range(300)
    )
    rows = list(
        enumerate(
            " ".join([*random_words(rng, 9), *q, *random_words(rng, 9)]) for q in quotes
        )
    )
    clean_df = drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark, [(7, " ".join(item))])
    )
    assert clean_df.count() <= (1 - config.recall) * len(rows)


def test_locates_leaks_ignoring_case_and_punctuation(spark, as_if_large):
    long_text = random_text(Random(0), 150_000)
    rows = [
        (
            1,
            "Ünrelated. WHICH of these  four planets,\nis the nearest one to the sun! More.",
        ),
        (2, f"{long_text} {BENCHMARK_ITEM}"),
        (3, "Which of these four planets"),
        (4, "is the closest one to the sun?"),
        (5, "问：中国的首都是哪一座城市呢"),
        (6, "yes"),
        (None, BENCHMARK_ITEM),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, "中国的首都是哪座城市"),
        (9, "Yes"),
        (10, None),
        (11, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark_df = make_benchmark_df(spark, [*items, (None, BENCHMARK_ITEM)])

    result = find_leaks(docs, benchmark_df).collect()

    assert len(result) == len(rows)
    assert {
        row.doc_id: list(map(tuple, row.leaks)) for row in result if row.leaks != []
    } == {
        1: [(7, 1, 11, 70, 1)],
        2: [(7, 0, len(long_text) + 1, len(long_text) + len(BENCHMARK_ITEM), 1)],
        5: [(8, 1, 2, 13, 1)],
        6: [(9, 0, 0, 3, 1)],
    }
    assert_clashing_columns_kept(result)
    assert drop_contaminated(docs, benchmark_df).count() == len(rows) - 4


def test_short_items_match_exactly_unless_below_min_words(spark):
    texts = ["Who wrote Moby Dick?", "who wrote Moby Duck", "a Whale tale"]
    docs = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who wrote Moby Dick?"), (2, "whale tale")]
    )
    leaks_by_doc = {
        row.doc_id: list(map(tuple, row.leaks))
        for row in find_leaks(docs, benchmark_df).collect()
    }
    assert leaks_by_doc == {0: [(1, 0, 0, 19, 1)], 1: [], 2: [(2, 0, 2, 12, 1)]}
    assert drop_contaminated(docs, benchmark_df, MatchConfig(min_words=3)).count() == 2


def test_shared_preamble_is_reported_as_one_leak(spark):
    rng = Random(0)
    preamble = random_text(rng, 16)
    items = [(item_id, f"{preamble} {random_text(rng, 30)}") for item_id in range(200)]
    docs = documents(spark, [(1, f"{preamble} and no more"), (2, items[77][1])])
    preamble_row, full_item_row = (
        find_leaks(docs, make_benchmark_df(spark, items)).sort("doc_id").collect()
    )
    assert [(leak.item_id, leak.n_items) for leak in preamble_row.leaks] == [(0, 200)]
    assert len(full_item_row.leaks) < 5 and (77, 0) in [
        leak[:2] for leak in full_item_row.leaks
    ]


def test_keeps_one_bounded_benchmark_block_in_memory(spark, monkeypatch):
    build_index = decontamination._Index
    live_indexes = weakref.WeakSet()
    block_stats = []

    def spy_build_index(items, config):
        gc.collect()
        live_indexes.add(index := build_index(items, config))
        block_stats.append((len(live_indexes), len(items)))
        return index

    monkeypatch.setattr(decontamination, "_Index", spy_build_index)
    items = [(n, random_text(Random(n), 10)) for n in range(30)]
    benchmark_df = make_benchmark_df(spark, items + items[:1] * 100)

    result = find_leaks(
        documents(spark, items), benchmark_df, block_bytes=1_000
    ).collect()

    assert all([leak.item_id for leak in row.leaks] == [row.doc_id] for row in result)
    assert len(block_stats) == 3 and all(
        n_live == 1 and size < 20 for n_live, size in block_stats
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
        )
        .first()
        .leaks
        == []
    )


def test_rejects_edit_rate_too_high_for_hashing():
    with pytest.raises(ValueError):
        MatchConfig(max_edit_rate=0.5)


def test_job_flags_all_verbatim_leaks_in_sample_corpus(spark, medium_release):
    items, docs = (
        spark.read.parquet(f"{medium_release}/{name}.parquet").collect()
        for name in ("benchmark", "documents")
    )
    verbatim_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text.lower() in doc.text.lower() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, medium_release).collect()
        if row.contaminated
    }
    assert verbatim_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.2 * len(
        verbatim_ids
    )
