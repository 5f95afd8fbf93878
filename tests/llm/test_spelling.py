"""Test spelling groups against a brute-force reference. All misspellings are synthetic."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from linked_facets.llm.spelling import (
    group_spellings,
    explode_words,
    find_one_edit_pairs,
)
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import assert_rows, settings


def is_within_one_edit(left: str, right: str) -> bool:
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(right) == len(left) + 1 and any(
        right[:i] + right[i + 1 :] == left for i in range(len(right))
    )


def reference_groups(counts: Counter, min_length: int = 7) -> list[tuple]:
    vocab = {
        word: n for word, n in counts.items() if n >= 2 and len(word) >= min_length
    }
    neighbours = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    candidates = {
        w: min(neighbours[w], key=lambda other: (-vocab[other], other))
        for w in vocab
        if neighbours[w]
    }
    corrections = {
        word: form
        for word, form in candidates.items()
        if vocab[form] >= 10 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(corrections.get(word)),
        )
        for word, n in vocab.items()
    ]


def make_occurrences_df(spark, counts: Counter):
    counts_df = create_small_dataframe(spark, counts.items(), "word string, times int")
    return counts_df.selectExpr("word", "explode(sequence(1, times)) AS n")


@pytest.mark.parametrize(
    "max_block_words", [10_000, 6], ids=["whole lengths", "halved blocks"]
)
def test_groups_match_brute_force_reference(spark, as_if_large, max_block_words):
    rng = Random(4)
    words = ("".join(rng.choices("aabÿ", k=rng.randint(1, 9))) for _ in range(1500))
    counts = Counter({word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in words})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = group_spellings(
            make_occurrences_df(spark, counts), 1, max_block_words=max_block_words
        )
    assert_rows(result_df, reference_groups(counts, min_length=1))


def test_resolves_corrections_ties_and_chains(spark):
    counts = Counter(
        receptor=20_000,
        recepter=2_000,
        recepte=200,
        recepta=20,
        xecepta=2,
        rceeptor=2,
        kinases=19,
    ) + Counter(kinasex=2, bindingé=20, bindingz=20, binding=2, shorty=50, oncenly=1)
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts)),
        [
            ("receptor", None, "receptor", 20_000, 1, None),
            ("recepter", "receptor", "receptor", 2_000, 2, 20_000),
            ("recepte", "recepter", "receptor", 200, 2, 2_000),
            ("recepta", "recepte", "receptor", 20, 2, 200),
            ("xecepta", "recepta", "receptor", 2, 1, 20),
            ("rceeptor", None, "rceeptor", 2, 0, None),
            ("kinases", None, "kinases", 19, 1, None),
            ("kinasex", None, "kinasex", 2, 1, None),
            ("bindingé", None, "bindingé", 20, 2, None),
            ("bindingz", None, "bindingz", 20, 2, None),
            ("binding", "bindingz", "bindingz", 2, 2, 20),
        ],
    )


def test_words_with_long_common_prefix_are_split_into_bounded_blocks(
    spark, monkeypatch
):
    words = [
        "internationali" + "".join(suffix) for suffix in product("abcde", repeat=4)
    ]
    words_df = create_small_dataframe(
        spark, [(word, 2) for word in words], "word string, n bigint"
    )
    captured_dfs = []
    map_in_arrow = type(words_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(words_df), "mapInArrow", spy_map_in_arrow)
    pairs_df = find_one_edit_pairs(words_df, max_block_words=30).select("word", "near")
    assert_rows(
        pairs_df, [pair for pair in combinations(words, 2) if is_within_one_edit(*pair)]
    )
    block_sizes_df = captured_dfs[0].groupBy("size", "low", "high", "outside").count()
    assert block_sizes_df.where("count > 30").isEmpty()


def test_very_long_words_are_compared_exactly(spark):
    long_word = "ab" * 3_000 + "a" * 9_000
    counts = Counter(
        {
            long_word: 30,
            long_word + "c": 2,
            "c" + long_word[1:]: 3,
            "ba" + long_word[2:]: 2,
        }
    )
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts)), reference_groups(counts)
    )


def test_tokenizes_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(spark, [(1, "ÉCLAIRAGE naïveté1Abcdefg_short ÀÿaaaaaĀbbbbbb")])
    assert_rows(
        explode_words(docs),
        [(1, word) for word in ("Éclairage", "naïveté", "abcdefg", "Àÿaaaaa")],
    )


def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(7, "Without")] * 2])
    )
    assert_rows(
        group_spellings(explode_words(docs)), [("without", None, "without", 3, 0, None)]
    )
    assert (
        group_spellings(make_occurrences_df(spark, Counter({None: 5, "": 5}))).collect()
        == []
    )
    assert group_spellings(explode_words(docs.limit(0))).collect() == []
