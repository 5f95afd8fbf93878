"""Tests for text analyzers and the search operators built on them."""

import random
import unicodedata

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.filters import (
    Match,
    Phrase,
    bool_filter,
    phrase_match,
    text_match,
)
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.mentions import find_mentions
from linked_facets.operators.postings import ranked_search, term_postings
from linked_facets.operators.text_index import TextIndex
from tests.support import assert_rows, physical_plan, rows

ALPHABET = (
    "asSoeIt19_'’.:,;- \néÉßẞæŒøŁǽİıΣάйµ٣½𝛼中\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}"
)


def texts(spark, values):
    return create_small_dataframe(spark, enumerate(values), "id bigint, text string")


def analyzed(spark, values, column):
    return [
        row[1] for row in sorted(texts(spark, values).select("id", column).collect())
    ]


def ids(df):
    return sorted(row.id for row in df.collect())


def reference_tokenize(value: str) -> list[str]:
    tokens = [""]
    for prev_char, char, next_char in zip(" " + value, value, value[1:] + " "):
        joins_letters = char in "'’.:" and prev_char.isalpha() and next_char.isalpha()
        joins_digits = (
            char in "'’.,;" and prev_char.isdecimal() and next_char.isdecimal()
        )
        if (
            char.isalpha()
            or char.isdecimal()
            or char == "_"
            or joins_letters
            or joins_digits
        ):
            tokens[-1] += char
        else:
            tokens.append("")
    return [token for token in tokens if token.strip("_")]


def slots_by_hand(value: str) -> list[str | None]:
    def fold_to_ascii(char: str) -> str:
        if unicodedata.name(char).startswith("LATIN"):
            char = unicodedata.normalize("NFD", char)[0]
        replacements = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "’": "'"}
        return "" if unicodedata.combining(char) else replacements.get(char, char)

    stems = (
        w[:-2] if w[-2:].lower() in ("'s", "’s") else w
        for w in reference_tokenize(value)
    )
    terms = ("".join(map(fold_to_ascii, stem.lower())) for stem in stems)
    return [None if term in text.STOP_WORDS else term for term in terms]


def test_english_terms(spark):
    cases = {
        "The receptor's inhibitors": ["receptor", "inhibitors"],
        "Not Active": ["active"],
        "Café Straße": ["cafe", "strasse"],
        "IC50 of 3.5 nM": ["ic50", "3.5", "nm"],
        "5-HT2A binding": ["5", "ht2a", "binding"],
        "1,000 cells": ["1,000", "cells"],
        "Fig.2": ["fig", "2"],
        "It's THÉ end": ["end"],
        "O’Łeary’S άλφα ___ _x": ["o'leary", "άλφα", "_x"],
        "the of and": [],
        "": [],
        None: None,
    }
    assert analyzed(spark, cases, text.terms("text")) == list(cases.values())


def test_standard_analyzer_keeps_accents_possessives_and_stop_words(spark):
    assert analyzed(spark, ["The Café's dose-dependent"], text.standard("text")) == [
        ["the", "café's", "dose", "dependent"]
    ]


def test_tokens_have_no_length_limit(spark):
    long_tokens = ["x" * 300_000, "a.b1,2_" * 50_000, "é" * 100_000]
    actual = analyzed(
        spark, [" ".join([*long_tokens, "_" * 300_000])], text.terms("text")
    )
    assert actual == [[long_tokens[0], long_tokens[1], "e" * 100_000]]


@settings(max_examples=8, deadline=None, database=None)
@given(
    strategies.lists(strategies.text(ALPHABET, max_size=12), min_size=150, max_size=150)
)
def test_analyzers_match_reference_implementation(spark, values):
    results = analyzed(
        spark, values, F.struct(text.english("text"), text.standard("text"))
    )
    for value, (english, standard) in zip(values, results):
        assert english == slots_by_hand(value)
        assert standard == [token.lower() for token in reference_tokenize(value)]


@pytest.mark.parametrize("analyzer", [text.english, text.standard])
def test_prefilter_has_no_false_negatives(spark, analyzer):
    spellings = "Straße STRAẞE sßs Ǽon ŒDEMA İzmir O’Brien ΟΔΟΣ 𝛼x 1,5 a:b \N{KELVIN SIGN}i".split()
    df = texts(spark, spellings)
    for doc_id, spelling in enumerate(spellings):
        assert doc_id in ids(
            bool_filter(df, [Match("text", spelling, analyzer=analyzer)])
        )


def test_match_any_or_all_whole_terms(spark):
    df = texts(spark, ["KINASE inhibition", "kinasé's", "kinases", None])
    assert ids(bool_filter(df, [Match("text", "the kinase, inhibition")])) == [0, 1]
    assert ids(bool_filter(df, [Match("text", "kinase inhibition kinase", "all")])) == [
        0
    ]
    matches_df = text_match(df, "text", "inhibition of kinase")
    assert_rows(matches_df.drop("text"), [(0, 2, True), (1, 1, False)])
    assert ids(text_match(df, "text", "inhibition of kinase", "all")) == [0]


def test_query_without_terms_matches_nothing(spark):
    df = texts(spark, ["the end", ""])
    for condition in (
        Match("text", "the"),
        Match("text", "", "all"),
        Phrase("text", "of the"),
    ):
        assert ids(bool_filter(df, [condition])) == []
    assert rows(text_match(df, "text", "the")) == []
    assert rows(ranked_search(df, "id", "text", "the", 5)) == []


def test_stop_word_in_phrase_matches_any_single_token(spark):
    df = texts(
        spark,
        [
            "Inhibition against kinase; the inhibition, by kinase",
            "inhibition kinase",
            "inhibition of the kinase",
            "kinase and inhibition",
            None,
        ],
    )
    assert_rows(
        phrase_match(df, "text", "the inhibition of kinase").drop("text"), [(0, 2, 0)]
    )


def test_posting_positions_account_for_stop_words(spark):
    assert_rows(
        term_postings(
            texts(spark, ["cell of the Cell line", "the", None]), "id", "text"
        ),
        [("cell", 0, 2, [0, 3], 3), ("line", 0, 1, [4], 3)],
    )


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path):
    index = TextIndex(spark, tmp_path, "id", "text")
    index.build(texts(spark, ["red fox", "red hen", "blue fox", "old fox"]))
    changes_df = create_small_dataframe(
        spark,
        [(0, "hen hen"), (1, None), (2, "the"), (9, "fox hen")],
        "id bigint, text string",
    )
    merged_df = changes_df.unionByName(
        create_small_dataframe(spark, [(3, "old fox")], "id bigint, text string")
    )
    for _ in range(2):
        index.update(changes_df)
        assert_rows(index.postings(), term_postings(merged_df, "id", "text"))
    assert_rows(
        index.search("hen fox", 2), ranked_search(merged_df, "id", "text", "hen fox", 2)
    )


def test_find_mentions_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def random_phrase(length: int) -> str:
        return " ".join(rng.choices(["x", "X", "y", "1", "2", "of"], k=length))

    documents = [random_phrase(rng.randrange(40)) for _ in range(25)]
    names = [(rng.randrange(12), random_phrase(rng.randrange(6))) for _ in range(60)]
    expected_starts = {}
    for doc_id, doc_terms in enumerate(map(slots_by_hand, documents)):
        for owner, name in names:
            term_offsets = [
                (offset, term)
                for offset, term in enumerate(slots_by_hand(name))
                if term
            ]
            for start in range(len(doc_terms) if term_offsets else 0):
                if all(
                    doc_terms[start + offset - term_offsets[0][0] :][:1] == [t]
                    for offset, t in term_offsets
                ):
                    expected_starts.setdefault((doc_id, owner), set()).add(start)

    dictionary_df = create_small_dataframe(
        spark, [*names, (1, None)], "owner bigint, name string"
    )
    df = texts(spark, [*documents, None])
    mentions_df = find_mentions(
        df, "id", "text", dictionary_df, "owner", "name", pairs_per_tile=9
    )
    assert_rows(
        mentions_df, [(*pair, len(starts)) for pair, starts in expected_starts.items()]
    )


def test_searches_tokenize_each_text_at_most_once(spark, small_release):
    papers_df = spark.read.parquet(f"{small_release}/docs.parquet")
    for result_df in (
        text_match(papers_df, "abstract", "kinase inhibitor"),
        phrase_match(papers_df, "abstract", "inhibition of kinase"),
        bool_filter(papers_df, [Match("abstract", "kinase inhibitor", "all")]),
        term_postings(papers_df, "doc_id", "abstract"),
    ):
        assert physical_plan(result_df).count("regexp_extract_all") <= 1
