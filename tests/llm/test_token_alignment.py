"""Tests for token alignment against whole-text encoding and brute-force token pair matching."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from linked_facets.llm import jobs, token_alignment
from linked_facets.llm.token_alignment import (
    VOCABULARY_A,
    VOCABULARY_B,
    align_tokens,
    count_links,
    score_links,
)
from linked_facets.llm.vocabularies import Vocabulary
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"the kinase's I'll 1234 ... é ß 文本 😀 <s> <unk> <0x41> <|endoftext|> ﬁ © — あ \x00".split(
        " "
    ),
    *[" "] * 8,
    *"\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
]


@cache
def models() -> tuple:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = tokenizers.Tokenizer.from_file(str(tokenizer_dir / VOCABULARY_A))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / VOCABULARY_B)
    )


def reference_alignment(text: str | None) -> tuple:
    """Return the expected `a_ids`, `b_ids`, links (token ID pairs) and serialized groups."""
    if not text or "▁" in text:
        return [], [], [], ""
    tokenizer_a, tokenizer_b = models()
    encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    pieces = (tokenizer_b.id_to_piece(n).replace("▁", " ").encode() for n in b_ids)
    b_sizes = [
        1 if tokenizer_b.is_byte(n) else len(piece) for n, piece in zip(b_ids, pieces)
    ]
    a_spans = list(
        zip(encoded.ids, pairwise(accumulate(map(len, encoded.tokens), initial=0)))
    )
    b_spans = list(zip(b_ids, pairwise(accumulate(b_sizes, initial=0))))
    links = [
        (a_id, b_id)
        for a_id, (a_start, a_end) in a_spans
        for b_id, (b_start, b_end) in b_spans
        if a_start < b_end and b_start < a_end
    ]
    boundaries = [
        0,
        *(
            a_end
            for _, (_, a_end) in a_spans
            if any(a_end == b_end for _, (_, b_end) in b_spans)
        ),
    ]
    groups = (
        "|".join(
            ",".join(str(n) for n, (_, end) in spans if low < end <= high)
            for spans in (a_spans, b_spans)
        )
        for low, high in pairwise(boundaries)
    )
    return encoded.ids, b_ids, links, ";".join(groups)


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_per_word_alignment_matches_whole_text_alignment(
    spark, monkeypatch, tiny_blocks
):
    if tiny_blocks:
        sizes = {
            "BLOCK_BYTES": 3000,
            "WORDS_BYTES": 500,
            "CALL_BYTES": 40,
            "OUTPUT_BYTES": 200,
        }
        for name, size in sizes.items():
            monkeypatch.setattr(token_alignment, name, size)
    rng = Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    texts += [
        " ",
        "a ",
        " a",
        "a▁b and more",
        "▁",
        "x" * 3000,
        " " * 500,
        random_text(rng, 400),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = align_tokens(with_clashing_columns(documents(spark, rows))).collect()
    assert len(actual) == len(rows)
    assert_clashing_columns_kept(actual)
    for row in actual:
        links = list(zip(row.linked_a, row.linked_b))
        assert (row.a_ids, row.b_ids, links, row.groups) == reference_alignment(
            row.text
        ), row.text
        assert row.n_groups == row.groups.count("|")


def test_report_counts_links_across_corpus(spark, small_release, tmp_path):
    sample = pq.read_table(f"{small_release}/documents.parquet").to_pylist()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in sample if len(doc["text"]) < 1500
    ] + EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    assert_rows(
        jobs.token_alignment_report(spark, str(tmp_path)),
        [
            (
                *(doc_id, len(a_ids), len(b_ids), groups.count("|"), len(links)),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                groups and hashlib.sha256(groups.encode()).hexdigest(),
            )
            for doc_id, a_ids, b_ids, links, groups in aligned
        ],
    )


@pytest.mark.parametrize(
    "max_broadcast_pairs", [1, 4, 100], ids=["none", "some", "all"]
)
def test_scores_preserve_ties_for_any_broadcast_limit(
    spark, as_if_large, max_broadcast_pairs
):
    links = [(1, [1, 1, 2], [7, 7, 7]), (2, [2, 3], [7, 7]), (3, [], [])]
    links += [(4, [3, 3], [8, 8])] * 2
    aligned_df = create_small_dataframe(
        spark, links, "id bigint, linked_a array<int>, linked_b array<int>"
    )
    assert_rows(
        count_links(aligned_df),
        [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 4, True)],
    )
    clashing_df = with_clashing_columns(aligned_df).withColumns(
        dict.fromkeys(["a", "n_best"], F.lit(0))
    )
    scored_df = score_links(clashing_df, max_broadcast_pairs)
    assert_clashing_columns_kept(scored_df.collect())
    assert_rows(
        scored_df.select("id", "n_best", "count_sum"),
        [(1, 3, 6), (2, 1, 3), (3, 0, 0), (4, 2, 8), (4, 2, 8)],
    )


def test_long_text_is_aligned_without_truncation(spark):
    text = random_text(Random(3), 200_000) + "z" * 50_000
    (row,) = align_tokens(documents(spark, [(1, text)])).collect()
    assert row.a_ids == models()[0].encode(" " + text).ids and row.b_ids == models()[
        1
    ].encode(text)
    assert len(row.linked_a) == len(row.a_ids) + len(row.b_ids) - row.n_groups


def test_handles_invalid_utf8_null_and_empty_input(spark):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text UNION ALL SELECT NULL")
    assert_rows(
        score_links(align_tokens(invalid_df)).select("a_ids", "n_best"), [([], 0)] * 2
    )
    assert score_links(align_tokens(documents(spark, []))).collect() == []


def test_encoding_matches_reference_tokenizer_for_every_vocabulary_entry():
    tokenizer = Vocabulary.read(VOCABULARY_A).open()
    words = [
        " " + token_bytes.decode(errors="ignore") for token_bytes in tokenizer.spellings
    ]
    expected = models()[0].encode_batch_fast(words, add_special_tokens=False)
    assert list(map(tokenizer.encode, words)) == [encoded.ids for encoded in expected]


def test_rejects_vocabulary_that_does_not_preserve_bytes():
    with pytest.raises(ValueError):
        Vocabulary.read("word_bpe_49k.json").open()
