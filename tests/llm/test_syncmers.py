from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linked_facets.llm import syncmers
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    """Return the Jaccard similarity and shared passages for each pair of texts."""
    left_df, right_df = (
        syncmers.fingerprint_documents(documents(spark, enumerate(texts))).toDF(
            "pair", name
        )
        for name, texts in zip(["one", "other"], zip(*pairs))
    )
    encoded_cols = syncmers.delta_encode_anchors("one"), syncmers.delta_encode_anchors(
        "other"
    )
    result_cols = syncmers.jaccard_similarity(
        *encoded_cols
    ), syncmers.find_shared_passages("one", "other")
    return [
        row[1:]
        for row in sorted(
            left_df.join(right_df, "pair").select("pair", *result_cols).collect()
        )
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 8), (7, 3), (3, 2)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s):
    rng = Random(k)
    texts = [random_text(rng, n) + "é文" for n in range(40)] + [
        "a" * 100,
        "ab" * 50,
        "x",
        "",
        None,
    ]
    contents = [(text or "").encode() for text in texts]
    smers = {
        content[pos : pos + s] for content in contents for pos in range(len(content))
    }
    hash_by_smer = dict(
        create_small_dataframe(spark, zip(smers), "part binary")
        .select("part", F.hash("part"))
        .collect()
    )

    anchors_by_doc = dict(
        syncmers.fingerprint_documents(
            documents(spark, enumerate(texts)), k=k, s=s
        ).collect()
    )

    for doc_id, content in enumerate(contents):
        selected_kmers = {}
        for pos in range(len(content) - k + 1):
            smer_hashes = [
                hash_by_smer[content[i : i + s]] for i in range(pos, pos + k - s + 1)
            ]
            if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
                selected_kmers[pos] = content[pos : pos + k]
        assert all(
            b - a <= k - s for a, b in zip([-1, *selected_kmers], selected_kmers)
        )
        selected_kmers = selected_kmers or ({0: content} if content else {})
        assert anchors_by_doc[doc_id] == [
            pos << 32 | xxh64_intdigest(kmer, 42) % 2**32
            for pos, kmer in selected_kmers.items()
        ]


def test_finds_shared_passage_at_any_offset(spark):
    rng = Random(0)
    passage, a, b, c = (random_text(rng, 300) for _ in range(4))
    identical, shifted, unrelated, both_empty, one_empty = compare_text_pairs(
        spark,
        [(a * 3, a * 3), (passage + a, b + passage), (a, c), (None, ""), ("", "x")],
    )
    assert (identical[0], unrelated, both_empty, one_empty) == (
        1,
        (0, []),
        (1, []),
        (0, []),
    )
    similarity, [(start, other_start, size)] = shifted
    assert similarity == pytest.approx(1 / 3, abs=0.05)
    assert other_start - start == len(b) and size > len(passage) - 2 * syncmers.K


def test_finds_every_occurrence_of_repeated_passage(spark):
    rng, margin = Random(0), syncmers.K - syncmers.S
    a = random_text(rng, 300)
    b = random_text(rng, 300)
    identical, repeated_left, repeated_right = (
        passages
        for _, passages in compare_text_pairs(
            spark, [(a * 3, a * 3), (a + b + a, a), (a, a + b + a)]
        )
    )
    [(start, other_start, size)] = identical
    assert start == other_start < margin and start + size > len(a * 3) - margin
    assert [p.start - p.other_start for p in repeated_left] == [0, len(a + b)]
    assert [p.other_start - p.start for p in repeated_right] == [0, len(a + b)]
    assert all(p.size > len(a) - 2 * margin for p in repeated_left + repeated_right)


def test_change_at_end_of_long_text_lowers_similarity(spark):
    long_text = random_text(Random(0), 100_000)
    [(similarity, _)] = compare_text_pairs(
        spark, [(long_text, long_text[:-100] + random_text(Random(1), 20))]
    )
    assert 0.99 < similarity < 1


def test_handles_edge_case_rows_without_python_udfs(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    fingerprints_df = syncmers.fingerprint_documents(docs, ["doc_id", "at"])
    formatted = dict(
        fingerprints_df.select(
            "doc_id", syncmers.format_fingerprint("anchors")
        ).collect()
    )
    expected_anchors = (
        syncmers.fingerprint_documents(documents(spark, EDGE_CASE_ROWS[5:6]))
        .first()
        .anchors
    )

    assert (
        formatted.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
        and formatted[9001] == formatted[9002] == ""
    )
    assert [int(anchor, 16) for anchor in formatted[9004].split()] == expected_anchors
    assert "Python" not in physical_plan(fingerprints_df)
    assert syncmers.fingerprint_documents(documents(spark, [])).collect() == []
