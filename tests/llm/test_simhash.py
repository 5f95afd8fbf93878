from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linked_facets.llm import gray_index, jobs
from linked_facets.llm.simhash import drop_near_duplicates, group_near_duplicates
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_rows


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return (id, unsigned fingerprint, component) for each row by comparing all pairs."""
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    labels = ids
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, ids.max()).min(axis=1)
    ):
        labels = new_labels
    return list(zip(ids.tolist(), fingerprints.tolist(), labels.tolist()))


def generate_clustered_fingerprints(count: int, seed: int = 0) -> np.ndarray:
    """Generate distinct fingerprints, most within a few bits of an earlier one."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    for _ in range(count):
        value = rng.choice(fingerprints) if rng.random() < 0.7 else rng.getrandbits(64)
        fingerprints.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


def reference_components(edges) -> set[frozenset]:
    groups: dict = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_groups_match_brute_force_reference(spark):
    rng, rows = Random(1), [(1, "One"), (2, "ONE\x0b"), (3, "Éa b"), (4, "éa b")]
    for _ in range(8):
        words = random_words(rng, 900)
        for _ in range(12):
            words[rng.randrange(900)] = "changed"
            rows.append((rng.randrange(10, 9000), " ".join(words)))
    rows += [(5, random_text(rng, 20_000)), *EDGE_CASE_ROWS]

    result_df = group_near_duplicates(
        with_clashing_columns(documents(spark, rows)), block_size=5
    )

    expected = reference_groups([row for row in rows if row[0] is not None])
    assert 20 < len({component for *_, component in expected}) < 90
    assert_rows(
        result_df,
        [(i, value - (value >> 63 << 64), label) for i, value, label in expected],
    )


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_block_search_matches_brute_force(distance):
    left, right = np.array_split(generate_clustered_fingerprints(1_500), [900])
    for a, b in (left, right), (left, left), (left[:1], left):
        actual = {
            pair
            for batch in gray_index.find_close_pairs(a, b, distance)
            for pair in zip(*batch)
        }
        assert actual == set(
            zip(*np.nonzero(np.bitwise_count(a[:, None] ^ b) <= distance))
        )


def test_upper_index_levels_preserve_connected_components(spark, as_if_large):
    fingerprints = generate_clustered_fingerprints(1_200)
    signed = fingerprints.view(np.int64)
    fingerprints_df = create_small_dataframe(
        spark, zip(signed.tolist()), "fingerprint bigint"
    )
    a, b = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2)
    edges = gray_index.find_spanning_edges(fingerprints_df, 2, block_size=24).collect()
    assert reference_components(edges) == reference_components(
        zip(signed[a].tolist(), signed[b].tolist())
    )


def test_upper_index_levels_prune_by_cumulative_hamming_distance(spark):
    rows = [(rank, 0xFF, rank ^ rank >> 1) for rank in range(256)]
    blocks_df = create_small_dataframe(
        spark, rows, "node bigint, mask bigint, pattern bigint"
    )
    assert (
        gray_index.find_candidate_block_pairs(blocks_df, 256, 2).count()
        == 256 + 256 * (8 + 28) // 2
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    fingerprints_df = spark.range(64).selectExpr("shiftleft(id, 58) AS fingerprint")
    ordered = [
        row.fingerprint
        for row in gray_index.with_gray_rank(fingerprints_df).sort("rank").collect()
    ]
    assert ordered[0] == 0
    assert {((a ^ b) % 2**64).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


def test_deduplication_keeps_one_document_per_group(spark):
    duplicates = [(doc_id, "The same   three words") for doc_id in range(5, 500)]
    rows = [
        *duplicates,
        (3, "the SAME three words"),
        (None, "the same three words"),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == ["1", "3", "None"]
    assert_clashing_columns_kept(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, small_release):
    rows = (
        spark.read.parquet(f"{small_release}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", label)
        for doc_id, value, label in reference_groups(rows)
    ]
    assert_rows(jobs.simhash_groups(spark, small_release), expected)
