import base64
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linked_facets.llm import jobs
from linked_facets.llm.corpus import ALLOW_SAME_SOURCE_SETTING
from linked_facets.llm.packing import (
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
)
from linked_facets.llm.tokens import SPLIT_PATTERN, _Tokenizer, token_count, token_ids
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> str:
    """Write a synthetic BPE vocabulary of all bytes plus a few subword and whitespace merges."""
    merges = [b"ba", b" ba", b"ce", b"  ", b"\n\n", b" \n", b"\n ", b"'s", b"xx"]
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    path = tmp_path_factory.mktemp("vocabulary") / "ranks.tiktoken"
    path.write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    return str(path)


@given(
    st.lists(
        st.tuples(st.integers(1, 16), *[st.sampled_from([None, *"abcde"])] * 2),
        max_size=80,
    )
)
def test_best_fit_picks_fullest_compatible_bin(pieces):
    placements = pack_best_fit(
        *([piece[i] for piece in pieces] for i in range(3)), capacity=16
    )
    bin_sizes = defaultdict(int)
    bin_tags = defaultdict(set)
    for (size, *labels), (bin_id, offset) in zip(pieces, placements, strict=True):
        piece_tags = {tag for tag in enumerate(labels) if tag[1] is not None}
        candidate_bins = [
            n
            for n in bin_sizes
            if bin_sizes[n] + size <= 16 and not bin_tags[n] & piece_tags
        ]
        assert bin_id in candidate_bins if candidate_bins else bin_id == len(bin_sizes)
        assert (
            offset
            == bin_sizes[bin_id]
            == max((bin_sizes[n] for n in candidate_bins), default=0)
        )
        bin_sizes[bin_id] += size
        bin_tags[bin_id] |= piece_tags


def test_separates_skewed_source_and_cluster_with_low_sharding_overhead(spark):
    rng = Random(0)
    rows = [
        (n, rng.randint(1, 150), rng.randrange(20) if n % 3 else 0, n if n % 4 else -1)
        for n in range(12_000)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, n long, source int, twin long"
    )
    packed_df = pack_documents(docs, 100, size="n", cluster="twin", shard_size=4_000)

    bins = defaultdict(list)
    doc_sizes = defaultdict(int)
    for piece in packed_df.sort("bin_offset").collect():
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        assert (
            piece.bin_offset + piece.n_tokens <= 100
            and piece.token_start == 100 * piece.piece
        )
        bins[piece.bin_id].append(piece)
        doc_sizes[piece.doc_id] += piece.n_tokens
    assert doc_sizes == {doc_id: size for doc_id, size, *_ in rows}
    for pieces in bins.values():
        assert (
            len({p.source for p in pieces})
            == len({p.cluster for p in pieces})
            == len(pieces)
        )
    assert len({bin_id >> 32 for bin_id in bins}) >= 4
    unsharded_df = pack_documents(docs, 100, size="n", cluster="twin", shard_size=10**6)
    assert len(bins) < 1.02 * unsharded_df.select("bin_id").distinct().count()

    repacked_df = pack_documents(
        docs.repartition(5), 100, size="n", cluster="twin", shard_size=4_000
    )
    assert repacked_df.exceptAll(packed_df).isEmpty()


def test_duplicate_rows_do_not_skew_shards(spark):
    docs = spark.range(25_000).selectExpr(
        "bigint(NULL) AS doc_id", "10 AS n", "1 AS twin"
    )
    packed_df = pack_documents(
        docs, 100, source=None, size="n", cluster="twin", shard_size=1_000
    )
    shard_sizes = Counter(row.bin_id >> 32 for row in packed_df.collect())
    assert shard_sizes.total() == 25_000 and max(shard_sizes.values()) < 1_200


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rng = Random(0)
    docs = documents(
        spark, [(n, random_text(rng, rng.randint(1, 30))) for n in range(60)]
    )
    packed_df = pack_documents(docs, 64, source=None, vocabulary=vocabulary)
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(docs, packed_df, vocabulary).collect()
    }

    reconstructed = defaultdict(list)
    for piece in packed_df.sort("piece").collect():
        tokens = sequences[piece.bin_id].token_ids
        reconstructed[piece.doc_id] += tokens[
            piece.bin_offset : piece.bin_offset + piece.n_tokens
        ]
    assert reconstructed == dict(
        docs.select("doc_id", token_ids("text", vocabulary)).collect()
    )
    assert all(
        sum(row.piece_sizes) == len(row.token_ids) <= 64 for row in sequences.values()
    )


def test_token_count_matches_encoded_length(spark, vocabulary):
    rng = Random(0)
    parts = [" ba", "ce", " ", "\n", "'s", " 1", "é", ".", " ", " 文", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(3_000)]
    texts += [
        "a " + "x" * 200_001 + " b",
        "a" + "\n" * 999 + " b",
        " " * 1_500_000,
        None,
    ]
    count_cols = token_count("text", vocabulary), F.size(token_ids("text", vocabulary))
    assert all(
        a == b
        for a, b in documents(spark, enumerate(texts)).select(*count_cols).collect()
    )


def test_token_ids_match_tiktoken_for_long_words_and_whitespace(spark, vocabulary):
    lines = map(bytes.split, Path(vocabulary).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        "e" + "ba" * 2_500,
        "a\n" + " " * 5_001 + "b",
        random_text(Random(0), 90_000) + "'s  \n",
    ]
    tokenized_df = documents(spark, enumerate(texts)).select(
        "text", token_ids("text", vocabulary)
    )
    assert all(
        ids == reference_encoding.encode_ordinary(text)
        for text, ids in tokenized_df.collect()
    )


def test_job_packs_same_source_documents_together_when_allowed(spark, tmp_path):
    docs = documents(spark, [(n, random_text(Random(n), 10)) for n in range(20)])
    docs.withColumn("source", F.lit("web")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.conf.set(ALLOW_SAME_SOURCE_SETTING, "true")
    try:
        (sequence,) = jobs.training_sequences(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset(ALLOW_SAME_SOURCE_SETTING)
    tokens = [
        token for (ids,) in docs.select(token_ids("text")).collect() for token in ids
    ]
    assert (
        sorted(sequence.token_ids) == sorted(tokens) and len(sequence.piece_sizes) == 20
    )


def test_handles_edge_case_rows(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    docs = docs.withColumn("source", F.lit(None).cast("string"))
    result = pack_documents(docs, vocabulary=vocabulary).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [row.n_tokens for row in result if row.bin_id is None] == [0, 0, 0]
    assert len({row.bin_id for row in result if row.doc_id == 9004}) == 2
    assert pack_documents(docs.limit(0), vocabulary=vocabulary).collect() == []


def test_encoding_peak_memory_is_independent_of_batch_size(vocabulary):
    tokenizer = _Tokenizer(Path(vocabulary).read_bytes())
    text = random_text(Random(3), 2_000)
    expected = pa.array(tokenizer.encode(text), pa.int32())

    def measure_peak_memory(megabytes: int) -> int:
        texts = pa.array([text] * ((megabytes << 20) // len(text)))
        tracemalloc.start()
        try:
            n_matches = sum(
                ids.values == expected
                for chunk in tokenizer.encode_all(texts)
                for ids in chunk
            )
            assert n_matches == len(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6) < 1.5 * measure_peak_memory(2)
