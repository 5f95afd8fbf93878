"""Token alignment between two vocabularies, A and B, applied to the same text.

For each tokenizer, cumulative byte end offsets are mapped to token indices. The sorted offsets
common to both split the two id lists into *groups* that decode to the same bytes. Within a group,
two tokens are *linked* if their byte spans overlap. Corpus-level link counts give a mapping between
A and B tokens, as needed for cross-tokenizer distillation or vocabulary transfer.

Tokens never cross word boundaries, so each task deduplicates the words in a block of texts, encodes
and aligns each distinct word once, and reassembles the texts from the per-word results.
"""

from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linked_facets.llm.arrays import (
    sizes_to_offsets,
    iter_text_chunks,
    flatten_to_bytes,
    ranges,
    find_run_starts,
)
from linked_facets.llm.documents import unique_column_name, expand_struct
from linked_facets.llm.vocabularies import Tokenizer, Vocabulary
from linked_facets.sources.scratch import materialize, materialize_observed

VOCABULARY_A = "byte_bpe_50k.json"
VOCABULARY_B = "piece_bpe_32k.model"
# Maximum number of id pairs to broadcast; only the most frequent pairs qualify.
MAX_BROADCAST_PAIRS = 500_000

# Size limits that bound task memory. In order: texts per word deduplication block, words per group
# deduplication chunk, words per encode call, and texts per output batch.
BLOCK_BYTES = 16 << 20
WORDS_BYTES = 2 << 20
CALL_BYTES = 1 << 10
OUTPUT_BYTES = 1 << 18

_ID_LIST_COLUMNS = ("a_ids", "b_ids", "linked_a", "linked_b")
_GROUP_TYPE = pa.struct(
    {**dict.fromkeys(_ID_LIST_COLUMNS, pa.list_(pa.int32())), "groups": pa.string()}
)
_ALIGNMENT_TYPE = pa.struct([*_GROUP_TYPE, ("n_groups", pa.int64())])
_PACKED_PAIR_SQL = "shiftleft(bigint(a), 32) | b AS pair"


def align_tokens(
    docs: DataFrame, a: str = VOCABULARY_A, b: str = VOCABULARY_B, text: str = "text"
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with two vocabularies (see `Vocabulary`) and add:

    - `a_ids`, `b_ids`: the token ids. Special token strings are encoded as ordinary text.
    - `groups`, `n_groups`: the alignment groups, formatted as `a1,a2|b1;a3|b2,b3`, and their count.
    - `linked_a`, `linked_b`: the two ids of every link, in text order.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it doesn't round-trip through
    both tokenizers. Rows are processed independently, so duplicate rows get identical results and
    no id column is required.
    """
    vocabularies = Vocabulary.read(a), Vocabulary.read(b)

    @F.arrow_udf(from_arrow_type(_ALIGNMENT_TYPE))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = [vocabulary.open() for vocabulary in vocabularies]
        for texts in batches:
            for block in iter_text_chunks(texts, BLOCK_BYTES):
                yield from _align_block(block, *tokenizers)

    prefixed_text = F.concat(
        F.lit(" "), F.nullif(F.try_validate_utf8(F.col(text)), F.lit(""))
    )
    return expand_struct(docs, align(prefixed_text))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the links `n` per id pair (`a`, `b`) and flag the most frequent `a` for each `b`.

    All pairs tied for the highest count get `is_best`. Links are partially aggregated before the
    shuffle, and each `b` window partition is bounded by the size of vocabulary A.
    """
    counts = _explode_links(aligned_df).groupBy("a", "b").agg(F.expr("count(*) AS n"))
    return counts.selectExpr("*", "n = max(n) OVER (PARTITION BY b) AS is_best")


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each row's links by their corpus frequency, with duplicate rows counted separately.

    Adds `n_best`, the number of links whose pair `is_best`, and `count_sum`, the sum of the pair
    counts over the row's links; both are 0 for rows without links. `aligned_df` is materialized, so
    drop unneeded columns first.

    Frequent pairs, at most `max_broadcast_pairs` of them, are resolved with a broadcast join. Only
    links of the remaining pairs go through the shuffle join, so it has no hot keys.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    with_row_ids = aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    materialized_df, metrics = materialize_observed(
        with_row_ids, links=F.expr("nvl(sum(size(linked_a)), 0)")
    )
    counts = materialize(
        count_links(materialized_df).selectExpr(
            _PACKED_PAIR_SQL, "n", "bigint(is_best) AS best"
        )
    )
    is_frequent = F.col("n") > metrics["links"] // max_broadcast_pairs

    links = _explode_links(materialized_df, row_id_col).selectExpr(
        row_id_col, _PACKED_PAIR_SQL
    )
    joined = links.join(F.broadcast(counts.where(is_frequent)), "pair", "left")
    # Aggregate each row's frequent links under a unique negative key, which the next join can't match.
    partial_scores = joined.groupBy(
        row_id_col, F.expr(f"nvl2(n, ~{row_id_col}, pair) AS pair")
    ).agg(
        F.expr("count(*) AS links"),
        F.expr("sum(best) AS n_best"),
        F.expr("sum(n) AS count_sum"),
    )
    scores = (
        partial_scores.join(counts.where(~is_frequent), "pair", "left")
        .groupBy(row_id_col)
        .agg(
            F.expr("sum(nvl(n_best, links * best)) AS n_best"),
            F.expr("sum(nvl(count_sum, links * n)) AS count_sum"),
        )
    )
    scored = materialized_df.drop("n_best", "count_sum").join(
        scores.hint("shuffle_hash"), row_id_col, "left"
    )
    return scored.fillna(0, ["n_best", "count_sum"]).drop(row_id_col)


def _explode_links(aligned_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = aligned_df.selectExpr(
        *passthrough_cols, "linked_b", "posexplode(linked_a) AS (place, a)"
    )
    return exploded.selectExpr(*passthrough_cols, "a", "linked_b[place] AS b")


def _align_block(
    texts: pa.Array, a: Tokenizer, b: Tokenizer
) -> Iterator[pa.StructArray]:
    data, text_offsets = flatten_to_bytes(texts)
    words, word_offsets = _words(data, text_offsets)
    groups, group_ids, n_groups = _align_words(words.dictionary, a, b)
    group_offsets = sizes_to_offsets(n_groups)
    word_ids = words.indices.to_numpy()

    for start, end in pairwise(
        [*find_run_starts(text_offsets[:-1] // OUTPUT_BYTES), len(texts)]
    ):
        batch_offsets = word_offsets[start : end + 1] - word_offsets[start]
        batch_word_ids = word_ids[word_offsets[start] : word_offsets[end]]
        is_aligned = (
            np.diff(sizes_to_offsets(n_groups[batch_word_ids] == 0)[batch_offsets]) == 0
        )
        sizes = n_groups[batch_word_ids] * np.repeat(is_aligned, np.diff(batch_offsets))
        ordered_groups = groups.take(
            group_ids[ranges(group_offsets[batch_word_ids], sizes)]
        )
        yield _concat_groups(
            ordered_groups, sizes_to_offsets(sizes)[batch_offsets].astype(np.int32)
        )


def _words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's first word index."""
    is_start = _word_end_mask(data)
    is_start[:-1] &= data == 0x20
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    # Arrow would otherwise retain its hash table memory for the life of the process.
    pa.default_memory_pool().release_unused()
    return words, np.searchsorted(offsets, text_offsets.astype(np.int32))


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that definitely follow a non-whitespace character.

    A space after such a character starts a token. All non-ASCII whitespace has the lead byte C2,
    E1, E2 or E3. The check is conservative: a missed boundary only produces a longer word.
    """
    mask = np.append(True, data > 0x20)
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return mask


def _align_words(
    words: pa.Array, a: Tokenizer, b: Tokenizer
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the alignment groups, each word's indices into them, and the group count per word.

    Groups are deduplicated within each chunk. A word that doesn't round-trip has no groups.
    """
    group_arrays = [pa.array([], _GROUP_TYPE)]
    group_ids = [np.zeros(0, np.int32)]
    sizes = [np.zeros(0, int)]
    for chunk in iter_text_chunks(words, WORDS_BYTES):
        data, offsets = flatten_to_bytes(chunk)
        # Encode words in batches, starting a new batch after any word that may end in whitespace.
        forced_splits = np.flatnonzero(~_word_end_mask(data)[offsets[:-1]])
        batch_bounds = [
            *np.union1d(
                find_run_starts(offsets[:-1] // CALL_BYTES), forced_splits
            ).tolist(),
            len(chunk),
        ]
        pending, group_to_id, base_id = (
            list(pairwise(batch_bounds))[::-1],
            {},
            sum(map(len, group_arrays)),
        )
        while pending:
            start, end = pending.pop()
            boundaries, slices = _split_at_shared_boundaries(
                data[offsets[start] : offsets[end]].tobytes(), a, b
            )
            if not boundaries and end - start > 1:
                pending += [
                    (word_idx, word_idx + 1) for word_idx in reversed(range(start, end))
                ]
                continue
            local_ids = [
                group_to_id.setdefault(group, len(group_to_id)) for group in slices
            ]
            group_ids.append(np.array(local_ids, np.int32) + base_id)
            word_ends = offsets[start : end + 1] - offsets[start]
            sizes.append(np.diff(np.searchsorted(boundaries, word_ends, "right")))
        group_rows = (_build_alignment_group(*group, a, b) for group in group_to_id)
        group_arrays.append(pa.array(group_rows, _GROUP_TYPE, size=len(group_to_id)))
    return (
        pa.concat_arrays(group_arrays),
        np.concatenate(group_ids),
        np.concatenate(sizes),
    )


def _split_at_shared_boundaries(
    text: bytes, a: Tokenizer, b: Tokenizer
) -> tuple[list[int], Iterator[tuple[str, str]]]:
    """Return the token end offsets shared by both tokenizers and the id slices between them.

    Both are empty if either tokenizer fails to round-trip the text. Ids are packed as the code
    points of a string, which is much cheaper to slice and hash.
    """
    encodings = []
    for tokenizer in a, b:
        ids = tokenizer.encode(text.decode())
        token_bytes = list(map(tokenizer.spellings.__getitem__, ids))
        if b"".join(token_bytes) != text:
            return [], iter(())
        offset_to_index = dict(
            zip(accumulate(map(len, token_bytes), initial=0), count())
        )
        encodings.append(("".join(map(chr, ids)), offset_to_index))
    (_, a_index), (_, b_index) = encodings
    boundaries = sorted(a_index.keys() & b_index.keys())
    slices = (
        [ids[i:j] for i, j in pairwise(map(index.get, boundaries))]
        for ids, index in encodings
    )
    return boundaries[1:], zip(*slices)


def _build_alignment_group(
    a_slice: str, b_slice: str, a: Tokenizer, b: Tokenizer
) -> tuple:
    """Build a group and its links. No interior boundary is shared, so each step advances one side."""
    a_ids = list(map(ord, a_slice))
    b_ids = list(map(ord, b_slice))
    i = j = 0
    a_end = len(a.spellings[a_ids[0]])
    b_end = len(b.spellings[b_ids[0]])
    linked_a, linked_b = [a_ids[0]], [b_ids[0]]
    while a_end != b_end:
        if a_end < b_end:
            i += 1
            a_end += len(a.spellings[a_ids[i]])
        else:
            j += 1
            b_end += len(b.spellings[b_ids[j]])
        linked_a.append(a_ids[i])
        linked_b.append(b_ids[j])
    serialized = f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}"
    return a_ids, b_ids, linked_a, linked_b, serialized


def _concat_groups(groups: pa.StructArray, offsets: np.ndarray) -> pa.StructArray:
    """Concatenate the groups between each pair of consecutive `offsets` into one row."""
    id_lists = map(groups.field, _ID_LIST_COLUMNS)
    columns = [
        pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        for ids in id_lists
    ]
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(offsets, groups.field("groups")), ";"
    )
    columns += [serialized, pa.array(np.diff(offsets), pa.int64())]
    return pa.StructArray.from_arrays(columns, fields=list(_ALIGNMENT_TYPE))
