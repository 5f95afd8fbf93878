"""Spelling variant grouping: map each rare word to a much more frequent one at edit distance 1.

A single edit changes at most two of a word's letter counts, by one each, so the letter-count vectors
of neighbouring words have a squared distance of at most two. One matrix product computes these
distances for a whole block, comparing words of one length with words of the same or the next length.
Candidate pairs that pass this filter are then verified letter by letter.

An oversized block is split by halving the window of possible edit positions. Neighbouring words
match outside that window, so each half is partitioned further by the letters outside it. Every pair
is found exactly once, and the cost is linear rather than quadratic in the number of words.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.llm.arrays import change_mask
from linked_facets.operators.frames import union_all
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_observed,
    release,
)

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_WORD_LENGTH = 7
# Larger blocks are split until their window is one letter wide. At that point, the block size is
# bounded by the number of possible letter pairs.
MAX_BLOCK_WORDS = 2_000
# Rows per matrix product, and the maximum number of letters compared per verification batch.
TILE_ROWS = 128
VERIFY_BATCH_LETTERS = 4 << 20

# A block holds words of length `size` or `size + 1` that match outside the window [`low`, `high`).
_BLOCK_KEY_COLUMNS = ["size", "low", "high", "outside"]
_PAIR_SCHEMA = "word string, n bigint, near string, near_n bigint"


def explode_words(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH, text: str = "text"
) -> DataFrame:
    """Explode each row into one row per run of `min_length` or more letters, replacing text with `word`.

    Only A to Z are lowercased. Null and empty texts produce no rows.
    """
    tokens = F.regexp_extract_all(
        F.col(text), F.lit(f"{LETTER_PATTERN}{{{min_length:d},}}+"), 0
    )
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    # `translate` is slow, so skip it for words with no uppercase letters, which is most of them.
    lowercased = F.when(
        F.col("word").rlike("[A-Z]"), F.translate("word", uppercase, uppercase.lower())
    )
    words = docs.withColumn("word", F.explode(tokens))
    return words.withColumn("word", F.coalesce(lowercased, "word")).drop(
        *{text} - {"word"}
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return one row per `word` with length >= `min_length` and occurrence count `n` >= `min_count`.

    `n_near` is the number of words that differ by one inserted, deleted or substituted code point.
    `form` is the most frequent of these, provided its count `form_n` is at least `ratio` times `n`;
    otherwise both are null. Ties are broken by code-point order. `root` is the final word reached
    by following `form` transitively.

    Duplicate rows each count as an occurrence. Null words and other columns are ignored.
    """
    if ratio < 2 or min_length < 1:
        raise ValueError(
            "a form must be at least twice as frequent, and a word can't be empty"
        )
    counts = occurrences.groupBy("word").agg(F.expr("count(*) AS n"))
    # A single predicate prevents pushdown, so length is checked per distinct word, not per occurrence.
    words = materialize(
        counts.where(f"if(length(word) >= {min_length:d}, n, -1) >= {min_count:d}")
    )

    symmetric_pairs = find_one_edit_pairs(words, max_block_words).selectExpr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    )
    best_form_expr = f"min(struct(-near_n AS rarity, near)) FILTER (WHERE near_n >= {ratio:d} * n) AS best"
    neighbours = materialize(
        symmetric_pairs.groupBy("word")
        .agg(F.expr("count(*) AS n_near"), F.expr(best_form_expr))
        .selectExpr("word", "n_near", "best.near AS form", "-best.rarity AS form_n")
    )
    roots = _resolve_roots(
        neighbours.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return (
        words.join(neighbours, "word", "left")
        .join(roots, "word", "left")
        .selectExpr(
            "word",
            "form",
            "nvl(root, word) AS root",
            "n",
            "nvl(n_near, 0) AS n_near",
            "form_n",
        )
    )


def find_one_edit_pairs(
    words: DataFrame, max_block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Find each pair of words at edit distance 1 exactly once.

    `words` must be a materialized table of distinct `word` values and their counts `n`. Returns
    `word`, `n`, `near` and `near_n`, where `word` is the shorter of the pair or, for equal lengths,
    the one that sorts first.
    """
    pending = words.selectExpr(
        "word",
        "n",
        "explode(sequence(greatest(length(word) - 1, 1), length(word))) AS size",
    ).selectExpr("*", "0 AS low", "size AS high", "0L AS outside")
    final_blocks = []
    while True:
        block_sizes = (
            pending.where("high - low > 1").groupBy(*_BLOCK_KEY_COLUMNS).count()
        )
        oversized, n_oversized = materialize_with_count(
            block_sizes.where(F.col("count") > max_block_words).select(
                *_BLOCK_KEY_COLUMNS
            )
        )
        if not n_oversized:
            break
        salting = Salting(pending, "word")
        final_blocks.append(
            lookup_join(pending, oversized, _BLOCK_KEY_COLUMNS, "left_anti", salting)
        )
        pending = materialize(
            _split_blocks(
                lookup_join(
                    pending, oversized, _BLOCK_KEY_COLUMNS, "left_semi", salting
                )
            )
        )
    partitioned = union_all([*final_blocks, pending]).repartition(*_BLOCK_KEY_COLUMNS)
    sorted_blocks = partitioned.sortWithinPartitions(
        *_BLOCK_KEY_COLUMNS, F.length("word"), "word"
    )
    return sorted_blocks.mapInArrow(_find_pairs_in_batches, _PAIR_SCHEMA)


def _split_blocks(block_words: DataFrame) -> DataFrame:
    midpoint_expr = "int((low + high) DIV 2)"
    halves_expr = (
        f"stack(2, low, {midpoint_expr}, {midpoint_expr}, high) AS (low, high)"
    )
    outside_hash_expr = "xxhash64(left(word, low), right(word, size - high)) AS outside"
    return block_words.selectExpr("word", "n", "size", halves_expr).selectExpr(
        "*", outside_hash_expr
    )


def _resolve_roots(roots: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping.

    Counts grow geometrically along a chain, so chains are short.
    """
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        updated = lookup_join(roots, next_hops, "root", "left", Salting(roots, "word"))
        updated = updated.selectExpr(
            "word", "nvl(further, root) AS root", "isnotnull(further) moved"
        )
        previous_roots, (roots, metrics) = roots, materialize_observed(
            updated, moved=F.count_if("moved")
        )
        release(previous_roots)
        if not metrics["moved"]:
            return roots.drop("moved")


def _find_pairs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find pairs per batch, buffering the last block because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_block_start = int(_find_group_starts(rows, _BLOCK_KEY_COLUMNS)[-1])
        yield from _find_pairs_in_complete_blocks(rows.slice(0, last_block_start))
        buffered = [rows.slice(last_block_start)]
    for rows in buffered:
        yield from _find_pairs_in_complete_blocks(rows)


def _find_group_starts(rows: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.flatnonzero(
        np.any([change_mask(rows[name].to_numpy()) for name in columns], axis=0)
    )


def _find_pairs_in_complete_blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Find pairs, batching blocks with the same `size` and window to keep small blocks cheap."""
    for start, end in pairwise(
        [*_find_group_starts(rows, _BLOCK_KEY_COLUMNS[:3]).tolist(), len(rows)]
    ):
        group = rows.slice(start, end - start)
        size, low, high = (group[name][0].as_py() for name in _BLOCK_KEY_COLUMNS[:3])
        words = group["word"].to_pylist()
        letters = (
            np.array(words, f"U{size + 1}")
            .view(np.uint32)
            .reshape(len(words), size + 1)
        )
        is_longer = np.fromiter(map(len, words), int) > size
        left, right = _find_candidate_pairs(
            letters, is_longer, _find_group_starts(group, ["outside"])
        )

        batch_size = max(VERIFY_BATCH_LETTERS // size, 1)
        for offset in range(0, len(left), batch_size):
            i, j = (
                left[offset : offset + batch_size],
                right[offset : offset + batch_size],
            )
            edit_positions = _find_edit_positions(
                letters[i, :size], letters[j], is_longer[j]
            )
            in_window = (low <= edit_positions) & (edit_positions < high)
            columns = [
                group[name].take(indices[in_window])
                for indices in (i, j)
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, names=["word", "n", "near", "near_n"])


def _find_candidate_pairs(
    letters: np.ndarray, is_longer: np.ndarray, block_starts: np.ndarray
) -> np.ndarray:
    """Pair each shorter word with later words in its block at squared letter-count distance <= 2."""
    n_words, width = letters.shape
    is_letter = np.arange(width) < width - 1 + is_longer[:, None]
    alphabet, letter_indices = np.unique(letters[is_letter], return_inverse=True)
    flat_indices = np.nonzero(is_letter)[0] * len(alphabet) + letter_indices
    counts = np.bincount(flat_indices, minlength=n_words * len(alphabet)).reshape(
        n_words, -1
    )
    # Single precision is exact as long as no product exceeds 2^23.
    counts = counts.astype(np.float32 if width < 2_000 else np.float64)
    half_norms = (counts * counts).sum(axis=1) / 2
    block_ends = np.repeat(
        [*block_starts[1:], n_words], np.diff([*block_starts, n_words])
    )

    candidates = [np.zeros((2, 0), int)]
    shorter_indices = np.flatnonzero(~is_longer)
    for tile_start in range(0, len(shorter_indices), TILE_ROWS):
        tile = shorter_indices[tile_start : tile_start + TILE_ROWS]
        candidate_rows = slice(tile[0], block_ends[tile[-1]])
        gram = counts[tile] @ counts[candidate_rows].T
        gram -= half_norms[candidate_rows]
        i, j = np.divmod(
            np.flatnonzero(gram >= half_norms[tile, None] - 1), gram.shape[1]
        )
        pairs = np.stack([tile[i], j + tile[0]])
        candidates.append(
            pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < block_ends[pairs[0]])]
        )
    return np.concatenate(candidates, axis=1)


def _find_edit_positions(
    words: np.ndarray, candidates: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return the first mismatch position of each pair, or -1 if its edit distance is not 1.

    An appended letter counts as an edit at the last position.
    """
    size = words.shape[1]
    mismatches = words != candidates[:, :size]
    first_mismatch = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), size)
    is_insertion = (
        (words == candidates[:, 1:]) | (np.arange(size) < first_mismatch[:, None])
    ).all(axis=1)
    is_one_edit = np.where(is_longer, is_insertion, mismatches.sum(axis=1) == 1)
    return np.where(is_one_edit, np.minimum(first_mismatch, size - 1), -1)
