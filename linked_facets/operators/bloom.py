"""Semi-joins that use a Bloom filter to avoid shuffling the whole table.

When the key set is too large to broadcast, its Bloom filter is still small: about two bytes per
key. It drops nearly all non-matching rows at the scan, and the subsequent join is exact. Spark only
injects a runtime Bloom filter when the build side is a filtered scan of a few megabytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import Salting, fits_broadcast, lookup_join
from linked_facets.sources.scratch import materialize_with_count

# Each key sets five bits in one 64-bit word. At this size, the false positive rate is below 1%.
NUM_HASHES = 5
BITS_PER_KEY = 16
# The filter is sent to every task. Above this size, fall back to shuffling the whole table.
MAX_FILTER_BYTES = 64 << 20
WORDS_PER_PAGE = 1024


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: str,
    negate: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Semi-join `rows` with `keys` on the column `on`, or anti-join if `negate` is set.

    Null keys never match. `keys` is materialized eagerly unless it is known to be small enough to
    broadcast. With `negate`, rows rejected by the Bloom filter bypass the join via a second scan.
    """
    how = "left_anti" if negate else "left_semi"
    if not fits_broadcast(keys):
        keys, n_keys = materialize_with_count(keys.select(on))
        if not fits_broadcast(keys) and fits_bloom_filter(n_keys):
            cast_keys = keys.select(
                F.col(on).try_cast(rows.schema[on].dataType).alias(on)
            )
            may_match = bloom_filter(cast_keys, on, n_keys)
            joined = lookup_join(rows.where(may_match), keys, on, how, salting)
            return joined.unionByName(rows.where(~may_match)) if negate else joined
    return lookup_join(rows, keys, on, how, salting)


def fits_bloom_filter(n_keys: int) -> bool:
    """Return whether a Bloom filter for `n_keys` keys is small enough to send to every task."""
    return n_keys * BITS_PER_KEY <= 8 * MAX_FILTER_BYTES


def bloom_filter(keys: DataFrame, on: str, n_keys: int) -> Column:
    """Build a Bloom filter from `keys` and return a membership predicate on the column `on`.

    The predicate is never null and has no false negatives and few false positives. Bits are
    aggregated within each task and then per page, so only complete pages are collected into one row.
    """
    n_words = WORDS_PER_PAGE * (n_keys * BITS_PER_KEY // (64 * WORDS_PER_PAGE) + 1)
    key_hash = f"xxhash64(`{on}`)"
    word_index = f"shiftrightunsigned({key_hash}, {6 * NUM_HASHES}) % {n_words}"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(NUM_HASHES)
    )
    mask = F.expr(" | ".join(bit_exprs))

    key_masks = keys.select(F.expr(word_index).alias("word"), mask.alias("bits"))
    zero_words = keys.sparkSession.range(n_words).selectExpr("id AS word", "0L AS bits")
    pages = (
        key_masks.unionByName(zero_words)
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word DIV {WORDS_PER_PAGE} AS page"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .agg(F.expr("sort_array(collect_list(struct(page, words))).words"))
    )
    page = F.get(pages.scalar(), F.expr(f"int({word_index} DIV {WORDS_PER_PAGE})"))
    return (
        F.get(page, F.expr(f"int({word_index} % {WORDS_PER_PAGE})"))
        .bitwiseAND(mask)
        .eqNullSafe(mask)
    )
