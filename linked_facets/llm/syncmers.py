"""Document fingerprinting with closed syncmers (Edgar, 2021), using Spark built-ins.

A k-mer is a run of `k` bytes of the UTF-8 text. It is a closed syncmer if its smallest s-mer (run
of `s` bytes) in hash order is its first or last one, ties included. Selection depends only on the
k-mer, so a passage yields the same anchors wherever it occurs. About 2 / (k - s + 1) of all
positions are anchors, and every window of 2k - s - 1 bytes contains at least one.

A text with no syncmer, which is necessarily short, gets one anchor for the whole text. A null or
empty text has no anchors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.values import all_of, bind
from linked_facets.operators.frames import with_column_no_pushdown

K = 32
S = 8
# An anchor is a packed bigint: the byte position in the high bits, the k-mer hash in the low 32.
HASH_BITS = 32
HASH_MASK = (1 << HASH_BITS) - 1


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    k: int = K,
    s: int = S,
    text: str = "text",
) -> DataFrame:
    """Return one row per value of `keys`, including null, with its `anchors` sorted by position.

    Rows with the same keys are merged into one fingerprint of their distinct anchors. Anchors are
    aggregated map-side, so only complete fingerprints are shuffled. No shuffle is needed if `docs`
    is already partitioned by one of the keys.
    """
    if not 0 < s < k:
        raise ValueError("the inner length must be at least 1 and less than k")
    key_aliases = [f"key{i}" for i in range(len(keys))]
    content = F.coalesce(text, F.lit("")).cast("binary")
    texts = docs.select(*keys, content).toDF(*key_aliases, "content")

    # One row per position keeps the search in codegen, several times faster than a higher-order
    # function. Position -1 represents the whole text, so that every text reaches the aggregation.
    last_position = f"greatest(length(content) - {k}, -1)"
    positions = texts.selectExpr("*", f"explode(sequence(-1, {last_position})) AS at")
    first_hash, *inner_hashes, last_hash = (
        f"hash(substring(content, at + {i}, {s}))" for i in range(1, k - s + 2)
    )
    with_edge_hash = with_column_no_pushdown(
        positions, "edge", F.expr(f"least({first_hash}, {last_hash})")
    )
    # Most k-mers are ruled out by the first few comparisons.
    is_closed = all_of(F.expr(f"edge <= {inner_hash}") for inner_hash in inner_hashes)
    syncmers = with_edge_hash.where((F.col("at") < 0) | is_closed)
    kmer = f"if(at < 0, content, substring(content, at + 1, {k}))"
    anchor = f"shiftleft(bigint(at), {HASH_BITS}) | (xxhash64({kmer}) & {HASH_MASK})"
    doc_anchors = syncmers.selectExpr(
        *key_aliases, f"if(length(content) > 0, {anchor}, NULL) AS anchor"
    )
    doc_anchors = doc_anchors.groupBy(*key_aliases).agg(
        F.sort_array(F.array_distinct(F.collect_list("anchor"))).alias("found")
    )
    anchors = F.expr(f"""
        if(try_element_at(found, -1) >= 0,
           filter(found, anchor -> anchor >= 0),
           transform(found, anchor -> anchor & {HASH_MASK}))
    """)
    return doc_anchors.select(*key_aliases, anchors).toDF(*keys, "anchors")


def format_fingerprint(anchors: Column | str) -> Column:
    """Format a fingerprint as space-separated hex anchors, each ending in its eight-digit hash."""
    return F.lower(
        F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")
    )


def delta_encode_anchors(anchors: Column | str) -> Column:
    """Replace each anchor's position with its distance from the previous one, then deduplicate.

    Two encoded anchors are equal if the same k-mer occurs at the same offset in a shared passage.
    """

    def delta_encode(values: Column) -> Column:
        return F.transform(
            values,
            lambda anchor, i: anchor
            - F.nvl(F.get(values, i - 1), F.lit(0)).bitwiseAND(~HASH_MASK),
        )

    return F.array_distinct(bind(anchors, delta_encode))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two `delta_encode_anchors` columns, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return bind(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.when(total_size == 0, 1.0).otherwise(
            overlap / (total_size - overlap)
        ),
    )


def find_shared_passages(left: Column | str, right: Column | str, k: int = K) -> Column:
    """Align two fingerprints into an array of passages: `start`, `other_start` and `size` in bytes.

    Anchors with the same hash are paired, and consecutive overlapping pairs with the same offset
    between the texts are merged. The i-th occurrence of a k-mer in one text is paired with the i-th
    in the other, or with the last if the other has fewer. Every occurrence is therefore covered by
    a passage, and there are no more pairs than anchors. Passages are sorted by `start` and may
    overlap.
    """

    def unpack_anchors(anchors: Column | str, side: int) -> Column:
        def to_entry(anchor: Column) -> Column:
            position = F.shiftright(anchor, HASH_BITS).alias("at")
            return F.struct(
                anchor.bitwiseAND(HASH_MASK).alias("hash"),
                F.lit(side).alias("of"),
                position,
            )

        return F.transform(anchors, to_entry)

    def pair_anchors(entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            previous = F.get(entries, i - 1)
            current = F.get(entries, i)
            differs = (previous["hash"] != current["hash"]) | (
                previous["of"] != current["of"]
            )
            return F.nvl(differs, F.lit(True))

        def pair_groups(boundaries: Column) -> Column:
            def pair_occurrences(start: Column, n: Column) -> Column:
                middle = F.get(boundaries, n + 1)
                end = F.get(boundaries, n + 2)

                def build_pair(i: Column) -> Column:
                    left_pos = F.get(entries, F.least(start + i, middle - 1))["at"]
                    right_pos = F.get(entries, F.least(middle + i, end - 1))["at"]
                    return F.struct(
                        (right_pos - left_pos).alias("shift"), left_pos.alias("at")
                    )

                is_shared = (
                    F.get(entries, start)["hash"] == F.get(entries, middle)["hash"]
                )
                occurrences = F.sequence(
                    F.lit(0), F.greatest(middle - start, end - middle) - 1
                )
                return F.when(is_shared, F.transform(occurrences, build_pair))

            return F.flatten(F.array_compact(F.transform(boundaries, pair_occurrences)))

        # Consecutive boundaries delimit the occurrences of one k-mer in one text.
        return F.sort_array(
            bind(
                F.filter(F.sequence(F.lit(0), F.size(entries)), is_boundary),
                pair_groups,
            )
        )

    def merge_pairs(pairs: Column) -> Column:
        def find_endpoints(step: int) -> Column:
            def is_endpoint(pair: Column, i: Column) -> Column:
                neighbor = F.get(pairs, i + step)
                is_contiguous = (neighbor["shift"] == pair["shift"]) & (
                    F.abs(neighbor["at"] - pair["at"]) <= k
                )
                return ~F.nvl(is_contiguous, F.lit(False))

            return F.filter(pairs, is_endpoint)

        def build_passage(first: Column, last: Column) -> Column:
            return F.struct(
                first["at"].alias("start"),
                (first["at"] + first["shift"]).alias("other_start"),
                (last["at"] - first["at"] + k).alias("size"),
            )

        return F.sort_array(
            F.zip_with(find_endpoints(-1), find_endpoints(1), build_passage)
        )

    entries = F.sort_array(F.concat(unpack_anchors(left, 0), unpack_anchors(right, 1)))
    return bind(bind(entries, pair_anchors), merge_pairs)
