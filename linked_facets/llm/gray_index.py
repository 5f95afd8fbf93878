"""A hierarchical index for finding all pairs of 64-bit fingerprints within a Hamming distance.

Fingerprints are sorted by Gray code rank, so neighbours differ in few bits. Consecutive
fingerprints are grouped into a node that stores their common bits as a mask and a pattern, and
nodes are grouped into parent nodes in the same way (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

The search traverses node pairs top-down. Bits fixed in both nodes give a lower bound on the
distance between their descendants. Each level adds the differences in the newly fixed bits, and
pairs that exceed the maximum distance are pruned along with their descendants.

The upper levels are DataFrames, traversed with joins. Their leaves are blocks of bounded size,
whose subtrees are built and traversed within a task. Given B blocks of random fingerprints, each is
compared with about log2(B)^d / d! others at distance d. A dense cluster of similar fingerprints
produces more blocks rather than larger ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.components import min_connected_node_ids
from linked_facets.operators.ranking import number_rows
from linked_facets.sources.scratch import materialize, materialize_with_count

BLOCK_SIZE = 16_384
TABLE_FANOUT = 16
BLOCK_FANOUT = 4
PAIRS_PER_STEP = 8_192


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance`.

    Each block pair emits a spanning forest instead of all its matching pairs, which yields the same
    connected components.
    """
    blocks, n_blocks = materialize_with_count(_build_blocks(fingerprints, block_size))
    pairs = find_candidate_block_pairs(blocks, n_blocks, max_distance)
    for side in "ab":
        members = blocks.selectExpr(f"node AS {side}", f"members AS {side}_members")
        pairs = pairs.join(members.hint("merge"), side)

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                arrays = (
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                )
                yield _build_spanning_forest(*arrays, max_distance)

    return pairs.select("a_members", "b_members").mapInArrow(
        search_block_pairs, "a bigint, b bigint"
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add `rank`, a sort key that orders `fingerprint` by position in the reflected Gray code."""
    ranked = fingerprints.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked.withColumn("rank", F.expr("rank ^ shiftleft(1L, 63)"))


def find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, max_distance: int
) -> DataFrame:
    """Return the block pairs (`a` <= `b`) that are not pruned by the upper index levels."""
    levels = [blocks.select("node", "mask", "pattern")]
    while TABLE_FANOUT ** len(levels) < n_blocks:
        levels.append(materialize(_build_parent_nodes(levels[-1], TABLE_FANOUT)))

    # Start the traversal with the root paired with itself and no bits compared yet.
    root = _build_parent_nodes(levels[-1], TABLE_FANOUT)
    pairs = root.selectExpr("node AS a", "node AS b", "0L AS compared", "0 AS distance")
    for level in reversed(levels):
        for side in "ab":
            children = level.selectExpr(
                f"node div {TABLE_FANOUT} AS {side}", f"struct(*) AS {side}_child"
            )
            pairs = pairs.join(children, side)
        common_mask = "a_child.mask & b_child.mask"
        increment = f"bit_count((a_child.pattern ^ b_child.pattern) & {common_mask} & ~compared)"
        pairs = pairs.selectExpr(
            "a_child.node AS a",
            "b_child.node AS b",
            f"{common_mask} AS compared",
            f"distance + {increment} AS distance",
        ).where(f"a <= b AND distance <= {max_distance:d}")
    return pairs.select("a", "b")


def find_close_pairs(
    left_block: np.ndarray, right_block: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) indices for all fingerprint pairs within `max_distance`."""
    height = 1
    while BLOCK_FANOUT**height < max(len(left_block), len(right_block)):
        height += 1
    levels = list(
        zip(
            _build_tree_levels(left_block, height),
            _build_tree_levels(right_block, height),
        )
    )

    root = np.zeros(1, np.intp)
    stack = [(0, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        depth, a, b, compared, distance = stack.pop()
        left, right = levels[depth]
        common_mask = left.masks[a, :, None] & right.masks[b, None, :]
        diff_bits = (
            left.patterns[a, :, None] ^ right.patterns[b, None, :]
        ) & common_mask
        distance = distance[:, None, None] + np.bitwise_count(
            diff_bits & ~compared[:, None, None]
        )
        pair, i, j = close_idx = np.nonzero(distance <= max_distance)
        a = a[pair] * BLOCK_FANOUT + i
        b = b[pair] * BLOCK_FANOUT + j
        valid = (a < left.size) & (b < right.size)
        matches = (
            a[valid],
            b[valid],
            common_mask[close_idx][valid],
            distance[close_idx][valid],
        )
        if depth + 1 == height:
            yield matches[:2]
            continue
        for start in range(0, len(matches[0]), PAIRS_PER_STEP):
            stack.append(
                (depth + 1, *(arr[start : start + PAIRS_PER_STEP] for arr in matches))
            )


class _TreeLevel(NamedTuple):
    """One tree level of `size` nodes. Each array row holds the children of one parent."""

    masks: np.ndarray
    patterns: np.ndarray
    size: int


def _build_tree_levels(members: np.ndarray, height: int) -> list[_TreeLevel]:
    """Build a block's tree levels, ordered from the root's children down to the fingerprints."""
    levels, masks, patterns = [], np.full(len(members), ~np.uint64(0)), members
    for _ in range(height):
        size = len(masks)
        masks, patterns = (
            np.pad(values, (0, -size % BLOCK_FANOUT), "edge").reshape(-1, BLOCK_FANOUT)
            for values in (masks, patterns)
        )
        levels.append(_TreeLevel(masks, patterns, size))
        and_bits = np.bitwise_and.reduce(patterns, 1)
        or_bits = np.bitwise_or.reduce(patterns, 1)
        masks, patterns = (
            np.bitwise_and.reduce(masks, 1) & ~(and_bits ^ or_bits),
            and_bits,
        )
    return levels[::-1]


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group fingerprints in Gray code order into blocks: `node`, `mask`, `pattern`, `members`."""
    leaves = number_rows(with_gray_rank(fingerprints), [], "rank", "node")
    leaves = leaves.selectExpr("node", "rank", "-1L AS mask", "fingerprint AS pattern")
    members_expr = "sort_array(collect_list(struct(rank, pattern))).pattern AS members"
    return _build_parent_nodes(leaves, block_size, members_expr)


def _build_parent_nodes(nodes: DataFrame, fanout: int, *extra_aggs: str) -> DataFrame:
    """Aggregate every `fanout` consecutive nodes into a parent that stores their common bits."""
    mask_expr = "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"
    aggregates = map(F.expr, [mask_expr, "bit_and(pattern) AS pattern", *extra_aggs])
    return nodes.groupBy(F.expr(f"node div {fanout:d} AS node")).agg(*aggregates)


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    members = np.concatenate([left, right]).view(np.int64)
    root = np.arange(len(left) + len(right))
    for a, b in find_close_pairs(left, right, max_distance):
        if len(a):
            root = min_connected_node_ids(len(root), root[a], root[len(left) + b])[root]
    has_edge = members != members[root]
    return pa.record_batch({"a": members[has_edge], "b": members[root][has_edge]})
