"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", 2024). Pieces are assigned, longest first, to the fullest bin that has enough
capacity and contains no piece from the same source or duplicate cluster. Each sequence therefore
mixes sources, and a model can't copy a document from a duplicate earlier in its context.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. All shards
get the same distribution of pieces, so a dominant source or cluster does not cause data skew.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.llm.tokens import token_count, token_ids
from linked_facets.sources.scratch import materialize_with_count

DEFAULT_CAPACITY = 2_048
DEFAULT_SHARD_SIZE = 10_000


def pack_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    *,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    size: Column | str | None = None,
    vocabulary: str | None = None,
    shard_size: int = DEFAULT_SHARD_SIZE,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into bins of `capacity` tokens without dropping any tokens.

    Returns one row per piece: `id`, `piece` (zero-based), `token_start` and `n_tokens` within the
    document, `source`, `cluster`, `bin_id` and `bin_offset`. Null or empty text produces one row
    with zero tokens and a null bin. Null ids and duplicate rows are packed normally. A null source
    or cluster never conflicts. Pieces of equal size are placed in id order.

    Args:
        source: Pass None to allow documents from the same source to share a bin.
        cluster: By default, identical texts form a cluster. Pass the `component_id` from
            `group_near_duplicates` to also separate near-duplicates.
        size: Precomputed token count. By default, tokens are counted using `vocabulary`.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    doc_sizes_df = docs.select(
        id,
        token_count(text, vocabulary) if size is None else size,
        F.lit(None).cast("string") if source is None else source,
        F.xxhash64(text) if cluster is None else cluster,
    ).toDF("doc", "size", "source", "cluster")
    doc_sizes_df = doc_sizes_df.withColumn("size", F.expr("greatest(bigint(size), 0)"))
    offsets_expr = f"sequence(0L, greatest(size - 1, 0), {capacity:d}L)"
    explode_expr = f"posexplode({offsets_expr}) AS (piece, token_start)"
    length_expr = f"least(size - token_start, {capacity:d}) AS n_tokens"
    pieces_df, n_pieces = materialize_with_count(
        _number_duplicates(doc_sizes_df)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "doc", "piece", "token_start", length_expr, "source", "cluster", "copy"
        )
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc", "piece", "source", "cluster")
        ]
        shard = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tiebreakers]
        )
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bins, offsets = np.array(pack_best_fit(*columns, capacity), np.int64).T
        is_empty = shard["n_tokens"].to_numpy() == 0
        shard = shard.append_column(
            "bin_id", pa.array(key[0].as_py() << 32 | bins, mask=is_empty)
        )
        return shard.append_column("bin_offset", pa.array(offsets, mask=is_empty))

    n_shards = max(-(-n_pieces // shard_size), 1)
    sharded_df = pieces_df.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces_df.columns), F.lit(n_shards))
    )
    template_df = pieces_df.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    )
    shards = sharded_df.drop("copy").groupBy("shard")
    return shards.applyInArrow(
        pack_shard, template_df.drop("copy").schema
    ).withColumnRenamed("doc", id)


def build_packed_sequences(
    docs: DataFrame,
    placements: DataFrame,
    vocabulary: str | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build token sequences from the output of `pack_documents`. Document ids must be unique.

    Returns `bin_id`, `token_ids`, and the `piece_sizes` needed to build an attention mask.
    """
    tokens_df = docs.select(
        F.col(id).alias("doc"), token_ids(text, vocabulary).alias("tokens")
    )
    joined_df = (
        placements.where("bin_id IS NOT NULL")
        .withColumnRenamed(id, "doc")
        .join(tokens_df, "doc")
    )
    piece_expr = "struct(bin_offset, slice(tokens, int(token_start) + 1, int(n_tokens)) AS tokens)"
    bins_df = joined_df.groupBy("bin_id").agg(
        F.expr(f"sort_array(collect_list({piece_expr})).tokens AS parts")
    )
    return bins_df.selectExpr(
        "bin_id",
        "flatten(parts) AS token_ids",
        "transform(parts, p -> size(p)) AS piece_sizes",
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each piece in order to the best-fitting compatible bin; return (bin, offset) pairs."""
    open_bins = _OpenBins(capacity)
    n_bins = 0
    placements = []
    for size, source_bit, cluster_bit in zip(
        sizes,
        _assign_conflict_bits(sources),
        _assign_conflict_bits(clusters),
        strict=True,
    ):
        best_bin = open_bins.take(size, source_bit, cluster_bit)
        if best_bin is None:
            best_bin = _Bin(n_bins, capacity)
            n_bins = n_bins + 1
        placements.append((best_bin.number, capacity - best_bin.room))
        best_bin.room -= size
        best_bin.sources |= source_bit
        best_bin.clusters |= cluster_bit
        if best_bin.room:
            open_bins.put(best_bin)
    return placements


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Salt duplicate rows with a `copy` index so they don't all hash to the same shard."""
    counts_df = df.groupBy(*df.columns).count()
    # Explode in two stages to keep the arrays small for heavily duplicated rows.
    batches_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {DEFAULT_SHARD_SIZE})) AS low"
    )
    copy_expr = (
        f"explode(sequence(low, least(low + {DEFAULT_SHARD_SIZE}, count) - 1)) AS copy"
    )
    return batches_df.selectExpr(*df.columns, copy_expr)


def _assign_conflict_bits(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated value to its own bit. Unique and null values can't conflict and get 0."""
    repeated_values = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    bit_by_value = {value: 1 << i for i, value in enumerate(repeated_values)}
    return [bit_by_value.get(value, 0) for value in values]


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Open bins indexed by remaining capacity in a segment tree, for successor search.

    Each node stores source and cluster bits shared by all bins in its subtree, and is absent if the
    subtree has no bins. The search can therefore prune any number of bins that conflict with a hot
    source in one step.
    """

    _NO_BIN = (-1, -1)

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._bins: dict[int, list[_Bin]] = defaultdict(list)
        self._common: dict[int, tuple[int, int]] = {}

    def put(self, open_bin: _Bin) -> None:
        leaf = self._first_leaf + open_bin.room
        self._bins[leaf].append(open_bin)
        source_mask, cluster_mask = self._common.get(leaf, self._NO_BIN)
        self._update(
            leaf, source_mask & open_bin.sources, cluster_mask & open_bin.clusters
        )

    def take(self, size: int, source: int, cluster: int) -> _Bin | None:
        """Remove and return the fullest bin that fits `size` and has neither conflict bit set."""
        node = self._first_leaf + size
        while node > 1:
            source_mask, cluster_mask = self._common.get(node, self._NO_BIN)
            if source_mask >= 0 and not (
                source_mask & source or cluster_mask & cluster
            ):
                if node < self._first_leaf:
                    node *= 2
                    continue
                if best_bin := self._take_from(node, source, cluster):
                    return best_bin
            while node & 1:
                node //= 2
            node += 1
        return None

    def _take_from(self, leaf: int, source: int, cluster: int) -> _Bin | None:
        bins, (source_mask, cluster_mask) = self._bins[leaf], self._NO_BIN
        for i in reversed(range(len(bins))):
            if not (bins[i].sources & source or bins[i].clusters & cluster):
                if len(bins) == 1:
                    self._update(leaf, *self._NO_BIN)
                return bins.pop(i)
            source_mask = source_mask & bins[i].sources
            cluster_mask = cluster_mask & bins[i].clusters
        # Removing a bin can leave the masks missing shared bits. This full scan made them exact.
        self._update(leaf, source_mask, cluster_mask)
        return None

    def _update(self, node: int, source_mask: int, cluster_mask: int) -> None:
        while node > 1 and self._common.get(node) != (source_mask, cluster_mask):
            self._common[node] = source_mask, cluster_mask
            sibling = self._common.get(node ^ 1, self._NO_BIN)
            node = node // 2
            source_mask = source_mask & sibling[0]
            cluster_mask = cluster_mask & sibling[1]
