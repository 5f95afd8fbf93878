"""Exact Jaccard similarity self-join of sets, using prefix filtering.

Items are ordered by ascending frequency. Two sets with enough overlap must share an item among the
rarest few of each, its *prefix* (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Only prefixes are joined, so an item found in nearly every set
generates no candidate pairs; it is looked up afterwards, for the pairs that can still qualify.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.operators.joins import (
    PAIRS_PER_TILE,
    Salting,
    lookup_join,
    tiled_join,
)
from linked_facets.sources.scratch import materialize

# Sets that share a prefix item are distributed across tasks in tiles of about this many sets.
SETS_PER_TILE = 1000


def similar_sets(
    members: DataFrame,
    owner_col: str,
    item_col: str,
    min_jaccard: Fraction,
    min_shared: int = 1,
    sets_per_tile: int = SETS_PER_TILE,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return all pairs of owners whose item sets meet `min_jaccard` and `min_shared` (inclusive).

    Output columns are `a` and `b` (with `a < b`), set sizes `n_a` and `n_b`, `n_shared` and `jaccard`.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    def meets_threshold_sql(overlap: str) -> str:
        return f"{overlap} >= {min_shared:d} AND {denominator + numerator} * ({overlap}) >= {numerator} * (n_x + n_y)"

    distinct_members = (
        members.selectExpr(f"`{owner_col}` AS owner", f"`{item_col}` AS item")
        .dropna()
        .distinct()
    )
    entries = _with_prefixes(materialize(distinct_members), min_jaccard, min_shared)
    candidate_pairs = materialize(
        _prefix_overlaps(entries, min_jaccard, sets_per_tile).where(
            meets_threshold_sql("seen + cut.rest")
        )
    )

    # Shared items missed by the prefix join lie beyond the lower of the pair's two prefix cutoffs.
    suffix_items = tiled_join(
        candidate_pairs.selectExpr(
            "x", "y", "cut.owner AS owner", "cut.freq AS last_seen"
        ),
        entries.where("freq > short.freq").select("owner", "item", "freq"),
        "owner",
        pairs_per_tile,
    ).where("freq > last_seen")
    suffix_matches = lookup_join(
        suffix_items.selectExpr("x", "y", "item", "if(owner = x, y, x) AS owner"),
        entries.select("owner", "item"),
        ["owner", "item"],
        "left_semi",
    )
    suffix_overlaps = suffix_matches.groupBy("x", "y").agg(
        F.expr("count(*) AS further")
    )
    return (
        candidate_pairs.join(suffix_overlaps, ["x", "y"], "left")
        .selectExpr("*", "seen + coalesce(further, 0) AS n_shared")
        .where(meets_threshold_sql("n_shared"))
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            "if(x < y, n_x, n_y) AS n_a",
            "if(x < y, n_y, n_x) AS n_b",
            "n_shared",
            "n_shared / (n_x + n_y - n_shared) AS jaccard",
        )
    )


def _with_prefixes(
    members: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Add each item's `freq`, and each set's `size` and the cutoffs of its two prefixes.

    The `long` prefix is valid against any other set and the `short` one against larger sets. A
    cutoff holds the last frequency in the prefix and the number of items after it. Items of equal
    frequency are grouped, so each set is ranked by its few distinct frequencies, not item by item.
    """
    frequencies = members.groupBy("item").agg(F.expr("count(*) AS freq"))
    entries = lookup_join(
        members, frequencies, "item", salting=Salting(members, "owner")
    )
    owner_window = Window.partitionBy("owner")
    frequency_groups = (
        entries.groupBy("owner", "freq")
        .agg(F.expr("count(*) AS n"))
        .withColumn("from_here", F.sum("n").over(owner_window.orderBy(F.desc("freq"))))
        .withColumn("size", F.sum("n").over(owner_window))
        .where(f"from_here >= {min_shared:d}")
    )

    def cutoff_sql(min_overlap_ratio: Fraction) -> str:
        in_prefix = f"{min_overlap_ratio.denominator} * from_here >= {min_overlap_ratio.numerator} * size"
        return f"max(if({in_prefix}, struct(freq, from_here - n AS rest, owner), NULL))"

    cutoffs = frequency_groups.groupBy("owner", "size").agg(
        F.expr(f"{cutoff_sql(min_jaccard)} AS long"),
        F.expr(f"{cutoff_sql(2 * min_jaccard / (1 + min_jaccard))} AS short"),
    )
    shared_entries = entries.where("freq > 1")
    return materialize(
        lookup_join(shared_entries, cutoffs, "owner", salting=Salting(members, "item"))
    )


def _prefix_overlaps(
    entries: DataFrame, min_jaccard: Fraction, sets_per_tile: int
) -> DataFrame:
    """Return candidate pairs of a smaller set `x` and a larger `y`, with their prefix overlap as `seen`."""
    n_tiles = f"ceil(freq / {sets_per_tile:d})"
    short_prefixes = entries.where("freq <= short.freq").selectExpr(
        "item",
        f"explode(sequence(0, {n_tiles} - 1)) AS tile",
        "owner AS x",
        "size AS n_x",
        "short",
    )
    long_prefixes = entries.where("freq <= long.freq").selectExpr(
        "item",
        f"pmod(xxhash64(owner), {n_tiles}) AS tile",
        "owner AS y",
        "size AS n_y",
        "long",
    )
    return (
        short_prefixes.join(long_prefixes.hint("merge"), ["item", "tile"])
        .where("n_x < n_y OR (n_x = n_y AND x < y)")
        .where(f"{min_jaccard.denominator} * n_x >= {min_jaccard.numerator} * n_y")
        .groupBy("x", "y", "n_x", "n_y", F.expr("least(short, long) AS cut"))
        .agg(F.expr("count(*) AS seen"))
    )
