"""A suffix array over many integer sequences, built by prefix doubling with Spark built-ins.

Level j ranks each position by the 2^j symbols that start there. The next level ranks the pair of a
position's rank and the rank 2^j positions later (Manber and Myers, 1993). A sequence is dropped
once one rank covers all of it, so a sequence of n symbols takes part in log2(n) levels regardless
of the length of other sequences.

Rank pairs are deduplicated before sorting, and identical suffixes share one array entry, so even a
sequence with a million duplicates does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.operators.frames import union_all
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.ranking import number_rows
from linked_facets.sources.scratch import (
    materialize,
    materialize_observed,
    materialized,
    release,
)

# Common prefix lengths are computed in digits of this many bits, at two joins per digit.
LEVELS_PER_DIGIT = 5
# `with_sparse_rank` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def with_sparse_rank(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add an increasing rank, with gaps, over a unique `order`, numbered per range partition."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn(name, F.monotonically_increasing_id())


class SuffixArray:
    """The sorted suffixes of the non-empty `symbols` arrays, each keyed by a unique `sequence`.

    Symbols must be non-negative. A suffix is a struct of `sequence` and the offset `at`. One suffix
    is "earlier" than another if its struct compares lower.

    Attributes:
        suffixes: Every `suffix`, its `size`, and a `key` that sorts and compares like its symbols.
        entries: The suffix array, one row per distinct suffix: its `key`, sparse rank `place`,
            `first` occurrence, and `lcp`, the common prefix length with the previous entry.
    """

    def __init__(self, sequences: DataFrame):
        level, metrics = materialize_observed(
            sequences.selectExpr("sequence", "symbols AS ranks"),
            longest=F.max(F.size("ranks")),
        )
        levels = [level]
        while (prefix_length := 1 << len(levels) - 1) < (metrics["longest"] or 0):
            levels.append(
                _double_prefix_ranks(
                    levels[-1].where(f"size(ranks) > {prefix_length}"), prefix_length
                )
            )
        self._top_level = len(levels) - 1

        all_levels = union_all(
            level.withColumn("level", F.lit(j)) for j, level in enumerate(levels)
        )
        ranks_by_level = F.expr(
            "sort_array(collect_list(struct(level, ranks))).ranks AS ranks"
        )
        self._ranks = materialize(all_levels.groupBy("sequence").agg(ranks_by_level))
        release(*levels)

        # A suffix's key is its rank at each level, up to the first level that covers it.
        covering_level = (
            "if(size(ranks[0]) - at = 1, 0, length(bin(size(ranks[0]) - at - 1)))"
        )
        rank_exprs = ", ".join(f"get(get(ranks, {j}), at)" for j in range(len(levels)))
        offsets = self._ranks.selectExpr(
            "*", "explode(sequence(0, size(ranks[0]) - 1)) AS at"
        )
        self.suffixes = offsets.selectExpr(
            "struct(sequence, at) AS suffix",
            "size(ranks[0]) - at AS size",
            f"slice(array({rank_exprs}), 1, {covering_level} + 1) AS key",
        )

        distinct_suffixes = self.suffixes.groupBy("key").agg(
            F.min("suffix").alias("first")
        )
        sorted_suffixes = materialize(
            with_sparse_rank(distinct_suffixes, ["key"], "place")
        )
        adjacent = _with_preceding_max(
            sorted_suffixes, F.struct("place", "first"), "previous"
        )
        adjacent = adjacent.withColumn("previous", F.col("previous.first"))
        with_lcp = self.with_common_prefix(adjacent, "first", "previous", "lcp")
        self.entries = materialize(with_lcp.drop("previous"))
        release(sorted_suffixes)

    def with_common_prefix(
        self, pairs: DataFrame, suffix_a: str, suffix_b: str, name: str
    ) -> DataFrame:
        """Add the longest common prefix (LCP) length of two suffixes, or 0 if either is null.

        Equal ranks at level j imply 2^j equal symbols, so the length is computed digit by digit.
        """
        radix = 1 << LEVELS_PER_DIGIT
        result = pairs.withColumn(name, F.lit(0))
        for level in reversed(range(0, max(self._top_level, 1), LEVELS_PER_DIGIT)):
            ranks = self._ranks.where(f"size(ranks) > {level}")
            ranks = ranks.selectExpr(
                "sequence AS _sequence", f"ranks[{level}] AS _ranks"
            )
            for side, suffix in (("_one", suffix_a), ("_other", suffix_b)):
                rank_exprs = (
                    f"get(_ranks, {suffix}.at + {name} + {i << level})"
                    for i in range(radix)
                )
                keyed = result.withColumn("_sequence", F.col(suffix)["sequence"])
                result = (
                    lookup_join(keyed, ranks, "_sequence", "left")
                    .withColumn(side, F.expr(f"array({', '.join(rank_exprs)})"))
                    .withColumn("_left", F.expr(f"array_size(_ranks) - {suffix}.at"))
                    .drop("_sequence", "_ranks")
                )
            is_equal = "array_append(zip_with(_one, _other, (a, b) -> nvl(a = b, false)), false)"
            match_length = (
                f"{name} + (int(array_position({is_equal}, false)) - 1) * {1 << level}"
            )
            result = result.withColumn(name, F.expr(f"least({match_length}, _left)"))
            result = result.drop("_one", "_other", "_left")
        return result

    def previous_factors(self, min_size: int) -> DataFrame:
        """Return the longest previous factor of each `suffix`: its `size` and earlier `source`.

        This is the longest prefix that also starts at an earlier position. Only factors of at least
        `min_size` are returned. Suffixes that share a prefix of that length form an interval of the
        array, starting where `lcp` drops below `min_size`. Common prefixes shrink with distance in
        the array, so the best match is an identical suffix or the nearest earlier one. If the
        interval's earliest suffix ties with the nearest, the earliest is used as the source.
        """
        interval_start = F.expr(f"if(lcp < {min_size:d}, place, NULL)")
        with_interval = materialize(
            _with_preceding_max(self.entries, interval_start, "opened").select(
                "place", "first", F.coalesce(interval_start, "opened").alias("interval")
            )
        )
        interval_stats = with_interval.groupBy("interval").agg(
            F.expr("count(*) n"), F.expr("min(first) earliest")
        )
        salting = Salting(with_interval, "place")
        members = lookup_join(
            with_interval, interval_stats.where("n > 1"), "interval", salting=salting
        )
        earliest_pairs = members.where("first > earliest").select("first", "earliest")
        candidates = _find_nearest_earlier_suffixes(members.drop("earliest")).union(
            earliest_pairs
        )
        with_lcp = self.with_common_prefix(candidates, "first", "source", "size")
        best_match = F.expr("min(struct(-size AS lack, source)) AS best")
        longest_matches = with_lcp.groupBy("first").agg(best_match)
        factors = materialize(
            self.entries.select("key", "first").join(longest_matches, "first", "left")
        )
        release(with_interval)

        joined = lookup_join(
            self.suffixes, factors, "key", salting=Salting(self.suffixes, "suffix")
        )
        return joined.selectExpr(
            "suffix",
            "if(suffix = first, -best.lack, size) AS size",
            "if(suffix = first OR size = -best.lack, best.source, first) AS source",
        ).where(f"size >= {min_size:d}")


def _double_prefix_ranks(level: DataFrame, reach: int) -> DataFrame:
    """Compute and materialize the next level from `ranks` that each cover `reach` symbols."""
    pairs = level.selectExpr("*", "posexplode(ranks) AS (at, head)").selectExpr(
        "sequence", "at", "head", f"nvl(get(ranks, at + {reach}), -1) AS tail"
    )
    pair_ranks = with_sparse_rank(
        pairs.select("head", "tail").distinct(), ["head", "tail"], "rank"
    )
    ranks_by_offset = F.expr("sort_array(collect_list(struct(at, rank))).rank AS ranks")
    with materialized(pair_ranks) as rank_lookup:
        ranked = lookup_join(
            pairs, rank_lookup, ["head", "tail"], salting=Salting(pairs, "sequence")
        )
        return materialize(ranked.groupBy("sequence").agg(ranks_by_offset))


def _find_nearest_earlier_suffixes(members: DataFrame) -> DataFrame:
    """Find the nearest earlier `source` on each side of every `first` suffix in its interval.

    The `n` entries of an interval are numbered in order of occurrence (`age`). At the highest bit
    where two numbers differ, the earlier entry has a 0. So, among entries that share all higher
    bits, each entry with a 1 looks up the nearest entry with a 0. This reduces the search to one
    running maximum, over log2(n) rows per entry.
    """
    numbered = number_rows(members, ["interval"], "first", "age")
    bits = numbered.selectExpr(
        "*", "explode(sequence(0, length(bin(n - 1)) - 1)) AS bit"
    )
    probes = bits.selectExpr("*", "explode(array(1, -1)) AS side").selectExpr(
        "struct(interval, bit, shiftright(age, bit + 1) AS above, side) AS among",
        "place * side AS nearness",
        "getbit(age, bit) = 0 AS is_older",
        "first",
    )
    earlier_entry = F.expr("if(is_older, struct(place, among, nearness, first), NULL)")
    with materialized(
        with_sparse_rank(probes, ["among", "nearness"], "place")
    ) as sorted_probes:
        matches = _with_preceding_max(sorted_probes, earlier_entry, "seen").where(
            "NOT is_older AND seen.among = among"
        )
        nearest = matches.groupBy("first", "among.side").agg(
            F.max_by("seen.first", "seen.nearness")
        )
        return materialize(nearest.drop("side").toDF("first", "source"))


def _with_preceding_max(entries: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the maximum `value` over all entries with a smaller `place`.

    The window is partitioned by the balanced ranges from `with_sparse_rank`. Only one row per range
    is shuffled to a single partition.
    """
    with_range = entries.withColumn("range", F.shiftright("place", _ROW_BITS))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_maxima = with_range.groupBy("range").agg(F.max(value).alias("largest"))
    # A constant partition key avoids Spark's warning about unpartitioned windows.
    global_window = preceding.partitionBy(F.col("range") < 0).orderBy("range")
    range_maxima = range_maxima.select(
        "range", F.max("largest").over(global_window).alias("before_range")
    )
    max_in_range = F.max(value).over(preceding.partitionBy("range").orderBy("place"))
    preceding_max = F.greatest(max_in_range, "before_range").alias(name)
    return with_range.join(range_maxima, "range").select(
        *entries.columns, preceding_max
    )
