"""Skew-resistant joins for data in which one join key holds a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.operators.frames import estimated_bytes
from linked_facets.sources.scratch import materialize, materialize_observed

# Approximate size of the join key sample used to detect hot keys.
SAMPLE_BYTES = 1 << 20
# Maximum number of keys to salt, and the minimum sample count for a key to qualify.
MAX_HOT_KEYS = 100
MIN_HOT_KEY_OCCURRENCES = 50
# Number of distinct salt values per shuffle partition for each hot key.
SALTS_PER_PARTITION = 8
# In a many-to-many join, a key that produces more pairs than this is split into tiles of this size.
PAIRS_PER_TILE = 2_000_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class Salting:
    """Salting settings for rows derived from `table`. The salt is a hash of the column `by`.

    `by` should vary within a hot key, and `table` should be cheap to scan. It is sampled once per
    join key, and only if a join on that key needs a shuffle. The sample affects partitioning only,
    never the join result.
    """

    def __init__(self, table: DataFrame, by: str):
        self.table = table
        self.by = by
        self._hot: dict[str, list[int]] = {}

    def apply(
        self, rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Add a `_salt` column to both sides, replicating hot-key lookup rows for every salt.

        Returns None if there are no hot keys.
        """
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = SALTS_PER_PARTITION * n_partitions
        dtypes = dict(rows.dtypes)
        hash_sql = f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
        if hash_sql not in self._hot:
            self._hot[hash_sql] = self._find_hot(hash_sql, n_partitions)
        if not self._hot[hash_sql]:
            return None
        is_hot = f"{hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in self._hot[hash_sql])})"
        row_salt = f"if({is_hot}, pmod(hash(`{self.by}`), {n_salts}), 0) AS _salt"
        lookup_salts = f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
        return rows.selectExpr("*", row_salt), lookup.selectExpr("*", lookup_salts)

    def _find_hot(self, code: str, n_partitions: int) -> list[int]:
        """Return the hashes of the keys that would each fill more than half a partition."""
        hashes = self.table.selectExpr(f"{code} AS code")
        sample = hashes.sample(
            min(SAMPLE_BYTES / max(estimated_bytes(hashes), 1), 1.0), seed=0
        )
        counts = (
            sample.rollup("code")
            .count()
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        threshold = max(
            max((n for _, n in counts), default=0) / n_partitions / 2,
            MIN_HOT_KEY_OCCURRENCES,
        )
        return [
            key_hash
            for key_hash, n in counts
            if key_hash is not None and n >= threshold
        ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salting: Salting | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, on, how)`, handling skewed join keys in `rows`.

    If `lookup` is within the session's broadcast threshold, it is broadcast and `rows` isn't
    shuffled. Otherwise both sides are shuffled: hot keys are salted if `salting` is given, and
    adaptive query execution (AQE) splits any partition that is still too large.

    AQE skips skew handling if a side is already partitioned by the join key, as after an
    aggregation, or if a later operator could reuse the join's partitioning. Null-safe equality
    partitions by a derived key, which avoids both cases, so skewed partitions can always be split.
    Null keys still never match.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    columns_by_alias = {"many": [*keys, *rows.columns]}
    if how in ("inner", "left"):
        columns_by_alias["one"] = lookup.columns
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    condition = " AND ".join(f"many.`{key}` <=> one.`{key}`" for key in keys)
    lookup = lookup.where(keys_not_null)
    if how in ("inner", "left_semi"):
        rows = rows.where(keys_not_null)
    if salting and (salted := salting.apply(rows, lookup, keys)):
        rows, lookup = salted
        condition += " AND many._salt = one._salt"
    return merge_columns(
        rows.alias("many").join(lookup.alias("one"), F.expr(condition), how),
        columns_by_alias,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Inner join two materialized tables on a many-to-many key.

    AQE detects skew by input size, so it misses keys with few input rows but a very large output.
    This counts the rows per key on both sides and distributes such keys over a grid of tiles.
    """
    key_counts = (
        left.groupBy(key).count().toDF(key, "n").join(right.groupBy(key).count(), key)
    )
    tile_counts = key_counts.selectExpr(
        "*", f"ceil(double(n) * count / {pairs_per_tile:d}) AS tiles"
    )
    # Square tiles minimize row replication.
    grids = tile_counts.where("tiles > 1").selectExpr(
        f"`{key}`",
        "least(ceil(sqrt(tiles * n / count)), tiles) AS _rows",
        "ceil(tiles / _rows) AS _columns",
    )
    grids, metrics = materialize_observed(grids, tiles=F.expr("sum(_rows * _columns)"))
    if not metrics["tiles"]:
        return lookup_join(left, right, key)

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*df.columns), F.coalesce(f"{hash_axis}s", F.lit(1))
        ).alias(hash_axis)
        replicas = F.expr(
            f"explode(sequence(0L, nvl({replica_axis}s, 1) - 1)) AS {replica_axis}"
        )
        return lookup_join(df, grids, key, "left").select(*df.columns, bucket, replicas)

    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [key, "_row", "_column"]
    n_tasks = min(n_partitions + metrics["tiles"], 16 * n_partitions)
    left = assign_tiles(left, "_row", "_column").repartition(n_tasks, *tile_keys)
    right = assign_tiles(right, "_column", "_row").repartition(n_tasks, *tile_keys)
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")


def triangle_join(edges: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Natural join three materialized tables in which each pair shares a different single column.

    Joining any two first can be quadratic in the rows of a hot key. Instead, each row of `edges` is
    joined on its lower-degree endpoint, and the remaining table only filters the result. No
    intermediate result then exceeds n^1.5 rows, which is the worst-case output size (Ngo et al.,
    "Skew strikes back", 2013).
    """
    sides = []
    for degree_column, side in ("_left", left), ("_right", right):
        (join_key,) = set(edges.columns) & set(side.columns)
        sides.append(
            (
                side,
                join_key,
                side.groupBy(join_key).agg(F.count("*").alias(degree_column)),
            )
        )
    with_degrees = edges
    for _, join_key, degrees in sides:
        salt_column = next(column for column in edges.columns if column != join_key)
        with_degrees = lookup_join(
            with_degrees, degrees, join_key, salting=Salting(edges, salt_column)
        )
    with_degrees = materialize(with_degrees)

    def join_via_side(side_index: int, has_lower_degree: str) -> DataFrame:
        (side, join_key, _), (other_side, _, _) = (
            sides[side_index],
            sides[1 - side_index],
        )
        paths = tiled_join(
            with_degrees.where(has_lower_degree).select(*edges.columns), side, join_key
        )
        return lookup_join(
            paths,
            other_side,
            [name for name in other_side.columns if name in paths.columns],
        )

    return join_via_side(0, "_left <= _right").unionByName(
        join_via_side(1, "_left > _right")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def merge_columns(
    joined: DataFrame, columns_by_alias: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Deduplicate the columns of a join, taking each from the first alias that has it.

    List the parent first, so that an unmatched child can't replace the parent's key with null.
    """
    alias_by_column: dict[str, str] = {}
    for alias, columns in columns_by_alias.items():
        for column in columns:
            alias_by_column.setdefault(column, alias)
    return joined.selectExpr(
        *(f"`{alias}`.`{column}`" for column, alias in alias_by_column.items())
    )
