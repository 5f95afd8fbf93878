"""Published Parquet tables, range-partitioned by key and updated atomically.

    <location>/data/<write>/key_range=<first key>/

A read is a plain scan of the directories listed in the manifest. A merge is one anti-join and union
over the ranges containing its keys. Only those ranges are rewritten; the others keep their files.
Rows that are already clustered by key are rewritten by the task that reads them, without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from linked_facets.functions.values import count_at_most_sql
from linked_facets.operators.bloom import (
    bloom_filter,
    filter_by_keys,
    fits_bloom_filter,
)
from linked_facets.operators.frames import estimated_bytes
from linked_facets.operators.joins import fits_broadcast
from linked_facets.schema import CollectionSpec
from linked_facets.session import with_settings
from linked_facets.sources import filesystem
from linked_facets.sources.scratch import (
    materialize_with_count,
    materialize_observed,
    release,
)
from linked_facets.sources.versions import VersionedFolder, write_with_count

# Target rows per range. A range is split once it exceeds twice this size.
ROWS_PER_RANGE = 1_000_000
# Beyond this many ranges the target range size grows instead, to keep the manifest small.
MAX_RANGES = 20_000
SAMPLED_KEYS_PER_RANGE = 100
ROWS_PER_WRITER = 125_000
BLOCKS_PER_FILE = 64
# Shuffle before writing if the average number of files per range would otherwise exceed this.
MAX_FILES_PER_RANGE = 16
# Split size bounds for in-place rewrites. Each task reads about one range so it can sort in memory.
MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 16 << 20
# Concurrent file writers per task. A task sorts its rows only if it writes to more partitions.
MAX_OPEN_FILES = 8
COMPRESSION = "zstd"
# Cap the row group size, since Parquet files can only be split at row group boundaries.
PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.block.row.count.limit": 250_000}

_RANGE_COLUMN = "key_range"
_RETAINED_COLUMN = "_stays"
_MIN_KEY = -(2**63)


@dataclass(frozen=True)
class Layout:
    """Clustering of rows within each key range, to enable data skipping on Parquet statistics.

    Attributes:
        columns: The columns to sort by.
        curve: A SQL expression over these columns to sort by first, e.g. from `z_order_sql`.
        rows_per_block: Maximum rows per row group. By default Parquet sizes row groups by bytes.
    """

    columns: Sequence[str]
    curve: str = "0"
    rows_per_block: int | None = None

    def writer(self, df: DataFrame, n_rows: int) -> DataFrameWriter:
        """Return a writer that applies this layout to about `n_rows` rows with a range column."""
        options = {}
        n_files = []
        sort_columns = [_RANGE_COLUMN, "_curve", *self.columns]
        if self.rows_per_block:
            options["parquet.block.row.count.limit"] = self.rows_per_block
            n_files.append(n_rows // (self.rows_per_block * BLOCKS_PER_FILE) + 1)
        repartitioned_df = df.withColumn(
            "_curve", F.expr(self.curve)
        ).repartitionByRange(*n_files, *sort_columns)
        return _create_writer(
            repartitioned_df.sortWithinPartitions(*sort_columns).drop("_curve")
        ).options(**options)


class KeyRange(NamedTuple):
    """A partition with keys from `start` up to the next range. The first has no lower bound."""

    start: int
    part: str
    rows: int


class KeyPreview(NamedTuple):
    """Approximate keys and row count of an expensive DataFrame, from a cheap scan with its splits."""

    keys: DataFrame
    rows: int


class StoredTable:
    """A single-writer table that supports atomic replacement and merges.

    Args:
        key: the non-null columns that identify a document. A document may span several rows, which
            are replaced together. The table is range-partitioned on the first column if it is an
            integer; otherwise it has a single range.
        order_by: the version column; the version of a document with the highest value is kept. If
            it is unset, or on a tie, the last merge wins.
        layout: the clustering applied by `replace`. Defaults to the table's existing layout.

    Readers can omit all of these, because they are stored in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        order_by: str | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, location)
        self.key = list(key)
        self.order_by = order_by
        self.layout = layout

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.folder.latest() is not None

    def notes(self) -> dict:
        """Return the custom metadata that writers recorded for the current version."""
        return self.folder.current()["notes"]

    def ranges(self) -> list[KeyRange]:
        """Return the partitions of the current version in ascending key order."""
        return _get_key_ranges(self.folder.current())

    def count(self) -> int:
        """Return the row count from the manifest, without scanning data."""
        return sum(self.folder.current()["rows"])

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        manifest = self.folder.current()
        return self._scan(manifest, _get_key_ranges(manifest))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the documents with the given keys, scanning only the ranges that contain them."""
        manifest = self.folder.current()
        key_columns = manifest["key"]
        keys_df = keys_df.select(*manifest["key"])
        pruned_df = self._scan_around(manifest, keys_df)
        if len(manifest["parts"]) > 1 and len(key_columns) == 1:
            return filter_by_keys(pruned_df, keys_df, key_columns[0])
        return pruned_df.join(keys_df, key_columns, "left_semi")

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the ranges that the given keys fall into."""
        return self._scan_around(self.folder.current(), keys_df)

    def mark(self) -> str:
        """Return a token identifying the current version, for use with `read_since`."""
        return "{publication}@{version}".format(**self.folder.current())

    def read_since(self, mark: str) -> DataFrame | None:
        """Read the ranges written since `mark`, or return None if the table has been replaced."""
        manifest, (publication, _, version) = self.folder.current(), mark.partition("@")
        if publication != manifest["publication"]:
            return None
        seen_parts = set(self.folder.version(int(version))["parts"])
        return self._scan(
            manifest, [r for r in _get_key_ranges(manifest) if r.part not in seen_parts]
        )

    def has_removed_since(self, mark: str) -> bool:
        """Return whether deletes may have occurred since `mark`; `read_since` can't show them."""
        return self.folder.current().get("last_removal", 0) > int(
            mark.partition("@")[2]
        )

    def padded(self, changes_df: DataFrame) -> DataFrame:
        """Add any table columns missing from `changes_df`, filled with nulls."""
        return (
            self._scan(self.folder.current(), []).limit(0).unionByName(changes_df, True)
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table, or add missing columns to an existing table with the same key.

        Added columns are null in existing rows, and a null `order_by` value always ranks lowest.
        """
        previous = self.folder.latest()
        requested_df = self.spark.read.schema(schema).parquet()
        if previous is None:
            self._commit(None, self._describe(requested_df.schema, self.layout), [])
            return
        existing_df = self._scan(previous, [])
        types_match = dict(existing_df.dtypes + requested_df.dtypes) == dict(
            requested_df.dtypes + existing_df.dtypes
        )
        if previous["key"] != self.key or not types_match:
            raise ValueError(
                f"{self.folder.location} holds a table with another key or columns"
            )
        evolved_df = existing_df.unionByName(requested_df, allowMissingColumns=True)
        if (
            evolved_df.columns != existing_df.columns
            or previous["order_by"] != self.order_by
        ):
            manifest_updates = {
                "schema": evolved_df.schema.jsonValue(),
                "order_by": self.order_by,
            }
            self._commit(
                previous, previous | manifest_updates, _get_key_ranges(previous)
            )

    def replace(self, df: DataFrame, **notes) -> int:
        """Create or replace the table with `df` and return its row count."""
        previous = self.folder.latest()
        draft = self.folder.new_draft()
        part = f"{draft.name}/rows"
        n_rows = write_with_count(
            df,
            lambda observed_df: _create_writer(observed_df).parquet(
                self.folder.path(part)
            ),
        )
        manifest = self._describe_replacement(previous, df)
        self._publish(
            previous, manifest, draft, KeyRange(_MIN_KEY, part, n_rows), notes
        )
        return n_rows

    def replace_where(
        self,
        df: DataFrame,
        condition: str,
        columns: Sequence[str],
        write_rejected: Callable[[DataFrame], int],
        preview: KeyPreview | None = None,
        **notes,
    ) -> int:
        """Replace the table with `columns` of the rows matching `condition`, evaluating `df` once.

        Before the commit, `write_rejected` receives the remaining rows and returns their count.
        With a `preview`, a large table is written directly into its ranges, avoiding a later split.
        """
        previous = self.folder.latest()
        manifest = self._describe_replacement(previous, df.select(*columns))
        is_large = preview and preview.rows > 2 * _target_range_size(preview.rows)
        if is_large and _get_range_key(manifest) and not manifest["layout"]:
            ranges = self._write_previewed(
                manifest, df, condition, write_rejected, preview
            )
            self._commit(previous, manifest, self._evened(manifest, ranges), notes)
            return sum(r.rows for r in ranges)

        draft = self.folder.new_draft()
        path = self.folder.path(draft.name, "rows")
        flagged_df = df.selectExpr("*", f"({condition}) IS TRUE AS published")
        total_rows = write_with_count(
            flagged_df,
            lambda observed_df: _create_writer(observed_df).parquet(
                path, partitionBy="published"
            ),
        )
        for partition_value in ("true", "false"):
            filesystem.make_folder(self.spark, f"{path}/published={partition_value}")
        rejected_df = self.spark.read.schema(df.schema).parquet(
            f"{path}/published=false"
        )
        accepted_range = KeyRange(
            _MIN_KEY,
            f"{draft.name}/rows/published=true",
            total_rows - write_rejected(rejected_df),
        )
        self._publish(previous, manifest, draft, accepted_range, notes)
        return accepted_range.rows

    def upsert(self, changes_df: DataFrame, **notes) -> int:
        """Upsert documents, given at most one version of each. Return the number of rows applied."""
        manifest = self._content_for(changes_df)
        aggregates = _build_stats_aggregates(manifest)
        source_df, stats = materialize_observed(changes_df, COMPRESSION, **aggregates)
        upserts_df = source_df
        materialized_dfs = [source_df]
        if self.order_by and stats["rows"] and manifest["parts"]:
            newer_df, n_newer = materialize_with_count(self._outranking(source_df))
            materialized_dfs.append(newer_df)
            if n_newer:
                upserts_df = source_df.alias("new").join(
                    newer_df.alias("old"), self._loses(), "left_anti"
                )
                agg_columns = (
                    aggregate.alias(name) for name, aggregate in aggregates.items()
                )
                stats = upserts_df.agg(*agg_columns).first().asDict()
        self._merge(manifest, upserts_df, upserts_df, stats, notes)
        release(*materialized_dfs)
        return stats["rows"]

    def overwrite(self, documents: DataFrame, removed: DataFrame, **notes) -> None:
        """Delete the keys in `removed` and upsert `documents` in a single commit.

        `order_by` is ignored. `removed` may contain duplicate or unknown keys. A document present
        in both inputs is upserted.
        """
        manifest = self._content_for(documents)
        flagged_df = documents.withColumn(_RETAINED_COLUMN, F.lit(True))
        changes_df, stats = materialize_observed(
            flagged_df.unionByName(
                removed.select(*self.key).dropna(), allowMissingColumns=True
            ),
            COMPRESSION,
            staying=F.count(_RETAINED_COLUMN),
            **_build_stats_aggregates(manifest),
        )
        if stats["rows"] > stats["staying"]:
            manifest = manifest | {"last_removal": manifest["version"] + 1}
        self._merge(
            manifest,
            changes_df,
            changes_df.where(_RETAINED_COLUMN).drop(_RETAINED_COLUMN),
            stats,
            notes,
        )
        release(changes_df)

    def rearrange(self, layout: Layout) -> None:
        """Rewrite the table with a new layout, which later merges and replacements preserve."""
        previous = self.folder.current()
        manifest = previous | {"layout": asdict(layout)}
        self._commit(
            previous,
            manifest,
            self._evened(manifest, _get_key_ranges(manifest), rewrite_all=True),
        )

    def annotate(self, **notes) -> None:
        """Record metadata about the current data, such as model quality metrics."""
        manifest = self.folder.current()
        self._commit(manifest, manifest, _get_key_ranges(manifest), notes)

    def _content_for(self, changes_df: DataFrame) -> dict:
        """Return the current manifest after validating the key, `order_by` and schema against it."""
        manifest = self.folder.current()
        if not self.key or (self.key, self.order_by) != (
            manifest["key"],
            manifest["order_by"],
        ):
            raise ValueError(
                f"{self.folder.location} was not written with this key and order"
            )
        if dict(changes_df.dtypes) != dict(self._scan(manifest, []).dtypes):
            raise ValueError(
                f"the changes don't have the columns of {self.folder.location}"
            )
        return manifest

    def _merge(
        self,
        manifest: dict,
        keys_df: DataFrame,
        rows: DataFrame,
        stats: dict,
        notes: dict,
    ) -> None:
        """Replace documents in `keys_df` with `rows`. See `_build_stats_aggregates` for `stats`."""
        ranges, starts = _get_key_ranges(manifest), set(stats["in"])
        if stats["rows"]:
            affected_ranges = [r for r in ranges if r.start in starts]
            new_ranges = self._merge_in_place(manifest, affected_ranges, keys_df, rows)
            if new_ranges is None:
                unchanged_df = self._without(
                    self._scan(manifest, affected_ranges), keys_df, stats["rows"]
                )
                n_rows = stats["rows"] + sum(r.rows for r in affected_ranges)
                new_ranges = self._write(
                    manifest, unchanged_df.unionByName(rows), n_rows, starts
                )
            ranges = self._evened(
                manifest, [*set(ranges) - set(affected_ranges), *new_ranges]
            )
        if stats["rows"] or notes:
            self._commit(manifest, manifest, ranges, notes)

    def _without(self, df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
        """Anti-join `df` with `keys_df`. Rows ruled out by a Bloom filter skip the shuffle."""
        first_key = self.key[0]
        keys_df = keys_df.select(*self.key)
        if fits_broadcast(keys_df) or not fits_bloom_filter(n_keys):
            return df.join(keys_df, self.key, "left_anti")
        typed_keys_df = keys_df.select(
            F.col(first_key).try_cast(df.schema[first_key].dataType).alias(first_key)
        )
        might_match = bloom_filter(typed_keys_df, first_key, n_keys)
        return (
            df.where(might_match)
            .join(keys_df, self.key, "left_anti")
            .unionByName(df.where(~might_match))
        )

    def _merge_in_place(
        self,
        manifest: dict,
        affected_ranges: list[KeyRange],
        keys_df: DataFrame,
        rows: DataFrame,
    ) -> list[KeyRange] | None:
        """Rewrite ranges, shuffling little more than the changed rows. Return None if infeasible."""
        starts = {r.start for r in affected_ranges}
        existing_df = self._scan_in_place(manifest, affected_ranges, starts)
        if existing_df is None:
            return None
        typed_keys_df = keys_df.select(
            *(
                F.col(name).try_cast(existing_df.schema[name].dataType)
                for name in self.key
            )
        )
        keys_df, n_keys = materialize_with_count(
            typed_keys_df.toDF(*self.key).distinct()
        )
        new_ranges = None
        if fits_broadcast(keys_df):
            unchanged_df = existing_df.join(F.broadcast(keys_df), self.key, "left_anti")
            new_ranges = self._write_in_place(manifest, unchanged_df, starts, rows)
        elif fits_bloom_filter(n_keys):
            might_match = bloom_filter(keys_df, self.key[0], n_keys)
            shuffled_df = (
                existing_df.where(might_match)
                .join(keys_df, self.key, "left_anti")
                .unionByName(rows)
            )
            new_ranges = self._write_in_place(
                manifest, existing_df.where(~might_match), starts, shuffled_df
            )
        release(keys_df)
        return new_ranges

    def _outranking(self, changes_df: DataFrame) -> DataFrame:
        """Return the key and `order_by` of stored versions newer than their incoming change."""
        existing_df = self.read_keys(changes_df).where(F.isnotnull(self.order_by))
        versions_df = existing_df.select(*dict.fromkeys([*self.key, self.order_by]))
        return versions_df.alias("old").join(
            changes_df.alias("new"), self._loses(), "left_semi"
        )

    def _loses(self) -> Column:
        """Build the join condition for a change `new` superseded by the stored version `old`."""
        keys_match = " AND ".join(f"new.`{name}` = old.`{name}`" for name in self.key)
        is_stale = f"(new.`{self.order_by}` >= old.`{self.order_by}`) IS NOT TRUE"
        return F.expr(f"{keys_match} AND {is_stale}")

    def _publish(
        self,
        previous: dict | None,
        manifest: dict,
        draft: filesystem.TemporaryFolder,
        draft_range: KeyRange,
        notes: dict,
    ) -> None:
        """Commit a draft, rewriting it first if it must be split into ranges or clustered."""
        ranges = self._evened(
            manifest, [draft_range], rewrite_all=bool(manifest["layout"])
        )
        if draft_range in ranges:
            draft.keep()
        else:
            draft.remove()
        self._commit(previous, manifest, ranges, notes)

    def _evened(
        self, manifest: dict, ranges: list[KeyRange], rewrite_all: bool = False
    ) -> list[KeyRange]:
        """Split oversized ranges at quantiles of a sample of their keys."""
        target_size = _target_range_size(sum(r.rows for r in ranges))
        oversized_ranges = [
            r for r in ranges if r.rows > 2 * target_size and _get_range_key(manifest)
        ]
        ranges_to_rewrite = ranges if rewrite_all else oversized_ranges
        starts = {r.start for r in ranges_to_rewrite}
        if oversized_ranges:
            n_ranges = sum(r.rows for r in oversized_ranges) // target_size
            starts.update(
                _sample_range_boundaries(
                    manifest,
                    self._scan(manifest, oversized_ranges),
                    n_ranges,
                    target_size,
                )
            )
        if not ranges_to_rewrite:
            return ranges
        in_place_df = (
            self._scan_in_place(manifest, ranges_to_rewrite, starts)
            if oversized_ranges
            else None
        )
        if in_place_df is None:
            n_rows = sum(r.rows for r in ranges_to_rewrite)
            new_ranges = self._write(
                manifest, self._scan(manifest, ranges_to_rewrite), n_rows, starts
            )
        else:
            new_ranges = self._write_in_place(manifest, in_place_df, starts)
        return [*set(ranges) - set(ranges_to_rewrite), *new_ranges]

    def _write(
        self, manifest: dict, df: DataFrame, n_rows: int, starts: set[int]
    ) -> list[KeyRange]:
        """Write about `n_rows` rows into the ranges beginning at `starts`, omitting empty ones."""
        layout = manifest["layout"] and Layout(**manifest["layout"])
        if len(starts) == 1 and not layout:
            # A single unsorted range needs no shuffle.
            part = f"{self.folder.new_part()}/{_RANGE_COLUMN}={min(starts)}"
            coalesced_df = df.coalesce(n_rows // ROWS_PER_WRITER + 1)
            n_written = write_with_count(
                coalesced_df,
                lambda observed_df: _create_writer(observed_df).parquet(
                    self.folder.path(part)
                ),
            )
            return [KeyRange(min(starts), part, n_written)] if n_written else []

        ranged_df = df.withColumn(
            _RANGE_COLUMN, _range_start_expr(manifest, sorted(starts))
        )
        if layout:
            return self._save(
                layout.writer(ranged_df, n_rows), ranged_df.schema, starts
            )
        return self._save(
            _create_writer(ranged_df.hint("rebalance", _RANGE_COLUMN)),
            ranged_df.schema,
            starts,
        )

    def _write_in_place(
        self,
        manifest: dict,
        df: DataFrame,
        starts: set[int],
        moved: DataFrame | None = None,
    ) -> list[KeyRange]:
        """Write rows from `_scan_in_place` into ranges, shuffling only the extra rows in `moved`."""
        range_start = _range_start_expr(manifest, sorted(starts))
        ranged_df = df.withColumn(_RANGE_COLUMN, range_start)
        if moved is not None:
            ranged_df = ranged_df.unionByName(
                moved.withColumn(_RANGE_COLUMN, range_start).hint(
                    "rebalance", _RANGE_COLUMN
                )
            )
        sort_columns = manifest["layout"]["columns"] if manifest["layout"] else []
        sorted_df = ranged_df.sortWithinPartitions(_RANGE_COLUMN, *sort_columns)
        return self._save(_create_writer(sorted_df), ranged_df.schema, starts)

    def _write_previewed(
        self,
        manifest: dict,
        df: DataFrame,
        condition: str,
        write_rejected: Callable[[DataFrame], int],
        preview: KeyPreview,
    ) -> list[KeyRange]:
        """Write rows matching `condition` into ranges, shuffling only if poorly clustered by key."""
        target_size = _target_range_size(preview.rows)
        starts = {
            _MIN_KEY,
            *_sample_range_boundaries(
                manifest, preview.keys, preview.rows // target_size, target_size
            ),
        }
        range_start = _range_start_expr(manifest, sorted(starts))
        ranged_df = df.withColumn(_RANGE_COLUMN, F.when(F.expr(condition), range_start))
        if _count_files_without_shuffle(
            preview.keys, range_start
        ) > MAX_FILES_PER_RANGE * len(starts):
            ranged_df = ranged_df.hint("rebalance", _RANGE_COLUMN)
        return self._save(
            _create_writer(ranged_df), ranged_df.schema, starts, write_rejected
        )

    def _save(
        self,
        writer: DataFrameWriter,
        schema: StructType,
        starts: set[int],
        write_rejected: Callable[[DataFrame], int] | None = None,
    ) -> list[KeyRange]:
        """Write rows partitioned by range, passing those with a null range to `write_rejected`."""
        part = self.folder.new_part()
        writer.parquet(self.folder.path(part), partitionBy=_RANGE_COLUMN)
        written_df = self.spark.read.schema(schema).parquet(self.folder.path(part))
        if write_rejected:
            write_rejected(
                written_df.where(F.isnull(_RANGE_COLUMN)).drop(_RANGE_COLUMN)
            )
        range_counts = (
            written_df.where(F.isnotnull(_RANGE_COLUMN))
            .groupBy(_RANGE_COLUMN)
            .count()
            .take(len(starts))
        )
        return [
            KeyRange(start, f"{part}/{_RANGE_COLUMN}={start}", n_rows)
            for start, n_rows in range_counts
        ]

    def _scan_in_place(
        self, manifest: dict, ranges: list[KeyRange], starts: set[int]
    ) -> DataFrame | None:
        """Return a scan whose tasks can write directly into the ranges beginning at `starts`.

        Return None if that would create too many files or the layout clusters rows across files.
        Also return None for a single range, since the size of its shuffle is bounded.
        """
        layout = manifest["layout"] and Layout(**manifest["layout"])
        if len(starts) < 2 or layout and layout != Layout(layout.columns):
            return None
        n_ranges = max(len(starts), sum(r.rows for r in ranges) // ROWS_PER_RANGE)
        range_bytes = estimated_bytes(self._scan(manifest, ranges)) // n_ranges
        split_bytes = min(max(range_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
        spark = with_settings(
            self.spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        )
        scan_df = StoredTable(spark, self.folder.location)._scan(manifest, ranges)
        n_files = _count_files_without_shuffle(
            scan_df, _range_start_expr(manifest, sorted(starts))
        )
        return scan_df if n_files <= MAX_FILES_PER_RANGE * n_ranges else None

    def _scan_around(self, manifest: dict, keys_df: DataFrame) -> DataFrame:
        ranges = _get_key_ranges(manifest)
        if len(ranges) > 1:
            starts = set(
                keys_df.agg(
                    F.collect_set(_range_start_expr(manifest, manifest["starts"]))
                ).first()[0]
            )
            ranges = [r for r in ranges if r.start in starts]
        return self._scan(manifest, ranges)

    def _scan(self, manifest: dict, ranges: list[KeyRange]) -> DataFrame:
        paths = (self.folder.path(r.part) for r in ranges)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _describe_replacement(self, previous: dict | None, df: DataFrame) -> dict:
        layout = self.layout
        if not layout and previous and previous["layout"]:
            previous_layout = Layout(**previous["layout"])
            if set(
                self._scan(previous, []).select(*previous_layout.columns).dtypes
            ) <= set(df.dtypes):
                layout = previous_layout
        return self._describe(df.schema, layout)

    def _describe(self, schema: StructType, layout: Layout | None) -> dict:
        return {
            "publication": self.folder.new_part(),
            "key": self.key,
            "order_by": self.order_by,
            "layout": layout and asdict(layout),
            "schema": schema.jsonValue(),
            "notes": {},
        }

    def _commit(
        self,
        previous: dict | None,
        manifest: dict,
        ranges: list[KeyRange],
        notes: dict | None = None,
    ) -> None:
        starts, parts, row_counts = (
            map(list, zip(*sorted(ranges))) if ranges else ([], [], [])
        )
        # If the first range was emptied, the next inherits its key space and may be split within it.
        starts[:1] = [_MIN_KEY] if starts else []
        new_manifest = manifest | {"starts": starts, "parts": parts, "rows": row_counts}
        new_manifest["notes"] = manifest["notes"] | (notes or {})
        new_manifest.pop("version", None)
        self.folder.commit(previous, **new_manifest)


def replace_collection(
    df: DataFrame, spec: CollectionSpec, location: str
) -> StoredTable:
    """Validate the schema and replace a collection. Readers see the old version until the commit."""
    column_types = dict(df.dtypes)
    if invalid_fields := [
        field.name for field in spec.fields if column_types.get(field.name) != field.sql
    ]:
        raise ValueError(
            f"missing or mistyped fields of {spec.name}: {', '.join(invalid_fields)}"
        )
    table = StoredTable(df.sparkSession, location, [spec.key])
    table.replace(df.selectExpr(*(f"`{name}`" for name in spec.names)))
    return table


def create_load_session(spark: SparkSession) -> SparkSession:
    """Create a session for reading `replace_where` input, configured so the write doesn't spill.

    By default a task sorts its rows by output partition, and one split of gzipped text can hold
    gigabytes.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    }
    return with_settings(spark, settings)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**PARQUET_OPTIONS)


def _get_key_ranges(manifest: dict) -> list[KeyRange]:
    return list(map(KeyRange, manifest["starts"], manifest["parts"], manifest["rows"]))


def _build_stats_aggregates(manifest: dict) -> dict[str, Column]:
    """Build aggregates for the row count (`rows`) and the start keys of affected ranges (`in`)."""
    return {
        "rows": F.count("*"),
        "in": F.collect_set(_range_start_expr(manifest, manifest["starts"])),
    }


def _target_range_size(n_rows: int) -> int:
    """Return the target number of rows per range for a table of `n_rows` rows."""
    return max(ROWS_PER_RANGE, n_rows // MAX_RANGES)


def _sample_range_boundaries(
    manifest: dict, rows: DataFrame, n_ranges: int, size: int
) -> list[int]:
    """Estimate from a sample the keys that split `rows` into `n_ranges` of about `size` rows."""
    sample_df = rows.sample(min(SAMPLED_KEYS_PER_RANGE / size, 1.0), 0)
    quantiles = F.expr(
        f"array({', '.join(f'{n / n_ranges}D' for n in range(1, n_ranges))})"
    )
    boundaries = F.percentile_approx(
        _get_range_key(manifest), quantiles, SAMPLED_KEYS_PER_RANGE * n_ranges
    )
    return sample_df.agg(boundaries).first()[0] or []


def _count_files_without_shuffle(scan_df: DataFrame, start: Column) -> int:
    """Count the files produced if each scan task writes its rows directly into their ranges."""
    return scan_df.select(F.spark_partition_id(), start).distinct().count()


def _get_range_key(manifest: dict) -> str | None:
    """Return the range partitioning column, or None if the table has none."""
    schema = StructType.fromJson(manifest["schema"])
    key_columns = manifest["key"]
    return (
        key_columns[0]
        if key_columns and isinstance(schema[key_columns[0]].dataType, IntegralType)
        else None
    )


def _range_start_expr(manifest: dict, starts: list[int]) -> Column:
    """Build an expression that maps each row to the start key of its range in `starts`."""
    range_key = _get_range_key(manifest)
    starts = starts or [_MIN_KEY]
    starts_sql = f"CAST(split('{' '.join(map(str, starts))}', ' ') AS array<bigint>)"
    position_sql = count_at_most_sql(
        starts_sql, len(starts), f"`{range_key}`" if range_key else "0"
    )
    return F.expr(f"get({starts_sql}, greatest({position_sql} - 1, 0))")
