"""A persisted inverted index on one text field, with index-only ranked and phrase search."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.frames import (
    with_column_no_pushdown,
    range_repartition_for_parallelism,
    union_all,
)
from linked_facets.operators.max_score import (
    IMPACT_SQL,
    RankingResult,
    rank_with_max_score,
)
from linked_facets.operators.postings import term_postings
from linked_facets.sources import filesystem
from linked_facets.sources.scratch import materialize, materialized
from linked_facets.sources.store import Layout, StoredTable


class TextIndex:
    """A persisted inverted index on one text field.

    Postings are range-partitioned by document key, so an update rewrites only the affected ranges.
    Each file is sorted by term, so a search can skip most of its data.

    Every document also has a metadata row with a null term. It stores the `shown` fields and a hash
    of the indexed content, and lets a document whose text became empty overwrite its old postings.

    A second table stores each term's `doc_freq` and an upper bound on its score impact. It records
    the postings version it was computed from, and is ignored as stale if a writer stopped between
    the two commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        field: str,
        analyzer: text.Analyzer = text.english,
        shown: Sequence[str] = (),
    ):
        self.table = StoredTable(spark, location, [key], layout=Layout(["term", key]))
        self.terms = StoredTable(spark, filesystem.join_path(location, "terms"))
        self.key = key
        self.field = field
        self.analyzer = analyzer
        self.shown = list(shown)

    def origin(self) -> str:
        """Return the last recorded source checkpoint, or an empty string if there is no index."""
        return self.table.notes().get("origin", "") if self.table.exists() else ""

    def build(self, documents: DataFrame, origin: str = "") -> None:
        """Build the index from `documents`, replacing any existing contents."""
        self.table.replace(self._rows(documents), origin=origin)
        self._store_terms(_posting_stat_deltas(self.table.read(), +1))

    def update(
        self, documents: DataFrame, removed: DataFrame | None = None, **notes
    ) -> None:
        """Atomically upsert the postings of `documents` and delete those of the `removed` keys."""
        previous_version = self._version()
        with materialized(self._rows(documents)) as rows:
            upsert_keys = rows.where("term IS NULL").select(self.key)
            delete_keys = (
                upsert_keys.limit(0) if removed is None else removed.select(self.key)
            )
            old_rows = self.table.read_keys(upsert_keys.union(delete_keys))
            stats_dfs = [
                self.term_table(),
                _posting_stat_deltas(old_rows, -1),
                _posting_stat_deltas(rows, +1),
            ]
            self.table.overwrite(rows, delete_keys, **notes)
            if self._version() != previous_version:
                self._store_terms(union_all(stats_dfs))

    def follow(
        self,
        source: StoredTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Incrementally sync the index with a document table, regardless of who wrote to it.

        `transform` adds columns to the source rows. Only the ranges written since the last sync are
        compared with the stored hashes, and only changed documents are analyzed. Deletes are
        detected by comparing keys alone. If the source table was replaced, the index is rebuilt.
        """
        last_checkpoint = self.origin()
        checkpoint = source.mark()
        if checkpoint == last_checkpoint:
            return
        incremental_df = source.read_since(last_checkpoint)
        if incremental_df is None:
            # With documents in key order, their postings can be split into ranges without a shuffle.
            self.build(
                range_repartition_for_parallelism(
                    self._indexed(transform(source.read())), self.key
                ),
                checkpoint,
            )
            return
        incoming_df = self._indexed(transform(incremental_df)).withColumn(
            "digest", self._digest()
        )
        existing_df = self.table.read_around(incoming_df).where("term IS NULL")
        with materialized(
            incoming_df.join(existing_df, [self.key, "digest"], "left_anti")
        ) as changed_df:
            if source.has_removed_since(last_checkpoint):
                indexed_keys = self.table.read().where("term IS NULL").select(self.key)
                with materialized(
                    indexed_keys.join(source.read(), self.key, "left_anti")
                ) as removed:
                    self.update(changed_df, removed, origin=checkpoint)
            else:
                self.update(changed_df, origin=checkpoint)

    def postings(self) -> DataFrame:
        """Return the current postings in the schema of `term_postings`."""
        return self.table.read().where("term IS NOT NULL").drop(*self.shown, "digest")

    def term_table(self) -> DataFrame:
        """Return `doc_freq` and `max_impact` per `term`. The null term counts all documents."""
        if self.terms.exists() and self.terms.notes()["postings"] == self._version():
            return self.terms.read()
        return _aggregate_term_stats(_posting_stat_deltas(self.table.read(), +1))

    def rank(self, query: str, size: int) -> RankingResult:
        """Return the same hits as `ranked_search`, plus the number of postings needed to find them."""
        terms = text.get_query_terms(self.table.spark, query, self.analyzer)
        return rank_with_max_score(
            self.table, self.key, terms, self._statistics(terms), size
        )

    def search(self, query: str, size: int) -> DataFrame:
        """Return the same hits as `ranked_search`, joined with the `shown` fields."""
        top_hits = self.rank(query, size).hits
        documents = self.table.read_keys(F.broadcast(top_hits)).where("term IS NULL")
        return top_hits.join(documents.select(self.key, *self.shown), self.key)

    def phrase(self, phrase: str, slop: int = 0) -> DataFrame:
        """Find the documents that contain a phrase.

        Returns the key, the `shown` fields, `n_occurrences` and `first_position`.

        A match uses one position per term, such that the terms' displacements from their offsets in
        the phrase differ by at most `slop`. Transposing two adjacent terms thus needs a slop of 2.
        Occurrences are the distinct positions of the first term across matches. A stop word leaves
        a position gap, and a phrase with no terms matches nothing. With enough slop, a single token
        can match a term that is repeated in the phrase.

        Only the rarest term's postings are read in full. The other terms are looked up for the
        documents that contain it, reading only the key ranges where it occurs.
        """
        if slop < 0:
            raise ValueError("the slop can't be negative")
        tokens = text.analyze_query(self.table.spark, phrase, self.analyzer)
        phrase_terms = [
            (offset, term) for offset, term in enumerate(tokens) if term is not None
        ]
        term_stats = self._statistics([term for _, term in phrase_terms])
        if not phrase_terms or any(term not in term_stats for _, term in phrase_terms):
            rows = self.table.read().limit(0)
            starts = F.col("positions")
        else:
            terms = sorted(
                {term for _, term in phrase_terms},
                key=lambda t: (term_stats[t].doc_freq, t),
            )
            candidate_keys = (
                self.table.read().where(F.col("term") == terms[0]).select(self.key)
            )
            rows = self._positions(
                self.table.read_keys(materialize(candidate_keys)), terms
            )
            starts = _phrase_starts(
                [(offset, terms.index(term)) for offset, term in phrase_terms], slop
            )
        matches_df = with_column_no_pushdown(rows, "_starts", starts).where(
            "size(_starts) > 0"
        )
        return matches_df.select(
            self.key,
            *self.shown,
            F.expr("bigint(size(_starts)) AS n_occurrences"),
            F.expr("array_min(_starts) AS first_position"),
        )

    def _positions(self, rows: DataFrame, terms: list[str]) -> DataFrame:
        """Pivot to one row per document, with the nth term's positions in `_positions<n>`."""
        position_columns = (
            F.first(F.when(F.col("term") == term, F.col("positions")), True).alias(
                f"_positions{n}"
            )
            for n, term in enumerate(terms)
        )
        shown_columns = (
            F.first(name, ignorenulls=True).alias(name) for name in self.shown
        )
        filtered_df = rows.where(F.col("term").isin(terms) | F.isnull("term"))
        return filtered_df.groupBy(self.key).agg(*position_columns, *shown_columns)

    def _statistics(self, terms: list[str]) -> dict[str | None, Row]:
        stats_df = self.term_table().where(F.col("term").isin(terms) | F.isnull("term"))
        return {row.term: row for row in stats_df.collect()}

    def _store_terms(self, deltas_df: DataFrame) -> None:
        self.terms.replace(
            _aggregate_term_stats(deltas_df).sortWithinPartitions("term"),
            postings=self._version(),
        )

    def _version(self) -> int:
        return self.table.folder.current()["version"]

    def _indexed(self, documents: DataFrame) -> DataFrame:
        return documents.select(*dict.fromkeys([self.key, self.field, *self.shown]))

    def _digest(self) -> Column:
        columns = [self.field, *self.shown]
        return F.xxhash64(*columns, *map(F.isnull, columns))

    def _rows(self, documents: DataFrame) -> DataFrame:
        postings = term_postings(documents, self.key, self.field, self.analyzer)
        metadata_df = documents.select(
            self.key, *self.shown, self._digest().alias("digest")
        )
        return postings.unionByName(metadata_df, allowMissingColumns=True)


def _posting_stat_deltas(rows: DataFrame, sign: int) -> DataFrame:
    """Return a signed `doc_freq` delta and the impact for each posting.

    Deleting a posting never lowers `max_impact`, so it remains a valid upper bound.
    """
    return rows.selectExpr(
        "term", f"{sign}L AS doc_freq", f"{IMPACT_SQL} AS max_impact"
    )


def _aggregate_term_stats(deltas_df: DataFrame) -> DataFrame:
    stats_df = deltas_df.groupBy("term").agg(
        F.expr("sum(doc_freq) AS doc_freq"), F.expr("max(max_impact) AS max_impact")
    )
    return stats_df.where("doc_freq > 0")


def _phrase_starts(term_offsets: list[tuple[int, int]], slop: int) -> Column:
    """Return the positions of the first term in all phrase matches.

    `term_offsets` pairs each term's offset in the phrase with the index of its positions column.
    Each term yields candidates for a match's minimum displacement. These arrays are intersected by
    hashing, rarest term first, so the cost is linear in the number of positions.
    """

    def expand_by_slop(positions: Column, shift: int) -> Column:
        return F.flatten(
            F.transform(
                positions, lambda pos: F.sequence(pos + shift, pos + (shift + slop))
            )
        )

    rarest_first = sorted(term_offsets, key=lambda entry: entry[1])
    candidates = (
        expand_by_slop(F.col(f"_positions{n}"), -offset - slop)
        for offset, n in rarest_first
    )
    offset, first_index = term_offsets[0]
    displacements = reduce(F.array_intersect, candidates)
    return F.array_intersect(
        f"_positions{first_index}", expand_by_slop(displacements, offset)
    )
