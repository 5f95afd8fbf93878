"""Full-text indexes for a warehouse, kept in sync with published and merged documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linked_facets.catalog import COLLECTIONS
from linked_facets.functions.text import ANALYZERS
from linked_facets.operators.frames import union_all
from linked_facets.operators.text_index import TextIndex
from linked_facets.plans.publishing import import_release
from linked_facets.plans.staged import merge_staged_documents
from linked_facets.schema import CollectionSpec
from linked_facets.session import run_concurrently
from linked_facets.sources.warehouse import Warehouse

# An optional `~N` suffix sets the phrase's slop.
PHRASES = ("inhibition of kinase", "receptor binding activity~8", "Not Active~1")


def index_and_search_collections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    phrases: Sequence[str] = PHRASES,
) -> DataFrame:
    """Import and index a release, merge its staged lines, and search the indexes for phrases.

    See `search_published_phrases` for the result.
    """
    warehouse = Warehouse(spark, output)
    import_release(spark, source, warehouse.location)
    ensure_current_indexes(warehouse)
    merge_staged_documents(spark, source, warehouse.location)
    return search_published_phrases(spark, warehouse.location, phrases)


def search_published_phrases(
    spark: SparkSession, source: str, phrases: Sequence[str] = PHRASES
) -> DataFrame:
    """Run exact or proximity phrase queries on a warehouse's text fields, using only its indexes.

    Returns one row per phrase and matching document and field; see `TextIndex.phrase`. `search_no`
    is the 1-based phrase number, and `staged` is true if the document came from a staged line.
    """
    indexes = ensure_current_indexes(Warehouse(spark, source))

    def search_index(task: tuple[int, str, CollectionSpec, TextIndex]) -> DataFrame:
        search_no, phrase, spec, index = task
        text, tilde, slop = phrase.rpartition("~")
        matches = (
            index.phrase(text, int(slop))
            if tilde and slop.isdigit()
            else index.phrase(phrase)
        )
        return matches.selectExpr(
            f"{search_no}L AS search_no",
            f"'{spec.name}' AS collection",
            f"{spec.key} AS doc_key",
            f"'{index.field}' AS field",
            "n_occurrences",
            "first_position",
            "staged",
        )

    tasks = [
        (*search, *index_entry)
        for search in enumerate(phrases, 1)
        for index_entry in indexes
    ]
    return union_all(run_concurrently(spark, search_index, tasks))


def ensure_current_indexes(
    warehouse: Warehouse,
) -> list[tuple[CollectionSpec, TextIndex]]:
    """Return the index of every text field, first building or updating any missing or stale one."""
    indexes = [
        (
            spec,
            TextIndex(
                warehouse.spark,
                warehouse.path("indexes", spec.name, field.name),
                spec.key,
                field.name,
                ANALYZERS[field.type],
                shown=["staged"],
            ),
        )
        for spec in COLLECTIONS
        for field in spec.fields
        if field.type in ANALYZERS
    ]

    def refresh_index(index_entry: tuple[CollectionSpec, TextIndex]) -> None:
        spec, index = index_entry
        index.follow(warehouse.collection(spec), _with_staged_flag)

    run_concurrently(warehouse.spark, refresh_index, indexes)
    return indexes


def _with_staged_flag(documents: DataFrame) -> DataFrame:
    is_staged = "line_no IS NOT NULL" if "line_no" in documents.columns else "false"
    return documents.selectExpr("*", f"{is_staged} AS staged")
