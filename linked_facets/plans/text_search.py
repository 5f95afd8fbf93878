"""Analyze, index and search the free text of a release or of the published collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import COLLECTIONS, PAPERS, ROOT_TABLES, SOURCE_TABLES
from linked_facets.functions import text
from linked_facets.functions.text import ANALYZERS
from linked_facets.functions.values import any_of
from linked_facets.operators.filters import Match, phrase_match, text_match
from linked_facets.operators.frames import (
    with_column_no_pushdown,
    create_small_dataframe,
    repartition_for_parallelism,
    union_all,
)
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.mentions import find_mentions
from linked_facets.operators.postings import ranked_search, term_statistics
from linked_facets.operators.text_index import TextIndex
from linked_facets.plans.published import SourceTables, PublishedTables, open_tables
from linked_facets.plans.staged import get_latest_staged_documents
from linked_facets.schema import CollectionSpec, FieldType
from linked_facets.sources.release import Release, Source
from linked_facets.sources.warehouse import Warehouse


def analyze_standard(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Tokenize each molecule description into lowercase terms, preserving their order."""
    molecules_df = open_tables(spark, source)["molecule_dictionary"].where(
        "description IS NOT NULL"
    )
    return molecules_df.select("molregno", text.standard("description").alias("terms"))


def analyze_english(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Analyze every English text field into search `terms` and their `positions`.

    Covers titles, abstracts, assay descriptions and activity comments. Removed stop words leave
    gaps in the positions.
    """
    tables = open_tables(spark, source)
    texts_df = union_all(
        repartition_for_parallelism(tables[ROOT_TABLES[spec.name]]).selectExpr(
            f"'{field.name}' AS field",
            f"{spec.key} AS doc_key",
            f"{field.name} AS text",
        )
        for spec in COLLECTIONS
        for field in spec.fields
        if field.type is FieldType.ENGLISH
    )
    analyzed_df = texts_df.where("text IS NOT NULL").withColumn(
        "slots", text.english("text")
    )
    return analyzed_df.select(
        "field",
        "doc_key",
        F.array_compact("slots").alias("terms"),
        text.term_positions("slots").alias("positions"),
    )


def build_term_postings(
    spark: SparkSession, source: Source | Warehouse, output: str | None = None
) -> DataFrame:
    """Write the inverted index of the abstracts, with term frequencies and positions per paper."""
    tables = open_tables(spark, source)
    index = abstract_index(Warehouse(spark, output))
    index.build(_read_papers(tables), _get_source_fingerprint(tables))
    postings_df = index.postings()
    doc_freq_df = index.term_table().select("term", "doc_freq")
    return lookup_join(
        postings_df, doc_freq_df, "term", salting=Salting(postings_df, "doc_id")
    )


def update_term_postings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored index with the staged papers, and return term statistics before and after.

    Only the staged abstracts are analyzed. The index is built first if it does not exist.
    """
    warehouse = Warehouse(spark, output)
    index = _get_or_build_index(Release(spark, source), warehouse)
    before_df = term_statistics(index.postings()).selectExpr(
        "term", "doc_freq AS doc_freq_before"
    )
    index.update(get_latest_staged_documents(source, warehouse, PAPERS))
    after_df = term_statistics(index.postings()).toDF(
        "term", "doc_freq_after", "total_tf_after"
    )
    return before_df.join(after_df, "term", "full").fillna(0)


def match_assay_descriptions(
    spark: SparkSession,
    source: Source | Warehouse,
    query: str = "Inhibition of the Kinase's activity",
) -> DataFrame:
    """Find assays whose description matches any query term, and flag those that match all terms."""
    assays_df = repartition_for_parallelism(open_tables(spark, source)["assays"])
    return text_match(assays_df, "description", query).select(
        "assay_id", "n_matched", "matches_all"
    )


def search_all_collections(
    spark: SparkSession, source: Source | Warehouse, query: str = "Not Active"
) -> DataFrame:
    """Search all free-text fields and return each matching document with its matching `fields`.

    The query is analyzed with each field's own analyzer. English fields drop the stop word 'not',
    so in those fields 'Not Active' also matches 'Active'.
    """
    tables = open_tables(spark, source)

    def search_collection(spec: CollectionSpec) -> DataFrame:
        table_name = ROOT_TABLES[spec.name]
        text_fields = [
            field for field in SOURCE_TABLES[table_name] if field.type in ANALYZERS
        ]
        df = tables[table_name].where(
            any_of(F.isnotnull(field.name) for field in text_fields)
        )
        match_exprs = [
            F.when(
                Match(f.name, query, analyzer=ANALYZERS[f.type]).condition(df), f.name
            )
            for f in text_fields
        ]
        matches_df = with_column_no_pushdown(
            df, "fields", F.sort_array(F.array_compact(F.array(*match_exprs)))
        )
        return matches_df.where("size(fields) > 0").selectExpr(
            f"'{spec.name}' AS collection", f"{spec.key} AS doc_key", "fields"
        )

    searchable_specs = [
        spec for spec in COLLECTIONS if any(f.type in ANALYZERS for f in spec.fields)
    ]
    return union_all(map(search_collection, searchable_specs))


def phrase_search_papers(
    spark: SparkSession,
    source: Source | Warehouse,
    phrase: str = "inhibition of kinase",
) -> DataFrame:
    """Find a phrase in titles and abstracts. A stop word in the phrase matches any single word."""
    papers_df = _read_papers(open_tables(spark, source))
    texts_df = papers_df.unpivot("doc_id", ["title", "abstract"], "field", "text")
    return phrase_match(texts_df, "text", phrase).drop("text")


def ranked_search_papers(
    spark: SparkSession,
    source: Source | Warehouse,
    query: str = "selective kinase inhibitor",
    size: int = 100,
) -> DataFrame:
    """Return the papers whose abstracts best match a query, by classic TF-IDF relevance."""
    tables = open_tables(spark, source)
    return _join_titles(
        ranked_search(_read_papers(tables), "doc_id", "abstract", query, size), tables
    )


def indexed_search_papers(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    query: str = "potent oral receptor antagonist",
    size: int = 100,
) -> DataFrame:
    """Rank papers using the stored index, reading only a subset of the query terms' postings.

    The index is built first if it does not exist. For a warehouse source, it is synced with the
    latest published papers. An index built from a different release raises an error; rebuild it
    with `build_term_postings`.
    """
    index = _get_or_build_index(open_tables(spark, source), Warehouse(spark, output))
    return index.search(query, size).select("doc_id", "rank", "title", "score")


def ranked_search_effort(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    query: str = "oral antagonist activity",
    size: int = 100,
) -> DataFrame:
    """Report the cost of an indexed search as the number of postings scored per term.

    A term is essential if a paper could rank in the top results without any rarer query term.
    Postings of non-essential terms are looked up only for the remaining candidate papers.
    """
    index = _get_or_build_index(open_tables(spark, source), Warehouse(spark, output))
    return create_small_dataframe(
        spark,
        index.rank(query, size).efforts,
        "term string, doc_freq bigint, upper_bound double, is_essential boolean, n_scored bigint",
    )


def target_mentions_in_papers(
    spark: SparkSession, source: Source | Warehouse
) -> DataFrame:
    """Find target synonyms in abstracts, and flag whether the paper has an assay on that target."""
    tables = open_tables(spark, source)
    synonyms_df = (
        tables["entity_synonyms"].selectExpr("component_id", "synonym AS name").dropna()
    )
    target_names_df = lookup_join(
        tables["target_components"], synonyms_df.distinct(), "component_id"
    )
    mentions_df = find_mentions(
        _read_papers(tables), "doc_id", "abstract", target_names_df, "tid", "name"
    )
    assayed_df = (
        tables["assays"].selectExpr("doc_id", "tid", "true AS has_assay").distinct()
    )
    return mentions_df.join(assayed_df, ["doc_id", "tid"], "left").fillna(False)


def abstract_index(warehouse: Warehouse) -> TextIndex:
    """Return the warehouse's text index of paper abstracts."""
    location = warehouse.path("abstract_index")
    return TextIndex(warehouse.spark, location, "doc_id", "abstract", shown=["title"])


def _get_or_build_index(tables: SourceTables, warehouse: Warehouse) -> TextIndex:
    index = abstract_index(warehouse)
    source_fingerprint = _get_source_fingerprint(tables)
    if isinstance(tables, PublishedTables):
        index.follow(tables.warehouse.collection(PAPERS))
    elif not index.table.exists():
        index.build(_read_papers(tables), source_fingerprint)
    elif index.origin() != source_fingerprint:
        raise ValueError(
            f"the index in {warehouse.location} was built from other papers"
        )
    return index


def _get_source_fingerprint(tables: SourceTables) -> str:
    if isinstance(tables, PublishedTables):
        return tables.warehouse.collection(PAPERS).mark()
    return tables.fingerprint(["docs"])


def _read_papers(tables: SourceTables) -> DataFrame:
    return repartition_for_parallelism(tables["docs"], "doc_id")


def _join_titles(top_hits_df: DataFrame, tables: SourceTables) -> DataFrame:
    """Add paper titles. `top_hits_df` is bounded by a limit, so its keys are safe to broadcast."""
    keys_df = F.broadcast(top_hits_df.select("doc_id"))
    titles_df = (
        tables["docs"].select("doc_id", "title").join(keys_df, "doc_id", "left_semi")
    )
    return top_hits_df.join(titles_df, "doc_id", "left").select(
        "doc_id", "rank", "title", "score"
    )
