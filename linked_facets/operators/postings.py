"""Build an inverted index as a table, and run ranked search without a stored index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.functions.values import any_of
from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.operators.ranking import top_rows
from linked_facets.sources.scratch import materialize_observed

# Scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 9


def term_postings(
    df: DataFrame, key: str, field: str, analyzer: text.Analyzer = text.english
) -> DataFrame:
    """Return one row per term and document, with `tf`, `positions` and `field_length`.

    Each document's terms are sorted and grouped within its own row, which avoids a shuffle.
    """
    tokens_sql = "transform(slots, (term, at) -> struct(term, bigint(at) AS at))"
    run_end_sql = "nvl(get(starts, run + 1), size(tokens)) - 1"
    positions_sql = f"transform(sequence(start, {run_end_sql}), i -> tokens[i].at)"
    return (
        df.select(F.col(key).alias("key"), analyzer(field).alias("slots"))
        .selectExpr(
            "key",
            f"sort_array(filter({tokens_sql}, t -> t.term IS NOT NULL)) AS tokens",
        )
        .selectExpr(
            "*",
            "array_compact(transform(tokens, (t, i) -> "
            "if(t.term = get(tokens, i - 1).term, NULL, i))) AS starts",
        )
        .selectExpr(
            "key",
            "inline(transform(starts, (start, run) -> struct(tokens[start].term AS term, "
            f"{positions_sql} AS positions, bigint(size(tokens)) AS field_length)))",
        )
        .selectExpr(
            "term",
            f"key AS `{key}`",
            "bigint(size(positions)) AS tf",
            "positions",
            "field_length",
        )
    )


def term_statistics(postings: DataFrame) -> DataFrame:
    """Return one row per term, with its `doc_freq` and `total_tf`."""
    return postings.groupBy("term").agg(
        F.expr("count(*) AS doc_freq"), F.expr("sum(tf) AS total_tf")
    )


def ranked_search(
    df: DataFrame,
    key: str,
    field: str,
    query: str,
    size: int,
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Return the key, `score` and `rank` of a query's top `size` hits, without using an index."""
    terms = text.get_query_terms(df.sparkSession, query, analyzer)
    candidates = df.where(any_of(text.may_contain_term(field, term) for term in terms))
    analyzed = with_column_no_pushdown(
        candidates, "_terms", text.terms(field, analyzer)
    )
    postings = (
        analyzed.withColumn("term", F.explode(F.lit(terms).cast("array<string>")))
        .selectExpr(
            f"`{key}`",
            "term",
            "size(_terms) - size(array_remove(_terms, term)) AS tf",
            "size(_terms) AS field_length",
        )
        .where("tf > 0")
    )
    return _rank_by_tf_idf(postings, key, terms, df.count(), size)


def _rank_by_tf_idf(
    postings: DataFrame, key: str, terms: Sequence[str], n_documents: int, size: int
) -> DataFrame:
    """Rank by classic TF-IDF: fraction of terms matched * sum(sqrt(tf) * idf^2 / sqrt(length))."""
    counters = {
        f"n{index}": F.count_if(F.col("term") == term)
        for index, term in enumerate(terms)
    }
    postings, counts = materialize_observed(
        postings, rows=F.expr("count(*)"), **counters
    )
    frequencies = F.lit([counts[name] for name in counters]).cast("array<bigint>")
    doc_freq = F.map_from_arrays(F.lit(list(terms)).cast("array<string>"), frequencies)
    idf = 1 + F.ln(F.lit(n_documents) / (doc_freq[F.col("term")] + 1))
    weight = F.sqrt("tf") * idf * idf / F.sqrt("field_length")
    scored = postings.groupBy(key).agg(
        (F.count("*") / len(terms) * F.sum(weight)).alias("score")
    )
    return top_rows(scored, [F.round("score", SCORE_DECIMALS).desc(), key], size)
