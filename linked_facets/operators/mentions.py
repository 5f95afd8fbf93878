"""Dictionary-based entity matching across all texts, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.frames import with_column_no_pushdown
from linked_facets.operators.joins import (
    PAIRS_PER_TILE,
    Salting,
    lookup_join,
    tiled_join,
)
from linked_facets.sources.scratch import materialize


def find_mentions(
    texts: DataFrame,
    key: str,
    field: str,
    names: DataFrame,
    entity_key: str,
    name_column: str,
    analyzer: text.Analyzer = text.english,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return `n_mentions` per text and entity: the number of positions where any of its names start.

    Names match as phrases. The dictionary can be arbitrarily large, and thousands of names may
    start with the same common word, so tokens are never joined directly to names. Instead, each
    name is reduced to its `shape`, the relative offsets of its terms, which has low cardinality.
    At each candidate start position, the terms at each shape's offsets are combined into a phrase,
    which is then used as the join key.
    """
    dictionary = materialize(
        _build_name_dictionary(names, entity_key, name_column, analyzer)
    )
    shapes_by_term = dictionary.groupBy("term").agg(
        F.expr("collect_set(shape) AS shapes")
    )
    analyzed = materialize(
        texts.where(F.isnotnull(field)).select(key, analyzer(field).alias("slots"))
    )

    tokens = analyzed.selectExpr(f"`{key}`", "posexplode(slots) AS (start, term)")
    candidate_starts = (
        lookup_join(tokens, shapes_by_term, "term", salting=Salting(tokens, key))
        .groupBy(key)
        .agg(F.expr("collect_list(struct(start, shapes)) AS openings"))
    )
    phrases_sql = f"transform(o.shapes, shape -> struct(o.start, {_phrase_sql('o.start')} AS phrase))"
    candidates = analyzed.join(candidate_starts, key).selectExpr(
        f"`{key}`", f"inline(flatten(transform(openings, o -> {phrases_sql})))"
    )
    # Aggregate start positions first, so that a name shared by many entities is joined once per text.
    phrase_starts = materialize(
        candidates.groupBy(key, "phrase").agg(F.collect_list("start").alias("starts"))
    )
    mentions = tiled_join(
        phrase_starts, dictionary.select("phrase", entity_key), "phrase", pairs_per_tile
    )
    return mentions.groupBy(key, entity_key).agg(
        F.expr(
            "bigint(size(array_distinct(flatten(collect_list(starts))))) AS n_mentions"
        )
    )


def _phrase_sql(start: str) -> str:
    """Return SQL that encodes the `slots` terms at the `shape` offsets, e.g. '0 inhibitor 2 kinase'."""
    offset_terms = f"transform(shape, at -> concat(at, ' ', get(slots, {start} + at)))"
    return f"array_join({offset_terms}, ' ', '-')"


def _build_name_dictionary(
    names: DataFrame, entity_key: str, name_column: str, analyzer: text.Analyzer
) -> DataFrame:
    """Return the first `term`, `shape` and `phrase` of each distinct name that has any terms."""
    analyzed = with_column_no_pushdown(
        names.select(entity_key, name_column), "slots", analyzer(name_column)
    )
    with_positions = analyzed.withColumn(
        "places", text.term_positions("slots").cast("array<int>")
    )
    return (
        with_positions.where("size(places) > 0")
        .selectExpr("*", "get(places, 0) AS start")
        .selectExpr("*", "transform(places, place -> place - start) AS shape")
        .selectExpr(
            f"`{entity_key}`",
            "get(slots, start) AS term",
            "shape",
            f"{_phrase_sql('start')} AS phrase",
        )
        .distinct()
    )
