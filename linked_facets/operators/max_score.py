"""Top-k retrieval that skips scoring most postings of a query's common terms.

This implements MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995)
with joins. The postings of the highest-weight terms give partial scores, which set a threshold for
entering the top k. Terms whose combined upper bounds fall below it are non-essential: they can't
produce a hit alone, so their postings are only looked up for candidates that could still reach it.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linked_facets.operators.postings import SCORE_DECIMALS
from linked_facets.operators.ranking import top_rows
from linked_facets.sources.scratch import materialize, materialize_observed, release
from linked_facets.sources.store import StoredTable

# A posting's contribution to the score, before applying the term weight.
IMPACT_SQL = "sqrt(tf) / sqrt(field_length)"
# A document within this margin of the lowest-ranked hit may still tie with it after rounding.
_SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


class TermScoringStats(NamedTuple):
    """How many of a term's `doc_freq` postings were scored. Essential terms are scored in full."""

    term: str
    doc_freq: int
    upper_bound: float
    is_essential: bool
    n_scored: int


class RankingResult(NamedTuple):
    """Materialized hits (key, `score`, `rank`) and scoring statistics for each indexed query term."""

    hits: DataFrame
    efforts: list[TermScoringStats]


def rank_with_max_score(
    postings: StoredTable,
    key: str,
    terms: Sequence[str],
    statistics: Mapping[str | None, Row],
    size: int,
) -> RankingResult:
    """Return the same hits as `ranked_search`, pruning by each term's `doc_freq` and `max_impact`."""
    doc_freqs = {
        term: statistics[term].doc_freq for term in terms if term in statistics
    }
    n_documents = statistics[None].doc_freq if doc_freqs else 0
    weights = {
        term: (1 + math.log(n_documents / (n + 1))) ** 2
        for term, n in doc_freqs.items()
    }
    upper_bounds = {
        term: weights[term] * statistics[term].max_impact for term in weights
    }
    rarest_first = sorted(doc_freqs, key=lambda term: (doc_freqs[term], term))

    def compute_score(remaining: Sequence[str] = ()) -> Column:
        """Return the partial score, or its upper bound if the `remaining` terms also match."""
        coord_factor = (F.col("matched") + len(remaining)) / max(len(terms), 1)
        return coord_factor * (
            F.col("weight") + sum(upper_bounds[term] for term in remaining)
        )

    def score_postings(df: DataFrame, selected_terms: Sequence[str]) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for term in selected_terms for item in (term, weights[term]))
        )
        term_score = (
            F.expr(IMPACT_SQL) * weight_map.cast("map<string, double>")[F.col("term")]
        )
        matching = df.where(F.col("term").isin(list(selected_terms)))
        return matching.select(
            key, "term", F.lit(1).alias("matched"), term_score.alias("weight")
        )

    def sum_by_document(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in ("matched", "weight"))
        )

    def can_reach_threshold(remaining: Sequence[str], threshold: float) -> bool:
        return (
            bool(remaining)
            and len(remaining) / len(terms) * sum(map(upper_bounds.get, remaining))
            >= threshold
        )

    partial_scores, threshold, remaining = (
        score_postings(postings.read(), []).drop("term"),
        0.0,
        rarest_first,
    )
    while can_reach_threshold(remaining, threshold):
        term, *remaining = remaining
        previous = partial_scores
        term_scores = score_postings(postings.read(), [term]).drop("term")
        partial_scores = materialize(sum_by_document(previous.unionByName(term_scores)))
        release(previous)
        if remaining:
            top_k = (
                partial_scores.select(compute_score().alias("score"))
                .orderBy(F.desc("score"))
                .limit(size)
            )
            threshold = (
                top_k.selectExpr(f"if(count(*) = {size:d}, min(score), 0)").first()[0]
                - _SCORE_MARGIN
            )

    candidates = partial_scores.where(compute_score(remaining) >= threshold)
    n_scored = dict(doc_freqs)
    if remaining:
        counters = {
            f"n{n}": F.count_if(F.col("term") == term)
            for n, term in enumerate(remaining)
        }
        candidates = materialize(candidates)
        remaining_scores, counts = materialize_observed(
            score_postings(postings.read_keys(candidates), remaining), **counters
        )
        candidates = sum_by_document(
            candidates.unionByName(remaining_scores.drop("term"))
        )
        n_scored.update(zip(remaining, map(counts.get, counters)))
    scored = candidates.select(key, compute_score().alias("score"))
    return RankingResult(
        materialize(
            top_rows(scored, [F.round("score", SCORE_DECIMALS).desc(), key], size)
        ),
        [
            TermScoringStats(
                t, doc_freqs[t], upper_bounds[t], t not in remaining, n_scored[t]
            )
            for t in rarest_first
        ],
    )
