"""Saved search filters: term, range, full-text match, phrase and exists.

A filter evaluates to false on a null field, and to true on an array field if any element matches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from linked_facets.functions import text
from linked_facets.functions.values import all_of, any_of, bind
from linked_facets.operators.frames import with_column_no_pushdown


@dataclass(frozen=True)
class Filter(ABC):
    """Base class for a predicate on a single field."""

    field: str

    @abstractmethod
    def condition(self, df: DataFrame) -> Column:
        """Return the predicate for the rows of `df`. A null result is treated as false."""


@dataclass(frozen=True)
class Exists(Filter):
    """Matches rows where the field has a non-null value."""

    def condition(self, df: DataFrame) -> Column:
        if isinstance(df.schema[self.field].dataType, ArrayType):
            return F.exists(self.field, lambda value: F.isnotnull(value))
        return F.isnotnull(self.field)


@dataclass(frozen=True)
class Term(Filter):
    """Matches any of the values exactly, including case, accents and whitespace."""

    values: Sequence[Any]

    def condition(self, df: DataFrame) -> Column:
        values = [self.values] if isinstance(self.values, str) else list(self.values)
        if isinstance(df.schema[self.field].dataType, ArrayType):
            return F.exists(self.field, lambda value: value.isin(values))
        return F.col(self.field).isin(values)


@dataclass(frozen=True)
class Range(Filter):
    """Matches values between two bounds, each optional and possibly exclusive. NaN never matches."""

    low: Any = None
    high: Any = None
    include_low: bool = True
    include_high: bool = True

    def condition(self, df: DataFrame) -> Column:
        data_type = df.schema[self.field].dataType
        is_array = isinstance(data_type, ArrayType)
        value_type = data_type.elementType if is_array else data_type

        def in_range(value: Column) -> Column:
            is_float = isinstance(value_type, DoubleType | FloatType)
            conditions = (
                [F.isnotnull(value), ~F.isnan(value)]
                if is_float
                else [F.isnotnull(value)]
            )
            if self.low is not None:
                conditions.append(
                    value >= self.low if self.include_low else value > self.low
                )
            if self.high is not None:
                conditions.append(
                    value <= self.high if self.include_high else value < self.high
                )
            return all_of(conditions)

        return (
            F.exists(self.field, in_range) if is_array else in_range(F.col(self.field))
        )


@dataclass(frozen=True)
class Match(Filter):
    """Matches text containing any or all query terms. A query without terms matches nothing."""

    query: str
    operator: Literal["any", "all"] = "any"
    analyzer: text.Analyzer = text.english

    def __post_init__(self):
        if self.operator not in ("any", "all"):
            raise ValueError(
                f"the operator must be 'any' or 'all', not {self.operator!r}"
            )

    def condition(self, df: DataFrame) -> Column:
        terms = text.get_query_terms(df.sparkSession, self.query, self.analyzer)
        if self.operator == "all" and terms:
            is_match = _count_matched_terms(self.field, terms, self.analyzer) == len(
                terms
            )
        else:
            is_match = F.exists(
                self.analyzer(self.field), lambda term: term.isin(terms)
            )
        return self.quick_test(terms) & is_match

    def quick_test(self, terms: Sequence[str]) -> Column:
        """Return a cheap prefilter that skips text analysis and has no false negatives."""
        combine = all_of if self.operator == "all" else any_of
        return combine(text.may_contain_term(self.field, term) for term in terms)


@dataclass(frozen=True)
class Phrase(Filter):
    """Matches the phrase's terms at the same relative positions. Stop words match any word."""

    phrase: str
    analyzer: text.Analyzer = text.english

    def condition(self, df: DataFrame) -> Column:
        return F.size(self.starts(df)) > 0

    def starts(self, df: DataFrame) -> Column:
        """Return the position of the first term of each occurrence, or null or empty if none."""
        query_tokens = text.analyze_query(df.sparkSession, self.phrase, self.analyzer)
        term_offsets = [
            (offset, term)
            for offset, term in enumerate(query_tokens)
            if term is not None
        ]
        if not term_offsets:
            return F.lit(None).cast("array<int>")
        first_offset = term_offsets[0][0]

        def find_occurrences(tokens: Column) -> Column:
            def match_at(_: Column, position: Column) -> Column:
                matches = (
                    F.get(tokens, position + (offset - first_offset)) == term
                    for offset, term in term_offsets
                )
                return F.when(all_of(matches), position)

            return F.array_compact(F.transform(tokens, match_at))

        is_candidate = all_of(
            text.may_contain_term(self.field, term) for _, term in term_offsets
        )
        return F.when(is_candidate, bind(self.analyzer(self.field), find_occurrences))


@dataclass(frozen=True)
class _Negation(Filter):
    negated: Filter

    def condition(self, df: DataFrame) -> Column:
        return ~F.coalesce(self.negated.condition(df), F.lit(False))


def exclude(negated: Filter) -> Filter:
    """Negate a filter. The result also matches rows where the field is null."""
    return _Negation(negated.field, negated)


def bool_filter(
    df: DataFrame,
    must: Sequence[Filter] = (),
    should: Sequence[Filter] = (),
    must_not: Sequence[Filter] = (),
) -> DataFrame:
    """Keep rows matching all of `must`, none of `must_not` and, if given, any of `should`."""
    conditions = [clause.condition(df) for clause in (*must, *map(exclude, must_not))]
    if should:
        conditions.append(any_of(clause.condition(df) for clause in should))
    return df.where(all_of(conditions)) if conditions else df


def term_filter(df: DataFrame, field: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows that match a `Term` filter."""
    return bool_filter(df, [Term(field, values)])


def range_filter(
    df: DataFrame, field: str, low: Any = None, high: Any = None, **kwargs
) -> DataFrame:
    """Keep rows that match a `Range` filter."""
    return bool_filter(df, [Range(field, low, high, **kwargs)])


def text_match(
    df: DataFrame,
    field: str,
    query: str,
    operator: Literal["any", "all"] = "any",
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Keep rows that satisfy a `Match` filter, adding `n_matched` and `matches_all`."""
    match_filter = Match(field, query, operator, analyzer)
    terms = text.get_query_terms(df.sparkSession, query, analyzer)
    candidates = df.where(match_filter.quick_test(terms))
    with_counts = with_column_no_pushdown(
        candidates, "n_matched", _count_matched_terms(field, terms, analyzer)
    )
    matches = with_counts.where("n_matched > 0").selectExpr(
        "*", f"n_matched = {len(terms)} matches_all"
    )
    return matches.where("matches_all") if operator == "all" else matches


def phrase_match(
    df: DataFrame, field: str, phrase: str, analyzer: text.Analyzer = text.english
) -> DataFrame:
    """Keep rows that match a `Phrase` filter, adding `n_occurrences` and `first_position`."""
    with_positions = with_column_no_pushdown(
        df, "_starts", Phrase(field, phrase, analyzer).starts(df)
    )
    return with_positions.where("size(_starts) > 0").select(
        *df.columns,
        F.expr("bigint(size(_starts)) AS n_occurrences"),
        F.expr("bigint(array_min(_starts)) AS first_position"),
    )


def _count_matched_terms(
    field: str, terms: list[str], analyzer: text.Analyzer
) -> Column:
    """Count how many of `terms` occur in the analyzed field."""

    def count_matches(tokens: Column) -> Column:
        indicators = (
            F.when(F.array_contains(tokens, term), 1).otherwise(0) for term in terms
        )
        return sum(indicators, F.lit(0).cast("bigint"))

    return bind(analyzer(field), count_matches)
