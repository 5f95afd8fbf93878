"""Document selection with conditions that span any number of relations.

    Linked(relation(ACTIVITIES, ASSAYS), [Linked(relation(ASSAYS, TARGETS), [Term(...)])])

A null or dangling link matches no document: it fails `Linked`, and so passes `Not(Linked(...))`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.values import any_of
from linked_facets.operators.filters import Filter
from linked_facets.operators.joins import Salting
from linked_facets.operators.relations import related_filter, with_link_flag
from linked_facets.operators.undeclared import field_names
from linked_facets.schema import CollectionSpec, Relation
from linked_facets.sources.scratch import materialize, release


class Collections(Protocol):
    """A source of typed documents, such as a `Warehouse` or a release's `DerivedCollections`."""

    def documents(
        self, spec: CollectionSpec, fields: Iterable[str] | None = None
    ) -> DataFrame:
        """Return one row per document with its key and `fields` (default: all declared fields)."""

    def links(self, relation: Relation) -> DataFrame:
        """Return the key and link field of the documents on the left side of a relation."""


@dataclass(frozen=True)
class Linked:
    """Matches documents linked to a right-side document that satisfies all of `where`."""

    relation: Relation
    where: Sequence[Condition] = ()


@dataclass(frozen=True)
class AnyOf:
    """Matches documents that satisfy at least one of the conditions."""

    alternatives: Sequence[Condition]


@dataclass(frozen=True)
class Not:
    """Matches documents that do not satisfy the condition."""

    condition: Condition


Condition = Filter | Linked | AnyOf | Not


def select(
    collections: Collections,
    spec: CollectionSpec,
    conditions: Sequence[Condition],
    fields: Iterable[str] = (),
) -> DataFrame:
    """Return the key and `fields` of the documents that match all conditions, without duplicates."""
    output_cols = field_names(spec, fields)
    df = collections.documents(
        spec, [*output_cols, *(f for c in conditions for f in _fields(c))]
    )
    for field_filter in (
        condition for condition in conditions if isinstance(condition, Filter)
    ):
        df = df.where(field_filter.condition(df))
    salting = Salting(df, spec.key)

    def build_predicate(condition: Condition) -> Column:
        """Build a predicate on `df`, adding a flag column to `df` for each link it depends on."""
        nonlocal df
        match condition:
            case Linked(relation):
                flag_col = f"_linked{len(df.columns)}"
                df = with_link_flag(
                    df,
                    _select_linked_keys(collections, condition),
                    relation,
                    flag_col,
                    salting,
                )
                return F.col(flag_col)
            case AnyOf(alternatives):
                return any_of(map(build_predicate, alternatives))
            case Not(negated):
                return ~F.coalesce(build_predicate(negated), F.lit(False))
        return condition.condition(df)

    # Apply top-level `Linked` conditions first, since their semi-joins drop rows early.
    for condition in sorted(
        conditions, key=lambda condition: not isinstance(condition, Linked)
    ):
        match condition:
            case (Linked() as link) | Not(Linked() as link):
                linked_keys, negate = (
                    _select_linked_keys(collections, link),
                    link is not condition,
                )
                df = related_filter(df, linked_keys, link.relation, negate, salting)
            case AnyOf() | Not():
                predicate = build_predicate(condition)
                df = df.where(predicate)
    return df.select(*output_cols)


def filter_relation_chain(
    collections: Collections,
    chain: Sequence[Relation],
    conditions: Mapping[CollectionSpec, Sequence[Condition]],
) -> dict[CollectionSpec, DataFrame]:
    """Filter each collection in a chain of relations to the documents on a complete join path.

    A complete path has one linked document per collection, each matching its conditions. A forward
    and a backward semi-join pass remove all others without computing the full join (Yannakakis,
    "Algorithms for acyclic database schemes", 1981).
    """
    specs = [chain[0].left, *(relation.right for relation in chain)]
    if (
        len(set(specs)) < len(specs)
        or [relation.left for relation in chain] != specs[:-1]
    ):
        raise ValueError(
            "the relations must lead on to new collections; else use count_matches"
        )
    bidirectional_relations = [*chain, *(relation.reversed() for relation in chain)]

    def select_matching(spec: CollectionSpec) -> DataFrame:
        join_keys = [
            relation.left_key
            for relation in bidirectional_relations
            if relation.left == spec
        ]
        return select(collections, spec, conditions.get(spec, ()), join_keys)

    filtered_dfs = {specs[0]: select_matching(specs[0])}
    for relation in chain:
        matched_df = related_filter(
            select_matching(relation.right),
            filtered_dfs[relation.left],
            relation.reversed(),
        )
        filtered_dfs[relation.right] = materialize(matched_df)
    for relation in reversed(chain):
        previous_df = filtered_dfs[relation.left]
        filtered_dfs[relation.left] = materialize(
            related_filter(previous_df, filtered_dfs[relation.right], relation)
        )
        release(previous_df)
    return filtered_dfs


def _select_linked_keys(collections: Collections, link: Linked) -> DataFrame:
    return select(
        collections, link.relation.right, link.where, [link.relation.right_key]
    )


def _fields(condition: Condition) -> Iterator[str]:
    match condition:
        case Linked(relation):
            yield relation.left_key
        case AnyOf(alternatives):
            yield from (
                field for alternative in alternatives for field in _fields(alternative)
            )
        case Not(negated):
            yield from _fields(negated)
        case _:
            yield condition.field
