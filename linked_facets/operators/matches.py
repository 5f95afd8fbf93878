"""Filter collections by an arbitrary set of relations, including cyclic ones.

A *match* is a tuple of one document per collection that satisfies all conditions and relations.
Matches can far outnumber documents, so they are counted rather than enumerated.

Each collection is projected to its primary and foreign keys. A table whose join keys all appear in
one other table is aggregated and joined into that parent as counts, and the totals are later
propagated back down the join tree. A cycle such as activity, assay and paper thus becomes one join
on two columns. When no table can be merged this way, the cycle is resolved with `triangle_join`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.facets import explode_distinct_values
from linked_facets.operators.joins import Salting, lookup_join, triangle_join
from linked_facets.operators.selection import Collections, Condition, select
from linked_facets.schema import CollectionSpec, Relation
from linked_facets.sources.scratch import materialize


def count_matches(
    collections: Collections,
    relations: Sequence[Relation],
    conditions: Mapping[CollectionSpec, Sequence[Condition]],
) -> dict[CollectionSpec, DataFrame]:
    """Return, per collection, the key and `n_matches` of each document in at least one match.

    Relations may be given in either direction. Null or dangling foreign keys never match.
    Disconnected groups of collections are filtered and counted independently.
    """
    tables, counts = list(_build_join_tables(collections, relations, conditions)), {}
    while tables:
        tables.sort(key=lambda table: len(table.keys))
        for table in tables:
            others = [other for other in tables if other is not table]
            join_keys = [
                key for key in table.keys if any(key in other.keys for other in others)
            ]
            parent = next(
                (other for other in others if set(join_keys) <= set(other.keys)), None
            )
            if join_keys and parent:
                parent.fold_in(table, join_keys)
            elif not join_keys:
                counts |= table.totals(materialize(table.rows), [])
            else:
                continue
            tables = others
            break
        else:
            tables = _reduce_join_cycle(tables)
    return counts


@dataclass(eq=False)
class _JoinTable:
    """A join tree node with the distinct combinations of `keys`, each named after its collection.

    Attributes:
        specs: The collections whose documents are counted at this node.
        scan: The table before any joins, sampled to detect hot keys.
        folded: The merged child tables and their join keys, indexed by the name of the column that
            holds the child's match count for each row.
    """

    rows: DataFrame
    keys: list[str]
    specs: list[CollectionSpec]
    scan: DataFrame
    folded: dict[str, tuple[_JoinTable, list[str]]] = field(default_factory=dict)
    has_row_per_document: bool = True

    def joined(self, counts: DataFrame, on: list[str]) -> DataFrame:
        """Join the rows to `counts`, salting hot keys by another key column if there is one."""
        salt_columns = [key for key in self.keys if key not in on]
        salting = Salting(self.scan, salt_columns[0]) if salt_columns else None
        return lookup_join(self.rows, counts, on, salting=salting)

    def fold_in(self, child: _JoinTable, on: list[str]) -> None:
        """Keep the rows that have a match in `child`, and add its match count as a column."""
        child.rows = materialize(child.rows)
        count_column = f"_ways_{len(child.specs)}_{'_'.join(child.keys)}"
        child_counts = child.rows.groupBy(*on).agg(
            F.sum(_product(child.folded)).alias(count_column)
        )
        self.rows, self.folded[count_column] = self.joined(child_counts, on), (
            child,
            on,
        )

    def totals(
        self, rows: DataFrame, parent_factors: list[str]
    ) -> dict[CollectionSpec, DataFrame]:
        """Count matches per document for this table and, recursively, its children.

        `parent_factors` names the columns of `rows` that count matches outside this subtree.
        """
        factors = [*self.folded, *parent_factors]
        counts = {}
        for spec in self.specs:
            doc_counts = rows.select(
                F.col(spec.name).alias(spec.key), _product(factors).alias("n")
            )
            doc_counts = (
                doc_counts
                if self.has_row_per_document
                else doc_counts.groupBy(spec.key).sum("n")
            )
            counts[spec] = doc_counts.toDF(spec.key, "n_matches")
        for count_column, (child, on) in self.folded.items():
            outside_count = _product(
                [factor for factor in factors if factor != count_column]
            )
            child_rows = child.joined(
                rows.groupBy(*on).agg(F.sum(outside_count).alias("_outside")), on
            )
            counts |= child.totals(
                materialize(child_rows) if child.folded else child_rows, ["_outside"]
            )
        return counts


def _build_join_tables(
    collections: Collections,
    relations: Sequence[Relation],
    conditions: Mapping[CollectionSpec, Sequence[Condition]],
) -> Iterator[_JoinTable]:
    """Yield a table per collection with its scalar foreign keys, and a bridge table per list key."""
    normalized = (
        link if link.right_key == link.right.key else link.reversed()
        for link in relations
    )
    links = list(dict.fromkeys(normalized))
    endpoints = [(link.left, link.right) for link in links]
    if len(set(endpoints)) < len(endpoints) or any(
        left == right for left, right in endpoints
    ):
        raise ValueError("each relation must lead to a collection of its own")

    def build_table(
        rows: DataFrame, spec: CollectionSpec, outgoing: list[Relation], is_list: bool
    ) -> _JoinTable:
        keys = [spec.name, *(link.right.name for link in outgoing)]
        rows = rows.select(spec.key, *(link.left_key for link in outgoing)).toDF(*keys)
        rows = rows.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        return _JoinTable(rows, keys, [] if is_list else [spec], rows)

    for spec in dict.fromkeys(
        [*conditions, *(spec for pair in endpoints for spec in pair)]
    ):
        outgoing = [
            link for link in links if link.left == spec and not link.left_is_list
        ]
        foreign_keys = [link.left_key for link in outgoing]
        yield build_table(
            select(collections, spec, conditions.get(spec, ()), foreign_keys),
            spec,
            outgoing,
            False,
        )
    for link in (link for link in links if link.left_is_list):
        rows = explode_distinct_values(collections.links(link), link.left_key)
        yield build_table(rows, link.left, [link], True)


def _reduce_join_cycle(tables: list[_JoinTable]) -> list[_JoinTable]:
    """Join three tables that form a triangle, or else shorten a longer cycle by one table."""

    def get_join_keys(pair: tuple[_JoinTable, _JoinTable]) -> list[str]:
        return [key for key in pair[0].keys if key in pair[1].keys]

    def is_triangle(triple: tuple[_JoinTable, ...]) -> bool:
        pair_keys = [get_join_keys(pair) for pair in combinations(triple, 2)]
        return (
            all(len(join_keys) == 1 for join_keys in pair_keys)
            and len(set(map(tuple, pair_keys))) == 3
        )

    if inputs := next(filter(is_triangle, combinations(reversed(tables), 3)), None):
        rows = triangle_join(*(materialize(table.rows) for table in inputs))
    else:
        inputs = next(filter(get_join_keys, combinations(tables, 2)))
        rows = inputs[1].joined(inputs[0].rows, get_join_keys(inputs))
    rows = materialize(rows)
    keys = list(dict.fromkeys(key for table in inputs for key in table.keys))
    specs = [spec for table in inputs for spec in table.specs]
    children = {name: entry for table in inputs for name, entry in table.folded.items()}
    merged = _JoinTable(rows, keys, specs, rows, children, has_row_per_document=False)
    return [merged, *(table for table in tables if table not in inputs)]


def _product(columns: Sequence[str]) -> Column:
    return F.expr(" * ".join(["1L", *(f"`{name}`" for name in columns)]))
