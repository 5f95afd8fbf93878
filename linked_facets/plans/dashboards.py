"""Dashboards for the five collections, each computed over one filtered selection of documents.

`build_dashboard` returns the panels by name, for published or derived collections and any filters.
The jobs below it apply a saved selection and union the panels into one table, where `key1`, `key2`
and `key3` identify an entry and `n` is its count or, in the result table, its position.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.catalog import (
    ACTIVITIES,
    ASSAYS,
    MOLECULES,
    PAPERS,
    TARGETS,
    relation,
    find_shortest_path,
)
from linked_facets.operators import facets
from linked_facets.operators.filters import Range, Term, exclude
from linked_facets.operators.frames import repartition_for_parallelism, union_all
from linked_facets.operators.ranking import table_page
from linked_facets.operators.selection import (
    AnyOf,
    Collections,
    Condition,
    Linked,
    Not,
    select,
)
from linked_facets.plans.charts import (
    CLOUD_SIZE,
    DONUT_SIZES,
    FACET_SIZE,
    MEASURE_COLUMNS,
    TYPE_AXIS_SIZE,
)
from linked_facets.plans.listings import with_target_links
from linked_facets.plans.published import open_collections
from linked_facets.schema import CollectionSpec, Field, FieldType
from linked_facets.session import run_concurrently
from linked_facets.sources.release import Source
from linked_facets.sources.scratch import materialize
from linked_facets.sources.warehouse import Warehouse

TABLE_SIZE = 50

Filters = Mapping[CollectionSpec, Sequence[Condition]]


@dataclass(frozen=True)
class ResultTableConfig:
    """Columns, sort order and pagination of a dashboard's result table. Pages are 1-based.

    `sort` lists field names, with a leading '-' for descending order. Nulls sort last, and ties are
    broken by key.
    """

    columns: Sequence[str] = ()
    sort: Sequence[str] = ()
    page: int = 1
    size: int = TABLE_SIZE

    @property
    def fields(self) -> list[str]:
        """Return the fields used for display or sorting."""
        return [*self.columns, *(name.removeprefix("-") for name in self.sort)]

    def rows(self, selection: DataFrame, key: str) -> DataFrame:
        """Return the key, `position` and display columns of the documents on the page."""
        sort_order = [
            F.desc_nulls_last(name[1:]) if name[0] == "-" else F.asc_nulls_last(name)
            for name in self.sort
        ]
        return table_page(
            selection,
            key,
            self.columns,
            sort_order,
            (self.page - 1) * self.size,
            self.size,
        )


# External URL columns that the targets table can display in addition to the target fields.
_URL_COLUMNS = ("registry_url", "protein_url")
DEFAULT_TABLES = {
    ACTIVITIES: ResultTableConfig([], ["standard_value"]),
    ASSAYS: ResultTableConfig([], ["-confidence_score"]),
    MOLECULES: ResultTableConfig([], ["pref_name"]),
    PAPERS: ResultTableConfig(["title"], ["-year"]),
    TARGETS: ResultTableConfig(_URL_COLUMNS, ["pref_name"]),
}
# Columns displayed by `dashboard_result_tables`.
DETAILED_COLUMNS = {
    ACTIVITIES: ("standard_value", "standard_type", "standard_units"),
    ASSAYS: ("confidence_score", "assay_organism", "description"),
    MOLECULES: ("full_mwt", "pref_name", "synonyms"),
    PAPERS: ("year", "journal", "title"),
    TARGETS: ("target_type", "pref_name", "synonyms"),
}


@dataclass(frozen=True)
class Panel:
    """The rows of one chart, with the names of its key, measure and detail columns."""

    rows: DataFrame
    keys: Sequence[str] = ()
    measure: str = "n"
    details: Sequence[str] = ()


def build_dashboard(
    collections: Collections,
    spec: CollectionSpec,
    filters: Filters,
    table: ResultTableConfig | None = None,
    top_values: Sequence[str] = (),
) -> dict[str, Panel]:
    """Build the panels of a collection's dashboard from a selection that is materialized once.

    Filters on another collection propagate along the shortest relation path: a document is selected
    only if it links to one that matches them. An empty filter list only requires that a link
    exists. For a different path, OR or negation, use `build_path_condition`, `AnyOf` and `Not` in
    the collection's own filters.

    Each field in `top_values` adds a panel of the same name with its most frequent values.
    Undeclared fields can be charted, displayed and filtered on like any other field.
    """
    build_panels, chart_fields = _LAYOUTS[spec]
    table = table or DEFAULT_TABLES[spec]
    conditions = list(filters.get(spec, ()))
    for other_spec in (other_spec for other_spec in filters if other_spec != spec):
        path = [spec, *(link.right for link in find_shortest_path(spec, other_spec))]
        conditions.append(build_path_condition(path, *filters[other_spec]))

    fields = [
        *chart_fields.split(),
        *top_values,
        *(name for name in table.fields if name not in _URL_COLUMNS),
    ]
    selection = materialize(select(collections, spec, conditions, fields))
    page_df = table.rows(
        with_target_links(selection) if spec == TARGETS else selection, spec.key
    )
    panels = build_panels(selection) | {
        "table": Panel(page_df, [spec.key], "position", table.columns)
    }
    for field in top_values:
        panels[field] = Panel(facets.terms_facet(selection, field, FACET_SIZE), [field])
    return panels


def build_path_condition(
    path: Sequence[CollectionSpec], *conditions: Condition
) -> Linked:
    """Build a condition on the first collection in `path` from `conditions` on the last.

    A document matches if it links, along the path, to a document that meets the conditions.
    """
    for left, right in reversed(list(pairwise(path))):
        conditions = (Linked(relation(left, right), conditions),)
    return conditions[0]


def stack_panels(panels: Mapping[str, Panel]) -> DataFrame:
    """Union all panels, filling unused keys with empty strings and missing details with nulls."""
    n_keys = max(len(panel.keys) for panel in panels.values())

    def normalize_panel(name: str, panel: Panel) -> DataFrame:
        key_exprs = [f"string({key})" for key in panel.keys] + ["''"] * (
            n_keys - len(panel.keys)
        )
        aliased_keys = (f"{key} AS key{i}" for i, key in enumerate(key_exprs, 1))
        return panel.rows.selectExpr(
            f"'{name}' AS panel", *aliased_keys, f"{panel.measure} AS n", *panel.details
        )

    return union_all(
        (normalize_panel(name, panel) for name, panel in panels.items()),
        fill_missing=True,
    )


def targets_dashboard(
    spark: SparkSession, source: Source | Warehouse, min_confidence: int = 7
) -> DataFrame:
    """Compute the targets dashboard for targets referenced by high-confidence assays."""
    return _build_saved_dashboard(
        spark, source, TARGETS, {ASSAYS: [Range("confidence_score", min_confidence)]}
    )


def molecules_dashboard(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Compute the molecules dashboard for molecules flagged as therapeutic."""
    return _build_saved_dashboard(
        spark, source, MOLECULES, {MOLECULES: [Term("therapeutic_flag", [1])]}
    )


def papers_dashboard(
    spark: SparkSession,
    source: Source | Warehouse,
    since: date = date(2005, 1, 1),
    until: date = date(2020, 12, 31),
) -> DataFrame:
    """Compute the papers dashboard for papers in a date range that have linked activities."""
    return _build_saved_dashboard(
        spark, source, PAPERS, {PAPERS: [Range("year", since, until)], ACTIVITIES: []}
    )


def assays_dashboard(
    spark: SparkSession, source: Source | Warehouse, target_type: str = "SINGLE PROTEIN"
) -> DataFrame:
    """Compute the assays dashboard for assays on targets of the given type."""
    return _build_saved_dashboard(
        spark, source, ASSAYS, {TARGETS: [Term("target_type", [target_type])]}
    )


def activities_dashboard(
    spark: SparkSession, source: Source | Warehouse, assay_type: str = "B"
) -> DataFrame:
    """Compute the activities dashboard for therapeutic molecules in assays of the given type.

    Activities flagged as inactive are excluded.
    """
    filters = {
        ACTIVITIES: [exclude(Term("inactive", [True]))],
        MOLECULES: [Term("therapeutic_flag", [1])],
        ASSAYS: [Term("assay_type", [assay_type])],
    }
    return _build_saved_dashboard(spark, source, ACTIVITIES, filters)


def multi_hop_dashboard(
    spark: SparkSession,
    source: Source | Warehouse,
    target_type: str = "SINGLE PROTEIN",
    since: date = date(2010, 1, 1),
    excluded_doc_type: str = "PATENT",
) -> DataFrame:
    """Compute the activities dashboard filtered by target type, two hops away.

    An activity must belong to a therapeutic molecule or to an assay from a recent paper, and its
    own paper must not be of the excluded type.
    """
    is_therapeutic = build_path_condition(
        [ACTIVITIES, MOLECULES], Term("therapeutic_flag", [1])
    )
    conditions = [
        build_path_condition(
            [ACTIVITIES, ASSAYS, TARGETS], Term("target_type", [target_type])
        ),
        AnyOf(
            [
                is_therapeutic,
                build_path_condition(
                    [ACTIVITIES, ASSAYS, PAPERS], Range("year", since)
                ),
            ]
        ),
        Not(
            build_path_condition(
                [ACTIVITIES, PAPERS], Term("doc_type", [excluded_doc_type])
            )
        ),
    ]
    return _build_saved_dashboard(spark, source, ACTIVITIES, {ACTIVITIES: conditions})


def dashboard_result_tables(
    spark: SparkSession, source: Source | Warehouse, depth: float = 0.5
) -> DataFrame:
    """Fetch one page of each collection's result table, at the fraction `depth` of its rows.

    Each table has the `DETAILED_COLUMNS`, sorted by the first descending and then by the second.
    The result has one row per cell, with numbers and years in `number_value` and text in
    `text_values`.
    """
    collections = open_collections(spark, source)

    def get_page_cells(spec: CollectionSpec) -> DataFrame:
        columns = DETAILED_COLUMNS[spec]
        documents = collections.documents(spec, columns)
        table = ResultTableConfig(columns, [f"-{columns[0]}", columns[1]])
        n_total = documents.count()
        table = replace(table, page=max(math.ceil(n_total * depth / table.size), 1))
        cells_sql = ", ".join(
            _cell(field) for field in spec.fields if field.name in columns
        )
        return table.rows(documents, spec.key).selectExpr(
            f"'{spec.name}' AS collection",
            f"{spec.key} AS doc_key",
            "position",
            f"{n_total}L AS n_total",
            f"inline(array({cells_sql}))",
        )

    return union_all(run_concurrently(spark, get_page_cells, DETAILED_COLUMNS)).select(
        "collection",
        "doc_key",
        "field",
        "position",
        "n_total",
        "number_value",
        "text_values",
    )


def _cell(field: Field) -> str:
    number_sql = "NULL"
    text_sql = "CAST(NULL AS array<string>)"
    if field.type.is_text:
        text_sql = (
            field.name
            if field.is_list
            else f"nvl2({field.name}, array({field.name}), NULL)"
        )
    else:
        number_sql = (
            f"year({field.name})" if field.type is FieldType.YEAR else field.name
        )
    values_sql = f"double({number_sql}) AS number_value, {text_sql} AS text_values"
    return f"struct('{field.name}' AS field, {values_sql})"


def _build_saved_dashboard(
    spark: SparkSession,
    source: Source | Warehouse,
    spec: CollectionSpec,
    filters: Filters,
) -> DataFrame:
    return stack_panels(build_dashboard(open_collections(spark, source), spec, filters))


def _target_panels(targets: DataFrame) -> dict[str, Panel]:
    return {
        "total": _total_panel(targets),
        "organism": _top_values_panel(targets, "organism", FACET_SIZE),
        "heatmap": _heatmap_panel(
            targets, "organism", "target_type", (FACET_SIZE, TYPE_AXIS_SIZE)
        ),
    }


def _molecule_panels(molecules: DataFrame) -> dict[str, Panel]:
    panels = {
        "total": _total_panel(molecules),
        "heatmap": _heatmap_panel(
            molecules, "molecule_type", "efo_term", (TYPE_AXIS_SIZE, FACET_SIZE)
        ),
    }
    for name, parent_field in [
        ("phase", "max_phase_for_ind"),
        ("source", "src_short_name"),
    ]:
        panels[name] = _top_values_panel(molecules, parent_field, DONUT_SIZES[0])
        indications = facets.nested_facet(
            molecules, parent_field, "efo_term", DONUT_SIZES
        )
        panels[f"{name}_indication"] = Panel(indications, [parent_field, "efo_term"])
    return panels


def _paper_panels(papers: DataFrame) -> dict[str, Panel]:
    return {
        "total": _total_panel(papers),
        "title_cloud": _word_cloud_panel(papers, "title"),
        "abstract_cloud": _word_cloud_panel(papers, "abstract"),
    }


def _assay_panels(assays: DataFrame) -> dict[str, Panel]:
    group_columns = ["assay_type", "assay_tissue"]
    confidence_shares = facets.percent_facet(assays, group_columns, "confidence_score")
    return {
        "total": _total_panel(assays),
        "organism": _top_values_panel(assays, "assay_organism", FACET_SIZE),
        "type_cloud": _top_values_panel(assays, "assay_desc", FACET_SIZE),
        "description_cloud": _word_cloud_panel(assays, "description"),
        "confidence": Panel(
            confidence_shares, [*group_columns, "confidence_score"], details=["share"]
        ),
    }


def _activity_panels(activities: DataFrame) -> dict[str, Panel]:
    box_stats = facets.box_plot(activities, "standard_value", MEASURE_COLUMNS)
    return {
        "total": _total_panel(activities),
        "box": Panel(
            box_stats,
            MEASURE_COLUMNS,
            details=["min_value", *facets.QUARTILES, "max_value"],
        ),
    }


def _total_panel(selection: DataFrame) -> Panel:
    return Panel(selection.selectExpr("count(*) AS n"))


def _top_values_panel(selection: DataFrame, field: str, size: int) -> Panel:
    return Panel(facets.terms_facet(selection, field, size), [field])


def _heatmap_panel(
    selection: DataFrame, x_field: str, y_field: str, sizes: tuple[int, int]
) -> Panel:
    return Panel(facets.heatmap(selection, x_field, y_field, sizes), [x_field, y_field])


def _word_cloud_panel(selection: DataFrame, field: str) -> Panel:
    return Panel(
        facets.word_cloud(repartition_for_parallelism(selection), field, CLOUD_SIZE),
        ["term"],
    )


# Maps each collection to its panel builder and the space-separated fields that its panels read.
_LAYOUTS = {
    ACTIVITIES: (_activity_panels, "standard_type standard_units standard_value"),
    ASSAYS: (
        _assay_panels,
        "assay_type assay_desc description confidence_score assay_organism assay_tissue",
    ),
    MOLECULES: (
        _molecule_panels,
        "molecule_type max_phase_for_ind efo_term src_short_name",
    ),
    PAPERS: (_paper_panels, "title abstract"),
    TARGETS: (_target_panels, "organism target_type public_id accession"),
}
