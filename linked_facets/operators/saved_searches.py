"""Batch evaluation of a table of saved searches, with one scan per collection.

A search is a row with a `collection` and three filter lists (clauses). A hit matches all of `must`,
none of `must_not` and, if non-empty, one of `should`. A filter is a `FILTER_TYPE` whose `test` is:

    term     the field has one of `values`; for a text field these are terms and are not analyzed
    match    the text field has one of the terms in `values`, after applying the field's analyzer
    range    the field has a number or year from `low` to `high`; a null bound is unbounded, and
             `low_open` or `high_open` makes a bound exclusive; all are compared as doubles
    exists   the field has a value

Fields outside the mapping are looked up in a document's undeclared values. A filter with an
unknown field or test matches no documents, so one invalid search cannot fail the others.

The searches are indexed rather than the documents. Both are described by *features* (the `fact` and
`facts` columns), such as "this field has that value". Each search is indexed by the features of one
requirement, the one shared by the fewest other searches, and an equi-join on those features yields
its candidate documents. Candidates are verified by counting the remaining filters that match in
each clause. A document carries only the features needed for verification, so a long text that
matches many searches is not copied for each of them.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions.text import ANALYZERS
from linked_facets.functions.values import literal
from linked_facets.operators.frames import repartition_for_parallelism, union_all
from linked_facets.operators.joins import Salting, fits_broadcast, lookup_join
from linked_facets.operators.selection import Collections
from linked_facets.operators.undeclared import UNDECLARED
from linked_facets.schema import CollectionSpec, FieldType
from linked_facets.session import run_concurrently
from linked_facets.sources.scratch import materialize, materialize_observed

FILTER_TYPE = (
    "struct<field string, test string, values array<string>, "
    "low double, high double, low_open boolean, high_open boolean>"
)
FILTER_KINDS = ("term", "match", "range", "exists")
CLAUSE_TYPES = ("must", "should", "must_not")
SEARCH_SCHEMA = ", ".join(
    ["collection string", *(f"{n} array<{FILTER_TYPE}>" for n in CLAUSE_TYPES)]
)

# Numbers are bucketed on a log scale, with this many buckets per factor of e. A range is indexed by
# the two or three buckets that cover it, at the level where a bucket is about as wide as the range.
BUCKETS_PER_LOG_UNIT = 1 << 20

# The feature that every document has, used to index searches without any requirement.
_MATCH_ALL_SQL = "'any'"
_IS, _EXISTS = "'is'", "'exists'"


class _RequiredFeatures(NamedTuple):
    """Bitmasks of the document features that the searches require.

    Attributes:
        levels: The bucket levels at which ranges are indexed.
        filed: The positions in `_filterable_columns` of the columns that searches are indexed by.
        checked_levels, checked: The same for the features used to verify a candidate.
    """

    levels: int
    filed: int
    checked_levels: int
    checked: int


def with_hit_counts(
    searches: DataFrame, collections: Collections, specs: Sequence[CollectionSpec]
) -> DataFrame:
    """Add each search's hit count as `hits` and its lowest hit key as `first_key` (null if none).

    Other columns are passed through. Duplicate searches keep their own rows, a null clause is
    treated as empty, and a search whose collection is not in `specs` has no hits.
    """
    collection_names = [spec.name for spec in specs]
    searches_with_id, metrics = materialize_observed(
        searches.withColumn("_search", F.monotonically_increasing_id()),
        used=F.collect_set(
            F.when(F.col("collection").isin(collection_names), F.col("collection"))
        ),
    )

    def count_hits(spec: CollectionSpec) -> DataFrame:
        hits = search_hits(searches_with_id, "_search", collections, spec).groupBy(
            "_search"
        )
        return hits.agg(F.count("*").alias("hits"), F.min(spec.key).alias("first_key"))

    used_specs = [spec for spec in specs if spec.name in metrics["used"]] or specs[:1]
    hit_counts = union_all(
        run_concurrently(searches.sparkSession, count_hits, used_specs)
    )
    joined_df = searches_with_id.drop("hits", "first_key").join(
        hit_counts, "_search", "left"
    )
    return joined_df.fillna(0, ["hits"]).drop("_search")


def search_hits(
    searches: DataFrame, id_col: str, collections: Collections, spec: CollectionSpec
) -> DataFrame:
    """Return the search ID and document key of each hit for the searches of one collection.

    `searches` must be materialized and `id_col` unique. If the searches can be broadcast, no
    document is shuffled. Otherwise each is shuffled once, and its exploded features carry only its key.
    """
    collection_searches = searches.where(F.col("collection") == spec.name).select(
        F.col(id_col).alias("search"), *CLAUSE_TYPES
    )
    columns_by_kind = {
        kind: F.expr(f"collect_set(if(test = '{kind}', `column`, NULL))")
        for kind in FILTER_KINDS
    }
    filters, columns_by_kind = materialize_observed(
        _explode_filters(collection_searches, spec), **columns_by_kind
    )
    feature_masks = {
        name: F.expr(f"nvl(bit_or({name}), 0)") for name in _RequiredFeatures._fields
    }
    index, feature_masks = materialize_observed(
        _index(collection_searches, filters), **feature_masks
    )
    postings = index.selectExpr(
        "posexplode(filed_under) AS (n_earlier, fact)", "search"
    )
    residual_filters = index.select("search", "rivals", *CLAUSE_TYPES)

    rows = collections.documents(
        spec, [name for names in columns_by_kind.values() for name in names]
    )
    documents = _extract_document_features(
        repartition_for_parallelism(rows, spec.key),
        spec,
        columns_by_kind,
        _RequiredFeatures(**feature_masks),
    )
    if fits_broadcast(index):
        # With a plain `explode`, Spark would compute all features again to filter out empty arrays.
        features = documents.withColumn("fact", F.explode_outer("facts"))
        candidates = features.join(F.broadcast(postings), "fact").join(
            F.broadcast(residual_filters), "search"
        )
    else:
        documents = materialize(documents)
        features = documents.selectExpr("key", "explode(facts) AS fact")
        postings_with_filters = lookup_join(postings, residual_filters, "search")
        pairs = lookup_join(
            features, postings_with_filters, "fact", salting=Salting(features, "key")
        )
        candidates = lookup_join(pairs, documents.drop("facts"), "key")

    in_range = "n.value >= f.low AND n.value <= f.high AND NOT array_contains(f.left_out, n.value)"
    range_matches = f"exists(numbers, n -> n.field = f.field AND {in_range})"
    filter_matches = (
        f"if(f.is_range, {range_matches}, arrays_overlap(f.facts, carried))"
    )
    match_counts = {
        name: f"size(filter({name}, f -> {filter_matches}))" for name in CLAUSE_TYPES
    }
    hits = candidates.where(
        # Deduplicate: if a document joins a search on several features, keep only the first.
        "(n_earlier = 0 OR arrays_overlap(slice(rivals, 1, n_earlier), carried) IS NOT TRUE) "
        f"AND {match_counts['must']} = size(must) AND {match_counts['must_not']} = 0 "
        f"AND {match_counts['should']} >= least(size(should), 1)"
    )
    return hits.select(F.col("search").alias(id_col), F.col("key").alias(spec.key))


def _explode_filters(searches: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Return one row per filter with its `search`, clause (`list`), position (`place`) and `facts`.

    A document needs at least one of the features in `facts` to match the filter.
    """
    clauses = searches.unpivot("search", list(CLAUSE_TYPES), "list", "filters")
    column = F.when(F.col("field").isin(spec.names), F.col("field")).otherwise(
        UNDECLARED
    )
    single_valued_fields = [
        f.name for f in spec.fields if not f.is_list and f.type not in ANALYZERS
    ]
    filters = (
        clauses.selectExpr("search", "list", "posexplode(filters) AS (place, filter)")
        .select("search", "list", "place", "filter.*")
        .withColumn("text", F.array_join("values", " "))
    )

    def has_type_sql(*types: FieldType) -> str:
        names = (literal(field.name) for field in spec.fields if field.type in types)
        return f"field IN ({', '.join(names) or 'NULL'})"

    values = F.when(F.expr("test = 'term'"), F.col("values"))
    for field_type, analyzer in ANALYZERS.items():
        values = values.when(
            F.expr(f"test = 'match' AND {has_type_sql(field_type)}"), analyzer("text")
        )
    canonical_sql = " ".join(
        f"WHEN {has_type_sql(field_type)} THEN array({_canonical_value_sql(f'try_cast(v AS {field_type.source_sql})', field_type)})"
        for field_type in FieldType
    )
    # Undeclared fields are untyped, so match the value both as a string and as a number.
    untyped_sql = (
        f"array(v, {_canonical_value_sql('try_cast(v AS double)', FieldType.DOUBLE)})"
    )
    canonical_sql = f"CASE {canonical_sql} ELSE {untyped_sql} END"
    canonical_values = (
        f"array_compact(flatten(transform(`values`, v -> {canonical_sql})))"
    )
    buckets_sql = (
        "sequence(shiftright(first, level), shiftright(greatest(last, first), level))"
    )
    features_sql = f"""CASE test
        WHEN 'range' THEN transform({buckets_sql}, cell -> {_feature_sql("level", "field", "cell")})
        WHEN 'exists' THEN array({_feature_sql(_EXISTS, "field")})
        ELSE transform({canonical_values}, v -> {_feature_sql(_IS, "field", "v")}) END"""
    normalized_filters = filters.withColumns(
        {
            "values": values,
            "column": column,
            "slot": (
                F.array_position(F.lit(_filterable_columns(spec)), column) - 1
            ).cast("int"),
            "is_single": F.col("field").isin(single_valued_fields),
            "left_out": F.expr(
                "array(if(low_open, low, NULL), if(high_open, high, NULL))"
            ),
            "low": F.expr("nvl(low, double('-inf'))"),
            "high": F.expr("nvl(high, double('inf'))"),
        }
    )
    bucketed_filters = normalized_filters.selectExpr(
        "*",
        f"{_range_bucket_sql('low')} AS first",
        f"{_range_bucket_sql('high')} AS last",
        "if(test = 'range', int(log2(greatest(last - first, 1))), NULL) AS level",
    )
    return bucketed_filters.selectExpr(
        *"search list place field `column` slot is_single test low high level".split(),
        "test <=> 'range' AS is_range",
        "array_compact(left_out) AS left_out",
        f"nvl(array_compact({features_sql}), array()) AS facts",
    )


def _index(searches: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per search with its index features, residual filters and `_RequiredFeatures`.

    The index features (`filed_under`) come from one requirement: a single `must` filter, the whole
    `should` clause, or match-all as a fallback. `rivals` holds those that can occur in a document
    together with a later one, and is used to deduplicate hits.
    """
    requirement_features = filters.where("list <> 'must_not'").selectExpr(
        "search",
        "if(list = 'must', place, -1) AS requirement",
        "int(test <=> 'exists') AS breadth",
        *"place slot is_single level".split(),
        "explode_outer(facts) AS fact",
    )
    feature_counts = requirement_features.groupBy("fact").count()
    fallback = searches.selectExpr(
        "search", "-2 AS requirement", "2 AS breadth", f"{_MATCH_ALL_SQL} AS fact"
    )
    requirements = (
        union_all(
            [
                lookup_join(requirement_features, feature_counts, "fact", "left"),
                fallback,
            ],
            fill_missing=True,
        )
        .groupBy("search", "requirement")
        .agg(
            F.expr("struct(max(breadth), sum(count), requirement) AS cost"),
            F.expr(
                "sort_array(collect_set(nvl2(fact, struct(slot, fact, level), NULL))) filing"
            ),
            F.expr("min(place) = max(place) AND every(is_single) AS is_exclusive"),
            F.expr("bit_or(shiftleft(1L, slot)) AS filed"),
            F.expr("bit_or(shiftleft(1L, level)) AS levels"),
        )
    )
    requirement_struct = "struct(requirement, filing, is_exclusive, filed, levels)"
    filter_struct = "struct(place, slot, is_range, facts, field, low, high, left_out)"
    search_plans = (
        union_all([requirements, filters], fill_missing=True)
        .groupBy("search")
        .agg(
            F.expr(f"min_by({requirement_struct}, cost) AS chosen"),
            *(
                F.expr(
                    f"collect_list(if(list = '{clause}', {filter_struct}, NULL)) AS {clause}"
                )
                for clause in CLAUSE_TYPES
            ),
        )
    )
    # Candidates already satisfy the indexed requirement, except for ranges: buckets are approximate.
    n_dedup_features = "if(is_exclusive, 0, greatest(size(filing) - 1, 0))"
    is_should_satisfied = (
        "requirement = -1 AND NOT array_contains(should.is_range, true)"
    )
    residual_df = search_plans.select("search", "chosen.*", *CLAUSE_TYPES).withColumns(
        {
            "must": F.expr("filter(must, f -> f.place <> requirement OR f.is_range)"),
            "should": F.expr(f"if({is_should_satisfied}, array(), should)"),
            "rivals": F.expr(f"slice(filing, 1, {n_dedup_features})"),
        }
    )
    checked_positions = f"concat(filter(concat({', '.join(CLAUSE_TYPES)}), f -> NOT f.is_range).slot, rivals.slot)"

    def bitmask_sql(positions: str) -> str:
        return f"aggregate(array_compact({positions}), 0L, (bits, n) -> bits | shiftleft(1L, n))"

    return residual_df.selectExpr(
        *("search", *CLAUSE_TYPES, "levels", "filed"),
        f"{bitmask_sql('rivals.level')} AS checked_levels",
        f"{bitmask_sql(checked_positions)} AS checked",
        "filing.fact AS filed_under",
        "rivals.fact AS rivals",
    )


def _filterable_columns(spec: CollectionSpec) -> list[str]:
    """Return the columns that filters can test.

    Text columns have the most features, so they come last to avoid being needed for deduplication.
    """
    text_columns = [field.name for field in spec.fields if field.type in ANALYZERS]
    return [
        *(name for name in spec.names if name not in text_columns),
        UNDECLARED,
        *text_columns,
    ]


def _extract_document_features(
    documents: DataFrame,
    spec: CollectionSpec,
    columns_by_kind: Mapping[str, list[str]],
    required: _RequiredFeatures,
) -> DataFrame:
    """Return each document's `key`, index lookup features (`facts`) and verification data.

    Verification uses the `carried` features and `numbers`, limited to what `columns_by_kind` needs.
    """
    exprs_by_column: dict[str, list[str]] = {
        column: [] for column in _filterable_columns(spec)
    }
    number_exprs = ["CAST(array() AS array<struct<field string, value double>>)"]

    def append_array_expr(exprs: list[str], column: str, array_sql: str) -> None:
        if column == UNDECLARED:
            array_sql = f"flatten(transform({UNDECLARED}, u -> {array_sql}))"
        exprs.append(f"coalesce({array_sql}, array())")

    for column, field, strings_sql, numbers_sql in _iter_column_expressions(spec):
        if column in (*columns_by_kind["term"], *columns_by_kind["match"]):
            append_array_expr(
                exprs_by_column[column],
                column,
                f"transform({strings_sql}, v -> {_feature_sql(_IS, field, 'v')})",
            )
        if column in columns_by_kind["exists"]:
            append_array_expr(
                exprs_by_column[column],
                column,
                f"nvl2(`{column}`, array({_feature_sql(_EXISTS, field)}), NULL)",
            )
        if column in columns_by_kind["range"] and numbers_sql:
            non_nan_values = (
                f"filter(CAST({numbers_sql} AS array<double>), v -> NOT isnan(v))"
            )
            number_struct = f"struct({field} AS field, v AS value)"
            append_array_expr(
                number_exprs,
                column,
                f"transform({non_nan_values}, v -> {number_struct})",
            )

    def iter_feature_exprs(column_mask: int, level_mask: int) -> Iterator[str]:
        """Yield feature SQL for the masks. Columns 64 apart share a bit, at worst adding extra features."""
        for position, exprs in enumerate(exprs_by_column.values()):
            if column_mask >> position % 64 & 1:
                yield from exprs
        for level in (level for level in range(64) if level_mask >> level & 1):
            feature = _feature_sql(
                level, "n.field", f"shiftright({_range_bucket_sql('n.value')}, {level})"
            )
            yield f"transform(_numbers, n -> {feature})"

    lookup_exprs = [
        f"array({_MATCH_ALL_SQL})",
        *iter_feature_exprs(required.filed, required.levels),
    ]
    verification_exprs = [
        "CAST(array() AS array<string>)",
        *iter_feature_exprs(required.checked, required.checked_levels),
    ]
    text_fields = (
        f for f in spec.fields if f.type in ANALYZERS and f.name in documents.columns
    )
    analyzed_df = documents.withColumns(
        {f"_{f.name}": ANALYZERS[f.type](f.name) for f in text_fields}
    )
    return analyzed_df.selectExpr(
        "*", f"concat({', '.join(number_exprs)}) AS _numbers"
    ).selectExpr(
        f"`{spec.key}` AS key",
        f"array_distinct(concat({', '.join(lookup_exprs)})) AS facts",
        f"concat({', '.join(verification_exprs)}) AS carried",
        "_numbers AS numbers",
    )


def _iter_column_expressions(
    spec: CollectionSpec,
) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield each column with SQL for its field name, its values as strings and its numeric values.

    The expressions for the undeclared column refer to a single array entry `u`.
    """
    for field in spec.fields:
        value = (
            f"year(`{field.name}`)"
            if field.type is FieldType.YEAR
            else f"`{field.name}`"
        )
        array_sql = value if field.is_list else f"nvl2({value}, array({value}), NULL)"
        if field.type in ANALYZERS:
            array_sql = f"array_compact(`_{field.name}`)"
        strings_sql = (
            f"transform({array_sql}, v -> {_canonical_value_sql('v', field.type)})"
        )
        is_numeric = field.type.source_sql in ("bigint", "double")
        yield field.name, literal(field.name), strings_sql, (
            array_sql if is_numeric else None
        )
    canonical_numbers = (
        f"transform(u.numbers, v -> {_canonical_value_sql('v', FieldType.DOUBLE)})"
    )
    strings_sql = (
        f"concat(u.keywords, {canonical_numbers}, CAST(u.booleans AS array<string>))"
    )
    yield UNDECLARED, "u.field", strings_sql, "u.numbers"


def _canonical_value_sql(value: str, field_type: FieldType) -> str:
    """Return SQL for a value's canonical string form. Adding zero normalizes -0.0 to 0.0."""
    return (
        f"string({value} + 0D)"
        if field_type is FieldType.DOUBLE
        else f"string({value})"
    )


def _feature_sql(kind: str | int, field: str, value: str = "''") -> str:
    """Return SQL encoding a feature as a string. A length prefix separates field name from value."""
    return f"concat({kind}, ' ', length({field}), ' ', {field}, {value})"


def _range_bucket_sql(number: str) -> str:
    """Return SQL for an integer bucket ID that is monotonically non-decreasing in `number`."""
    return f"bigint(nanvl(sign({number}), 1) * least(log1p(abs({number})), 710) * {BUCKETS_PER_LOG_UNIT})"
