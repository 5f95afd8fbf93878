"""Data profiling: summary statistics for collections and their fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.frames import union_all
from linked_facets.schema import CollectionSpec, Field, FieldType


def collection_counts(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_documents` for each `collection`, including empty ones."""
    return union_all(
        df.select(F.lit(name).alias("collection"), F.expr("count(*) AS n_documents"))
        for name, df in collections.items()
    )


def aggregate_and_unpivot(
    df: DataFrame, row_exprs: list[Mapping[str, str]]
) -> DataFrame:
    """Compute aggregates in one pass, and unpivot to one row per mapping of column name to SQL."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS `{name}`" for name, sql in exprs.items()) + ")"
        for exprs in row_exprs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS _rows").selectExpr(
        "inline_outer(_rows)"
    )


def field_profiles(collections: Mapping[CollectionSpec, DataFrame]) -> DataFrame:
    """Return `n_filled`, `n_values`, exact `n_distinct`, min and max per `collection` and `field`.

    Values are grouped by both field and value, so no task has to hold all distinct values of a
    field. The primary key is known to be unique, so its values are counted without grouping.
    """
    values = union_all(
        _explode_field_values(df, spec) for spec, df in collections.items()
    )
    finite_value = "coalesce(double(whole), if(abs(fraction) < double('Infinity'), fraction, NULL))"
    value_stats = values.groupBy(
        "collection", "field", "whole", "fraction", "text"
    ).agg(
        F.expr("sum(opens) AS n_filled"),
        F.expr("count(*) AS n_values"),
        F.expr("1L AS n_distinct"),
        F.expr(f"{finite_value} AS min_value"),
        F.expr(f"{finite_value} AS max_value"),
    )
    key_stats = (_key_profile(df, spec) for spec, df in collections.items())
    return (
        union_all([value_stats.drop("whole", "fraction", "text"), *key_stats])
        .groupBy("collection", "field")
        .agg(
            *(
                F.expr(f"nvl(sum({n}), 0) AS {n}")
                for n in ["n_filled", "n_values", "n_distinct"]
            ),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


def _key_profile(df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Profile the key, adding a null row per other field so that fields without values still appear."""
    summary = df.selectExpr(
        "struct(count(*) AS n_filled, count(*) AS n_values, count(*) AS n_distinct, "
        f"double(min(`{spec.key}`)) AS min_value, double(max(`{spec.key}`)) AS max_value) AS key"
    )
    return (
        summary.withColumn(
            "field", F.expr(f"explode(array({', '.join(map(repr, spec.names))}))")
        )
        .selectExpr("field", f"if(field = '{spec.key}', key, NULL) AS profile")
        .selectExpr(f"'{spec.name}' AS collection", "field", "profile.*")
    )


def _explode_field_values(df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Return one row per non-null value. `opens` is 1 for the first value of a document's field."""
    fields = [field for field in spec.fields if field.name != spec.key]
    scalar_exprs = ", ".join(
        _typed_value_sql(f, f"`{f.name}`", "1") for f in fields if not f.is_list
    )
    list_exprs = (
        f"coalesce(transform(`{f.name}`, (item, at) -> {_typed_value_sql(f, 'item', 'int(at = 0)')}), array())"
        for f in fields
        if f.is_list
    )
    value_arrays = ", ".join([f"array({scalar_exprs})", *list_exprs])
    return df.selectExpr(
        f"'{spec.name}' AS collection", f"inline(concat({value_arrays}))"
    ).where("whole IS NOT NULL OR fraction IS NOT NULL OR text IS NOT NULL")


def _typed_value_sql(field: Field, value: str, is_first: str) -> str:
    """Return SQL for a struct with one column per type, so 64-bit IDs aren't rounded to doubles."""
    long_sql = "bigint(NULL)"
    double_sql = "double(NULL)"
    string_sql = "string(NULL)"
    match field.type:
        case FieldType.LONG:
            long_sql = value
        case FieldType.YEAR:
            long_sql = f"bigint(year({value}))"
        case FieldType.DOUBLE:
            double_sql = value
        case _:
            string_sql = f"string({value})"
    return (
        f"struct('{field.name}' AS field, {long_sql} AS whole, {double_sql} AS fraction, "
        f"{string_sql} AS text, {is_first} AS opens)"
    )
