"""Taking texts out of a table and putting findings back, whatever its other columns are called."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.joins import fits_broadcast

# A document is named by its id and a hash of its text. So repeated rows are one document and get
# one result, while different texts under the same id never get each other's.
DOC_KEY_COLUMNS = ["doc", "version"]


def select_keyed_texts(docs: DataFrame, id: str, text: str) -> DataFrame:
    """`doc`, `version` and `text` of the rows that have an id."""
    doc, version = _build_join_key(id, text)
    keyed = docs.select(
        doc.alias("doc"), version.alias("version"), F.col(text).alias("text")
    )
    return keyed.where("doc IS NOT NULL")


def attach_results(
    docs: DataFrame, findings: DataFrame, id: str, text: str
) -> tuple[DataFrame, str]:
    """Add to each row the one row that `findings` has for its `KEY`, as a struct, or null.

    Returns the table and the name of the new column.
    """
    name = unique_column_name(docs)
    packed = findings.select(F.struct("*").alias(name)).hint("shuffle_hash")
    return _join_results(docs, packed, id, text, "left"), name


def without(docs: DataFrame, findings: DataFrame, id: str, text: str) -> DataFrame:
    """The rows whose `KEY` isn't in a stored table. No text moves if that can be broadcast."""
    keys = findings.select(F.struct(*DOC_KEY_COLUMNS).alias(unique_column_name(docs)))
    keys = keys.hint("broadcast" if fits_broadcast(keys) else "shuffle_hash")
    return _join_results(docs, keys, id, text, "left_anti")


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row, and make each of its fields a column."""
    name = unique_column_name(docs)
    computed = docs.withColumn(name, struct)
    fields = computed.schema[name].dataType.names
    return computed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def unique_column_name(df: DataFrame, name: str = "found") -> str:
    """A column name like the lower-case `name` that the table doesn't have."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def _join_results(
    docs: DataFrame, findings: DataFrame, id: str, text: str, how: str
) -> DataFrame:
    """Join the one struct column of `findings`.

    Hashing the findings spares sorting the texts, and with the key computed beforehand, texts that
    nobody selects aren't shuffled at all.
    """
    key = unique_column_name(docs, "key")
    found = F.col(findings.columns[0])
    keyed = docs.withColumn(key, F.array(*_build_join_key(id, text)))
    same = (F.col(key)[0] == found["doc"]) & (F.col(key)[1] == found["version"])
    return keyed.join(findings, same, how).drop(key)


def _build_join_key(id: str, text: str) -> tuple[Column, Column]:
    return F.col(id).cast("bigint"), F.xxhash64(F.col(text).cast("string"))
