"""Detect changes between two snapshots of keyed documents and apply them incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.bloom import filter_by_keys
from linked_facets.sources.scratch import materialize
from linked_facets.sources.store import StoredTable

# Digests are only compared within a key, so the chance of missing a change is 1 in 2^128.
DIGEST_BYTES = 16

# By default, JSON serialization omits nulls and limits timestamps to millisecond precision.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def diff_documents(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the key and `change` ('added', 'changed' or 'removed') of each differing document.

    Keys must be unique and non-null. Only the columns of `new` are compared; two nulls or two NaNs
    are equal. Only keys and short digests are shuffled, regardless of document size.
    """
    joined = _compute_row_digests(old, key, new.columns, "_old").join(
        _compute_row_digests(new, key, new.columns, "_new"), key, "full"
    )
    change_type = F.expr(
        "nvl2(_old, nvl2(_new, 'changed', 'removed'), 'added') AS change"
    )
    return joined.where("NOT _old <=> _new").select(key, change_type)


def sync_table(table: StoredTable, documents: DataFrame) -> DataFrame:
    """Atomically sync a table to match `documents` and return the `diff_documents` result.

    Unchanged key ranges are not rewritten, and no new version is created if nothing changed.
    Columns that exist only in the table are preserved for unchanged documents and set to null for
    upserted ones. `documents` is read twice, so materialize it first if it is expensive to compute.
    """
    (key,) = table.key
    changes = materialize(diff_documents(table.read(), documents, key))
    upserts = table.padded(filter_by_keys(documents, changes.select(key), key))
    table.overwrite(upserts, removed=changes.where("change = 'removed'"))
    return changes


def _compute_row_digests(
    documents: DataFrame, key: str, columns: Sequence[str], alias: str
) -> DataFrame:
    row_json = F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)
    return documents.select(
        key, F.unhex(F.sha2(row_json, 256).substr(1, 2 * DIGEST_BYTES)).alias(alias)
    )
