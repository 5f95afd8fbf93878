"""Size-limited, class-balanced sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.joins import lookup_join
from linked_facets.sources.scratch import materialized


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels, encoded as indices into the sorted `classes`.

    `totals` holds the number of labelled documents per class in the full corpus.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    totals: np.ndarray


def draw_balanced_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    id: str = "doc_id",
    text: str = "text",
) -> Sample:
    """Draw a class-balanced sample of at most `max_rows` texts and `max_bytes` total bytes.

    `labels` must have the columns `id` and `label`. Rows with a null in either column are excluded,
    as are null or empty texts. An id with multiple labels or texts is deduplicated by taking the
    maximum of each. Sampling is deterministic by id, regardless of row order or partitioning.
    """
    texts = docs.select(
        F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text")
    )
    raw_labels = labels.select(
        F.col(id).cast("bigint").alias("doc"), F.col(label).alias("label")
    )
    doc_labels = raw_labels.dropna().groupBy("doc").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(texts.select("doc"), "doc", "left_semi")
    totals = doc_labels.groupBy("label").agg(F.count("*").alias("total"))
    # Scale a uniform hash by the class size, so that sorting by it interleaves the classes.
    sort_key = F.shiftrightunsigned(F.xxhash64("doc"), 11) / 2.0**53 * F.col("total")
    # Larger keys would never be selected. Filter them out so each task doesn't send `max_rows` rows.
    eligible = lookup_join(doc_labels, totals, "label").where(
        sort_key < 2 * max_rows + 100
    )
    sampled_rows = eligible.orderBy(sort_key, "doc").take(max_rows)

    with materialized(
        _filter_by_ids(texts, [row.doc for row in sampled_rows]).where("text != ''")
    ) as candidates:
        text_sizes = dict(
            candidates.groupBy("doc").agg(F.max(F.octet_length("text"))).take(max_rows)
        )
        selected_rows, remaining_bytes = [], max_bytes
        for row in sampled_rows:
            if row.doc in text_sizes and text_sizes[row.doc] <= remaining_bytes:
                selected_rows.append(row)
                remaining_bytes -= text_sizes[row.doc]
        texts_by_doc = _filter_by_ids(
            candidates, [row.doc for row in selected_rows]
        ).groupBy("doc")
        text_table = texts_by_doc.agg(
            F.make_valid_utf8(F.max("text")).alias("text")
        ).toArrow()

    selected_rows.sort(key=lambda row: row.doc)
    class_sizes = {row.label: row.total for row in selected_rows}
    classes = sorted(class_sizes)
    return Sample(
        text_table.sort_by("doc")["text"].combine_chunks(),
        np.array([classes.index(row.label) for row in selected_rows], np.int64),
        classes,
        np.array([class_sizes[name] for name in classes]),
    )


def _filter_by_ids(texts: DataFrame, ids: list[int]) -> DataFrame:
    ids_df = create_small_dataframe(texts.sparkSession, zip(ids), "doc bigint")
    return texts.join(F.broadcast(ids_df), "doc", "left_semi")
