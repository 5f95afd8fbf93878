"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. Shingles are all sequences
of `shingle_words` consecutive words, including duplicates, joined by spaces; a shorter text is a
single shingle. A fingerprint bit is 1 if it is set in more than half of the shingles' XXH64 hashes.
Texts that are null or have no words get the fingerprint 0 and are matched like any other text.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linked_facets.llm.arrays import (
    sizes_to_offsets,
    iter_text_chunks,
    ranges,
    segment_sums,
)
from linked_facets.llm.documents import select_keyed_texts, without
from linked_facets.llm.gray_index import BLOCK_SIZE, find_spanning_edges
from linked_facets.operators.components import component_labels
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize

SEED = 42
CHUNK_BYTES = 1 << 18


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a bigint column."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in iter_text_chunks(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return fingerprint(F.coalesce(text, F.lit("")).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    block_size: int = BLOCK_SIZE,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Returns `id`, `fingerprint` and `component_id` (the smallest id in the group) for every row with
    a non-null id. Duplicate rows are preserved. The search is exact and runs on distinct
    fingerprints, so exact copies add nothing to its cost.
    """
    components = _assign_components(
        select_keyed_texts(docs, id, text), max_distance, shingle_words, block_size
    )
    return components.select(F.col("doc").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each group from `group_near_duplicates`.

    Identical rows are either all kept or all dropped. Rows with a null id are kept.
    """
    components = _assign_components(
        select_keyed_texts(docs, id, text), max_distance, shingle_words, BLOCK_SIZE
    )
    duplicates = materialize(
        components.where("doc != component_id").select("doc", "version")
    )
    return without(docs, duplicates, id, text)


def _assign_components(
    texts: DataFrame, max_distance: int, shingle_words: int, block_size: int
) -> DataFrame:
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(texts.select("doc", "version", fingerprint))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    edges = materialize(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, block_size
        )
    )

    labels = component_labels(edges).withColumnRenamed("node", "fingerprint")
    min_doc_ids = (
        distinct_fingerprints.join(labels, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").alias("low"))
    )
    labels_with_min_id = lookup_join(
        labels, min_doc_ids, "label", salting=Salting(labels, "fingerprint")
    )
    components = distinct_fingerprints.join(
        labels_with_min_id, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(low, first) AS component_id")
    return lookup_join(
        doc_fingerprints,
        components,
        "fingerprint",
        salting=Salting(doc_fingerprints, "doc"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = [], []
    for text in texts.to_pylist():
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        counts.append(len(words) - width + 1 if words else 0)
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", counts[-1])
        )
    counts = np.array(counts)
    majority_bits = (
        2 * _count_set_bits(np.concatenate(hashes), counts) > counts[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _count_set_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set across each text's hashes.

    Summing masked hashes counts eight bit positions at once, one per byte lane. Runs are limited
    to 255 hashes so that no lane overflows.
    """
    n_runs = -(-counts // 255)
    run_starts = np.repeat(sizes_to_offsets(counts)[:-1], n_runs) + 255 * ranges(
        0, n_runs
    )
    run_offsets = np.append(run_starts, len(hashes))
    run_bit_counts = np.empty((len(run_starts), 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        run_bit_counts[:, :, bit] = (
            segment_sums(lanes, run_offsets).view(np.uint8).reshape(-1, 8)
        )
    return segment_sums(run_bit_counts.reshape(-1, 64), sizes_to_offsets(n_runs))
