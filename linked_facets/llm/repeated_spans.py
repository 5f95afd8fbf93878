"""Exact substring deduplication across documents (Lee et al., 2022).

A window is a substring of `length` bytes. Equal windows are adjacent in the corpus's suffix order,
and within each such run, all windows except those of the earliest document are duplicates. The full
suffix order is never materialized. It is built in parts by prefix-free parsing (`prefix_free.py`):

1. Parse the corpus into phrases that overlap by `length - 1` bytes, so every window belongs to
   exactly one phrase. Later steps only process the dictionary of distinct phrases, so a million
   copies of a page cost the same as one.
2. Partition the dictionary's suffixes by their window's anchor (minimizer): the minimum hash of its
   half-length substrings. Equal windows have equal anchors, so no run spans two groups. An anchor
   that occurs once can't be part of a duplicate, so its text is not shuffled.
3. Parse each batch of groups, whose text is highly repetitive, again with short triggers. Combine
   the suffix arrays of the resulting dictionary and parse to get the suffix order.
4. Map the duplicates found in the dictionary back to each document through its parse.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    change_mask,
    iter_text_chunks,
    flatten_to_bytes,
    mix64,
    ranges,
    iter_row_chunks,
    find_run_starts,
)
from linked_facets.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_keyed_texts,
    expand_struct,
)
from linked_facets.llm.prefix_free import (
    fast_argsort,
    argsort_suffixes,
    find_triggers,
    compute_window_hashes,
)
from linked_facets.operators.frames import union_all
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_observed,
    release,
)

PHRASE_SPACING = 256
MAX_GROUP_FRAGMENTS = 10_000
ANCHORS_PER_BUCKET = 500_000
FRAGMENTS_PER_SORT = 4_000
CHUNK_BYTES = 1 << 18

_FRAGMENT_SCHEMA = (
    "doc bigint, version bigint, start bigint, anchor bigint, text binary"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    *,
    spacing: int = PHRASE_SPACING,
    max_group_fragments: int = MAX_GROUP_FRAGMENTS,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Texts are read as UTF-8, and duplicates are detected on the original input, before any removal.
    Adds `removed_spans`, the maximal removed spans as byte `start` and exclusive `end`, and `kept`,
    the remaining bytes. A span may end mid-character, so use `make_valid_utf8(string(kept))` to
    convert the result to text.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Repeats within
    a single document are kept, and rows with the same id are not deduplicated against each other.
    Rows with a null id are left unchanged and excluded from matching.

    Args:
        spacing: The mean distance between triggers.
        max_group_fragments: The approximate group size at which a group is split using longer
            anchors. Neither setting affects the result.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    with _shuffle_cleanup(docs.sparkSession):
        doc_repeats = _find_repeats_by_document(
            select_keyed_texts(docs, id, text), length, spacing, max_group_fragments
        )

    @F.arrow_udf("removed_spans array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans(
        texts: pa.Array, has_id: pa.Array, owned_starts: pa.Array, repeats: pa.Array
    ) -> pa.Array:
        parses = chain.from_iterable(
            _iter_phrase_starts(chunk, length, spacing)
            for chunk in iter_text_chunks(texts, CHUNK_BYTES)
        )
        spans, kept_bytes = [], []
        for (content, phrase_starts), row_has_id, *results in zip(
            parses, has_id.to_pylist(), owned_starts, repeats
        ):
            results = [
                result.values.to_numpy() if result.is_valid else np.zeros(0, int)
                for result in results
            ]
            bounds = (
                _find_removal_boundaries(content, phrase_starts, *results, length)
                if row_has_id
                else []
            )
            spans.append(list(zip(bounds[::2], bounds[1::2])))
            bounds = [0, *bounds, len(content)]
            kept_bytes.append(
                b"".join(
                    content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        fields = [pa.array(spans, _SPANS_TYPE), pa.array(kept_bytes, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["removed_spans", "kept"])

    joined, result_col = attach_results(docs, doc_repeats, id, text)
    content = F.coalesce(text, F.lit("")).cast("binary")
    result = remove_spans(
        content,
        F.col(id).isNotNull(),
        F.col(result_col)["own"],
        F.col(result_col)["repeats"],
    )
    return expand_struct(joined, result).drop(result_col)


def _find_repeats_by_document(
    texts: DataFrame, length: int, spacing: int, max_group_fragments: int
) -> DataFrame:
    """Return, per document, the start offsets of the phrases that first occur in it (`own`) and the
    duplicate runs within those phrases (`repeats`), as flattened (start, window count) pairs.
    """
    phrases = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        partial(_parse_phrase_batches, length=length, spacing=spacing),
        "doc bigint, version bigint, start bigint, text binary",
    )
    first_occurrences = phrases.groupBy("text").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("first")
    )
    dictionary, metrics = materialize_observed(
        first_occurrences.selectExpr(
            "first.*", "text", "monotonically_increasing_id() AS phrase"
        ),
        size=F.sum(F.length("text")),
    )

    shared_anchors = materialize(
        _find_shared_anchors(dictionary, metrics["size"] or 0, length)
    )
    fragments = materialize(
        dictionary.join(shared_anchors, "phrase").mapInArrow(
            partial(_split_into_fragments, length=length), _FRAGMENT_SCHEMA
        )
    )
    longer_anchor_lengths = sorted({length - length // 6, length})
    repeats = _find_repeated_windows(
        fragments, length, max_group_fragments, longer_anchor_lengths
    )
    combined = repeats.unionByName(
        dictionary.select(*DOC_KEY_COLUMNS, "start"), allowMissingColumns=True
    )
    doc_repeats = materialize(
        combined.groupBy(*DOC_KEY_COLUMNS).agg(
            F.expr("collect_list(if(size IS NULL, start, NULL)) AS own"),
            F.expr(
                "flatten(collect_list(if(size > 0, array(start, size), NULL))) AS repeats"
            ),
        )
    )
    release(dictionary, shared_anchors, fragments)
    return doc_repeats


def _find_shared_anchors(dictionary: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Return, for each `phrase`, the 32-bit `tags` of its anchors that occur more than once.

    Anchors are packed into 12 bytes each for the shuffle. Tag collisions only cause extra work.
    """
    n_partitions = int(dictionary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_bytes // length // ANCHORS_PER_BUCKET, 4 * n_partitions)
    packed = dictionary.select("phrase", "text").mapInArrow(
        partial(_pack_anchors, length=length, n_buckets=n_buckets),
        "bucket bigint, tags binary, phrases binary",
    )

    def find_duplicate_tags(bucket: pa.Table) -> pa.Table:
        tags = flatten_to_bytes(bucket["tags"].combine_chunks())[0].view(np.uint32)
        phrase_ids = flatten_to_bytes(bucket["phrases"].combine_chunks())[0].view(
            np.int64
        )
        order = fast_argsort(tags)
        is_first = change_mask(tags[order])
        duplicate_indices = order[~(is_first & np.append(is_first[1:], True))]
        return pa.table(
            {
                "phrase": phrase_ids[duplicate_indices],
                "tag": tags[duplicate_indices].view(np.int32),
            }
        )

    duplicate_tags = packed.groupBy("bucket").applyInArrow(
        find_duplicate_tags, "phrase bigint, tag int"
    )
    return duplicate_tags.groupBy("phrase").agg(F.collect_list("tag").alias("tags"))


def _find_repeated_windows(
    fragments: DataFrame,
    length: int,
    max_group_fragments: int,
    longer_anchor_lengths: list[int],
) -> DataFrame:
    """Return the runs of windows (`start`, `size`) that also occur in an earlier document.

    Boilerplate that appears in many contexts creates a skewed group that would overload one task.
    The fragments of such a group are first sorted locally in batches, which resolves all but each
    batch's earliest copy of a window. The rest are repartitioned using the next anchor length in
    `longer_anchor_lengths`, the last of which is the full window length.
    """
    n_hot = 0
    if longer_anchor_lengths:
        # Detect hot keys from a sample. This only affects partitioning, not the result.
        fraction = min(100 / max_group_fragments, 1.0)
        sample_counts = (
            fragments.select("anchor")
            .sample(fraction, seed=0)
            .groupBy("anchor")
            .count()
        )
        is_hot = F.col("count") > fraction * max_group_fragments
        hot_anchors, n_hot = materialize_with_count(
            sample_counts.where(is_hot).select("anchor")
        )
    unskewed = (
        lookup_join(fragments, hot_anchors, "anchor", "left_anti")
        if n_hot
        else fragments
    )
    repeats = (
        unskewed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: (
                _find_duplicate_window_runs(batch, length)
                for batch in _rebatch_by_anchor(batches)
            ),
            "doc bigint, version bigint, start bigint, size bigint",
        )
    )
    if not n_hot:
        return repeats

    skewed = lookup_join(
        fragments, hot_anchors, "anchor", "left_semi", Salting(fragments, "doc")
    )
    split_groups = partial(
        _split_skewed_groups, length=length, anchor_length=longer_anchor_lengths[0]
    )
    subfragments = materialize(
        skewed.mapInArrow(split_groups, f"{_FRAGMENT_SCHEMA}, size bigint")
    )
    unresolved = subfragments.where("anchor IS NOT NULL").drop("size")
    remaining_repeats = _find_repeated_windows(
        unresolved, length, max_group_fragments, longer_anchor_lengths[1:]
    )
    return union_all(
        [
            repeats,
            remaining_repeats,
            subfragments.where("anchor IS NULL").select(*repeats.columns),
        ]
    )


def _split_windows(
    offsets: np.ndarray, split_points: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split the windows of concatenated texts into runs; return their text indices, starts and sizes."""
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < ends[row_indices]
    return row_indices[is_valid], bounds[:-1][is_valid], np.diff(bounds)[is_valid]


def _anchor_length(length: int) -> int:
    return length // 2 + 1


def _split_into_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int, spacing: int
) -> tuple[np.ndarray, ...]:
    """Split texts with `_split_windows` before every window that ends in a trigger.

    A trigger is an anchor-length substring with a small hash, so it almost always becomes the next
    anchor. Splitting anywhere else would put one anchor in two phrases and make it look duplicated.
    """
    split_points = (
        find_triggers(data, _anchor_length(length), spacing)
        + _anchor_length(length)
        - length
    )
    return _split_windows(offsets, split_points[split_points > 0], length)


def _extract_run_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> pa.Array:
    """Return the bytes covered by each run of windows."""
    return to_binary_array(data[ranges(starts, sizes + length - 1)], sizes + length - 1)


def _parse_phrase_batches(
    batches: Iterator[pa.RecordBatch], length: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches, "text", CHUNK_BYTES):
        data, offsets = flatten_to_bytes(docs["text"])
        row_indices, starts, sizes = _split_into_phrases(data, offsets, length, spacing)
        yield pa.record_batch(
            {
                **{name: docs[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                "start": starts - offsets[row_indices],
                "text": _extract_run_bytes(data, starts, sizes, length),
            }
        )


def _iter_phrase_starts(
    texts: pa.Array, length: int, spacing: int
) -> Iterator[tuple[bytes, list[int]]]:
    """Iterate over the texts, pairing each with the start offsets of its phrases."""
    data, offsets = flatten_to_bytes(texts)
    row_indices, starts, _ = _split_into_phrases(data, offsets, length, spacing)
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
    starts = (starts - offsets[row_indices]).tolist()
    return zip(texts.to_pylist(), (starts[lo:hi] for lo, hi in zip(bounds, bounds[1:])))


def _split_by_anchor(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int | None = None,
    extra_split_points: np.ndarray = np.zeros(0, int),
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, size and anchor of each fragment (a run of same-anchor windows)."""
    covered_bytes = anchor_length or _anchor_length(length)
    min_hashes = compute_window_hashes(data, covered_bytes)
    n_hashes = 1
    while covered_bytes < length:
        step = min(n_hashes, length - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
        n_hashes = n_hashes + step
    row_indices, starts, sizes = _split_windows(
        offsets, np.append(find_run_starts(min_hashes), extra_split_points), length
    )
    return row_indices, starts, sizes, mix64(min_hashes[starts])


def _pack_anchors(
    batches: Iterator[pa.RecordBatch], length: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        anchors, phrase_ids = [], []
        for chunk in iter_row_chunks([batch], "text", CHUNK_BYTES):
            row_indices, _, _, chunk_anchors = _split_by_anchor(
                *flatten_to_bytes(chunk["text"]), length
            )
            anchors.append(chunk_anchors)
            phrase_ids.append(chunk["phrase"].to_numpy()[row_indices])
        anchors = np.concatenate(anchors)
        phrase_ids = np.concatenate(phrase_ids)
        order = fast_argsort(anchors.astype(np.uint32))
        anchors = anchors[order]
        phrase_ids = phrase_ids[order]

        # Two occurrences are enough to detect a duplicate in an anchor's bucket. To avoid skew, the
        # other occurrences of a hot anchor share a per-batch salt, so they still match each other.
        counts = np.diff(find_run_starts(anchors), append=len(anchors))
        is_salted = (ranges(0, counts) >= 2) & np.repeat(counts >= 4, counts)
        salts = mix64(phrase_ids[:1].view(np.uint64) + np.uint64(1)) * is_salted
        buckets = ((anchors ^ salts) >> np.uint64(32)).view(np.int64) % n_buckets

        order = fast_argsort(buckets)
        bucket_starts = find_run_starts(buckets[order])
        sizes = np.diff(bucket_starts, append=len(order))
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_starts]],
                "tags": to_binary_array(anchors[order].astype(np.uint32), sizes),
                "phrases": to_binary_array(phrase_ids[order], sizes),
            }
        )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for phrases in iter_row_chunks(batches, "text", CHUNK_BYTES):
        data, offsets = flatten_to_bytes(phrases["text"])
        *locations, anchors = _split_by_anchor(data, offsets, length)
        is_shared = np.isin(
            anchors.astype(np.int32), phrases["tags"].flatten().to_numpy()
        )
        row_indices, starts, sizes = (values[is_shared] for values in locations)
        yield pa.record_batch(
            {
                **{name: phrases[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                "start": phrases["start"].to_numpy()[row_indices]
                + starts
                - offsets[row_indices],
                "anchor": anchors[is_shared].view(np.int64),
                "text": _extract_run_bytes(data, starts, sizes, length),
            }
        )


def _split_skewed_groups(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split fragments by longer anchors. Duplicates found within a batch get a null anchor and text."""
    for fragments in iter_row_chunks(batches, "text", CHUNK_BYTES):
        data, offsets = flatten_to_bytes(fragments["text"])
        is_duplicate, flag_counts = _flag_duplicate_windows(fragments, length)
        is_duplicate_start = np.zeros(len(data), bool)
        is_duplicate_start[ranges(offsets[:-1], flag_counts)] = is_duplicate
        splits = _split_by_anchor(
            data,
            offsets,
            length,
            anchor_length,
            _find_run_boundaries(is_duplicate_start),
        )
        row_indices, starts, sizes, anchors = (
            values[~is_duplicate_start[splits[1]]] for values in splits
        )
        unresolved = pa.table(
            {
                **{name: fragments[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                "start": fragments["start"].to_numpy()[row_indices]
                + starts
                - offsets[row_indices],
                "anchor": anchors.view(np.int64),
                "text": _extract_run_bytes(data, starts, sizes, length),
            }
        )
        repeats = pa.table(_runs(fragments, is_duplicate, flag_counts))
        yield from pa.concat_tables(
            [unresolved, repeats], promote_options="default"
        ).to_batches()


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting any anchor's group."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        group_starts = find_run_starts(buffered["anchor"].to_numpy())
        bounds = group_starts[
            find_run_starts(group_starts // FRAGMENTS_PER_SORT)
        ].tolist()
        yield from (
            buffered.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )
        buffered = buffered.slice(bounds[-1])
    if buffered is not None:
        yield buffered


def _find_duplicate_window_runs(
    fragments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    return _runs(fragments, *_flag_duplicate_windows(fragments, length))


def _flag_duplicate_windows(
    fragments: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the fragments' suffixes and flag the windows that also occur in an earlier document.

    Returns the concatenated flags of all fragments and the number of flags per fragment.
    """
    encoded = fragments["text"].dictionary_encode()
    doc_ids = fragments["doc"].to_numpy()
    text_indices = encoded.indices.to_numpy()
    data, offsets = flatten_to_bytes(encoded.dictionary)
    sizes = np.diff(offsets) - length + 1
    min_doc_by_text = np.full(len(offsets) - 1, doc_ids.max())
    np.minimum.at(min_doc_by_text, text_indices, doc_ids)

    starts = ranges(offsets[:-1], sizes)
    order = argsort_suffixes(data, starts)
    run_starts = find_run_starts(
        sliding_window_view(data, length)[starts[order]].view(f"S{length}").ravel()
    )
    min_doc_by_run = np.minimum.reduceat(
        np.repeat(min_doc_by_text, sizes)[order], run_starts
    )
    min_doc_by_window = np.full(len(data), doc_ids.max())
    min_doc_by_window[starts[order]] = np.repeat(
        min_doc_by_run, np.diff(run_starts, append=len(order))
    )

    # The position after a fragment's last window is never flagged, so it separates the fragments.
    flag_counts = sizes[text_indices] + 1
    return (
        np.repeat(doc_ids, flag_counts)
        > min_doc_by_window[ranges(offsets[text_indices], flag_counts)],
        flag_counts,
    )


def _runs(
    fragments: pa.RecordBatch, is_duplicate: np.ndarray, flag_counts: np.ndarray
) -> pa.RecordBatch:
    starts, ends = _find_run_boundaries(is_duplicate).reshape(-1, 2).T
    row_indices = np.searchsorted(sizes_to_offsets(flag_counts), starts, "right") - 1
    return pa.record_batch(
        {
            **{name: fragments[name].take(row_indices) for name in DOC_KEY_COLUMNS},
            "start": fragments["start"].to_numpy()[row_indices]
            + starts
            - sizes_to_offsets(flag_counts)[row_indices],
            "size": ends - starts,
        }
    )


def _find_removal_boundaries(
    content: bytes,
    phrase_starts: list[int],
    owned_starts: np.ndarray,
    repeats: np.ndarray,
    length: int,
) -> list[int]:
    """Return the alternating start and end offsets of the spans to remove from a document."""
    if len(owned_starts) == len(phrase_starts) and not len(repeats):
        return []
    is_duplicate = np.zeros(len(content) - length + 1, bool)
    is_duplicate[ranges(repeats[::2], repeats[1::2])] = True
    owned_start_set = set(owned_starts.tolist())
    flags_by_phrase = {}
    for start, end in zip(phrase_starts, [*phrase_starts[1:], len(is_duplicate)]):
        phrase = content[start : end + length - 1]
        if start in owned_start_set:
            flags_by_phrase[phrase] = is_duplicate[start:end]
        else:
            is_duplicate[start:end] = flags_by_phrase.get(phrase, True)

    starts, ends = _find_run_boundaries(is_duplicate).reshape(-1, 2).T
    ends = ends + length - 1
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.sort(
        np.concatenate([starts[:1], ends[gaps], starts[gaps + 1], ends[-1:]])
    ).tolist()


def _find_run_boundaries(flags: np.ndarray) -> np.ndarray:
    """Return the alternating start and end indices of the runs of true values."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files once its result is materialized.

    Several steps each shuffle roughly the size of the corpus, which would otherwise pile up on disk.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
