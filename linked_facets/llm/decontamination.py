"""Detect benchmark contamination in a corpus using fuzzy matching.

Texts are compared as sequences of lowercased words, ignoring case, whitespace and punctuation.
An item has leaked into a document if its word-level edit distance to some span of the document is
at most `max_edit_rate` times the item's length. It has also leaked if the same holds for any of its
passages (its n-grams of `passage_words` words), since a quote may be partial or may have lost lines
to deduplication.

Each document is scanned with sliding windows of every item size and of the passage size. Windows
are embedded and hashed (`cgk.py`), and each LSH collision with an item or passage is verified by
exact edit distance, so there are no false positives. A count filter skips the embedding for windows
that share too few bigrams with the benchmark to match; it is a necessary condition and does not
reduce recall.

The benchmark is indexed in blocks of bounded size. Each block's index is shipped in the task closure
for one corpus scan, and its matches are materialized before the next block is indexed. Only the
matches are shuffled.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    mix64,
    ranges,
    iter_row_chunks,
)
from linked_facets.llm.cgk import CgkHash
from linked_facets.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_keyed_texts,
    without,
)
from linked_facets.operators.frames import union_all
from linked_facets.sources.scratch import materialize, materialize_observed, release

# CGK walks over long strings rarely stay aligned, so longer items are split into equal segments.
# If the full item is within the edit rate, at least one of its segments is too.
MAX_WINDOW_WORDS = 64
BLOCK_BYTES = 2 << 20
CHUNK_BYTES = 1 << 19
MAX_EMBEDDED_SYMBOLS = 1 << 21
_MATCH_COLUMNS = (*DOC_KEY_COLUMNS, "item_id", "distance", "start", "end", "n_items")
# Bit flag for the passage size class. The size classes of full items share the lower bits.
_PASSAGE_BIT = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for leak detection.

    Attributes:
        max_edit_rate: Maximum word insertions, deletions and substitutions, as a fraction of the
            item's word count.
        recall: Target recall for leaks at the maximum allowed distance. Recall is higher for closer
            matches, and exact matches of items and passages are always found.
        min_words: Minimum item length. Increase it to ignore items short enough to match by chance.
            Items too short to allow a single edit must match exactly.
        passage_words: Number of consecutive words from a longer item that alone count as a leak.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 1
    passage_words: int = 13

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate <= 0.3
            and 0 < self.recall < 1
            and self.min_words >= 1
        ):
            raise ValueError(
                "need an edit rate up to 0.3, a recall below 1 and at least one word"
            )
        if self.passage_words < 2:
            raise ValueError("a passage has at least two words")

    def edits(self, n_words: int) -> int:
        """Return the maximum allowed edit distance for an item of `n_words` words."""
        return int(self.max_edit_rate * n_words + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (integer `item_id`, `text`) in each document.

    Each leak has an `item_id`, the word-level edit `distance`, and the `start` and exclusive `end`
    of the closest span in code points. Ties go to the earliest span. If only passages match, the
    span is the closest one within them. The distance is still measured against the full item, so
    it includes the missing words.

    A passage shared by several items, such as a prompt preamble, is reported once. The leak refers
    to the closest item, and `n_items` is the number of items sharing the passage (otherwise 1).

    Leaks are sorted by item. The array is empty for clean, empty or null texts and for null ids.
    Items with a null id or text never match, and duplicates in either input don't affect results.
    """
    leaks = F.sort_array(
        F.collect_set(F.struct(*_MATCH_COLUMNS[len(DOC_KEY_COLUMNS) :]))
    ).alias("leaks")
    with _find_matches(
        select_keyed_texts(docs, id, text), benchmark, matching, block_bytes
    ) as matches_df:
        joined_df, result_col = attach_results(
            docs, materialize(matches_df.groupBy(*DOC_KEY_COLUMNS).agg(leaks)), id, text
        )
    return joined_df.withColumn(
        "leaks", F.coalesce(F.col(result_col)["leaks"], F.array())
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks."""
    with _find_matches(
        select_keyed_texts(docs, id, text), benchmark, matching, BLOCK_BYTES
    ) as matches_df:
        return without(
            docs, materialize(matches_df.select(*DOC_KEY_COLUMNS).distinct()), id, text
        )


def find_closest_span(
    item: Sequence[Hashable], words: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return (distance, start, end) for the span of `words` closest to `item` by edit distance."""
    distance, end = _find_best_match_end(item, words)
    _, length = _find_best_match_end(
        item[::-1], words[:end][::-1][: len(item) + distance]
    )
    return distance, end - length, end


def _find_best_match_end(
    item: Sequence[Hashable], words: Sequence[Hashable]
) -> tuple[int, int]:
    """Return (distance, end) of the best match using Myers' bit-vector algorithm (1999).

    Each column of the edit distance matrix is encoded as bit vectors of its +1 and -1 deltas.
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for pos, word in enumerate(item):
        match_masks[word] |= 1 << pos
    row_mask = (1 << len(item)) - 1
    last_row_bit = 1 << len(item) - 1
    vert_pos = row_mask
    vert_neg = 0
    distance = len(item)
    best = distance, 0
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & row_mask
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & row_mask
        vert_neg = horiz_pos << 1 & diag_zero & row_mask
        if distance < best[0]:
            best = distance, end
    return best


@contextmanager
def _find_matches(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per (document, item) match, materialized until the context exits."""
    normalized_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    # Deduplicate first: identical rows all hash to the same block, which could grow without bound.
    items_df, metrics = materialize_observed(
        normalized_df.dropna().distinct(), size=F.sum(F.octet_length("text"))
    )
    n_blocks = 1 + (metrics["size"] or 0) // block_bytes
    sanitized_df = texts.withColumn("text", F.make_valid_utf8("text"))
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _Index(block_df.toArrow(), matching)
        return materialize(
            sanitized_df.mapInArrow(lambda batches: map(index.search, batches), schema)
        )

    match_dfs = [search_block(block_id) for block_id in range(n_blocks)]
    try:
        yield union_all(match_dfs)
    finally:
        release(items_df, *match_dfs)


class _SizeClassIndex:
    """LSH index over the items or item segments that share one window size."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        matching: MatchConfig,
    ):
        max_length = int(lengths.max())
        max_edits = matching.edits(max_length)
        self.hash = CgkHash.for_recall(int(lengths.min()), max_edits, matching.recall)
        # Each edit changes at most two of an item's bigrams, so a match retains at least this many.
        self.min_pairs = min(
            n - 1 - 2 * matching.edits(n) for n in set(lengths.tolist())
        )
        self.reach = max_length + max_edits
        self._lone_words = symbols[starts[lengths == 1]]

        key_batches = list(self._keys(symbols, starts, starts + lengths))
        keys = np.concatenate([keys.ravel() for _, keys in key_batches])
        segment_starts = np.concatenate(
            [np.tile(batch_starts, len(keys)) for batch_starts, keys in key_batches]
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._owners = segment_starts[order].astype(np.int32)

    def possible_starts(
        self, symbols: np.ndarray, bigram_positions: np.ndarray
    ) -> np.ndarray:
        """Return the word offsets where a match could start, given where this class's bigrams occur."""
        if len(self._lone_words):
            return np.flatnonzero(np.isin(symbols, self._lone_words))
        latest = bigram_positions[: max(len(bigram_positions) - self.min_pairs + 1, 0)]
        earliest = np.maximum(
            bigram_positions[self.min_pairs - 1 :] + 2 - self.reach, 0
        )
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return ranges(earliest, np.maximum(latest + 1 - earliest, 0))

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window starts, segment starts) for the pairs that share an LSH key."""
        for batch_starts, keys in self._keys(symbols, starts, ends):
            bucket_starts = np.searchsorted(self._sorted_keys, keys)
            _, window_indices = hits = np.nonzero(
                self._sorted_keys.take(bucket_starts, mode="clip") == keys
            )
            counts = (
                np.searchsorted(self._sorted_keys, keys[hits], "right")
                - bucket_starts[hits]
            )
            packed_pairs = (
                np.repeat(batch_starts[window_indices], counts) << 32
                | self._owners[ranges(bucket_starts[hits], counts)]
            )
            yield np.divmod(np.unique(packed_pairs), 1 << 32)

    def _keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = 1 + MAX_EMBEDDED_SYMBOLS // self.hash.coins.size
        for offset in range(0, len(starts), batch_size):
            batch = slice(offset, offset + batch_size)
            yield starts[batch], self.hash.keys(symbols, starts[batch], ends[batch])


@dataclass
class _Candidate:
    """Unverified locations of an item in a document, as word offsets.

    Attributes:
        stretches: The (start, end) spans that may contain the full item.
        passages: Each passage's offset in the benchmark, and the span that may contain it.
    """

    stretches: list[tuple[int, int]] = field(default_factory=list)
    passages: list[tuple[int, int, int]] = field(default_factory=list)


class _Leak(NamedTuple):
    """A verified match of an item in a document, with its span in word offsets."""

    row: int
    start: int
    end: int
    distance: int
    item_id: int
    n_items: int = 1


class _Index:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        self._words = Words.of(items["text"].combine_chunks())
        self._first_words = self._words.first_words()
        self._symbols = symbols = self._words.hashes()
        item_lengths = np.diff(self._first_words)

        n_segments = -(-item_lengths // MAX_WINDOW_WORDS) * (
            item_lengths >= matching.min_words
        )
        item_idx = np.repeat(np.arange(len(item_lengths)), n_segments)
        segment_idx = ranges(0, n_segments)
        starts, ends = (
            self._first_words[item_idx]
            + item_lengths[item_idx] * boundary // n_segments[item_idx]
            for boundary in (segment_idx, segment_idx + 1)
        )
        # Bucket lengths on a log scale: lengths in a bucket are within 10% and share a window size.
        buckets = (np.log(ends - starts) / np.log(1.1)).astype(int)

        class_specs = [
            (
                1 << bucket % 16,
                starts[buckets == bucket],
                (ends - starts)[buckets == bucket],
            )
            for bucket in np.unique(buckets).tolist()
        ]
        if len(passage_starts := self._passage_starts(item_lengths)):
            class_specs.append(
                (
                    _PASSAGE_BIT,
                    passage_starts,
                    np.full_like(passage_starts, matching.passage_words),
                )
            )

        # Any passage within the edit limit retains at least one unchanged n-gram of this length.
        self._run_words = matching.passage_words // (
            matching.edits(matching.passage_words) + 1
        )
        ngram_starts = np.arange(len(symbols) - self._run_words + 1)
        self._runs = np.unique(self._run_hashes(symbols, ngram_starts))

        self._slot_bits = (8 * len(symbols) + 1024).bit_length()
        self._classes_of_pair = np.zeros(1 << self._slot_bits, np.uint32)
        self._classes: list[tuple[int, _SizeClassIndex]] = []
        slots = self._pair_slots(symbols)
        for class_bit, class_starts, lengths in class_specs:
            self._classes.append(
                (class_bit, _SizeClassIndex(symbols, class_starts, lengths, matching))
            )
            self._classes_of_pair[slots[ranges(class_starts, lengths - 1)]] |= class_bit

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the closest span for each (document, item) match in the batch."""
        matches = [
            (*(chunk[name][row].as_py() for name in DOC_KEY_COLUMNS), *leak)
            for chunk in iter_row_chunks([docs], "text", CHUNK_BYTES)
            for row, *leak in self._leaks(Words.of(chunk["text"]))
        ]
        columns = np.array(matches, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T
        return pa.record_batch(dict(zip(_MATCH_COLUMNS, columns)))

    def _passage_starts(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the offset of the first occurrence of each distinct passage in each item."""
        width = self._matching.passage_words
        counts = (item_lengths - width + 1) * (
            (item_lengths > width) & (item_lengths >= self._matching.min_words)
        )
        starts = ranges(self._first_words[:-1], counts)
        item_indices = np.repeat(np.arange(len(item_lengths), dtype=np.uint64), counts)
        passages = np.column_stack(
            [item_indices, self._symbols[starts[:, None] + np.arange(width)]]
        )
        return starts[np.unique(passages, axis=0, return_index=True)[1]]

    def _leaks(self, words: Words) -> Iterator[tuple[int, ...]]:
        full_leaks, partial_leaks = [], []
        for (row, item_idx), candidate in self._candidates(words).items():
            item_words = self._words.spelled(
                *self._first_words[item_idx : item_idx + 2]
            )
            distance, start, end = _find_closest_in_spans(
                item_words, words, candidate.stretches
            )
            if distance <= self._matching.edits(len(item_words)):
                full_leaks.append(_Leak(row, start, end, distance, self._ids[item_idx]))
            elif passage_spans := list(self._quoted(words, candidate.passages)):
                distance, start, end = _find_closest_in_spans(
                    item_words, words, passage_spans
                )
                partial_leaks.append(
                    _Leak(row, start, end, distance, self._ids[item_idx])
                )
        tolerance = self._matching.edits(self._matching.passage_words)
        for leak in (*full_leaks, *_deduplicate_leaks(partial_leaks, tolerance)):
            span = np.array([words.starts[leak.start], words.ends[leak.end - 1]])
            span -= words.text_starts[leak.row]
            yield leak.row, leak.item_id, leak.distance, *span, leak.n_items

    def _quoted(
        self, words: Words, passages: Iterable[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Verify candidate passages and yield the word spans that match within the edit rate."""
        width = self._matching.passage_words
        for passage_start, span_start, span_end in passages:
            passage = self._words.spelled(passage_start, passage_start + width)
            distance, start, end = find_closest_span(
                passage, words.spelled(span_start, span_end)
            )
            if distance <= self._matching.edits(width):
                yield span_start + start, span_start + end

    def _candidates(self, words: Words) -> dict[tuple[int, int], _Candidate]:
        """Group LSH collisions by (document, item) and collect the word spans around their windows."""
        doc_offsets = words.first_words()
        candidates = defaultdict(_Candidate)
        for class_bit, reach, window_start, segment_start in self._collisions(
            words.hashes(), doc_offsets
        ):
            row = int(doc_offsets.searchsorted(window_start, "right")) - 1
            item_idx = int(self._first_words.searchsorted(segment_start, "right")) - 1
            doc_start, doc_end = doc_offsets[row : row + 2].tolist()
            span_start, span_end = (
                self._first_words[item_idx : item_idx + 2]
                + (window_start - segment_start)
            ).tolist()
            margin = reach + self._matching.edits(span_end - span_start)
            candidate = candidates[row, item_idx]
            candidate.stretches.append(
                (max(span_start - margin, doc_start), min(span_end + margin, doc_end))
            )
            if class_bit == _PASSAGE_BIT:
                candidate.passages.append(
                    (segment_start, window_start, min(window_start + reach, doc_end))
                )
        return candidates

    def _collisions(
        self, symbols: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (class bit, maximum match length, window start, segment start) per LSH collision."""
        class_masks = self._classes_of_pair.take(self._pair_slots(symbols))
        bigram_hits = np.flatnonzero(class_masks)
        for class_bit, size_class in self._classes:
            bigram_positions = bigram_hits[class_masks[bigram_hits] & class_bit != 0]
            starts = size_class.possible_starts(symbols, bigram_positions)
            if class_bit == _PASSAGE_BIT:
                starts = starts[
                    self._has_enough_runs(
                        symbols, starts, bigram_positions, size_class.reach
                    )
                ]
            ends = doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
            for window_starts, segment_starts in size_class.collisions(
                symbols, starts, ends
            ):
                if class_bit == _PASSAGE_BIT:
                    mask = self._has_enough_words(
                        symbols, window_starts, segment_starts, size_class.reach
                    )
                    window_starts = window_starts[mask]
                    segment_starts = segment_starts[mask]
                for pair in zip(window_starts.tolist(), segment_starts.tolist()):
                    yield class_bit, size_class.reach, *pair

    def _has_enough_runs(
        self,
        symbols: np.ndarray,
        window_starts: np.ndarray,
        bigram_positions: np.ndarray,
        reach: int,
    ) -> np.ndarray:
        """Return a mask of the windows with enough benchmark n-grams to match some passage.

        Each edit changes at most n of a passage's n-grams.
        """
        width = self._matching.passage_words
        n = self._run_words
        last_bigrams = bigram_positions[n - 2 :]
        first_bigrams = bigram_positions[: len(last_bigrams)]
        starts = first_bigrams[last_bigrams - first_bigrams == n - 2]
        hashes = self._run_hashes(symbols, starts)
        ngram_hits = starts[
            self._runs.take(self._runs.searchsorted(hashes), mode="clip") == hashes
        ]
        hit_counts = ngram_hits.searchsorted(
            window_starts + reach - n, "right"
        ) - ngram_hits.searchsorted(window_starts)
        return hit_counts >= width - n + 1 - n * self._matching.edits(width)

    def _has_enough_words(
        self,
        symbols: np.ndarray,
        window_starts: np.ndarray,
        passage_starts: np.ndarray,
        reach: int,
    ) -> np.ndarray:
        """Return a mask of the windows that contain enough of their passage's words to match it.

        Each missing word costs at least one edit.
        """
        width = self._matching.passage_words
        window_symbols = symbols.take(
            window_starts + np.arange(reach)[:, None], mode="clip"
        )
        n_missing = sum(
            (window_symbols != self._symbols[passage_starts + offset]).all(axis=0)
            for offset in range(width)
        )
        return n_missing <= self._matching.edits(width)

    def _run_hashes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = symbols[starts]
        for offset in range(1, self._run_words):
            hashes = hashes * np.uint64(HASH_MULTIPLIER) + symbols[starts + offset]
        return hashes

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        bigram_hashes = mix64(symbols[:-1] * np.uint64(HASH_MULTIPLIER) + symbols[1:])
        return (bigram_hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)


def _find_closest_in_spans(
    item: list[bytes], words: Words, spans: list[tuple[int, int]]
) -> tuple[int, int, int]:
    """Return the best `find_closest_span` result across `spans`, which may overlap."""
    matches = []
    for span_start, span_end in _merge_spans(spans):
        distance, start, end = find_closest_span(
            item, words.spelled(span_start, span_end)
        )
        matches.append((distance, span_start + start, span_start + end))
    return min(matches)


def _deduplicate_leaks(leaks: list[_Leak], tolerance: int) -> Iterator[_Leak]:
    """Group leaks that start and end within `tolerance` words and yield the closest per group."""
    groups: list[list[_Leak]] = []
    for leak in sorted(leaks):
        first = groups[-1][0] if groups else None
        within_tolerance = (
            first
            and max(leak.start - first.start, abs(leak.end - first.end)) <= tolerance
        )
        if within_tolerance and leak.row == first.row:
            groups[-1].append(leak)
        else:
            groups.append([leak])
    for group in groups:
        closest = min(group, key=lambda leak: (leak.distance, leak.item_id))
        yield closest._replace(n_items=len(group))


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
