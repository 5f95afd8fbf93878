"""Texts as flat NumPy arrays, for the work inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-spread bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Kana and Han code points. These scripts use no spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about `max_bytes` each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = [
        *find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist(),
        len(texts),
    ]
    return (texts.slice(first, end - first) for first, end in zip(cuts, cuts[1:]))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows of some batches, sliced as `chunks` slices their column `text`."""
    for batch in batches:
        first = 0
        for chunk in iter_text_chunks(batch[text], max_bytes):
            yield batch.slice(first, len(chunk))
            first += len(chunk)


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """The number and text of each row that holds a pattern, found fast by RE2."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each. Null counts as empty."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of an array, cut into consecutive values of the given numbers of elements."""
    offsets = (sizes_to_offsets(sizes) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of `range(start, start + size)` for each pair, end to end."""
    edges = sizes_to_offsets(sizes)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal elements starts."""
    return np.flatnonzero(change_mask(values))


def segment_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sums of `values` between consecutive `edges`, which cover them. An empty one is 0."""
    sums = np.zeros((len(edges) - 1, *values.shape[1:]), values.dtype)
    if (filled := edges[:-1] < edges[1:]).any():
        sums[filled] = np.add.reduceat(values, edges[:-1][filled], axis=0)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on all."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The lower-cased words of some texts. A word is a run of letters and digits.

    Attributes:
        characters: The code points of all texts, with 0 for whatever is not part of a word, and
            one more 0 before each text and after the last.
        starts, ends: Where each word lies in `characters`.
        text_starts: Where each text starts in `characters`, and where another one would.
    """

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts into words. Null counts as empty."""
        # Arrow lower-cases one code point into one, so positions stay those of the original.
        lowered = pc.utf8_lower(texts).fill_null("").to_pylist()
        points = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le"), "<u4")
        alphabet = np.arange(int(points.max(initial=0)) + 1, dtype="<u4")
        characters = (alphabet * np.strings.isalnum(alphabet.view("<U1"))).take(points)

        in_word = characters != 0
        apart = in_word[1:] != in_word[:-1]
        for low, high in UNSPACED_SCRIPT_RANGES:
            if len(alphabet) > low:
                alone = (characters >= low) & (characters <= high)
                apart |= alone[1:] | alone[:-1]
        starts = np.flatnonzero(apart & in_word[1:]) + 1
        ends = np.flatnonzero(apart & in_word[:-1]) + 1
        return Words(
            characters,
            starts,
            ends,
            sizes_to_offsets([len(text) + 1 for text in lowered]) + 1,
        )

    def first_words(self) -> np.ndarray:
        """The number of each text's first word, and then the number of all words."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a sum over its characters, each with the two before it."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        wide = self.characters.astype(np.uint64)
        inner = wide.copy()
        inner[self.starts] = 0
        follows = inner != 0
        previous = np.roll(wide, 1) * follows
        before_that = np.roll(previous, 1) * follows
        triples = wide | previous << np.uint64(21) | before_that << np.uint64(42)
        return np.add.reduceat(mix64(triples), self.starts)

    def spelled(self, first: int, end: int) -> list[bytes]:
        """The words from number `first` up to `end`, as values that are equal only if they are."""
        spans = zip(self.starts[first:end].tolist(), self.ends[first:end].tolist())
        return [self.characters[start:stop].tobytes() for start, stop in spans]
