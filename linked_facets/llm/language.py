"""Language identification with a byte-level bidirectional GRU.

The network processes the full lowercased text in both directions and classifies every byte. The
document's probabilities are the mean over its bytes. Texts are split into windows only so that
about a thousand can be batched into one matrix multiplication: each window is initialized with the
final hidden states of its two neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.llm.arrays import (
    iter_text_chunks,
    flatten_to_bytes,
    ranges,
    find_run_starts,
)
from linked_facets.llm.documents import expand_struct
from linked_facets.llm.gru import PADDING_SYMBOL, ByteGru
from linked_facets.llm.optimizer import Adam
from linked_facets.llm.sampling import Sample, draw_balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_PASS = 768
WINDOWS_PER_STEP = 64
CHUNK_BYTES = 4 << 20
# Hidden states propagate sequentially through a lane of this many windows. Lanes run in parallel.
WINDOWS_PER_LANE = 64
# State changes below this threshold (roughly float32 rounding error) are not propagated further.
STATE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, which are empty if there was no training data."""

    languages: list[str]
    network: ByteGru

    @staticmethod
    def fit(sample: Sample, hidden: int, steps: int, seed: int = 0) -> "LanguageModel":
        """Train on random windows from the sample's texts, sampling languages uniformly."""
        rng = np.random.default_rng(seed)
        network = ByteGru(hidden, len(sample.classes), rng)
        model = LanguageModel([str(name) for name in sample.classes], network)
        if not sample.classes:
            return model

        data, offsets = _to_lowercase_bytes(sample.texts)
        weights = 1 / np.bincount(sample.labels)[sample.labels] / len(sample.classes)
        optimizer = Adam(network.parameters, rate=0.02, steps=steps)
        states = None
        for batch in rng.choice(len(weights), (steps, WINDOWS_PER_STEP), p=weights):
            text_starts = offsets[batch]
            text_ends = offsets[batch + 1]
            starts = rng.integers(
                text_starts,
                np.maximum(text_ends - WINDOW_BYTES, text_starts),
                endpoint=True,
            )
            # Truncate some windows to simulate the partial window at the end of a text.
            sizes = np.minimum(
                text_ends - starts, rng.integers(4, 3 * WINDOW_BYTES, len(batch))
            )
            symbols = _extract_windows(data, starts, sizes)
            labels = np.broadcast_to(sample.labels[batch], symbols.shape)
            optimizer.step(network.gradients(symbols, labels, states)[1])
            # Carry about half of the states into the next batch to simulate language switches.
            states = network.final_states(symbols, symbols, states)
            states[:, rng.random(len(batch)) < 0.5] = 0
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (0 if it is empty)."""
        data, offsets = _to_lowercase_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities in self._label_windows(data, offsets):
            np.add.at(totals, text_indices, probabilities.sum(axis=1).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(texts):
            probs = np.concatenate(
                [self.probabilities(c) for c in iter_text_chunks(texts, CHUNK_BYTES)]
            )
            has_letter = _has_letter(texts)
            labels[has_letter] = probs.argmax(axis=1)[has_letter]
            scores[has_letter] = probs.max(axis=1).clip(0, 1)[has_letter]
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
        """Yield each text's (start, end, language) spans, labelling code points by first byte."""
        data, offsets = _to_lowercase_bytes(texts)
        batches = self._label_windows(data, offsets) if self.languages else ()
        batch_labels = [
            probs.argmax(axis=0).T[probs.any(axis=0).T] for _, probs in batches
        ]
        byte_labels = np.concatenate([np.zeros(0, int), *batch_labels])
        for (text_start, text_end), has_labels in zip(
            pairwise(offsets), _has_letter(texts) & bool(batch_labels)
        ):
            is_first_byte = (data[text_start:text_end] & 0xC0 != 0x80) & has_labels
            labels = byte_labels[text_start + np.flatnonzero(is_first_byte)]
            bounds = pairwise([*find_run_starts(labels).tolist(), len(labels)])
            yield [
                (start, stop, self.languages[labels[start]]) for start, stop in bounds
            ]

    def _label_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and per-byte probabilities of each window, in batches."""
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_indices] + ranges(0, window_counts) * WINDOW_BYTES
        sizes = offsets[text_indices + 1] - starts
        states = self._carried_states(data, starts, sizes, text_indices)
        for batch_start in range(0, len(text_indices), WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            symbols = _extract_windows(data, starts[batch], sizes[batch])
            yield text_indices[batch], self.network.probabilities(
                symbols, states[:, batch]
            )

    def _carried_states(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's initial hidden states as if its whole text were read in one pass.

        Uses fixed-point iteration: lanes of windows are processed in parallel from zero states, and
        a window is recomputed whenever its incoming state changes. GRU state decays, so this
        usually converges within a few windows. The backward direction indexes windows from the
        end, so both directions can share one schedule.
        """
        states = self.network.zero_states(len(text_indices))
        is_stale = np.ones(len(text_indices), bool)
        carry_mask = np.stack(
            [same_text := text_indices[1:] == text_indices[:-1], same_text[::-1]]
        )[..., None]
        lane_offsets = cycle(range(WINDOWS_PER_LANE))
        while is_stale[:-1].any():
            offset = next(lane_offsets)
            idx = offset + WINDOWS_PER_LANE * np.flatnonzero(
                is_stale[offset:-1:WINDOWS_PER_LANE]
            )
            if len(idx):
                windows = (
                    _extract_windows(data, starts[i], sizes[i]) for i in (idx, ~idx)
                )
                next_states = (
                    self.network.final_states(*windows, states[:, idx].copy())
                    * carry_mask[:, idx]
                )
                is_stale[idx] = False
                is_stale[idx + 1] |= (
                    abs(next_states - states[:, idx + 1]) > STATE_TOLERANCE
                ).any((0, 2))
                states[:, idx + 1] = next_states
        return np.stack([states[0], states[1, ::-1]])


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    *,
    hidden: int = 8,
    steps: int = 300,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    id: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Train a model to predict the language in the `label` column from the text alone.

    Rows with a null id, label or text are ignored. Duplicate rows count once.

    Args:
        hidden: Hidden units per direction. Eight is enough for a handful of languages; increase it
            and `steps` for more.
        max_rows, max_bytes: Size limits for the training sample, which consists of whole texts.
    """
    sample = draw_balanced_sample(docs, docs, label, max_rows, max_bytes, id, text)
    return LanguageModel.fit(sample, hidden, steps)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and its probability `score`.

    Texts that are null or contain no letters get 'und' and a score of 0, as do all texts if the
    model has no languages. Ties are broken alphabetically. Rows are scored independently, so
    duplicates get the same result. No shuffle is required.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    return expand_struct(docs, identify(F.make_valid_utf8(text)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts that are null or contain no letters
    are always dropped. The schema is unchanged.
    """
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        names, scores = model.identify(texts).flatten()
        is_confident = pc.and_(
            pc.greater_equal(scores, min_score), pc.greater(scores, 0)
        )
        return pc.and_(pc.is_in(names, allowed_languages), is_confident)

    return docs.where(is_accepted(F.make_valid_utf8(text)))


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_spans`, the spans of consecutive code points with the same predicted language.

    Each span has `start` (0-based), `end` (exclusive) and `lang`. An 'und' text has no spans.
    """
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})

    @F.arrow_udf("array<struct<start: int, end: int, lang: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        text_spans = (
            runs
            for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            for runs in model.spans(chunk)
        )
        return pa.array(text_spans, pa.list_(span_type))

    return docs.withColumn("lang_spans", spans(F.make_valid_utf8(text)))


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply `flatten_to_bytes` to the lowercased texts and pad the buffer by one full window."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    return np.pad(data, (0, WINDOW_BYTES)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the windows at `starts` as a (position, window) array, padded beyond `sizes`."""
    symbols = sliding_window_view(data, WINDOW_BYTES)[starts].T.astype(
        np.int16, order="C"
    )
    symbols[np.arange(WINDOW_BYTES)[:, None] >= sizes] = PADDING_SYMBOL
    return symbols


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)
