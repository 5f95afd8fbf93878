"""Toxicity scoring with a bag-of-subwords model (Joulin et al., 2017; Bojanowski et al., 2017).

Every character n-gram of every word, word boundaries included, is hashed to a row of an embedding
table. A text is represented by the mean of its n-gram embeddings and classified by a linear softmax
layer. The embeddings and the classifier are trained jointly. A misspelling unseen in training still
shares most of its n-grams, and therefore its embeddings, with the original word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.llm.arrays import Words, iter_text_chunks, segment_sums
from linked_facets.llm.optimizer import Adam, softmax
from linked_facets.llm.sampling import Sample, draw_balanced_sample

NGRAM_SIZES = range(3, 9)
BUCKET_BITS = 21
NUM_BUCKETS = 1 << BUCKET_BITS
# Zero vectors added to every text's average, so short texts get less confident scores than long ones.
PADDING = 600
# An embedding stays zero unless its n-grams favor one class by this many standard deviations.
MIN_EVIDENCE = 1.5
# It also stays zero if its learning rate is below this fraction of the maximum, as for common n-grams.
MIN_SCALE = 0.002
WEIGHT_DECAY = 0.01
CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """The `embeddings` of the selected hash `buckets`, and a clean/toxic softmax classifier.

    All other buckets map to the zero vector.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fit(
        sample: Sample, dimensions: int, steps: int, seed: int = 0
    ) -> "ToxicityModel":
        """Jointly train the embeddings and classifier to minimize cross-entropy on the sample."""
        weights = np.random.default_rng(seed).normal(
            0, dimensions**-0.5, (dimensions, 2)
        )
        bias = np.zeros(2)
        if len(sample.classes) < 2:
            bias[int(sample.classes == [1])] = 10
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros((0, dimensions)), weights, bias
            )

        scales = _bucket_learning_rate_scales(sample)
        buckets = np.flatnonzero(scales > MIN_SCALE * scales.max())
        text_idx, embedding_idx, freqs = _build_averaging_matrix(sample.texts, buckets)
        n_texts = len(sample.texts)
        scales = scales[buckets]
        if len(embedding_idx):
            scales /= np.sqrt(
                np.mean(
                    np.bincount(text_idx, freqs * scales[embedding_idx], n_texts) ** 2
                )
            )
        freqs *= scales[embedding_idx]

        embeddings = np.zeros((len(buckets), dimensions))
        targets = np.eye(2)[sample.labels]
        optimizer = Adam([embeddings, weights, bias], 0.1, steps)
        decay = WEIGHT_DECAY / n_texts
        for _ in range(steps):
            # The logits are linear in the embeddings, so projection can precede averaging.
            projected = (embeddings @ weights).T
            logits = np.stack(
                [
                    np.bincount(text_idx, freqs * p[embedding_idx], n_texts)
                    for p in projected
                ],
                1,
            )
            d_logits = (softmax(logits + bias, axis=1) - targets) / n_texts
            d_projected = np.stack(
                [
                    np.bincount(embedding_idx, freqs * d[text_idx], len(buckets))
                    for d in d_logits.T
                ]
            )
            d_embeddings = d_projected.T @ weights.T + decay * embeddings
            optimizer.step(
                [
                    d_embeddings,
                    (d_projected @ embeddings).T + decay * weights,
                    d_logits.sum(0),
                ]
            )

        # Correct the class priors, since the sample is more balanced than the corpus.
        bias += np.log(sample.totals / np.bincount(sample.labels))
        return ToxicityModel(buckets, embeddings * scales[:, None], weights, bias)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        has_embedding = np.zeros(NUM_BUCKETS, bool)
        has_embedding[self.buckets] = True
        averages = [np.zeros((0, len(self.weights)))]
        for chunk in iter_text_chunks(texts, CHUNK_BYTES):
            sums, sizes = 0, PADDING
            for buckets, offsets in _hash_char_ngrams(chunk):
                positions = np.flatnonzero(has_embedding.take(buckets))
                vectors = self.embeddings[
                    np.searchsorted(self.buckets, buckets[positions])
                ]
                sums += segment_sums(vectors, np.searchsorted(positions, offsets))
                sizes += np.diff(offsets)
            averages.append(sums / sizes[:, None])
        return np.concatenate(averages)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return softmax(self.embed(texts) @ self.weights + self.bias, axis=1)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    dimensions: int = 8,
    steps: int = 60,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the documents labelled in `labels`, with 0 for clean and 1 for toxic.

    Rows with a null id, label or text are ignored. An id with conflicting labels counts as toxic.
    With examples of only one class, the model always predicts that class; with no examples, it
    predicts clean.

    Args:
        max_rows, max_bytes: Size limits for the training sample, which consists of whole texts.
    """
    binary_labels = labels.select(
        id, (F.col(label).cast("int") != 0).cast("int").alias(label)
    )
    sample = draw_balanced_sample(
        docs, binary_labels, label, max_rows, max_bytes, id, text
    )
    return ToxicityModel.fit(sample, dimensions, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the whole text is toxic.

    A text that is null or has no words gets the score of the zero vector. Rows are scored
    independently, so duplicates get the same score and no shuffle is needed.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", predict_toxicity(F.make_valid_utf8(text)))


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash buckets of all n-grams and their per-text offsets."""
    words = Words.of(texts)
    characters = words.characters
    in_word = words.characters != 0
    hashes = (characters + np.uint32(1)) * _HASH_MULTIPLIER
    in_one_word = np.ones(len(characters), bool)
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint32(15) ^ characters[size - 1 :]
        ) * _HASH_MULTIPLIER
        # Only the first and the last character of an n-gram may be a word boundary.
        in_one_word = in_one_word[:-1] & (in_word[size - 2 : -1] if size > 2 else True)
        if size in NGRAM_SIZES:
            positions = np.flatnonzero(in_one_word)
            yield hashes[positions] >> (32 - BUCKET_BITS), np.searchsorted(
                positions, words.text_starts - 1
            )


def _iter_bucket_weights(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of distinct (text index, bucket) pairs with their weights in the text's mean."""
    chunk_start = 0
    for chunk in iter_text_chunks(texts, CHUNK_BYTES):
        keys, sizes = [], PADDING
        for buckets, offsets in _hash_char_ngrams(chunk):
            keys.append(
                np.repeat(np.arange(len(chunk)), np.diff(offsets)) << BUCKET_BITS
                | buckets
            )
            sizes += np.diff(offsets)
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx = pairs >> BUCKET_BITS
        yield chunk_start + text_idx, pairs % NUM_BUCKETS, counts / sizes[text_idx]
        chunk_start += len(chunk)


def _build_averaging_matrix(texts: pa.Array, buckets: np.ndarray) -> list[np.ndarray]:
    """Build the sparse averaging matrix in COO format: text index, index into `buckets`, weight."""
    bucket_to_row = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    entries = []
    for text_idx, bucket_ids, freqs in _iter_bucket_weights(texts):
        is_selected = bucket_to_row[bucket_ids] >= 0
        entries.append(
            (
                text_idx[is_selected],
                bucket_to_row[bucket_ids[is_selected]],
                freqs[is_selected],
            )
        )
    return [np.concatenate(column) for column in zip(*entries)]


def _bucket_learning_rate_scales(sample: Sample) -> np.ndarray:
    """Return each bucket's learning rate scale, based on its squared class log-count ratio.

    Toxic terms account for a few n-grams among thousands. With a uniform learning rate, the model
    would overfit to the sample's topics before learning them (see Wang and Manning, 2012).
    """
    doc_freqs = np.zeros((2, NUM_BUCKETS), np.int32)
    for text_idx, buckets, _ in _iter_bucket_weights(sample.texts):
        np.add.at(
            doc_freqs.ravel(),
            sample.labels[text_idx] * NUM_BUCKETS + buckets,
            np.int32(1),
        )
    scales = np.zeros(NUM_BUCKETS)
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    clean, toxic = doc_freqs[:, seen]
    toxic_rate = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
    stddev = np.sqrt((clean + toxic + 2) * toxic_rate * (1 - toxic_rate))
    z_scores = np.abs(toxic - toxic_rate * (clean + toxic)) / stddev
    log_ratio = np.log((toxic / toxic_rate + 4) / (clean / (1 - toxic_rate) + 4))
    scales[seen] = (log_ratio * np.clip(z_scores / MIN_EVIDENCE - 1, 0, 1)) ** 2
    return scales
