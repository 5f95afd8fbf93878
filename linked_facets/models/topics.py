"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

Each expectation-maximization (EM) pass scans all texts. Terms are hashed into a fixed number of
buckets (the `slots` column), so model size is bounded for any vocabulary and no term is dropped.
Each topic's top terms are computed afterwards from the unhashed terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linked_facets.functions import text
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.operators.ranking import top_per_group
from linked_facets.session import register_pickle_by_value
from linked_facets.sources.scratch import (
    materialize,
    materialize_observed,
    materialized,
)

register_pickle_by_value(__name__)

NUM_HASH_BUCKETS = 1 << 18
NUM_PASSES = 12
# Number of updates to each text's topic mixture per pass.
NUM_INFERENCE_ITERATIONS = 15
# Pseudo-count added to every (topic, bucket) pair.
SMOOTHING = 0.01
MINI_BATCH_SIZE = 200


def find_topics(
    df: DataFrame,
    key: str,
    field: str,
    n_topics: int,
    n_top_terms: int,
    seed: int,
    analyzer: text.Analyzer = text.english,
) -> DataFrame:
    """Return each text's key, its dominant `topic`, its `topic_share` and the top `topic_terms`.

    These three columns are null only for texts with no terms.
    """
    terms = F.coalesce(text.terms(field, analyzer), F.array()).alias("terms")
    buckets_sql = (
        f"transform(terms, term -> pmod(hash(term), {NUM_HASH_BUCKETS})) AS slots"
    )
    with materialized(df.select(key, terms).selectExpr("*", buckets_sql)) as documents:
        model = _fit(documents.select("slots"), n_topics, seed)

        @F.arrow_udf("topic bigint, topic_share double")
        def predict_topic(texts: pa.Array) -> pa.Array:
            return model.main_topics(texts)

        assignments = documents.withColumn("main", predict_topic("slots"))
        assignments = materialize(assignments.select(key, "main.*", "terms"))
    top_terms = _top_topic_terms(assignments, n_top_terms)
    with_top_terms = lookup_join(
        assignments.drop("terms"), top_terms, "topic", "left", Salting(assignments, key)
    )
    return with_top_terms.select(key, "topic", "topic_share", "topic_terms")


@dataclass(frozen=True)
class _TopicModel:
    """The sorted hash buckets seen in the corpus (`slots`) and their per-topic probabilities."""

    slots: np.ndarray
    weights: np.ndarray

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step on one partition, yielding each bucket's expected count per topic."""
        totals = np.zeros(self.weights.shape[::-1])
        for batch in batches:
            for _, _, bucket_idx, topic_counts in self._explain(batch["slots"]):
                for total, counts in zip(totals, topic_counts.T):
                    np.add.at(total, bucket_idx, counts)
        seen = totals.any(axis=0)
        yield pa.record_batch(
            [self.slots[seen], *totals[:, seen]], _count_column_names(len(totals))
        )

    def main_topics(self, texts: pa.Array) -> pa.StructArray:
        mixtures = np.zeros((len(texts), self.weights.shape[1]))
        for text_idx, mixture, _, _ in self._explain(texts):
            mixtures[text_idx] = mixture
        is_empty = ~mixtures.any(axis=1)
        columns = [
            pa.array(f(mixtures, axis=1), mask=is_empty) for f in (np.argmax, np.max)
        ]
        return pa.StructArray.from_arrays(columns, ["topic", "topic_share"])

    def _explain(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices and inferred topic mixtures of non-empty texts, in mini-batches.

        Also yields each distinct (text, bucket) pair's row in `weights` and expected topic counts.
        """
        for batch_start in range(0, len(texts), MINI_BATCH_SIZE):
            batch = texts.slice(batch_start, MINI_BATCH_SIZE)
            parent_idx = np.repeat(
                np.arange(len(batch)), batch.value_lengths().to_numpy()
            )
            pairs, counts = np.unique(
                parent_idx * NUM_HASH_BUCKETS + batch.flatten().to_numpy(),
                return_counts=True,
            )
            if not len(pairs):
                continue
            text_idx, starts, sizes = np.unique(
                pairs // NUM_HASH_BUCKETS, return_index=True, return_counts=True
            )
            bucket_idx = np.searchsorted(self.slots, pairs % NUM_HASH_BUCKETS)
            weights = self.weights[bucket_idx]
            mixture = np.ones((len(text_idx), self.weights.shape[1]))
            for _ in range(NUM_INFERENCE_ITERATIONS):
                topic_counts = weights * np.repeat(mixture, sizes, axis=0)
                topic_counts *= (counts / np.einsum("ij->i", topic_counts))[:, None]
                mixture = np.add.reduceat(topic_counts, starts)
            yield batch_start + text_idx, mixture / mixture.sum(
                axis=1, keepdims=True
            ), bucket_idx, topic_counts


def _fit(documents: DataFrame, n_topics: int, seed: int) -> _TopicModel:
    distinct_buckets = (
        documents.selectExpr("explode(slots) AS slot").distinct().toArrow()["slot"]
    )
    buckets = np.sort(distinct_buckets.to_numpy())
    model = _TopicModel(
        buckets, np.random.default_rng(seed).gamma(10, size=(len(buckets), n_topics))
    )
    bucket_col, *topic_cols = _count_column_names(n_topics)
    schema = ", ".join(
        [f"{bucket_col} int", *(f"{topic_col} double" for topic_col in topic_cols)]
    )
    for _ in range(NUM_PASSES if len(buckets) else 0):
        expected_counts = (
            documents.mapInArrow(model.expected_counts, schema)
            .groupBy(bucket_col)
            .sum(*topic_cols)
        )
        counts = (
            np.column_stack(expected_counts.toArrow().sort_by(bucket_col).columns[1:])
            + SMOOTHING
        )
        model = _TopicModel(buckets, counts / counts.sum(axis=0))
    return model


def _count_column_names(n_topics: int) -> list[str]:
    return ["slot", *(f"topic{topic_id}" for topic_id in range(n_topics))]


def _top_topic_terms(assignments: DataFrame, n_top_terms: int) -> DataFrame:
    """Return each topic's top terms, ranked by count times log lift over the whole corpus."""
    counts, metrics = materialize_observed(
        assignments.selectExpr("topic", "explode(terms) AS term")
        .groupBy("topic", "term")
        .count(),
        terms=F.sum("count"),
    )
    with_marginals = counts
    for join_key in ("topic", "term"):
        with_marginals = lookup_join(
            with_marginals,
            counts.groupBy(join_key).agg(F.sum("count").alias(f"of_{join_key}")),
            join_key,
        )
    lift_sql = f"count / of_topic / of_term * {metrics['terms'] or 1}"
    scored = with_marginals.selectExpr(
        "topic", "term", "count", f"round(count * ln({lift_sql}), 6) AS score"
    )
    top_terms = top_per_group(
        scored, ["topic"], [F.desc("score"), F.desc("count"), "term"], n_top_terms
    )
    topic_terms_col = F.expr(
        "sort_array(collect_list(struct(rank, term))).term AS topic_terms"
    )
    return materialize(top_terms.groupBy("topic").agg(topic_terms_col))
