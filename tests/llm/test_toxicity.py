"""Tests for the toxicity model. All insults and their misspellings are synthetic."""

import re
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from linked_facets.llm import jobs, toxicity
from linked_facets.llm.sampling import Sample
from linked_facets.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def generate_text_with_word(rng: Random, word: str) -> str:
    return f"{random_text(rng, 25)} {word} {random_text(rng, 25)} {word}"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    insults = [
        rng.choice(["snarglewort", "plonktwizzle"]) * (n % 5 == 0) for n in range(400)
    ]
    rows = [
        (n, generate_text_with_word(rng, insult)) for n, insult in enumerate(insults)
    ]
    label_rows = [
        *enumerate(map(int, map(bool, insults))),
        (0, 0),
        (None, 1),
        (9001, 1),
        (1, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return train_toxicity_model(
        docs_df, with_clashing_columns(labels(spark, label_rows))
    )


def reference_embedding(model: ToxicityModel, text: str) -> np.ndarray:
    """Return the mean character n-gram embedding, wrapping each word in boundary markers."""

    def hash_bucket(ngram: str) -> int:
        hash_value = (ord(ngram[0]) + 1) * 0x9E3779B1 % 2**32
        for character in ngram[1:]:
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
        return hash_value >> (32 - toxicity.BUCKET_BITS)

    padded_words = [f"\0{word}\0" for word in re.findall(r"[^\W_]+", text.lower())]
    ngrams = [
        word[start : start + size]
        for word in padded_words
        for size in toxicity.NGRAM_SIZES
        for start in range(len(word) - size + 1)
    ]
    vectors = dict(zip(model.buckets, model.embeddings))
    zero = np.zeros(len(model.weights))
    total = sum((vectors.get(hash_bucket(ngram), zero) for ngram in ngrams), zero)
    return total / (len(ngrams) + toxicity.PADDING)


def test_text_embedding_is_mean_of_ngram_embeddings(model):
    texts = [
        "",
        "a",
        "You SNARGLEWORT, é_plonktwizzle!",
        generate_text_with_word(Random(1), "snarglewort"),
    ]
    expected = np.array([reference_embedding(model, text) for text in texts])
    assert expected[2].any() and model.embed(pa.array(texts)) == pytest.approx(expected)


def test_gradients_match_finite_differences(monkeypatch):
    targets = np.arange(40) % 2
    rng = np.random.default_rng(0)
    texts = pa.array(
        [
            generate_text_with_word(Random(n), "snarglewort" * target)
            for n, target in enumerate(targets)
        ]
    )
    sample = Sample(texts, targets, [0, 1], np.bincount(targets))

    def compute_loss_and_gradients(
        offsets: list[np.ndarray],
    ) -> tuple[float, list[np.ndarray]]:
        """Return the training loss and gradients with `offsets` added to the initial parameters."""
        shifted_params, gradients = [], []

        def stub_optimizer(parameters, *_):
            shifted_params.extend(
                np.add(*pair, out=pair[0]) for pair in zip(parameters, offsets)
            )
            return SimpleNamespace(step=gradients.extend)

        monkeypatch.setattr(toxicity, "Adam", stub_optimizer)
        scores = ToxicityModel.fit(sample, dimensions=3, steps=1).scores(texts)
        l2_penalty = (
            toxicity.WEIGHT_DECAY
            / len(targets)
            / 2
            * sum((v * v).sum() for v in shifted_params[:2])
        )
        return (
            l2_penalty - np.log(np.where(targets, scores, 1 - scores)).mean(),
            gradients,
        )

    point = [
        rng.normal(size=gradient.shape)
        for gradient in compute_loss_and_gradients([])[1]
    ]
    for index, gradient in enumerate(compute_loss_and_gradients(point)[1]):
        deltas = [
            (n == index) * 1e-6 * rng.normal(size=v.shape) for n, v in enumerate(point)
        ]
        loss_plus, loss_minus = (
            compute_loss_and_gradients([*map(op, point, deltas)])[0]
            for op in (np.add, np.subtract)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * deltas[index]).sum(), rel=1e-4
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (n, generate_text_with_word(Random(n), "snarglewort" * (n % 3 == 0)))
        for n in range(90)
    ]
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(90)])
    results = []
    for name, label_expr in ("a", "toxic"), (
        "b",
        "toxic ^ int(crc32(string(doc_id)) % 4 = 2)",
    ):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        relabeled_df = labels_df.selectExpr("doc_id", f"{label_expr} AS toxic")
        relabeled_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scored_rows = jobs.toxicity_scores(spark, f"{tmp_path}/{name}").collect()
        results.append([row.score for row in sorted(scored_rows)])
    assert results[0] == pytest.approx(results[1], abs=1e-12) and max(results[0]) > 0.5


def test_generalizes_to_unseen_misspellings(model):
    words = [
        "SNARGLEWORT!",
        "snargleworrt",
        "plonktwizle",
        "snarglew0rts",
        "weather",
        "",
    ]
    scores = model.scores(
        pa.array([generate_text_with_word(Random(1), word) for word in words])
    )
    assert (scores >= 0.3).tolist() == [True, True, True, True, False, False]
    original, misspelled = model.embed(pa.array(["snarglewort", "snarglwort"]))
    assert (
        original @ misspelled
        > 0.9 * np.linalg.norm(original) * np.linalg.norm(misspelled)
        > 0
    )


def test_scores_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = random_text(rng, 100_000) + " snarglewort" * 5_000
    docs_df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (1, long_text)]))
    actual = score_toxicity(docs_df.withColumn("score", docs_df.text), model).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in actual if not 0 <= row.score < 0.3] == [1]
    assert len({row.score for row in actual if row.doc_id in (9001, 9002, 9003)}) == 1
    assert_clashing_columns_kept(actual)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_equals_base_rate_without_training_signal(spark, marks, score):
    docs_df = documents(spark, [(1, "same words"), (2, "same words")])
    model = train_toxicity_model(docs_df, labels(spark, marks))
    assert model.scores(pa.array(["any text"])) == pytest.approx([score], abs=0.001)


def test_held_out_f1_on_sample_corpus(spark, medium_release):
    labels_df = spark.read.parquet(f"{medium_release}/labels.parquet")
    held_out_df = (
        jobs.toxicity_scores(spark, medium_release)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    f1 = held_out_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()[0]
    assert f1 > 0.75
