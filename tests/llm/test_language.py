from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linked_facets.llm import jobs
from linked_facets.llm.gru import PADDING_SYMBOL, VOCAB_SIZE, ByteGru
from linked_facets.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    label_language_spans,
    train_language_model,
)
from linked_facets.llm.sampling import draw_balanced_sample
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)

# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γε", "λο"],
}
COLUMNS = "doc_id bigint, text string, lang string"


def generate_text(rng: Random, language: str, count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, languages = Random(0), list(SYLLABLES) * 20
    rows = [
        (n, generate_text(rng, language, 40), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (None, "abc", "none"),
        (100, None, "none"),
        (101, "", "none"),
        (102, "abc", None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(create_small_dataframe(spark, rows + edge_cases, COLUMNS))
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, rng, np.float64)
    symbols = rng.integers(0, 5, (6, 4))
    labels = rng.integers(0, 4, (6, 4))
    symbols[4:, 0] = PADDING_SYMBOL
    for param, gradient in zip(
        network.parameters, network.gradients(symbols, labels)[1]
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        loss_plus = network.gradients(symbols, labels)[0]
        param -= 2 * step
        loss_minus = network.gradients(symbols, labels)[0]
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru(8, 3, np.random.default_rng(0))
    windows = np.array(
        [
            [1, 2, 3, PADDING_SYMBOL],
            [9, 2, 3, PADDING_SYMBOL],
            [1, 2, 9, PADDING_SYMBOL],
        ]
    ).T
    probs = network.probabilities(windows)
    assert len({tuple(probs[:, 1, window]) for window in range(3)}) == 3
    assert probs[:, :3] == pytest.approx(network.probabilities(windows[:3]), abs=1e-6)
    assert not probs[:, 3].any()


def test_classifies_unseen_texts_using_all_bytes(spark, model):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, language, 5).upper(), language)
        for n, language in enumerate(SYLLABLES)
    ]
    rows.append(
        (
            9,
            generate_text(rng, "up", 40_000) + generate_text(rng, "down", 80_000),
            "down",
        )
    )
    result = (
        identify_languages(create_small_dataframe(spark, rows, COLUMNS), model)
        .sort("doc_id")
        .collect()
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in result] == [row.lang for row in result]
    assert [row.score for row in result] == pytest.approx([1, 1, 1, 2 / 3], abs=0.05)


def test_scores_are_independent_of_batching(model):
    texts = pa.array([generate_text(Random(n), "up", n) for n in range(40)])
    unbatched = [model.probabilities(texts[n : n + 1])[0] for n in range(40)]
    assert model.probabilities(texts) == pytest.approx(np.array(unbatched), abs=1e-5)


def reference_probabilities(network: ByteGru, text: str) -> np.ndarray:
    """Compute language probabilities with a byte-by-byte forward pass over the whole text."""
    text_bytes, logits = text.encode(), 0
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.inputs.shape[-1])
        states = []
        for byte in text_bytes[::step]:
            x_z, x_r, x_n = network.inputs[:, byte + direction * VOCAB_SIZE]
            h_z, h_r, h_n = state @ network.recurrent[:, direction]
            candidate = np.tanh(x_n + (x_r + h_r).clip(0, 1) * h_n)
            states.append(state := state + (x_z + h_z).clip(0, 1) * (candidate - state))
        logits = logits + network.output[direction] @ np.array(states[::step]).T
    exp_logits = np.exp(logits + network.bias)
    return (exp_logits / exp_logits.sum(axis=0)).mean(axis=1)


def test_windowed_inference_matches_full_forward_pass(model):
    rng = Random(2)
    long_memory_gru = ByteGru(4, 3, np.random.default_rng(0))
    (
        long_memory_gru.inputs[0, long_memory_gru.inputs[0] > -1],
        long_memory_gru.recurrent[0],
    ) = (0.0005, 0)
    texts = [
        " ".join(generate_text(rng, language, size) for language in SYLLABLES)
        for size in (1, 500, 9, 30)
    ]
    for classifier in model, LanguageModel(model.languages, long_memory_gru):
        expected = np.array(
            [reference_probabilities(classifier.network, text) for text in texts]
        )
        assert classifier.probabilities(pa.array(texts)) == pytest.approx(
            expected, abs=1e-4
        )


def test_ties_resolve_to_first_language():
    network = ByteGru(2, 2, np.random.default_rng(0))
    network.output[:] = 0
    (prediction,) = (
        LanguageModel(["de", "en"], network).identify(pa.array(["text"])).to_pylist()
    )
    assert prediction == {"lang_pred": "de", "score": 0.5}


def test_held_out_labels_do_not_affect_scores(spark, small_release, tmp_path):
    docs = spark.read.parquet(f"{small_release}/documents.parquet")
    relabel_expr = "if(crc32(string(doc_id)) % 5 = 0, 'other', lang) AS lang"
    relabelled_df = docs.selectExpr("doc_id", "text", relabel_expr)
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = (
        jobs.document_languages(spark, corpus_dir)
        for corpus_dir in (small_release, tmp_path)
    )
    before, after = (sorted(result.collect()) for result in results)
    assert [row[:3] for row in after] == [row[:3] for row in before]
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-5
    )


def test_language_spans_cover_whole_text(spark, model):
    greek_text = generate_text(Random(0), "greek", 100)
    up_text = generate_text(Random(0), "up", 100)
    docs = documents(spark, [(1, greek_text + up_text), (2, None), (3, "123")])
    spans, *other_spans = (
        row.lang_spans for row in sorted(label_language_spans(docs, model).collect())
    )
    assert (spans[0].start, spans[0].lang, spans[-1].lang) == (0, "greek", "up")
    assert abs(spans[0].end - len(greek_text)) <= 64 and spans[-1].end == len(
        greek_text + up_text
    )
    assert other_spans == [[], []]


def test_handles_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + ½ = 😀"), (2, "αβγε")])
    )
    result = identify_languages(docs.withColumn("score", docs.text), model).collect()
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages) if has_letter else row.lang_pred == "und"
        )
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert len(result) == len(EDGE_CASE_ROWS) + 2
    assert_clashing_columns_kept(result)

    filtered_df = filter_by_language(
        docs.where("doc_id IN (1, 2, 9001)"), model, ["greek", "und"], min_score=0
    )
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2]


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_small_dataframe(spark, [], COLUMNS))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, f"text {n:05}", "rare" if n % 20 == 0 else "common") for n in range(4_000)
    ]
    docs = create_small_dataframe(spark, rows, COLUMNS)
    sample = draw_balanced_sample(docs, docs, "lang", max_rows=200, max_bytes=1_005)
    assert len(sample.texts) == 100 and 35 < sample.labels.sum() < 65
    assert sample.totals.tolist() == [3_800, 200]
    assert [
        int(text[5:]) % 20 == 0 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert (
        draw_balanced_sample(docs.repartition(7), docs, "lang", 100, 10**6).texts
        == sample.texts
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_release):
    labels_df = spark.read.parquet(f"{medium_release}/documents.parquet")
    held_out_df = (
        jobs.document_languages(spark, medium_release)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
